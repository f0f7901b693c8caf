"""Daily bank load: feed batches by day into five base tables, with a journal.

A run takes every day that arrived since the last one. It stages the days' rows with the
reason why a row is rejected, merges the accepted rows into a new version of the base tables, and
then appends the days to the journal. That append is the commit: a run that stops
earlier is repeated from the same version. Every rule depends only on what delivered a key and
when, so days loaded together or one by one end in the same tables and journal.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.operators.merge import midnight
from rivulet.operators.relational import pick_one
from rivulet.plans.bank import FEEDS, classify_rows
from rivulet.plans.rates import RATE_COLUMNS, parse_documents, rate_history, rate_rows
from rivulet.session import run_dir
from rivulet.sources.files import read_if_written
from rivulet.sources.landing import read_table

FEED_OF_TABLE = {"clients": "clients", "securities": "securities",
                 "security_transactions": "trades", "bank_transactions": "transfers"}
MASTER_TABLES = ("clients", "securities")
BASE_TABLES = ("clients", "securities", "currencies", "security_transactions", "bank_transactions")
COUNTS = ("inserted", "updated", "retired", "rejected")
JOURNAL_COLUMNS = ("batch_date", "base_table", *COUNTS)
#: Columns that put the deliveries of a key in order, for tables that keep every version.
DELIVERY = {"currencies": ["fetched_at", "doc_date"], "security_transactions": ["batch_date"],
            "bank_transactions": ["batch_date"]}


def table_key(table: str) -> list[str]:
    return ["date", "id"] if table == "currencies" else FEEDS[FEED_OF_TABLE[table]]["key"]


def staged_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All rows that feed ``table``, with their day as ``_day`` and the reason of rejected ones."""
    if table != "currencies":
        return classify_rows(spark, root, FEED_OF_TABLE[table]).withColumn("_day", F.col("batch_date"))
    docs = read_table(spark, root, "rate_documents")
    refused = parse_documents(docs).where("reason is not null").select("doc_date", "fetched_at", "reason")
    rows = rate_rows(docs).unionByName(refused, allowMissingColumns=True)
    return rows.withColumn("_day", F.to_date("fetched_at"))


def next_version(table: str, base: DataFrame | None, accepted: DataFrame) -> DataFrame:
    """The base table after the accepted rows, which may span several days."""
    if table in MASTER_TABLES:
        key, attrs = table_key(table), FEEDS[table]["attrs"]
        rows = accepted.select(*key, *attrs, midnight("batch_date").alias("updated_at"))
        rows = rows if base is None else base.drop("status").unionByName(rows)
        return pick_one(rows, key, ["updated_at", *attrs], largest=True).withColumn("status", F.lit("a"))
    held = accepted if base is None else base.select(*accepted.columns).unionByName(accepted)
    if table == "currencies":
        return rate_history(held, keep=DELIVERY[table])
    last = held.groupBy(*table_key(table)).agg(F.max("batch_date").alias("_last"))
    return held.join(last, table_key(table)).select(
        *accepted.columns, midnight("_last").alias("updated_at"),
        F.when(F.col("batch_date") == F.col("_last"), "a").otherwise("D").alias("status"),
    )


def changes(table: str, base: DataFrame | None, accepted: DataFrame) -> DataFrame:
    """Rows (_day, counts) that add up to what each day of ``accepted`` changes in ``table``."""
    key = table_key(table)
    if table in MASTER_TABLES:
        days = accepted.select(*key, F.col("batch_date").alias("_day")).distinct()
        known = F.min("_day").over(Window.partitionBy(*key)) < F.col("_day")
        if base is not None:
            days = days.join(base.select(*key, F.lit(True).alias("_held")), key, "left")
            known = known | F.col("_held").isNotNull()
        return days.select("_day", (~known).cast("long").alias("inserted"), known.cast("long").alias("updated"))
    order = DELIVERY[table]
    rows = accepted.select(*key, *order, F.lit(True).alias("_new"))
    if base is not None:
        rows = rows.unionByName(base.select(*key, *order, F.lit(False).alias("_new")))
    deliveries = rows.groupBy(*key, *order, "_new").agg(F.count("*").alias("inserted"))
    # A delivery retires the rows of the one before it; earlier ones are retired already.
    before = F.lag("inserted", 1, 0).over(Window.partitionBy(*key).orderBy(*order))
    return deliveries.withColumn("retired", before).where("_new").select(
        F.to_date(order[0]).alias("_day"), "inserted", "retired"
    )


def load_days(spark: SparkSession, root: str, state_dir: str, until: dt.date | None = None) -> str:
    """Load every day after the last one in the journal, up to ``until``.

    Returns the folder of the current base tables. The journal lies in ``state_dir/journal``.
    """
    journal = read_if_written(spark, f"{state_dir}/journal")
    last = max((row.batch_date for row in journal), default=None)
    version = max((row.version for row in journal), default=None)
    target = f"{state_dir}/v{0 if version is None else int(version.rsplit('/v', 1)[1]) + 1:06d}"
    counts = []
    for table in BASE_TABLES:
        arrived = staged_rows(spark, root, table)
        if last:
            arrived = arrived.where(F.col("_day") > F.lit(last))
        if until:
            arrived = arrived.where(F.col("_day") <= F.lit(until))
        arrived.write.mode("overwrite").parquet(f"{target}/staged/{table}")
        staged = spark.read.parquet(f"{target}/staged/{table}")
        accepted = staged.where("reason is null").drop("reason", "_day")
        base = spark.read.parquet(f"{version}/{table}") if version else None
        next_version(table, base, accepted).write.mode("overwrite").parquet(f"{target}/{table}")
        rejected = staged.where("reason is not null").select("_day", F.lit(1).cast("long").alias("rejected"))
        counted = changes(table, base, accepted).unionByName(rejected, allowMissingColumns=True)
        for name in COUNTS:
            if name not in counted.columns:
                counted = counted.withColumn(name, F.lit(0).cast("long"))
        counts.append(counted.groupBy(F.col("_day").alias("batch_date"), F.lit(table).alias("base_table")).agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTS)))
    entries = reduce(DataFrame.unionByName, counts).withColumn("version", F.lit(target)).toArrow()
    if not entries.num_rows:
        return version or target
    spark.createDataFrame(entries).coalesce(1).write.mode("append").parquet(f"{state_dir}/journal")
    return target


def bank_load_journal(spark: SparkSession, root: str) -> DataFrame:
    """What each day inserted, updated, retired and rejected in each base table."""
    state_dir = run_dir(spark, "bank_journal")
    load_days(spark, root, state_dir)
    return spark.read.parquet(f"{state_dir}/journal").select(*JOURNAL_COLUMNS)


def load_bank_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each base table by status after all days, and rejected feed rows as 'Q'."""
    state_dir = run_dir(spark, "bank_daily")
    version = load_days(spark, root, state_dir)
    counts = [
        spark.read.parquet(f"{version}/{table}").groupBy(F.lit(table).alias("base_table"), "status").agg(F.count("*").alias("rows"))
        for table in BASE_TABLES
    ]
    rejected = spark.read.parquet(f"{state_dir}/journal").where("base_table <> 'currencies' and rejected > 0")
    counts.append(rejected.groupBy("base_table", F.lit("Q").alias("status")).agg(F.sum("rejected").alias("rows")))
    return reduce(DataFrame.unionByName, counts)
