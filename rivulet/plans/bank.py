"""Bank daily feeds: validation, staging and loads into base tables.

Four feeds arrive as daily batches (``batch_date``): clients, securities,
security trades and bank transfers. Every job takes ``(spark, root)`` and reads
the feeds landed under ``root``.
"""

from __future__ import annotations

import datetime as dt
import uuid as _uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.checks import key_violations, length_violations, null_counts
from rivulet.operators.merge import (
    midnight,
    tombstone_history,
    type1_history,
    update_from,
    versioned_history,
)
from rivulet.operators.relational import assign_dense_ids, pick_one
from rivulet.session import run_dir
from rivulet.sources.delimited import read_csv_typed, write_csv
from rivulet.sources.landing import read_table

# Feed layouts: table, primary key, unique keys and declared string lengths.
FEEDS = {
    "clients": {
        "table": "bank_clients",
        "key": ["client_id"],
        "unique": ["client_email"],
        "attrs": ["client_name", "client_email", "client_phone", "client_address"],
        "lengths": {"client_name": 40, "client_email": 40, "client_phone": 40, "client_address": 80},
    },
    "securities": {
        "table": "bank_securities",
        "key": ["security_id"],
        "unique": [],
        "attrs": ["security_name", "security_type", "market"],
        "lengths": {"security_name": 40, "security_type": 10, "market": 10},
    },
    "trades": {
        "table": "security_trades",
        "key": ["client_id", "security_id", "transaction_date"],
        "unique": [],
        "lengths": {"transaction_type": 5, "currency": 3},
    },
    "transfers": {
        "table": "bank_transfers",
        "key": ["client_id", "transaction_id", "transaction_date"],
        "unique": [],
        "lengths": {"transaction_type": 20, "account_number": 22, "currency": 3},
    },
}

UPDATE_CUTOFF = dt.date(2024, 7, 1)


def feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, FEEDS[name]["table"])


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bank_feed_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key and unique-key values repeated within a feed batch."""
    parts = []
    for name, spec in FEEDS.items():
        df = feed(spark, root, name)
        pk = key_violations(df, spec["key"], ["batch_date"], primary=True)
        parts.append(pk.select(F.lit(name).alias("feed"), "batch_date",
                               F.lit("primary key").alias("constraint_kind"), "key_value", "rows"))
        if spec["unique"]:
            uk = key_violations(df, spec["unique"], ["batch_date"], primary=False)
            parts.append(uk.select(F.lit(name).alias("feed"), "batch_date",
                                   F.lit("unique").alias("constraint_kind"), "key_value", "rows"))
    return _union_all(parts)


def bank_feed_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every required feed column, over all batches."""
    parts = []
    for name in FEEDS:
        df = feed(spark, root, name)
        cols = [c for c in df.columns if c != "batch_date"]
        parts.append(null_counts(df, cols).select(F.lit(name).alias("feed"), "*"))
    return _union_all(parts)


def _first_delivery(spark: SparkSession, root: str, name: str, key: str) -> DataFrame:
    return feed(spark, root, name).groupBy(key).agg(F.min("batch_date").alias(f"_{key}_since"))


def bank_orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Trades and transfers naming a client or security no parent batch delivered."""
    clients = feed(spark, root, "clients").select("client_id").distinct()
    securities = feed(spark, root, "securities").select("security_id").distinct()
    trades = feed(spark, root, "trades")
    transfers = feed(spark, root, "transfers")

    def missing(child, key, parents, feed_name, parent_name, ref):
        return (
            child.where(F.col(key).isNotNull())
            .join(parents, key, "left_anti")
            .select(F.lit(feed_name).alias("feed"), F.lit(parent_name).alias("missing_parent"),
                    "client_id", F.col(ref).alias("ref_id"), "transaction_date", "batch_date")
        )

    return _union_all([
        missing(trades, "client_id", clients, "trades", "client", "security_id"),
        missing(trades, "security_id", securities, "trades", "security", "security_id"),
        missing(transfers, "client_id", clients, "transfers", "client", "transaction_id"),
    ])


def bank_feed_length_violations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct string values longer than their declared column length."""
    parts = []
    for name, spec in FEEDS.items():
        lv = length_violations(feed(spark, root, name), spec["lengths"])
        parts.append(lv.select(F.lit(name).alias("feed"), "column_name", "value",
                               "value_length", "max_length", "rows"))
    return _union_all(parts)


def classify_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Feed rows with the first failing rule as ``reason`` (NULL for good rows).

    Rules in order: a required column is NULL; a string exceeds its length; a
    trade or transfer names a parent not delivered in any batch up to its own.
    The parent lookup is an aggregate per parent key (first delivery date)
    joined on the key, so it never pairs rows with rows.
    """
    spec = FEEDS[name]
    df = feed(spark, root, name)
    cols = [c for c in df.columns if c != "batch_date"]
    null_bad = F.lit(False)
    for c in cols:
        null_bad = null_bad | F.col(c).isNull()
    long_bad = F.lit(False)
    for c, n in spec["lengths"].items():
        long_bad = long_bad | (F.char_length(F.col(c)) > n)
    orphan_bad = F.lit(False)
    if name in ("trades", "transfers"):
        df = df.join(_first_delivery(spark, root, "clients", "client_id"), "client_id", "left")
        orphan_bad = orphan_bad | F.col("_client_id_since").isNull() | (
            F.col("_client_id_since") > F.col("batch_date"))
    if name == "trades":
        df = df.join(_first_delivery(spark, root, "securities", "security_id"), "security_id", "left")
        orphan_bad = orphan_bad | F.col("_security_id_since").isNull() | (
            F.col("_security_id_since") > F.col("batch_date"))
    reason = (
        F.when(null_bad, "null").when(long_bad, "length").when(orphan_bad, "orphan")
    )
    base_cols = feed(spark, root, name).columns
    return df.select(*base_cols, reason.alias("reason"))


def quarantine(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write each feed's rows split into good rows and quarantined rows."""
    paths = {}
    for name in FEEDS:
        path = f"{out_dir}/classified_{name}"
        classify_rows(spark, root, name).write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def bank_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Bad rows per feed, batch and reason; quarantined rows are written aside."""
    paths = quarantine(spark, root, run_dir(spark, "quarantine"))
    parts = []
    for name, path in paths.items():
        rows = spark.read.parquet(path).where(F.col("reason").isNotNull())
        parts.append(rows.groupBy("batch_date", "reason").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("feed"), "batch_date", "reason", "rows"))
    return _union_all(parts)


TRADE_ORDER = ["batch_date", "transaction_date", "client_id", "security_id", "quantity",
               "price", "currency", "transaction_type"]


def trades_assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense trade ids 1..n in feed order, numbered per range partition."""
    folder = run_dir(spark, "trade_ids")
    trades = feed(spark, root, "trades")
    ids = assign_dense_ids(trades, "security_transaction_id", TRADE_ORDER, f"{folder}/ranged")
    ids.write.mode("overwrite").parquet(f"{folder}/trades")
    return spark.read.parquet(f"{folder}/trades")


def with_uuid(df: DataFrame, id_col: str, path: str) -> DataFrame:
    """Add a random version-4 UUID per row and write it, so every later read
    sees the same ids (``uuid()`` is drawn anew on each evaluation)."""
    df.select(F.expr("uuid()").alias(id_col), *df.columns).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def transfers_assign_uuid(spark: SparkSession, root: str) -> DataFrame:
    """Every transfer row with a materialised random UUID key."""
    return with_uuid(feed(spark, root, "transfers"), "bank_transaction_id",
                     f"{run_dir(spark, 'transfer_ids')}/transfers")


def evolve_trades_schema(spark: SparkSession, root: str) -> DataFrame:
    """Add audit columns to the trade table, backfill them and rename the table."""
    db = f"bank_{_uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{run_dir(spark, 'schema_change')}'")
    feed(spark, root, "trades").write.format("parquet").saveAsTable(f"{db}.security_trades")
    evolved = spark.table(f"{db}.security_trades").withColumns(
        {"updated_at": midnight("batch_date"), "status": F.lit("a")}
    )
    evolved.write.format("parquet").saveAsTable(f"{db}.security_transactions_new")
    spark.sql(f"DROP TABLE {db}.security_trades")
    spark.sql(f"ALTER TABLE {db}.security_transactions_new RENAME TO {db}.security_transactions")
    return spark.table(f"{db}.security_transactions")


CLIENT_COLS = ["client_id", "client_name", "client_email", "client_phone", "client_address"]


def new_staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Client rows of each batch that no earlier batch delivered identically."""
    clients = feed(spark, root, "clients")
    first = clients.groupBy(*CLIENT_COLS).agg(F.min("batch_date").alias("batch_date"))
    return first.select("batch_date", *CLIENT_COLS)


def _type1(spark: SparkSession, root: str, name: str, out_name: str) -> DataFrame:
    spec = FEEDS[name]
    base = type1_history(feed(spark, root, name), spec["key"], spec["attrs"])
    path = f"{run_dir(spark, out_name)}/{out_name}"
    base.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_bank_clients(spark: SparkSession, root: str) -> DataFrame:
    """Base clients after upserting every batch in date order."""
    return _type1(spark, root, "clients", "clients")


def upsert_securities(spark: SparkSession, root: str) -> DataFrame:
    """Base securities after upserting every batch in date order."""
    return _type1(spark, root, "securities", "securities")


def upsert_dedup_history(clients: DataFrame) -> DataFrame:
    """Update-then-insert-distinct over all batches, in closed form.

    Per client with delivering batches B1 < ... < Bk and D_j the distinct rows
    of batch Bj: the first batch inserts D_1; each later batch overwrites every
    base row of the client with its greatest row G_j and appends D_j minus G_j.
    After Bk the client therefore holds N copies of G_k, with N = 1 for k = 1
    and N = |D_1| + ... + |D_{k-1}| - (k - 2) otherwise, plus D_k minus G_k,
    all stamped with Bk.
    """
    attrs = CLIENT_COLS[1:]
    distinct = clients.select(*CLIENT_COLS, "batch_date").distinct()
    per_batch = distinct.groupBy("client_id", "batch_date").agg(F.count(F.lit(1)).alias("_n"))
    per_client = per_batch.groupBy("client_id").agg(
        F.max("batch_date").alias("_last"),
        F.count(F.lit(1)).alias("_k"),
        F.sum("_n").alias("_all"),
        F.max_by("_n", "batch_date").alias("_n_last"),
    )
    copies = F.when(F.col("_k") == 1, F.lit(1)).otherwise(
        F.col("_all") - F.col("_n_last") - (F.col("_k") - 2)
    )
    last_rows = distinct.join(per_client, "client_id").where(F.col("batch_date") == F.col("_last"))
    greatest = pick_one(last_rows.select(*CLIENT_COLS, "_last", "_k", "_all", "_n_last"),
                        ["client_id"], attrs, largest=True)
    repeated = greatest.select(
        *CLIENT_COLS, "_last", F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("_copy")
    ).drop("_copy")
    # exceptAll compares NULLs as equal, so a NULL attribute still matches G_k.
    others = last_rows.select(*CLIENT_COLS, "_last").exceptAll(
        greatest.select(*CLIENT_COLS, "_last")
    )
    out = repeated.select(*CLIENT_COLS, "_last").unionByName(others)
    return out.select(*CLIENT_COLS, midnight("_last").alias("updated_at"))


def upsert_bank_clients_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Base clients after update-then-insert-distinct of every batch."""
    out = upsert_dedup_history(feed(spark, root, "clients"))
    path = f"{run_dir(spark, 'clients_dedup')}/clients"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def apply_column_updates(spark: SparkSession, root: str, cutoff: dt.date = UPDATE_CUTOFF) -> DataFrame:
    """Contact columns of clients known before ``cutoff`` updated from later
    batches; clients first seen later are not added."""
    clients = feed(spark, root, "clients")
    cut = F.lit(cutoff)
    attrs = FEEDS["clients"]["attrs"]
    target = type1_history(clients.where(F.col("batch_date") < cut), ["client_id"], attrs).drop("status")
    updates = type1_history(clients.where(F.col("batch_date") >= cut), ["client_id"], attrs)
    return update_from(target, updates, ["client_id"], ["client_phone", "client_address"], stamp="updated_at")


def trade_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Versioned trade history after every batch, partitioned by trade month."""
    folder = run_dir(spark, "trade_history")
    hist = versioned_history(feed(spark, root, "trades"), FEEDS["trades"]["key"])
    ids = assign_dense_ids(hist, "security_transaction_id",
                           ["transaction_date", "client_id", "security_id", "updated_at", "status"],
                           f"{folder}/ranged")
    (ids.withColumn("trade_month", F.date_format("transaction_date", "yyyy-MM"))
        .write.mode("overwrite").partitionBy("trade_month").parquet(f"{folder}/security_transactions"))
    return spark.read.parquet(f"{folder}/security_transactions").drop("trade_month")


TRANSFER_COLS = ["client_id", "transaction_id", "transaction_date", "transaction_type",
                 "account_number", "currency", "amount"]


def transfer_history(spark: SparkSession, root: str) -> DataFrame:
    return versioned_history(feed(spark, root, "transfers"), FEEDS["transfers"]["key"])


def transfer_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Versioned transfer history after every batch, each row with a UUID."""
    hist = transfer_history(spark, root)
    return with_uuid(hist, "bank_transaction_id", f"{run_dir(spark, 'transfer_history')}/bank_transactions")


def transfer_tombstone_load(spark: SparkSession, root: str) -> DataFrame:
    """Transfers after retire-or-insert of every batch (re-sends never stored)."""
    out = tombstone_history(feed(spark, root, "transfers"), FEEDS["transfers"]["key"])
    path = f"{run_dir(spark, 'transfer_tombstones')}/bank_transactions"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def trade_tombstone_load(spark: SparkSession, root: str) -> DataFrame:
    """Trades after retire-or-insert of every batch: a trade that is sent again only retires
    its first delivery, and its new values are never stored."""
    out = tombstone_history(feed(spark, root, "trades"), FEEDS["trades"]["key"])
    path = f"{run_dir(spark, 'trade_tombstones')}/security_transactions"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def client_positions(spark: SparkSession, root: str) -> DataFrame:
    """Units bought, sold and held per client and security, by the active trades.

    Trades of a type other than buy or sell don't count, a missing quantity counts as 0, and
    exact repeats count once. A position whose client or security is unknown has no name.
    """
    history = versioned_history(feed(spark, root, "trades"), FEEDS["trades"]["key"])
    side = F.lower("transaction_type")
    trades = history.where("status = 'a'").distinct().where(side.isin("buy", "sell"))

    def units(kind: str) -> F.Column:
        return F.sum(F.when(side == kind, F.coalesce("quantity", F.lit(0))).otherwise(0))

    held = trades.groupBy("client_id", "security_id").agg(
        units("buy").alias("bought"), units("sell").alias("sold"), F.max("transaction_date").alias("last_trade"))
    clients = type1_history(feed(spark, root, "clients"), ["client_id"], FEEDS["clients"]["attrs"])
    securities = type1_history(feed(spark, root, "securities"), ["security_id"], FEEDS["securities"]["attrs"])
    return (
        held.join(clients.select("client_id", "client_name"), "client_id", "left")
        .join(securities.select("security_id", "security_name", "market"), "security_id", "left")
        .select("client_id", "client_name", "security_id", "security_name", "market", "bought", "sold",
                (F.col("bought") - F.col("sold")).alias("position"), "last_trade")
    )


def write_bucketed(df: DataFrame, table: str, keys, buckets: int) -> DataFrame:
    """Save ``df`` as a zstd Parquet table hash-bucketed on ``keys``.

    A later join or merge on the same keys and bucket count reads matching
    buckets side by side without a shuffle.
    """
    (df.write.format("parquet").option("compression", "zstd")
       .bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table))
    return df.sparkSession.table(table)


def write_transfer_history_bucketed(spark: SparkSession, root: str, buckets: int = 16) -> DataFrame:
    """Transfer history written as a bucketed table on its merge key, read back."""
    db = f"bank_{_uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{run_dir(spark, 'bucketed')}'")
    return write_bucketed(transfer_history(spark, root), f"{db}.bank_transactions",
                          FEEDS["transfers"]["key"], buckets)


def client_transfer_lookup(spark: SparkSession, root: str, client_id: int = 1) -> DataFrame:
    """Every transfer row of one client (the filter reaches the Parquet scan)."""
    return feed(spark, root, "transfers").where(F.col("client_id") == F.lit(client_id))


def stage_bank_feeds(spark: SparkSession, root: str, batch_day: dt.date | None = None) -> DataFrame:
    """Staging reloaded with one day's trades: emptied, serial ids from 1."""
    trades = feed(spark, root, "trades")
    if batch_day is None:
        batch_day = trades.agg(F.max("batch_date")).first()[0]
    day = trades.where(F.col("batch_date") == F.lit(batch_day)).drop("batch_date")
    day = day.withColumn("updated_at", F.lit(batch_day).cast("timestamp_ntz"))
    folder = run_dir(spark, "staging")
    staged = assign_dense_ids(day, "security_transaction_id",
                              ["transaction_date", "client_id", "security_id"], f"{folder}/ranged")
    staged.write.mode("overwrite").parquet(f"{folder}/security_transactions_buffer")
    return spark.read.parquet(f"{folder}/security_transactions_buffer")


CLIENT_FEED_SCHEMA = (
    "client_id long, client_name string, client_email string, client_phone string, "
    "client_address string, batch_date date"
)


def redelimit_client_feed(spark: SparkSession, root: str) -> DataFrame:
    """Client feed rewritten as ';'-delimited text, key first, and read back.

    Values holding ';', a quote or a line break are quoted; NULLs are written
    as \\N and empty strings as "", so both survive the round trip.
    """
    path = f"{run_dir(spark, 'clients_csv')}/clients"
    clients = feed(spark, root, "clients").select(*CLIENT_COLS, "batch_date")
    write_csv(clients, path, sep=";")
    return read_csv_typed(spark, path, CLIENT_FEED_SCHEMA, sep=";", multiline=True)
