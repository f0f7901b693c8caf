"""Streaming versions of the transfer load, the rate intake and the warehouse.

Each function reads a folder of arriving files as a stream and keeps a
versioned table current; the batch jobs in ``rivulet.plans`` define the result.
Per-key rules (latest batch wins, latest valid fetch wins, current state of
every source record) do not depend on the order in which micro-batches
arrive, so the drained stream equals the batch job over the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import load_timestamp
from rivulet.operators.merge import midnight
from rivulet.plans.bank import FEEDS, TRANSFER_COLS
from rivulet.plans.marketplace import fact_by_natural_keys
from rivulet.plans.rates import RATE_COLUMNS, latest_rates, parse_documents, rate_rows
from rivulet.plans.report import customer_report, refresh_mart
from rivulet.plans.warehouse import Warehouse, load_warehouse
from rivulet.streaming.versioned import VersionedTable, run_versioned

TRANSFER_SCHEMA = (
    "client_id long, transaction_id long, transaction_date timestamp_ntz, transaction_type string, "
    "account_number string, currency string, amount decimal(18,2), batch_date date"
)
RATE_DOC_SCHEMA = "doc_date date, fetched_at timestamp_ntz, xml string"


def transfer_stream_load(
    spark: SparkSession, landing: str, state_dir: str, files_per_batch: int = 64
) -> DataFrame:
    """Version transfers into the history table as daily feed files arrive.

    ``landing`` holds the feed as files of whole batch days. The stored history
    keeps each row's batch date so later micro-batches can re-apply the
    retire-and-append rule per key.
    """
    stream = (spark.readStream.schema(TRANSFER_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    key = FEEDS["transfers"]["key"]

    def apply(batch: DataFrame, previous: str | None, new_path: str) -> None:
        rows = batch.select(*TRANSFER_COLS, "batch_date")
        if previous is not None:
            rows = spark.read.parquet(previous).select(*TRANSFER_COLS, "batch_date").unionByName(rows)
        last = rows.groupBy(*key).agg(F.max("batch_date").alias("_last"))
        hist = rows.join(last, key).select(
            *TRANSFER_COLS, "batch_date", midnight("_last").alias("updated_at"),
            F.when(F.col("batch_date") == F.col("_last"), "a").otherwise("D").alias("status"))
        hist.write.mode("overwrite").parquet(new_path)

    table = run_versioned(stream, VersionedTable(spark, f"{state_dir}/bank_transactions"), apply,
                          f"{state_dir}/_checkpoint")
    return table.read().select(*TRANSFER_COLS, "updated_at", "status")


def rate_stream_parse(
    spark: SparkSession, landing: str, state_dir: str, files_per_batch: int = 64
) -> DataFrame:
    """Keep the current rate per currency and day as documents arrive.

    Rejected documents are appended to ``state_dir/rejected`` with the reason.
    """
    stream = (spark.readStream.schema(RATE_DOC_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    rejected = f"{state_dir}/rejected"

    def apply(batch: DataFrame, previous: str | None, new_path: str) -> None:
        docs = batch.select("doc_date", "fetched_at", "xml")
        parsed = parse_documents(docs)
        parsed.where(F.col("reason").isNotNull()).select("doc_date", "fetched_at", "reason") \
            .write.mode("append").parquet(rejected)
        rows = rate_rows(docs).select(*RATE_COLUMNS, "fetched_at")
        if previous is not None:
            rows = spark.read.parquet(previous).unionByName(rows)
        latest_rates(rows).write.mode("overwrite").parquet(new_path)

    table = run_versioned(stream, VersionedTable(spark, f"{state_dir}/currencies"), apply,
                          f"{state_dir}/_checkpoint")
    return table.read().select(*RATE_COLUMNS, "fetched_at")


ORDER_SCHEMA = (
    "order_id long, source_system string, product_id long, provider_id long, customer_id long, "
    "order_created_date date, order_completion_date date, order_status string, landed_at timestamp_ntz"
)


STREAM_REPORT_COLUMNS = [
    "customer_name", "customer_email", "report_period", "customer_money", "shop_money",
    "count_order", "avg_price_order", "median_time_order_completed", "top_product_category",
    "count_order_created", "count_order_in_progress", "count_order_delivery", "count_order_done",
    "count_order_not_done",
]


def _landed_until(df: DataFrame, until: dt.datetime) -> DataFrame:
    return df.where(F.col("landed_at") <= load_timestamp(until))


def warehouse_stream(
    spark: SparkSession, orders_landing: str, others: dict[str, DataFrame], state_dir: str,
    files_per_batch: int = 64, refresh_report: bool = False,
) -> dict[str, str]:
    """Merge arriving order files into the warehouse (and optionally the mart).

    Each micro-batch appends its orders to the landed orders, then loads the
    warehouse over every row landed up to the latest arrival so far. That is also its run
    time, moved on a microsecond if only late files arrived, so run times always rise.
    Orders whose product, provider or customer has not arrived yet simply stay in the landed
    orders and join once it does. What the next micro-batch starts from, the latest arrival,
    run time, mart and mark, lies in the version's own folder and is committed with it.
    """
    stream = (spark.readStream.schema(ORDER_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(orders_landing))

    def apply(batch: DataFrame, previous: str | None, new_path: str) -> None:
        orders = batch.select(*[c.split()[0] for c in ORDER_SCHEMA.split(", ")])
        if previous is not None:
            orders = spark.read.parquet(f"{previous}/landed_orders").unionByName(orders)
        orders.write.mode("overwrite").parquet(f"{new_path}/landed_orders")
        orders = spark.read.parquet(f"{new_path}/landed_orders")
        until = run_ts = orders.agg(F.max("landed_at")).first()[0]
        prev_wh = mart = mark = None
        if previous is not None:
            before = spark.read.parquet(f"{previous}/progress").first()
            prev_wh, mart, mark = Warehouse(f"{previous}/warehouse"), before.mart, before.mark
            run_ts = max(until, before.run_ts + dt.timedelta(microseconds=1))
        landing = {"shop_orders": orders}
        landing.update({name: _landed_until(df, until) for name, df in others.items()})
        wh = load_warehouse(landing, f"{new_path}/warehouse", run_ts=run_ts, previous=prev_wh)
        if refresh_report:
            mart, new_mark = refresh_mart(spark, wh, mart, mark, f"{new_path}/mart", f"{new_path}/work")
            mark = new_mark or mark
        spark.createDataFrame(
            [(run_ts, mart, mark)], "run_ts timestamp_ntz, mart string, mark timestamp_ntz"
        ).write.mode("overwrite").parquet(f"{new_path}/progress")

    table = run_versioned(stream, VersionedTable(spark, f"{state_dir}/warehouse"), apply,
                          f"{state_dir}/_checkpoint")
    last = table.last()
    return {"root": last[1]} if last else {}


def warehouse_stream_load(
    spark: SparkSession, orders_landing: str, others: dict[str, DataFrame], state_dir: str
) -> DataFrame:
    """The order fact after the order stream is drained, by natural keys."""
    state = warehouse_stream(spark, orders_landing, others, state_dir)
    wh = Warehouse(f"{state['root']}/warehouse")
    return fact_by_natural_keys(spark, wh).drop("order_id", "load_dttm")


def customer_report_stream(
    spark: SparkSession, orders_landing: str, others: dict[str, DataFrame], state_dir: str
) -> DataFrame:
    """The monthly customer report kept current while orders stream in.

    It is empty while no order has found its product, provider and customer.
    """
    state = warehouse_stream(spark, orders_landing, others, state_dir, refresh_report=True)
    mart = spark.read.parquet(f"{state['root']}/progress").first().mart
    if mart is None:
        return customer_report(spark, Warehouse(f"{state['root']}/warehouse")).select(*STREAM_REPORT_COLUMNS)
    return spark.read.parquet(mart).select(*STREAM_REPORT_COLUMNS)
