"""Marketplace jobs: each takes ``(spark, root)``, reads the landed tables under
``root`` and returns a DataFrame. Jobs that build the warehouse or the mart
write them into a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import days_between, load_timestamp, report_period
from rivulet.plans.report import (
    REPORT_COLUMNS,
    customer_report,
    refresh_mart,
    write_mart,
)
from rivulet.plans.warehouse import (
    CONFORMED_COLUMNS,
    CUSTOMER_NK,
    DEFAULT_RUN_TS,
    PRODUCT_KEY,
    PRODUCT_NK,
    PROVIDER_KEY,
    PROVIDER_NK,
    Warehouse,
    conform_sources,
    current_sources,
    load_warehouse,
    merge_version,
    stage_sources,
    unmatched_orders,
    warehouse_summary,
)
from rivulet.session import run_dir
from rivulet.sources.files import read_if_written
from rivulet.sources.landing import SHOP_TABLES, read_tables

COMMIT_SCHEMA = "month date, warehouse string, mart string, id long, load_dttm timestamp_ntz"
# Months whose source rows are staged while an earlier month is merged.
STAGED_AHEAD = 2
DEFAULT_CHANGE_MARK = dt.datetime(2024, 7, 1)


def _landing(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, SHOP_TABLES)


def _warehouse(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> Warehouse:
    return load_warehouse(_landing(spark, root), f"{run_dir(spark, 'warehouse')}", run_ts)


def current_source_records(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every landed order: its latest arrival."""
    return current_sources(_landing(spark, root))["orders"]


def conform_market_sources(spark: SparkSession, root: str) -> DataFrame:
    """All sources' current orders joined to their products, providers and customers."""
    current = current_sources(_landing(spark, root))
    path = f"{run_dir(spark, 'conformed')}/conformed"
    conform_sources(current).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*CONFORMED_COLUMNS)


def unmatched_source_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders that cannot reach the warehouse, with the reason."""
    return unmatched_orders(current_sources(_landing(spark, root)))


def load_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension as a full warehouse load writes it."""
    return _warehouse(spark, root).read(spark, "d_customer").select(
        "customer_id", "customer_name", "customer_address", "customer_birthday",
        "customer_email", "load_dttm",
    )


def load_dim_provider(spark: SparkSession, root: str) -> DataFrame:
    """The provider dimension as a full warehouse load writes it."""
    return _warehouse(spark, root).read(spark, "d_provider").select(
        "provider_id", "provider_name", "provider_address", "provider_birthday",
        "provider_email", "load_dttm",
    )


def load_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension as a full warehouse load writes it."""
    return _warehouse(spark, root).read(spark, "d_product").select(
        "product_id", "product_name", "product_description", "product_type",
        "product_price", "load_dttm",
    )


def fact_by_natural_keys(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The order fact with its dimension ids shown as natural keys."""
    f = wh.read(spark, "f_order")
    return (
        f.join(wh.read(spark, "d_product").select("product_id", *PRODUCT_NK), "product_id")
        .join(wh.read(spark, "d_provider").select("provider_id", *PROVIDER_NK), "provider_id")
        .join(wh.read(spark, "d_customer").select("customer_id", *CUSTOMER_NK), "customer_id")
        .select(
            "order_id", *PRODUCT_NK, *PROVIDER_NK, *CUSTOMER_NK,
            "order_created_date", "order_completion_date", "order_status", "load_dttm",
        )
    )


def load_fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order fact as a full warehouse load writes it, by natural keys."""
    return fact_by_natural_keys(spark, _warehouse(spark, root))


def load_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Full warehouse load; returns row count and load times of each table."""
    return warehouse_summary(spark, _warehouse(spark, root))


def customer_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse, compute the monthly report, validate and write the mart."""
    wh = _warehouse(spark, root)
    folder = run_dir(spark, "mart")
    write_mart(customer_report(spark, wh), f"{folder}/mart", f"{folder}/ids")
    return spark.read.parquet(f"{folder}/mart").select(*REPORT_COLUMNS)


def landing_months(landing: dict[str, DataFrame]) -> list[dt.date]:
    """Calendar months (first days) in which any landed row arrived, ascending."""
    months = None
    for df in landing.values():
        m = df.select(F.trunc("landed_at", "month").alias("m")).distinct()
        months = m if months is None else months.union(m)
    return sorted(r.m for r in months.distinct().collect())


def _month_end(first_day: dt.date) -> dt.datetime:
    nxt = (first_day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return dt.datetime.combine(nxt, dt.time()) - dt.timedelta(microseconds=1)


def run_monthly_refreshes(
    spark: SparkSession, landing: dict[str, DataFrame], state_dir: str
) -> dict[str, str | None]:
    """Replay the landing zone month by month: warehouse load, then mart refresh.

    A month is done once its row is in ``state_dir/commits``: the warehouse version, the mart to
    read from then on, and the load log's entry (id and mark, NULL if the refresh found no
    touched customer). That row is one write, so a replay that stops anywhere and runs again
    over the same ``state_dir`` resumes at the first month without a row and ends in the same
    mart and log. While a month's mart is refreshed, the next month's warehouse is merged and the
    source rows of later months are staged.
    Returns the paths of the latest mart and of the commits.
    """
    log = f"{state_dir}/commits"
    done = {row.month: row for row in read_if_written(spark, log)}
    # Warehouse, mart, last log id and mark after the latest month.
    state = {"mart": None, "id": 0, "load_dttm": None}
    previous = None

    def refresh(number: int, month: dt.date, wh: Warehouse) -> None:
        mart, mark = refresh_mart(
            spark, wh, state["mart"], state["load_dttm"], f"{state_dir}/mart-{number:03d}", f"{state_dir}/work-{number:03d}"
        )
        entry = (None, None) if mark is None else (state["id"] + 1, mark)
        spark.createDataFrame([(month, wh.root, mart, *entry)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        remember(mart, *entry)

    def remember(mart: str | None, log_id: int | None, mark: dt.datetime | None) -> None:
        state["mart"] = mart
        if log_id is not None:
            state["id"], state["load_dttm"] = log_id, mark

    def stage(number: int, month: dt.date) -> Warehouse:
        end = load_timestamp(_month_end(month))
        out = Warehouse(f"{state_dir}/wh-{number:03d}")
        stage_sources({name: df.where(F.col("landed_at") <= end) for name, df in landing.items()}, out)
        return out

    todo = []
    for number, month in enumerate(landing_months(landing)):
        if month in done:
            previous = Warehouse(done[month].warehouse)
            remember(done[month].mart, done[month].id, done[month].load_dttm)
        else:
            todo.append((number, month))
    with ThreadPoolExecutor(STAGED_AHEAD) as staging, ThreadPoolExecutor(max_workers=1) as refreshing:
        staged = deque(staging.submit(stage, *step) for step in todo[:STAGED_AHEAD])
        running = None
        for position, (number, month) in enumerate(todo):
            version = staged.popleft().result()
            staged.extend(staging.submit(stage, *step) for step in todo[position + STAGED_AHEAD:][:1])
            previous = merge_version(spark, version, _month_end(month), previous)
            if running:
                running.result()
            running = refreshing.submit(refresh, number, month, previous)
        if running:
            running.result()
    return {"mart": state["mart"], "commits": log}


_REPLAYS: dict[tuple[str, str], dict[str, str | None]] = {}


def load_log(spark: SparkSession, commits: str) -> DataFrame:
    """One row (id, load_dttm) for each refresh that changed the mart."""
    return spark.read.parquet(commits).where("id is not null").select("id", "load_dttm")


def monthly_replay(spark: SparkSession, root: str) -> dict[str, str | None]:
    """The written result of replaying the landing zone month by month.

    The mart and the load log are tables; within one application a second
    request for the same landing folder reads the tables the first replay
    wrote instead of replaying again.
    """
    key = (spark.sparkContext.applicationId, root)
    if key not in _REPLAYS:
        _REPLAYS[key] = run_monthly_refreshes(spark, _landing(spark, root), run_dir(spark, "refresh"))
    return _REPLAYS[key]


def refresh_customer_report(spark: SparkSession, root: str) -> DataFrame:
    """The mart after refreshing it once per landing month."""
    return spark.read.parquet(monthly_replay(spark, root)["mart"]).select(*REPORT_COLUMNS)


def advance_load_log(spark: SparkSession, root: str) -> DataFrame:
    """The load log the monthly refreshes leave behind: one mark per refresh."""
    return load_log(spark, monthly_replay(spark, root)["commits"])


def changed_customers(
    spark: SparkSession, root: str, mark: dt.datetime = DEFAULT_CHANGE_MARK
) -> DataFrame:
    """Report customers touched by anything that landed after ``mark``."""
    landing = _landing(spark, root)
    m = load_timestamp(mark)
    conf = conform_sources(current_sources(landing), keep_landed=True)
    complete = F.lit(True)
    for c in PRODUCT_NK + PROVIDER_NK + CUSTOMER_NK:
        complete = complete & F.col(c).isNotNull()
    conf = conf.where(complete)
    by_order = conf.where(F.col("landed_at") > m).select(*CUSTOMER_NK)
    new_products = landing["shop_products"].where(F.col("landed_at") > m).select(*PRODUCT_KEY)
    by_product = conf.join(new_products, PRODUCT_KEY, "left_semi").select(*CUSTOMER_NK)
    new_providers = landing["shop_providers"].where(F.col("landed_at") > m).select(*PROVIDER_KEY)
    by_provider = conf.join(new_providers, PROVIDER_KEY, "left_semi").select(*CUSTOMER_NK)
    by_record = landing["shop_customers"].where(F.col("landed_at") > m).select(*CUSTOMER_NK)
    touched = by_order.union(by_product).union(by_provider).union(by_record)
    members = conf.select(*CUSTOMER_NK).distinct()
    return members.join(touched.distinct(), CUSTOMER_NK, "left_semi")


def approx_completion_median(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median completion days per customer and month.

    ``percentile_approx`` keeps a bounded sketch per group, so a customer with
    millions of orders in a month costs the same memory as a small one; its
    rank error is at most n / accuracy.
    """
    wh = _warehouse(spark, root)
    f = wh.read(spark, "f_order").where(F.col("order_completion_date").isNotNull())
    spans = f.select(
        "customer_id",
        report_period("order_created_date").alias("report_period"),
        days_between("order_completion_date", "order_created_date").alias("days"),
    )
    agg = spans.groupBy("customer_id", "report_period").agg(
        F.percentile_approx("days", 0.5, 1000).cast("int").alias("median_days"),
        F.count(F.lit(1)).alias("completed_orders"),
    )
    return agg.join(
        wh.read(spark, "d_customer").select("customer_id", *CUSTOMER_NK), "customer_id"
    ).select(*CUSTOMER_NK, "report_period", "median_days", "completed_orders")


def order_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Orders per source, creation month and status exactly as stored."""
    orders = current_sources(_landing(spark, root))["orders"]
    return orders.groupBy(
        "source_system",
        report_period("order_created_date").alias("created_month"),
        "order_status",
    ).agg(F.count(F.lit(1)).alias("orders"))


def profile_landing_orders(spark: SparkSession, root: str) -> DataFrame:
    """Filled and distinct counts of every landed order column, per source."""
    orders = _landing(spark, root)["shop_orders"]
    cols = [c for c in orders.columns if c != "source_system"]
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"_f{i}"), F.countDistinct(c).alias(f"_d{i}")]
    wide = orders.groupBy("source_system").agg(*aggs)
    stack = ", ".join(f"'{c}', _f{i}, _d{i}" for i, c in enumerate(cols))
    return wide.select(
        "source_system",
        F.expr(f"stack({len(cols)}, {stack}) as (column_name, non_null, distinct_values)"),
        F.col("_total").alias("total_rows"),
    )
