"""Marketplace warehouse: landed source rows to a star schema.

Four source systems land orders, products, providers and customers in the same
tables, told apart by ``source_system``. A load

1. brings every source record to its current state (latest arrival wins),
2. joins each order to its product, provider and customer within its source,
3. derives three dimensions keyed by natural keys across sources, and
4. derives the order fact keyed by (product, provider, customer, creation day).

Every table is re-derived from the current state of all rows landed so far, and
merged with the previous version of the warehouse only to carry surrogate ids
and load times over. Loading the rows in several increments therefore ends in
the same tables as one load over all rows (ids and load times aside), ids never
change once given, and rerunning a load with the same input and run time writes
the same tables. ``load_dttm`` is set to the run time on rows that are new,
changed, or fed by a source row landed after the previous load; other rows keep
theirs. Fact rows that disappear (for example because their product now has a
new price and so is a new product) are logged in ``f_order_removed`` so the
customer report can recompute their customers.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import load_timestamp
from rivulet.operators.relational import assign_dense_ids, latest_records, pick_one

ORDER_KEY = ["source_system", "order_id"]
PRODUCT_KEY = ["source_system", "product_id", "provider_id"]
PROVIDER_KEY = ["source_system", "provider_id"]
CUSTOMER_KEY = ["source_system", "customer_id"]

CUSTOMER_NK = ["customer_name", "customer_email"]
PROVIDER_NK = ["provider_name", "provider_email"]
PRODUCT_NK = ["product_name", "product_description", "product_price"]
FACT_KEY = ["product_id", "provider_id", "customer_id", "order_created_date"]

CONFORMED_COLUMNS = [
    "source_system",
    "order_id",
    "order_created_date",
    "order_completion_date",
    "order_status",
    "provider_id",
    "provider_name",
    "provider_address",
    "provider_birthday",
    "provider_email",
    "product_id",
    "product_name",
    "product_description",
    "product_type",
    "product_price",
    "customer_id",
    "customer_name",
    "customer_address",
    "customer_birthday",
    "customer_email",
]

DEFAULT_RUN_TS = dt.datetime(2025, 4, 1)
EPOCH_MARK = dt.datetime(1900, 1, 1)


TABLE_SCHEMAS = {
    "d_provider": "provider_id long, provider_name string, provider_email string, provider_address string, "
                  "provider_birthday date, load_dttm timestamp_ntz",
    "d_product": "product_id long, product_name string, product_description string, product_price decimal(15,2), "
                 "product_type string, load_dttm timestamp_ntz",
    "d_customer": "customer_id long, customer_name string, customer_email string, customer_address string, "
                  "customer_birthday date, load_dttm timestamp_ntz",
    "f_order": "order_id long, product_id long, provider_id long, customer_id long, order_created_date date, "
               "order_completion_date date, order_status string, load_dttm timestamp_ntz",
    "f_order_removed": "customer_id long, order_id long, load_dttm timestamp_ntz",
}


@dataclass(frozen=True)
class Warehouse:
    """Locations of one written version of the star schema."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.read
        if table in TABLE_SCHEMAS:
            # A stated schema saves the job that reads it from the files.
            reader = reader.schema(TABLE_SCHEMAS[table])
        return reader.parquet(self.path(table))


def current_sources(landing: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Current state of every source record, per table."""
    return {
        "orders": latest_records(landing["shop_orders"], ORDER_KEY),
        "products": latest_records(landing["shop_products"], PRODUCT_KEY),
        "providers": latest_records(landing["shop_providers"], PROVIDER_KEY),
        "customers": latest_records(landing["shop_customers"], CUSTOMER_KEY),
    }


def conform_sources(current: dict[str, DataFrame], keep_landed: bool = False) -> DataFrame:
    """Each current order joined within its source to product, provider, customer.

    Orders missing any of the three drop out. The result has one row per
    (source_system, order_id): current states are unique on their keys and the
    joins are on those keys, so the union of the sources needs no extra
    de-duplicating shuffle. Providers join the products, which are far fewer than
    the orders, and the widest rows join last: no text is shuffled with the orders
    but the customer's.
    """
    orders = current["orders"].select(
        *ORDER_KEY,
        "product_id",
        "provider_id",
        "customer_id",
        "order_created_date",
        "order_completion_date",
        "order_status",
        "landed_at",
    )
    products = current["products"].drop("landed_at")
    providers = current["providers"].drop("landed_at")
    customers = current["customers"].drop("landed_at")
    offers = products.join(providers, PROVIDER_KEY, "inner")
    joined = orders.join(customers, CUSTOMER_KEY, "inner").join(offers, PRODUCT_KEY, "inner")
    cols = CONFORMED_COLUMNS + (["landed_at"] if keep_landed else [])
    return joined.select(*cols)


def matched_orders(current: dict[str, DataFrame]) -> DataFrame:
    """The orders of ``conform_sources`` by their source ids, without the records' texts.

    ``complete`` tells whether all natural keys of the order's records are filled. A load
    reads names, addresses and descriptions from the records themselves.
    """
    products = current["products"].select(*PRODUCT_KEY, _complete(PRODUCT_NK).alias("_product"))
    providers = current["providers"].select(*PROVIDER_KEY, _complete(PROVIDER_NK).alias("_provider"))
    offers = products.join(providers, PROVIDER_KEY).select(
        *PRODUCT_KEY, (F.col("_product") & F.col("_provider")).alias("_offer")
    )
    customers = current["customers"].select(*CUSTOMER_KEY, _complete(CUSTOMER_NK).alias("_customer"))
    return current["orders"].join(customers, CUSTOMER_KEY).join(offers, PRODUCT_KEY).select(
        *ORDER_KEY, "product_id", "provider_id", "customer_id", "order_created_date",
        "order_completion_date", "order_status", "landed_at",
        (F.col("_offer") & F.col("_customer")).alias("complete"),
    )


def unmatched_orders(current: dict[str, DataFrame]) -> DataFrame:
    """Current orders that cannot reach the warehouse, with the first reason."""
    o = current["orders"].select(*ORDER_KEY, "product_id", "provider_id", "customer_id")
    p = current["products"].select(*PRODUCT_KEY, *PRODUCT_NK).withColumn("_p", F.lit(True))
    v = current["providers"].select(*PROVIDER_KEY, *PROVIDER_NK).withColumn("_v", F.lit(True))
    c = current["customers"].select(*CUSTOMER_KEY, *CUSTOMER_NK).withColumn("_c", F.lit(True))
    j = o.join(p, PRODUCT_KEY, "left").join(v, PROVIDER_KEY, "left").join(c, CUSTOMER_KEY, "left")

    def any_null(cols):
        out = F.lit(False)
        for col in cols:
            out = out | F.col(col).isNull()
        return out

    reason = (
        F.when(F.col("_p").isNull(), "no product")
        .when(F.col("_v").isNull(), "no provider")
        .when(F.col("_c").isNull(), "no customer")
        .when(any_null(PROVIDER_NK + CUSTOMER_NK + PRODUCT_NK), "incomplete key")
    )
    return j.select(*ORDER_KEY, reason.alias("reason")).where(F.col("reason").isNotNull())


def _complete(cols) -> F.Column:
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


def _micros(col: str) -> F.Column:
    return F.unix_micros(F.col(col).cast("timestamp"))


def dimension_members(
    matched: DataFrame,
    current_rows: DataFrame,
    natural_key: list[str],
    attrs: list[str],
    source_key: list[str],
) -> DataFrame:
    """Members of one dimension with their attributes and latest source landing.

    Members are the distinct complete natural keys of the records that ``matched`` orders name.
    Attributes come from the current source record with that key that landed
    last, ties to the smallest source key; that record's arrival is the latest
    arrival of the key among current records (``max_landed``), which is what
    decides whether a load touches the member.
    """
    candidates = current_rows.where(_complete(natural_key)).select(
        *natural_key, *attrs, *source_key, "landed_at"
    )
    ordered = matched.select(*source_key).distinct()
    members = candidates.join(ordered, source_key, "left_semi").select(*natural_key).distinct()
    chosen = pick_one(
        candidates.join(members, natural_key, "left_semi"),
        natural_key,
        [(-_micros("landed_at")), *[F.col(c) for c in source_key]],
        largest=False,
    )
    return chosen.select(*natural_key, *attrs, F.col("landed_at").alias("max_landed"))


RECORDS = ("products", "providers", "customers")
ID_COLUMNS = {"d_provider": "provider_id", "d_product": "product_id", "d_customer": "customer_id",
              "f_order": "order_id"}


_STATS: dict[str, tuple[dt.datetime | None, dict[str, int]]] = {}


def version_stats(spark: SparkSession, wh: Warehouse) -> tuple[dt.datetime | None, dict[str, int]]:
    """Latest load time over the four tables and each table's largest id, in one job.

    A warehouse version folder is written once and never changed, so its stats
    are computed once per application.
    """
    if wh.root in _STATS:
        return _STATS[wh.root]
    parts = [
        wh.read(spark, t).agg(
            F.lit(t).alias("t"), F.max("load_dttm").alias("m"), F.max(c).alias("top")
        )
        for t, c in ID_COLUMNS.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    rows = union.collect()
    marks = [r.m for r in rows if r.m is not None]
    _STATS[wh.root] = (max(marks) if marks else None), {r.t: (r.top or 0) for r in rows}
    return _STATS[wh.root]


def write_counted(rows: DataFrame, out: Warehouse, table: str) -> tuple[dt.datetime | None, int]:
    """Write one table of a version; returns its latest load time and largest id.

    Both are observed while the rows are written, so the next load needs no job for them.
    """
    seen = Observation()
    rows.observe(
        seen, F.max("load_dttm").alias("mark"), F.max(ID_COLUMNS[table]).alias("top")
    ).write.mode("overwrite").parquet(out.path(table))
    return seen.get.get("mark"), seen.get.get("top") or 0


def _differs(cols) -> F.Column:
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    return out


def merge_with_previous(
    derived: DataFrame,
    previous: DataFrame | None,
    key: list[str],
    id_col: str,
    attrs: list[str],
    run_ts: dt.datetime,
    prev_mark: dt.datetime | None,
    work_path: str,
    top: int = 0,
) -> DataFrame:
    """Carry ids and load times of ``previous`` over to the re-derived rows.

    Rows already present keep their id; their ``load_dttm`` becomes the run time
    if an attribute changed or a source row landed after ``prev_mark``. On a
    first load ids are dense in natural-key order (the rows are written once so
    the range sampling reads the copy, not the derivation). Later loads give new
    rows ``top + 1 + monotonically_increasing_id()``: distinct, above every
    existing id, computed in the same pass that writes the table.
    """
    spark = derived.sparkSession
    run_lit = load_timestamp(run_ts)
    if previous is None:
        fresh = derived.withColumn("load_dttm", run_lit).select(*key, *attrs, "load_dttm")
        fresh.write.mode("overwrite").parquet(f"{work_path}/staged")
        staged = spark.read.parquet(f"{work_path}/staged")
        ids = assign_dense_ids(staged, id_col, key, f"{work_path}/ranged", start=1)
        return ids.select(id_col, *key, *attrs, "load_dttm")
    prev = previous.select(
        F.col(id_col).alias("_prev_id"),
        *key,
        *[F.col(a).alias(f"_prev_{a}") for a in attrs],
        F.col("load_dttm").alias("_prev_load"),
    )
    joined = derived.join(prev, key, "left")
    mark_lit = load_timestamp(prev_mark or EPOCH_MARK)
    touched = F.col("_prev_id").isNull() | _differs(attrs) | (F.col("max_landed") > mark_lit)
    fresh_id = F.lit(top + 1) + F.monotonically_increasing_id()
    return joined.select(
        F.coalesce(F.col("_prev_id"), fresh_id).alias(id_col),
        *key,
        *attrs,
        F.when(touched, run_lit).otherwise(F.col("_prev_load")).alias("load_dttm"),
    )


def source_key_map(
    current_rows: DataFrame, dim: DataFrame, source_key: list[str], natural_key: list[str],
    id_col: str,
) -> DataFrame:
    """Warehouse id of every current source record, found by its natural key.

    The string-keyed join runs at dimension size; order rows then join this map
    on (source_system, id) longs only.
    """
    return current_rows.select(*source_key, *natural_key).join(
        dim.select(F.col(id_col).alias(f"_w_{id_col}"), *natural_key), natural_key
    ).select(*source_key, f"_w_{id_col}")


def build_fact(
    matched: DataFrame,
    current: dict[str, DataFrame],
    d_provider: DataFrame,
    d_product: DataFrame,
    d_customer: DataFrame,
) -> DataFrame:
    """Fact rows by warehouse ids; orders sharing a fact key collapse to one.

    The kept order is the one whose current row landed last, ties to the
    greatest (source_system, order_id). Orders whose natural keys are
    incomplete find no id in the maps and drop out. The ids of product and provider
    are brought together at product size, so the orders are joined twice, not three times.
    """
    products = source_key_map(current["products"], d_product, PRODUCT_KEY, PRODUCT_NK, "product_id")
    providers = source_key_map(current["providers"], d_provider, PROVIDER_KEY, PROVIDER_NK, "provider_id")
    customers = source_key_map(current["customers"], d_customer, CUSTOMER_KEY, CUSTOMER_NK, "customer_id")
    offers = products.join(providers, PROVIDER_KEY)
    mapped = (
        matched.where("complete").join(customers, CUSTOMER_KEY)
        .join(offers, PRODUCT_KEY)
        .select(
            F.col("_w_product_id").alias("product_id"),
            F.col("_w_provider_id").alias("provider_id"),
            F.col("_w_customer_id").alias("customer_id"),
            "order_created_date",
            "order_completion_date",
            "order_status",
            "landed_at",
            "source_system",
            "order_id",
        )
    )
    picked = pick_one(mapped, FACT_KEY, ["landed_at", "source_system", "order_id"], largest=True)
    return picked.select(
        *FACT_KEY,
        "order_completion_date",
        "order_status",
        F.col("landed_at").alias("max_landed"),
    )


def stage_sources(landing: dict[str, DataFrame], out: Warehouse) -> None:
    """Write the current source records and the matched orders of a version.

    Both follow from the landed rows alone, so versions can be staged side by side and ahead
    of their merge. The records are tables, not cached plans: a lost executor costs nothing,
    and small ones are read in few tasks.
    """
    spark = landing["shop_orders"].sparkSession
    current = current_sources(landing)

    def write_records(name: str) -> DataFrame:
        current[name].write.mode("overwrite").parquet(out.path(f"_current_{name}"))
        return out.read(spark, f"_current_{name}")

    with ThreadPoolExecutor(max_workers=3) as pool:
        current.update(zip(RECORDS, pool.map(write_records, RECORDS)))
    matched_orders(current).write.mode("overwrite").parquet(out.path("_matched"))


def load_warehouse(
    landing: dict[str, DataFrame],
    out_root: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    previous: Warehouse | None = None,
) -> Warehouse:
    """Load landed rows into a new warehouse version at ``out_root``.

    ``previous`` is the last written version (never overwritten). Matched
    orders whose natural keys are incomplete are dropped and written to
    ``dropped_orders``; orders missing a source record are reported by
    ``unmatched_orders``. Dimensions are unique on their natural keys and ids by
    construction (one row per grouped key, dense new ids above the old maximum).
    """
    out = Warehouse(out_root)
    stage_sources(landing, out)
    return merge_version(landing["shop_orders"].sparkSession, out, run_ts, previous)


def merge_version(
    spark: SparkSession, out: Warehouse, run_ts: dt.datetime, previous: Warehouse | None = None
) -> Warehouse:
    """Derive the tables of a staged version, with ids and load times of ``previous``."""
    # A load that is repeated after a stop rewrites the version.
    _STATS.pop(out.root, None)
    prev_mark, tops = version_stats(spark, previous) if previous is not None else (None, {})
    current = {name: out.read(spark, f"_current_{name}") for name in RECORDS}
    matched = out.read(spark, "_matched")
    stats: dict[str, tuple[dt.datetime | None, int]] = {}

    specs = [
        ("d_provider", "provider_id", PROVIDER_NK, ["provider_address", "provider_birthday"],
         "shop_providers", "providers", PROVIDER_KEY),
        ("d_product", "product_id", PRODUCT_NK, ["product_type"],
         "shop_products", "products", PRODUCT_KEY),
        ("d_customer", "customer_id", CUSTOMER_NK, ["customer_address", "customer_birthday"],
         "shop_customers", "customers", CUSTOMER_KEY),
    ]

    def load_dimension(spec) -> DataFrame:
        table, id_col, nk, attrs, _, cur_name, skey = spec
        derived = dimension_members(matched, current[cur_name], nk, attrs, skey)
        prev_df = previous.read(spark, table) if previous is not None else None
        merged = merge_with_previous(
            derived, prev_df, nk, id_col, attrs, run_ts, prev_mark, out.path(f"_ids_{table}"),
            top=tops.get(table, 0),
        )
        stats[table] = write_counted(merged, out, table)
        return out.read(spark, table)

    # The three dimensions are independent; their jobs run side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        dims = dict(zip([s[0] for s in specs], pool.map(load_dimension, specs)))

    def write_dropped() -> None:
        matched.where("not complete").select("source_system", "order_id", "landed_at").write.mode(
            "overwrite"
        ).parquet(out.path("dropped_orders"))

    def write_fact() -> None:
        fact = build_fact(matched, current, dims["d_provider"], dims["d_product"], dims["d_customer"])
        prev_fact = previous.read(spark, "f_order") if previous is not None else None
        merged = merge_with_previous(
            fact,
            prev_fact,
            FACT_KEY,
            "order_id",
            ["order_completion_date", "order_status"],
            run_ts,
            prev_mark,
            out.path("_ids_f_order"),
            top=tops.get("f_order", 0),
        )
        stats["f_order"] = write_counted(
            merged.select("order_id", *FACT_KEY, "order_completion_date", "order_status", "load_dttm"),
            out, "f_order",
        )

    with ThreadPoolExecutor(max_workers=2) as pool:
        dropped = pool.submit(write_dropped)
        pool.submit(write_fact).result()
        dropped.result()

    if previous is not None:
        prev_fact = previous.read(spark, "f_order")
        now = out.read(spark, "f_order").select(*FACT_KEY)
        gone = prev_fact.join(now, FACT_KEY, "left_anti").select(
            "customer_id", "order_id", load_timestamp(run_ts).alias("load_dttm")
        )
        earlier = previous.read(spark, "f_order_removed")
        earlier.unionByName(gone).write.mode("overwrite").parquet(out.path("f_order_removed"))
    else:
        spark.createDataFrame([], TABLE_SCHEMAS["f_order_removed"]).write.mode("overwrite").parquet(
            out.path("f_order_removed")
        )
    marks = [mark for mark, _ in stats.values() if mark is not None]
    _STATS[out.root] = (max(marks) if marks else None), {table: top for table, (_, top) in stats.items()}
    return out


def warehouse_summary(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Row count and number of distinct load times of each warehouse table."""
    parts = []
    for table in ("d_provider", "d_product", "d_customer", "f_order"):
        parts.append(
            wh.read(spark, table).agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.countDistinct("load_dttm").alias("load_times"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
