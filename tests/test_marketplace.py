import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rivulet.plans import marketplace, marketplace_sql
from rivulet.plans.warehouse import load_warehouse
from rivulet.session import run_dir
from tests.oracle import mismatches

CASES = [
    (marketplace.current_source_records, marketplace_sql.CURRENT_ORDERS_SQL),
    (marketplace.conform_market_sources, marketplace_sql.CONFORMED_SOURCES_SQL),
    (marketplace.order_status_mix, marketplace_sql.ORDER_STATUS_MIX_SQL),
    (marketplace.unmatched_source_orders, marketplace_sql.UNMATCHED_ORDERS_SQL),
    (marketplace.customer_report_job, marketplace_sql.CUSTOMER_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, data_root, job, sql):
    only_spark, only_sql = mismatches(job(spark, data_root), data_root, sql)
    assert not only_spark and not only_sql


def test_odd_tables_match_sql_statement(spark, odd_root):
    df = marketplace.customer_report_job(spark, odd_root)
    only_spark, only_sql = mismatches(df, odd_root, marketplace_sql.CUSTOMER_REPORT_SQL)
    assert not only_spark and not only_sql


def _landing(spark, orders):
    """Made-up landing rows for one customer of one source (from a worked example)."""
    landed = dt.datetime(2024, 1, 1)
    o = spark.createDataFrame(
        [(i, "s1", pid, vid, 1, c, done, st, at) for i, (c, done, st, pid, vid, at) in enumerate(orders)],
        "order_id long, source_system string, product_id long, provider_id long, customer_id long, "
        "order_created_date date, order_completion_date date, order_status string, landed_at timestamp_ntz")
    p = spark.createDataFrame(
        [(1, "s1", 10, "p1", "d", "books", Decimal("10.00"), landed),
         (2, "s1", 20, "p2", "d", "books", Decimal("15.00"), landed),
         (3, "s1", 20, "p3", "d", "toys", Decimal("5.00"), landed),
         (4, "s1", 10, "p4", "d", "toys", Decimal("7.00"), landed),
         (5, "s1", 20, "p5", "d", "art", Decimal("3.00"), landed)],
        "product_id long, source_system string, provider_id long, product_name string, "
        "product_description string, product_type string, product_price decimal(15,2), landed_at timestamp_ntz")
    v = spark.createDataFrame(
        [(10, "s1", "ten", None, None, "ten@x", landed), (20, "s1", "twenty", None, None, "twenty@x", landed)],
        "provider_id long, source_system string, provider_name string, provider_address string, "
        "provider_birthday date, provider_email string, landed_at timestamp_ntz")
    c = spark.createDataFrame(
        [(1, "s1", "Ann", None, None, "ann@x", landed)],
        "customer_id long, source_system string, customer_name string, customer_address string, "
        "customer_birthday date, customer_email string, landed_at timestamp_ntz")
    return {"shop_orders": o, "shop_products": p, "shop_providers": v, "shop_customers": c}


D = dt.date
T = dt.datetime
GOLDEN = [
    (D(2024, 1, 5), D(2024, 1, 7), "done", 1, 10, T(2024, 1, 8)),
    (D(2024, 1, 10), D(2024, 1, 15), "done", 2, 20, T(2024, 1, 16)),
    (D(2024, 1, 20), None, "created", 3, 20, T(2024, 1, 21)),
    (D(2024, 2, 1), None, "delivery", 4, 10, T(2024, 2, 2)),
    (D(2024, 2, 2), None, "in progress", 5, 20, T(2024, 2, 3)),
]


def test_refresh_resumes_after_a_stop_between_writes(spark, monkeypatch):
    landing = _landing(spark, GOLDEN)
    whole = marketplace.run_monthly_refreshes(spark, landing, run_dir(spark, "refresh_whole"))
    expected = sorted(spark.read.parquet(whole["mart"]).drop("id").collect(), key=repr)
    log = marketplace.load_log(spark, whole["commits"]).orderBy("id").collect()
    write = DataFrameWriter.parquet
    for stop in ("mart-000", "commits", "wh-001/f_order", "mart-001"):
        state_dir = run_dir(spark, "refresh_stopped")

        def stopping(writer, path, *args, **kwargs):
            write(writer, path, *args, **kwargs)
            if path.startswith(state_dir) and path.endswith(stop):
                raise InterruptedError(path)

        monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(InterruptedError):
            marketplace.run_monthly_refreshes(spark, landing, state_dir)
        monkeypatch.undo()
        resumed = marketplace.run_monthly_refreshes(spark, landing, state_dir)
        assert sorted(spark.read.parquet(resumed["mart"]).drop("id").collect(), key=repr) == expected
        assert marketplace.load_log(spark, resumed["commits"]).orderBy("id").collect() == log


def test_rerun_changes_nothing(spark):
    landing = _landing(spark, GOLDEN)
    first = load_warehouse(landing, run_dir(spark, "wh_a"), run_ts=T(2024, 3, 1))
    second = load_warehouse(landing, run_dir(spark, "wh_b"), run_ts=T(2024, 3, 1), previous=first)
    for table in ("d_customer", "d_product", "d_provider", "f_order"):
        a = sorted(spark.read.parquet(first.path(table)).collect(), key=repr)
        b = sorted(spark.read.parquet(second.path(table)).collect(), key=repr)
        assert a == b


def test_changed_customers_after_mark(spark, data_root):
    early = marketplace.changed_customers(spark, data_root, dt.datetime(1900, 1, 1)).count()
    late = marketplace.changed_customers(spark, data_root, dt.datetime(2030, 1, 1)).count()
    assert late == 0 and early > 0


def test_staged_orders_carry_ids_and_no_texts(spark):
    landed = dt.datetime(2024, 1, 1)
    orders = [(D(2024, 1, 2), None, "created", 1, 10, landed), (D(2024, 1, 3), None, "created", 2, 10, landed),
              (D(2024, 1, 4), None, "created", 9, 10, landed)]
    landing = _landing(spark, orders)
    # Product 2 has no description, so its natural key is incomplete; product 9 never landed.
    landing["shop_products"] = landing["shop_products"].where("product_id < 3").withColumn(
        "product_description", F.expr("if(product_id = 2, null, product_description)")).withColumn("provider_id", F.lit(10).cast("long"))
    wh = load_warehouse(landing, run_dir(spark, "staged_test"))
    staged = wh.read(spark, "_matched")
    assert [name for name, kind in staged.dtypes if kind == "string"] == ["source_system", "order_status"]
    assert {(r.order_id, r.complete) for r in staged.collect()} == {(0, True), (1, False)}
    assert [r.order_id for r in wh.read(spark, "dropped_orders").collect()] == [1]
    assert [r.product_name for r in wh.read(spark, "d_product").collect()] == ["p1"]
    assert wh.read(spark, "d_provider").count() == wh.read(spark, "d_customer").count() == wh.read(spark, "f_order").count() == 1
