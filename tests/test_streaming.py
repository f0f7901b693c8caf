import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from rivulet.operators.merge import versioned_history
from rivulet.plans.bank import FEEDS, TRANSFER_COLS
from rivulet.session import run_dir
from rivulet.streaming.loads import TRANSFER_SCHEMA, customer_report_stream, transfer_stream_load
from tests.test_marketplace import GOLDEN, _landing


def _transfers(seed, days):
    """Made-up transfer rows with re-sends across days and exact repeats."""
    rnd = random.Random(seed)
    rows = []
    for day in days:
        for _ in range(5):
            cid, tid = rnd.randint(1, 3), rnd.randint(1, 4)
            rows.append((cid, tid, dt.datetime(2024, 1, 1, 9, tid), "pay", "acc", "RUB",
                         None, dt.date(2024, 1, day)))
            if rnd.random() < 0.2:
                rows.append(rows[-1])
    return rows


def _land(spark, rows, path):
    df = spark.createDataFrame(rows, TRANSFER_SCHEMA)
    df.repartition("batch_date").write.mode("append").partitionBy("batch_date").parquet(path)


def test_stream_restart_equals_batch(spark):
    folder = run_dir(spark, "stream_test")
    landing, state = f"{folder}/landing", f"{folder}/state"
    first, second = _transfers(1, [1, 2, 3]), _transfers(2, [4, 5, 6])
    _land(spark, first, landing)
    transfer_stream_load(spark, landing, state, files_per_batch=1)
    _land(spark, second, landing)
    transfer_stream_load(spark, landing, state, files_per_batch=2)
    got = transfer_stream_load(spark, landing, state)
    expected = versioned_history(spark.createDataFrame(first + second, TRANSFER_SCHEMA),
                                 FEEDS["transfers"]["key"]).select(*TRANSFER_COLS, "updated_at", "status")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_report_stream_takes_late_and_unmatched_orders(spark):
    # Made-up arrivals: first an order without a product, then February, then a late file of January.
    folder = run_dir(spark, "report_stream_test")
    landing = _landing(spark, GOLDEN)
    orders = landing.pop("shop_orders")
    unknown = orders.where("order_id = 0").selectExpr(
        "99L as order_id", "source_system", "999L as product_id", *orders.columns[3:]
    )

    def arrive(rows):
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        return customer_report_stream(spark, f"{folder}/landing", landing, f"{folder}/state").collect()

    assert arrive(unknown) == []
    assert [r.report_period for r in arrive(orders.where("order_id >= 3"))] == ["2024-02"]
    months = {r.report_period: r for r in arrive(orders.where("order_id < 3"))}
    assert months["2024-01"].customer_money == Decimal("30.00") and months["2024-02"].count_order == 2
