import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rivulet.operators.merge import (
    retire_and_append, tombstone_history, update_from, upsert, versioned_history,
)
from rivulet.plans import bank, bank_sql
from rivulet.sources.landing import read_table
from tests.oracle import mismatches

CASES = [
    (bank.bank_feed_key_violations, bank_sql.KEY_VIOLATIONS_SQL, ()),
    (bank.bank_feed_missing_values, bank_sql.MISSING_VALUES_SQL, ()),
    (bank.bank_orphan_references, bank_sql.ORPHAN_REFERENCES_SQL, ()),
    (bank.bank_feed_length_violations, bank_sql.LENGTH_VIOLATIONS_SQL, ()),
    (bank.bank_feed_quarantine, bank_sql.QUARANTINE_SQL, ()),
    (bank.new_staged_rows, bank_sql.NEW_STAGED_ROWS_SQL, ()),
    (bank.upsert_bank_clients, bank_sql.UPSERT_CLIENTS_SQL, ()),
    (bank.upsert_securities, bank_sql.UPSERT_SECURITIES_SQL, ()),
    (bank.apply_column_updates, bank_sql.APPLY_COLUMN_UPDATES_SQL, ()),
    (bank.trades_assign_ids, bank_sql.TRADES_ASSIGN_IDS_SQL, ()),
    (bank.evolve_trades_schema, bank_sql.EVOLVE_TRADES_SQL, ()),
    (bank.transfer_history_load, bank_sql.TRANSFER_HISTORY_SQL, ("bank_transaction_id",)),
    (bank.write_transfer_history_bucketed, bank_sql.TRANSFER_HISTORY_SQL, ()),
    (bank.transfer_tombstone_load, bank_sql.TRANSFER_TOMBSTONE_SQL, ()),
    (bank.client_transfer_lookup, bank_sql.CLIENT_TRANSFERS_SQL, ()),
    (bank.stage_bank_feeds, bank_sql.STAGE_TRADES_SQL, ("security_transaction_id",)),
    (bank.trade_tombstone_load, bank_sql.TRADE_TOMBSTONE_SQL, ()),
    (bank.client_positions, bank_sql.CLIENT_POSITIONS_SQL, ()),
]


@pytest.mark.parametrize("job,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, data_root, job, sql, drop):
    only_spark, only_sql = mismatches(job(spark, data_root), data_root, sql, drop)
    assert not only_spark and not only_sql


ODD_CASES = CASES[:9] + CASES[-2:]


@pytest.mark.parametrize("job,sql,drop", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_tables_match_sql_statement(spark, odd_root, job, sql, drop):
    only_spark, only_sql = mismatches(job(spark, odd_root), odd_root, sql, drop)
    assert not only_spark and not only_sql


def test_ids_dense_and_unique(spark, data_root):
    ids = bank.trades_assign_ids(spark, data_root).select("security_transaction_id")
    n = ids.count()
    agg = ids.agg(F.min("security_transaction_id"), F.max("security_transaction_id"),
                  F.countDistinct("security_transaction_id")).first()
    assert tuple(agg) == (1, n, n)


def test_uuid_stable_and_distinct(spark, data_root):
    df = bank.transfers_assign_uuid(spark, data_root)
    first = sorted(df.collect(), key=repr)
    assert first == sorted(df.collect(), key=repr)
    ids = [r.bank_transaction_id for r in first]
    assert len(set(ids)) == len(ids) and all(len(i) == 36 and i[14] == "4" for i in ids)


def test_redelimit_round_trip(spark, data_root):
    back = bank.redelimit_client_feed(spark, data_root)
    src = bank.feed(spark, data_root, "clients")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, src.select(*back.columns).collect()))


def _kv(spark, rows):
    return spark.createDataFrame(rows, "k long, v string, updated_at timestamp_ntz, status string")


OLD = dt.datetime(2024, 1, 1)


def test_golden_merges(spark):
    RUN = F.lit(dt.datetime(2024, 1, 2)).cast("timestamp_ntz")
    target = _kv(spark, [(1, "A", OLD, "a"), (2, "B", OLD, "a")])
    source = spark.createDataFrame([(2, None), (3, "C")], "k long, v string")
    m1 = {(r.k, r.v, r.status) for r in upsert(target, source, ["k"], RUN).collect()}
    assert m1 == {(1, "A", "a"), (2, None, "a"), (3, "C", "a")}
    m5 = sorted((r.k, r.v or "", r.status) for r in retire_and_append(target, source, ["k"], RUN).collect())
    assert m5 == [(1, "A", "a"), (2, "", "a"), (2, "B", "D"), (3, "C", "a")]
    m7 = {(r.k, r.v) for r in update_from(target, source, ["k"], ["v"]).collect()}
    assert m7 == {(1, "A"), (2, None)}


def _random_batches(spark, seed):
    """Made-up client batches with re-sends, exact repeats and NULL attributes."""
    import random
    rnd = random.Random(seed)
    rows = []
    for day in range(1, 9):
        for _ in range(rnd.randint(1, 6)):
            cid = rnd.randint(1, 4)
            rows.append((cid, rnd.choice(["n1", "n2", None]), rnd.choice(["e", None]), rnd.choice(["p1", "p2"]),
                         rnd.choice(["a", None]), dt.date(2024, 1, day)))
            if rnd.random() < 0.2:
                rows.append(rows[-1])
    return rows


def _replay_dedup(rows):
    """Update-then-insert-distinct applied one batch at a time (brute force)."""
    base = []
    for day in sorted({r[5] for r in rows}):
        batch = [r[:5] for r in rows if r[5] == day]
        distinct = sorted(set(batch), key=lambda r: tuple((x is not None, x) for x in r))
        ts = dt.datetime.combine(day, dt.time())
        by_client = {}
        for r in distinct:
            by_client[r[0]] = r  # the last in sort order is the greatest
        base = [(by_client[b[0][0]], ts) if b[0][0] in by_client else b for b in base]
        present = {b[0] for b in base}
        for r in distinct:
            if r not in present:
                base.append((r, ts))
                present.add(r)
    return sorted((r + (ts,) for r, ts in base), key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_dedup_upsert_equals_replay(spark, seed):
    rows = _random_batches(spark, seed)
    df = spark.createDataFrame(rows, bank.CLIENT_FEED_SCHEMA)
    got = sorted((tuple(r) for r in bank.upsert_dedup_history(df).collect()), key=repr)
    assert got == _replay_dedup(rows)


def _replay_versioned(rows, tombstone=False):
    base = []
    for day in sorted({r[-1] for r in rows}):
        ts = dt.datetime.combine(day, dt.time())
        batch = [r[:-1] for r in rows if r[-1] == day]
        keys = {r[0] for r in batch}
        seen = {b[0][0] for b in base}
        base = [(b[0], ts, "D") if b[0][0] in keys else b for b in base]
        for r in batch:
            if not tombstone or r[0] not in seen:
                base.append((r, ts, "a"))
    return sorted(((*r, ts, s) for r, ts, s in base), key=repr)


@pytest.mark.parametrize("seed", [5, 6])
def test_histories_equal_replay(spark, seed):
    import random
    rnd = random.Random(seed)
    rows = [(rnd.randint(1, 5), rnd.choice(["x", "y", None]), dt.date(2024, 1, rnd.randint(1, 6)))
            for _ in range(30)]
    df = spark.createDataFrame(rows, "k long, v string, batch_date date")
    got = sorted((tuple(r) for r in versioned_history(df, ["k"]).collect()), key=repr)
    assert got == _replay_versioned(rows)
    got = sorted((tuple(r) for r in tombstone_history(df, ["k"]).collect()), key=repr)
    assert got == _replay_versioned(rows, tombstone=True)
