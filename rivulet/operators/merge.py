"""Merges and change application as pure functions from (base, batches) to the
next base. Parquet tables take no MERGE or UPDATE, so each operator returns the
new table and the caller writes it to a new location.

The ``*_history`` forms apply any number of batches at once. Applying batches
one at a time in batch order and applying them together give the same table,
because every rule only depends on, per key, which batches delivered it and in
what order; that is computed with per-key aggregates instead of a loop of one
merge per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.relational import null_safe_key_join, pick_one


def midnight(date_col) -> F.Column:
    """A batch date as its run time: the date at midnight, without time zone."""
    return F.col(date_col).cast("timestamp_ntz") if isinstance(date_col, str) else date_col.cast(
        "timestamp_ntz"
    )


def upsert(target: DataFrame, source: DataFrame, keys, run_ts_col: F.Column) -> DataFrame:
    """Type-1 merge of one batch: matched rows take every source attribute,
    NULLs included, and the run time; unmatched source rows are inserted;
    target-only rows stay. ``source`` must be unique on ``keys``."""
    keys = list(keys)
    src = source.withColumn("updated_at", run_ts_col)
    if "status" in target.columns:
        src = src.withColumn("status", F.lit("a"))
    kept = target.join(src.select(*keys), keys, "left_anti")
    return kept.unionByName(src.select(*target.columns))


def type1_history(rows: DataFrame, keys, attrs, batch_col: str = "batch_date") -> DataFrame:
    """Type-1 upsert of every batch in ``batch_col`` order, in one pass.

    Per key the latest batch wins; inside it the row greatest in ``attrs``
    (NULLs lowest). ``updated_at`` is that batch's date at midnight. ``rows`` may
    also hold an existing base with ``updated_at`` in place of ``batch_col``;
    then the result is that base with the new batches applied.
    """
    keys = list(keys)
    attrs = list(attrs)
    src = rows.select(*keys, *attrs, midnight(batch_col).alias("updated_at"))
    best = pick_one(src, keys, ["updated_at", *attrs], largest=True)
    return best.withColumn("status", F.lit("a"))


def versioned_history(
    rows: DataFrame, keys, batch_col: str = "batch_date"
) -> DataFrame:
    """Retire-and-append over all batches: every row kept once; per key the rows
    of the last delivering batch are active ('a'), earlier rows retired ('D'),
    all stamped with that last batch's run time."""
    keys = list(keys)
    last = rows.groupBy(*keys).agg(F.max(batch_col).alias("_last"))
    joined = null_safe_key_join(rows, last, keys, "inner")
    return joined.select(
        *[c for c in rows.columns if c != batch_col],
        midnight("_last").alias("updated_at"),
        F.when(F.col(batch_col) == F.col("_last"), "a").otherwise("D").alias("status"),
    )


def tombstone_history(rows: DataFrame, keys, batch_col: str = "batch_date") -> DataFrame:
    """Retire-or-insert over all batches: a key keeps the rows of its first
    delivering batch; they are retired ('D', stamped with the last re-send) if
    a later batch delivered the key, else active with the first batch's time."""
    keys = list(keys)
    span = rows.groupBy(*keys).agg(
        F.min(batch_col).alias("_first"), F.max(batch_col).alias("_last")
    )
    joined = null_safe_key_join(rows, span, keys, "inner").where(
        F.col(batch_col) == F.col("_first")
    )
    resent = F.col("_last") > F.col("_first")
    return joined.select(
        *[c for c in rows.columns if c != batch_col],
        F.when(resent, midnight("_last")).otherwise(midnight("_first")).alias("updated_at"),
        F.when(resent, "D").otherwise("a").alias("status"),
    )


def retire_and_append(
    base: DataFrame, batch: DataFrame, keys, run_ts_col: F.Column, stamp_retired: bool = True
) -> DataFrame:
    """One batch of a versioned load: base rows whose key is in the batch become
    'D' (restamped unless ``stamp_retired`` is False and they were already
    retired); every batch row is appended as 'a'."""
    keys = list(keys)
    hit = batch.select(*keys).distinct().withColumn("_hit", F.lit(True))
    marked = null_safe_key_join(base, hit, keys, "left")
    is_hit = F.col("_hit").isNotNull()
    restamp = is_hit if stamp_retired else (is_hit & (F.col("status") == "a"))
    updated = marked.select(
        *[c for c in base.columns if c not in ("updated_at", "status")],
        F.when(restamp, run_ts_col).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(is_hit, F.lit("D")).otherwise(F.col("status")).alias("status"),
    )
    appended = batch.withColumn("updated_at", run_ts_col).withColumn("status", F.lit("a"))
    return updated.unionByName(appended.select(*updated.columns))


def update_from(target: DataFrame, updates: DataFrame, keys, cols, stamp: str | None = None) -> DataFrame:
    """Overwrite ``cols`` (and ``stamp``) of matching target rows from
    ``updates``, NULLs included; insert nothing. ``updates`` is unique on keys."""
    keys = list(keys)
    cols = list(cols) + ([stamp] if stamp else [])
    upd = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in cols]).withColumn(
        "_matched", F.lit(True)
    )
    j = target.join(upd, keys, "left")
    out = []
    for c in target.columns:
        if c in cols:
            out.append(F.when(F.col("_matched"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)
