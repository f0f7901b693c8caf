"""Relational building blocks: current state, pick-one-per-group, dense ids.

All of them are plain DataFrame compositions. Picking one row per group is
written as ``max``/``min`` over a struct, which Spark aggregates partially on
the map side, so a hot key is reduced before it is shuffled instead of being
sorted whole inside one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_one(df: DataFrame, keys, order, largest: bool = True) -> DataFrame:
    """One row per ``keys``: the row greatest (or least) in ``order``.

    ``order`` lists column names or expressions compared left to right; NULLs
    rank lowest. Columns not in ``order`` follow in table order, so the choice
    is total and does not depend on partitioning.
    """
    keys = list(keys)
    named = [c for c in order if isinstance(c, str)]
    fields = [
        (_as_col(c).alias(f"_o{i}") if not isinstance(c, str) else F.col(c))
        for i, c in enumerate(order)
    ]
    rest = [F.col(c) for c in df.columns if c not in keys and c not in named]
    packed = F.struct(*fields, *rest)
    agg = F.max(packed) if largest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_pick"))
    return picked.select(
        *keys, *[F.col("_pick")[c].alias(c) for c in df.columns if c not in keys]
    ).select(*df.columns)


def latest_records(df: DataFrame, keys, time_col: str = "landed_at") -> DataFrame:
    """Current state: per key the row with the greatest ``time_col``.

    Among rows sharing that time, the one greatest by the remaining columns in
    table order wins, NULLs lowest; exact repeats collapse.
    """
    return pick_one(df, keys, [time_col], largest=True)


def top_item(counts: DataFrame, keys, item: str, count_col: str = "n") -> DataFrame:
    """Per ``keys`` the ``item`` with the largest count, ties to the smallest item.

    Works on pre-aggregated counts; ``min(struct(-count, item))`` gives the
    winner in one partial aggregate without a window.
    """
    keys = list(keys)
    best = F.min(F.struct((-F.col(count_col)).alias("neg"), F.col(item).alias("item")))
    return counts.groupBy(*keys).agg(best["item"].alias(item))


def rank_within(df: DataFrame, keys, order, name: str = "rank", dense: bool = False) -> DataFrame:
    """``RANK()`` (or ``DENSE_RANK()``) per group in ``order``; ties share a rank."""
    w = Window.partitionBy(*keys).orderBy(*[_as_col(c) for c in order])
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(name, fn.over(w))


def assign_dense_ids(
    df: DataFrame,
    id_col: str,
    order,
    work_path: str,
    start: int | Column = 1,
    ordered: bool = True,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` with no gaps or repeats.

    Rows are range-partitioned on the order (plus a row tag so that long runs of
    equal keys still spread over many tasks), numbered inside each partition,
    and written to ``work_path``. The written copy pins the sampled range
    boundaries; per-partition counts (one row per partition) then give each
    partition its offset through a broadcast join. No step sorts all rows in a
    single task. ``order`` items are names or sort expressions; NULLs first.

    With ``ordered=False`` the ids are dense and distinct but follow the rows'
    current partitions instead of ``order``: no sampling and no shuffle, for
    callers that only need fresh ids (new members of an existing table).
    """
    spark = df.sparkSession
    sort_exprs = []
    for c in order:
        sort_exprs.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    if ordered:
        arranged = (
            df.withColumn("_tag", F.monotonically_increasing_id())
            .repartitionByRange(*sort_exprs, F.col("_tag"))
            .sortWithinPartitions(*sort_exprs, F.col("_tag"))
        )
    else:
        arranged = df
    ranged = arranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    ranged.write.mode("overwrite").parquet(work_path)
    stored = spark.read.parquet(work_path)
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = stored.groupBy("_part").count()
    offsets = counts.select(
        "_part",
        (
            F.sum("count").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_offset"),
    ).fillna(0, ["_offset"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = stored.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (start_col + F.col("_offset") + local).cast("long")
    )
    return numbered.select(id_col, *[c for c in df.columns if c != id_col])


def null_safe_key_join(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; right key columns dropped."""
    r = right
    renamed = {}
    for k in keys:
        renamed[k] = f"_r_{k}"
        r = r.withColumnRenamed(k, renamed[k])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out.drop(*renamed.values())
