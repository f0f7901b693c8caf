"""Feature preparation: encoding, seeded splits and folds, weights, scaling,
histograms, correlations and oversampling.

Splits rank rows by a seeded hash of their id. Ranks inside a class come from
one global dense numbering ordered by (class, hash, id) minus the class's first
position, so no window holds a whole class in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.columns import seeded_hash
from rivulet.operators.relational import assign_dense_ids

# Rows of a block whose distances to another block are held at once.
STRIP_ROWS = 500


def one_hot_levels(df: DataFrame, cols: list[str]) -> dict[str, list]:
    """Distinct non-NULL values of each categorical column, ascending, in one job.

    Like MLlib's ``StringIndexer`` this gathers the (small) sets of levels to the
    driver; numbers sort numerically and text by code point.
    """
    row = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cols]).first()
    return {c: list(row[c]) for c in cols}


def indicator_columns(col: str, levels: list) -> list[tuple[str, Column]]:
    """One 1.0/0.0 indicator per level, named ``col=level``."""
    return [(f"{col}={v}", (F.col(col) == F.lit(v)).cast("double")) for v in levels]


def within_class_rank(
    df: DataFrame, class_col: str, id_col: str, seed: int, work_path: str
) -> DataFrame:
    """Add ``h`` (seeded hash of the id) and ``rank`` 0, 1, ... by (h, id) inside
    each class, plus ``class_rows``."""
    hashed = df.withColumn("h", seeded_hash(seed, F.col(id_col)))
    order = [class_col, "h", id_col] if class_col else ["h", id_col]
    numbered = assign_dense_ids(hashed, "_pos", order, work_path, start=0)
    if not class_col:
        n = numbered.count()
        return numbered.withColumnRenamed("_pos", "rank").withColumn("class_rows", F.lit(n))
    bounds = numbered.groupBy(class_col).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("class_rows")
    )
    return (
        numbered.join(F.broadcast(bounds), class_col)
        .withColumn("rank", F.col("_pos") - F.col("_first"))
        .drop("_pos", "_first")
    )


def seeded_split(
    df: DataFrame, id_col: str, work_path: str, test_share: float = 0.2, seed: int = 42,
    class_col: str | None = None,
) -> DataFrame:
    """'test' for the ceil(share * n) rows smallest in (h, id), per class when
    ``class_col`` is given; 'train' for the rest."""
    ranked = within_class_rank(df, class_col, id_col, seed, work_path)
    cut = F.ceil(F.lit(test_share) * F.col("class_rows"))
    return ranked.withColumn("split", F.when(F.col("rank") < cut, "test").otherwise("train"))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights n / (k * n_c) per class; classes are few, so the table
    is small and safe to broadcast into the rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.agg(F.sum("rows").alias("n"), F.count(F.lit(1)).alias("k"))
    return counts.crossJoin(totals).select(
        label, "rows", (F.col("n") / (F.col("k") * F.col("rows"))).alias("weight")
    )


def min_max_bounds(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row with ``lo_<c>`` and ``hi_<c>`` of every column."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"lo_{c}"), F.max(c).cast("double").alias(f"hi_{c}")]
    return df.agg(*aggs)


def min_max_scaled(col: str) -> Column:
    """(x - lo) / (hi - lo), or 0 for a constant column; needs the bounds row joined."""
    lo, hi = F.col(f"lo_{col}"), F.col(f"hi_{col}")
    return F.when(hi == lo, F.lit(0.0)).otherwise((F.col(col).cast("double") - lo) / (hi - lo))


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 1..bins of x over [lo, hi]; the last bin is closed; a zero range is bin 1."""
    raw = F.floor((x.cast("double") - lo) / (hi - lo) * F.lit(bins)) + F.lit(1)
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")


def pairwise_correlation(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sample Pearson correlation and complete-pair count of every ordered pair.

    Each row emits one entry per unordered column pair where both values are
    present; ``covar_samp`` and ``stddev_samp`` per pair then aggregate with a
    map-side combine, so only one small partial result per pair and task is
    shuffled. A constant column or fewer than two rows give NULL.
    """
    entries = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            entries.append(
                F.when(
                    F.col(a).isNotNull() & F.col(b).isNotNull(),
                    F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                             F.col(a).cast("double").alias("xa"), F.col(b).cast("double").alias("xb")),
                )
            )
    pairs = df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    agg = pairs.groupBy(F.col("e.i").alias("i"), F.col("e.j").alias("j")).agg(
        F.covar_samp("e.xa", "e.xb").alias("cov"),
        F.stddev_samp("e.xa").alias("sa"),
        F.stddev_samp("e.xb").alias("sb"),
        F.count(F.lit(1)).alias("pairs"),
    )
    names = F.array(*[F.lit(c) for c in cols])
    denom = F.col("sa") * F.col("sb")
    corr = F.when(denom > 0, F.try_divide(F.col("cov"), denom))
    one = agg.select(F.element_at(names, F.col("i") + 1).alias("col_a"),
                     F.element_at(names, F.col("j") + 1).alias("col_b"), corr.alias("correlation"), "pairs")
    other = one.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "correlation", "pairs")
    pairs_all = one.unionByName(other)
    complete = F.broadcast(
        df.sparkSession.createDataFrame([(a, b) for a in cols for b in cols], "col_a string, col_b string")
    )
    return complete.join(pairs_all, ["col_a", "col_b"], "left").fillna(0, ["pairs"])


def _packed(rows: DataFrame, keys: list[str], prefix: str = "") -> DataFrame:
    """One row per block of ``rows`` (keys, _id, _v): its ids, and its vectors end to end."""
    members = rows.groupBy(*keys).agg(F.collect_list(F.struct("_id", "_v")).alias("_members"))
    return members.select(*keys, F.col("_members._id").alias(f"{prefix}ids"),
                          F.flatten("_members._v").alias(f"{prefix}vectors"))


def _nearest(pairs: DataFrame, id_col: str, k: int) -> DataFrame:
    """Per id the vectors of its ``k`` nearest ids over all ``pairs`` of blocks, ties by id.

    ``pairs`` has ids and vectors, other_ids and other_vectors. While pairs with the same ids
    follow each other, their best are kept in memory and handed on once.
    """

    def block(batch: pa.RecordBatch, row: int, prefix: str) -> tuple[np.ndarray, np.ndarray]:
        names = np.array(batch.column(f"{prefix}ids")[row].values.to_pylist(), dtype=str)
        flat = batch.column(f"{prefix}vectors")[row].values.to_numpy(zero_copy_only=False)
        return names, flat.reshape(len(names), -1)

    def rows_of(names: np.ndarray, best: tuple) -> pa.RecordBatch:
        row, dist, others, vectors = best
        ends = np.arange(len(row) + 1, dtype=np.int32) * vectors.shape[1]
        return pa.RecordBatch.from_arrays(
            [pa.array(names[row]), pa.array(dist), pa.array(others),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(vectors.ravel()))], ["_id", "_d", "_nb", "_nv"])

    def nearer(x: np.ndarray, names: np.ndarray, y: np.ndarray, others: np.ndarray, best: tuple | None) -> tuple:
        limit = np.full(len(x), np.inf)
        if best is not None:
            full = np.flatnonzero(np.bincount(best[0], minlength=len(x)) == k)
            limit[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
        _, same = np.unique(np.concatenate([names, others]), return_inverse=True)
        found = []
        for first in range(0, len(x), STRIP_ROWS):
            part = slice(first, first + STRIP_ROWS)
            dist = np.maximum((x[part] ** 2).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2.0 * x[part] @ y.T, 0)
            dist[same[: len(x)][part, None] == same[None, len(x):]] = np.inf
            most = limit[part]
            if len(y) > k and np.isinf(most).any():
                most = np.minimum(most, np.partition(dist, k - 1, axis=1)[:, k - 1])
            row, at = np.nonzero((dist <= most[:, None]) & np.isfinite(dist))
            found.append((row + first, dist[row, at], at))
        row, dist, at = (np.concatenate(columns) for columns in zip(*found))
        merged = [row, dist, others[at]]
        source = at
        if best is not None:
            merged = [np.concatenate(both) for both in zip(best[:3], merged)]
            source = np.concatenate([-1 - np.arange(len(best[0])), at])
        order = np.lexsort((merged[2], merged[1], merged[0]))
        row = merged[0][order]
        order = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
        source, vectors = source[order], np.empty((len(order), x.shape[1]))
        vectors[source >= 0] = y[source[source >= 0]]
        if best is not None:
            vectors[source < 0] = best[3][-1 - source[source < 0]]
        return *(column[order] for column in merged), vectors

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, best = np.array([], dtype=str), None
        for batch in batches:
            for i in range(batch.num_rows):
                ids, x = block(batch, i, "")
                if not np.array_equal(ids, names):
                    if best is not None:
                        yield rows_of(names, best)
                    names, best = ids, None
                others, y = block(batch, i, "other_")
                best = nearer(x, names, y, others, best)
        if best is not None:
            yield rows_of(names, best)

    found = pairs.select("ids", "vectors", "other_ids", "other_vectors").mapInArrow(
        search, "_id string, _d double, _nb string, _nv array<double>"
    )
    best = found.groupBy(F.col("_id").alias(id_col)).agg(
        F.array_sort(F.collect_list(F.struct("_d", "_nb", "_nv"))).alias("_best"))
    # Blocks of several hash tables may find a neighbour more than once.
    once = F.filter("_best", lambda n, i: F.array_position(F.col("_best._nb"), n["_nb"]) == i + 1)
    return best.select(id_col, F.transform(F.slice(once, 1, k), lambda n: n["_nv"]).alias("neighbours"))


def exact_neighbours(
    df: DataFrame, class_col: str, id_col: str, vec_col: str, k: int, block_rows: int = 4000,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Per row the features of its ``k`` nearest same-class rows (Euclidean), ties by id.

    A class is cut into blocks of about ``block_rows`` rows, and each pair of its blocks is
    compared on its own, so a task holds two blocks at a time. ``wanted`` (class) names the
    classes to search, by default all. ``k`` is lowered where a class has fewer rows.
    """
    rows = df.select(class_col, F.col(id_col).cast("string").alias("_id"), F.col(vec_col).alias("_v"))
    if wanted is not None:
        rows = rows.join(F.broadcast(wanted), class_col, "left_semi")
    sizes = rows.groupBy(class_col).agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("_blocks"))
    total = sizes.agg(F.sum("_blocks")).first()[0] or 1
    cut = rows.join(F.broadcast(sizes), class_col).withColumn("_block", F.pmod(F.xxhash64("_id"), F.col("_blocks")))
    keys = [class_col, "_blocks", "_block"]
    # Every block meets the others of its class under its own key, so tasks share out the blocks.
    other = _packed(cut, keys, "other_").withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).repartition(2 * total, *keys)
    # Sizes of packed rows are underestimated: neither side may be taken for a small table.
    met = _packed(cut, keys).repartition(2 * total, *keys).hint("merge").join(other, keys)
    return _nearest(met, id_col, k)


def lsh_neighbours(
    df: DataFrame, class_col: str, id_col: str, vec_col: str, k: int, seed: int,
    bucket_length: float = 1.0, tables: int = 4, block_rows: int = 2000, wanted: DataFrame | None = None,
) -> DataFrame:
    """Approximate same-class neighbours from random-projection LSH buckets.

    Rows are compared inside the buckets of each hash table. A bucket of more than
    ``block_rows`` rows is cut: first by the hashes of all tables, which keeps rows that are
    close together, then by id. So the work grows with the rows, not with their square.
    """
    from pyspark.ml.feature import BucketedRandomProjectionLSH
    from pyspark.ml.functions import array_to_vector

    if wanted is not None:
        df = df.join(F.broadcast(wanted), class_col, "left_semi")
    vec = df.select(class_col, F.col(id_col).cast("string").alias("_id"), F.col(vec_col).alias("_v"),
                    array_to_vector(vec_col).alias("_vector"))
    model = BucketedRandomProjectionLSH(
        inputCol="_vector", outputCol="_h", bucketLength=bucket_length, numHashTables=tables, seed=seed
    ).fit(vec)
    cut = model.transform(vec).select(
        class_col, "_id", "_v", F.xxhash64(F.col("_h").cast("string")).alias("_cell"),
        F.posexplode("_h").alias("_table", "_hash"),
    ).withColumn("_bucket", F.col("_hash").cast("string")).drop("_hash")
    keys = [class_col, "_table", "_bucket"]
    for part, value in (("_near", F.col("_cell")), ("_rest", F.xxhash64("_id"))):
        sizes = cut.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("_blocks"))
        cut = cut.join(F.broadcast(sizes), keys).withColumn(part, F.pmod(value, F.col("_blocks"))).drop("_blocks")
        keys = [*keys, part]
    blocks = _packed(cut, keys)
    return _nearest(blocks.withColumns({"other_ids": F.col("ids"), "other_vectors": F.col("vectors")}), id_col, k)


def smote(
    rows: DataFrame, class_col: str, id_col: str, vec_col: str, work_path: str,
    k: int = 5, seed: int = 42, approximate: bool = False,
) -> DataFrame:
    """Grow every class to the largest class's size with points x + u (y - x).

    x runs over the class's real rows in seeded order, round-robin, so every
    task creates its own rows with ``explode(sequence)``; y is one of x's k
    nearest same-class rows and u is uniform in [0, 1), both from seeded hashes.
    Classes of one row are copied. Output: id, class, synthetic, features.
    """
    ranked = within_class_rank(rows, class_col, id_col, seed, work_path)
    sizes = ranked.groupBy(class_col).agg(F.count(F.lit(1)).alias("n_c"))
    largest = sizes.agg(F.max("n_c")).first()[0]
    # The largest class gets no synthetic rows, so nobody asks for its neighbours.
    growing = sizes.where(F.col("n_c") < largest).select(class_col)
    if approximate:
        nbrs = lsh_neighbours(rows, class_col, id_col, vec_col, k, seed, wanted=growing)
    else:
        nbrs = exact_neighbours(rows, class_col, id_col, vec_col, k, wanted=growing)
    real = rows.select(
        F.col(id_col).cast("string").alias(id_col), class_col, F.lit(False).alias("synthetic"), vec_col
    )
    need = F.lit(largest) - F.col("n_c")
    per_row = F.floor(need / F.col("n_c")) + F.when(
        F.col("rank") < need % F.col("n_c"), F.lit(1)
    ).otherwise(F.lit(0))
    base = (
        ranked.join(F.broadcast(sizes), class_col)
        .withColumn("_copies", per_row.cast("int"))
        .where(F.col("_copies") > 0)
        .withColumn(id_col, F.col(id_col).cast("string"))
        .join(nbrs, id_col, "left")
    )
    copies = base.select(
        id_col, class_col, vec_col, "neighbours",
        F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"),
    )
    key = F.concat_ws(":", F.col(id_col), F.col("_copy").cast("string"))
    pick_hash = seeded_hash(seed, key)
    u = seeded_hash(seed + 1, key).cast("double") / F.lit(float(2 ** 32))
    n_nb = F.size("neighbours")
    chosen = F.when(n_nb > 0, F.element_at("neighbours", (pick_hash % n_nb + 1).cast("int")))
    synth = copies.select(
        F.concat(F.col(id_col), F.lit("#"), F.col("_copy").cast("string")).alias(id_col),
        class_col,
        F.lit(True).alias("synthetic"),
        F.when(chosen.isNull(), F.col(vec_col))
        .otherwise(F.zip_with(vec_col, chosen, lambda a, b: a + u * (b - a)))
        .alias(vec_col),
    )
    return real.unionByName(synth)
