"""Near-duplicate documents by improved consistent weighted sampling.

A text is a weighted set of five-word shingles: occurrences times inverse document
frequency. A weighted sample of two texts is equal with the probability of their weighted
Jaccard similarity. Samples are banded into keys; texts that share a key are compared
exactly, and texts of at least the wanted similarity are linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import components
from rivulet.llm.words import hash_words, mix, small_batches, split_words, windows
from rivulet.session import run_dir
from rivulet.sources.landing import read_table

SHINGLE = 5
BANDS, ROWS = 12, 3
BUCKET_BITS = 18
#: Sample bits in which two texts of similarity 0.8 differ more often once in some ten thousand.
SKETCH_GAP = 11
PARITY_WORDS = 32
SAMPLE_BYTES = 1 << 20
MAP_BITS = 25
#: Members of a key that one task compares with all others of the key.
BLOCK = 1_000


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, hash and occurrences of each text's distinct shingles, ordered by owner.

    A text of fewer than ``SHINGLE`` words is one shingle; one without words has none.
    """
    words = split_words(texts)
    hashes = hash_words(words)
    value, at = windows(words, hashes, SHINGLE)
    owner = words.owner[at]
    short = np.flatnonzero((words.count > 0) & (words.count < SHINGLE))
    whole = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE - 1):
        has = words.count[short] > k
        whole[has] = mix(whole[has] + hashes[words.first[short[has]] + k] + np.uint64(1))
    owner, value = np.concatenate([owner, short]), np.concatenate([value, whole])
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(fresh)
    return owner[first], value[first], np.diff(np.append(first, len(value)))


def bucket(value: np.ndarray) -> np.ndarray:
    return (value >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """ln(1 + N / (N + documents with the shingle)) by hash bucket, from all N documents.

    Smoothed this far, a shingle of a large group of copies weighs nearly as much as one
    that a single copy has changed, while boilerplate of most documents counts for less.
    It also makes a fixed number of buckets enough at any size: what other shingles add to
    a bucket is a small, constant share of N.
    """
    size = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(size, np.int64), 0
        for batch in small_batches(batches, "text"):
            _, value, _ = shingles(batch.column("text"))
            found += np.bincount(bucket(value), minlength=size)
            rows += batch.num_rows
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1), pa.int32()), pa.array(np.append(found[used], rows))], ["bucket", "n"]
        )

    counts = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    at, n = counts.column("bucket").to_numpy(), counts.column("n").to_numpy()
    rows = max(1, int(n[at < 0].sum()))
    frequency = np.zeros(size)
    frequency[at[at >= 0]] = n[at >= 0]
    return np.log1p(rows / (frequency + rows)).astype(np.float32)


def _gamma_quantiles() -> np.ndarray:
    """65,536 evenly spread quantiles of the Gamma(2, 1) distribution."""
    x = np.geomspace(1e-4, 40, 1 << 16)
    return np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + x) * np.exp(-x), x)


def samples(owner: np.ndarray, value: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """``BANDS`` x ``ROWS`` consistent weighted samples of each text; 0 for texts without shingles."""
    out = np.zeros((texts, BANDS * ROWS), np.uint64)
    if not len(value):
        return out
    gamma = _gamma_quantiles()
    log_gamma, log_weight = np.log(gamma), np.log(weight)
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    size = np.diff(np.append(first, len(owner)))
    low = np.uint64(0xFFFF)
    for k in range(BANDS * ROWS):
        drawn = mix(value + np.uint64((k + 1) * 0x632BE59BD9B4E019 & (1 << 64) - 1))
        rate = gamma[drawn & low]
        shift = (drawn >> np.uint64(32) & low) / 65536
        level = np.floor(log_weight / rate + shift)
        order = log_gamma[drawn >> np.uint64(16) & low] - rate * (level - shift + 1)
        least = np.flatnonzero(order == np.repeat(np.minimum.reduceat(order, first), size))
        text, at = np.unique(owner[least], return_index=True)
        chosen = least[at]
        out[text, k] = mix(drawn[chosen] + level[chosen].astype(np.int64).view(np.uint64))
    return out


def parities(owner: np.ndarray, value: np.ndarray, times: np.ndarray, texts: int) -> np.ndarray:
    """``PARITY_WORDS`` x 64 bits a text: whether a hash cell holds an odd number of its shingles.

    What two texts share cancels out, so the bits that differ tell how many shingles do.
    """
    cells = PARITY_WORDS * 64
    first = np.repeat(np.cumsum(times) - times, times)
    drawn = mix(np.repeat(value, times) + (np.arange(len(first)) - first + 1).astype(np.uint64))
    held = np.bincount(np.repeat(owner, times) * cells + (drawn % np.uint64(cells)).astype(np.int64), minlength=texts * cells)
    return np.packbits((held & 1).astype(np.uint8)).view(np.int64).reshape(texts, PARITY_WORDS)


SKETCH = "struct<bits:long,parity:array<long>,weight:double,least:double>"


def signatures(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """(doc_id, digest of the text, sketch, keys of all bands) in one narrow pass.

    A sketch holds one bit of each sample, the parities, and the sum and the least of the
    weights of the text's shingles.
    """
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", SAMPLE_BYTES):
            texts = batch.column("text").fill_null("")
            owner, value, times = shingles(texts)
            weight = shared.value[bucket(value)]
            drawn = samples(owner, value, times * weight, len(texts))
            bits = np.zeros(len(texts), np.int64)
            for k in range(drawn.shape[1]):
                bits |= (drawn[:, k] & np.uint64(1)).astype(np.int64) << k
            parity = parities(owner, value, times, len(texts))
            total = np.bincount(owner, times * weight, minlength=len(texts))
            least = np.ones(len(texts))
            np.minimum.at(least, owner, weight)
            sketch = pa.StructArray.from_arrays(
                [pa.array(bits), pa.array(list(parity), pa.list_(pa.int64())), pa.array(total), pa.array(least)],
                ["bits", "parity", "weight", "least"],
            )
            keys = np.zeros((len(texts), BANDS), np.uint64)
            for row in range(ROWS):
                keys = mix(keys + drawn[:, row::ROWS] + np.uint64(1))
            filled = np.isin(np.arange(len(texts)), owner)
            bands = [k if f else [] for k, f in zip(keys.view(np.int64).tolist(), filled)]
            digest = [hashlib.blake2b(t.encode(), digest_size=16).digest() for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digest), sketch, pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "digest", "sketch", "keys"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id long, digest binary, sketch {SKETCH}, keys array<long>")


def weighted_jaccard(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Similarity of texts 0 and 1, 2 and 3, and so on."""
    owner, value, times = shingles(texts)
    weight = times * idf[bucket(value)].astype(np.float64)
    pair = owner // 2
    order = np.lexsort((owner, value, pair))
    pair, value, weight = pair[order], value[order], weight[order]
    both = np.flatnonzero((pair[1:] == pair[:-1]) & (value[1:] == value[:-1]))
    shared = np.bincount(pair[both], np.minimum(weight[both], weight[both + 1]), minlength=len(texts) // 2)
    total = np.bincount(pair, weight, minlength=len(texts) // 2)
    return shared / np.maximum(total - shared, 1e-300)


def with_known_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id may be in ``ids`` (doc_id), without a shuffle of ``docs``.

    The ids set bits in a map of fixed size, which is broadcast. Some other rows pass too,
    so a join must follow; it then moves only a few texts that it doesn't need.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << MAP_BITS))
    marks = (
        ids.select(F.floor(place / 8).cast("int").alias("at"), F.pow(F.lit(2), place % 8).cast("int").alias("bit"))
        .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    known = np.zeros(1 << MAP_BITS - 3, np.uint8)
    known[marks.column("at").to_numpy()] = marks.column("bits").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("place").to_numpy()
            met = shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1
            yield batch.select(["doc_id", "text"]).filter(pa.array(met.astype(bool)))

    rows = docs.select("doc_id", "text", place.alias("place")).where("doc_id is not null")
    return rows.mapInArrow(keep, "doc_id long, text string")


def verified(pairs: DataFrame, docs: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose texts have at least this weighted Jaccard similarity.

    Texts are joined once, to the pairs that name them, and meet again by pair.
    """
    shared = docs.sparkSession.sparkContext.broadcast(idf)
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    text_of = lambda end: F.min(F.when(F.col("doc_id") == F.col(end), F.col("text")))
    texts = (
        ends.join(with_known_ids(docs, ends), "doc_id")
        .groupBy("a", "b").agg(text_of("a").alias("left"), text_of("b").alias("right"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "left"):
            both = pa.concat_arrays([batch.column("left"), batch.column("right")])
            pairwise = both.take(pa.array(np.arange(len(both)).reshape(2, -1).T.ravel()))
            near = weighted_jaccard(pairwise, shared.value) >= similarity
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return texts.mapInArrow(compare, "a long, b long")


def may_be_near(left: Column, right: Column, similarity: float) -> Column:
    """Whether two sketches allow the similarity; wrongly false about once in ten thousand.

    Texts of that similarity differ in at most (1 - s) / (1 + s) of their summed weights. That
    over the least weight bounds how many shingles differ, and so how many parities do:
    the expected number and four standard deviations.
    """
    cells = PARITY_WORDS * 64
    weight = (left["weight"] + right["weight"]) * ((1 - similarity) / (1 + similarity))
    load = weight / F.least(left["least"], right["least"]) / cells
    fade = F.exp(load * -4)
    most = cells / 2 * (1 - F.sqrt(fade)) + 4 * F.sqrt(cells * F.greatest((1 - fade) / 4 - load * fade, F.lit(0)))
    apart = sum(F.bit_count(left["parity"][k].bitwiseXOR(right["parity"][k])) for k in range(PARITY_WORDS))
    return (F.bit_count(left["bits"].bitwiseXOR(right["bits"])) <= SKETCH_GAP) & (apart <= most + 1)


def candidates(members: DataFrame, hubs: int, salt: int, similarity: float) -> DataFrame:
    """Pairs (a, b) to compare among ``members`` (band key, doc_id, sketch, component).

    Every member of a key is paired with up to ``hubs`` members of other components, picked
    by a salted hash. Pairs whose sketches are too far apart to reach the similarity are
    left out by the join itself.
    """
    order = F.xxhash64("key", "doc_id", F.lit(salt))
    chosen = (
        members.groupBy("key", F.pmod(order, F.lit(hubs)).alias("slot"))
        .agg(F.min_by(F.struct("doc_id", "sketch", "component"), order).alias("hub")).select("key", "hub.*")
    )
    left, right = members.alias("l"), chosen.alias("r")
    near = may_be_near(F.col("l.sketch"), F.col("r.sketch"), similarity)
    other = F.col("l.component") != F.col("r.component")
    return left.join(right, (F.col("l.key") == F.col("r.key")) & other & near).select(
        F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b")
    ).distinct()


def all_candidates(members: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of ``members`` that share a key, but no component, and may be near.

    The members of a key are dealt into blocks of about ``BLOCK``, and each block meets the
    whole key, so a crowded key is spread over many tasks. Only sketches are compared.
    """
    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(blocks, "key")
    left = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")).alias("l")
    right = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("r")
    same = (F.col("l.key") == F.col("r.key")) & (F.col("l.block") == F.col("r.block"))
    other = (F.col("l.doc_id") < F.col("r.doc_id")) & (F.col("l.component") != F.col("r.component"))
    near = may_be_near(F.col("l.sketch"), F.col("r.sketch"), similarity)
    return left.join(right, same & other & near).select(
        F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")
    ).distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, hubs: tuple = (1, 4, 32)) -> DataFrame:
    """Class of near-duplicates of each document of ``docs`` (doc_id, text).

    Returns doc_id, class_id (the smallest id in the class) and n_copies (documents with
    exactly the same text). Two texts are linked from the given weighted Jaccard similarity
    on, and classes are the connected components of the links. NULL texts count as empty;
    empty texts equal each other and nothing else. A repeated doc_id gets one row. Other
    columns are ignored.

    Equal texts are first reduced to one representative. Then candidates are compared in
    steps: each member of a band key with one other member, then with more and more
    members of other components, until a step finds no new link or ``hubs`` ends. That
    merges large groups of copies early, with few comparisons. The last step compares all
    pairs that share a key and are still in different components, so ``hubs`` changes the
    work and not the result.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "near-duplicates")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    idf = document_frequencies(docs)
    signed = written(signatures(docs, idf), "signatures")
    equal = signed.groupBy("digest").agg(
        F.min_by(F.struct("doc_id", "sketch", "keys"), "doc_id").alias("first"), F.count("*").alias("n_copies")
    ).select("digest", "first.*", "n_copies")
    keyed = equal.select("doc_id", F.posexplode("keys").alias("band", "value")).select(
        F.xxhash64("band", "value").alias("key"), "doc_id"
    )
    crowded = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    sketched = keyed.join(crowded, "key").join(equal.select("doc_id", "sketch"), "doc_id")
    members = written(sketched.withColumn("component", F.col("doc_id")), "members")
    found = spark.createDataFrame([], "node long, component long")
    compared = spark.createDataFrame([], "a long, b long")
    merging = True
    for step, count in enumerate((*hubs, None)):
        if count and not merging:
            continue
        if step:
            # Keys whose members are all in one component are settled.
            named = members.drop("component").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            named = named.withColumn("component", F.coalesce("component", "doc_id"))
            mixed = named.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"))
            members = written(named.join(mixed.where("x <> y").select("key"), "key"), f"members-{step}")
        met = candidates(members, count, step, similarity) if count else all_candidates(members, similarity)
        pairs = written(met.join(compared, ["a", "b"], "left_anti"), f"pairs-{step}")
        near = written(verified(pairs, docs, idf, similarity), f"links-{step}")
        compared = compared.union(pairs)
        merging = not near.isEmpty()
        if merging:
            found = components(near.union(found.select("node", "component")))
    classes = equal.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("class_id"), "n_copies"
    )
    return signed.select("doc_id", "digest").distinct().join(classes, "digest").groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), F.max("n_copies").alias("n_copies")
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
