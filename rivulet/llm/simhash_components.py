"""Groups of similar documents by 64-bit SimHash fingerprints of word shingles.

Fingerprints that differ in at most ``RADIUS`` bits are linked. They are cut into so few
segments that one segment of a linked pair differs in one bit at most. Each fingerprint is
indexed under every segment with every single bit of it left out, so a linked pair shares a
key: an equality join finds it, and all 64 bits verify it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.llm.components import components
from rivulet.llm.words import small_batches
from rivulet.session import run_dir
from rivulet.sources.landing import read_table

BITS = 64
RADIUS = 4
SHINGLE = 4
SEED = 42
TEXT_BYTES = 1 << 20
#: Fingerprints under one key that a join compares pair by pair.
CROWD = 32
#: Fingerprints under one key that are compared inside one task. More go by their surroundings.
GROUP = 2048
#: Fingerprints whose surroundings are listed at a time.
MIDPOINT_ROWS = 100
_BIT_VALUES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def shingle_hashes(text: str | None) -> bytes:
    """XXH64 of every run of ``SHINGLE`` words, 8 bytes each, A-Z lower-cased.

    Fewer words are one run, and no words are none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(words) < SHINGLE:
        return xxhash.xxh64_digest(b" ".join(words), SEED) if words else b""
    runs = zip(*(islice(words, k, None) for k in range(SHINGLE)))
    return b"".join([xxhash.xxh64_digest(b" ".join(run), SEED) for run in runs])


def text_fingerprints(texts: list[str | None]) -> np.ndarray:
    """Fingerprint of each text: the bits that are set in over half of its shingle hashes."""
    hashes = [shingle_hashes(text) for text in texts]
    count = np.array([len(h) // 8 for h in hashes], np.int64)
    owner = np.repeat(np.arange(len(texts)), count)
    octets = np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, 8)
    packed = np.zeros((len(texts), 8), np.uint8)
    for at in range(8):
        # Counting byte values first makes one small product give eight bits.
        by_value = np.bincount(owner * 256 + octets[:, at], minlength=len(texts) * 256)
        votes = by_value.reshape(len(texts), 256) @ _BIT_VALUES
        packed[:, at] = np.packbits(2 * votes > count[:, None], axis=1)[:, 0]
    return packed.view(">i8")[:, 0].astype(np.int64)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs``; the fingerprint is a signed 64-bit number."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", TEXT_BYTES):
            prints = pa.array(text_fingerprints(batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> BITS - 1 else value


def segment_starts(radius: int) -> list[int]:
    """Lowest bit of each segment: as few as leave one segment with one different bit at most."""
    count = radius // 2 + 1
    return [BITS * k // count for k in range(count)]


def wildcard_keys(prints: DataFrame, radius: int) -> DataFrame:
    """Each row of ``prints`` once for every bit, as ``key``: that bit's segment without the bit."""
    edges = [*segment_starts(radius), BITS]
    masks = []
    for low, high in zip(edges, edges[1:]):
        segment = (1 << high) - (1 << low)
        masks += [segment & ~(1 << bit) for bit in range(low, high)]
    held = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks])
    return prints.select("*", F.posexplode(held).alias("bit", "rest")).select(
        "node", "fingerprint", "bit", F.struct("bit", "rest").alias("key")
    )


def links_by_key(members: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) among ``members`` that share a key.

    A pair is met once for each segment that agrees: under the bit in which the segment
    differs, or under the segment's lowest bit if it doesn't differ.
    """
    left, right = members.alias("l"), members.alias("r")
    apart = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    here = F.getbit(apart, F.col("l.bit")) == 1
    once = here | F.col("l.bit").isin(segment_starts(radius))
    met = (F.col("l.key") == F.col("r.key")) & (F.col("l.node") < F.col("r.node"))
    return left.join(right, met & (F.bit_count(apart) <= radius) & once).select(
        F.col("l.node").alias("a"), F.col("r.node").alias("b")
    )


def links_in_group(members: pa.Table, radius: int) -> pa.Table:
    """Links (a, b) from each fingerprint under one key to the first one that it reaches there."""
    members = members.sort_by("node")
    node, own = members.column("node").to_numpy(), members.column("fingerprint").to_numpy()
    near = np.bitwise_count((own[:, None] ^ own).view(np.uint64)) <= radius
    first, before = np.arange(len(own)), None
    while before is None or (first != before).any():
        before, first = first, np.where(near, first, len(own)).min(axis=1)
    led = np.flatnonzero(first != np.arange(len(own)))
    return pa.table({"a": node[first[led]], "b": node[led]})


def links_by_midpoint(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect whatever is linked among ``prints``, without comparing pairs.

    Two fingerprints are at most ``radius`` (even) bits apart exactly if some number is at
    most half as far from both. Each fingerprint is listed under all numbers that near, and
    all listed under one number are linked to the first of them. The work grows with the
    fingerprints, however many of them lie close together.
    """
    sets = (bits for k in range(radius // 2 + 1) for bits in combinations(range(BITS), k))
    flips = np.array([_signed(sum(1 << bit for bit in bits)) for bits in sets])

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, MIDPOINT_ROWS):
                node, own = (c.to_numpy() for c in batch.slice(at, MIDPOINT_ROWS).select(["node", "fingerprint"]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(node, len(flips))), pa.array((own[:, None] ^ flips).ravel())], ["node", "midpoint"]
                )

    listed = prints.mapInArrow(surround, "node long, midpoint long")
    first = F.min("node").over(Window.partitionBy("midpoint"))
    return listed.select(first.alias("a"), F.col("node").alias("b")).where("a <> b").distinct()


def similar_components(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (doc_id, text).

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id: the smallest
    doc_id that can be reached over links of at most ``radius`` differing bits, an even
    number. NULL and blank texts have a fingerprint of zeros, which is linked like any
    other. Rows that repeat a doc_id all stay, in one group. A row without doc_id gets the group of its
    fingerprint, and none if only such rows have it. Other columns are ignored.

    Equal fingerprints are reduced to one first, so copies cost nothing. Keys with more
    than ``CROWD`` fingerprints give one link a fingerprint instead of all pairs, and those with
    more than ``GROUP`` are left to :func:`links_by_midpoint`. So the work stays in proportion
    to the input, and no link is lost.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "simhash")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    signed = written(with_fingerprints(docs), "fingerprints")
    prints = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null")
    shared = F.count("*").over(Window.partitionBy("key"))
    members = written(wildcard_keys(prints, radius).withColumn("size", shared).where("size > 1"), "members")
    few, crowded = members.where(F.col("size") <= CROWD), members.where(F.col("size") > CROWD)
    grouped = crowded.where(F.col("size") <= GROUP).select("key", "node", "fingerprint").groupBy("key")
    packed = crowded.where(F.col("size") > GROUP).select("node", "fingerprint").distinct()
    found = components(
        links_by_key(few, radius)
        .union(grouped.applyInArrow(lambda rows: links_in_group(rows, radius), "a long, b long"))
        .union(links_by_midpoint(packed, radius))
    )
    return signed.join(prints, "fingerprint", "left").join(found, "node", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0").alias("fingerprint"),
        F.coalesce("component", "node").alias("component_id"),
    )


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of similar documents for every document."""
    return similar_components(read_table(spark, root, "documents"))
