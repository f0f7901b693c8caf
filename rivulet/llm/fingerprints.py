"""128-bit SimHash fingerprints of documents, and a search within a Hamming radius.

Every distinct word of a text votes on each bit with the weight 1 + ln(times it
occurs), for or against by that bit of the word's hash; the sign of the sum is the
bit. Similar texts get fingerprints that differ in few bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.words import hash_words, mix, small_batches, split_words
from rivulet.sources.landing import read_table

BITS = 128
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1.0


def text_fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``BITS`` / 8 bytes for each text; all zero for a text without words."""
    words = split_words(texts)
    owner, hashes = words.owner, hash_words(words)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(fresh)
    weight = 1 + np.log(np.diff(np.append(first, len(hashes))))
    owner, hashes = owner[first], hashes[first]
    columns = []
    for part in range(BITS // 64):
        octets = mix(hashes + np.uint64(part + 1)).view(np.uint8).reshape(-1, 8)
        for at in range(8):
            # Summing weights by byte value first makes one small product give eight bits.
            by_value = np.bincount(owner * 256 + octets[:, at], weight, minlength=len(texts) * 256)
            votes = by_value.reshape(len(texts), 256) @ _SIGNS
            columns.append(np.packbits(votes > 1e-9, axis=1))
    return np.hstack(columns)


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of equal bits between the fingerprints in each row."""
    return 1 - np.unpackbits(left ^ right, axis=1).mean(axis=1)


def with_next_document(docs: DataFrame) -> DataFrame:
    """Lay ``docs`` (doc_id, text) out so that each row's successor by descending id follows it.

    The ids are cut into ranges at ids that occur. The top row of each range is sent
    to the range above as well, as a guest after its last row, and the very first row
    closes the lowest range. So every partition can compare neighbours on its own:
    one shuffle, and no window over all rows.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [k / parts for k in range(1, parts)]
    cuts, top = docs.agg(
        F.percentile_approx("doc_id", steps or [0.5], 10_000), F.max("doc_id")
    ).first()
    tops = np.unique(np.array([*(cuts or []), top] if top is not None else [0], dtype=np.int64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            own = np.searchsorted(tops, ids)
            heads = np.flatnonzero(tops[own] == ids)
            rows = np.concatenate([np.arange(len(ids)), heads])
            part = np.concatenate([own, (own[heads] + 1) % len(tops)])
            guest = np.arange(len(rows)) >= len(ids)
            moved = batch.select(["doc_id", "text"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*moved.columns, pa.array(part, pa.int32()), pa.array(guest)],
                ["doc_id", "text", "part", "guest"],
            )

    placed = docs.mapInArrow(place, "doc_id long, text string, part int, guest boolean")
    return placed.repartitionById(len(tops), F.col("part")).sortWithinPartitions(
        "guest", F.desc("doc_id"), "text"
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of whole texts and of an edited copy of each text.

    The edited copy has the last third of the characters replaced by the first
    characters of the next document in descending ``doc_id`` (the first one follows
    the last). ``near_edited`` and ``near_next`` are the shares of equal bits with the
    edited copy and with the next document.

    NULL texts count as empty. A text without words has a fingerprint of zeros. Rows
    that repeat a ``doc_id`` all stay, ordered by text. Rows with a NULL ``doc_id``
    have no place in the order and are refused. Other columns are ignored.
    """
    out = pa.schema([
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in small_batches(batches, "text"):
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            rows = rows.to_batches()[0]
            held = rows.slice(rows.num_rows - 1)
            guest = rows.column("guest").to_pylist()
            own = guest.index(True) if True in guest else rows.num_rows - 1
            if not own:
                continue
            rows = rows.slice(0, own + 1)
            texts = [t or "" for t in rows.column("text").to_pylist()]
            edited = []
            for text, following in zip(texts, texts[1:]):
                third = len(text) // 3
                edited.append(text[: len(text) - third] + following[:third])
            prints = text_fingerprints(pa.array(texts, pa.string()))
            changed = text_fingerprints(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id").slice(0, own),
                pa.array([len(t) for t in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                pa.array([p.tobytes().hex() for p in prints[:-1]]),
                pa.array([p.tobytes().hex() for p in changed]),
                pa.array(likeness(prints[:-1], changed)),
                pa.array(likeness(prints[:-1], prints[1:])),
            ], schema=out)

    return with_next_document(docs.select("doc_id", "text")).mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )


def distance(left: Column, right: Column) -> Column:
    """Number of bits in which two hexadecimal fingerprints differ."""
    def word(value: Column, part: int) -> Column:
        return F.conv(F.substring(value, part * 16 + 1, 16), 16, -10).cast("long")

    return sum(
        F.bit_count(word(left, k).bitwiseXOR(word(right, k))) for k in range(BITS // 64)
    )


def near_fingerprints(queries: DataFrame, indexed: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of a query's and an indexed fingerprint at most ``radius`` bits apart.

    A fingerprint is cut into ``radius`` + 2 blocks; two fingerprints within the radius
    agree on two blocks at least. There is one table for each choice of two blocks,
    keyed by their contents, so every such pair meets in an equi-join. Both inputs
    have a column ``fingerprint``; repeats are looked up once, so a large group of equal
    documents costs one row. Returns query, found and bits, each pair once. NULLs match
    nothing.
    """
    digits, blocks = BITS // 4, radius + 2
    edge = [digits * k // blocks for k in range(blocks + 1)]

    def tables(rows: DataFrame, name: str) -> DataFrame:
        part = [F.substring("fingerprint", edge[k] + 1, edge[k + 1] - edge[k]) for k in range(blocks)]
        keys = [F.concat(F.lit(f"{a}-{b}-"), part[a], part[b]) for a, b in combinations(range(blocks), 2)]
        unique = rows.select("fingerprint").where("fingerprint is not null").distinct()
        return unique.select(F.col("fingerprint").alias(name), F.explode(F.array(*keys)).alias("key"))

    met = tables(queries, "query").join(tables(indexed, "found"), "key")
    bits = distance(F.col("query"), F.col("found")).cast("int")
    return met.select("query", "found", bits.alias("bits")).where(F.col("bits") <= radius).distinct()


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, with its likeness to an edited copy and to the next one."""
    return fingerprint_documents(read_table(spark, root, "documents"))
