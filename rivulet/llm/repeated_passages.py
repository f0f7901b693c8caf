"""Removal of passages that already occur earlier in the corpus.

A window is a run of ``WINDOW`` words of one document. A word goes if a window over it
has the same words as a window that starts earlier: in a document with a smaller id, or
further up in the same document.

Every window contains an anchor, its smallest run of ``ANCHOR`` words by hash, and equal
windows have equal anchors. Anchors are few, so the corpus is first searched for
anchors that occur more than once. Neighbouring windows with the same anchor form a
stretch. Stretches of equal words are compared as a whole, and single windows only
between the first occurrences of stretches that differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.words import Words, hash_words, mix, small_batches, split_words, windows
from rivulet.sources.landing import read_table

WINDOW = 20
ANCHOR = 6


def window_anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each window: its hash, its first word, and the hash and position of its anchor."""
    hashes = hash_words(words)
    value, first = windows(words, hashes, WINDOW)
    runs, at = windows(words, hashes, ANCHOR)
    place = np.full(len(hashes) + 1, -1, np.int64)
    place[at] = np.arange(len(at))
    start = place[first]
    least = start.copy()
    for step in range(1, WINDOW - ANCHOR + 1):
        least = np.where(runs[start + step] < runs[least], start + step, least)
    return value, first, runs[least], at[least]


def stretches(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and length of each run of windows with the same anchor position."""
    head = np.flatnonzero(np.diff(place, prepend=-1))
    return head, np.diff(np.append(head, len(place)))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of each text of ``docs`` (doc_id, text), with counts.

    Returns doc_id, n_words, n_removed, kept (the words that stay, joined by one space) and
    kept_sha256. Windows are judged on the input, not on what other removals leave. NULL
    and empty texts have no words and keep an empty text; texts shorter than a window keep
    all words. Rows that repeat an id are taken as one document. Other columns are ignored.

    Windows are equal if their 64-bit hashes are. Each step groups or joins on a hash of
    content, combines before the shuffle where it counts, and never gathers the copies
    of a passage in one place.
    """
    texts = docs.select("doc_id", "text")

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch.column("text"))
            _, _, anchor, place = window_anchors(words)
            _, one = np.unique(place, return_index=True)
            owner = words.owner[place[one]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[one].view(np.int64)), batch.column("doc_id").take(pa.array(owner))],
                ["anchor", "doc_id"],
            )

    anchors = texts.mapInArrow(find_anchors, "anchor long, doc_id long")
    repeated = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    suspects = anchors.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))

    def find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            batch = batch.filter(batch.column("anchors").is_valid())
            words = split_words(batch.column("text"))
            value, first, anchor, place = window_anchors(words)
            head, length = stretches(place)
            met = np.isin(anchor[head].view(np.int64), batch.column("anchors").flatten().to_numpy())
            head, length = head[met], length[met]
            # The first and the last window of a stretch overlap, so together they hold all its words.
            content = mix(value[head] + mix(value[head + length - 1] + length.astype(np.uint64)))
            owner = words.owner[first[head]]
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor[head].view(np.int64)), pa.array(content.view(np.int64)),
                batch.column("doc_id").take(pa.array(owner)),
                pa.array((first[head] - words.first[owner]).astype(np.int32)), pa.array(length.astype(np.int32)),
            ], ["anchor", "stretch", "doc_id", "start", "length"])

    # Texts are joined by outer joins only, so that all steps read the same shuffled texts.
    found = texts.join(suspects, "doc_id", "left").mapInArrow(
        find_stretches, "anchor long, stretch long, doc_id long, start int, length int"
    )
    place = F.struct("doc_id", "start")
    firsts = found.groupBy("anchor", "stretch").agg(F.min(place).alias("earliest"))
    copies = found.join(firsts, ["anchor", "stretch"]).where(place > F.col("earliest"))

    varied = firsts.groupBy("anchor").agg(F.min("earliest").alias("a"), F.max("earliest").alias("b")).where("a <> b")
    unlike = firsts.join(varied.select("anchor"), "anchor").groupBy("earliest.doc_id").agg(
        F.collect_list("earliest.start").alias("heads")
    )

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            batch = batch.filter(batch.column("heads").is_valid())
            words = split_words(batch.column("text"))
            value, first, _, place = window_anchors(words)
            head, length = stretches(place)
            heads = batch.column("heads")
            wanted = heads.flatten().to_numpy() + np.repeat(words.first[:-1], heads.value_lengths().to_numpy())
            met = np.flatnonzero(np.repeat(np.isin(first[head], wanted), length))
            owner = words.owner[first[met]]
            yield pa.RecordBatch.from_arrays([
                pa.array(value[met].view(np.int64)), batch.column("doc_id").take(pa.array(owner)),
                pa.array((first[met] - words.first[owner]).astype(np.int32)),
            ], ["window", "doc_id", "start"])

    single = texts.join(unlike, "doc_id", "left").mapInArrow(find_windows, "window long, doc_id long, start int")
    earliest = single.groupBy("window").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    later = single.join(earliest.drop("n"), "window").where(place > F.col("earliest")).withColumn("length", F.lit(1))
    run = ("doc_id", "start", "length")
    covered = copies.select(*run).union(later.select(*run)).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list(F.col("start") + F.col("length")).alias("ends")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            counts, removed, kept = [], [], []
            for text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "ends"))):
                words = (text or "").encode().split()
                counts.append(len(words))
                if starts:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, np.minimum(starts, len(words)), 1)
                    np.add.at(change, np.minimum(np.array(ends) + WINDOW - 1, len(words)), -1)
                    stays = np.cumsum(change[:-1]) == 0
                    words = [word for word, stay in zip(words, stays.tolist()) if stay]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()), pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
            ], ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])

    return texts.join(covered, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string"
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, words removed as repeated, and a digest of what stays."""
    return without_repeated_passages(read_table(spark, root, "documents")).drop("kept")
