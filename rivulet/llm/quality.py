"""Quality rules: repetition and length checks, then a likelihood ratio against trusted text.

Two multinomials over hashed character n-grams are compared: one counted on trusted
documents, one on the whole corpus. A document's score is the mean, over its n-grams,
of ln(trusted share / corpus share). Documents that score below the threshold go.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from rivulet.llm.words import Words, hash_spans, hash_words, small_batches, split_words, sums, windows
from rivulet.sources.landing import read_table

GRAM = 4
#: Text bytes worked on at a time; each takes some 45 bytes of memory on the way.
TEXT_BYTES = 1 << 20
BUCKET_BITS = 18
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class QualityModel:
    """ln(trusted share / corpus share) of each n-gram bucket, and the lowest score to keep."""

    ratio: np.ndarray
    threshold: float = float("-inf")

    def scores(self, words: Words) -> np.ndarray:
        bucket, owner = gram_buckets(words)
        texts = len(words.text_start) - 1
        size = np.maximum(1, np.bincount(owner, minlength=texts))
        return np.bincount(owner, self.ratio[bucket], minlength=texts) / size


def gram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of each run of ``GRAM`` bytes within one text, and the text's index."""
    data, bounds = words.data, words.text_start
    total = max(0, len(data) - GRAM + 1)
    value = np.zeros(total, np.uint64)
    for k in range(GRAM):
        value = value << np.uint64(8) | data[k : k + total]
    bucket = (value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = owner[:total] == owner[len(data) - total :]
    return bucket[whole].astype(np.int64), owner[:total][whole]


def repeats(owner: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: is its value found again in the same text; is it a later copy."""
    order = np.lexsort((value, owner))
    same = (value[order][1:] == value[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    later = np.zeros(len(value), bool)
    later[order[1:]] = same
    found = later.copy()
    found[order[:-1]] |= same
    return found, later


def text_counts(words: Words) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text."""
    texts, owner, hashes = len(words.first) - 1, words.owner, hash_words(words)
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)

    value, at = windows(words, hashes, REPEAT_WINDOW)
    found, _ = repeats(owner[at], value)
    cover = np.zeros(len(hashes) + 1, np.int64)
    cover[at[found]] += 1
    np.subtract.at(cover, at[found] + REPEAT_WINDOW, 1)

    breaks = np.flatnonzero(words.data == 0x0A)
    start = np.sort(np.concatenate([words.text_start[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, words.text_start[1:]]))
    first = np.searchsorted(words.start, start)
    filled = first < np.searchsorted(words.start, end)
    line_owner = owner[first[filled]]
    _, copies = repeats(line_owner, hash_spans(words.data, start[filled], end[filled]))
    return {
        "n_words": words.count,
        "word_chars": sums(in_word & (words.data & 0xC0 != 0x80), words.text_start),
        "n_symbols": sums(_SYMBOL[words.data], words.text_start),
        "n_dup_lines": np.bincount(line_owner[copies], minlength=texts),
        "n_repeat_words": sums(np.cumsum(cover[:-1]) > 0, words.first),
    }


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or too many of them in runs that the text repeats."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How often each n-gram bucket occurs in the texts of ``docs``."""
    size = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in small_batches(batches, "text", TEXT_BYTES):
            total += np.bincount(gram_buckets(split_words(batch.column("text")))[0], minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size)
    out[counts.column("bucket").to_numpy()] = counts.column("n").to_numpy()
    return out


def fit_quality_model(docs: DataFrame, trusted: DataFrame, lost: float = 0.002) -> QualityModel:
    """Count both multinomials and set the threshold.

    The corpus side counts every document of ``docs`` (doc_id, text), the trusted side
    those of them that ``trusted`` (doc_id) names: by hash of the id two thirds are counted, and
    the threshold is the score that a share of ``lost`` of the other third falls below.
    Without trusted documents the model keeps everything.

    Only texts that may be counted as trusted are joined; the others are counted or scored
    where they are read.
    """
    texts = docs.select("doc_id", "text")
    picked = trusted.select("doc_id").where("doc_id is not null").distinct()
    counted = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) > 0
    target = gram_counts(texts.where(counted).join(picked, "doc_id", "left_semi"))
    size = len(target)
    if not target.any():
        return QualityModel(np.zeros(size, np.float32))
    share = [np.log((n + 0.5) / (n.sum() + 0.5 * size)) for n in (target, gram_counts(texts))]
    model = QualityModel((share[0] - share[1]).astype(np.float32))
    scored = with_quality(texts.where(~counted), model).where("not base_failed").select("doc_id", "quality_score")
    lowest = scored.join(picked, "doc_id", "left_semi").agg(F.percentile_approx("quality_score", lost, 100_000)).first()[0]
    return QualityModel(model.ratio, float("-inf") if lowest is None else lowest)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the ``COUNTS``, base_failed, quality_score and kept to every row of ``docs``.

    A NULL text counts as empty: no words, so base_failed. Columns of ``docs`` that have
    one of these names are replaced; all others pass through. One narrow pass.
    """
    added = [
        *(StructField(name, LongType()) for name in COUNTS), StructField("base_failed", BooleanType()),
        StructField("quality_score", DoubleType()), StructField("kept", BooleanType()),
    ]
    held = docs.drop(*(field.name for field in added))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", TEXT_BYTES):
            words = split_words(batch.column("text"))
            counts = text_counts(words)
            failed, score = base_failed(counts), shared.value.scores(words)
            columns = [*(pa.array(counts[name], pa.int64()) for name in COUNTS), pa.array(failed),
                       pa.array(score, pa.float64()), pa.array(~failed & (score >= shared.value.threshold))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *columns], [*batch.schema.names, *(field.name for field in added)]
            )

    return held.mapInArrow(judge, StructType([*held.schema, *added]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document, with the labelled good ones as trusted text."""
    docs = read_table(spark, root, "documents")
    model = fit_quality_model(docs, read_table(spark, root, "labels").where("quality = 1"))
    return with_quality(docs.select("doc_id", "text"), model).drop("text").select(
        "doc_id", *COUNTS, "base_failed", "kept", "quality_score"
    )
