"""Toxicity scores: logistic regression trained with FTRL-proximal on hashed word features.

Features are the distinct words, word pairs and pairs with one word skipped of a text,
without ASCII punctuation and case. Each feature has its own learning rate, and the L1
penalty leaves a weight on the few features that matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rivulet.llm.words import hash_words, mix, small_batches, split_words
from rivulet.sources.landing import read_table

FEATURE_BITS = 20
BIAS = 0


@dataclass
class Settings:
    """FTRL-proximal: rate ``alpha``, ``beta``, penalties ``l1`` and ``l2``, passes over the sample.

    Features found in fewer than ``min_texts`` labelled texts are not learned: they could
    only tell those texts apart.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0
    passes: int = 5
    min_texts: int = 4


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, repeats included, and the text that each belongs to."""
    words = split_words(texts, letters_only=True)
    owner, hashes = words.owner, hash_words(words)
    found, owners = [hashes], [owner]
    for gap in (1, 2):
        near = owner[:-gap] == owner[gap:]
        pair = mix(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:])
        found.append(pair[near])
        owners.append(owner[:-gap][near])
    numbers = np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)
    return np.maximum(numbers.astype(np.int64), BIAS + 1), np.concatenate(owners)


def distinct_features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct feature numbers of each text."""
    number, owner = features(texts)
    key = np.unique(owner << FEATURE_BITS | number)
    bounds = np.searchsorted(key >> FEATURE_BITS, np.arange(len(texts) + 1))
    number = (key & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
    return [number[a:b].copy() for a, b in zip(bounds, bounds[1:])]


def train(rows: list[np.ndarray], labels: np.ndarray, settings: Settings) -> np.ndarray:
    """Weights of all features after ``settings.passes`` passes over the rows in their order."""
    texts = np.zeros(1 << FEATURE_BITS, np.int32)
    for row in rows:
        texts[row] += 1
    rows = [np.append(row[texts[row] >= settings.min_texts], BIAS) for row in rows]
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(0, np.abs(z[at]) - np.where(at == BIAS, 0, settings.l1))
        return -shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    for _ in range(settings.passes):
        for at, label in zip(rows, labels):
            held = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(held.sum(), -35, 35))) - label
            squared = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(squared) - np.sqrt(n[at])) / settings.alpha * held
            n[at] = squared
    return weights(np.arange(1 << FEATURE_BITS))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 10_000, settings: Settings = Settings()
) -> np.ndarray:
    """Feature weights learned from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    FTRL takes one example after another, so it runs in one task over at most
    ``max_labelled`` labelled rows, picked and ordered by a hash of the id. Rows with a
    NULL id or label teach nothing. Without any labels all weights are 0. Only the
    weights that the L1 penalty left reach the driver.
    """
    picked = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", F.col("toxic").cast("double").alias("toxic")).dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in small_batches(batches, "text"):
            rows += distinct_features(batch.column("text"))
            labels += batch.column("toxic").to_pylist()
        weights = train(rows, np.array(labels), settings)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(weights[used])], ["feature", "weight"])

    learned = (
        sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
        .drop("doc_id").mapInArrow(learn, "feature int, weight double").toArrow()
    )
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[learned.column("feature").to_numpy()] = learned.column("weight").to_numpy()
    return weights


def with_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) to every row of ``docs``.

    The whole text counts. NULL and empty texts get the score of a text without any
    known feature. A column already named score is replaced. One narrow pass.
    """
    held = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in small_batches(batches, "text"):
            number, owner = features(batch.column("text"))
            known = weights[number] != 0
            key = np.unique(owner[known] << FEATURE_BITS | number[known])
            weight = weights[key & ((1 << FEATURE_BITS) - 1)]
            total = weights[BIAS] + np.bincount(key >> FEATURE_BITS, weight, minlength=batch.num_rows)
            chance = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*batch.schema.names, "score"])

    return held.mapInArrow(score, StructType([*held.schema, StructField("score", DoubleType())]))


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score of every document. A third of the documents, by id, is held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    return with_toxicity(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
