"""Groups spelling variants: rare words that differ from a common one by a single edit.

Edits of every word are generated and probed against Bloom filters of the vocabulary, one
filter for each word length, so almost none of them leaves its task. Those that pass are joined
with the vocabulary itself, which removes the filters' errors: the result is exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.words import mix, small_batches
from rivulet.session import run_dir

#: Letters of words once A-Z are lower-cased. Each is one byte in Latin-1.
LETTERS = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint8)
MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times as often as a word its form has to occur.
RATIO = 10
#: Different words counted in a task before they are passed on.
HELD_WORDS = 200_000
#: Words in one set of filters. A larger vocabulary is probed in several rounds.
FILTER_WORDS = 1 << 24
BITS_PER_WORD = 16
BLOCK_WORDS = 8
PROBES = 4
#: Longer words share the last filter.
LAST_LENGTH = 64
#: Edits hashed at a time.
EDITS = 1 << 20


def vocabulary(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of every word of at least ``min_length`` letters that occurs ``min_count`` times.

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased.
    """
    words = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def flushed() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
            found.clear()
            return rows

        for batch in small_batches(batches, "text"):
            for text in batch.column("text").to_pylist():
                found.update(words((text or "").encode("utf-8", "replace").lower().decode()))
            if len(found) > HELD_WORDS:
                yield flushed()
        yield flushed()

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_hashes(place: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """What a letter at a place adds to the hash of its word."""
    return mix(place.astype(np.uint64) * np.uint64(256) + letter + np.uint64(1))


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index and letters of the words of each length, the letters as a matrix."""
    data = [word.encode("latin-1") for word in words.to_pylist()]
    size = np.array([len(word) for word in data])
    for length in np.unique(size):
        at = np.flatnonzero(size == length)
        yield at, np.frombuffer(b"".join(data[k] for k in at), np.uint8).reshape(len(at), length)


@dataclass
class WordFilters:
    """Blocked Bloom filters, one for each length: all bits of a word lie in one small block."""

    first: np.ndarray
    blocks: np.ndarray
    bits: np.ndarray

    @classmethod
    def sized(cls, counts: dict[int, int]) -> WordFilters:
        """Empty filters for ``counts`` words of each length up to ``LAST_LENGTH``."""
        words = np.array([counts.get(length, 0) for length in range(LAST_LENGTH + 1)])
        blocks = np.ceil(words * BITS_PER_WORD / (64 * BLOCK_WORDS)).astype(np.int64)
        first = np.cumsum(blocks) - blocks
        return cls(first, blocks, np.zeros(int(blocks.sum()) * BLOCK_WORDS, np.uint64))

    def places(self, hashes: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index into ``bits`` and bit number of each probe of the hashed words."""
        shard = min(length, LAST_LENGTH)
        drawn = mix(hashes + np.uint64(length))
        block = self.first[shard] + ((drawn >> np.uint64(36)).astype(np.int64) * self.blocks[shard] >> 28)
        for probe in range(PROBES):
            bit = drawn >> np.uint64(9 * probe) & np.uint64(511)
            yield block * BLOCK_WORDS + (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)

    def holds(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Whether each hashed word may be in the vocabulary; never wrongly false."""
        if not self.blocks[min(length, LAST_LENGTH)]:
            return np.zeros(len(hashes), bool)
        found = np.ones(len(hashes), bool)
        for at, bit in self.places(hashes, length):
            found &= (self.bits[at] >> bit & np.uint64(1)).astype(bool)
        return found


def filled_filters(words: DataFrame) -> WordFilters:
    """Filters of all ``words``. What reaches the driver is no larger than the filters are."""
    sizes = words.groupBy(F.least(F.length("word"), F.lit(LAST_LENGTH)).alias("length")).count().collect()
    filters = WordFilters.sized({row["length"]: row["count"] for row in sizes})

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in by_length(batch.column("word")):
                length = letters.shape[1]
                hashes = letter_hashes(np.arange(length), letters).sum(axis=1, dtype=np.uint64)
                for at, bit in filters.places(hashes, length):
                    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array((np.uint64(1) << bit).view(np.int64))], ["at", "bit"])

    marks = words.select("word").mapInArrow(mark, "at long, bit long").groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    filters.bits[marks.column("at").to_numpy()] = marks.column("bits").to_numpy().view(np.uint64)
    return filters


def passing_edits(letters: np.ndarray, filters: WordFilters) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Row and spelling of the edits of equally long words that pass the filters.

    One letter is left out, or replaced by a later one: the other edits are the same ones
    seen from the other word. Words of any length are taken in parts of some ``EDITS`` edits.
    """
    length = letters.shape[1]
    places = np.arange(length)
    step = max(1, EDITS // (length * len(LETTERS)))
    for top in range(0, len(letters), step):
        rows = letters[top : top + step]
        own = letter_hashes(places, rows)
        total = own.sum(axis=1, dtype=np.uint64)
        moved = letter_hashes(places - 1, rows)
        before = np.cumsum(own, axis=1, dtype=np.uint64) - own
        after = moved.sum(axis=1, dtype=np.uint64)[:, None] - np.cumsum(moved, axis=1, dtype=np.uint64)
        # Leaving out any letter of a run of equal ones gives the same word: take the first.
        fresh = np.ones(rows.shape, bool)
        fresh[:, 1:] = rows[:, 1:] != rows[:, :-1]
        row, at = np.nonzero(fresh)
        met = np.flatnonzero(filters.holds((before + after)[row, at], length - 1))
        yield top + row[met], [rows[r, :a].tobytes() + rows[r, a + 1 :].tobytes() for r, a in zip(row[met], at[met])]
        span = max(1, EDITS // len(LETTERS))
        for left in range(0, length, span):
            part = slice(left, left + span)
            fresh_hash = letter_hashes(places[part, None], LETTERS[None, :])
            row, at, letter = np.nonzero(rows[:, part, None] < LETTERS)
            hashes = (total[:, None] - own[:, part])[row, at] + fresh_hash[at, letter]
            met = np.flatnonzero(filters.holds(hashes, length))
            spelt = [
                rows[r, : left + a].tobytes() + LETTERS[k].tobytes() + rows[r, left + a + 1 :].tobytes()
                for r, a, k in zip(row[met], at[met], letter[met])
            ]
            yield top + row[met], spelt


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for each ordered pair of ``words`` (word, n) one edit apart.

    ``words`` is a written table. It is probed against filters of fixed size, each for a part
    of the vocabulary, so what is broadcast stays bounded and errors stay rare at any size.
    """
    spark, path = words.sparkSession, run_dir(words.sparkSession, "spelling")
    rounds = max(1, -(-words.count() // FILTER_WORDS))
    for number in range(rounds):
        part = words.where(F.pmod(F.xxhash64("word"), F.lit(rounds)) == number)
        shared = spark.sparkContext.broadcast(filled_filters(part))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, letters in by_length(batch.column("word")):
                    for row, spelt in passing_edits(letters, shared.value):
                        near = pa.array([s.decode("latin-1") for s in spelt], pa.string())
                        yield pa.RecordBatch.from_arrays([*batch.take(pa.array(index[row])).columns, near], ["word", "n", "near"])

        edits = words.select("word", "n").mapInArrow(probe, "word string, n long, near string")
        known = part.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
        edits.join(known, "near").write.mode("append").parquet(path)
        shared.destroy()
    pairs = spark.read.parquet(path).select("word", "n", "near", "near_n")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following forms from a word ends.

    Each step doubles how far a word has been followed. Counts rise along the way, so it is
    short and has no circle.
    """
    spark, path = forms.sparkSession, run_dir(forms.sparkSession, "forms")
    roots, step, moving = forms.select("word", F.col("form").alias("root")), 0, True
    while moving:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        met = roots.join(ahead, "root", "left")
        met.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).write.parquet(
            f"{path}/{step}"
        )
        reached = spark.read.parquet(f"{path}/{step}")
        roots, step, moving = reached.select("word", "root"), step + 1, not reached.where("moved").isEmpty()
    return roots


def spelling_variants(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO
) -> DataFrame:
    """Word, form, root, n, n_near and form_n of the :func:`vocabulary` of ``docs`` (text).

    Two words are near if one letter inserted, left out or replaced turns one into the other.
    A word's form is its near word that occurs most often, the smallest of equals, if that is
    at least ``ratio`` times as often as the word; else NULL. Its root is the last word that
    following forms leads to, or the word itself. ``n`` and ``form_n`` count occurrences,
    ``n_near`` counts near words. NULL texts have no words; other columns are ignored.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "vocabulary")
    vocabulary(docs, min_length, min_count).write.parquet(path)
    words = spark.read.parquet(path)
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    around = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.rank") >= ratio * F.col("n")
    judged = words.join(around, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.rank")).alias("form_n"),
    )
    judged.write.parquet(f"{path}-judged")
    judged = spark.read.parquet(f"{path}-judged")
    roots = last_forms(judged.where("form is not null").select("word", "form"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
