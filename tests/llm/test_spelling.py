"""Spelling variants against edits generated in plain Python."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rivulet.llm import spelling

ALPHABET = spelling.LETTERS.tobytes().decode("latin-1")


def edits(word):
    places = range(len(word) + 1)
    found = {word[:k] + word[k + 1 :] for k in places} | {word[:k] + a + word[k:] for k in places for a in ALPHABET}
    return (found | {word[:k] + a + word[k + 1 :] for k in places[:-1] for a in ALPHABET}) - {word}


def plain_variants(counts, ratio):
    found = {}
    for word, n in counts.items():
        near = [x for x in edits(word) if x in counts]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        common = best is not None and counts[best] >= ratio * n
        found[word] = (best if common else None, n, len(near), counts[best] if common else None)
    return found


def follow(found, word):
    while found[word][0]:
        word = found[word][0]
    return word


@pytest.fixture(scope="module")
def texts():
    # Made-up words with slips, so that chains of rarer and rarer forms arise.
    rng = random.Random(2)
    words = Counter()
    for _ in range(60):
        word, n = "".join(rng.choices("abcdeéßz", k=rng.randrange(7, 12))), 400
        while n >= 1:
            words[word] += n
            word = rng.choice(sorted(edits(word)))
            n //= rng.choice([3, 10, 12])
    words["aaaaaaaaa"] += 2
    words["aaaaaaaa"] += 30
    words["x" * 500] += 2
    words["x" * 250 + "y" + "x" * 249] += 20
    listed = list(words.elements())
    rng.shuffle(listed)
    return [" ".join(listed[k::7]) for k in range(7)]


def test_variants_equal_brute_force(spark, texts, monkeypatch):
    counts = Counter(w for t in texts for w in t.split() if len(w) >= 7)
    expected = plain_variants({w: n for w, n in counts.items() if n >= 2}, 10)
    docs = spark.createDataFrame([(t, 1) for t in [*texts, None, "", "short"]], "text string, n int")
    for size in (1 << 24, 100):
        monkeypatch.setattr(spelling, "FILTER_WORDS", size)
        rows = spelling.spelling_variants(docs).collect()
        assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in rows} == expected
        assert {r.word: r.root for r in rows} == {w: follow(expected, w) for w in expected}
    assert max(len({follow(expected, w), expected[w][0], w}) for w in expected) == 3


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([("Größere-größere GRÖßERE x1größere", )], "text string")
    assert {tuple(r) for r in spelling.vocabulary(docs, min_count=1).collect()} == {("größere", 3), ("grÖßere", 1)}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("no long word",)], "text string")).count() == 0


def test_filters_hold_what_was_put_in_and_little_else(spark):
    rng = np.random.default_rng(1)
    words = ["".join(w) for w in rng.choice(list("abcdefgh"), (3000, 9))]
    filters = spelling.filled_filters(spark.createDataFrame([(w,) for w in words[:1000]], "word string"))
    for _, letters in spelling.by_length(pa.array(words)):
        held = filters.holds(spelling.letter_hashes(np.arange(9), letters).sum(axis=1, dtype=np.uint64), 9)
    assert held[:1000].all() and held[1000:].mean() < 0.02
