"""Operators across documents, against brute force on small made-up corpora."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rivulet.llm import mixing, near_duplicates, packing, repeated_passages, token_counts
from rivulet.llm.components import components


@pytest.fixture(scope="module")
def corpus():
    # Made-up documents: copies, close edits, shared passages, short, empty and NULL texts.
    rng = random.Random(9)
    words = [f"word{k}" for k in range(3000)]
    passage = rng.choices(words, k=35)
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=200)
        edit = [*base]
        edit[100] = "changed"
        texts += [base, edit, base, rng.choices(words, k=50) + passage + rng.choices(words, k=60)]
    return [*(" ".join(t) for t in texts), "few words", "few words", "", None]


def table(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component int")


def test_near_duplicates(spark, corpus):
    rows = near_duplicates.near_duplicate_classes(table(spark, corpus)).collect()
    found = {r.doc_id: r.class_id for r in rows}
    expected = {i: i - i % 4 if i % 4 < 3 else i for i in range(48)} | {48: 48, 49: 48, 50: 50, 51: 50}
    assert found == expected and len(rows) == len(corpus)
    assert near_duplicates.near_duplicate_classes(table(spark, [])).count() == 0


def test_every_pair_that_shares_a_key_is_compared(spark):
    # Made-up texts around one shared passage, which crowds the keys; some have a close partner.
    rng = random.Random(3)
    word = lambda: f"word{rng.randrange(10**9)}"
    passage, texts = [word() for _ in range(200)], []
    for k in range(120):
        own = [word() for _ in range(20)]
        texts.append(" ".join(passage + own))
        if k % 2:
            texts.append(" ".join(passage + own[:12] + [word() for _ in range(8)]))
    docs = table(spark, texts)
    idf = near_duplicates.document_frequencies(docs)
    a, b = np.triu_indices(len(texts), 1)
    near = near_duplicates.weighted_jaccard(pa.array([texts[k] for k in np.stack([a, b], 1).ravel()]), idf) >= 0.8
    links = spark.createDataFrame(list(zip(a[near].tolist(), b[near].tolist())), "a long, b long")
    linked = dict(map(tuple, components(links).collect()))
    assert 60 <= near.sum() < 200
    for hubs in ((), (1,)):
        found = near_duplicates.near_duplicate_classes(docs, hubs=hubs).collect()
        assert {r.doc_id: r.class_id for r in found} == {k: linked.get(k, k) for k in range(len(texts))}


def test_samples_agree_as_often_as_texts_are_similar():
    rng = np.random.default_rng(0)
    value = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    weight = rng.uniform(0.5, 3, 400)
    other = np.where(np.arange(400) < 300, weight, weight * 2)
    drawn = [near_duplicates.samples(np.zeros(400, int), value + np.uint64(k), w, 1) for k in range(60) for w in (weight, other)]
    equal = np.mean([(a == b).mean() for a, b in zip(drawn[::2], drawn[1::2])])
    assert abs(equal - np.minimum(weight, other).sum() / np.maximum(weight, other).sum()) < 0.04


def test_sketches_keep_near_pairs_and_rule_out_far_ones(spark):
    # Made-up texts: one base and copies with more and more changed words.
    rng = random.Random(4)
    base = [f"word{k}" for k in range(300)]
    texts = [" ".join(f"new{i}" if k in changed else w for k, w in enumerate(base))
             for i in range(60) for changed in [set(rng.sample(range(300), i))]]
    idf = np.full(1 << near_duplicates.BUCKET_BITS, 0.69, np.float32)
    signed = near_duplicates.signatures(table(spark, texts), idf)
    left, right = signed.where("doc_id = 0").alias("l"), signed.alias("r")
    near = near_duplicates.may_be_near(F.col("l.sketch"), F.col("r.sketch"), 0.8)
    passed = {r.doc_id for r in left.join(right, near).select("r.doc_id").collect()}
    likeness = near_duplicates.weighted_jaccard(pa.array([x for t in texts for x in (texts[0], t)]), idf)
    assert {i for i, s in enumerate(likeness) if s >= 0.8} <= passed
    assert not {i for i, s in enumerate(likeness) if s < 0.6} & passed


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 3), (5, 6), (7, 7), (20, 19), (19, 18), (18, 17), (17, 16), (16, 15)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {1: 1, 2: 1, 3: 1, 9: 1, 5: 5, 6: 5, **{n: 15 for n in range(15, 21)}}


def test_repeated_passages_equal_brute_force(spark, corpus):
    rows = {r.doc_id: r for r in repeated_passages.without_repeated_passages(table(spark, corpus)).collect()}
    seen = set()
    for i, text in enumerate(corpus):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone |= set(range(k, k + 20))
            seen.add(window)
        assert rows[i].kept == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (rows[i].n_words, rows[i].n_removed) == (len(words), len(gone))


def test_packing_places_every_byte_once(spark):
    rng = random.Random(4)
    texts = ["é" * rng.choice([1, 40, 900, 5000, 20_000]) for _ in range(150)] + ["", None]
    rows = packing.pack_documents(table(spark, texts)).toPandas()
    for doc, pieces in rows.groupby("doc_id"):
        pieces = pieces.sort_values("start")
        assert (pieces.start + pieces.length).iloc[-1] == len(texts[doc].encode()) == pieces.length.sum()
    for _, inside in rows.groupby("sequence_id"):
        inside = inside.sort_values("position")
        assert (inside.position == inside.length.cumsum() - inside.length).all()
        fitting = [c for c in packing.CAPACITIES if c >= inside.length.sum()]
        assert (inside.capacity == min(fitting)).all()
    assert set(rows.doc_id) == set(range(150))


def test_documents_are_packed_by_tokens(spark, tmp_path):
    # Made-up texts; the long one has more bytes than the largest sequence, but fewer tokens.
    texts = ["some plain words", " these words" * 2000, "", None]
    path = str(tmp_path / "documents.parquet")
    table(spark, texts).write.parquet(path)
    counted = token_counts.with_token_counts(table(spark, texts), token_counts.default_vocabulary()).collect()
    rows = packing.document_packing(spark, str(tmp_path)).collect()
    assert len(texts[1]) > max(packing.CAPACITIES)
    assert {r.doc_id: r.length for r in rows} == {r.doc_id: r.n_tokens for r in counted if r.n_tokens}
    assert len(rows) == 2


def test_mixture_meets_its_targets(spark):
    # Made-up vocabularies stand for two languages; one row has no known language.
    rng = random.Random(6)
    rows = [
        (i, " ".join(f"{side}{rng.randrange(30)}" for _ in range(50)), side if i else None)
        for i in range(120) for side in (["a"] if i % 4 else ["b"])
    ]
    docs = spark.createDataFrame([*rows, (500, None, "a"), (501, "", None)], "doc_id long, text string, lang string")
    mixture, shares = mixing.fit_mixture(docs, {"a": 0.5, "b": 0.5})
    rated = shares.select("n_tokens", "shares", mixture.rate().alias("rate")).collect()
    total = [sum(r.n_tokens * r.rate * r.shares[k] for r in rated) for k in range(2)]
    assert abs(total[0] / sum(total) - 0.5) < 0.01 and min(r.rate for r in rated) >= 0
    mixed = mixing.mixed(docs, mixture)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} == {r.doc_id for r in docs.collect()}


def test_scarce_documents_are_repeated_within_a_limit(spark):
    # Made-up corpus: a single document of one language among many of another.
    rows = [(i, "the cat sat on a mat today", "en") for i in range(400)] + [(400, "el gato se sienta aqui hoy", "es")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixture, _ = mixing.fit_mixture(docs, {"en": 0.8, "es": 0.2})
    copies = {r.doc_id: r["count"] for r in mixing.mixed(docs, mixture).groupBy("doc_id").count().collect()}
    assert copies[400] == mixing.MAX_RATE and len(copies) == 401
    assert list(mixture.unmet) == ["es"] and mixture.unmet["es"] < 0.05
