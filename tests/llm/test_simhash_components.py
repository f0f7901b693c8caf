"""Groups of similar documents, against comparing all pairs of fingerprints."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from rivulet.llm import simhash_components as simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[k : k + 4] for k in range(len(words) - 3)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """Smallest index that each fingerprint reaches, by spreading labels over all near pairs."""
    value = np.array(prints, np.uint64)
    near = np.bitwise_count(value[:, None] ^ value[None, :]) <= radius
    label = np.arange(len(value))
    while True:
        spread = np.where(near, label[None, :], len(value)).min(axis=1)
        if (spread == label).all():
            return label.tolist()
        label = spread


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr(
        "*", "0 as component", "'x' as fingerprint", "1 as node"
    )


def test_groups_equal_brute_force(spark):
    # Made-up texts: copies with one or two changed words, repeats, short, blank and NULL ones.
    rng = random.Random(5)
    texts = []
    for k in range(12):
        base = [f"Wort{rng.randrange(10**6)}é" for _ in range(300)]
        for changes in range(6):
            copy = [*base]
            for at in rng.sample(range(300), changes // 2):
                copy[at] = f"neu{rng.randrange(10**6)}"
            texts.append(" ".join(copy) if changes % 2 else "\n".join(copy).upper().replace("É", "é"))
    texts += ["two words", "two\twords ", "one", "", " \n", None]
    rows = sorted(simhash.similar_components(table(spark, texts)).collect())
    prints = [plain_fingerprint(t) for t in texts]
    assert [int(r.fingerprint, 16) for r in rows] == prints
    groups = plain_groups(prints, simhash.RADIUS)
    assert [r.component_id for r in rows] == groups
    assert 12 < len(set(groups)) < len(set(prints)) < len(texts)


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    # Made-up fingerprints: many around one centre, so that keys hold far more than the crowd limit.
    rng = random.Random(6)
    centre = rng.getrandbits(64)
    prints = [centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(9))) for _ in range(400)]
    prints += [rng.getrandbits(64) for _ in range(50)] + [0, 15]
    signed = spark.createDataFrame([(i, simhash._signed(p)) for i, p in enumerate(prints)], "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "with_fingerprints", lambda docs: docs)
    for crowd, group in ((3, 3), (3, 2048), (32, 100), (1000, 2048)):
        monkeypatch.setattr(simhash, "CROWD", crowd)
        monkeypatch.setattr(simhash, "GROUP", group)
        found = {r.doc_id: r.component_id for r in simhash.similar_components(signed).collect()}
        assert [found[i] for i in range(len(prints))] == plain_groups(prints, simhash.RADIUS)


def test_odd_rows(spark):
    assert simhash.similar_components(table(spark, [])).count() == 0
    rows = spark.createDataFrame(
        [(None, "some text"), (7, "some text"), (7, "other text"), (None, "alone here")], "doc_id long, text string"
    )
    found = Counter((r.doc_id, r.component_id) for r in simhash.similar_components(rows).collect())
    assert found == {(7, 7): 2, (None, 7): 1, (None, None): 1}


@pytest.mark.parametrize("radius, starts", [(2, [0, 32]), (4, [0, 21, 42])])
def test_one_segment_differs_in_one_bit_at_most(radius, starts):
    assert simhash.segment_starts(radius) == starts
