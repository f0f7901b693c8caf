"""Operators on single texts, against plain Python on small made-up texts."""

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rivulet.llm import fingerprints, pseudonyms, quality, token_counts, toxicity, url_filter

BLANK = "[^\x20\x09-\x0D]+"


def table(spark, texts, **extra):
    rows = [(i, text, "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


@pytest.fixture(scope="module")
def texts():
    # Made-up texts: repeats, junk, other scripts, odd blanks, empty, NULL and very long.
    rng = random.Random(5)
    words = ["alpha", "Beta,", "des", "été", "42", "数据", "***", "a b", "it's"]
    made = [" ".join(rng.choices(words, k=n)) for n in (1, 7, 19, 20, 60, 400)]
    return [*made, made[4], "one line\none line\n\n one line\n", "x " * 30, "z" * 100_000, "", None, " \t\n"]


def test_token_counts_equal_the_library(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = [*texts, "a<|endoftext|> b<|endoftext|><|endoftext|>"]
    found = token_counts.with_token_counts(table(spark, texts), path).collect()
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in found} == expected
    assert {r.n_words for r in found} == {"kept"}
    assert token_counts.with_token_counts(table(spark, []), path).count() == 0


def test_short_and_long_pieces_merge_alike():
    counts = token_counts.PieceCounts(token_counts.read_vocabulary(token_counts.default_vocabulary()))
    for piece in ["", "a", " the", "aaaaaaa", " unbelievably", "éèieré", "&&&***", " international" * 4]:
        data = piece.encode()
        assert counts.short_merged(data) == counts.long_merged(data) == counts.merged(data)


def test_quality_counts_equal_plain_python(spark, texts):
    model = quality.fit_quality_model(table(spark, texts), spark.createDataFrame([(5,), (None,)], "doc_id long"))
    rows = {r.doc_id: r for r in quality.with_quality(table(spark, texts), model).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(BLANK, text)
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        lines = [line for line in text.split("\n") if re.search(BLANK, line)]
        row = rows[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words, row.n_symbols) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
            len(re.findall("[#*$%&|<>]", text)),
        )
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))



def test_quality_model_joins_only_texts_it_may_count(spark, monkeypatch):
    docs = spark.createDataFrame([(k, f"some text {k}") for k in range(60)], "doc_id long, text string")
    kind, joined = type(docs), []
    join = kind.join

    def noted(left, *args, **kwargs):
        joined.append(left)
        return join(left, *args, **kwargs)

    monkeypatch.setattr(kind, "join", noted)
    quality.fit_quality_model(docs, docs)
    with_text = [left.count() for left in joined if "text" in left.columns]
    assert len(with_text) == 1 and 0 < with_text[0] < 55


def test_quality_model_counts_every_trusted_document(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit("good text").alias("text"))
    model = quality.fit_quality_model(docs, docs)
    grams = len("good text") - quality.GRAM + 1
    counted = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) > 0).count()
    # A bucket that no text has shows the total of each side.
    smoothing = 0.5 * (1 << quality.BUCKET_BITS)
    expected = math.log((60_000 * grams + smoothing) / (counted * grams + smoothing))
    assert math.isclose(float(model.ratio.max()), expected, rel_tol=1e-4)

def test_fingerprints_follow_the_next_document(spark, texts):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(table(spark, texts)).collect()}
    plain = [t or "" for t in texts]
    import hashlib

    for i, text in enumerate(plain):
        after, third = plain[i - 1], len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(text)
    assert rows[4].fingerprint == rows[6].fingerprint
    assert fingerprints.fingerprint_documents(table(spark, [])).count() == 0


def test_fingerprint_search_equals_brute_force(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(128) for _ in range(12)]
    values = base + [b ^ sum(1 << k for k in rng.sample(range(128), n)) for b in base for n in (1, 3, 4, 9)]
    rows = spark.createDataFrame([(f"{v:032x}",) for v in values * 2] + [(None,)], "fingerprint string")
    found = {(r.query, r.found, r.bits) for r in fingerprints.near_fingerprints(rows, rows, radius=4).collect()}
    expected = {
        (f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in values for b in values if (a ^ b).bit_count() <= 4
    }
    assert found == expected


def test_pseudonyms_keep_formats_and_links(spark):
    # Personal data and secrets made up for the test.
    first = "Card 4111 1111 1111 1111, +1 (555) 555-0199 from 10.0.0.7 on 1984-02-29, ann@example.org."
    second = "again 4111111111111111 and 10.0.0.7; no card 4111111111111112, no date 2023-02-30; password=hunter2hunter2"
    docs = table(spark, [first, second, "", None, "nothing"])
    rows = {r.doc_id: r for r in pseudonyms.with_pseudonyms(docs, "key", count="n").collect()}
    assert [rows[i].n for i in range(5)] == [5, 3, 0, 0, 0]
    assert [rows[i].text for i in (2, 3, 4)] == ["", None, "nothing"]
    shape = r"Card (\d{4} \d{4} \d{4} \d{4}), \+1 \(\d{3}\) \d{3}-\d{4} from ([\d.]+) on \d{4}-\d\d-\d\d, \w+@example.com\."
    card, address = re.fullmatch(shape, rows[0].text).groups()
    assert card.replace(" ", "") in rows[1].text and address in rows[1].text and address != "10.0.0.7"
    assert "4111111111111112" in rows[1].text and "2023-02-30" in rows[1].text and "hunter2" not in rows[1].text
    digits = [int(c) for c in card.replace(" ", "")][::-1]
    assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


def test_phone_numbers_of_all_layouts_are_replaced(spark):
    # Phone numbers and look-alikes made up for the test.
    phones = [
        "+1 (555) 555-0199", "+1 555-555-0199", "(555) 555-0199", "555-555-0199", "555.555.0199", "1-555-555-0199",
        "+15555550199", "+44 20 7946 0958", "+44 (0)20 7946 0958", "020 7946 0958", "(020) 7946 0958", "+4930123456",
        "030/1234567", "0171 1234567", "01 23 45 67 89", "+33 1 23 45 67 89", "+353 1 234 5678",
    ]
    others = ["03.04.2024 12:30", "03-04-2024 12", "+1234567", "4111 1111 1111 1112", "12 345 678", "3.14159265358", "1234567890"]
    texts = [f"call {p}, or {p} 2024." for p in phones] + [f"see {o}, or {o}." for o in others]
    texts += ["+4930123456 10.0.0.7 and +44 20 7946 0958 4111 1111 1111 1111"]
    rows = {r.doc_id: r for r in pseudonyms.with_pseudonyms(table(spark, texts), "key", count="n").collect()}
    layout = lambda text: re.sub(r"\d", "0", text)
    for k, number in enumerate(phones):
        first = rows[k].text[5 : 5 + len(number)]
        assert first != number and layout(first) == layout(number) and number not in rows[k].text, number
        assert first[:2] == number[:2] or number[0] != "+", number
    assert len({re.sub(r"\D", "", rows[k].text[5:].split(",")[0])[-10:] for k in range(7)}) == 1
    for k, text in enumerate(texts[len(phones) : -1], len(phones)):
        assert rows[k].text == text
    assert rows[len(texts) - 1].n == 4


def test_secrets_of_letters_alone_are_replaced(spark):
    # Secrets made up for the test; no text holds a digit or an at sign.
    docs = table(spark, ["my password=correcthorse here", "Token: 'abcdefghij'", "key " + "abcdefab" * 4, "note: nothing"])
    rows = {r.doc_id: r for r in pseudonyms.with_pseudonyms(docs, "key", count="n").collect()}
    assert [rows[i].n for i in range(4)] == [1, 1, 1, 0]
    assert not re.search("correcthorse|abcdef", " ".join(r.text for r in rows.values()))
    assert rows[0].text.startswith("my password=") and rows[3].text == "note: nothing"


def test_digit_permutation_is_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    found = {r[0] for r in numbers.select(pseudonyms.permuted_digits("key", F.col("n"))).collect()}
    assert found == {f"{n:03d}" for n in range(1000)}


def test_url_rules_and_model(spark):
    urls = {
        "https://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2#t": ("example.org", "/en/2", "org/", "allow"),
        "http://b.com/fr/": ("b.com", "/fr/", "com/fr/", "allow"),
        "http://notcom/de/": ("notcom", "/de/", None, None),
        "http://b.org?q=/": ("b.org", "", None, None),
        "no scheme": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] * 2, "page_id long, url string")
    rows = url_filter.judge_urls(pages).collect()
    assert len(rows) == 2 * len(urls)
    for row in rows:
        host, path, rule, verdict = urls[row.url]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_toxicity_is_learned_on_held_out_texts(spark):
    # Made-up texts; "vile" marks the toxic ones.
    rng = random.Random(1)
    words = [f"w{k}" for k in range(80)]
    texts = [" ".join([*rng.choices(words, k=40), *(["Vile!"] if i % 4 == 0 else [])]) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(300, None)], "doc_id long, toxic int")
    docs = table(spark, [*texts, "", None])
    scores = {r.doc_id: r.score for r in toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((scores[i] > 0.7) == (i % 4 == 0) for i in range(300, 400))
    assert 0 <= scores[400] == scores[401] < 0.7


def test_long_and_odd_secrets_leave_nothing_readable(spark):
    # Made-up secrets.
    secrets = ["a1B2" * 46, "abcdefghij.klmnopqrst.uvwx", "hunter2!hunter2", "pass@word.example=1"]
    texts = [f"password={s} end" for s in secrets] + [f'secret: "{s}", end' for s in secrets] + ["key " + "0123abcd" * 16 + " end"]
    rows = {r.doc_id: r for r in pseudonyms.with_pseudonyms(table(spark, texts), "key", count="n").collect()}
    for k, secret in enumerate([*secrets, *secrets, "0123abcd" * 16]):
        assert rows[k].n == 1 and rows[k].text.endswith("end")
        assert not any(secret[at : at + 6] in rows[k].text for at in range(len(secret) - 5))
    assert all(rows[k].text.startswith("password=") for k in range(4))
