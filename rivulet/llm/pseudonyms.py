"""Format-preserving pseudonyms for personal data in texts, in Spark SQL functions alone.

Valid card numbers, phone numbers, IP addresses and dates are permuted within their own
format by a keyed Feistel network, so a pseudonym looks like what it replaces, equal
values get equal pseudonyms in every document, and different values stay different.
E-mail addresses and access tokens, which have no fixed set of values to permute, get
keyed hashes of the same shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.landing import read_table

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]{1,64}@[A-Za-z0-9\-]{1,63}(?:\.[A-Za-z0-9\-]{1,63}){1,8}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ADDRESS = rf"(?<!\d)(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)"
DATE = r"(?<!\d)(?:19|20)\d\d-\d\d-\d\d(?!\d)"
CARD = r"(?<!\d)(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ \-]\d{4}){3}|\d{4}[ \-]\d{6}[ \-]\d{4,5})(?!\d)"
#: No digit of a phone number starts another value that follows it.
NEXT = rf"[ .\-/()]{{0,2}}(?!{ADDRESS}|{DATE}|{CARD}(?![ \-]\d{{4}}))\d"
#: 8 to 15 digits with the country code; exactly 11 under +1.
INTERNATIONAL = rf"\+(?:1(?:{NEXT}){{10}}(?!\d)|[1-9](?:{NEXT}){{7,14}}(?!\d))"
#: Ten digits as 3-3-4, or 9 to 12 digits that start with a trunk 0 and are not a day and a time.
NATIONAL = (
    r"(?<![0-9A-Za-z_])(?<!\d[.\-/])(?:(?:1[ .\-])?(?:\(\d{3}\) ?|[2-9]\d\d[ .\-])\d{3}[ .\-]\d{4}"
    r"|(?!\d\d[ .\-/]\d\d[ .\-/]\d{4}(?!\d))(?:\(0[1-9]\d{0,3}\) ?|0[1-9]\d{0,3}[ \-/])"
    rf"(?=(?:[ \-/]?\d){{6,10}}(?!\d))\d(?:{NEXT}){{5,9}})(?!\d)(?![.\-/]\d)"
)
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
SECRET = r"(?<![0-9A-Za-z])(?=\d*[a-f])[0-9a-f]{32,}(?![0-9A-Za-z])"
NAMED = r"(?i:password|passwd|secret|token|api_?key)[\"']? {0,2}[=:] {0,2}[\"']?"
#: The value goes on to the closing quote or the next blank, however long it is.
ASSIGNED = NAMED + r"(?=[A-Za-z0-9_\-+/])[^\s\"']{8,}"
PERSONAL = "|".join([EMAIL, INTERNATIONAL, ADDRESS, DATE, ASSIGNED, SECRET, CARD, NATIONAL])

#: Every match of ``PERSONAL`` holds one of these; texts without any skip the longer search.
HINT = r"[\d@=:]|[a-f]{32}"


def keyed(key: str, *parts: Column) -> Column:
    """Hexadecimal SHA-256 of the key and the parts."""
    return F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)


def permuted(key: str, left: Column, right: Column, lefts: Column, rights: Column) -> Column:
    """Feistel permutation of the pairs (0..lefts-1, 0..rights-1): fields left and right.

    Each round adds a keyed hash of one half to the other, modulo that half's size, and
    swaps them. An even number of rounds puts each half back in its place.
    """
    def round_(state: Column, number: Column) -> Column:
        pushed = F.conv(F.substring(keyed(key, number.cast("string"), state["right"].cast("string")), 1, 15), 16, 10)
        return F.struct(
            state["right"].alias("left"),
            ((state["left"] + pushed.cast("long") % state["lefts"]) % state["lefts"]).alias("right"),
            state["rights"].alias("lefts"), state["lefts"].alias("rights"),
        )

    start = F.struct(
        left.cast("long").alias("left"), right.cast("long").alias("right"),
        lefts.cast("long").alias("lefts"), rights.cast("long").alias("rights"),
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, round_)


def permuted_digits(key: str, digits: Column) -> Column:
    """Another string of as many digits (2 to 36); a permutation of all of them."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0")
    pair = permuted(key, digits.substr(F.lit(1), half), digits.substr(half + 1, rest), size(half), size(rest))
    return F.concat(F.lpad(pair["left"].cast("string"), half, "0"), F.lpad(pair["right"].cast("string"), rest, "0"))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def refilled(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced by ``digits`` in order; other characters stay."""
    def put(char: Column, at: Column) -> Column:
        place = F.length(digits_of(layout.substr(F.lit(1), at + 1)))
        return F.when(char.rlike(r"\d"), digits.substr(place, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(layout, ""), put), "")


def check_sum(digits: Column) -> Column:
    """Luhn sum modulo 10: every second digit from the right, starting with the second, is doubled."""
    def term(char: Column, at: Column) -> Column:
        digit = char.cast("int")
        doubled = (F.length(digits) - at) % 2 == 0
        return F.when(doubled, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    terms = F.transform(F.split(digits, ""), term)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10


def card(key: str, value: Column) -> Column:
    """Another valid card number of the same layout; numbers with a wrong check digit stay."""
    digits = digits_of(value)
    payload = permuted_digits(key, digits.substr(F.lit(1), F.length(digits) - 1))
    check = (10 - check_sum(F.concat(payload, F.lit("0")))) % 10
    renewed = refilled(value, F.concat(payload, check.cast("string")))
    return F.when(check_sum(digits) == 0, renewed).otherwise(value)


def phone(key: str, value: Column) -> Column:
    """Another number of the same layout, under the same country code if it has one.

    A national number of ten digits gets the digits that it gets behind a country code.
    """
    digits = digits_of(value)
    kept = lambda pattern: F.regexp_extract(digits, pattern, 0)
    code = F.when(value.startswith("+"), kept(COUNTRY)).otherwise(kept(r"^1(?=\d{10}$)"))
    rest = digits.substr(F.length(code) + 1, F.length(digits))
    return refilled(value, F.concat(code, permuted_digits(key, rest)))


def address(key: str, value: Column) -> Column:
    part = F.split(value, r"\.")
    octet = lambda at: part[at].cast("long")
    half = F.lit(1 << 16)
    pair = permuted(key, octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), half, half)
    halves = [pair["left"], pair["right"]]
    return F.concat_ws(".", *(x.cast("string") for h in halves for x in (F.floor(h / 256), h % 256)))


def date(key: str, value: Column) -> Column:
    """Another day between 1900-01-01 and 2100-05-01; strings that are no date stay."""
    first = F.lit("1900-01-01").cast("date")
    days = F.date_diff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), first)
    pair = permuted(key, F.floor(days / 270), days % 270, F.lit(271), F.lit(270))
    moved = F.date_add(first, (pair["left"] * 270 + pair["right"]).cast("int"))
    return F.when(days.isNull(), value).otherwise(F.date_format(moved, "yyyy-MM-dd"))


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of one matched value, by the format it has."""
    name = F.regexp_extract(value, f"^{NAMED}", 0)
    secret = value.substr(F.length(name) + 1, F.length(value))
    hidden = F.concat(name, keyed(key, secret).substr(F.lit(1), F.length(secret)))
    return (
        F.when(name != "", hidden)
        .when(value.contains("@"), F.concat(keyed(key, F.lower(value)).substr(1, 16), F.lit("@example.com")))
        .when(value.startswith("+"), phone(key, value))
        .when(value.rlike(f"^{ADDRESS}$"), address(key, value))
        .when(value.rlike(f"^{DATE}$"), date(key, value))
        .when(value.rlike("[A-Za-z]"), hidden)
        .when(F.length(digits_of(value)) < 13, phone(key, value))
        .otherwise(card(key, value))
    )


def with_pseudonyms(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Replace the personal data in column ``text`` by pseudonyms under the secret ``key``.

    Whole texts are searched. NULL and empty texts stay as they are; so does everything
    that only looks like personal data, such as a number whose check digit is wrong. All
    other columns and all rows pass through. ``count`` names a column to add with the
    number of values replaced. One narrow pass without Python on the executors.
    """
    body = F.col(f"`{text}`")
    found = F.when(body.rlike(HINT), F.regexp_extract_all(body, F.lit(PERSONAL), F.lit(0)))
    # One projection for each step, so that each array is built once and then referred to.
    steps = docs.withColumn("__found", found).withColumn(
        "__renewed", F.when(F.size("__found") > 0, F.transform("__found", lambda value: pseudonym(key, value)))
    )
    between = F.zip_with(
        F.split(body, PERSONAL, -1), "__renewed", lambda kept, new: F.concat(kept, F.coalesce(new, F.lit("")))
    )
    replaced = F.when(F.col("__renewed").isNull(), body).otherwise(F.array_join(between, ""))
    changed = F.filter(F.zip_with("__found", "__renewed", lambda old, new: old != new), lambda differs: differs)
    columns = [
        replaced.alias(text) if name == text else F.col(f"`{name}`") for name in docs.columns if name != count
    ]
    if count:
        columns.append(F.coalesce(F.size(changed), F.lit(0)).cast("long").alias(count))
    return steps.select(*columns)


def document_pseudonyms(spark: SparkSession, root: str, key: str = "set-your-own-key") -> DataFrame:
    """Every document with its personal data replaced, and the number of values replaced."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_pseudonyms(docs, key, count="n_replaced")
