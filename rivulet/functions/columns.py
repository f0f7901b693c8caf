"""Column expressions shared by the jobs. All are JVM-side built-ins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def report_period(date_col) -> Column:
    """Calendar month of a date as ``yyyy-MM`` (upper-case MM: month, not minutes)."""
    return F.date_format(date_col, "yyyy-MM")


def days_between(end_col, start_col) -> Column:
    """Whole days from ``start_col`` to ``end_col``; negative when the end comes first."""
    return F.datediff(end_col, start_col)


def load_timestamp(run_ts: dt.datetime | str | None = None) -> Column:
    """One load time per run, as a time-zone-free timestamp literal."""
    if run_ts is None:
        return F.localtimestamp()
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts)
    return F.lit(run_ts).cast("timestamp_ntz")


def latest_of(cols, default=None) -> Column:
    """Greatest non-NULL value of ``cols``, or ``default`` when all are NULL."""
    out = F.greatest(*cols)
    return out if default is None else F.coalesce(out, F.lit(default))


def parse_number(text_col, type_name: str) -> Column:
    """Text with a decimal comma to a number; NULL when it does not convert."""
    return F.translate(F.trim(text_col), ",", ".").try_cast(type_name)


def parse_date(text_col, fmt: str = "dd.MM.yyyy") -> Column:
    """Feed text to a date in an explicit format; NULL when it does not parse."""
    return F.try_to_timestamp(text_col, F.lit(fmt)).cast("date")


def attribute_name(line_col) -> Column:
    """The word after a list number (``"12. name  text"`` gives ``name``); NULL if none."""
    return F.nullif(F.regexp_extract(line_col, r"\d.\s(\w+)\s", 1), F.lit(""))


def id_from_path(path_col) -> Column:
    """The run of digits right before the final extension of a file path."""
    return F.nullif(F.regexp_extract(path_col, r"(\d+)\.[^./]*$", 1), F.lit("")).cast("long")


def label_from_path(path_col) -> Column:
    """1.0 for a base name starting with ``dog``, 0.0 for ``cat`` (any case), else NULL."""
    base = F.lower(F.substring_index(path_col, "/", -1))
    return (
        F.when(base.startswith("dog"), F.lit(1.0))
        .when(base.startswith("cat"), F.lit(0.0))
        .otherwise(F.lit(None).cast("double"))
    )


def format_score(x_col, decimals: int = 6) -> Column:
    """Fixed-point text with ``decimals`` places, as ``%f`` gives it."""
    return F.format_string(f"%.{decimals}f", x_col)


def decode_label(code_col, names: dict) -> Column:
    """Display name of a class code from a small fixed mapping; NULL for other codes."""
    pairs = []
    for key, value in names.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), code_col)


def seeded_hash(seed, key_col) -> Column:
    """Integer value of the first eight hex digits of md5('<seed>:<key>').

    Deterministic per key, independent of partitioning, and the same value a
    SQL engine gets from ``('0x' || left(md5(...), 8))::bigint``.
    """
    text = F.concat(F.lit(f"{seed}:"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
