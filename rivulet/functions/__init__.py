"""Scalar column functions. Each returns a ``Column`` built from Spark built-ins."""

from rivulet.functions.columns import (
    attribute_name,
    days_between,
    decode_label,
    format_score,
    id_from_path,
    label_from_path,
    latest_of,
    load_timestamp,
    parse_date,
    parse_number,
    report_period,
    seeded_hash,
)

__all__ = [
    "attribute_name",
    "days_between",
    "decode_label",
    "format_score",
    "id_from_path",
    "label_from_path",
    "latest_of",
    "load_timestamp",
    "parse_date",
    "parse_number",
    "report_period",
    "seeded_hash",
]
