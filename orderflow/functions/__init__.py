"""Scalar column helpers shared by every job."""

from orderflow.functions.lenient import (
    TIMESTAMP_TEXT,
    date_key,
    finite_double,
    normalized_label,
    text_or_empty,
    text_timestamp,
    truncated_int,
)

__all__ = [
    "TIMESTAMP_TEXT",
    "date_key",
    "finite_double",
    "normalized_label",
    "text_or_empty",
    "text_timestamp",
    "truncated_int",
]
