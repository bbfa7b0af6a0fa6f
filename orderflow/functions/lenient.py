"""Lenient conversions for text that arrives in event payloads and CSV drops.

Payload values travel as JSON text: numbers may be bare or quoted, missing
values are empty strings, and some values are junk ("soon", "x", "NaN").
Every helper here turns bad input into null instead of raising, so the
validity filters downstream decide what to keep. All are built-in Spark
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only timestamp layout the sources write: 'yyyy-MM-dd HH:mm:ss', no zone.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def text_timestamp(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text as a zone-less timestamp, else null.

    The pattern guard rejects date-only or ISO-'T' text that a plain cast
    would accept; ``try_cast`` then rejects impossible dates such as Feb 30.
    """
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def truncated_int(c: Column) -> Column:
    """A number or numeric text truncated toward zero ('2.7' gives 2), else null.

    Going through a decimal accepts '2.0' and '2.7', which a direct integer
    cast rejects; values outside the int range become null. The decimal holds
    27 places, so '2.9999999' is not rounded up first.
    """
    return c.try_cast("decimal(38,27)").try_cast("int")


def finite_double(c: Column) -> Column:
    """A number or numeric text as double; NaN, infinities and other text give null."""
    d = c.try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def normalized_label(c: Column) -> Column:
    """Status and payment-type labels: outer spaces removed, lower-cased.

    Only the space character is trimmed; tabs and non-breaking spaces stay,
    so 'delivered\\t' remains a label of its own.
    """
    return F.lower(F.trim(c))


def text_or_empty(c: Column) -> Column:
    """Any value as text, with null as the empty string."""
    return F.coalesce(c.cast("string"), F.lit(""))


def date_key(c: Column) -> Column:
    """The date of a timestamp or date as the integer yyyyMMdd; null stays null."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
