"""Source rows to stream events, and events to JSON records with partition keys.

An event carries a fixed envelope and ``data``, a map of every column of its
source row to text. Wrapping, mixing, sampling and encoding are all column
expressions over distributed rows; nothing is gathered on one machine.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.clean import run_clock
from orderflow.operators.envelope import (
    ENVELOPE_FIELDS,
    ITEM_ADDED,
    ORDER_SNAPSHOT,
    PAYMENT_RECEIVED,
)


def _payload(df: DataFrame) -> Column:
    """A map from each column name to that row's text ('' for null)."""
    pairs = []
    for c in df.columns:
        pairs += [F.lit(c), F.coalesce(F.col(c).cast("string"), F.lit(""))]
    return F.create_map(*pairs)


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def order_events(orders: DataFrame) -> DataFrame:
    """ORDER_SNAPSHOT per order line; event_time is the purchase timestamp."""
    return orders.select(
        F.lit(ORDER_SNAPSHOT).alias("event_type"),
        _text("order_purchase_timestamp").alias("event_time"),
        _text("order_id").alias("order_id"),
        _text("customer_id").alias("customer_id"),
        _text("order_status").alias("order_status"),
        _payload(orders).alias("data"),
    )


def item_events(items: DataFrame) -> DataFrame:
    """ITEM_ADDED per item line; event_time is the shipping limit."""
    return items.select(
        F.lit(ITEM_ADDED).alias("event_type"),
        _text("shipping_limit_date").alias("event_time"),
        _text("order_id").alias("order_id"),
        _text("product_id").alias("product_id"),
        _text("seller_id").alias("seller_id"),
        _payload(items).alias("data"),
    )


def payment_events(payments: DataFrame, now: datetime | None = None) -> DataFrame:
    """PAYMENT_RECEIVED per payment line, stamped with the run's clock."""
    return payments.select(
        F.lit(PAYMENT_RECEIVED).alias("event_type"),
        F.date_format(run_clock(now), "yyyy-MM-dd HH:mm:ss").alias("event_time"),
        _text("order_id").alias("order_id"),
        _payload(payments).alias("data"),
    )


def union_events(*parts: DataFrame) -> DataFrame:
    """Bag union of event tables under the full envelope; absent fields are null."""
    columns = ENVELOPE_FIELDS + ["data"]
    aligned = [
        p.select([F.col(c) if c in p.columns else F.lit(None).cast("string").alias(c) for c in columns])
        for p in parts
    ]
    out = aligned[0]
    for p in aligned[1:]:
        out = out.unionByName(p)
    return out


def sample_events(events: DataFrame, n: int = 50000, seed: int = 0) -> DataFrame:
    """A seeded uniform sample of min(n, count) events, in random order.

    Each row's place comes from a hash of the seed, its content and, for
    repeated lines, a running number, so the same input gives the same sample
    however its files are split. The event time is left out: payments carry
    the clock of the run.
    """
    content = [F.to_json(f.name) if f.dataType.typeName() == "map" else F.col(f.name)
               for f in events.schema if f.name != "event_time"]
    hashed = events.withColumn("_row", F.xxhash64(*content))
    copies = hashed.withColumn("_copy", F.row_number().over(Window.partitionBy("_row").orderBy("_row")))
    placed = copies.withColumn("_place", F.xxhash64(F.lit(seed), "_row", "_copy"))
    # Places are spread evenly, so the first n lie below a known share of all places, give or take a little.
    # Only these rows are sorted; should they be too few, a larger share is taken.
    total = events.count()
    share = (n + 10 * n**0.5 + 100) / max(total, 1)
    while share < 1:
        low = placed.filter(F.col("_place") < int((share - 0.5) * 2**64))
        if low.count() >= n:
            placed = low
            break
        share *= 2
    return placed.orderBy("_place", "_row", "_copy").limit(n).drop("_row", "_copy", "_place")


def partition_key() -> Column:
    """The stream partition key: order_id, or 'unknown' when null or empty."""
    return F.coalesce(F.nullif(F.col("order_id"), F.lit("")), F.lit("unknown"))


def serialize_events(events: DataFrame) -> DataFrame:
    """Each event as a JSON object (null fields omitted) with its partition key."""
    body = F.to_json(F.struct(*[F.col(c) for c in ENVELOPE_FIELDS + ["data"] if c in events.columns]))
    return events.select("event_type", "order_id", partition_key().alias("partition_key"), body.alias("json"))
