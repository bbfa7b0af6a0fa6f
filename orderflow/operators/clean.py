"""Typing, validation and first-seen de-duplication of routed events.

The same functions serve the batch jobs and the streaming pipeline. Order of
steps matters and is fixed here: project, validate, then de-duplicate, so an
invalid record never claims a key.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import finite_double, normalized_label, text_timestamp, truncated_int
from orderflow.operators.envelope import route

ORDER_KEYS = ["order_id"]
ITEM_KEYS = ["order_id", "order_item_id"]
PAYMENT_KEYS = ["order_id", "payment_sequential"]
NULLABLE_KEYS = {"payment_sequential"}  # valid rows have all other keys

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "purchase_ts",
    "approved_ts",
    "carrier_ts",
    "delivered_ts",
    "estimated_ts",
    "ingested_at",
    "delivery_days",
    "delivery_delay_days",
    "purchase_date",
]
ITEM_COLUMNS = [
    "order_id",
    "product_id",
    "seller_id",
    "order_item_id",
    "shipping_limit_ts",
    "price",
    "freight_value",
    "ingested_at",
]
PAYMENT_COLUMNS = [
    "order_id",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
    "ingested_at",
]

# Per dataset: the columns it stores and the key that de-duplicates it.
DATASETS = {
    "orders": (ORDER_COLUMNS, ORDER_KEYS),
    "items": (ITEM_COLUMNS, ITEM_KEYS),
    "payments": (PAYMENT_COLUMNS, PAYMENT_KEYS),
}


def run_clock(now: datetime | None = None) -> Column:
    """The run's clock as a zone-less timestamp: ``now`` if given, else the query start."""
    if now is None:
        return F.localtimestamp()
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def with_clock(df: DataFrame, now: datetime | None = None, name: str = "ingested_at") -> DataFrame:
    return df.withColumn(name, run_clock(now))


def _payload(key: str) -> Column:
    return F.col("data")[key]


def project_orders(events: DataFrame, keep: Iterable[str] = ("sequence_number",)) -> DataFrame:
    """Order snapshots typed: ids, normalized status and five timestamps.

    The carrier hand-over is read from ``order_delivered_carrier_at`` and,
    when that key is absent, from ``order_delivered_carrier_date``.
    """
    carrier = F.coalesce(_payload("order_delivered_carrier_at"), _payload("order_delivered_carrier_date"))
    return route(events, "orders").select(
        *keep,
        "order_id",
        "customer_id",
        normalized_label(F.col("order_status")).alias("order_status"),
        text_timestamp(_payload("order_purchase_timestamp")).alias("purchase_ts"),
        text_timestamp(_payload("order_approved_at")).alias("approved_ts"),
        text_timestamp(carrier).alias("carrier_ts"),
        text_timestamp(_payload("order_delivered_customer_date")).alias("delivered_ts"),
        text_timestamp(_payload("order_estimated_delivery_date")).alias("estimated_ts"),
    )


def with_delivery_metrics(orders: DataFrame) -> DataFrame:
    """purchase_date, delivery_days and delivery_delay_days, in calendar days.

    Both day counts are null when either side is null (undelivered orders);
    a negative delay means the order arrived early.
    """
    return orders.withColumns(
        {
            "purchase_date": F.to_date("purchase_ts"),
            "delivery_days": F.datediff(F.to_date("delivered_ts"), F.to_date("purchase_ts")),
            "delivery_delay_days": F.datediff(F.to_date("delivered_ts"), F.to_date("estimated_ts")),
        }
    )


def project_items(events: DataFrame, keep: Iterable[str] = ("sequence_number",)) -> DataFrame:
    """Item events typed: ids, item number, shipping limit, price and freight."""
    return route(events, "items").select(
        *keep,
        "order_id",
        "product_id",
        "seller_id",
        truncated_int(_payload("order_item_id")).alias("order_item_id"),
        text_timestamp(_payload("shipping_limit_date")).alias("shipping_limit_ts"),
        finite_double(_payload("price")).alias("price"),
        finite_double(_payload("freight_value")).alias("freight_value"),
    )


def project_payments(events: DataFrame, keep: Iterable[str] = ("sequence_number",)) -> DataFrame:
    """Payment events typed: sequence, normalized type, instalments and value."""
    return route(events, "payments").select(
        *keep,
        "order_id",
        truncated_int(_payload("payment_sequential")).alias("payment_sequential"),
        normalized_label(_payload("payment_type")).alias("payment_type"),
        truncated_int(_payload("payment_installments")).alias("payment_installments"),
        finite_double(_payload("payment_value")).alias("payment_value"),
    )


def order_is_valid() -> Column:
    """An order id (the empty string counts) and a parsable purchase time."""
    return F.col("order_id").isNotNull() & F.col("purchase_ts").isNotNull()


def item_is_valid() -> Column:
    """Order id, item number and price present; zero or negative prices pass."""
    return F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull() & F.col("price").isNotNull()


def payment_is_valid() -> Column:
    """An order id and a value above zero; a missing sequence passes."""
    return F.col("order_id").isNotNull() & (F.col("payment_value") > 0)


def valid_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(order_is_valid())


def valid_items(items: DataFrame) -> DataFrame:
    return items.filter(item_is_valid())


def valid_payments(payments: DataFrame) -> DataFrame:
    return payments.filter(payment_is_valid())


def keep_first(df: DataFrame, keys: list[str], order_col: str = "sequence_number") -> DataFrame:
    """One row per key: the row with the smallest ``order_col``; null keys group together.

    Expressed as a grouped minimum over a struct led by the order column, so
    Spark pre-aggregates on the map side: a hot key that carries a third of
    all rows is reduced to one row per input partition before the shuffle,
    instead of landing whole in one task as a window over the key would.
    """
    rest = [c for c in df.columns if c not in keys and c != order_col]
    winner = F.min(F.struct(order_col, *rest)).alias("_first")
    return (
        df.groupBy(*keys)
        .agg(winner)
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order_col, *rest]])
        .select(*df.columns)
    )


def clean_orders(events: DataFrame, now: datetime | None = None, order_col: str = "sequence_number") -> DataFrame:
    """Cleaned orders: typed, valid, first snapshot per order, with delivery metrics."""
    firsts = keep_first(valid_orders(project_orders(events, keep=[order_col])), ORDER_KEYS, order_col)
    return with_delivery_metrics(with_clock(firsts, now)).select(ORDER_COLUMNS)


def clean_items(events: DataFrame, now: datetime | None = None, order_col: str = "sequence_number") -> DataFrame:
    """Cleaned items: typed, valid, first row per (order_id, order_item_id)."""
    firsts = keep_first(valid_items(project_items(events, keep=[order_col])), ITEM_KEYS, order_col)
    return with_clock(firsts, now).select(ITEM_COLUMNS)


def clean_payments(events: DataFrame, now: datetime | None = None, order_col: str = "sequence_number") -> DataFrame:
    """Cleaned payments: typed, valid, first row per (order_id, payment_sequential)."""
    firsts = keep_first(valid_payments(project_payments(events, keep=[order_col])), PAYMENT_KEYS, order_col)
    return with_clock(firsts, now).select(PAYMENT_COLUMNS)


CLEANERS = {"orders": clean_orders, "items": clean_items, "payments": clean_payments}
