"""Assembling order-item fact rows from the cleaned datasets and the dimensions.

Joins are ordinary equi-joins; Spark picks broadcast or shuffle by runtime
size (adaptive execution), and the skew-join rule splits a hot key. Nothing
here forces a broadcast: dimensions grow with the business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import date_key

ITEM_KEY = ["order_id", "order_item_id"]

FACT_COLUMNS = [
    "transaction_key",
    "order_id",
    "customer_key",
    "product_key",
    "purchase_date_key",
    "approved_date_key",
    "delivered_date_key",
    "order_status",
    "order_item_id",
    "seller_id",
    "payment_type",
    "payment_sequential",
    "payment_installments",
    "item_price",
    "freight_value",
    "payment_value",
    "delivery_days",
    "delivery_delay_days",
    "created_at",
]

PROJECTED_COLUMNS = [
    "order_id",
    "order_item_id",
    "purchase_date_key",
    "approved_date_key",
    "delivered_date_key",
    "order_status",
    "seller_id",
    "payment_type",
    "payment_sequential",
    "payment_installments",
    "item_price",
    "freight_value",
    "payment_value",
    "delivery_days",
    "delivery_delay_days",
]


def join_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each cleaned item paired with its cleaned order; orphans on either side drop out."""
    return items.join(orders.drop("ingested_at"), "order_id", "inner")


def attach_payments(order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Item n of an order gets that order's payment n; items without one keep nulls."""
    p = payments.select(
        F.col("order_id").alias("_p_order"),
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    )
    cond = (F.col("order_id") == F.col("_p_order")) & (F.col("order_item_id") == F.col("payment_sequential"))
    return order_items.join(p, cond, "left").drop("_p_order")


def current_version(dim: DataFrame, natural_key: str, surrogate: str) -> DataFrame:
    return dim.filter(F.col("is_current")).select(natural_key, surrogate)


def lookup_key(rows: DataFrame, dim: DataFrame, natural_key: str, surrogate: str) -> DataFrame:
    """Rows with the surrogate key of their current dimension version; unknown keys drop out."""
    return rows.join(current_version(dim, natural_key, surrogate), natural_key, "inner")


def unloaded(rows: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows whose (order_id, order_item_id) is not yet in the fact; reads only the fact's keys."""
    return rows.join(fact.select(*ITEM_KEY), ITEM_KEY, "left_anti")


def fact_projection(joined: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Fact columns: yyyyMMdd date keys, amounts as decimal(18,2), price as item_price.

    Casting to decimal rounds half away from zero; an amount too large for
    decimal(18,2) fails the job instead of being cut.
    """
    return joined.select(
        *carry,
        "order_id",
        "order_item_id",
        date_key(F.col("purchase_ts")).alias("purchase_date_key"),
        date_key(F.col("approved_ts")).alias("approved_date_key"),
        date_key(F.col("delivered_ts")).alias("delivered_date_key"),
        "order_status",
        "seller_id",
        "payment_type",
        "payment_sequential",
        "payment_installments",
        F.col("price").cast("decimal(18,2)").alias("item_price"),
        F.col("freight_value").cast("decimal(18,2)").alias("freight_value"),
        F.col("payment_value").cast("decimal(18,2)").alias("payment_value"),
        "delivery_days",
        "delivery_delay_days",
    )


def candidate_fact_rows(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    fact: DataFrame | None,
) -> DataFrame:
    """Fact rows not yet loaded, with current customer and product versions and the matching payment.

    The anti-join against the fact's keys runs first, so later joins only see
    new items. Rows grow with each join, so the order's columns are joined late.
    Customers come last, with the rows dealt by customer: those of one
    customer, and so of one customer key, stay in one partition.
    """
    pending = items if fact is None else unloaded(items, fact)
    joined = lookup_key(pending, dim_product, "product_id", "product_key")
    joined = attach_payments(joined, payments)
    joined = join_order_items(orders, joined)
    joined = lookup_key(joined.repartition("customer_id"), dim_customer, "customer_id", "customer_key")
    return fact_projection(joined, carry=("customer_key", "product_key"))
