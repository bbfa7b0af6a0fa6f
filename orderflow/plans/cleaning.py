"""Batch cleaning of the stream records: the lake's three datasets and their steps.

Every job reads ``event_records`` of a data folder and returns a DataFrame;
expected-result SQL for each lives in ``cleaning_sql``. The full pipeline parses
each record once, routes it by exact event type, types the payload,
validates, and keeps the first received valid row per key.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import finite_double, text_timestamp, truncated_int
from orderflow.operators import clean as C
from orderflow.operators.envelope import (
    ALL_PAYLOAD,
    ITEM_PAYLOAD,
    ORDER_PAYLOAD,
    PAYMENT_PAYLOAD,
    decode_records,
    parse_envelope,
    parse_events,
    route_name,
)
from orderflow.session import new_run_folder
from orderflow.sources.tables import event_records


def parsed_records(spark: SparkSession, data_dir: str, payload_keys=None, keep=("sequence_number",)) -> DataFrame:
    """Stream records parsed into envelope columns; ``payload_keys`` narrows the payload."""
    decoded = decode_records(event_records(spark, data_dir), keep=keep)
    return parse_events(decoded, "json_str", payload_keys, keep)


def decoded_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's bytes as UTF-8 JSON text, malformed ones unchanged."""
    return decode_records(event_records(spark, data_dir))


def envelope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record parsed into the fixed envelope with a text payload map."""
    return parse_envelope(decode_records(event_records(spark, data_dir)))


def routed_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records routed to 'orders', 'items' or 'payments' by exact event type."""
    events = parsed_records(spark, data_dir, payload_keys=[])
    return events.select("sequence_number", route_name().alias("route")).filter(F.col("route").isNotNull())


def typed_orders_job(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Every order snapshot typed, repeats kept, stamped with the run clock."""
    orders = C.project_orders(parsed_records(spark, data_dir, ORDER_PAYLOAD))
    return C.with_clock(orders, now)


def delivery_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase date and delivery day counts for every typed order snapshot."""
    orders = C.with_delivery_metrics(C.project_orders(parsed_records(spark, data_dir, ORDER_PAYLOAD)))
    return orders.select("sequence_number", "purchase_date", "delivery_days", "delivery_delay_days")


def typed_items_job(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Every item event typed, repeats kept, stamped with the run clock."""
    return C.with_clock(C.project_items(parsed_records(spark, data_dir, ITEM_PAYLOAD)), now)


def typed_payments_job(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Every payment event typed, repeats kept, stamped with the run clock."""
    return C.with_clock(C.project_payments(parsed_records(spark, data_dir, PAYMENT_PAYLOAD)), now)


def valid_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = C.valid_orders(C.project_orders(parsed_records(spark, data_dir, ORDER_PAYLOAD)))
    return orders.select("sequence_number", "order_id", "order_status", "purchase_ts")


def valid_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    items = C.valid_items(C.project_items(parsed_records(spark, data_dir, ITEM_PAYLOAD)))
    return items.select("sequence_number", "order_id", "order_item_id", "price", "freight_value")


def valid_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = C.valid_payments(C.project_payments(parsed_records(spark, data_dir, PAYMENT_PAYLOAD)))
    return payments.select("sequence_number", "order_id", "payment_sequential", "payment_value")


def first_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first received valid snapshot per order; later status updates are dropped."""
    orders = C.valid_orders(C.project_orders(parsed_records(spark, data_dir, ORDER_PAYLOAD)))
    firsts = C.keep_first(orders.select("sequence_number", "order_id", "order_status"), C.ORDER_KEYS)
    return firsts.select("order_id", "sequence_number", "order_status")


def first_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first received valid row per order item."""
    items = C.valid_items(C.project_items(parsed_records(spark, data_dir, ITEM_PAYLOAD)))
    firsts = C.keep_first(items.select("sequence_number", "order_id", "order_item_id", "price"), C.ITEM_KEYS)
    return firsts.select("order_id", "order_item_id", "sequence_number", "price")


def first_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first received valid row per order payment; a missing sequence is one key."""
    payments = C.valid_payments(C.project_payments(parsed_records(spark, data_dir, PAYMENT_PAYLOAD)))
    cols = ["sequence_number", "order_id", "payment_sequential", "payment_value"]
    firsts = C.keep_first(payments.select(cols), C.PAYMENT_KEYS)
    return firsts.select("order_id", "payment_sequential", "sequence_number", "payment_value")


def clean_orders_job(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    return C.clean_orders(parsed_records(spark, data_dir, ORDER_PAYLOAD), now)


def clean_items_job(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    return C.clean_items(parsed_records(spark, data_dir, ITEM_PAYLOAD), now)


def clean_payments_job(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    return C.clean_payments(parsed_records(spark, data_dir, PAYMENT_PAYLOAD), now)


def cleaned_datasets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned orders, items and payments.

    Each is read from the records on its own, with the payload fields that it
    needs, so a report pays only for the datasets that it uses and nothing is stored.
    """
    return clean_orders_job(spark, data_dir), clean_items_job(spark, data_dir), clean_payments_job(spark, data_dir)


def record_outcomes(records: DataFrame, keep: Iterable[str] = ("sequence_number",)) -> DataFrame:
    """Each record with the first rule it fails, if any, in column ``failed``.

    Rules, in order: malformed, unknown_type, missing_order_id, then the
    route's own rule (bad_purchase_ts; bad_item_id, missing_price;
    bad_payment_value). ``sub_key`` numbers the item or payment of the order.
    """
    decoded = decode_records(records, keep=keep)
    events = parse_events(decoded, "json_str", ALL_PAYLOAD, keep=keep)
    d = F.col("data")
    is_order = F.col("event_type") == "ORDER_SNAPSHOT"
    is_item = F.col("event_type") == "ITEM_ADDED"
    is_payment = F.col("event_type") == "PAYMENT_RECEIVED"
    item_id = truncated_int(d["order_item_id"])
    price = finite_double(d["price"])
    value = finite_double(d["payment_value"])
    failed = (
        F.when(F.col("malformed"), "malformed")
        .when(~(is_order | is_item | is_payment) | F.col("event_type").isNull(), "unknown_type")
        .when(F.col("order_id").isNull(), "missing_order_id")
        .when(is_order & text_timestamp(d["order_purchase_timestamp"]).isNull(), "bad_purchase_ts")
        .when(is_item & item_id.isNull(), "bad_item_id")
        .when(is_item & price.isNull(), "missing_price")
        .when(is_payment & ~F.coalesce(value > 0, F.lit(False)), "bad_payment_value")
    )
    sub_key = F.when(is_item, item_id).when(is_payment, truncated_int(d["payment_sequential"]))
    return events.select(*keep, "event_type", "order_id", sub_key.alias("sub_key"), failed.alias("failed"))


def rejected_records_job(spark: SparkSession, data_dir: str, keep_dir: str | None = None) -> DataFrame:
    """Count of records per (event_type, outcome); every record has one outcome.

    The rejected records themselves, with their text and outcome, are written
    as Parquet under ``keep_dir`` (a new folder under the storage root by
    default) for inspection. Only the narrow per-record outcome is
    checkpointed; record text is joined back for rejected records alone, on
    the unique sequence number.
    """
    records = event_records(spark, data_dir)
    checked = record_outcomes(records).checkpoint()
    valid = checked.filter(F.col("failed").isNull())
    winners = valid.groupBy("event_type", "order_id", "sub_key").agg(F.min("sequence_number").alias("sequence_number"))
    flagged = checked.join(winners.select("sequence_number", F.lit(True).alias("first")), "sequence_number", "left")
    outcome = F.coalesce(F.col("failed"), F.when(F.col("first"), F.lit("kept")).otherwise(F.lit("duplicate")))
    outcomes = flagged.select("sequence_number", "event_type", outcome.alias("outcome"))
    rejected = outcomes.filter(F.col("outcome") != "kept").join(
        decode_records(records, keep=["sequence_number", "arrival_ts"]), "sequence_number"
    )
    target = keep_dir or new_run_folder(spark, "rejected_records")
    rejected.write.mode("errorifexists").partitionBy("outcome").parquet(target)
    return outcomes.groupBy("event_type", "outcome").agg(F.count("*").alias("records"))
