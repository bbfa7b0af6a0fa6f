"""Decoding, parsing and routing of stream records.

A record's bytes are UTF-8 JSON text of one event: a fixed envelope
(event_type, event_time and the ids of its type) plus a ``data`` object
holding the whole source row. Parsing is lenient: a record that is not a
JSON object yields nulls and is flagged ``malformed``, never an error.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_SNAPSHOT = "ORDER_SNAPSHOT"
ITEM_ADDED = "ITEM_ADDED"
PAYMENT_RECEIVED = "PAYMENT_RECEIVED"

# Route name -> the exact, case-sensitive event type it carries.
ROUTES = {"orders": ORDER_SNAPSHOT, "items": ITEM_ADDED, "payments": PAYMENT_RECEIVED}

ENVELOPE_FIELDS = [
    "event_type",
    "event_time",
    "order_id",
    "customer_id",
    "product_id",
    "seller_id",
    "order_status",
]

# Payload keys each route reads; the cleaning jobs parse only these.
ORDER_PAYLOAD = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
ITEM_PAYLOAD = ["order_item_id", "shipping_limit_date", "price", "freight_value"]
PAYMENT_PAYLOAD = [
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
]
ALL_PAYLOAD = ORDER_PAYLOAD + ITEM_PAYLOAD + PAYMENT_PAYLOAD

_CORRUPT = "_corrupt_record"


def envelope_schema(payload_keys: Iterable[str] | None = None) -> T.StructType:
    """The event schema; ``data`` is a text map, or a struct of the named keys."""
    if payload_keys is None:
        data_type: T.DataType = T.MapType(T.StringType(), T.StringType())
    else:
        data_type = T.StructType([T.StructField(k, T.StringType()) for k in payload_keys])
    fields = [T.StructField(name, T.StringType()) for name in ENVELOPE_FIELDS]
    fields.append(T.StructField("data", data_type))
    return T.StructType(fields)


def decode_records(records: DataFrame, keep: Iterable[str] = ("sequence_number",)) -> DataFrame:
    """Record bytes as text, byte for byte, in column ``json_str``."""
    return records.select(*keep, F.col("data").cast("string").alias("json_str"))


def parse_events(
    df: DataFrame,
    json_col: str = "json_str",
    payload_keys: Iterable[str] | None = None,
    keep: Iterable[str] = ("sequence_number",),
) -> DataFrame:
    """Parse JSON text into envelope columns, ``data`` and a ``malformed`` flag.

    ``payload_keys`` narrows ``data`` to a struct of those keys, which lets the
    JSON reader skip the rest of the payload; ``None`` keeps the full text
    map. Numbers in the payload arrive as their text. A record that is not a
    JSON object has every field null and ``malformed`` true.
    """
    keep = list(keep)
    schema = envelope_schema(payload_keys).add(T.StructField(_CORRUPT, T.StringType()))
    parsed = F.from_json(F.col(json_col), schema, {"columnNameOfCorruptRecord": _CORRUPT})
    # Parse each record once. Later filters on envelope fields would otherwise
    # be pushed below this projection with the parse inlined into every
    # predicate; a (trivially true) nondeterministic guard keeps them above it.
    parsed = F.when(F.spark_partition_id() >= 0, parsed)
    staged = df.select(*keep, parsed.alias("_e"))
    is_object = F.col("_e").isNotNull() & F.col(f"_e.{_CORRUPT}").isNull()
    fields = [F.when(is_object, F.col(f"_e.{name}")).alias(name) for name in ENVELOPE_FIELDS + ["data"]]
    return staged.select(*keep, *fields, (~is_object).alias("malformed"))


def parse_envelope(df: DataFrame, json_col: str = "json_str", keep: Iterable[str] = ("sequence_number",)) -> DataFrame:
    """The fixed envelope with the full payload as a text map."""
    return parse_events(df, json_col, None, keep).drop("malformed")


def route_name() -> Column:
    """'orders', 'items' or 'payments' for the three exact event types, else null."""
    expr = None
    for name, event_type in ROUTES.items():
        expr = (F.when if expr is None else expr.when)(F.col("event_type") == event_type, F.lit(name))
    return expr


def route(events: DataFrame, name: str) -> DataFrame:
    """Events of one route; other types, other casing and nulls go nowhere."""
    return events.filter(F.col("event_type") == ROUTES[name])


def may_be_routed(json_col: str, name: str) -> Column:
    """False for text that cannot be an event of the route: it neither holds the type's name nor any escaped character."""
    text = F.col(json_col)
    return text.contains(ROUTES[name]) | text.contains("\\u")


def store_by_type(events: DataFrame, path: str) -> DataFrame:
    """Write the parsed events of all routes to ``path``, a folder for each type, and read them from there.

    Records are then parsed once, and whoever asks for one route reads only
    its folder.
    """
    routed = events.filter(F.col("event_type").isin(*ROUTES.values()))
    routed.write.partitionBy("event_type").parquet(path)
    return events.sparkSession.read.schema(events.schema).parquet(path)
