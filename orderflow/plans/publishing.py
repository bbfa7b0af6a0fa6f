"""The producer as a Spark job: extracts -> events -> JSON records -> stream or folder.

One lazy plan per job: the three extracts are read as text, wrapped as
events, mixed, optionally sampled, encoded, and written by any Spark writer.
Expected-result SQL for the deterministic parts is in ``publishing_sql``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import events as E
from orderflow.session import new_run_folder
from orderflow.sources.extracts import (
    ITEM_EXTRACT_COLUMNS,
    ORDER_EXTRACT_COLUMNS,
    PAYMENT_EXTRACT_COLUMNS,
    as_text,
)
from orderflow.sources.tables import SRC_ORDER_ITEMS, SRC_ORDERS, SRC_PAYMENTS, read_table


def order_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_text(read_table(spark, data_dir, SRC_ORDERS).select(ORDER_EXTRACT_COLUMNS))


def item_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_text(read_table(spark, data_dir, SRC_ORDER_ITEMS).select(ITEM_EXTRACT_COLUMNS))


def payment_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_text(read_table(spark, data_dir, SRC_PAYMENTS).select(PAYMENT_EXTRACT_COLUMNS))


def csv_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order extract with header names, every cell text, empty cells ''."""
    return order_extract(spark, data_dir)


def order_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.order_events(order_extract(spark, data_dir))


def item_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.item_events(item_extract(spark, data_dir))


def payment_events_job(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    return E.payment_events(payment_extract(spark, data_dir), now)


def all_events(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Order, item and payment events of the three extracts, mixed in one table."""
    return E.union_events(
        E.order_events(order_extract(spark, data_dir)),
        E.item_events(item_extract(spark, data_dir)),
        E.payment_events(payment_extract(spark, data_dir), now),
    )


def union_events_job(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    return all_events(spark, data_dir, now)


def sample_events_job(
    spark: SparkSession, data_dir: str, n: int = 50000, seed: int = 0, now: datetime | None = None
) -> DataFrame:
    """At most n events drawn uniformly with a seed, in random order (the producer's cap)."""
    return E.sample_events(all_events(spark, data_dir, now), n, seed)


def serialize_events_job(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    return E.serialize_events(all_events(spark, data_dir, now))


def write_events(serialized: DataFrame, target: str | None, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write encoded events with any Spark writer.

    A stream service such as Kafka takes the partition key as the record key
    and the JSON as its value; a folder keeps all four columns.
    """
    writer_input = serialized
    if fmt == "kafka":
        writer_input = serialized.selectExpr("partition_key AS key", "json AS value")
    writer = writer_input.write.format(fmt).options(**(options or {}))
    if target is None:
        writer.save()
    else:
        writer.mode("append").save(target)


def publish_events_job(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Encode every line of the three extracts as an event and write them out.

    By default the events go to a new folder under the storage root and are
    read back from it; give ``fmt`` and ``options`` to send them to a stream.
    """
    serialized = E.serialize_events(all_events(spark, data_dir, now))
    folder = target or new_run_folder(spark, "published_events")
    write_events(serialized, folder, fmt, options)
    if fmt == "kafka":
        return serialized
    return spark.read.format(fmt).load(folder).select("event_type", "order_id", "partition_key", "json")
