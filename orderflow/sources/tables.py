"""Reading the input tables of a data folder.

Every input is one Parquet table per name in a folder. Readers only declare
the scan; Catalyst pushes filters and column selections into it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_RECORDS = "event_records"
SRC_ORDERS = "src_orders"
SRC_ORDER_ITEMS = "src_order_items"
SRC_PAYMENTS = "src_payments"
CUSTOMER_FILES = "customer_files"
PRODUCT_FILES = "product_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records: sequence_number, shard_id, partition_key, arrival_ts, data."""
    return read_table(spark, data_dir, EVENT_RECORDS)


def from_files(names: Iterable[str]) -> Column:
    """Whether a row comes from one of the files with these names; Spark then opens no others."""
    return F.expr("_metadata.file_name in ({})".format(", ".join(f"'{name}'" for name in names)))


def arrived_between(df: DataFrame, column: str, first_day=None, last_day=None) -> DataFrame:
    """Rows whose arrival date lies in [first_day, last_day]; open ends allowed.

    Written as a range on the raw timestamp so the bound reaches the scan.
    """
    if first_day is not None:
        df = df.filter(F.col(column) >= F.lit(str(first_day)).cast("timestamp_ntz"))
    if last_day is not None:
        df = df.filter(
            F.col(column) < F.date_add(F.lit(str(last_day)).cast("date"), 1).cast("timestamp_ntz")
        )
    return df
