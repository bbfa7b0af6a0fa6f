"""Source extracts: order, item and payment tables as text with header names.

Every cell is text and a missing cell is the empty string, the form the
event producer expects. Reading CSV declares every column a string, so no
schema inference pass runs over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_EXTRACT_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
ITEM_EXTRACT_COLUMNS = [
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
]
PAYMENT_EXTRACT_COLUMNS = [
    "order_id",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
]


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text, null cells as ''; values are otherwise unchanged."""
    return df.select([F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns])


def read_csv_extract(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A CSV extract with a header row, every cell text, empty cells as ''."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = spark.read.csv(
        path,
        header=True,
        schema=schema,
        mode="FAILFAST",
        escape='"',  # a doubled quote inside a quoted cell is one quote
        enforceSchema=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return as_text(raw)


CUSTOMER_DROP_COLUMNS = [
    "customer_id",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
]
PRODUCT_DROP_COLUMNS = [
    "product_id",
    "product_category_name",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]


def read_csv_drops(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Rows of every CSV file dropped under ``path``, with the file's path and landing time.

    Columns are taken by position after the header, as text (empty cells are
    null); ``source_file`` and ``arrived_at`` come from the file's metadata,
    so each row knows which drop it came from and when that drop landed.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = spark.read.csv(
        path,
        header=True,
        schema=schema,
        mode="FAILFAST",
        escape='"',  # a doubled quote inside a quoted cell is one quote
        recursiveFileLookup=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return raw.select(
        *columns,
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
    )
