"""Stream sources of raw records, normalized to the record layout.

A record has ``sequence_number``, ``shard_id``, ``partition_key``,
``arrival_ts`` and ``data`` (the event's bytes). File sources read folders
of Parquet records; service sources (Kafka, Kinesis) pass their format and
options through and are renamed to that layout. Every source starts from the
oldest retained record.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.sources.tables import arrived_between

RECORD_DDL = "sequence_number bigint, shard_id string, partition_key string, arrival_ts timestamp_ntz, data binary"

_OLDEST = {
    "kafka": {"startingOffsets": "earliest"},
    "kinesis": {"initialPosition": "TRIM_HORIZON"},
    "aws-kinesis": {"kinesis.startingposition": "TRIM_HORIZON"},
}


def _normalize(df: DataFrame, fmt: str) -> DataFrame:
    if fmt == "kafka":
        return df.select(
            F.col("offset").alias("sequence_number"),
            F.col("partition").cast("string").alias("shard_id"),
            F.col("key").cast("string").alias("partition_key"),
            F.col("timestamp").cast("timestamp_ntz").alias("arrival_ts"),
            F.col("value").alias("data"),
        )
    if fmt in ("kinesis", "aws-kinesis"):
        cols = set(df.columns)

        def pick(name):
            return F.col(name) if name in cols else F.lit(None)

        return df.select(
            pick("sequenceNumber").cast("decimal(38,0)").cast("bigint").alias("sequence_number"),
            pick("shardId").cast("string").alias("shard_id"),
            pick("partitionKey").cast("string").alias("partition_key"),
            pick("approximateArrivalTimestamp").cast("timestamp_ntz").alias("arrival_ts"),
            F.col("data"),
        )
    return df


def record_stream(
    spark: SparkSession,
    fmt: str = "parquet",
    path: str | None = None,
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of raw records from any configured source, oldest first."""
    opts = dict(_OLDEST.get(fmt, {}))
    opts.update(options or {})
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    reader = spark.readStream.format(fmt).options(**opts)
    if fmt in ("parquet", "json", "orc", "csv"):
        reader = reader.schema(RECORD_DDL)
    df = reader.load(path) if path else reader.load()
    return _normalize(df, fmt)


def land_records(records: DataFrame, landing_dir: str, first_day: date | None = None, last_day: date | None = None) -> None:
    """Append records that arrived in [first_day, last_day] to a landing folder of Parquet files.

    This is how the record table is replayed as a stream: each landed wave
    becomes new files that a file stream source picks up exactly once.
    """
    wave = arrived_between(records, "arrival_ts", first_day, last_day)
    wave.sortWithinPartitions("sequence_number").write.mode("append").parquet(landing_dir)
