"""A sink for running aggregates: each micro-batch's updated rows in their own folder.

``foreachBatch`` may replay an epoch after a failure. Every attempt writes a
new ``epoch=<id>/attempt=<uid>`` folder (nothing is overwritten); replays of
an epoch hold identical rows, so readers de-duplicate them and take, per
key, the row of the latest epoch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def epoch_writer(root: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        attempt = "a" + uuid.uuid4().hex[:12]  # a letter first: never read back as a number
        batch.write.mode("errorifexists").parquet(f"{root}/epoch={epoch_id}/attempt={attempt}")

    return write


def latest_rows(spark: SparkSession, root: str, keys: Sequence[str], ddl: str) -> DataFrame:
    """Per key, the row written by the latest epoch."""
    try:
        rows = spark.read.schema(f"{ddl}, epoch bigint, attempt string").parquet(root).drop("attempt").distinct()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], ddl)
        raise
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("epoch").desc()))
    return rows.withColumn("_n", newest).filter("_n = 1").drop("_n", "epoch")
