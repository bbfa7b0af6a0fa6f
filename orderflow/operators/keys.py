"""Surrogate keys: unique integers that never change once written.

Parquet tables have no identity columns, and a global ``row_number`` runs in
a single task. Keys are therefore given in two distributed passes over a
materialized input: count the rows of each partition, then add each
partition's running offset to the row's position inside it. Only the
per-partition counts (one row per partition, a bound set by the plan, not by
the data) travel to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import storage_root

_SHIFT = 1 << 33  # monotonically_increasing_id packs the partition id above bit 33


def assign_keys(
    df: DataFrame,
    key_col: str,
    start: int = 0,
    order_by: Sequence[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = start + 1, start + 2, ...; see ``assign_keys_counted``."""
    return assign_keys_counted(df, key_col, start, order_by, partitions)[0]


def assign_keys_counted(
    df: DataFrame,
    key_col: str,
    start: int = 0,
    order_by: Sequence[str] | None = None,
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Add ``key_col`` = start + 1, start + 2, ... with no gaps; also return the highest key.

    With ``order_by``, keys follow that order exactly (a distributed global
    row number: range-partition, sort within partitions, add offsets), so a
    re-run over the same rows gives the same keys. Without it, the current
    partitioning is kept and which row gets which key is arbitrary but fixed
    once the result is written. The input is checkpointed so both passes see
    the same partitions even if an executor is lost in between.
    """
    storage_root(df.sparkSession)
    if order_by:
        n = partitions or df.sparkSession.sparkContext.defaultParallelism
        df = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    positioned = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    ).checkpoint()
    counts = positioned.groupBy("_pid").count().collect()
    offsets, running = [], start
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["count"]
    table = df.sparkSession.createDataFrame(offsets, "_pid int, _offset bigint")
    local = F.col("_pos") - F.col("_pid").cast("bigint") * F.lit(_SHIFT)
    keyed = positioned.join(F.broadcast(table), "_pid")  # one row per partition
    return keyed.withColumn(key_col, F.col("_offset") + local + F.lit(1)).drop("_pid", "_pos", "_offset"), running


_SLOTS = 1 << 26  # in words of 64 bits: a table of at most 1,048,576 rows, whatever the number of keys


def may_match(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` without most of those whose ``keys`` do not occur in ``wanted``; none that do occur is lost.

    The wanted keys mark slots of a bitmap by their hash. It is small enough for
    every task to hold, so a long history is cut down while it is scanned and a
    join that follows, which decides exactly, shuffles only what is left.
    """
    return split_by_match(rows, wanted, keys)[0]


def split_by_match(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``keys`` may occur in ``wanted``, and those whose keys certainly do not; see ``may_match``."""
    slot = F.pmod(F.xxhash64(*keys), F.lit(_SLOTS))
    marks = wanted.select(slot.alias("_slot")).groupBy(F.expr("_slot div 64").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(_slot % 64 as int)))").alias("_bits")
    )
    placed = rows.withColumn("_slot", slot).withColumn("_word", F.expr("_slot div 64"))
    marked = F.expr("getbit(_bits, cast(_slot % 64 as int)) = 1")
    possible = placed.join(F.broadcast(marks), "_word").filter(marked)
    impossible = placed.join(F.broadcast(marks), "_word", "left").filter(~F.coalesce(marked, F.lit(False)))
    return possible.select(*rows.columns), impossible.select(*rows.columns)
