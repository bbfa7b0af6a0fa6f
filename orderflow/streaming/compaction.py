"""Merging the many small files that micro-batches leave in a lake dataset.

A stream's sink keeps writing to its folder and keeps its own log of committed
files, so neither is touched. Merged files go to a folder beside it, and a log
names, in one file written at once, all small files that they stand for. Readers
take every committed file that the log does not name: before that file appears
they see the small files, after it the merged ones, never both or neither. What
the stream adds later is read beside them until the next compaction.

Replaced files stay on storage for readers that still use them. Expire them by
age, as the checkpoint folders.
"""

from __future__ import annotations

import os
import uuid
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.sources.tables import from_files

TARGET_BYTES = 128 << 20
FILES_PER_TASK = 200  # small files cost time to open and write, not bytes
REPLACED_DDL = "attempt string, replaced string"


def _log(merged: str) -> str:
    return f"{merged}/_replaced"  # a name that readers of the data skip


def _replacements(spark: SparkSession, merged: str) -> tuple[list[str], list[str]]:
    """Folders of finished compactions, and the names of all files that they replaced."""
    try:
        log = spark.read.schema(REPLACED_DDL).parquet(_log(merged)).collect()  # one row for each replaced file
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return [], []
    return [f"{merged}/attempt={a}" for a in sorted({r.attempt for r in log})], [r.replaced for r in log]


def _sources(spark: SparkSession, sink: str, merged: str, fmt: str) -> list[DataFrame]:
    """The stream's own files that still count and, after a compaction, the merged ones."""
    folders, replaced = _replacements(spark, merged)
    own = spark.read.format(fmt).load(sink)
    if not folders:
        return [own]
    together = spark.read.format(fmt).option("basePath", merged).load(folders)
    return [rows.filter(~from_files(replaced)) for rows in (own, together)]


def live_files(spark: SparkSession, sink: str, merged: str) -> dict[str, int]:
    """Paths and sizes of the files that readers see now."""
    found = [rows.select("path", "length") for rows in _sources(spark, sink, merged, "binaryFile")]
    return {r.path: r.length for rows in found for r in rows.collect()}  # one row for each file


def read_live(spark: SparkSession, sink: str, merged: str) -> DataFrame:
    """The dataset as it is now. A frame made before a compaction goes on reading the files it began with."""
    own, *together = _sources(spark, sink, merged, "parquet")
    return own.unionByName(together[0].drop("attempt")) if together else own


def folder_of(file: str) -> str | None:
    """The partition folder of a file, such as ``purchase_date=2024-01-31``; None for a dataset without any."""
    name = os.path.basename(os.path.dirname(file))
    return name if "=" in name and not name.startswith("attempt=") else None


def pack(sizes: dict[str, int], target: int) -> list[list[str]]:
    """Group files so that a group fits ``target`` and no two groups would fit together; a larger file stays alone."""
    groups: list[list[str]] = []
    room: list[int] = []
    for file in sorted(sizes, key=lambda f: (-sizes[f], f)):
        at = next((i for i, free in enumerate(room) if sizes[file] <= free), len(groups))
        if at == len(groups):
            groups.append([])
            room.append(target)
        groups[at].append(file)
        room[at] -= sizes[file]
    return groups


def _plan(files: dict[str, int], target: int) -> list[tuple[int, str]]:
    """Which task merges which file.

    A task writes one file per folder. It takes on groups until they hold about
    ``target`` bytes or ``FILES_PER_TASK`` files, so many tiny folders are
    merged by many tasks.
    """
    folders: dict[str | None, dict[str, int]] = defaultdict(dict)
    for file, size in files.items():
        folders[folder_of(file)][file] = size
    plan, task, held, count, last = [], -1, 0, 0, None
    for folder, sizes in folders.items():
        for group in pack(sizes, target):
            if len(group) == 1:
                continue
            size = sum(sizes[f] for f in group)
            if task < 0 or held + size > target or count + len(group) > FILES_PER_TASK or folder == last:
                task, held, count = task + 1, 0, 0
            held, count, last = held + size, count + len(group), folder
            plan += [(task, file) for file in group]
    return plan


def compact(spark: SparkSession, sink: str, merged: str, target: int = TARGET_BYTES) -> int:
    """Merge files until no two of a folder would fit ``target`` together; returns how many were replaced.

    Merged files are often smaller than their parts, so their sizes are looked
    at again. One compaction of a dataset may run at a time; the stream may go on.
    """
    replaced = 0
    while plan := _plan(live_files(spark, sink, merged), target):
        attempt = "a" + uuid.uuid4().hex[:12]
        names = [(task, os.path.basename(file)) for task, file in plan]
        tasks = spark.createDataFrame(names, "task int, file string")  # one row for each file
        own, *together = (rows.withColumn("file", F.col("_metadata.file_name")).filter(from_files(f for _, f in names))
                          for rows in _sources(spark, sink, merged, "parquet"))
        rows = own.unionByName(together[0].drop("attempt")) if together else own
        dealt = rows.join(F.broadcast(tasks), "file").drop("file")
        dealt = dealt.repartitionById(plan[-1][0] + 1, F.col("task")).drop("task")
        folder = folder_of(plan[0][1])
        writer = dealt.write.partitionBy(folder.split("=")[0]) if folder else dealt.write
        writer.parquet(f"{merged}/attempt={attempt}")
        log = spark.createDataFrame([(attempt, file) for _, file in names], REPLACED_DDL)
        log.coalesce(1).write.mode("append").parquet(_log(merged))
        replaced += len(plan)
    return replaced
