"""The lake stream: archive every record, then clean and de-duplicate into Parquet.

Four independent queries read the same source, each with its own checkpoint:

* ``raw``      every record as a JSON line (``json_str``, plus its sequence
               number as arrival order), before any parsing;
* ``orders``   cleaned orders, partitioned by purchase_date;
* ``items``    cleaned items;
* ``payments`` cleaned payments.

Cleaning reuses the batch operators; de-duplication is ``dropDuplicates`` on
the dataset key, whose state (kept in the RocksDB state store) remembers every
key forever, so a key is emitted once across restarts. The file sinks'
commit logs make the output exactly-once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators import clean as C
from orderflow.operators.envelope import (
    ITEM_PAYLOAD,
    ORDER_PAYLOAD,
    PAYMENT_PAYLOAD,
    decode_records,
    may_be_routed,
    parse_events,
)
from orderflow.streaming.compaction import read_live
from orderflow.streaming.state import first_received

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DATASETS = ("raw", "orders", "items", "payments")
DATASET_KEYS = {"raw": ["sequence_number"], "orders": C.ORDER_KEYS, "items": C.ITEM_KEYS, "payments": C.PAYMENT_KEYS}
_PAYLOADS = {"orders": ORDER_PAYLOAD, "items": ITEM_PAYLOAD, "payments": PAYMENT_PAYLOAD}
_PROJECT = {"orders": C.project_orders, "items": C.project_items, "payments": C.project_payments}
_VALID = {"orders": C.order_is_valid, "items": C.item_is_valid, "payments": C.payment_is_valid}


@dataclass(frozen=True)
class LakePaths:
    root: str

    def data(self, dataset: str) -> str:
        return f"{self.root}/{'raw' if dataset == 'raw' else 'processed/' + dataset}"

    def merged(self, dataset: str) -> str:
        """Where compaction puts the merged files of a cleaned dataset."""
        return f"{self.root}/merged/{dataset}"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def archive_lines(records: DataFrame) -> DataFrame:
    """Each record as archive text: json_str, and its sequence number as arrival order."""
    return decode_records(records, keep=["sequence_number"]).select("json_str", "sequence_number")


def cleaned_stream(records: DataFrame, dataset: str) -> DataFrame:
    """Cleaned rows of one dataset as a stream: project, validate, then first-seen per key.

    ``records`` holds raw records (``data`` bytes) or archived lines (``json_str``).
    """
    text = records if "json_str" in records.columns else decode_records(records, keep=["sequence_number"])
    events = parse_events(text.filter(may_be_routed("json_str", dataset)), "json_str", _PAYLOADS[dataset])
    valid = _PROJECT[dataset](events).filter(_VALID[dataset]())
    firsts = first_received(valid, C.DATASETS[dataset][1], "sequence_number")
    stamped = C.with_clock(firsts)
    if dataset == "orders":
        stamped = C.with_delivery_metrics(stamped)
    return stamped.select(C.DATASETS[dataset][0])


def by_purchase_date(orders: DataFrame) -> DataFrame:
    """Cluster orders by purchase date before a partitioned write.

    Each task then writes few date folders instead of every task writing a
    small file into every date. In batch writes adaptive execution honours
    the rebalance by splitting a very busy date over several tasks and
    merging small ones; in a stream it is a hash by date, so a busy date's
    share of one task is bounded by the micro-batch size.
    """
    return orders.hint("rebalance", "purchase_date")


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def archive_stream(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """The raw archive as a stream source; its sink log exposes only committed lines."""
    return spark.readStream.schema("json_str string, sequence_number bigint").json(paths.data("raw"))


def start_lake_queries(
    records: DataFrame,
    paths: LakePaths,
    trigger: str | None = "availableNow",
    datasets: tuple[str, ...] = DATASETS,
    clean_from_archive: bool = False,
) -> dict[str, StreamingQuery]:
    """Start the archive and the cleaned sinks; each query has its own checkpoint.

    With ``clean_from_archive`` the cleaned sinks read the raw archive instead
    of the source, so the stream service is read once and every cleaned row
    comes from an archived line; they then trail the archive by one trigger.
    """
    queries = {}
    for dataset in datasets:
        if dataset == "raw":
            out = archive_lines(records)
            writer = out.writeStream.format("json")
        else:
            source = archive_stream(records.sparkSession, paths) if clean_from_archive else records
            out = cleaned_stream(source, dataset)
            if dataset == "orders":
                out = by_purchase_date(out)
            writer = out.writeStream.format("parquet")
            if dataset == "orders":
                writer = writer.partitionBy("purchase_date")
        writer = writer.outputMode("append").option("checkpointLocation", paths.checkpoint(dataset))
        queries[dataset] = _trigger(writer, trigger).start(paths.data(dataset))
    return queries


def drain(queries: dict[str, StreamingQuery]) -> None:
    """Wait until every query has processed all available input, then stop it."""
    for q in queries.values():
        if q.isActive:
            q.processAllAvailable()
    for q in queries.values():
        q.stop()
        q.awaitTermination()
    for q in queries.values():
        if q.exception() is not None:
            raise q.exception()


def read_lake(spark: SparkSession, paths: LakePaths, dataset: str) -> DataFrame:
    """A lake dataset as committed by its sink (the sink's log hides uncommitted files) and by compactions."""
    if dataset == "raw":
        return spark.read.schema("json_str string, sequence_number bigint").json(paths.data("raw"))
    return read_live(spark, paths.data(dataset), paths.merged(dataset))


def dataset_counts(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset: rows and distinct keys (null key parts count as one value)."""
    parts = []
    for dataset, df in frames.items():
        keys = DATASET_KEYS[dataset] if dataset != "raw" else None
        distinct = F.count("*") if keys is None else F.count_distinct(F.struct(*keys))
        parts.append(df.agg(F.count("*").alias("rows"), distinct.alias("keys")).select(
            F.lit(dataset).alias("dataset"), "rows", "keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def await_any(queries: dict[str, StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Run until any of these queries ends, then stop the others; a failure is raised, not swallowed.

    This is how a long-running deployment keeps the archive and the cleaned
    sinks together: when one stops, the whole pipeline stops and can be
    restarted from its checkpoints. Only the given queries are watched.
    """
    try:
        while all(q.isActive for q in queries.values()):
            next(iter(queries.values())).awaitTermination(poll_seconds)
    finally:
        for q in queries.values():
            if q.isActive:
                q.stop()
    for q in queries.values():
        if q.exception() is not None:
            raise q.exception()
