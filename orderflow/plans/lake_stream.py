"""Streaming jobs over the record table: the lake stream, restarts, replay, staging
ingest and stream monitoring.

A file stream source reads the record table where it lies; jobs that take
records in waves, by arrival date, first land each wave as Parquet files in a
folder of their own. With a stream service the same pipeline reads
``record_stream(spark, "kafka", ...)`` instead. Outputs live in a new folder
under the storage root.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import clean as C
from orderflow.operators import conform as K
from orderflow.operators.envelope import ALL_PAYLOAD, ORDER_PAYLOAD, decode_records, parse_events, store_by_type
from orderflow.plans.cleaning import record_outcomes
from orderflow.plans.warehouse import built_warehouse, business_days
from orderflow.session import new_run_folder
from orderflow.sources.catalog import register_tables
from orderflow.sources.tables import event_records
from orderflow.streaming import pipeline as P
from orderflow.streaming.compaction import TARGET_BYTES, compact, folder_of, live_files
from orderflow.streaming.epochs import epoch_writer, latest_rows
from orderflow.streaming.sources import land_records, record_stream
from orderflow.streaming.state import first_received


def _in_place(data_dir: str) -> str:
    """The record table as a stream's path: a pattern, since a stream reads no single file by its name."""
    return f"{data_dir}/event_records.parque[t]"


def run_lake(spark: SparkSession, landing: str, paths: P.LakePaths, trigger: str | None = "availableNow",
             datasets=P.DATASETS, clean_from_archive: bool = False, max_files_per_trigger: int | None = None) -> None:
    """Run the lake queries over everything landed so far, then stop them.

    Reading from the archive, the raw query runs first so the cleaners see
    every archived line of this run. ``max_files_per_trigger`` bounds each
    micro-batch (and so how many rows of one hot key meet in one task).
    """
    P.use_rocksdb_state(spark)
    records = record_stream(spark, "parquet", landing, max_files_per_trigger=max_files_per_trigger)
    if clean_from_archive and "raw" in datasets:
        P.drain(P.start_lake_queries(records, paths, trigger, ("raw",)))
        datasets = tuple(d for d in datasets if d != "raw")
    P.drain(P.start_lake_queries(records, paths, trigger, datasets, clean_from_archive))


def stream_state_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of de-duplication state per cleaned dataset after each micro-batch, one batch per arrival date.

    The state keeps every key ever seen, so its size tracks the key space;
    this is what the state store must hold as the stream grows.
    """
    folder = new_run_folder(spark, "state_size")
    paths = P.LakePaths(folder)
    landing = f"{folder}/landing"
    records = event_records(spark, data_dir)
    P.use_rocksdb_state(spark)
    sizes = []
    for day in business_days(spark, data_dir):
        land_records(records, landing, day, day)
        queries = P.start_lake_queries(record_stream(spark, "parquet", landing), paths, "availableNow",
                                       ("orders", "items", "payments"))
        P.drain(queries)
        for dataset, q in queries.items():
            for progress in q.recentProgress:
                operators = progress.get("stateOperators") or []
                if operators and progress.get("numInputRows", 0) > 0:
                    sizes.append((day, dataset, int(progress["batchId"]), int(operators[0]["numRowsTotal"])))
    return spark.createDataFrame(sizes, "run_date date, dataset string, batch_id bigint, state_rows bigint")


def lake_counts(spark: SparkSession, paths: P.LakePaths, datasets=P.DATASETS) -> DataFrame:
    return P.dataset_counts(spark, {d: P.read_lake(spark, paths, d) for d in datasets})


def stream_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record stream read from its oldest record to the end, unparsed."""
    folder = new_run_folder(spark, "stream_source")
    landing = _in_place(data_dir)
    stream = record_stream(spark, "parquet", landing)
    q = (stream.writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoints/source")
         .trigger(availableNow=True).start(f"{folder}/records"))
    q.awaitTermination()
    out = spark.read.parquet(f"{folder}/records")
    return out.select("sequence_number", "partition_key", F.col("arrival_ts").cast("timestamp").alias("arrival_ts"),
                      "data")


def raw_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON-lines archive of every record's text alone, read back."""
    folder = new_run_folder(spark, "raw_archive")
    lines = decode_records(record_stream(spark, "parquet", _in_place(data_dir)), keep=[])
    q = (lines.writeStream.format("json").option("checkpointLocation", f"{folder}/checkpoints/raw")
         .trigger(availableNow=True).start(f"{folder}/raw"))
    q.awaitTermination()
    return spark.read.schema("json_str string").json(f"{folder}/raw")


def sink_partitioned_job(spark: SparkSession, data_dir: str, first=date(2024, 1, 1), last=date(2024, 1, 31)) -> DataFrame:
    """Cleaned orders written by the stream, partitioned by purchase date, read back for one month."""
    folder = new_run_folder(spark, "sink_partitioned")
    paths = P.LakePaths(folder)
    run_lake(spark, _in_place(data_dir), paths, datasets=("orders",))
    orders = P.read_lake(spark, paths, "orders")
    month = orders.filter(F.col("purchase_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return month.select("order_id", "customer_id", "order_status", "purchase_ts", "delivered_ts", "delivery_days",
                        "delivery_delay_days", "purchase_date")


def sink_unpartitioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned items and payments written by the stream, read back."""
    folder = new_run_folder(spark, "sink_unpartitioned")
    paths = P.LakePaths(folder)
    run_lake(spark, _in_place(data_dir), paths, datasets=("items", "payments"))
    items = P.read_lake(spark, paths, "items").select(
        F.lit("items").alias("dataset"), "order_id", F.col("order_item_id").alias("number"), F.col("price").alias("amount"))
    payments = P.read_lake(spark, paths, "payments").select(
        F.lit("payments").alias("dataset"), "order_id", F.col("payment_sequential").alias("number"),
        F.col("payment_value").alias("amount"))
    return items.unionByName(payments)


def stream_to_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole lake stream over all records: rows and keys per output."""
    folder = new_run_folder(spark, "stream_to_lake")
    paths = P.LakePaths(folder)
    run_lake(spark, _in_place(data_dir), paths)
    return lake_counts(spark, paths)


def stream_restart_job(spark: SparkSession, data_dir: str, split: date = date(2025, 3, 5)) -> DataFrame:
    """The lake stream stopped after the records of ``split`` and resumed on the same checkpoints."""
    folder = new_run_folder(spark, "stream_restart")
    paths = P.LakePaths(folder)
    landing, records = f"{folder}/landing", event_records(spark, data_dir)
    land_records(records, landing, None, split)
    run_lake(spark, landing, paths)
    land_records(records, landing, split + timedelta(days=1), None)
    run_lake(spark, landing, paths)
    return lake_counts(spark, paths)


def replay_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three cleaned datasets from the raw archive alone."""
    folder = new_run_folder(spark, "replay_raw")
    paths = P.LakePaths(folder)
    run_lake(spark, _in_place(data_dir), paths, datasets=("raw",))
    replayed = replay_archive(spark, paths.data("raw"), f"{folder}/replayed")
    return P.dataset_counts(spark, replayed)


def replay_archive(spark: SparkSession, archive_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Parse, validate and de-duplicate archived records (arrival order decides) into Parquet."""
    archive = spark.read.schema("json_str string, sequence_number bigint").json(archive_dir)
    events = store_by_type(parse_events(archive, "json_str", ALL_PAYLOAD), f"{out_dir}/events")
    out = {}
    for dataset, cleaner in C.CLEANERS.items():
        cleaned = cleaner(events)
        if dataset == "orders":
            cleaned = P.by_purchase_date(cleaned)
        writer = cleaned.write.mode("errorifexists")
        if dataset == "orders":
            writer = writer.partitionBy("purchase_date")
        writer.parquet(f"{out_dir}/{dataset}")
        out[dataset] = spark.read.parquet(f"{out_dir}/{dataset}")
    return out


STAGING_SPECS = {"orders": K.STAGING_ORDERS, "items": K.STAGING_ITEMS, "payments": K.STAGING_PAYMENTS}


def start_staging_ingest(spark: SparkSession, lake: P.LakePaths, staging_root: str, dataset: str):
    """Start appending lake files not yet ingested to a staging table; the file source remembers them."""
    sample = spark.read.parquet(lake.data(dataset))
    stream = spark.readStream.schema(sample.schema).parquet(lake.data(dataset))
    conformed = K.conform(stream, STAGING_SPECS[dataset])
    return (conformed.writeStream.format("parquet")
            .option("checkpointLocation", f"{staging_root}/_checkpoints/{dataset}")
            .trigger(availableNow=True).start(f"{staging_root}/{dataset}"))


def ingest_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival date: stream that day's records into the lake, then ingest new lake files to staging."""
    folder = new_run_folder(spark, "ingest_staging")
    paths = P.LakePaths(folder)
    landing = f"{folder}/landing"
    staging = f"{folder}/staging"
    records = event_records(spark, data_dir)
    counts = []
    totals = {d: 0 for d in STAGING_SPECS}
    for day in business_days(spark, data_dir):
        land_records(records, landing, day, day)
        run_lake(spark, landing, paths, datasets=("orders", "items", "payments"))
        P.drain({d: start_staging_ingest(spark, paths, staging, d) for d in STAGING_SPECS})
        for dataset in STAGING_SPECS:
            total = spark.read.parquet(f"{staging}/{dataset}").count()
            counts.append((day, dataset, total - totals[dataset], total))
            totals[dataset] = total
    return spark.createDataFrame(counts, "run_date date, table_name string, added bigint, total bigint")


def stream_status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of cleaned orders per status; an order counts once, with its first valid status."""
    folder = new_run_folder(spark, "status_counts")
    landing = _in_place(data_dir)
    P.use_rocksdb_state(spark)
    records = record_stream(spark, "parquet", landing)
    events = parse_events(decode_records(records), "json_str", ORDER_PAYLOAD)
    valid = C.project_orders(events).filter(C.order_is_valid()).select("order_id", "sequence_number", "order_status")
    firsts = first_received(valid, ["order_id"], "sequence_number")
    counts = firsts.groupBy("order_status").agg(F.count("*").alias("orders"))
    q = (counts.writeStream.outputMode("update").foreachBatch(epoch_writer(f"{folder}/counts"))
         .option("checkpointLocation", f"{folder}/checkpoints/counts").trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_rows(spark, f"{folder}/counts", ["order_status"], "order_status string, orders bigint")


PARTS = {"ORDER_SNAPSHOT": "order", "ITEM_ADDED": "item", "PAYMENT_RECEIVED": "payment"}


def complete_orders(records: DataFrame) -> DataFrame:
    """Orders of which a valid snapshot, item and payment have arrived, as a stream in update mode.

    The first record of each part passes once, so an order has three updates
    at most and is complete in the last one alone: it is emitted once, however
    often its records are resent and however long its parts lie apart.
    """
    keep = ["sequence_number", "arrival_ts"]
    valid = record_outcomes(records, keep).filter("failed is null")
    parts = valid.select(*keep, "order_id", F.create_map(*[F.lit(x) for p in PARTS.items() for x in p])[F.col("event_type")]
                         .alias("part"))
    firsts = first_received(parts, ["order_id", "part"], "sequence_number")
    last = F.max(F.struct("sequence_number", "arrival_ts", "part"))
    orders = firsts.groupBy("order_id").agg(
        *(F.max(F.when(F.col("part") == p, F.col("arrival_ts"))).alias(f"{p}_at") for p in PARTS.values()),
        last.alias("last"), F.count("*").alias("parts"),
    )
    return orders.filter(F.col("parts") == len(PARTS)).select(
        "order_id", "order_at", "item_at", "payment_at", F.col("last.arrival_ts").alias("complete_at"),
        F.col("last.part").alias("last_part"),
    )


COMPLETE_DDL = ("order_id string, order_at timestamp_ntz, item_at timestamp_ntz, payment_at timestamp_ntz, "
                "complete_at timestamp_ntz, last_part string")


def run_complete_orders(spark: SparkSession, landing: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed all records landed since the last run; returns every order that was complete so far."""
    P.use_rocksdb_state(spark)
    orders = complete_orders(record_stream(spark, "parquet", landing, max_files_per_trigger=max_files_per_trigger))
    q = (orders.writeStream.outputMode("update").foreachBatch(epoch_writer(f"{folder}/complete"))
         .option("checkpointLocation", f"{folder}/checkpoints/complete").trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_rows(spark, f"{folder}/complete", ["order_id"], COMPLETE_DDL)


def stream_complete_orders_job(spark: SparkSession, data_dir: str, split: date = date(2025, 3, 5)) -> DataFrame:
    """Orders as they become complete; the feed is stopped after the records of ``split`` and goes on from there."""
    folder = new_run_folder(spark, "complete_orders")
    landing, records = f"{folder}/landing", event_records(spark, data_dir)
    for first, last in ((None, split), (split + timedelta(days=1), None)):
        land_records(records, landing, first, last)
        complete = run_complete_orders(spark, landing, folder)
    return complete


def compact_lake(spark: SparkSession, paths: P.LakePaths, target: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of the cleaned datasets; rows and files, before and after, of every folder."""
    counts, rows = [], []
    for dataset in ("orders", "items", "payments"):
        folders = {}
        for when in (0, 1):
            for file in live_files(spark, paths.data(dataset), paths.merged(dataset)):
                folders.setdefault(folder_of(file), [0, 0])[when] += 1
            if when == 0:
                compact(spark, paths.data(dataset), paths.merged(dataset), target)
        counts += [(dataset, f and f.split("=")[1], *n) for f, n in folders.items()]  # one row for each folder
        day = F.col("purchase_date") if dataset == "orders" else F.lit(None)
        stored = P.read_lake(spark, paths, dataset)
        rows.append(stored.groupBy(day.cast("date").alias("purchase_date")).agg(F.count("*").alias("rows")).select(
            F.lit(dataset).alias("dataset"), "purchase_date", "rows"))
    files = spark.createDataFrame(counts, "name string, day string, files_before bigint, files_after bigint")
    found = rows[0].unionByName(rows[1]).unionByName(rows[2])
    same = (F.col("name") == F.col("dataset")) & F.col("day").cast("date").eqNullSafe(F.col("purchase_date"))
    return found.join(files, same).select("dataset", "purchase_date", "rows", "files_before", "files_after")


def compact_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the lake with one micro-batch for each arrival date, then merge its files."""
    folder = new_run_folder(spark, "compact_lake")
    paths, landing, records = P.LakePaths(folder), f"{folder}/landing", event_records(spark, data_dir)
    for day in business_days(spark, data_dir):
        land_records(records, landing, day, day)
        run_lake(spark, landing, paths, datasets=("orders", "items", "payments"))
    return compact_lake(spark, paths)


def stream_arrival_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, malformed records and resent copies per arrival hour and event type."""
    folder = new_run_folder(spark, "arrival_lag")
    landing = _in_place(data_dir)
    P.use_rocksdb_state(spark)
    records = record_stream(spark, "parquet", landing)
    marked = records.select(
        "sequence_number",
        F.sha2(F.col("data"), 256).alias("digest"),
        F.date_trunc("hour", "arrival_ts").cast("timestamp_ntz").alias("hour"),
        F.col("data").cast("string").alias("json_str"),
    )
    keep = ["sequence_number", "digest", "hour"]
    narrow = parse_events(marked, "json_str", [], keep=keep).select(*keep, "event_type")
    # one row of state per distinct record and hour, however often it is resent
    seen = narrow.groupBy("digest", "hour", "event_type").agg(
        F.count("*").alias("records"), F.min("sequence_number").alias("first")
    )
    q = (seen.writeStream.outputMode("update").foreachBatch(epoch_writer(f"{folder}/health"))
         .option("checkpointLocation", f"{folder}/checkpoints/health").trigger(availableNow=True).start())
    q.awaitTermination()
    latest = latest_rows(spark, f"{folder}/health", ["digest", "hour", "event_type"],
                         "digest string, hour timestamp_ntz, event_type string, records bigint, first bigint")
    # every record counts as a copy but the first of its kind
    originals = latest.groupBy("digest", "event_type").agg(F.min(F.struct("first", "hour"))["hour"].alias("hour"))
    rows = latest.select("hour", "event_type", "records", F.col("records").alias("copies")).union(
        originals.select("hour", "event_type", F.lit(0), F.lit(-1))
    )
    health = rows.groupBy("hour", "event_type").agg(F.sum("records").alias("records"), F.sum("copies").alias("copies"))
    return health.select(F.col("hour").cast("timestamp").alias("hour"), "event_type", "records", "copies")


def lake_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lake, staging and warehouse table registered by name; rows per name."""
    folder = new_run_folder(spark, "lake_tables")
    paths = P.LakePaths(folder)
    run_lake(spark, _in_place(data_dir), paths, datasets=("orders", "items", "payments"))
    names = register_tables(spark, folder, built_warehouse(spark, data_dir))
    return spark.sql(" UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}" for n in names))
