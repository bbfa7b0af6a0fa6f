"""The lake stream on made-up records: restarts, exactly-once output, replay, pruning."""

import time
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from orderflow.plans import lake_stream as L
from orderflow.streaming import pipeline as P
from orderflow.streaming.sources import land_records
from orderflow.plans import lake_stream_sql as S
from tests import records as R
from tests.compare import assert_same_rows, duck_connection

EVENTS = [
    R.order("o1", status="shipped"),
    R.item("o1", 1), R.payment("o1", 1, 11.5),
    R.order("o2", status="created", purchase="2024-01-20 00:00:00"),
    '{"event_type": "ITEM_ADDED", "order_id": "o2"',   # cut short
    R.order("o1", status="delivered"),                # resent with a new status after the restart
    R.item("o2", 1, price=""), R.item("o2", 1, price=3.0),
    R.order("o3", purchase="2023-12-31 23:59:00"),
]


@pytest.fixture()
def source(spark, tmp_path):
    # one made-up record per day, so the restart splits them
    return spark.createDataFrame(R.as_rows(EVENTS, day_step_every=1), R.RECORD_DDL)


def test_restart_keeps_state_and_writes_once(spark, source, tmp_path):
    root = str(tmp_path)
    paths = P.LakePaths(root)
    landing = f"{root}/landing"
    land_records(source, landing, None, date(2025, 3, 5))
    L.run_lake(spark, landing, paths)
    L.run_lake(spark, landing, paths)  # nothing new: adds nothing
    land_records(source, landing, date(2025, 3, 6), None)
    L.run_lake(spark, landing, paths)
    raw = P.read_lake(spark, paths, "raw")
    assert raw.count() == len(EVENTS) and raw.select("sequence_number").distinct().count() == len(EVENTS)
    orders = {r.order_id: r.order_status for r in P.read_lake(spark, paths, "orders").collect()}
    assert orders == {"o1": "shipped", "o2": "created", "o3": "delivered"}
    items = {(r.order_id, r.order_item_id): r.price for r in P.read_lake(spark, paths, "items").collect()}
    assert items == {("o1", 1): 10.0, ("o2", 1): 3.0}


def test_replay_matches_stream(spark, source, tmp_path):
    root = str(tmp_path)
    paths = P.LakePaths(root)
    landing = f"{root}/landing"
    land_records(source, landing)
    L.run_lake(spark, landing, paths)
    replayed = L.replay_archive(spark, paths.data("raw"), f"{root}/replayed")
    for dataset, keys in (("orders", ["order_id"]), ("items", ["order_id", "order_item_id"]),
                          ("payments", ["order_id", "payment_sequential"])):
        streamed = P.read_lake(spark, paths, dataset).select(*keys)
        again = replayed[dataset].select(*keys)
        assert streamed.exceptAll(again).count() == 0 and again.exceptAll(streamed).count() == 0


def test_partitioned_sink_prunes_on_purchase_date(spark, source, tmp_path):
    root = str(tmp_path)
    paths = P.LakePaths(root)
    landing = f"{root}/landing"
    land_records(source, landing)
    L.run_lake(spark, landing, paths, datasets=("orders",))
    orders = P.read_lake(spark, paths, "orders")
    january = orders.filter(F.col("purchase_date") >= F.lit("2024-01-01").cast("date"))
    plan = january._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_date" in plan
    assert {r.order_id for r in january.collect()} == {"o1", "o2"}


def test_stream_counts_match_batch(spark, sf001):
    counts = {r.dataset: (r.rows, r.keys) for r in L.stream_to_lake_job(spark, sf001).collect()}
    from orderflow.plans import cleaning as J
    assert counts["orders"][0] == J.clean_orders_job(spark, sf001).count() == counts["orders"][1]
    assert counts["items"][0] == J.clean_items_job(spark, sf001).count()
    assert counts["payments"][0] == J.clean_payments_job(spark, sf001).count()
    assert counts["raw"][0] == spark.read.parquet(f"{sf001}/event_records.parquet").count()


def test_exact_first_received_inside_one_batch(spark, tmp_path):
    # made-up records: an order resent with a new status, and an exact copy of a record, all in one batch
    events = [R.order("o1", status="shipped"), R.order("o1", status="delivered"), R.order("o2", status="created")]
    folder = R.write_records(spark, str(tmp_path / "in"), events + [events[2]])
    counts = {r.order_status: r.orders for r in L.stream_status_counts_job(spark, folder).collect()}
    assert counts == {"shipped": 1, "created": 1}
    lag = L.stream_arrival_lag_job(spark, folder).collect()
    assert sum(r.records for r in lag) == 4 and sum(r.copies for r in lag) == 1


def test_cleaning_from_the_archive_matches_cleaning_from_the_source(spark, source, tmp_path):
    landing = str(tmp_path / "landing")
    land_records(source, landing, None, date(2025, 3, 5))
    direct, archived = P.LakePaths(str(tmp_path / "direct")), P.LakePaths(str(tmp_path / "archived"))
    L.run_lake(spark, landing, direct)
    L.run_lake(spark, landing, archived, clean_from_archive=True)
    land_records(source, landing, date(2025, 3, 6), None)
    L.run_lake(spark, landing, direct)
    L.run_lake(spark, landing, archived, clean_from_archive=True)
    for dataset in ("orders", "items", "payments"):
        a = P.read_lake(spark, direct, dataset).drop("ingested_at")
        b = P.read_lake(spark, archived, dataset).drop("ingested_at")
        assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_staging_ingest_appends_each_lake_file_once(spark, sf001):
    from orderflow.plans import cleaning as J
    rows = L.ingest_staging_job(spark, sf001).collect()
    last = max(r.run_date for r in rows)
    totals = {r.table_name: r.total for r in rows if r.run_date == last}
    assert totals == {"orders": J.clean_orders_job(spark, sf001).count(),
                      "items": J.clean_items_job(spark, sf001).count(),
                      "payments": J.clean_payments_job(spark, sf001).count()}
    for table in totals:
        assert sum(r.added for r in rows if r.table_name == table) == totals[table]


def counts_after_kills(spark, folder, data_dir, trigger="1 second", split=date(2025, 3, 5), interrupt_after=1.0):
    """The lake stream on a processing-time trigger, killed mid-batch and resumed, while records arrive.

    For each of two waves of records (arrived up to ``split``, then the rest)
    the queries start on the trigger, are stopped ``interrupt_after`` seconds
    later wherever they are (a micro-batch may be half written), then start
    again on the same checkpoints and run until drained. Uncommitted batches
    are redone; the sinks' commit logs hide their partial files. Rows and keys
    per output equal one batch over all records: no loss, no repeats.
    """
    paths = P.LakePaths(folder)
    landing = f"{folder}/landing"
    records = spark.read.parquet(f"{data_dir}/event_records.parquet")
    P.use_rocksdb_state(spark)
    for first, last in ((None, split), (split + timedelta(days=1), None)):
        land_records(records, landing, first, last)
        interrupted = P.start_lake_queries(L.record_stream(spark, "parquet", landing), paths, trigger)
        time.sleep(interrupt_after)
        for q in interrupted.values():
            q.stop()
        P.drain(P.start_lake_queries(L.record_stream(spark, "parquet", landing), paths, trigger))
    return L.lake_counts(spark, paths)


def test_killed_mid_batch_and_resumed_counts_once(spark, sf001, tmp_path):
    killed = {r.dataset: (r.rows, r.keys) for r in counts_after_kills(spark, str(tmp_path), sf001).collect()}
    whole = {r.dataset: (r.rows, r.keys) for r in L.stream_to_lake_job(spark, sf001).collect()}
    assert killed == whole


def test_state_size_ends_at_the_number_of_keys(spark, sf001):
    from orderflow.plans import cleaning as J
    sizes = L.stream_state_size_job(spark, sf001).collect()
    final = {}
    for r in sorted(sizes, key=lambda r: r.batch_id):
        final[r.dataset] = r.state_rows
    assert final == {"orders": J.clean_orders_job(spark, sf001).count(),
                     "items": J.clean_items_job(spark, sf001).count(),
                     "payments": J.clean_payments_job(spark, sf001).count()}


def test_await_any_stops_the_rest(spark, source, tmp_path):
    landing = str(tmp_path / "landing")
    land_records(source, landing)
    records = L.record_stream(spark, "parquet", landing)
    paths = P.LakePaths(str(tmp_path / "lake"))
    raw = P.start_lake_queries(records, paths, "availableNow", ("raw",))
    live = P.start_lake_queries(records, paths, "1 second", ("orders",))
    P.await_any({**raw, **live}, poll_seconds=0.5)
    assert not raw["raw"].isActive and not live["orders"].isActive


def test_bounded_micro_batches_give_the_same_lake(spark, sf001, tmp_path):
    records = spark.read.parquet(f"{sf001}/event_records.parquet")
    landing = str(tmp_path / "landing")
    for day in range(3, 10):  # one landed file set per arrival date
        land_records(records.repartition(2), landing, date(2025, 3, day), date(2025, 3, day))
    paths = P.LakePaths(str(tmp_path / "lake"))
    L.run_lake(spark, landing, paths, max_files_per_trigger=2)
    got = {r.dataset: (r.rows, r.keys) for r in L.lake_counts(spark, paths).collect()}
    whole = {r.dataset: (r.rows, r.keys) for r in L.stream_to_lake_job(spark, sf001).collect()}
    assert got == whole


def test_archive_lines_hold_the_record_text_alone(spark, tmp_path):
    folder = R.write_records(spark, str(tmp_path), EVENTS)
    archive = L.raw_archive_job(spark, folder)
    assert archive.count() == len(EVENTS)
    assert spark.read.json(archive.inputFiles()).columns == ["json_str"]


def test_warehouse_loads_from_the_lake(spark, sf001, tmp_path):
    from orderflow.plans import warehouse as W
    from orderflow.sources.store import TableStore

    lake, staging = P.LakePaths(str(tmp_path / "lake")), str(tmp_path / "staging")
    L.run_lake(spark, L._in_place(sf001), lake, datasets=("orders", "items", "payments"))
    P.drain({d: L.start_staging_ingest(spark, lake, staging, d) for d in L.STAGING_SPECS})
    staged = {d: spark.read.parquet(f"{staging}/{d}") for d in L.STAGING_SPECS}
    files = [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("customer_files", "product_files")]
    store = TableStore(spark, str(tmp_path / "warehouse"))
    assert W.WarehouseRun(store, date(2025, 3, 9)).run(staged, *files)
    direct = W.refresh(spark, sf001, TableStore(spark, str(tmp_path / "direct")), [date(2025, 3, 9)])
    columns = ["order_id", "order_item_id", "order_status", "item_price", "payment_value"]
    got, wanted = (W.fact_as_of(s).select(columns) for s in (store, direct))
    assert got.count() == wanted.count() > 0 and got.exceptAll(wanted).count() == 0


def test_complete_orders_match_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data = f"{data_root}/{folder}"
        assert_same_rows(L.stream_complete_orders_job(spark, data), duck_connection(data), S.COMPLETE_ORDERS_SQL)


def test_complete_orders_are_emitted_once(spark, tmp_path):
    """Made-up records, one per micro-batch, with copies after completion and restarts in between."""
    events = [R.payment("o1", 1, 5.0), R.item("o1", 1), R.item("o2", 1), R.item("o1", 2), R.order("o1"),
              R.order("o1", status="shipped"), R.payment("o1", 1, 5.0), R.order("", status="created"), R.item("", 1),
              R.payment("", 1, 0), R.payment("", 2, 1.0), R.order("o2")]
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "out")
    records = spark.createDataFrame(R.as_rows(events), R.RECORD_DDL).coalesce(1)
    for k in range(len(events)):
        records.filter(F.col("sequence_number") == k + 1).write.mode("append").parquet(landing)
        if k % 4 == 3:
            found = L.run_complete_orders(spark, landing, folder, max_files_per_trigger=1)
    assert {r.order_id: r.last_part for r in found.collect()} == {"o1": "order", "": "payment"}
    written = spark.read.schema(L.COMPLETE_DDL).option("recursiveFileLookup", "true").parquet(f"{folder}/complete")
    assert written.count() == 2


def test_source_reads_every_record_unchanged(spark, sf001):
    wanted = "SELECT sequence_number, partition_key, arrival_ts, data FROM event_records"
    assert_same_rows(L.stream_source_job(spark, sf001), duck_connection(sf001), wanted)


def test_unpartitioned_sinks_hold_the_cleaned_rows(spark, sf001):
    assert_same_rows(L.sink_unpartitioned_job(spark, sf001), duck_connection(sf001), S.SINK_ROWS_SQL)
