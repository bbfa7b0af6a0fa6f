"""Compacting the lake: rows stay, readers see old or new files, the stream goes on."""

import itertools
from datetime import date

from hypothesis import given
from hypothesis import strategies as st

from orderflow.plans import lake_stream as L
from orderflow.plans import lake_stream_sql as S
from orderflow.streaming import compaction
from orderflow.streaming import pipeline as P
from orderflow.streaming.sources import land_records
from tests.compare import assert_same_rows, duck_connection

DATASETS = ("orders", "items", "payments")


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_no_two_groups_fit_together(lengths, target):
    sizes = {f"f{i}": n for i, n in enumerate(lengths)}
    groups = compaction.pack(sizes, target)
    assert sorted(f for g in groups for f in g) == sorted(sizes)
    totals = [sum(sizes[f] for f in g) for g in groups]
    assert all(n <= target or len(g) == 1 for n, g in zip(totals, groups))
    assert all(a + b > target for a, b in itertools.combinations(totals, 2))


def test_many_tiny_folders_are_merged_by_many_tasks():
    files = {f"/lake/purchase_date=d{day}/f{n}": 1 for day in range(500) for n in range(4)}
    plan = compaction._plan(files, target=1 << 20)
    assert sorted(file for _, file in plan) == sorted(files)
    tasks = {}
    for task, file in plan:
        tasks.setdefault(compaction.folder_of(file), set()).add(task)
    assert all(len(t) == 1 for t in tasks.values())  # a folder still gets one file
    assert max(sum(t == task for t, _ in plan) for task, _ in plan) <= compaction.FILES_PER_TASK


def rows_of(spark, paths, dataset):
    return sorted(map(str, P.read_lake(spark, paths, dataset).collect()))


def test_stream_and_readers_go_on_around_a_compaction(spark, sf001, tmp_path):
    paths, landing = P.LakePaths(str(tmp_path)), f"{tmp_path}/landing"
    records = spark.read.parquet(f"{sf001}/event_records.parquet")
    for day in (3, 4):
        land_records(records, landing, date(2025, 3, day), date(2025, 3, day))
        L.run_lake(spark, landing, paths, datasets=DATASETS)
    before = {d: rows_of(spark, paths, d) for d in DATASETS}
    open_reader = P.read_lake(spark, paths, "orders")

    first = L.compact_lake(spark, paths).collect()
    assert {d: rows_of(spark, paths, d) for d in DATASETS} == before  # ingestion times included
    assert sorted(map(str, open_reader.collect())) == before["orders"]
    assert all(r.files_after == 1 for r in first) and any(r.files_before > 1 for r in first)

    again = L.compact_lake(spark, paths).collect()
    assert all(r.files_before == r.files_after == 1 for r in again)

    land_records(records, landing, date(2025, 3, 5), None)
    L.run_lake(spark, landing, paths, datasets=DATASETS)
    L.compact_lake(spark, paths).collect()
    counts = {r.dataset: (r.rows, r.keys) for r in L.lake_counts(spark, paths, DATASETS).collect()}
    whole = {r.dataset: (r.rows, r.keys) for r in L.stream_to_lake_job(spark, sf001).collect()}
    assert counts == {d: whole[d] for d in DATASETS}


def test_an_unfinished_compaction_is_not_seen(spark, sf001, tmp_path):
    paths = P.LakePaths(str(tmp_path))
    L.run_lake(spark, L._in_place(sf001), paths, datasets=("items",))
    before = rows_of(spark, paths, "items")
    # as if a compaction had stopped before it wrote its log
    P.read_lake(spark, paths, "items").write.parquet(f"{paths.merged('items')}/attempt=a1")
    assert rows_of(spark, paths, "items") == before


def test_files_stay_apart_when_they_would_outgrow_the_target(spark, tmp_path):
    sink, merged = str(tmp_path / "sink"), str(tmp_path / "merged")
    for k in range(6):
        spark.range(k * 1000, k * 1000 + 1000).coalesce(1).write.mode("append").parquet(sink)
    size = max(r.length for r in spark.read.format("binaryFile").load(f"{sink}/*.parquet").select("length").collect())
    compaction.compact(spark, sink, merged, target=int(2.5 * size))
    sizes = list(compaction.live_files(spark, sink, merged).values())
    assert 1 < len(sizes) < 6 and min(a + b for a, b in itertools.combinations(sizes, 2)) > 2.5 * size
    assert compaction.read_live(spark, sink, merged).distinct().count() == 6000


def test_compacted_folders_match_sql(spark, sf001):
    found = L.compact_lake_job(spark, sf001)
    assert_same_rows(found, duck_connection(sf001), S.COMPACTED_LAKE_SQL, ["dataset", "purchase_date", "rows", "files_after"])
