"""Producer jobs: envelopes against SQL, payload maps, JSON round trip, sampling."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from orderflow.operators import events as E
from orderflow.plans import publishing as J
from orderflow.plans import publishing_sql as S
from orderflow.sources.extracts import ORDER_EXTRACT_COLUMNS, read_csv_extract
from tests.compare import assert_same_rows, duck_connection

NOW = datetime(2025, 3, 9, 12, 30, 0)


def test_csv_source_matches_sql(spark, sf01):
    assert_same_rows(J.csv_source_job(spark, sf01), duck_connection(sf01), S.CSV_SOURCE_SQL)


def test_csv_round_trip(spark, sf01, tmp_path):
    text = J.csv_source_job(spark, sf01)
    path = str(tmp_path / "orders_csv")
    spark.read.parquet(f"{sf01}/src_orders.parquet").write.csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    back = read_csv_extract(spark, path, ORDER_EXTRACT_COLUMNS)
    assert back.exceptAll(text).count() == 0 and text.exceptAll(back).count() == 0


def test_event_envelopes_match_sql(spark, sf01):
    con = duck_connection(sf01)
    orders = J.order_events_job(spark, sf01)
    assert_same_rows(orders.drop("data"), con, S.ORDER_EVENT_ENVELOPES_SQL)
    items = J.item_events_job(spark, sf01)
    assert_same_rows(items.drop("data"), con, S.ITEM_EVENT_ENVELOPES_SQL)


def test_payload_map_holds_every_column_as_text(spark, sf01):
    row = J.order_events_job(spark, sf01).first()
    assert sorted(row.data) == sorted(ORDER_EXTRACT_COLUMNS)
    assert all(isinstance(v, str) for v in row.data.values())


def test_payment_events_carry_one_clock(spark, sf01):
    df = J.payment_events_job(spark, sf01, now=NOW)
    assert {r.event_time for r in df.select("event_time").distinct().collect()} == {"2025-03-09 12:30:00"}


def test_union_counts_every_line(spark, sf01):
    union = J.union_events_job(spark, sf01, now=NOW)
    expected = sum(spark.read.parquet(f"{sf01}/{t}.parquet").count()
                   for t in ["src_orders", "src_order_items", "src_payments"])
    assert union.count() == expected
    assert union.filter(F.col("event_type") == "ITEM_ADDED").filter(F.col("customer_id").isNotNull()).count() == 0


def test_serialized_json_parses_back(spark, sf01):
    ser = J.serialize_events_job(spark, sf01, now=NOW).collect()
    events = {(r.event_type, r.order_id) for r in J.union_events_job(spark, sf01, now=NOW).collect()}
    for r in ser:
        obj = json.loads(r.json)
        assert obj["event_type"] == r.event_type and obj["order_id"] == r.order_id
        assert r.partition_key == (r.order_id or "unknown")
        assert all(isinstance(v, str) for v in obj["data"].values())
        if r.event_type == "ORDER_SNAPSHOT":
            assert "product_id" not in obj and "customer_id" in obj
    assert {(r.event_type, r.order_id) for r in ser} == events


def test_partition_key_for_empty_and_missing_ids(spark):
    # made-up events for the test
    df = spark.createDataFrame([("ORDER_SNAPSHOT", "", None), ("ORDER_SNAPSHOT", None, None), ("ITEM_ADDED", "o1", None)],
                               "event_type string, order_id string, data map<string,string>")
    keys = [r.partition_key for r in E.serialize_events(df).collect()]
    assert keys == ["unknown", "unknown", "o1"]


def test_sample_is_seeded_and_bounded(spark, sf01):
    a = J.sample_events_job(spark, sf01, n=500, seed=7, now=NOW)
    b = J.sample_events_job(spark, sf01, n=500, seed=7, now=NOW)
    c = J.sample_events_job(spark, sf01, n=500, seed=8, now=NOW)
    assert a.count() == 500
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert sorted(map(str, a.collect())) != sorted(map(str, c.collect()))
    union = J.union_events_job(spark, sf01, now=NOW)
    as_json = lambda df: E.serialize_events(df).select("json")  # maps are not comparable; JSON text is
    assert as_json(a).exceptAll(as_json(union)).count() == 0
    big = J.sample_events_job(spark, sf01, n=10**6, seed=1, now=NOW)
    assert big.count() == union.count()


def test_sample_inclusion_rate_is_uniform(spark):
    df = spark.range(2000).withColumnRenamed("id", "row")
    hits = None
    for seed in range(30):
        s = E.sample_events(df, n=200, seed=seed).withColumn("hit", F.lit(1))
        hits = s if hits is None else hits.unionByName(s)
    counts = hits.groupBy((F.col("row") % 4).alias("q")).count().collect()
    for r in counts:
        assert abs(r["count"] - 30 * 200 / 4) < 0.1 * 30 * 200 / 4


def test_publish_writes_and_reads_back(spark, sf01, tmp_path):
    out = J.publish_events_job(spark, sf01, target=str(tmp_path / "events"), now=NOW)
    assert out.count() == J.union_events_job(spark, sf01, now=NOW).count()
    assert out.columns == ["event_type", "order_id", "partition_key", "json"]
