"""Runs that skip a date or come too late, and the small input rules they rest on."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from orderflow.functions.lenient import truncated_int
from orderflow.operators.events import sample_events
from orderflow.plans import warehouse as W
from orderflow.sources.extracts import read_csv_extract
from orderflow.sources.store import TableStore


def test_a_skipped_date_is_made_up_for(spark, sf001, tmp_path):
    days = W.business_days(spark, sf001)
    daily = W.built_warehouse(spark, sf001)
    store = W.refresh(spark, sf001, TableStore(spark, str(tmp_path / "w")), [days[0], days[-1]])
    with pytest.raises(ValueError, match="committed"):
        W.refresh(spark, sf001, store, [days[0] + timedelta(days=1)])

    def customers(s):
        now = W.dimension_as_of(s, W.CUSTOMERS).filter("is_current")
        return {(r.customer_id, r.customer_city, r.customer_state) for r in now.collect()}

    def items(s):
        return {tuple(r) for r in W.fact_as_of(s).select("order_id", "order_item_id").collect()}

    assert {c for c, *_ in customers(store)} == {c for c, *_ in customers(daily)}
    assert items(store) == items(daily)


def test_long_cities_reach_the_dimension(spark, tmp_path):
    columns = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, " \
              "customer_state string, source_file string, arrived_at timestamp_ntz"
    from datetime import datetime
    rows = spark.createDataFrame([("c1", "u1", "1", "T" * 325, "AA", "a.csv", datetime(2025, 3, 3))], columns)
    run = W.WarehouseRun(TableStore(spark, str(tmp_path / "w")), date(2025, 3, 3))
    run.stage_files(rows, W.CUSTOMERS)
    run.merge(W.CUSTOMERS)
    assert [len(r.customer_city) for r in run.snapshot(W.CUSTOMERS).collect()] == [325]


def test_sample_does_not_depend_on_partitions(spark):
    events = spark.range(500).select(
        F.lit("ITEM_ADDED").alias("event_type"), F.lit("2021-01-01 00:00:00").alias("event_time"),
        (F.col("id") % 200).cast("string").alias("order_id"), F.create_map(F.lit("k"), (F.col("id") % 200).cast("string")).alias("data"))
    one, other = (sorted(r.order_id for r in sample_events(events.repartition(n), 40, seed=3).collect()) for n in (1, 7))
    assert one == other and len(one) == 40


def test_doubled_quotes_and_long_fractions(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b\n"Town ""Old"", East",2\n')
    assert read_csv_extract(spark, str(tmp_path / "x.csv"), ["a", "b"]).first().a == 'Town "Old", East'
    got = spark.createDataFrame([("2.9999999",), ("2.0",), ("x",)], "s string").select(truncated_int(F.col("s"))).collect()
    assert [r[0] for r in got] == [2, 2, None]
