"""Physical plans: pruned scans, pushed filters, one JSON parse, no Python in batch cleaning."""

from datetime import date

from orderflow.operators.envelope import ALL_PAYLOAD, decode_records, may_be_routed, parse_events, route
from orderflow.plans import cleaning as J
from orderflow.plans import lake_reports as R
from orderflow.sources.tables import arrived_between, event_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_reads_two_columns_and_parses_once(spark, sf001):
    plan = _plan(J.clean_orders_job(spark, sf001))
    assert "ReadSchema: struct<sequence_number:bigint,data:binary>" in plan
    assert plan.count("from_json(") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_arrival_window_reaches_the_scan(spark, sf001):
    day = arrived_between(event_records(spark, sf001), "arrival_ts", date(2025, 3, 4), date(2025, 3, 4))
    plan = _plan(parse_events(decode_records(day), "json_str", ALL_PAYLOAD))
    assert "PushedFilters: [IsNotNull(arrival_ts), GreaterThanOrEqual(arrival_ts" in plan
    assert "LessThan(arrival_ts" in plan


def test_first_received_pre_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(J.first_orders_job(spark, sf001))
    assert "partial_min" in plan
    assert "Window" not in plan


def test_reports_have_no_python_and_no_global_window_over_rows(spark, sf001):
    for job in (R.adhoc_monitoring_job, R.seller_performance_job, R.order_payment_reconciliation_job,
                R.payment_mix_job):
        plan = _plan(job(spark, sf001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
        assert "Window [" not in plan


def test_top_k_uses_an_ordered_limit(spark, sf001):
    plan = _plan(R.approx_top_sellers_job(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_other_event_types_are_skipped_before_parsing(spark):
    # made-up records: plain, with escaped letters, of another type, and no JSON at all
    texts = ['{"event_type": "ITEM_ADDED"}', '{"event_type": "ITEM\\u005fADDED"}', '{"event_type": "ORDER_SNAPSHOT"}', "ITEM"]
    records = spark.createDataFrame(list(enumerate(texts)), "sequence_number long, json_str string")
    kept = records.filter(may_be_routed("json_str", "items"))
    assert {r.sequence_number for r in kept.collect()} == {0, 1}
    assert {r.sequence_number for r in route(parse_events(kept, "json_str", []), "items").collect()} == {0, 1}
