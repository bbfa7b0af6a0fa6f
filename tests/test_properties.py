"""Properties: encoding events then parsing them loses nothing; surrogate keys are dense and unique."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderflow.operators.envelope import parse_envelope
from orderflow.operators.events import serialize_events
from orderflow.operators.keys import assign_keys

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
payload = st.dictionaries(st.text(alphabet="abcdefgh_", min_size=1, max_size=6), text, max_size=4)
event = st.tuples(st.sampled_from(["ORDER_SNAPSHOT", "ITEM_ADDED", "PAYMENT_RECEIVED"]), text, text, payload)

ENVELOPE = "event_type string, event_time string, order_id string, data map<string,string>"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=8))
def test_encoding_then_parsing_round_trips(spark, events):
    # made-up events for the test: arbitrary text, quotes, backslashes and empty values
    df = spark.createDataFrame(events, ENVELOPE)
    encoded = serialize_events(df).select(F.monotonically_increasing_id().alias("sequence_number"), "json")
    parsed = parse_envelope(encoded.withColumnRenamed("json", "json_str"))
    got = sorted((r.event_type, r.event_time, r.order_id, tuple(sorted(r.data.items()))) for r in parsed.collect())
    want = sorted((t, e, o, tuple(sorted(d.items()))) for t, e, o, d in events)
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=0, max_value=300), st.integers(min_value=1, max_value=7), st.integers(0, 10**6))
def test_keys_are_dense_unique_and_above_start(spark, n, parts, start):
    df = spark.range(n).repartition(parts)
    keys = [r.k for r in assign_keys(df, "k", start=start).collect()]
    assert sorted(keys) == list(range(start + 1, start + n + 1))


def test_ordered_keys_follow_the_order(spark):
    df = spark.createDataFrame([(c,) for c in "dbca"], "v string")
    rows = sorted(assign_keys(df, "k", start=10, order_by=["v"]).collect(), key=lambda r: r.k)
    assert [r.v for r in rows] == ["a", "b", "c", "d"] and rows[0].k == 11
