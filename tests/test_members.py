"""Which members of a dimension a merge closes and opens, on hand-made versions."""

from datetime import date

from orderflow.operators.scd2 import changed_members, new_members, scd2_changes


def test_members_closed_and_opened(spark):
    # made-up customers: unchanged (null equals empty), moved, moved earlier and back, and new
    dim = spark.createDataFrame(
        [("same", 1, None, True), ("moved", 2, "Old Town", True), ("back", 3, "Rome", False), ("back", 4, "Oslo", True)],
        "id string, key bigint, city string, is_current boolean",
    )
    latest = spark.createDataFrame(
        [("same", ""), ("moved", "New Town"), ("back", "Rome"), ("new", None)], "id string, city string"
    )
    closed = changed_members(dim, latest, "id", ["city"])
    assert {(r.id, r.key) for r in closed.collect()} == {("moved", 2), ("back", 4)}
    opened = new_members(dim, latest, "id", "key", ["city"])
    assert {(r.id, r.city, r.is_new) for r in opened.collect()} == {
        ("moved", "New Town", False), ("back", "Rome", False), ("new", None, True)}


def test_a_merge_compares_once_for_versions_and_closures(spark):
    # made-up customers: one moved, one unchanged, one new
    current = spark.createDataFrame([("moved", 2, "Old Town", True), ("same", 3, "Rome", True)],
                                    "id string, key bigint, city string, is_current boolean")
    latest = spark.createDataFrame([("moved", "New Town"), ("same", "Rome"), ("new", None)], "id string, city string")
    opened, closures, top = scd2_changes(current, latest, "id", "key", ["city"], date(2025, 3, 4), 3)
    assert {(r.id, r.city) for r in opened.collect()} == {("moved", "New Town"), ("new", None)}
    assert {r.key for r in opened.collect()} == {4, 5} and top == 5
    assert [tuple(r) for r in closures.collect()] == [(2, date(2025, 3, 3))]
    # the one join left adds the offsets of the new keys: dimension and staged rows are not joined again
    assert closures._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
