"""A day's rows are looked up in all staged history without moving that history."""

from pyspark.sql import functions as F

from orderflow.operators.clean import ITEM_KEYS, keep_first
from orderflow.operators.fact import candidate_fact_rows
from orderflow.operators.keys import may_match, split_by_match
from orderflow.plans.warehouse import _never_staged


def test_history_is_cut_to_the_wanted_keys(spark):
    history = spark.range(100_000).select(F.concat(F.lit("o"), "id").alias("order_id"), "id")
    wanted = history.filter("id % 1000 = 0").select("order_id")
    left = may_match(history, wanted, ["order_id"])
    assert left.columns == history.columns
    assert left.filter("id % 1000 = 0").count() == 100  # none that is wanted is lost
    assert left.count() < 200


def test_null_key_parts_are_equal(spark):
    ddl = "order_id string, payment_sequential int"
    old = spark.createDataFrame([("a", None), ("b", 1), ("b", 1)], ddl)
    new = spark.createDataFrame([("a", None), ("a", 1), ("b", 1), ("b", None), ("c", 1)], ddl)
    fresh = _never_staged(new, old, ["order_id", "payment_sequential"]).collect()
    assert sorted(map(tuple, fresh), key=str) == [("a", 1), ("b", None), ("c", 1)]


def test_each_row_is_on_one_side_of_a_split(spark):
    rows = spark.range(10_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"), F.lit("x").alias("text"))
    possible, impossible = split_by_match(rows, spark.range(0, 10_000, 100), ["id"])
    ids = [{r.id for r in side.collect()} for side in (possible, impossible)]
    assert ids[0] >= set(range(100, 10_000, 100))
    assert not ids[0] & ids[1]
    assert ids[0] | ids[1] == {None, *range(1, 10_000)}
    assert possible.count() + impossible.count() == 10_000
    assert split_by_match(rows, spark.range(0), ["id"])[1].count() == 10_000


def test_cleaned_items_are_dealt_by_key_once(spark):
    new = spark.createDataFrame([("a", 1, 1), ("a", 1, 2), ("b", 1, 3)], "order_id string, order_item_id int, sequence_number long")
    old = new.filter("order_id = 'b'")
    fresh = _never_staged(keep_first(new, ITEM_KEYS).hint("merge"), old, ITEM_KEYS)
    assert [tuple(r) for r in fresh.collect()] == [("a", 1, 1)]
    plan = fresh._jdf.queryExecution().sparkPlan().toString() + fresh._jdf.queryExecution().executedPlan().toString()
    assert "coalesce(order_item_id" not in plan  # a null-safe comparison would deal all rows anew


def test_fact_rows_of_a_customer_stay_together(spark):
    """The rows are written as they lie, so those of one customer must lie in one partition."""
    orders = spark.range(300).selectExpr(
        "concat('o', id) order_id", "concat('c', id % 7) customer_id", "'delivered' order_status",
        *(f"timestamp_ntz'2024-01-01' {c}_ts" for c in ("purchase", "approved", "delivered")),
        "1 delivery_days", "0 delivery_delay_days", "timestamp_ntz'2024-01-02' ingested_at")
    items = orders.selectExpr("order_id", "1 order_item_id", "'p' product_id", "'s' seller_id", "1d price", "1d freight_value")
    payments = orders.filter("order_id != 'o5'").selectExpr(
        "order_id", "1 payment_sequential", "'card' payment_type", "1 payment_installments", "2d payment_value")
    customers = spark.range(6).selectExpr("concat('c', id) customer_id", "id customer_key", "true is_current")
    products = spark.range(1).selectExpr("'p' product_id", "id product_key", "true is_current")
    rows = candidate_fact_rows(orders, items, payments, customers.hint("merge"), products, None)
    placed = rows.withColumn("place", F.spark_partition_id()).collect()
    assert len(placed) == sum(i % 7 < 6 for i in range(300))
    assert [r.order_id for r in placed if r.payment_value is None] == ["o5"]
    assert len({(r.customer_key, r.place) for r in placed}) == 6
