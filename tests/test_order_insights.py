"""Order insights against their expected-result SQL, and on small made-up rows."""

from datetime import date, datetime, timedelta

import pytest

from orderflow.operators.status_history import block_width, status_spells
from orderflow.plans import order_insights as J
from orderflow.plans import order_insights_sql as S
from tests.compare import assert_same_rows, duck_connection

CASES = [
    ("status_history", J.order_status_history_job, S.ORDER_STATUS_HISTORY_SQL),
    ("late_causes", J.late_delivery_causes_job, S.LATE_DELIVERY_CAUSES_SQL),
    ("bought_together", J.bought_together_job, S.BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_insight_matches_sql(spark, data_root, folder, name, job, sql):
    data = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data), duck_connection(data), sql)


def test_blocks_follow_the_gaps_between_numbers(spark):
    records = spark.range(40_000).selectExpr("7000000000000 + id * 1000 AS sequence_number")
    width = block_width(records)
    assert records.selectExpr(f"sequence_number div {width} AS block").groupBy("block").count().count() in (4, 5)
    assert block_width(records.limit(0)) == 1


@pytest.mark.parametrize("width", [1, 2, 3, 100])
def test_spells_across_blocks(spark, width):
    """Made-up snapshots; wherever blocks are cut, the spells are the same."""
    start = datetime(2025, 3, 3)
    statuses = {"o1": "aabbbaccccc", "o2": "aaaaaaaaaaa", "": "ab-a--bbbaa"}  # "-" stands for no status
    rows, number = [], 0
    for i in range(11):
        for order, line in statuses.items():
            number += 1
            status = None if line[i] == "-" else line[i]
            rows.append((order, number, status, start + timedelta(hours=number), start if i % 3 == 0 else None))
    wanted = []
    for order in statuses:
        spells = []
        for row in (r for r in rows if r[0] == order):
            if not spells or spells[-1][0][2] != row[2]:
                spells.append([])
            spells[-1].append(row)
        for k, spell in enumerate(spells):
            until = spells[k + 1][0][3] if k + 1 < len(spells) else None
            wanted.append((order, k + 1, spell[0][2], spell[0][3], until, len(spell), spell[-1][4]))
    snapshots = spark.createDataFrame(
        rows, "order_id string, sequence_number bigint, order_status string, arrival_ts timestamp_ntz, delivered_ts timestamp_ntz")
    assert sorted(map(tuple, status_spells(snapshots, width).collect())) == sorted(wanted)


def test_cohorts_count_people_not_accounts(spark):
    """Made-up accounts: c1 and c2 are one person; c3's old version names another one."""
    customers = spark.createDataFrame(
        [("c1", "p1", True), ("c2", "p1", True), ("c3", "p9", False), ("c3", "p2", True)],
        "customer_id string, customer_unique_id string, is_current boolean")
    orders = spark.createDataFrame(
        [("c1", datetime(2024, 1, 31)), ("c2", datetime(2024, 2, 1)), ("c2", datetime(2024, 2, 9)),
         ("c3", datetime(2024, 1, 1)), ("c3", datetime(2025, 1, 1)), ("unknown", datetime(2024, 1, 1))],
        "customer_id string, purchase_ts timestamp_ntz")
    month = date(2024, 1, 1)
    assert sorted(map(tuple, J.customer_cohorts(orders, customers).collect())) == [
        (month, 0, 2, 2, 2, 1.0), (month, 1, 2, 1, 2, 0.5), (month, 12, 2, 1, 1, 0.5)]


def test_cohorts_cover_every_order_of_a_known_customer(spark, sf001):
    from orderflow.plans import cleaning, warehouse as W

    rows = J.customer_cohorts_job(spark, sf001).collect()
    known = W.dimension_as_of(W.built_warehouse(spark, sf001), W.CUSTOMERS).filter("is_current").select("customer_id")
    joined = cleaning.clean_orders_job(spark, sf001).join(known, "customer_id")
    assert sum(r.orders for r in rows) == joined.count() > 0
    assert all(r.persons == r.cohort_size for r in rows if r.months_since == 0)
