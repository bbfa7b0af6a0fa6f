"""Star reports against aggregates of the brute-force refresh."""

from collections import defaultdict
from datetime import date, timedelta

import pandas as pd
import pytest

from orderflow.plans import star as S
from orderflow.plans import warehouse as W
from orderflow.sources.store import TableStore
from tests import brute

DAYS = [date(2025, 3, 3) + timedelta(days=i) for i in range(7)]


@pytest.fixture(scope="module")
def store(spark, sf01, tmp_path_factory):
    return W.refresh(spark, sf01, TableStore(spark, str(tmp_path_factory.mktemp("star"))))


@pytest.fixture(scope="module")
def expected(sf01):
    return brute.build(sf01, DAYS)


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def test_star_sales(store, expected):
    got = {
        (r.customer_state, r.product_category_name, r.purchase_year):
            (r.items, r.orders, float(r.revenue), None if r.freight is None else float(r.freight), r.late_items)
        for r in S.star_sales(W.fact_as_of(store), W.dimension_as_of(store, W.CUSTOMERS),
                              W.dimension_as_of(store, W.PRODUCTS)).collect()
    }
    groups = defaultdict(list)
    for v in expected[2].values():
        groups[(_none(v["state"]), _none(v["category"]), v["purchase_key"] // 10000)].append(v)
    want = {}
    for key, rows in groups.items():
        freights = [r["freight"] for r in rows if r["freight"] is not None]
        want[key] = (len(rows), len({r["order_id"] for r in rows}), round(sum(r["price"] for r in rows), 2),
                     round(sum(freights), 2) if freights else None,
                     sum(1 for r in rows if r["delay"] is not None and r["delay"] > 0))
    assert set(got) == set(want)
    for key in want:
        g, w = got[key], want[key]
        assert g[:2] == w[:2] and abs(g[2] - w[2]) < 0.005 and g[4] == w[4], key
        assert (g[3] is None) == (w[3] is None) and (g[3] is None or abs(g[3] - w[3]) < 0.005), key


def test_customer_as_of(store, expected):
    day = date(2025, 3, 6)
    got = {(r.customer_id, r.effective_date) for r in S.customer_as_of(W.dimension_as_of(store, W.CUSTOMERS), day).collect()}
    want = {(v["customer_id"], v["effective_date"]) for hist in expected[0].values() for v in hist
            if v["effective_date"] <= day <= v["expiration_date"]}
    assert got == want


def test_integrity_checks_are_zero(spark, sf01):
    checks = {r.check_name: r.violations for r in S.fact_integrity_check_job(spark, sf01).collect()}
    assert len(checks) == 7 and set(checks.values()) == {0}


def test_refresh_counts_follow_the_runs(spark, sf01, expected):
    rows = S.refresh_warehouse_job(spark, sf01).collect()
    last = {r.table_name: r for r in rows if r.run_date == DAYS[-1]}
    versions = [v for hist in expected[0].values() for v in hist]
    assert last["dim_customer"].total_rows == len(versions)
    assert last["dim_customer"].current_rows == sum(v["is_current"] for v in versions)
    assert last["fact_order_transactions"].total_rows == len(expected[2])
    fact_totals = [r.total_rows for r in sorted((r for r in rows if r.table_name == "fact_order_transactions"),
                                                key=lambda r: r.run_date)]
    assert fact_totals == sorted(fact_totals)
    loaded_by = defaultdict(int)
    for v in expected[2].values():
        loaded_by[v["loaded_on"]] += 1
    running, want = 0, []
    for d in DAYS:
        running += loaded_by[d]
        want.append(running)
    assert fact_totals == want


def test_dim_date_spans_the_fact(spark, sf01):
    dates = S.dim_date_job(spark, sf01)
    fact = S.load_fact_job(spark, sf01)
    keys = [r[0] for r in fact.selectExpr("least(min(purchase_date_key), min(approved_date_key), "
                                          "min(delivered_date_key))").collect()]
    first = dates.orderBy("date_key").first()
    assert first.date_key == keys[0]
    assert dates.count() == dates.select("date").distinct().count()
    sample = {r.date: r for r in dates.filter("date_key in (20240101, 20240106, 20240107)").collect()}
    assert sample[date(2024, 1, 1)].iso_weekday == 1 and not sample[date(2024, 1, 1)].is_weekend
    assert sample[date(2024, 1, 6)].iso_weekday == 6 and sample[date(2024, 1, 7)].is_weekend


def test_blocked_and_unattached_partition_the_leftovers(spark, sf01):
    from orderflow.plans import cleaning as J
    blocked = S.blocked_items_job(spark, sf01)
    assert blocked.count() == J.clean_items_job(spark, sf01).count() - S.load_fact_job(spark, sf01).count()
    assert blocked.filter("reason is null").count() == 0
    unattached = S.unattached_payments_job(spark, sf01)
    attached = S.load_fact_job(spark, sf01).filter("payment_sequential is not null").count()
    assert unattached.count() + attached == J.clean_payments_job(spark, sf01).count()


def test_delivery_quantiles_within_rank_bound(spark, sf01):
    import math
    rows = S._delivered_with_state(spark, sf01).select("customer_state", "delivery_days").collect()
    by_state = defaultdict(list)
    for r in rows:
        by_state[r.customer_state].append(r.delivery_days)
    for q in S.delivery_days_quantiles_job(spark, sf01).collect():
        values = sorted(v for v in by_state[q.customer_state] if v is not None)
        assert q.n == len(by_state[q.customer_state])
        for p, got in ((0.5, q.p50), (0.9, q.p90)):
            target = math.ceil(p * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(values) + 1e-9, (q.customer_state, p)


def test_fact_version_drift_counts_closed_versions(spark, sf01):
    drift = {r.dimension: r for r in S.fact_version_drift_job(spark, sf01).collect()}
    fact = S.load_fact_job(spark, sf01)
    closed = S.scd2_customer_job(spark, sf01).filter("not is_current").select("customer_key")
    assert drift["customer"].fact_rows == fact.count()
    assert drift["customer"].stale_rows == fact.join(closed, "customer_key", "left_semi").count()
    assert drift["customer"].max_days_since_load is None or 0 <= drift["customer"].max_days_since_load <= 6
