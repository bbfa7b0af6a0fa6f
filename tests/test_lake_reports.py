"""Lake reports compared with their expected-result SQL over the sf0.01 tables."""

import pytest

from orderflow.plans import lake_reports as J
from orderflow.plans import lake_reports_sql as S
from tests.compare import assert_same_rows, duck_connection

CASES = [
    ("monitoring", J.adhoc_monitoring_job, S.DELIVERY_MONITORING_SQL),
    ("payment_mix", J.payment_mix_job, S.PAYMENT_MIX_SQL),
    ("order_items", J.order_items_job, S.ORDER_ITEMS_SQL),
    ("sellers", J.seller_performance_job, S.SELLER_PERFORMANCE_SQL),
    ("attach_payments", J.attach_payments_job, S.ATTACHED_PAYMENTS_SQL),
    ("fact_projection", J.fact_projection_job, S.FACT_PROJECTION_SQL),
    ("reconciliation", J.order_payment_reconciliation_job, S.RECONCILIATION_SQL),
    ("hot_keys", J.hot_partition_keys_job, S.HOT_PARTITION_KEYS_SQL),
    ("dropped_status_updates", J.dropped_status_updates_job, S.DROPPED_STATUS_UPDATES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf01, name, job, sql):
    assert_same_rows(job(spark, sf01), duck_connection(sf01), sql)


def test_distinct_customers_within_bound(spark, sf01):
    got = {r.purchase_month: r.customers for r in J.approx_distinct_customers_job(spark, sf01).collect()}
    want = dict(duck_connection(sf01).sql(S.DISTINCT_CUSTOMERS_SQL).fetchall())
    assert set(got) == set(want)
    for month, exact in want.items():
        assert abs(got[month] - exact) <= 0.05 * exact + 1e-9, month


def test_top_sellers_within_bound(spark, sf01):
    got = J.approx_top_sellers_job(spark, sf01).collect()
    exact = duck_connection(sf01).sql(S.TOP_SELLERS_SQL).fetchall()
    assert len(got) == len(exact) == 20
    exact_all = dict(exact)
    threshold = exact[-1][1] * 1.02
    reported = {r.seller_id: r.revenue for r in got}
    for seller, revenue in exact_all.items():
        if revenue > threshold:
            assert seller in reported
    for seller, revenue in reported.items():
        if seller in exact_all:
            assert abs(revenue - exact_all[seller]) <= 0.01 * abs(exact_all[seller])


def test_hot_keys_break_ties_by_key(spark):
    from orderflow.plans.lake_reports import hot_keys
    # made-up partition keys for the test
    keys = ["b"] * 3 + ["a"] * 3 + ["unknown"] * 5 + ["c"]
    out = hot_keys(spark.createDataFrame([(k,) for k in keys], "partition_key string"), k=3).collect()
    assert [(r.rank, r.partition_key, r.records) for r in out] == [(1, "unknown", 5), (2, "a", 3), (3, "b", 3)]
    assert abs(sum(r.share for r in out) - 11 / 12) < 1e-12
