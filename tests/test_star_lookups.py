"""Star jobs against DuckDB over the loaded fact, the dimensions and the cleaned records."""

from datetime import date

import pytest

from orderflow.plans import star as S
from orderflow.plans import warehouse as W
from orderflow.plans.cleaning_sql import FIRST_SEEN_CTES
from tests.compare import duck_connection, normalized_rows, spark_rows

CASES = {
    "category_revenue_monthly": (S.category_revenue_monthly_job, """
        SELECT product_category_name, purchase_date_key // 100, count(*), CAST(sum(item_price) AS DECIMAL(38,2))
        FROM fact JOIN products USING (product_key) GROUP BY 1, 2"""),
    "delivery_by_state": (S.delivery_by_state_job, f"""{FIRST_SEEN_CTES},
        delivered AS (
            SELECT customer_state, date_diff('day', CAST(purchase_ts AS DATE), CAST(delivered_ts AS DATE)) AS days,
                   delivered_ts IS NOT NULL AND CAST(delivered_ts AS DATE) > CAST(estimated_ts AS DATE) AS late
            FROM orders_first JOIN customers USING (customer_id) WHERE is_current AND delivered_ts IS NOT NULL)
        SELECT customer_state, count(*), avg(days), count(*) FILTER (late) / count(*) FROM delivered GROUP BY 1"""),
    "repeat_customers": (S.repeat_customers_job, f"""{FIRST_SEEN_CTES}
        SELECT customer_unique_id, count(DISTINCT customer_id), count(*), min(purchase_ts), count(*) > 1
        FROM orders_first JOIN customers USING (customer_id) WHERE is_current GROUP BY 1"""),
    "lookup_customer_key": (S.lookup_customer_key_job, f"""{FIRST_SEEN_CTES}
        SELECT i.order_id, i.order_item_id, o.customer_id, c.customer_key
        FROM items_first i JOIN orders_first o USING (order_id) JOIN customers c ON c.customer_id = o.customer_id
        WHERE c.is_current"""),
    "lookup_product_key": (S.lookup_product_key_job, f"""{FIRST_SEEN_CTES}
        SELECT i.order_id, i.order_item_id, i.product_id, p.product_key
        FROM items_first i JOIN orders_first o USING (order_id) JOIN products p ON p.product_id = i.product_id
        WHERE p.is_current"""),
    "unloaded_items": (S.unloaded_items_job, f"""{FIRST_SEEN_CTES}
        SELECT i.order_id, i.order_item_id, i.product_id, o.customer_id
        FROM items_first i JOIN orders_first o USING (order_id)
        WHERE (i.order_id, i.order_item_id) NOT IN (SELECT (order_id, order_item_id) FROM fact_before)"""),
}


@pytest.fixture(scope="module")
def tables(spark, sf001):
    store, con = W.built_warehouse(spark, sf001), duck_connection(sf001)
    frames = {"fact": W.fact_as_of(store), "fact_before": W.fact_as_of(store, date(2025, 3, 8)),
              "customers": W.dimension_as_of(store, W.CUSTOMERS).drop("effective_date", "expiration_date"),
              "products": W.dimension_as_of(store, W.PRODUCTS).drop("effective_date", "expiration_date")}
    for name, frame in frames.items():
        con.register(name, frame.toPandas())
    return con


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, sf001, tables, name):
    job, sql = CASES[name]
    got = spark_rows(job(spark, sf001))
    assert got == normalized_rows(tables.sql(sql).fetchall()) and got


def test_payment_dimension_numbers_every_pair(spark, sf001, tables):
    rows = S.dim_payment_job(spark, sf001).collect()
    pairs = tables.sql(f"{FIRST_SEEN_CTES} SELECT DISTINCT payment_type, payment_installments FROM payments_first").fetchall()
    assert sorted(map(str, [tuple(r)[1:] for r in rows])) == sorted(map(str, pairs))
    assert sorted(r.payment_key for r in rows) == list(range(1, len(pairs) + 1))


def test_new_versions_open_with_defaults(spark, sf001, tables):
    rows = S.audit_defaults_job(spark, sf001).collect()
    assert rows and all(None not in r for r in rows)
    opened = {r.customer_id: r for r in rows}
    versions = W.dimension_as_of(W.built_warehouse(spark, sf001), W.CUSTOMERS).collect()
    last = {v.customer_id: v for v in versions if v.effective_date == date(2025, 3, 9)}
    assert set(opened) == set(last)
    for key, row in opened.items():
        assert row.is_current and row.effective_date == date(2025, 3, 9) and row.expiration_date == date(9999, 12, 31)
