"""The warehouse fed from lake files and from extracts, against the daily refresh and DuckDB."""

import pytest

from orderflow.plans import publishing, warehouse as W, warehouse_feeds as J
from orderflow.sources.store import TableStore
from tests.compare import duck_connection, normalized_rows, spark_rows

BACKFILLED_SQL = """
WITH orders AS (
    SELECT DISTINCT ON (order_id) * FROM src_orders
    WHERE try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND order_id IS NOT NULL
    ORDER BY order_id, customer_id, coalesce(order_status, ''), order_purchase_timestamp, coalesce(order_approved_at, ''),
             coalesce(order_delivered_carrier_date, ''), coalesce(order_delivered_customer_date, '')
),
items AS (
    SELECT DISTINCT ON (order_id, CAST(CAST(order_item_id AS DOUBLE) AS INTEGER)) * FROM src_order_items
    WHERE TRY_CAST(price AS DOUBLE) IS NOT NULL AND order_id IS NOT NULL
    ORDER BY order_id, CAST(CAST(order_item_id AS DOUBLE) AS INTEGER), order_item_id, product_id, seller_id,
             shipping_limit_date, price, coalesce(freight_value, '')
),
payments AS (
    SELECT DISTINCT ON (order_id, CAST(payment_sequential AS INTEGER)) * FROM src_payments
    WHERE TRY_CAST(payment_value AS DOUBLE) > 0 AND order_id IS NOT NULL
    ORDER BY order_id, CAST(payment_sequential AS INTEGER), payment_sequential, payment_type, payment_installments, payment_value
)
SELECT i.order_id, CAST(CAST(i.order_item_id AS DOUBLE) AS INTEGER) AS order_item_id, o.customer_id, i.product_id,
       lower(trim(o.order_status, ' ')) AS order_status, lower(trim(p.payment_type, ' ')) AS payment_type,
       CAST(i.price AS DECIMAL(18,2)) AS item_price, CAST(p.payment_value AS DECIMAL(18,2)) AS payment_value
FROM items i JOIN orders o USING (order_id)
JOIN customers c ON c.customer_id = o.customer_id JOIN products d ON d.product_id = i.product_id
LEFT JOIN payments p ON p.order_id = i.order_id AND CAST(p.payment_sequential AS INTEGER) = CAST(CAST(i.order_item_id AS DOUBLE) AS INTEGER)
"""


@pytest.fixture(scope="module")
def warehouse(spark, sf001):
    return W.built_warehouse(spark, sf001)


def test_backfill_adds_the_extracts_orders(spark, sf001, warehouse):
    con = duck_connection(sf001)
    for name, dim in (("customers", W.CUSTOMERS), ("products", W.PRODUCTS)):
        con.register(name, W.dimension_as_of(warehouse, dim).filter("is_current").select(dim.key).toPandas())
    found = J.backfill_warehouse_job(spark, sf001)
    columns = ["order_id", "order_item_id", "customer_id", "product_id", "order_status", "payment_type", "item_price",
               "payment_value"]
    got = spark_rows(found, columns)
    assert got == normalized_rows(con.sql(BACKFILLED_SQL).fetchall()) and got


def test_a_repeated_backfill_adds_nothing(spark, sf001, warehouse, tmp_path):
    before = W.fact_as_of(warehouse).count()
    store = TableStore(spark, str(tmp_path), base=warehouse)
    extracts = [read(spark, sf001) for read in
                (publishing.order_extract, publishing.item_extract, publishing.payment_extract)]
    added = J.backfill_extracts(store, *extracts).count()
    assert added > 0 and J.backfill_extracts(store, *extracts).count() == 0
    fact = W.fact_as_of(store)
    assert fact.count() == before + added == fact.select("transaction_key").distinct().count()
    assert W.fact_as_of(warehouse).count() == before  # the base is untouched
    assert all(store.runs()[-1][k] >= warehouse.runs()[-1][k] > 0 for k in W.MAXIMA)


def test_lake_files_lead_to_the_same_fact(spark, sf001, warehouse):
    found = J.lake_to_warehouse_job(spark, sf001)
    columns = ["order_id", "order_item_id", "customer_id", "product_id", "order_status", "item_price", "payment_value"]
    wanted = J.with_versions(W.fact_as_of(warehouse), warehouse)
    assert spark_rows(found, columns + ["customer_version_date"]) == spark_rows(wanted, columns + ["customer_version_date"])
