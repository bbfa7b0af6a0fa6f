"""Expected-result SQL (DuckDB dialect) for the lake reports, over the input tables."""

from orderflow.plans.cleaning_sql import FIRST_SEEN_CTES

CLEAN_CTES = f"""{FIRST_SEEN_CTES},
clean_orders AS (
    SELECT order_id, customer_id, order_status, purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_ts,
           CAST(date_diff('day', CAST(purchase_ts AS DATE), CAST(delivered_ts AS DATE)) AS INTEGER) AS delivery_days,
           CAST(date_diff('day', CAST(estimated_ts AS DATE), CAST(delivered_ts AS DATE)) AS INTEGER) AS delivery_delay_days
    FROM orders_first
),
clean_items AS (SELECT order_id, product_id, seller_id, order_item_id, shipping_limit_ts, price, freight_value FROM items_first),
clean_payments AS (SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM payments_first),
order_items AS (
    SELECT i.*, o.customer_id, o.order_status, o.purchase_ts, o.approved_ts, o.delivered_ts,
           o.delivery_days, o.delivery_delay_days
    FROM clean_items i JOIN clean_orders o USING (order_id)
)"""

DELIVERY_MONITORING_SQL = f"""{CLEAN_CTES}
SELECT strftime(purchase_ts, '%Y-%m') AS purchase_month, order_status,
       count(*) AS orders, avg(delivery_days) AS avg_delivery_days,
       count(*) FILTER (WHERE delivery_delay_days > 0) AS late_orders
FROM clean_orders GROUP BY 1, 2"""

PAYMENT_MIX_SQL = f"""{CLEAN_CTES}
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       sum(payment_value) AS total_value, avg(payment_installments) AS avg_installments
FROM clean_payments GROUP BY 1"""

ORDER_ITEMS_SQL = f"""{CLEAN_CTES}
SELECT order_id, order_item_id, customer_id, order_status, product_id, seller_id, price FROM order_items"""

SELLER_PERFORMANCE_SQL = f"""{CLEAN_CTES}
SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders, sum(price) AS revenue,
       sum(freight_value) AS freight, count(*) FILTER (WHERE delivery_delay_days > 0) AS late_items
FROM order_items GROUP BY 1"""

ATTACHED_PAYMENTS_SQL = f"""{CLEAN_CTES}
SELECT oi.order_id, oi.order_item_id, p.payment_type, p.payment_sequential, p.payment_installments, p.payment_value
FROM order_items oi LEFT JOIN clean_payments p
  ON p.order_id = oi.order_id AND p.payment_sequential = oi.order_item_id"""

FACT_PROJECTION_SQL = f"""{CLEAN_CTES}
SELECT oi.order_id, oi.order_item_id,
       CAST(strftime(oi.purchase_ts, '%Y%m%d') AS INTEGER) AS purchase_date_key,
       CAST(strftime(oi.approved_ts, '%Y%m%d') AS INTEGER) AS approved_date_key,
       CAST(strftime(oi.delivered_ts, '%Y%m%d') AS INTEGER) AS delivered_date_key,
       oi.order_status, oi.seller_id, p.payment_type, p.payment_sequential, p.payment_installments,
       CAST(oi.price AS DECIMAL(18,2)) AS item_price,
       CAST(oi.freight_value AS DECIMAL(18,2)) AS freight_value,
       CAST(p.payment_value AS DECIMAL(18,2)) AS payment_value,
       oi.delivery_days, oi.delivery_delay_days
FROM order_items oi LEFT JOIN clean_payments p
  ON p.order_id = oi.order_id AND p.payment_sequential = oi.order_item_id"""

RECONCILIATION_SQL = f"""{CLEAN_CTES},
item_totals AS (SELECT order_id, sum(price + COALESCE(freight_value, 0)) AS s FROM clean_items GROUP BY 1),
paid AS (SELECT order_id, sum(payment_value) AS s FROM clean_payments GROUP BY 1),
totals AS (
    SELECT o.order_id, CAST(round(i.s, 2) AS DECIMAL(18,2)) AS items_total, CAST(round(p.s, 2) AS DECIMAL(18,2)) AS paid_total
    FROM clean_orders o LEFT JOIN item_totals i USING (order_id) LEFT JOIN paid p USING (order_id)
)
SELECT order_id, items_total, paid_total,
       CASE WHEN items_total IS NULL THEN 'no_items' WHEN paid_total IS NULL THEN 'no_payments'
            WHEN abs(items_total - paid_total) <= 0.01 THEN 'balanced' ELSE 'unbalanced' END AS status
FROM totals"""

DISTINCT_CUSTOMERS_SQL = f"""{CLEAN_CTES}
SELECT strftime(purchase_ts, '%Y-%m') AS purchase_month, count(DISTINCT customer_id) AS customers
FROM clean_orders GROUP BY 1"""

TOP_SELLERS_SQL = f"""{CLEAN_CTES}
SELECT seller_id, sum(price) AS revenue FROM order_items GROUP BY 1 ORDER BY revenue DESC, seller_id LIMIT 20"""

HOT_PARTITION_KEYS_SQL = """
WITH counts AS (SELECT partition_key, count(*) AS records FROM event_records GROUP BY 1),
total AS (SELECT count(*) AS n FROM event_records)
SELECT CAST(row_number() OVER (ORDER BY records DESC, partition_key) AS INTEGER) AS rank,
       partition_key, records, records / (SELECT n FROM total) AS share
FROM counts ORDER BY records DESC, partition_key LIMIT 10"""

DROPPED_STATUS_UPDATES_SQL = f"""{FIRST_SEEN_CTES},
valid AS (SELECT * FROM orders_typed WHERE order_id IS NOT NULL AND purchase_ts IS NOT NULL),
ends AS (
    SELECT order_id,
           arg_min(order_status, sequence_number) AS kept_status,
           arg_max(order_status, sequence_number) AS latest_status,
           count(*) AS snapshots,
           max(sequence_number) AS latest_sequence_number,
           count(DISTINCT coalesce(order_status, chr(0))) AS statuses
    FROM valid GROUP BY order_id
)
SELECT order_id, kept_status, latest_status, snapshots, latest_sequence_number
FROM ends WHERE statuses > 1"""
