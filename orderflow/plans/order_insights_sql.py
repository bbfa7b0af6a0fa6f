"""Expected-result SQL (DuckDB dialect) for the order insights, over the input tables."""

from orderflow.plans.cleaning_sql import TYPED_CTES
from orderflow.plans.lake_reports_sql import CLEAN_CTES

ORDER_STATUS_HISTORY_SQL = f"""{TYPED_CTES},
snapshots AS (
    SELECT o.*, r.arrival_ts,
           o.order_status IS DISTINCT FROM lag(o.order_status) OVER w OR row_number() OVER w = 1 AS opens
    FROM orders_typed o JOIN event_records r USING (sequence_number)
    WHERE o.order_id IS NOT NULL AND o.purchase_ts IS NOT NULL
    WINDOW w AS (PARTITION BY o.order_id ORDER BY o.sequence_number)
),
numbered AS (
    SELECT *, CAST(sum(CAST(opens AS INTEGER)) OVER (PARTITION BY order_id ORDER BY sequence_number) AS INTEGER) AS spell
    FROM snapshots
),
spells AS (
    SELECT order_id, spell, arg_min(order_status, sequence_number) FILTER (order_status IS NOT NULL) AS order_status,
           min(arrival_ts) AS valid_from, count(*) AS snapshots,
           last(delivered_ts ORDER BY sequence_number) AS delivered_ts
    FROM numbered GROUP BY 1, 2
)
SELECT order_id, spell, order_status, valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY spell) AS valid_to, snapshots, delivered_ts
FROM spells"""

LATE_DELIVERY_CAUSES_SQL = f"""{CLEAN_CTES},
late AS (
    SELECT o.*, EXISTS (SELECT 1 FROM clean_items i WHERE i.order_id = o.order_id AND i.shipping_limit_ts IS NOT NULL) AS limited,
           EXISTS (SELECT 1 FROM clean_items i WHERE i.order_id = o.order_id AND o.carrier_ts > i.shipping_limit_ts) AS handed_late
    FROM clean_orders o WHERE delivery_delay_days > 0
)
SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS purchase_month,
       CASE WHEN carrier_ts IS NULL OR NOT limited THEN 'unknown' WHEN handed_late THEN 'seller' ELSE 'carrier' END AS cause,
       count(*) AS orders, avg(delivery_delay_days) AS avg_delay_days
FROM late GROUP BY 1, 2"""

BOUGHT_TOGETHER_SQL = f"""{CLEAN_CTES},
bought AS (SELECT DISTINCT order_id, product_id FROM clean_items WHERE order_id <> '' AND product_id <> ''),
single AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM bought) / (any_value(x.n) * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN single x ON x.product_id = a.product_id JOIN single y ON y.product_id = b.product_id
GROUP BY 1, 2"""
