"""Expected-result SQL (DuckDB dialect) for the stream jobs whose results are fixed."""

from orderflow.plans.cleaning_sql import FIRST_SEEN_CTES, PARSED_RECORDS_CTE, TYPED_CTES
from orderflow.plans.lake_reports_sql import CLEAN_CTES

LAKE_COUNTS_SQL = f"""{CLEAN_CTES}
SELECT 'raw' AS dataset, count(*) AS rows, count(*) AS keys FROM event_records
UNION ALL SELECT 'orders', count(*), count(DISTINCT order_id) FROM clean_orders
UNION ALL SELECT 'items', count(*), count(DISTINCT (order_id, order_item_id)) FROM clean_items
UNION ALL SELECT 'payments', count(*), count(DISTINCT (order_id, payment_sequential)) FROM clean_payments"""

REPLAY_COUNTS_SQL = f"""SELECT * FROM ({LAKE_COUNTS_SQL}) WHERE dataset <> 'raw'"""

STATUS_COUNTS_SQL = f"""{CLEAN_CTES}
SELECT order_status, count(*) AS orders FROM clean_orders GROUP BY 1"""

RAW_ARCHIVE_SQL = "SELECT decode(data) AS json_str FROM event_records"

RECORD_STREAM_SQL = "SELECT sequence_number, partition_key, arrival_ts, data FROM event_records"

JANUARY_2024_ORDERS_SQL = f"""{CLEAN_CTES}
SELECT order_id, customer_id, order_status, purchase_ts, delivered_ts, delivery_days, delivery_delay_days,
       CAST(purchase_ts AS DATE) AS purchase_date
FROM clean_orders WHERE CAST(purchase_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'"""

SINK_ROWS_SQL = f"""{CLEAN_CTES}
SELECT 'items' AS dataset, order_id, order_item_id AS number, price AS amount FROM clean_items
UNION ALL
SELECT 'payments', order_id, payment_sequential, payment_value FROM clean_payments"""

ARRIVAL_LAG_SQL = f"""WITH {PARSED_RECORDS_CTE},
flagged AS (
    SELECT date_trunc('hour', r.arrival_ts) AS hour, e.event_type,
           row_number() OVER (PARTITION BY r.s ORDER BY r.sequence_number) > 1 AS is_copy
    FROM raw r JOIN ev e USING (sequence_number)
)
SELECT hour, event_type, count(*) AS records, count(*) FILTER (WHERE is_copy) AS copies FROM flagged GROUP BY 1, 2"""

COMPLETE_ORDERS_SQL = f"""{TYPED_CTES},
parts AS (
    SELECT order_id, 'order' AS part, min(sequence_number) AS sequence_number
    FROM orders_typed WHERE order_id IS NOT NULL AND purchase_ts IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT order_id, 'item', min(sequence_number)
    FROM items_typed WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND price IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT order_id, 'payment', min(sequence_number)
    FROM payments_typed WHERE order_id IS NOT NULL AND payment_value > 0 GROUP BY 1
)
SELECT order_id,
       max(arrival_ts) FILTER (part = 'order') AS order_at, max(arrival_ts) FILTER (part = 'item') AS item_at,
       max(arrival_ts) FILTER (part = 'payment') AS payment_at,
       arg_max(arrival_ts, sequence_number) AS complete_at, arg_max(part, sequence_number) AS last_part
FROM parts JOIN event_records USING (sequence_number) GROUP BY 1 HAVING count(*) = 3"""

# Rows and files of the lake's folders after a compaction; how many files there were before is up to the stream.
COMPACTED_LAKE_SQL = f"""{FIRST_SEEN_CTES}
SELECT 'orders' AS dataset, CAST(purchase_ts AS DATE) AS purchase_date, count(*) AS rows, 1 AS files_after
FROM orders_first GROUP BY 2
UNION ALL SELECT 'items', NULL, count(*), 1 FROM items_first
UNION ALL SELECT 'payments', NULL, count(*), 1 FROM payments_first"""
