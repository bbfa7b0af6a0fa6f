"""Expected-result SQL (DuckDB dialect) for the producer jobs without a clock."""

CSV_SOURCE_SQL = """
SELECT COALESCE(order_id, '') AS order_id, COALESCE(customer_id, '') AS customer_id,
       COALESCE(order_status, '') AS order_status,
       COALESCE(order_purchase_timestamp, '') AS order_purchase_timestamp,
       COALESCE(order_approved_at, '') AS order_approved_at,
       COALESCE(order_delivered_carrier_date, '') AS order_delivered_carrier_date,
       COALESCE(order_delivered_customer_date, '') AS order_delivered_customer_date,
       COALESCE(order_estimated_delivery_date, '') AS order_estimated_delivery_date
FROM src_orders"""

ORDER_EVENT_ENVELOPES_SQL = f"""
SELECT 'ORDER_SNAPSHOT' AS event_type, order_purchase_timestamp AS event_time, order_id, customer_id, order_status
FROM ({CSV_SOURCE_SQL})"""

ITEM_EVENT_ENVELOPES_SQL = """
SELECT 'ITEM_ADDED' AS event_type, COALESCE(shipping_limit_date, '') AS event_time, COALESCE(order_id, '') AS order_id,
       COALESCE(product_id, '') AS product_id, COALESCE(seller_id, '') AS seller_id
FROM src_order_items"""
