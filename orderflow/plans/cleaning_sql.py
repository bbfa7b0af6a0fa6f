"""Expected-result SQL (DuckDB dialect) for the stream-record cleaning jobs.

Each constant states, over the input tables registered as views under their
own names, what one cleaning job returns. The test suite runs them with
DuckDB and compares the Spark results column by column. Columns that carry
the run clock are left out, since two engines never share a clock.
"""

# Stream records parsed once: envelope fields, payload values as text, and
# whether the record was a JSON object at all.
PARSED_RECORDS_CTE = r"""
raw AS (
    SELECT sequence_number, partition_key, arrival_ts, decode(data) AS s
    FROM event_records
),
parsed AS (
    SELECT
        sequence_number,
        CASE WHEN json_type(CASE WHEN json_valid(s) THEN s END) = 'OBJECT' THEN s END AS js
    FROM raw
),
ev AS (
    SELECT
        sequence_number,
        js IS NULL AS malformed,
        json_extract_string(js, '$.event_type') AS event_type,
        json_extract_string(js, '$.event_time') AS event_time,
        json_extract_string(js, '$.order_id') AS order_id,
        json_extract_string(js, '$.customer_id') AS customer_id,
        json_extract_string(js, '$.product_id') AS product_id,
        json_extract_string(js, '$.seller_id') AS seller_id,
        json_extract_string(js, '$.order_status') AS order_status,
        json_extract_string(js, '$.data.order_purchase_timestamp') AS p_purchase,
        json_extract_string(js, '$.data.order_approved_at') AS p_approved,
        COALESCE(json_extract_string(js, '$.data.order_delivered_carrier_at'),
                 json_extract_string(js, '$.data.order_delivered_carrier_date')) AS p_carrier,
        json_extract_string(js, '$.data.order_delivered_customer_date') AS p_delivered,
        json_extract_string(js, '$.data.order_estimated_delivery_date') AS p_estimated,
        json_extract_string(js, '$.data.order_item_id') AS p_item_id,
        json_extract_string(js, '$.data.shipping_limit_date') AS p_shipping,
        json_extract_string(js, '$.data.price') AS p_price,
        json_extract_string(js, '$.data.freight_value') AS p_freight,
        json_extract_string(js, '$.data.payment_sequential') AS p_seq,
        json_extract_string(js, '$.data.payment_type') AS p_type,
        json_extract_string(js, '$.data.payment_installments') AS p_inst,
        json_extract_string(js, '$.data.payment_value') AS p_value
    FROM parsed
)"""

_TS = r"CASE WHEN regexp_matches({x}, '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}$') THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END"
_INT = "TRY_CAST(trunc(TRY_CAST({x} AS DECIMAL(38,6))) AS INTEGER)"
_DBL = "CASE WHEN isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END"

TYPED_ORDERS_CTE = f"""
orders_typed AS (
    SELECT
        sequence_number, order_id, customer_id,
        lower(trim(order_status, ' ')) AS order_status,
        {_TS.format(x="p_purchase")} AS purchase_ts,
        {_TS.format(x="p_approved")} AS approved_ts,
        {_TS.format(x="p_carrier")} AS carrier_ts,
        {_TS.format(x="p_delivered")} AS delivered_ts,
        {_TS.format(x="p_estimated")} AS estimated_ts
    FROM ev WHERE event_type = 'ORDER_SNAPSHOT'
)"""

TYPED_ITEMS_CTE = f"""
items_typed AS (
    SELECT
        sequence_number, order_id, product_id, seller_id,
        {_INT.format(x="p_item_id")} AS order_item_id,
        {_TS.format(x="p_shipping")} AS shipping_limit_ts,
        {_DBL.format(x="p_price")} AS price,
        {_DBL.format(x="p_freight")} AS freight_value
    FROM ev WHERE event_type = 'ITEM_ADDED'
)"""

TYPED_PAYMENTS_CTE = f"""
payments_typed AS (
    SELECT
        sequence_number, order_id,
        {_INT.format(x="p_seq")} AS payment_sequential,
        lower(trim(p_type, ' ')) AS payment_type,
        {_INT.format(x="p_inst")} AS payment_installments,
        {_DBL.format(x="p_value")} AS payment_value
    FROM ev WHERE event_type = 'PAYMENT_RECEIVED'
)"""

TYPED_CTES = f"WITH {PARSED_RECORDS_CTE},{TYPED_ORDERS_CTE},{TYPED_ITEMS_CTE},{TYPED_PAYMENTS_CTE}"

FIRST_SEEN_CTES = f"""{TYPED_CTES},
orders_first AS (
    SELECT * FROM orders_typed WHERE order_id IS NOT NULL AND purchase_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sequence_number) = 1
),
items_first AS (
    SELECT * FROM items_typed
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY sequence_number) = 1
),
payments_first AS (
    SELECT * FROM payments_typed WHERE order_id IS NOT NULL AND payment_value > 0
    QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY sequence_number) = 1
)"""

DECODED_RECORDS_SQL = "SELECT sequence_number, decode(data) AS json_str FROM event_records"

ROUTED_EVENTS_SQL = f"""WITH {PARSED_RECORDS_CTE}
SELECT sequence_number,
       CASE event_type WHEN 'ORDER_SNAPSHOT' THEN 'orders' WHEN 'ITEM_ADDED' THEN 'items'
                       WHEN 'PAYMENT_RECEIVED' THEN 'payments' END AS route
FROM ev WHERE event_type IN ('ORDER_SNAPSHOT', 'ITEM_ADDED', 'PAYMENT_RECEIVED')"""

ENVELOPE_FIELDS_SQL = f"""WITH {PARSED_RECORDS_CTE}
SELECT sequence_number, event_type, event_time, order_id, customer_id, product_id, seller_id, order_status
FROM ev"""

TYPED_ORDERS_SQL = f"""{TYPED_CTES}
SELECT sequence_number, order_id, customer_id, order_status, purchase_ts, approved_ts,
       carrier_ts, delivered_ts, estimated_ts
FROM orders_typed"""

DELIVERY_METRICS_SQL = f"""{TYPED_CTES}
SELECT sequence_number,
       CAST(purchase_ts AS DATE) AS purchase_date,
       CAST(date_diff('day', CAST(purchase_ts AS DATE), CAST(delivered_ts AS DATE)) AS INTEGER) AS delivery_days,
       CAST(date_diff('day', CAST(estimated_ts AS DATE), CAST(delivered_ts AS DATE)) AS INTEGER) AS delivery_delay_days
FROM orders_typed"""

TYPED_ITEMS_SQL = f"""{TYPED_CTES}
SELECT sequence_number, order_id, product_id, seller_id, order_item_id, shipping_limit_ts, price, freight_value
FROM items_typed"""

TYPED_PAYMENTS_SQL = f"""{TYPED_CTES}
SELECT sequence_number, order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM payments_typed"""

VALID_ORDERS_SQL = f"""{TYPED_CTES}
SELECT sequence_number, order_id, order_status, purchase_ts
FROM orders_typed WHERE order_id IS NOT NULL AND purchase_ts IS NOT NULL"""

VALID_ITEMS_SQL = f"""{TYPED_CTES}
SELECT sequence_number, order_id, order_item_id, price, freight_value
FROM items_typed WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND price IS NOT NULL"""

VALID_PAYMENTS_SQL = f"""{TYPED_CTES}
SELECT sequence_number, order_id, payment_sequential, payment_value
FROM payments_typed WHERE order_id IS NOT NULL AND payment_value > 0"""

FIRST_ORDERS_SQL = f"""{FIRST_SEEN_CTES}
SELECT order_id, sequence_number, order_status FROM orders_first"""

FIRST_ITEMS_SQL = f"""{FIRST_SEEN_CTES}
SELECT order_id, order_item_id, sequence_number, price FROM items_first"""

FIRST_PAYMENTS_SQL = f"""{FIRST_SEEN_CTES}
SELECT order_id, payment_sequential, sequence_number, payment_value FROM payments_first"""

CLEAN_ORDERS_SQL = f"""{FIRST_SEEN_CTES}
SELECT order_id, customer_id, order_status, purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_ts,
       CAST(date_diff('day', CAST(purchase_ts AS DATE), CAST(delivered_ts AS DATE)) AS INTEGER) AS delivery_days,
       CAST(date_diff('day', CAST(estimated_ts AS DATE), CAST(delivered_ts AS DATE)) AS INTEGER) AS delivery_delay_days,
       CAST(purchase_ts AS DATE) AS purchase_date
FROM orders_first"""

CLEAN_ITEMS_SQL = f"""{FIRST_SEEN_CTES}
SELECT order_id, product_id, seller_id, order_item_id, shipping_limit_ts, price, freight_value FROM items_first"""

CLEAN_PAYMENTS_SQL = f"""{FIRST_SEEN_CTES}
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM payments_first"""

REJECTED_RECORDS_SQL = f"""{TYPED_CTES},
typed AS (
    SELECT e.sequence_number, e.malformed, e.event_type, e.order_id,
           o.purchase_ts, i.order_item_id, i.price, p.payment_sequential, p.payment_value
    FROM ev e
    LEFT JOIN orders_typed o USING (sequence_number)
    LEFT JOIN items_typed i USING (sequence_number)
    LEFT JOIN payments_typed p USING (sequence_number)
),
checked AS (
    SELECT *,
        CASE
            WHEN malformed THEN 'malformed'
            WHEN event_type IS NULL OR event_type NOT IN ('ORDER_SNAPSHOT', 'ITEM_ADDED', 'PAYMENT_RECEIVED') THEN 'unknown_type'
            WHEN order_id IS NULL THEN 'missing_order_id'
            WHEN event_type = 'ORDER_SNAPSHOT' AND purchase_ts IS NULL THEN 'bad_purchase_ts'
            WHEN event_type = 'ITEM_ADDED' AND order_item_id IS NULL THEN 'bad_item_id'
            WHEN event_type = 'ITEM_ADDED' AND price IS NULL THEN 'missing_price'
            WHEN event_type = 'PAYMENT_RECEIVED' AND (payment_value IS NULL OR NOT payment_value > 0) THEN 'bad_payment_value'
        END AS failed,
        CASE WHEN event_type = 'ITEM_ADDED' THEN order_item_id
             WHEN event_type = 'PAYMENT_RECEIVED' THEN payment_sequential END AS sub_key
    FROM typed
),
ranked AS (
    SELECT *,
        CASE WHEN failed IS NULL THEN row_number() OVER (
            PARTITION BY failed IS NULL, event_type, order_id, sub_key ORDER BY sequence_number) END AS rn
    FROM checked
)
SELECT event_type,
       COALESCE(failed, CASE WHEN rn = 1 THEN 'kept' ELSE 'duplicate' END) AS outcome,
       count(*) AS records
FROM ranked GROUP BY 1, 2"""
