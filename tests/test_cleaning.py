"""Cleaning jobs compared with their expected-result SQL over the sf0.01 tables."""

import pytest

from orderflow.plans import cleaning as J
from orderflow.plans import cleaning_sql as S
from tests.compare import assert_same_rows, duck_connection

CASES = [
    ("decoded", J.decoded_records_job, S.DECODED_RECORDS_SQL, None),
    ("routed", J.routed_events_job, S.ROUTED_EVENTS_SQL, None),
    ("envelope", J.envelope_job, S.ENVELOPE_FIELDS_SQL,
     ["sequence_number", "event_type", "event_time", "order_id", "customer_id", "product_id", "seller_id", "order_status"]),
    ("typed_orders", J.typed_orders_job, S.TYPED_ORDERS_SQL,
     ["sequence_number", "order_id", "customer_id", "order_status", "purchase_ts", "approved_ts", "carrier_ts",
      "delivered_ts", "estimated_ts"]),
    ("delivery_metrics", J.delivery_metrics_job, S.DELIVERY_METRICS_SQL, None),
    ("typed_items", J.typed_items_job, S.TYPED_ITEMS_SQL,
     ["sequence_number", "order_id", "product_id", "seller_id", "order_item_id", "shipping_limit_ts", "price",
      "freight_value"]),
    ("typed_payments", J.typed_payments_job, S.TYPED_PAYMENTS_SQL,
     ["sequence_number", "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]),
    ("valid_orders", J.valid_orders_job, S.VALID_ORDERS_SQL, None),
    ("valid_items", J.valid_items_job, S.VALID_ITEMS_SQL, None),
    ("valid_payments", J.valid_payments_job, S.VALID_PAYMENTS_SQL, None),
    ("first_orders", J.first_orders_job, S.FIRST_ORDERS_SQL, None),
    ("first_items", J.first_items_job, S.FIRST_ITEMS_SQL, None),
    ("first_payments", J.first_payments_job, S.FIRST_PAYMENTS_SQL, None),
    ("clean_orders", J.clean_orders_job, S.CLEAN_ORDERS_SQL,
     ["order_id", "customer_id", "order_status", "purchase_ts", "approved_ts", "carrier_ts", "delivered_ts",
      "estimated_ts", "delivery_days", "delivery_delay_days", "purchase_date"]),
    ("clean_items", J.clean_items_job, S.CLEAN_ITEMS_SQL,
     ["order_id", "product_id", "seller_id", "order_item_id", "shipping_limit_ts", "price", "freight_value"]),
    ("clean_payments", J.clean_payments_job, S.CLEAN_PAYMENTS_SQL,
     ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]),
    ("rejected", J.rejected_records_job, S.REJECTED_RECORDS_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf01, name, job, sql, columns):
    con = duck_connection(sf01)
    assert_same_rows(job(spark, sf01), con, sql, columns)


def test_rejected_counts_cover_every_record(spark, sf01):
    report = J.rejected_records_job(spark, sf01)
    total = report.agg({"records": "sum"}).collect()[0][0]
    assert total == spark.read.parquet(f"{sf01}/event_records.parquet").count()
