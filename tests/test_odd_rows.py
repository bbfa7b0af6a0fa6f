"""Expected-result SQL comparisons on the small copy of the tables with nulls, repeated rows and keys."""

import os

import pytest

from orderflow.plans import cleaning as J
from orderflow.plans import cleaning_sql as CS
from orderflow.plans import lake_reports as R
from orderflow.plans import lake_reports_sql as RS
from tests.compare import assert_same_rows, duck_connection

CASES = [
    ("clean_orders", J.clean_orders_job, CS.CLEAN_ORDERS_SQL,
     ["order_id", "customer_id", "order_status", "purchase_ts", "delivered_ts", "delivery_days", "purchase_date"]),
    ("first_payments", J.first_payments_job, CS.FIRST_PAYMENTS_SQL, None),
    ("rejected", J.rejected_records_job, CS.REJECTED_RECORDS_SQL, None),
    ("reconciliation", R.order_payment_reconciliation_job, RS.RECONCILIATION_SQL, None),
    ("sellers", R.seller_performance_job, RS.SELLER_PERFORMANCE_SQL, None),
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder beside the scale folders")
    return path


@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, name, job, sql, columns):
    assert_same_rows(job(spark, odd_dir), duck_connection(odd_dir), sql, columns)
