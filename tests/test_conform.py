"""Conformance to table definitions, file-drop ingestion and the clustered fact layout."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderflow.operators import conform as K
from orderflow.plans import star as S
from orderflow.plans import warehouse as W
from orderflow.sources.store import TableStore

DDL = ("customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
       "customer_state string, source_file string, arrived_at timestamp_ntz")
T0 = datetime(2025, 3, 3, 1, 0, 0)


def _rows(spark, rows):
    # made-up customer rows for the test
    return spark.createDataFrame(rows, DDL)


def test_zip_text_becomes_integer(spark):
    df = _rows(spark, [("c1", "u1", "01037", "Town", "AA", "f1", T0), ("c2", "u2", None, None, "BB", "f1", T0)])
    out = K.conform(df, K.STAGING_CUSTOMERS).collect()
    assert [r.customer_zip_code_prefix for r in out] == [1037, None]
    assert K.conform(df, K.STAGING_CUSTOMERS).columns == [c.name for c in K.STAGING_CUSTOMERS.columns]


@pytest.mark.parametrize("row,column", [
    (("c1", "u1", "abc", "Town", "AA", "f1", T0), "customer_zip_code_prefix"),
    ((None, "u1", "1", "Town", "AA", "f1", T0), "customer_id"),
    (("c1", "u1", "1", "x" * 257, "AA", "f1", T0), "customer_city"),
])
def test_violations_fail_naming_the_column(spark, row, column):
    with pytest.raises(PySparkException, match=column):
        K.conform(_rows(spark, [row]), K.STAGING_CUSTOMERS).collect()


def test_status_limit_is_fifty(spark):
    df = spark.createDataFrame([("o1", "s" * 51)], "order_id string, order_status string")
    with pytest.raises(PySparkException, match="order_status"):
        K.conform(df, K.STAGING_ORDERS).collect()


def test_defaults_fill_missing_columns(spark):
    df = spark.createDataFrame([(1, "c1", date(2025, 3, 3))], "customer_key bigint, customer_id string, effective_date date")
    row = K.conform(df, K.DIM_CUSTOMER, now=T0).first()
    assert row.expiration_date == date(9999, 12, 31) and row.is_current is True and row.created_at == T0


def test_drops_load_once_and_bad_rows_fail(spark, tmp_path):
    good = _rows(spark, [("c1", "u1", "01037", "Town", "AA", "customers/a.csv", T0)])
    store = TableStore(spark, str(tmp_path / "q"))
    assert W.ingest_drops(spark, good, W.CUSTOMERS, store, [date(2025, 3, 3)]).count() == 1
    assert W.ingest_drops(spark, good, W.CUSTOMERS, store, [date(2025, 3, 3), date(2025, 3, 4)]).count() == 1
    bad = _rows(spark, [("c2", "u2", "abc", "Town", "AA", "customers/b.csv", T0)])
    strict = TableStore(spark, str(tmp_path / "s"))
    with pytest.raises(PySparkException, match="customer_zip_code_prefix"):
        W.ingest_drops(spark, bad, W.CUSTOMERS, strict, [date(2025, 3, 3)])
    assert strict.runs() == []


def test_checks_hold_for_a_count(spark):
    bad = _rows(spark, [("c2", "u2", "1", "T" * 300, "AA", "customers/b.csv", T0)])
    with pytest.raises(PySparkException, match="longer than 256"):
        K.conform(bad, W.STAGING_CUSTOMERS).count()
    assert K.conform(bad, K.without_length_limits(W.STAGING_CUSTOMERS)).count() == 1


def test_fact_files_split_by_customer_and_sorted(spark, sf01):
    fact = S.clustered_write_job(spark, sf01).withColumn("file", F.input_file_name())
    per_key = fact.groupBy("customer_key").agg(F.countDistinct("file").alias("files"))
    rows = fact.select("file", "purchase_date_key", "order_id").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file, []).append((r.purchase_date_key, r.order_id))
    assert per_key.filter("files > 1").count() == 0
    for f, seq in by_file.items():
        assert seq == sorted(seq, key=lambda t: (t[0] is not None, t[0] or 0, t[1])), f
    assert per_key.count() > 0


def test_fact_amounts_round_half_up_and_overflow_fails(spark):
    from decimal import Decimal

    from orderflow.operators.fact import fact_projection
    # made-up joined rows for the test
    ddl = ("order_id string, order_item_id int, purchase_ts timestamp_ntz, approved_ts timestamp_ntz, "
           "delivered_ts timestamp_ntz, order_status string, seller_id string, payment_type string, "
           "payment_sequential int, payment_installments int, price double, freight_value double, "
           "payment_value double, delivery_days int, delivery_delay_days int")
    row = ("o1", 1, datetime(2020, 3, 6, 10), None, datetime(2020, 3, 9, 1), "delivered", "s1", None, None, None,
           1.005, 7.25, None, 3, -4)
    out = fact_projection(spark.createDataFrame([row], ddl)).first()
    assert out.item_price == Decimal("1.01") and out.freight_value == Decimal("7.25") and out.payment_value is None
    assert out.purchase_date_key == 20200306 and out.approved_date_key is None
    with pytest.raises(PySparkException):
        fact_projection(spark.createDataFrame([row[:10] + (1e17,) + row[11:]], ddl)).collect()
