"""Cleaning rules on small made-up records: the odd inputs the stream carries."""

import pytest

from orderflow.plans import cleaning as J
from tests import records as R


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd_records"))
    events = [
        '{"event_type": "ORDER_SNAPSHOT", "order_id": "broken',          # cut short
        dict(R.order("x1"), event_type="order_snapshot"),                  # wrong case
        dict(R.order("x2"), event_type="HEARTBEAT"),
        R.order("o_blank_purchase", purchase=""),
        R.order("o_soon", purchase="soon"),
        R.order("o_feb30", purchase="2024-02-30 10:00:00"),
        R.order("o_undelivered", delivered=""),
        R.order(None),                                                     # order_id absent
        R.order(""),                                                       # order_id empty
        R.order("o_carrier_date", carrier_key="order_delivered_carrier_date"),
        R.order("o_status", status=" Shipped\t"),
        R.order("o_twice", status="shipped"),
        R.order("o_twice", status="delivered"),
        R.order("o_late_valid", purchase=""),
        R.order("o_late_valid", status="approved"),
        R.item("o1", "1.0"), R.item("o1", "x"), R.item("o1", 2, price=0), R.item("o1", 3, price=-1),
        R.item("o1", 4, freight=""), R.item("o1", 5, price="2.50"), R.item("o1", 6, price=""),
        R.item("o1", "2.7", price=99),
        R.payment("o1", 1, 0), R.payment("o1", 2, -1), R.payment("o1", 3, ""), R.payment("o1", 4, "NaN"),
        R.payment("o1", 5, "Infinity"), R.payment("o1", None, 5.0), R.payment("o1", None, 6.0),
        R.payment("o1", 6, 7.5, kind=" Credit_Card "), R.payment("o1", 7, "8.25", installments="3.0"),
    ]
    return R.write_records(spark, folder, events)


def test_orders(spark, odd_dir):
    rows = {r.order_id: r for r in J.clean_orders_job(spark, odd_dir).collect()}
    assert "o_blank_purchase" not in rows and "o_soon" not in rows and "o_feb30" not in rows
    assert "x1" not in rows and "x2" not in rows
    assert "" in rows and None not in rows
    assert rows["o_undelivered"].delivery_days is None and rows["o_undelivered"].delivery_delay_days is None
    assert rows["o_carrier_date"].carrier_ts is not None
    assert rows["o_status"].order_status == "shipped\t"
    assert rows["o_twice"].order_status == "shipped"
    assert rows["o_late_valid"].order_status == "approved"
    full = rows["o1"] if "o1" in rows else rows["o_twice"]
    assert full.delivery_days == 5 and full.delivery_delay_days == -5


def test_items(spark, odd_dir):
    rows = {r.order_item_id: r for r in J.clean_items_job(spark, odd_dir).collect()}
    assert set(rows) == {1, 2, 3, 4, 5}
    assert rows[1].price == 10.0
    assert rows[2].price == 0.0 and rows[3].price == -1.0
    assert rows[4].freight_value is None
    assert rows[5].price == 2.5
    assert rows[2].price == 0.0  # '2.7' is item 2 again and loses to the earlier row


def test_payments(spark, odd_dir):
    rows = J.clean_payments_job(spark, odd_dir).collect()
    by_seq = {r.payment_sequential: r for r in rows}
    assert set(by_seq) == {None, 6, 7}
    assert by_seq[None].payment_value == 5.0
    assert by_seq[6].payment_type == "credit_card"
    assert by_seq[7].payment_installments == 3 and by_seq[7].payment_value == 8.25


def test_rejections(spark, odd_dir):
    report = {(r.event_type, r.outcome): r.records for r in J.rejected_records_job(spark, odd_dir).collect()}
    assert report[(None, "malformed")] == 1
    assert report[("order_snapshot", "unknown_type")] == 1 and report[("HEARTBEAT", "unknown_type")] == 1
    assert report[("ORDER_SNAPSHOT", "missing_order_id")] == 1
    assert report[("ORDER_SNAPSHOT", "bad_purchase_ts")] == 4
    assert report[("ITEM_ADDED", "bad_item_id")] == 1 and report[("ITEM_ADDED", "missing_price")] == 1
    assert report[("PAYMENT_RECEIVED", "bad_payment_value")] == 5
    assert report[("ORDER_SNAPSHOT", "duplicate")] == 1
    assert report[("PAYMENT_RECEIVED", "duplicate")] == 1
    assert sum(report.values()) == spark.read.parquet(f"{odd_dir}/event_records.parquet").count()
