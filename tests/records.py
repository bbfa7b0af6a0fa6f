"""Small hand-made stream records for edge-case tests.

Every record here is made up for the tests; ids are short labels, not real
order or customer ids.
"""

import json
from datetime import datetime, timedelta

BASE = datetime(2025, 3, 3, 0, 0, 0)


def order(oid, status="delivered", purchase="2024-01-10 10:00:00", delivered="2024-01-15 09:00:00",
          estimated="2024-01-20 00:00:00", carrier_key="order_delivered_carrier_at", customer="c1", **extra):
    data = {"order_id": oid, "customer_id": customer, "order_status": status,
            "order_purchase_timestamp": purchase, "order_approved_at": "",
            carrier_key: "2024-01-11 08:00:00", "order_delivered_customer_date": delivered,
            "order_estimated_delivery_date": estimated}
    data.update(extra)
    env = {"event_type": "ORDER_SNAPSHOT", "event_time": purchase, "customer_id": customer, "order_status": status,
           "data": data}
    if oid is not None:
        env["order_id"] = oid
    return env


def item(oid, n, price=10.0, freight=1.5, product="p1", seller="s1"):
    return {"event_type": "ITEM_ADDED", "event_time": "2024-01-12 00:00:00", "order_id": oid, "product_id": product,
            "seller_id": seller, "data": {"order_id": oid, "order_item_id": n, "product_id": product,
                                          "seller_id": seller, "shipping_limit_date": "2024-01-12 00:00:00",
                                          "price": price, "freight_value": freight}}


def payment(oid, seq, value, kind="credit_card", installments=1):
    return {"event_type": "PAYMENT_RECEIVED", "event_time": "2025-03-03 00:00:00", "order_id": oid,
            "data": {"order_id": oid, "payment_sequential": seq, "payment_type": kind,
                     "payment_installments": installments, "payment_value": value}}


def as_rows(events, start=1, day_step_every=None):
    """Record rows (sequence_number, shard_id, partition_key, arrival_ts, data) in the given order.

    ``events`` holds dicts (encoded as JSON) or raw strings (sent as they are).
    """
    rows = []
    for i, ev in enumerate(events):
        text = ev if isinstance(ev, str) else json.dumps(ev)
        key = (ev.get("order_id") if isinstance(ev, dict) else None) or "unknown"
        day = (i // day_step_every) if day_step_every else 0
        rows.append((start + i, "shardId-000000000000", key, BASE + timedelta(days=day, seconds=i),
                     bytearray(text.encode("utf-8"))))
    return rows


RECORD_DDL = "sequence_number bigint, shard_id string, partition_key string, arrival_ts timestamp_ntz, data binary"


def write_records(spark, folder, events, **kw):
    df = spark.createDataFrame(as_rows(events, **kw), RECORD_DDL)
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/event_records.parquet")
    return folder
