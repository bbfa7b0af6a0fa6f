"""Brute-force daily refresh in pandas, used to check the Spark warehouse.

It follows the refresh rules literally: for each date D, clean every record
that arrived by D, take the newest staged attribute row per id among files
that arrived by D, merge the dimensions one key at a time, then add every
clean item not yet in the fact whose order, current customer and current
product exist.
"""

from datetime import timedelta

import pandas as pd

from orderflow.plans.cleaning_sql import FIRST_SEEN_CTES
from tests.compare import duck_connection

def _clean(con, data_dir, day):
    con.execute(
        f"CREATE OR REPLACE TEMP VIEW event_records AS SELECT * FROM read_parquet('{data_dir}/event_records.parquet') "
        f"WHERE arrival_ts < DATE '{day + timedelta(days=1)}'"
    )
    out = {}
    for name, cols in (("orders_first", "order_id, customer_id, order_status, purchase_ts, approved_ts, delivered_ts, "
                                        "estimated_ts"),
                       ("items_first", "order_id, order_item_id, product_id, seller_id, price, freight_value"),
                       ("payments_first", "order_id, payment_sequential, payment_type, payment_installments, payment_value")):
        out[name] = con.sql(f"{FIRST_SEEN_CTES} SELECT {cols} FROM {name}").df()
    return out


def _same(a, b):
    a = "" if a is None or (isinstance(a, float) and pd.isna(a)) else a
    b = "" if b is None or (isinstance(b, float) and pd.isna(b)) else b
    return a == b


def merge_dimension(files: pd.DataFrame, key: str, tracked, attrs, days):
    """Versions as dicts: attrs + effective, expiration, current."""
    versions = {}  # key -> list of version dicts
    for day in days:
        staged = files[files["arrived_at"].dt.date <= day]
        staged = staged.sort_values(["arrived_at", "source_file"]).groupby(key, dropna=False).tail(1)
        for row in staged.to_dict("records"):
            hist = versions.setdefault(row[key], [])
            cur = next((v for v in hist if v["is_current"]), None)
            if cur is not None and all(_same(cur[t], row[t]) for t in tracked):
                continue
            if cur is not None:
                cur["is_current"] = False
                cur["expiration_date"] = day - timedelta(days=1)
            new = {a: row[a] for a in attrs}
            new.update(effective_date=day, expiration_date=pd.Timestamp("9999-12-31").date(), is_current=True)
            hist.append(new)
    return versions


def build(data_dir, days):
    con = duck_connection(data_dir)
    customers = con.sql("SELECT *, TRY_CAST(customer_zip_code_prefix AS BIGINT) AS zip FROM customer_files").df()
    customers["customer_zip_code_prefix"] = customers["zip"]
    products = con.sql(
        "SELECT product_id, product_category_name, source_file, arrived_at, "
        + ", ".join(f"TRY_CAST({c} AS BIGINT) AS {c}" for c in (
            "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
            "product_length_cm", "product_height_cm", "product_width_cm"))
        + " FROM product_files").df()
    products = products.rename(columns={"product_name_lenght": "product_name_length",
                                        "product_description_lenght": "product_description_length"})
    cust_attrs = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
    prod_attrs = ["product_id", "product_category_name", "product_name_length", "product_description_length",
                  "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
                  "product_width_cm"]
    cust_versions, prod_versions, fact = {}, {}, {}
    for i, day in enumerate(days):
        cust_versions = merge_dimension(customers, "customer_id", ["customer_city", "customer_state"], cust_attrs, days[: i + 1])
        prod_versions = merge_dimension(products, "product_id", ["product_category_name"], prod_attrs, days[: i + 1])
        clean = _clean(con, data_dir, day)
        orders = {r["order_id"]: r for r in clean["orders_first"].to_dict("records")}
        payments = {(r["order_id"], r["payment_sequential"]): r for r in clean["payments_first"].to_dict("records")
                    if not pd.isna(r["payment_sequential"])}
        for item in clean["items_first"].to_dict("records"):
            k = (item["order_id"], item["order_item_id"])
            if k in fact or item["order_id"] not in orders:
                continue
            order = orders[item["order_id"]]
            cust = next((v for v in cust_versions.get(order["customer_id"], []) if v["is_current"]), None)
            prod = next((v for v in prod_versions.get(item["product_id"], []) if v["is_current"]), None)
            if cust is None or prod is None:
                continue
            pay = payments.get((item["order_id"], item["order_item_id"]))
            purchase = order["purchase_ts"]
            delivered, estimated = order["delivered_ts"], order["estimated_ts"]
            delay = None if pd.isna(delivered) or pd.isna(estimated) else (delivered.date() - estimated.date()).days
            fact[k] = dict(order_id=k[0], order_item_id=k[1], customer_id=cust["customer_id"],
                           state=cust["customer_state"], category=prod["product_category_name"],
                           purchase_key=purchase.year * 10000 + purchase.month * 100 + purchase.day,
                           freight=None if pd.isna(item["freight_value"]) else round(item["freight_value"], 2),
                           delay=delay,
                           customer_effective=cust["effective_date"], product_id=prod["product_id"],
                           product_effective=prod["effective_date"], price=round(item["price"], 2),
                           payment_value=None if pay is None else round(pay["payment_value"], 2),
                           order_status=order["order_status"], loaded_on=day)
    return cust_versions, prod_versions, fact
