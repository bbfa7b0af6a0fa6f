"""The daily refresh against a brute-force pandas refresh, plus its laws."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from orderflow.plans import warehouse as W
from orderflow.sources.store import TableStore
from tests import brute

DAYS = [date(2025, 3, 3) + timedelta(days=i) for i in range(7)]


@pytest.fixture(scope="module")
def store(spark, sf01, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    return W.refresh(spark, sf01, TableStore(spark, root))


@pytest.fixture(scope="module")
def expected(sf01):
    return brute.build(sf01, DAYS)


def _versions(df, key, attrs):
    rows = df.select(*attrs, "effective_date", "expiration_date", "is_current").collect()
    return sorted((tuple(None if v != v else v for v in r) for r in rows), key=str)


def _brute_versions(versions, attrs):
    out = []
    for hist in versions.values():
        for v in hist:
            vals = [None if (isinstance(v[a], float) and v[a] != v[a]) else v[a] for a in attrs]
            vals = [int(x) if isinstance(x, float) else x for x in vals]
            out.append(tuple(vals + [v["effective_date"], v["expiration_date"], v["is_current"]]))
    return sorted(out, key=str)


def test_runs_are_committed_in_order(store):
    assert [r.run_date for r in store.runs()] == DAYS


def test_customer_dimension_matches_brute_force(store, expected):
    attrs = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
    got = _versions(W.dimension_as_of(store, W.CUSTOMERS), "customer_id", attrs)
    assert got == _brute_versions(expected[0], attrs)


def test_product_dimension_matches_brute_force(store, expected):
    attrs = W.PRODUCT_ATTRS
    got = _versions(W.dimension_as_of(store, W.PRODUCTS), "product_id", attrs)
    assert got == _brute_versions(expected[1], attrs)


def test_fact_matches_brute_force(store, expected):
    fact = W.fact_as_of(store).alias("f")
    cust = W.dimension_as_of(store, W.CUSTOMERS).alias("c")
    prod = W.dimension_as_of(store, W.PRODUCTS).alias("p")
    joined = fact.join(cust, "customer_key").join(prod, "product_key").select(
        "f.order_id", "f.order_item_id", "c.customer_id", "c.effective_date", "p.product_id",
        F.col("p.effective_date").alias("pe"), "f.item_price", "f.payment_value", "f.order_status",
    )
    got = sorted((r.order_id, r.order_item_id, r.customer_id, r.effective_date, r.product_id, r.pe,
                  float(r.item_price), None if r.payment_value is None else float(r.payment_value), r.order_status)
                 for r in joined.collect())
    want = sorted((v["order_id"], v["order_item_id"], v["customer_id"], v["customer_effective"], v["product_id"],
                   v["product_effective"], v["price"], v["payment_value"], v["order_status"])
                  for v in expected[2].values())
    assert len(got) == len(want)
    assert got == want


def test_keys_unique_and_one_current_version(store):
    for dim in (W.CUSTOMERS, W.PRODUCTS):
        d = W.dimension_as_of(store, dim)
        assert d.select(dim.surrogate).distinct().count() == d.count()
        assert d.filter("is_current").groupBy(dim.key).count().filter("count > 1").count() == 0
    f = W.fact_as_of(store)
    assert f.select("transaction_key").distinct().count() == f.count()
    assert f.select("order_id", "order_item_id").distinct().count() == f.count()


def test_keys_never_change_between_runs(store):
    day5 = W.dimension_as_of(store, W.CUSTOMERS, DAYS[2]).select("customer_id", "effective_date", "customer_key")
    final = W.dimension_as_of(store, W.CUSTOMERS).select("customer_id", "effective_date", "customer_key")
    assert day5.exceptAll(final).count() == 0


def test_second_refresh_changes_nothing(spark, sf01, store):
    before = [tuple(r) for r in store.runs()]
    W.refresh(spark, sf01, store, days=DAYS[-2:])
    assert [tuple(r) for r in store.runs()] == before


def test_failed_run_is_invisible_and_retry_completes(spark, sf01, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    W.refresh(spark, sf01, store, days=DAYS[:1])
    run = W.WarehouseRun(store, DAYS[1])
    records = spark.read.parquet(f"{sf01}/event_records.parquet")
    run.stage_lake(records)
    run.stage_files(spark.read.parquet(f"{sf01}/customer_files.parquet"), W.CUSTOMERS)
    run.merge(W.CUSTOMERS)  # fails here: nothing is committed
    assert [r.run_date for r in store.runs()] == DAYS[:1]
    visible = W.dimension_as_of(store, W.CUSTOMERS)
    assert visible.filter(F.col("effective_date") == F.lit(DAYS[1])).count() == 0
    W.refresh(spark, sf01, store, days=DAYS[1:2])
    assert [r.run_date for r in store.runs()] == DAYS[:2]
    assert W.dimension_as_of(store, W.CUSTOMERS).filter(F.col("effective_date") == F.lit(DAYS[1])).count() > 0
