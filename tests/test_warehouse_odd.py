"""The daily refresh on the odd-rows tables (repeated drop rows and keys) against brute force."""

import os
from datetime import date, timedelta

import pytest

from orderflow.plans import warehouse as W
from orderflow.sources.store import TableStore
from tests import brute
from tests.test_warehouse import _brute_versions, _versions

DAYS = [date(2025, 3, 3) + timedelta(days=i) for i in range(7)]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder beside the scale folders")
    return path


def test_odd_rows_refresh_matches_brute_force(spark, odd_dir, tmp_path):
    store = W.refresh(spark, odd_dir, TableStore(spark, str(tmp_path / "wh")))
    cust, prod, fact = brute.build(odd_dir, DAYS)
    attrs = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
    assert _versions(W.dimension_as_of(store, W.CUSTOMERS), "customer_id", attrs) == _brute_versions(cust, attrs)
    assert _versions(W.dimension_as_of(store, W.PRODUCTS), "product_id", W.PRODUCT_ATTRS) == \
        _brute_versions(prod, W.PRODUCT_ATTRS)
    got = {(r.order_id, r.order_item_id) for r in W.fact_as_of(store).collect()}
    assert got == set(fact)
