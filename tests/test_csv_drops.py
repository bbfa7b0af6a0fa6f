"""CSV drop folders load through the same staging as the drop tables, each file once."""

import os
from datetime import datetime

from orderflow.plans import warehouse as W
from orderflow.sources.extracts import CUSTOMER_DROP_COLUMNS, read_csv_drops
from orderflow.sources.store import TableStore


def _drop(folder, name, lines, when):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(",".join(CUSTOMER_DROP_COLUMNS) + "\n")
        f.write("\n".join(lines) + "\n")
    os.utime(path, (when.timestamp(), when.timestamp()))


def test_drops_keep_path_and_arrival_and_load_once(spark, tmp_path):
    drops = str(tmp_path / "customers")
    os.makedirs(drops)
    # made-up customer rows for the test
    _drop(drops, "day1.csv", ["c1,u1,01037,Town,AA", "c2,u2,,,BB"], datetime(2025, 3, 3, 1, 0))
    rows = read_csv_drops(spark, drops, CUSTOMER_DROP_COLUMNS)
    got = {r.customer_id: r for r in rows.collect()}
    assert got["c1"].customer_zip_code_prefix == "01037" and got["c2"].customer_city is None
    assert got["c1"].source_file.endswith("day1.csv")
    store = TableStore(spark, str(tmp_path / "staging"))
    days = sorted({r.arrived_at.date() for r in got.values()})
    staged = W.ingest_drops(spark, rows, W.CUSTOMERS, store, days)
    assert {r.customer_id: r.customer_zip_code_prefix for r in staged.collect()} == {"c1": 1037, "c2": None}
    _drop(drops, "day2.csv", ["c3,u3,2,City,CC"], datetime(2025, 3, 4, 1, 0))
    rows = read_csv_drops(spark, drops, CUSTOMER_DROP_COLUMNS)
    days = sorted({r.arrived_at.date() for r in rows.collect()})
    staged = W.ingest_drops(spark, rows, W.CUSTOMERS, store, days)
    assert sorted(r.customer_id for r in staged.collect()) == ["c1", "c2", "c3"]
