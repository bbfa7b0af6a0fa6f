"""Helpers that compare a Spark result with DuckDB over the same tables."""

import glob
import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized_rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df, columns=None):
    if columns:
        df = df.select(*columns)
    return normalized_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql, columns=None):
    rel = con.sql(sql)
    if columns:
        rel = rel.select(*columns)
    return normalized_rows(rel.fetchall())


def assert_same_rows(spark_df, con, sql, columns=None):
    got = spark_rows(spark_df, columns)
    want = duck_rows(con, sql, columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i} differs:\n spark {g}\n sql   {w}"
