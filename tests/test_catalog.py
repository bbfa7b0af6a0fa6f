"""SQL views over stored tables see committed data, including runs made after registration."""

from datetime import date, timedelta

from orderflow.plans import warehouse as W
from orderflow.sources.catalog import register_tables
from orderflow.sources.store import TableStore

DAYS = [date(2025, 3, 3) + timedelta(days=i) for i in range(7)]


def _count(spark, sql):
    return spark.sql(sql).collect()[0][0]


def test_views_follow_new_runs(spark, sf01, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    W.refresh(spark, sf01, store, days=DAYS[:3])
    register_tables(spark, None, store, prefix="t_")
    before = _count(spark, "SELECT count(*) FROM t_fact_order_transactions")
    assert before == W.fact_as_of(store).count()
    W.refresh(spark, sf01, store, days=DAYS[3:])
    after = _count(spark, "SELECT count(*) FROM t_fact_order_transactions")
    assert after == W.fact_as_of(store).count() > before
    dim = W.dimension_as_of(store, W.CUSTOMERS)
    assert _count(spark, "SELECT count(*) FROM t_dim_customer") == dim.count()
    assert _count(spark, "SELECT count(*) FROM t_dim_customer WHERE is_current") == dim.filter("is_current").count()
    assert _count(spark, "SELECT count(*) FROM t_staging_items") == W.staging_as_of(store, "staging_items").count()
    closed = spark.sql("SELECT * FROM t_dim_customer WHERE NOT is_current").collect()
    assert closed and all(r.expiration_date < date(9999, 12, 31) for r in closed)


def test_reports_over_lake_views_equal_the_record_jobs(spark, sf001, tmp_path):
    from orderflow.plans import lake_reports as R
    from orderflow.plans import lake_stream as L
    from orderflow.streaming import pipeline as P
    from orderflow.streaming.sources import land_records

    paths = P.LakePaths(str(tmp_path / "lake"))
    land_records(spark.read.parquet(f"{sf001}/event_records.parquet"), str(tmp_path / "landing"))
    L.run_lake(spark, str(tmp_path / "landing"), paths)
    register_tables(spark, paths.root, None, prefix="lake_")
    # inside one micro-batch either of two valid rows of a key may win, so compare what is fixed: totals
    def total(df, column):
        return df.agg({column: "sum"}).collect()[0][0]

    assert total(R.delivery_monitoring(spark.table("lake_orders")), "orders") == \
        total(R.adhoc_monitoring_job(spark, sf001), "orders")
    assert total(R.payment_mix(spark.table("lake_payments")), "payments") == \
        total(R.payment_mix_job(spark, sf001), "payments")
