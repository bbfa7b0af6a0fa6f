"""Other ways into the warehouse than the daily refresh from records: through lake files, and from old extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import clean as C
from orderflow.operators import conform as K
from orderflow.operators import events as E
from orderflow.operators.envelope import ITEM_PAYLOAD, ORDER_PAYLOAD, PAYMENT_PAYLOAD, parse_events
from orderflow.plans import warehouse as W
from orderflow.plans.lake_stream import run_lake
from orderflow.plans.publishing import item_extract, order_extract, payment_extract
from orderflow.session import new_run_folder
from orderflow.sources.store import TableStore, spec_ddl
from orderflow.sources.tables import CUSTOMER_FILES, PRODUCT_FILES, event_records, read_table
from orderflow.streaming.pipeline import LakePaths
from orderflow.streaming.sources import land_records

DATASETS = ("orders", "items", "payments")


def with_versions(fact: DataFrame, store: TableStore) -> DataFrame:
    """Fact rows with the natural keys and effective dates of the versions that they reference."""
    for dim, name in ((W.CUSTOMERS, "customer"), (W.PRODUCTS, "product")):
        versions = W.dimension_as_of(store, dim)
        fact = fact.join(versions.select(dim.surrogate, dim.key, F.col("effective_date").alias(f"{name}_version_date")),
                         dim.surrogate)
    return fact


def lake_to_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day by day: stream the day's records into the lake, stage its new files, merge dimensions, load the fact."""
    folder = new_run_folder(spark, "lake_to_warehouse")
    paths, landing, store = LakePaths(folder), f"{folder}/landing", TableStore(spark, f"{folder}/warehouse")
    records = event_records(spark, data_dir)
    files = [read_table(spark, data_dir, name) for name in (CUSTOMER_FILES, PRODUCT_FILES)]
    lake = {d: paths.data(d) for d in DATASETS}
    for day in W.business_days(spark, data_dir):
        land_records(records, landing, day, day)
        run_lake(spark, landing, paths, datasets=DATASETS)
        W.WarehouseRun(store, day).run(lake, *files)
    fact = store.read_committed(W.FACT, spec_ddl(K.FACT_ORDER_TRANSACTIONS)).withColumnRenamed("run_date", "loaded_on")
    return with_versions(fact, store).select(
        "order_id", "order_item_id", "customer_id", "customer_version_date", "product_id", "product_version_date",
        "loaded_on", "order_status", "item_price", "freight_value", "payment_value",
    )


def cleaned_extracts(orders: DataFrame, items: DataFrame, payments: DataFrame) -> dict[str, DataFrame]:
    """Extract lines turned into events and cleaned like stream records.

    Lines have no arrival order. Of several valid ones with one key, the line
    whose cells sort first as text wins, so neither their order nor repeated
    lines matter.
    """
    sources = {"orders": (orders, E.order_events, ORDER_PAYLOAD), "items": (items, E.item_events, ITEM_PAYLOAD),
               "payments": (payments, E.payment_events, PAYMENT_PAYLOAD)}
    cleaned = {}
    for dataset, (lines, to_events, payload) in sources.items():
        events = E.serialize_events(to_events(lines))
        parsed = parse_events(events, "json", dict.fromkeys([*lines.columns, *payload]), keep=[])
        ordered = parsed.withColumn("line", F.struct(*(F.col("data")[c].alias(c) for c in lines.columns)))
        cleaned[dataset] = C.CLEANERS[dataset](ordered, order_col="line")
    return cleaned


def backfill_extracts(store: TableStore, orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Load the orders of older extracts on the last committed date; returns the fact rows that this adds."""
    run = W.WarehouseRun(store, store.runs()[-1].run_date, backfill=True)
    return run.backfill(cleaned_extracts(orders, items, payments))


def backfill_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the extracts' orders into a branch of the daily refreshed warehouse; one row per added order item."""
    store = TableStore(spark, new_run_folder(spark, "backfill"), base=W.built_warehouse(spark, data_dir))
    added = backfill_extracts(store, order_extract(spark, data_dir), item_extract(spark, data_dir),
                              payment_extract(spark, data_dir))
    return with_versions(added, store).select(
        "order_id", "order_item_id", "customer_id", "product_id", "seller_id", "order_status", "purchase_date_key",
        "payment_type", "item_price", "freight_value", "payment_value", "delivery_days", "delivery_delay_days",
    )
