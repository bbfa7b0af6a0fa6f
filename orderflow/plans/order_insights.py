"""What orders tell about customers, products and deliveries.

Each report is a function of DataFrames and a job of (spark, data_dir) that
feeds it. Expected-result SQL is in ``order_insights_sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.operators import clean as C
from orderflow.operators.envelope import ORDER_PAYLOAD
from orderflow.operators.status_history import block_width, status_spells
from orderflow.plans import warehouse as W
from orderflow.plans.cleaning import clean_items_job, clean_orders_job, cleaned_datasets, parsed_records
from orderflow.session import storage_root
from orderflow.sources.tables import event_records


def order_status_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's statuses over time, from all its valid snapshots; the cleaned orders hold only the first."""
    keep = ["sequence_number", "arrival_ts"]
    snapshots = C.valid_orders(C.project_orders(parsed_records(spark, data_dir, ORDER_PAYLOAD, keep), keep))
    return status_spells(snapshots, block_width(event_records(spark, data_dir)))


def late_delivery_causes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month, late orders by what delayed them first: the seller's hand-over or the carrier.

    A seller is late if the carrier got the order after the limit of any of its
    items. Without a hand-over time or any limit the cause is unknown.
    """
    late = orders.filter("delivery_delay_days > 0").select(
        "order_id", "carrier_ts", "delivery_delay_days", F.trunc("purchase_date", "month").alias("purchase_month")
    )
    limits = items.groupBy("order_id").agg(F.min("shipping_limit_ts").alias("limit"))
    cause = (
        F.when(F.col("carrier_ts").isNull() | F.col("limit").isNull(), "unknown")
        .when(F.col("carrier_ts") > F.col("limit"), "seller").otherwise("carrier")
    )
    return late.join(limits, "order_id", "left").groupBy("purchase_month", cause.alias("cause")).agg(
        F.count("*").alias("orders"), F.avg("delivery_delay_days").alias("avg_delay_days")
    )


def late_delivery_causes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, items, _ = cleaned_datasets(spark, data_dir)
    return late_delivery_causes(orders, items)


def customer_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Of the people who first bought in a month, how many bought again in each later month.

    ``customers`` holds dimension versions; a person is a ``customer_unique_id``
    with all its current accounts. Orders are first summed up per person and
    month, so a person with very many orders stays small.
    """
    people = customers.filter("is_current").select("customer_id", "customer_unique_id")
    months = orders.join(people, "customer_id").groupBy(
        "customer_unique_id", F.trunc("purchase_ts", "month").alias("month")
    ).agg(F.count("*").alias("orders"))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    months = months.withColumn("cohort_month", first)
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = months.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("persons"), F.sum("orders").alias("orders")
    )
    # everyone bought in the cohort's own month
    size = F.max(F.when(F.col("months_since") == 0, F.col("persons"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "persons", "orders",
        (F.col("persons") / F.col("cohort_size")).alias("retention"),
    )


def customer_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = W.dimension_as_of(W.built_warehouse(spark, data_dir), W.CUSTOMERS)
    return customer_cohorts(clean_orders_job(spark, data_dir), customers)


def bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that orders hold together, with ``lift``: how much more often than by chance.

    Pairs are counted by both products, so those of a popular product are
    spread over tasks. Items without an order id are left out, since they
    belong to different orders. The distinct products of orders are stored
    once, as several steps read them.
    """
    storage_root(items.sparkSession)
    bought = items.filter("order_id != '' and product_id != ''").select("order_id", "product_id").distinct().checkpoint()
    pairs = bought.withColumnRenamed("product_id", "product_a").join(
        bought.withColumnRenamed("product_id", "product_b"), "order_id"
    ).filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    single = bought.groupBy("product_id").agg(F.count("*").alias("n"))
    for side in "ab":
        pairs = pairs.join(single.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    total = bought.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bought_together(clean_items_job(spark, data_dir))
