"""Reports over the cleaned lake: delivery monitoring, payments, sellers, joins.

Each job of (spark, data_dir) cleans the stream records of that folder and
aggregates them. Aggregations pre-aggregate on the map side before their
shuffle; top-k reports use Spark's ordered limit, which keeps k rows per
partition instead of sorting everything. Expected-result SQL is in
``lake_reports_sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.operators import clean as C
from orderflow.operators import fact as FX
from orderflow.operators.envelope import ORDER_PAYLOAD
from orderflow.plans.cleaning import clean_orders_job, clean_payments_job, cleaned_datasets, parsed_records
from orderflow.sources.tables import event_records


def delivery_monitoring(orders: DataFrame) -> DataFrame:
    """Per purchase month and status: orders, mean delivery days, late orders."""
    return orders.groupBy(
        F.date_format("purchase_ts", "yyyy-MM").alias("purchase_month"), "order_status"
    ).agg(
        F.count("*").alias("orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.count_if(F.col("delivery_delay_days") > 0).alias("late_orders"),
    )


def adhoc_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_monitoring(clean_orders_job(spark, data_dir))


def payment_mix(payments: DataFrame) -> DataFrame:
    """Per cleaned payment type: payments, distinct orders, total value, mean instalments."""
    return payments.groupBy("payment_type").agg(
        F.count("*").alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )


def payment_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_mix(clean_payments_job(spark, data_dir))


def order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders paired with their cleaned items (inner join on order_id)."""
    orders, items, _ = cleaned_datasets(spark, data_dir)
    joined = FX.join_order_items(orders, items)
    return joined.select("order_id", "order_item_id", "customer_id", "order_status", "product_id", "seller_id", "price")


def seller_performance(order_items: DataFrame) -> DataFrame:
    """Per seller: items, distinct orders, revenue, freight and late deliveries."""
    return order_items.groupBy("seller_id").agg(
        F.count("*").alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
        F.count_if(F.col("delivery_delay_days") > 0).alias("late_items"),
    )


def seller_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, items, _ = cleaned_datasets(spark, data_dir)
    joined = FX.join_order_items(orders, items)
    return seller_performance(joined)


def top_sellers(order_items: DataFrame, k: int = 20) -> DataFrame:
    """The k sellers with the most item revenue.

    Revenue per seller is summed exactly (partial sums per partition, then one
    shuffle of one row per seller and partition), so the reported revenue has
    no error; the ordered limit keeps only k candidates per partition.
    """
    revenue = order_items.groupBy("seller_id").agg(F.sum("price").alias("revenue"))
    return revenue.orderBy(F.col("revenue").desc(), F.col("seller_id").asc_nulls_last()).limit(k)


def approx_top_sellers_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    orders, items, _ = cleaned_datasets(spark, data_dir)
    joined = FX.join_order_items(orders, items)
    return top_sellers(joined, k)


def attach_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item n of each order with that order's payment n, items without one kept."""
    orders, items, payments = cleaned_datasets(spark, data_dir)
    joined = FX.join_order_items(orders, items)
    attached = FX.attach_payments(joined, payments)
    return attached.select(
        "order_id", "order_item_id", "payment_type", "payment_sequential", "payment_installments", "payment_value"
    )


def fact_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact columns for every cleaned order item with its matching payment."""
    orders, items, payments = cleaned_datasets(spark, data_dir)
    joined = FX.join_order_items(orders, items)
    return FX.fact_projection(FX.attach_payments(joined, payments))


def reconcile(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's item total (price plus freight) against its payment total.

    Both sides are aggregated per order before the joins, so each join sees
    at most one row per order.
    """
    item_totals = items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0.0))).alias("items_sum")
    )
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid_sum"))
    joined = orders.select("order_id").join(item_totals, "order_id", "left").join(paid, "order_id", "left")
    items_total = F.round("items_sum", 2).cast("decimal(18,2)")
    paid_total = F.round("paid_sum", 2).cast("decimal(18,2)")
    status = (
        F.when(F.col("items_total").isNull(), "no_items")
        .when(F.col("paid_total").isNull(), "no_payments")
        .when(F.abs(F.col("items_total") - F.col("paid_total")) <= F.lit(0.01), "balanced")
        .otherwise("unbalanced")
    )
    return joined.select("order_id", items_total.alias("items_total"), paid_total.alias("paid_total")).withColumn(
        "status", status
    )


def order_payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile(*cleaned_datasets(spark, data_dir))


def distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per purchase month (HyperLogLog++, ~1 % error)."""
    return orders.groupBy(F.date_format("purchase_ts", "yyyy-MM").alias("purchase_month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers")
    )


def approx_distinct_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_customers_by_month(clean_orders_job(spark, data_dir))


def hot_keys(records: DataFrame, k: int = 10) -> DataFrame:
    """The k partition keys with the most records, with their share of all records."""
    total = records.count()
    counts = records.groupBy("partition_key").agg(F.count("*").alias("records"))
    top = counts.orderBy(F.col("records").desc(), F.col("partition_key").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("partition_key").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "partition_key",
        "records",
        (F.col("records") / F.lit(float(total) if total else None)).alias("share"),
    )


def hot_partition_keys_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return hot_keys(event_records(spark, data_dir).select("partition_key"), k)


def dropped_status_updates(orders: DataFrame) -> DataFrame:
    """Orders whose later valid snapshots carry another status than the one the lake kept.

    The lake keeps the first received snapshot per order, so later status
    changes (shipped, then delivered) never reach it; this lists what was
    left behind, also where the last snapshot repeats the first status. All
    comes from grouped minima and maxima, which pre-aggregate on the map side,
    so a constantly resent order stays cheap.
    """
    ends = orders.groupBy("order_id").agg(
        F.min(F.struct("sequence_number", "order_status")).alias("_first"),
        F.max(F.struct("sequence_number", "order_status")).alias("_last"),
        F.count("*").alias("snapshots"),
        F.min("order_status").alias("_low"),
        F.max("order_status").alias("_high"),
        F.count("order_status").alias("_named"),
    )
    partly_null = (F.col("_named") > 0) & (F.col("_named") < F.col("snapshots"))
    return ends.filter((F.col("_low") != F.col("_high")) | partly_null).select(
        "order_id",
        F.col("_first.order_status").alias("kept_status"),
        F.col("_last.order_status").alias("latest_status"),
        "snapshots",
        F.col("_last.sequence_number").alias("latest_sequence_number"),
    )


def dropped_status_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes the lake's first-received rule left behind, per order."""
    orders = C.valid_orders(C.project_orders(parsed_records(spark, data_dir, ORDER_PAYLOAD)))
    return dropped_status_updates(orders)
