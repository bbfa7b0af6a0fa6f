"""Reports on the star schema and the warehouse's own checks.

All jobs read the warehouse that the daily refresh builds from a data folder
(built once per session, see ``warehouse.built_warehouse``). Dimension
lookups for new facts use the current version; slices of the fact use the
version each fact row references.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.operators import conform as K
from orderflow.operators import fact as FX
from orderflow.operators.keys import assign_keys
from orderflow.operators.scd2 import changed_members, latest_staged, new_members, open_versions
from orderflow.plans import warehouse as W
from orderflow.plans.cleaning import clean_payments_job
from orderflow.session import new_run_folder
from orderflow.sources.store import TableStore, spec_ddl
from orderflow.sources.tables import CUSTOMER_FILES, PRODUCT_FILES, read_table


def _last_day(store: TableStore) -> date:
    return store.runs()[-1].run_date


def _final(spark: SparkSession, data_dir: str):
    store = W.built_warehouse(spark, data_dir)
    return store, W.fact_as_of(store), W.dimension_as_of(store, W.CUSTOMERS), W.dimension_as_of(store, W.PRODUCTS)


# -- the refresh and its tables ------------------------------------------------

def refresh_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and current rows of each warehouse table after each daily run."""
    store = W.built_warehouse(spark, data_dir)
    runs = [(r.run_date, r.attempt) for r in store.runs()]
    # one row per run date: the frame every table's counts are laid on, so empty tables show zeros
    days = spark.createDataFrame([(d,) for d in sorted({d for d, _ in runs})], "run_date date")
    out = []
    upto = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    for dim in (W.CUSTOMERS, W.PRODUCTS):
        opened = store.read(dim.table, spec_ddl(dim.spec), runs).groupBy("run_date").agg(F.count("*").alias("opened"))
        closed = store.read(dim.closures, dim.closures_ddl, runs).groupBy("run_date").agg(F.count("*").alias("closed"))
        per_day = days.join(opened, "run_date", "left").join(closed, "run_date", "left").fillna(0, ["opened", "closed"])
        total = F.sum("opened").over(upto)
        out.append(per_day.select(
            "run_date", total.alias("total_rows"), (total - F.sum("closed").over(upto)).alias("current_rows"),
            F.lit(dim.table).alias("table_name"),
        ))
    added = store.read(W.FACT, spec_ddl(K.FACT_ORDER_TRANSACTIONS), runs).groupBy("run_date").count()
    # one row per run date, so the running total is a tiny window
    running = F.sum("count").over(Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0))
    fact = days.join(added, "run_date", "left").fillna(0, ["count"]).select(
        "run_date", running.alias("total_rows"), running.alias("current_rows"), F.lit(W.FACT).alias("table_name")
    )
    out.append(fact)
    union = out[0].unionByName(out[1]).unionByName(out[2])
    return union.select("run_date", "table_name", "total_rows", "current_rows")


def scd2_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension after every daily run, one row per version."""
    return _final(spark, data_dir)[2]


def scd2_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension after every daily run, one row per version."""
    return _final(spark, data_dir)[3]


def load_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order-item fact row appended by the daily runs."""
    return _final(spark, data_dir)[1]


def surrogate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key given to every customer version inserted by the daily runs."""
    return _final(spark, data_dir)[2].select("customer_id", "effective_date", "customer_key")


def clustered_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole fact rewritten with each customer's rows in one file, sorted by purchase date key and order."""
    path = new_run_folder(spark, "clustered-fact")
    fact = _final(spark, data_dir)[1]
    fact.repartition("customer_key").sortWithinPartitions("purchase_date_key", "order_id").write.parquet(path)
    return spark.read.parquet(path).select("order_id", "order_item_id", "customer_key", "purchase_date_key")


def _merge_inputs(spark: SparkSession, data_dir: str):
    """The customer dimension before the last run and the newest staged row per customer by then."""
    store = W.built_warehouse(spark, data_dir)
    last = _last_day(store)
    dim = W.dimension_as_of(store, W.CUSTOMERS, last - timedelta(days=1))
    staged = W.staging_as_of(store, "staging_customers", last)
    latest = latest_staged(staged, "customer_id").select(*W.CUSTOMER_ATTRS)
    return dim, latest, last


def changed_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customer versions that the last run's merge has to close."""
    dim, latest, _ = _merge_inputs(spark, data_dir)
    closing = changed_members(dim, latest, "customer_id", W.CUSTOMERS.tracked)
    return closing.select("customer_id", "customer_city", "customer_state")


def new_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customers that the last run's merge gives a new version."""
    dim, latest, _ = _merge_inputs(spark, data_dir)
    return new_members(dim, latest, "customer_id", "customer_key", W.CUSTOMERS.tracked)


def audit_defaults_job(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """New customer versions of the last run with their validity defaults and load time."""
    dim, latest, last = _merge_inputs(spark, data_dir)
    rows = new_members(dim, latest, "customer_id", "customer_key", W.CUSTOMERS.tracked)
    opened = open_versions(rows, last, now)
    return opened.select("customer_id", "effective_date", "expiration_date", "is_current", "created_at")


def conform_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer drop rows held to the staging customers definition; a violation fails the run."""
    return K.conform(read_table(spark, data_dir, CUSTOMER_FILES), K.STAGING_CUSTOMERS)


def ingest_customer_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer drops loaded into staging per arrival date, each file once."""
    store = TableStore(spark, new_run_folder(spark, "ingest_customers"))
    rows = read_table(spark, data_dir, CUSTOMER_FILES)
    return W.ingest_drops(spark, rows, W.CUSTOMERS, store, W.business_days(spark, data_dir))


def ingest_product_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product drops loaded into staging per arrival date, each file once."""
    store = TableStore(spark, new_run_folder(spark, "ingest_products"))
    rows = read_table(spark, data_dir, PRODUCT_FILES)
    return W.ingest_drops(spark, rows, W.PRODUCTS, store, W.business_days(spark, data_dir))


# -- lookups and load diagnostics ---------------------------------------------

def _clean_lake(store: TableStore):
    orders = W.staging_as_of(store, "staging_orders")
    items = W.staging_as_of(store, "staging_items")
    payments = W.staging_as_of(store, "staging_payments")
    return orders, items, payments


def lookup_customer_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order item with the key of its customer's current version."""
    store, _, customers, _ = _final(spark, data_dir)
    orders, items, _ = _clean_lake(store)
    joined = FX.lookup_key(FX.join_order_items(orders, items), customers, "customer_id", "customer_key")
    return joined.select("order_id", "order_item_id", "customer_id", "customer_key")


def lookup_product_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order item with the key of its product's current version."""
    store, _, _, products = _final(spark, data_dir)
    orders, items, _ = _clean_lake(store)
    joined = FX.lookup_key(FX.join_order_items(orders, items), products, "product_id", "product_key")
    return joined.select("order_id", "order_item_id", "product_id", "product_key")


def unloaded_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items of the last day's inputs that the fact did not hold before the last run."""
    store = W.built_warehouse(spark, data_dir)
    last = _last_day(store)
    fact = W.fact_as_of(store, last - timedelta(days=1))
    orders, items, _ = _clean_lake(store)
    pending = FX.unloaded(FX.join_order_items(orders, items), fact)
    return pending.select("order_id", "order_item_id", "product_id", "customer_id")


def unattached_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments that never reached the fact, with the reason."""
    store, fact, _, _ = _final(spark, data_dir)
    _, items, payments = _clean_lake(store)
    attached = fact.filter(F.col("payment_sequential").isNotNull()).select(
        F.col("order_id").alias("_f_order"), F.col("payment_sequential").alias("_f_seq")
    )
    missing = payments.join(
        attached,
        (F.col("order_id") == F.col("_f_order")) & (F.col("payment_sequential") == F.col("_f_seq")),
        "left_anti",
    )
    item_keys = items.select(F.col("order_id").alias("_i_order"), F.col("order_item_id").alias("_i_item"),
                             F.lit(True).alias("_has_item"))
    loaded = fact.select(F.col("order_id").alias("_l_order"), F.col("order_item_id").alias("_l_item"),
                         F.lit(True).alias("_loaded"))
    flagged = missing.join(
        item_keys, (F.col("order_id") == F.col("_i_order")) & (F.col("payment_sequential") == F.col("_i_item")), "left"
    ).join(loaded, (F.col("order_id") == F.col("_l_order")) & (F.col("payment_sequential") == F.col("_l_item")), "left")
    reason = (
        F.when(F.col("_has_item").isNull(), "no_matching_item")
        .when(F.col("_loaded").isNull(), "item_not_loaded")
        .otherwise("late_payment")
    )
    return flagged.select("order_id", "payment_sequential", "payment_value", reason.alias("reason"))


def blocked_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean order items missing from the fact, with the first missing piece."""
    store, _, customers, products = _final(spark, data_dir)
    orders, _, _ = _clean_lake(store)
    missing = W.pending_as_of(store)
    with_order = missing.join(
        orders.select("order_id", "customer_id", F.lit(True).alias("_has_order")), "order_id", "left"
    )
    cust = FX.current_version(customers, "customer_id", "customer_key")
    prod = FX.current_version(products, "product_id", "product_key")
    flagged = with_order.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    reason = (
        F.when(F.col("_has_order").isNull(), "no_order")
        .when(F.col("customer_key").isNull(), "no_customer")
        .when(F.col("product_key").isNull(), "no_product")
    )
    return flagged.select("order_id", "order_item_id", "product_id", reason.alias("reason"))


def fact_integrity_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of violations of the star's invariants; all zero for a correct load."""
    _, fact, customers, products = _final(spark, data_dir)

    def check(name: str, df: DataFrame, value) -> DataFrame:
        return df.agg(F.coalesce(value, F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit(name).alias("check_name"), "violations"
        )

    def extra_rows(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).count()

    checks = [
        check("fact_customer_unresolved", fact.join(customers, "customer_key", "left_anti"), F.count("*")),
        check("fact_product_unresolved", fact.join(products, "product_key", "left_anti"), F.count("*")),
        check("fact_duplicate_grain", extra_rows(fact, ["order_id", "order_item_id"]), F.sum(F.col("count") - 1)),
        check("customer_multiple_current", extra_rows(customers.filter("is_current"), ["customer_id"]),
              F.count_if(F.col("count") > 1)),
        check("product_multiple_current", extra_rows(products.filter("is_current"), ["product_id"]),
              F.count_if(F.col("count") > 1)),
        check("customer_key_duplicate", extra_rows(customers, ["customer_key"]), F.sum(F.col("count") - 1)),
        check("product_key_duplicate", extra_rows(products, ["product_key"]), F.sum(F.col("count") - 1)),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# -- analytical slices ---------------------------------------------------------

def star_sales(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Items, orders, revenue, freight and late items by customer state, category and year."""
    joined = fact.join(customers.select("customer_key", "customer_state"), "customer_key").join(
        products.select("product_key", "product_category_name"), "product_key"
    )
    return joined.groupBy(
        "customer_state", "product_category_name", (F.col("purchase_date_key") / 10000).cast("int").alias("purchase_year")
    ).agg(
        F.count("*").alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("item_price").cast("decimal(38,2)").alias("revenue"),
        F.sum("freight_value").cast("decimal(38,2)").alias("freight"),
        F.count_if(F.col("delivery_delay_days") > 0).alias("late_items"),
    )


def star_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fact, customers, products = _final(spark, data_dir)
    return star_sales(fact, customers, products)


def category_revenue_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and revenue per product category (as referenced) and purchase month yyyyMM."""
    _, fact, _, products = _final(spark, data_dir)
    joined = fact.join(products.select("product_key", "product_category_name"), "product_key")
    return joined.groupBy(
        "product_category_name", (F.col("purchase_date_key") / 100).cast("int").alias("purchase_month")
    ).agg(F.count("*").alias("items"), F.sum("item_price").cast("decimal(38,2)").alias("revenue"))


def dim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A calendar row for every day between the earliest and latest date key of the fact."""
    _, fact, _, _ = _final(spark, data_dir)
    keys = ["purchase_date_key", "approved_date_key", "delivered_date_key"]
    bounds = fact.agg(
        F.least(*[F.min(k) for k in keys]).alias("lo"), F.greatest(*[F.max(k) for k in keys]).alias("hi")
    ).collect()[0]
    if bounds.lo is None:
        return spark.createDataFrame(
            [], "date_key int, date date, year int, quarter int, month int, day int, iso_weekday int, is_weekend boolean"
        )
    lo = datetime.strptime(str(bounds.lo), "%Y%m%d").date()
    hi = datetime.strptime(str(bounds.hi), "%Y%m%d").date()
    days = spark.range((hi - lo).days + 1).select(F.date_add(F.lit(lo.isoformat()).cast("date"), F.col("id").cast("int")).alias("date"))
    iso = ((F.dayofweek("date") + 5) % 7 + 1).cast("int")
    return days.select(
        (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).cast("int").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        iso.alias("iso_weekday"),
        (iso >= 6).alias("is_weekend"),
    )


def dim_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (payment type, instalments) pairs of clean payments with a stable key."""
    pairs = clean_payments_job(spark, data_dir).select("payment_type", "payment_installments").distinct()
    keyed = assign_keys(pairs, "payment_key", start=0, order_by=["payment_type", "payment_installments"])
    return keyed.select("payment_key", "payment_type", "payment_installments")


def customer_as_of(customers: DataFrame, day: date) -> DataFrame:
    """The version valid on ``day`` for every customer; empty intervals never match."""
    d = F.lit(day.isoformat()).cast("date")
    valid = customers.filter((F.col("effective_date") <= d) & (d <= F.col("expiration_date")))
    return valid.select("customer_id", "customer_city", "customer_state", "effective_date")


def customer_as_of_job(spark: SparkSession, data_dir: str, day: date = date(2025, 3, 6)) -> DataFrame:
    return customer_as_of(_final(spark, data_dir)[2], day)


def _delivered_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _, customers, _ = _final(spark, data_dir)
    orders = W.staging_as_of(store, "staging_orders").filter(F.col("delivered_ts").isNotNull())
    current = customers.filter("is_current").select("customer_id", "customer_state")
    return orders.join(current, "customer_id")


def delivery_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, mean delivery days and late share per current customer state."""
    rows = _delivered_with_state(spark, data_dir)
    return rows.groupBy("customer_state").agg(
        F.count("*").alias("delivered_orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        (F.count_if(F.col("delivery_delay_days") > 0) / F.count("*")).alias("late_share"),
    )


def delivery_days_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state."""
    rows = _delivered_with_state(spark, data_dir)
    q = F.percentile_approx("delivery_days", [0.5, 0.9], 10000)
    return rows.groupBy("customer_state").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "customer_state", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def repeat_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person behind customer accounts: accounts with orders, orders, first purchase, repeat flag."""
    store, _, customers, _ = _final(spark, data_dir)
    orders = W.staging_as_of(store, "staging_orders")
    current = customers.filter("is_current").select("customer_id", "customer_unique_id")
    joined = orders.join(current, "customer_id")
    out = joined.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").alias("accounts"),
        F.count("order_id").alias("orders"),
        F.min("purchase_ts").alias("first_purchase"),
    )
    return out.withColumn("repeat", F.col("orders") > 1)


def fact_version_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension: fact rows, and those whose referenced version is no longer current.

    Facts keep the version that was current at load time; this shows how
    many now point at a closed version, and how many business days before
    the last run the oldest of them loaded.
    """
    store, _, customers, products = _final(spark, data_dir)
    fact = store.read_committed(W.FACT, spec_ddl(K.FACT_ORDER_TRANSACTIONS))  # keeps each row's run date
    as_of = F.lit(_last_day(store).isoformat()).cast("date")
    parts = []
    for name, dim, key in (("customer", customers, "customer_key"), ("product", products, "product_key")):
        joined = fact.select(key, "run_date").join(dim.select(key, "is_current"), key, "left")
        stale = ~F.coalesce(F.col("is_current"), F.lit(True))
        parts.append(joined.agg(
            F.count("*").alias("fact_rows"),
            F.count_if(stale).alias("stale_rows"),
            F.max(F.when(stale, F.datediff(as_of, F.col("run_date")))).alias("max_days_since_load"),
        ).select(F.lit(name).alias("dimension"), "fact_rows", "stale_rows", "max_days_since_load"))
    return parts[0].unionByName(parts[1])
