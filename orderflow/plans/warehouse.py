"""The daily warehouse refresh: stage, merge the dimensions, append the fact.

One run per business date D, in order. Run D sees stream records and file
drops that arrived up to D:

1. stage the lake: clean the records that arrived on D and append the rows
   whose keys were never staged before (first received wins, as in the
   stream), conformed to the staging tables;
2. stage the customer and product drops that arrived on D, each file once;
   rows that break the staging definition are set aside and reported (or,
   in a strict load, fail it);
3. merge customers, then products, as type-2 dimensions with as_of = D,
   appending new versions and closures;
4. append fact rows for staged items not yet in the fact (the previous
   run's pending items plus D's new items) whose order and current customer
   and product versions exist, with the payment whose number equals the item
   number; the rest stay pending;
5. commit the run in the ``_runs`` log, with the highest keys given.

Steps 1 and 2-3 for customers and for products are independent and are
submitted side by side.

A run that is already committed is skipped, so a second refresh of a date
changes nothing. Every table is stored through ``TableStore``, so readers
never see a half-written run and a retry needs no clean-up.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import clean as C
from orderflow.operators import conform as K
from orderflow.operators import fact as FX
from orderflow.operators.envelope import ALL_PAYLOAD, decode_records, parse_events, store_by_type
from orderflow.operators.keys import assign_keys_counted, may_match, split_by_match
from orderflow.operators.scd2 import apply_closures, latest_staged, scd2_changes
from orderflow.session import new_run_folder, storage_root
from orderflow.sources.store import TableStore, spec_ddl
from orderflow.sources.tables import (
    CUSTOMER_FILES,
    PRODUCT_FILES,
    arrived_between,
    event_records,
    from_files,
    read_table,
)

STAGED_LAKE = {
    "staging_orders": ("orders", K.STAGING_ORDERS, C.ORDER_KEYS),
    "staging_items": ("items", K.STAGING_ITEMS, C.ITEM_KEYS),
    "staging_payments": ("payments", K.STAGING_PAYMENTS, C.PAYMENT_KEYS),
}
STAGING_CUSTOMERS = K.with_arrival(K.STAGING_CUSTOMERS)
STAGING_PRODUCTS = K.with_arrival(K.STAGING_PRODUCTS)

CUSTOMER_ATTRS = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
PRODUCT_RENAMES = {"product_name_lenght": "product_name_length", "product_description_lenght": "product_description_length"}
PRODUCT_ATTRS = [
    "product_id",
    "product_category_name",
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]


@dataclass(frozen=True)
class Dimension:
    table: str
    spec: K.TableSpec
    staging: str
    staging_spec: K.TableSpec
    key: str
    surrogate: str
    tracked: tuple[str, ...]
    attrs: tuple[str, ...]
    renames: dict
    maximum: str

    @property
    def closures(self) -> str:
        """Table of closed versions: (surrogate key, expiration_date), appended per run."""
        return f"{self.table}_closures"

    @property
    def closures_ddl(self) -> str:
        return f"{self.surrogate} bigint, expiration_date date"


CUSTOMERS = Dimension(
    "dim_customer", K.DIM_CUSTOMER, "staging_customers", STAGING_CUSTOMERS, "customer_id", "customer_key",
    ("customer_city", "customer_state"), tuple(CUSTOMER_ATTRS), {}, "customer_key_max",
)
PRODUCTS = Dimension(
    "dim_product", K.DIM_PRODUCT, "staging_products", STAGING_PRODUCTS, "product_id", "product_key",
    ("product_category_name",), tuple(PRODUCT_ATTRS), PRODUCT_RENAMES, "product_key_max",
)
MAXIMA = ("customer_key_max", "product_key_max", "transaction_key_max")
FACT = "fact_order_transactions"
PENDING = "pending_items"  # staged items not yet in the fact, as of each run


def _never_staged(new: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose key is not in ``old``; reads only old's keys.

    In cleaned rows only a payment's number can be null, and nulls are equal
    there. Other keys are compared plainly, so rows that cleaning has dealt by
    key already stay where they are. ``old`` (all staged history) is first cut down to keys that may occur
    in ``new`` (one day), so the history is scanned, never shuffled.
    """
    history = may_match(old.select(*keys), new, keys).select(*[F.col(k).alias(f"_old_{k}") for k in keys])
    same = F.col(keys[0]) == F.col(f"_old_{keys[0]}")
    for k in keys[1:]:
        old_key = F.col(f"_old_{k}")
        same &= F.col(k).eqNullSafe(old_key) if k in C.NULLABLE_KEYS else F.col(k) == old_key
    return new.join(history, same, "left_anti")


LAKE_FILES = "staged_lake_files"  # names of the lake files that each run staged
LAKE_FILES_DDL = "file string"


class WarehouseRun:
    """One business date's refresh against a ``TableStore``; a backfill is a further run on the last date."""

    def __init__(self, store: TableStore, day: date, now: datetime | None = None, limit_text: bool = False,
                 backfill: bool = False):
        self.store = store
        self.spark = store.spark
        self.day = day
        self.now = now or datetime.now()
        self.attempt = store.new_attempt()
        self.log = store.runs()
        if any(r.run_date > day for r in self.log):
            raise ValueError(f"{day} comes before a date that is committed already")
        self.before = [r for r in self.log if r.run_date < day or backfill]
        self.previous = self.before[-1] if self.before else None
        self.maxima = {k: self.previous[k] for k in MAXIMA} if self.previous else {}
        self.first_day = self.previous.run_date + timedelta(days=1) if self.previous else None
        self.limit_text = limit_text
        self.written: dict[str, tuple[date, str]] = {}

    # -- reading -----------------------------------------------------------
    def _committed_runs(self) -> list[tuple[date, str]]:
        return [(r.run_date, r.attempt) for r in self.before]

    def committed(self, name: str, ddl: str) -> DataFrame:
        """The table as committed before this run."""
        return self.store.read(name, ddl, self._committed_runs())

    def current(self, name: str, ddl: str) -> DataFrame:
        """Committed rows plus what this run has written so far."""
        extra = [self.written[name]] if name in self.written else []
        return self.store.read(name, ddl, self._committed_runs() + extra)

    def _write(self, df: DataFrame, name: str) -> None:
        self.store.write(df, name, self.day, self.attempt)
        self.written[name] = (self.day, self.attempt)

    def snapshot(self, dim: Dimension, committed_only: bool = False) -> DataFrame:
        """The dimension as of the last committed run, or including this run's merge.

        A dimension is stored as an append-only log of opened versions plus a
        log of closures; the snapshot applies the closures to the versions.
        """
        runs = self._committed_runs()
        extra = [] if committed_only or dim.table not in self.written else [self.written[dim.table]]
        return _rebuild(self.store, dim, runs + extra)

    # -- steps -------------------------------------------------------------
    def _stage(self, records: DataFrame | dict[str, DataFrame | str]) -> None:
        if not isinstance(records, dict):
            self.stage_lake(records)
        elif all(isinstance(source, str) for source in records.values()):
            self.stage_new_files(records)
        else:
            self.stage_cleaned(records)

    def stage_lake(self, records: DataFrame) -> None:
        """Clean the records that arrived since the last run; append never-staged keys."""
        today = arrived_between(records, "arrival_ts", self.first_day, self.day)
        parsed = parse_events(decode_records(today), "json_str", ALL_PAYLOAD)
        events = store_by_type(parsed, new_run_folder(self.spark, "parsed-events"))
        self.stage_cleaned({dataset: clean(events, self.now) for dataset, clean in C.CLEANERS.items()})

    def stage_cleaned(self, datasets: dict[str, DataFrame]) -> None:
        """Append cleaned orders, items and payments whose keys were never staged before."""
        for table, (dataset, spec, keys) in STAGED_LAKE.items():
            before = self.committed(table, spec_ddl(spec))
            fresh = _never_staged(datasets[dataset], before, keys)
            self._write(K.conform(fresh, spec, self.now), table)

    def stage_new_files(self, lake: dict[str, str]) -> None:
        """Append the rows of lake files that no committed run has staged.

        The names of staged files are committed with the run, so a file is
        staged exactly once, also after a failed run or a date left out.
        """
        seen = self.committed(LAKE_FILES, LAKE_FILES_DDL).select("file")
        datasets, staged = {}, []
        for dataset, folder in lake.items():
            rows = self.spark.read.parquet(folder)
            present = self.spark.createDataFrame([(os.path.basename(f),) for f in rows.inputFiles()], LAKE_FILES_DDL)
            new = [r.file for r in present.join(seen, "file", "left_anti").collect()]  # the day's files
            datasets[dataset] = rows.filter(from_files(new)) if new else rows.limit(0)
            staged += [(file,) for file in new]
        self.stage_cleaned(datasets)
        self._write(self.spark.createDataFrame(staged, LAKE_FILES_DDL), LAKE_FILES)

    def stage_files(self, rows: DataFrame, dim: Dimension) -> None:
        """Append the attribute rows of files that arrived since the last run, each file once.

        A row that breaks the staging definition fails the load. Text longer
        than defined does so only with ``limit_text``; a refresh keeps it whole.
        """
        spec = dim.staging_spec if self.limit_text else K.without_length_limits(dim.staging_spec)
        today = arrived_between(rows, "arrived_at", self.first_day, self.day)
        loaded = self.committed(dim.staging, spec_ddl(spec)).select("source_file").distinct()
        fresh = today.join(F.broadcast(loaded), "source_file", "left_anti")  # one row for each file of the drops
        self._write(K.conform(fresh, spec, self.now), dim.staging)

    def merge(self, dim: Dimension) -> None:
        """Merge the newest staged rows: append new versions and closures, never rewrite history."""
        staged = self.store.read(dim.staging, spec_ddl(dim.staging_spec), [self.written[dim.staging]]).drop("run_date")
        newest = latest_staged(staged, dim.key).withColumnsRenamed(dim.renames).select(*dim.attrs)
        max_key = getattr(self.previous, dim.maximum) if self.previous else 0
        current = may_match(self.snapshot(dim, committed_only=True).filter(F.col("is_current")), staged, [dim.key])
        opened, closures, self.maxima[dim.maximum] = scd2_changes(
            current, newest, dim.key, dim.surrogate, dim.tracked, self.day, max_key, self.now
        )
        clustered = opened.sortWithinPartitions(dim.key)  # one new version at most for each key
        self._write(closures, dim.closures)
        self._write(K.conform(clustered, K.without_length_limits(dim.spec), self.now), dim.table)

    def load_fact(self) -> None:
        """Append fact rows for items that became loadable; remember the rest as pending.

        Candidates are the items staged today plus the previous run's pending
        items (staged earlier, never loaded), which is exactly the set of staged
        items not yet in the fact; so no run scans the fact or all staged items.
        Many candidates wait for their order, customer or product for days, so
        every input is first cut to the rows that may find their partners: what
        is shuffled is little more than what is loaded.
        """
        ddl = spec_ddl(K.STAGING_ITEMS)
        new_items = self.store.read("staging_items", ddl, [self.written["staging_items"]])
        previous = [(self.previous.run_date, self.previous.attempt)] if self.previous else []
        candidates = new_items.unionByName(self.store.read(PENDING, ddl, previous)).drop("run_date")
        orders = self.current("staging_orders", spec_ddl(K.STAGING_ORDERS)).drop("run_date")
        payments = self.current("staging_payments", spec_ddl(K.STAGING_PAYMENTS)).drop("run_date")
        customers, products = (self.snapshot(dim).filter(F.col("is_current")) for dim in (CUSTOMERS, PRODUCTS))
        orders = may_match(may_match(orders, candidates, ["order_id"]), customers, ["customer_id"])
        items = may_match(may_match(candidates, products, ["product_id"]), orders, ["order_id"])
        payments = may_match(payments, items, ["order_id"])
        customers = may_match(customers, orders, ["customer_id"])
        rows = FX.candidate_fact_rows(orders, items, payments, customers, products, None)
        start = self.previous.transaction_key_max if self.previous else 0
        keyed, self.maxima["transaction_key_max"] = assign_keys_counted(rows, "transaction_key", start=start)
        stamped = keyed.withColumn("created_at", C.run_clock(self.now))
        clustered = stamped.sortWithinPartitions("purchase_date_key", "order_id")
        self._write(K.conform(clustered, K.FACT_ORDER_TRANSACTIONS, self.now), FACT)
        loaded = self.store.read(FACT, spec_ddl(K.FACT_ORDER_TRANSACTIONS), [self.written[FACT]])
        perhaps, waiting = split_by_match(candidates, loaded, FX.ITEM_KEY)
        self._write(waiting.unionByName(FX.unloaded(perhaps, loaded)), PENDING)

    def backfill(self, datasets: dict[str, DataFrame]) -> DataFrame:
        """Add cleaned rows received after all others, load the items that they complete, and commit.

        Keys that are staged already keep their rows, and the dimensions stay as
        they are. Returns the new fact rows; a repeated backfill adds none.
        """
        self.stage_cleaned(datasets)
        self.load_fact()
        unchanged = {LAKE_FILES: LAKE_FILES_DDL}
        for dim in (CUSTOMERS, PRODUCTS):
            unchanged |= {dim.table: spec_ddl(dim.spec), dim.closures: dim.closures_ddl, dim.staging: spec_ddl(dim.staging_spec)}
        for name, ddl in unchanged.items():  # every run holds every table
            self._write(self.spark.createDataFrame([], ddl), name)
        self.store.commit(self.day, self.attempt, self.maxima, self.now)
        return self.store.read(FACT, spec_ddl(K.FACT_ORDER_TRANSACTIONS), [self.written[FACT]]).drop("run_date")

    def run(self, records: DataFrame | dict[str, DataFrame | str], customer_rows: DataFrame, product_rows: DataFrame) -> bool:
        """Run every step and commit; returns False when the date was already committed.

        ``records`` holds stream records; or by name the tables that a staging
        ingest has filled from the lake, or the folders of the lake's datasets.
        """
        if any(r.run_date == self.day for r in self.log):
            return False
        # The lake and the two dimensions do not depend on each other: submit
        # their Spark jobs side by side, then load the fact, which needs all three.
        branches = [
            lambda: self._stage(records),
            lambda: (self.stage_files(customer_rows, CUSTOMERS), self.merge(CUSTOMERS)),
            lambda: (self.stage_files(product_rows, PRODUCTS), self.merge(PRODUCTS)),
        ]
        with ThreadPoolExecutor(max_workers=len(branches)) as pool:
            for done in [pool.submit(b) for b in branches]:
                done.result()
        self.load_fact()
        self.store.commit(self.day, self.attempt, self.maxima, self.now)
        return True


def business_days(spark: SparkSession, data_dir: str) -> list[date]:
    """Every date from the first to the last arrival in the stream and the file drops."""
    bounds = []
    for name, col in (("event_records", "arrival_ts"), (CUSTOMER_FILES, "arrived_at"), (PRODUCT_FILES, "arrived_at")):
        row = read_table(spark, data_dir, name).agg(F.min(col).alias("lo"), F.max(col).alias("hi")).collect()[0]
        if row.lo is not None:
            bounds += [row.lo.date(), row.hi.date()]
    if not bounds:
        return []
    lo, hi = min(bounds), max(bounds)
    return [lo + timedelta(days=i) for i in range((hi - lo).days + 1)]


def refresh(
    spark: SparkSession,
    data_dir: str,
    store: TableStore,
    days: list[date] | None = None,
    now: datetime | None = None,
) -> TableStore:
    """Run the refresh for each date, in order, against ``store``; committed dates are skipped.

    A run takes in all that arrived since the last committed run, so a date
    left out is made up for by the next one.
    """
    storage_root(spark)
    records = event_records(spark, data_dir)
    customers = read_table(spark, data_dir, CUSTOMER_FILES)
    products = read_table(spark, data_dir, PRODUCT_FILES)
    done = {r.run_date for r in store.runs()}
    for day in days or business_days(spark, data_dir):
        if day not in done:
            WarehouseRun(store, day, now).run(records, customers, products)
    return store


_BUILT: dict[tuple[str, str, str], TableStore] = {}


def built_warehouse(spark: SparkSession, data_dir: str) -> TableStore:
    """The warehouse of a data folder after every daily run, kept for the session.

    Each use first runs the dates that arrived since the last one.

    Reports on the star share one build; the store lives under the session's
    storage root.
    """
    key = (spark.sparkContext.applicationId, storage_root(spark), data_dir)
    if key not in _BUILT:
        _BUILT[key] = TableStore(spark, new_run_folder(spark, "warehouse"))
    return refresh(spark, data_dir, _BUILT[key])


def _rebuild(store: TableStore, dim: Dimension, runs: list[tuple[date, str]]) -> DataFrame:
    versions = store.read(dim.table, spec_ddl(dim.spec), runs).drop("run_date")
    closures = store.read(dim.closures, dim.closures_ddl, runs).drop("run_date")
    return apply_closures(versions, closures, dim.surrogate).select(*dim.spec.names)


def dimension_as_of(store: TableStore, dim: Dimension, day: date | None = None) -> DataFrame:
    """The dimension after the last committed run on or before ``day``."""
    return _rebuild(store, dim, [(r.run_date, r.attempt) for r in store.committed(day)])


def fact_as_of(store: TableStore, day: date | None = None) -> DataFrame:
    """Every fact row appended by committed runs up to ``day``."""
    return store.read_committed(FACT, spec_ddl(K.FACT_ORDER_TRANSACTIONS), day).drop("run_date")


def pending_as_of(store: TableStore, day: date | None = None) -> DataFrame:
    """Staged items that no run could load yet (no order, customer or product version)."""
    runs = store.committed(day)
    picked = [(runs[-1].run_date, runs[-1].attempt)] if runs else []
    return store.read(PENDING, spec_ddl(K.STAGING_ITEMS), picked).drop("run_date")


def staging_as_of(store: TableStore, table: str, day: date | None = None) -> DataFrame:
    specs = {name: spec for name, (_, spec, _) in STAGED_LAKE.items()}
    specs.update({"staging_customers": STAGING_CUSTOMERS, "staging_products": STAGING_PRODUCTS})
    return store.read_committed(table, spec_ddl(specs[table]), day).drop("run_date")


def ingest_drops(
    spark: SparkSession,
    rows: DataFrame,
    dim: Dimension,
    store: TableStore,
    days: list[date],
) -> DataFrame:
    """Load attribute-file drops into staging, one run per arrival date, each file once.

    A value that breaks the staging definition fails the load.
    """
    storage_root(spark)
    done = {r.run_date for r in store.runs()}
    for day in days:
        if day in done:
            continue
        run = WarehouseRun(store, day, limit_text=True)
        run.stage_files(rows, dim)
        store.commit(day, run.attempt, {}, run.now)
    return staging_as_of(store, dim.staging)
