"""Lake, staging and warehouse tables by name in Spark SQL.

Each name is a view over the stored folders, not over a DataFrame, so every
query reads what is committed at that moment, batches added after
registration included:

* lake datasets read the stream sinks' folders (their commit logs hide
  uncommitted files); ``orders`` keeps ``purchase_date`` as a partition
  column, so filters on it prune folders;
* staging and fact tables read the attempts listed in the run log;
* dimensions apply the committed closures to the committed versions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from orderflow.operators import conform as K
from orderflow.sources.store import RUNS, TableStore

LAKE_TABLES = ("orders", "items", "payments")
STAGED = {
    "staging_orders": K.STAGING_ORDERS,
    "staging_items": K.STAGING_ITEMS,
    "staging_payments": K.STAGING_PAYMENTS,
    "staging_customers": K.with_arrival(K.STAGING_CUSTOMERS),
    "staging_products": K.with_arrival(K.STAGING_PRODUCTS),
    "fact_order_transactions": K.FACT_ORDER_TRANSACTIONS,
}
SNAPSHOTS = {"dim_customer": K.DIM_CUSTOMER, "dim_product": K.DIM_PRODUCT}


def _columns(spec: K.TableSpec) -> str:
    return ", ".join(f"t.`{c}`" for c in spec.names)


def register_tables(spark: SparkSession, lake_root: str | None, store: TableStore | None, prefix: str = "") -> list[str]:
    """Create (or replace) a temporary view per table; returns the names registered."""
    names = []
    if lake_root:
        for table in LAKE_TABLES:
            spark.sql(f"CREATE OR REPLACE TEMP VIEW {prefix}{table} AS SELECT * FROM parquet.`{lake_root}/processed/{table}`")
            names.append(f"{prefix}{table}")
    if store:
        runs = f"parquet.`{store.table_root(RUNS)}`"
        for table, spec in STAGED.items():
            spark.sql(
                f"CREATE OR REPLACE TEMP VIEW {prefix}{table} AS SELECT {_columns(spec)} "
                f"FROM parquet.`{store.table_root(table)}` t "
                f"LEFT SEMI JOIN {runs} r ON t.run_date = r.run_date AND t.attempt = r.attempt"
            )
            names.append(f"{prefix}{table}")
        for table, spec in SNAPSHOTS.items():
            key = spec.names[0]
            committed = f"LEFT SEMI JOIN {runs} r ON {{a}}.run_date = r.run_date AND {{a}}.attempt = r.attempt"
            versions = f"(SELECT v.* FROM parquet.`{store.table_root(table)}` v {committed.format(a='v')})"
            closures = f"(SELECT c.* FROM parquet.`{store.table_root(table + '_closures')}` c {committed.format(a='c')})"
            attrs = ", ".join(f"t.`{c}`" for c in spec.names if c not in ("expiration_date", "is_current", "created_at"))
            spark.sql(
                f"CREATE OR REPLACE TEMP VIEW {prefix}{table} AS SELECT {attrs}, "
                f"COALESCE(x.expiration_date, t.expiration_date) AS expiration_date, "
                f"x.`{key}` IS NULL AND t.is_current AS is_current, t.created_at "
                f"FROM {versions} t LEFT JOIN {closures} x ON t.`{key}` = x.`{key}`"
            )
            names.append(f"{prefix}{table}")
    return names
