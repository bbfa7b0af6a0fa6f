"""Holding rows to a table definition: column order, types, lengths, required
columns and defaults.

Parquet accepts any value for a declared NOT NULL or VARCHAR(n) column, so the
checks are expressions here: a violating value raises an error naming the
table and column when the row is computed, failing the write instead of
silently cutting or dropping data.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.clean import run_clock

NOW = "now"  # default that stands for the run clock


@dataclass(frozen=True)
class Col:
    name: str
    type: str
    max_len: int | None = None
    required: bool = False
    default: object = None
    integer_text: bool = False  # text that must denote an integer


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def _s(name, n=256, required=False):
    return Col(name, "string", max_len=n, required=required)


def _i(name, t="int"):
    return Col(name, t)


def _ts(name, default=None):
    return Col(name, "timestamp_ntz", default=default)


def _bigint_text(name, required=False):
    return Col(name, "bigint", required=required, integer_text=True)


STAGING_ORDERS = TableSpec(
    "staging_orders",
    (
        _s("order_id"), _s("customer_id"), _s("order_status", 50),
        _ts("purchase_ts"), _ts("approved_ts"), _ts("carrier_ts"), _ts("delivered_ts"), _ts("estimated_ts"),
        _ts("ingested_at", NOW), _i("delivery_days"), _i("delivery_delay_days"),
    ),
)
STAGING_ITEMS = TableSpec(
    "staging_items",
    (
        _s("order_id"), _s("product_id"), _s("seller_id"), _i("order_item_id"), _ts("shipping_limit_ts"),
        Col("price", "double"), Col("freight_value", "double"), _ts("ingested_at", NOW),
    ),
)
STAGING_PAYMENTS = TableSpec(
    "staging_payments",
    (
        _s("order_id"), _i("payment_sequential"), _s("payment_type"), _i("payment_installments"),
        Col("payment_value", "double"), _ts("ingested_at", NOW),
    ),
)
STAGING_CUSTOMERS = TableSpec(
    "staging_customers",
    (
        _s("customer_id", required=True), _s("customer_unique_id"), _bigint_text("customer_zip_code_prefix"),
        _s("customer_city"), _s("customer_state"),
    ),
)
STAGING_PRODUCTS = TableSpec(
    "staging_products",
    (
        _s("product_id", required=True), _s("product_category_name"),
        _bigint_text("product_name_lenght"), _bigint_text("product_description_lenght"),
        _bigint_text("product_photos_qty"), _bigint_text("product_weight_g"), _bigint_text("product_length_cm"),
        _bigint_text("product_height_cm"), _bigint_text("product_width_cm"),
    ),
)
# Arrival bookkeeping kept beside each staged attribute row.
ARRIVAL = (_ts("arrived_at"), Col("source_file", "string"))

_VERSION = (
    Col("effective_date", "date", required=True),
    Col("expiration_date", "date", default=date(9999, 12, 31)),
    Col("is_current", "boolean", default=True),
    _ts("created_at", NOW),
)
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    (
        Col("customer_key", "bigint", required=True), _s("customer_id", required=True), _s("customer_unique_id"),
        Col("customer_zip_code_prefix", "bigint"), _s("customer_city"), _s("customer_state"), *_VERSION,
    ),
)
DIM_PRODUCT = TableSpec(
    "dim_product",
    (
        Col("product_key", "bigint", required=True), _s("product_id", required=True), _s("product_category_name"),
        Col("product_name_length", "bigint"), Col("product_description_length", "bigint"),
        Col("product_photos_qty", "bigint"), Col("product_weight_g", "bigint"), Col("product_length_cm", "bigint"),
        Col("product_height_cm", "bigint"), Col("product_width_cm", "bigint"), *_VERSION,
    ),
)
FACT_ORDER_TRANSACTIONS = TableSpec(
    "fact_order_transactions",
    (
        Col("transaction_key", "bigint", required=True), _s("order_id", required=True),
        Col("customer_key", "bigint", required=True), Col("product_key", "bigint", required=True),
        _i("purchase_date_key"), _i("approved_date_key"), _i("delivered_date_key"), _s("order_status", 50),
        _i("order_item_id"), _s("seller_id"), _s("payment_type"), _i("payment_sequential"),
        _i("payment_installments"), Col("item_price", "decimal(18,2)"), Col("freight_value", "decimal(18,2)"),
        Col("payment_value", "decimal(18,2)"), _i("delivery_days"), _i("delivery_delay_days"), _ts("created_at", NOW),
    ),
)


def without_length_limits(spec: TableSpec) -> TableSpec:
    """The spec with text of any length allowed."""
    return TableSpec(spec.name, tuple(replace(c, max_len=None) for c in spec.columns))


def with_arrival(spec: TableSpec) -> TableSpec:
    """The spec followed by the arrival columns of a file drop."""
    return TableSpec(spec.name, spec.columns + ARRIVAL)


def _default(col: Col, now: datetime | None) -> Column:
    if col.default is None:
        return F.lit(None).cast(col.type)
    if col.default == NOW:
        return run_clock(now)
    if isinstance(col.default, date):
        return F.lit(col.default.isoformat()).cast(col.type)
    return F.lit(col.default).cast(col.type)


def _fail(cond: Column, message: str, value: Column) -> Column:
    return F.when(cond, F.raise_error(F.lit(message))).otherwise(value)


def conform_column(df: DataFrame, col: Col, table: str, now: datetime | None = None) -> Column:
    """One column held to its definition, raising on a violation."""
    if col.name not in df.columns:
        value = _default(col, now)
    elif col.integer_text:
        text = F.col(col.name).cast("string")
        value = text.try_cast(col.type)
        value = _fail(text.isNotNull() & value.isNull(), f"{table}.{col.name}: value is not an integer", value)
    else:
        value = F.col(col.name).cast(col.type)
        if col.default is not None:
            value = F.coalesce(value, _default(col, now))
    if col.max_len is not None:
        value = _fail(F.length(value) > col.max_len, f"{table}.{col.name}: text longer than {col.max_len}", value)
    if col.required:
        value = _fail(value.isNull(), f"{table}.{col.name}: null in a required column", value)
    return value.alias(col.name)


def conform(df: DataFrame, spec: TableSpec, now: datetime | None = None) -> DataFrame:
    """Exactly the spec's columns in order, typed, checked and defaulted.

    The checks also stand in a filter, which holds even where a query reads
    none of the columns, such as a count.
    """
    broken = violations(df, spec)
    message = F.concat(F.lit(f"{spec.name}."), broken)
    df = df.filter(F.when(broken.isNotNull(), F.raise_error(message).cast("boolean")).otherwise(True))
    return df.select(*[conform_column(df, c, spec.name, now) for c in spec.columns])


def violations(df: DataFrame, spec: TableSpec) -> Column:
    """A text naming the first broken rule of a row, or null when the row conforms."""
    checks = None
    for col in spec.columns:
        if col.name not in df.columns:
            continue
        text = F.col(col.name).cast("string")
        rules = []
        if col.required and col.default is None:
            rules.append((F.col(col.name).isNull(), f"{col.name}: null in a required column"))
        if col.max_len is not None:
            rules.append((F.length(text) > col.max_len, f"{col.name}: text longer than {col.max_len}"))
        if col.integer_text:
            rules.append((text.isNotNull() & text.try_cast(col.type).isNull(), f"{col.name}: value is not an integer"))
        for cond, message in rules:
            checks = (F.when if checks is None else checks.when)(cond, F.lit(message))
    return checks if checks is not None else F.lit(None).cast("string")
