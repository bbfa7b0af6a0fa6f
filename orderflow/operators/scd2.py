"""Type-2 slowly changing dimensions on plain Parquet.

A merge compares the newest staged row per natural key with the current
version. A change in a tracked column closes the current version
(expiration = as_of - 1, no longer current) and opens a new one carrying all
staged values; a change only in untracked columns does nothing; keys absent
from staging stay as they are. Null and '' compare equal, everything else
exactly. The merge returns the whole next snapshot, which the caller writes
as a new table version (Parquet has no in-place update).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.clean import run_clock
from orderflow.operators.keys import assign_keys_counted

OPEN_END = date(9999, 12, 31)


def latest_staged(staged: DataFrame, key: str, order: Sequence[str] = ("arrived_at", "source_file")) -> DataFrame:
    """One row per natural key: the latest arrival, then the greatest file path.

    Remaining ties (copies inside one file) are broken by the attribute
    values, so the choice is repeatable. A grouped maximum pre-aggregates on
    the map side, so a key staged very often stays cheap.
    """
    rest = [c for c in staged.columns if c != key and c not in order]
    latest = F.max(F.struct(*order, *rest)).alias("_latest")
    cols = [*order, *rest]
    return staged.groupBy(key).agg(latest).select(key, *[F.col(f"_latest.{c}").alias(c) for c in cols]).select(
        staged.columns
    )


def differs(tracked: Sequence[str], left: str, right: str) -> Column:
    """True when any tracked column differs, with null and '' equal."""
    out = None
    for t in tracked:
        a = F.coalesce(F.col(f"{left}.{t}").cast("string"), F.lit(""))
        b = F.coalesce(F.col(f"{right}.{t}").cast("string"), F.lit(""))
        cond = a != b
        out = cond if out is None else (out | cond)
    return out


def compare_with_current(dim: DataFrame, latest: DataFrame, key: str, surrogate: str, tracked: Sequence[str]) -> DataFrame:
    """Staged rows with the current version's surrogate key (null if none) and a change flag."""
    current = dim.filter(F.col("is_current")).select(key, surrogate, *tracked).alias("c")
    joined = latest.alias("s").join(current, F.col(f"s.{key}") == F.col(f"c.{key}"), "left")
    return joined.select(
        *[F.col(f"s.{c}").alias(c) for c in latest.columns],
        F.col(f"c.{surrogate}").alias("_current_key"),
        *[F.col(f"c.{t}").alias(f"_current_{t}") for t in tracked],
        differs(tracked, "s", "c").alias("_changed"),
    )


def changed_members(dim: DataFrame, latest: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Current versions whose tracked columns differ from the staged row: the ones a merge closes."""
    current = dim.filter(F.col("is_current")).alias("c")
    cond = (F.col(f"c.{key}") == F.col(f"s.{key}")) & differs(tracked, "c", "s")
    return current.join(latest.alias("s"), cond, "left_semi")


def new_members(dim: DataFrame, latest: DataFrame, key: str, surrogate: str, tracked: Sequence[str]) -> DataFrame:
    """Staged rows that need a new version, with ``is_new`` when no current version exists."""
    compared = compare_with_current(dim, latest, key, surrogate, tracked)
    is_new = F.col("_current_key").isNull()
    return compared.filter(is_new | F.col("_changed")).select(*latest.columns, is_new.alias("is_new"))


def open_versions(rows: DataFrame, as_of: date, now: datetime | None = None) -> DataFrame:
    """New versions: effective as_of, open-ended, current, stamped with the run clock."""
    return rows.withColumns(
        {
            "effective_date": F.lit(as_of.isoformat()).cast("date"),
            "expiration_date": F.lit(OPEN_END.isoformat()).cast("date"),
            "is_current": F.lit(True),
            "created_at": run_clock(now),
        }
    )


def scd2_changes(
    current: DataFrame,
    latest: DataFrame,
    key: str,
    surrogate: str,
    tracked: Sequence[str],
    as_of: date,
    max_key: int,
    now: datetime | None = None,
) -> tuple[DataFrame, DataFrame, int]:
    """What a merge changes: new versions, closures of replaced versions, and the highest key.

    ``current`` holds current versions (at least those of the staged keys);
    ``latest`` at most one staged row per natural key with the dimension's
    attribute columns; ``max_key`` is the highest key ever given. Closures are
    (surrogate key, expiration_date = as_of - 1). Which new version gets which
    new key is left open; keys are fixed once written.
    """
    compared = compare_with_current(current, latest, key, surrogate, tracked)
    inserting = compared.filter(F.col("_current_key").isNull() | F.col("_changed")).select(*latest.columns, "_current_key")
    keyed, top = assign_keys_counted(open_versions(inserting, as_of, now), surrogate, start=max_key)
    # each version that replaces another names it, so the comparison runs once for both results
    expire = F.lit((as_of - timedelta(days=1)).isoformat()).cast("date")
    closures = keyed.filter(F.col("_current_key").isNotNull()).select(
        F.col("_current_key").alias(surrogate), expire.alias("expiration_date")
    )
    return keyed.drop("_current_key"), closures, top


def apply_closures(versions: DataFrame, closures: DataFrame, surrogate: str) -> DataFrame:
    """Versions with their closures applied: expiration date set and no longer current."""
    closed = closures.select(F.col(surrogate).alias("_closed_key"), F.col("expiration_date").alias("_closed_on"))
    joined = versions.join(closed, F.col(surrogate) == F.col("_closed_key"), "left")
    return joined.withColumns(
        {
            "expiration_date": F.coalesce(F.col("_closed_on"), F.col("expiration_date")),
            "is_current": F.col("_closed_key").isNull() & F.col("is_current"),
        }
    ).drop("_closed_key", "_closed_on")


def scd2_merge(
    dim: DataFrame,
    latest: DataFrame,
    key: str,
    surrogate: str,
    tracked: Sequence[str],
    columns: Sequence[str],
    as_of: date,
    max_key: int,
    now: datetime | None = None,
) -> tuple[DataFrame, int]:
    """The next whole snapshot of a dimension after merging the newest staged rows, and its highest key."""
    current = dim.filter(F.col("is_current"))
    opened, closures, top = scd2_changes(current, latest, key, surrogate, tracked, as_of, max_key, now)
    return apply_closures(dim, closures, surrogate).select(*columns).unionByName(opened.select(*columns)), top
