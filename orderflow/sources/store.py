"""A table store on plain Parquet with atomic, retryable runs.

Each run (one per business date) writes every table it changes into a new
folder ``<table>/run_date=<D>/attempt=<id>/``. Nothing is overwritten or
deleted. The run becomes visible only when its row is appended to the
``_runs`` log, which also records the highest surrogate keys given so far.
Readers look only at committed attempts, so a run that fails part-way
leaves them on the previous run, and a retry simply writes a new attempt.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from orderflow.operators.conform import TableSpec

RUNS = "_runs"
RUNS_DDL = "run_date date, attempt string, completed_at timestamp_ntz, customer_key_max bigint, " \
           "product_key_max bigint, transaction_key_max bigint"


def spec_ddl(spec: TableSpec) -> str:
    return ", ".join(f"{c.name} {c.type}" for c in spec.columns)


class TableStore:
    """Tables under ``root``; with ``base``, a branch that begins with all that another store holds now.

    A branch reads the base's files where they lie and writes its own runs, so
    a correction can be tried out without touching the base.
    """

    def __init__(self, spark: SparkSession, root: str, base: TableStore | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base, self.inherited = base, base.runs() if base else []

    def table_root(self, name: str) -> str:
        return f"{self.root}/{name}"

    def attempt_path(self, name: str, day: date, attempt: str) -> str:
        return f"{self.table_root(name)}/run_date={day.isoformat()}/attempt={attempt}"

    @staticmethod
    def new_attempt() -> str:
        return "a" + uuid.uuid4().hex[:12]

    def runs(self) -> list[Row]:
        """Committed runs in order; one small row per business date, and one for each backfill."""
        try:
            log = self.spark.read.schema(RUNS_DDL).parquet(self.table_root(RUNS))
        except Exception as err:  # the log does not exist before the first commit
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return self.inherited
            raise
        rows = self.inherited + log.collect()
        return sorted(rows, key=lambda r: (r.run_date, r.completed_at))

    def committed(self, upto: date | None = None) -> list[Row]:
        return [r for r in self.runs() if upto is None or r.run_date <= upto]

    def read(self, name: str, ddl: str, runs: list[tuple[date, str]]) -> DataFrame:
        """Rows of the given (run_date, attempt) folders, with a ``run_date`` column."""
        inherited = {r.attempt for r in self.inherited}
        if theirs := [(d, a) for d, a in runs if a in inherited]:
            own = [(d, a) for d, a in runs if a not in inherited]
            rows = self.base.read(name, ddl, theirs)
            return rows.unionByName(self.read(name, ddl, own)) if own else rows
        paths = [self.attempt_path(name, d, a) for d, a in runs]
        full = f"{ddl}, run_date date, attempt string"
        if not paths:
            return self.spark.createDataFrame([], full).drop("attempt")
        reader = self.spark.read.option("basePath", self.table_root(name)).schema(full)
        return reader.parquet(*paths).drop("attempt")

    def read_committed(self, name: str, ddl: str, upto: date | None = None, extra: list[tuple[date, str]] = ()) -> DataFrame:
        """A table as of the committed runs up to ``upto``, plus uncommitted attempts of the current run."""
        runs = [(r.run_date, r.attempt) for r in self.committed(upto)]
        return self.read(name, ddl, runs + list(extra))

    def write(self, df: DataFrame, name: str, day: date, attempt: str) -> str:
        path = self.attempt_path(name, day, attempt)
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, day: date, attempt: str, maxima: dict[str, int], completed_at: datetime) -> None:
        row = [(day, attempt, completed_at, maxima.get("customer_key_max", 0),
                maxima.get("product_key_max", 0), maxima.get("transaction_key_max", 0))]
        self.spark.createDataFrame(row, RUNS_DDL).coalesce(1).write.mode("append").parquet(self.table_root(RUNS))
