"""Extra columns of documents, kept out of an operator's way."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

OWN = ("doc_id", "text", "lang", "source", "n_chars")


def keep_columns(operator: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """Let an operator that returns its input's columns work on any extra ones, whatever their names.

    They get neutral names on the way in, and their own again on the way out.
    """

    def run(docs: DataFrame) -> DataFrame:
        names = docs.columns
        plain = docs.toDF(*[c if c in OWN else f"extra{i}" for i, c in enumerate(names)])
        return operator(plain).toDF(*names)

    run.__doc__, run.__name__ = operator.__doc__, operator.__name__
    return run
