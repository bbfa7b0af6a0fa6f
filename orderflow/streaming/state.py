"""Exact first-received logic for streams.

``dropDuplicates`` remembers every key in the state store, so later
micro-batches never emit it again, but of several rows in one micro-batch it
keeps whichever comes first to the task. Here each micro-batch is first cut
down to the row with the smallest sequence number per key, so there is
nothing left to choose from.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

REDUCE_ROWS = 200_000  # rows gathered before repeated keys among them are dropped


def _earliest(rows: pa.Table, keys: list[str], order_col: str) -> pa.Table:
    order = rows.select([*keys, order_col]).to_pandas().sort_values(order_col, kind="stable")
    return rows.take(pa.array(order.drop_duplicates(keys).index.to_numpy()))


def earliest_in_task(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep each key's row with the smallest ``order_col`` among a task's rows of one micro-batch.

    Works on whole columns; a task holds one row for each of its keys.
    """
    keys = list(keys)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, limit = [], REDUCE_ROWS
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) > limit:
                held = _earliest(pa.Table.from_batches(held), keys, order_col).to_batches()
                limit = max(REDUCE_ROWS, 2 * sum(b.num_rows for b in held))
        if held:
            yield from _earliest(pa.Table.from_batches(held), keys, order_col).to_batches()

    return df.mapInArrow(reduce, df.schema)


def first_received(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Per key, emit once the row with the smallest ``order_col``; later rows are dropped forever.

    A key that makes up a large share of the stream sends one row per task
    through the shuffle instead of all its rows.
    """
    together = earliest_in_task(df, keys, order_col).repartition(*keys)
    return earliest_in_task(together, keys, order_col).dropDuplicates(list(keys))
