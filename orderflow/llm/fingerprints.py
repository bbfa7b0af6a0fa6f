"""Fingerprints of texts: the smallest hashes of their shingles.

A shingle is a run of ``SHINGLE`` bytes of the UTF-8 text; a shorter text is
one shingle. A fingerprint keeps the ``SIZE`` smallest distinct 48-bit hashes
in ascending order. The smallest hashes of a union are found among the
smallest of its parts, so fingerprints of parts merge without the texts. From
two fingerprints one can estimate how much the texts share (resemblance), how
much of one lies in the other (containment), and from one the number of
distinct shingles. An empty or null text has the empty fingerprint.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.spans import hash_spans, slices, text_bytes

SHINGLE = 16
SIZE = 128
BITS = 48
NONE = np.uint64(1 << BITS)  # fills the places of texts with fewer shingles
TEXT_BYTES = 2 << 20


def smallest(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each row of hashes its ``SIZE`` smallest distinct ones in ascending order, padded with ``NONE``.

    A first pass looks only at hashes below a bound that about twice ``SIZE``
    of a row's hashes stay under; rows that repeat themselves too much for
    that are taken whole.
    """
    counts = np.diff(offsets)
    out = np.full((len(counts), SIZE), NONE, np.uint64)
    bounds = np.minimum(2.0 * SIZE / np.maximum(counts, 1), 1.0) * float(NONE)
    for rows in range(2):
        row = np.repeat(np.arange(len(counts)), counts)
        near = np.flatnonzero(hashes < np.repeat(bounds, counts).astype(np.uint64))
        order = np.lexsort((hashes[near], row[near]))
        row, value = row[near][order], hashes[near][order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
        row, value = row[new], value[new]
        first = np.searchsorted(row, np.arange(len(counts) + 1))
        place = np.arange(len(row)) - first[row]
        kept = place < SIZE
        out[row[kept], place[kept]] = value[kept]
        short = (np.diff(first) < SIZE) & (bounds < float(NONE))
        if not short.any():
            break
        bounds = np.where(short, float(NONE), 0.0)
    return out


def sketch(column: pa.Array) -> np.ndarray:
    """Fingerprints of a column of texts, one row of hashes each."""
    data, offsets = text_bytes(column)
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - SHINGLE + 1, 1), 0)
    upto = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(upto[-1]) + np.repeat(offsets[:-1] - upto[:-1], counts)
    ends = np.minimum(starts + SHINGLE, np.repeat(offsets[1:], counts))
    return smallest(hash_spans(data, starts, ends) >> np.uint64(64 - BITS), upto)


def to_strings(sketches: np.ndarray) -> list[str]:
    """Fingerprints as text: base64 of six bytes for each hash."""
    raw = sketches.astype(">u8").view(np.uint8).reshape(len(sketches), SIZE, 8)[:, :, 2:]
    kept = (sketches < NONE).sum(1)
    return [base64.b64encode(r[:n].tobytes()).decode() for r, n in zip(raw, kept.tolist())]


def from_strings(texts: Sequence[str | None]) -> np.ndarray:
    """The hashes of fingerprints written by ``to_strings``; null reads as the empty one."""
    out = np.full((len(texts), SIZE), NONE, np.uint64)
    for row, text in zip(out, texts):
        raw = np.frombuffer(base64.b64decode(text or ""), np.uint8).reshape(-1, 6)
        row[: len(raw)] = np.pad(raw, ((0, 0), (2, 0))).view(">u8").ravel()
    return out


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fingerprints of the unions of two columns of fingerprints."""
    both = np.concatenate([a, b], 1)
    both.sort(1)
    both[:, 1:][both[:, 1:] == both[:, :-1]] = NONE
    both.sort(1)
    return both[:, :SIZE]


def _shared(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes that both sides can be judged by, and which of them each side has."""
    union = merge(a, b)
    limit = union.max(1, keepdims=True, where=union < NONE, initial=0)
    both = np.concatenate([a, b], 1)
    both.sort(1)
    twice = ((both[:, 1:] == both[:, :-1]) & (both[:, 1:] <= limit) & (both[:, 1:] < NONE)).sum(1)
    return (union < NONE).sum(1), twice, ((a <= limit) & (a < NONE)).sum(1)


def resemblance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of the shingles of either text that both have; 1 for two empty texts."""
    union, twice, _ = _shared(a, b)
    return np.where(union > 0, twice / np.maximum(union, 1), 1.0)


def containment(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first text."""
    _, twice, own = _shared(a, b)
    return np.where(own > 0, twice / np.maximum(own, 1), 1.0)


def shingle_count(a: np.ndarray) -> np.ndarray:
    """Estimated number of distinct shingles; exact below ``SIZE``."""
    full = a[:, -1] < NONE
    estimate = (SIZE - 1) * float(NONE) / np.maximum(a[:, -1], 1).astype(float)
    return np.where(full, estimate, (a < NONE).sum(1))


def add_fingerprints(
    df: DataFrame, texts: dict[str, str], likeness: dict[str, tuple[str, str]], keep: Sequence[str]
) -> DataFrame:
    """Fingerprint several text columns of each row, and compare them.

    ``texts`` names the fingerprint made from each text column, ``likeness``
    the estimated resemblance of two of those; ``keep`` lists other columns
    to carry along. The longest text column bounds a task's memory.
    """
    columns = list(dict.fromkeys(texts.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, columns[0], TEXT_BYTES):
            made = {c: sketch(batch.column(c)) for c in columns}
            own = {name: made[c] for name, c in texts.items()}
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in keep),
                *(pa.array(to_strings(x), pa.string()) for x in own.values()),
                *(pa.array(resemblance(own[a], own[b])) for a, b in likeness.values()),
            ], names=[*keep, *own, *likeness])

    source = df.select(*dict.fromkeys([*keep, *columns]))
    schema = source.select(*keep).schema
    for name in texts:
        schema = schema.add(name, "string")
    for name in likeness:
        schema = schema.add(name, "double")
    return source.mapInArrow(run, schema)


def merge_fingerprints(parts: DataFrame, key: str, fingerprint: str = "fingerprint") -> DataFrame:
    """One fingerprint for each ``key`` from those of its parts.

    Tasks first merge what they hold, so a key meets with a few rows per input
    partition however many parts it has.
    """

    def fold(names: list, sketches: np.ndarray) -> dict:
        held: dict = {}
        for name, own in zip(names, sketches):
            held[name] = merge(held[name], own[None]) if name in held else own[None]
        return held

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = fold(batch.column(0).to_pylist(), from_strings(batch.column(1).to_pylist()))
            rows = to_strings(np.concatenate(list(held.values()))) if held else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(held), batch.schema.field(0).type), pa.array(rows, pa.string())], schema=batch.schema
            )

    rows = parts.select(key, F.col(fingerprint).cast("string").alias(fingerprint))
    local = rows.mapInArrow(within, rows.schema)

    def across(table: pa.Table) -> pa.Table:
        held = fold(table.column(0).to_pylist(), from_strings(table.column(1).to_pylist()))
        return pa.Table.from_arrays(
            [table.column(0).slice(0, 1), pa.array(to_strings(next(iter(held.values()))), pa.string())],
            names=[key, fingerprint],
        )

    return local.groupBy(key).applyInArrow(across, rows.schema)
