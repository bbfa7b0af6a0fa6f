"""Runs of words that repeat with a period, as stuck generators and scraped lists leave them.

A run is a stretch of words that repeats its first ``period`` words at least
four times over, cannot be made longer on either side, and has no shorter
period. The search works on the texts' suffixes in sorted order. Suffixes that
share their first words stand together, and two neighbouring blocks of them
that part after ``depth`` words hold a square of that period wherever a suffix
``depth`` words before or behind another stands in the other block. Only the
smaller block's suffixes are tried, so the work stays near-linear. Each such
square ends its run; moving it back word by word (in steps of doubling size)
finds where the run begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.spans import gather, hash_spans, mix, slices, text_bytes, word_spans

TEXT_BYTES = 4 << 20  # text searched at a time, or one longer text
LEAST_WORDS, LEAST_PERIODS = 6, 4
WINDOW = 4  # every word of a run lies in a window of this size that its text holds twice
TRIED = 1 << 21  # suffixes tried at a time

RUN = "array<struct<start: bigint, length: bigint, period: bigint>>"


def repeated_stretches(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Marks the words that lie in a window found twice in their row; ``rows`` are the rows' first words."""
    marked = np.zeros(len(words) + 1, np.int64)
    if len(words) > WINDOW:
        row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        last = len(words) - WINDOW + 1
        window = row[:last].astype(np.uint64)
        for k in range(WINDOW):
            window = mix(window * np.uint64(31) + words[k : last + k])
        whole = row[:last] == row[WINDOW - 1 :]
        at = np.flatnonzero(whole)
        at = at[pd.Series(window[at]).duplicated(keep=False).to_numpy()]
        marked[at] += 1
        marked[at + WINDOW] -= 1
    return np.cumsum(marked[:-1]) > 0


class SortedSuffixes:
    """All suffixes of several word sequences in order; suffixes of different sequences share nothing.

    ``ranks[k]`` numbers the windows of ``2**k`` words: equal windows of one
    sequence have equal numbers.
    """

    def __init__(self, words: np.ndarray, sequence: np.ndarray):
        n = len(words)
        ends = np.searchsorted(sequence, sequence, "right")
        word = np.unique(words, return_inverse=True)[1]
        rank = np.unique(sequence * (n + 1) + word, return_inverse=True)[1]
        self.ranks = [rank]
        while rank.max(initial=0) < n - 1:
            size = 1 << (len(self.ranks) - 1)
            next_rank = np.zeros(n, np.int64)
            inside = np.flatnonzero(np.arange(n) + size < ends)
            next_rank[inside] = rank[inside + size] + 1
            rank = np.unique(rank * (n + 1) + next_rank, return_inverse=True)[1]
            self.ranks.append(rank)
        self.place = rank
        self.order = np.empty(n, np.int64)
        self.order[rank] = np.arange(n)
        self.lengths = ends - np.searchsorted(sequence, sequence, "left")

    def shared(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words are equal from ``a`` and ``b`` on, or before them."""
        n, found = len(self.place), np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 2, -1, -1):
            size, rank = 1 << k, self.ranks[k]
            x, y = (a - found - size, b - found - size) if back else (a + found, b + found)
            inside = (x >= 0) & (y >= 0) & (x < n) & (y < n)
            equal = inside & (rank[np.where(inside, x, 0)] == rank[np.where(inside, y, 0)])
            found += size * equal
        return found


def neighbouring_blocks(depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border between sorted suffixes, where the blocks before and behind it begin and end.

    The block before a border reaches back to the nearest one that is no
    deeper, the block behind it up to the nearest one that is less deep.
    """
    begin, end = [0] * len(depths), [len(depths)] * len(depths)
    open_borders: list[int] = []
    values = depths.tolist()
    for at, depth in enumerate(values):
        while open_borders and values[open_borders[-1]] > depth:
            end[open_borders.pop()] = at
        begin[at] = open_borders[-1] if open_borders else 0
        open_borders.append(at)
    return np.array(begin, np.int64), np.array(end, np.int64)


def find_runs(words: np.ndarray, sequence: np.ndarray) -> pd.DataFrame:
    """All runs of several word sequences laid end to end: ``start``, ``end`` and ``period``."""
    suffixes = SortedSuffixes(words, sequence)
    order, place = suffixes.order, suffixes.place
    depths = np.zeros(len(words), np.int64)  # words that a suffix shares with the one before it in order
    depths[1:] = suffixes.shared(order[:-1], order[1:])
    begin, end = neighbouring_blocks(depths)
    border = np.flatnonzero((depths > 0) & (LEAST_PERIODS * depths <= suffixes.lengths[order]))
    before_is_smaller = border - begin[border] <= end[border] - border
    small = np.where(before_is_smaller, begin[border], border), np.where(before_is_smaller, border, end[border])
    other = np.where(before_is_smaller, border, begin[border]), np.where(before_is_smaller, end[border], border)
    sizes = small[1] - small[0]
    squares = []
    total, at = np.cumsum(sizes), 0
    while at < len(border):
        stop = max(at + 1, int(np.searchsorted(total, total[at] - sizes[at] + TRIED, "right")))
        part = np.repeat(np.arange(at, stop), sizes[at:stop])
        suffix = gather(order, small[0][at:stop], sizes[at:stop])[0]
        depth = depths[border[part]]
        for partner in (suffix - depth, suffix + depth):
            inside = (partner >= 0) & (partner < len(words))
            stands = place[np.where(inside, partner, 0)]
            hit = inside & (stands >= other[0][part]) & (stands < other[1][part])
            squares.append(np.stack([np.minimum(suffix, partner)[hit], depth[hit]]))
        at = stop
    start, period = np.concatenate(squares, axis=1) if squares else np.zeros((2, 0), np.int64)
    runs = pd.DataFrame({"start": start - suffixes.shared(start, start + period, back=True),
                         "end": start + 2 * period, "period": period})
    length = runs["end"] - runs["start"]
    runs = runs[(length >= LEAST_WORDS) & (length >= LEAST_PERIODS * runs["period"])]
    return runs.groupby(["start", "end"], as_index=False)["period"].min().sort_values(["start", "period"])


def search_column(column: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Every text's runs, and its words without the repetitions, joined by single spaces."""
    data, offsets = text_bytes(column)
    starts, ends, rows = word_spans(data, offsets)
    words = hash_spans(data, starts, ends)
    at = np.flatnonzero(repeated_stretches(words, rows))
    row = np.searchsorted(rows, at, "right")
    breaks = np.ones(len(at), bool)
    breaks[1:] = (np.diff(at) > 1) | (np.diff(row) > 0)
    runs = find_runs(words[at], np.cumsum(breaks))
    first = at[runs["start"].to_numpy()]
    length, period = (runs["end"] - runs["start"]).to_numpy(), runs["period"].to_numpy()

    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, first + period, 1)
    np.add.at(dropped, first + length, -1)
    kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
    flat, edges = gather(np.append(data, np.uint8(32)), starts[kept], ends[kept] - starts[kept] + 1)
    flat[edges[1:] - 1] = 32
    text, edges = flat.tobytes(), edges[np.searchsorted(kept, rows)].tolist()
    texts = pa.array([text[a : max(a, b - 1)] for a, b in zip(edges, edges[1:])], pa.string())

    of_row = np.searchsorted(first, rows)
    start = first - rows[np.searchsorted(rows, first, "right") - 1]
    found = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)],
                                       names=["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(of_row, pa.int32()), found), texts


def find_repetitions(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words, by start and period) and ``collapsed`` text.

    ``collapsed`` keeps the first period of every run and all words outside of
    runs. A null or blank text has no runs and collapses to an empty one. Every
    row gives one row, also those that repeat or have no ``doc_id``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            runs, texts = search_column(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, texts], names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        search, f"doc_id bigint, runs {RUN}, collapsed string"
    )


def strongest(runs: Column) -> Column:
    """Of a column of runs, the one with most periods; of equal ones the first."""

    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), stronger)


def digests(found: DataFrame) -> DataFrame:
    """One row of plain columns for each document: number of runs, the strongest one, and digests of all."""
    best = F.col("best")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", strongest(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
