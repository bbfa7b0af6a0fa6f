"""Words as spans of UTF-8 bytes, hashed and gathered with numpy.

Tasks that read text in Python get it as Arrow columns. These helpers work on
the bytes of a whole column at once, so that no Python code runs per word.
White space is the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return; every other character belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_PIECE = 1 << 20  # bytes hashed at a time, so that 64-bit intermediates stay small
_BASE = 0x9E3779B97F4A7C13
_random = np.random.default_rng(20240229)
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    if not _POWERS:
        _POWERS.extend([_powers(_BASE, _PIECE + 1), _powers(pow(_BASE, -1, 1 << 64), _PIECE + 1)])
    return _POWERS


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each row's offsets into them; null reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``most`` bytes of text, or one longer row.

    Memory of batches that are done goes back to the system, since worker processes outlive their tasks.
    """
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1
            end = max(at + 1, min(end, batch.num_rows))
            yield batch.slice(at, end - at)
            at = end
        pa.default_memory_pool().release_unused()


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the number of words before it (one more entry than rows)."""
    word = ~SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = word.copy()
    starts[1:] &= ~word[:-1] | first[1:-1]
    ends = word
    ends[:-1] &= ~word[1:] | first[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of byte spans in ascending order; ``lower`` reads A-Z as a-z.

    A polynomial over the bytes, taken from running sums, so that the cost
    follows the text and not the number of spans.
    """
    powers, inverse = _power_tables()
    codes = _CODES[LOWER] if lower else _CODES
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, origin + _PIECE, "right")))
        s, e = starts[at:stop] - origin, ends[at:stop] - origin
        if e[-1] > _PIECE:  # one span longer than a piece
            out[at] = _hash_long(codes, data[origin : ends[at]], powers)
        else:
            sums = np.zeros(e[-1] + 1, np.uint64)
            np.cumsum(codes[data[origin : origin + e[-1]]] * powers[: e[-1]], out=sums[1:])
            out[at:stop] = (sums[e] - sums[s]) * inverse[s]
        at = stop
    return mix(out)


def _hash_long(codes: np.ndarray, data: np.ndarray, powers: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for k in range(0, len(data), _PIECE):
        piece = codes[data[k : k + _PIECE]]
        total += int((piece * powers[: len(piece)]).sum()) * scale
        scale = scale * pow(_BASE, len(piece), 1 << 64) % (1 << 64)
    return np.uint64(total % (1 << 64))


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay the given runs of ``values`` end to end; returns them and their offsets."""
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    at = np.repeat(starts - offsets[:-1], lengths)
    at += np.arange(offsets[-1])
    return values[at], offsets


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash the number of its distinct value, and where each distinct value first stands."""
    codes, values = pd.factorize(hashes)
    first = np.empty(len(values), np.int64)
    first[codes[::-1]] = np.arange(len(hashes) - 1, -1, -1)
    return codes, first


def span_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The spans as strings."""
    flat, offsets = gather(data, starts, ends - starts)
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))
    ).to_pylist()


class SpanMemo:
    """Values computed once per distinct span and kept for later batches of the same worker.

    ``compute`` takes (data, starts, ends) of spans and returns their values
    end to end, and the number for each span.
    The memo starts afresh beyond ``most`` spans, which bounds its memory and
    changes no result.
    """

    def __init__(self, compute, dtype=np.uint32, most: int = 1_000_000):
        self.compute, self.most, self.dtype = compute, most, dtype
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.flat = np.zeros(0, self.dtype)

    def lookup(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Start and length, in ``flat``, of every given span's values."""
        codes, first = distinct(hashes)
        keys = hashes[first]
        if len(self.keys) + len(keys) > self.most:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            fresh = first[new]
            flat, lengths = self.compute(data, starts[fresh], ends[fresh])
            offsets = np.cumsum(lengths) - lengths + len(self.flat)
            self.flat = np.concatenate([self.flat, flat.astype(self.dtype)])
            self.keys = np.concatenate([self.keys, keys[new]])
            order = np.argsort(self.keys, kind="stable")
            self.keys = self.keys[order]
            self.starts = np.concatenate([self.starts, offsets])[order]
            self.lengths = np.concatenate([self.lengths, lengths])[order]
            at = np.searchsorted(self.keys, keys)
        return self.starts[at][codes], self.lengths[at][codes]


class KeyIndex:
    """Finds the position of 64-bit keys in a fixed list of distinct keys, in a few steps each.

    Tables of slots by hash: a key that finds its slot taken goes to the next
    table, so an empty slot on the way proves that a key is not in the list.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys.astype(np.int64), -1)
        self.shift = np.uint64(64 - max(8, int(len(keys)).bit_length() + 3))
        self.tables: list[tuple[np.uint64, np.ndarray]] = []
        left = np.arange(len(keys), dtype=np.int32)
        while len(left):
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * 0x632BE59BD9B4E019 * len(self.tables) & (1 << 64) - 1)
            table = np.full(1 << (64 - int(self.shift)), -1, np.int32)
            slots = self._slots(self.keys[left], factor)
            table[slots] = left
            self.tables.append((factor, table))
            left = left[table[slots] != left]

    def _slots(self, keys: np.ndarray, factor: np.uint64) -> np.ndarray:
        return ((keys.view(np.uint64) * factor) >> self.shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's position, or -1."""
        if not self.tables:
            return np.full(len(keys), -1, np.int32)
        factor, table = self.tables[0]
        at = table[self._slots(keys, factor)]
        rows = np.flatnonzero((self.keys[at] != keys) & (at >= 0))
        at[self.keys[at] != keys] = -1
        for factor, table in self.tables[1:]:
            if not len(rows):
                break
            own = keys[rows]
            next_at = table[self._slots(own, factor)]
            hit = (self.keys[next_at] == own) & (next_at >= 0)
            at[rows[hit]] = next_at[hit]
            rows = rows[~hit & (next_at >= 0)]
        return at
