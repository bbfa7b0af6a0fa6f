"""Exact ids of merge-type sentence-piece models by a table over prefixes, and decoding.

These models join neighbouring pieces while their union is a piece, the best
scored first. What comes out has a property that makes replaying the merges
unnecessary: every prefix of a text ends with exactly one piece, and without it
the pieces of the shorter prefix remain. So a table keeps one last piece for each
prefix. An automaton over the vocabulary finds the pieces that end there; the
right one is the one that the merges would have left apart from the last piece
before it. Going back through the table gives the ids.

A text is cut between characters that stand side by side in no piece, such as a
letter and the space behind it, since no merge crosses there. Each distinct cut is
worked out once per worker. A cut may have any length: the work grows with it, not
with its square.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.loaded import held_alone
from orderflow.llm.spans import SpanMemo, gather, hash_spans, slices, span_strings, text_bytes

MARK = "▁"  # how pieces write a space
TEXT_BYTES = 4 << 20  # text encoded at a time
MEMO_IDS = 1 << 24  # ids that a worker remembers
NOTHING = np.zeros(0, np.int64)


def _one_mark_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one-mark-per-byte", _one_mark_per_byte)


class PieceTable:
    """Encodes and decodes as the sentencepiece library does with a merge-type model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        if model.normalize(" ﬁ  x ") != f"{MARK}{MARK}ﬁ{MARK}{MARK}x{MARK}":
            raise ValueError("expected a model that keeps texts as they are and puts a space before them")
        ids = range(model.get_piece_size())
        if any(map(model.is_unused, ids)):
            raise ValueError("models with unused pieces are not supported")
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(model.is_byte(int(i)) for i in self.bytes):
            raise ValueError("expected a model that writes unknown characters as bytes")
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        if any(c not in self.ids for p in self.ids for c in p):
            raise ValueError("expected every character of a piece to be a piece")
        self._rank([model.get_score(i) for i in ids])
        self._find_parts()
        self._find_neighbours()
        self._read_strings(model, special)
        self.apart = lru_cache(maxsize=1 << 20)(self._apart)
        self._forget()

    # -- vocabulary -------------------------------------------------------------------------

    def _rank(self, scores: list[float]) -> None:
        """Turn scores into ranks: 0 is joined first, equal scores share a rank."""
        order = {score: rank for rank, score in enumerate(sorted({scores[i] for i in self.ids.values()}, reverse=True))}
        self.rank = {p: order[scores[i]] for p, i in self.ids.items()}

    def replay(self, text: str) -> tuple[list[str], list[tuple[int, str, str]]]:
        """The pieces of a short text by doing all merges, and the merges as (rank, left, right)."""
        parts, merges = list(text), []
        while True:
            joins = [(self.rank[a + b], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank]
            if not joins:
                return parts, merges
            rank, at = min(joins)
            merges.append((rank, parts[at], parts[at + 1]))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _find_parts(self) -> None:
        """Find what each piece was joined from last; pieces that merges never make are left out."""
        self.parts: dict[str, tuple[str, str]] = {}
        self.replayed = set()  # pieces whose merges do not go up in rank: their neighbours are tested by replaying
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            found, merges = self.replay(piece)
            if len(found) > 1:
                continue
            self.automaton.add_word(piece, (piece, len(piece)))
            if merges:
                self.parts[piece] = merges[-1][1:]
                ranks = [m[0] for m in merges]
                if any(a > b or a == b and m[1:] != n[1:] for a, b, m, n in zip(ranks, ranks[1:], merges, merges[1:])):
                    self.replayed.add(piece)
        self.automaton.make_automaton()

    def _find_neighbours(self) -> None:
        """Mark the pairs of bytes that stand side by side in a piece, spaces written as such."""
        self.neighbours = np.zeros((256, 256), bool)
        for piece in self.ids:
            text = np.frombuffer(piece.replace(MARK, " ").encode(), np.uint8)
            self.neighbours[text[:-1], text[1:]] = True

    def _read_strings(self, model, special: set[int]) -> None:
        strings = [b"" if i in special else p.replace(MARK, " ").encode() for i, p in enumerate(self.pieces)]
        for value, i in enumerate(self.bytes):
            strings[i] = bytes([value])
        strings[model.unk_id()] = " ⁇ ".encode()
        self.leads = {i for p, i in self.ids.items() if p[0] == MARK}  # pieces that lose a space at a text's start
        self.string_lengths = np.array([len(s) for s in strings])
        self.string_starts = np.cumsum(self.string_lengths) - self.string_lengths
        self.strings = np.frombuffer(b"".join(strings), np.uint8)

    # -- encoding ---------------------------------------------------------------------------

    def _apart(self, a: str, b: str) -> bool:
        """Whether pieces ``a`` and ``b`` stay apart when they stand side by side.

        Goes back in time along the border: the part made last is taken apart
        again, and no two parts that once met may have had a merge that came
        before either of them was used up.
        """
        if a in self.replayed or b in self.replayed:
            return self.replay(a + b)[0] == [a, b]
        rank, parts = self.rank, self.parts
        until_a = until_b = len(rank)
        while True:
            joined = rank.get(a + b)
            if joined is not None and joined < until_a and joined <= until_b:
                return False
            made_a = rank[a] if a in parts else -1
            made_b = rank[b] if b in parts else -1
            if made_a > made_b:
                until_a, a = made_a, parts[a][1]
            elif made_b >= 0:
                until_b, b = made_b, parts[b][0]
            else:
                return True

    def encode_text(self, text: str) -> list[int]:
        """Ids of a text whose spaces are written as marks."""
        last: list[str | None] = [None] * (len(text) + 1)  # stays None behind a character that is no piece
        apart = self.apart
        for end, (piece, size) in self.automaton.iter(text):
            if last[end + 1] is None:
                before = last[end + 1 - size]
                if before is None or apart(before, piece):
                    last[end + 1] = piece
        found, at = [], len(text)
        while at:
            piece = last[at]
            if piece is None:
                found += self.bytes[list(text[at - 1].encode())].tolist()[::-1]
                at -= 1
            else:
                found.append(self.ids[piece])
                at -= len(piece)
        return found[::-1]

    def _encode_spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = [self.encode_text(t.replace(" ", MARK)) for t in span_strings(data, starts, ends)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum())), lengths

    def _forget(self) -> None:
        self.memo = SpanMemo(self._encode_spans)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a column of texts end to end, and each row's offsets; null reads as empty."""
        column = pc.replace_substring(pc.fill_null(column, ""), MARK, " ")
        led = pc.binary_join_element_wise("", column, " ")
        data, offsets = text_bytes(pc.if_else(pc.equal(column, ""), column, led))
        first = data & 0xC0 != 0x80  # where characters begin
        first[1:] &= ~self.neighbours[data[:-1], data[1:]]
        first[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        if len(self.memo.flat) > MEMO_IDS:
            self._forget()
        at, lengths = self.memo.lookup(data, starts, ends, hash_spans(data, starts, ends))
        flat, by_span = gather(self.memo.flat, at, lengths)
        return flat, by_span[np.searchsorted(starts, offsets)]

    # -- decoding ---------------------------------------------------------------------------

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for; bytes that form no character give one replacement mark each."""
        ids = ids[self.string_lengths[ids] > 0]
        text = gather(self.strings, self.string_starts[ids], self.string_lengths[ids])[0].tobytes()
        if len(ids) and int(ids[0]) in self.leads:
            text = text[1:]
        return text.decode("utf-8", "one-mark-per-byte")


@held_alone
def piece_table(path: str) -> PieceTable:
    """One table for each worker process."""
    return PieceTable(path)


def encode_documents(docs: DataFrame, model_path: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text; an empty or null text has no ids.

    With ``decoded``, also ``decoded``: the text that the ids stand for. Every
    row gives one row, also those that repeat or have no ``doc_id``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            table = piece_table(model_path)
            ids, rows = table.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids, pa.int32()))
            found = {"doc_id": batch.column("doc_id"), "ids": lists}
            if decoded:
                edges = rows.tolist()
                found["decoded"] = pa.array([table.decode(ids[a:b]) for a, b in zip(edges, edges[1:])], pa.string())
            yield pa.RecordBatch.from_pydict(found)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id bigint, ids array<int>" + ", decoded string" * decoded
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and the ``text`` that ``ids`` stand for; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.values.to_numpy() if x.is_valid else NOTHING for x in batch.column("ids")]
            texts = pa.array([piece_table(model_path).decode(x) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, text string")
