"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding has a property that avoids replaying the merges: for every
prefix of a word there is exactly one token that can come last, and dropping
it leaves the encoding of the shorter prefix. So each prefix stores only its
last token. Candidates are the tokens that end where the prefix ends; an
automaton over reversed tokens finds them. A candidate is right if the merges
would never have joined it, or parts of it, with the last token before it.
Following the stored tokens from the end back gives the ids.

All distinct words of a batch advance together, one position at a time, as
numpy arrays. Very long words are few, so each goes alone: the tokens that end
in a stretch of it are found at once, and known pairs are not tested again. Words repeat so often that most are found in the worker's memo.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderflow.llm.automaton import TokenEnds
from orderflow.llm.loaded import held_alone
from orderflow.llm.spans import KeyIndex, SpanMemo, gather, hash_spans, slices, span_strings, text_bytes, word_spans

NEVER = np.iinfo(np.int64).max
TEXT_BYTES = 2 << 20  # text encoded at a time
LONG = 256  # symbols of a word that no longer advances with the others
STRETCH = 1 << 16  # symbols of a long word whose tokens are found at a time


class PrefixEncoder:
    """Encodes and decodes as the tokenizer file says, for byte-pair files that drop white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model["type"] != "BPE" or model["ignore_merges"] or spec["decoder"] or spec["post_processor"]:
            raise ValueError("expected a byte-pair model without a decoder or post-processor")
        library = Tokenizer.from_file(path)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(re.search(r"\s", t) for t in self.special):
            raise ValueError("added tokens with white space would span words")
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self._read_merges(model)
        self._build_automaton()
        self._find_reachable()
        self._read_strings(model["vocab"])
        pairs = {key: rank for rank, key in enumerate(self.pairs.keys[:-1].tolist())}
        self.plain = pairs, self.rank.tolist(), self.left.tolist(), self.right.tolist()
        self.apart = lru_cache(maxsize=1 << 18)(self._apart)
        self.memo = SpanMemo(lambda *spans: self.encode_words(span_strings(*spans)))

    # -- vocabulary -------------------------------------------------------------------------

    def _read_merges(self, model: dict) -> None:
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        n = max(vocab.values()) + 1
        self.size = n
        self.left, self.right = np.full(n, -1), np.full(n, -1)
        self.rank = np.full(n, -1)  # -1: a single symbol, there from the start
        keys = np.empty(len(model["merges"]), np.int64)
        for rank, (a, b) in enumerate(model["merges"]):
            a, b, whole = vocab[a], vocab[b], vocab[a + b]
            self.left[whole], self.right[whole], self.rank[whole] = a, b, rank
            keys[rank] = a * n + b
        if (self.rank >= 0).sum() != len(keys) or (self.rank[self.left] >= self.rank)[self.rank >= 0].any():
            raise ValueError("merges must each make a token of their own from earlier ones")
        self.pairs = KeyIndex(keys)  # a pair's position is its rank
        # single symbols by character, as they stand inside a word and at its end
        self.inner, self.final = np.full(0x180, -1), np.full(0x180, -1)
        for token, i in vocab.items():
            if self.rank[i] < 0:
                if len(token) == 1:
                    self.inner[ord(token)] = i
                elif token.endswith(suffix) and len(token) == 1 + len(suffix):
                    self.final[ord(token[0])] = i
        if not suffix:
            self.final = self.inner

    def _symbols(self, token: int) -> list[int]:
        if self.rank[token] < 0:
            return [token]
        return self._symbols(self.left[token]) + self._symbols(self.right[token])

    def _build_automaton(self) -> None:
        symbols = [self._symbols(token) for token in range(self.size)]
        self.length = np.array([len(x) for x in symbols])
        self.automaton = TokenEnds(symbols, self.size)

    def _find_reachable(self) -> None:
        """Tokens that the merges really make from their own symbols."""
        merged = np.flatnonzero(self.rank >= 0)
        apart = np.ones(self.size, bool)
        apart[merged] = self.compatible(self.left[merged], self.right[merged], self.rank[merged])
        for token in merged[np.argsort(self.rank[merged])]:
            apart[token] &= apart[self.left[token]] and apart[self.right[token]]
        self.reachable = apart

    def _read_strings(self, vocab: dict[str, int]) -> None:
        strings = [b""] * (max(self.size, *self.special.values(), 0) + 1 if self.special else self.size)
        for token, i in [*vocab.items(), *self.special.items()]:
            strings[i] = token.encode() + b" "
        self.string_lengths = np.array([len(s) for s in strings])
        self.string_starts = np.cumsum(self.string_lengths) - self.string_lengths
        self.strings = np.frombuffer(b"".join(strings), np.uint8)

    # -- encoding ---------------------------------------------------------------------------

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` stay apart when they stand side by side.

        Walks back in time along the border: the part made last is split, and
        two parts that once stood side by side must not have had a merge that
        came before either was used up. ``before`` looks only at earlier merges.
        """
        fine = np.ones(len(a), bool)
        rows = np.arange(len(a))
        a, b = a.copy(), b.copy()
        until_a = np.broadcast_to(before, len(a)).copy()
        until_b = until_a - 1 if before is not NEVER else until_a.copy()
        while len(rows):
            keys = a * self.size + b
            rank = self.pairs.find(keys)
            joined = (rank >= 0) & (rank < until_a) & (rank <= until_b)
            fine[rows[joined]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            on = ~joined & ((rank_a >= 0) | (rank_b >= 0))
            rows, a, b, until_a, until_b, rank_a, rank_b = (
                x[on] for x in (rows, a, b, until_a, until_b, rank_a, rank_b)
            )
            later = rank_a > rank_b
            until_a = np.where(later, rank_a, until_a)
            until_b = np.where(later, until_b, rank_b)
            a, b = np.where(later, self.right[a], a), np.where(later, b, self.left[b])
        return fine

    def _apart(self, a: int, b: int) -> bool:
        """``compatible`` for one pair, without the cost of arrays."""
        pairs, ranks, left, right = self.plain
        until_a = until_b = NEVER
        while True:
            joined = pairs.get(a * self.size + b)
            if joined is not None and joined < until_a and joined <= until_b:
                return False
            made_a, made_b = ranks[a], ranks[b]
            if made_a > made_b:
                until_a, a = made_a, right[a]
            elif made_b >= 0:
                until_b, b = made_b, left[b]
            else:
                return True

    def _fill_long(self, last: np.ndarray, symbols: np.ndarray) -> None:
        """Write the last token of every prefix of one word to ``last``."""
        known: list[int] = []
        apart = self.apart
        for at in range(0, len(symbols), STRETCH):
            ends = np.arange(at + 1, min(at + STRETCH, len(symbols)) + 1)
            found = list(self.automaton.ending_at(symbols, ends, int(ends[-1])))
            rows, tokens = (np.concatenate([x[k] for x in found]) for k in (1, 2))
            begins = ends[rows] - self.length[tokens]
            right = self.reachable[tokens] & (begins >= 0)
            order = np.flatnonzero(right)[np.argsort(rows[right], kind="stable")]
            for end, begin, token in zip(ends[rows[order]].tolist(), begins[order].tolist(), tokens[order].tolist()):
                if len(known) < end and (not begin or apart(known[begin - 1], token)):
                    known.append(token)
        last[:] = known

    def encode_symbols(self, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given as runs of symbols: end to end, and the number for each word."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = offsets[:-1][order], lengths[order]
        last = np.full(len(symbols) + 1, -1, np.int64)  # by the position where a prefix ends
        long = int(np.searchsorted(-lengths, -LONG))
        for start, size in zip(starts[:long].tolist(), lengths[:long].tolist()):
            self._fill_long(last[start : start + size], symbols[start : start + size])
        for end in range(1, int(lengths[long]) + 1 if long < len(lengths) else 0):
            alive = int(np.searchsorted(-lengths, -end, "right"))
            found = list(self.automaton.ending_at(symbols, starts[long:alive] + end, end))
            words, tokens = (np.concatenate([x[k] for x in found]) for k in (1, 2))
            words = words + long
            right = self.reachable[tokens]
            words, tokens = words[right], tokens[right]
            begin = end - self.length[tokens]
            right = begin == 0
            inside = np.flatnonzero(~right)
            before = last[starts[words[inside]] + begin[inside] - 1]
            right[inside] = self.compatible(before, tokens[inside])
            last[starts[words[right]] + end - 1] = tokens[right]
        counts, at = np.zeros(len(lengths), np.int64), lengths.copy()
        steps = []
        rows = np.flatnonzero(at)
        while len(rows):
            token = last[starts[rows] + at[rows] - 1]
            steps.append((rows, token))
            counts[rows] += 1
            at[rows] -= self.length[token]
            rows = rows[at[rows] > 0]
        by_word = np.empty(len(counts), np.int64)
        by_word[order] = counts
        ends = np.cumsum(by_word)[order]
        ids = np.empty(int(counts.sum()), np.int64)
        for back, (rows, token) in enumerate(steps, 1):
            ids[ends[rows] - back] = token
        return ids, by_word

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words free of ASCII white space: end to end, and the number for each word."""
        line = " ".join(words)
        if len(line.split()) == len(words) and not self.special_pattern.search(line):
            pieces, counts = self._split_line(line, len(words))
            fixed = {}
        else:
            pieces, counts, fixed = self._split_each(words)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        chars = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        symbols = self.inner[chars]
        ends = offsets[1:][lengths > 0] - 1
        symbols[ends] = self.final[chars[ends]]
        ids, by_piece = self.encode_symbols(symbols, offsets)
        if fixed:
            where = np.array(list(fixed))
            ids = np.insert(ids, (np.cumsum(by_piece) - by_piece)[where], list(fixed.values()))
            by_piece[where] = 1
        sums = np.concatenate([[0], np.cumsum(by_piece)])
        edges = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(sums[edges])

    def _split_line(self, line: str, n: int) -> tuple[list[str], np.ndarray]:
        """Pieces of words joined by single spaces, and the number for each word."""
        line = self.normalize(line)
        found = self.split(line)
        spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), "<u4") == 32)
        begins = np.fromiter((span[0] for _, span in found), np.int64, len(found))
        return [p for p, _ in found], np.bincount(np.searchsorted(spaces, begins), minlength=n)

    def _split_each(self, words: list[str]) -> tuple[list[str], np.ndarray, dict[int, int]]:
        """The same for words with added tokens or wide white space inside; also the added tokens by piece."""
        pieces: list[str] = []
        counts = np.zeros(len(words), np.int64)
        fixed: dict[int, int] = {}
        for i, word in enumerate(words):
            before, rest = len(pieces), 0
            for m in self.special_pattern.finditer(word):
                pieces += [p for p, _ in self.split(self.normalize(word[rest : m.start()]))]
                fixed[len(pieces)] = self.special[m[0]]
                pieces.append("")
                rest = m.end()
            pieces += [p for p, _ in self.split(self.normalize(word[rest:]))]
            counts[i] = len(pieces) - before
        return pieces, counts, fixed

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a column of texts end to end, and each row's offsets; null reads as empty."""
        data, offsets = text_bytes(column)
        starts, ends, rows = word_spans(data, offsets)
        at, lengths = self.memo.lookup(data, starts, ends, hash_spans(data, starts, ends))
        flat, by_word = gather(self.memo.flat, at, lengths)
        return flat, by_word[rows]

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' strings parted by single spaces, as a file without a decoder asks, in UTF-8."""
        return gather(self.strings, self.string_starts[ids], self.string_lengths[ids])[0].tobytes()[:-1]


@held_alone
def prefix_encoder(path: str) -> PrefixEncoder:
    """One encoder for each worker process."""
    return PrefixEncoder(path)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text; a null text has no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            ids, rows = prefix_encoder(tokenizer_path).encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])

    return docs.select(_id(docs), "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every whole text, decode the ids again, and give digests of both.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8. Nothing but the digests
    leaves the tasks. A null text counts as empty.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            encoder = prefix_encoder(tokenizer_path)
            flat, rows = encoder.encode(batch.column("text"))
            flat = flat.astype("<u4", copy=False)
            runs = [flat[a:b] for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(rows)),
                pa.array([hashlib.sha256(r).hexdigest() for r in runs], pa.string()),
                pa.array([hashlib.sha256(encoder.decode(r)).hexdigest() for r in runs], pa.string()),
            ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(_id(docs), "text").mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def _id(docs: DataFrame):
    return docs["doc_id"].cast("bigint").alias("doc_id")
