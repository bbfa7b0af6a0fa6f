"""Language identification by unigrams summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word has many ways to be cut into pieces; its probability in a language is
the sum over all of them, which a forward pass over the word's bytes gives.
The pieces' probabilities are learned by expectation-maximisation: the same
pass, run forwards and backwards, tells how often each piece is expected in
words of known language. A text's score adds up its words.

Words are lower-cased (A-Z) and begin with a space, as vocabulary pieces do.
Words of any length are scored whole. Only for learning are words of over
``WORD_BYTES`` bytes taken in parts of that length.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.automaton import TokenEnds
from orderflow.llm.columns import keep_columns
from orderflow.llm.loaded import held_alone
from orderflow.llm.spans import LOWER, SpanMemo, distinct, gather, hash_spans, slices, text_bytes, word_spans

WORD_BYTES = 32  # with at least 1e-8 for a byte, probabilities of such parts stay within a double
POSITIONS = 1 << 18  # places in long words whose pieces are looked up at a time
TEXT_BYTES = 2 << 20
ROUNDS = 4
FLOOR = 0.01  # added to every piece's expected count
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")


@held_alone
def vocabulary(path: str) -> TokenEnds:
    """The pieces of a file with lines of base64 token and rank."""
    with open(path, "rb") as f:
        pieces = [base64.b64decode(line.split()[0]) for line in f if line.strip()]
    return TokenEnds(pieces, 256)


def spaced_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words in lower case with a space before each, end to end, and their offsets."""
    flat, offsets = gather(np.append(data, np.uint8(32)), starts - 1, ends - starts + 1)
    flat = LOWER[flat]
    flat[offsets[:-1]] = 32
    return flat, offsets


def word_parts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of words' parts of up to ``WORD_BYTES`` bytes, and the number of parts of each word."""
    parts = -(-np.diff(offsets) // WORD_BYTES)
    before = np.cumsum(parts) - parts
    cuts = np.repeat(offsets[:-1], parts) + WORD_BYTES * (np.arange(parts.sum()) - np.repeat(before, parts))
    return np.append(cuts, offsets[-1]), parts


def log_totals_of_long(pieces: TokenEnds, log_p: np.ndarray, flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Log of the summed probability of each word, by language, for words of any length.

    All words advance together. Sums are kept as logarithms, so they cannot vanish.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = offsets[:-1][order], lengths[order]
    sums = np.zeros((len(flat) + len(lengths), log_p.shape[1]))  # one place more for each word: its empty prefix
    base = starts + order  # where a word's sums begin
    done = 0
    while done < lengths[0]:
        alive = int(np.searchsorted(-lengths, -done, "left"))
        width = min(max(1, POSITIONS // alive), int(lengths[0]) - done)
        end, word = (x.ravel() for x in np.meshgrid(np.arange(done + 1, done + width + 1), np.arange(alive), indexing="ij"))
        inside = end <= lengths[word]
        end, word = end[inside], word[inside]
        found = [(rows[end[rows] >= size], tokens[end[rows] >= size], size)
                 for size, rows, tokens in pieces.ending_at(flat, starts[word] + end, done + width)]
        rows, tokens = (np.concatenate([x[k] for x in found]) for k in (0, 1))
        sizes = np.repeat([x[2] for x in found], [len(x[0]) for x in found])
        by_place = np.argsort(rows, kind="stable")
        rows, tokens, sizes = rows[by_place], tokens[by_place], sizes[by_place]
        to = base[word[rows]] + end[rows]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        steps = np.searchsorted(end[rows], np.arange(done + 1, done + width + 2)).tolist()
        groups = np.searchsorted(first, steps).tolist()
        for a, b, i, j in zip(steps, steps[1:], groups, groups[1:]):
            ways = sums[to[a:b] - sizes[a:b]] + log_p[tokens[a:b]]
            sums[to[first[i:j]]] = np.logaddexp.reduceat(ways, first[i:j] - a, axis=0)
        done += width
    out = np.empty((len(lengths), log_p.shape[1]))
    out[order] = sums[base + lengths]
    return out


class Lattice:
    """All pieces inside a block of parts, by where they end and how long they are."""

    def __init__(self, pieces: TokenEnds, flat: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order]
        starts = offsets[:-1][self.order]
        self.arcs = []
        for end in range(1, int(self.lengths[0]) + 1):
            alive = int(np.searchsorted(-self.lengths, -end, "right"))
            found = pieces.ending_at(flat, starts[:alive] + end, end)
            self.arcs += [(end, size, rows, tokens) for size, rows, tokens in found]

    def forward(self, p: np.ndarray) -> np.ndarray:
        """Summed probability of every prefix of every part, by language."""
        a = np.zeros((int(self.lengths[0]) + 1, len(self.lengths), p.shape[1]))
        a[0] = 1
        for end, size, rows, tokens in self.arcs:
            a[end, rows] += a[end - size, rows] * p[tokens]
        return a

    def log_totals(self, p: np.ndarray) -> np.ndarray:
        out = np.empty((len(self.lengths), p.shape[1]))
        out[self.order] = np.log(self.forward(p)[self.lengths, np.arange(len(self.lengths))])
        return out

    def expected(self, p: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Expected number of each piece, for parts that occur ``weights`` times in each language."""
        a, rows = self.forward(p), np.arange(len(self.lengths))
        b = np.zeros_like(a)
        b[self.lengths, rows] = weights[self.order] / a[self.lengths, rows]
        counts = np.zeros_like(p)
        for end, size, rows, tokens in reversed(self.arcs):
            flow = b[end, rows] * p[tokens]
            b[end - size, rows] += flow
            flow *= a[end - size, rows]
            for k in range(p.shape[1]):
                counts[:, k] += np.bincount(tokens, flow[:, k], len(counts))
        return counts


def _blocks(pieces: TokenEnds, flat: np.ndarray, offsets: np.ndarray, size: int = 1 << 14) -> Iterator[Lattice]:
    for at in range(0, len(offsets) - 1, size):
        yield Lattice(pieces, flat, offsets[at : at + size + 1])


@dataclass
class LanguageModel:
    """Piece probabilities, one column for each language."""

    languages: list[str]
    vocabulary_path: str
    probabilities: np.ndarray


def learn(texts: pa.Array, languages: list[str], vocabulary_path: str) -> LanguageModel:
    """Learn piece probabilities from texts of known language."""
    names = sorted(set(languages))
    pieces = vocabulary(vocabulary_path)
    data, offsets = text_bytes(texts)
    starts, ends, rows = word_spans(data, offsets)
    codes, first = distinct(hash_spans(data, starts, ends, lower=True))
    of_text = np.searchsorted(names, np.array(languages, dtype=str))
    counts = np.zeros((len(first), len(names)))
    np.add.at(counts, (codes, np.repeat(of_text, np.diff(rows))), 1)
    flat, words = spaced_words(data, starts[first], ends[first])
    cuts, parts = word_parts(words)
    weights = np.repeat(counts, parts, axis=0)
    lattices = list(_blocks(pieces, flat, cuts))
    size = int(pieces.whole.max()) + 1
    p = np.full((size, len(names)), 1 / size)
    for _ in range(ROUNDS):
        found = np.full_like(p, FLOOR)
        at = 0
        for lattice in lattices:
            found += lattice.expected(p, weights[at : at + len(lattice.lengths)])
            at += len(lattice.lengths)
        p = found / found.sum(0)
    return LanguageModel(names, vocabulary_path, p)


class Scorer:
    """Scores columns of text; keeps the scores of words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.memo = SpanMemo(self._words, np.float64, most=1_000_000)

    def _words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pieces, p = vocabulary(self.model.vocabulary_path), self.model.probabilities
        out = np.empty((len(starts), p.shape[1]))
        long = ends - starts >= WORD_BYTES
        if not long.all():
            short = _blocks(pieces, *spaced_words(data, starts[~long], ends[~long]))
            out[~long] = np.concatenate([x.log_totals(p) for x in short])
        if long.any():
            out[long] = log_totals_of_long(pieces, np.log(p), *spaced_words(data, starts[long], ends[long]))
        return out.ravel(), np.full(len(starts), p.shape[1])

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Most likely language of each text and its probability; ``und`` and 0 for texts without a letter."""
        data, offsets = text_bytes(column)
        starts, ends, rows = word_spans(data, offsets)
        k = len(self.model.languages)
        if not k:  # nothing was learned
            return [UNKNOWN] * len(column), np.zeros(len(column))
        scores = np.zeros((len(column), k))
        if len(starts):
            at, _ = self.memo.lookup(data, starts, ends, hash_spans(data, starts, ends, lower=True))
            for i in range(k):
                sums = np.concatenate([[0], np.cumsum(self.memo.flat[at + i])])
                scores[:, i] = sums[rows[1:]] - sums[rows[:-1]]
        shares = np.exp(scores - scores.max(1, keepdims=True))
        shares /= shares.sum(1, keepdims=True)
        best = shares.argmax(1)
        letters = np.concatenate([[0], np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122))])
        named = letters[offsets[1:]] > letters[offsets[:-1]]
        for row in np.flatnonzero(~named):  # no letter of A-Z: look for others
            named[row] = bool(LETTER.search(column[int(row)].as_py() or ""))
        return [self.model.languages[b] if n else UNKNOWN for b, n in zip(best, named)], np.where(
            named, shares.max(1), 0.0
        )


def labelled_sample(docs: DataFrame, per_language: int) -> tuple[pa.Array, list[str]]:
    """Up to ``per_language`` texts for each language: those that come first by a hash of their id."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    kept = docs.filter("lang is not null and text is not null").select("doc_id", "lang")
    kept = kept.select("doc_id", "lang", rank.alias("rank")).filter(F.col("rank") <= per_language)
    table = docs.select("doc_id", "text").join(F.broadcast(kept.select("doc_id", "lang")), "doc_id").toArrow()
    return table.column("text").combine_chunks(), table.column("lang").to_pylist()


def identify(docs: DataFrame, model: LanguageModel, columns: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to ``columns`` (default: all) of documents with a ``text``."""
    columns = columns or docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)  # vocabulary size times languages

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in slices(batches, "text", TEXT_BYTES):
            names, scores = scorer.predict(batch.column("text"))
            own = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(names, pa.string()), pa.array(scores)], names=[*columns, "lang_pred", "lang_score"]
            )

    source = docs.select(*dict.fromkeys([*columns, "text"]))
    schema = source.select(*columns).schema.add("lang_pred", "string").add("lang_score", "double")
    return source.mapInArrow(predict, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The documents whose language the model can tell with a probability of ``least`` or more.

    A model that learned no language, as from documents without labels, keeps every text that has a letter.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))

    @keep_columns
    def run(own: DataFrame) -> DataFrame:
        known = (F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= least)
        return identify(own, model).filter(known).drop("lang_pred", "lang_score")

    return run(docs)
