"""Log-probability of texts by prediction by partial matching, beside a word-count baseline.

The model is a trie of byte contexts with the counts of the bytes that follow
them. A byte is predicted from the longest known context; what that context
has never seen gets its escape share (half a count from each follower it knows),
dealt by the next shorter context with the known followers excluded.
Probabilities over all 256 bytes add up to one in every context.

Texts are read as their words, lower-cased (A-Z), with single spaces between
and an end mark; both scores are log10 probabilities of that sequence.

Counts cover every training text, and the model grows with them. Contexts that
make up at least one in ``CONTEXTS`` of all positions form the top of the trie:
at most that many of each length exist, so it can be sent to every executor.
All rarer contexts, of every length, stay in a distributed table, as word counts
do, and each block of texts asks for those that it holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.spans import LOWER, SPACE, KeyIndex, distinct, gather, hash_spans, slices, text_bytes, word_spans

ORDER = 5  # bytes of context at most
CONTEXTS = 1 << 17
END = 255  # never a byte of UTF-8
TEXT_BYTES = 1 << 20
GATHERED = 2_000_000  # distinct keys that a task holds before it passes them on
LOOSE = 500_000  # keys that may wait before they join those
COUNT_BITS = 48  # room for a count below the byte that it belongs to
PIECE = 1 << 16  # positions scored at a time; their numbers fit beside a packed context and byte in 64 bits


def byte_stream(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as their words with spaces between and ``ORDER`` end marks around, in one array.

    Also returns the positions to predict (all but the surplus end marks) and
    for each text the number of them before it.
    """
    words = np.diff(rows)
    lengths = np.insert(ends - starts, rows[:-1][words == 0], 0)  # a text without words is its end mark alone
    final = np.cumsum(np.maximum(words, 1)) - 1
    gaps = np.ones(len(lengths), np.int64)
    gaps[final] = ORDER
    marks = np.cumsum(lengths + gaps) - gaps + ORDER
    closing = marks[final]
    wanted = np.ones(ORDER + int((lengths + gaps).sum()), bool)
    wanted[:ORDER] = False
    for k in range(1, ORDER):
        wanted[closing + k] = False
    letters = wanted.copy()
    letters[marks] = False
    stream = np.full(len(wanted), END, np.uint8)
    stream[marks] = 32
    stream[closing] = END
    stream[letters] = LOWER[data[~SPACE[data]]]
    wanted = np.flatnonzero(wanted)
    return stream, wanted, np.concatenate([[0], np.searchsorted(wanted, closing, "right")])


def grams(stream: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Each position's context and byte, packed into one number with the byte lowest."""
    two = stream[1:] | stream[:-1].astype(np.uint16) << np.uint16(8)
    four = two[2:] | two[:-2].astype(np.uint32) << np.uint32(16)
    six = four[2:] | two[:-4].astype(np.int64) << 32
    return six[wanted - ORDER]


def _add_up(keys: Sequence[np.ndarray], counts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")  # merges the runs, which are in order already
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def count_training(docs: DataFrame) -> DataFrame:
    """Counts over all texts: ``kind`` 0 words by hash, 1 contexts with their next byte, 2 texts."""

    def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts)],
            names=["kind", "key", "n"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, loose = [], 0  # arrays of keys and of their counts; the first holds each key once
        for batch in slices(batches, "text", TEXT_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, upto = word_spans(data, offsets)
            hashes = hash_spans(data, starts, ends, lower=True)
            codes, first = distinct(hashes)
            yield rows(0, hashes[first], np.bincount(codes, minlength=len(first)))
            yield rows(2, np.zeros(1, np.int64), np.array([batch.num_rows]))
            stream, wanted, _ = byte_stream(data, starts, ends, upto)
            keys = np.sort(grams(stream, wanted))
            edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            seen.append((keys[edges[:-1]], np.diff(edges)))
            loose += len(edges) - 1
            if loose > LOOSE:
                seen, loose = [_add_up(*zip(*seen))], 0
                if len(seen[0][0]) > GATHERED:
                    yield rows(1, *seen.pop())
        if seen:
            yield rows(1, *_add_up(*zip(*seen)))

    found = docs.select("text").mapInArrow(count, "kind int, key bigint, n bigint")
    return found.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def frequent_contexts(counts: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each context length the packed contexts with next byte, and their counts, of the contexts kept."""
    full = counts.filter("kind = 1").select("key", "n")
    least = (full.agg(F.sum("n")).first()[0] or 0) / CONTEXTS
    parts = None
    for order in range(ORDER + 1):
        own = full
        if order < ORDER:
            mask = (1 << 8 * (order + 1)) - 1
            own = full.groupBy(F.col("key").bitwiseAND(F.lit(mask)).alias("key")).agg(F.sum("n").alias("n"))
        # a context has at most 256 bytes behind it, so they can travel in one row
        own = own.groupBy(F.shiftright("key", 8).alias("context")).agg(
            F.sum("n").alias("total"), F.collect_list(F.struct("key", "n")).alias("next")
        ).filter(F.col("total") >= least).select(F.lit(order).alias("length"), F.inline("next"))
        parts = own if parts is None else parts.union(own)
    table = parts.toArrow()  # at most 256 rows for each of CONTEXTS contexts of each length
    length, key, n = (table.column(c).to_numpy() for c in ("length", "key", "n"))
    return [(key[length == k], n[length == k]) for k in range(ORDER + 1)]


def asked_counts(counts: DataFrame) -> DataFrame:
    """What blocks can ask for: ``kind`` 0 a word with its count, else a context of that length.

    A context comes in one row with all bytes after it, in order, each packed above its count.
    """
    full = counts.filter("kind = 1").select("key", "n")
    parts = None
    for length in range(1, ORDER + 1):
        own = full
        if length < ORDER:
            mask = (1 << 8 * (length + 1)) - 1
            own = own.groupBy(F.col("key").bitwiseAND(F.lit(mask)).alias("key")).agg(F.sum("n").alias("n"))
        own = own.select(F.lit(length).alias("kind"), F.shiftright("key", 8).alias("asked"), "key", "n")
        parts = own if parts is None else parts.union(own)
    follower = F.shiftleft(F.col("key").bitwiseAND(F.lit(255)), COUNT_BITS) + F.col("n")
    contexts = parts.groupBy("asked", "kind").agg(F.sort_array(F.collect_list(follower)).alias("next"))  # 256 at most
    words = counts.filter("kind = 0").select("kind", F.col("key").alias("asked"), F.array("n").alias("next"))
    return words.unionByName(contexts)


def unpack_answers(answers: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """The answers of one kind as ascending keys, each once, and their counts."""
    own = answers.filter(pc.equal(answers.column("kind"), kind))
    packed = own.column("next").combine_chunks()
    asked, first = np.unique(own.column("asked").to_numpy(), return_index=True)
    lengths = pc.list_value_length(packed).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    values, _ = gather(packed.flatten().to_numpy(), starts[first], lengths[first])
    if not kind:
        return asked, values
    return np.repeat(asked << 8, lengths[first]) | values >> COUNT_BITS, values & (1 << COUNT_BITS) - 1


class ContextTrie:
    """Probability of each next byte after the longest known context."""

    def __init__(self, contexts: list[tuple[np.ndarray, np.ndarray]]):
        used = np.unique(contexts[0][0] & 255)
        self.code = np.full(256, len(used), np.int64)  # bytes never seen share the last code
        self.code[used] = np.arange(len(used))
        width = len(used) + 1
        known = {0: (np.zeros(1, np.int64), np.zeros(1, np.int64))}  # by length: packed contexts, their nodes
        tables, nodes = [], 1
        for length, (keys, counts) in enumerate(contexts):
            packed, rows = np.unique(keys >> 8, return_inverse=True)
            if length:
                known[length] = packed, nodes + np.arange(len(packed))
                nodes += len(packed)
            if not len(packed):
                if not length:
                    tables.append(np.full((1, width), 1 / 256))
                continue
            n = np.zeros((len(packed), width))
            n[rows, self.code[keys & 255]] = counts
            kinds = (n > 0).sum(1, keepdims=True)
            total = 2 * n.sum(1, keepdims=True)
            if length:
                shorter = self._node(known, length - 1, packed & ((1 << 8 * (length - 1)) - 1))
                lower = np.concatenate(tables)[shorter]
                excluded = (lower * (n > 0)).sum(1, keepdims=True)
                rest = kinds / total * lower / np.maximum(1 - excluded, 1e-12)
            else:
                rest = np.broadcast_to(kinds / total / (256 - kinds), n.shape)
            tables.append(np.where(n > 0, (2 * n - 1) / total, rest))
        self.log = np.log10(np.concatenate(tables)).astype(np.float32).ravel()
        self.width = width
        inner = sum(len(known[k][0]) for k in known if k < ORDER)
        self.child = np.full((inner, width), -1, np.int32)
        for length in range(1, ORDER + 1):
            if length in known:
                packed, own = known[length]
                parent = self._node(known, length - 1, packed & ((1 << 8 * (length - 1)) - 1))
                self.child[parent, self.code[packed >> 8 * (length - 1)]] = own
        self.child = self.child.ravel()
        self.packed = [known[k][0] if k in known else np.zeros(0, np.int64) for k in range(ORDER + 1)]  # by length
        self.whole = self.packed[ORDER]

    @staticmethod
    def _node(known: dict, length: int, packed: np.ndarray) -> np.ndarray:
        keys, nodes = known[length]
        return nodes[np.searchsorted(keys, packed)]

    def descend(self, contexts: np.ndarray, length: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
        """The node of the longest known context of each packed one of ``length``, and which of them are known whole."""
        node = self.child[self.code[contexts & 255]].astype(np.int64)
        deeper = np.flatnonzero(node >= 0)
        node = np.maximum(node, 0)
        for k in range(1, length):
            step = self.child[node[deeper] * self.width + self.code[contexts[deeper] >> 8 * k & 255]]
            on = step >= 0
            deeper = deeper[on]
            node[deeper] = step[on]
        return node, deeper

    def scores(self, keys: np.ndarray, rare: Sequence[RareContexts] = ()) -> np.ndarray:
        """log10 probability of each packed context's next byte; equal ones are looked up once."""
        out = np.empty(len(keys))
        for at in range(0, len(keys), PIECE):
            piece = keys[at : at + PIECE].astype(np.uint64)
            piece = np.sort(piece << np.uint64(16) | np.arange(len(piece), dtype=np.uint64))
            own, places = (piece >> np.uint64(16)).astype(np.int64), (piece & np.uint64(PIECE - 1)).astype(np.int64)
            new = np.diff(own, prepend=-1) != 0
            own = own[new]
            node, whole = self.descend(own >> 8)
            values = self.log[node * self.width + self.code[own & 255]].astype(float)
            if rare:
                left = np.ones(len(own), bool)
                left[whole] = False
                left = np.flatnonzero(left)
                longer = np.zeros(len(own))
                for level in reversed(rare):  # most bytes are known after the longest context and done at once
                    seen, value = level.find(own[left])
                    longer[left] += value
                    values[left[seen]] = 0
                    left = left[~seen]
                values += longer
            out[at + places] = values[np.cumsum(new) - 1]
        return out


class RareContexts:
    """Contexts of one length that are not in the trie; they escape to the next shorter one, there or in ``shorter``.

    ``keys`` are contexts with their next byte, ascending and each once.
    """

    def __init__(
        self, trie: ContextTrie, keys: np.ndarray, counts: np.ndarray,
        length: int = ORDER, shorter: RareContexts | None = None,
    ):
        self.mask = (1 << 8 * (length + 1)) - 1
        self.keys = keys
        first = np.diff(keys >> 8, prepend=-1) != 0
        self.contexts, rows = keys[first] >> 8, np.cumsum(first) - 1
        total, kinds = 2 * np.bincount(rows, counts), np.bincount(rows)
        node, _ = trie.descend(self.contexts, length)
        lower = trie.log[node[rows] * trie.width + trie.code[keys & 255]].astype(float)
        if shorter:  # it has seen every byte that a longer context has
            seen, value = shorter.find(keys)
            lower[seen] = value[seen]
        self.seen = np.log10((2 * counts - 1) / total[rows])
        self.escape = np.log10(kinds / total / np.maximum(1 - np.bincount(rows, 10.0**lower), 1e-6))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which bytes their contexts have seen, with log10 probabilities: of those bytes, else of an escape."""
        value = np.zeros(len(keys))
        if not len(self.keys) or not len(keys):
            return np.zeros(len(keys), bool), value
        keys = keys & self.mask
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        seen = self.keys[at] == keys
        value[seen] = self.seen[at[seen]]
        new = np.flatnonzero(~seen)
        context = np.minimum(np.searchsorted(self.contexts, keys[new] >> 8), len(self.contexts) - 1)
        known = self.contexts[context] == keys[new] >> 8
        value[new[known]] = self.escape[context[known]]
        return seen, value

    def refine(self, keys: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """log10 probabilities of packed contexts with next byte, given those by shorter contexts."""
        seen, value = self.find(keys)
        return np.where(seen, value, shorter + value)


def score_documents(docs: DataFrame, training: Column, blocks: int) -> DataFrame:
    """Score every text with counts of the texts for which ``training`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    that occur in training), ``train_tokens``, ``base_score`` and ``score``.
    A null text has no words. ``blocks`` should grow with the text, so that a
    block of several megabytes fits a task.
    """
    spark = docs.sparkSession
    counts = count_training(docs.filter(training)).checkpoint()
    totals = {r["kind"]: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("n").alias("v")).collect()}
    texts = totals[2]["n"] if 2 in totals else 0
    tokens = texts + (totals[0]["n"] if 0 in totals else 0)
    kinds = (totals[0]["v"] if 0 in totals else 0) + (texts > 0)
    floor = np.log10(tokens + 0.5 * (kinds + 1))
    name, contexts = uuid.uuid4().hex, spark.sparkContext.broadcast(frequent_contexts(counts))

    dealt = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text",
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"),
    ).repartition("block")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct words and rare contexts of each block; more than once only if a task holds very many."""
        known = [KeyIndex(packed) if len(packed) else None for packed in _trie(name, contexts).packed]

        def once(kind: int, of: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            if kind:  # contexts have 40 bits, so the block fits beside them
                both = np.sort(of << 40 | keys)
                both = both[np.diff(both, prepend=-1) != 0]
                return both >> 40, both & (1 << 40) - 1
            _, first = distinct(keys ^ of << 40)
            return of[first], keys[first]

        def rare(length: int, of: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            of, keys = once(length, of, keys & (1 << 8 * length) - 1)
            left = known[length].find(keys) < 0 if known[length] else slice(None)
            return of[left], keys[left]

        def rows(kind: int) -> Iterator[pa.RecordBatch]:
            of, keys = seen[kind].pop()
            while len(keys):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(of.astype(np.int32)), pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys)],
                    names=["block", "kind", "asked"],
                )
                if kind < 2:
                    break
                kind -= 1  # what a rare context ends with may be rare, too
                of, keys = rare(kind, of, keys)

        def gathered(kind: int) -> int:
            seen[kind] = [once(kind, *(np.concatenate(x) for x in zip(*seen[kind])))] if seen[kind] else []
            loose[kind] = 0
            return len(seen[kind][0][0]) if seen[kind] else 0

        seen, loose = {0: [], ORDER: []}, {0: 0, ORDER: 0}
        for batch in slices(batches, "text", TEXT_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, upto = word_spans(data, offsets)
            block = batch.column("block").to_numpy().astype(np.int64)
            stream, wanted, places = byte_stream(data, starts, ends, upto)
            hashes = hash_spans(data, starts, ends, lower=True).view(np.int64)
            found = {
                0: once(0, np.repeat(block, np.diff(upto)), hashes),
                ORDER: rare(ORDER, np.repeat(block, np.diff(places)), grams(stream, wanted) >> 8),
            }
            for kind, (of, keys) in found.items():
                seen[kind].append((of, keys))
                loose[kind] += len(keys)
                if loose[kind] > LOOSE and gathered(kind) > GATHERED:
                    yield from rows(kind)
        for kind in seen:
            if gathered(kind):
                yield from rows(kind)

    # all columns go in, so that both readers of the dealt texts share one shuffle
    asked = dealt.mapInArrow(ask, "block int, kind int, asked bigint")
    # the key of most values comes first, since Spark sorts by the first column's bits before it compares rows
    answers = asked.join(asked_counts(counts), ["asked", "kind"]).select("block", "kind", "asked", "next")

    def score(texts_: pa.Table, known: pa.Table) -> pa.Table:
        trie = _trie(name, contexts)
        rare = []
        for length in range(1, ORDER + 1):
            rare.append(RareContexts(trie, *unpack_answers(known, length), length, rare[-1] if rare else None))
        keys, n = unpack_answers(known, 0)
        logs = np.log10(n + 0.5)
        out = []
        for batch in slices(iter(texts_.to_batches()), "text", TEXT_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, upto = word_spans(data, offsets)
            hashes = hash_spans(data, starts, ends, lower=True).view(np.int64)
            at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
            hit = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
            value = np.where(hit, logs[at], np.log10(0.5)) if len(keys) else np.full(len(hashes), np.log10(0.5))
            base = np.diff(np.concatenate([[0], np.cumsum(value)])[upto])
            words = np.diff(upto)
            stream, wanted, places = byte_stream(data, starts, ends, upto)
            bits = np.concatenate([[0], np.cumsum(trie.scores(grams(stream, wanted), rare))])
            out.append(pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(words + 1),
                pa.array(np.diff(np.concatenate([[0], np.cumsum(hit)])[upto]) + int(texts > 0)),
                pa.array(np.full(len(words), tokens)),
                pa.array(base + np.log10(texts + 0.5) - (words + 1) * floor), pa.array(np.diff(bits[places])),
            ], names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]))
        return pa.Table.from_batches(out)

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score,
        "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )


_TRIES: dict[str, ContextTrie] = {}


def _trie(name: str, contexts) -> ContextTrie:
    """The trie of broadcast counts, built once for each worker process."""
    if name not in _TRIES:
        _TRIES.clear()
        _TRIES[name] = ContextTrie(contexts.value)
    return _TRIES[name]
