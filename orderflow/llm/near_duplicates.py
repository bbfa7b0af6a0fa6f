"""Near-duplicate documents by one-permutation MinHash, confirmed on whole shingle sets.

Words are lower-cased (A-Z). A text's set holds its distinct runs of a few
words; a shorter text is one run, and a text without words has the empty set
and no links. Two texts are linked if they share enough of their sets.

1. Texts with equal sets form a class, which one document stands for.
2. One hash function deals a set into bins and keeps each bin's lowest hash.
   Empty bins borrow from bins that a fixed random order names (optimal
   densification), so equal places stay comparable for short texts, too.
3. Bands of neighbouring bins are buckets. Texts at the least similarity share
   one with a chance of over 99.999 %.
4. Each text first proposes one link: to the member of its buckets that meets
   most others over all buckets, as an original does whose copies differ among
   themselves. So copies of one original cost one link each.
5. Every text carries marks: bits that its set's hashes flip. The bits in which
   two texts' marks differ never outnumber the runs that only one of them has, so
   most unlike texts are told apart without sending their texts. Links that marks
   do not refute are confirmed on the full sets, and components follow.
6. Then the marks of all members of a bucket that spans several components are
   compared with each other. In a bucket of more than ``BLOCK`` members, where
   many texts share a template but are not quite alike, each meets two blocks of
   the others, so that the work follows the texts, not the square of a group.
   Such texts are dealt into buckets again by fresh hashes, until ``QUIET`` rounds
   in a row confirm no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.columns import keep_columns
from orderflow.llm.components import components, join_components, stored
from orderflow.llm.spans import hash_spans, mix, slices, text_bytes, word_spans
from orderflow.session import new_run_folder

BANDS = 40
ROWS = 6  # bins in a band
BINS = 256
EMPTY = np.uint64((1 << 64) - 1)
TEXT_BYTES = 1 << 20
QUIET = 2  # rounds without a new link that end the search
BLOCK = 512  # members of a bucket that are all compared with each other
FEW_IDS = 1 << 20  # ids or links that may be sent to all executors


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every row's set in ascending order, end to end, and each row's offsets."""
    data, offsets = text_bytes(column)
    starts, ends, upto = word_spans(data, offsets)
    words = hash_spans(data, starts, ends, lower=True)
    counts = np.diff(upto)
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    edges = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(edges[-1]) + np.repeat(upto[:-1] - edges[:-1], runs)
    left = np.repeat(upto[1:], runs) - first  # words from here to the text's end
    words = np.append(words, np.zeros(width, np.uint64))
    out = np.zeros(len(first), np.uint64)
    for k in range(width):
        out = np.where(k < left, mix(out * np.uint64(3) + words[first + k]), out)
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[edges[:-1][runs > 0]] = True
    return out[new], np.concatenate([[0], np.cumsum(new)])[edges]


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The lowest hash of every bin for each row; empty bins filled from others. Rows must not be empty."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    bins = (hashes >> np.uint64(56)).astype(np.int64)  # 256 bins
    place = rows * BINS + bins
    first = np.ones(len(place), bool)
    first[1:] = place[1:] != place[:-1]
    out = np.full((len(offsets) - 1) * BINS, EMPTY, np.uint64)
    out[place[first]] = hashes[first]
    known = out.copy()
    left = np.flatnonzero(out == EMPTY)
    turn = 0
    while len(left):
        turn += 1
        bin_ = (left % BINS).astype(np.uint64)
        other = mix(bin_ + np.uint64(turn * BINS)) % np.uint64(BINS)
        found = known[left - left % BINS + other.astype(np.int64)]
        out[left] = found
        left = left[found == EMPTY]
    return out.reshape(-1, BINS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One bucket for each row and band."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for k in range(ROWS):
        keys = mix(keys * np.uint64(3) + signature[:, k : BANDS * ROWS : ROWS])
    return keys


def rehash(hashes: np.ndarray, offsets: np.ndarray, turn: int) -> np.ndarray:
    """Every row's set by another hash function for each turn, in ascending order again."""
    out = mix(hashes ^ mix(np.array([turn], np.uint64)))
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        out[a:b].sort()
    return out


def set_marks(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Each row's marks: every hash flips one of at least four bits for each member of the set."""
    bits = np.array([max(64, 1 << (4 * n - 1).bit_length()) for n in np.diff(offsets).tolist()], np.int64)
    edges = np.concatenate([[0], np.cumsum(bits)])
    places = (hashes & np.repeat(bits - 1, np.diff(offsets)).view(np.uint64)).view(np.int64)
    places, times = np.unique(places + np.repeat(edges[:-1], np.diff(offsets)), return_counts=True)
    flipped = np.zeros(edges[-1], bool)
    flipped[places[times % 2 == 1]] = True
    packed, edges = np.packbits(flipped, bitorder="little").tobytes(), (edges // 8).tolist()
    return [packed[a:b] for a, b in zip(edges, edges[1:])]


def differing_marks(a: bytes, b: bytes) -> int:
    """Bits in which marks differ; longer ones are folded to the length of the shorter."""
    size = 8 * min(len(a), len(b))

    def folded(marks: bytes) -> int:
        out, bits = int.from_bytes(marks, "little"), 8 * len(marks)
        while bits > size:
            bits //= 2
            out = (out >> bits) ^ (out & ((1 << bits) - 1))
        return out

    return (folded(a) ^ folded(b)).bit_count()


def sketch_documents(docs: DataFrame, width: int, turn: int = 0) -> DataFrame:
    """Per document: ``n_shingles``, a two-part key of its set, its marks, and its buckets (none for an empty set).

    Each ``turn`` deals the documents into other buckets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            hashes, offsets = shingle_sets(batch.column("text"), width)
            sizes = np.diff(offsets)
            some = np.flatnonzero(sizes)
            keys = np.zeros((2, len(sizes)), np.uint64)
            buckets = np.zeros((0, BANDS), np.uint64)
            marks = pa.array(set_marks(hashes, offsets), pa.binary())
            if len(some):
                keys[0, some] = np.add.reduceat(mix(hashes + np.uint64(1)), offsets[some])
                keys[1, some] = np.add.reduceat(mix(hashes ^ np.uint64(0x5DEECE66D)), offsets[some])
                hashes = rehash(hashes, offsets, turn) if turn else hashes
                buckets = band_keys(signatures(hashes, np.append(offsets[some], offsets[-1])))
            edges = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes), pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                marks, pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(buckets.ravel().view(np.int64))),
            ], names=["doc_id", "n_shingles", "key1", "key2", "marks", "buckets"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, key1 bigint, key2 bigint, marks binary, buckets array<bigint>"
    )


def shared_buckets(sketches: DataFrame) -> DataFrame:
    """``doc_id``, ``bucket`` and its number of ``members``, for buckets of more than one."""
    rows = sketches.select("doc_id", F.explode("buckets").alias("bucket")).repartition("bucket")  # for both uses
    shared = rows.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    return stored(rows.join(shared, "bucket"), "buckets")


def propose_hubs(members: DataFrame) -> DataFrame:
    """One link for each document, as (``high``, ``low``): to the member of its buckets that meets most others."""
    meets = members.groupBy("doc_id").agg(F.sum("members").alias("meets"))
    hubs = members.join(meets, "doc_id").groupBy("bucket").agg(F.max(F.struct("meets", "doc_id")).alias("hub"))
    found = members.join(hubs, "bucket").groupBy("doc_id").agg(F.max("hub")["doc_id"].alias("hub"))
    links = found.select(F.greatest("doc_id", "hub").alias("high"), F.least("doc_id", "hub").alias("low"))
    return links.filter("high > low").distinct()


def mixed_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its ``component`` and those of its ``buckets`` that hold members of other components, too."""
    found = labels.withColumnRenamed("node", "doc_id")
    held = members.groupBy("doc_id").agg(F.collect_set("bucket").alias("buckets")).join(found, "doc_id", "left")
    rows = held.select("doc_id", F.coalesce("component", "doc_id").alias("component"), F.explode("buckets").alias("bucket"))
    bucket = Window.partitionBy("bucket")
    ends = {"lowest": F.min("component").over(bucket), "highest": F.max("component").over(bucket)}
    rows = rows.withColumns(ends).filter("lowest < highest")
    return stored(rows.groupBy("doc_id", "component").agg(F.collect_set("bucket").alias("buckets")), "mixed")


def close_marks(marks: list[bytes], sizes: np.ndarray, groups: np.ndarray, old: int, percent: int) -> list[tuple[int, int]]:
    """Pairs of rows of different groups whose marks do not prove that they share less than ``percent``.

    The first ``old`` rows are not compared with each other.
    """
    lengths, found = np.array([len(m) for m in marks]), []
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths >= length)  # longer marks are folded to this length
        bits = np.empty((len(at), length // 8), np.uint64)
        for own in np.unique(lengths[at]).tolist():
            rows = np.flatnonzero(lengths[at] == own)
            folded = np.frombuffer(b"".join([marks[i] for i in at[rows].tolist()]), np.uint64).reshape(len(rows), -1)
            while folded.shape[1] > bits.shape[1]:
                half = folded.shape[1] // 2
                folded = folded[:, :half] ^ folded[:, half:]
            bits[rows] = folded
        shortest, n, group = lengths[at] == length, sizes[at], groups[at]
        for k in range(max(1, int(np.searchsorted(at, old))), len(at)):
            apart = np.bitwise_count(bits[:k] ^ bits[k]).sum(1, dtype=np.int64)
            apart = np.maximum(apart, np.abs(n[:k] - n[k]))  # runs that only one of the two has, at least
            open_ = (apart * (100 + percent) <= (n[:k] + n[k]) * (100 - percent)) & (group[:k] != group[k])
            if not shortest[k]:
                open_ &= shortest[:k]
            found += [(int(at[i]), int(at[k])) for i in np.flatnonzero(open_)]
    return found


def propose_across(mixed: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Links between members of a bucket that are in different components, if their marks do not refute them.

    Members come in a random order. Each is compared with those of its own
    block and of the bucket's first one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, first = None, None
        for batch in batches:
            keys = batch.column("bucket").to_numpy()
            edges = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1, append=keys[-1:] + 1)).tolist()
            pairs = [np.zeros((0, 2), np.int64)]
            for start, end in zip(edges[:-1], edges[1:]):
                if bucket != keys[start]:
                    bucket, first = keys[start], batch.slice(0, 0)
                for at in range(start, end, BLOCK):
                    rows = pa.concat_batches([first, batch.slice(at, min(BLOCK, end - at))])
                    ids, sizes, groups = (rows.column(c).to_numpy() for c in ("doc_id", "n_shingles", "component"))
                    found = close_marks(rows.column("marks").to_pylist(), sizes, groups, first.num_rows, percent)
                    if found:
                        pairs.append(ids[np.array(found)])
                    first = rows.slice(0, BLOCK)
            links = np.concatenate(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(links.max(1)), pa.array(links.min(1))], names=["high", "low"])

    own = marks.join(_if_few(mixed.select("doc_id")), "doc_id", "left_semi")
    rows = mixed.join(own, "doc_id").withColumn("bucket", F.explode("buckets")).drop("buckets")
    rows = rows.repartition("bucket").sortWithinPartitions("bucket", F.xxhash64("doc_id", "bucket"))
    return rows.mapInArrow(run, "high bigint, low bigint").distinct()


def _if_few(rows: DataFrame) -> DataFrame:
    """Stored ids or links, to be sent to all executors if they are few; else they are joined by a shuffle."""
    return F.broadcast(rows) if rows.count() <= FEW_IDS else rows


def refute_links(links: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The stored links without those whose texts' marks prove that they share less than ``percent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, low_n = (batch.column(c).to_numpy() for c in ("n", "low_n"))
            apart = np.array([
                differing_marks(a.as_py(), b.as_py()) for a, b in zip(batch.column("marks"), batch.column("low_marks"))
            ], np.int64)
            apart = np.maximum(apart, np.abs(n - low_n))  # runs that only one of the two has, at least
            open_ = apart * (100 + percent) <= (n + low_n) * (100 - percent)
            yield batch.select(["high", "low"]).filter(pa.array(open_))

    links = _if_few(links)
    lower = marks.toDF("low", "low_n", "low_marks").join(links.select("low"), "low", "left_semi")
    pairs = marks.toDF("high", "n", "marks").join(links, "high").join(lower, "low")
    return pairs.mapInArrow(run, "high bigint, low bigint")


def confirm_links(links: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The links whose texts' whole sets share ``percent`` of their union or more. Only texts of links are sent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES // 2):
            (a, from_a), (b, from_b) = (shingle_sets(batch.column(c), width) for c in ("text", "low_text"))
            alike = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                x, y = a[from_a[i] : from_a[i + 1]], b[from_b[i] : from_b[i + 1]]
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int((y[at] == x).sum())
                alike[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield batch.select(["high", "low"]).filter(pa.array(alike))

    links = _if_few(stored(links))
    lower = texts.toDF("low", "low_text").join(links.select("low"), "low", "left_semi")
    pairs = texts.toDF("high", "text").join(links, "high").join(lower, "low")
    return stored(pairs.select("high", "low", "text", "low_text").mapInArrow(run, "high bigint, low bigint"))


def find_components(standing: DataFrame, marks: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of near-duplicates among the documents of ``standing``, given their buckets.

    ``marks`` has ``doc_id``, ``n_shingles`` and ``marks`` of these documents at least.
    Texts are read from ``docs`` again where links need them, so no copy of them is kept.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    members = shared_buckets(standing)
    hubs = refute_links(stored(propose_hubs(members)), marks, percent)
    labels = components(confirm_links(hubs, texts, width, percent))
    found = confirm_links(propose_across(mixed_buckets(members, labels), marks, percent), texts, width, percent)
    labels = join_components(labels, found)
    large = members.filter(F.col("members") > BLOCK)
    if large.isEmpty():
        return labels
    left = stored(mixed_buckets(large, labels).select("doc_id"), "open")
    if left.isEmpty():
        return labels
    texts = texts.join(_if_few(left), "doc_id", "left_semi")
    turn = quiet = 0
    while quiet < QUIET:
        turn += 1
        mixed = mixed_buckets(shared_buckets(sketch_documents(texts, width, turn)), labels)
        found = confirm_links(propose_across(mixed, marks, percent), texts, width, percent)
        if found.isEmpty():
            quiet += 1
        else:
            quiet, labels = 0, join_components(labels, found)
    return labels


def find_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the lowest id that links reach; ``kept`` marks the
    document that has it. Documents that share an id count as one class if
    their sets are equal.
    """
    spark = docs.sparkSession
    path = new_run_folder(spark, "sketches")
    sketch_documents(docs, width).write.parquet(path)
    sketches = spark.read.parquet(path)
    same = ["key1", "key2", "n_shingles"]
    filled = sketches.filter("n_shingles > 0")
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    standing = filled.select("doc_id", "buckets").join(
        classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"
    )
    marks = filled.select("doc_id", "n_shingles", "marks")
    found = find_components(standing, marks, docs, width, percent).withColumnRenamed("node", "first_id")
    labelled = classes.join(found, "first_id", "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id")
    )
    rows = sketches.drop("marks", "buckets").join(labelled, same, "left")
    own = F.coalesce("component_id", "doc_id")
    return rows.select("doc_id", "n_shingles", own.alias("component_id"), (F.col("doc_id") == own).alias("kept"))


@keep_columns
def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each near-duplicate group, by runs of five words and a similarity of 0.8.

    Rows that repeat an id and text are one document.
    """
    kept = find_near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, docs["doc_id"] == kept["_kept"], "left_semi").dropDuplicates(["doc_id", "text"])
