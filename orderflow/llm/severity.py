"""Toxicity grades by cumulative-link ordinal regression on sparse word features.

Grades run from 0 (clean) to ``GRADES - 1``. The chance that a text reaches
grade k or more is logistic(w x - t_k): all grades share the weights w and
differ only in their ascending thresholds t_k. The expected severity is the
sum of those chances.

Features are words and word beginnings, lower-cased and without punctuation
around them, that occur in clearly more toxic than clean texts of the labelled
sample; x is the logarithm of one plus their number in the text. Labels tell
only toxic or clean, so the grades of toxic training texts are thirds by the
number of such words that they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.spans import KeyIndex, distinct, hash_spans, slices, text_bytes, word_spans

GRADES = 4
BEGINNINGS = (4, 7)  # bytes of a word that stand for all words beginning so
SURE = 5.0  # standard errors by which a feature must be more common in toxic texts
LEAST_TEXTS = 4  # toxic texts that must hold a feature
TEXT_BYTES = 8 << 20
EDGE = np.zeros(256, bool)
EDGE[[ord(c) for c in ".,;:!?\"'()[]{}*#$%&|<>-_"]] = True


@dataclass
class SeverityModel:
    keys: np.ndarray  # hashes of the features
    weights: np.ndarray
    thresholds: np.ndarray


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the row each stands in."""
    data, offsets = text_bytes(column)
    starts, ends, upto = word_spans(data, offsets)
    rows = np.repeat(np.arange(len(column)), np.diff(upto))
    for _ in range(4):  # up to four marks on either side
        starts = starts + (EDGE[data[starts]] & (ends - starts > 1))
        ends = ends - (EDGE[data[ends - 1]] & (ends - starts > 1))
    hashes, places = [hash_spans(data, starts, ends, lower=True)], [rows]
    for size in BEGINNINGS:
        long = np.flatnonzero(ends - starts > size)
        hashes.append(hash_spans(data, starts[long], starts[long] + size, lower=True) + np.uint64(size))
        places.append(rows[long])
    return np.concatenate(hashes), np.concatenate(places)


def _table(keys: KeyIndex, size: int, column: pa.Array) -> np.ndarray:
    """How often each row holds each feature."""
    hashes, rows = features(column)
    at = keys.find(hashes.view(np.int64))
    hit = at >= 0
    return np.bincount(rows[hit] * size + at[hit], minlength=len(column) * size).reshape(len(column), size)


def _chances(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(thresholds - scores[:, None], -30, 30)))


def learn(texts: pa.Array, toxic: np.ndarray, rounds: int = 1000, penalty: float = 1e-4) -> SeverityModel:
    """Choose features and fit weights and thresholds on labelled texts."""
    nothing = SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.full(GRADES - 1, 30.0))
    n1, n0 = int(toxic.sum()), int((~toxic).sum())
    if not n1 or not n0:
        return nothing
    hashes, rows = features(texts)
    codes, first = distinct(hashes)
    pairs = np.unique(codes.astype(np.int64) * len(toxic) + rows)  # each feature once for a text
    in_toxic = toxic[pairs % len(toxic)]
    df1 = np.bincount(pairs[in_toxic] // len(toxic), minlength=len(first))
    df0 = np.bincount(pairs[~in_toxic] // len(toxic), minlength=len(first))
    share = (df1 + df0) / (n1 + n0)
    error = np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0)) + 1e-9
    chosen = (df1 / n1 - df0 / n0 > SURE * error) & (df1 >= LEAST_TEXTS) & (df1 / n1 > 10 * df0 / n0)
    keys = hashes[first[chosen]].view(np.int64)
    if not len(keys):
        return nothing
    counts = _table(KeyIndex(keys), len(keys), texts)
    cuts = np.quantile(counts[toxic].sum(1), np.arange(1, GRADES - 1) / (GRADES - 1))
    grade = np.where(toxic, 1 + np.searchsorted(cuts, counts.sum(1), "left"), 0)
    reached = (grade[:, None] > np.arange(GRADES - 1)).astype(float)
    x = np.log1p(counts)
    # the first threshold and the logarithms of the steps up to the next ones keep the order
    values = np.concatenate([np.zeros(len(keys)), [1.0], np.zeros(GRADES - 2)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for k in range(1, rounds + 1):  # adaptive gradient steps on the whole sample
        weights, first_cut, steps = np.split(values, [len(keys), len(keys) + 1])
        thresholds = first_cut + np.concatenate([[0], np.cumsum(np.exp(steps))])
        miss = (_chances(x @ weights, thresholds) - reached) / len(x)
        by_cut = -miss.sum(0)
        slope = np.concatenate([
            x.T @ miss.sum(1) + penalty * weights, [by_cut.sum()],
            np.exp(steps) * np.cumsum(by_cut[:0:-1])[::-1],
        ])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        values = values - 0.05 * mean / (1 - 0.9**k) / (np.sqrt(square / (1 - 0.999**k)) + 1e-8)
    weights, first_cut, steps = np.split(values, [len(keys), len(keys) + 1])
    return SeverityModel(keys, weights, first_cut + np.concatenate([[0], np.cumsum(np.exp(steps))]))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> tuple[pa.Array, np.ndarray]:
    """Up to ``per_class`` toxic and as many clean texts: those that come first by a hash of their id."""
    rank = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    known = labels.filter("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    kept = known.withColumn("rank", rank).filter(F.col("rank") <= per_class).drop("rank")
    table = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(kept), "doc_id").toArrow()
    return table.column("text").combine_chunks(), table.column("toxic").to_numpy() > 0


def grade_documents(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, ``severity`` (expected grade), ``grade`` (most likely) and ``toxic`` (grade 1 or more is likelier).

    A text without any feature, empty and null ones among them, gets the
    severity that the thresholds alone give.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        keys = KeyIndex(own.keys)
        for batch in slices(batches, "text", TEXT_BYTES):
            x = np.log1p(_table(keys, len(own.keys), batch.column("text"))) if len(own.keys) else np.zeros((batch.num_rows, 0))
            reach = _chances(x @ own.weights, own.thresholds)
            shares = -np.diff(np.concatenate([np.ones((len(x), 1)), reach, np.zeros((len(x), 1))], 1), axis=1)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(reach.sum(1)), pa.array(shares.argmax(1).astype(np.int32)),
                pa.array(reach[:, 0] > 0.5),
            ], names=["doc_id", "severity", "grade", "toxic"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, severity double, grade int, toxic boolean"
    )
