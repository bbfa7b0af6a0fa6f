"""Token ids of a corpus as a compact, ordered file set: byte planes under zstandard.

A file set is a Parquet table of chunks, so that it is written through Spark's
commit protocol and read from any store. A chunk holds whole documents and
about ``CHUNK_IDS`` ids. Its ids are cut into blocks of ``BLOCK_IDS``; each
block is transposed into four byte planes (all lowest bytes, then all second
bytes, ...), each compressed on its own: the upper planes of ids repeat and
shrink to little. The chunk's index gives the compressed size of every plane
and each document's id and length, so a reader can take single blocks.

Columns: ``part`` (running number of the file part, in document order),
``first_id`` (ids of the part before this chunk), ``doc_ids``, ``lengths``,
``plane_sizes`` (four per block) and ``planes``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.loaded import held_alone
from orderflow.llm.spans import SPACE, SpanMemo, gather, hash_spans, slices, span_strings, text_bytes

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
TEXT_BYTES = 6 << 20  # text encoded at a time

CHUNKS = pa.schema([
    ("part", pa.int32()), ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary()),
])
CHUNKS_DDL = (
    "part int, first_id bigint, doc_ids array<bigint>, lengths array<bigint>, plane_sizes array<int>, planes binary"
)


def pack_planes(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Compressed byte planes of ``ids`` (unsigned 32-bit), block after block, and their sizes."""
    press = zstandard.ZstdCompressor(level=1)
    frames = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at : at + BLOCK_IDS].astype("<u4", copy=False)
        planes = np.ascontiguousarray(block.view(np.uint8).reshape(-1, 4).T)
        frames += [press.compress(plane) for plane in planes]
    return [len(f) for f in frames], b"".join(frames)


def unpack_planes(sizes: np.ndarray, packed: bytes) -> np.ndarray:
    """The ids that ``pack_planes`` was given."""
    expand = zstandard.ZstdDecompressor()
    at, planes, blocks = 0, [], []
    view = memoryview(packed)
    for size in sizes:
        planes.append(np.frombuffer(expand.decompress(view[at : at + size]), np.uint8))
        at += size
        if len(planes) == 4:
            blocks.append(np.ascontiguousarray(np.stack(planes, 1)).view("<u4").ravel())
            planes = []
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a byte-level tokenizer's split pattern surely begins a new piece.

    That is at each row's start and at white space that follows a character
    which is none. Spaces outside ASCII join the pattern's runs of white
    space, so no unit begins behind one of them.
    """
    space = SPACE[data]
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    before = data[:-1]
    wide = np.flatnonzero(starts[1:] & (before >= 0x80)) + 1
    if len(wide):
        b1, b2 = data[wide - 1], data[np.maximum(wide - 2, 0)]
        odd = (b2 == 0xC2) & ((b1 == 0x85) | (b1 == 0xA0))
        odd |= (b2 == 0x9A) & (b1 == 0x80) | (b2 == 0x81) & (b1 == 0x9F)
        odd |= (b2 == 0x80) & ((b1 <= 0x8A) | (b1 == 0xA8) | (b1 == 0xA9) | (b1 == 0xAF))
        starts[wide[odd]] = False
    rows = offsets[:-1][offsets[1:] > offsets[:-1]]
    starts[rows] = True
    return np.flatnonzero(starts)


class Encoder:
    """Encodes columns of text with a byte-level tokenizer file, each distinct unit once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo = SpanMemo(self._encode)

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = span_strings(data, starts, ends)
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum())), lengths

    def encode(self, column: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All rows' ids end to end, and each row's offsets; ``end_id`` closes every row."""
        data, offsets = text_bytes(column)
        starts = unit_starts(data, offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        at, lengths = self.memo.lookup(data, starts, ends, hash_spans(data, starts, ends))
        flat, unit_offsets = gather(self.memo.flat, at, lengths)
        rows = unit_offsets[np.searchsorted(starts, offsets)]
        if end_id is not None:
            flat = np.insert(flat, rows[1:], end_id)
            rows = rows + np.arange(len(rows))
        return flat, rows


@held_alone
def encoder(path: str) -> Encoder:
    """One encoder for each worker process."""
    return Encoder(path)


def _chunk(part: int, first: int, docs: list, lengths: list, ids: list) -> pa.RecordBatch:
    docs, lengths = pa.concat_arrays(docs), np.concatenate(lengths)
    sizes, packed = pack_planes(np.concatenate(ids))
    whole = pa.array([0, len(docs)], pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.array([part], pa.int32()), pa.array([first], pa.int64()),
        pa.ListArray.from_arrays(whole, docs),
        pa.ListArray.from_arrays(whole, pa.array(lengths, pa.int64())),
        pa.array([sizes], pa.list_(pa.int32())), pa.array([packed], pa.binary()),
    ], schema=CHUNKS)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text and write the ids to ``path`` in ascending ``doc_id`` order.

    Documents are dealt by ranges of ``doc_id``, so each task writes one run of
    the order and memory is bounded by a chunk plus the longest document. A
    null text gives the end id alone. Rows without a ``doc_id`` come first, and
    rows that share one follow each other by text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        docs, lengths, ids, held = [], [], [], 0
        for batch in slices(batches, "text", TEXT_BYTES):
            flat, rows = encoder(tokenizer_path).encode(batch.column("text"), end_id)
            names = batch.column("doc_id")
            at = 0
            while at < batch.num_rows:
                end = int(np.searchsorted(rows, rows[at] + CHUNK_IDS - held, "left"))
                end = max(at + 1, min(end, batch.num_rows))
                docs.append(names.slice(at, end - at))
                lengths.append(np.diff(rows[at : end + 1]))
                ids.append(flat[rows[at] : rows[end]])
                held += int(rows[end] - rows[at])
                at = end
                if held >= CHUNK_IDS:
                    yield _chunk(part, first, docs, lengths, ids)
                    first += held
                    docs, lengths, ids, held = [], [], [], 0
        if docs:
            yield _chunk(part, first, docs, lengths, ids)

    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(write, CHUNKS_DDL).write.option("compression", "none").parquet(path)


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a file set: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, first, docs, lengths, sizes, planes in zip(*(c for c in batch.columns)):
                raw = memoryview(unpack_planes(sizes.values.to_numpy(), planes.as_buffer()).view(np.uint8))
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(np.full(len(ends), part.as_py(), np.int32)),
                     pa.array(ends - lengths + first.as_py()), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "part", "start", "n_tokens", "ids_crc32"],
                )

    chunks = spark.read.schema(CHUNKS_DDL).parquet(path)
    found = chunks.mapInArrow(read, "doc_id bigint, part int, start bigint, n_tokens bigint, ids_crc32 bigint")
    # one row for each part: the ids of all parts before it
    totals = chunks.select("part", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n"))
    before = totals.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")
    )
    return found.join(before, "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
