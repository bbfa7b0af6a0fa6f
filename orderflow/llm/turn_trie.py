"""A trie over the turns of conversations that begin like others, from fingerprints that combine.

Conversations may be forks: a fork takes the first turns of a base conversation
and goes on with its own later turns. Its texts are never put together. A
fingerprint is a sum of turn codes times rising powers of a base, modulo 2^64,
so the fingerprint of any stretch of stored turns is a difference of two running
sums, and stretches follow each other by a shift and an addition. A fork's
prefix is thus worked out from the head of its base and a stretch of its own
turns. Rows hold positions, sums and references to turns, never texts.

Prefixes with one fingerprint make a node. That they are equal is checked, not
assumed: all must refer to the same last turn (by its SHA-256) and come from the
same shorter prefix, which was checked in the same way. A clash is an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import storage_root

BASES = {"a": 0x9E3779B97F4A7C15, "b": 0xD1342543DE82EF95}  # two sums side by side; both bases are 5 modulo 8
NODE = ["depth", "a", "b"]
RUN_OF_DEPTHS = 4096  # depths of one conversation that are summed up in one group
RUN_OF_IDS = 1 << 16  # ids of one node that are joined in one group
SCANNED = ("part int, position bigint, conv_id bigint, a bigint, b bigint, before_a bigint, before_b bigint, "
           "turn_1 bigint, turn_2 bigint, bytes bigint")


def _powers(lane: str, steps: np.ndarray) -> np.ndarray:
    """The lane's base to the given powers; negative ones, as unsigned numbers, divide."""
    return np.power(np.full(len(steps), BASES[lane], np.uint64), steps.astype(np.int64).view(np.uint64))


def _shifted(lane: str, lead: Column, until: Column, start: Column, shift: Column) -> Column:
    """``lead`` followed by the stretch between two running sums, moved by ``shift`` places."""

    def add(lead: pd.Series, until: pd.Series, start: pd.Series, shift: pd.Series) -> pd.Series:
        lead, until, start = (x.to_numpy(np.int64).view(np.uint64) for x in (lead, until, start))
        return pd.Series((lead + (until - start) * _powers(lane, shift.to_numpy())).view(np.int64))

    return F.pandas_udf(add, "bigint")(lead, until, start, shift)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number a task's turns and give the running sums of their codes, up to each turn and before it."""
    part, position, sums = TaskContext.get().partitionId(), 0, dict.fromkeys(BASES, np.uint64(0))
    for batch in batches:
        n = batch.num_rows
        found = {"part": pa.array(np.full(n, part, np.int32)), "position": pa.array(np.arange(1, n + 1) + position),
                 "conv_id": batch.column("conv_id")}
        for lane in BASES:
            codes = batch.column(f"code_{lane}").to_numpy().view(np.uint64)
            running = np.cumsum(codes * _powers(lane, np.arange(1, n + 1) + position)) + sums[lane]
            before = np.append(sums[lane], running)
            sums[lane] = before[-1]
            found[lane], found[f"before_{lane}"] = pa.array(running.view(np.int64)), pa.array(before[:-1].view(np.int64))
        position += n
        found |= {c: batch.column(c) for c in ("turn_1", "turn_2", "bytes")}
        order = [c.split()[0] for c in SCANNED.split(", ")]
        yield pa.RecordBatch.from_arrays([found[c] for c in order], names=order)


def running_sums(turns: DataFrame) -> DataFrame:
    """Every turn's ``position`` among all turns, in order of conversation and turn, and the sums up to it.

    Turns are dealt by ranges, so a conversation of any length is spread over
    tasks. Each task sums up its own range; then the ranges before it are added.
    """
    order = ["conv_id", "turn", "role", "text"]
    turns = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn"),
        *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")),
    )
    turn = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    numbers = ("code_a", "code_b", "turn_1", "turn_2")
    coded = turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", turn.alias("digest"), F.octet_length("text").cast("bigint").alias("bytes")
    ).select("conv_id", "bytes", *(
        F.conv(F.substring("digest", 1 + 15 * k, 15), 16, 10).cast("bigint").alias(c) for k, c in enumerate(numbers)
    ))
    scanned = coded.mapInArrow(_scan, SCANNED).checkpoint()
    # one row for each task of the scan
    ranges = scanned.groupBy("part").agg(F.max_by(F.struct("position", *BASES), "position").alias("last")).collect()
    offsets, position, sums = [], 0, dict.fromkeys(BASES, 0)
    for part, last in sorted((r["part"], r["last"]) for r in ranges):
        offsets.append((part, position, *(s - (s >> 63 << 64) for s in sums.values())))
        for lane, base in BASES.items():
            sums[lane] = (sums[lane] + last[lane] * pow(base, position, 1 << 64)) % (1 << 64)
        position += last["position"]
    table = scanned.sparkSession.createDataFrame(offsets, "part int, earlier bigint, earlier_a bigint, earlier_b bigint")
    return scanned.join(F.broadcast(table), "part").select(
        "conv_id", (F.col("position") + F.col("earlier")).alias("position"), "turn_1", "turn_2", "bytes",
        *(_shifted(x, F.col(f"earlier_{x}"), F.col(f"{c}{x}"), F.lit(0), F.col("earlier")).alias(f"{c}{x}")
          for x in BASES for c in ("", "before_")),
    )


def _stretches(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """What each conversation is made of: up to two stretches of stored turns, with the sums that lead to them.

    A stretch covers the ``source`` conversation's positions ``first`` to
    ``last``. The turn at a position is the conversation's turn number
    position - ``shift``.
    """
    stored = turns.groupBy("conv_id").agg(
        F.min("position").alias("first"), F.count("*").alias("n"),
        *(F.min_by(f"before_{x}", "position").alias(f"start_{x}") for x in BASES),
    )
    forks = forks.filter("conv_id is not null").groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.min(F.struct(F.col("base_id").cast("bigint").alias("base_id"), F.col("head").cast("bigint").alias("head"))).alias("f")
    )
    plan = stored.join(forks, "conv_id", "full").select(
        *stored.columns, "f.base_id", F.greatest(F.coalesce("f.head", F.lit(0)), F.lit(0)).alias("head")
    )
    base = stored.select(*(F.col(c).alias(f"base_{c.removeprefix('conv_')}") for c in stored.columns))
    plan = plan.join(base, "base_id", "left").withColumn("taken", F.least("head", F.coalesce("base_n", F.lit(0))))
    # the running sums where the base's head ends and where the own turns begin to count
    ends = turns.select(F.col("position").alias("at"), *BASES)
    for name, at in (("head", F.col("base_first") + F.col("taken") - 1), ("cut", F.col("first") + F.col("head") - 1)):
        wanted = F.when((F.col("n") > F.col("head")) & (F.col("taken" if name == "head" else "head") > 0), at)
        found = ends.select(F.col("at").alias(f"{name}_at"), *(F.col(x).alias(f"{name}_{x}") for x in BASES))
        plan = plan.withColumn(f"{name}_at", wanted).join(found, f"{name}_at", "left")
    zero = F.lit(0).cast("bigint")
    head = F.struct(
        F.col("base_id").alias("source"), F.col("base_first").alias("first"),
        (F.col("base_first") + F.col("taken") - 1).alias("last"), (F.col("base_first") - 1).alias("shift"),
        *(zero.alias(f"lead_{x}") for x in BASES), *(F.col(f"base_start_{x}").alias(f"start_{x}") for x in BASES),
    )
    lead = {x: F.when(F.col("taken") > 0, _shifted(
        x, zero, F.coalesce(f"head_{x}", zero), F.coalesce(f"base_start_{x}", zero), 1 - F.coalesce("base_first", zero)
    )).otherwise(zero) for x in BASES}
    own = F.struct(
        F.col("conv_id").alias("source"), (F.col("first") + F.col("head")).alias("first"),
        (F.col("first") + F.col("n") - 1).alias("last"), (F.col("first") - 1 + F.col("head") - F.col("taken")).alias("shift"),
        *(F.col(f"lead_{x}") for x in BASES), *(F.coalesce(f"cut_{x}", f"start_{x}").alias(f"start_{x}") for x in BASES),
    )
    length = F.col("taken") + F.greatest(F.coalesce("n", zero) - F.col("head"), zero)
    return plan.withColumns({f"lead_{x}": lead[x] for x in BASES}).select(
        "conv_id", length.alias("length"),
        F.filter(F.array(F.when(F.col("taken") > 0, head), F.when(F.col("n") > F.col("head"), own)),
                 lambda s: s.isNotNull()).alias("stretches"),
    )


def prefixes(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row for every conversation and depth, from the empty prefix on: fingerprint, last turn and what came before."""
    summed = running_sums(turns)
    plan = _stretches(summed, forks).checkpoint()
    parts = plan.select("conv_id", "length", F.explode("stretches").alias("s")).select("conv_id", "length", "s.*")
    stored = summed.withColumnRenamed("conv_id", "source")
    rows = stored.join(parts, "source").filter("position between first and last")
    back = -F.col("shift")
    rows = rows.select(
        "conv_id", (F.col("position") - F.col("shift")).alias("depth"), "length", "turn_1", "turn_2", "bytes",
        *(_shifted(x, F.col(f"lead_{x}"), F.col(f"{c}{x}"), F.col(f"start_{x}"), back).alias(f"{c}{x}")
          for x in BASES for c in ("", "before_")),
    )
    empty = plan.select("conv_id", F.lit(0).alias("depth"), "length",
                        *(F.lit(0).alias(c) for c in rows.columns[3:]))
    return rows.unionByName(empty).withColumn("ends", F.col("depth") == F.col("length")).drop("length")


def _digests_of_ends(rows: DataFrame) -> DataFrame:
    """For each node where conversations end: SHA-256 of their ids in ascending order, joined by commas.

    Ids are joined in groups of bounded size; a node's groups then pass one
    after another through its hash.
    """
    groups = rows.filter("ends").groupBy(*NODE, F.floor(F.col("conv_id") / RUN_OF_IDS).alias("run")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if key == node:
                    sha.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = key, hashlib.sha256(ids.encode())
            yield _as_batch(done)
        if node:
            yield _as_batch([(*node, sha.hexdigest())])

    def _as_batch(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*NODE, "ends_sha256"])

    ordered = groups.repartition(*NODE).sortWithinPartitions(*NODE, "run")
    return ordered.select(*NODE, "ids").mapInArrow(digest, "depth bigint, a bigint, b bigint, ends_sha256 string")


def _sums_from_here_down(nodes: DataFrame) -> DataFrame:
    """For each node, the tokens saved at it and at the deeper nodes of the same conversation."""
    run = F.floor(F.col("depth") / RUN_OF_DEPTHS)
    nodes = nodes.select("conv_id", *NODE, "saved", run.alias("run"))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("run"))
    runs = nodes.groupBy("conv_id", "run").agg(F.sum("saved").alias("total")).select(
        "conv_id", "run", (F.sum("total").over(deeper) - F.col("total")).alias("later")
    )
    within = Window.partitionBy("conv_id", "run").orderBy(F.desc("depth"))
    return nodes.withColumn("own_saved", F.sum("saved").over(within)).join(runs, ["conv_id", "run"]).select(
        *NODE, (F.col("own_saved") + F.col("later")).alias("own_saved")
    )


def group_prefixes(rows: DataFrame) -> DataFrame:
    """The nodes that prefixes with equal fingerprints make; an error if such prefixes differ."""
    same = F.lit(True)
    for c in ("turn_1", "turn_2", "before_a", "before_b"):
        same &= F.min(c) == F.max(c)
    clash = F.raise_error(F.lit("two different prefixes share a fingerprint")).cast("bigint")
    return rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.when(same, F.count("*")).otherwise(clash).alias("n_convs"),
        *(F.min(c).alias(c) for c in ("before_a", "before_b")),
        ((F.count("*") - 1) * F.max("bytes")).alias("saved"),
    )


def build_trie(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """The nodes of the trie that all conversations span.

    ``turns``: ``conv_id``, ``turn``, ``role``, ``text``; turns follow by
    ``turn`` (null first), equal ones by role and text; a null role or text
    reads as empty; rows without a ``conv_id`` belong to no conversation.
    ``forks``: ``conv_id``, ``base_id`` and ``head``: the conversation begins
    with the base's first ``head`` stored turns (all if it has fewer, none if it
    is unknown) and goes on with its own turns after its first ``head``. A
    conversation without a fork is taken as stored; of several forks of one
    conversation the least counts.

    Each node is known by its smallest member ``conv_id`` and its ``depth``.
    ``n_convs`` conversations begin with it. ``n_leaves`` and ``saved_tokens``
    cover the nodes below it, too: how many have no children, and the bytes of
    last texts that a store of nodes holds once instead of once per conversation.
    """
    storage_root(turns.sparkSession)
    rows = prefixes(turns, forks).checkpoint()
    nodes = group_prefixes(rows)
    children = nodes.filter("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("before_a").alias("a"), F.col("before_b").alias("b")
    ).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"]).checkpoint()

    # A conversation is the smallest member of its nodes from some depth on. What it has there counts for the
    # nodes above, too; those belong to smaller conversations.
    owners = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("from_depth"), F.sum("saved").alias("below_saved"),
        F.count_if(F.col("n_children") == 0).alias("below_leaves"),
    )
    above = rows.select("conv_id", *NODE).join(owners, "conv_id").filter("depth < from_depth").groupBy(*NODE).agg(
        F.sum("below_saved").alias("below_saved"), F.sum("below_leaves").alias("below_leaves")
    )
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("before_a"), F.col("b").alias("before_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    own_leaves = owners.select("conv_id", F.col("below_leaves").alias("own_leaves"))
    found = nodes.join(_sums_from_here_down(nodes), NODE).join(above, NODE, "left").join(
        _digests_of_ends(rows), NODE, "left"
    ).join(own_leaves, "conv_id").join(parents, ["depth", "before_a", "before_b"], "left")
    zero = F.lit(0)
    return found.select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        (F.col("own_leaves") + F.coalesce("below_leaves", zero)).alias("n_leaves"),
        (F.col("own_saved") + F.coalesce("below_saved", zero)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
