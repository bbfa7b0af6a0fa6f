"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import new_run_folder


def stored(rows: DataFrame, name: str = "links") -> DataFrame:
    """Write rows to a table under the shared folder and read it again.

    This cuts lineage as a checkpoint does, but later joins know the table's
    true size. A checkpoint keeps the estimate of the plan behind it, and
    rounds of joins multiply such estimates beyond all bounds.
    """
    path = new_run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _pairs(links: DataFrame) -> DataFrame:
    """Links as (high, low), each once, without loops."""
    pairs = links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
    return pairs.filter("high > low").distinct()


def _toward_lowest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie each node's neighbours to the lowest node among them and itself.

    ``both_ways`` looks at all neighbours and moves the higher ones, else it
    looks at the lower ones and moves them and the node. Lowest neighbours are
    aggregated before the shuffle, so a node with many links costs no more.
    """
    near = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if both_ways:
        near = near.union(links.select("low", "high"))
    lowest = near.groupBy("node").agg(F.min("other").alias("least"))
    lowest = lowest.withColumn("least", F.least("node", "least"))
    moved = near.join(lowest, "node")
    if both_ways:
        return _pairs(moved.filter("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")))
    own = lowest.select(F.col("node").alias("high"), F.col("least").alias("low"))
    return _pairs(moved.select(F.col("other").alias("high"), F.col("least").alias("low")).union(own))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its lowest member) for every node that is not the lowest itself.

    ``links`` has bigint columns ``high`` and ``low``. The two moves alternate until every
    component is a star around its lowest node; the number of rounds grows
    with the logarithm of a component's width. Each round is stored.
    """
    links, before = stored(_pairs(links)), None
    while True:
        state = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        links = stored(_toward_lowest(_toward_lowest(links, both_ways=True), both_ways=False))


def join_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The components of ``labels`` after more ``links``; only the links are followed, not those behind ``labels``."""
    for end in ("high", "low"):
        own = labels.toDF(end, "component")
        links = links.join(own, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    joined = components(links)
    moved = labels.join(joined.toDF("component", "joined"), "component", "left")
    return stored(moved.select("node", F.coalesce("joined", "component").alias("component")).union(joined))
