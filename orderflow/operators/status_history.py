"""Status histories: an order's snapshots folded into spells of equal status.

One order that is resent all the time may hold a large share of all snapshots.
Its snapshots are therefore folded in blocks of sequence numbers, each by a
task of its own. One row for each order and block then tells how many spells
lie before a block and whether its first one goes on from the block before, so
pieces of a spell find each other by its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_RECORDS = 10_000  # records in a block, at least


def block_width(records: DataFrame) -> int:
    """How far sequence numbers run in a block, so that neither blocks nor their number grow too large.

    Sequence numbers have gaps. With the square root of all records in a block,
    one order has at most as many snapshots in a block as there are blocks.
    """
    n, low, high = records.agg(F.count("*"), F.min("sequence_number"), F.max("sequence_number")).first()
    return 1 + (high - low) * max(LEAST_RECORDS, int(n**0.5)) // n if n else 1


def status_spells(snapshots: DataFrame, width: int) -> DataFrame:
    """One row per spell of each order, numbered from 1 in order of sequence number.

    Blocks of ``width`` sequence numbers are folded side by side; any width gives the same spells.

    ``snapshots``: ``order_id``, ``sequence_number``, ``order_status``,
    ``arrival_ts`` and ``delivered_ts``. Null statuses equal each other. A spell
    lasts from the arrival of its first snapshot to that of the next spell's.
    """
    block = ["order_id", "block"]
    in_block = Window.partitionBy(*block).orderBy("sequence_number")
    rows = snapshots.select(
        "order_id", "sequence_number", F.struct("order_status").alias("status"), "arrival_ts", "delivered_ts",
        F.expr(f"sequence_number div {int(width)}").alias("block"),
    )
    opens = F.when(F.lag("status").over(in_block).eqNullSafe(F.col("status")), 0).otherwise(1)
    pieces = rows.withColumn("opens", opens).withColumn("number", F.sum("opens").over(in_block)).groupBy(
        *block, "number"
    ).agg(
        F.min(F.struct("sequence_number", "arrival_ts", "status")).alias("first"), F.count("*").alias("snapshots"),
        F.max(F.struct("sequence_number", "delivered_ts")).alias("last"),
    )
    # one row for each order and block
    over_blocks = Window.partitionBy("order_id").orderBy("block")
    blocks = pieces.groupBy(*block).agg(
        F.max("number").alias("pieces"), F.min_by("first.status", "number").alias("begins"),
        F.max_by("first.status", "number").alias("ends"),
    )
    goes_on = F.lag("ends").over(over_blocks).eqNullSafe(F.col("begins"))
    blocks = blocks.withColumn("goes_on", goes_on.cast("int")).select(
        *block, (F.sum(F.col("pieces") - F.col("goes_on")).over(over_blocks) - F.col("pieces")).alias("earlier")
    )
    numbered = pieces.join(blocks, block).withColumn("spell", (F.col("earlier") + F.col("number")).cast("int"))
    # a piece belongs to its spell, and its arrival may end the spell before
    roles = F.explode(F.array(F.struct("spell", F.lit(True).alias("own")),
                              F.struct((F.col("spell") - 1).alias("spell"), F.lit(False).alias("own"))))
    sides = numbered.select("order_id", "first", "last", "snapshots", roles.alias("role")).filter("role.spell > 0")
    own = F.col("role.own")
    spells = sides.groupBy("order_id", F.col("role.spell").alias("spell")).agg(
        F.min(F.when(own, F.col("first"))).alias("first"), F.min(F.when(~own, F.col("first"))).alias("next"),
        F.sum(F.when(own, F.col("snapshots"))).alias("snapshots"), F.max(F.when(own, F.col("last"))).alias("last"),
    )
    return spells.select(
        "order_id", "spell", F.col("first.status.order_status").alias("order_status"),
        F.col("first.arrival_ts").alias("valid_from"), F.col("next.arrival_ts").alias("valid_to"),
        "snapshots", F.col("last.delivered_ts").alias("delivered_ts"),
    )
