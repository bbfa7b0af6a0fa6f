"""Mix sources to target weights by entropy balancing.

Each source has a target number of words. Among all ways to repeat or drop its
documents that meet the target, the one that stays closest to taking every
document once (in relative entropy, no document more than ``MOST`` times)
gives rates of the form exp(tilt * size), cut off at ``MOST``. The tilts
minimise a convex dual, one for each source; Newton steps find them. A step is
one distributed aggregation over the counts of documents by source and size.
Rates then become whole copies, the rounding errors of larger documents being
made up for by smaller ones.

Everything is built from Spark's own functions. A document's size is its number
of words (runs of characters other than ASCII white space; null text: none).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.columns import keep_columns
from orderflow.session import new_run_folder, storage_root

WEIGHTS = (5, 2, 1)  # of the sources in order of their names, repeating
SHARE = 1.5  # of all words that the mix should hold
MOST = 2  # times that a document can be taken
SALTS = 64  # parts that documents of one source and size are ranked in
STEPS = 8  # steps from a size to its double
CLOSE = 1e-9  # relative distance from the target at which Newton steps end


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row for each source: its number, documents, words and target.

    Sources share ``SHARE`` of all words by weight, but none gets more than
    ``MOST`` times its own; the rest goes to the others by weight. With the
    sources sorted by how early they reach that bound, running sums tell which
    do. Windows here span one row for each source.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    named = totals.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    named = named.withColumn("weight", F.get(weights, F.col("source_no") % len(WEIGHTS)))
    bound = F.col("source_size") * F.lit(float(MOST))
    by_bound = Window.orderBy(bound / F.col("weight"), "source_no")
    before = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    after = by_bound.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * SHARE - F.coalesce(F.sum(bound).over(before), F.lit(0.0))
    ) / F.sum("weight").over(after)  # words for each unit of weight if all earlier sources are bounded
    levels = named.withColumn("bound", bound).withColumn("level", level)
    free = F.min(F.when(F.col("bound") > F.col("weight") * F.col("level"), F.struct(bound / F.col("weight"), "level")))
    return levels.withColumn("level", free.over(everything)["level"]).select(
        "source", "source_no", "docs", "source_size",
        F.least("bound", F.coalesce(F.col("weight") * F.col("level"), "bound")).alias("target"),
    )


def solve_tilts(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """``source_no`` and ``tilt``: sizes are taken relative to the source's mean size.

    Newton steps are kept inside a bracket that always holds the solution and
    shrinks with every step, so they end for any sizes.
    """
    mean = F.col("source_size") / F.col("docs")
    start = F.log(F.col("target") / F.col("source_size"))
    open_ = targets.filter((F.col("source_size") > 0) & (F.col("target") > 0))
    state = open_.select(
        "source_no", "target", mean.alias("mean"), start.alias("tilt"),
        F.least(F.lit(0.0), mean * start).alias("low"), F.greatest(mean, F.lit(1.0)).alias("high"),
    )
    for _ in range(60):
        x = F.col("size") / F.col("mean")
        raw = F.exp(F.least(F.col("tilt") * x, F.lit(1.0)))  # beyond MOST either way
        weight = F.col("n") * F.col("size")
        taken = F.sum(weight * F.least(raw, F.lit(float(MOST))))
        slope = F.sum(F.when(raw < MOST, weight * x * raw).otherwise(0.0))
        keys = ["source_no", "target", "mean", "tilt", "low", "high"]
        sums = counts.join(state, "source_no").groupBy(*keys).agg(taken.alias("taken"), slope.alias("slope"))
        over = F.col("taken") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - (F.col("taken") - F.col("target")) / F.nullif(F.col("slope"), F.lit(0.0))
        off = F.abs(F.col("taken") / F.col("target") - 1)
        moved = F.when(off <= CLOSE, F.col("tilt")).when((step > low) & (step < high), step).otherwise((low + high) / 2)
        state = sums.select(
            "source_no", "target", "mean", moved.alias("tilt"), low.alias("low"), high.alias("high"), off.alias("off")
        ).checkpoint()
        if (state.agg(F.max(F.when(F.col("high") - F.col("low") > 1e-12, F.col("off")))).first()[0] or 0) <= CLOSE:
            break
        state = state.drop("off")
    return state.select("source_no", "tilt", "mean")


def round_to_copies(counts: DataFrame, targets: DataFrame, tilts: DataFrame) -> DataFrame:
    """For each source and size: ``n`` documents and the ``copies`` that they get together.

    Running sums of copies, from a source's largest size down, are rounded. One
    size of each of ``STEPS`` steps to the double is left out; these are settled
    last, the largest first, and take over the words that the others owe.
    """
    full = F.col("target") >= F.col("source_size") * F.lit(MOST * (1 - 1e-12))
    tilted = F.least(F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(1.0))), F.lit(float(MOST)))
    rate = F.when(full, float(MOST)).otherwise(F.coalesce(tilted, F.lit(0.0)))
    rated = counts.filter("size > 0").join(targets, "source_no").join(tilts, "source_no", "left")
    sizes = rated.select(
        "source_no", "size", "n", (F.col("n") * rate).alias("wish"), F.floor(F.log2("size") * STEPS).alias("step")
    )
    commonest = F.max(F.struct("n", "size")).over(Window.partitionBy("source_no", "step"))
    down = Window.partitionBy("source_no").orderBy(F.desc("size"))
    upto = F.round(F.sum(F.when(F.col("last"), 0.0).otherwise(F.col("wish"))).over(down)).cast("bigint")
    sizes = sizes.withColumn("last", commonest["size"] == F.col("size")).withColumn("upto", upto)
    whole = F.col("upto") - F.lag("upto", 1, 0).over(down)
    rounded = sizes.withColumn("copies", F.greatest(F.lit(0), F.least(F.col("n") * MOST, whole))).checkpoint()

    steps = rounded.groupBy("source_no", "step").agg(
        F.max(F.when(F.col("last"), F.struct("size", "n"))).alias("one"),
        F.sum((F.col("wish") - F.col("copies")) * F.col("size")).alias("owed"),
    )
    # at most one entry for each step, so a few hundred for any sizes
    sources = steps.groupBy("source_no").agg(
        F.sort_array(F.collect_list(F.struct("one.size", "one.n", "owed")), asc=False).alias("steps")
    )

    def settle(state, x):
        owed = state["owed"] + x["owed"]
        more = F.greatest(F.lit(0), F.least(x["n"] * MOST, F.round(owed / x["size"]).cast("bigint")))
        entry = F.struct(x["size"].alias("size"), more.alias("more"))
        return F.struct((owed - more * x["size"]).alias("owed"), F.concat(state["done"], F.array(entry)).alias("done"))

    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<struct<size:bigint,more:bigint>>").alias("done"))
    settled = sources.select("source_no", F.inline(F.aggregate("steps", start, settle)["done"]))
    return rounded.join(settled, ["source_no", "size"], "left").select(
        "source_no", "size", "n", F.coalesce("more", "copies").alias("copies")
    )


def plan_mix(docs: DataFrame) -> DataFrame:
    """One row for each document: ``copies`` it gets, ``taken`` words, and its source's words and target.

    Also carries ``text_key``, a hash of the text. The same input gives the
    same plan. Documents without words get no copies.
    """
    spark = docs.sparkSession
    storage_root(spark)
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    path = new_run_folder(spark, "document-sizes")
    docs.select(
        "doc_id", "source", size.alias("size"), F.xxhash64("text").alias("text_key"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"),
    ).write.parquet(path)
    sizes = spark.read.parquet(path)
    targets = source_targets(sizes).checkpoint()
    numbers = targets.select(F.col("source").alias("_source"), "source_no", "source_size", "target")
    rows = sizes.join(numbers, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    cells = rows.groupBy("source_no", "size", "salt").agg(F.count("*").alias("here")).checkpoint()
    counts = cells.groupBy("source_no", "size").agg(F.sum("here").alias("n")).checkpoint()
    copies = round_to_copies(counts, targets, solve_tilts(counts, targets))
    # documents of one source and size differ by at most one copy; the first ones by rank get the odd copies
    earlier = F.sum("here").over(Window.partitionBy("source_no", "size").orderBy("salt")) - F.col("here")
    cells = cells.withColumn("earlier", earlier).join(copies, ["source_no", "size"], "left").drop("here")
    place = F.row_number().over(
        Window.partitionBy("source_no", "size", "salt").orderBy(F.xxhash64("doc_id"), "doc_id", "text_key")
    )
    ranked = rows.withColumn("place", place).join(cells, ["source_no", "size", "salt"])
    each = F.floor(F.col("copies") / F.col("n"))
    odd = (F.col("earlier") + F.col("place") <= F.col("copies") - each * F.col("n")).cast("bigint")
    given = F.coalesce(each + odd, F.lit(0)).cast("bigint")
    return ranked.select(
        "doc_id", "text_key", "size", "source_size", F.col("target").cast("double").alias("target"),
        given.alias("copies"), (given * F.col("size")).alias("taken"),
    )


@keep_columns
def mix(docs: DataFrame) -> DataFrame:
    """The documents, each repeated as often as ``plan_mix`` says.

    Documents that share an id are told apart by their texts.
    """
    plan = plan_mix(docs).filter("copies > 0").select(F.col("doc_id").alias("_id"), "text_key", "copies")
    one = Window.partitionBy("_id", "text_key").orderBy("copies")
    plan = plan.withColumn("_no", F.row_number().over(one))
    same = Window.partitionBy("doc_id", "_key").orderBy(F.lit(1))
    rows = docs.withColumn("_key", F.xxhash64("text")).withColumn("_own", F.row_number().over(same))
    on = rows["doc_id"].eqNullSafe(plan["_id"]) & (rows["_key"] == plan["text_key"]) & (rows["_own"] == plan["_no"])
    mixed = rows.join(plan, on).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return mixed.select(*[rows[c] for c in docs.columns])
