"""Mixing sources to target weights by hash thresholds.

Every source gets a target in words. Whole passes over a source come first;
the rest of its target is a budget that hash thresholds spend: documents whose
hash lies below the threshold are taken once more. A threshold comes from a
histogram of words by hash bucket, of which only the bucket where the budget
runs out is looked at more closely. No row is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.session import materialize

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
# Bits of a hash, and how many of them tell the place inside a bucket: 4096 buckets.
HASH_BITS, INSIDE_BITS = 32, 20
# Documents are mixed in classes by their words, longest first. What one class
# spends too much or too little, because whole documents are taken, the next
# class makes up for; so sources come near their targets by a short document.
CLASSES = (4096, 512, 64, 0)

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Share all words among the sources by weight.

    `sizes` has one row per source: source and source_size. Sources in
    code-point order, null last, weigh `weights` in turn. No target exceeds
    `max_repeats` times its source's size; what a source cannot take is shared
    among the others by weight. Adds turn (the source's number) and target.
    """
    everything = Window.partitionBy()
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("turn", F.row_number().over(in_turn) - 1).withColumns(
        {
            "weight": F.array(*map(F.lit, weights))[F.col("turn") % len(weights)],
            "most": F.col("source_size") * max_repeats,
        }
    )
    # Sources with the least room per weight reach their limit first. Taking
    # them out one by one raises the words per weight left for the others, up
    # to the first source that has room for its share; after it they fall.
    before = Window.orderBy(F.col("most") / F.col("weight"), "turn").rowsBetween(
        Window.unboundedPreceding, -1
    )
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source",
            "source_size",
            "turn",
            F.least(F.col("level") * F.col("weight"), F.col("most").cast("double")).alias("target"),
        )
    )


def _edge(rows: DataFrame, bucket: Column, budgets: DataFrame, budget: Column) -> DataFrame:
    """Per source, the bucket where its budget runs out, its words, and what is left before it.

    `budget` may use total, the words of all the source's rows.
    """
    source = Window.partitionBy("turn")
    return (
        rows.groupBy("turn", bucket.alias("bucket"))
        .agg(F.sum("size").alias("words"))
        .withColumn("total", F.sum("words").over(source))
        .withColumn("before", F.sum("words").over(source.orderBy("bucket")) - F.col("words"))
        .join(budgets, "turn")
        .withColumn("left", budget - F.col("before"))
        .where("left >= 0 OR before = 0")
        .groupBy("turn")
        .agg(F.max_by(F.struct("bucket", "words", "left"), "bucket").alias("edge"))
        .select("turn", "edge.*")
    )


def _spend(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add the threshold for `rows`, one class of documents, to every source's thresholds.

    `budgets` has turn, share (of its words that a source takes), carried (words
    that earlier classes left over, or less than 0) and thresholds.
    """
    share = F.col("share") * F.col("total") + F.col("carried")
    coarse = _edge(rows, F.shiftright("hash", INSIDE_BITS), budgets, share)
    inside = rows.join(coarse.select("turn", "bucket"), "turn").where(F.shiftright("hash", INSIDE_BITS) == F.col("bucket"))
    fine = _edge(
        inside.select("turn", "hash", "size"), F.col("hash"), coarse.select("turn", F.col("left").alias("budget")), F.col("budget")
    )
    # The document at the edge is taken if that comes nearer to the budget.
    taken = F.col("words") < 2 * F.col("left")
    edges = fine.select(
        "turn",
        (F.col("bucket") + taken.cast("long")).alias("threshold"),
        (F.col("left") - F.when(taken, F.col("words")).otherwise(0)).alias("rest"),
    )
    return budgets.join(edges, "turn", "left").select(
        "turn",
        "share",
        F.coalesce("rest", "carried").alias("carried"),
        F.concat("thresholds", F.array(F.coalesce("threshold", F.lit(0)))).alias("thresholds"),
    )


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    keep_rows: bool = False,
) -> DataFrame:
    """How often the mix takes each document.

    Per row of `docs`: its key, source, size (words), source_size, target (of
    its source, in words) and repeats, from 0 to `max_repeats`. Whole documents
    are taken; a document in more than one pass repeats. Which documents get
    the extra pass depends on their keys' hashes alone, so reruns agree. Rows
    with equal keys (also null) share their fate. Null texts have no words and
    null sources form a source of their own. With `keep_rows`, the whole row of
    `docs` comes along as the struct `row`. An empty table gives an empty result.
    """
    measured = (
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        word_count(text).alias("size"),
        F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS).alias("hash"),
    )
    rows = materialize(docs.select(*measured), "sizes")
    targets = materialize(
        source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats),
        "targets",
    )
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    turns = targets.select(F.col("source").alias("_source"), "turn")
    numbered = rows.join(turns, F.col("source").eqNullSafe(F.col("_source"))).select("turn", "hash", "size")

    budgets = targets.select(
        "turn",
        (ratio - F.floor(ratio)).alias("share"),
        F.lit(0.0).alias("carried"),
        F.array().cast("array<bigint>").alias("thresholds"),
    )
    above = None
    for least in CLASSES:
        some = numbered.where(F.col("size") >= least)
        some = some if above is None else some.where(F.col("size") < above)
        budgets, above = materialize(_spend(some, budgets), "budgets"), least

    of_class = F.array(*map(F.lit, CLASSES))
    threshold = F.get("thresholds", F.array_position(F.transform(of_class, lambda c: c <= F.col("size")), True) - 1)
    plan = (
        targets.withColumn("passes", F.floor(ratio)).join(budgets, "turn").withColumnRenamed("source", "_source")
    )
    # Measuring the documents again is cheaper than joining them to their sizes.
    taken = docs.select(*measured, F.struct(*docs.columns).alias("row")) if keep_rows else rows
    return taken.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("key").alias(key),
        F.col("source").alias(source),
        "size",
        "source_size",
        "target",
        (F.col("passes") + (F.col("hash") < threshold).cast("long")).cast("int").alias("repeats"),
        *(["row"] if keep_rows else []),
    )
