"""Mixing sources to target weights along a time-varying curriculum, with DataFrame functions only.

Every source gets a target: its weight's share of all words, but at most ``most_repeats`` times its
own size; what a source can't use is shared out again by weight. A source's weight also changes
over the training run, from ``1 - slope`` to ``1 + slope`` times its mean. The integral of that
schedule is the source's cumulative demand for words. Its documents, in a fixed random order and
repeated as often as the target asks, supply those words; inverting the demand at the place where
a document's words begin gives the training position, from 0 to 1, at which it is due. A range
sort by position is the training order.

Running totals within a source are split: documents fall into hash buckets, bucket totals are
summed over the buckets and documents within one bucket, so no source is gathered in one task.

Defined results: NULL texts have size 0 and, like all empty texts, are never taken; the NULL source
comes last; repeated rows count, and are placed, one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.llm.rows import written

WEIGHTS = (5.0, 2.0, 1.0)  # by source in code-point order, repeating
SLOPES = (-0.5, 0.0, 0.5)  # heavy sources come early, light ones late
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.when(text.isNull(), 0).otherwise(
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")


def cycled(values: tuple[float, ...], index: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (index % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], slopes: tuple[float, ...],
                   most_repeats: int) -> DataFrame:
    """source, source_size, target and slope, from (source, source_size).

    Targets are the smaller of limit and level times weight, for the one level at which they add
    up to all words. Sources reach their limit in the order of limit per weight, so running sums
    in that order tell which of them do. One row per source passes through these windows.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fill", "place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow - 1)
    ranked = sizes.withColumn("place", F.row_number().over(by_name) - 1) \
        .withColumn("weight", cycled(weights, F.col("place"))) \
        .withColumn("slope", cycled(slopes, F.col("place"))) \
        .withColumn("limit", F.lit(float(most_repeats)) * F.col("source_size")) \
        .withColumn("fill", F.col("limit") / F.col("weight"))
    full = F.coalesce(F.sum("limit").over(filling), F.lit(0.0))
    above = F.sum("weight").over(everything) - F.coalesce(
        F.sum("weight").over(filling), F.lit(0.0))
    return ranked.withColumn("level", (F.sum("source_size").over(everything) - full) / above) \
        .withColumn("level", F.min(F.when(  # of the first source that stays below its limit
            F.col("level") <= F.col("fill"), F.struct("fill", "level"))).over(everything)["level"]) \
        .select("source", "source_size", "slope",
                F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def due(share: Column, slope: Column) -> Column:
    """The time at which the integral of 1 + slope * (2t - 1) from 0 reaches ``share``."""
    start = 1 - slope
    return 2 * share / (start + F.sqrt(start * start + 4 * slope * share))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
             slopes: tuple[float, ...] = SLOPES, most_repeats: int = 3) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken (words, repeats counted) and
    ``positions``, the training positions of its repeats."""
    order = F.xxhash64("doc_id", "size")
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                    .withColumn("bucket", F.pmod(order, F.lit(BUCKETS)).cast("int")), "sizes")
    buckets = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(buckets.groupBy("source").agg(
        F.sum("bucket_size").alias("source_size")), weights, slopes, most_repeats)
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow - 1)
    starts = buckets.withColumn("start", F.coalesce(F.sum("bucket_size").over(before), F.lit(0))) \
        .join(targets.withColumnRenamed("source", "named"),
              F.col("source").eqNullSafe(F.col("named"))) \
        .select(F.col("source").alias("of"), F.col("bucket").alias("at"), "start",
                "source_size", "slope", "target")
    within = Window.partitionBy("source", "bucket").orderBy(order, "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow - 1)
    placed = sizes.withColumn("earlier", F.coalesce(F.sum("size").over(within), F.lit(0))) \
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
    # The source's words run in rounds; a document belongs to a round if the target reaches its
    # middle word, so a source misses its target by half a document at most.
    begins = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda k:
                         k * F.col("source_size") + F.col("start") + F.col("earlier"))
    taken = F.filter(begins, lambda at: (F.col("size") > 0)
                     & (at + F.col("size") / 2 <= F.col("target")))
    return placed.withColumn("positions", F.transform(taken, lambda at: due(
        at / F.col("target"), F.col("slope")))).select(
        "doc_id", "size", "source_size", "target",
        (F.size("positions") * F.col("size")).cast("bigint").alias("taken"), "positions")


def in_training_order(docs: DataFrame, plan: DataFrame, key: Column | None = None) -> DataFrame:
    """The documents, each as often as the plan takes it, with their training ``position`` and
    range-sorted by it. ``key`` is what the plan knows a document by, if not its doc_id; it must be
    unique."""
    due_ids = plan.select(F.col("doc_id").alias("due_id"), F.explode("positions").alias("due_at"))
    return docs.join(due_ids, (docs["doc_id"] if key is None else key) == due_ids["due_id"])\
        .orderBy(due_ids["due_at"], due_ids["due_id"]) \
        .select(*(docs[c] for c in docs.columns), due_ids["due_at"].alias("position"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of all documents, in the order in which they are first due."""
    plan = plan_mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return plan.orderBy(F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0)), "doc_id")
