"""Mix sources to target weights by hash thresholds.

Every document has a fixed place between 0 and 1 by the hash of its key. A
source gives all documents below a threshold, so a larger budget takes all
that a smaller one takes. Thresholds come from histograms: words are summed
by source and hash bucket, and only the bucket that holds the threshold is
split further. Nothing is sorted, and the texts themselves are not moved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.operators.joins import small_side
from logsift.session import materialize

WORD = "[^\\x20\\x09-\\x0D]+"
#: Each level splits a bucket in 2**BITS; documents that agree on all levels are taken together.
BITS, LEVELS = 12, 3


def place(key: str) -> Column:
    """A whole number from 0 up to ``2 ** (BITS * LEVELS)`` that depends on the key alone."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - BITS * LEVELS)


def word_count(text: str) -> Column:
    """Words of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Add ``target`` to ``source``, ``source_size``: all words shared out by weight.

    Sources in order of their name, null last, get ``weights`` in turn. No
    target exceeds ``most`` times its source's size; what is over goes to the
    others by weight. The table has one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    filled = Window.orderBy(F.col("_full_at"), F.col("source").asc_nulls_last())
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # sources are full in order of size by weight; the level is what the rest then get for each unit of weight
    return sizes.withColumn("_weight", turn[(F.row_number().over(ordered) - 1) % len(weights)]) \
        .withColumn("_full_at", most * F.col("source_size") / F.col("_weight")) \
        .withColumn("_level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0)))
                    / F.sum("_weight").over(after)) \
        .withColumn("_level", F.max(F.when(F.col("_full_at") > F.col("_level"), F.col("_level"))).over(everything)) \
        .withColumn("target", F.least(most * F.col("source_size"), F.coalesce(F.col("_level") * F.col("_weight"), most * F.col("source_size")))) \
        .drop("_weight", "_full_at", "_level")


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to ``targets`` the ``copies`` that every document gives and the ``limit`` below which it gives one more.

    ``sized`` has ``source``, ``place`` and ``size``. Targets are met to half a document.
    """
    state = targets.withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)) \
        .withColumn("_rest", F.col("target") - F.col("copies") * F.col("source_size")).withColumn("limit", F.lit(0).cast("long"))
    state = materialize(state)
    for level in range(LEVELS):
        shift = BITS * (LEVELS - 1 - level)
        left = state.select(F.col("source").alias("_source"), "limit", "_rest")
        inside = sized.join(small_side(left), F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("place", shift + BITS) == F.col("limit")))
        summed = inside.groupBy("_source", F.shiftright("place", shift).alias("_bucket")).agg(F.sum("size").alias("_size"), F.first("_rest").alias("_rest"))
        before = F.coalesce(F.sum("_size").over(Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        last = level == LEVELS - 1
        reached = before + F.col("_size") / 2 >= F.col("_rest") if last else before + F.col("_size") > F.col("_rest")
        found = summed.withColumn("_before", before).withColumn("_reached", reached).groupBy("_source").agg(
            F.min(F.when(F.col("_reached"), F.struct("_bucket", "_before"))).alias("_at"), F.max("_bucket").alias("_last"), F.max(F.col("_before")).alias("_most"))
        state = materialize(state.join(found, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            *targets.columns, "copies",
            (F.col("_rest") - F.coalesce("_at._before", F.lit(0))).alias("_rest"),
            F.coalesce("_at._bucket", F.col("_last") + 1, F.shiftleft("limit", BITS)).alias("limit")))
    return state.drop("_rest")


class SourceMix:
    """How often each document of a table enters a mix of its sources; the same for every run."""

    def __init__(self, docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0,
                 key: str = "doc_id", source: str = "source", text: str = "text"):
        self.source, self.key = source, key
        self.sized = materialize(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"), place(key).alias("place")))
        sizes = self.sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        self.plan = thresholds(self.sized, target_sizes(sizes, weights, most))

    def times(self, rows: DataFrame, source: str, place: Column) -> DataFrame:
        """``rows`` with their source's plan and ``_times``, the copies that the mix takes of each."""
        plan = self.plan.withColumnRenamed("source", "_source")
        return rows.join(small_side(plan), F.col(source).eqNullSafe(F.col("_source")), "left") \
            .withColumn("_times", F.col("copies") + (place < F.col("limit")).cast("long")).drop("_source", "copies", "limit")

    def report(self) -> DataFrame:
        """For every document its ``size`` in words, its source's size and target, and the words ``taken``."""
        return self.times(self.sized, "source", F.col("place")).select(
            F.col("key").alias(self.key), "size", "source_size", "target", (F.col("_times") * F.col("size")).alias("taken"))

    def apply(self, docs: DataFrame) -> DataFrame:
        """The mix: rows of ``docs`` as often as it takes them, with their own columns."""
        columns = [F.col(f"`{c}`") for c in docs.columns]
        rows = docs.select(F.struct(*columns).alias("_doc"), F.col(self.source).alias("_of"), place(self.key).alias("_place"))
        copies = F.explode(F.array_repeat(F.lit(1), F.col("_times").cast("int")))  # none for documents that the mix leaves out
        return self.times(rows, "_of", F.col("_place")).withColumn("_copy", copies).select("_doc.*")
