"""Where consumer groups resume after a topic was replayed from its backup.

The replayed log has new offsets, and it may lack records, repeat them or hold
them in another order. Records are therefore matched by content, and a group's
committed position in the old log becomes a position in the new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.operators.joins import small_side
from logsift.operators.ordered import DEFAULT_WIDTH, aggregate_below
from logsift.schemas import RECORD_KEY
from logsift.session import materialize

PARTITION = ["topic", "partition"]
#: Equal records agree in these columns; a digest stands for the bytes of key and value.
CONTENT = [*PARTITION, "timestamp", "_payload"]


def _contents(records: DataFrame) -> DataFrame:
    """Positions with what equal records agree in; copies stay."""
    digests = [F.coalesce(F.sha2(c, 256), F.lit("-")) for c in ("key", "value")]  # null differs from empty
    return records.select(*RECORD_KEY, "timestamp", F.unhex(F.sha2(F.concat(*digests), 256)).alias("_payload"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Newest committed position per group and partition (ties: the largest offset)."""
    newest = commits.groupBy("consumer_group", *PARTITION).agg(F.max(F.struct("committed_at", "committed_offset")).alias("_c"))
    return newest.select("consumer_group", *PARTITION, "_c.committed_offset")


def resume_positions(source: DataFrame, restored: DataFrame, commits: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Per group and restored partition: the lowest offset of the new log that the group hasn't read.

    A restored record is read when the last source record equal to it lies
    below the committed offset. ``repeated`` counts the read records that the
    group meets again, ``lost`` the unread source records that weren't
    restored. Groups aren't paired with records: all four figures are running
    aggregates in offset order, read off at each group's position. The groups
    are few, so each figure is computed before the next one builds on it.
    """
    ends = materialize(restored.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("_end")))
    old = _contents(source.join(small_side(ends.select(*PARTITION)), PARTITION, "left_semi"))
    new = _contents(restored)
    last = old.groupBy(*CONTENT).agg(F.max("offset").alias("last"))
    replayed = materialize(new.join(last, CONTENT, "left").select(*RECORD_KEY, "last").dropDuplicates(RECORD_KEY))
    missing = materialize(old.join(new.select(*CONTENT).distinct(), CONTENT, "left_anti").select(*RECORD_KEY).distinct())
    known = replayed.where(F.col("last").isNotNull())
    foreign = replayed.where(F.col("last").isNull()).groupBy(*PARTITION).agg(F.min("offset").alias("_foreign"))

    def read_off(points: DataFrame, pos: Column, marks: DataFrame, value: Column, how: str, out: str) -> DataFrame:
        return materialize(aggregate_below(points.withColumn("pos", pos), marks, PARTITION, value, how, out, width))

    groups = latest_commits(commits).join(ends, PARTITION).join(foreign, PARTITION, "left")
    # Below one less the negated position lies what is at or above the position.
    from_commit = groups.withColumn("pos", 1 - F.col("committed_offset"))
    found = read_off(known, -F.col("last"), from_commit, F.col("offset"), "min", "_unread")
    found = read_off(missing, -F.col("offset"), found, F.lit(1), "sum", "lost")
    found = read_off(known, F.col("last"), found.withColumn("pos", F.col("committed_offset")), F.lit(1), "sum", "_read")
    found = found.withColumn("resume_offset", F.coalesce(F.least("_unread", "_foreign"), F.col("_end")))
    found = read_off(replayed, F.col("offset"), found.withColumn("pos", F.col("resume_offset")), F.lit(1), "sum", "_passed")
    return found.select("consumer_group", *PARTITION, "committed_offset", "resume_offset",
                        (F.col("_read") - F.col("_passed")).alias("repeated"), "lost")
