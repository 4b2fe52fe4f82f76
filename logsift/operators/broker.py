"""Reports that compare the stored log with the broker's offset snapshots.

Snapshots are small (one row per partition per observation); every report
first reduces them to one row per partition with hash aggregates, then joins
that to per-partition aggregates of the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.operators.joins import small_side
from logsift.schemas import RECORD_KEY
from logsift.session import materialize

PARTITION = ["topic", "partition"]


def latest_offset_snapshot(snapshots: DataFrame) -> DataFrame:
    """Per partition: the newest snapshot (ties: largest end) and the newest answered start.

    Both are ``max`` of a struct, so repeated snapshot rows change nothing and
    need no de-duplication shuffle first.
    """
    newest = snapshots.groupBy(*PARTITION).agg(
        F.max(F.struct("observed_at", "log_end_offset")).alias("_n"),
        F.max(F.when(F.col("log_start_offset").isNotNull(),
                     F.struct("observed_at", "log_start_offset"))).alias("_s"),
    )
    return newest.select(
        *PARTITION,
        F.col("_n.observed_at").alias("observed_at"),
        F.col("_s.log_start_offset").alias("log_start_offset"),
        F.col("_n.log_end_offset").alias("log_end_offset"),
    )


def stored_ends(records: DataFrame) -> DataFrame:
    """Per partition: lowest stored offset and one past the highest."""
    return records.groupBy(*PARTITION).agg(
        F.min("offset").alias("stored_start"), (F.max("offset") + 1).alias("stored_end"))


def stored_lag_report(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per partition in either table: how far the stored copy lags the broker's end."""
    latest = latest_offset_snapshot(snapshots).select(*PARTITION, F.col("log_end_offset").alias("broker_end"))
    joined = stored_ends(records).select(*PARTITION, "stored_end").join(latest, PARTITION, "full_outer")
    return joined.select(*PARTITION, "stored_end", "broker_end",
                         (F.col("broker_end") - F.col("stored_end")).alias("lag"))


def retention_loss_check(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Partitions whose stored start lies below the broker's retained start.

    ``lost`` counts distinct stored offsets below the broker start. The
    per-partition starts are broadcast to the records while they are few; the
    count is then a hash aggregate over record keys.
    """
    starts = materialize(latest_offset_snapshot(snapshots).where(F.col("log_start_offset").isNotNull())
                         .select(*PARTITION, F.col("log_start_offset").alias("broker_start")))
    below = (records.select(*RECORD_KEY).join(small_side(starts), PARTITION)
             .where(F.col("offset") < F.col("broker_start"))
             .select(*RECORD_KEY, "broker_start").distinct()
             .groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("lost")))
    ends = stored_ends(records).select(*PARTITION, "stored_start")
    return (ends.join(starts, PARTITION).where(F.col("stored_start") < F.col("broker_start"))
            .join(below, PARTITION, "left")
            .select(*PARTITION, "stored_start", "broker_start",
                    F.coalesce("lost", F.lit(0)).cast("long").alias("lost")))


def retention_expiry_candidates(records: DataFrame, topics: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per partition of a time-retained topic: records past retention, oldest kept offset.

    The reference time is the newest snapshot. Retention applies to topics
    with ``cleanup_policy = 'delete'`` and a positive ``retention_ms``.
    """
    policy = (topics.where((F.col("cleanup_policy") == "delete") & (F.col("retention_ms") > 0))
              .select("topic", "retention_ms").dropDuplicates(["topic"]))
    now_ms = snapshots.agg(F.unix_millis(F.max("observed_at"))).first()[0]
    if now_ms is None:
        return records.sparkSession.createDataFrame(
            [], "topic string, partition int, expired bigint, oldest_kept_offset bigint")
    cutoff = F.timestamp_millis(F.lit(now_ms) - F.col("retention_ms"))
    rows = records.select(*RECORD_KEY, "timestamp").join(small_side(policy), "topic") \
        .withColumn("_expired", F.col("timestamp") < cutoff).select(*RECORD_KEY, "_expired") \
        .dropDuplicates(RECORD_KEY)
    return rows.groupBy(*PARTITION).agg(
        F.count(F.when(F.col("_expired"), 1)).alias("expired"),
        F.min(F.when(~F.col("_expired"), F.col("offset"))).alias("oldest_kept_offset"),
    )
