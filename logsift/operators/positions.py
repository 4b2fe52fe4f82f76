"""Reports on record positions: offset gaps, late records, idle partitions, seeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.instants import instant_millis, millis_literal, utc_hour
from logsift.operators.ordered import DEFAULT_WIDTH, running_aggregate
from logsift.operators.ranges import LogRange, mark_in_plan, plan_range
from logsift.schemas import RECORD_KEY
from logsift.session import materialize
from logsift.sources.tables import select_topics

PARTITION = ["topic", "partition"]


def offset_gap_report(records: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Holes between consecutive stored offsets of each partition."""
    offsets = records.select(*RECORD_KEY)
    prev = running_aggregate(offsets, PARTITION, "offset", "offset", "max", "_prev",
                             inclusive=False, width=width, distinct=True)
    return prev.where(F.col("offset") > F.col("_prev") + 1).select(
        "topic", "partition",
        (F.col("_prev") + 1).alias("gap_start"),
        F.col("offset").alias("gap_end"),
        (F.col("offset") - F.col("_prev") - 1).alias("missing"),
    )


def late_records(records: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Records whose timestamp is below the greatest timestamp of a lower offset."""
    rows = records.select(*RECORD_KEY, "timestamp")
    ms = F.unix_millis("timestamp")
    prev = running_aggregate(rows, PARTITION, "offset", ms, "max", "_prev_ms",
                             inclusive=False, width=width, distinct=True)
    return prev.where(F.col("_prev_ms") > ms).select(
        *RECORD_KEY, "timestamp", (F.col("_prev_ms") - ms).alias("lateness_ms"))


def idle_partition_report(records: DataFrame, threshold_hours: int = 24) -> DataFrame:
    """Partitions whose newest record is over ``threshold_hours`` older than their topic's."""
    last = records.groupBy(*PARTITION).agg(F.max("timestamp").alias("last_ts"))
    topic_last = F.max("last_ts").over(Window.partitionBy("topic"))
    diff_us = F.unix_micros(F.col("topic_last_ts")) - F.unix_micros(F.col("last_ts"))
    hour_us = 3_600_000_000
    return (last.withColumn("topic_last_ts", topic_last)
            .where(diff_us > F.lit(threshold_hours * hour_us))
            .select(*PARTITION, "last_ts", "topic_last_ts",
                    F.floor(diff_us / F.lit(hour_us)).cast("long").alias("idle_hours")))


def offsets_for_times_index(records: DataFrame, start: str, end: str) -> DataFrame:
    """Per partition and whole UTC hour in ``[start, end)``: where a seek to it starts.

    ``seek_offset`` is the lowest offset whose timestamp is at or after the
    hour. Each record only lowers the minimum of its own hour (records at or
    after ``end`` all share the last slot), and a suffix minimum over the
    hours, newest first, turns those into seeks. The window runs over one row
    per partition and hour, never over records.
    """
    lo_ms, hi_ms = instant_millis(start), instant_millis(end)
    lo, hi = millis_literal(lo_ms), millis_literal(hi_ms)
    slot = F.when(F.col("timestamp") >= hi, hi).otherwise(utc_hour("timestamp"))
    mins = materialize(records.where(F.col("timestamp") >= lo)
                       .groupBy(*PARTITION, slot.alias("hour"))
                       .agg(F.min("offset").alias("_m")))
    hours = (mins.select(*PARTITION).distinct()
             .withColumn("hour", F.explode(F.sequence(utc_hour(lo), hi, F.expr("INTERVAL 1 HOUR")))))
    grid = hours.join(mins, [*PARTITION, "hour"], "left")
    later = Window.partitionBy(*PARTITION).orderBy(F.col("hour").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    return (grid.withColumn("seek_offset", F.min("_m").over(later))
            .where((F.col("hour") < hi) & (F.col("hour") >= lo) & F.col("seek_offset").isNotNull())
            .select(*PARTITION, "hour", "seek_offset"))


def time_seek_discrepancy(records: DataFrame, topic: str, start: str, end: str) -> DataFrame:
    """Records on which a time seek and a plain time filter disagree."""
    selected = select_topics(records, topic)
    plan = plan_range(selected, topic, LogRange(start_time=start, end_time=end))
    ts = F.col("timestamp")
    in_filter = (ts >= millis_literal(instant_millis(start))) & (ts < millis_literal(instant_millis(end)))
    marked = mark_in_plan(selected.select(*RECORD_KEY, "timestamp"), plan, "_seek")
    flagged = marked.withColumn("_filter", in_filter)
    return (flagged.where(F.col("_seek") != F.col("_filter"))
            .dropDuplicates(RECORD_KEY)
            .select(*RECORD_KEY, "timestamp",
                    F.when(F.col("_seek"), "seek_only").otherwise("filter_only").alias("side")))
