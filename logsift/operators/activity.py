"""How active topics are: distinct keys of any range of hours, and lasting changes of throughput."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.instants import utc_hour
from logsift.operators.ordered import DEFAULT_WIDTH, running_aggregate
from logsift.schemas import RECORD_KEY

#: Two to this power registers per sketch: a standard error of about 1 %.
SKETCH_BITS = 13
PARTITION = ["topic", "partition"]


def hourly_key_sketches(records: DataFrame) -> DataFrame:
    """One mergeable sketch of the non-null keys per ``topic`` and UTC ``hour``; copies of a record change nothing."""
    return records.groupBy("topic", utc_hour("timestamp").alias("hour")).agg(
        F.hll_sketch_agg(F.when(F.col("key").isNotNull(), F.xxhash64("key")), F.lit(SKETCH_BITS)).alias("keys"))


def distinct_keys(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimated distinct keys per group of hours, from the stored sketches alone."""
    return sketches.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("active_keys"))


def active_keys_by_day(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Per topic and UTC day from its first to its last: distinct keys of that day and the ``days - 1`` before it."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("hour") / 86400).cast("int"))  # UTC, whatever the session's zone
    daily = sketches.groupBy("topic", day.alias("_of")).agg(F.hll_union_agg("keys").alias("keys"))
    spans = daily.groupBy("topic").agg(F.min("_of").alias("_first"), F.max("_of").alias("_last"))
    every = spans.select("topic", F.explode(F.sequence("_first", "_last")).alias("day"))
    reach = daily.select("topic", "keys", F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda n: F.date_add("_of", n))).alias("day"))
    return every.join(distinct_keys(reach, ["topic", "day"]), ["topic", "day"], "left").select(
        "topic", "day", F.coalesce("active_keys", F.lit(0)).cast("long").alias("active_keys"))


def segment(counts: np.ndarray, expected: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series so that ``S * ln(E / S) + penalty``, summed over its segments, is least.

    ``S`` and ``E`` are the sums of counts and of expected counts in a segment.
    Starts that can't be part of a best division any more are left out, so the
    work grows with the length of the segments instead of that of the series.
    """
    total, normal = (np.concatenate([[0.0], np.cumsum(x)]) for x in (counts, expected))
    best, last = np.zeros(len(total)), np.zeros(len(total), int)
    best[0], starts = -penalty, np.zeros(1, int)
    for end in range(1, len(total)):
        s, e = total[end] - total[starts], normal[end] - normal[starts]
        some = s > 0
        cost = np.zeros(len(starts))
        cost[some] = s[some] * np.log(e[some] / s[some])
        value = best[starts] + cost
        pick = int(np.argmin(value))
        best[end], last[end] = value[pick] + penalty, starts[pick]
        starts = np.append(starts[value <= best[end] + 1e-9], end)
    cuts, end = [], len(total) - 1
    while last[end]:
        end = int(last[end])
        cuts.append(end)
    return cuts[::-1]


def throughput_changes(records: DataFrame, penalty: float = 3.0, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Hours at which a partition's throughput changed lastingly, apart from its topic's daily pattern.

    A record counts in the hour of the greatest timestamp up to its offset.
    Tasks get one row per partition and hour, never the records.
    """
    arrived = running_aggregate(records.select(*RECORD_KEY, "timestamp"), PARTITION, "offset", "timestamp", "max", "_arrived", width=width, distinct=True)
    counted = arrived.groupBy(*PARTITION, (F.floor(F.unix_seconds("_arrived") / 3600)).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    topic = Window.partitionBy("topic")
    spanned = counted.withColumn("first", F.min("hour").over(topic)).withColumn("last", F.max("hour").over(topic))
    # the topic's records by hour of day, whatever the partition
    daily = spanned.groupBy("topic", (F.col("hour") % 24).alias("_of_day")).agg(F.sum("n").alias("_n"))
    pattern = daily.groupBy("topic").agg(F.map_from_entries(F.collect_list(F.struct("_of_day", "_n"))).alias("daily"))

    def changes(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = int(rows["first"].iloc[0]), int(rows["last"].iloc[0])
        hours = np.arange(first, last + 1)
        counts = np.zeros(len(hours))
        counts[rows["hour"] - first] = rows["n"]
        of_day = np.bincount(hours % 24, minlength=24)
        daily = dict(rows["daily"].iloc[0])
        expected = np.array([daily.get(h, 0) / max(of_day[h], 1) for h in range(24)])[hours % 24]
        cuts = segment(counts, expected, penalty * math.log(len(hours)))
        rates = [counts[a:b].mean() for a, b in zip([0, *cuts], [*cuts, len(hours)])]
        return pd.DataFrame({"topic": rows["topic"].iloc[0], "partition": rows["partition"].iloc[0], "hour": [first + c for c in cuts],
                             "rate_before": rates[:-1], "rate_after": rates[1:]})

    found = spanned.join(pattern, "topic").groupBy(*PARTITION).applyInPandas(
        changes, "topic string, partition int, hour long, rate_before double, rate_after double")
    return found.select(*PARTITION, F.timestamp_seconds(F.col("hour") * 3600).alias("changed_at"), "rate_before", "rate_after")
