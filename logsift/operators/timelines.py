"""Records ordered by time across partitions: nearest earlier events, sessions and histories.

A busy moment or key may hold a large share of all rows. Rows are therefore
aggregated by short spans of time first, and windows run over those spans or
inside one of them, never over all rows of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.operators.ordered import aggregate_below, running_aggregate

#: Microseconds in one window of :func:`newest_before`, and in one of :func:`value_spans`.
MOMENT, DAY = 100_000, 86_400_000_000


def newest_before(rows: DataFrame, events: DataFrame, seconds: int, by: Sequence[str], out: str, moment: int = MOMENT) -> DataFrame:
    """Add ``out`` to ``rows``: the newest event at or up to ``seconds`` before each row's ``timestamp``, or null.

    ``out`` has the event's ``timestamp`` and the columns ``by``, of which the
    highest decide between events of one time. Time is cut into spans as long
    as the reach, and an event counts in its own span and in the next, so a row
    finds all it needs in its own. Inside a span rows meet running maxima, so
    none is paired with every event.
    """
    reach = seconds * 1_000_000
    at = F.unix_micros("timestamp")
    span = F.floor(at / F.lit(reach))
    known = events.select(at.alias("pos"), F.explode(F.array(span, span + 1)).alias("_span"), F.struct("timestamp", *by).alias("_event"))
    asked = rows.withColumn("_span", span).withColumn("pos", at + 1)  # events of the row's own time count
    found = aggregate_below(known, asked, ["_span"], F.col("_event"), "max", "_found", moment)
    near = F.unix_micros("_found.timestamp") >= at - F.lit(reach)
    return found.select(*rows.columns, F.when(near, F.col("_found")).alias(out))


def sessions(rows: DataFrame, key: str, gap_minutes: int) -> DataFrame:
    """``key``, ``session_start``, ``session_end`` and ``records`` per run of rows at most ``gap_minutes`` apart.

    Rows of one span as long as the gap always belong together. So they are
    counted by span first, and only spans are put in order.
    """
    gap = gap_minutes * 60_000_000
    spans = rows.groupBy(key, F.floor(F.unix_micros("timestamp") / F.lit(gap)).alias("_span")).agg(
        F.min("timestamp").alias("_low"), F.max("timestamp").alias("_high"), F.count(F.lit(1)).alias("_n"))
    along = Window.partitionBy(key).orderBy("_span")
    apart = F.unix_micros("_low") - F.unix_micros(F.lag("_high").over(along)) > gap
    numbered = spans.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("long")).withColumn("_session", F.sum("_new").over(along))
    return numbered.groupBy(key, "_session").agg(F.min("_low").alias("session_start"), F.max("_high").alias("session_end"),
                                                 F.sum("_n").alias("records")).drop("_session")


def value_spans(changes: DataFrame, key: str, state: Column, width: int = DAY) -> DataFrame:
    """Longest spans of time in which a key's state stays the same: ``key``, ``state``, ``valid_from`` and ``valid_to``.

    ``changes`` has one row per key and ``timestamp``. A null state means that
    there is none, which gives no span. ``valid_to`` is null while a state lasts.
    """
    rows = changes.select(key, "timestamp", F.unix_micros("timestamp").alias("_at"), state.alias("state"))
    before = running_aggregate(rows, [key], "_at", F.struct("_at", "state"), "max", "_before", inclusive=False, width=width)
    turns = before.where(~F.col("state").eqNullSafe(F.col("_before.state"))).withColumn("_back", -F.col("_at"))
    after = running_aggregate(turns, [key], "_back", "timestamp", "min", "valid_to", inclusive=False, width=width)
    return after.where(F.col("state").isNotNull()).select(key, "state", F.col("timestamp").alias("valid_from"), "valid_to")
