"""Offset and time ranges over each partition of a log.

A range has a start and an end. Each end is an offset spec or an instant; an
instant overrides the spec at its own end only. An instant is a *seek*: in
each partition it becomes the lowest offset whose timestamp is at or after
it, and the records kept are ``start <= offset < end`` whatever their own
timestamps. With out-of-order timestamps a seek keeps some rows outside the
time window and drops some inside it, exactly as a broker seek does.

On a stored table, resolving a range takes one aggregate over the narrow
``(topic, partition, offset, timestamp)`` columns: partial minima per task,
then one row per log partition. The resolved bounds are applied as literal
predicates (pushed into the Parquet scan) for a few dozen partitions, as a
broadcast join for up to ``BROADCAST_PARTITIONS``, and as a shuffled join
beyond that.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.instants import instant_millis, millis_literal
from logsift.functions.offsets import EARLIEST, LATEST, OffsetSpec, parse_offset_spec
from logsift.operators.joins import small_side
from logsift.session import materialize
from logsift.sources.tables import select_topics, topic_names

log = logging.getLogger(__name__)

#: What to do about partitions without a record at or after a start instant: "skip", "error", or a function of their list.
IdleAction = str | Callable[[list[tuple[str, int]]], None]

#: Up to this many partitions, bounds become literal predicates on the scan.
LITERAL_PARTITIONS = 64
#: Up to this many partitions, bounds are broadcast; one row is ~40 bytes.
BROADCAST_PARTITIONS = 100_000


@dataclass(frozen=True)
class LogRange:
    """Where a read starts and ends in every partition.

    ``start_offsets`` / ``end_offsets`` are offset specs; ``start_time`` /
    ``end_time`` are ISO-8601 instants with a zone, which override the spec at
    their end. The default is the whole log, earliest to latest.
    """

    start_offsets: str = "earliest"
    end_offsets: str = "latest"
    start_time: str | None = None
    end_time: str | None = None

    def start_spec(self) -> OffsetSpec | None:
        return None if self.start_time is not None else parse_offset_spec(self.start_offsets, "earliest")

    def end_spec(self) -> OffsetSpec | None:
        return None if self.end_time is not None else parse_offset_spec(self.end_offsets, "latest")

    def start_millis(self) -> int | None:
        return None if self.start_time is None else instant_millis(self.start_time)

    def end_millis(self) -> int | None:
        return None if self.end_time is None else instant_millis(self.end_time)

    def validate(self) -> None:
        """Raise ``ValueError`` for malformed specs or instants, or reversed instants."""
        self.start_spec(), self.end_spec()
        lo, hi = self.start_millis(), self.end_millis()
        if lo is not None and hi is not None and lo > hi:
            raise ValueError(f"start instant {self.start_time} is after end instant {self.end_time}")

    def is_whole(self) -> bool:
        """True when the range is every record, earliest to latest."""
        return (
            self.start_time is None
            and self.end_time is None
            and self.start_spec().kind == "earliest"
            and self.end_spec().kind == "latest"
        )


@dataclass
class RangePlan:
    """Resolved bounds: ``(topic, partition, start, end)`` rows, end exclusive."""

    bounds: list[tuple[str, int, int, int]] | None
    bounds_frame: DataFrame | None = None
    idle: list[tuple[str, int]] = field(default_factory=list)
    whole: bool = False


def _spec_column(spec: OffsetSpec, lo: Column, hi: Column) -> Column:
    """Per partition offset of a spec; null where a JSON spec does not name it."""
    if spec.kind == "earliest":
        return lo
    if spec.kind == "latest":
        return hi
    expr = None
    for topic, parts in spec.offsets.items():
        for part, off in parts.items():
            value = lo if off == EARLIEST else hi if off == LATEST else F.lit(off).cast("long")
            cond = (F.col("topic") == F.lit(topic)) & (F.col("partition") == F.lit(part))
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("long")


def partition_bounds(records: DataFrame, log_range: LogRange) -> DataFrame:
    """One row per stored log partition with its resolved ``start`` and ``end``.

    Columns: topic, partition, lo (lowest stored offset), hi (one past the
    highest), start, end (null when a JSON spec leaves the partition out or a
    start instant finds nothing), idle (a start instant found nothing).
    """
    aggs = [F.min("offset").alias("lo"), (F.max("offset") + 1).alias("hi")]
    start_ms, end_ms = log_range.start_millis(), log_range.end_millis()
    if start_ms is not None:
        aggs.append(F.min(F.when(F.col("timestamp") >= millis_literal(start_ms), F.col("offset"))).alias("seek_start"))
    if end_ms is not None:
        aggs.append(F.min(F.when(F.col("timestamp") >= millis_literal(end_ms), F.col("offset"))).alias("seek_end"))
    stats = records.select("topic", "partition", "offset", "timestamp").groupBy("topic", "partition").agg(*aggs)
    lo, hi = F.col("lo"), F.col("hi")
    start_spec, end_spec = log_range.start_spec(), log_range.end_spec()
    start = F.col("seek_start") if start_spec is None else _spec_column(start_spec, lo, hi)
    end = F.coalesce(F.col("seek_end"), hi) if end_spec is None else _spec_column(end_spec, lo, hi)
    idle = F.col("seek_start").isNull() if start_spec is None else F.lit(False)
    return stats.select("topic", "partition", "lo", "hi", start.alias("start"), end.alias("end"),
                        idle.alias("idle"))


def _named_partitions(log_range: LogRange) -> set[tuple[str, int]]:
    named = set()
    for spec in (log_range.start_spec(), log_range.end_spec()):
        if spec is not None and spec.kind == "json":
            for topic, parts in spec.offsets.items():
                named.update((topic, p) for p in parts)
    return named


def plan_range(records: DataFrame, topics: str, log_range: LogRange, on_idle: IdleAction = "skip") -> RangePlan:
    """Resolve a range to per-partition offset bounds.

    ``records`` must already be limited to ``topics``. Raises ``ValueError``
    when a JSON spec names a topic outside the list or a partition that has no
    stored records. Partitions with nothing at or after a start instant are
    reported; with ``on_idle="error"`` they fail the call, as a broker seek
    with the default strategy does, and with ``"skip"`` they add nothing. A
    function gets the list of all of them instead of the log.
    """
    if on_idle not in ("skip", "error") and not callable(on_idle):
        raise ValueError("on_idle must be 'skip', 'error' or a function")
    log_range.validate()
    names = topic_names(topics)
    named = _named_partitions(log_range)
    unknown_topics = sorted({t for t, _ in named if t not in names})
    if unknown_topics:
        raise ValueError(f"offset spec names topics that are not read: {unknown_topics}")
    if log_range.is_whole():
        return RangePlan(bounds=None, whole=True)
    bounds = partition_bounds(records, log_range)
    rows = bounds.limit(BROADCAST_PARTITIONS + 1).collect()
    if len(rows) > BROADCAST_PARTITIONS:
        present = {(r.topic, r.partition) for r in bounds.where(_in_pairs(named)).collect()} if named else set()
        _check_named(named, present)
        idle = [(r.topic, r.partition) for r in bounds.where("idle").collect()]
        _report_idle(idle, on_idle)
        kept = bounds.where(F.col("start").isNotNull() & F.col("end").isNotNull())
        return RangePlan(bounds=None, bounds_frame=kept.select("topic", "partition", "start", "end"), idle=idle)
    _check_named(named, {(r.topic, r.partition) for r in rows})
    idle = sorted((r.topic, r.partition) for r in rows if r.idle)
    _report_idle(idle, on_idle)
    kept = sorted(
        (r.topic, r.partition, r.start, r.end)
        for r in rows
        if r.start is not None and r.end is not None and r.start < r.end
    )
    return RangePlan(bounds=kept, idle=idle)


def fixed_plan(bounds: DataFrame) -> RangePlan:
    """A plan from ``(topic, partition, start, end)`` rows as they are now, whatever the log gains later."""
    rows = bounds.limit(BROADCAST_PARTITIONS + 1).collect()
    if len(rows) > BROADCAST_PARTITIONS:
        return RangePlan(bounds=None, bounds_frame=materialize(bounds))
    return RangePlan(bounds=sorted((r.topic, r.partition, r.start, r.end) for r in rows))


def _in_pairs(pairs: set[tuple[str, int]]) -> Column:
    cond = F.lit(False)
    for topic, part in pairs:
        cond = cond | ((F.col("topic") == F.lit(topic)) & (F.col("partition") == F.lit(part)))
    return cond


def _check_named(named: set[tuple[str, int]], present: set[tuple[str, int]]) -> None:
    missing = sorted(named - present)
    if missing:
        raise ValueError(f"offset spec names partitions with no records: {missing}")


def _report_idle(idle: list[tuple[str, int]], on_idle: IdleAction) -> None:
    if not idle:
        return
    if on_idle == "error":
        raise ValueError(f"no record at or after the start instant in partitions {idle}")
    if callable(on_idle):
        on_idle(idle)
        return
    log.warning("no record at or after the start instant in %d partition(s), skipped: %s", len(idle), idle)


def apply_plan(records: DataFrame, plan: RangePlan) -> DataFrame:
    """Keep the records inside a resolved plan's bounds."""
    if plan.whole:
        return records
    if plan.bounds_frame is not None:
        b = plan.bounds_frame.withColumnRenamed("topic", "_b_topic").withColumnRenamed("partition", "_b_part")
        joined = records.join(
            b,
            (records["topic"] == b["_b_topic"])
            & (records["partition"] == b["_b_part"])
            & (records["offset"] >= b["start"])
            & (records["offset"] < b["end"]),
        )
        return joined.select(*records.columns)
    if len(plan.bounds) <= LITERAL_PARTITIONS:
        return records.where(offset_ranges_predicate(plan.bounds))
    spark = records.sparkSession
    b = spark.createDataFrame(plan.bounds, "_b_topic string, _b_part int, _b_start long, _b_end long")
    joined = records.join(
        small_side(b),
        (records["topic"] == b["_b_topic"])
        & (records["partition"] == b["_b_part"])
        & (records["offset"] >= b["_b_start"])
        & (records["offset"] < b["_b_end"]),
    )
    return joined.select(*records.columns)


def mark_in_plan(records: DataFrame, plan: RangePlan, out: str) -> DataFrame:
    """Add a boolean column ``out``: whether each record lies inside the plan's bounds."""
    if plan.whole:
        return records.withColumn(out, F.lit(True))
    if plan.bounds is not None and len(plan.bounds) <= LITERAL_PARTITIONS:
        return records.withColumn(out, offset_ranges_predicate(plan.bounds))
    if plan.bounds is not None:
        b = F.broadcast(records.sparkSession.createDataFrame(
            plan.bounds, "_b_topic string, _b_part int, _b_start long, _b_end long"))
    else:
        b = plan.bounds_frame.toDF("_b_topic", "_b_part", "_b_start", "_b_end")
    joined = records.join(b, (records["topic"] == b["_b_topic"]) & (records["partition"] == b["_b_part"]), "left")
    inside = F.coalesce((F.col("offset") >= F.col("_b_start")) & (F.col("offset") < F.col("_b_end")), F.lit(False))
    return joined.withColumn(out, inside).drop("_b_topic", "_b_part", "_b_start", "_b_end")


def offset_ranges_predicate(bounds: list[tuple[str, int, int, int]]) -> Column:
    """``OR`` of ``topic = t AND partition = p AND start <= offset < end``."""
    cond = None
    for topic, part, start, end in bounds:
        one = (
            (F.col("topic") == F.lit(topic))
            & (F.col("partition") == F.lit(part))
            & (F.col("offset") >= F.lit(start))
            & (F.col("offset") < F.lit(end))
        )
        cond = one if cond is None else cond | one
    return cond if cond is not None else F.lit(False)


def read_range(records: DataFrame, topics: str, log_range: LogRange | None = None,
               on_idle: IdleAction = "skip") -> DataFrame:
    """Records of ``topics`` inside ``log_range`` (copies not yet removed)."""
    rng = log_range or LogRange()
    selected = select_topics(records, topics)
    return apply_plan(selected, plan_range(selected, topics, rng, on_idle))
