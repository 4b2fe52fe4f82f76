"""Incremental backups that resume where the last successful run stopped.

Per partition, a run copies ``resume <= offset < end``: ``resume`` is the
largest ``to_offset`` of a succeeded run (else the lowest stored offset) and
``end`` is the broker's latest end offset (else one past the highest stored
offset). Each run writes its slice to its own folder, then appends one row
per partition to a run log with the same columns as ``backup_runs``.

A run's id and folder follow from the recorded history alone. A job stopped
after writing but before recording therefore rewrites the same folder when
restarted, and no row is written twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift import sinks
from logsift.operators.broker import latest_offset_snapshot
from logsift.operators.compaction import folder_exists
from logsift.operators.joins import SMALL_ROWS
from logsift.operators.ranges import RangePlan, apply_plan
from logsift.operators.records import decode, distinct_records
from logsift.session import fresh_folder
from logsift.sources.tables import raw_records, read_records, read_table

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("to_offset", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("out_path", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)
RUN_COLUMNS = [f.name for f in RUN_SCHEMA.fields]


@dataclass(frozen=True, order=True)
class PartitionSpan:
    topic: str
    partition: int
    resume: int
    end: int


def run_history(spark: SparkSession, given: DataFrame, run_log: str) -> DataFrame:
    """Recorded runs: a given history plus the runs this job has logged."""
    history = given.select(*RUN_COLUMNS)
    if folder_exists(spark, run_log):
        history = history.unionByName(spark.read.schema(RUN_SCHEMA).parquet(run_log).select(*RUN_COLUMNS))
    return history


def pending_spans(records: DataFrame, history: DataFrame, snapshots: DataFrame) -> list[PartitionSpan]:
    """Per stored partition: where the next run resumes and where the log ends.

    One aggregate over the narrow offset column of the records, one over the
    run history and one over the snapshots; the result has one row per
    log partition, which a broker's own metadata holds in memory too.
    """
    stored = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("lo"), (F.max("offset") + 1).alias("hi"))
    done = history.where(F.col("status") == "succeeded").groupBy("topic", "partition").agg(
        F.max("to_offset").alias("done"))
    ends = latest_offset_snapshot(snapshots).select("topic", "partition", F.col("log_end_offset").alias("end"))
    spans = (stored.join(done, ["topic", "partition"], "left").join(ends, ["topic", "partition"], "left")
             .select("topic", "partition", F.coalesce("done", "lo").alias("resume"),
                     F.coalesce("end", "hi").alias("end")))
    return sorted(PartitionSpan(r.topic, r.partition, r.resume, r.end) for r in spans.collect())


def next_run_id(history: DataFrame) -> int:
    top = history.agg(F.max("run_id")).first()[0]
    return 1 if top is None else int(top) + 1


def write_run(records: DataFrame, slices: list[tuple[str, int, int, int]], folder: str, run_id: int,
              run_log: str, started: dt.datetime) -> DataFrame:
    """Write one run's slices to ``folder`` and log one succeeded row per partition."""
    spark = records.sparkSession
    rows = distinct_records(decode(raw_records(apply_plan(records, RangePlan(bounds=slices)))))
    sinks.write_parquet(rows, folder)
    written = sinks.read_parquet(spark, folder)
    counts = {(r.topic, r.partition): r.n for r in
              written.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n")).collect()}
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    log_rows = [
        (run_id + i, t, p, s, e, started, finished, "succeeded", folder, counts.get((t, p), 0))
        for i, (t, p, s, e) in enumerate(slices)
    ]
    if log_rows:
        spark.createDataFrame(log_rows, RUN_SCHEMA).write.mode("append").parquet(run_log)
    return written


def incremental_backup_run(records: DataFrame, given_runs: DataFrame, snapshots: DataFrame,
                           out_root: str, run_log: str) -> DataFrame:
    """Back up every partition from its resume offset to the log's end; returns rows written."""
    spark = records.sparkSession
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    history = run_history(spark, given_runs, run_log)
    spans = pending_spans(records, history, snapshots)
    run_id = next_run_id(history)
    slices = [(s.topic, s.partition, s.resume, s.end) for s in spans if s.resume < s.end]
    return write_run(records, slices, f"{out_root.rstrip('/')}/run-{run_id}", run_id, run_log, started)


def catch_up_runs(records: DataFrame, given_runs: DataFrame, snapshots: DataFrame, out_root: str,
                  run_log: str, max_offsets: int = 100_000) -> DataFrame:
    """Bounded runs of at most ``max_offsets`` offsets until every partition is caught up.

    Each round writes one folder holding the next slice of every partition
    still behind, and records its runs before the next round starts. A
    restarted job recomputes the resume offsets from the log, so it
    continues after the last recorded round. Returns the runs recorded.
    """
    if max_offsets <= 0:
        raise ValueError("max_offsets must be positive")
    spark = records.sparkSession
    history = run_history(spark, given_runs, run_log)
    first_id = next_run_id(history)
    spans = pending_spans(records, history, snapshots)
    position = {(s.topic, s.partition): s.resume for s in spans}
    while True:
        slices = []
        for s in spans:
            start = position[(s.topic, s.partition)]
            if start < s.end:
                stop = min(start + max_offsets, s.end)
                slices.append((s.topic, s.partition, start, stop))
                position[(s.topic, s.partition)] = stop
        if not slices:
            break
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        run_id = next_run_id(run_history(spark, given_runs, run_log))
        write_run(records, slices, f"{out_root.rstrip('/')}/run-{run_id}", run_id, run_log, started)
    if not folder_exists(spark, run_log):
        return spark.createDataFrame([], "topic string, partition int, from_offset bigint, to_offset bigint, "
                                         "rows_written bigint")
    return (spark.read.schema(RUN_SCHEMA).parquet(run_log).where(F.col("run_id") >= first_id)
            .select("topic", "partition", "from_offset", "to_offset", "rows_written"))


def incremental_backup(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       run_log: str | None = None) -> DataFrame:
    """Back up each partition from where the last successful run stopped."""
    root = out_dir or fresh_folder(spark, "incremental")
    return incremental_backup_run(read_records(spark, data_dir), read_table(spark, data_dir, "backup_runs"),
                                  read_table(spark, data_dir, "partition_offsets"), root,
                                  run_log or f"{root}/_runs")


def backup_catch_up(spark: SparkSession, data_dir: str, max_offsets: int = 100_000,
                    out_dir: str | None = None, run_log: str | None = None) -> DataFrame:
    """Repeat bounded incremental runs until the stored copy reaches the broker's end."""
    root = out_dir or fresh_folder(spark, "catch-up")
    return catch_up_runs(read_records(spark, data_dir), read_table(spark, data_dir, "backup_runs"),
                         read_table(spark, data_dir, "partition_offsets"), root,
                         run_log or f"{root}/_runs", max_offsets)
