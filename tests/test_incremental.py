"""Incremental backups resume, never write a record twice, and catch up in bounded runs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from logsift.plans import incremental
from logsift.sources.tables import read_records, read_table
from tests.conftest import data_root


def _inputs(spark):
    sf = os.path.join(data_root(), "sf0.001")
    # Start from an empty run history so every stored partition has work.
    return (read_records(spark, sf), read_table(spark, sf, "backup_runs").limit(0),
            read_table(spark, sf, "partition_offsets"))


def test_second_run_writes_nothing_new(spark, scratch):
    records, runs, snaps = _inputs(spark)
    first = incremental.incremental_backup_run(records, runs, snaps, f"{scratch}/b", f"{scratch}/log")
    n = first.count()
    assert n > 0
    second = incremental.incremental_backup_run(records, runs, snaps, f"{scratch}/b", f"{scratch}/log")
    assert second.count() == 0
    log = spark.read.parquet(f"{scratch}/log")
    assert log.agg(F.sum("rows_written")).first()[0] == n


def test_restart_before_recording_rewrites_the_same_folder(spark, scratch):
    records, runs, snaps = _inputs(spark)
    history = incremental.run_history(spark, runs, f"{scratch}/log")
    run_id = incremental.next_run_id(history)
    a = sorted(incremental.incremental_backup_run(records, runs, snaps, f"{scratch}/b", f"{scratch}/log-a")
               .collect())
    b = sorted(incremental.incremental_backup_run(records, runs, snaps, f"{scratch}/b", f"{scratch}/log-b")
               .collect())
    assert a == b
    assert os.path.isdir(f"{scratch}/b/run-{run_id}")
    assert len([d for d in os.listdir(f"{scratch}/b") if d.startswith("run-")]) == 1


def test_catch_up_uses_bounded_runs_and_covers_everything(spark, scratch):
    records, runs, snaps = _inputs(spark)
    whole = incremental.incremental_backup_run(records, runs, snaps, f"{scratch}/w", f"{scratch}/wlog").count()
    got = incremental.catch_up_runs(records, runs, snaps, f"{scratch}/c", f"{scratch}/clog", max_offsets=40)
    rows = got.collect()
    assert all(r.to_offset - r.from_offset <= 40 for r in rows)
    assert sum(r.rows_written for r in rows) == whole
    spans = incremental.pending_spans(records, runs, snaps)
    rounds = sum(-(-(s.end - s.resume) // 40) for s in spans if s.end > s.resume)
    assert len(rows) == rounds


def test_catch_up_continues_after_a_stop(spark, scratch):
    records, runs, snaps = _inputs(spark)
    full = incremental.catch_up_runs(records, runs, snaps, f"{scratch}/c1", f"{scratch}/log1", max_offsets=40)
    full_rows = sorted((r.topic, r.partition, r.from_offset, r.to_offset) for r in full.collect())
    partial_log = f"{scratch}/log2"
    first = spark.read.parquet(f"{scratch}/log1").orderBy("run_id").limit(3)
    first.write.parquet(partial_log)
    rest = incremental.catch_up_runs(records, runs, snaps, f"{scratch}/c2", partial_log, max_offsets=40)
    resumed = sorted((r.topic, r.partition, r.from_offset, r.to_offset) for r in rest.collect())
    done = sorted((r.topic, r.partition, r.from_offset, r.to_offset) for r in first.collect())
    assert sorted(done + resumed) == full_rows
