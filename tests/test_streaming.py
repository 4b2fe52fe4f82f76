"""Streaming jobs give the same final output whether or not they were stopped and restarted."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import functions as F

from logsift.functions.instants import utc_hour
from logsift.operators.compaction import compacted_snapshot, read_archive
from logsift.plans.search import search_records
from logsift.schemas import RECORD_KEY, STORED_COLUMNS
from logsift.sources.tables import read_records
from logsift.streaming import jobs
from tests.conftest import data_root


def _split(spark, folder, parts):
    """Write the small stored log as several files, with repeated copies, into ``folder``."""
    records = read_records(spark, os.path.join(data_root(), "sf0.001")).select(*STORED_COLUMNS)
    chunks = records.randomSplit([1.0] * parts, seed=3)
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{folder}/part{i}"
        chunk.unionByName(chunks[0].limit(20)).coalesce(1).write.parquet(path)
        paths.append(path)
    return records, paths


def _feed(source, paths, upto):
    os.makedirs(source, exist_ok=True)
    for path in paths[:upto]:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = f"{source}/{os.path.basename(path)}-{name}"
                if not os.path.exists(target):
                    os.link(f"{path}/{name}", target)


def _run(query):
    query.awaitTermination()


def test_backup_stream_is_exactly_once_across_restarts(spark, scratch):
    records, paths = _split(spark, f"{scratch}/parts", 4)
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for upto in (1, 3, 4):
        _feed(source, paths, upto)
        stream = jobs.read_record_stream(spark, source, max_files_per_trigger=1)
        _run(jobs.backup_stream_to_parquet(stream, "payments", out, ckpt, available_now=True))
    got = jobs.read_stream_output(spark, out, "parquet")
    want = search_records(records, "payments")
    assert got.count() == want.count()
    assert got.select(*RECORD_KEY).distinct().count() == got.count()
    assert sorted(got.collect()) == sorted(want.collect())


def test_search_stream_to_jsonl_restarts(spark, scratch):
    records, paths = _split(spark, f"{scratch}/parts", 3)
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for upto in (2, 3):
        _feed(source, paths, upto)
        stream = jobs.read_record_stream(spark, source, max_files_per_trigger=1)
        _run(jobs.search_stream_to_jsonl(stream, "app-logs", "(?i)failed", out, ckpt, available_now=True))
    got = jobs.read_stream_output(spark, out, "jsonl")
    want = search_records(records, "app-logs", value_regex="(?i)failed")
    assert sorted(r.offset for r in got.collect()) == sorted(r.offset for r in want.collect())


def test_archive_stream_equals_batch_merge(spark, scratch):
    records, paths = _split(spark, f"{scratch}/parts", 3)
    source, archive, ckpt = f"{scratch}/src", f"{scratch}/archive", f"{scratch}/ckpt"
    for upto in (1, 3):
        _feed(source, paths, upto)
        stream = jobs.read_record_stream(spark, source, max_files_per_trigger=1)
        _run(jobs.dedupe_stream_to_archive(stream, archive, ckpt, available_now=True))
    got = read_archive(spark, archive)
    assert got.count() == records.select(*RECORD_KEY).distinct().count()
    assert got.select(*RECORD_KEY).distinct().count() == got.count()


def test_batch_replayed_after_a_crash_is_not_duplicated(spark, scratch):
    records, paths = _split(spark, f"{scratch}/parts", 3)
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    _feed(source, paths, 3)
    stream = jobs.read_record_stream(spark, source, max_files_per_trigger=1)
    _run(jobs.backup_stream_to_parquet(stream, "payments", out, ckpt, available_now=True))
    last = max(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    # A run that wrote its last batch but stopped before committing it.
    os.remove(f"{ckpt}/commits/{last}")
    if os.path.exists(f"{ckpt}/commits/.{last}.crc"):
        os.remove(f"{ckpt}/commits/.{last}.crc")
    stream = jobs.read_record_stream(spark, source, max_files_per_trigger=1)
    _run(jobs.backup_stream_to_parquet(stream, "payments", out, ckpt, available_now=True))
    assert os.path.exists(f"{ckpt}/commits/{last}")
    got = jobs.read_stream_output(spark, out, "parquet")
    want = search_records(records, "payments")
    assert got.select(*RECORD_KEY).distinct().count() == got.count()
    assert sorted(got.collect()) == sorted(want.collect())


def test_compacted_state_stream_matches_snapshot(spark, scratch):
    records, paths = _split(spark, f"{scratch}/parts", 3)
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for upto in (2, 3):
        _feed(source, list(reversed(paths)), upto)
        stream = jobs.read_record_stream(spark, source, max_files_per_trigger=1)
        _run(jobs.compacted_state_stream(stream, "user-profiles", out, ckpt, available_now=True))
    got = jobs.read_compacted_state(spark, out)
    want = compacted_snapshot(records.where(F.col("topic") == "user-profiles"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_hourly_counts_stream_counts_each_record_once(spark, scratch):
    records = read_records(spark, os.path.join(data_root(), "sf0.001")).select(*STORED_COLUMNS)
    cuts = [F.lit(c).cast("timestamp") for c in ("2026-03-11T00:00:00Z", "2026-03-21T00:00:00Z")]
    parts = [records.where(F.col("timestamp") < cuts[0]),
             records.where((F.col("timestamp") >= cuts[0]) & (F.col("timestamp") < cuts[1])),
             records.where(F.col("timestamp") >= cuts[1])]
    paths = []
    for i, part in enumerate(parts):
        path = f"{scratch}/parts/part{i}"
        # Copies of its own records and of the first part's, which arrive late.
        part.unionByName(part.limit(15)).unionByName(parts[0].limit(10)).coalesce(1).write.parquet(path)
        paths.append(path)
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for upto in (1, 3):
        _feed(source, paths, upto)
        stream = jobs.read_record_stream(spark, source, max_files_per_trigger=1)
        _run(jobs.hourly_match_counts_stream(stream, "ERROR", out, ckpt, available_now=True))
    got = sorted((r.topic, r.hour, r.matches) for r in jobs.read_hourly_counts(spark, out).collect())
    all_topics = ",".join(r.topic for r in records.select("topic").distinct().collect())
    want = (search_records(records, all_topics, value_regex="ERROR").dropDuplicates(RECORD_KEY)
            .groupBy("topic", utc_hour("timestamp").alias("hour")).count().collect())
    assert got == sorted((r.topic, r.hour, r["count"]) for r in want)


def _final_hours_by_brute_force(records, value_regex, lateness_hours):
    """Hourly counts of distinct matches, kept where the hour ended by the watermark."""
    topics = ",".join(r.topic for r in records.select("topic").distinct().collect())
    matches = search_records(records, topics, value_regex=value_regex).dropDuplicates(RECORD_KEY).collect()
    newest = max(r.timestamp for r in matches)
    watermark = newest - timedelta(hours=lateness_hours)
    counts = {}
    for r in matches:
        hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
        if hour + timedelta(hours=1) <= watermark:
            counts[(r.topic, hour)] = counts.get((r.topic, hour), 0) + 1
    return sorted((t, h, n) for (t, h), n in counts.items())


def test_final_hours_stream_emits_only_closed_hours_on_odd_rows(spark, scratch):
    odd = os.path.join(data_root(), "odd")
    records = read_records(spark, odd).select(*STORED_COLUMNS)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    stream = jobs.read_record_stream(spark, f"{odd}/{{records}}.parquet")
    _run(jobs.final_hourly_counts_stream(stream, "ERROR|failed", out, ckpt, lateness="6 hours",
                                         available_now=True))
    got = sorted(tuple(r) for r in jobs.read_final_hourly_counts(spark, out).collect())
    assert got == _final_hours_by_brute_force(records, "ERROR|failed", 6)


def test_final_hours_stream_restarts_without_repeating_hours(spark, scratch):
    records = read_records(spark, os.path.join(data_root(), "sf0.001")).select(*STORED_COLUMNS)
    cut = F.lit("2026-03-15T00:00:00Z").cast("timestamp")
    early, late = records.where(F.col("timestamp") < cut), records.where(F.col("timestamp") >= cut)
    paths = []
    for i, part in enumerate((early, late)):
        path = f"{scratch}/parts/part{i}"
        # Each part carries a few repeated copies of its own records.
        part.unionByName(part.limit(15)).coalesce(1).write.parquet(path)
        paths.append(path)
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for upto in (1, 2, 2):
        _feed(source, paths, upto)
        stream = jobs.read_record_stream(spark, source)
        _run(jobs.final_hourly_counts_stream(stream, "ERROR", out, ckpt, lateness="1 day", available_now=True))
    rows = jobs.read_final_hourly_counts(spark, out)
    assert rows.count() == rows.select("topic", "hour").distinct().count()
    got = sorted(tuple(r) for r in rows.collect())
    assert got == _final_hours_by_brute_force(records, "ERROR", 24)
