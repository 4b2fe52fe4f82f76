"""Streams give the same result in any order of arrival, with copies, small batches and restarts. All records are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from logsift.streaming import jobs
from tests.fixtures import stored

HOUR = 3600


def _arrive(spark, folder, chunks, start, restart_after=2):
    """Write chunks as files of a stream in turn, stopping and restarting the job on the way."""
    for i, rows in enumerate(chunks):
        stored(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        if i % restart_after == 0 or i == len(chunks) - 1:
            start(jobs.read_record_stream(spark, f"{folder}/in", max_files_per_trigger=1)).awaitTermination()


def _shuffled(rows, seed, n):
    rows = rows + rows[:5]  # some records arrive twice
    random.Random(seed).shuffle(rows)
    return [rows[i::n] for i in range(n)]


def test_very_late_matches_are_counted_and_hours_emitted_once(spark, scratch):
    days = [("t", 0, d, d * 24 * HOUR, None, b"ERROR") for d in (30, 6, 31, 45)]
    start = lambda s: jobs.hourly_match_counts_stream(s, "ERROR", f"{scratch}/out", f"{scratch}/ckpt", available_now=True)
    _arrive(spark, scratch, [[d] for d in days[:3]] + [[("t", 0, 99, 6 * 24 * HOUR + 5, None, b"ERROR")], [days[3]]], start, 1)
    hours = lambda rows: sorted((r.hour.timestamp() / 24 / HOUR, r.matches) for r in rows.collect())
    assert hours(jobs.read_final_hours(spark, f"{scratch}/out")) == [(6, 2), (30, 1), (31, 1)]
    jobs.emit_open_hours(spark, f"{scratch}/out")
    assert hours(jobs.read_final_hours(spark, f"{scratch}/out")) == [(6, 2), (30, 1), (31, 1), (45, 1)]
    # the corrected hour came twice, all others once
    assert spark.read.parquet(f"{scratch}/out/final").count() == 5


def _silences(rows, hours):
    times = {}
    for *_, at, key, _ in rows:
        times.setdefault(key, set()).add(at)
    newest = max(r[3] for r in rows)
    found = set()
    for key, seen in times.items():
        seen = sorted(seen)
        for a, b in zip(seen, [*seen[1:], None]):
            if key is not None and (newest if b is None else b) - a > hours * HOUR:
                found.add((key.decode(), a, b))
    return found


def test_silences_in_any_order(spark, scratch):
    rng = random.Random(4)
    rows = [("t", i % 2, i, rng.choice([3, 40, 90]) * HOUR * rng.randrange(9), rng.choice([b"a", b"b", b"c", None]), b"") for i in range(60)]
    start = lambda s: jobs.silent_devices_stream(s, "t", f"{scratch}/out", f"{scratch}/ckpt", available_now=True)
    _arrive(spark, scratch, _shuffled(rows, 1, 4), start)
    seconds = lambda t: t and int(t.timestamp())
    got = jobs.read_silences(spark, f"{scratch}/out").collect()
    assert sorted((r.device, seconds(r.silent_since), seconds(r.resumed_at)) for r in got) == sorted(_silences(rows, 24)) and got
    raised = spark.read.parquet(f"{scratch}/out/alerts").count()
    start(jobs.read_record_stream(spark, f"{scratch}/in", max_files_per_trigger=1)).awaitTermination()
    assert spark.read.parquet(f"{scratch}/out/alerts").count() == raised  # nothing is raised again


def test_late_copies_withdraw_reports(spark, scratch):
    source = [("t", 0, i, i * 6 * HOUR, b"k", None if i % 4 == 0 else b"v%d" % (i // 2)) for i in range(20)]
    copies = [("t", 0, 500 + i, *r[3:]) for i, r in enumerate(source) if i not in (3, 8, 19)]
    start = lambda s: jobs.restore_check_stream(s.where("offset < 500"), s.where("offset >= 500"), "t", f"{scratch}/out", f"{scratch}/ckpt", available_now=True)
    missing = lambda: sorted(r.offset for r in jobs.read_missing(spark, f"{scratch}/out").collect())
    _arrive(spark, scratch, [source, copies[5:], copies[:5] + source[:3]], lambda s: start(s), 5)
    assert missing() == [3, 8]  # the last record may still arrive
    reports = spark.read.parquet(f"{scratch}/out/reports")
    assert reports.where("withdrawn").count() == reports.where("not withdrawn").count() - 2 > 0
    jobs.report_open(spark, f"{scratch}/out")
    assert missing() == [3, 8, 19]


def test_state_buckets_hold_no_deleted_values(spark, scratch):
    rows = [("t", i % 2, i, i, b"k%d" % (i % 7), None if i % 5 == 0 else b"v%d" % i) for i in range(70)]
    start = lambda s: jobs.compacted_state_stream(s, "t", f"{scratch}/out", f"{scratch}/ckpt", available_now=True)
    _arrive(spark, scratch, _shuffled(rows, 2, 4), start)
    last = {r[4]: r for r in sorted(rows, key=lambda r: (r[3], r[1]))}
    got = {(r.key, r.value, r.partition, r.offset) for r in jobs.read_compacted_state(spark, f"{scratch}/out").collect()}
    assert got == {(k.decode(), r[5].decode(), r[1], r[2]) for k, r in last.items() if r[5] is not None}
