"""Reports without reference SQL, checked against brute force or accuracy bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logsift.operators import backup_runs
from logsift.operators.requests import resubmissions
from logsift.plans import replay
from logsift.plans.requests import run_requests
from logsift.plans.search import search_records
from logsift.operators.ranges import LogRange
from logsift.sources.tables import read_records, read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small(spark):
    sf = os.path.join(data_root(), "sf0.01")
    return read_records(spark, sf), sf


def _runs(spark, rows):
    return spark.createDataFrame(
        [(i, "t", p, f, t, None, None, s, "x", None) for i, (p, f, t, s) in enumerate(rows)],
        "run_id bigint, topic string, partition int, from_offset bigint, to_offset bigint, started_at timestamp, "
        "finished_at timestamp, status string, out_path string, rows_written bigint")


RUNS = [(0, 0, 10, "succeeded"), (0, 5, 15, "succeeded"), (0, 15, 20, "succeeded"), (0, 3, 4, "failed"),
        (0, 12, 30, "succeeded"), (0, 7, 7, "succeeded"), (1, 0, 100, "succeeded"), (1, 50, 60, "succeeded"),
        (1, 50, 60, "succeeded"), (0, 40, 45, "running")]


def test_overlaps_match_all_pairs(spark):
    runs = _runs(spark, RUNS)
    got = {tuple(r) for r in backup_runs.backup_run_overlaps(runs, width=4).collect()}
    ok = [(i, p, f, t) for i, (p, f, t, s) in enumerate(RUNS) if s == "succeeded" and f < t]
    want = set()
    for a in ok:
        for b in ok:
            if a[0] < b[0] and a[1] == b[1] and max(a[2], b[2]) < min(a[3], b[3]):
                want.add((a[0], b[0], "t", a[1], max(a[2], b[2]), min(a[3], b[3])))
    assert got == want and want


def test_coverage_gaps_and_row_counts_match_brute_force(spark):
    # Made-up stored offsets with holes, against the runs above.
    offsets = {0: [1, 2, 4, 8, 11, 16, 21, 22, 25, 31, 33, 40, 41], 1: [0, 55, 99, 100, 150, 151]}
    records = spark.createDataFrame([("t", p, o) for p, os_ in offsets.items() for o in os_ for _ in (0, 1)],
                                    "topic string, partition int, offset bigint")
    runs = _runs(spark, RUNS)
    ok = [(i, p, f, t) for i, (p, f, t, s) in enumerate(RUNS) if s == "succeeded"]
    covered = {(p, o) for p, os_ in offsets.items() for o in os_
               if any(rp == p and f <= o < t for _, rp, f, t in ok)}
    want_gaps = set()
    for p, os_ in offsets.items():
        span = []
        for o in os_:
            if (p, o) in covered:
                if span:
                    want_gaps.add(("t", p, span[0], span[-1], len(span)))
                span = []
            else:
                span.append(o)
        if span:
            want_gaps.add(("t", p, span[0], span[-1], len(span)))
    got_gaps = {tuple(r) for r in backup_runs.backup_coverage_gaps(records, runs, width=8).collect()}
    assert got_gaps == want_gaps
    want_counts = {i: sum(1 for o in offsets[p] if f <= o < t) for i, p, f, t in ok}
    got_counts = {r.run_id: r.expected for r in backup_runs.verify_backup_row_counts(records, runs, width=8)
                  .collect()}
    assert got_counts == want_counts


def test_resubmissions_match_brute_force(spark):
    # Made-up requests: identical ones a few minutes apart, a null column, and a tie in time.
    base = "2026-03-01 00:{:02d}:00"
    rows = [(1, base.format(0), "a", None), (2, base.format(5), "a", None), (3, base.format(30), "a", None),
            (4, base.format(31), "a", "x"), (5, base.format(31), "a", None), (6, base.format(31), "a", None),
            (7, base.format(50), "b", None)]
    df = spark.createDataFrame(rows, "request_id bigint, submitted_at string, topic string, key_regex string") \
        .withColumn("submitted_at", F.to_timestamp("submitted_at"))
    got = {r.request_id: r.resubmission_of for r in resubmissions(df).collect()}
    assert got == {1: None, 2: 1, 3: None, 4: None, 5: 3, 6: 5, 7: None}


def test_run_requests_match_single_searches(spark):
    sf = os.path.join(data_root(), "sf0.01")
    requests = read_table(spark, sf, "search_requests")
    records = read_records(spark, sf)
    got = {r.request_id: r for r in run_requests(requests, records, read_table(spark, sf, "partition_offsets"))
           .collect()}
    from logsift.operators.requests import split_valid

    valid, _ = split_valid(requests)
    for req in valid.collect():
        rng = LogRange(start_offsets=req.from_offset, end_offsets=req.to_offset, start_time=req.from_ts,
                       end_time=req.to_ts)
        try:
            n = search_records(records, req.topic, rng, req.key_regex, req.value_regex, req.partition).count()
        except ValueError:
            n = None
        row = got[req.request_id]
        assert row.matches == n, (req.request_id, row, n)


def _payloads(df):
    return sorted((r.partition, None if r.key is None else bytes(r.key), None if r.value is None else bytes(r.value))
                  for r in df.select("partition", F.col("key").cast("binary").alias("key"),
                                     F.col("value").cast("binary").alias("value")).collect())


def test_replay_round_trip(spark, small, scratch):
    records, _ = small
    backup = search_records(records, "payments")
    original = _payloads(backup)
    once = _payloads(replay.replay_into_table(backup, "payments-replay", f"{scratch}/log"))
    assert once == original
    again = replay.replay_into_table(backup, "payments-replay", f"{scratch}/log")
    assert _payloads(again) == sorted(original * 2)
    per_partition = again.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                                                   F.count(F.lit(1)).alias("n")).collect()
    assert all(r.lo == 0 and r.hi == r.n - 1 for r in per_partition)
