"""Field inventories, log patterns, live searches, context, erased keys and resumed consumers on small rows."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from logsift.operators import compaction
from logsift.operators.compaction import compacted_snapshot, without_deleted_keys
from logsift.operators.consumers import resume_positions
from logsift.operators.context import with_context
from logsift.plans.search import search_live_topic
from tests.conftest import data_root
from tests.fixtures import stored, ts


def test_context_stays_inside_a_partition(spark):
    # Made-up offsets with gaps; 'hit' marks the matches, and every record is stored twice.
    values = {0: {3: "hit", 10: "b", 11: "c", 40: "d", 41: "e", 90: "hit", 91: None}, 1: {0: "x", 5: "hit", 7: "hit"}, 2: {1: "y"}}
    rows = [("t", p, o, 0, None, v and v.encode()) for p, part in values.items() for o, v in part.items() for _ in range(2)]
    found = with_context(stored(spark, rows), F.col("value").cast("string") == "hit", before=1, after=2, width=8)
    got = sorted((r.partition, r.offset, r.is_match, r.block_start) for r in found.collect())
    assert got == [(0, 3, True, 3), (0, 10, False, 3), (0, 11, False, 3), (0, 41, False, 41), (0, 90, True, 41), (0, 91, False, 41),
                   (1, 0, False, 0), (1, 5, True, 0), (1, 7, True, 0)]


def test_live_search_counts_records_below_the_ends(spark, capsys):
    folder = os.path.join(data_root(), "sf0.001")
    ends = {}
    for r in spark.read.parquet(f"{folder}/partition_offsets.parquet").where("topic = 'app-logs'").collect():
        ends[r.partition] = max(ends.get(r.partition, (r.observed_at, -1)), (r.observed_at, r.log_end_offset))
    records = spark.read.parquet(f"{folder}/records.parquet").where("topic = 'app-logs' and value is not null").collect()
    want = {(r.partition, r.offset) for r in records if re.search("(?i)failed", bytes(r.value).decode("utf-8", "replace"))
            and (r.partition not in ends or r.offset < ends[r.partition][1])}
    got = search_live_topic(spark, folder).collect()
    assert {r.total_matches for r in got} == {len(want)} and len(got) == min(50, len(want))
    assert {(r.partition, r.offset) for r in got} <= want
    assert f"total matches: {len(want)}" in capsys.readouterr().out


def test_erasing_deleted_keys_keeps_the_state(spark):
    # Made-up records: key a is deleted, b comes back, and topic "log" isn't compacted.
    rows = [("c", 0, 0, 1, b"a", b"1"), ("c", 0, 1, 2, b"a", None), ("c", 0, 2, 3, b"b", None), ("c", 1, 0, 4, b"b", b"2"),
            ("c", 0, 3, 5, None, b"3"), ("log", 0, 0, 1, b"a", b"1"), ("log", 0, 1, 2, b"a", None)]
    archive = stored(spark, rows * 2)
    purged = without_deleted_keys(archive, ["c"])
    assert sorted((r.topic, r.partition, r.offset) for r in purged.collect()) == [
        ("c", 0, 1), ("c", 0, 2), ("c", 0, 3), ("c", 1, 0), ("log", 0, 0), ("log", 0, 1)]
    assert without_deleted_keys(purged, ["c"]).count() == 6
    state = [sorted(map(tuple, compacted_snapshot(x.where("topic = 'c'")).collect())) for x in (archive, purged)]
    assert state[0] == state[1] and state[0]


def test_the_archive_is_read_once_to_be_purged(spark, scratch, monkeypatch):
    # Made-up records: key a is deleted. Copies, records without a key and those without a topic are among them.
    rows = [("c", 0, 0, 1, b"a", b"1"), ("c", 0, 1, 2, b"a", None), ("c", 0, 2, 3, None, b"3"), ("c", 0, 3, 4, b"", b""), ("c", None, 4, 5, b"b", b"1"),
            (None, 0, 0, 1, b"a", b"1"), (None, 0, 1, 2, None, b"1"), (None, 0, 2, 3, b"a", None), ("log", 0, 0, 1, b"a", b"1")]
    stored(spark, rows * 2).write.parquet(f"{scratch}/archive")
    archive = spark.read.parquet(f"{scratch}/archive")
    purged = without_deleted_keys(archive, ["c"])
    assert purged._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    left = sorted(str((r.topic, r.partition, r.offset)) for r in purged.collect())
    assert left == sorted(str(r[:3]) for r in [*rows[1:5], *rows[6:]])
    monkeypatch.setattr(compaction, "small_side", lambda keys: keys)  # as with more keys than a broadcast may have
    assert left == sorted(str((r.topic, r.partition, r.offset)) for r in without_deleted_keys(archive, ["c"]).collect())


def test_resume_positions_skip_nothing_unread(spark):
    # Made-up logs: the restored one lacks "c", repeats "a" and ends with a record of its own.
    old = stored(spark, [("t", 0, o, o, None, v) for o, v in ((10, b"a"), (11, b"b"), (15, b"c"), (19, b"d"))])
    new = stored(spark, [("t", 0, o, s, None, v) for o, s, v in ((0, 10, b"a"), (1, 19, b"d"), (2, 11, b"b"), (3, 10, b"a"), (4, 50, b"e"))])
    commits = spark.createDataFrame([(g, "t", p, ts(at), o) for g, p, at, o in (
        ("start", 0, 1, 0), ("middle", 0, 1, 99), ("middle", 0, 2, 15), ("end", 0, 1, 20), ("end", 7, 1, 20))],
        "consumer_group string, topic string, partition int, committed_at timestamp, committed_offset long")
    got = {r.consumer_group: (r.committed_offset, r.resume_offset, r.repeated, r.lost) for r in resume_positions(old, new, commits, width=4).collect()}
    assert got == {"start": (0, 0, 0, 1), "middle": (15, 1, 2, 1), "end": (20, 4, 0, 0)}
