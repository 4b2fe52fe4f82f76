"""Histories, groups, sketches and change points against brute force. Records with own values are made up for the tests."""

from __future__ import annotations

import json
import math
import os
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.operators import activity, restores, timelines
from logsift.operators.components import groups_by_shared
from logsift.plans import relations
from logsift.sources.tables import read_records
from tests.conftest import data_root
from tests.fixtures import stored, ts


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def _object(raw):
    """The payload as a dict when it is exactly one JSON object, else None."""
    try:
        value = json.loads(bytes(raw).decode(), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (UnicodeDecodeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _distinct(spark, folder, topic):
    rows = read_records(spark, folder).where(F.col("topic") == topic).collect()
    return list({(r.partition, r.offset): r for r in rows}.values())


def test_newest_event_before_each_row(spark):
    rng = random.Random(5)
    events = [(ts(rng.randrange(4000) / 20), rng.randrange(3), i) for i in range(300)]
    rows = [(i, ts(rng.randrange(4000) / 20)) for i in range(200)]
    got = timelines.newest_before(spark.createDataFrame(rows, "id int, timestamp timestamp"),
                                  spark.createDataFrame(events, "timestamp timestamp, partition int, offset long"), 3, ["partition", "offset"], "e")
    want = {i: max((e for e in events if t - timedelta(seconds=3) <= e[0] <= t), default=None) for i, t in rows}
    found = {r.id: r.e and (r.e.partition, r.e.offset) for r in got.collect()}
    assert found == {i: e and e[1:] for i, e in want.items()} and None in found.values()


def test_profile_history_equals_brute_force(spark, folder):
    latest = defaultdict(dict)
    for r in sorted(_distinct(spark, folder, "user-profiles"), key=lambda r: (r.timestamp, r.partition, r.offset)):
        d = None if r.value is None else _object(r.value)
        if r.key is not None and (r.value is None or d is not None):
            latest[bytes(r.key)][r.timestamp] = d and tuple(d[n] if isinstance(d.get(n), str) else None for n in ("name", "email", "tier"))
            if d == {}:
                latest[bytes(r.key)][r.timestamp] = (None, None, None)
    want = []
    for key, states in latest.items():
        turns = []
        for at, state in sorted(states.items()):
            if state != (turns[-1][1] if turns else None):
                turns.append((at, state))
        ends = [at for at, _ in turns[1:]] + [None]
        want += [(key.decode("utf-8", "replace"), a, b, *s) for (a, s), b in zip(turns, ends) if s is not None]
    got = [tuple(r) for r in relations.profile_history(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and want


def test_value_spans_of_a_busy_key(spark):
    states = ["a", "a", None, None, "b", "b", "a", "a"]
    rows = spark.createDataFrame([("k", ts(i), s) for i, s in enumerate(states)] + [("x", ts(3), None)], "k string, timestamp timestamp, s string")
    got = timelines.value_spans(rows, "k", F.col("s"), width=2_000_000).collect()
    seconds = lambda t: t and round(t.timestamp())
    assert sorted((r.state, seconds(r.valid_from), seconds(r.valid_to)) for r in got if r.valid_to) == [("a", 0, 2), ("b", 4, 6)]
    assert [(r.state, seconds(r.valid_from)) for r in got if not r.valid_to] == [("a", 6)]


def _groups(pairs):
    group = {a: a for a, _ in pairs}
    while True:
        low = {}
        for a, s in pairs:
            low[s] = min(low.get(s, group[a]), group[a])
        new = {a: min(low[s] for b, s in pairs if b == a) for a in group}
        if new == group:
            break
        group = new
    members, things = defaultdict(set), defaultdict(set)
    for a, s in pairs:
        members[group[a]].add(a)
        things[group[a]].add(s)
    return {(a, g, len(members[g]), len(things[g])) for a, g in group.items()}


def test_actor_groups_equal_brute_force(spark, folder):
    events = [_object(r.value) for r in _distinct(spark, folder, "audit-events") if r.value is not None]
    pairs = {(d["actor"].encode(), d["ip"].encode()) for d in events if d and isinstance(d.get("actor"), str) and isinstance(d.get("ip"), str)}
    got = {(r.actor.encode(), r.group_id.encode(), r.group_actors, r.group_addresses)
           for r in relations.actors_sharing_addresses(spark, folder).collect()}
    assert got == _groups(pairs) and got


def test_chains_and_a_common_address(spark):
    pairs = {(f"a{i:03}", f"s{i // 2}") for i in range(40)} | {(f"a{i:03}", f"s{(i + 1) // 2}") for i in range(40)} | {(f"b{i}", "all") for i in range(60)}
    got = groups_by_shared(spark.createDataFrame(sorted(pairs) * 2, "m string, s string"), "m", "s")
    assert {tuple(r) for r in got.collect()} == _groups(pairs)


def test_key_sketches_answer_ranges(spark, folder):
    days, seen = defaultdict(set), defaultdict(set)
    for r in read_records(spark, folder).select("topic", "timestamp", "key").collect():
        day = r.timestamp.date()
        days[r.topic].add(day)
        for n in range(7):
            if r.key is not None:
                seen[r.topic, day + timedelta(days=n)].add(bytes(r.key))
    rows = relations.distinct_keys_any_range(spark, folder).collect()
    assert {(r.topic, r.day) for r in rows} == {(t, min(d) + timedelta(days=n)) for t, d in days.items() for n in range((max(d) - min(d)).days + 1)}
    assert all(abs(r.active_keys - len(seen[r.topic, r.day])) <= 0.05 * len(seen[r.topic, r.day]) for r in rows)


def test_an_empty_key_is_a_key(spark):
    sketches = activity.hourly_key_sketches(stored(spark, [("t", 0, 1, 1, b"", b"x"), ("t", 0, 2, 2, None, b"x"), ("u", 0, 3, 3, None, b"x")]))
    assert {(r.topic, r.active_keys) for r in activity.active_keys_by_day(sketches).collect()} == {("t", 1), ("u", 0)}


def _cost(counts, expected, cuts, penalty):
    edges, total = [0, *cuts, len(counts)], 0.0
    for a, b in zip(edges, edges[1:]):
        s, e = counts[a:b].sum(), expected[a:b].sum()
        total += penalty + (s * math.log(e / s) if s else 0)
    return total


def test_segments_cost_least(spark):
    rng = np.random.default_rng(3)
    for n in (1, 2, 9, 40):
        counts, expected = rng.poisson(np.where(np.arange(n) < n // 2, 2, 9)).astype(float), rng.random(n) + 0.5
        best = [0.0]
        for end in range(1, n + 1):
            best.append(min(best[i] + _cost(counts[i:end], expected[i:end], [], 3.0) for i in range(end)))
        assert math.isclose(_cost(counts, expected, activity.segment(counts, expected, 3.0), 3.0), best[-1])


def test_planted_change_is_found_and_steady_series_have_none(spark):
    # Made-up hours: partition 0 follows the daily pattern, partition 1 stops being busy after 60 hours.
    rows = [("t", p, h * 100 + i, h * 3600 + i, None, b"x") for p in (0, 1) for h in range(120)
            for i in range((8 if h % 24 < 12 else 3) * (4 if p and h < 60 else 1))]
    found = activity.throughput_changes(stored(spark, rows + rows[:9]), width=512).where("partition = 1").collect()
    assert [r.changed_at.timestamp() / 3600 for r in found] == [60] and found[0].rate_before > 3 * found[0].rate_after
    assert activity.throughput_changes(stored(spark, [r for r in rows if r[1] == 0])).count() == 0


def test_digests_differ_only_where_records_do(spark):
    rows = [("t", p, i, i * 600, b"k%d" % i, None if i % 5 == 0 else b"v") for p in (0, 1) for i in range(400)]
    changed = [(t, p, 1000 - o, s, k, b"" if (p, o) == (1, 200) else v) for t, p, o, s, k, v in rows if (p, o) != (0, 7)]
    a, b = stored(spark, rows), stored(spark, changed + changed[:3])
    hours = restores.differing_hours(restores.digest_hours(a), restores.digest_hours(b))
    assert {(r.partition, r.hour.timestamp()) for r in hours.collect()} == {(0, 3600.0), (1, 200 * 600 // 3600 * 3600.0)}
    found = {(r.partition, bytes(r.key), r.value, r.source_records, r.restored_records) for r in restores.differing_records(a, b, hours).collect()}
    assert found == {(0, b"k7", b"v", 1, 0), (1, b"k200", None, 1, 0), (1, b"k200", b"", 0, 1)}
