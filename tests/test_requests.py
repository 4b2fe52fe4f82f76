"""Request validation, quarantine and offset resolution against rules written out in Python."""

from __future__ import annotations

import json
import os
import re
from datetime import datetime

import pytest
import regex

from logsift.operators import requests as request_ops
from logsift.plans import reports
from logsift.sources.tables import read_table
from tests.conftest import data_root

ZONED = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})")


def _instant(text):
    if not ZONED.fullmatch(text):
        return None
    try:
        return datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None


def _offset_spec(text):
    """The parsed JSON spec, or None when the text is no spec of topic -> partition -> integer."""
    try:
        spec = json.loads(text)
    except ValueError:
        return None
    if not isinstance(spec, dict):
        return None
    for parts in spec.values():
        if not isinstance(parts, dict):
            return None
        for part, offset in parts.items():
            if not re.fullmatch(r"[0-9]+", part) or not isinstance(offset, int) or isinstance(offset, bool):
                return None
    return spec


def _pattern_ok(text):
    try:
        regex.compile(text)
        return True
    except regex.error:
        return False


def _blank(text):
    return text is None or text.strip() == ""


def _reason(r):
    fmt = None if r.format is None else r.format.lower()
    out = None if r.out is None else r.out.lower()
    start = _instant(r.from_ts) if r.from_ts is not None else None
    end = _instant(r.to_ts) if r.to_ts is not None else None
    rules = [
        ("topic", _blank(r.topic)),
        ("format", fmt is not None and fmt not in ("raw", "json")),
        ("out", out is not None and out not in ("console", "parquet", "jsonl")),
        ("out_path", out in ("parquet", "jsonl") and _blank(r.out_path)),
        ("from_ts", r.from_ts is not None and start is None),
        ("to_ts", r.to_ts is not None and end is None),
        ("from_offset", r.from_offset is not None and r.from_offset not in ("earliest", "latest")
         and _offset_spec(r.from_offset) is None),
        ("to_offset", r.to_offset is not None and r.to_offset not in ("earliest", "latest")
         and _offset_spec(r.to_offset) is None),
        ("key_regex", r.key_regex is not None and not _pattern_ok(r.key_regex)),
        ("value_regex", r.value_regex is not None and not _pattern_ok(r.value_regex)),
        ("limit", r.limit_rows is not None and r.limit_rows < 0),
        ("range", start is not None and end is not None and start > end),
    ]
    return next((name for name, broken in rules if broken), None)


def _odd_requests(spark, table):
    """Requests made up for the test, each breaking (or just passing) one rule."""
    base = dict(submitted_at=datetime(2026, 3, 5), topic="payments", from_ts=None, to_ts=None,
                from_offset=None, to_offset=None, key_regex=None, value_regex=None, partition=None,
                format=None, out=None, out_path=None, limit_rows=None)
    changes = [
        dict(topic="   "),
        dict(format="Yaml"),
        dict(format="JSON", out="CSV"),
        dict(out="PARQUET", out_path="  "),
        dict(out="Jsonl", out_path="/backups/x"),
        dict(from_ts="2026-03-01"),
        dict(from_ts="2026-03-01T00:00:00"),
        dict(from_ts="2026-02-30T00:00:00Z"),
        dict(from_ts="2026-03-05T10:00:00+02:00", to_ts="2026-03-05T09:00:00Z"),
        dict(from_ts="2026-03-05T10:00:00Z", to_ts="2026-03-05T09:00:00Z"),
        dict(to_ts="yesterday"),
        dict(from_offset='{"payments":{"0":"x"}}'),
        dict(from_offset='{"payments":5}'),
        dict(from_offset="[1]"),
        dict(from_offset='{"payments":{"a":1}}'),
        dict(from_offset='{"payments":{"0":1.5}}'),
        dict(from_offset='{"payments":{"0":-2,"1":-1,"2":7,"3":-5}}', to_offset="Latest"),
        dict(key_regex="[a-"),
        dict(key_regex="(?<name>acct)", value_regex=""),
        dict(limit_rows=-5),
        dict(limit_rows=0, partition=-3),
    ]
    rows = [{**base, "request_id": -(i + 1), **c} for i, c in enumerate(changes)]
    made = spark.createDataFrame(rows, table.schema)
    return table.unionByName(made)


@pytest.fixture(params=["sf0.01", "odd"])
def request_table(spark, request):
    folder = os.path.join(data_root(), request.param)
    return folder, _odd_requests(spark, read_table(spark, folder, "search_requests"))


def test_validation_matches_the_rules(spark, request_table):
    _, table = request_table
    got = {r.request_id: (r.valid, r.reason) for r in request_ops.validate_requests(table).collect()}
    want = {r.request_id: (_reason(r) is None, _reason(r)) for r in table.collect()}
    assert got == want
    assert {reason for _, reason in want.values()} >= {
        None, "topic", "format", "out", "out_path", "from_ts", "to_ts", "from_offset", "to_offset",
        "key_regex", "limit", "range"}


def test_quarantine_holds_exactly_the_invalid_requests(spark, scratch):
    folder = os.path.join(data_root(), "sf0.01")
    checked = reports.validate_search_requests(spark, folder, quarantine=f"{scratch}/quarantine")
    bad = {r.request_id: r.reason for r in checked.where("NOT valid").collect()}
    held = spark.read.parquet(f"{scratch}/quarantine")
    assert {r.request_id: r.reason for r in held.collect()} == bad
    table = read_table(spark, folder, "search_requests")
    valid, _ = request_ops.split_valid(table)
    assert sorted(r.request_id for r in valid.collect()) == sorted(
        r.request_id for r in checked.where("valid").collect())
    assert valid.where("limit_rows IS NULL OR format IS NULL OR out IS NULL").count() == 0


def _latest_bounds(snapshots):
    ends, starts = {}, {}
    for s in snapshots:
        key = (s.topic, s.partition)
        if key not in ends or (s.observed_at, s.log_end_offset) > ends[key]:
            ends[key] = (s.observed_at, s.log_end_offset)
        if s.log_start_offset is not None and (key not in starts or (s.observed_at, s.log_start_offset) > starts[key]):
            starts[key] = (s.observed_at, s.log_start_offset)
    return {k: v[1] for k, v in starts.items()}, {k: v[1] for k, v in ends.items()}


def test_resolved_offsets_match_the_latest_snapshot(spark, request_table):
    folder, table = request_table
    snapshots = read_table(spark, folder, "partition_offsets")
    got = sorted(tuple(r) for r in request_ops.resolve_request_offsets(table, snapshots).collect())
    starts, ends = _latest_bounds(snapshots.collect())
    want = []
    for r in table.collect():
        if r.from_offset is None or r.from_offset in ("earliest", "latest"):
            continue
        spec = _offset_spec(r.from_offset)
        if spec is None:
            continue
        for topic, parts in spec.items():
            for part, offset in parts.items():
                key = (topic, int(part))
                resolved = offset if offset >= 0 else starts.get(key) if offset == -2 else \
                    ends.get(key) if offset == -1 else None
                want.append((r.request_id, topic, int(part), offset, resolved))
    assert got == sorted(want)
    assert any(w[3] == -5 and w[4] is None for w in want)
