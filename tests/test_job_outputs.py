"""Whole jobs (decode, previews, console and JSON Lines sinks, backups, replay) against plain Python."""

from __future__ import annotations

import os
import re

import pytest

from logsift.plans import backup, replay, search
from logsift.sources.tables import read_records, read_table
from tests.conftest import data_root


def _text(raw):
    return None if raw is None else bytes(raw).decode("utf-8", "replace")


def _utf8(raw):
    try:
        bytes(raw).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def _distinct(records, topic=None):
    rows = {}
    for r in records:
        if topic is None or r.topic == topic:
            rows.setdefault((r.topic, r.partition, r.offset), r)
    return rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture()
def stored(spark, folder):
    return read_records(spark, folder).collect()


def test_decode_keeps_every_stored_row(spark, folder, stored):
    got = search.decode_records(spark, folder).collect()
    assert len(got) == len(stored)
    assert sorted((r.topic, r.partition, r.offset, r.timestamp) for r in got) == \
        sorted((r.topic, r.partition, r.offset, r.timestamp) for r in stored)
    want_values = sorted((r.topic, r.partition, r.offset, _text(r.value)) for r in stored
                         if r.value is None or _utf8(r.value))
    got_values = {(r.topic, r.partition, r.offset, r.value) for r in got}
    assert all(w in got_values for w in want_values)


def test_preview_is_a_bounded_subset_of_the_matches(spark, folder, stored):
    matches = {k for k, r in _distinct(stored, "payments").items()
               if r.key is not None and re.search("^acct-0", _text(r.key))}
    got = search.preview_limit(spark, folder).collect()
    assert len(got) == min(20, len(matches))
    assert {(r.topic, r.partition, r.offset) for r in got} <= matches


def test_console_jobs_report_the_exact_total(spark, folder, stored):
    failed = [k for k, r in _distinct(stored, "payments").items()
              if r.value is not None and '"status":"failed"' in _text(r.value)]
    shown = search.search_console(spark, folder).collect()
    assert len(shown) == min(50, len(failed))
    assert all(r.total_matches == len(failed) for r in shown)
    blobs = _distinct(stored, "raw-blobs")
    printed = search.sink_console(spark, folder).collect()
    assert len(printed) == min(50, len(blobs))
    assert all(r.total == len(blobs) for r in printed)
    assert {(r.topic, r.partition, r.offset) for r in printed} <= set(blobs)


def test_jsonl_sink_writes_every_record_once(spark, folder, stored, scratch):
    blobs = _distinct(stored, "raw-blobs")
    got = search.sink_jsonl(spark, folder, out_dir=f"{scratch}/jsonl").collect()
    assert sorted((r.partition, r.offset) for r in got) == sorted((p, o) for _, p, o in blobs)
    by_key = {(r.partition, r.offset): r for r in got}
    for (_, p, o), r in blobs.items():
        if r.value is None:
            assert by_key[(p, o)].value is None
        elif _utf8(r.value):
            assert by_key[(p, o)].value == _text(r.value)


def test_backup_of_all_topics_follows_the_catalog(spark, folder, stored, scratch):
    catalog = {r.topic for r in read_table(spark, folder, "topics").collect()}
    got = backup.backup_all_topics(spark, folder, out_dir=f"{scratch}/all").collect()
    want = {k for k in _distinct(stored) if k[0] in catalog}
    assert sorted((r.folder_topic, r.partition, r.offset) for r in got) == sorted(want)
    assert all(r.folder_topic == r.topic for r in got)
    folders = set(os.listdir(f"{scratch}/all"))
    assert len(folders) == len(catalog)


def test_replay_renumbers_a_backup_after_the_target(spark, folder, stored, scratch):
    payments = _distinct(stored, "payments")
    got = replay.replay_backup(spark, folder, out_dir=f"{scratch}/replay")
    rows = got.where("topic = 'payments-replay'").collect()
    assert len(rows) == len(payments)
    per_partition = {}
    for r in rows:
        per_partition.setdefault(r.partition, []).append(r.offset)
    for part, offsets in per_partition.items():
        assert sorted(offsets) == list(range(min(offsets), min(offsets) + len(offsets)))
    assert sorted(bytes(r.value) if r.value is not None else b"" for r in rows) == \
        sorted(bytes(r.value) if r.value is not None else b"" for r in payments.values() if
               r.value is None or _utf8(r.value))
