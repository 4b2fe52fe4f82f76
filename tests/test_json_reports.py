"""JSON payload reports against Python's strict JSON parser over the same records."""

from __future__ import annotations

import json
import os

import pytest

from logsift.operators.filters import with_typed_fields
from logsift.plans import backup, reports
from logsift.sources.tables import read_records, read_table
from tests.conftest import data_root


def _object(raw):
    """The payload as a dict when it is exactly one JSON object, else None."""
    if raw is None:
        return None
    try:
        value = json.loads(bytes(raw).decode("utf-8"),
                           parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (UnicodeDecodeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _distinct(spark, folder, topic=None):
    rows = {}
    for r in read_records(spark, folder).collect():
        if topic is None or r.topic == topic:
            rows.setdefault((r.topic, r.partition, r.offset), r)
    return list(rows.values())


def _typed(d):
    d = d or {}

    def typed(name, kind):
        v = d.get(name)
        return v if isinstance(v, kind) and not isinstance(v, bool) else None

    return typed("amount_cents", int), typed("currency", str), typed("status", str)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_json_validity_counts(spark, folder):
    json_topics = {r.topic for r in read_table(spark, folder, "topics").collect()
                   if r.payload_format is not None and r.payload_format.strip().lower() == "json"}
    want = {}
    for r in _distinct(spark, folder):
        if r.topic not in json_topics:
            continue
        counts = want.setdefault(r.topic, [0, 0, 0, 0])
        if r.value is None:
            counts[3] += 1
        elif len(r.value) == 0:
            counts[2] += 1
        elif _object(r.value) is not None:
            counts[0] += 1
        else:
            counts[1] += 1
    got = {r.topic: [r.valid, r.invalid, r.empty, r.tombstones]
           for r in reports.json_payload_validity(spark, folder).collect()}
    assert got == want


def test_typed_filter_and_summary(spark, folder):
    rows = _distinct(spark, folder, "payments")
    want_kept = []
    groups = {}
    for r in rows:
        d = _object(r.value)
        amount, currency, status = _typed(d)
        if amount is not None and amount > 100000 and currency == "EUR":
            key = None if r.key is None else bytes(r.key).decode("utf-8", "replace")
            want_kept.append((r.partition, r.offset, key, amount, currency, status))
        if d is not None:
            g = groups.setdefault((currency, None if status is None else status.strip().lower()), [0, None, None])
            g[0] += 1
            if amount is not None:
                g[1] = amount if g[1] is None else g[1] + amount
                g[2] = amount if g[2] is None else max(g[2], amount)
    kept = reports.filter_typed_json(spark, folder)
    got_kept = sorted((r.partition, r.offset, r.key, r.amount_cents, r.currency, r.status) for r in kept.collect())
    assert got_kept == sorted(want_kept)
    summary = {(r.currency, r.status): [r.payments, r.total_cents, r.max_cents]
               for r in reports.typed_json_summarize(spark, folder).collect()}
    assert summary == groups


def test_typed_fields_of_odd_payloads(spark):
    # Made-up payloads: wrong types, missing fields, trailing text, NaN and pretty printing.
    values = ['{"amount_cents":"200000","currency":"EUR","status":"ok"}',
              '{"currency":"EUR"}',
              '{"amount_cents":5,"currency":"USD","status":"paid"} extra',
              '{"amount_cents":NaN,"currency":"EUR"}',
              '{\n  "amount_cents": 7,\n  "currency": "GBP",\n  "status": " Paid "\n}',
              '[{"amount_cents":1}]', "", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")
    got = sorted(tuple(r) for r in with_typed_fields(df, reports.PAYMENT_SCHEMA)
                 .select("offset", "amount_cents", "currency", "status").collect())
    assert got == [
        (0, None, "EUR", "ok"), (1, None, "EUR", None), (2, None, None, None), (3, None, None, None),
        (4, 7, "GBP", " Paid "), (5, None, None, None), (6, None, None, None), (7, None, None, None)]


def test_nested_export_keeps_objects_and_raw_text(spark, folder, scratch):
    rows = _distinct(spark, folder, "audit-events")
    got = {(r.partition, r.offset): r for r in
           backup.jsonl_nested_payload(spark, folder, out_dir=f"{scratch}/nested").collect()}
    assert len(got) == len(rows)
    for r in rows:
        out = got[(r.partition, r.offset)]
        d = _object(r.value)
        if d is not None:
            assert out.raw_value is None and json.loads(out.payload) == d
        else:
            assert out.payload is None
            text = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
            assert out.raw_value == text
