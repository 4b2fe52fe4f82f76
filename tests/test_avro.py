"""Avro payloads across schema versions. Schemas and payloads are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest

from logsift.functions.avro import payload_reader, read_number, read_payload
from logsift.plans.avro import load_avro_topic
from tests.conftest import data_root

OLD = {"type": "record", "name": "Visit", "fields": [{"name": "who", "type": "string"}, {"name": "n", "type": "int"}, {"name": "gone", "type": "boolean"}]}
NEW = {"type": "record", "name": "Visit", "fields": [
    {"name": "n", "type": "long"}, {"name": "visitor", "type": ["null", "string"], "aliases": ["who"]},
    {"name": "tags", "type": {"type": "array", "items": "string"}, "default": []}]}


def number(n: int) -> bytes:
    n, out = (n << 1) ^ (n >> 63), bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def text(s: str) -> bytes:
    return number(len(s.encode())) + s.encode()


def test_numbers_round_trip():
    for n in (0, -1, 1, 63, 64, -65, 2**31 - 1, -(2**63), 2**63 - 1):
        assert read_number(number(n), 0) == (n, len(number(n)))
    with pytest.raises(ValueError):
        read_number(number(2**31), 0, 32)


def test_payloads_resolve_to_the_newest_schema():
    readers = {1: payload_reader(OLD, NEW), 2: payload_reader(NEW, NEW)}
    old = b"\0\0\0\0\1" + text("zoë") + number(-7) + b"\1"
    assert read_payload(old, readers) == {"schema_id": 1, "n": -7, "visitor": "zoë", "tags": []}
    blocks = number(-1) + number(2) + text("a") + number(2) + text("b") + text("") + number(0)
    new = b"\0\0\0\0\2" + number(2**40) + number(0) + blocks
    assert read_payload(new, readers) == {"schema_id": 2, "n": 2**40, "visitor": None, "tags": ["a", "b", ""]}
    for bad in (None, b"", old[:-1], old + b"\0", b"\1" + old[1:], b"\0\0\0\0\3" + old[5:], b'{"n":1}', new[:8]):
        assert read_payload(bad, readers) is None
    with pytest.raises(ValueError):
        payload_reader(NEW, OLD)


def test_topic_loads_with_a_quarantine(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    table = load_avro_topic(spark, folder, out_dir=f"{scratch}/table", quarantine=f"{scratch}/bad")
    rows = table.collect()
    stored = {(r.partition, r.offset): r.value for r in spark.read.parquet(f"{folder}/avro_records.parquet").collect()}
    schemas = {r.schema_id: json.loads(r.schema) for r in spark.read.parquet(f"{folder}/avro_schemas.parquet").collect()}
    assert len(rows) == len(stored) and {r.status for r in rows} == {"ok", "invalid", "tombstone"}
    assert {r.schema_id for r in rows if r.status == "ok"} == set(schemas)
    for r in rows:
        value = stored[r.partition, r.offset]
        assert (value is None) == (r.status == "tombstone")
        if r.status == "ok":
            assert r.order_id is not None and r.customer_id and r.currency and r.lines is not None
            assert number(r.order_id) in bytes(value) and text(r.customer_id) in bytes(value)
        else:
            assert r.schema_id is None and r.order_id is None and r.lines is None
    bad = {(r.partition, r.offset): r.value for r in spark.read.parquet(f"{scratch}/bad").collect()}
    assert bad == {(r.partition, r.offset): stored[r.partition, r.offset] for r in rows if r.status == "invalid"}
