"""Masked copies against Python's JSON parser. Personal data in these payloads is made up for the tests."""

from __future__ import annotations

import json
import os
from hashlib import sha256

import pytest

from logsift.operators import masking
from logsift.operators.masking import PERSONAL, mask_object, mask_records
from logsift.plans.masking import masked_test_copy
from logsift.sources.tables import read_records, read_table
from tests.conftest import data_root
from tests.fixtures import stored


class Repeated(ValueError):
    """An object repeats a member name."""


def _members(pairs):
    if len({n for n, _ in pairs}) < len(pairs):
        raise Repeated
    return dict(pairs)


def _mask(text: bytes) -> str:
    return sha256(b"test-copy:" + text).hexdigest()


def _masked(value, inside=False):
    if isinstance(value, dict):
        return {n: _masked(v, inside or n in PERSONAL) for n, v in value.items()}
    if isinstance(value, list):
        return [_masked(v, inside) for v in value]
    return _mask(value.encode()) if inside and isinstance(value, str) else value


def _expected(raw: bytes | None):
    """The masked object, or why there is none."""
    try:
        value = json.loads(raw.decode(), object_pairs_hook=_members, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except Repeated:
        return "repeated member name"
    except (UnicodeDecodeError, ValueError):
        return "not one JSON object"
    return _masked(value) if isinstance(value, dict) else "not one JSON object"


CASES = ['{"user":"a","x":"a"}', '{"x":{"name":["a",{"y":"b","z":1}],"q":"c"},"e":"d"}', r'{"name":"é\"}","n":"é\"}"}', '{"ip":null,"device":{"a":{"b":"c"}},"v":["s"]}',
         '{ "email" : "a@b.test" , "n" : 1.50e2 }', '{"a":{"x":1,"x":2}}', "{}", '{"a":[],"name":[[],"x",{}],"b":"y"}', '{"acct":"x"}, {}', "[]", "", '{"a":[{"x":1},{"x":2}]}']


def test_texts_under_personal_members_are_masked(spark):
    rows = mask_records(stored(spark, [("t", 0, i, i, b"k", c.encode()) for i, c in enumerate(CASES)] * 2)).collect()
    assert len(rows) == len(CASES)
    for r in rows:
        want = _expected(CASES[r.offset].encode())
        assert (r.withheld if isinstance(want, str) else json.loads(r.value)) == want and r.key == _mask(b"k")
    assert mask_object('{"n": 1.50, "x" :"y"}') == '{"n": 1.50, "x" :"y"}'


def test_masks_are_made_after_records_are_dealt_out(spark):
    # Keys that are missing, empty or not text, and copies.
    keys = [b"k", None, b"", b"\xff"]
    masked = mask_records(stored(spark, [("t", 0, i, i, k, None if i % 2 else b'{"ip":""}') for i, k in enumerate(keys)] * 2))
    assert "sha2(" not in masked._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert {(r.offset, r.key, r.value, r.withheld) for r in masked.collect()} == {
        (i, None if k is None else _mask(k), None if i % 2 else f'{{"ip":"{_mask(b"")}"}}', None) for i, k in enumerate(keys)}


def test_only_texts_with_escapes_are_parsed(monkeypatch):
    parsed = []
    monkeypatch.setattr(masking.json, "loads", lambda text, load=json.loads, **how: parsed.append(text) or load(text, **how))
    text = r'{"user":"a","x":"b:c","na\u006de":"d","ip":"\"e\n"}'
    assert mask_object(text) == text.replace('"a"', f'"{_mask(b"a")}"').replace('"d"', f'"{_mask(b"d")}"').replace(r'"\"e\n"', '"' + _mask(b'"e\n') + '"')
    assert parsed == [r'"na\u006de"', r'"\"e\n"']


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_masked_copy_of_all_json_topics(spark, scratch, data_set):
    folder = os.path.join(data_root(), data_set)
    topics = {r.topic for r in read_table(spark, folder, "topics").collect() if (r.payload_format or "").strip().lower() == "json"}
    records = {(r.topic, r.partition, r.offset): r for r in read_records(spark, folder).collect() if r.topic in topics}
    copy = {(r.topic, r.partition, r.offset): r for r in masked_test_copy(spark, folder, f"{scratch}/{data_set}").collect()}
    withheld = {(r.topic, r.partition, r.offset): r.reason for r in spark.read.parquet(f"{scratch}/{data_set}/withheld").collect()}
    assert copy.keys() | withheld.keys() == records.keys() and not copy.keys() & withheld.keys()
    for place, r in records.items():
        want = None if r.value is None else _expected(bytes(r.value))
        if isinstance(want, str):
            assert withheld[place] == want
        else:
            got = copy[place]
            assert (None if got.value is None else json.loads(got.value)) == want
            assert got.key == (None if r.key is None else _mask(bytes(r.key))) and got.timestamp == r.timestamp
