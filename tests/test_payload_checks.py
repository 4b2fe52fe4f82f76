"""JSON object and UTF-8 checks against Python's strict parsers."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from logsift.functions.payload import is_json_object, is_valid_utf8
from tests.conftest import data_root


def strict_json_object(raw: bytes | None) -> bool:
    if raw is None:
        return False
    try:
        text = raw.decode("utf-8")
        value = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (UnicodeDecodeError, ValueError):
        return False
    return isinstance(value, dict)


CASES = ['{"a":1}', ' {"a":1}\n', '{"a":NaN}', '{"a":1} xyz', '{"a":1', "[1,2]", "5", "null", "{'a':1}",
         '{"a":1,"b":2}', '{\n  "a": [1, {"b": null}]\n}', '{"a":01}', '{"a":1,}', '{"a":1}{"b":2}',
         '{"a":1}]', '{"a":1},0]', '{"a":1}, {"b":2}', "{}", "", '{"a":"\\q"}', '{"a":"\\u00e9"}',
         '{"a":1}\r\n', "\t{}\t", '{"a":1},null', '{"a":[1]},null', '{"a":1},null]', '{"a":[1]}],[null', '{"a":1,"a":[2]}']


def test_known_cases(spark):
    df = spark.createDataFrame([(c.encode(),) for c in CASES], "v binary")
    got = [r.ok for r in df.select(is_json_object(F.col("v").cast("string")).alias("ok")).collect()]
    assert got == [strict_json_object(c.encode()) for c in CASES]


def test_agrees_with_python_on_stored_payloads(spark):
    path = os.path.join(data_root(), "sf0.01", "records.parquet")
    df = spark.read.parquet(path).where(F.col("topic") != "raw-blobs").select("value")
    rows = df.select("value", is_json_object(F.col("value").cast("string")).alias("ok")).collect()
    mismatches = [r.value[:80] for r in rows if r.ok != strict_json_object(r.value)]
    assert not mismatches, mismatches[:5]


@pytest.mark.parametrize("raw, ok", [(b"a\xffb", False), (b"\xc0\xaf", False), (b"\xed\xa0\x80", False),
                                     ("é".encode(), True), (b"\xf4\x90\x80\x80", False), (b"", True)])
def test_utf8_validity(spark, raw, ok):
    df = spark.createDataFrame([(raw,)], "v binary")
    assert df.select(is_valid_utf8("v")).first()[0] is ok
