"""Text after a JSON object or an instant makes it invalid everywhere. All values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from logsift import sinks
from logsift.operators.records import decode
from logsift.operators.requests import request_problem
from tests.fixtures import stored

VALUES = [b'{"a":1}', b'{"a":1},null', b'{"a":[2]},null', b'{"a":1} null', b'{"a":3,"a":4}']


def _records(spark):
    return stored(spark, [("t", 0, i, i, None, v) for i, v in enumerate(VALUES)])


def test_nested_export_keeps_trailing_text_and_nests_repeated_names(spark, scratch):
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    rows = sinks.read_nested_jsonl(spark, sinks.write_nested_jsonl(decode(_records(spark)), f"{scratch}/nested")).orderBy("offset").collect()
    assert [(r.payload, r.raw_value) for r in rows] == [('{"a":1}', None), *[(None, v.decode()) for v in VALUES[1:4]], ('{"a":4}', None)]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == before


def test_requests_with_trailing_text_are_invalid(spark):
    names = "topic format out out_path from_ts to_ts from_offset to_offset key_regex value_regex".split()
    good = dict.fromkeys(names) | {"topic": "t", "from_ts": "2026-03-01T00:00:00Z", "from_offset": '{"t":{"0":1}}'}
    cases = [good, good | {"from_ts": good["from_ts"] + "\n"}, good | {"from_offset": good["from_offset"] + ",null"}]
    requests = spark.createDataFrame([(i, *[c[n] for n in names], None) for i, c in enumerate(cases)],
                                     "id int, " + ", ".join(f"{n} string" for n in names) + ", limit_rows int")
    found = requests.select("id", request_problem(requests).alias("reason")).orderBy("id").select(F.col("reason")).collect()
    assert [r.reason for r in found] == [None, "from_ts", "from_offset"]
