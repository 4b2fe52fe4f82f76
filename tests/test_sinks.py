"""Console preview, Parquet and JSON Lines sinks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logsift import sinks
from logsift.operators.records import decode
from logsift.plans.search import search_records
from logsift.schemas import DECODED_SCHEMA
from tests.fixtures import three_messages


def test_console_prints_total_first_and_untruncated(spark):
    long_value = "x" * 500
    df = spark.createDataFrame([("t", 0, i, None, "k", long_value) for i in range(5)], DECODED_SCHEMA)
    lines = []
    shown = sinks.console_report(df, limit=2, out=lines.append)
    assert lines[0] == "total matches: 5"
    assert len(lines) == 3 and long_value in lines[1]
    assert shown.count() == 2 and {r.total for r in shown.collect()} == {5}


def test_limit_rules():
    assert sinks.check_limit(None) == 50
    assert sinks.check_limit(0) == 0
    with pytest.raises(ValueError):
        sinks.check_limit(-1)


def test_zero_limit_shows_nothing_but_counts(spark):
    lines = []
    shown = sinks.console_report(decode(three_messages(spark)), limit=0, out=lines.append)
    assert lines == ["total matches: 3"] and shown.count() == 0


def test_parquet_sink_overwrites(spark, scratch):
    rows = decode(three_messages(spark))
    path = f"{scratch}/out"
    sinks.write_parquet(rows, path)
    sinks.write_parquet(rows.limit(1), path)
    assert spark.read.parquet(path).count() == 1


def test_empty_result_still_writes_schema(spark, scratch):
    rows = decode(three_messages(spark)).where(F.lit(False))
    sinks.write_parquet(rows, f"{scratch}/p")
    back = spark.read.parquet(f"{scratch}/p")
    assert back.count() == 0 and back.columns == DECODED_SCHEMA.fieldNames()
    sinks.write_jsonl(rows, f"{scratch}/j")
    assert sinks.read_jsonl(spark, f"{scratch}/j").columns == DECODED_SCHEMA.fieldNames()


def test_file_sinks_need_a_path(spark):
    with pytest.raises(ValueError):
        sinks.write_parquet(decode(three_messages(spark)), "")
    with pytest.raises(ValueError):
        sinks.write_jsonl(decode(three_messages(spark)), None)


def test_refuses_to_overwrite_its_own_input(spark, scratch):
    three_messages(spark).write.parquet(f"{scratch}/src")
    src = spark.read.parquet(f"{scratch}/src")
    with pytest.raises(ValueError, match="input"):
        sinks.write_parquet(decode(src), f"{scratch}/src")


def test_jsonl_lines_escape_payloads_and_drop_nulls(spark, scratch):
    # Made-up record whose value is JSON text and whose key is null.
    df = spark.createDataFrame([("t", 0, 1, None, None, '{"a":1}')], DECODED_SCHEMA) \
        .withColumn("timestamp", F.timestamp_millis(F.lit(1772323207179)))
    path = sinks.write_jsonl(df, f"{scratch}/j")
    text = "".join(open(p).read() for p in __import__("glob").glob(f"{path}/part-*"))
    assert '"value":"{\\"a\\":1}"' in text
    assert '"key"' not in text
    assert '"timestamp":"2026-03-01T00:00:07.179Z"' in text
    back = sinks.read_jsonl(spark, path).first()
    assert back.key is None and back.value == '{"a":1}'


def test_jsonl_replaces_invalid_utf8(spark, scratch):
    # Made-up bytes that are not UTF-8.
    raw = spark.createDataFrame([("t", 0, 0, None, None, b"a\xffb")],
                                "topic string, partition int, offset bigint, timestamp timestamp, key binary, "
                                "value binary")
    path = sinks.write_jsonl(decode(raw), f"{scratch}/j")
    back = sinks.read_jsonl(spark, path)
    assert back.select(F.hex(F.col("value").cast("binary"))).first()[0] == "61EFBFBD62"


def test_search_to_file_writes_every_match(spark, scratch):
    rows = search_records(three_messages(spark), "demo")
    sinks.write_parquet(rows, f"{scratch}/all")
    assert spark.read.parquet(f"{scratch}/all").count() == 3
