"""Decoding, filters and the search chain on small hand-built logs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logsift.operators.filters import filter_records, record_predicate
from logsift.operators.records import check_format, decode
from logsift.plans.search import search_records
from tests.fixtures import AWKWARD, awkward_payloads, three_messages


def keys(df):
    return sorted(r.key for r in df.collect())


def test_decode_keeps_rows_and_values(spark):
    decoded = decode(three_messages(spark), "raw")
    assert decoded.columns == ["topic", "partition", "offset", "timestamp", "key", "value"]
    assert decoded.count() == 3
    assert {r.value for r in decoded.collect()} == {'{"state":"open","lane":2}', '{"state":"stuck","lane":1}', '{"state":"open","lane":3}'}
    assert decoded.schema["key"].dataType.simpleString() == "string"


@pytest.mark.parametrize("fmt", ["json", "RAW", "Json", None])
def test_formats_accepted(fmt):
    assert check_format(fmt) in ("raw", "json")


def test_unknown_format_rejected(spark):
    with pytest.raises(ValueError):
        decode(three_messages(spark), "yaml")


def test_format_never_changes_rows(spark):
    raw = three_messages(spark)
    assert sorted(decode(raw, "raw").collect()) == sorted(decode(raw, "JSON").collect())


def test_value_regex_finds_one(spark):
    assert keys(filter_records(decode(three_messages(spark)), value_regex='.*"stuck".*')) == ["gate-9"]


def test_partition_zero_is_a_real_filter(spark):
    assert keys(filter_records(decode(three_messages(spark)), partition=0)) == ["gate-12", "gate-7"]


def test_partition_and_value_regex(spark):
    assert len(keys(filter_records(decode(three_messages(spark)), value_regex='.*"open".*', partition=0))) == 2


def test_filters_are_anded_not_ored(spark):
    assert keys(filter_records(decode(three_messages(spark)), value_regex="stuck", partition=0)) == []


def test_no_filter_keeps_everything(spark):
    assert record_predicate() is None
    assert len(keys(filter_records(decode(three_messages(spark))))) == 3


def test_predicate_text_has_rlike_and_partition():
    text = str(record_predicate("k.*", "v.*", 3))
    assert "RLIKE" in text.upper() and "AND" in text.upper() and "partition" in text


def test_unknown_partition_gives_no_rows(spark):
    assert filter_records(decode(three_messages(spark)), partition=99).count() == 0


def test_malformed_pattern_is_an_error(spark):
    with pytest.raises(ValueError):
        filter_records(decode(three_messages(spark)), value_regex="(")


@pytest.mark.parametrize(
    "pattern, ids",
    [
        ("failed", [0, 1, 5]),
        (".*failed.*", [0, 1, 5]),
        ("(?i)failed", [0, 1, 2, 5]),
        ("", [0, 1, 2, 4, 5]),
        (".*", [0, 1, 2, 4, 5]),
        ("x.failed", []),
        ("(?s)x.failed", [1]),
        ("^failed$", [5]),
        ("fail(?=ed)", [0, 1, 5]),
    ],
)
def test_java_regex_rules(spark, pattern, ids):
    got = filter_records(decode(awkward_payloads(spark)), value_regex=pattern)
    assert sorted(r.offset for r in got.collect()) == ids
    got_keys = filter_records(decode(awkward_payloads(spark)), key_regex=pattern)
    assert sorted(r.offset for r in got_keys.collect()) == ids


def test_null_values_never_match(spark):
    got = filter_records(decode(awkward_payloads(spark)), value_regex=".*")
    assert 3 not in [r.offset for r in got.collect()]
    assert len(AWKWARD) == 6


def test_invalid_utf8_survives_decode_and_parquet(spark, scratch):
    # Made-up bytes that are not UTF-8, for the round trip.
    raw = spark.createDataFrame([("t", 0, 0, None, b"k", b"a\xffb")],
                                "topic string, partition int, offset bigint, timestamp timestamp, key binary, "
                                "value binary")
    decoded = decode(raw)
    assert decoded.select(F.hex(F.col("value").cast("binary"))).first()[0] == "61FF62"
    decoded.write.mode("overwrite").parquet(f"{scratch}/p")
    back = spark.read.parquet(f"{scratch}/p")
    assert back.select(F.hex(F.col("value").cast("binary"))).first()[0] == "61FF62"


def test_search_removes_copies(spark):
    raw = three_messages(spark)
    doubled = raw.unionByName(raw)
    assert search_records(doubled, "demo").count() == 3
    assert search_records(doubled, "demo", value_regex="open").count() == 2
