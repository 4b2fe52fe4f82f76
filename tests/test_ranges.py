"""Offset specs and time seeks per partition on an out-of-order log."""

from __future__ import annotations

import pytest

from logsift.functions.instants import instant_millis
from logsift.functions.offsets import parse_offset_spec
from logsift.operators.ranges import LogRange, read_range
from logsift.schemas import STORED_SCHEMA
from logsift.sources.kafka import kafka_options, kafka_stream_options, to_stored
from tests.fixtures import out_of_order_log


def iso(seconds: int) -> str:
    return f"1970-01-01T00:00:{seconds:02d}Z"


def kept(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.partition, []).append(r.offset)
    return {p: sorted(v) for p, v in out.items()}


def test_offset_specs(spark):
    rng = LogRange(start_offsets='{"log":{"0":2,"1":6,"2":-2}}', end_offsets='{"log":{"0":4,"1":-1,"2":1}}')
    assert kept(read_range(out_of_order_log(spark), "log", rng)) == {0: [2, 3], 1: [7, 9], 2: [0]}


def test_time_seek_fails_on_idle_partition_by_request(spark):
    rng = LogRange(start_time=iso(20), end_time=iso(30))
    with pytest.raises(ValueError, match="start instant"):
        read_range(out_of_order_log(spark), "log", rng, on_idle="error")


def test_time_seek_skips_idle_partitions(spark):
    rng = LogRange(start_time=iso(20), end_time=iso(30))
    assert kept(read_range(out_of_order_log(spark), "log", rng)) == {0: [1, 2], 1: [7, 9]}


def test_time_to_offset(spark):
    rng = LogRange(start_time=iso(20), end_offsets='{"log":{"0":5,"1":9,"2":-1}}',
                   start_offsets='{"log":{"0":4,"1":4,"2":4}}')
    assert kept(read_range(out_of_order_log(spark), "log", rng)) == {0: [1, 2, 3, 4], 1: [7]}


def test_start_spec_is_ignored_under_a_start_instant(spark):
    a = LogRange(start_time=iso(20), start_offsets="earliest")
    b = LogRange(start_time=iso(20), start_offsets="latest")
    log = out_of_order_log(spark)
    assert kept(read_range(log, "log", a)) == kept(read_range(log, "log", b))


def test_offset_to_time(spark):
    rng = LogRange(start_offsets='{"log":{"0":2,"1":-2,"2":1}}', end_time=iso(30))
    assert kept(read_range(out_of_order_log(spark), "log", rng)) == {0: [2], 1: [5, 7, 9], 2: [1]}


def test_plain_time_filter_differs_from_seek(spark):
    from pyspark.sql import functions as F

    log = out_of_order_log(spark)
    filtered = log.where((F.col("timestamp") >= F.lit(iso(20)).cast("timestamp"))
                         & (F.col("timestamp") < F.lit(iso(30)).cast("timestamp")))
    assert kept(filtered) == {0: [1, 4], 1: [7, 9]}


def test_unknown_partition_in_spec_is_rejected(spark):
    rng = LogRange(start_offsets='{"log":{"0":0,"7":0}}')
    with pytest.raises(ValueError, match="partitions with no records"):
        read_range(out_of_order_log(spark), "log", rng)


def test_bare_number_spec_is_rejected():
    with pytest.raises(ValueError):
        parse_offset_spec("692", "earliest")


@pytest.mark.parametrize("text", ["2026-03-01", "2026-03-01T00:00:00", "yesterday"])
def test_date_only_or_zoneless_instants_are_rejected(text):
    with pytest.raises(ValueError):
        instant_millis(text)


def test_instants_are_cut_to_milliseconds():
    assert instant_millis("1970-01-01T00:00:01.2349Z") == 1234
    assert instant_millis("1970-01-01T01:00:00+01:00") == 0


def test_reversed_instants_are_rejected():
    with pytest.raises(ValueError):
        LogRange(start_time=iso(30), end_time=iso(20)).validate()


def test_start_at_or_after_end_keeps_nothing(spark):
    rng = LogRange(start_offsets='{"log":{"0":4,"1":9,"2":1}}', end_offsets='{"log":{"0":2,"1":9,"2":0}}')
    assert kept(read_range(out_of_order_log(spark), "log", rng)) == {}


def test_kafka_options_for_the_four_forms():
    both = kafka_options("b:9092", "t", LogRange(start_time=iso(1), end_time=iso(2)))
    assert both["startingTimestamp"] == "1000" and both["endingTimestamp"] == "2000"
    assert "startingOffsets" not in both and both["subscribe"] == "t"
    start = kafka_options("b:9092", "t", LogRange(start_time=iso(1), end_offsets="latest"))
    assert start["startingTimestamp"] == "1000" and start["endingOffsets"] == "latest"
    end = kafka_options("b:9092", "t", LogRange(start_offsets='{"t":{"0":5}}', end_time=iso(2)))
    assert end["startingOffsets"] == '{"t":{"0":5}}' and end["endingTimestamp"] == "2000"
    plain = kafka_options("b:9092", "a,b", LogRange())
    assert plain["startingOffsets"] == "earliest" and plain["endingOffsets"] == "latest"
    assert plain["subscribe"] == "a,b"
    with pytest.raises(ValueError):
        kafka_options("", "t")


def test_kafka_stream_options():
    opts = kafka_stream_options("b:9092", "a, b", max_offsets_per_trigger=5000)
    assert opts["subscribe"] == "a,b" and opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "5000" and opts["includeHeaders"] == "true"
    assert "endingOffsets" not in opts
    spec = kafka_stream_options("b:9092", "t", starting_offsets='{"t":{"0":7}}')
    assert spec["startingOffsets"] == '{"t":{"0":7}}' and "maxOffsetsPerTrigger" not in spec
    for bad in (dict(starting_offsets="12"), dict(max_offsets_per_trigger=0)):
        with pytest.raises(ValueError):
            kafka_stream_options("b:9092", "t", **bad)


def test_kafka_rows_take_the_stored_shape(spark):
    from datetime import datetime

    # Made-up rows in the Kafka source's column layout.
    rows = spark.createDataFrame(
        [(b"k", b"v", "t", 0, 5, datetime(2026, 3, 1), 0, [("h", b"1")]),
         (None, None, "t", 1, 2, datetime(2026, 3, 2), 1, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int, headers array<struct<key:string,value:binary>>")
    stored = to_stored(rows)
    assert stored.schema == STORED_SCHEMA
    without = to_stored(rows.drop("headers"))
    assert without.schema == STORED_SCHEMA
    assert [r.headers for r in without.collect()] == [None, None]
    assert sorted((r.partition, r.offset, r.timestamp_type) for r in stored.collect()) == [(0, 5, 0), (1, 2, 1)]
