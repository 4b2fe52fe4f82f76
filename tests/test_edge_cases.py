"""Cases that the stored tables rarely hold. All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logsift import sinks
from logsift.functions.instants import instant_column, instant_millis
from logsift.functions.payload import is_json_object
from logsift.operators.compaction import read_archive
from logsift.operators.filters import with_typed_fields
from logsift.operators.records import decode
from logsift.operators.requests import resolve_request_offsets
from logsift.plans.backup import backup_all_topics
from logsift.plans.requests import run_requests
from logsift.schemas import STORED_SCHEMA
from logsift.streaming import jobs
from tests.fixtures import stored, ts

REQUEST = ("request_id long, submitted_at timestamp, topic string, from_ts string, to_ts string, from_offset string, to_offset string, "
           "key_regex string, value_regex string, partition int, format string, out string, out_path string, limit_rows int")
SNAPSHOT = "topic string, partition int, observed_at timestamp, log_start_offset long, log_end_offset long"


def request(i, value=None, start=None, spec=None):
    return (i, ts(0), "log", start, None, spec, None, None, value, None, None, None, None, None)


def test_every_pattern_counts_however_many_there_are(spark):
    patterns = 64
    rows = [("log", 0, i, i, b"k", f"word{i % patterns:02d}.".encode()) for i in range(2 * patterns)]
    asked = spark.createDataFrame([request(i, f"word{i:02d}") for i in range(patterns)], REQUEST)
    found = run_requests(asked, stored(spark, rows), spark.createDataFrame([("log", 0, ts(0), 0, 500)], SNAPSHOT)).collect()
    assert sorted((r.request_id, r.matches) for r in found) == [(i, 2) for i in range(patterns)]


def test_idle_partitions_and_oversized_numbers_in_requests(spark):
    rows = [("log", 0, 1, 10, b"k", b"v"), ("log", 1, 1, 5000, b"k", b"v")]
    snapshots = spark.createDataFrame([("log", 0, ts(0), 0, 2)], SNAPSHOT)
    asked = spark.createDataFrame([request(1, start="1970-01-01T01:00:00Z"), request(2, spec='{"log":{"3000000000":1}}')], REQUEST)
    found = {r.request_id: r for r in run_requests(asked, stored(spark, rows), snapshots).collect()}
    assert (found[1].matches, found[1].idle_partitions) == (1, 1)
    assert found[2].matches is None and "partition" in found[2].status
    assert [r.partition for r in resolve_request_offsets(asked, snapshots).collect()] == [None]


@pytest.mark.parametrize("text, valid", [
    ("2026-03-01T00:00:00Z", True), ("2026-03-01T00:00:00.123+02:00", True), ("2026-03-01T00:00Z", False), ("2026-03-01", False),
    ("2026-03-01T00:00:00", False), ("2026-02-30T00:00:00Z", False), ("2026-03-01 00:00:00Z", False), ("", False)])
def test_arguments_and_columns_accept_the_same_instants(spark, text, valid):
    got = spark.createDataFrame([(text,)], "t string").select(F.unix_millis(instant_column("t"))).first()[0]
    if valid:
        assert got == instant_millis(text)
    else:
        assert got is None
        with pytest.raises(ValueError):
            instant_millis(text)


def test_json_objects_by_the_grammar(spark):
    good = ['{"a":1,"a":2}', ' {"a":[1,{"b":null}]}\n', "{}", '{"a":"]"}']
    bad = ['{"a":1}x', "{}],[{}", "{}{}", "{'a':1}", '{"a":NaN}', '{"a":01}', '{"a":1,}', "[1]", "", None, '{"a":']
    rows = spark.createDataFrame([(x,) for x in good + bad], "t string").select("t", is_json_object("t").alias("ok")).collect()
    assert [r.t for r in rows if r.ok] == good


def test_typed_fields_need_their_own_type_and_name(spark):
    values = ['{"name":"x","timestamp":5}', '{"name":7,"timestamp":"5x"}', '{"name":{"a":1}}', '{"name":null}']
    rows = decode(stored(spark, [("t", 0, i, i, None, v.encode()) for i, v in enumerate(values)]))
    typed = with_typed_fields(rows, "name string, timestamp long").orderBy("offset")
    assert [(r.name, r.payload_timestamp) for r in typed.collect()] == [("x", 5), (None, None), (None, None), (None, None)]


def test_console_returns_the_stored_bytes(spark):
    value = b"\xff\x00broken\xc3"
    shown = sinks.console_report(decode(stored(spark, [("t", 0, i, i, None, value) for i in range(3)])), limit=2, out=lambda line: None)
    assert [bytes(r.v) for r in shown.select(F.col("value").cast("binary").alias("v")).collect()] == [value] * 2


def test_backing_up_all_topics_leaves_other_folders(spark, scratch):
    stored(spark, [("a", 0, 1, 1, None, b"v")]).write.parquet(f"{scratch}/in/records.parquet")
    spark.createDataFrame([("a",), ("b",)], "topic string").write.parquet(f"{scratch}/in/topics.parquet")
    spark.range(3).write.parquet(f"{scratch}/out/older")
    assert backup_all_topics(spark, f"{scratch}/in", f"{scratch}/out").count() == 1
    assert backup_all_topics(spark, f"{scratch}/in", f"{scratch}/out").count() == 1
    assert sorted(os.listdir(f"{scratch}/out")) == ["a", "b", "older"] and spark.read.parquet(f"{scratch}/out/older").count() == 3
    with pytest.raises(ValueError, match="input"):
        backup_all_topics(spark, f"{scratch}/in", f"{scratch}/in")


def test_two_streams_share_an_archive(spark, scratch):
    for name, first in (("one", 0), ("two", 5)):
        stored(spark, [("t", 0, i, i, None, b"v") for i in range(first, first + 6)]).write.parquet(f"{scratch}/{name}")
        stream = spark.readStream.schema(STORED_SCHEMA).parquet(f"{scratch}/{name}")
        jobs.dedupe_stream_to_archive(stream, f"{scratch}/archive", f"{scratch}/state-{name}", available_now=True).awaitTermination()
    assert sorted(r.offset for r in read_archive(spark, f"{scratch}/archive").collect()) == list(range(11))
