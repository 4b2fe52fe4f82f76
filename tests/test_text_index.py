"""Searches through the stored text index find what a search of the whole log finds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logsift.functions.regex import contains_match, fixed_texts
from logsift.operators import text_index
from logsift.operators.records import decode, distinct_records
from logsift.operators.text_index import add_to_index, blocks_with, indexed_batches, search_index
from logsift.plans.indexing import PATTERNS, search_with_index
from logsift.sources.tables import read_records
from tests.conftest import data_root
from tests.fixtures import stored


@pytest.mark.parametrize("pattern, texts", [
    (r"svc-(auth|ledger)\] payment failed", ["svc-", "] payment failed"]), ("(?i)Sensor read", ["Sensor read"]), (r"^\s*$", []), ("a|b", []),
    ("abc+d*ef?g", ["abc", "e", "g"]), (r"a[)(|]b(c|[d)])e", ["a", "b", "e"]), (r"x{2}yz{0,3}w", ["y", "w"]), (r"\Qa|b\E", []), (r"\x41bc", []),
    (r"a\.b\dc", ["a.b", "c"]), ("(?x) a b", []), ("ab(?i)c", []), (r"[a[b]]c", []), (r"(?<n>a)bc", []), ("(?:a)?bc", ["bc"]), (r"a\\|b", []), ("", [])])
def test_texts_that_a_pattern_requires(pattern, texts):
    assert fixed_texts(pattern) == texts


def _all_matches(records, pattern):
    return distinct_records(decode(records).where(contains_match("value", pattern)))


def _rows(found):
    return sorted((r.topic, r.partition, r.offset, r.timestamp, r.key, r.value) for r in found.select(
        "topic", "partition", "offset", "timestamp", F.hex("key").alias("key"), F.hex("value").alias("value")).collect())


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_index_finds_what_a_full_search_finds(spark, data_set):
    folder = os.path.join(data_root(), data_set)
    got = search_with_index(spark, folder, (*PATTERNS, '"status":"failed"', "é", "")).cache()
    for pattern in (*PATTERNS, '"status":"failed"', "é", ""):
        assert _rows(got.where(F.col("pattern") == pattern)) == _rows(_all_matches(read_records(spark, folder), pattern))


def test_later_records_are_found_and_others_not_indexed_again(spark, scratch, monkeypatch):
    monkeypatch.setattr(text_index, "BLOCK_BITS", 3)
    # Made-up log lines of forty kinds.
    lines = [("t", i % 3, i, i, None, f"{'abcdefgh'[i % 8] * 3}{'vwxyz'[i // 8 % 5] * 4} run {i}".encode()) for i in range(400)]
    index = f"{scratch}/index"
    assert search_index(spark, index, "run").count() == 0
    first = add_to_index(stored(spark, lines[:300]), index)
    add_to_index(stored(spark, lines + lines[:5]), index)
    sizes = {r.batch: r["count"] for r in text_index._values(spark, index, indexed_batches(spark, index))
             .groupBy(F.substring_index("slot", "-", 1).alias("batch")).count().collect()}
    assert sizes.pop(first) == 300 and list(sizes.values()) == [100]
    assert search_index(spark, index, "run").count() == 400
    assert search_index(spark, index, "(?i)AAAvvvv r").count() == 10
    # Few blocks are read: those of the wanted kind, and neighbours that share one with it.
    blocks = blocks_with(spark, index, indexed_batches(spark, index), "aaavvvv")
    assert 1 <= blocks.count() <= 6 and blocks_with(spark, index, [first], "^..$") is None


def test_a_batch_counts_once_it_is_complete(spark, scratch):
    index = f"{scratch}/index"
    add_to_index(stored(spark, [("t", 0, 1, 1, None, b"first line")]), index)
    # A run that stopped before it named its batch.
    text_index._values(spark, index, indexed_batches(spark, index)).withColumn("slot", F.lit("lost-0")) \
        .withColumn("offset", F.col("offset") + 1).write.partitionBy("slot").mode("append").parquet(f"{index}/values")
    assert search_index(spark, index, "line").count() == 1
    add_to_index(stored(spark, [("t", 0, o, 1, None, b"first line") for o in (1, 2)]), index)
    assert search_index(spark, index, "line").count() == 2 and search_index(spark, index, "^f").count() == 2


def test_records_are_computed_once_to_be_indexed(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            seen.add(rows.num_rows)
            yield rows

    lines = stored(spark, [("t", i % 3, i, i, None, b"line of the test") for i in range(300)])
    add_to_index(lines.mapInArrow(counted, lines.schema), f"{scratch}/index")
    assert seen.value == 300 and search_index(spark, f"{scratch}/index", "of the").count() == 300


def test_records_with_missing_or_repeated_parts_are_indexed(spark, scratch):
    # Made-up records: copies, empty and missing values, and places that aren't known in full.
    rows = [("t", 0, 1, 1, b"k", b"some text"), (None, 0, 2, 2, None, b"some text"), ("t", None, 3, 3, b"", b"Some Text"), ("t", 0, None, 4, None, b"some text"),
            ("t", 0, 5, 5, None, None), ("t", 0, 6, 6, None, b""), ("t", 0, 7, 7, None, b"\xffsome text\n")]
    records = stored(spark, rows * 2)
    for _ in range(2):
        add_to_index(records, f"{scratch}/index")
        for pattern in ("some text", "(?i)some", "^$"):
            found, want = search_index(spark, f"{scratch}/index", pattern), _all_matches(records, pattern)
            assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))


def test_a_search_skips_pages_without_the_pieces_it_needs(spark, scratch):
    index = f"{scratch}/index"
    add_to_index(stored(spark, [("t", 0, 1, 1, None, b"zero one two three four five six seven eight nine")]), index)
    blocks = blocks_with(spark, index, indexed_batches(spark, index), "one two three four five")
    assert "EqualTo(gram," in blocks._jdf.queryExecution().executedPlan().toString() and blocks.count() == 1
