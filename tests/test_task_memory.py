"""What one task holds or reads: payloads aren't sorted before they are dealt out, nor cached, nor read again for each figure."""

from __future__ import annotations

from pyspark.sql import functions as F

from logsift.operators.compaction import without_deleted_keys
from logsift.operators.consumers import resume_positions
from logsift.operators.masking import mask_records
from logsift.operators.records import decode, distinct_records
from logsift.plans.backup import backup_all_topics
from logsift.plans.requests import _count_matches
from logsift.schemas import RECORD_KEY, STORED_SCHEMA
from logsift.session import setting
from logsift.streaming import jobs


def stored(spark, n=40):
    """Made-up records, every one of them twice."""
    ids = spark.range(n).withColumn("copy", F.explode(F.array(F.lit(0), F.lit(1))))
    return ids.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"),
                      F.lit(0).alias("timestamp_type"), F.encode(F.col("id").cast("string"), "UTF-8").alias("key"),
                      F.encode(F.lit('{"a": 1}'), "UTF-8").alias("value"), F.lit(None).cast(STORED_SCHEMA["headers"].dataType).alias("headers"))


def plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().executedPlan().toString()


def sorted_before_dealt(df) -> bool:
    """Whether the plan sorts rows below its lowest exchange."""
    return "Sort" in df._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]


def test_resume_positions_are_read_off_computed_figures(spark):
    log = stored(spark)
    commits = log.limit(1).select(F.lit("g").alias("consumer_group"), "topic", "partition", F.lit(30).cast("long").alias("committed_offset"),
                                  F.col("timestamp").alias("committed_at"))
    found = resume_positions(log, log.where("offset >= 10"), commits, width=8)
    assert "Exchange" not in plan(found)
    assert [tuple(r) for r in found.collect()] == [("g", "t", 0, 30, 30, 0, 0)]


def test_copies_are_dropped_after_rows_are_dealt_out(spark):
    once = distinct_records(stored(spark))
    assert not sorted_before_dealt(once)
    assert once.count() == 40


def test_decoded_copies_are_dropped_after_rows_are_dealt_out(spark):
    once = distinct_records(decode(stored(spark)))
    assert not sorted_before_dealt(once)
    assert once.count() == 40


def test_streams_write_batches_without_caching_them(spark, scratch, monkeypatch):
    stored(spark).write.parquet(f"{scratch}/log")

    def refuse(*args):
        raise AssertionError("cached")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    stream = jobs.read_record_stream(spark, f"{scratch}/log")
    jobs.dedupe_stream_to_archive(stream, f"{scratch}/archive", f"{scratch}/a", available_now=True).awaitTermination()
    assert spark.read.parquet(f"{scratch}/archive").count() == 40
    for start, out in ((jobs.backup_stream_to_parquet, "backup"), (lambda s, t, *a, **b: jobs.search_stream_to_jsonl(s, t, "a", *a, **b), "search")):
        start(stream, "t", f"{scratch}/{out}", f"{scratch}/{out}-check", available_now=True).awaitTermination()
        assert spark.read.parquet(f"{scratch}/{out}/_positions").select(*RECORD_KEY).distinct().count() == 40


def test_masked_records_are_dealt_out_before_they_are_sorted(spark):
    masked = mask_records(stored(spark))
    assert not sorted_before_dealt(masked)
    assert masked.count() == 40


def test_purged_records_are_dealt_out_before_they_are_sorted(spark):
    purged = without_deleted_keys(stored(spark), ["other"])
    assert not sorted_before_dealt(purged)
    assert purged.count() == 40


def test_patterns_are_tried_once_per_record(spark, scratch):
    stored(spark).write.parquet(f"{scratch}/log")
    asked = spark.createDataFrame([(1, "t", 0, 5, 25, None, '"a"'), (2, "t", 0, 0, 40, "^1", None)],
                                  "request_id long, topic string, partition int, start long, end long, key_regex string, value_regex string")
    found = _count_matches(spark.read.parquet(f"{scratch}/log"), asked)
    assert "FileScan" not in plan(found)
    assert {r.request_id: r._n for r in found.collect()} == {1: 20, 2: 11}


def test_topics_are_backed_up_by_tasks_that_hold_few_payloads(spark, scratch):
    noise = F.concat(*[F.unhex(F.sha2(F.concat_ws("-", "offset", F.lit(i)), 512)) for i in range(8)])  # made up, and doesn't compress
    stored(spark, 40_000).withColumn("value", noise).write.parquet(f"{scratch}/in/records.parquet")
    spark.createDataFrame([("t",)], "topic string").write.parquet(f"{scratch}/in/topics.parquet")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"):
        copy = backup_all_topics(spark, f"{scratch}/in", f"{scratch}/out")
    assert copy.count() == 40_000
    assert len(copy.inputFiles()) > 1  # about 20 MB are dealt out, which one task would otherwise take
