"""Streaming search, backup, de-duplication, hourly counts and compacted state."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logsift import sinks
from logsift.functions.regex import contains_match, validate_patterns
from logsift.operators.compaction import merge_into_archive
from logsift.operators.records import decode
from logsift.schemas import DECODED_SCHEMA, RECORD_KEY, STORED_SCHEMA
from logsift.sources.tables import select_topics
from logsift.streaming.exactly_once import write_new_records
from logsift.streaming.folders import (compare_batch, content_hash, count_batch, emit_open_hours, merge_state, read_compacted_state,
                                       read_final_hours, read_hourly_counts, read_missing, read_silences, report_open, watch_batch)


def read_record_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored records as a stream from a folder or glob of Parquet files."""
    reader = spark.readStream.schema(STORED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def search_stream_to_jsonl(stream: DataFrame, topic: str, value_regex: str, out_dir: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Append every new match of the pattern to JSON Lines, each record once."""
    validate_patterns(stream.sparkSession, value_regex)
    matches = decode(select_topics(stream, topic)).where(contains_match("value", value_regex))
    return _start(matches, lambda b, i: write_new_records(b, i, out_dir, "jsonl"), checkpoint, available_now,
                  "search-to-jsonl")


def backup_stream_to_parquet(stream: DataFrame, topic: str, out_dir: str, checkpoint: str,
                             available_now: bool = False) -> StreamingQuery:
    """Back up every record of a topic to Parquet once, decoded."""
    rows = decode(select_topics(stream, topic))
    return _start(rows, lambda b, i: write_new_records(b, i, out_dir, "parquet"), checkpoint, available_now,
                  "backup-to-parquet")


def _merge_batch(batch: DataFrame, batch_id: int, archive: str, checkpoint: str) -> None:
    # Batch numbers start anew with each checkpoint, whose own id keeps the batches of different streams apart.
    stream = json.loads(batch.sparkSession.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]
    merge_into_archive(batch, archive, batch=f"{stream}-{batch_id}")


def dedupe_stream_to_archive(stream: DataFrame, archive: str, checkpoint: str,
                             available_now: bool = False) -> StreamingQuery:
    """Upsert each micro-batch of stored records into a keyed archive."""
    return _start(stream, lambda b, i: _merge_batch(b, i, archive, checkpoint), checkpoint, available_now,
                  "dedupe-archive")


def hourly_match_counts_stream(stream: DataFrame, value_regex: str, out_dir: str, checkpoint: str,
                               lateness: str = "7 days", available_now: bool = False) -> StreamingQuery:
    """Count matching records per topic and UTC hour, each record once, however late it arrives.

    An hour is emitted when a record ``lateness`` newer than its end has
    arrived, and again if a later record corrects it. Read what was emitted
    with :func:`read_final_hours`, and the current counts of all hours with
    :func:`read_hourly_counts`; :func:`emit_open_hours` emits the rest when
    the input ends.
    """
    validate_patterns(stream.sparkSession, value_regex)
    rows = stream.select(*RECORD_KEY, "timestamp", contains_match(F.col("value").cast("string"), value_regex).alias("matched"))
    return _start(rows, lambda b, i: count_batch(b, i, out_dir, lateness), checkpoint, available_now, "hourly-match-counts")


def final_hourly_counts_stream(stream: DataFrame, value_regex: str, out_dir: str, checkpoint: str,
                               lateness: str = "1 day", available_now: bool = False) -> StreamingQuery:
    """Write each (topic, UTC hour) match count once, when the hour is final.

    The watermark trails the newest matching record time by ``lateness``; an
    hour is final once its end is at or behind the watermark, and only then
    is its row appended. Copies of a record are removed by a streaming
    de-duplication on ``(topic, partition, offset, timestamp)``, whose state,
    like that of the hourly windows, is purged as the watermark passes, so
    state stays bounded by the lateness rather than growing with the log.
    Records that arrive behind the watermark are dropped, as in any
    watermarked aggregate. The Parquet file sink commits each batch through
    its own log, so every hour appears exactly once across restarts; read
    the folder with :func:`read_final_hourly_counts`.
    """
    validate_patterns(stream.sparkSession, value_regex)
    matches = (decode(stream).where(contains_match("value", value_regex))
               .select(*RECORD_KEY, "timestamp")
               .withWatermark("timestamp", lateness)
               .dropDuplicates([*RECORD_KEY, "timestamp"]))
    counts = (matches.groupBy("topic", F.window("timestamp", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("matches"))
              .select("topic", F.col("w.start").alias("hour"), "matches"))
    writer = (counts.writeStream.outputMode("append").format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint).queryName("final-hourly-counts"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


FINAL_COUNT_SCHEMA = T.StructType([T.StructField("topic", T.StringType()),
                                   T.StructField("hour", T.TimestampType()),
                                   T.StructField("matches", T.LongType())])


def read_final_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The final hours written so far by :func:`final_hourly_counts_stream`."""
    return spark.read.schema(FINAL_COUNT_SCHEMA).parquet(out_dir)


def compacted_state_stream(stream: DataFrame, topic: str, out_dir: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Maintain the current value per key of a compacted topic in a keyed table; read it with :func:`read_compacted_state`."""
    rows = select_topics(stream, topic).where(F.col("key").isNotNull()).select(*RECORD_KEY, "timestamp", "key", "value")
    return _start(rows, lambda b, i: merge_state(b, i, out_dir), checkpoint, available_now, "compacted-state")


def silent_devices_stream(stream: DataFrame, topic: str, out_dir: str, checkpoint: str, hours: int = 24,
                          available_now: bool = False) -> StreamingQuery:
    """Raise an alert for each device that stops reporting for over ``hours`` hours; read them with :func:`read_silences`."""
    rows = select_topics(stream, topic).select("timestamp", F.col("key").alias("device"))
    return _start(rows, lambda b, i: watch_batch(b, i, out_dir, hours), checkpoint, available_now, "silent-devices")


def restore_check_stream(source: DataFrame, restored: DataFrame, topic: str, out_dir: str, checkpoint: str, wait: str = "1 day",
                         available_now: bool = False) -> StreamingQuery:
    """Report records of a topic that don't arrive in its restored copy within ``wait``; read them with :func:`read_missing`."""
    sides = [select_topics(side, topic).select(*RECORD_KEY, "timestamp", content_hash(), F.lit(copy).alias("copy"))
             for side, copy in ((source, False), (restored, True))]
    return _start(sides[0].union(sides[1]), lambda b, i: compare_batch(b, i, out_dir, wait), checkpoint, available_now, "restore-check")


def read_stream_output(spark: SparkSession, out_dir: str, fmt: str) -> DataFrame:
    """Rows written by an exactly-once stream job, in the decoded shape."""
    if fmt == "jsonl":
        return sinks.read_jsonl(spark, out_dir).select(*DECODED_SCHEMA.fieldNames())
    return spark.read.schema(DECODED_SCHEMA).parquet(out_dir).select(*DECODED_SCHEMA.fieldNames())
