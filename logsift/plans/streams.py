"""Streaming jobs over the stored records table, run until the table is consumed.

Each job streams ``<data_dir>/records.parquet`` (the stored log), processes
everything available, then returns the final output read back. Run the same
library functions with ``available_now=False`` to keep a job running as new
files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.operators.compaction import read_archive
from logsift.operators.joins import small_side
from logsift.operators.records import decode, distinct_records
from logsift.schemas import RECORD_COLUMNS, RECORD_KEY
from logsift.session import fresh_folder
from logsift.sources.tables import read_records, select_topics
from logsift.streaming import jobs


def _records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.read_record_stream(spark, f"{data_dir.rstrip('/')}/{{records}}.parquet")


def stream_search_to_jsonl(spark: SparkSession, data_dir: str, topic: str = "app-logs",
                           value_regex: str = "(?i)failed", out_dir: str | None = None) -> DataFrame:
    """Search a topic as records arrive and append each match once to JSON Lines."""
    root = out_dir or fresh_folder(spark, "stream-search")
    q = jobs.search_stream_to_jsonl(_records_stream(spark, data_dir), topic, value_regex, f"{root}/out",
                                    f"{root}/_checkpoint", available_now=True)
    q.awaitTermination()
    return jobs.read_stream_output(spark, f"{root}/out", "jsonl")


def stream_backup_parquet(spark: SparkSession, data_dir: str, topic: str = "payments",
                          out_dir: str | None = None) -> DataFrame:
    """Back up a topic continuously into Parquet, each record once across restarts."""
    root = out_dir or fresh_folder(spark, "stream-backup")
    q = jobs.backup_stream_to_parquet(_records_stream(spark, data_dir), topic, f"{root}/out",
                                      f"{root}/_checkpoint", available_now=True)
    q.awaitTermination()
    return jobs.read_stream_output(spark, f"{root}/out", "parquet")


def stream_dedupe_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge a stream of possibly repeated records into an archive keyed by record."""
    root = out_dir or fresh_folder(spark, "stream-archive")
    q = jobs.dedupe_stream_to_archive(_records_stream(spark, data_dir), f"{root}/archive",
                                      f"{root}/_checkpoint", available_now=True)
    q.awaitTermination()
    return read_archive(spark, f"{root}/archive")


def stream_hourly_match_counts(spark: SparkSession, data_dir: str,
                               value_regex: str = 'ERROR|"status":"failed"',
                               out_dir: str | None = None) -> DataFrame:
    """Matching records per topic and UTC hour over a stream, late records allowed."""
    root = out_dir or fresh_folder(spark, "stream-hourly")
    q = jobs.hourly_match_counts_stream(_records_stream(spark, data_dir), value_regex, f"{root}/out",
                                        f"{root}/_checkpoint", available_now=True)
    q.awaitTermination()
    jobs.emit_open_hours(spark, f"{root}/out")
    return jobs.read_final_hours(spark, f"{root}/out")


def stream_watermark_final_hours(spark: SparkSession, data_dir: str,
                                 value_regex: str = 'ERROR|"status":"failed"', lateness: str = "1 day",
                                 out_dir: str | None = None) -> DataFrame:
    """Matching records per topic and UTC hour, each hour emitted once it is final.

    Unlike :func:`stream_hourly_match_counts`, which corrects hours however
    late a record arrives, this job appends an hour only when the watermark (newest
    match time minus ``lateness``) has passed its end; hours still open when
    the input is consumed are not in the result yet.
    """
    root = out_dir or fresh_folder(spark, "stream-final-hours")
    q = jobs.final_hourly_counts_stream(_records_stream(spark, data_dir), value_regex, f"{root}/out",
                                        f"{root}/_checkpoint", lateness=lateness, available_now=True)
    q.awaitTermination()
    return jobs.read_final_hourly_counts(spark, f"{root}/out")


def stream_compacted_state(spark: SparkSession, data_dir: str, topic: str = "user-profiles",
                           out_dir: str | None = None) -> DataFrame:
    """Current value per key of a compacted topic, maintained from a stream."""
    root = out_dir or fresh_folder(spark, "stream-compacted")
    q = jobs.compacted_state_stream(_records_stream(spark, data_dir), topic, f"{root}/out",
                                    f"{root}/_checkpoint", available_now=True)
    q.awaitTermination()
    return jobs.read_compacted_state(spark, f"{root}/out")


def stream_silent_devices(spark: SparkSession, data_dir: str, topic: str = "device-telemetry", hours: int = 24,
                          out_dir: str | None = None) -> DataFrame:
    """Devices that stopped reporting for over a day, and when they resumed."""
    root = out_dir or fresh_folder(spark, "stream-silent")
    q = jobs.silent_devices_stream(_records_stream(spark, data_dir), topic, f"{root}/out", f"{root}/_checkpoint", hours, available_now=True)
    q.awaitTermination()
    return jobs.read_silences(spark, f"{root}/out")


def stream_restore_check(spark: SparkSession, data_dir: str, topic: str = "payments", out_dir: str | None = None) -> DataFrame:
    """Records of a topic that never arrived in its restored copy, read back from the log by their positions."""
    root = out_dir or fresh_folder(spark, "stream-restore")
    restored = jobs.read_record_stream(spark, f"{data_dir.rstrip('/')}/{{restored_records}}.parquet")
    q = jobs.restore_check_stream(_records_stream(spark, data_dir), restored, topic, f"{root}/out", f"{root}/_checkpoint", available_now=True)
    q.awaitTermination()
    jobs.report_open(spark, f"{root}/out")
    missing = small_side(jobs.read_missing(spark, f"{root}/out").select(*RECORD_KEY))
    found = select_topics(read_records(spark, data_dir), topic).select(*RECORD_COLUMNS).join(missing, RECORD_KEY, "left_semi")
    return distinct_records(decode(found))
