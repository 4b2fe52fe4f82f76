"""Report jobs over a folder of stored tables.

Each job reads the tables it needs (``records``, ``topics``,
``partition_offsets``, ``backup_runs``, ``search_requests``) from
``data_dir`` and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift import sinks
from logsift.operators import backup_runs as runs_ops
from logsift.operators import broker, patterns, positions, requests as request_ops, summaries
from logsift.operators.compaction import compacted_snapshot, merge_into_archive, read_archive, without_deleted_keys
from logsift.operators.consumers import resume_positions
from logsift.functions.payload import is_json_object
from logsift.operators.filters import with_typed_fields
from logsift.operators.records import decode, distinct_records
from logsift.schemas import RECORD_KEY
from logsift.session import fresh_folder
from logsift.sources.tables import read_records, read_table, select_topics

#: Fields of a payment payload.
PAYMENT_SCHEMA = "amount_cents bigint, currency string, status string"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir)


def _catalog_topics(spark: SparkSession, data_dir: str, where) -> list[str]:
    """Topic names from the catalog matching a condition (the catalog is small)."""
    return sorted({r.topic for r in read_table(spark, data_dir, "topics").where(where).select("topic").collect()})


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: counts, offset and time extents, null keys, tombstones, bytes."""
    return summaries.topic_summary(_records(spark, data_dir))


def hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and payload bytes per topic per UTC hour of record time."""
    return summaries.hourly_throughput(_records(spark, data_dir))


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unevenly each topic's records spread over its partitions."""
    return summaries.partition_skew_report(_records(spark, data_dir))


def top_keys_per_topic(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most frequent keys of each topic and their share of its records."""
    return summaries.top_keys_per_topic(_records(spark, data_dir), k)


def catalog_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics without records and records of topics the catalog lacks."""
    return summaries.catalog_consistency_check(_records(spark, data_dir), read_table(spark, data_dir, "topics"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys and exact records per topic partition."""
    return summaries.approx_distinct_keys(_records(spark, data_dir))


def approx_value_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 99th percentile and maximum payload size per topic."""
    return summaries.approx_value_size_quantiles(_records(spark, data_dir))


def header_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header keys per topic: entries, records having them, null values."""
    return summaries.header_key_inventory(_records(spark, data_dir))


def invalid_utf8_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key or value bytes are not valid UTF-8."""
    return summaries.invalid_utf8_payloads(_records(spark, data_dir))


def json_payload_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per JSON-format topic: valid objects, invalid, empty and tombstone payloads."""
    json_topics = _catalog_topics(spark, data_dir, F.lower(F.trim("payload_format")) == "json")
    return summaries.json_payload_validity(_records(spark, data_dir), json_topics)


def filter_typed_json(spark: SparkSession, data_dir: str, topic: str = "payments",
                      schema: str = PAYMENT_SCHEMA,
                      condition: str = "amount_cents > 100000 AND currency = 'EUR'") -> DataFrame:
    """Records whose typed JSON fields satisfy a SQL condition."""
    decoded = decode(select_topics(_records(spark, data_dir), topic))
    typed = with_typed_fields(decoded, schema)
    names = [f.name for f in T.StructType.fromDDL(schema).fields]
    return (distinct_records(typed.where(F.expr(condition)))
            .select("topic", "partition", "offset", "key", *names))


def typed_json_summarize(spark: SparkSession, data_dir: str, topic: str = "payments",
                         schema: str = PAYMENT_SCHEMA) -> DataFrame:
    """Payments per currency and normalised status: count, total and largest amount."""
    decoded = decode(select_topics(_records(spark, data_dir), topic))
    valid = decoded.where(is_json_object(F.col("value")))
    fields = with_typed_fields(valid, schema).select(*RECORD_KEY, "amount_cents", "currency", "status")
    once = distinct_records(fields)
    return once.groupBy("currency", F.lower(F.trim("status")).alias("status")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount_cents").cast("long").alias("total_cents"),
        F.max("amount_cents").alias("max_cents"),
    )


def compacted_topic_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value per key of every compacted topic; tombstones delete keys."""
    compacted = _catalog_topics(spark, data_dir, F.col("cleanup_policy") == "compact")
    records = _records(spark, data_dir).where(F.col("topic").isin(compacted))
    return compacted_snapshot(records)


def erase_deleted_keys(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the archive anew without the old values of keys that compacted topics have deleted."""
    compacted = _catalog_topics(spark, data_dir, F.col("cleanup_policy") == "compact")
    purged = without_deleted_keys(_records(spark, data_dir), compacted)
    return sinks.read_parquet(spark, sinks.write_parquet(purged, out_dir or fresh_folder(spark, "purged-archive")))


def log_pattern_summary(spark: SparkSession, data_dir: str, topic: str = "app-logs") -> DataFrame:
    """Patterns of a topic's messages that ignore numbers, times and ids."""
    return patterns.log_patterns(select_topics(_records(spark, data_dir), topic))


def json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field path of the JSON topics with its types and how many records have it."""
    json_topics = _catalog_topics(spark, data_dir, F.lower(F.trim("payload_format")) == "json")
    return patterns.json_field_inventory(_records(spark, data_dir).where(F.col("topic").isin(json_topics)))


def resume_consumers_after_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each consumer group resumes in the log that was replayed from a backup."""
    return resume_positions(_records(spark, data_dir), read_table(spark, data_dir, "restored_records"),
                            read_table(spark, data_dir, "consumer_offsets"))


def merge_backup_copies(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Merge the stored copies into an archive holding each record once."""
    target = archive or fresh_folder(spark, "archive")
    merge_into_archive(_records(spark, data_dir), target)
    return read_archive(spark, target)


def latest_offset_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest broker snapshot of each partition."""
    return broker.latest_offset_snapshot(read_table(spark, data_dir, "partition_offsets"))


def stored_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each partition's stored copy lags the broker's latest end."""
    return broker.stored_lag_report(_records(spark, data_dir), read_table(spark, data_dir, "partition_offsets"))


def retention_loss_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions whose stored start lies below the broker's retained start."""
    return broker.retention_loss_check(_records(spark, data_dir),
                                       read_table(spark, data_dir, "partition_offsets"))


def retention_expiry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records older than their topic's retention."""
    return broker.retention_expiry_candidates(_records(spark, data_dir), read_table(spark, data_dir, "topics"),
                                              read_table(spark, data_dir, "partition_offsets"))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes between consecutive stored offsets."""
    return positions.offset_gap_report(_records(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records timestamped before a record with a lower offset."""
    return positions.late_records(_records(spark, data_dir))


def idle_partition_report(spark: SparkSession, data_dir: str, threshold_hours: int = 24) -> DataFrame:
    """Partitions whose newest record is far older than their topic's newest."""
    return positions.idle_partition_report(_records(spark, data_dir), threshold_hours)


def offsets_for_times_index(spark: SparkSession, data_dir: str, start: str = "2026-03-01T00:00:00Z",
                            end: str = "2026-04-01T00:00:00Z") -> DataFrame:
    """Hourly seek index: where a time seek to each hour starts, per partition."""
    return positions.offsets_for_times_index(_records(spark, data_dir), start, end)


def time_seek_discrepancy(spark: SparkSession, data_dir: str, topic: str = "payments",
                          start: str = "2026-03-10T00:00:00Z", end: str = "2026-03-11T00:00:00Z") -> DataFrame:
    """Records on which a time seek and a plain time filter disagree."""
    return positions.time_seek_discrepancy(_records(spark, data_dir), topic, start, end)


def backup_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: last successful backup, failed and unfinished runs."""
    return runs_ops.backup_run_health(read_table(spark, data_dir, "backup_runs"))


def backup_run_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of successful runs of one partition that wrote the same offsets."""
    return runs_ops.backup_run_overlaps(read_table(spark, data_dir, "backup_runs"))


def verify_backup_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each successful run wrote as many rows as records are stored in its range."""
    return runs_ops.verify_backup_row_counts(_records(spark, data_dir), read_table(spark, data_dir, "backup_runs"))


def backup_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of stored offsets no successful backup covered."""
    return runs_ops.backup_coverage_gaps(_records(spark, data_dir), read_table(spark, data_dir, "backup_runs"))


def validate_search_requests(spark: SparkSession, data_dir: str, quarantine: str | None = None,
                             accepted: str | None = None) -> DataFrame:
    """Check each request; invalid ones go to a quarantine folder with their reason.

    Valid ones go to the folder ``accepted`` with defaults filled in.
    """
    requests = read_table(spark, data_dir, "search_requests")
    valid = request_ops.quarantine_invalid(requests, quarantine or fresh_folder(spark, "quarantine"))
    valid.write.mode("overwrite").parquet(accepted or fresh_folder(spark, "accepted-requests"))
    return request_ops.validate_requests(requests)


def normalize_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaults and canonical case for each request's arguments."""
    return request_ops.normalize_requests(read_table(spark, data_dir, "search_requests"))


def dedupe_resubmitted_requests(spark: SparkSession, data_dir: str, window_minutes: int = 15) -> DataFrame:
    """Mark requests that repeat an identical request submitted shortly before."""
    return request_ops.resubmissions(read_table(spark, data_dir, "search_requests"), window_minutes)


def resolve_request_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concrete start offsets per partition for each request's JSON start spec."""
    return request_ops.resolve_request_offsets(read_table(spark, data_dir, "search_requests"),
                                               read_table(spark, data_dir, "partition_offsets"))
