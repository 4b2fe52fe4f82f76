"""Jobs that relate records to each other: nearby events, sessions, histories, groups and restored copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift import sinks
from logsift.functions.payload import is_json_object
from logsift.functions.regex import contains_match
from logsift.operators import activity, restores, timelines
from logsift.operators.components import groups_by_shared
from logsift.operators.filters import with_typed_fields
from logsift.operators.joins import small_side
from logsift.operators.patterns import frequent_sequences
from logsift.operators.records import decode
from logsift.operators.summaries import once
from logsift.schemas import RECORD_KEY
from logsift.session import fresh_folder, materialize
from logsift.sources.tables import read_records, read_table, select_topics


def errors_before_failed_payments(spark: SparkSession, data_dir: str, seconds: int = 30) -> DataFrame:
    """Each failed payment with the newest application error up to ``seconds`` before it."""
    records = read_records(spark, data_dir)
    value = F.col("value").cast("string")
    failed = select_topics(records, "payments").where(contains_match(value, r'(?i)"status"\s*:\s*"failed"'))
    logs = select_topics(records, "app-logs").where(F.contains(value, F.lit(" ERROR ")))
    payments = once(failed.select(*RECORD_KEY, "timestamp", F.col("key").cast("string").alias("key")))
    found = materialize(timelines.newest_before(payments, once(logs.select(*RECORD_KEY, "timestamp")), seconds, ["partition", "offset"], "error"))
    # only errors that were found give their text
    place = [F.col("error.partition").alias("error_partition"), F.col("error.offset").alias("error_offset")]
    named = small_side(found.where(F.col("error").isNotNull()).select(*place).distinct())
    texts = logs.select(F.col("partition").alias("error_partition"), F.col("offset").alias("error_offset"), value.alias("error_text")) \
        .join(named, ["error_partition", "error_offset"], "left_semi").dropDuplicates(["error_partition", "error_offset"])
    rows = found.select("partition", "offset", "timestamp", "key", *place, F.col("error.timestamp").alias("error_timestamp"))
    return rows.join(texts, ["error_partition", "error_offset"], "left").select(
        "partition", "offset", "timestamp", "key", "error_partition", "error_offset", "error_timestamp", F.col("error_text").alias("error"))


def device_sessions(spark: SparkSession, data_dir: str, topic: str = "device-telemetry", gap_minutes: int = 30) -> DataFrame:
    """Sessions of uninterrupted reporting per device."""
    rows = select_topics(read_records(spark, data_dir), topic).where(F.col("key").isNotNull())
    return timelines.sessions(once(rows.select(*RECORD_KEY, "timestamp", F.col("key").alias("device"))), "device", gap_minutes) \
        .withColumn("device", F.col("device").cast("string"))


def profile_history(spark: SparkSession, data_dir: str, topic: str = "user-profiles", out_dir: str | None = None) -> DataFrame:
    """Write what each profile was at any moment: one row per span of time in which its fields stay the same."""
    rows = select_topics(read_records(spark, data_dir), topic).where(F.col("key").isNotNull())
    text = F.col("value").cast("string")
    known = rows.where(text.isNull() | is_json_object(text)).select(*RECORD_KEY, "timestamp", F.col("key").alias("_key"), text.alias("value"))
    fields = with_typed_fields(known, "name string, email string, tier string")
    state = F.when(F.col("value").isNotNull(), F.struct("name", "email", "tier"))
    last = fields.groupBy("_key", "timestamp").agg(F.max_by(F.struct(state.alias("state")), F.struct("partition", "offset")).alias("_last"))
    spans = timelines.value_spans(last, "_key", F.col("_last.state"))
    history = spans.select(F.col("_key").cast("string").alias("key"), "valid_from", "valid_to", "state.name", "state.email", "state.tier")
    return sinks.read_parquet(spark, sinks.write_parquet(history, out_dir or fresh_folder(spark, "profile-history")))


def actors_sharing_addresses(spark: SparkSession, data_dir: str, topic: str = "audit-events") -> DataFrame:
    """Groups of actors that are linked by network addresses they used, directly or through others."""
    events = with_typed_fields(decode(select_topics(read_records(spark, data_dir), topic)).select("value"), "actor string, ip string")
    return groups_by_shared(events.where("actor is not null and ip is not null"), "actor", "ip").select(
        "actor", "group_id", F.col("group_members").alias("group_actors"), F.col("group_shared").alias("group_addresses"))


def frequent_log_sequences(spark: SparkSession, data_dir: str, topic: str = "app-logs") -> DataFrame:
    """Kinds of messages that often follow one another within a service."""
    return frequent_sequences(select_topics(read_records(spark, data_dir), topic))


def throughput_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours at which a partition's throughput changed lastingly, apart from its topic's daily pattern."""
    return activity.throughput_changes(read_records(spark, data_dir))


def distinct_keys_any_range(spark: SparkSession, data_dir: str, days: int = 7, out_dir: str | None = None) -> DataFrame:
    """Distinct keys of the last ``days`` days per topic and day, from sketches stored per topic and hour."""
    folder = sinks.write_parquet(activity.hourly_key_sketches(read_records(spark, data_dir)), out_dir or fresh_folder(spark, "key-sketches"))
    return activity.active_keys_by_day(sinks.read_parquet(spark, folder), days)


def restore_digest_tree(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing, repeated and foreign records of a restored topic, found through stored digests of both logs."""
    restored, folder = read_table(spark, data_dir, "restored_records"), out_dir or fresh_folder(spark, "log-digests")
    topics = [r.topic for r in restored.select("topic").distinct().collect()]  # names reach the scan
    source = read_records(spark, data_dir).where(F.col("topic").isin(topics))
    digests = [sinks.read_parquet(spark, sinks.write_parquet(restores.digest_hours(log), f"{folder}/{name}"))
               for name, log in (("source", source), ("restored", restored))]
    return restores.differing_records(source, restored, materialize(restores.differing_hours(*digests)))
