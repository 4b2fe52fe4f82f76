"""Search: range, then decode, then the AND of the set filters.

The core is :func:`search_records`, one lazy chain of DataFrame operators. The
job functions below run it with a topic and parameters, and send the matches
to a sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift import sinks
from logsift.functions.regex import contains_match
from logsift.operators.broker import latest_offset_snapshot, stored_ends
from logsift.operators.context import with_context
from logsift.operators.filters import filter_records, keep_matching_headers, typed_names, with_typed_fields
from logsift.operators.ranges import LogRange, apply_plan, fixed_plan, read_range
from logsift.operators.records import decode, distinct_records
from logsift.schemas import RECORD_COLUMNS, RECORD_KEY
from logsift.session import fresh_folder
from logsift.sources.tables import raw_records, read_records, read_table, select_topics


def search_records(records: DataFrame, topics: str, log_range: LogRange | None = None,
                   key_regex: str | None = None, value_regex: str | None = None,
                   partition: int | None = None, fmt: str | None = "raw",
                   on_idle: str = "skip", dedupe: bool = True) -> DataFrame:
    """All decoded matches of a search, one row per record.

    Filters run before copies are removed, so only matches are shuffled.
    The partition filter and the range bounds are literal predicates that
    reach the Parquet scan.
    """
    ranged = read_range(records, topics, log_range, on_idle)
    decoded = decode(raw_records(ranged), fmt)
    matches = filter_records(decoded, key_regex, value_regex, partition)
    return distinct_records(matches) if dedupe else matches


def scan_records(records: DataFrame, topics: str, log_range: LogRange | None = None,
                 on_idle: str = "skip") -> DataFrame:
    """Raw records of the topics inside the range, one row per record."""
    return distinct_records(raw_records(read_range(records, topics, log_range, on_idle)))


# Jobs over a folder of stored tables --------------------------------------------------


def scan_topic(spark: SparkSession, data_dir: str, topics: str = "payments") -> DataFrame:
    """Every stored record of the topics, earliest to latest, key and value as bytes."""
    return scan_records(read_records(spark, data_dir), topics)


def scan_offset_range(spark: SparkSession, data_dir: str, topic: str = "user-profiles",
                      start_offsets: str = '{"user-profiles":{"0":-2,"1":500,"2":-2}}',
                      end_offsets: str = '{"user-profiles":{"0":-1,"1":-1,"2":2000}}') -> DataFrame:
    """Records between two offset specs in each named partition."""
    rng = LogRange(start_offsets=start_offsets, end_offsets=end_offsets)
    return scan_records(read_records(spark, data_dir), topic, rng)


def scan_time_range(spark: SparkSession, data_dir: str, topic: str = "device-telemetry",
                    start_time: str = "2026-03-05T00:00:00Z",
                    end_time: str = "2026-03-06T12:00:00Z") -> DataFrame:
    """Records between the seek offsets of two instants in each partition."""
    rng = LogRange(start_time=start_time, end_time=end_time)
    return scan_records(read_records(spark, data_dir), topic, rng)


def scan_time_to_offset(spark: SparkSession, data_dir: str, topic: str = "payments",
                        start_time: str = "2026-03-20T00:00:00Z", end_offsets: str = "latest",
                        start_offsets: str = "earliest") -> DataFrame:
    """From the seek offset of an instant to an offset spec; the start spec is ignored."""
    rng = LogRange(start_offsets=start_offsets, end_offsets=end_offsets, start_time=start_time)
    return scan_records(read_records(spark, data_dir), topic, rng)


def scan_offset_to_time(spark: SparkSession, data_dir: str, topic: str = "audit-events",
                        start_offsets: str = "earliest", end_time: str = "2026-03-03T00:00:00Z",
                        end_offsets: str = "latest") -> DataFrame:
    """From an offset spec to the seek offset of an instant; the end spec is ignored."""
    rng = LogRange(start_offsets=start_offsets, end_offsets=end_offsets, end_time=end_time)
    return scan_records(read_records(spark, data_dir), topic, rng)


def scan_assigned_partition(spark: SparkSession, data_dir: str, topic: str = "payments",
                            partition: int = 2) -> DataFrame:
    """Every record of one partition, decoded; an unknown partition is an error.

    The partition is assigned through offset specs that name it alone, so
    only its rows are read.
    """
    spec_from = f'{{"{topic}":{{"{partition}":-2}}}}'
    spec_to = f'{{"{topic}":{{"{partition}":-1}}}}'
    rng = LogRange(start_offsets=spec_from, end_offsets=spec_to)
    records = read_records(spark, data_dir).where(F.col("partition") == F.lit(partition))
    return search_records(records, topic, rng)


def decode_records(spark: SparkSession, data_dir: str, fmt: str = "json") -> DataFrame:
    """Every stored row of every topic in the decoded six-column shape."""
    return decode(read_records(spark, data_dir), fmt)


def _decoded_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return decode(select_topics(read_records(spark, data_dir), topic))


def filter_key_regex(spark: SparkSession, data_dir: str, topic: str = "payments",
                     key_regex: str = "^acct-0") -> DataFrame:
    """Decoded records of the topic whose key contains a match."""
    return filter_records(_decoded_topic(spark, data_dir, topic), key_regex=key_regex)


def filter_value_regex(spark: SparkSession, data_dir: str, topic: str = "app-logs",
                       value_regex: str = r"(?i)fail(ed)?\b") -> DataFrame:
    """Decoded records of the topic whose value contains a match."""
    return filter_records(_decoded_topic(spark, data_dir, topic), value_regex=value_regex)


def filter_partition(spark: SparkSession, data_dir: str, topic: str = "device-telemetry",
                     partition: int = 0) -> DataFrame:
    """Decoded records of one partition of the topic."""
    return filter_records(_decoded_topic(spark, data_dir, topic), partition=partition)


def filter_combined(spark: SparkSession, data_dir: str, topic: str = "audit-events",
                    key_regex: str | None = "", value_regex: str | None = None,
                    partition: int | None = 1) -> DataFrame:
    """Decoded records passing every set filter of key, value and partition."""
    return filter_records(_decoded_topic(spark, data_dir, topic), key_regex, value_regex, partition)


def match_count(spark: SparkSession, data_dir: str, topic: str = "app-logs",
                value_regex: str = "ERROR", limit: int = 5) -> DataFrame:
    """One row: the exact number of matching records, whatever the preview limit."""
    sinks.check_limit(limit)
    matches = search_records(read_records(spark, data_dir), topic, value_regex=value_regex)
    return matches.agg(F.count(F.lit(1)).alias("matches"))


def preview_limit(spark: SparkSession, data_dir: str, topic: str = "payments",
                  key_regex: str = "^acct-0", limit: int | None = 20) -> DataFrame:
    """At most ``limit`` matching records (default 50), in no set order."""
    n = sinks.check_limit(limit)
    matches = search_records(read_records(spark, data_dir), topic, key_regex=key_regex)
    return sinks.preview_rows(matches, n)


def sink_console(spark: SparkSession, data_dir: str, topic: str = "raw-blobs",
                 limit: int | None = 50, fmt: str = "raw") -> DataFrame:
    """Print the exact total and up to ``limit`` records untruncated."""
    matches = search_records(read_records(spark, data_dir), topic, fmt=fmt)
    return sinks.console_report(matches, limit)


def search_console(spark: SparkSession, data_dir: str, topic: str = "payments",
                   value_regex: str = '"status":"failed"', limit: int | None = 50) -> DataFrame:
    """Print the exact number of matches and a preview of them."""
    matches = search_records(read_records(spark, data_dir), topic, value_regex=value_regex)
    return sinks.console_report(matches, limit).withColumnRenamed("total", "total_matches")


def search_live_topic(spark: SparkSession, data_dir: str, topic: str = "app-logs", value_regex: str = "(?i)failed",
                      limit: int | None = 50) -> DataFrame:
    """Search a topic that is still written to: only records below its ends before the search count.

    A partition ends at its newest broker snapshot, or past its last stored
    record if it has none.
    """
    records = select_topics(read_records(spark, data_dir), topic)
    snapshots = latest_offset_snapshot(select_topics(read_table(spark, data_dir, "partition_offsets"), topic))
    ends = stored_ends(records).join(snapshots, ["topic", "partition"], "full_outer").select(
        "topic", "partition", F.lit(0).cast("long").alias("start"), F.coalesce("log_end_offset", "stored_end").alias("end"))
    matches = search_records(apply_plan(records, fixed_plan(ends)), topic, value_regex=value_regex)
    return sinks.console_report(matches, limit).withColumnRenamed("total", "total_matches")


def search_with_context(spark: SparkSession, data_dir: str, topic: str = "app-logs", value_regex: str = "payment failed",
                        before: int = 3, after: int = 3) -> DataFrame:
    """Matches of a value pattern with the records just before and after each in its partition."""
    records = select_topics(read_records(spark, data_dir), topic)
    return with_context(records, contains_match(F.col("value").cast("string"), value_regex), before, after)


def sink_parquet(spark: SparkSession, data_dir: str, topic: str = "audit-events",
                 value_regex: str = '"action":"delete"', limit: int | None = 1,
                 out_dir: str | None = None) -> DataFrame:
    """Replace a folder with every match as Parquet (the limit does not apply)."""
    sinks.check_limit(limit)
    matches = search_records(read_records(spark, data_dir), topic, value_regex=value_regex)
    path = sinks.write_parquet(matches, out_dir or fresh_folder(spark, "sink-parquet"))
    return sinks.read_parquet(spark, path)


def sink_jsonl(spark: SparkSession, data_dir: str, topic: str = "raw-blobs",
               out_dir: str | None = None) -> DataFrame:
    """Replace a folder with one JSON object per record, read back with a fixed schema."""
    matches = search_records(read_records(spark, data_dir), topic)
    path = sinks.write_jsonl(matches, out_dir or fresh_folder(spark, "sink-jsonl"))
    return sinks.read_jsonl(spark, path)


def search(spark: SparkSession, data_dir: str, topic: str = "device-telemetry",
           start_time: str | None = "2026-03-10T00:00:00Z", end_offsets: str = "latest",
           key_regex: str | None = "sensor-hub-01",
           value_regex: str | None = '"status":"failed"',
           partition: int | None = None) -> DataFrame:
    """The full search: time seek to latest, then key and value patterns."""
    rng = LogRange(end_offsets=end_offsets, start_time=start_time)
    return search_records(read_records(spark, data_dir), topic, rng, key_regex, value_regex, partition)


def search_to_parquet(spark: SparkSession, data_dir: str, topic: str = "payments",
                      start_time: str = "2026-03-08T00:00:00Z", end_time: str = "2026-03-15T00:00:00Z",
                      value_regex: str = '(?i)"status":"failed"', out_dir: str | None = None) -> DataFrame:
    """Search a time window and save every match as a Parquet folder."""
    rng = LogRange(start_time=start_time, end_time=end_time)
    matches = search_records(read_records(spark, data_dir), topic, rng, value_regex=value_regex)
    path = sinks.write_parquet(matches, out_dir or fresh_folder(spark, "search-parquet"))
    return sinks.read_parquet(spark, path)


def search_to_jsonl(spark: SparkSession, data_dir: str, topic: str = "device-telemetry",
                    key_regex: str = "^sensor-hub-01$", partition: int = 3,
                    out_dir: str | None = None) -> DataFrame:
    """Search by key pattern and partition and save every match as JSON Lines."""
    matches = search_records(read_records(spark, data_dir), topic, key_regex=key_regex,
                             partition=partition)
    path = sinks.write_jsonl(matches, out_dir or fresh_folder(spark, "search-jsonl"))
    return sinks.read_jsonl(spark, path)


def search_multi_topic(spark: SparkSession, data_dir: str,
                       topics: str = "payments,audit-events,no-such-topic",
                       value_regex: str = "(?i)delete|refund") -> DataFrame:
    """One value pattern over several topics given as a comma list."""
    return search_records(read_records(spark, data_dir), topics, value_regex=value_regex)


def search_multiline_stacktraces(spark: SparkSession, data_dir: str, topic: str = "app-logs",
                                 value_regex: str = r"(?s)ERROR.*\n\s+at ") -> DataFrame:
    """Log records holding an ERROR followed later by a stack frame line."""
    return search_records(read_records(spark, data_dir), topic, value_regex=value_regex)


def search_non_ascii_values(spark: SparkSession, data_dir: str, topic: str = "user-profiles",
                            value_regex: str = r"[^\x00-\x7F]") -> DataFrame:
    """Records whose decoded value holds a character above U+007F."""
    return search_records(read_records(spark, data_dir), topic, value_regex=value_regex)


def filter_headers(spark: SparkSession, data_dir: str, topic: str = "payments",
                   header_key: str = "retry", value_regex: str = "^[23]$") -> DataFrame:
    """Records with a header of that key whose value matches, plus the first such value."""
    stored = select_topics(read_records(spark, data_dir), topic)
    kept = keep_matching_headers(stored, header_key, value_regex)
    decoded = decode(kept, keep=("header_value",))
    return distinct_records(decoded)


def search_headers_json(spark: SparkSession, data_dir: str, topic: str = "payments",
                        header_key: str = "retry", header_regex: str = "^[23]$",
                        schema: str = "amount_cents bigint, currency string, status string",
                        condition: str = "amount_cents > 100000") -> DataFrame:
    """Records with a matching header whose typed JSON fields satisfy a condition.

    Both filters run in one search: the header test works on the stored rows
    and needs no decoding, so it runs first and only its survivors have their
    payloads parsed with ``schema``. The condition is a SQL expression over
    the typed fields; payloads that are not one JSON object give null fields
    and never pass. One row per record: the decoded columns, the first
    matching header value and the typed fields.
    """
    stored = select_topics(read_records(spark, data_dir), topic)
    kept = keep_matching_headers(stored, header_key, header_regex)
    typed = with_typed_fields(decode(kept, keep=("header_value",)), schema)
    names = typed_names(T.StructType.fromDDL(schema), RECORD_COLUMNS)
    return distinct_records(typed.where(F.expr(condition))).select(
        *RECORD_KEY, "timestamp", "key", "value", "header_value", *names)
