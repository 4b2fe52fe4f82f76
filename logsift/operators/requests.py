"""Submitted search and backup requests: validation, defaults, resubmissions.

Each request row carries the arguments of one job. The checks run as column
expressions; Java patterns and instants are checked by the JVM's own parsers
through ``try_reflect``, so "valid" means what the job itself would accept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.instants import instant_column, is_zoned_instant
from logsift.functions.offsets import spec_entries
from logsift.functions.payload import is_json_object
from logsift.functions.regex import is_valid_java_pattern
from logsift.operators.broker import latest_offset_snapshot
from logsift.operators.ordered import running_aggregate

FORMATS = ["raw", "json"]
OUTPUTS = ["console", "parquet", "jsonl"]
FILE_OUTPUTS = ["parquet", "jsonl"]
DEFAULT_LIMIT = 50


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def is_offset_spec(text: Column) -> Column:
    """``earliest``, ``latest``, or one JSON object of topic -> partition -> integer."""
    parsed = spec_entries(text)
    entries_ok = F.forall(
        F.map_values(parsed),
        lambda parts: parts.isNotNull() & F.forall(
            F.map_entries(parts), lambda e: e["key"].rlike("^[0-9]+$") & e["value"].isNotNull()),
    )
    json_ok = is_json_object(text) & parsed.isNotNull() & entries_ok
    return text.isin("earliest", "latest") | F.coalesce(json_ok, F.lit(False))


def request_problem(requests: DataFrame) -> Column:
    """The first broken argument rule of a request, or null when it is valid."""
    c = F.col
    fmt = F.lower(c("format"))
    out = F.lower(c("out"))
    from_ok, to_ok = is_zoned_instant(c("from_ts")), is_zoned_instant(c("to_ts"))
    rules = [
        ("topic", _blank(c("topic"))),
        ("format", c("format").isNotNull() & ~fmt.isin(FORMATS)),
        ("out", c("out").isNotNull() & ~out.isin(OUTPUTS)),
        ("out_path", out.isin(FILE_OUTPUTS) & _blank(c("out_path"))),
        ("from_ts", c("from_ts").isNotNull() & ~from_ok),
        ("to_ts", c("to_ts").isNotNull() & ~to_ok),
        ("from_offset", c("from_offset").isNotNull() & ~is_offset_spec(c("from_offset"))),
        ("to_offset", c("to_offset").isNotNull() & ~is_offset_spec(c("to_offset"))),
        ("key_regex", c("key_regex").isNotNull() & ~is_valid_java_pattern(c("key_regex"))),
        ("value_regex", c("value_regex").isNotNull() & ~is_valid_java_pattern(c("value_regex"))),
        ("limit", c("limit_rows").isNotNull() & (c("limit_rows") < 0)),
        ("range", from_ok & to_ok & (instant_column(c("from_ts")) > instant_column(c("to_ts")))),
    ]
    problem = None
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        problem = F.when(cond, F.lit(name)) if problem is None else problem.when(cond, F.lit(name))
    return problem


def validate_requests(requests: DataFrame) -> DataFrame:
    """Per request: ``valid`` and the first broken rule as ``reason``."""
    return requests.select("request_id", request_problem(requests).alias("reason")).select(
        "request_id", F.col("reason").isNull().alias("valid"), "reason")


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Defaults and canonical case for format, output, limit and offset bounds."""
    return requests.select(
        "request_id",
        F.coalesce(F.lower("format"), F.lit("raw")).alias("format"),
        F.coalesce(F.lower("out"), F.lit("console")).alias("out"),
        F.coalesce(F.col("limit_rows"), F.lit(DEFAULT_LIMIT)).cast("int").alias("limit_rows"),
        F.coalesce(F.col("from_offset"), F.lit("earliest")).alias("from_offset"),
        F.coalesce(F.col("to_offset"), F.lit("latest")).alias("to_offset"),
        F.col("from_ts").isNotNull().alias("start_by_time"),
        F.col("to_ts").isNotNull().alias("end_by_time"),
    )


def split_valid(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid requests with defaults filled in, invalid requests with their reason)."""
    checked = requests.withColumn("reason", request_problem(requests))
    invalid = checked.where(F.col("reason").isNotNull())
    normal = normalize_requests(checked.where(F.col("reason").isNull()))
    keep = [c for c in requests.columns if c not in normal.columns]
    valid = checked.where(F.col("reason").isNull()).select(*keep, "request_id").join(normal, "request_id")
    return valid, invalid


def quarantine_invalid(requests: DataFrame, quarantine: str) -> DataFrame:
    """Write invalid requests with their reason to ``quarantine``; return the valid ones."""
    valid, invalid = split_valid(requests)
    invalid.write.mode("overwrite").parquet(quarantine)
    return valid


IDENTITY_EXCLUDED = ("request_id", "submitted_at")


def resubmissions(requests: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Per request: the latest earlier identical request within the window, if any.

    Identity is every column but the id and submission time, compared exactly
    with null equal to null; it is carried as JSON text of those columns.
    The previous identical request is a running maximum in submission order,
    bucketed by hour so a request resubmitted very often stays bounded.
    """
    same = [c for c in requests.columns if c not in IDENTITY_EXCLUDED]
    keyed = requests.select(
        "request_id", "submitted_at",
        F.to_json(F.struct(*[F.col(c) for c in same])).alias("_identity"),
        F.unix_micros("submitted_at").alias("_us"),
    )
    prev = running_aggregate(keyed, ["_identity"], "_us", F.struct("_us", "request_id"), "max", "_prev",
                             inclusive=False, width=3_600_000_000, tie_cols=["request_id"])
    within = (F.col("_us") - F.col("_prev._us")) <= F.lit(window_minutes * 60_000_000)
    return prev.select("request_id",
                       F.when(F.col("_prev").isNotNull() & within, F.col("_prev.request_id"))
                       .alias("resubmission_of"))


def resolve_request_offsets(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per request and named partition of its start spec: the concrete offset.

    ``-2`` resolves to the newest answered log start, ``-1`` to the newest
    log end; other negatives and partitions without snapshots give null.
    """
    text = F.col("from_offset")
    parsed = spec_entries(text)
    ok = is_json_object(text) & parsed.isNotNull() & F.forall(
        F.map_values(parsed),
        lambda parts: parts.isNotNull() & F.forall(
            F.map_entries(parts), lambda e: e["key"].rlike("^[0-9]+$") & e["value"].isNotNull()))
    specs = requests.where(F.coalesce(ok, F.lit(False))).select("request_id", parsed.alias("_spec"))
    per_topic = specs.select("request_id", F.explode("_spec").alias("topic", "_parts"))
    entries = per_topic.select("request_id", "topic", F.explode("_parts").alias("_part", "requested"))
    rows = entries.select("request_id", "topic", F.col("_part").try_cast("int").alias("partition"), "requested")
    latest = latest_offset_snapshot(snapshots).select("topic", "partition", "log_start_offset", "log_end_offset")
    joined = rows.join(latest, ["topic", "partition"], "left")
    resolved = (F.when(F.col("requested") >= 0, F.col("requested"))
                .when(F.col("requested") == -2, F.col("log_start_offset"))
                .when(F.col("requested") == -1, F.col("log_end_offset")))
    return joined.select("request_id", "topic", "partition", "requested", resolved.alias("resolved"))
