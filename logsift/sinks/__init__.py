"""Where matches go: a console preview, or a Parquet or JSON Lines folder.

File sinks replace their target folder and write every match, with no limit,
partitioning or ordering. Each task writes its own files; no rows pass
through the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.functions.payload import is_json_object
from logsift.schemas import DECODED_SCHEMA, RECORD_KEY
from logsift.session import materialize, setting, small_tasks

DEFAULT_LIMIT = 50
#: JSON Lines times: ISO-8601 in UTC with milliseconds, e.g. 2026-03-01T00:00:07.179Z
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def check_limit(limit: int | None) -> int:
    """A preview limit: ``None`` means 50; a negative limit is invalid."""
    if limit is None:
        return DEFAULT_LIMIT
    if int(limit) < 0:
        raise ValueError(f"limit must not be negative: {limit}")
    return int(limit)


def require_path(path: str | None) -> str:
    if not path or not str(path).strip():
        raise ValueError("a target folder is required for a file sink")
    return str(path).rstrip("/")


def refuse_own_input(df: DataFrame, path: str) -> None:
    """Refuse to overwrite a folder that holds the files being read.

    Spark would delete the input before reading it and then fail.
    """
    target = path.rstrip("/") + "/"
    for f in df.inputFiles():
        plain = f.split("://", 1)[-1]
        plain = plain[5:] if plain.startswith("file:") else plain
        if plain.startswith(target) or plain.rstrip("/") == path.rstrip("/") or \
                f.startswith(target) or f.rstrip("/") == path.rstrip("/"):
            raise ValueError(f"target {path} holds the input's own files")


def match_total(matches: DataFrame) -> int:
    """The exact number of matches (one action; partial counts are merged)."""
    return matches.count()


def console_report(matches: DataFrame, limit: int | None = DEFAULT_LIMIT,
                   out: Callable[[str], None] = print, ordered: bool = True) -> DataFrame:
    """Print the exact total, then up to ``limit`` matches untruncated.

    The positions of all matches are found in one read. Total and preview both
    come from them, so they agree while records still arrive, and only the
    payloads of printed rows are gathered. With ``ordered`` the preview takes
    the first rows by record position. Returns the printed rows as stored,
    bytes that aren't UTF-8 included, with a ``total`` column. Writes no
    result files.
    """
    n = check_limit(limit)
    places = materialize(matches.select(*RECORD_KEY))
    total = match_total(places)
    out(f"total matches: {total}")
    shown = preview_rows(matches, n, ordered, places)
    for row in shown.collect():
        out(" | ".join("null" if v is None else str(v) for v in row))
    return shown.withColumn("total", F.lit(total).cast("long"))


def preview_rows(matches: DataFrame, n: int, ordered: bool = False, places: DataFrame | None = None) -> DataFrame:
    """At most ``n`` matches, read back by their positions in the log (``places``, where they are known)."""
    places = matches.select(*RECORD_KEY) if places is None else places
    picked = (places.orderBy(*RECORD_KEY) if ordered else places).limit(n).collect()
    chosen = matches.sparkSession.createDataFrame(picked, places.schema)
    rows = matches.join(F.broadcast(chosen), RECORD_KEY, "left_semi")
    return (rows.orderBy(*RECORD_KEY) if ordered else rows).limit(n)


def write_parquet(df: DataFrame, path: str) -> str:
    """Replace ``path`` with every row of ``df`` as Parquet.

    An empty result still writes a readable folder with the schema.
    """
    target = require_path(path)
    refuse_own_input(df, target)
    with small_tasks(df.sparkSession):
        df.write.mode("overwrite").parquet(target)
    return target


def write_jsonl(df: DataFrame, path: str) -> str:
    """Replace ``path`` with one JSON object per row.

    Payload text stays an escaped JSON string; null fields are left out;
    times are ISO-8601 UTC with milliseconds. Bytes that are not UTF-8 are
    written as U+FFFD.
    """
    target = require_path(path)
    refuse_own_input(df, target)
    with small_tasks(df.sparkSession):
        (df.write.mode("overwrite")
           .option("timestampFormat", JSON_TIME_FORMAT)
           .option("timeZone", "UTC")
           .json(target))
    return target


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType = DECODED_SCHEMA) -> DataFrame:
    """Read JSON Lines back with an explicit schema (absent fields are null)."""
    return (spark.read.schema(schema)
            .option("timestampFormat", JSON_TIME_FORMAT)
            .option("timeZone", "UTC")
            .json(path))


def nest_json_payload(decoded: DataFrame) -> DataFrame:
    """Replace ``value`` by ``payload`` (a nested JSON object) or ``raw_value``.

    A value that is one valid JSON object becomes a VARIANT, which the JSON
    writer emits as a nested object; any other value stays text in
    ``raw_value``.
    """
    parsed = F.when(is_json_object(F.col("value")), F.call_function("try_parse_json", F.col("value")))
    return (decoded.withColumn("payload", parsed)
            .withColumn("raw_value", F.when(F.col("payload").isNull(), F.col("value")))
            .drop("value"))


def write_nested_jsonl(decoded: DataFrame, path: str) -> str:
    """Replace ``path`` with decoded records whose JSON payloads are nested; of repeated names in an object the last counts."""
    with setting(decoded.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        return write_jsonl(nest_json_payload(decoded), path)


NESTED_READ_SCHEMA = T.StructType(
    [f for f in DECODED_SCHEMA.fields if f.name != "value"]
    + [T.StructField("payload", T.StringType()), T.StructField("raw_value", T.StringType())]
)


def read_nested_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read nested JSON Lines; ``payload`` comes back as compact JSON, keys sorted."""
    df = read_jsonl(spark, path, NESTED_READ_SCHEMA)
    canonical = F.call_function("to_json", F.call_function("try_parse_json", F.col("payload")))
    return df.withColumn("payload", canonical)
