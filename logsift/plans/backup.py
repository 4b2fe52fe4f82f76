"""Backups: copy a whole topic, or a slice of it, unfiltered, to a folder.

A backup is a search without filters or limit whose matches go to a file
sink. Copies of a record in the stored input are written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift import sinks
from logsift.operators.ranges import BROADCAST_PARTITIONS, LogRange, RangePlan, apply_plan, partition_bounds
from logsift.operators.records import decode, distinct_records
from logsift.operators.restores import content_hashes
from logsift.plans.search import search_records
from logsift.schemas import DECODED_SCHEMA, RECORD_COLUMNS, RECORD_KEY
from logsift.session import fresh_folder
from logsift.sources.tables import raw_records, read_records, read_table, select_topics

OUTPUTS = ("parquet", "jsonl")


def check_output(out: str | None) -> str:
    name = "console" if out is None else str(out).strip().lower()
    if name not in OUTPUTS:
        raise ValueError(f"a backup writes parquet or jsonl, not {out!r}")
    return name


def write_backup(records: DataFrame, topics: str, path: str, log_range: LogRange | None = None,
                 out: str = "parquet") -> DataFrame:
    """Write every record of the slice to ``path`` and return the folder read back."""
    kind = check_output(out)
    rows = search_records(records, topics, log_range)
    spark = records.sparkSession
    if kind == "parquet":
        return sinks.read_parquet(spark, sinks.write_parquet(rows, path))
    return sinks.read_jsonl(spark, sinks.write_jsonl(rows, path))


def backup(spark: SparkSession, data_dir: str, topic: str = "app-logs",
           start_offsets: str = "earliest", end_time: str | None = "2026-03-02T00:00:00Z",
           out: str = "parquet", out_dir: str | None = None) -> DataFrame:
    """Back up a topic from an offset spec up to the seek offset of an instant."""
    rng = LogRange(start_offsets=start_offsets, end_time=end_time)
    path = out_dir or fresh_folder(spark, f"backup-{out}")
    return write_backup(read_records(spark, data_dir), topic, path, rng, out)


def backup_topic_parquet(spark: SparkSession, data_dir: str, topic: str = "user-profiles",
                         out_dir: str | None = None) -> DataFrame:
    """Copy a whole topic, earliest to latest, into a Parquet folder."""
    path = out_dir or fresh_folder(spark, "backup-topic")
    return write_backup(read_records(spark, data_dir), topic, path)


def backup_time_slice_parquet(spark: SparkSession, data_dir: str, topic: str = "payments",
                              start_time: str = "2026-03-10T00:00:00Z",
                              end_time: str = "2026-03-11T00:00:00Z",
                              out_dir: str | None = None) -> DataFrame:
    """Copy the records between two time seeks of every partition into Parquet."""
    rng = LogRange(start_time=start_time, end_time=end_time)
    path = out_dir or fresh_folder(spark, "backup-time-slice")
    return write_backup(read_records(spark, data_dir), topic, path, rng)


def relative_slice(records: DataFrame, topic: str, skip: int, upto: int) -> DataFrame:
    """Records from each partition's lowest stored offset + ``skip`` up to + ``upto``."""
    selected = select_topics(records, topic)
    spans = partition_bounds(selected, LogRange()).select(
        "topic", "partition", (F.col("lo") + skip).alias("start"), (F.col("lo") + upto).alias("end"))
    rows = spans.limit(BROADCAST_PARTITIONS + 1).collect()
    if len(rows) > BROADCAST_PARTITIONS:
        # Too many partitions to hold as literals: join the bounds table instead.
        return apply_plan(selected, RangePlan(bounds=None, bounds_frame=spans.where(F.col("start") < F.col("end"))))
    bounds = sorted((r.topic, r.partition, r.start, r.end) for r in rows)
    return apply_plan(selected, RangePlan(bounds=[b for b in bounds if b[2] < b[3]]))


def backup_offset_slice_jsonl(spark: SparkSession, data_dir: str, topic: str = "audit-events",
                              skip: int = 100, upto: int = 1000,
                              out_dir: str | None = None) -> DataFrame:
    """Copy offsets [lowest+skip, lowest+upto) of every partition into JSON Lines."""
    rows = distinct_records(decode(raw_records(relative_slice(read_records(spark, data_dir), topic, skip, upto))))
    path = sinks.write_jsonl(rows, out_dir or fresh_folder(spark, "backup-offset-slice"))
    return sinks.read_jsonl(spark, path)


def backup_all_topics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Back up every catalog topic, each whole, into the folder of its name under ``out_dir``.

    Only these folders are replaced; others beside them stay. A topic's rows
    are selected in the scan. Catalog topics without records get an empty
    folder with the schema; records of topics outside the catalog are not
    written. The catalog has a row per topic, whose names the driver lists.
    """
    base = sinks.require_path(out_dir or fresh_folder(spark, "backup-all"))
    records = read_records(spark, data_dir)
    sinks.refuse_own_input(records, base)
    found = None
    for row in read_table(spark, data_dir, "topics").select("topic").distinct().orderBy("topic").collect():
        rows = distinct_records(decode(raw_records(records.where(F.col("topic") == row.topic))))
        folder = sinks.write_parquet(rows, f"{base}/{_escape(row.topic)}")
        copy = spark.read.schema(DECODED_SCHEMA).parquet(folder).select(F.lit(row.topic).alias("folder_topic"), *RECORD_COLUMNS)
        found = copy if found is None else found.union(copy)
    if found is None:
        return spark.createDataFrame([], DECODED_SCHEMA).select(F.lit("").alias("folder_topic"), *RECORD_COLUMNS)
    return found


def _escape(name: str) -> str:
    """A topic's name as a folder name: signs that paths give a meaning are written as ``%`` and their code."""
    out = []
    for ch in name:
        if ch in '"#%\'*/:=?\\\x7f{[]^' or ord(ch) < 0x20:
            out.append(f"%{ord(ch):02X}")
        else:
            out.append(ch)
    return "".join(out)


def jsonl_nested_payload(spark: SparkSession, data_dir: str, topic: str = "audit-events",
                         out_dir: str | None = None) -> DataFrame:
    """Export a JSON topic to JSON Lines with valid payloads nested as objects.

    A value that is one valid JSON object is written as a nested ``payload``;
    any other value stays text in ``raw_value``. Read back, ``payload`` is
    compact JSON with keys sorted, so equal objects compare equal.
    """
    rows = search_records(read_records(spark, data_dir), topic)
    path = sinks.write_nested_jsonl(rows, out_dir or fresh_folder(spark, "nested-jsonl"))
    return sinks.read_nested_jsonl(spark, path)


def compare_backup(records: DataFrame, backup_rows: DataFrame, topics: str,
                   log_range: LogRange | None = None) -> DataFrame:
    """Differences between a backup's rows and the stored slice it was taken from.

    One row per record key with a problem: ``missing`` (stored, not in the
    backup), ``extra`` (in the backup, not in the slice), ``changed``
    (timestamp, key or value differ) or ``repeated`` (written more than once).
    Both sides are aggregated by the full record key and joined on it, so
    every task holds an even share of keys whatever the partition sizes. Only
    keys and 128-bit hashes of the contents are shuffled, no payloads.
    """
    content = F.struct(*content_hashes())
    expected = distinct_records(search_records(records, topics, log_range, dedupe=False).select(*RECORD_KEY, content.alias("_want")))
    written = backup_rows.select(*RECORD_KEY, content.alias("_is")).groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("_copies"), F.min("_is").alias("_low"), F.max("_is").alias("_high"))
    joined = expected.join(written, RECORD_KEY, "full_outer")
    problem = (F.when(F.col("_copies").isNull(), F.lit("missing"))
               .when(F.col("_want").isNull(), F.lit("extra"))
               .when(~F.col("_low").eqNullSafe(F.col("_want")) | ~F.col("_high").eqNullSafe(F.col("_want")),
                     F.lit("changed"))
               .when(F.col("_copies") > 1, F.lit("repeated")))
    return joined.select(*RECORD_KEY, problem.alias("problem")).where(F.col("problem").isNotNull())


def verify_backup_contents(spark: SparkSession, data_dir: str, topic: str = "payments",
                           out_dir: str | None = None) -> DataFrame:
    """Back up a whole topic to Parquet, read the folder back and list any differences."""
    path = out_dir or fresh_folder(spark, "verified-backup")
    records = read_records(spark, data_dir)
    written = write_backup(records, topic, path)
    return compare_backup(records, written, topic)
