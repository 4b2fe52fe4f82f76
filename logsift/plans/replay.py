"""Replay a backup folder into a topic so its records can be consumed again.

With a broker, :func:`logsift.sinks.kafka.replay_to_kafka` produces the
records. Without one, a replay appends to a stored log table: each record
keeps its partition, key, value and timestamp; offsets are renumbered from
the target partition's next offset in the order of the original offsets, as
a broker would assign them on append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.compaction import folder_exists
from logsift.operators.ordered import running_aggregate
from logsift.plans.backup import write_backup
from logsift.schemas import STORED_COLUMNS, STORED_SCHEMA
from logsift.session import fresh_folder
from logsift.sources.tables import read_records


def replay_rows(backup: DataFrame, target_topic: str, next_offsets: DataFrame | None = None) -> DataFrame:
    """A decoded backup as stored records of ``target_topic`` with new offsets.

    ``next_offsets`` (partition, next_offset) gives where each target
    partition continues; partitions it does not list start at 0. Numbering
    uses the skew-bounded running count, so a hot partition is not numbered
    in one task.
    """
    rows = backup.select("partition", "offset", "timestamp",
                         F.col("key").cast("binary").alias("key"),
                         F.col("value").cast("binary").alias("value")).withColumn("_one", F.lit(1))
    numbered = running_aggregate(rows, ["partition"], "offset", "_one", "sum", "_rank")
    if next_offsets is not None:
        numbered = numbered.join(next_offsets, "partition", "left")
    else:
        numbered = numbered.withColumn("next_offset", F.lit(None).cast("long"))
    return numbered.select(
        F.lit(target_topic).alias("topic"),
        F.col("partition"),
        (F.coalesce(F.col("next_offset"), F.lit(0)) + F.col("_rank") - 1).cast("long").alias("offset"),
        F.col("timestamp"),
        F.lit(0).alias("timestamp_type"),
        F.col("key"),
        F.col("value"),
        F.lit(None).cast(STORED_SCHEMA["headers"].dataType).alias("headers"),
    )


def replay_into_table(backup: DataFrame, target_topic: str, log_path: str) -> DataFrame:
    """Append a decoded backup to the stored log at ``log_path`` as ``target_topic``."""
    spark = backup.sparkSession
    next_offsets = None
    if folder_exists(spark, log_path):
        next_offsets = (spark.read.schema(STORED_SCHEMA).parquet(log_path)
                        .where(F.col("topic") == target_topic)
                        .groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")))
    replayed = replay_rows(backup, target_topic, next_offsets)
    replayed.select(*STORED_COLUMNS).write.mode("append").parquet(log_path)
    return spark.read.schema(STORED_SCHEMA).parquet(log_path).where(F.col("topic") == target_topic)


def replay_backup(spark: SparkSession, data_dir: str, topic: str = "payments",
                  target_topic: str = "payments-replay", out_dir: str | None = None) -> DataFrame:
    """Back up a topic to Parquet, then replay that folder into a stored topic."""
    root = out_dir or fresh_folder(spark, "replay")
    backup = write_backup(read_records(spark, data_dir), topic, f"{root}/backup")
    return replay_into_table(backup, target_topic, f"{root}/log")
