"""Compacted topics and de-duplicated archives.

A compacted topic's state is the latest value per key; a tombstone (null
value) deletes the key. An archive holds each record of a log once, however
often overlapping backups copied it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.operators.joins import small_side
from logsift.operators.ranges import RangePlan, apply_plan, fixed_plan
from logsift.operators.records import distinct_records
from logsift.schemas import RECORD_KEY, STORED_COLUMNS, STORED_SCHEMA
from logsift.session import materialize

ARCHIVE_SCHEMA = T.StructType(list(STORED_SCHEMA.fields) + [T.StructField("batch", T.StringType())])


def deciding_records(records: DataFrame) -> DataFrame:
    """Per (topic, key bytes): the record that decides the key's current value.

    Within each partition the highest offset wins; across partitions, the
    latest timestamp, then the higher partition. Both steps are ``max`` of a
    struct, so each task sends one partial row per group and a hot key costs
    no more than a cold one. Copies of a record change nothing.
    """
    keyed = records.where(F.col("key").isNotNull())
    per_partition = keyed.groupBy("topic", "key", "partition").agg(
        F.max(F.struct("offset", "timestamp", "value")).alias("_w"))
    across = per_partition.groupBy("topic", "key").agg(
        F.max(F.struct(F.col("_w.timestamp").alias("timestamp"), F.col("partition"),
                       F.col("_w.offset").alias("offset"), F.col("_w.value").alias("value"))).alias("_d"))
    return across.select("topic", "key", F.col("_d.partition").alias("partition"),
                         F.col("_d.offset").alias("offset"), F.col("_d.timestamp").alias("timestamp"),
                         F.col("_d.value").alias("value"))


def compacted_snapshot(records: DataFrame) -> DataFrame:
    """Current state of compacted topics: one row per live key, decoded."""
    return deciding_records(records).where(F.col("value").isNotNull()).select(
        "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "partition", "offset")


def without_deleted_keys(records: DataFrame, compacted: list[str]) -> DataFrame:
    """Every stored record once, without the values of keys that a compacted topic has deleted.

    Tombstones stay, so that later copies delete these keys too, as do records
    without a key and those of topics that aren't in ``compacted``.
    """
    compact = F.col("topic").isin(compacted)
    marked = records.where(compact).withColumn("value", F.when(F.col("value").isNotNull(), F.lit(b"")))  # only whether there is one counts
    deleted = materialize(deciding_records(marked).where(F.col("value").isNull()).select("topic", "key"))
    erasable = compact & F.col("key").isNotNull() & F.col("value").isNotNull()
    known = small_side(deleted)
    if known is deleted:  # too many keys to broadcast: other records stay out of the join, which shuffles all that it reads
        live = records.where(erasable).join(known, ["topic", "key"], "left_anti").select(*STORED_COLUMNS)
        return distinct_records(live.union(records.where(~erasable).select(*STORED_COLUMNS)))
    # a record that can't be erased has no key to look up; one without a topic stays only if it has no key or no value
    rows = records.where(erasable.isNotNull()).withColumn("_key", F.when(erasable, F.col("key")))
    return distinct_records(rows.join(known.withColumnRenamed("key", "_key"), ["topic", "_key"], "left_anti").select(*STORED_COLUMNS))


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder exists (a missing path fails analysis)."""
    try:
        spark.read.schema(STORED_SCHEMA).parquet(path).limit(0).collect()
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def merge_into_archive(stored: DataFrame, archive: str, batch: str | None = None) -> DataFrame:
    """Upsert stored records into the archive folder keyed by (topic, partition, offset).

    The archive is a folder of batches, ``<archive>/batch=<id>``. New records
    are those whose key no other batch holds; copies within the input count
    once. Merging the same input, or any subset of it, again adds nothing.
    A batch id is replaced when written again, so a retried batch (as a
    restarted stream replays it) never duplicates rows. Returns the rows of
    this batch.

    Only archived keys inside the input's offset span of each partition can
    collide, so the archive's keys are cut to those spans before the
    anti-join; a stream batch covers a narrow span per partition, so the
    shuffle carries the overlap rather than every archived key.
    """
    spark = stored.sparkSession
    batch_id = batch if batch is not None else time.strftime("%Y%m%d%H%M%S") + "-" + uuid.uuid4().hex[:8]
    incoming = distinct_records(stored.select(*STORED_COLUMNS))
    if folder_exists(spark, archive):
        present = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive) \
            .where(F.col("batch") != F.lit(str(batch_id))).select(*RECORD_KEY)
        present = apply_plan(present, offset_spans(stored))
        incoming = incoming.join(present, RECORD_KEY, "left_anti")
    target = f"{archive.rstrip('/')}/batch={batch_id}"
    incoming.write.mode("overwrite").parquet(target)
    return spark.read.schema(STORED_SCHEMA).parquet(target)


def offset_spans(records: DataFrame) -> RangePlan:
    """Per (topic, partition) of ``records``: ``[lowest, highest + 1)`` as a range plan."""
    return fixed_plan(records.groupBy("topic", "partition").agg(
        F.min("offset").alias("start"), (F.max("offset") + 1).alias("end")))


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archive's records with the stored columns."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive).select(*STORED_COLUMNS)
