"""Compare two logs by digests, and single records only where the digests differ.

A digest is the number of records of a partition and an hour with two sums of
their hashes, so the order and the offsets of records don't matter and digests
of longer spans are sums of shorter ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.instants import utc_hour
from logsift.operators.joins import small_side
from logsift.operators.records import distinct_records
from logsift.schemas import RECORD_KEY

PARTITION = ["topic", "partition"]
CONTENT = [*PARTITION, "timestamp", "key", "value"]
SUMS = ["records", "sum_a", "sum_b"]


def content_hashes() -> list[Column]:
    """Two hashes of a record's timestamp, key and value; null differs from empty."""
    content = ["timestamp", F.col("key").isNull(), "key", F.col("value").isNull(), "value"]  # hashes alone skip nulls
    return [F.xxhash64(*content), F.xxhash64(F.lit(1), *content)]


def digest_hours(records: DataFrame) -> DataFrame:
    """Per partition and UTC ``hour``: the number of distinct records and two sums of their hashes."""
    hashed = records.select(*RECORD_KEY, "timestamp", *[h.alias(c) for h, c in zip(content_hashes(), ("_a", "_b"))])
    return hashed.dropDuplicates(RECORD_KEY).groupBy(*PARTITION, utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), *[F.sum(F.col(c).cast("decimal(20,0)")).alias(s) for c, s in (("_a", "sum_a"), ("_b", "sum_b"))])


def _unlike(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """Groups of which the sums of both sides differ."""
    signed = left.select(*by, *SUMS).unionByName(right.select(*by, *[(-F.col(c)).alias(c) for c in SUMS]))
    total = signed.groupBy(*by).agg(*[F.sum(c).alias(c) for c in SUMS])
    return total.where(" or ".join(f"{c} <> 0" for c in SUMS)).select(*by)


def differing_hours(left: DataFrame, right: DataFrame) -> DataFrame:
    """Partitions and hours whose digests differ; hours are compared only within days that do."""
    left, right = (d.withColumn("day", F.floor(F.unix_seconds("hour") / 86400)) for d in (left, right))
    days = small_side(_unlike(left, right, [*PARTITION, "day"]))
    return _unlike(*[d.join(days, [*PARTITION, "day"], "left_semi") for d in (left, right)], [*PARTITION, "hour"])


def differing_records(source: DataFrame, restored: DataFrame, hours: DataFrame) -> DataFrame:
    """Equal records of the given hours that the two logs don't hold equally often, with the number in each."""
    hours = small_side(hours)
    both = None
    for log, held in ((source, (1, 0)), (restored, (0, 1))):
        rows = distinct_records(log.select(*RECORD_KEY, "timestamp", "key", "value", utc_hour("timestamp").alias("hour"))
                                .join(hours, [*PARTITION, "hour"], "left_semi")).select(*CONTENT, F.lit(held[0]).alias("_source"), F.lit(held[1]).alias("_restored"))
        both = rows if both is None else both.unionAll(rows)
    counted = both.groupBy(*CONTENT).agg(F.sum("_source").alias("source_records"), F.sum("_restored").alias("restored_records"))
    return counted.where("source_records <> restored_records")
