"""Batch and streaming reads of Kafka topics through Spark's Kafka source.

The range forms map to the source's own options, so the brokers resolve
offsets and timestamps per partition and only the requested slice is fetched.
Both reads return records in the stored-record shape, headers included, so
every operator and stream job runs on them unchanged. The connector
(``spark-sql-kafka-0-10``) must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.instants import instant_millis
from logsift.operators.ranges import LogRange
from logsift.schemas import STORED_COLUMNS
from logsift.sources.tables import topic_names


def kafka_options(bootstrap: str, topics: str, log_range: LogRange | None = None,
                  skip_idle_partitions: bool = False) -> dict[str, str]:
    """Reader options for a bounded read of ``topics`` over ``log_range``.

    A time bound overrides the offset spec at its own end only. With
    ``skip_idle_partitions`` a partition with nothing at or after the start
    instant is read from its latest offset, so it adds nothing, instead of
    failing the query.
    """
    if not bootstrap:
        raise ValueError("bootstrap servers are required")
    rng = log_range or LogRange()
    rng.validate()
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": ",".join(topic_names(topics)),
        "includeHeaders": "true",
    }
    if rng.start_time is not None:
        opts["startingTimestamp"] = str(instant_millis(rng.start_time))
        if skip_idle_partitions:
            opts["startingOffsetsByTimestampStrategy"] = "latest"
    else:
        opts["startingOffsets"] = rng.start_offsets
    if rng.end_time is not None:
        opts["endingTimestamp"] = str(instant_millis(rng.end_time))
    else:
        opts["endingOffsets"] = rng.end_offsets
    return opts


def read_kafka(spark: SparkSession, bootstrap: str, topics: str,
               log_range: LogRange | None = None, **extra: str) -> DataFrame:
    """Records of a Kafka topic slice in the stored shape (key and value as bytes)."""
    opts = kafka_options(bootstrap, topics, log_range)
    opts.update(extra)
    return to_stored(spark.read.format("kafka").options(**opts).load())


def to_stored(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source rows (``timestampType``, optional ``headers``) as stored records."""
    headers = F.col("headers") if "headers" in kafka_rows.columns else \
        F.lit(None).cast("array<struct<key:string,value:binary>>")
    return kafka_rows.select(
        "topic", "partition", "offset", "timestamp", F.col("timestampType").alias("timestamp_type"),
        "key", "value", headers.alias("headers")).select(*STORED_COLUMNS)


def kafka_stream_options(bootstrap: str, topics: str, starting_offsets: str = "earliest",
                         max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Reader options for a stream of ``topics``.

    ``starting_offsets`` applies only to the first run; a restarted query
    resumes from the offsets in its checkpoint. ``failOnDataLoss`` stays at
    its default, so offsets lost to retention fail the query instead of
    being skipped. ``max_offsets_per_trigger`` bounds each micro-batch,
    split over partitions by the source.
    """
    if not bootstrap:
        raise ValueError("bootstrap servers are required")
    if starting_offsets not in ("earliest", "latest") and not starting_offsets.lstrip().startswith("{"):
        raise ValueError("starting offsets are earliest, latest or a JSON spec")
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": ",".join(topic_names(topics)),
        "includeHeaders": "true",
        "startingOffsets": starting_offsets,
    }
    if max_offsets_per_trigger is not None:
        if max_offsets_per_trigger <= 0:
            raise ValueError("max_offsets_per_trigger must be positive")
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka_stream(spark: SparkSession, bootstrap: str, topics: str, starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None, **extra: str) -> DataFrame:
    """A stream of Kafka records in the stored shape, the input of the stream jobs."""
    opts = kafka_stream_options(bootstrap, topics, starting_offsets, max_offsets_per_trigger)
    opts.update(extra)
    return to_stored(spark.readStream.format("kafka").options(**opts).load())
