"""Writing records back to a Kafka topic through Spark's Kafka sink.

The connector (``spark-sql-kafka-0-10``) must be on the classpath; the sink
takes ``key`` and ``value`` as bytes and an optional ``partition``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kafka_write_options(bootstrap: str, topic: str) -> dict[str, str]:
    if not bootstrap:
        raise ValueError("bootstrap servers are required")
    if not topic or "," in topic:
        raise ValueError("replay writes to exactly one topic")
    return {"kafka.bootstrap.servers": bootstrap, "topic": topic}


def replay_to_kafka(decoded: DataFrame, bootstrap: str, topic: str, keep_partitions: bool = True) -> None:
    """Produce a decoded backup's records to ``topic`` (key and value as bytes)."""
    cols = [F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")]
    if keep_partitions:
        cols.append(F.col("partition"))
    decoded.select(*cols).write.format("kafka").options(**kafka_write_options(bootstrap, topic)).save()
