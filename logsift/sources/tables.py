"""Stored copies of a log and its side tables, read as Parquet."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.schemas import RECORD_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored records of every topic, as written (copies included)."""
    return read_table(spark, data_dir, "records")


def topic_names(topics: str | Iterable[str]) -> list[str]:
    """A topic list from a comma list or an iterable; names are kept exact."""
    if isinstance(topics, str):
        items = topics.split(",")
    else:
        items = list(topics)
    names = []
    for item in items:
        name = item.strip()
        if name and name not in names:
            names.append(name)
    if not names:
        raise ValueError("no topic given")
    return names


def select_topics(records: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """Records of the named topics (exact, case-sensitive names).

    The predicate is a literal ``IN`` list, so it reaches the Parquet scan.
    """
    names = topic_names(topics)
    return records.where(F.col("topic").isin(names))


def raw_records(records: DataFrame) -> DataFrame:
    """The six raw record columns, key and value still bytes."""
    return records.select(*RECORD_COLUMNS)
