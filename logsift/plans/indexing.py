"""Searches over a stored text index instead of the whole log."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.text_index import add_to_index, search_index
from logsift.session import fresh_folder
from logsift.sources.tables import read_records

#: Failed payments of two services, failed sensor reads in any case, and blank payloads.
PATTERNS = (r"svc-(auth|ledger)\] payment failed", "(?i)sensor read failed", r"^\s*$")


def search_with_index(spark: SparkSession, data_dir: str, patterns: Sequence[str] = PATTERNS, index_dir: str | None = None) -> DataFrame:
    """Records of all topics whose value matches, for each pattern, read through a text index.

    What the index lacks is added first. A new index is filled in two steps,
    as a nightly run does it: the log up to its newest day, then that day.
    """
    records, folder = read_records(spark, data_dir), index_dir or fresh_folder(spark, "text-index")
    if index_dir is None:
        newest = records.agg(F.max("timestamp")).first()[0]
        add_to_index(records.where(F.col("timestamp") < F.date_trunc("day", F.lit(newest).cast("timestamp"))), folder)
    add_to_index(records, folder)
    found = [search_index(spark, folder, p).select(F.lit(p).alias("pattern"), "*") for p in patterns]
    return reduce(DataFrame.unionAll, found)
