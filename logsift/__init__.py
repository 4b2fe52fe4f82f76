"""Search and back up partitioned message logs with Spark DataFrames.

A message log (a Kafka topic, or a stored copy of one) is read as a table of
records keyed by ``(topic, partition, offset)``. The library offers:

* sources: stored record tables and the Kafka batch reader (``logsift.sources``)
* ranges: offset and time seeks per log partition (``logsift.operators.ranges``)
* decoding and filters: key, value, partition, header and typed JSON filters
* sinks: console preview with an exact total, Parquet and JSON Lines folders
* jobs: search, backup, incremental backup, request handling (``logsift.plans``)
* reports over the log, its broker snapshots and its backup history
* streaming jobs that survive restarts (``logsift.streaming``)

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst can push filters and projections into the scan.
"""

from logsift.operators.filters import filter_records
from logsift.operators.ranges import LogRange
from logsift.operators.records import decode, distinct_records
from logsift.sources.tables import read_records, read_table, select_topics

__all__ = [
    "LogRange",
    "decode",
    "distinct_records",
    "filter_records",
    "read_records",
    "read_table",
    "select_topics",
]
