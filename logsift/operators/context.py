"""Matches of a search with the records stored just before and after them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.operators.ordered import DEFAULT_WIDTH, running_aggregate
from logsift.operators.records import decode, distinct_records
from logsift.schemas import RECORD_KEY
from logsift.session import materialize

PARTITION = ["topic", "partition"]


def with_context(records: DataFrame, matching: Column, before: int, after: int, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Decoded records that match, and up to ``before`` and ``after`` neighbours of each in its partition.

    Records are numbered by offset within their partition, so gaps in the
    offsets don't matter. ``is_match`` tells matches from context, and
    ``block_start`` is the lowest offset of a record's unbroken run of returned
    records. Numbering reads positions only; payloads are read for the
    returned records alone.
    """
    if before < 0 or after < 0:
        raise ValueError("the number of neighbours must not be negative")
    flagged = records.select(*RECORD_KEY, F.coalesce(matching, F.lit(False)).alias("is_match"))
    numbered = materialize(running_aggregate(flagged, PARTITION, "offset", F.lit(1), "sum", "_number", width=width, distinct=True))
    number = F.col("_number")
    near = numbered.where("is_match").select(*PARTITION, F.explode(F.sequence(number - before, number + after)).alias("_number")).distinct()
    shown = numbered.join(near, [*PARTITION, "_number"])
    # Within an unbroken run, a record's number and its rank among the returned ones rise together.
    ranked = materialize(running_aggregate(shown, PARTITION, "_number", F.lit(1), "sum", "_rank", width=width)
                         .withColumn("_run", number - F.col("_rank")))
    runs = ranked.groupBy(*PARTITION, "_run").agg(F.min("offset").alias("block_start"))
    places = ranked.join(runs, [*PARTITION, "_run"]).select(*RECORD_KEY, "is_match", "block_start")
    return distinct_records(decode(records.join(places, RECORD_KEY), keep=("is_match", "block_start")))
