"""Reports over the history of backup runs, checked against the stored log.

A succeeded run covers offsets ``from_offset <= o < to_offset`` of one
partition. Questions about which stored offsets runs cover are answered with
sweeps in offset order (:mod:`logsift.operators.ordered`), never by pairing
every run with every record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.operators.ordered import DEFAULT_WIDTH, running_aggregate
from logsift.schemas import RECORD_KEY
from logsift.session import materialize

PARTITION = ["topic", "partition"]


def succeeded_runs(runs: DataFrame) -> DataFrame:
    """Runs whose status is exactly ``succeeded``."""
    return runs.where(F.col("status") == "succeeded")


def backup_run_health(runs: DataFrame) -> DataFrame:
    """Per partition: runs by status, last successful end and time, rows written."""
    ok = F.col("status") == "succeeded"
    return runs.groupBy(*PARTITION).agg(
        F.count(F.when(ok, 1)).alias("succeeded"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "running", 1)).alias("running"),
        F.max(F.when(ok, F.col("to_offset"))).alias("last_success_end"),
        F.max(F.when(ok, F.col("finished_at"))).alias("last_success_at"),
        F.sum(F.when(ok, F.col("rows_written"))).cast("long").alias("rows_written"),
    )


def _stored_offsets(records: DataFrame) -> DataFrame:
    """Positions of all records, written once because every sweep reads them again."""
    return materialize(records.select(*RECORD_KEY).distinct())


def verify_backup_row_counts(records: DataFrame, runs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Per succeeded run: stored records in its range versus the rows it wrote.

    The count in ``[from, to)`` is ``rank(to) - rank(from)``, where ``rank(x)``
    is the number of stored offsets below ``x``. Run bounds are merged into
    the offset stream as zero-weight markers ordered before an offset at the
    same position; a running count then reads each rank off its marker.
    """
    ok = succeeded_runs(runs).select("run_id", *PARTITION, "from_offset", "to_offset", "rows_written")
    markers = ok.select(*PARTITION, F.col("run_id"), F.lit("from").alias("end"),
                        F.col("from_offset").alias("pos")).unionByName(
        ok.select(*PARTITION, F.col("run_id"), F.lit("to").alias("end"), F.col("to_offset").alias("pos")))
    stream = markers.select(*PARTITION, "pos", F.lit(0).alias("kind"), "run_id", "end",
                            F.lit(0).alias("w")).unionByName(
        _stored_offsets(records).select(*PARTITION, F.col("offset").alias("pos"), F.lit(1).alias("kind"),
                                        F.lit(None).cast("long").alias("run_id"),
                                        F.lit(None).cast("string").alias("end"), F.lit(1).alias("w")))
    ranked = running_aggregate(stream, PARTITION, "pos", "w", "sum", "rank", width=width,
                               tie_cols=["kind", "run_id", "end"]).where(F.col("kind") == 0)
    per_run = ranked.groupBy("run_id").agg(
        F.max(F.when(F.col("end") == "from", F.col("rank"))).alias("_r_from"),
        F.max(F.when(F.col("end") == "to", F.col("rank"))).alias("_r_to"))
    expected = F.greatest(F.col("_r_to") - F.col("_r_from"), F.lit(0)).cast("long")
    return ok.join(per_run, "run_id").select(
        "run_id",
        F.when(F.col("from_offset") < F.col("to_offset"), expected).otherwise(F.lit(0).cast("long"))
        .alias("expected"),
        "rows_written",
    ).withColumn("matches", F.coalesce(F.col("rows_written") == F.col("expected"), F.lit(False)))


def backup_coverage_gaps(records: DataFrame, runs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Spans of stored offsets that no succeeded run covered.

    A sweep adds +1 at each run start and -1 at each run end; a stored offset
    is covered where the running depth is positive. A second running count
    of covered offsets then labels each uncovered offset with the number of
    covered offsets before it, which is the same for all offsets of a span.
    """
    ok = succeeded_runs(runs).where(F.col("from_offset") < F.col("to_offset"))
    events = ok.select(*PARTITION, F.col("from_offset").alias("pos"), F.lit(1).alias("w")).unionByName(
        ok.select(*PARTITION, F.col("to_offset").alias("pos"), F.lit(-1).alias("w")))
    events = events.groupBy(*PARTITION, "pos").agg(F.sum("w").cast("long").alias("w")) \
        .withColumn("kind", F.lit(0))
    offsets = _stored_offsets(records).select(*PARTITION, F.col("offset").alias("pos"),
                                              F.lit(0).cast("long").alias("w"), F.lit(1).alias("kind"))
    depth = running_aggregate(events.unionByName(offsets), PARTITION, "pos", "w", "sum", "depth",
                              width=width, tie_cols=["kind"]).where(F.col("kind") == 1)
    flagged = materialize(depth.select(*PARTITION, F.col("pos").alias("offset"),
                                       (F.col("depth") > 0).cast("long").alias("covered")))
    labelled = running_aggregate(flagged, PARTITION, "offset", "covered", "sum", "span", width=width)
    return (labelled.where(F.col("covered") == 0)
            .groupBy(*PARTITION, "span")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("records"))
            .drop("span"))


def backup_run_overlaps(runs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Pairs of succeeded runs of one partition whose offset ranges overlap.

    Runs are ranked by ``(from_offset, run_id)``. Run ``i`` overlaps exactly
    the later-ranked runs whose start lies below its end, which are ranks
    ``rank_i + 1 .. k_i`` with ``k_i`` the number of starts below ``to_i``.
    Both are running counts over a sweep, and the pairs are generated from
    those rank ranges, so the work is the size of the answer.
    """
    ok = succeeded_runs(runs).where(F.col("from_offset") < F.col("to_offset")) \
        .select("run_id", *PARTITION, "from_offset", "to_offset")
    ranked = running_aggregate(ok.withColumn("_one", F.lit(1)), PARTITION, "from_offset", "_one", "sum",
                               "rank", width=width, tie_cols=["run_id"]).drop("_one")
    starts = ok.select(*PARTITION, F.col("from_offset").alias("pos"), F.lit(1).alias("kind"),
                       F.lit(None).cast("long").alias("run_id"), F.lit(1).alias("w"))
    ends = ok.select(*PARTITION, F.col("to_offset").alias("pos"), F.lit(0).alias("kind"), "run_id",
                     F.lit(0).alias("w"))
    reach = running_aggregate(starts.unionByName(ends), PARTITION, "pos", "w", "sum", "k", width=width,
                              tie_cols=["kind", "run_id"]).where(F.col("kind") == 0).select("run_id", "k")
    left = ranked.join(reach, "run_id").where(F.col("k") > F.col("rank"))
    pairs = left.select(
        F.col("run_id").alias("_a"), *PARTITION, F.col("to_offset").alias("_a_to"),
        F.explode(F.sequence(F.col("rank") + 1, F.col("k"))).alias("rank"))
    other = ranked.select(F.col("run_id").alias("_b"), *PARTITION, "rank",
                          F.col("from_offset").alias("_b_from"), F.col("to_offset").alias("_b_to"))
    joined = pairs.join(other, [*PARTITION, "rank"])
    return joined.select(
        F.least("_a", "_b").alias("run_a"), F.greatest("_a", "_b").alias("run_b"), *PARTITION,
        F.col("_b_from").alias("overlap_from"), F.least("_a_to", "_b_to").alias("overlap_to"))
