"""Running aggregates in offset order that stay bounded under skew.

A plain window over a whole log partition puts that partition in one task,
and one partition may hold a third of a topic. Here the order key is cut into
buckets of ``width`` consecutive positions instead:

1. each bucket is summarised (one row per bucket, partial aggregation);
2. a window over the small bucket table carries totals from earlier buckets;
3. a window partitioned by ``(group, bucket)`` finishes each row, so no
   window holds more than one bucket's rows.

The carry table has one row per bucket, so the join back is broadcast by
adaptive execution once its measured size is known to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Positions per bucket: about a million rows per window task at most.
DEFAULT_WIDTH = 1 << 20

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def running_aggregate(df: DataFrame, group_cols: Sequence[str], order_col: str, value: Column | str,
                      how: str, out: str, inclusive: bool = True, width: int = DEFAULT_WIDTH,
                      tie_cols: Sequence[str] = (), distinct: bool = False) -> DataFrame:
    """Add ``out``: per group, the ``how`` of ``value`` over rows ordered before each row.

    Rows are ordered by ``order_col`` then ``tie_cols``; ``inclusive`` counts
    the row itself. ``order_col`` must be a whole number (an offset). Sums
    start at 0; max and min are null when no row precedes.

    With ``distinct``, rows repeating a ``(group, order_col)`` pair count
    once. Rows are hashed once on ``(group, bucket)``, which serves both that
    de-duplication and the bucket windows, so the input shuffles only once.
    """
    if how not in _AGGS:
        raise ValueError(f"how must be one of {sorted(_AGGS)}")
    agg = _AGGS[how]
    val = F.col(value) if isinstance(value, str) else value
    d = df.withColumn("_val", val).withColumn("_bkt", F.floor(F.col(order_col) / F.lit(width)))
    groups = list(group_cols)
    if distinct:
        d = d.repartition(*groups, "_bkt").dropDuplicates([*groups, "_bkt", order_col])
    summary = d.groupBy(*groups, "_bkt").agg(agg("_val").alias("_btot"))
    before = Window.partitionBy(*groups).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*groups, "_bkt", agg("_btot").over(before).alias("_carry"))
    joined = d.join(carry, [*groups, "_bkt"])
    frame_end = 0 if inclusive else -1
    within = Window.partitionBy(*groups, "_bkt").orderBy(order_col, *tie_cols) \
        .rowsBetween(Window.unboundedPreceding, frame_end)
    part = agg("_val").over(within)
    if how == "sum":
        total = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(part, F.lit(0))
    elif how == "max":
        total = F.greatest(F.col("_carry"), part)
    else:
        total = F.least(F.col("_carry"), part)
    return joined.withColumn(out, total).drop("_val", "_bkt", "_carry")


def aggregate_below(points: DataFrame, marks: DataFrame, group_cols: Sequence[str], value: Column, how: str, out: str,
                    width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` to ``marks``: per group, the ``how`` of ``value`` over the points with a lower ``pos``.

    Both sides have the group columns and a whole number ``pos``. Marks are
    merged into the points, ahead of those at the same position, and read the
    running aggregate off there, so no mark is paired with every point.
    """
    groups = list(group_cols)
    others = [c for c in marks.columns if c not in (*groups, "pos")]
    stream = points.select(*groups, "pos", value.alias("_value"), F.lit(1).alias("_kind")).unionByName(
        marks.select(*groups, "pos", F.struct(*others).alias("_mark"), F.lit(0).alias("_kind")), allowMissingColumns=True)
    read = running_aggregate(stream, groups, "pos", "_value", how, out, width=width, tie_cols=["_kind"])
    return read.where(F.col("_kind") == 0).select(*groups, "pos", "_mark.*", out)
