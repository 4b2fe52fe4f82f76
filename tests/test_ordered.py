"""Bucketed running aggregates equal a plain window over the whole partition."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logsift.operators.ordered import running_aggregate


@pytest.mark.parametrize("how", ["sum", "max", "min"])
@pytest.mark.parametrize("inclusive", [True, False])
def test_matches_plain_window(spark, how, inclusive):
    rnd = random.Random(7)
    rows = [("t", rnd.randint(0, 2), o, rnd.randint(-50, 50)) for o in rnd.sample(range(500), 300)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v bigint")
    got = running_aggregate(df, ["topic", "partition"], "offset", "v", how, "r", inclusive=inclusive, width=7)
    agg = {"sum": F.sum, "max": F.max, "min": F.min}[how]
    frame = Window.partitionBy("topic", "partition").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    want = df.withColumn("r", agg("v").over(frame))
    if how == "sum":
        want = want.withColumn("r", F.coalesce("r", F.lit(0)))
    key = ["partition", "offset"]
    assert sorted(got.select(*key, "r").collect()) == sorted(want.select(*key, "r").collect())
