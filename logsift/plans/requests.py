"""Run every valid submitted request against the stored log in one job.

Requests are not run one by one from the driver. Instead each request is
expanded to the partitions it reads, with its offset bounds resolved as
columns, and one read of the log serves all of them:

1. Offset specs resolve against per-partition stored extents (``-2`` is the
   lowest stored offset, ``-1`` one past the highest).
2. Instants resolve by seek through an hourly index: the lowest offset of
   each (partition, hour) and a suffix minimum over hours, refined inside
   the instant's own hour. A seek never scans more than one hour of records.
3. Each record is tested once against every distinct pair of patterns, and
   keeps the pairs that it matches. A request's matches are those below its
   end less those below its start, both read off running counts, so requests
   aren't paired with records.

A request that the broker would reject (a spec naming an unknown partition
or a topic it does not read) is reported with a status instead of a count.
Partitions without a record at or after a start instant add nothing, as in a
single search, and are counted in ``idle_partitions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.instants import instant_column, utc_hour
from logsift.functions.offsets import spec_entries
from logsift.functions.regex import contains_match
from logsift.operators.broker import latest_offset_snapshot
from logsift.operators.ordered import aggregate_below
from logsift.operators.records import distinct_records
from logsift.operators.requests import split_valid
from logsift.schemas import RECORD_KEY
from logsift.session import materialize
from logsift.sources.tables import read_records, read_table

PARTITION = ["topic", "partition"]


def _request_partitions(valid: DataFrame, stats: DataFrame) -> DataFrame:
    topics = valid.select("request_id", F.explode(F.split("topic", ",")).alias("topic")) \
        .select("request_id", F.trim("topic").alias("topic")).where(F.col("topic") != "").distinct()
    args = valid.select("request_id", F.col("partition").alias("_only"), "from_ts", "to_ts", "from_offset",
                        "to_offset", "key_regex", "value_regex")
    rp = topics.join(args, "request_id").join(stats, "topic")
    return rp.where(F.col("_only").isNull() | (F.col("partition") == F.col("_only")))


def _spec_offset(spec_text: str, lo: str, hi: str):
    """Offset of a spec for the row's (topic, partition); null if a JSON spec omits it."""
    text = F.col(spec_text)
    entry = F.element_at(F.element_at(spec_entries(text), F.col("topic")), F.col("partition").cast("string"))
    resolved = F.when(entry == -2, F.col(lo)).when(entry == -1, F.col(hi)).otherwise(entry)
    return (F.when(text == "earliest", F.col(lo)).when(text == "latest", F.col(hi)).otherwise(resolved))


def _seeks(records: DataFrame, queries: DataFrame) -> DataFrame:
    """Lowest offset at or after each query instant ``at`` per (topic, partition).

    ``queries`` has request_id, topic, partition, end, at. Returns those keys
    and ``seek``.
    """
    keys = ["request_id", *PARTITION, "end"]
    slots = records.groupBy(*PARTITION, utc_hour("timestamp").alias("pos")).agg(F.min("offset").alias("m"))
    asks = queries.select(*keys, (utc_hour("at") + F.expr("INTERVAL 1 HOUR")).alias("pos"))
    stream = slots.select(*PARTITION, "pos", "m", F.lit(1).alias("kind"),
                          F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("string").alias("end")) \
        .unionByName(asks.select(*keys, "pos", F.lit(None).cast("long").alias("m"), F.lit(0).alias("kind")))
    later = Window.partitionBy(*PARTITION).orderBy(F.col("pos").desc(), F.col("kind").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    after_hour = stream.withColumn("after", F.min("m").over(later)).where(F.col("kind") == 0) \
        .select(*keys, "after")
    same_hour = (records.select(*PARTITION, "offset", "timestamp", utc_hour("timestamp").alias("h"))
                 .join(queries.select(*keys, "at", utc_hour("at").alias("h")), [*PARTITION, "h"])
                 .where(F.col("timestamp") >= F.col("at"))
                 .groupBy(*keys).agg(F.min("offset").alias("inside")))
    return queries.select(*keys).join(after_hour, keys, "left").join(same_hour, keys, "left") \
        .select(*keys, F.least("after", "inside").alias("seek"))


def run_requests(requests: DataFrame, records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per valid request: status, exact matches and partitions whose stored copy lags."""
    valid, _ = split_valid(requests)
    valid = materialize(valid)
    stats = materialize(
        records.groupBy(*PARTITION).agg(F.min("offset").alias("lo"), (F.max("offset") + 1).alias("hi")))
    rp = materialize(_request_partitions(valid, stats))
    keys = ["request_id", *PARTITION]
    asks = rp.select(*keys, F.lit("from").alias("end"), instant_column("from_ts").alias("at")).unionByName(
        rp.select(*keys, F.lit("to").alias("end"), instant_column("to_ts").alias("at"))).where(F.col("at").isNotNull())
    seeks = _seeks(records, asks).groupBy(*keys).agg(
        F.max(F.when(F.col("end") == "from", F.col("seek"))).alias("_seek_from"),
        F.max(F.when(F.col("end") == "to", F.col("seek"))).alias("_seek_to"))
    bounded = rp.join(seeks, keys, "left")
    start = F.when(F.col("from_ts").isNotNull(), F.col("_seek_from")).otherwise(_spec_offset("from_offset", "lo", "hi"))
    end = F.when(F.col("to_ts").isNotNull(), F.coalesce(F.col("_seek_to"), F.col("hi"))) \
        .otherwise(_spec_offset("to_offset", "lo", "hi"))
    idle = F.col("from_ts").isNotNull() & F.col("_seek_from").isNull()
    bounds = materialize(bounded.select("request_id", *PARTITION, start.alias("start"), end.alias("end"),
                                        idle.alias("idle"), "key_regex", "value_regex"))
    status = _spec_problems(valid, stats).groupBy("request_id").agg(F.min("status").alias("status"))
    readable = bounds.where(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("start") < F.col("end")))
    hits = _count_matches(records, readable)
    ends = latest_offset_snapshot(snapshots).select(*PARTITION, "log_end_offset")
    behind = (bounds.select("request_id", *PARTITION).join(stats, PARTITION).join(ends, PARTITION)
              .where(F.col("hi") < F.col("log_end_offset")).groupBy("request_id")
              .agg(F.count(F.lit(1)).alias("_behind")))
    idle_parts = bounds.where("idle").groupBy("request_id").agg(F.count(F.lit(1)).alias("_idle"))
    out = valid.select("request_id").join(status, "request_id", "left")
    out = out.join(hits, "request_id", "left").join(behind, "request_id", "left").join(idle_parts, "request_id", "left")
    return out.select(
        "request_id",
        F.coalesce("status", F.lit("ok")).alias("status"),
        F.when(F.col("status").isNull(), F.coalesce("_n", F.lit(0))).cast("long").alias("matches"),
        F.coalesce("_behind", F.lit(0)).cast("long").alias("stored_behind"),
        F.coalesce("_idle", F.lit(0)).cast("long").alias("idle_partitions"),
    )


def _count_matches(records: DataFrame, readable: DataFrame) -> DataFrame:
    """Distinct matching records per request, ``_n``, within its bounds on each partition.

    The driver lists the distinct pattern pairs with the topics they are used
    on, never the requests. A pair without patterns matches every record.
    """
    spark, patterns = records.sparkSession, ["key_regex", "value_regex"]
    pairs = readable.groupBy(*patterns).agg(F.collect_set("topic").alias("topics")).collect()
    # each pattern is tried once per record, on the topics that it is used on, however many pairs it is in
    tested, hits = {}, []
    for column, name in (("key", "key_regex"), ("value", "value_regex")):
        for pattern in sorted({p[name] for p in pairs} - {None}):
            used = sorted({t for p in pairs if p[name] == pattern for t in p.topics})
            found = F.col("topic").isin(used) & contains_match(F.col(column).cast("string"), pattern)
            tested[name, pattern] = F.coalesce(found, F.lit(False)).alias(f"_{len(tested)}")
    place = {test: F.col(f"_{i}") for i, test in enumerate(tested)}
    for i, pair in enumerate(pairs):
        matched = F.col("topic").isin(pair.topics)
        for name in patterns:
            if pair[name] is not None:
                matched = matched & place[name, pair[name]]
        hits.append(F.when(matched, F.lit(i)))
    found = F.array_compact(F.array(*hits)) if hits else F.array().cast("array<int>")
    topics = sorted({t for pair in pairs for t in pair.topics})
    matched = records.where(F.col("topic").isin(topics)).select(*RECORD_KEY, *tested.values()) \
        .select(*RECORD_KEY, found.alias("_pairs")).where(F.size("_pairs") > 0)
    # running counts read their points twice, so patterns are tried before
    points = materialize(distinct_records(matched)).select(*PARTITION, F.col("offset").alias("pos"), F.explode("_pairs").alias("_pair"))
    numbered = spark.createDataFrame([(i, p.key_regex, p.value_regex) for i, p in enumerate(pairs)], "_pair int, _key string, _value string")
    asked = readable.join(F.broadcast(numbered), F.col("key_regex").eqNullSafe(F.col("_key")) & F.col("value_regex").eqNullSafe(F.col("_value")))
    ends = F.explode(F.array(F.struct(F.col("start").alias("pos"), F.lit(-1).alias("sign")), F.struct(F.col("end").alias("pos"), F.lit(1).alias("sign"))))
    marks = asked.select("request_id", *PARTITION, "_pair", ends.alias("_e")).select("request_id", *PARTITION, "_pair", "_e.*")
    below = aggregate_below(points, marks, ["_pair", *PARTITION], F.lit(1), "sum", "_below")
    return below.groupBy("request_id").agg(F.sum(F.col("sign") * F.col("_below")).alias("_n"))


def _spec_problems(valid: DataFrame, stats: DataFrame) -> DataFrame:
    """Requests whose JSON specs name partitions without records or topics not read."""
    rows = None
    for which, ts in (("from_offset", "from_ts"), ("to_offset", "to_ts")):
        spec = valid.where(F.col(ts).isNull()).select(
            "request_id", "topic", F.explode(spec_entries(F.col(which))).alias("_t", "_parts"))
        entries = spec.select("request_id", "topic", "_t", F.explode("_parts").alias("_p", "_o"))
        named = entries.select("request_id", F.col("_t").alias("spec_topic"), F.col("_p").try_cast("int").alias("partition"),
                               F.array_contains(F.transform(F.split("topic", ","), lambda x: F.trim(x)), F.col("_t"))
                               .alias("read"))
        rows = named if rows is None else rows.unionByName(named)
    unknown_topic = rows.where(~F.col("read")).select("request_id", F.lit("offset spec names a topic not read")
                                                      .alias("status"))
    unknown_part = (rows.where(F.col("read")).join(stats.withColumnRenamed("topic", "spec_topic"),
                                                   ["spec_topic", "partition"], "left_anti")
                    .select("request_id", F.lit("offset spec names a partition without records").alias("status")))
    return unknown_topic.unionByName(unknown_part)


def run_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's exact match count against the stored log."""
    return run_requests(read_table(spark, data_dir, "search_requests"), read_records(spark, data_dir),
                        read_table(spark, data_dir, "partition_offsets"))
