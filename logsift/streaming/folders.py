"""What streams remember in folders, so that records may arrive in any order, late or more than once.

Every batch writes folders named by its id. It reads only what earlier batches
wrote, so a batch that runs again after a restart gives the same folders.
Rows that a late record may still change lie by UTC day, and a batch reads the
days that it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.instants import utc_hour
from logsift.operators.compaction import folder_exists
from logsift.operators.restores import content_hashes
from logsift.operators.timelines import sessions
from logsift.schemas import RECORD_KEY

#: Parts of the keyed table of a compacted topic.
BUCKETS = 32
#: A batch's results have twice its id as their step; those at the end of the input come one step later.
COUNTS = "topic string, hour timestamp, matches long, step long"
POSITIONS = "topic string, partition int, offset long, timestamp timestamp"
STATE = "topic string, key binary, partition int, offset long, timestamp timestamp, value binary, step long, bucket int"
SPANS = "device binary, low timestamp, high timestamp, step long"
SILENCES = "device binary, silent_since timestamp, resumed_at timestamp, withdrawn boolean, step long"
CONTENTS = f"{POSITIONS}, content struct<a: long, b: long>, copy boolean"


def _stored(spark: SparkSession, folder: str, schema: str, upto: int | None = None) -> DataFrame:
    """Rows that batches have written, those before a step if one is given; none without the folder."""
    if not folder_exists(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(folder)
    return rows if upto is None else rows.where(F.col("step") < upto)


def _latest(rows: DataFrame, key: list[str]) -> DataFrame:
    """The row of the last step for each key."""
    others = [c for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*others), "step").alias("_r")).select(*key, "_r.*")


def _write(rows: DataFrame, folder: str, step: int, *by: str) -> None:
    rows.write.mode("overwrite").partitionBy(*by).parquet(f"{folder}/step={step}")


def _day() -> Column:
    return F.floor(F.unix_seconds("timestamp") / 86400).cast("int")


def _keep_days(rows: DataFrame, folder: str, schema: str, step: int) -> DataFrame:
    """Write a batch's rows by day, and return all rows so far of the days it has."""
    spark = rows.sparkSession
    _write(rows.withColumn("day", _day()), folder, step, "day")
    stored = _stored(spark, folder, f"{schema}, step long, day int", step + 1)
    days = [r.day for r in stored.where(F.col("step") == step).select("day").distinct().collect()]
    return stored.where(F.col("day").isin(days))


def _newest(batch: DataFrame, folder: str, step: int) -> tuple[Column, Column]:
    """The newest timestamp before a batch and with it (null before the first); it is stored for later batches."""
    _write(batch.agg(F.max("timestamp").alias("timestamp")), folder, step)
    known = _stored(batch.sparkSession, folder, "timestamp timestamp, step long", step + 1)
    before, now = known.agg(F.max(F.when(F.col("step") < step, F.col("timestamp"))), F.max("timestamp")).first()
    return F.lit(before).cast("timestamp"), F.lit(now).cast("timestamp")


def _snapshot(spark: SparkSession, folder: str, schema: str, before: int) -> DataFrame:
    """What the last step before ``before`` wrote."""
    rows = _stored(spark, folder, schema, before)
    return rows.where(F.col("step") == F.lit(rows.agg(F.max("step")).first()[0])).drop("step")


def _last_step(spark: SparkSession, folder: str) -> int:
    return _stored(spark, folder, "step long").agg(F.max("step")).first()[0] or 0


# Hourly counts ------------------------------------------------------------------------


def count_batch(batch: DataFrame, batch_id: int, out_dir: str, lateness: str) -> None:
    """Count the hours anew that the matches of a batch fall in, and emit the hours that have become final."""
    step = 2 * batch_id
    _, newest = _newest(batch, f"{out_dir}/newest", step)
    found = _keep_days(batch.where("matched").select(*RECORD_KEY, "timestamp").distinct(), f"{out_dir}/positions", POSITIONS, step)
    counts = found.dropDuplicates(RECORD_KEY).groupBy("topic", utc_hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("matches"))
    _write(counts, f"{out_dir}/counts", step)
    _emit(batch.sparkSession, out_dir, step, F.col("hour") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {lateness}") <= newest)


def _emit(spark: SparkSession, out_dir: str, step: int, final: Column) -> None:
    """Write the counts of final hours that were never emitted, or with another number."""
    now = _latest(_stored(spark, f"{out_dir}/counts", COUNTS, step + 1), ["topic", "hour"]).where(final).drop("step")
    before = _latest(_stored(spark, f"{out_dir}/final", COUNTS, step), ["topic", "hour"]).drop("step")
    _write(now.join(before, ["topic", "hour", "matches"], "left_anti"), f"{out_dir}/final", step)


def emit_open_hours(spark: SparkSession, out_dir: str) -> None:
    """Emit the hours that are still open, as the input has ended."""
    _emit(spark, out_dir, _last_step(spark, f"{out_dir}/newest") // 2 * 2 + 1, F.lit(True))


def read_final_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """``topic``, ``hour`` and ``matches`` of emitted hours, each with its last correction."""
    return _latest(_stored(spark, f"{out_dir}/final", COUNTS), ["topic", "hour"]).drop("step")


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``topic``, ``hour`` and ``matches`` of all hours so far, final or not."""
    return _latest(_stored(spark, f"{out_dir}/counts", COUNTS), ["topic", "hour"]).drop("step")


# Compacted state ----------------------------------------------------------------------


def _current(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """The newest version of every bucket."""
    rows = _stored(spark, f"{out_dir}/state", STATE, upto)
    versions = rows.groupBy("bucket").agg(F.max("step").alias("step")).collect()  # one row per bucket
    chosen = F.lit(False)
    for r in versions:
        chosen = chosen | ((F.col("bucket") == r.bucket) & (F.col("step") == r.step))
    return rows.where(chosen)


def merge_state(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Upsert a batch into the keyed table: buckets of its keys are written anew, the others stay.

    A row is the last record of a key in a partition. A tombstone replaces the
    value but keeps its place, so that an older record can't bring the key back.
    """
    step, columns = 2 * batch_id, ["topic", "key", "partition", "offset", "timestamp", "value", "bucket"]
    fresh = batch.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(BUCKETS)).cast("int")).select(*columns)
    touched = [r.bucket for r in fresh.select("bucket").distinct().collect()]
    rows = fresh.union(_current(batch.sparkSession, out_dir, step).where(F.col("bucket").isin(touched)).select(*columns))
    last = rows.groupBy("bucket", "topic", "key", "partition").agg(F.max(F.struct("offset", "timestamp", "value")).alias("_w"))
    _write(last.select("bucket", "topic", "key", "partition", "_w.*").repartition("bucket"), f"{out_dir}/state", step, "bucket")


def read_compacted_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current value per key: live keys only, decoded."""
    decided = _current(spark, out_dir).groupBy("topic", "key").agg(F.max(F.struct("timestamp", "partition", "offset", "value")).alias("d"))
    return decided.where(F.col("d.value").isNotNull()).select(
        "topic", F.col("key").cast("string").alias("key"), F.col("d.value").cast("string").alias("value"), "d.partition", "d.offset")


# Silent devices -----------------------------------------------------------------------


def _merged(spans: DataFrame, hours: int) -> DataFrame:
    """Spans of a device with at most ``hours`` hours between them become one."""
    along = Window.partitionBy("device").orderBy("low", "high")
    reached = F.max("high").over(along.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("low") - F.unix_micros(reached) > hours * 3_600_000_000, F.lit(True))
    numbered = spans.withColumn("_new", apart.cast("long")).withColumn("_span", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("device", "_span").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("_span")


def _silences(spans: DataFrame, newest: Column, hours: int) -> DataFrame:
    """From the end of each span to the start of the device's next one; a last span counts if the newest timestamp is far enough."""
    after = F.lead("low").over(Window.partitionBy("device").orderBy("low"))
    over = F.unix_micros(newest) - F.unix_micros("high") > hours * 3_600_000_000
    return spans.withColumn("resumed_at", after).where(F.col("resumed_at").isNotNull() | over).select("device", F.col("high").alias("silent_since"), "resumed_at")


def watch_batch(batch: DataFrame, batch_id: int, out_dir: str, hours: int) -> None:
    """Merge a batch into each device's spans of reports, then write the alerts that this raises, changes or withdraws.

    A span has no silence inside, so devices keep few of them, whatever they
    send. Alerts are the difference between the silences before and after, so
    a restarted stream raises none again.
    """
    spark, step, key = batch.sparkSession, 2 * batch_id, ["device", "silent_since"]
    before, now = _newest(batch, f"{out_dir}/newest", step)
    old = _snapshot(spark, f"{out_dir}/spans", SPANS, step)
    fresh = sessions(batch.where(F.col("device").isNotNull()), "device", 60 * hours).select(
        "device", F.col("session_start").alias("low"), F.col("session_end").alias("high"))
    _write(_merged(old.union(fresh), hours), f"{out_dir}/spans", step)
    silent = _silences(_snapshot(spark, f"{out_dir}/spans", SPANS, step + 1), now, hours)
    known = _silences(old, before, hours).select(*key, F.col("resumed_at").alias("_resumed"), F.lit(True).alias("_known"))
    both = silent.withColumn("_silent", F.lit(True)).join(known, key, "full")
    changed = F.col("_silent").isNull() | F.col("_known").isNull() | ~F.col("resumed_at").eqNullSafe(F.col("_resumed"))
    _write(both.where(changed).select(*key, "resumed_at", F.col("_silent").isNull().alias("withdrawn")), f"{out_dir}/alerts", step)


def read_silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """``device``, ``silent_since`` and ``resumed_at`` (null while silent) of all alerts that still hold."""
    last = _latest(_stored(spark, f"{out_dir}/alerts", SILENCES), ["device", "silent_since"])
    return last.where("not withdrawn").select(F.col("device").cast("string").alias("device"), "silent_since", "resumed_at")


# Restored copies ----------------------------------------------------------------------


def content_hash() -> Column:
    """What equal records agree in besides topic, partition and timestamp."""
    return F.struct(*[h.alias(n) for h, n in zip(content_hashes(), "ab")]).alias("content")


def compare_batch(batch: DataFrame, batch_id: int, out_dir: str, wait: str) -> None:
    """Find source records without a copy on the days that a batch touches, and report those whose wait has ended.

    ``open`` lists what has no copy so far. Reports are the difference between
    what is overdue before and after, so a late copy withdraws its report.
    """
    spark, step = batch.sparkSession, 2 * batch_id
    before, now = _newest(batch.where("copy"), f"{out_dir}/newest", step)
    found = _keep_days(batch.select(*RECORD_KEY, "timestamp", "content", "copy"), f"{out_dir}/records", CONTENTS, step)
    same = ["topic", "partition", "timestamp", "content"]
    missing = found.where("not copy").join(found.where("copy").select(*same).distinct(), same, "left_anti").select(*RECORD_KEY, "timestamp").distinct()
    days = [r.day for r in _stored(spark, f"{out_dir}/records", f"{CONTENTS}, step long, day int").where(F.col("step") == step).select("day").distinct().collect()]
    old = _snapshot(spark, f"{out_dir}/open", f"{POSITIONS}, step long", step)
    _write(old.where(~_day().isin(days)).union(missing), f"{out_dir}/open", step)
    overdue = lambda newest: F.coalesce(F.col("timestamp") + F.expr(f"INTERVAL {wait}") < newest, F.lit(False))
    _report(old.where(overdue(before)), _snapshot(spark, f"{out_dir}/open", f"{POSITIONS}, step long", step + 1).where(overdue(now)), out_dir, step)


def _report(before: DataFrame, now: DataFrame, out_dir: str, step: int) -> None:
    key = [*RECORD_KEY, "timestamp"]
    rows = now.join(before, key, "left_anti").withColumn("withdrawn", F.lit(False)).union(
        before.join(now, key, "left_anti").withColumn("withdrawn", F.lit(True)))
    _write(rows, f"{out_dir}/reports", step)


def report_open(spark: SparkSession, out_dir: str) -> None:
    """Report everything that has no copy, as the input has ended."""
    step = _last_step(spark, f"{out_dir}/open") // 2 * 2 + 1
    _report(read_missing(spark, out_dir), _snapshot(spark, f"{out_dir}/open", f"{POSITIONS}, step long", step), out_dir, step)


def read_missing(spark: SparkSession, out_dir: str) -> DataFrame:
    """Positions and timestamps of the source records that are reported as missing."""
    last = _latest(_stored(spark, f"{out_dir}/reports", f"{POSITIONS}, withdrawn boolean, step long"), [*RECORD_KEY, "timestamp"])
    return last.where("not withdrawn").select(*RECORD_KEY, "timestamp")
