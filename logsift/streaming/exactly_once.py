"""Exactly-once folder output from micro-batches.

Each batch replaces the folder ``batch=<id>`` under ``out_dir``. When a run
stops after writing a batch but before committing it, the restarted query runs
that batch id again from the same input and writes the same rows over the same
folder.

Copies of a record may arrive at any time. The positions written so far are
kept beside the output, and a batch reads those within its own offset span of
each partition, so neither memory nor a state store grows with the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logsift import sinks
from logsift.operators.compaction import folder_exists, offset_spans
from logsift.operators.ranges import apply_plan
from logsift.operators.records import distinct_records
from logsift.schemas import RECORD_KEY


def write_batch(batch: DataFrame, batch_id: int, out_dir: str, fmt: str = "parquet") -> str:
    """Replace the batch's own folder with its rows and return the folder."""
    target = f"{out_dir}/batch={batch_id}"
    if fmt == "parquet":
        batch.write.mode("overwrite").parquet(target)
    elif fmt == "jsonl":
        sinks.write_jsonl(batch, target)
    else:
        raise ValueError(f"unknown output format {fmt!r}")
    return target


def write_new_records(batch: DataFrame, batch_id: int, out_dir: str, fmt: str = "parquet") -> None:
    """Write the records of a batch that no other batch has written, each once."""
    spark, written = batch.sparkSession, f"{out_dir}/_positions"
    rows = distinct_records(batch)
    if folder_exists(spark, written):
        others = spark.read.schema("topic string, partition int, offset long, batch long").parquet(written).where(f"batch <> {batch_id}")
        rows = rows.join(apply_plan(others.select(*RECORD_KEY), offset_spans(batch)), RECORD_KEY, "left_anti")
    positions = spark.read.schema("topic string, partition int, offset long").format("json" if fmt == "jsonl" else fmt)
    positions.load(write_batch(rows, batch_id, out_dir, fmt)).write.mode("overwrite").parquet(f"{written}/batch={batch_id}")
