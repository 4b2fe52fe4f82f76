"""A stored index of record values, so that a search reads only those that can match.

Records are stored again in the index, ordered by the pattern of their first
line: messages of one kind lie together, whatever their partition and time. A
thousand neighbours are a block, and the index lists which three-byte pieces of
text occur in which block. A search looks up the pieces of the text that its
pattern requires, and reads the files of the blocks that have all of them.

The folder holds ``values`` (records by ``slot``, one file each), ``grams``
(pieces of text by block) and ``batches``. A batch counts once its name is in
``batches``, which is written last, so an interrupted run leaves no half index.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.regex import contains_match, fixed_texts, validate_patterns
from logsift.operators.joins import small_side
from logsift.operators.patterns import line_pattern
from logsift.operators.records import decode, distinct_records
from logsift.schemas import RAW_SCHEMA, RECORD_COLUMNS, RECORD_KEY
from logsift.session import materialize

#: A block holds two to this power records.
BLOCK_BITS = 10
#: Up to so many files are named in the scan itself; beyond that their rows are joined with the blocks found.
NAMED_SLOTS = 10_000
#: Rows in a page of the list of pieces: a look-up reads the pages that can hold a piece and skips the others.
PAGE_ROWS = 2000
#: Pieces of text looked up for one search.
LOOKED_UP = 16
PLACE = "slot string, block long"


def text_grams(data: bytes) -> np.ndarray:
    """Distinct three-byte pieces of a text as numbers; A to Z count as a to z."""
    raw = np.frombuffer(data.lower(), np.uint8).astype(np.int32)
    return np.unique(raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) if len(raw) > 2 else np.zeros(0, np.int32)


def indexed_batches(spark: SparkSession, folder: str) -> list[str]:
    """Names of the batches that an index folder holds; none for a new folder."""
    try:
        return sorted(r.batch for r in spark.read.schema("batch string").parquet(f"{folder}/batches").collect())
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _values(spark: SparkSession, folder: str, batches: list[str]) -> DataFrame:
    stored = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in RAW_SCHEMA)}, block long, slot string")
    return stored.parquet(f"{folder}/values").where(F.substring_index("slot", "-", 1).isin(batches))


def add_to_index(records: DataFrame, folder: str) -> str:
    """Index the records that ``folder`` doesn't hold yet, as a new batch, and return its name.

    Stored copies of a record may be indexed more than once; a search counts
    them once. Null values are left out, as no pattern matches them.
    """
    spark, batch = records.sparkSession, uuid.uuid4().hex[:12]
    fresh = records.select(*RECORD_COLUMNS).where(F.col("value").isNotNull())
    known = indexed_batches(spark, folder)
    if known:
        fresh = fresh.join(_values(spark, folder, known).select(*RECORD_KEY), RECORD_KEY, "left_anti")
    # rebalancing deals the records out in one pass, without a look at all of them first, and splits a kind too large for one task
    placed = fresh.withColumn("_kind", F.xxhash64(line_pattern(F.col("value").cast("string")))).hint("rebalance", "_kind") \
        .withColumn("slot", F.concat(F.lit(f"{batch}-"), F.spark_partition_id())).sortWithinPartitions("slot", "_kind", *RECORD_KEY) \
        .select(*RECORD_COLUMNS, F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("block"), "slot")
    placed.write.partitionBy("slot").mode("append").option("compression", "zstd").parquet(f"{folder}/values")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            # neighbours with one block; a block that goes on in the next batch is listed twice
            block = rows.column("block").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
            for a, b in zip(edges, edges[1:]):
                if a < b:
                    # a line break between values adds pieces that no value has, which only costs a look
                    found = text_grams(b"\n".join(rows.column("value")[a:b].to_pylist()))
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([rows.column("slot")[a].as_py()] * len(found), pa.string()),
                                                      pa.array(np.full(len(found), block[a]))], ["gram", "slot", "block"])

    listed = _values(spark, folder, [batch]).select("slot", "block", "value").mapInArrow(grams, f"gram int, {PLACE}")
    listed.repartition("gram").sortWithinPartitions("gram", "slot", "block").write \
        .option("parquet.page.row.count.limit", PAGE_ROWS).parquet(f"{folder}/grams/batch={batch}")
    spark.createDataFrame([(batch,)], "batch string").coalesce(1).write.mode("append").parquet(f"{folder}/batches")
    return batch


def blocks_with(spark: SparkSession, folder: str, batches: list[str], pattern: str) -> DataFrame | None:
    """``slot`` and ``block`` of all blocks that can hold a match; ``None`` if the pattern requires no text of three bytes."""
    wanted = np.unique(np.concatenate([np.zeros(0, np.int32), *[text_grams(t.encode()) for t in fixed_texts(pattern)]]))
    if not len(wanted):
        return None
    wanted = wanted[np.linspace(0, len(wanted) - 1, min(LOOKED_UP, len(wanted))).astype(int)].tolist()
    grams = spark.read.schema(f"gram int, {PLACE}, batch string").parquet(f"{folder}/grams")
    # Parquet skips pages by single values; a long IN list reaches it as one span from the lowest value to the highest
    asked = reduce(Column.__or__, [F.col("gram") == g for g in wanted])
    return grams.where(F.col("batch").isin(batches) & asked) \
        .groupBy("slot", "block").agg(F.count_distinct("gram").alias("n")).where(F.col("n") == len(wanted)).select("slot", "block")


def search_index(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Decoded records of all topics in the index whose value contains a match of the Java pattern, each once."""
    validate_patterns(spark, pattern)
    batches = indexed_batches(spark, folder)
    if not batches:
        return decode(spark.createDataFrame([], RAW_SCHEMA))
    values, blocks = _values(spark, folder, batches), blocks_with(spark, folder, batches, pattern)
    if blocks is not None:
        blocks = materialize(blocks)
        slots = [r.slot for r in blocks.select("slot").distinct().limit(NAMED_SLOTS + 1).collect()]
        if len(slots) <= NAMED_SLOTS:
            values = values.where(F.col("slot").isin(slots))
        values = values.join(small_side(blocks), ["slot", "block"], "left_semi")
    return distinct_records(decode(values).where(contains_match("value", pattern)))
