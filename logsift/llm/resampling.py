"""Draw the documents that are most like a target collection, by importance weights and a parallel sort.

A document's weight is the mean gain of its words: how much more frequent a
word's hash bucket is in the target than in the documents. Noise of its own is
added to every weight, so that the highest scores are a sample drawn in
proportion to the weights.

Ranks come from parallel sorting by regular sampling. Rows are dealt evenly
into runs and each run is sorted. Rows at regular steps of every run give the
splitters, every run is cut at them, and the pieces between two splitters meet
in one task, which merges them. A piece's rank starts behind the rows of all
segments before it. Only segments that reach into the draw are moved.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.llm.texts import Block, encode, ragged, sums, text_blocks
from logsift.operators.joins import small_side
from logsift.session import materialize

#: Rows are dealt into one run for so many rows, up to the greatest number of runs. A segment holds at most twice as many rows as a run.
RUN_ROWS, MOST_RUNS = 100_000, 1000
#: Stands for a null key, which comes last.
NO_KEY = (1 << 63) - 1


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Marks ASCII digits and letters, and all bytes beyond ASCII."""
    return (data >= 0x80) | (data - np.uint8(0x30) < 10) | ((data | 0x20) - np.uint8(0x61) < 26)


class Features:
    """Runs of up to ``longest`` words of each text in a block, A to Z in lower case, as hash buckets."""

    def __init__(self, texts: pa.Array, longest: int, buckets: int):
        block = Block.of(texts, after=" ")
        words = block.words(~is_word_byte(block.data))
        data = words.data + np.uint8(32) * (words.data - np.uint8(0x41) < 26)
        self.words = np.diff(words.first)
        values, owners = [], []
        for n in range(1, longest + 1):
            count = np.maximum(self.words - n + 1, 0)
            begin = ragged(words.first[:-1], count)
            if n == 1:
                codes, distinct = encode(data, words.starts)
            else:
                codes, distinct = self._runs(data, words.starts[begin], words.ends[begin + n - 1] + 1)
            hashed = np.array([zlib.crc32(d[:-1]) % buckets for d in distinct.to_pylist()], np.int64)
            values.append(hashed[codes])
            owners.append(np.repeat(np.arange(len(count)), count))
        order = np.argsort(np.concatenate(owners), kind="stable")
        self.buckets = np.concatenate(values)[order]
        self.first = np.searchsorted(np.concatenate(owners)[order], np.arange(len(self.words) + 1))

    @staticmethod
    def _runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        if not len(starts):
            return encode(data, starts)
        lengths = ends - starts
        return encode(data[ragged(starts, lengths)], np.cumsum(lengths) - lengths)


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts each bucket holds; the driver gets one number per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for block in text_blocks(batches):
            total += np.bincount(Features(block.column("text"), longest, buckets).buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    rows = texts.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row["bucket"]] = row["n"]
    return found


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of its share of the target by that of the source, rounded down."""
    n, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_source + n) / ((s + 1.0) * (all_target + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(seed: int, key: object) -> int:
    """Gumbel noise of a key, in thousandths, rounded down; an empty text stands for a null key."""
    h = int.from_bytes(sha256(f"{seed}:{'' if key is None else key}".encode()).digest()[:4])
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10000, seed: int = 2024,
                    key: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_features``, ``weight`` (0 without features) and ``score`` for every row."""
    gain = gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))
    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    names = ["key", "n_words", "n_features", "weight", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = Features(block.column("text"), longest, buckets)
            n = np.diff(found.first)
            weight = sums(gain[found.buckets], found.first) // np.maximum(n, 1)
            score = weight + np.array([noise(seed, k) for k in block.column("key").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([block.column("key"), *map(pa.array, (found.words, n, weight, score))], names)

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, n_words long, n_features long, weight long, score long").withColumnRenamed("key", key)


def regular_splitters(runs: DataFrame, sizes: dict[int, int]) -> list[tuple[int, int, int]]:
    """Rows that cut all runs into as many even segments as there are runs.

    Every run gives a row for each segment, at regular steps, so the driver
    gets three numbers for the square of the number of runs, twice at most.
    """
    segments = max(sizes) + 1
    step = F.array(*[F.lit(max(1, sizes.get(run, 0) // segments)) for run in range(segments)])
    samples = runs.where(F.col("_at") % step[F.col("_run").cast("int")] == 0).select("_low", "_key", "_place").toArrow()
    low, key, place = (c.to_numpy() for c in samples.columns)
    picked = np.lexsort((place, key, low))[np.arange(1, segments) * len(low) // segments]
    return list(zip(low[picked].tolist(), key[picked].tolist(), place[picked].tolist()))


def cut_runs(runs: DataFrame, splitters: list[tuple[int, int, int]]) -> DataFrame:
    """Add ``_segment``, the number of splitters at or before a row; runs are sorted, so each is searched for the splitters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            columns = [batch.column(c) for c in ("_low", "_key", "_place")]

            def row(i: int) -> tuple[int, ...]:
                return tuple(c[i].as_py() for c in columns)

            # a batch may hold the end of one run and the start of the next
            edges = [0, *(np.flatnonzero(np.diff(batch.column("_run").to_numpy())) + 1).tolist(), len(batch)]
            segment = np.zeros(len(batch), np.int64)
            for start, stop in zip(edges, edges[1:]):
                low, high = (bisect_left(splitters, row(i)) for i in (start, stop - 1))
                segment[start:stop] = low
                for s in splitters[low : high + 1]:
                    segment[bisect_left(range(stop), s, lo=start, key=row) : stop] += 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment)], [*batch.schema.names, "_segment"])

    return runs.mapInArrow(run, T.StructType([*runs.schema.fields, T.StructField("_segment", T.LongType())]))


def rank_highest(rows: DataFrame, draw: int, runs: int, score: str = "score", key: str = "doc_id") -> DataFrame:
    """``rows`` with ``rank`` (1, 2, 3 ...) for the ``draw`` highest scores, null for the others.

    Of equal scores the smaller key (a whole number; null last) comes first;
    rows that agree in both are ranked in any order, each with its own rank.
    """
    dealt = rows.withColumn("_low", -F.col(score)).withColumn("_key", F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY))) \
        .repartition(runs).sortWithinPartitions("_low", "_key")
    # an id rises within a run; its upper bits tell the run
    placed = materialize(dealt.withColumn("_place", F.monotonically_increasing_id())) \
        .withColumn("_run", F.shiftright("_place", 33)).withColumn("_at", F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = {r["_run"]: r["n"] for r in placed.groupBy("_run").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    cut = cut_runs(placed, regular_splitters(placed, sizes))
    before, ahead = [], 0
    for r in sorted(cut.groupBy("_segment").agg(F.count(F.lit(1)).alias("n")).collect()):
        before.append((r["_segment"], ahead))
        ahead += r["n"]
    reached = [x for x in before if x[1] < draw]
    starts = small_side(rows.sparkSession.createDataFrame(reached, "_segment long, _before long"))
    inside = Window.partitionBy("_segment").orderBy("_low", "_key", "_place")
    ranked = cut.join(starts, "_segment").withColumn("rank", F.col("_before") + F.row_number().over(inside))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank")))
    rest = cut.join(starts, "_segment", "left_anti").withColumn("rank", F.lit(None).cast("long"))
    columns = [*[F.col(f"`{c}`") for c in rows.columns], F.col("rank")]
    return ranked.select(*columns).union(rest.select(*columns))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10000,
             seed: int = 2024, key: str = "doc_id", text: str = "text", target_text: str = "text", run_rows: int = RUN_ROWS) -> DataFrame:
    """Every row's ``key``, ``n_features``, ``weight`` and ``score``, and the ``rank`` of those drawn (null for the others).

    Of the rows with at least ``least_words`` words, ``percent`` in 100 are
    drawn, rounded down. A null text has no words. ``docs`` and ``target`` may
    be empty; weights then compare with an even spread over all buckets. Rows
    that repeat are drawn one by one, with equal scores. Keys are whole numbers.
    """
    scored = materialize(score_documents(docs, target, longest, buckets, seed, key, text, target_text))
    enough = F.col("n_words") >= least_words
    n = scored.where(enough).count()
    ranked = rank_highest(scored.where(enough), n * percent // 100, min(MOST_RUNS, n // run_rows + 1), "score", key)
    return ranked.union(scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))).select(key, "n_features", "weight", "score", "rank")
