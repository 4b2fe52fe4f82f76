"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint is cut into blocks. Two fingerprints that differ in at most
``d`` bits agree in all but ``d`` blocks, so for one choice of the other blocks
they share a key. Fingerprints are joined on these keys and the distance of
those that meet is verified. Equal fingerprints are joined once, and what is
linked in a key is passed on as a tree, not as all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.llm.texts import Block, map_texts
from logsift.operators.components import connected_components
from logsift.session import materialize

#: Blocks beyond the distance. Keys that more than CROWDED fingerprints share are taken apart with more blocks.
SPARE_BLOCKS = (2, 5)
CROWDED = 50_000
#: Up to this many fingerprints of a key are compared side by side.
SIDE_BY_SIDE = 32
SEED = 42


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """Fingerprint of each text: a bit is set if it is in over half of the hashes of the shingles.

    A text with fewer words than a shingle is one shingle; one without words has fingerprint zero.
    """
    block = Block.of(texts, after=" ")
    words = block.words()
    n_words = np.diff(words.first)
    counts = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    begin = np.repeat(words.first[:-1] - first[:-1], counts) + np.arange(first[-1])
    last = np.minimum(begin + shingle, np.repeat(words.first[1:], counts)) - 1
    raw, digest, hashes = words.data.tobytes().lower(), xxhash.xxh64_intdigest, np.zeros(len(begin), np.uint64)
    for i in range(0, len(begin), 100_000):  # Python's numbers take far more memory than numpy's
        some = slice(i, i + 100_000)
        hashes[some] = [digest(raw[a:b], SEED) for a, b in zip(words.starts[begin[some]].tolist(), words.ends[last[some]].tolist())]
    bits = np.zeros((len(block), 64), bool)
    full = np.flatnonzero(counts)
    if len(full):
        # eight counters of a byte each are added at once, for up to 255 shingles
        parts = -(-counts[full] // 255)
        starts = np.repeat(first[full] - 255 * (np.cumsum(parts) - parts), parts) + 255 * np.arange(parts.sum())
        owner = np.cumsum(parts) - parts
        for k in range(8):
            lanes = np.add.reduceat(hashes >> np.uint64(k) & np.uint64(0x0101010101010101), starts)
            totals = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), owner, axis=0)
            bits[full, k::8] = 2 * totals > counts[full][:, None]
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()


def block_masks(distance: int, spare: int) -> list[int]:
    """Masks of ``spare`` of ``distance + spare`` blocks, one for each choice; signed 64-bit values."""
    n = distance + spare
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in map(sum, combinations(blocks, spare))]


def tree(prints: np.ndarray, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links of a tree over each set of fingerprints that are linked within the distance."""
    a, b, rest = [], [], np.arange(len(prints))
    waiting: list[int] = []
    while len(rest):
        if not waiting:
            waiting, rest = [int(rest[0])], rest[1:]
        i = waiting.pop()
        near = np.bitwise_count(prints[rest] ^ prints[i]) <= distance
        if near.any():
            found = rest[near]
            a.append(np.full(len(found), i))
            b.append(found)
            waiting += found.tolist()
            rest = rest[~near]
    return a, b


def linked(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of fingerprints with one key within the distance; keys are sorted."""
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(edges)
    short = np.repeat(sizes <= SIDE_BY_SIDE, sizes)
    for step in range(1, min(SIDE_BY_SIDE, len(keys))):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & short[step:])
        if not len(at):
            break
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        a.append(at)
        b.append(at + step)
    for k in np.flatnonzero(sizes > SIDE_BY_SIDE).tolist():
        x, y = tree(prints[edges[k] : edges[k + 1]], distance)
        a += [i + edges[k] for i in x]
        b += [i + edges[k] for i in y]
    return np.concatenate(a), np.concatenate(b)


def _links(keyed: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between the ``node`` values of rows with one ``key`` whose fingerprints are close."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows of the last key, which may go on

        def found(rows: list[pa.RecordBatch], upto: int | None = None) -> pa.RecordBatch:
            cols = [np.concatenate([r.column(i).to_numpy() for r in rows])[:upto] for i in range(3)]
            a, b = linked(cols[0], cols[1].view(np.uint64), distance)
            return pa.RecordBatch.from_arrays([pa.array(cols[2][a]), pa.array(cols[2][b])], ["a", "b"])

        for batch in batches:
            if not len(batch):
                continue
            keys = batch.column(0).to_numpy()
            start = int(np.searchsorted(keys, keys[-1]))
            if start or held and held[-1].column(0)[-1].as_py() != keys[-1]:
                yield found([*held, batch.slice(0, start)])
                held = [batch.slice(start)]
            else:
                held.append(batch)
        if held:
            yield found(held)

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def close_links(prints: DataFrame, distance: int, crowded: int = CROWDED) -> DataFrame:
    """Links between nodes (``print``, ``node``; each fingerprint once) whose fingerprints differ in up to ``distance`` bits.

    They connect what the full set of such pairs connects.
    """
    out = None
    for spare in SPARE_BLOCKS:
        masks = F.array(*[F.lit(m).cast("long") for m in block_masks(distance, spare)])
        keyed = prints.select(F.explode(F.transform(masks, lambda m: F.col("print").bitwiseAND(m))).alias("key"), "print", "node")
        many = None
        if spare != SPARE_BLOCKS[-1]:
            many = materialize(keyed.groupBy("key").count().where(F.col("count") > crowded).select("key"))
            if many.isEmpty():
                many = None
        links = _links(keyed if many is None else keyed.join(many, "key", "left_anti"), distance)
        out = links if out is None else out.union(links)
        if many is None:
            break
        prints = materialize(keyed.join(many, "key", "left_semi").select("print", "node").distinct())
    return out


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text",
                   crowded: int = CROWDED) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` (the lowest key of the group) for every row.

    Texts are in one group if a chain of fingerprints, each within
    ``distance`` bits of the next, joins them. A null text is an empty one,
    with fingerprint zero. Rows with a null key don't name a group; where no row
    of an equal fingerprint has a key, ``component_id`` is null.
    """
    prints = materialize(map_texts(docs, lambda texts: {"print": fingerprints(texts, shingle).view(np.int64)},
                                   [T.StructField("print", T.LongType())], [key], text))
    nodes = materialize(prints.groupBy("print").agg(F.min(key).alias("node")))
    roots = connected_components(close_links(nodes.where("node is not null"), distance, crowded))
    groups = nodes.join(roots, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "print").select(key, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_similar(docs: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of similar texts, with all of its columns: the row with the lowest key.

    Of rows that share a key, or of rows without a key that share a text, one counts.
    """
    # numbers above 2**62 stand for null keys, so that a row with a key is preferred
    own = F.coalesce(F.col(key).cast("long"), F.shiftrightunsigned(F.xxhash64(F.col(text)), 2).bitwiseOR(F.lit(1 << 62)))
    keyed = docs.select(own.alias("_key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"))
    groups = materialize(simhash_groups(keyed.select("_key", F.col(f"_doc.`{text}`").alias("text")), shingle, distance, "_key"))
    first = groups.where(F.col("_key") == F.col("component_id")).groupBy("_key").count()
    kept = keyed.join(first.select("_key"), "_key", "left_semi")
    again = materialize(first.where("count > 1").select("_key"))
    if not again.isEmpty():
        kept = kept.join(again, "_key", "left_anti").union(kept.join(again, "_key", "left_semi").dropDuplicates(["_key"]))
    return kept.select("_doc.*")
