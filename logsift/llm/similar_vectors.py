"""Link vectors of high cosine by randomised-rotation binary codes.

A random rotation spreads a vector evenly over all coordinates. The signs of
the rotated vector are its binary code; with a stored correction factor the
code gives an unbiased estimate of an inner product and a bound on its error.
Only pairs whose estimate may reach the threshold are computed exactly.

The first signs also name the cell that a vector lies in. A close vector lies
in the same cell or across a few near borders, so each vector also visits the
cells behind borders that it is near to. How near follows from the rotation
alone: at least ``FOUND`` of the pairs at the very threshold meet, and nearly
all closer ones. A crowded cell is dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.operators.joins import small_side
from logsift.operators.components import connected_components
from logsift.session import materialize

#: Share of the pairs at the threshold that meet in a cell; standard errors that an estimate may be off.
FOUND, ERRORS = 0.999, 4.0
#: Vectors in a cell on average, and the most that one task compares all visitors of a cell with.
CELL, CROWD = 256, 4096
TILE = 1024


@lru_cache(8)
def rotation(size: int) -> np.ndarray:
    """A random rotation of vectors of ``size``."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


@lru_cache(8)
def reach(size: int, bits: int, threshold: float) -> float:
    """How far a vector visits across borders: squared distances to them, summed.

    Of two vectors whose cells differ, the one nearer to the borders between
    must visit the other. The limit is a quantile over random pairs with a
    cosine of ``threshold``, which is what any pair looks like once rotated.
    """
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(2, 20000, size))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y -= (x * y).sum(1)[:, None] * x
    y = threshold * x + (1 - threshold**2) ** 0.5 * y / np.maximum(np.linalg.norm(y, axis=1), 1e-300)[:, None]
    x, y = x[:, :bits], y[:, :bits]
    apart = (x < 0) != (y < 0)
    return float(np.quantile(np.minimum((x**2 * apart).sum(1), (y**2 * apart).sum(1)), FOUND)) + 1e-12


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1)[:, None]  # squares neither vanish nor overflow
    return scaled / np.linalg.norm(scaled, axis=1)[:, None]


def code(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs as bytes of bits, and the inner product of each unit vector with its own code."""
    return np.packbits(rotated < 0, axis=1), np.abs(rotated).sum(1) / rotated.shape[1] ** 0.5


def visits(rotated: np.ndarray, bits: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and the cells that they visit, their own first."""
    own = ((rotated[:, :bits] < 0) << np.arange(bits)).sum(1)
    rows, cells, far = np.arange(len(rotated)), own, np.zeros(len(rotated))
    for b in range(bits):
        across = far + rotated[rows, b] ** 2
        near = across <= limit
        rows, cells, far = np.concatenate([rows, rows[near]]), np.concatenate([cells, cells[near] ^ 1 << b]), np.concatenate([far, across[near]])
    return rows, cells


class Cell:
    """The vectors that live in a cell (or a share of them), to compare visitors with."""

    def __init__(self, rows: pa.RecordBatch, bits: int, threshold: float):
        self.threshold, self.bits = threshold, bits
        self.cell = rows.column("cell")[0].as_py() & (1 << 32) - 1
        self.node, self.copies = rows.column("node").to_numpy(), rows.column("copies").to_numpy()
        self.unit = unit(matrix(rows.column("vector")))
        self.size = self.unit.shape[1]
        signs = np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint8).reshape(len(rows), -1)
        factor = rows.column("factor").to_numpy()
        self.signs = (1 - 2.0 * np.unpackbits(signs, axis=1, count=self.size)) / (self.size**0.5 * factor[:, None])
        self.signs = self.signs.astype(np.float32)
        error = np.sqrt(np.maximum(1 - factor**2, 0)) / factor / max(self.size - 1, 1) ** 0.5
        self.least = (threshold - ERRORS * error - 1e-6).astype(np.float32)
        self.near = (self.unit @ rotation(self.size)[:, :bits]) ** 2

    def links(self, rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of vectors here and of visitors that link; each pair of the table in one cell only."""
        node, vectors = rows.column("node").to_numpy(), unit(matrix(rows.column("vector")))
        turned = vectors @ rotation(self.size)
        for i in range(0, len(self.node), TILE):
            own = slice(i, i + TILE)
            maybe = self.signs[own] @ turned.astype(np.float32).T >= self.least[own][:, None]
            a, b = np.nonzero(maybe)
            if len(a) > maybe.size // 20:
                cosine = (self.unit[own] @ vectors.T)[a, b]
            else:
                cosine = np.einsum("ij,ij->i", self.unit[own][a], vectors[b])
            a, b = a[cosine >= self.threshold], b[cosine >= self.threshold]
            # the one nearer to the borders between the two is the visitor that counts
            crossed = ((turned[b, : self.bits] < 0) << np.arange(self.bits)).sum(1) ^ self.cell
            crossed = (crossed[:, None] >> np.arange(self.bits) & 1).astype(bool)
            visitor, host = (turned[b, : self.bits] ** 2 * crossed).sum(1), (self.near[own][a] * crossed).sum(1)
            here = (visitor < host) | (visitor == host) & (node[b] < self.node[own][a])
            yield a[here] + i, b[here]


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the links ``a``, ``b`` connect, at most one for each node."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    if len(a) <= len(nodes):
        return a, b
    x, y = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        low = np.minimum(root[x], root[y])
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        root = root[root]
        if (root == before).all():
            return nodes, nodes[root]


def vector_links(vectors: DataFrame, threshold: float, cell: int = CELL, crowd: int = CROWD) -> DataFrame:
    """``a``, ``b``, ``n`` for distinct vectors ``node``, ``copies``, ``vector``.

    Rows with ``n`` say that ``a`` links to ``n`` more vectors; the others are links that connect all that is linked.
    """
    bits = max(0, min(30, (vectors.count() // cell).bit_length() - 1))
    columns = "cell long, visitor boolean, node long, copies long, code binary, factor double"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                some = batch.filter(pa.array(sizes == size))
                turned, k = unit(matrix(some.column("vector"))) @ rotation(size), min(bits, size)
                rows, cells = visits(turned, k, reach(size, k, threshold))
                rows, cells = np.concatenate([np.arange(len(some)), rows]), np.concatenate([cells[: len(some)], cells]) + (size << 32)
                signs, factor = code(turned)
                for i in range(0, len(rows), 10000):
                    at = pa.array(rows[i : i + 10000])
                    part = some.take(at)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(cells[i : i + 10000]), pa.array(np.arange(i, i + len(at)) >= len(some)), part.column("node"), part.column("copies"),
                        pa.array([x.tobytes() for x in signs]).take(at), pa.array(factor).take(at), part.column("vector")],
                        [*[c.split()[0] for c in columns.split(", ")], "vector"])

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = vectors.select("node", "copies", "vector").mapInArrow(place, f"{columns}, vector {kind}")
    crowded = vectors.select("node", "copies", "vector").mapInArrow(place, f"{columns}, vector {kind}").where("not visitor") \
        .groupBy("cell").count().where(F.col("count") > crowd).select("cell", F.ceil(F.col("count") / crowd).alias("parts"))
    parts = F.coalesce("parts", F.lit(1)).cast("int")
    dealt = placed.join(small_side(materialize(crowded)), "cell", "left") \
        .withColumn("part", F.explode(F.when(F.col("visitor"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("node"), parts).cast("int"))))) \
        .drop("parts").repartition("cell", "part").sortWithinPartitions("cell", "part", "visitor")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, hosts, here = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "part", "visitor")])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), len(batch)]
            for i, j in zip(edges, edges[1:]):
                if i == j:
                    continue
                rows, now = batch.slice(i, j - i), (keys[0, i], keys[1, i])
                if now != key:
                    key, hosts, here = now, [], None
                if not keys[2, i]:
                    hosts.append(rows)
                    continue
                if here is None and hosts:
                    here = Cell(pa.concat_batches(hosts), min(bits, int(now[0]) >> 32), threshold)
                for k in range(0, len(rows) if here else 0, TILE):
                    some = rows.slice(k, TILE)
                    node, copies = some.column("node").to_numpy(), some.column("copies").to_numpy()
                    for a, b in here.links(some):
                        if len(a):
                            x, y = forest(here.node[a], node[b])
                            ends, at = np.unique(np.concatenate([here.node[a], node[b]]), return_inverse=True)
                            counts = np.bincount(at, np.concatenate([copies[b], here.copies[a]])).astype(np.int64)
                            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([x, ends])), pa.array([*y.tolist(), *[None] * len(ends)], pa.int64()),
                                                              pa.array([*[None] * len(x), *counts.tolist()], pa.int64())], ["a", "b", "n"])

    return dealt.mapInArrow(compare, "a long, b long, n long")


def similar_vectors(table: DataFrame, threshold: float = 0.95, key: str = "vec_id", vector: str = "embedding",
                    cell: int = CELL, crowd: int = CROWD) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two rows link if the cosine of their vectors, in double precision, is at
    least ``threshold``. ``n_links`` counts a row's links, ``component_id`` is
    the lowest key that links lead to, and the row that has it is kept. Vectors
    that are null, empty or zero, or hold nulls or numbers that aren't finite,
    link with nothing, nor do vectors of different lengths. Equal vectors are
    compared once. Keys are whole numbers.
    """
    rows = table.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    sound = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = materialize(rows.where(sound & F.col("key").isNotNull()).groupBy("vector").agg(F.min("key").alias("node"), F.count("*").alias("copies")))
    found = materialize(vector_links(classes, threshold, cell, crowd))
    counts = found.where("n is not null").groupBy("a").agg(F.sum("n").alias("n"))
    roots = connected_components(found.where("b is not null").select("a", "b"))
    answers = classes.join(counts, F.col("node") == F.col("a"), "left").drop("a").join(roots.withColumnRenamed("node", "a"), F.col("node") == F.col("a"), "left") \
        .select("vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    linked = rows.withColumn("vector", F.when(sound, F.col("vector"))).join(answers, "vector", "left") \
        .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "key").alias("component_id"))
    return linked.withColumn("kept", F.col(key) == F.col("component_id"))
