"""Score texts by masked pseudo-likelihood.

Each tokenizer piece of a text is hidden in turn and predicted from the pieces
on both sides of it; the logarithms of the probabilities are summed. A small
network, trained in numpy, looks at the window around the hidden piece.

Texts become token ids once. Tasks then train copies of the network on their own
texts, and Spark averages the copies before the next round, so what the model has
read grows with the corpus while only one model reaches the driver. As in other
masked training, a round hides a random share of the pieces; all of them serve
as neighbours, and all of them are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.llm.byte_tokens import byte_tokens
from logsift.llm.texts import map_texts, sums, text_blocks

#: Pieces seen on each side, as distances from the hidden one.
SIDE = 4
AROUND = np.array([*range(-SIDE, 0), *range(1, SIDE + 1)])
#: Numbers that describe a piece, and hidden units.
WIDTH, UNITS = 16, 32
#: Column of token ids, two bytes each.
IDS = "_ids"
#: Rows of a weight matrix that are averaged together.
SLICE = 4096
SCORES = [T.StructField("n_tokens", T.LongType()), T.StructField("log_likelihood", T.DoubleType()), T.StructField("per_token", T.DoubleType())]


def tokenize(docs: DataFrame, tokenizer_file: str, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` and the token ids of each text in ``_ids``; a null text has none.

    The vocabulary must have at most 65,536 entries.
    """

    def compute(texts: pa.Array) -> dict[str, object]:
        ids, sizes = byte_tokens(tokenizer_file).ids(texts, 0)
        ends = np.cumsum(sizes)
        ids = np.delete(ids, ends - 1).astype(np.uint16)  # the mark behind each text
        offsets = 2 * np.concatenate([[0], ends - np.arange(1, len(ends) + 1)])
        return {IDS: pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)])}

    return map_texts(docs, compute, [T.StructField(IDS, T.BinaryType())], keep, text)


def powers(units: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each output is worth, and the sum of each row: their quotient is a probability."""
    out = units @ weights.T
    np.clip(out, -60, 60, out=out)  # keeps all sums finite and above zero
    np.exp(out, out=out)
    return out, out @ np.ones(out.shape[1], np.float32)


def errors(units: np.ndarray, weights: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Probabilities of all outputs, less 1 for the right one of each row."""
    out, total = powers(units, weights)
    out /= total[:, None]
    out[np.arange(len(right)), right] -= 1
    return out


def log_odds(units: np.ndarray, weights: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Log-probability of each row's right output."""
    out, total = powers(units, weights)
    return np.log(out[np.arange(len(right)), right] / total)


@dataclass
class PieceModel:
    """The network. Pieces are numbered by how often the corpus holds them; the last number stands for those it lacks.

    An output for each piece would be slow, so pieces belong to classes of
    similar frequency: first the class is predicted, then the piece in it.
    """

    ranks: np.ndarray  # number of each token id
    first: np.ndarray  # first piece of each class, with one more
    weights: list[np.ndarray]  # pieces as neighbours, hidden units, classes, pieces as outputs
    known: list[np.ndarray]  # squared gradients that each row of a matrix has had

    @classmethod
    def start(cls, counts: np.ndarray, seed: int = 3) -> PieceModel:
        """A model that predicts pieces by frequency alone; ``counts`` holds that of each token id."""
        order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        ranks = np.full(1 << 16, len(order), np.int32)
        ranks[order] = np.arange(len(order))
        often, first = np.append(counts[order], 1).astype(float), [0]
        while first[-1] < len(often):  # a class has an eighth as many pieces as come before it
            first.append(min(len(often), first[-1] + max(1, first[-1] // 8)))
        per_class = np.add.reduceat(often, first[:-1])
        rng = np.random.default_rng(seed)
        weights = [rng.normal(0, 0.3, (len(often) + 1, WIDTH)), rng.normal(0, (2 * SIDE * WIDTH) ** -0.5, (UNITS, 2 * SIDE * WIDTH)),
                   rng.normal(0, 0.01, (len(per_class), UNITS + 1)), rng.normal(0, 0.01, (len(often), UNITS + 1))]
        weights[2][:, -1] = np.log(per_class / often.sum())
        weights[3][:, -1] = np.log(often / np.repeat(per_class, np.diff(first)))
        return cls(ranks, np.array(first), [w.astype(np.float32) for w in weights], [np.ones(len(w), np.float32) for w in weights])

    def sequence(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts in a row with edges between them, where their pieces lie in it, and each text's first piece (with one more)."""
        ids = ids.cast(pa.large_binary())
        _, offsets, data = ids.buffers()
        offsets = np.frombuffer(offsets, np.int64)[ids.offset : ids.offset + len(ids) + 1] // 2
        found = np.frombuffer(data, np.uint16)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint16)
        places = np.arange(len(found)) + SIDE * np.repeat(np.arange(1, len(ids) + 1), np.diff(offsets))
        line = np.full(len(found) + SIDE * (len(ids) + 1), len(self.weights[3]), np.int32)
        line[places] = self.ranks[found]
        return line, places, offsets - offsets[0]

    def look(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the neighbours say: their numbers side by side, and the hidden units with a constant 1 at the end."""
        near = self.weights[0].take(around, axis=0).reshape(len(around), -1)
        units = np.ones((len(around), UNITS + 1), np.float32)
        np.tanh(near @ self.weights[1].T, out=units[:, :-1])
        return near, units

    def classes(self, pieces: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Class, start and end of each run of sorted ``pieces`` whose class has several members."""
        ends = np.searchsorted(pieces, self.first)
        for c in np.flatnonzero((np.diff(ends) > 0) & (np.diff(self.first) > 1)).tolist():
            yield c, int(ends[c]), int(ends[c + 1])

    def score(self, line: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log-probability of the piece at each place."""
        out = np.zeros(len(places))
        for i in range(0, len(places), 1 << 15):
            some = places[i : i + (1 << 15)]
            order = np.argsort(line[some], kind="stable")
            pieces = line[some[order]]
            _, units = self.look(line[some[order, None] + AROUND])
            odds = log_odds(units, self.weights[2], np.searchsorted(self.first, pieces, "right") - 1)
            for c, a, b in self.classes(pieces):
                low, high = self.first[c : c + 2]
                odds[a:b] += log_odds(units[a:b], self.weights[3][low:high], pieces[a:b] - low)
            out[i + order] = odds
        return out

    def change(self, matrix: int, rows: slice | np.ndarray, gradient: np.ndarray, rate: float) -> None:
        """Move rows of a matrix against their gradient, the less the more they have moved before."""
        self.known[matrix][rows] += (gradient**2).mean(1)
        self.weights[matrix][rows] -= rate * gradient / np.sqrt(self.known[matrix][rows])[:, None]

    def train(self, line: np.ndarray, places: np.ndarray, rate: float) -> None:
        """One step: predict the pieces at the places and correct all weights."""
        places = places[np.argsort(line[places], kind="stable")]
        pieces, around = line[places], line[places[:, None] + AROUND]
        near, units = self.look(around)
        error = errors(units, self.weights[2], np.searchsorted(self.first, pieces, "right") - 1)
        back = error @ self.weights[2]
        self.change(2, slice(None), error.T @ units, rate)
        for c, a, b in self.classes(pieces):
            members = slice(*self.first[c : c + 2])
            error = errors(units[a:b], self.weights[3][members], pieces[a:b] - members.start)
            back[a:b] += error @ self.weights[3][members]
            self.change(3, members, error.T @ units[a:b], rate)
        back = (back * (1 - units**2))[:, :-1]
        moved = (back @ self.weights[1]).reshape(-1, WIDTH)
        self.change(1, slice(None), back.T @ near, rate)
        order = np.argsort(around, axis=None, kind="stable")
        rows, begin = np.unique(around.ravel()[order], return_index=True)
        self.change(0, rows, np.add.reduceat(moved[order], begin), rate)


def learn_pieces(tokens: DataFrame, rounds: int = 2, share: float = 0.1, least: int = 30_000, rate: float = 0.1) -> PieceModel:
    """Train on the texts that :func:`tokenize` made of a corpus; it is read once more than there are rounds, so store it first.

    Each round hides a random ``share`` of the pieces. A task with little text
    hides others again until it has made ``least`` predictions. Without any
    text, every piece is as likely as any other.
    """
    tokens = tokens.select(IDS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for block in text_blocks(batches, 0):
            total += np.bincount(np.frombuffer(b"".join(block.column(0).to_pylist()), np.uint16), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": seen, "n": total[seen]})

    counts = np.zeros(1 << 16, np.int64)
    for r in tokens.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():  # one row per vocabulary entry
        counts[r.id] = r.n
    model = PieceModel.start(counts)
    for done in range(rounds if counts.any() else 0):
        model = _train_round(tokens, model, done, share, least, rate / (1 + done))
    return model


def _train_round(tokens: DataFrame, model: PieceModel, done: int, share: float, least: int, rate: float) -> PieceModel:
    """Every task trains a copy of the model; a row of weights is the mean of the copies, weighted by how much each learned about it."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, before, made = np.random.default_rng(done), [k.copy() for k in model.known], 0
        for block in text_blocks(batches, 0):
            line, places, _ = model.sequence(block.column(0))
            again = len(places) > 0
            while again:
                hidden = rng.permutation(places[rng.random(len(places)) < max(share, 1 / len(places))])
                size = int(np.clip(len(hidden) // 64, 32, 4096))
                for i in range(0, len(hidden), size):
                    model.train(line, hidden[i : i + size], rate)
                made += max(1, len(hidden))
                again = made < least
        if made:
            for k, (values, now, old) in enumerate(zip(model.weights, model.known, before)):
                learned = (now - old + np.float32(1e-6))[:, None]
                packed = np.hstack([np.ones_like(learned), learned, learned * values])
                for i in range(0, len(packed), SLICE):
                    yield pa.RecordBatch.from_pydict({"matrix": [k], "slice": [i // SLICE], "total": [packed[i : i + SLICE].astype(np.float64).tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for r in batch.to_pylist():
                found, place = np.frombuffer(r["total"]), (r["matrix"], r["slice"])
                totals[place] = totals[place] + found if place in totals else found
        for (k, i), total in totals.items():
            yield pa.RecordBatch.from_pydict({"matrix": [k], "slice": [i], "total": [total.tobytes()]})

    schema = "matrix long, slice long, total binary"
    copies = tokens.mapInArrow(train, schema).withColumn("some", F.spark_partition_id() % 64)
    partly = copies.repartition("some", "matrix", "slice").select("matrix", "slice", "total").mapInArrow(add, schema)
    found = sorted(partly.repartition("matrix", "slice").mapInArrow(add, schema).collect())  # one model
    weights, known = [], []
    for k, values in enumerate(model.weights):
        total = np.frombuffer(b"".join(r.total for r in found if r.matrix == k)).reshape(len(values), -1)
        weights.append((total[:, 2:] / total[:, 1:2]).astype(np.float32))
        known.append((model.known[k] + total[:, 1] / total[:, 0]).astype(np.float32))
    return PieceModel(model.ranks, model.first, weights, known)


def score_tokens(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """The columns beside ``_ids`` with ``n_tokens``, ``log_likelihood`` (summed over all pieces) and ``per_token`` (their mean).

    A null or empty text has no pieces, a sum of 0 and no mean. Repeated rows
    get the same scores. A score replaces a column of the same name.
    """
    new = {f.name for f in SCORES}
    keep = [c for c in tokens.columns if c != IDS and c.lower() not in new]
    source = tokens.select(*[F.col(f"`{c}`") for c in keep], IDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, len(keep)):
            line, places, first = model.sequence(block.column(len(keep)))
            total, size = sums(model.score(line, places), first), np.diff(first)
            mean = pa.array(total / np.maximum(size, 1), mask=size == 0)
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], pa.array(size), pa.array(total), mean], [*keep, *[f.name for f in SCORES]])

    return source.mapInArrow(run, T.StructType([*source.schema.fields[:-1], *SCORES]))
