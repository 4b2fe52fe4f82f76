"""Identify the language of texts with a bidirectional gated recurrent network over bytes.

A run of letters is one sequence. The network reads its bytes from both sides
and gives every position a probability for each language; a text's language
is the one with the highest mean probability over its letters. Runs repeat,
so each distinct run of a block of texts is read once.

The network is trained in numpy by backpropagation through time on a bounded
sample: ``texts_per_language`` texts of each label and ``runs_per_text`` runs
of letters from each, both picked by hash or at random from the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.llm.texts import Block, map_texts, rows_of, sums, text_blocks, with_rows

#: The answer for a text without letters.
UNKNOWN = "und"
#: Longer runs of letters are read in parts of this many bytes.
LONGEST = 24
#: Sequences read at once.
BATCH = 16384


def is_letter(data: np.ndarray) -> np.ndarray:
    """Marks ASCII letters and all bytes of other characters."""
    return ((data | 0x20) - np.uint8(97) < 26) | (data >= 0x80)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class LanguageModel:
    """Weights of the network and the languages that it knows, in order of its outputs."""

    languages: list[str]
    hidden: int = 12
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def start(self, rng: np.random.Generator) -> None:
        h, k = self.hidden, len(self.languages)
        for side in "fb":  # forwards, backwards
            self.weights[f"x{side}"] = rng.normal(0, 0.3, (256, 3 * h)).astype(np.float32)
            self.weights[f"u{side}"] = rng.normal(0, h**-0.5, (h, 3 * h)).astype(np.float32)
            self.weights[f"o{side}"] = rng.normal(0, h**-0.5, (h, k)).astype(np.float32)
        self.weights["o"] = np.zeros(k, np.float32)

    def read(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, side: str, trace: list | None = None) -> np.ndarray:
        """Hidden state at each position, in the order of ``data``. Lengths must not rise from one sequence to the next."""
        h, w = self.hidden, self.weights
        states = np.zeros((len(data), h), np.float32)
        state = np.zeros((len(starts), h), np.float32)
        for t in range(int(lengths[0]) if len(lengths) else 0):
            n = int(np.searchsorted(-lengths, -t, "left"))  # sequences longer than t
            at = starts[:n] + t if side == "f" else starts[:n] + lengths[:n] - 1 - t
            x, before = w[f"x{side}"][data[at]], state[:n]
            inner = before @ w[f"u{side}"]
            gates = sigmoid(x[:, : 2 * h] + inner[:, : 2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(x[:, 2 * h :] + reset * inner[:, 2 * h :])
            if trace is not None:
                trace.append((n, at, before.copy(), inner[:, 2 * h :].copy(), update, reset, new))
            state[:n] = before + update * (new - before)
            states[at] = state[:n]
        return states

    def labels(self, forwards: np.ndarray, backwards: np.ndarray) -> np.ndarray:
        """Probability of each language at every position."""
        logits = forwards @ self.weights["of"] + backwards @ self.weights["ob"] + self.weights["o"]
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def gradients(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, languages: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
        h, w = self.hidden, self.weights
        traces = {"f": [], "b": []}
        states = {side: self.read(data, starts, lengths, side, traces[side]) for side in "fb"}
        error = self.labels(states["f"], states["b"])
        truth = np.empty(len(data), np.int64)
        owner = np.repeat(np.arange(len(starts)), lengths)
        truth[np.repeat(starts, lengths) + np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = languages[owner]
        error[np.arange(len(data)), truth] -= 1
        error /= len(data)
        out = {"o": error.sum(0)}
        for side in "fb":
            out[f"o{side}"] = states[side].T @ error
            outer = error @ w[f"o{side}"].T
            dx, du = np.zeros_like(w[f"x{side}"]), np.zeros_like(w[f"u{side}"])
            carry = np.zeros((len(starts), h), np.float32)
            for n, at, before, inner, update, reset, new in reversed(traces[side]):
                d = carry[:n] + outer[at]
                d_new = d * update * (1 - new**2)
                d_update = d * (new - before) * update * (1 - update)
                d_reset = d_new * inner * reset * (1 - reset)
                np.add.at(dx, data[at], np.concatenate([d_update, d_reset, d_new], 1))
                d_inner = np.concatenate([d_update, d_reset, d_new * reset], 1)
                du += before.T @ d_inner
                carry[:n] = d * (1 - update) + d_inner @ w[f"u{side}"].T
            out[f"x{side}"], out[f"u{side}"] = dx, du
        return out

    def pooled(self, runs: list[bytes]) -> np.ndarray:
        """Sum over its positions of the probability of each language, for every run of letters."""
        out = np.zeros((len(runs), len(self.languages)))
        sizes = np.fromiter(map(len, runs), np.int64, len(runs))
        parts = -(-sizes // LONGEST)
        owner = np.repeat(np.arange(len(runs)), parts)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = np.repeat(np.cumsum(sizes) - sizes, parts) + number * LONGEST
        length = np.minimum(LONGEST, sizes[owner] - number * LONGEST)
        data = np.frombuffer(b"".join(runs), np.uint8)
        order = np.argsort(-length, kind="stable")
        for i in range(0, len(order), BATCH):
            some = order[i : i + BATCH]
            lengths = length[some]
            starts = np.cumsum(lengths) - lengths
            own = data[np.repeat(begin[some] - starts, lengths) + np.arange(int(lengths.sum()))]
            at_each = self.labels(self.read(own, starts, lengths, "f"), self.read(own, starts, lengths, "b"))
            np.add.at(out, owner[some], np.add.reduceat(at_each, starts, axis=0))
        return out

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of the language (-1: none) and its mean probability over the letters, for each whole text."""
        block = Block.of(texts, after=" ")
        words = block.words(~is_letter(block.data))
        codes, distinct = words.encode()
        runs = [x[:-1] for x in distinct.to_pylist()]
        if not runs or not self.languages:
            return np.full(len(block), -1), np.zeros(len(block))
        found, sizes = self.pooled(runs), np.fromiter(map(len, runs), np.int64, len(runs))
        letters = sums(sizes[codes], words.first)
        each = np.stack([sums(found[:, k][codes], words.first) for k in range(len(self.languages))], 1) / np.maximum(letters, 1)[:, None]
        best = each.argmax(1)
        score = np.clip(each[np.arange(len(each)), best], 0, 1)
        ascii_letters = block.count((block.data | 0x20) - np.uint8(97) < 26)
        for i in np.flatnonzero((ascii_letters == 0) & (letters > 0)).tolist():  # signs or digits of other scripts aren't letters
            if not any(map(str.isalpha, texts[i].as_py())):
                letters[i] = 0
        return np.where(letters > 0, best, -1), np.where(letters > 0, score, 0.0)


def train(runs: dict[str, list[bytes]], hidden: int = 12, rounds: int = 6, seed: int = 7) -> LanguageModel:
    """Fit a network to runs of letters by language, each language weighing the same."""
    rng = np.random.default_rng(seed)
    model = LanguageModel(sorted(k for k, v in runs.items() if v), hidden)
    if not model.languages:
        return model
    model.start(rng)
    most = max(map(len, runs.values()))
    texts, labels = [], []
    for k, language in enumerate(model.languages):
        own = runs[language]
        texts += [own[i % len(own)][:LONGEST] for i in rng.permutation(most)]
        labels += [k] * most
    labels = np.array(labels)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    step, steps = 0, rounds * -(-len(texts) // 512)
    for _ in range(rounds):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), 512):
            some = sorted(order[i : i + 512].tolist(), key=lambda j: -len(texts[j]))
            lengths = np.array([len(texts[j]) for j in some])
            data = np.frombuffer(b"".join(texts[j] for j in some), np.uint8)
            step += 1
            rate = 0.02 * (1 - step / (steps + 1))
            for k, g in model.gradients(data, np.cumsum(lengths) - lengths, lengths, labels[some]).items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                model.weights[k] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    texts_per_language: int = 250, runs_per_text: int = 40) -> LanguageModel:
    """Train on texts with a label. Rows with a null text or label teach nothing; without any, every text is unknown."""
    narrow = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(key).alias("key"))
    picked = narrow.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key"))) \
        .where(F.col("place") <= texts_per_language).select("key").distinct()
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).join(F.broadcast(picked), F.col(key).eqNullSafe(picked["key"]), "left_semi") \
        .select(F.col(lang).alias("lang"), F.col(text).cast("string").alias("text"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(11)
        for batch in text_blocks(batches):
            block = Block.of(batch.column("text"), after=" ")
            words = block.words(~is_letter(block.data))
            at = [rng.integers(a, b, min(runs_per_text, b - a)) for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
            # of a longer run any part may teach, as scripts without spaces have runs of whole sentences
            begin = [words.starts[i] + rng.integers(0, np.maximum(words.ends[i] - words.starts[i] - LONGEST, 0) + 1) for i in at]
            runs = [[words.data[a : min(a + LONGEST, b)].tobytes() for a, b in zip(x.tolist(), words.ends[i].tolist())] for x, i in zip(begin, at)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(runs, pa.list_(pa.binary()))], ["lang", "runs"])

    found: dict[str, list[bytes]] = {}
    for row in sorted(rows.mapInArrow(sample, "lang string, runs array<binary>").collect()):
        found.setdefault(row["lang"], []).extend(map(bytes, row["runs"]))
    return train(found)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with ``lang_pred`` and ``score`` (0 to 1) for each row's whole text.

    A null text and one without a letter are ``und`` with score 0. Equal texts
    get equal answers, whatever else their rows hold.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def compute(texts: pa.Array) -> dict[str, object]:
        best, score = model.identify(texts)
        return {"lang_pred": pa.array(names[best], pa.string()), "score": score}

    return map_texts(docs, compute, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())], keep, text)


def drop_unknown_languages(docs: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang") -> DataFrame:
    """Rows of ``docs`` whose text has a language; a null ``lang`` is filled in.

    A model that has learned no language only tells texts with letters from
    those without, so all texts with a letter stay and ``lang`` as it is.
    """
    if not model.languages:
        return docs.where(F.col(f"`{text}`").rlike(r"\p{L}"))
    return rows_of(identify_languages(with_rows(docs, text), model, ["_row", text], text).where(F.col("lang_pred") != UNKNOWN)
                    .withColumn("_row", F.col("_row").withField(lang, F.coalesce(F.col("_row").getField(lang), "lang_pred"))), docs, text)
