"""Quality rules: limits on single statistics, then robust outliers among all of them together.

Texts that pass the limits are described by a vector of transformed
statistics. For each language and source, a minimum-covariance-determinant
estimate gives the centre and spread of the most concentrated ``CORE`` of the
vectors, so that junk doesn't widen the limits that should reject it. A text
goes if its Mahalanobis distance is one that hardly any normal text has.

The estimate covers all rows. Each concentration step sums moments by group
and distance, which combine before they are shuffled, and a group's few dozen
sums are all that one task sees of it.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.llm.texts import Block, encode, is_space, map_texts, mix, rows_of, sums, with_rows
from logsift.operators.joins import small_side
from logsift.session import materialize

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

SYMBOLS = b"#*$%&|<>"
#: Words in a window that counts as repeated.
WINDOW = 3


def repeated_words(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of each text in windows of three words that the text has twice or more."""
    covered = np.zeros(len(codes), bool)
    at = np.arange(max(len(codes) - WINDOW + 1, 0))
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = at[owner[at] == owner[at + WINDOW - 1]]
    h = mix(owner[at].astype(np.uint64))
    for k in range(WINDOW):
        h = mix(h ^ codes[at + k].astype(np.uint64))
    order = np.argsort(h)
    same = h[order[1:]] == h[order[:-1]]
    found = at[np.concatenate([order[1:][same], order[:-1][same]])]
    for k in range(WINDOW):
        covered[found + k] = True
    return sums(covered, first)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts over each whole text; a null text is empty."""
    block = Block.of(texts, after="\n")
    space = is_space(block.data)
    words = block.words(space)
    codes, _ = words.encode()
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    starts = np.concatenate([[0], np.flatnonzero(block.data == 0x0A)[:-1] + 1]) if len(block) else np.zeros(0, np.int64)
    lines, _ = encode(block.data, starts)
    own = np.searchsorted(block.offsets, starts, "right") - 1
    filled = np.logical_or.reduceat(~space, starts) if len(starts) else np.zeros(0, bool)
    distinct = np.unique(own[filled] * (len(lines) + 1) + lines[filled]) // (len(lines) + 1)
    return {
        "n_words": np.diff(words.first),
        "word_chars": block.count(~space & (block.data & 0xC0 != 0x80)),
        "n_symbols": block.count(symbol[block.data]),
        "n_dup_lines": np.bincount(own[filled], minlength=len(block)) - np.bincount(distinct, minlength=len(block)),
        "n_repeat_words": repeated_words(codes, words.first),
    }


#: Transformed statistics, each with the spread that ordinary texts may have in any case. Most texts repeat nothing, so the
#: core of a group shows no spread there, though many ordinary texts repeat a passage. A few symbols in a text are ordinary too.
VECTOR = {
    "ln(word_chars / n_words)": 0.05,
    "ln(1 + n_symbols / n_words)": 0.01,
    "sqrt(n_dup_lines / n_words)": 0.05,
    "sqrt(n_repeat_words / n_words)": 0.2,
}
PAIRS = list(combinations_with_replacement(range(len(VECTOR)), 2))
#: Share of the vectors that a centre and spread are taken from, and share of normal texts beyond the limit.
CORE, BEYOND = 0.75, 1e-6
#: Groups with fewer distinct vectors are joined: by language, then all together.
LEAST = 200
STEPS = 6
ESTIMATE = "grp string, centre array<double>, inverse array<double>"


def chi_square(x: float, degrees: int) -> float:
    """Share of a chi-square distribution up to ``x``, for even degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def chi_square_limit(share: float, degrees: int) -> float:
    """The value that ``share`` of a chi-square distribution does not exceed."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, degrees) < share else (low, middle)
    return high


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def distance(vector: str = "v") -> Column:
    """Squared Mahalanobis distance of a row from its group's ``centre``."""
    d = [F.col(vector)[i] - F.col("centre")[i] for i in range(len(VECTOR))]
    return sum((1 if i == j else 2) * d[i] * d[j] * F.col("inverse")[k] for k, (i, j) in enumerate(PAIRS))


def concentrate(bins: pd.DataFrame) -> pd.DataFrame:
    """Centre and inverse covariance of the nearest ``CORE`` of a group, from its moments by distance."""
    bins = bins.sort_values("bin")
    n = bins["n"].to_numpy(float)
    share = np.clip((CORE * n.sum() - (np.cumsum(n) - n)) / n, 0, 1)  # the last bin counts in part
    weight = (share * n).sum()
    moments = np.stack([np.asarray(x, float) for x in bins["moments"]]).T @ share / weight
    centre, size = moments[: len(VECTOR)], len(VECTOR)
    spread = np.zeros((size, size))
    for k, (i, j) in enumerate(PAIRS):
        spread[i, j] = spread[j, i] = moments[size + k] - centre[i] * centre[j]
    # the core of a normal distribution is narrower than the whole by a known factor
    spread *= CORE / chi_square(chi_square_limit(CORE, size), size + 2)
    spread += np.diag([floor**2 for floor in VECTOR.values()])
    inverse = np.linalg.inv(spread)
    return pd.DataFrame({"grp": [bins["grp"].iloc[0]], "centre": [centre], "inverse": [[inverse[i, j] for i, j in PAIRS]]})


def estimate(vectors: DataFrame) -> DataFrame:
    """``grp``, ``centre``, ``inverse`` for the rows ``grp``, ``v``: concentration steps that start from the medians."""
    size = range(len(VECTOR))
    middle = vectors.groupBy("grp").agg(*[F.percentile_approx(F.col("v")[i], 0.5, 1000).alias(f"m{i}") for i in size])
    start = [F.lit(1 / list(VECTOR.values())[i] ** 2 if i == j else 0.0) for i, j in PAIRS]
    found = materialize(middle.select("grp", F.array(*[f"m{i}" for i in size]).alias("centre"), F.array(*start).alias("inverse")))
    sums_of = [F.sum(F.col("v")[i]) for i in size] + [F.sum(F.col("v")[i] * F.col("v")[j]) for i, j in PAIRS]
    for _ in range(STEPS):
        placed = vectors.join(small_side(found), "grp").withColumn("bin", F.floor(8 * F.log2(distance() + 0.01)))
        bins = placed.groupBy("grp", "bin").agg(F.count("*").alias("n"), F.array(*sums_of).alias("moments"))
        found = materialize(bins.groupBy("grp").applyInPandas(concentrate, ESTIMATE))
    return found


def describe(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with the counts of each row's whole text (null: empty), ``base_failed`` and the vector ``v``."""
    counted = map_texts(docs, text_statistics, [T.StructField(c, T.LongType()) for c in COUNTS], keep, text)
    return counted.withColumn("base_failed", base_failed()) \
        .withColumn("v", F.when(~F.col("base_failed"), F.array(*map(F.expr, VECTOR))))


class QualityRules:
    """What is normal for each language and source among the rows of ``described`` (see :func:`describe`).

    Equal vectors of a group count once, so that copies of one text don't
    define what is normal. A null language or source is a value like others.
    """

    def __init__(self, described: DataFrame, lang: str = "lang", source: str = "source"):
        self.lang, self.source = lang, source
        key = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in (lang, source)]
        self.names = {"_lang": key[0], "_source": key[1]}
        distinct = materialize(described.where(~F.col("base_failed")).select(key[0].alias("_lang"), key[1].alias("_source"), "v").distinct())
        sizes = distinct.groupBy("_lang", "_source").agg(F.count("*").alias("n"))
        small = F.col("n") < LEAST
        by_lang = sizes.where(small).groupBy("_lang").agg(F.sum("n").alias("n_lang"))
        self.groups = materialize(sizes.join(by_lang, "_lang", "left").select("_lang", "_source", F.when(~small, F.to_json(F.array("_lang", "_source")))
                                  .when(F.col("n_lang") >= LEAST, F.to_json(F.array("_lang"))).otherwise("[]").alias("grp")))
        vectors = materialize(distinct.join(small_side(self.groups), ["_lang", "_source"]).select("grp", "v"))
        self.estimates = materialize(self.groups.join(estimate(vectors), "grp").drop("grp"))

    def judge(self, described: DataFrame) -> DataFrame:
        """``described`` with ``kept``: false if a limit or the distance rejects the text."""
        limit = chi_square_limit(1 - BEYOND, len(VECTOR))
        return described.withColumns(self.names).join(small_side(self.estimates), ["_lang", "_source"], "left") \
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(distance() <= limit, F.lit(True))) \
            .drop("_lang", "_source", "centre", "inverse", "v")


def drop_low_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Rows of ``docs`` that the rules keep.

    Texts are read twice, first to learn what is normal; none is shuffled.
    """
    rules = QualityRules(materialize(describe(docs, [lang, source], text)), lang, source)
    rows = with_rows(docs, text).withColumns({lang: F.col("_row").getField(lang), source: F.col("_row").getField(source)})
    return rows_of(rules.judge(describe(rows, ["_row", text, lang, source], text)).where("kept"), docs, text)
