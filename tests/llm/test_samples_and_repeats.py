"""Resampling, fill-in-the-middle samples and repeated passages against brute force. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import time
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logsift.llm import repeats
from logsift.llm.middles import fill_in_middle, original_text
from logsift.llm.resampling import rank_highest, resample

DOCS = "doc_id long, text string, output string, n long, score string"


def words(seed: int, n: int, letters: str = "abcdefgh", joint: str = " ") -> str:
    rng = random.Random(seed)
    return joint.join("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(n))


def table(spark, texts: list[str | None]):
    rows = [(i if i != 2 else None, t, "kept", -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-1:]], DOCS).repartition(3)  # the last row repeats


def features(text: str | None, longest: int) -> tuple[int, list[str]]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(found), [" ".join(found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


@pytest.mark.parametrize("longest, run_rows", [(1, 7), (2, 1000)])
def test_resampling_equals_brute_force(spark, longest, run_rows):
    texts = [None, "", "Ab aB, é-É 1_2 ж日本\x7f", "!?", *[words(i, 3 + i, "abcde" if i % 3 else "VWxyz") for i in range(60)], *["same words " * 12] * 9]
    target = spark.createDataFrame([(words(900 + i, 40, "vwxyz"),) for i in range(5)] + [(None,)], "text string")
    docs, size, least = table(spark, texts), 50, 10
    got = Counter(tuple(r) for r in resample(docs, target, percent=30, least_words=least, longest=longest, buckets=size, run_rows=run_rows).collect())
    bucket = lambda f: zlib.crc32(f.encode()) % size
    rows = [(r.doc_id, *features(r.text, longest)) for r in docs.collect()]
    s, t = Counter(bucket(f) for *_, fs in rows for f in fs), Counter(bucket(f) for r in target.collect() for f in features(r.text, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + size) / ((s[b] + 1) * (t.total() + size)))) for b in range(size)]
    scored = []
    for key, n, fs in rows:
        h = int(sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in fs) // len(fs) if fs else 0
        scored.append((key, n, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((r for r in scored if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = order[: len(order) * 30 // 100]
    left = Counter(scored) - Counter(drawn)
    want = [(k, f, w, v, i + 1) for i, (k, _, f, w, v) in enumerate(drawn)] + [(k, f, w, v, None) for (k, _, f, w, v) in left.elements()]
    assert got == Counter(want) and len(drawn) > 10


def test_ranks_of_ties_and_empty_tables(spark):
    rows = spark.range(500).select(F.when(F.col("id") % 3 > 0, F.col("id") % 2).alias("doc_id"), (F.col("id") % 2).alias("score"))
    for draw in (0, 300, 500):
        ranks = rank_highest(rows, draw, runs=16).collect()
        assert sorted(r["rank"] for r in ranks if r["rank"]) == list(range(1, draw + 1)) and len(ranks) == 500
        best = sorted((r for r in ranks if r["rank"]), key=lambda r: r["rank"])
        assert best == sorted(best, key=lambda r: (-r.score, r.doc_id is None, r.doc_id))
    nothing = table(spark, ["a"]).where("false")
    assert resample(nothing, nothing).collect() == []


def test_middles_are_cut_between_lines_and_restored(spark):
    texts = ["", None, "no break", "\n", "\n\n\n", "a\nb\r\nc", "é\n日本\n\x00\n", "has <S> inside\nx\n", "<\n<P\n>S>\nM>", "x" * 300_000 + "\n" + "y\n" * 5000,
             *[words(i, 40, "abc", "\n") for i in range(40)]]
    docs = table(spark, texts)
    made = fill_in_middle(docs, seed=7, rate=80).withColumn("again", original_text(F.col("output"), F.col("form"))).collect()
    by_key = {i if i != 2 else None: t or "" for i, t in enumerate(texts)}
    assert len(made) == len(texts) + 1 and {r.form for r in made} == {"plain", "psm", "spm"}
    for r in made:
        text = by_key[r.doc_id]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        h = sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(h[8 * i : 8 * i + 8], 16) for i in range(4)]
        low, high = sorted(x % (len(lines) + 1) for x in h[:2])
        p, m, s = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 80 else "spm" if h[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        sizes = (None, None) if form == "plain" else (len(p), len(m))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.again) == (len(lines), form, *sizes, output, text)
    assert fill_in_middle(docs.where("false")).collect() == []


def without_repeats(rows: list[tuple[int | None, str | None]], length: int) -> Counter:
    """Every string's lowest key decides which later documents lose it."""
    data = [(math.inf if key is None else key, (text or "").encode()) for key, text in rows]
    lowest: dict[bytes, float] = {}
    for key, text in data:
        for i in range(len(text) - length + 1):
            lowest[text[i : i + length]] = min(key, lowest.get(text[i : i + length], math.inf))
    found = []
    for (key, _), (order, text) in zip(rows, data):
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if lowest[text[i : i + length]] < order:
                gone[i : i + length] = [True] * length
        edges = [i for i in range(len(text) + 1) if (gone[i - 1] if i else False) != (gone[i] if i < len(text) else False)]
        found.append((key, len(text), tuple(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone) if not g)))
    return Counter(found)


@pytest.mark.parametrize("block, crowded, length", [(4 << 20, 10_000, 50), (2000, 10_000, 50), (2000, 3, 50), (700, 3, 41)])
def test_removed_passages_equal_brute_force(spark, monkeypatch, block, crowded, length):
    rng = random.Random(block + crowded)
    passages = [words(100 + i, 25) for i in range(6)] + ["ab" * 60, "x" * 130, "日本語éж" * 9]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 300, *[words(i, 30) for i in range(20)]]
    for i in range(60):
        p = rng.choice(passages)
        a = rng.randrange(len(p) // 2)
        texts.append(words(500 + i, rng.randint(0, 20)) + p[a : a + rng.randint(45, 120)] + rng.choice(["", p, words(i, 9), passages[0]]))
    rows = [(rng.choice([i, i, i, 7, None]), t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeats, "REFINED_BYTES", block)
    docs = spark.createDataFrame([(k, t, b"kept", 1) for k, t in rows], "doc_id int, text string, data binary, block int").repartition(2)
    got = repeats.remove_repeats(docs, length, crowded=crowded).collect()
    assert Counter((r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in got) == without_repeats(rows, length)


def test_no_documents_have_no_repeats(spark):
    assert repeats.remove_repeats(table(spark, ["a"]).where("false")).collect() == []


def test_cutting_a_block_takes_no_longer_for_more_ranges():
    """A larger corpus has more ranges, and every block sends strings to all of them."""
    data, offsets = np.random.default_rng(5).integers(97, 123, 1 << 20).astype(np.uint8), np.array([0, 1 << 19, 1 << 20])
    columns = [pa.array([x], pa.binary()) for x in (np.arange(2).tobytes(), offsets.tobytes(), repeats._packed(data))]
    block = pa.table([pa.array([0]), *columns], ["block", "keys", "offsets", "data"])
    anchors = np.unique(repeats.Strings(data, offsets, 50).run_anchors)
    told = pa.table([pa.array([0]), pa.array([anchors.tobytes()], pa.binary()), pa.array([b""], pa.binary())], ["block", "shared", "crowded"])

    def seconds(ranges: int) -> float:
        start = time.process_time()
        assert repeats._cut_block(block, told, 50, ranges).num_rows == ranges + 1
        return time.process_time() - start

    seconds(2)
    assert seconds(4000) < 3 * seconds(2) + 1
