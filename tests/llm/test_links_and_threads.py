"""Vector links against brute force, and conversations read back. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from logsift.llm.chat import format_conversations, format_turns, read_turns, thread_order, unescape
from logsift.llm.similar_vectors import similar_vectors


@pytest.mark.parametrize("cell, crowd", [(256, 4096), (8, 10)])
def test_vector_links_equal_brute_force(spark, cell, crowd):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 24))
    rows = [(i, (centres[i % 20] + rng.normal(size=24) * (0.05 + 0.02 * (i % 9))).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[3][1]) for i in range(5)]  # exact copies
    odd = [None, [], [0.0] * 24, [None, *[1.0] * 23], [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    table = spark.createDataFrame([*rows, *[(2000 + i, v) for i, v in enumerate(odd)]], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(table, cell=cell, crowd=crowd).collect()}
    unit = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    group = np.array([i for i, _ in rows])
    for _ in rows:
        group = np.where(near, group[None, :], 10**9).min(1)
    links = near.sum(1) - 1
    missed = sum(got[i][0] != n for (i, _), n in zip(rows, links))
    assert missed <= 2 and sum(links) > 1000  # nearly all pairs at the very threshold meet
    assert all(got[i][1:] == (int(g), i == g) for (i, _), g in zip(rows, group))
    assert all(got[2000 + i] == (0, 2000 + i, True) for i in range(len(odd)))


def test_template_is_reversible():
    texts = ["", "<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<\\\\||<", "a\nb\n", "<", "|>\\"]
    turns = [(role, text) for role in ("user", "assistant", "<|x\n<n>", "") for text in texts]
    formatted, loss = format_turns(turns)
    assert read_turns(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in loss] == texts


def test_paths_of_a_reply_tree(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", "b", 5.0), (1, 4, 3, "user", None, None),
            (1, 4, 3, "user", None, None), (1, 5, 6, "user", "x", 1.0), (1, 6, 5, "user", "y", 1.0), (1, 7, 6, "user", "z", 1.0),
            (None, 1, 9, None, "alone", None), (2, None, None, "user", "no node", 1.0)]
    messages = spark.createDataFrame(rows, "conv_id long, node long, parent long, role string, text string, score double")
    got = {(r.conv_id, r["rank"]): [t for _, t in read_turns(r.formatted)] for r in format_conversations(messages, score="score").collect()}
    assert got == {(1, 1): ["q", "b", ""], (1, 2): ["q", "a"], (None, 1): ["alone"]}
    assert format_conversations(messages, best=1, score="score").count() == 2
    assert format_conversations(messages.where("false")).count() == 0


def test_a_long_thread_keeps_its_order(spark):
    turns = spark.createDataFrame([(1, i, "user", str(i)) for i in range(70)], "conv_id long, turn long, role string, text string").repartition(4)
    row = format_conversations(thread_order(turns)).collect()[0]
    assert [t for _, t in read_turns(row.formatted)] == [str(i) for i in range(70)]
