"""Turn trees of replies into training conversations.

Each path from a first message to a message without replies is one possible
conversation. Paths are found by joining messages with their ancestors: every
round doubles how far up a message looks, so a thread of a thousand turns
takes ten rounds. Branches are ranked by the score of their messages.

The format marks turns with control strings and escapes those that a text
holds, so the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.session import materialize

START, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts a model learns to write.
LEARNED = "assistant"


def escape(text: str) -> str:
    """No ``<|`` is left: each gets one backslash more than it has."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and the spans of characters that a model learns to write."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"{START}{role.replace('<', '<l>').replace(chr(10), '<n>')}\n"
        body = escape(text)
        if role == LEARNED:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`format_turns` wrote."""
    turns = (turn.removesuffix(f"{END}\n").split("\n", 1) for turn in formatted.split(START)[1:])
    return [(role.replace("<n>", "\n").replace("<l>", "<"), unescape(text)) for role, text in turns]


def reply_paths(messages: DataFrame) -> DataFrame:
    """``leaf``, ``node``, ``depth`` (steps up from the leaf) for each path, from rows ``conv``, ``node``, ``parent``.

    A message whose parent is null, itself or missing starts a conversation.
    Lines of parents that run in a circle are in no path.
    """
    nodes = messages.select("conv", "node")
    up = materialize(messages.where("parent <> node").select("conv", "node", F.col("parent").alias("up"))
                     .join(nodes.withColumnRenamed("node", "up"), ["conv", "up"], "left_semi").select("conv", "node", "up"))
    reached = nodes.join(up.select("conv", F.col("up").alias("node")), ["conv", "node"], "left_anti") \
        .select("conv", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("depth"))
    longest, step = messages.groupBy("conv").count().agg(F.max("count")).first()[0] or 0, 1
    while not up.isEmpty():
        if step > longest:
            return reached.join(up.select("conv", F.col("node").alias("leaf")), ["conv", "leaf"], "left_anti")
        further = reached.join(up, ["conv", "node"]).select("conv", "leaf", F.col("up").alias("node"), F.col("depth") + step)
        reached = materialize(reached.union(further))
        up = materialize(up.join(up.select("conv", F.col("node").alias("up"), F.col("up").alias("far")), ["conv", "up"]).select("conv", "node", F.col("far").alias("up")))
        step *= 2
    return reached


def format_conversations(messages: DataFrame, best: int | None = None, conv: str = "conv_id", node: str = "node", parent: str = "parent",
                         role: str = "role", text: str = "text", score: str | None = None) -> DataFrame:
    """One row for each path of replies: ``conv``, ``leaf``, ``rank``, ``score``, ``n_turns``, ``formatted``, ``loss``.

    Paths are ranked within their conversation by the mean score of their
    messages (null: 0), the lower ``leaf`` first among equals; ``best`` keeps
    that many. ``loss`` holds the spans of characters that the learned role
    says. A null role or text is empty. Of rows that share a ``node`` one is
    used. A conversation must fit in memory, as it becomes one text.
    """
    value = F.coalesce(F.col(score).cast("double"), F.lit(0.0)) if score else F.lit(0.0)
    rows = materialize(messages.select(
        F.struct(F.col(conv).alias("id")).alias("conv"),  # so that null is a value like others
        F.col(node).alias("node"), F.col(parent).alias("parent"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"), value.alias("score")).where("node is not null").dropDuplicates(["conv", "node"]))
    paths = reply_paths(rows)
    scores = paths.join(rows.select("conv", "node", "score"), ["conv", "node"]).groupBy("conv", "leaf").agg(F.avg("score").alias("score"))
    chosen = scores.withColumn("rank", F.row_number().over(Window.partitionBy("conv").orderBy(F.desc("score"), "leaf")))
    if best is not None:
        chosen = chosen.where(F.col("rank") <= best)
    told = paths.join(chosen, ["conv", "leaf"]).join(rows.select("conv", "node", "role", "text"), ["conv", "node"]) \
        .groupBy("conv", "leaf", "rank", "score").agg(F.sort_array(F.collect_list(F.struct((-F.col("depth")).alias("at"), "role", "text"))).alias("turns"))
    leaf_type, conv_type = rows.schema["node"].dataType.simpleString(), messages.schema[conv].dataType.simpleString()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"]]
            yield batch.drop(columns="turns").assign(n_turns=[len(t) for t in batch["turns"]], formatted=[d[0] for d in done],
                                                     loss=[[{"start": a, "end": b} for a, b in d[1]] for d in done])

    schema = f"conv {conv_type}, leaf {leaf_type}, rank int, score double, n_turns long, formatted string, loss array<struct<start:long,end:long>>"
    return told.select(F.col("conv.id").alias("conv"), "leaf", "rank", "score", "turns").mapInPandas(write, schema).withColumnRenamed("conv", conv)


def thread_order(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``turns`` as a thread: each row replies to the one before it by turn (null last; equal turns by role and text)."""
    order: list[Column] = [F.col(turn).asc_nulls_last(), F.col(role).asc_nulls_last(), F.col(text).asc_nulls_last()]
    return turns.withColumn("node", F.row_number().over(Window.partitionBy(conv).orderBy(*order)).cast("long")) \
        .withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format threads of turns and describe what can be read back from each: turns, learned text and length."""
    formatted = format_conversations(thread_order(turns)).select("conv_id", "formatted", "loss")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv, whole, loss in batch.itertuples(index=False):
                told = read_turns(whole)
                learned = "".join(unescape(whole[span["start"] : span["end"]]) for span in loss)
                rows.append((conv, len(told), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in told).encode()).hexdigest(),
                             len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(whole)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return formatted.mapInPandas(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
