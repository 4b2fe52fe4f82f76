"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.session import materialize


def _lowest_neighbour(links: DataFrame, small: bool) -> DataFrame:
    """Link nodes to the lowest node around each node ``u``.

    With ``small`` those up to ``u`` are linked anew, otherwise those above it.
    The lowest node is a partial aggregate, so a node with very many links
    costs one row per task; the join is one that Spark may split.
    """
    if small:
        around = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        around = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    lowest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    both = around.join(lowest, "u")
    if small:
        found = both.select(F.col("v").alias("a"), F.col("m").alias("b")).union(lowest.select(F.col("u").alias("a"), F.col("m").alias("b")))
    else:
        found = both.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return found.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (``a``, ``b``: numbers or texts) but the lowest of each component.

    ``component`` is the lowest node reachable; texts compare by their bytes.
    Alternating steps link every node to ever lower ones until only stars are
    left, which takes a number of steps that grows with the logarithm of the
    number of nodes. Each step is written to the checkpoint folder.
    """
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(links)
    while before[0]:
        links = materialize(_lowest_neighbour(_lowest_neighbour(links, small=False), small=True))
        now = state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def groups_by_shared(pairs: DataFrame, member: str, shared: str) -> DataFrame:
    """Members linked by what they share: ``member``, ``group_id``, ``group_members`` and ``group_shared`` for each member.

    ``group_id`` is the lowest member of the group. Each member is linked to
    the lowest one with the same ``shared`` value, never to all of them.
    """
    used = materialize(pairs.select(F.col(member).alias("a"), F.col(shared).alias("s")).distinct())
    lowest = used.groupBy("s").agg(F.min("a").alias("b"))
    roots = connected_components(used.join(lowest, "s").select("a", "b"))
    placed = materialize(used.join(roots, F.col("a") == F.col("node"), "left").select("a", "s", F.coalesce("component", "a").alias("group_id")))
    members = placed.select("group_id", "a").distinct()
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_members"))
    things = placed.select("group_id", "s").distinct().groupBy("group_id").agg(F.count(F.lit(1)).alias("group_shared"))
    return members.join(sizes, "group_id").join(things, "group_id").select(F.col("a").alias(member), "group_id", "group_members", "group_shared")
