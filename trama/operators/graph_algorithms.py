"""Iterative graph algorithms as repeated DataFrame joins and aggregations.

Each round is an ordinary Spark job; the round's result is checkpointed to
the shared checkpoint folder so lineage stays short and a lost executor only
costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trama.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    """Materialize a round's result in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def transitive_closure(edges: DataFrame, src: str = "src", dst: str = "dst", starts: DataFrame | None = None) -> DataFrame:
    """All (src, dst) pairs joined by a path of one or more edges.

    starts, if given, has a column named as src: only paths from these nodes
    are followed.

    Each round extends only the pairs that the last one found, by one edge, and
    keeps those not seen before. It ends when there is none, cycles included.
    """
    steps = _cut(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct())
    reach = new = steps if starts is None else _cut(steps.join(starts.select(F.col(src).alias("a")), "a", "left_semi"))
    while not new.isEmpty():
        further = (new.join(steps.select(F.col("a").alias("b"), F.col("b").alias("c")), "b")
                   .select("a", F.col("c").alias("b")).distinct())
        new = _cut(further.join(reach, ["a", "b"], "left_anti"))
        reach = _cut(reach.union(new))
    return reach.select(F.col("a").alias(src), F.col("b").alias(dst))


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85,
             tol: float = 1e-6) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread evenly.

    ``edges`` holds distinct (src, dst); ``nodes`` holds every node once
    (``node``). Rounds stop when no score moves by more than ``tol`` times
    its value, which bounds the remaining relative error well below 1e-3.
    Returns (node, rank) with ranks summing to 1.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    outdeg = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    base = _cut(nodes.join(outdeg, "node", "left")
                .select("node", F.coalesce("deg", F.lit(0)).alias("deg")))
    links = _cut(edges.join(outdeg.withColumnRenamed("node", "src"), "src"))
    ranks = base.select("node", "deg", F.lit(1.0 / n).alias("rank"))
    while True:
        contrib = (links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("node"))
                   .agg(F.sum(F.col("rank") / F.col("deg")).alias("inflow")))
        dangling = ranks.filter(F.col("deg") == 0).agg(
            F.coalesce(F.sum("rank"), F.lit(0.0)).alias("dangling"))
        new = (ranks.join(contrib, "node", "left").crossJoin(dangling)  # one-row side
               .select("node", "deg", F.col("rank").alias("old"),
                       (F.lit((1 - damping) / n)
                        + damping * (F.coalesce("inflow", F.lit(0.0)) + F.col("dangling") / n)
                        ).alias("rank")))
        new = _cut(new)
        moved = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
        ranks = new.drop("old")
        if moved is None or moved < tol:
            break
    return ranks.select("node", "rank")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every node that a link to another node reaches, as (node, component).

    A component is named by its least node. Each round first links the larger
    neighbours of a node to its least neighbour and then the smaller ones, so
    paths shrink to stars in a number of rounds that grows with the logarithm
    of the longest path. Rounds end when no link changes.
    """
    links = _cut(edges.where(F.col(a) != F.col(b))
                 .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        links = _cut(larger.join(least, "u")
                     .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                             F.col("m").alias("v")).distinct())
    return links.union(links.select("v", "v").distinct()).toDF("node", "component")


def bipartite_components(links: DataFrame, item: str, member: str) -> DataFrame:
    """Components of members linked through shared items, as (member, component).

    Two members are linked when some item holds both. Items are nodes too, so
    no member pairs are ever formed and a large item costs one row per member.
    The component is named by its least member.
    """
    # The prefixes keep the two kinds apart and sort members first.
    nodes = links.select(F.concat(F.lit("i"), item).alias("a"), F.concat(F.lit("-"), member).alias("b"))
    found = connected_components(nodes, "a", "b").where(F.col("node").startswith("-"))
    return found.select(F.substring("node", 2, 1 << 30).alias(member), F.substring("component", 2, 1 << 30).alias("component"))
