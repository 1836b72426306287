"""Iterative graph algorithms over edge DataFrames.

Each round is a join plus a grouped aggregation; the rounds run on the
driver as a loop over whole DataFrames, never over rows, and lineage is cut
with reliable checkpoints so plans stay short and a lost executor only costs
the current round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.lineage import cut, landed

#: A source with more targets has them in several rows, so that no row grows with the graph.
LINKS_PER_ROW = 10_000


class NotConverged(RuntimeError):
    """An iteration reached its limit of rounds before its result was final."""


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 4e-4,
    max_rounds: int = 60,
    steps_per_round: int = 10,
) -> DataFrame:
    """PageRank by power iteration; returns (node, pagerank), scores summing to 1.

    ``nodes`` has a ``node`` column of distinct ids, ``edges`` distinct
    (``src``, ``dst``) pairs between them. Nodes without out-edges spread
    their score evenly over all nodes, the same way teleportation does, so the
    scores are the normalised solution of x = (1 - d)/N + d * P^T x, where P
    drops the dangling rows (Langville and Meyer, 2006). That iteration reads
    the previous scores only once per step, so ``steps_per_round`` steps are
    chained lazily and then cut with a reliable checkpoint. Rounds stop once no
    score moved by more than ``tolerance`` relative to itself over a round; the
    error contracts by ``damping`` per step, so by d^k / (1 - d^k) (about 0.25
    for ten steps at 0.85) per round, and what remains is below a quarter of
    the last move: under 1e-4 relative at the default.

    Links are grouped by source, so a step joins and sorts a row per source and
    not per edge. Nodes that no edge enters keep (1 - d)/N and take no part.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("pagerank"))
    links = _links_by_source(edges)
    base = (1.0 - damping) / n

    def score(incoming: Column) -> Column:
        return F.lit(base) + F.lit(damping) * F.coalesce(incoming, F.lit(0.0))

    # What arrives at each node; an even start of 1/N arriving everywhere gives every node the score 1/N.
    arrived = None
    for _ in range(max_rounds):
        current = arrived
        for _ in range(steps_per_round):
            if current is None:
                sent = links.withColumn("x", F.lit(1.0 / n))
            else:
                sent = links.join(current.withColumnRenamed("node", "src"), "src", "left").withColumn("x", score(F.col("incoming")))
            current = (
                sent.select(F.explode("dsts").alias("node"), (F.col("x") * F.col("w")).alias("share"))
                .groupBy("node")
                .agg(F.sum("share").alias("incoming"))
            )
        current = cut(current)
        if arrived is None:
            # Nodes that no edge enters leave the even start in the first round, and never move again.
            compared = nodes.select("node").join(current, "node", "left").withColumn("before", F.lit(1.0 / n))
        else:
            compared = current.join(arrived.select("node", score(F.col("incoming")).alias("before")), "node")
        x = score(F.col("incoming"))
        moved = compared.agg(F.max(F.abs(x - F.col("before")) / x)).first()[0]
        arrived = current
        if moved is None or moved < tolerance:
            break
    else:
        raise NotConverged(f"scores still move by {moved:.2g} after {max_rounds} rounds")
    ranks = cut(nodes.select("node").join(arrived, "node", "left").select("node", score(F.col("incoming")).alias("x")))
    total = ranks.agg(F.sum("x")).scalar()
    return ranks.select("node", (F.col("x") / total).alias("pagerank"))


def _links_by_source(edges: DataFrame) -> DataFrame:
    """(src, w, dsts): up to about ``LINKS_PER_ROW`` targets a row, and the share ``w`` of its score that ``src`` gives each."""
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    part = F.pmod(F.xxhash64("dst"), F.ceil(F.col("out") / LINKS_PER_ROW))
    rows = edges.join(out_degree, "src").groupBy("src", "out", part.alias("part")).agg(F.collect_list("dst").alias("dsts"))
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.select("src", (F.lit(1.0) / F.col("out")).alias("w"), "dsts").repartition(partitions, "src")
    return cut(placed.sortWithinPartitions("src"))


def _canonical(pairs: DataFrame) -> DataFrame:
    """Undirected edges as distinct (lo, hi) with lo < hi."""
    return pairs.select(
        F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")
    ).where(F.col("lo") != F.col("hi")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )
    # Read back from files, the minima have no partitioning, so the join can split a large component's root.
    smallest = landed(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "smallest-neighbours")
    linked = both.where(F.col("v") > F.col("u")).join(smallest, "u")
    return linked.select(F.least("v", "m").alias("lo"), F.greatest("v", "m").alias("hi")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    linked = edges.join(smallest, edges["hi"] == smallest["u"])
    moved = linked.select(F.least("lo", "m").alias("lo"), F.greatest("lo", "m").alias("hi")).where(
        F.col("lo") != F.col("hi")
    )
    anchored = smallest.select(F.col("m").alias("lo"), F.col("u").alias("hi"))
    return moved.unionByName(anchored).distinct()


def connected_components(pairs: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label each node of an undirected graph by the smallest id in its component.

    ``pairs`` holds (``src``, ``dst``) edges in either orientation; returns
    (node, component) for every node on an edge. Alternates the large-star and
    small-star steps of Kiveris et al. (2014) until the edge set stops
    changing; it converges in O(log^2 n) rounds, each a grouped minimum and a
    join, so no component is ever gathered into one task.
    """
    edges = cut(_canonical(pairs))
    for _ in range(max_rounds):
        updated = cut(_small_star(_large_star(edges)))
        stable = updated.exceptAll(edges).isEmpty() and edges.exceptAll(updated).isEmpty()
        edges = updated
        if stable:
            break
    else:
        raise NotConverged(f"components still change after {max_rounds} rounds")
    members = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = edges.select(F.col("lo").alias("node")).distinct().join(
        members.select("node"), "node", "left_anti"
    ).select("node", F.col("node").alias("component"))
    return members.groupBy("node").agg(F.min("component").alias("component")).unionByName(roots)
