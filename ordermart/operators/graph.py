"""Graph algorithms over edge DataFrames, iterated as Spark jobs.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al. ("Connected Components in MapReduce and Beyond", SoCC 2014):
every round is a few grouped aggregations and joins, the number of rounds
grows with log of the graph size rather than its diameter, and no node's
neighbourhood is collected into one task. PageRank is power iteration with
the rank vector joined to the edge list each round. Both cut lineage with a
reliable checkpoint every few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.keys import global_row_number
from ordermart.operators.lineage import materialize


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).filter(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _symmetric(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    # For each node u: m = min of u and its neighbours; link every larger neighbour to m.
    m = e.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    return e.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(e: DataFrame) -> DataFrame:
    # For each node u: among neighbours v <= u, link them and u to their minimum.
    lower = e.filter(F.col("v") <= F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    linked = lower.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select(F.col("u"), F.col("m").alias("v"))
    return linked.unionByName(own).filter(F.col("u") != F.col("v"))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst``. Returns
    ``id``, ``component``.
    """
    e = materialize(_undirected(edges).select("u", "v"))
    for _ in range(max_rounds):
        ls = _symmetric(_large_star(e))
        ss = materialize(_symmetric(_small_star(ls)))
        # Each check stops at the first differing edge, so changing rounds stay cheap.
        changed = (
            ss.join(e, ["u", "v"], "left_anti").limit(1).count() > 0
            or e.join(ss, ["u", "v"], "left_anti").limit(1).count() > 0
        )
        e = ss
        if not changed:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every node points at its component's minimum.
    labels = e.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("id"), F.least("u", "m").alias("component"))
    return nodes.select("id").distinct().join(labels, "id", "left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component")
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-6,
    max_iter: int = 500,
    check_every: int = 10,
) -> DataFrame:
    """PageRank of an undirected graph (each edge used in both directions).

    ``edges`` has ``src`` and ``dst``, each undirected edge once or more
    (duplicates are dropped). Returns ``id``, ``degree``, ``rank`` with ranks
    summing to 1. Iterates until the largest change of a rank between checks
    is below ``tol`` times the smallest possible rank. Meanwhile numbers stand
    for the ids, as every iteration shuffles them.
    """
    distinct = materialize(_undirected(edges))
    ids = materialize(global_row_number(distinct.select("u").distinct(), ["u"], name="n"))
    e = distinct.join(ids, "u").select(F.col("n").alias("from"), F.col("v").alias("u")).join(ids, "u")
    e = materialize(e.select(F.col("from").alias("u"), F.col("n").alias("v")))
    deg = e.groupBy("u").agg(F.count(F.lit(1)).alias("degree"))
    n = deg.count()
    if n == 0:
        return distinct.select(F.col("u").alias("id"), F.lit(0).cast("bigint").alias("degree"), F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    weighted = materialize(e.join(deg, "u").select("u", "v", (F.lit(1.0) / F.col("degree")).alias("w")))
    # Start from the degree distribution, the fixed point of the walk without teleport.
    total_deg = deg.agg(F.sum("degree")).first()[0]
    r = materialize(deg.select(F.col("u").alias("id"), (F.col("degree") / F.lit(float(total_deg))).alias("rank")))
    for i in range(1, max_iter + 1):
        contrib = weighted.join(r.withColumnRenamed("id", "u"), "u").groupBy("v").agg(
            F.sum(F.col("rank") * F.col("w")).alias("s")
        )
        nxt = contrib.select(F.col("v").alias("id"), (F.lit(base) + F.lit(damping) * F.col("s")).alias("rank"))
        if i % check_every == 0:
            nxt = materialize(nxt)
            delta = nxt.join(r.withColumnRenamed("rank", "old"), "id").agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
            r = nxt
            if delta is not None and delta < tol * base:
                break
        else:
            r = nxt
    else:
        raise RuntimeError("PageRank did not converge")
    ranks = r.join(deg.withColumnRenamed("u", "id"), "id").withColumnRenamed("id", "n")
    return ranks.join(ids, "n").select(F.col("u").alias("id"), "degree", "rank")
