"""Approximate nearest neighbours by inner product, in a graph built by NN-descent.

A neighbour of a neighbour is likely a neighbour. The graph starts from blocks of
vectors on the same side of random planes. Then, round by round, a join brings the
neighbours of each node together, forward and reverse ones, and tells those that are nearer
to each other than what they know so far. Queries walk the finished graph greedily:
they visit the neighbours of their best nodes until these have all been visited.

Equal vectors are one node of the graph, so a large group of copies doesn't crowd
out other neighbours; results list the copies with the smallest vec_ids. All scores are
those of the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.common import read_table, store

NEIGHBOURS = 40
TREES = 8
BLOCK = 8192
"""Vectors that are compared directly at the start; a table of this size gives exact results."""
SAMPLE = 24
"""Neighbours, and about as many reverse neighbours, that a node brings together in a round."""
LEAST_CHANGE = 0.05
MOST_ROUNDS = 8
TOP = 20

_ROWS = 512
NEAR = "array<struct<score:double,id:long>>"


def _valid(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pd.Series):
        return np.stack(column.tolist()).astype(np.float64)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _rounded(scores: np.ndarray) -> np.ndarray:
    """Scores without their last 12 bits, which depend on the order of addition: a pair has one score wherever it is compared."""
    return ((np.ascontiguousarray(scores).view(np.int64) + (1 << 11)) & ~0xFFF).view(np.float64)


def _sides(planes: np.ndarray) -> Callable:
    """For each tree, the side of its planes on which a vector lies."""

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch.column("vector"))
            for tree, normals in enumerate(planes):
                bits = (vectors @ normals.T > 0) @ (1 << np.arange(len(normals)))
                arrays = [pa.array(np.full(len(batch), tree), pa.int32()), pa.array(bits, pa.int64()), *batch.columns]
                yield pa.RecordBatch.from_arrays(arrays, names=["tree", "side", "node", "vector"])

    return sides


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> list[list[dict]]:
    """For each row of scores, the n best ids."""
    n = min(n, scores.shape[1])
    best = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    rows = zip(_rounded(np.take_along_axis(scores, best, 1)).tolist(), ids[best].tolist())
    return [[{"score": s, "id": i} for s, i in zip(*row) if s > -np.inf] for row in rows]


def _compare_block(block: pd.DataFrame) -> pd.DataFrame:
    vectors, ids = _matrix(block["vector"]), block["node"].to_numpy()
    near = []
    for start in range(0, len(ids), _ROWS):
        scores = vectors[start : start + _ROWS] @ vectors.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        near += _best(scores, ids, NEIGHBOURS)
    return pd.DataFrame({"node": ids, "near": near})


def _merged(lists: DataFrame) -> DataFrame:
    """One list for each node: the best of all its lists."""
    every = F.array_distinct(F.flatten(F.collect_list("near")))
    return lists.groupBy("node").agg(F.slice(F.sort_array(every, asc=False), 1, NEIGHBOURS).alias("near"))


def _first_graph(nodes: DataFrame, n: int, seed: int) -> DataFrame:
    width = len(nodes.first()["vector"])
    bits = int(np.ceil(np.log2(n / BLOCK))) if n > BLOCK else 0
    planes = np.random.default_rng(seed).normal(size=(TREES if bits else 1, bits, width)).astype(np.float32)
    rows = nodes.mapInArrow(_sides(planes), f"tree int, side long, node long, vector {nodes.schema['vector'].dataType.simpleString()}")
    sizes = rows.groupBy("tree", "side").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    parts = rows.join(sizes, ["tree", "side"]).withColumn("part", F.pmod(F.xxhash64("tree", "node"), "parts"))
    return _merged(parts.groupBy("tree", "side", "part").applyInPandas(_compare_block, f"node long, near {NEAR}"))


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each centre, whose rows follow each other, and tell each the best that it doesn't know."""
    names = ["centre", "member", "worst", "vector"]
    kept: pa.Table | None = None

    def told(table: pa.Table) -> Iterator[pa.RecordBatch]:
        centre, member, worst = (table.column(c).to_numpy() for c in names[:3])
        vectors = _matrix(table.column("vector").combine_chunks())
        cuts = np.flatnonzero(np.diff(centre)) + 1
        found = []
        for a, b in zip([0, *cuts], [*cuts, len(centre)]):
            scores = _rounded(vectors[a:b] @ vectors[a:b].T)
            i, j = np.nonzero((scores > worst[a:b, None]) & (member[a:b, None] != member[a:b]))
            found.append((member[a + i], member[a + j], scores[i, j]))
        node, other, score = (np.concatenate(x) for x in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(other), pa.array(score, pa.float64())], names=["node", "id", "score"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        kept = pa.concat_tables([kept, table]) if kept is not None else table
        if not len(kept):
            continue
        centre = kept.column("centre").to_numpy()
        cut = int(np.searchsorted(centre, centre[-1]))
        if cut:
            yield from told(kept.slice(0, cut))
            kept = kept.slice(cut)
    if kept is not None and len(kept):
        yield from told(kept)


def _round(graph: DataFrame, nodes: DataFrame, number: int) -> DataFrame:
    """Lists of new neighbours that the nodes hear of in one round."""
    edges = graph.select("node", F.explode("near.id").alias("id"))

    def chance(share: Column) -> Column:
        return F.pmod(F.xxhash64("node", "id", F.lit(number)), F.lit(1 << 20)) < share * (1 << 20)

    degrees = edges.groupBy("id").agg(F.count("*").alias("degree"))
    forward = edges.where(chance(F.lit(SAMPLE / NEIGHBOURS))).select(F.col("node").alias("centre"), F.col("id").alias("member"))
    reverse = edges.join(degrees, "id").where(chance(SAMPLE / F.col("degree"))).select(F.col("id").alias("centre"), F.col("node").alias("member"))
    worst = F.when(F.size("near") < NEIGHBOURS, F.lit(float("-inf"))).otherwise(F.element_at("near", -1)["score"])
    known = graph.select(F.col("node").alias("member"), worst.alias("worst")).join(nodes.withColumnRenamed("node", "member"), "member")
    met = forward.union(reverse).distinct().join(known, "member").select("centre", "member", "worst", "vector")
    told = met.repartition("centre").sortWithinPartitions("centre").mapInArrow(_introduce, "node long, id long, score double").distinct()
    return told.groupBy("node").agg(F.collect_list(F.struct("score", "id")).alias("near"))


def build_graph(nodes: DataFrame, seed: int = 0) -> DataFrame:
    """Graph (node, near): each node's nearest nodes found, best first."""
    n = nodes.count()
    if not n:
        return nodes.select("node", F.array().cast(NEAR).alias("near"))
    graph = store(_first_graph(nodes, n, seed), "graph")
    for number in range(MOST_ROUNDS if n > BLOCK else 0):
        better = store(_merged(graph.unionByName(_round(graph, nodes, number))), "graph")
        old = graph.select("node", F.col("near").alias("old"))
        changed = better.join(old, "node").agg(F.sum(F.size(F.array_except("near.id", "old.id")))).first()[0]
        graph = better
        if changed < LEAST_CHANGE * n * NEIGHBOURS:
            break
    return graph


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            scores = _rounded(np.einsum("ij,ij->i", _matrix(batch.column("query_vector")), _matrix(batch.column("vector"))))
            columns = [batch.column("query"), batch.column("node"), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["query", "id", "score"])


def search_graph(graph: DataFrame, nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """Greedy search: (query, near) for the given nodes, which start from their own neighbours."""
    wanted = queries.select(F.col("node").alias("query"))
    beams = store(wanted.join(graph.withColumnRenamed("node", "query"), "query").withColumn("visited", F.array("query")), "beams")
    while True:
        best = F.slice("near.id", 1, TOP)
        steps = beams.select("query", F.explode(F.array_except(best, "visited")).alias("node"))
        if steps.isEmpty():
            return beams.select("query", "near")
        seen = beams.select("query", F.array_union("near.id", "visited").alias("seen"))
        reached = steps.join(graph.select("node", F.col("near.id").alias("ids")), "node").groupBy("query").agg(
            F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids")
        )
        new = reached.join(seen, "query").select("query", F.explode(F.array_except("ids", "seen")).alias("node"))
        pairs = new.join(nodes, "node").join(nodes.toDF("query", "query_vector"), "query")
        scored = pairs.mapInArrow(_score, "query long, id long, score double").groupBy("query").agg(F.collect_list(F.struct("score", "id")).alias("more"))
        near = F.slice(F.sort_array(F.concat("near", F.coalesce("more", F.array().cast(NEAR))), asc=False), 1, NEIGHBOURS)
        visited = F.array_union("visited", best)
        beams = store(beams.join(scored, "query", "left").select("query", near.alias("near"), visited.alias("visited")), "beams")


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (batch.column(c).to_pylist() for c in ("query_vector", "vector"))
        scores = [float(np.dot(np.array(x, dtype=np.float64), np.array(y, dtype=np.float64))) for x, y in zip(a, b)]
        yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("node"), pa.array(scores, pa.float64())], names=["query", "node", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """The nearest vectors found (query_id, rank, vec_id, score) for each row that ``is_query`` selects.

    Scores are inner products in double precision; ties go to the smaller vec_id.
    Vectors that are null, zero, or hold null or non-finite components take no
    part. Rows that share a vec_id are vectors of their own. Vectors need one
    width. Other columns are not read. A table of one vector or none has no
    results.
    """
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.where(_valid(F.col("embedding"))).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(kind).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    rows = store(rows, "vectors")
    # Equal scores go to the larger node number, so numbers rise as vec_ids fall.
    distinct = rows.groupBy("vector").agg(F.min("vec_id").alias("first")).orderBy(F.desc("first"))
    nodes = store(distinct.select(F.monotonically_increasing_id().alias("node"), "vector"), "nodes")
    members = store(rows.join(nodes, "vector").select("node", "row", "vec_id", "is_query"), "members")
    asking = members.where("is_query")
    found = search_graph(build_graph(nodes), nodes, asking.select("node").distinct())
    found = found.select("query", F.explode(F.array_union(F.array("query"), "near.id")).alias("node"))
    pairs = found.join(nodes, "node").join(nodes.toDF("query", "query_vector"), "query")
    scored = pairs.select("query", "node", "query_vector", "vector").mapInArrow(_exact, "query long, node long, score double")
    # One more than asked for, since a query may be among them itself.
    place = F.row_number().over(Window.partitionBy("node").orderBy("vec_id", "row"))
    first = members.select("node", "row", "vec_id", place.alias("place")).where(F.col("place") <= top + 1)
    order = F.struct((-F.col("score")).alias("down"), "vec_id", "row", "score")
    best = scored.join(first, "node").groupBy("query").agg(F.slice(F.array_sort(F.collect_list(order)), 1, top + 1).alias("best"))
    others = F.slice(F.filter("best", lambda x: x["row"] != F.col("row")), 1, top)
    return asking.join(best.withColumnRenamed("query", "node"), "node").select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("place", "x")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("x.vec_id").alias("vec_id"), F.col("x.score").alias("score")
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
