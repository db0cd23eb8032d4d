"""The co-purchase graph: products linked by orders that contain both.

Components never need the full clique of an order: linking every product
of an order to the order's smallest product gives the same connectivity with
one edge per item row, so a huge order costs linear, not quadratic, work.
PageRank needs the real edge set (each undirected edge counted once), which
is built from the distinct products of each order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.graph import connected_components, pagerank
from ordermart.operators.lineage import materialize


def _order_products(items: DataFrame) -> DataFrame:
    return items.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()


def product_co_purchase_components(items: DataFrame) -> DataFrame:
    op = materialize(_order_products(items))
    anchor = op.groupBy("order_id").agg(F.min("product_id").alias("anchor"))
    edges = op.join(anchor, "order_id").select(F.col("product_id").alias("src"), F.col("anchor").alias("dst")).filter(
        F.col("src") != F.col("dst")
    )
    labels = connected_components(op.select(F.col("product_id").alias("id")), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("product_id"), F.col("component").alias("component_id"), "component_size"
    )


def co_purchase_edges(items: DataFrame) -> DataFrame:
    """Distinct undirected product pairs (src < dst) sharing at least one order."""
    op = _order_products(items)
    a = op.select("order_id", F.col("product_id").alias("src"))
    b = op.select("order_id", F.col("product_id").alias("dst"))
    return a.join(b, "order_id").filter(F.col("src") < F.col("dst")).select("src", "dst").distinct()


def product_co_purchase_rank(items: DataFrame) -> DataFrame:
    ranks = pagerank(co_purchase_edges(items))
    return ranks.select(F.col("id").alias("product_id"), "degree", "rank")
