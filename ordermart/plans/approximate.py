"""Approximate aggregates with stated error bounds, cheap enough for every load.

* distinct counts use HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard deviation, a few kilobytes of state per group, merged map-side;
* quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``)
  with accuracy 10,000, a rank error of at most n / 10,000;
* heavy hitters come from Spark's frequent-items sketch (``approx_top_k``),
  merged across partitions. With 10,000 items tracked, a count is too high by at
  most 0.03% of all rows, and no product above the share is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.plans.analytics import seconds_between

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
TRACKED_ITEMS = 10_000


def approx_distinct_customers_by_state(items: DataFrame) -> DataFrame:
    return (
        items.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_state")
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_customers"))
    )


def approx_daily_distinct_orders(bronze: DataFrame) -> DataFrame:
    return (
        bronze.filter(F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.col("order_purchase_timestamp").cast("date").alias("purchase_date"))
        .agg(F.approx_count_distinct("order_id", DISTINCT_RSD).alias("approx_orders"))
    )


def approx_delivery_days_quantiles(items: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of days from purchase to delivery, per state."""
    orders = (
        items.groupBy("order_id")
        .agg(
            F.min("customer_state").alias("customer_state"),
            F.min("order_purchase_timestamp").alias("p"),
            F.max("order_delivered_customer_date").alias("d"),
        )
        .filter(F.col("p").isNotNull() & F.col("d").isNotNull())
        .withColumn("days", seconds_between(F.col("p"), F.col("d")) / 86400.0)
    )
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        orders.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select("customer_state", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_heavy_hitter_products(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all item rows, with their row counts, in one pass over one column."""
    most = int(1.1 / share) + 1  # no more products can have that share, the sketch's error included
    found = feed.filter(F.col("product_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(product_id, {most}, {TRACKED_ITEMS})").alias("top")
    )
    top = found.select("n", F.inline("top").alias("product_id", "approx_rows"))
    return top.filter(F.col("approx_rows") >= F.col("n") * share).select("product_id", "approx_rows")
