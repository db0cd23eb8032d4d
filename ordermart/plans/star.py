"""The time dimension and the fact's fourth key, from the star model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.plans.analytics import iso_week_fields
from ordermart.plans.sql_parts import with_base


def dim_time(orders: DataFrame, ts_col: str = "order_purchase_timestamp") -> DataFrame:
    """One row per calendar day between the first and last purchase date.

    The date range comes from one global min/max aggregate (a single row),
    and the days are generated with ``sequence`` + ``explode``; the output
    size is the number of days, not the number of orders.
    """
    bounds = orders.agg(F.min(F.col(ts_col).cast("date")).alias("lo"), F.max(F.col(ts_col).cast("date")).alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("DATA"))
    _, week, _ = iso_week_fields(F.col("DATA"))
    return days.select(
        F.date_format("DATA", "yyyyMMdd").cast("bigint").alias("tempo_sk"),
        "DATA",
        F.date_format("DATA", "yyyy").alias("ANO"),
        F.date_format("DATA", "yyyy-MM").alias("ANO_MES"),
        F.date_format("DATA", "dd").alias("DIA"),
        F.lpad(week.cast("string"), 2, "0").alias("SEMANA"),
    )


# Days of calendar a broadcast time dimension may hold (about 5,000 years).
BROADCAST_DAYS_LIMIT = 2_000_000


def attach_time_key(orders: DataFrame, time_dim: DataFrame, ts_col: str = "order_purchase_timestamp") -> DataFrame:
    """Silver order rows with ``tempo_sk`` of their purchase date (NULL when unknown).

    The time dimension holds one row per day. Its size is checked first: up
    to ``BROADCAST_DAYS_LIMIT`` days it is broadcast and the fact is not
    shuffled; a wider range (say, a stray year 0001 date) falls back to a
    shuffled join.
    """
    keys = time_dim.select(F.col("DATA").alias("__d"), "tempo_sk")
    if keys.count() <= BROADCAST_DAYS_LIMIT:
        keys = F.broadcast(keys)
    return (
        orders.join(keys, F.col(ts_col).cast("date") == F.col("__d"), "left")
        .select("order_id", "customer_id", "product_id", "price", "tempo_sk")
    )


# Reference SQL (DuckDB), compared with the DataFrame code in tests.
DIM_TIME_SQL = with_base("""
WITH b AS (SELECT CAST(min(order_purchase_timestamp) AS DATE) AS lo, CAST(max(order_purchase_timestamp) AS DATE) AS hi FROM kept),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS DATA FROM b WHERE lo IS NOT NULL)
SELECT CAST(strftime(DATA, '%Y%m%d') AS BIGINT) AS tempo_sk, DATA, strftime(DATA, '%Y') AS ANO,
       strftime(DATA, '%Y-%m') AS ANO_MES, strftime(DATA, '%d') AS DIA, lpad(CAST(week(DATA) AS VARCHAR), 2, '0') AS SEMANA
FROM d
""")

FACT_ORDERS_WITH_TIME_KEY_SQL = with_base("""
SELECT order_id, customer_id, product_id, price,
       CASE WHEN order_purchase_timestamp IS NOT NULL THEN CAST(strftime(order_purchase_timestamp, '%Y%m%d') AS BIGINT) END AS tempo_sk
FROM kept
""")


def star_query(
    fact: DataFrame,
    dims: list[tuple[DataFrame, str]],
    by: list,
    measures: dict,
) -> DataFrame:
    """Join the fact to its dimensions on surrogate keys, then group and aggregate.

    ``dims`` holds ``(dimension, sk)`` pairs; only the columns the query uses
    are taken from each dimension, so Catalyst prunes the rest from the
    scans. The fact is aggregated partially before the final shuffle, and
    adaptive execution broadcasts a dimension only when its real size is
    small. ``by`` are column names or expressions, ``measures`` maps output
    names to aggregate expressions.
    """
    out = fact
    for dim, sk in dims:
        out = out.join(dim, sk, "left")
    return out.groupBy(*by).agg(*[expr.alias(name) for name, expr in measures.items()])
