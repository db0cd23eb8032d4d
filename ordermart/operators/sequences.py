"""Change detection along an ordered sequence, without a per-key window.

A window partitioned by key puts all rows of one key in a single task, which
breaks when one key holds a large share of the data. Here every row gets its
global position in (key, order) order via ``global_row_number`` (range
partitioning, so a hot key is spread over many partitions); a row starts a
new run when it differs from the row just before it, found by an equi-join
on position - 1, which is balanced because positions are unique. Run starts
are numbered within their key the same way, and each run's end is the next
run's start, again by an equi-join on position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.keys import global_row_number


def run_starts(
    df: DataFrame,
    key: str,
    order_by: list[Column | str],
    attrs: list[str],
) -> DataFrame:
    """Rows that start a run of equal ``attrs`` within each ``key``, in order.

    Returns the input columns plus ``run`` (1, 2, ... within the key),
    ``next_start_pos`` helper dropped, and ``is_last`` (no later run for the
    key). Equal attributes compare NULL-safe.
    """
    pos = global_row_number(df, [F.col(key).asc()] + [F.col(c) if isinstance(c, str) else c for c in order_by], name="__pos")
    prev = pos.select(
        (F.col("__pos") + 1).alias("__pos"),
        F.col(key).alias("__prev_key"),
        *[F.col(a).alias(f"__prev_{a}") for a in attrs],
    )
    joined = pos.join(prev, "__pos", "left")
    same = F.coalesce(F.col("__prev_key") == F.col(key), F.lit(False))
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.col(f"__prev_{a}"))
    starts = joined.filter(~same).drop("__prev_key", *[f"__prev_{a}" for a in attrs])
    numbered = global_row_number(starts, [F.col("__pos").asc()], name="__g")
    first = numbered.groupBy(key).agg(F.min("__g").alias("__g0"))
    with_run = numbered.join(first, key).withColumn("run", (F.col("__g") - F.col("__g0") + 1).cast("int"))
    nxt = with_run.select((F.col("__g") - 1).alias("__g"), F.col(key).alias("__next_key"), F.col("__pos").alias("__next_pos"))
    out = with_run.join(nxt, "__g", "left").withColumn(
        "__has_next", F.coalesce(F.col("__next_key") == F.col(key), F.lit(False))
    )
    return out


def next_run_value(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """For rows from ``run_starts``: ``name`` = ``col`` of the next run of the same key."""
    nxt = df.select((F.col("__g") - 1).alias("__g"), F.col(col).alias(name))
    return df.join(nxt, "__g", "left").withColumn(name, F.when(F.col("__has_next"), F.col(name)))
