"""Row-level building blocks: entity extraction, latest versions, previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def extract_entity(df: DataFrame, mapping: dict[str, Column | str]) -> DataFrame:
    """Project to an entity's columns and keep one row per distinct row.

    Distinct is over the whole row: NULLs compare equal and so do NaNs. Two
    different attribute rows for one key are both kept so the key check in
    gold can report them instead of picking an arbitrary winner.
    """
    cols = [(F.col(src) if isinstance(src, str) else src).alias(dst) for dst, src in mapping.items()]
    return df.select(*cols).distinct()


def latest_batch_rows(df: DataFrame, key: str = "order_id", batch: str = "batch_id") -> DataFrame:
    """Rows of each non-NULL key that belong to its highest batch, repeats collapsed.

    Exact repeats are removed first (the batch is part of the row, so this
    commutes with picking the batch). The distinct shuffles on every column,
    so the rows of a hot key spread over many tasks, and its partial
    aggregation runs map-side. The highest batch per key comes from a
    partially aggregated ``max``. Rows are then kept with an equi-join on
    (key, batch): the right side is unique per key, so the join is a
    semi-join, but unlike a semi-join it is not moved below the distinct,
    and adaptive execution can split a hot key's partition. A window over
    the key would put every row of a hot key in one task.
    """
    distinct_rows = df.filter(F.col(key).isNotNull()).distinct()
    latest = distinct_rows.groupBy(F.col(key).alias("__key")).agg(F.max(batch).alias("__latest"))
    cond = (F.col(key) == F.col("__key")) & (F.col(batch) == F.col("__latest"))
    return distinct_rows.join(latest, cond, "inner").drop("__key", "__latest")


def preview(df: DataFrame, n: int = 5, order_by: list[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the result is deterministic.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each
    partition keeps its own n best rows, so no full sort happens.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows per named table as (table_name, rows), all counted in one job."""
    out = None
    for name, df in frames.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
