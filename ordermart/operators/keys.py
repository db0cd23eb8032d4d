"""Surrogate keys, key checks and key lookups.

Dense numbering
    A global ``row_number()`` runs in one task. Instead rows are
    range-partitioned on the sort key and checkpointed, so partition contents
    and order are fixed; each row's position inside its partition comes from
    ``monotonically_increasing_id`` (partition index in the upper bits,
    position in the lower bits), and the counts of earlier partitions - one
    number per partition, so a bounded list - give the offset. The result is
    1..N in key order whatever the input partitioning, with no single-task
    sort.

Checks
    The foreign-key check returns the violating rows (empty means the load may
    proceed).
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.lineage import materialize

_ID_BITS = 33
_LOCAL_MASK = (1 << _ID_BITS) - 1


def _sort_cols(order_by: list[Column | str]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order_by]


def global_row_number(
    df: DataFrame,
    order_by: list[Column | str],
    name: str = "row_number",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = position of each row in ``order_by`` order, from ``start``.

    ``order_by`` must be a total order over the rows (ties get an arbitrary
    but stable order). Works in parallel: range partitioning plus per-partition
    offsets, see the module notes.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _sort_cols(order_by)
    ranged = materialize(df.repartitionByRange(n, *cols).sortWithinPartitions(*cols))
    tagged = ranged.withColumn("__mid", F.monotonically_increasing_id())
    pid = F.shiftright(F.col("__mid"), _ID_BITS)
    counts = tagged.groupBy(pid.alias("pid")).count().collect()
    if not counts:
        return ranged.withColumn(name, F.lit(None).cast("bigint"))
    rows_of = {row["pid"]: row["count"] for row in counts}
    firsts = accumulate((rows_of.get(i, 0) for i in range(max(rows_of))), initial=start)
    # One text literal, folded into an array once: each row then finds its offset by index.
    offsets = F.split(F.lit(",".join(map(str, firsts))), ",").cast("array<bigint>")
    local = F.col("__mid").bitwiseAND(F.lit(_LOCAL_MASK))
    return tagged.withColumn(name, offsets[pid.cast("int")] + local).drop("__mid")


def assign_surrogate_keys(df: DataFrame, sk: str, natural_key: str, start: int = 1) -> DataFrame:
    """Surrogate key ``sk`` = rank of ``natural_key`` in code-point order, dense from ``start``.

    The natural key must be unique and non-NULL (see the checks below), so the
    numbering is reproducible and independent of partitioning.
    """
    numbered = global_row_number(df, [natural_key], name=sk, start=start)
    return numbered.select(sk, *[c for c in df.columns if c != sk])


def check_foreign_key(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` has no matching ``pk`` in ``parent``."""
    keys = parent.select(F.col(pk).alias("__pk")).distinct()
    return child.filter(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("__pk"), "left_anti")


def lookup_keys(fact: DataFrame, lookups: list[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Swap natural keys for surrogate keys with left equi-joins.

    ``lookups`` holds ``(dimension, fact_nk, dim_nk, sk)``. The fact row is
    always kept; a NULL or unknown natural key gives a NULL ``sk`` (SQL
    equality never matches NULL). Spark's adaptive execution picks the join
    strategy from the real dimension size and splits skewed fact keys.
    """
    out = fact
    for dim, fact_nk, dim_nk, sk in lookups:
        right = dim.select(F.col(dim_nk).alias(f"__nk_{sk}"), F.col(sk))
        out = out.join(right, out[fact_nk] == right[f"__nk_{sk}"], "left").drop(f"__nk_{sk}")
    return out
