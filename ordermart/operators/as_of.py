"""As-of join: each row with the latest row of another table that was valid at its time.

Both sides are sorted together by key and time, and every row takes the last
match candidate before it. Rows are spread by ranges of (key, time), not by
key, so the rows of a hot key lie in many tasks. Only the last candidate of
each range is carried over to the following ones: one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.lineage import materialize


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, right_order: str) -> DataFrame:
    """Each ``left`` row with the columns of the latest ``right`` row of its key whose time is not after its own.

    Among right rows of the same time the one with the largest ``right_order``
    (a whole number) counts. A NULL time lies before all others, on both sides.
    A row without a match keeps NULLs, and so does one with a NULL key.
    ``key`` and ``right_time`` are taken from the left side only.
    """
    taken = [c for c in right.columns if c not in (key, right_time)]
    candidate = F.struct(F.col(key).alias("key"), *taken)
    row = F.struct(*left.columns)
    shared = F.col(key).alias("key")
    events = right.select(
        shared, F.col(right_time).alias("time"), F.lit(0).alias("side"), F.col(right_order).cast("bigint").alias("place"), candidate.alias("candidate")
    ).unionByName(
        left.select(shared, F.col(left_time).alias("time"), F.lit(1).alias("side"), F.xxhash64(*left.columns).alias("place"), row.alias("row")),
        allowMissingColumns=True,
    )
    order = ["key", "time", "side", "place"]  # ascending, so NULL times come first
    ranges = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(events.repartitionByRange(ranges, *order).withColumn("part", F.spark_partition_id()))

    last_of_part = placed.groupBy("part").agg(F.max_by("candidate", F.when(F.col("side") == 0, F.struct(*order))).alias("last"))
    earlier_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_part.select("part", F.last("last", ignorenulls=True).over(earlier_parts).alias("carried"))

    so_far = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    seen = placed.withColumn("seen", F.last("candidate", ignorenulls=True).over(so_far)).filter("side = 1")
    found = seen.join(F.broadcast(carried), "part").withColumn("found", F.coalesce("seen", "carried"))
    return found.select("row.*", *[F.when(F.col("found.key") == F.col("key"), F.col(f"found.{c}")).alias(c) for c in taken])
