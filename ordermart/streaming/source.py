"""The order feed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.schemas import ORDER_FEED_SCHEMA


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "order_feed*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the feed in ``folder``, oldest files first.

    What matches ``pattern`` may be a file or a folder of part files. A landing
    folder that receives one file per extraction batch turns each file into new
    input; ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(ORDER_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")
