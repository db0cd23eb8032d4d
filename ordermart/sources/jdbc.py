"""JDBC tables, for warehouses kept in a relational database.

Reads are split into parallel range scans when a numeric partition column and
its bounds are given; without them Spark reads a table in a single task.
Overwrites truncate instead of dropping, so the target keeps its DDL (keys,
defaults and grants).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class JdbcTables:
    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def read(
        self,
        table: str,
        partition_column: str | None = None,
        lower_bound: int | None = None,
        upper_bound: int | None = None,
        num_partitions: int | None = None,
        fetch_size: int = 10_000,
    ) -> DataFrame:
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", table)
        reader = reader.option("fetchsize", str(fetch_size))
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        if partition_column is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(num_partitions or 8))
            )
        return reader.load()

    def overwrite(self, df: DataFrame, table: str, batch_size: int = 10_000) -> None:
        self._write(df, table, "overwrite", batch_size, truncate=True)

    def append(self, df: DataFrame, table: str, batch_size: int = 10_000) -> None:
        self._write(df, table, "append", batch_size, truncate=False)

    def _write(self, df: DataFrame, table: str, mode: str, batch_size: int, truncate: bool) -> None:
        writer = df.write.format("jdbc").option("url", self.url).option("dbtable", table)
        writer = writer.option("batchsize", str(batch_size)).option("truncate", str(truncate).lower())
        for k, v in self.properties.items():
            writer = writer.option(k, v)
        writer.mode(mode).save()
