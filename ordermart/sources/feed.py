"""Readers for the raw inputs, each with its declared schema.

A source folder holds one Parquet table per input (``order_feed.parquet``,
``api_pages.parquet`` ...). Reading with a declared schema means nothing is
inferred from values and Spark prunes columns and pushes filters to the scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordermart.schemas import (
    API_PAGES_SCHEMA,
    DIM_CUSTOMER_PREV_SCHEMA,
    DIM_PRODUCT_PREV_SCHEMA,
    ORDER_ARCHIVE_SCHEMA,
    ORDER_FEED_SCHEMA,
)


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(source_path(source_dir, name))


def read_order_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "order_feed", ORDER_FEED_SCHEMA)


def read_order_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "order_archive", ORDER_ARCHIVE_SCHEMA)


def read_api_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "api_pages", API_PAGES_SCHEMA)


def read_dim_customer_prev(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "dim_customer_prev", DIM_CUSTOMER_PREV_SCHEMA)


def read_dim_product_prev(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "dim_product_prev", DIM_PRODUCT_PREV_SCHEMA)
