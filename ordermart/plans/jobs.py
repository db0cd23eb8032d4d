"""Layer jobs: read the previous layer from the store, build, validate, write.

Each job can be rerun alone and gives the same tables on the same input.
The gold job validates all four tables before writing any, and publishes
them in one commit, so a rejected load leaves the previous gold readable and
unchanged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordermart.plans import gold, silver
from ordermart.plans.bronze import bronze_orders
from ordermart.plans.gold import AtType
from ordermart.sources.store import TableStore

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
RUN_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

BRONZE_TABLE = ("bronze", "orders_raw")
SILVER_NAMES = ["tb_cliente", "tb_produto", "tb_revisao", "tb_pedidos"]


def load_bronze(store: TableStore, feed: DataFrame, at: AtType = None) -> int:
    """Type the feed and replace bronze.orders_raw; returns the rows written."""
    return store.overwrite(bronze_orders(feed, at), *BRONZE_TABLE)


def _silver_counts(store: TableStore) -> dict[str, int]:
    bronze = store.read(*BRONZE_TABLE)
    tables = silver.silver_tables(bronze)
    written = store.overwrite_all({("silver", n): df for n, df in tables.items()})
    return {n: written[("silver", n)] for n in SILVER_NAMES}


def silver_layer_job(store: TableStore) -> DataFrame:
    """Rebuild the four silver tables from bronze; report their row counts.

    ``bronze_kept`` (rows passing the status filter) equals the silver order
    table's row count, which is never deduplicated, so it needs no extra scan.
    """
    counts = _silver_counts(store)
    rows = [(n, counts[n]) for n in SILVER_NAMES] + [("bronze_kept", counts["tb_pedidos"])]
    return store.spark.createDataFrame(rows, REPORT_SCHEMA)


def read_silver(store: TableStore) -> dict[str, DataFrame]:
    return {n: store.read("silver", n) for n in SILVER_NAMES}


def refresh_gold(store: TableStore, silver_tables: dict[str, DataFrame], at: AtType = None, also: dict | None = None) -> dict[str, int]:
    """Publish the gold tables of these silver tables, with the tables in ``also``, in one commit.

    Returns the rows of each gold table; nothing is written and the result is empty when a check fails.
    """
    build = gold.build_gold(silver_tables, at)
    if not build.ok:
        return {}
    written = store.overwrite_all({("gold", n): build.tables[n] for n in gold.GOLD_TABLES} | (also or {}))
    return {n: written[("gold", n)] for n in gold.GOLD_TABLES}


def gold_full_refresh(store: TableStore, at: AtType = None) -> DataFrame:
    """Replace all four gold tables together, or none when any check fails."""
    counts = refresh_gold(store, read_silver(store), at)
    status = "loaded" if counts else "rejected"
    return store.spark.createDataFrame([(n, counts.get(n, 0), status) for n in gold.GOLD_TABLES], STATUS_SCHEMA)


def daily_end_to_end_run(store: TableStore, feed: DataFrame, at: AtType = None) -> DataFrame:
    """Bronze, then silver, then gold; a layer that isn't loaded stops the later ones.

    A layer whose load is refused by its checks, or ends in an error, is
    'rejected' and keeps its old tables. The error is logged. Later layers are 'skipped'.
    """
    layers = [
        ("bronze", [BRONZE_TABLE[1]], lambda: {BRONZE_TABLE[1]: load_bronze(store, feed, at)}),
        ("silver", SILVER_NAMES, lambda: _silver_counts(store)),
        ("gold", gold.GOLD_TABLES, lambda: refresh_gold(store, read_silver(store), at)),
    ]
    rows: list[tuple[str, str, int, str]] = []
    status = "loaded"
    for layer, names, load in layers:
        counts: dict[str, int] = {}
        if status == "loaded":
            try:
                counts = load()
            except Exception:
                log.exception("the %s layer could not be loaded", layer)
            status = "loaded" if counts else "rejected"
        else:
            status = "skipped"
        rows += [(layer, n, counts.get(n, 0), status) for n in names]
    return store.spark.createDataFrame(rows, RUN_SCHEMA)


def write_if_rows_valid(store: TableStore, df: DataFrame, layer: str, name: str, valid: bool) -> DataFrame:
    """Write a checked table and return what the store holds; nothing on failure."""
    if not valid:
        return df
    store.overwrite(df, layer, name)
    return store.read(layer, name)


def new_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root)


def create_layers(store: TableStore) -> list[str]:
    """Create every layer table that does not exist yet, empty and typed, in one commit.

    Schemas come from running the layer builds on an empty feed, so they can
    never drift from what the jobs write. Existing tables are left alone.
    Returns the tables created.
    """
    from ordermart.schemas import ORDER_FEED_SCHEMA

    spark = store.spark
    empty_bronze = bronze_orders(spark.createDataFrame([], ORDER_FEED_SCHEMA))
    frames = {BRONZE_TABLE: empty_bronze}
    frames.update({("silver", n): df for n, df in silver.silver_tables(empty_bronze).items()})
    frames.update(
        {
            ("gold", "dim_cliente"): gold.empty(spark, gold.DIM_CUSTOMER_SCHEMA),
            ("gold", "dim_produto"): gold.empty(spark, gold.DIM_PRODUCT_SCHEMA),
            ("gold", "dim_revisao"): gold.empty(spark, gold.DIM_REVIEW_SCHEMA),
            ("gold", "fato_pedidos"): gold.empty(spark, gold.FACT_SCHEMA),
        }
    )
    missing = {k: df for k, df in frames.items() if not store.exists(*k)}
    if missing:
        store.write(overwrites=missing, note="create_layers")
    return [f"{layer}.{name}" for layer, name in missing]
