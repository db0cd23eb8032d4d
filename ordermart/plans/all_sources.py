"""One star of every order the shop has: bulk feed, archive and API together.

The sources disagree about customers and products. Instead of refusing the
load, each customer and product takes the attributes of its latest purchase.
Rows that can't be loaded go to a quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import is_kept_status, money_sum
from ordermart.operators.keys import assign_surrogate_keys, lookup_keys
from ordermart.operators.lineage import materialize
from ordermart.plans import api
from ordermart.plans.bronze import bronze_orders
from ordermart.plans.items import current_item_rows, narrowed
from ordermart.plans.state import micros
from ordermart.schemas import FEED_COLUMNS
from ordermart.sources.api import unnest_records
from ordermart.sources.store import TableStore

CUSTOMER_TABLE = ("gold", "dim_cliente_geral")
PRODUCT_TABLE = ("gold", "dim_produto_geral")
FACT_TABLE = ("gold", "fato_itens_geral")
QUARANTINE_TABLE = ("gold", "itens_geral_quarentena")
COUNTS_TABLE = ("gold", "linhas_por_fonte")

IDS = ["order_id", "customer_id", "product_id"]
USED = [*IDS, "order_status", "customer_state", "product_category_name", "order_purchase_timestamp", "price", "freight_value"]


def source_rows(feed: DataFrame, archive: DataFrame, responses: DataFrame) -> DataFrame:
    """Typed rows of all sources with ``source`` and ``reason``, why a row can't be loaded (NULL if it can).

    Of the feed only each order's current rows count. Rows of a source that agree in all fields count once.
    """
    records = unnest_records(api.accepted_pages(responses, latest=True))
    current = current_item_rows(narrowed(bronze_orders(feed).drop("ingestion_timestamp", "landed_at"), [*USED, "batch_id"]))
    archived, sent, corrupt = (
        narrowed(bronze_orders(rows).select(*FEED_COLUMNS), USED)
        for rows in (archive, records.filter(~F.col("corrupt")), records.filter("corrupt"))
    )
    # Current rows are distinct already, and stay so without the batch, as an order has them from one batch only.
    parts = [
        ("feed", current.drop("batch_id"), None),
        ("archive", archived.filter(is_kept_status("order_status")).distinct(), None),
        ("api", sent.filter(is_kept_status("order_status")).distinct(), None),
        ("api", corrupt.distinct(), "corrupt"),
    ]
    rows = None
    for source, part, reason in parts:
        part = part.select(F.lit(source).alias("source"), F.lit(reason).cast("string").alias("reason"), *part.columns)
        rows = part if rows is None else rows.unionByName(part)
    missing = F.coalesce("reason", *[F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in IDS])
    return rows.drop("others").withColumn("reason", missing)


def latest_value(column: str) -> Column:
    """The value at the latest purchase; among ties the smallest, NULL last. A row without a purchase time is the earliest."""
    bought = micros(F.col("order_purchase_timestamp"))
    order = F.struct(bought.isNull().alias("undated"), (-bought).alias("age"), F.col(column).isNull().alias("unknown"), F.col(column))
    return F.min_by(column, order).alias(column)


def all_sources_gold_load(store: TableStore, feed: DataFrame, archive: DataFrame, responses: DataFrame) -> DataFrame:
    """Replace the common star by the orders of all sources, in one commit with the quarantine and the counts per source.

    Returns one row per source, order, customer and product, with the
    attributes that the stored dimensions give. Keys that appear in a row are
    always in both dimensions, as these come from the same rows.
    """
    rows = materialize(source_rows(feed, archive, responses))
    good = rows.filter(F.col("reason").isNull())
    customers = assign_surrogate_keys(good.groupBy("customer_id").agg(latest_value("customer_state")), "cliente_sk", "customer_id")
    products = assign_surrogate_keys(good.groupBy("product_id").agg(latest_value("product_category_name")), "produto_sk", "product_id")
    items = good.groupBy("source", *IDS).agg(
        F.count(F.lit(1)).alias("items"), money_sum("price").alias("price"), money_sum("freight_value").alias("freight_value")
    )
    facts = lookup_keys(items, [(customers, "customer_id", "customer_id", "cliente_sk"), (products, "product_id", "product_id", "produto_sk")])
    counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.count("reason").alias("quarantined"))
    store.overwrite_all(
        {
            CUSTOMER_TABLE: customers,
            PRODUCT_TABLE: products,
            FACT_TABLE: facts.drop("customer_id", "product_id"),
            QUARANTINE_TABLE: rows.filter(F.col("reason").isNotNull()),
            COUNTS_TABLE: counts,
        },
        note="load of all sources",
    )
    return (
        store.read(*FACT_TABLE)
        .join(store.read(*CUSTOMER_TABLE), "cliente_sk")
        .join(store.read(*PRODUCT_TABLE), "produto_sk")
        .select("source", *IDS, "customer_state", "product_category_name", "items", "price", "freight_value")
    )
