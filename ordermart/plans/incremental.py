"""Adding new orders to a loaded star.

Every gold table has a natural key. New rows are merged by it: a known key
keeps its surrogate key and takes the new attributes, a new one gets the next
free surrogate key. Tables are stored in buckets by natural key, and only the
buckets that hold a key of the new rows are read and written. All four tables
are published in one commit, after the same checks as a full load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.keys import assign_surrogate_keys
from ordermart.operators.lineage import materialize
from ordermart.plans import gold, silver
from ordermart.plans.bronze import bronze_orders
from ordermart.plans.gold import AtType
from ordermart.sources.store import Buckets, TableStore

RESULT_SCHEMA = (
    "order_id string, cliente_sk bigint, produto_sk bigint, customer_is_new boolean, product_is_new boolean,"
    " price decimal(18,2), freight_value decimal(18,2)"
)


@dataclass
class KeyedRows:
    """New rows of a gold table with their surrogate keys and ``is_new``, and the buckets they belong to."""

    rows: DataFrame
    buckets: Buckets
    natural_key: str

    def merged(self) -> tuple[Buckets, DataFrame]:
        """What the buckets hold once the new rows are in."""
        rows = self.rows.drop("is_new")
        if self.buckets.rows is not None:
            rows = self.buckets.rows.join(rows, self.natural_key, "left_anti").unionByName(rows)
        return self.buckets, rows


def keyed_rows(store: TableStore, name: str, rows: DataFrame, natural_key: str, surrogate_key: str) -> KeyedRows:
    """Give each row the surrogate key that its natural key has in the stored table, or else the next free one.

    New keys follow the largest stored one, in code-point order of the natural keys.
    """
    buckets = store.buckets("gold", name, [natural_key], rows)
    largest = 0
    if buckets.rows is None:
        known = rows.withColumn(surrogate_key, F.lit(None).cast("bigint"))
    else:
        known = materialize(rows.join(buckets.rows.select(natural_key, surrogate_key), natural_key, "left"))
        largest = store.read("gold", name).agg(F.max(surrogate_key)).first()[0] or 0
    is_new = F.col(surrogate_key).isNull()
    new = assign_surrogate_keys(known.filter(is_new).drop(surrogate_key), surrogate_key, natural_key, start=largest + 1)
    both = known.filter(~is_new).withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    return KeyedRows(materialize(both), buckets, natural_key)


def seed_dimensions(store: TableStore, customers: DataFrame, products: DataFrame) -> None:
    """Take over the dimensions of an earlier load, unless the store has a star already."""
    if not store.exists("gold", "dim_cliente"):
        store.overwrite_all({("gold", "dim_cliente"): customers, ("gold", "dim_produto"): products}, note="earlier dimensions")


def gold_incremental_load(store: TableStore, records: DataFrame, at: AtType = None) -> DataFrame:
    """Add order records to the stored star; returns one row per order with its keys.

    If any key rule of a full load is broken among the new records, nothing is
    written and no rows return. Loading the same orders again changes no key and adds no row.
    """
    new = silver.silver_tables(materialize(bronze_orders(records, at)))
    if not gold.gold_load_validation(new).isEmpty():
        return store.spark.createDataFrame([], RESULT_SCHEMA)
    customers = keyed_rows(store, "dim_cliente", gold.customer_rows(new["tb_cliente"], at), "customer_id", "cliente_sk")
    products = keyed_rows(store, "dim_produto", gold.product_rows(new["tb_produto"], at), "product_id", "produto_sk")
    reviews = keyed_rows(store, "dim_revisao", gold.review_rows(new["tb_revisao"], at), "order_id_nk", "revisao_sk")
    facts = gold.fact_rows(gold.fact_lookups(new["tb_pedidos"], customers.rows, products.rows, reviews.rows), at)
    orders = keyed_rows(store, "fato_pedidos", facts, "order_id", "fato_pedido_sk")
    merges = {"dim_cliente": customers, "dim_produto": products, "dim_revisao": reviews, "fato_pedidos": orders}
    store.write(merges={("gold", name): rows.merged() for name, rows in merges.items()}, note="incremental load")
    return (
        orders.rows.drop("is_new")
        .join(customers.rows.select("cliente_sk", F.col("is_new").alias("customer_is_new")), "cliente_sk")
        .join(products.rows.select("produto_sk", F.col("is_new").alias("product_is_new")), "produto_sk")
        .select("order_id", "cliente_sk", "produto_sk", "customer_is_new", "product_is_new", "price", "freight_value")
    )
