"""Loads of the whole star from order records, and reports answered from the stored star."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.operators.lineage import materialize
from ordermart.plans import jobs, star
from ordermart.plans.gold import AtType
from ordermart.sources.store import TableStore

TIME_TABLE = ("gold", "dim_tempo")
QUARANTINE_TABLE = ("gold", "pedidos_quarentena")
NATURAL_KEYS = ["order_id", "customer_id", "product_id"]
ROUND_TRIP_SCHEMA = (
    "order_id string, customer_id string, product_id string, order_id_nk string, price decimal(18,2), freight_value decimal(18,2)"
)


def load_star(store: TableStore, records: DataFrame, at: AtType = None) -> bool:
    """Take order records through all layers, the time dimension included; False when the gold checks refuse them."""
    jobs.load_bronze(store, records, at)
    jobs.silver_layer_job(store)
    silver = jobs.read_silver(store)
    return bool(jobs.refresh_gold(store, silver, at, also={TIME_TABLE: star.dim_time(silver["tb_pedidos"])}))


# Round trip ---------------------------------------------------------------------

def natural_key_rows(store: TableStore) -> DataFrame:
    """Stored fact rows with the natural keys that their surrogate keys stand for."""
    return (
        store.read("gold", "fato_pedidos")
        .join(store.read("gold", "dim_cliente").select("cliente_sk", "customer_id"), "cliente_sk", "left")
        .join(store.read("gold", "dim_produto").select("produto_sk", "product_id"), "produto_sk", "left")
        .join(store.read("gold", "dim_revisao").select("revisao_sk", "order_id_nk"), "revisao_sk", "left")
        .select(*NATURAL_KEYS, "order_id_nk", "price", "freight_value")
    )


def gold_star_round_trip(store: TableStore, records: DataFrame, at: AtType = None) -> DataFrame:
    """Load the star and join its fact back to the dimensions, which must give silver's keys and totals again.

    Fails if a key or a money total differs from silver. A load that the gold checks refuse gives no rows.
    """
    if not load_star(store, records, at):
        return store.spark.createDataFrame([], ROUND_TRIP_SCHEMA)
    restored, orders = natural_key_rows(store), store.read("silver", "tb_pedidos")
    keys, expected = restored.select(*NATURAL_KEYS), orders.select(*NATURAL_KEYS)
    differing = keys.exceptAll(expected).unionAll(expected.exceptAll(keys)).unionAll(
        restored.where(~F.col("order_id").eqNullSafe(F.col("order_id_nk"))).select(*NATURAL_KEYS)
    )
    if not differing.isEmpty():
        raise RuntimeError("the stored star does not restore the natural keys of the silver orders")
    totals = [F.sum(money(c)) for c in ("price", "freight_value")]
    if restored.agg(F.sum("price"), F.sum("freight_value")).first()[:] != orders.agg(*totals).first()[:]:
        raise RuntimeError("the money totals of the stored star differ from those of the silver orders")
    return restored


# Cube -----------------------------------------------------------------------------

CUBE_COLUMNS = {"ANO_MES": "all_months", "customer_state": "all_states", "product_category_name": "all_categories"}


def star_sales_cube(store: TableStore) -> DataFrame:
    """Orders, revenue, freight and mean review score by month, state and category, with all subtotals.

    Reads only stored gold tables. The fact is added up by the three columns
    first, so only these sums are copied to the eight levels.
    """
    fact = store.read("gold", "fato_pedidos").withColumn("DATA", F.col("order_purchase_timestamp").cast("date"))
    dims = [
        (store.read(*TIME_TABLE).select("DATA", "ANO_MES"), "DATA"),
        (store.read("gold", "dim_cliente").select("cliente_sk", "customer_state"), "cliente_sk"),
        (store.read("gold", "dim_produto").select("produto_sk", "product_category_name"), "produto_sk"),
        (store.read("gold", "dim_revisao").select("revisao_sk", "review_score"), "revisao_sk"),
    ]
    measures = {
        "orders": F.count(F.lit(1)),
        "revenue": F.sum("price"),
        "freight": F.sum("freight_value"),
        "scores": F.sum("review_score"),
        "scored": F.count("review_score"),
    }

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("decimal(18,2)").alias(name)

    sums = star.star_query(fact, dims, list(CUBE_COLUMNS), measures)
    return sums.cube(*CUBE_COLUMNS).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in CUBE_COLUMNS.items()],
        F.sum("orders").alias("orders"),
        total("revenue"),
        total("freight"),
        F.try_divide(F.sum("scores").cast("double"), F.sum("scored")).alias("avg_review_score"),
    )


# Quarantine -------------------------------------------------------------------------

BROADCAST_KEYS = 500_000
"""Up to so many repeated keys are sent to every task; more are joined by a shuffle of the orders."""

REASONS = {
    "bad_customer": ("tb_cliente", "customer_id"),
    "bad_product": ("tb_produto", "product_id"),
    "bad_review": ("tb_revisao", "order_id"),
    "bad_order": ("tb_pedidos", "order_id"),
}


def _with_reasons(silver: dict[str, DataFrame]) -> DataFrame:
    """Silver orders with a flag for each key rule that a row breaks: its key is NULL or on several rows of a table.

    Few customers and products have conflicting rows, as a rule, so orders needn't be shuffled to find them.
    """
    rows = silver["tb_pedidos"]
    for flag, (table, key) in REASONS.items():
        repeated = silver[table].groupBy(key).count().where(F.col(key).isNotNull() & (F.col("count") > 1))
        repeated = repeated.select(key, F.lit(True).alias(flag))
        if key != "order_id":
            repeated = materialize(repeated)
            if repeated.count() <= BROADCAST_KEYS:
                repeated = F.broadcast(repeated)
        rows = rows.join(repeated, key, "left")
        rows = rows.withColumn(flag, F.col(key).isNull() | F.coalesce(F.col(flag), F.lit(False)))
    return rows


def gold_load_with_quarantine(store: TableStore, records: DataFrame, at: AtType = None) -> DataFrame:
    """Load the orders that meet every key rule to gold and put all others in a quarantine table with the reasons.

    All tables are published in one commit. Returns one row per order with its status and the rules it breaks.
    """
    jobs.load_bronze(store, records, at)
    jobs.silver_layer_job(store)
    silver = jobs.read_silver(store)
    rows = materialize(_with_reasons(silver))
    is_bad = F.greatest(*REASONS)
    good = rows.where(~is_bad).drop(*REASONS)
    used = {t: materialize(silver[t].join(good.select(key).distinct(), key, "left_semi")) for t, key in list(REASONS.values())[:3]}
    if not jobs.refresh_gold(store, used | {"tb_pedidos": good}, at, also={QUARANTINE_TABLE: rows.where(is_bad)}):
        raise RuntimeError("orders that meet every key rule were refused by the gold checks")
    flags = [F.max(flag).alias(flag) for flag in REASONS]
    status = F.when(F.max(is_bad), "quarantined").otherwise("loaded").alias("status")
    return rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows"), status, *flags)
