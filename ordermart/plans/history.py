"""A star that keeps customer history: orders point to the customer version valid at purchase.

The customer dimension has one row and one surrogate key per version, so a
customer who moves gets a new row, and reports on older orders stay as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.operators.as_of import as_of_join
from ordermart.operators.keys import global_row_number
from ordermart.operators.lineage import materialize
from ordermart.plans import silver
from ordermart.plans.bronze import bronze_orders
from ordermart.plans.common import load_time
from ordermart.plans.gold import AtType, key_is_valid
from ordermart.plans.sql_parts import KEPT, sql_money, sql_timestamp, with_base
from ordermart.plans.state import CUSTOMER_ATTRS, CUSTOMER_HISTORY_SCD2_SQL, customer_history_scd2
from ordermart.sources.store import TableStore

VERSIONS_TABLE = ("gold", "dim_cliente_versoes")
FACT_TABLE = ("gold", "fato_pedidos_versoes")
RESULT_SCHEMA = (
    "order_id string, cliente_sk bigint, customer_id string, version int, customer_city string, customer_state string,"
    " customer_zip_code_prefix int, price decimal(18,2)"
)


def customer_versions(history: DataFrame, customers: DataFrame) -> DataFrame:
    """All customer versions with their surrogate keys, numbered by customer and version.

    ``history`` holds the known versions. A customer that only ``customers``
    has gets a single version without dates; if its rows differ, the one with
    the smallest city, then state, then zip counts, NULLs last.
    """
    smallest = F.min(F.struct(*[x for c in CUSTOMER_ATTRS for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]))
    others = (
        customers.filter(F.col("customer_id").isNotNull())
        .join(history.select("customer_id"), "customer_id", "left_anti")
        .groupBy("customer_id")
        .agg(smallest.alias("first"), F.lit(1).alias("version"))
        .select("customer_id", "version", *[f"first.{c}" for c in CUSTOMER_ATTRS])
    )
    versions = history.drop("is_current").unionByName(others, allowMissingColumns=True)
    return global_row_number(versions, ["customer_id", "version"], name="cliente_sk")


def versioned_orders(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Orders with the ``cliente_sk`` of the version valid at purchase.

    The first version also counts for the time before it, and for orders without a purchase time.
    """
    since = F.when(F.col("version") > 1, F.col("valid_from"))
    return as_of_join(
        orders, versions.select("customer_id", "version", "cliente_sk", since.alias("since")),
        key="customer_id", left_time="order_purchase_timestamp", right_time="since", right_order="version",
    ).drop("version")


def gold_history_load(store: TableStore, records: DataFrame, feed: DataFrame, at: AtType = None) -> DataFrame:
    """Load order records into the star with customer history, which comes from the feed.

    Both tables are replaced in one commit. If an order id repeats or is NULL,
    or an order has no customer, nothing is written and no rows return.
    Returns one row per order with its customer version, read from the stored star.
    """
    bronze = materialize(bronze_orders(records, at))
    orders = silver.silver_orders(bronze).select(
        "order_id", "customer_id", "product_id", "order_status", "order_purchase_timestamp",
        money("price").alias("price"), money("freight_value").alias("freight_value"), load_time(at).alias("ingestion_timestamp"),
    )
    if not key_is_valid(orders, "order_id"):
        return store.spark.createDataFrame([], RESULT_SCHEMA)
    versions = materialize(customer_versions(customer_history_scd2(bronze_orders(feed, at)), silver.silver_customers(bronze)))
    facts = materialize(versioned_orders(orders, versions).drop("customer_id"))
    if not facts.filter(F.col("cliente_sk").isNull()).isEmpty():
        return store.spark.createDataFrame([], RESULT_SCHEMA)
    store.overwrite_all({VERSIONS_TABLE: versions, FACT_TABLE: facts}, note="load with customer history")
    return (
        store.read(*FACT_TABLE)
        .join(store.read(*VERSIONS_TABLE), "cliente_sk")
        .select("order_id", "cliente_sk", "customer_id", "version", *CUSTOMER_ATTRS, "price")
    )


# Reference SQL (DuckDB), compared with the DataFrame code in tests: an interval lookup for each order.
GOLD_HISTORY_LOAD_SQL = with_base(f"""
WITH history AS ({CUSTOMER_HISTORY_SCD2_SQL}),
archived AS (
  SELECT order_id, customer_id, customer_city, customer_state, customer_zip_code_prefix,
         {sql_timestamp('order_purchase_timestamp')} AS bought, {sql_money('price')} AS price
  FROM order_archive WHERE {KEPT}
), versions AS (
  SELECT customer_id, version, customer_city, customer_state, customer_zip_code_prefix, valid_from, valid_to FROM history
  UNION ALL
  SELECT customer_id, 1, customer_city, customer_state, customer_zip_code_prefix, NULL, NULL FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_city NULLS LAST, customer_state NULLS LAST,
                                                                   customer_zip_code_prefix NULLS LAST) AS rn
    FROM archived WHERE customer_id NOT IN (SELECT customer_id FROM history)) WHERE rn = 1
), keyed AS (SELECT row_number() OVER (ORDER BY customer_id, version) AS cliente_sk, * FROM versions
), valid AS (
  SELECT a.order_id, k.version FROM archived a JOIN keyed k
  ON a.customer_id = k.customer_id AND k.valid_from <= a.bought AND (k.valid_to IS NULL OR a.bought < k.valid_to)
)
SELECT a.order_id, k.cliente_sk, a.customer_id, k.version, k.customer_city, k.customer_state, k.customer_zip_code_prefix, a.price
FROM archived a LEFT JOIN valid v ON a.order_id = v.order_id
JOIN keyed k ON a.customer_id = k.customer_id AND k.version = coalesce(v.version, 1)
WHERE (SELECT count(*) = count(DISTINCT order_id) FROM archived)
""")
