"""Gold: the star schema, loaded only when every key check passes.

Three dimensions (customer, product, review) and the order fact. Surrogate
keys are the rank of the natural key in code-point order, dense from 1 and
independent of partitioning, so a rerun on the same silver gives identical
tables. A dimension with a NULL or repeated natural key is refused, and the
fact is refused when any dimension is, when an order id is NULL or repeated,
or when a surrogate-key lookup misses.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions import money
from ordermart.operators.keys import assign_surrogate_keys, lookup_keys
from ordermart.plans.common import load_time
from ordermart.plans.sql_parts import sql_money, with_base
from ordermart.schemas import GOLD_DECIMAL

TS = T.TimestampNTZType()

DIM_CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("cliente_sk", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("customer_zip_code_prefix", T.IntegerType()),
        T.StructField("ingestion_timestamp", TS),
    ]
)
DIM_PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("produto_sk", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category_name", T.StringType()),
        T.StructField("photos_qty", T.IntegerType()),
        T.StructField("weight_g", GOLD_DECIMAL),
        T.StructField("length_cm", GOLD_DECIMAL),
        T.StructField("height_cm", GOLD_DECIMAL),
        T.StructField("width_cm", GOLD_DECIMAL),
        T.StructField("ingestion_timestamp", TS),
    ]
)
DIM_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("revisao_sk", T.LongType()),
        T.StructField("order_id_nk", T.StringType()),
        T.StructField("review_score", GOLD_DECIMAL),
        T.StructField("review_comment_title", T.StringType()),
        T.StructField("review_comment_message", T.StringType()),
        T.StructField("review_creation_date", T.DateType()),
        T.StructField("review_answer_timestamp", TS),
        T.StructField("ingestion_timestamp", TS),
    ]
)
FACT_SCHEMA = T.StructType(
    [
        T.StructField("fato_pedido_sk", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("cliente_sk", T.LongType()),
        T.StructField("produto_sk", T.LongType()),
        T.StructField("revisao_sk", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", TS),
        T.StructField("order_approved_at", TS),
        T.StructField("order_delivered_carrier_date", TS),
        T.StructField("order_delivered_customer_date", TS),
        T.StructField("order_estimated_delivery_date", TS),
        T.StructField("price", GOLD_DECIMAL),
        T.StructField("freight_value", GOLD_DECIMAL),
        T.StructField("ingestion_timestamp", TS),
    ]
)

GOLD_TABLES = ["dim_cliente", "dim_produto", "dim_revisao", "fato_pedidos"]
NATURAL_KEYS = {"tb_cliente": "customer_id", "tb_produto": "product_id", "tb_revisao": "order_id", "tb_pedidos": "order_id"}

VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("key_value", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)

AtType = str | _dt.datetime | None


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def key_is_valid(df: DataFrame, key: str) -> bool:
    """True when ``key`` is never NULL and never repeated.

    Equal keys have equal hashes, which are shuffled in a quarter of the space.
    So the keys themselves are only compared when a hash is repeated.
    """
    def repeated(value: Column) -> bool:
        return not df.groupBy(value.alias("k")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").isEmpty()

    if not df.filter(F.col(key).isNull()).isEmpty():
        return False
    return not (repeated(F.xxhash64(key)) and repeated(F.col(key)))


# Unkeyed projections (keys are added once the checks pass) ------------------

def customer_rows(customers: DataFrame, at: AtType) -> DataFrame:
    return customers.select(
        "customer_id", "customer_city", "customer_state", "customer_zip_code_prefix",
        load_time(at).alias("ingestion_timestamp"),
    )


def product_rows(products: DataFrame, at: AtType) -> DataFrame:
    return products.select(
        "product_id",
        "product_category_name",
        "photos_qty",
        *[money(c).alias(c) for c in ["weight_g", "length_cm", "height_cm", "width_cm"]],
        load_time(at).alias("ingestion_timestamp"),
    )


def review_rows(reviews: DataFrame, at: AtType) -> DataFrame:
    return reviews.select(
        F.col("order_id").alias("order_id_nk"),
        money("review_score").alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
        load_time(at).alias("ingestion_timestamp"),
    )


def _keyed(df: DataFrame, sk: str, nk: str, schema: T.StructType) -> DataFrame:
    return assign_surrogate_keys(df, sk, nk).select(*schema.fieldNames())


def dim_customer(customers: DataFrame, at: AtType = None, checked: bool = False) -> DataFrame:
    """Customer dimension, or no rows when ``customer_id`` is NULL or repeated."""
    if not checked and not key_is_valid(customers, "customer_id"):
        return empty(customers.sparkSession, DIM_CUSTOMER_SCHEMA)
    return _keyed(customer_rows(customers, at), "cliente_sk", "customer_id", DIM_CUSTOMER_SCHEMA)


def dim_product(products: DataFrame, at: AtType = None, checked: bool = False) -> DataFrame:
    """Product dimension with measures as decimal(18,2), or no rows on a key violation."""
    if not checked and not key_is_valid(products, "product_id"):
        return empty(products.sparkSession, DIM_PRODUCT_SCHEMA)
    return _keyed(product_rows(products, at), "produto_sk", "product_id", DIM_PRODUCT_SCHEMA)


def dim_review(reviews: DataFrame, at: AtType = None, checked: bool = False) -> DataFrame:
    """Review dimension keyed by order id, or no rows unless each order has one review."""
    if not checked and not key_is_valid(reviews, "order_id"):
        return empty(reviews.sparkSession, DIM_REVIEW_SCHEMA)
    return _keyed(review_rows(reviews, at), "revisao_sk", "order_id_nk", DIM_REVIEW_SCHEMA)


def fact_lookups(orders: DataFrame, customers: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    return lookup_keys(
        orders,
        [
            (customers, "customer_id", "customer_id", "cliente_sk"),
            (products, "product_id", "product_id", "produto_sk"),
            (reviews, "order_id", "order_id_nk", "revisao_sk"),
        ],
    )


def fact_rows(looked_up: DataFrame, at: AtType) -> DataFrame:
    return looked_up.select(
        "order_id", "cliente_sk", "produto_sk", "revisao_sk", "order_status",
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
        money("price").alias("price"), money("freight_value").alias("freight_value"),
        load_time(at).alias("ingestion_timestamp"),
    )


def fact_orders(
    orders: DataFrame,
    customers_dim: DataFrame,
    products_dim: DataFrame,
    reviews_dim: DataFrame,
    at: AtType = None,
    dims_ok: bool = True,
    checked: bool = False,
) -> DataFrame:
    """Order fact with the three surrogate keys, or no rows when any check fails."""
    spark = orders.sparkSession
    if not dims_ok:
        return empty(spark, FACT_SCHEMA)
    looked = fact_lookups(orders, customers_dim, products_dim, reviews_dim)
    if not checked:
        if not key_is_valid(orders, "order_id"):
            return empty(spark, FACT_SCHEMA)
        misses = looked.filter(
            F.col("cliente_sk").isNull() | F.col("produto_sk").isNull() | F.col("revisao_sk").isNull()
        )
        if misses.limit(1).count() > 0:
            return empty(spark, FACT_SCHEMA)
    return _keyed(fact_rows(looked, at), "fato_pedido_sk", "order_id", FACT_SCHEMA)


# Validation ------------------------------------------------------------------

def _key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    per_key = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("rows"))
    nulls = per_key.filter(F.col("k").isNull()).select(
        F.lit(table).alias("table_name"), F.lit("not_null").alias("check"), F.lit(key).alias("column"),
        F.lit(None).cast("string").alias("key_value"), "rows",
    )
    repeats = per_key.filter(F.col("k").isNotNull() & (F.col("rows") > 1)).select(
        F.lit(table).alias("table_name"), F.lit("unique").alias("check"), F.lit(key).alias("column"),
        F.col("k").alias("key_value"), "rows",
    )
    return nulls.unionByName(repeats)


def gold_load_validation(silver: dict[str, DataFrame]) -> DataFrame:
    """Every key violation that would reject the gold load; empty means go.

    Lookups use the distinct natural keys of each dimension (built without
    the uniqueness gate), so a repeated dimension key cannot inflate the
    fact's counts.
    """
    customers = silver["tb_cliente"]
    products = silver["tb_produto"]
    reviews = silver["tb_revisao"]
    orders = silver["tb_pedidos"]
    parts = [
        _key_violations(customers, "dim_cliente", "customer_id"),
        _key_violations(products, "dim_produto", "product_id"),
        _key_violations(reviews.withColumnRenamed("order_id", "order_id_nk"), "dim_revisao", "order_id_nk"),
        _key_violations(orders, "fato_pedidos", "order_id"),
    ]
    lookups = [
        (customers, "customer_id", "cliente_sk"),
        (products, "product_id", "produto_sk"),
        (reviews, "order_id", "revisao_sk"),
    ]
    for dim, nk, sk in lookups:
        keys = dim.select(F.col(nk).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
        missing = orders.select("order_id", F.col(nk).alias("__fk") if nk != "order_id" else F.col("order_id").alias("__fk"))
        missing = missing.join(keys, F.col("__fk") == F.col("__k"), "left_anti")
        parts.append(
            missing.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit("fato_pedidos").alias("table_name"), F.lit("missing_key").alias("check"),
                F.lit(sk).alias("column"), F.col("order_id").alias("key_value"), "rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class GoldBuild:
    """The four gold tables of one run, plus whether the load may proceed."""

    tables: dict[str, DataFrame]
    ok: bool


def build_gold(silver: dict[str, DataFrame], at: AtType = None) -> GoldBuild:
    """Check all keys, then build the four tables; on any violation build none.

    A violation here is one that ``gold_load_validation`` lists. Missing keys show
    as NULL surrogate keys in the fact, which is looked up once for the check and the load.
    """
    spark = silver["tb_pedidos"].sparkSession
    refused = GoldBuild(
        {
            "dim_cliente": empty(spark, DIM_CUSTOMER_SCHEMA),
            "dim_produto": empty(spark, DIM_PRODUCT_SCHEMA),
            "dim_revisao": empty(spark, DIM_REVIEW_SCHEMA),
            "fato_pedidos": empty(spark, FACT_SCHEMA),
        },
        False,
    )
    if not all(key_is_valid(silver[table], key) for table, key in NATURAL_KEYS.items()):
        return refused
    customers = dim_customer(silver["tb_cliente"], at, checked=True)
    products = dim_product(silver["tb_produto"], at, checked=True)
    reviews = dim_review(silver["tb_revisao"], at, checked=True)
    fact = fact_orders(silver["tb_pedidos"], customers, products, reviews, at, checked=True)
    if not fact.filter("cliente_sk IS NULL OR produto_sk IS NULL OR revisao_sk IS NULL").isEmpty():
        return refused
    return GoldBuild(
        {"dim_cliente": customers, "dim_produto": products, "dim_revisao": reviews, "fato_pedidos": fact}, True
    )


# Reference SQL (DuckDB), compared with the DataFrame code in tests.
_SILVER_CTES = """
sc AS (SELECT DISTINCT customer_id, customer_city, customer_state, customer_zip_code_prefix FROM kept),
sp AS (SELECT DISTINCT product_id, product_category_name, product_photos_qty AS photos_qty, product_weight_g AS weight_g,
              product_length_cm AS length_cm, product_height_cm AS height_cm, product_width_cm AS width_cm FROM kept),
sr AS (SELECT DISTINCT order_id, review_score,
              CASE WHEN review_comment_title IS NULL OR lower(trim(review_comment_title, ' ')) IN ('', 'nan') THEN 'Não informado' ELSE review_comment_title END AS review_comment_title,
              CASE WHEN review_comment_message IS NULL OR lower(trim(review_comment_message, ' ')) IN ('', 'nan') THEN 'Não informado' ELSE review_comment_message END AS review_comment_message,
              review_creation_date, review_answer_timestamp FROM kept),
so AS (SELECT * FROM kept)"""


def _violations_sql(table: str, src: str, key: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'not_null' AS \"check\", '{column}' AS \"column\", CAST(NULL AS VARCHAR) AS key_value, "
        f"count(*) AS rows FROM {src} WHERE {key} IS NULL HAVING count(*) > 0\n"
        f"UNION ALL SELECT '{table}', 'unique', '{column}', {key}, count(*) FROM {src} WHERE {key} IS NOT NULL "
        f"GROUP BY {key} HAVING count(*) > 1"
    )


def _missing_sql(dim: str, fk: str, nk: str, sk: str) -> str:
    return (
        f"SELECT 'fato_pedidos', 'missing_key', '{sk}', order_id, count(*) FROM so "
        f"WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{nk} = so.{fk}) GROUP BY order_id"
    )


_VIOLATIONS = "\nUNION ALL\n".join(
    [
        _violations_sql("dim_cliente", "sc", "customer_id", "customer_id"),
        _violations_sql("dim_produto", "sp", "product_id", "product_id"),
        _violations_sql("dim_revisao", "sr", "order_id", "order_id_nk"),
        _violations_sql("fato_pedidos", "so", "order_id", "order_id"),
        _missing_sql("sc", "customer_id", "customer_id", "cliente_sk"),
        _missing_sql("sp", "product_id", "product_id", "produto_sk"),
        _missing_sql("sr", "order_id", "order_id", "revisao_sk"),
    ]
)

GOLD_LOAD_VALIDATION_SQL = with_base(f"WITH {_SILVER_CTES.strip()}\n{_VIOLATIONS}")


def _gate(src: str, key: str) -> str:
    return f"(SELECT count(*) FROM (SELECT {key} FROM {src} GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL)) = 0"


DIM_CUSTOMER_SQL = with_base(f"""
WITH {_SILVER_CTES.strip()}
SELECT row_number() OVER (ORDER BY customer_id) AS cliente_sk, customer_id, customer_city, customer_state,
       customer_zip_code_prefix, TIMESTAMP '2025-01-01 00:00:00' AS ingestion_timestamp
FROM sc WHERE {_gate('sc', 'customer_id')}
""")

DIM_PRODUCT_SQL = with_base(f"""
WITH {_SILVER_CTES.strip()}
SELECT row_number() OVER (ORDER BY product_id) AS produto_sk, product_id, product_category_name, photos_qty,
       {sql_money('weight_g')} AS weight_g, {sql_money('length_cm')} AS length_cm, {sql_money('height_cm')} AS height_cm,
       {sql_money('width_cm')} AS width_cm, TIMESTAMP '2025-01-01 00:00:00' AS ingestion_timestamp
FROM sp WHERE {_gate('sp', 'product_id')}
""")

DIM_REVIEW_SQL = with_base(f"""
WITH {_SILVER_CTES.strip()}
SELECT row_number() OVER (ORDER BY order_id) AS revisao_sk, order_id AS order_id_nk, {sql_money('review_score')} AS review_score,
       review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp,
       TIMESTAMP '2025-01-01 00:00:00' AS ingestion_timestamp
FROM sr WHERE {_gate('sr', 'order_id')}
""")

FACT_ORDERS_SQL = with_base(f"""
WITH {_SILVER_CTES.strip()},
v AS ({_VIOLATIONS}),
dc AS (SELECT row_number() OVER (ORDER BY customer_id) AS cliente_sk, customer_id FROM sc),
dp AS (SELECT row_number() OVER (ORDER BY product_id) AS produto_sk, product_id FROM sp),
dr AS (SELECT row_number() OVER (ORDER BY order_id) AS revisao_sk, order_id FROM sr)
SELECT row_number() OVER (ORDER BY so.order_id) AS fato_pedido_sk, so.order_id, dc.cliente_sk, dp.produto_sk, dr.revisao_sk,
       order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date, {sql_money('price')} AS price,
       {sql_money('freight_value')} AS freight_value, TIMESTAMP '2025-01-01 00:00:00' AS ingestion_timestamp
FROM so LEFT JOIN dc ON so.customer_id = dc.customer_id LEFT JOIN dp ON so.product_id = dp.product_id
     LEFT JOIN dr ON so.order_id = dr.order_id
WHERE (SELECT count(*) FROM v) = 0
""")
