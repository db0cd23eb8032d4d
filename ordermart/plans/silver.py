"""Silver: the bronze rows that pass the status filter, split into entities.

Customers, products and reviews are distinct projections (whole-row
distinct, so conflicting attributes surface as two rows for one key); orders
are projected without deduplication, so the fact's one-row-per-order rule is
checked rather than silently enforced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import fill_missing_text, is_kept_status
from ordermart.operators.rows import extract_entity
from ordermart.plans.sql_parts import with_base

CUSTOMER_COLUMNS = ["customer_id", "customer_city", "customer_state", "customer_zip_code_prefix"]
PRODUCT_MAPPING = {
    "product_id": "product_id",
    "product_category_name": "product_category_name",
    "photos_qty": "product_photos_qty",
    "weight_g": "product_weight_g",
    "length_cm": "product_length_cm",
    "height_cm": "product_height_cm",
    "width_cm": "product_width_cm",
}
REVIEW_COLUMNS = [
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
]
ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "price",
    "freight_value",
    "ingestion_timestamp",
]

SILVER_TABLES = {
    "tb_cliente": "customers",
    "tb_produto": "products",
    "tb_revisao": "reviews",
    "tb_pedidos": "orders",
}


def kept_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose status is neither NULL nor exactly 'unavailable'."""
    return bronze.filter(is_kept_status("order_status"))


def silver_customers(bronze: DataFrame) -> DataFrame:
    return extract_entity(kept_rows(bronze), {c: c for c in CUSTOMER_COLUMNS})


def silver_products(bronze: DataFrame) -> DataFrame:
    return extract_entity(kept_rows(bronze), PRODUCT_MAPPING)


def silver_reviews(bronze: DataFrame) -> DataFrame:
    """Reviews with missing texts replaced, cleaned before the distinct."""
    mapping = {c: c for c in REVIEW_COLUMNS}
    mapping["review_comment_title"] = fill_missing_text("review_comment_title")
    mapping["review_comment_message"] = fill_missing_text("review_comment_message")
    return extract_entity(kept_rows(bronze), mapping)


def silver_orders(bronze: DataFrame) -> DataFrame:
    return kept_rows(bronze).select(*ORDER_COLUMNS)


def silver_tables(bronze: DataFrame) -> dict[str, DataFrame]:
    """The four silver tables by their stored names."""
    return {
        "tb_cliente": silver_customers(bronze),
        "tb_produto": silver_products(bronze),
        "tb_revisao": silver_reviews(bronze),
        "tb_pedidos": silver_orders(bronze),
    }



# Reference SQL (DuckDB) of the silver tables, compared with the DataFrame code in tests.
_MISSING = "'Não informado'"


def _sql_fill(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR lower(trim({c}, ' ')) IN ('', 'nan') THEN {_MISSING} ELSE {c} END"


SILVER_CUSTOMERS_SQL = with_base(
    "SELECT DISTINCT customer_id, customer_city, customer_state, customer_zip_code_prefix FROM kept"
)
SILVER_PRODUCTS_SQL = with_base(
    "SELECT DISTINCT product_id, product_category_name, product_photos_qty AS photos_qty, product_weight_g AS weight_g, "
    "product_length_cm AS length_cm, product_height_cm AS height_cm, product_width_cm AS width_cm FROM kept"
)
SILVER_REVIEWS_SQL = with_base(
    f"SELECT DISTINCT order_id, review_score, {_sql_fill('review_comment_title')} AS review_comment_title, "
    f"{_sql_fill('review_comment_message')} AS review_comment_message, review_creation_date, review_answer_timestamp FROM kept"
)
SILVER_ORDERS_SQL = with_base("SELECT " + ", ".join(ORDER_COLUMNS) + " FROM kept")
BRONZE_ORDERS_SQL = with_base("SELECT * FROM bronze")
CURRENT_ORDER_ITEMS_SQL = with_base("SELECT * FROM items")
REVIEW_ANSWER_LATENCY_BY_MONTH_SQL = with_base(f"""
WITH r AS (SELECT DISTINCT order_id, review_score, {_sql_fill('review_comment_title')} AS t,
                  {_sql_fill('review_comment_message')} AS m, review_creation_date, review_answer_timestamp FROM kept),
h AS (SELECT review_creation_date AS d,
             epoch(review_answer_timestamp - CAST(review_creation_date AS TIMESTAMP)) / 3600.0 AS h
      FROM r WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL)
SELECT strftime(d, '%Y-%m') AS ANO_MES, count(*) AS reviews, avg(h) AS avg_latency_hours, max(h) AS max_latency_hours,
       count(*) FILTER (WHERE h < 0) AS negative
FROM h GROUP BY 1
""")

ROW_COUNTS_SQL = with_base("""
SELECT 'order_feed' AS table_name, count(*) AS rows FROM order_feed
UNION ALL SELECT 'orders_raw', count(*) FROM bronze
UNION ALL SELECT 'bronze_kept', count(*) FROM kept
UNION ALL SELECT 'tb_cliente', count(*) FROM (SELECT DISTINCT customer_id, customer_city, customer_state, customer_zip_code_prefix FROM kept)
UNION ALL SELECT 'tb_produto', count(*) FROM (SELECT DISTINCT product_id, product_category_name, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm FROM kept)
UNION ALL SELECT 'tb_revisao', count(*) FROM (SELECT DISTINCT order_id, review_score,
       CASE WHEN review_comment_title IS NULL OR lower(trim(review_comment_title, ' ')) IN ('', 'nan') THEN 'Não informado' ELSE review_comment_title END,
       CASE WHEN review_comment_message IS NULL OR lower(trim(review_comment_message, ' ')) IN ('', 'nan') THEN 'Não informado' ELSE review_comment_message END,
       review_creation_date, review_answer_timestamp FROM kept)
UNION ALL SELECT 'tb_pedidos', count(*) FROM kept
""")
