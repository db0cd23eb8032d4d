"""Data-quality audits: what the filters drop, what cleaning replaces, and
which keys would make a gold load fail.

Every audit is one or two aggregation passes; violating keys are reported
rather than hidden by deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions import is_kept_status
from ordermart.operators.rows import preview
from ordermart.plans.silver import ORDER_COLUMNS, kept_rows
from ordermart.plans.sql_parts import nan_safe, with_base

PLACEHOLDERS = ["nan", "nat", "null", "n/a"]


def status_filter_audit(feed: DataFrame) -> DataFrame:
    """Rows per distinct status value (NULL included) and whether the filter keeps them."""
    return feed.groupBy(F.col("order_status").alias("status")).agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "kept", F.coalesce(is_kept_status("status"), F.lit(False))
    )


def _text_class(c: str):
    s = F.col(c)
    return (
        F.when(s.isNull(), F.lit("null"))
        .when(F.trim(s) == "", F.lit("blank"))
        .when(F.lower(F.trim(s)) == "nan", F.lit("nan"))
        .otherwise(F.lit("kept"))
    )


def review_text_cleaning_audit(feed: DataFrame) -> DataFrame:
    """Per review text column and raw value class, rows of kept orders and whether cleaning replaces them."""
    cols = ["review_comment_title", "review_comment_message"]
    classes = kept_rows(feed).select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), _text_class(c).alias("value_class")) for c in cols])).alias("x")
    )
    return (
        classes.groupBy("x.column", "x.value_class")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("replaced", F.col("value_class") != "kept")
    )


def column_quality_profile(feed: DataFrame) -> DataFrame:
    """Per feed column: rows, NULLs, NaNs, blanks, placeholders and distinct values.

    The counts come from one aggregation over all columns. Distinct values are
    counted per column in separate branches so each branch reads only its
    own column and pre-aggregates map-side, instead of expanding every row
    once per column.
    """
    fields = feed.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"{f.name}__nulls"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"{f.name}__nans"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{f.name}__nans"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(F.trim(c) == "", 1)).alias(f"{f.name}__blanks"))
            aggs.append(F.count(F.when(F.lower(F.trim(c)).isin(*PLACEHOLDERS), 1)).alias(f"{f.name}__ph"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{f.name}__blanks"))
            aggs.append(F.lit(0).cast("bigint").alias(f"{f.name}__ph"))
    wide = feed.agg(*aggs)
    counts = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column"),
                        F.col("__rows").alias("rows"),
                        F.col(f"{f.name}__nulls").alias("nulls"),
                        F.col(f"{f.name}__nans").alias("nans"),
                        F.col(f"{f.name}__blanks").alias("blanks"),
                        F.col(f"{f.name}__ph").alias("placeholders"),
                    )
                    for f in fields
                ]
            )
        ).alias("x")
    ).select("x.*")
    distinct = None
    for f in fields:
        part = (
            feed.select(F.col(f.name).alias("v"))
            .filter(F.col("v").isNotNull())
            .distinct()
            .agg(F.count(F.lit(1)).alias("distinct_values"))
            .select(F.lit(f.name).alias("column"), "distinct_values")
        )
        distinct = part if distinct is None else distinct.unionByName(part)
    # Both sides have one row per feed column: a small, bounded join.
    return counts.join(F.broadcast(distinct), "column")


def customer_attribute_conflicts(customers: DataFrame) -> DataFrame:
    """Customers with more than one silver row, with their distinct cities."""
    return (
        customers.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.array_sort(F.collect_set("customer_city")).alias("cities"))
        .filter(F.col("versions") > 1)
    )


def product_attribute_conflicts(products: DataFrame) -> DataFrame:
    """Products with more than one silver row, with their distinct photo counts."""
    return (
        products.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.array_sort(F.collect_set("photos_qty")).alias("photo_counts"))
        .filter(F.col("versions") > 1)
    )


def order_grain_violations(orders: DataFrame) -> DataFrame:
    """Orders with two or more silver rows: products, exact repeats and statuses."""
    distinct_rows = (
        orders.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("n")).groupBy("order_id").agg(
            F.count(F.lit(1)).alias("distinct_rows")
        )
    )
    per_order = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("product_id").alias("distinct_products"),
        F.array_sort(F.collect_set("order_status")).alias("statuses"),
    )
    return (
        per_order.filter(F.col("rows") >= 2)
        .join(distinct_rows, per_order["order_id"].eqNullSafe(distinct_rows["order_id"]))
        .select(
            per_order["order_id"],
            "rows",
            "distinct_products",
            (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
            "statuses",
        )
    )


def preview_orders(bronze: DataFrame, n: int = 5) -> DataFrame:
    """The first rows of bronze by (order id, product id, batch), NULLs last."""
    order = [F.col("order_id").asc_nulls_last(), F.col("product_id").asc_nulls_last(), F.col("batch_id").asc_nulls_last()]
    return preview(bronze, n, order).select(
        "order_id", "product_id", "order_status", "order_purchase_timestamp", "price", "batch_id"
    )


def fact_key_lookup_misses(orders: DataFrame, customers_prev: DataFrame, products_prev: DataFrame) -> DataFrame:
    """Silver order rows whose customer or product is not in the earlier dimensions."""
    parts = []
    for side, key, dim in [("customer", "customer_id", customers_prev), ("product", "product_id", products_prev)]:
        keys = dim.select(F.col(key).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
        miss = orders.select("order_id", F.col(key).alias("__fk")).join(keys, F.col("__fk") == F.col("__k"), "left_anti")
        parts.append(
            miss.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows")).select(
                "order_id", F.lit(side).alias("missing"), "rows"
            )
        )
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB) of the audits, compared with the DataFrame code in tests.
STATUS_FILTER_AUDIT_SQL = """
SELECT order_status AS status, count(*) AS rows, coalesce(order_status IS NOT NULL AND order_status <> 'unavailable', false) AS kept
FROM order_feed GROUP BY order_status
"""

REVIEW_TEXT_CLEANING_AUDIT_SQL = """
WITH k AS (SELECT * FROM order_feed WHERE order_status IS NOT NULL AND order_status <> 'unavailable'),
u AS (
  SELECT 'review_comment_title' AS "column", review_comment_title AS v FROM k
  UNION ALL SELECT 'review_comment_message', review_comment_message FROM k
),
c AS (SELECT "column", CASE WHEN v IS NULL THEN 'null' WHEN trim(v, ' ') = '' THEN 'blank'
                          WHEN lower(trim(v, ' ')) = 'nan' THEN 'nan' ELSE 'kept' END AS value_class FROM u)
SELECT "column", value_class, count(*) AS rows, value_class <> 'kept' AS replaced FROM c GROUP BY ALL
"""


def _quality_sql() -> str:
    from ordermart.schemas import ORDER_FEED_SCHEMA

    parts = []
    for f in ORDER_FEED_SCHEMA.fields:
        c = f.name
        is_double = isinstance(f.dataType, T.DoubleType)
        is_text = isinstance(f.dataType, T.StringType)
        nans = f"count(*) FILTER (WHERE isnan({c}))" if is_double else "0"
        blanks = f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if is_text else "0"
        ph = f"count(*) FILTER (WHERE lower(trim({c}, ' ')) IN ('nan', 'nat', 'null', 'n/a'))" if is_text else "0"
        parts.append(
            f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"CAST({nans} AS BIGINT) AS nans, CAST({blanks} AS BIGINT) AS blanks, CAST({ph} AS BIGINT) AS placeholders, "
            f"count(DISTINCT {c}) AS distinct_values FROM order_feed"
        )
    return nan_safe("\nUNION ALL\n".join(parts))


COLUMN_QUALITY_PROFILE_SQL = _quality_sql()

CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = with_base("""
WITH s AS (SELECT DISTINCT customer_id, customer_city, customer_state, customer_zip_code_prefix FROM kept)
SELECT customer_id, count(*) AS versions,
       coalesce(list_sort(list_distinct(list(customer_city) FILTER (WHERE customer_city IS NOT NULL))), []) AS cities
FROM s GROUP BY customer_id HAVING count(*) > 1
""")

PRODUCT_ATTRIBUTE_CONFLICTS_SQL = with_base("""
WITH s AS (SELECT DISTINCT product_id, product_category_name, product_photos_qty, product_weight_g,
                  product_length_cm, product_height_cm, product_width_cm FROM kept)
SELECT product_id, count(*) AS versions,
       coalesce(list_sort(list_distinct(list(product_photos_qty) FILTER (WHERE product_photos_qty IS NOT NULL))), []) AS photo_counts
FROM s GROUP BY product_id HAVING count(*) > 1
""")

ORDER_GRAIN_VIOLATIONS_SQL = with_base(f"""
WITH o AS (SELECT {", ".join(ORDER_COLUMNS)} FROM kept),
d AS (SELECT order_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM o) GROUP BY order_id)
SELECT o.order_id, count(*) AS rows, count(DISTINCT o.product_id) AS distinct_products,
       count(*) - any_value(d.distinct_rows) AS exact_repeats,
       coalesce(list_sort(list_distinct(list(o.order_status) FILTER (WHERE o.order_status IS NOT NULL))), []) AS statuses
FROM o JOIN d ON o.order_id IS NOT DISTINCT FROM d.order_id
GROUP BY o.order_id HAVING count(*) >= 2
""")

PREVIEW_ORDERS_SQL = with_base("""
SELECT order_id, product_id, order_status, order_purchase_timestamp, price, batch_id FROM bronze
ORDER BY order_id NULLS LAST, product_id NULLS LAST, batch_id NULLS LAST LIMIT 5
""")

FACT_KEY_LOOKUP_MISSES_SQL = with_base("""
SELECT order_id, 'customer' AS missing, count(*) AS rows FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM dim_customer_prev d WHERE d.customer_id = k.customer_id) GROUP BY order_id
UNION ALL
SELECT order_id, 'product' AS missing, count(*) AS rows FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM dim_product_prev d WHERE d.product_id = k.product_id) GROUP BY order_id
""")
