"""Current order items: the base of the analytic queries.

Each order is represented by the rows of its latest extraction batch only
(an earlier snapshot of the same order is superseded), exact re-sent repeats
collapsed, and only orders passing the silver status filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import is_kept_status
from ordermart.operators.rows import latest_batch_rows

ITEM_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "order_status",
    "customer_state",
    "product_category_name",
    "order_purchase_timestamp",
    "order_estimated_delivery_date",
    "order_delivered_customer_date",
    "price",
    "freight_value",
    "review_score",
]


def current_item_rows(bronze: DataFrame) -> DataFrame:
    """Full bronze rows of the current items (all columns kept)."""
    return latest_batch_rows(bronze, "order_id", "batch_id").filter(is_kept_status("order_status"))


def narrowed(bronze: DataFrame, kept: list[str]) -> DataFrame:
    """The ``kept`` columns, and a digest that stands for all others, so that no review text travels to tell rows apart."""
    others = [(c, t) for c, t in bronze.dtypes if c not in kept]
    # Adding 0.0 turns -0.0 into the 0.0 that it equals.
    values = [(F.col(c) + F.lit(0.0) if t == "double" else F.col(c)).cast("string").alias(c) for c, t in others]
    return bronze.select(*kept, F.unhex(F.sha2(F.to_json(F.struct(*values)), 256)).alias("others"))


def current_order_items(bronze: DataFrame) -> DataFrame:
    """Item columns of the current rows; repeats are told apart by all columns."""
    return current_item_rows(narrowed(bronze, [*ITEM_COLUMNS, "batch_id"])).select(*ITEM_COLUMNS)
