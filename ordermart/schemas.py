"""Declared schemas of the order warehouse.

The feed schema is fixed: records are bound to it by name and nothing is
inferred from values.
"""

from pyspark.sql import types as T

# The 25 fields of an order record, in API order, with their feed types.
FEED_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("review_score", T.DoubleType()),
    ("product_category_name", T.StringType()),
    ("order_status", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_state", T.StringType()),
    ("order_purchase_timestamp", T.StringType()),
    ("order_approved_at", T.StringType()),
    ("order_delivered_carrier_date", T.StringType()),
    ("order_delivered_customer_date", T.StringType()),
    ("order_estimated_delivery_date", T.StringType()),
    ("price", T.DoubleType()),
    ("freight_value", T.DoubleType()),
    ("review_comment_title", T.StringType()),
    ("review_comment_message", T.StringType()),
    ("review_creation_date", T.StringType()),
    ("review_answer_timestamp", T.StringType()),
    ("product_photos_qty", T.DoubleType()),
    ("product_weight_g", T.DoubleType()),
    ("product_length_cm", T.DoubleType()),
    ("product_height_cm", T.DoubleType()),
    ("product_width_cm", T.DoubleType()),
    ("customer_zip_code_prefix", T.IntegerType()),
]
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_FIELDS])

# The bulk export adds two landing columns to the 25 fields.
LANDING_FIELDS = [("batch_id", T.LongType()), ("landed_at", T.TimestampNTZType())]
ORDER_FEED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in FEED_FIELDS + LANDING_FIELDS]
)

# The archive of settled orders adds the id of each record.
ORDER_ARCHIVE_SCHEMA = T.StructType([T.StructField("archive_id", T.LongType(), True), *RECORD_SCHEMA.fields])

# Feed strings that bronze parses into wall-clock timestamps.
TIMESTAMP_COLUMNS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "review_answer_timestamp",
]
DATE_COLUMNS = ["review_creation_date"]
INT_COLUMNS = ["product_photos_qty"]

# Money and measure columns that gold stores as fixed-point decimals.
GOLD_DECIMAL = T.DecimalType(18, 2)

API_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

DIM_CUSTOMER_PREV_SCHEMA = T.StructType(
    [
        T.StructField("cliente_sk", T.LongType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("customer_city", T.StringType(), True),
        T.StructField("customer_state", T.StringType(), True),
        T.StructField("customer_zip_code_prefix", T.IntegerType(), True),
        T.StructField("ingestion_timestamp", T.TimestampNTZType(), True),
    ]
)

DIM_PRODUCT_PREV_SCHEMA = T.StructType(
    [
        T.StructField("produto_sk", T.LongType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("product_category_name", T.StringType(), True),
        T.StructField("photos_qty", T.IntegerType(), True),
        T.StructField("weight_g", GOLD_DECIMAL, True),
        T.StructField("length_cm", GOLD_DECIMAL, True),
        T.StructField("height_cm", GOLD_DECIMAL, True),
        T.StructField("width_cm", GOLD_DECIMAL, True),
        T.StructField("ingestion_timestamp", T.TimestampNTZType(), True),
    ]
)
