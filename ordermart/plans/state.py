"""Current state, history and upserts of orders and dimensions.

* order state: each order's latest extraction batch replaces all earlier
  rows; merging the same batches again changes nothing;
* Type 1 upserts: the loaded dimension takes the latest attributes from the
  feed while every existing surrogate key stays as it was;
* Type 2 history: one version per run of equal customer attributes;
* incremental bronze: only batches not yet loaded are appended, all in one
  commit, so a restart neither skips nor repeats a batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import is_kept_status, money, money_sum
from ordermart.operators.keys import global_row_number
from ordermart.operators.lineage import materialize
from ordermart.operators.rows import latest_batch_rows
from ordermart.operators.sequences import next_run_value, run_starts
from ordermart.plans.bronze import bronze_orders
from ordermart.plans.common import load_time, month_label
from ordermart.plans.items import narrowed
from ordermart.plans.sql_parts import sql_money_sum, with_base
from ordermart.sources.store import TableStore

AtType = str | _dt.datetime | None
_LONG_MAX = 9_223_372_036_854_775_807


def micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp (no zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


# Order state ------------------------------------------------------------------

def order_state_summary(bronze: DataFrame) -> DataFrame:
    """Per order: latest batch, status, items, money, delivery, versions, first purchase."""
    latest = latest_batch_rows(bronze, "order_id", "batch_id")
    current = latest.groupBy("order_id").agg(
        F.max("batch_id").alias("batch_id"),
        F.max("order_status").alias("order_status"),
        F.count(F.lit(1)).alias("items"),
        money_sum("price").alias("total_price"),
        money_sum("freight_value").alias("total_freight"),
        F.max("order_delivered_customer_date").alias("delivered_at"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
    )
    versions = (
        bronze.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.countDistinct("batch_id").alias("versions"))
    )
    return current.join(versions, "order_id")


STATE_COLUMNS = ["order_id", "batch_id", "order_status", "items", "total_price", "total_freight", "delivered_at", "versions"]


def order_latest_state_merge(bronze: DataFrame) -> DataFrame:
    return order_state_summary(bronze).select(*STATE_COLUMNS)


STATE_SOURCE_COLUMNS = ["order_id", "batch_id", "order_status", "price", "freight_value", "order_delivered_customer_date"]
STATE_ROWS_TABLE = ("gold", "order_state_rows")
STATE_VERSIONS_TABLE = ("gold", "order_state_versions")
STATE_TABLE = ("gold", "order_state")


def merge_order_state(store: TableStore, incoming_bronze: DataFrame, note: str | None = None) -> DataFrame:
    """Merge bronze rows into the order state; re-applying a batch changes nothing.

    The store keeps the distinct bronze rows of each order's latest batch, with
    a digest for the columns that the state doesn't use, and the distinct
    (order, batch) pairs seen; the state is recomputed from them. Union plus distinct makes the merge idempotent and independent of
    arrival order. All three tables are dealt to buckets by order, and only the
    buckets of incoming orders are read, computed and written, in one commit.
    """
    incoming = narrowed(incoming_bronze.filter(F.col("order_id").isNotNull()), STATE_SOURCE_COLUMNS)
    held, seen, state = (store.buckets(*table, ["order_id"], incoming) for table in (STATE_ROWS_TABLE, STATE_VERSIONS_TABLE, STATE_TABLE))
    pairs = incoming.select("order_id", "batch_id")
    if held.rows is not None:
        # Stores of earlier releases hold whole bronze rows.
        rows = held.rows if "others" in held.rows.columns else narrowed(held.rows, STATE_SOURCE_COLUMNS)
        incoming = rows.unionByName(incoming)
        pairs = seen.rows.unionByName(pairs)
    latest = materialize(latest_batch_rows(incoming, "order_id", "batch_id"))
    pairs = pairs.distinct()
    current = _state_from_rows(latest, pairs)
    if state.rows is not None:  # the tables may be in different numbers of buckets
        current = state.rows.join(current, "order_id", "left_anti").unionByName(current)
    merges = {STATE_ROWS_TABLE: (held, latest), STATE_VERSIONS_TABLE: (seen, pairs), STATE_TABLE: (state, current)}
    store.write(merges=merges, note=note)
    return store.read(*STATE_TABLE)


def _state_from_rows(latest: DataFrame, pairs: DataFrame) -> DataFrame:
    current = latest.groupBy("order_id").agg(
        F.max("batch_id").alias("batch_id"),
        F.max("order_status").alias("order_status"),
        F.count(F.lit(1)).alias("items"),
        money_sum("price").alias("total_price"),
        money_sum("freight_value").alias("total_freight"),
        F.max("order_delivered_customer_date").alias("delivered_at"),
    )
    versions = pairs.groupBy("order_id").agg(F.count(F.lit(1)).alias("versions"))
    return current.join(versions, "order_id").select(*STATE_COLUMNS)


def order_status_mix_by_month(bronze: DataFrame) -> DataFrame:
    """Current orders per purchase month and normalised status (NULL shown as 'unknown')."""
    state = order_state_summary(bronze).filter(F.col("first_purchase").isNotNull())
    status = F.coalesce(F.lower(F.trim(F.col("order_status"))), F.lit("unknown"))
    return state.groupBy(month_label(F.col("first_purchase")).alias("ANO_MES"), status.alias("status")).agg(
        F.count(F.lit(1)).alias("orders")
    )


# Type 1 upserts ---------------------------------------------------------------

CUSTOMER_ATTRS = ["customer_city", "customer_state", "customer_zip_code_prefix"]
PRODUCT_ATTRS = ["product_category_name", "photos_qty", "weight_g", "length_cm", "height_cm", "width_cm"]


def _desc_nulls_last(c: Column) -> Column:
    return F.coalesce(-micros(c), F.lit(_LONG_MAX))


def _asc_nulls_last(cols: list[str]) -> list[Column]:
    """Struct fields that order ``cols`` ascending with NULLs after every value."""
    out = []
    for i, c in enumerate(cols):
        out += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return out


def latest_customer_attributes(bronze: DataFrame) -> DataFrame:
    """Per customer, the attributes of its latest kept row.

    Latest landing first, then latest purchase (NULL last), then the smallest
    attributes. ``min_by`` over a sort key aggregates partially, so a customer
    with a huge number of rows is reduced map-side.
    """
    rows = bronze.filter(is_kept_status("order_status") & F.col("customer_id").isNotNull())
    sort_key = F.struct(
        (-micros(F.col("landed_at"))).alias("a"),
        _desc_nulls_last(F.col("order_purchase_timestamp")).alias("b"),
        *_asc_nulls_last(CUSTOMER_ATTRS),
    )
    picked = rows.groupBy("customer_id").agg(F.min_by(F.struct(*CUSTOMER_ATTRS), sort_key).alias("x"))
    return picked.select("customer_id", *[F.col(f"x.{c}").alias(c) for c in CUSTOMER_ATTRS])


def latest_product_attributes(bronze: DataFrame) -> DataFrame:
    """Per product, the attributes of its latest kept row, measures as decimal(18,2)."""
    rows = bronze.filter(is_kept_status("order_status") & F.col("product_id").isNotNull())
    rows = rows.select(
        "product_id",
        "landed_at",
        "order_purchase_timestamp",
        "product_category_name",
        F.col("product_photos_qty").alias("photos_qty"),
        money("product_weight_g").alias("weight_g"),
        money("product_length_cm").alias("length_cm"),
        money("product_height_cm").alias("height_cm"),
        money("product_width_cm").alias("width_cm"),
    )
    # After the photo count, the remaining attributes break ties so the pick is deterministic.
    sort_key = F.struct(
        (-micros(F.col("landed_at"))).alias("a"),
        _desc_nulls_last(F.col("order_purchase_timestamp")).alias("b"),
        *_asc_nulls_last(["photos_qty", "product_category_name", "weight_g", "length_cm", "height_cm", "width_cm"]),
    )
    picked = rows.groupBy("product_id").agg(F.min_by(F.struct(*PRODUCT_ATTRS), sort_key).alias("x"))
    return picked.select("product_id", *[F.col(f"x.{c}").alias(c) for c in PRODUCT_ATTRS])


def upsert_dimension(
    current: DataFrame,
    incoming: DataFrame,
    nk: str,
    sk: str,
    attrs: list[str],
    at: AtType = None,
) -> DataFrame:
    """Type 1 merge: existing keys keep their SK; changed rows take the incoming values.

    New natural keys get ``max(current SK) + rank`` of the key among the new
    ones, numbered in parallel. Output has the dimension's columns plus
    ``action`` ('inserted', 'updated', 'unchanged').
    """
    cur = current.select(sk, nk, *attrs, "ingestion_timestamp")
    inc = incoming.select(nk, *[F.col(a).alias(f"__in_{a}") for a in attrs], F.lit(True).alias("__in"))
    both = cur.join(inc, nk, "full_outer")
    in_current = F.col(sk).isNotNull()
    in_incoming = F.col("__in").isNotNull()
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.col(f"__in_{a}"))
    updated = in_current & in_incoming & ~same
    existing = both.filter(in_current).select(
        sk,
        nk,
        *[F.when(updated, F.col(f"__in_{a}")).otherwise(F.col(a)).alias(a) for a in attrs],
        F.when(updated, load_time(at)).otherwise(F.col("ingestion_timestamp")).alias("ingestion_timestamp"),
        F.when(updated, F.lit("updated")).otherwise(F.lit("unchanged")).alias("action"),
    )
    max_sk = current.agg(F.max(sk)).first()[0] or 0
    fresh = both.filter(~in_current).select(nk, *[F.col(f"__in_{a}").alias(a) for a in attrs])
    fresh = global_row_number(fresh, [nk], name=sk, start=int(max_sk) + 1).select(
        sk, nk, *attrs, load_time(at).alias("ingestion_timestamp"), F.lit("inserted").alias("action")
    )
    return existing.unionByName(fresh)


def customer_dimension_upsert(current: DataFrame, bronze: DataFrame, at: AtType = None) -> DataFrame:
    return upsert_dimension(current, latest_customer_attributes(bronze), "customer_id", "cliente_sk", CUSTOMER_ATTRS, at)


def product_dimension_upsert(current: DataFrame, bronze: DataFrame, at: AtType = None) -> DataFrame:
    return upsert_dimension(current, latest_product_attributes(bronze), "product_id", "produto_sk", PRODUCT_ATTRS, at)


# Type 2 history ---------------------------------------------------------------

def customer_history_scd2(bronze: DataFrame) -> DataFrame:
    """One row per run of equal (city, state, zip) in each customer's feed history."""
    rows = bronze.filter(is_kept_status("order_status") & F.col("customer_id").isNotNull()).select(
        "customer_id", "landed_at", "order_purchase_timestamp", "order_id", *CUSTOMER_ATTRS
    )
    order = [
        F.col("landed_at").asc(),
        F.col("order_purchase_timestamp").asc_nulls_first(),
        F.col("order_id").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in CUSTOMER_ATTRS],
    ]
    starts = run_starts(rows, "customer_id", order, CUSTOMER_ATTRS)
    with_end = next_run_value(starts, "customer_id", "landed_at", "valid_to")
    return with_end.select(
        "customer_id",
        F.col("run").alias("version"),
        *CUSTOMER_ATTRS,
        F.col("landed_at").alias("valid_from"),
        "valid_to",
        (~F.col("__has_next")).alias("is_current"),
    )


# Incremental bronze -------------------------------------------------------------

BRONZE = ("bronze", "orders_raw")


def append_new_batches(store: TableStore, feed: DataFrame, at: AtType = None) -> DataFrame:
    """Append every feed batch not yet in bronze, in one commit; report the batches appended."""
    if store.exists(*BRONZE):
        loaded = store.read(*BRONZE).select("batch_id").distinct()
        new_rows = feed.join(loaded, "batch_id", "left_anti")
    else:
        new_rows = feed
    typed = bronze_orders(new_rows, at)
    path, _ = store.append_segment(typed, *BRONZE)
    return (
        store.spark.read.parquet(path)
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("landed_at").alias("landed_at"))
    )


def seed_bronze(store: TableStore, feed: DataFrame, loaded_upto: int, at: AtType = None) -> None:
    """Start bronze with every row of batches up to ``loaded_upto``."""
    store.overwrite(bronze_orders(feed.filter(F.col("batch_id") <= loaded_upto), at), *BRONZE)


# Reference SQL (DuckDB), compared with the DataFrame code in tests.
_LATEST_ROWS_SQL = """
latest_rows AS (
  SELECT DISTINCT b.* FROM bronze b JOIN latest l ON b.order_id = l.order_id AND b.batch_id = l.batch_id
)"""

ORDER_LATEST_STATE_MERGE_SQL = with_base(f"""
WITH {_LATEST_ROWS_SQL.strip()},
v AS (SELECT order_id, count(DISTINCT batch_id) AS versions FROM bronze WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT r.order_id, max(r.batch_id) AS batch_id, max(r.order_status) AS order_status, count(*) AS items,
       {sql_money_sum('r.price')} AS total_price, {sql_money_sum('r.freight_value')} AS total_freight,
       max(r.order_delivered_customer_date) AS delivered_at, any_value(v.versions) AS versions
FROM latest_rows r JOIN v USING (order_id) GROUP BY r.order_id
""")

ORDER_STATUS_MIX_BY_MONTH_SQL = with_base(f"""
WITH {_LATEST_ROWS_SQL.strip()},
s AS (SELECT order_id, max(order_status) AS st, min(order_purchase_timestamp) AS p FROM latest_rows GROUP BY order_id)
SELECT strftime(p, '%Y-%m') AS ANO_MES, coalesce(lower(trim(st, ' ')), 'unknown') AS status, count(*) AS orders
FROM s WHERE p IS NOT NULL GROUP BY ALL
""")

CUSTOMER_HISTORY_SCD2_SQL = with_base("""
WITH r AS (
  SELECT customer_id, landed_at, customer_city, customer_state, customer_zip_code_prefix,
         lag(customer_city) OVER w AS pc, lag(customer_state) OVER w AS ps, lag(customer_zip_code_prefix) OVER w AS pz,
         row_number() OVER w AS rn
  FROM kept WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at, order_purchase_timestamp NULLS FIRST, order_id NULLS LAST,
                                            customer_city NULLS LAST, customer_state NULLS LAST, customer_zip_code_prefix NULLS LAST)
), s AS (
  SELECT * FROM r WHERE rn = 1 OR customer_city IS DISTINCT FROM pc OR customer_state IS DISTINCT FROM ps
                        OR customer_zip_code_prefix IS DISTINCT FROM pz
), v AS (
  SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY rn) AS INTEGER) AS version,
         customer_city, customer_state, customer_zip_code_prefix, landed_at AS valid_from,
         lead(landed_at) OVER (PARTITION BY customer_id ORDER BY rn) AS valid_to
  FROM s
)
SELECT *, valid_to IS NULL AS is_current FROM v
""")

INCREMENTAL_BRONZE_APPEND_SQL = "SELECT batch_id, count(*) AS rows, max(landed_at) AS landed_at FROM order_feed GROUP BY batch_id"

CUSTOMER_DIMENSION_UPSERT_SQL = with_base("""
WITH inc AS (
  SELECT customer_id, customer_city, customer_state, customer_zip_code_prefix FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, order_purchase_timestamp DESC NULLS LAST,
                                 customer_city NULLS LAST, customer_state NULLS LAST, customer_zip_code_prefix NULLS LAST) AS rn
    FROM kept WHERE customer_id IS NOT NULL) WHERE rn = 1
), j AS (
  SELECT c.cliente_sk, coalesce(c.customer_id, i.customer_id) AS customer_id, c.customer_city AS cc, c.customer_state AS cs,
         c.customer_zip_code_prefix AS cz, c.ingestion_timestamp AS cit, i.customer_id AS iid,
         i.customer_city AS ic, i.customer_state AS ist, i.customer_zip_code_prefix AS iz
  FROM dim_customer_prev c FULL OUTER JOIN inc i ON c.customer_id = i.customer_id
), m AS (SELECT max(cliente_sk) AS mx FROM dim_customer_prev)
SELECT cliente_sk, customer_id,
       CASE WHEN upd THEN ic ELSE cc END AS customer_city, CASE WHEN upd THEN ist ELSE cs END AS customer_state,
       CASE WHEN upd THEN iz ELSE cz END AS customer_zip_code_prefix,
       CASE WHEN upd THEN TIMESTAMP '2025-01-01 00:00:00' ELSE cit END AS ingestion_timestamp,
       CASE WHEN upd THEN 'updated' ELSE 'unchanged' END AS action
FROM (SELECT *, iid IS NOT NULL AND (cc IS DISTINCT FROM ic OR cs IS DISTINCT FROM ist OR cz IS DISTINCT FROM iz) AS upd
      FROM j WHERE cliente_sk IS NOT NULL)
UNION ALL
SELECT (SELECT mx FROM m) + row_number() OVER (ORDER BY customer_id) AS cliente_sk, customer_id, ic, ist, iz,
       TIMESTAMP '2025-01-01 00:00:00', 'inserted'
FROM j WHERE cliente_sk IS NULL
""")

RFM_CUSTOMER_SCORES_SQL = with_base(f"""
WITH c AS (
  SELECT customer_id, max(CAST(order_purchase_timestamp AS DATE)) AS last, count(DISTINCT order_id) AS frequency,
         {sql_money_sum('price')} AS monetary
  FROM items WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY customer_id
), r AS (SELECT *, CAST(datediff('day', last, (SELECT max(last) FROM c) + 1) AS INTEGER) AS recency_days, count(*) OVER () AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1) / n) + 1 AS INTEGER) AS r_score,
       CAST(floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / n) + 1 AS INTEGER) AS f_score,
       CAST(floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / n) + 1 AS INTEGER) AS m_score
FROM r
""")

PRODUCT_DIMENSION_UPSERT_SQL = with_base("""
WITH inc AS (
  SELECT product_id, product_category_name AS ic, photos_qty AS ip, w AS iw, l AS il, h AS ih, wd AS iwd FROM (
    SELECT product_id, product_category_name, product_photos_qty AS photos_qty,
           CASE WHEN NOT isnan(product_weight_g) THEN try_cast(round(product_weight_g, 2) AS DECIMAL(18,2)) END AS w,
           CASE WHEN NOT isnan(product_length_cm) THEN try_cast(round(product_length_cm, 2) AS DECIMAL(18,2)) END AS l,
           CASE WHEN NOT isnan(product_height_cm) THEN try_cast(round(product_height_cm, 2) AS DECIMAL(18,2)) END AS h,
           CASE WHEN NOT isnan(product_width_cm) THEN try_cast(round(product_width_cm, 2) AS DECIMAL(18,2)) END AS wd,
           row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC, order_purchase_timestamp DESC NULLS LAST,
                                                          product_photos_qty NULLS LAST, product_category_name NULLS LAST,
                                                          w NULLS LAST, l NULLS LAST, h NULLS LAST, wd NULLS LAST) AS rn
    FROM kept WHERE product_id IS NOT NULL) WHERE rn = 1
), j AS (
  SELECT d.*, coalesce(d.product_id, i.product_id) AS pid, i.product_id AS iid, i.ic, i.ip, i.iw, i.il, i.ih, i.iwd
  FROM dim_product_prev d FULL OUTER JOIN inc i ON d.product_id = i.product_id
), u AS (
  SELECT *, iid IS NOT NULL AND (product_category_name IS DISTINCT FROM ic OR photos_qty IS DISTINCT FROM ip
         OR weight_g IS DISTINCT FROM iw OR length_cm IS DISTINCT FROM il OR height_cm IS DISTINCT FROM ih
         OR width_cm IS DISTINCT FROM iwd) AS upd
  FROM j WHERE produto_sk IS NOT NULL
), m AS (SELECT max(produto_sk) AS mx FROM dim_product_prev)
SELECT produto_sk, pid AS product_id,
       CASE WHEN upd THEN ic ELSE product_category_name END AS product_category_name,
       CASE WHEN upd THEN ip ELSE photos_qty END AS photos_qty,
       CASE WHEN upd THEN iw ELSE weight_g END AS weight_g, CASE WHEN upd THEN il ELSE length_cm END AS length_cm,
       CASE WHEN upd THEN ih ELSE height_cm END AS height_cm, CASE WHEN upd THEN iwd ELSE width_cm END AS width_cm,
       CASE WHEN upd THEN TIMESTAMP '2025-01-01 00:00:00' ELSE ingestion_timestamp END AS ingestion_timestamp,
       CASE WHEN upd THEN 'updated' ELSE 'unchanged' END AS action
FROM u
UNION ALL
SELECT (SELECT mx FROM m) + row_number() OVER (ORDER BY pid), pid, ic, ip, iw, il, ih, iwd,
       TIMESTAMP '2025-01-01 00:00:00', 'inserted'
FROM j WHERE produto_sk IS NULL
""")


def order_status_transitions(bronze: DataFrame) -> DataFrame:
    """How order statuses change between consecutive extraction batches of the same order.

    Each (order, batch) is first reduced to one status (the largest by code
    point), so the window below holds one row per batch an order appeared
    in - a handful - however many item rows a hot order has. One row per
    (from_status, to_status), NULL a value of its own: transitions and the
    orders that made them.
    """
    from pyspark.sql import Window

    per_batch = (
        bronze.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "batch_id")
        .agg(F.max("order_status").alias("status"))
    )
    w = Window.partitionBy("order_id").orderBy("batch_id")
    steps = per_batch.select(
        "order_id",
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.row_number().over(w).alias("n"),
    ).filter(F.col("n") > 1)
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("order_id").alias("orders")
    )


ORDER_STATUS_TRANSITIONS_SQL = with_base("""
WITH b AS (SELECT order_id, batch_id, max(order_status) AS status FROM bronze WHERE order_id IS NOT NULL GROUP BY ALL),
s AS (SELECT order_id, lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS n
      FROM b WINDOW w AS (PARTITION BY order_id ORDER BY batch_id))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM s WHERE n > 1 GROUP BY ALL
""")
