"""Building blocks of the reference SQL (DuckDB dialect) for the queries.

Each query module states its result once more as plain SQL over the raw
tables (``order_feed``, ``api_pages``, ``dim_customer_prev``,
``dim_product_prev`` registered as views). The tests run both and compare,
so the SQL is an independent check of the DataFrame code, not a second
implementation to run in production.
"""

from __future__ import annotations

import re

from ordermart.schemas import DATE_COLUMNS, FEED_COLUMNS, TIMESTAMP_COLUMNS

# Feed timestamp forms: wall clock, date only, and ISO-8601 UTC ending in Z.
_WALL = r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'"
_DATE = r"'\d{4}-\d{2}-\d{2}'"
_ISO = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z'"


def sql_timestamp(c: str) -> str:
    utc = f"coalesce(try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ'), try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%fZ'))"
    return (
        f"CASE WHEN regexp_full_match({c}, {_WALL}) THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({c}, {_DATE}) THEN try_strptime({c}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({c}, {_ISO}) THEN timezone('America/Sao_Paulo', timezone('UTC', {utc})) END"
    )


def sql_money(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN try_cast(round({c}, 2) AS DECIMAL(18,2)) END"


def sql_money_sum(c: str) -> str:
    return f"CAST(coalesce(sum({sql_money(c)}), 0) AS DECIMAL(18,2))"


def sql_photos(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN try_cast(trunc({c}) AS INTEGER) END"


def _bronze_select() -> str:
    cols = []
    for c in FEED_COLUMNS:
        if c in TIMESTAMP_COLUMNS:
            cols.append(f"{sql_timestamp(c)} AS {c}")
        elif c in DATE_COLUMNS:
            cols.append(f"CAST({sql_timestamp(c)} AS DATE) AS {c}")
        elif c == "product_photos_qty":
            cols.append(f"{sql_photos(c)} AS {c}")
        else:
            cols.append(c)
    cols += ["TIMESTAMP '2025-01-01 00:00:00' AS ingestion_timestamp", "batch_id", "landed_at"]
    return "SELECT " + ", ".join(cols) + " FROM order_feed"


# The bronze table over the feed, at the default load time.
BRONZE_SQL = _bronze_select()

KEPT = "order_status IS NOT NULL AND order_status <> 'unavailable'"

# Common table expressions: bronze, kept bronze rows, current item rows.
BASE_CTES = f"""
bronze AS ({BRONZE_SQL}),
kept AS (SELECT * FROM bronze WHERE {KEPT}),
latest AS (
  SELECT order_id, max(batch_id) AS batch_id FROM bronze WHERE order_id IS NOT NULL GROUP BY order_id
),
item_rows AS (
  SELECT DISTINCT b.* FROM bronze b JOIN latest l ON b.order_id = l.order_id AND b.batch_id = l.batch_id
  WHERE b.{KEPT.replace(' AND ', ' AND b.')}
),
items AS (
  SELECT order_id, customer_id, product_id, order_status, customer_state, product_category_name,
         order_purchase_timestamp, order_estimated_delivery_date, order_delivered_customer_date,
         price, freight_value, review_score
  FROM item_rows
)
"""


def nan_safe(sql: str) -> str:
    """Rewrite ``isnan(x)`` as a test on the text form of ``x``.

    DuckDB's ``isnan`` misses the NaNs of some Parquet files when it is
    evaluated inside a scan; the text form of a NaN double is reliably
    ``nan`` (or ``-nan``).
    """
    return re.sub(r"isnan\(([^()]+)\)", r"(lower(CAST(\1 AS VARCHAR)) LIKE '%nan')", sql)


def with_base(body: str) -> str:
    """A full query: the base CTEs followed by ``body`` (which may add more CTEs)."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return nan_safe("WITH " + BASE_CTES.strip() + ",\n" + body[5:])
    return nan_safe("WITH " + BASE_CTES.strip() + "\n" + body)
