"""Export of current orders for outside analysts, without ids and with places that enough customers share."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.operators.lineage import materialize
from ordermart.plans.common import month_label
from ordermart.plans.items import current_order_items
from ordermart.plans.sql_parts import sql_money, with_base
from ordermart.plans.state import latest_customer_attributes
from ordermart.sources.store import TableStore

EXPORT_TABLE = ("export", "pedidos_anonimos")
MIN_CUSTOMERS = 10
#: Place levels from fine to coarse, with the columns that each shows.
LEVELS = {
    "zip": ["customer_state", "customer_city", "customer_zip_code_prefix"],
    "city": ["customer_state", "customer_city"],
    "state": ["customer_state"],
}
PLACE = LEVELS["zip"]


def token(kind: str, value: Column, secret: str) -> Column:
    """A token for an id: its digest, keyed by the secret before and after a first digest."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:{kind}:"), value), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256)


def place_levels(customers: DataFrame) -> DataFrame:
    """The finest level at which each place may be shown, one row per distinct (state, city, zip).

    Customers are counted per place first, so the windows see places, never customers.
    A level counts only the customers that no finer level shows.
    """
    places = customers.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("customers")).withColumn("place_level", F.lit(None).cast("string"))
    for level, columns in LEVELS.items():
        left = F.when(F.col("place_level").isNull(), F.col("customers"))
        shared = F.sum(left).over(Window.partitionBy(*columns)) >= MIN_CUSTOMERS
        known = F.lit(True)
        for column in columns:
            known = known & F.col(column).isNotNull()
        places = places.withColumn("place_level", F.coalesce("place_level", F.when(known & shared, F.lit(level))))
    return places.select(*PLACE, F.coalesce("place_level", F.lit("country")).alias("place_level"))


def exported_rows(bronze: DataFrame, secret: str) -> DataFrame:
    """Current order items with tokens for ids, the month for the time, and a place as fine as its level allows."""
    items = current_order_items(bronze).filter(F.col("customer_id").isNotNull())
    customers = latest_customer_attributes(bronze).join(items.select("customer_id").distinct(), "customer_id", "left_semi")
    levels = place_levels(customers).select(*[F.col(c).alias(f"of_{c}") for c in PLACE], "place_level")
    same = F.lit(True)
    for column in PLACE:
        same = same & F.col(column).eqNullSafe(F.col(f"of_{column}"))
    shown = [F.when(F.col("place_level").isin([x for x, parts in LEVELS.items() if c in parts]), F.col(c)).alias(c) for c in PLACE]
    placed = customers.join(levels, same).select("customer_id", "place_level", *shown)
    return items.drop("customer_state").join(placed, "customer_id").select(
        token("order", F.col("order_id"), secret).alias("order_token"),
        token("customer", F.col("customer_id"), secret).alias("customer_token"),
        "place_level", *PLACE, "product_category_name",
        month_label(F.col("order_purchase_timestamp")).alias("ANO_MES"),
        money("price").alias("price"),
    )


def crowded_enough(rows: DataFrame) -> bool:
    """True when every place shown is that of at least ``MIN_CUSTOMERS`` customers."""
    shown = rows.filter("place_level <> 'country'").select("place_level", *PLACE, "customer_token").distinct()
    return shown.groupBy("place_level", *PLACE).count().filter(F.col("count") < MIN_CUSTOMERS).isEmpty()


def anonymised_order_export(store: TableStore, bronze: DataFrame, secret: str | None = None) -> DataFrame:
    """Write the export as a table of its own and return it.

    Without a ``secret`` a random one is used and forgotten, so nobody can
    derive a token from an id, and two exports can't be linked. With the same
    secret, tokens stay the same; it then appears in Spark's query plans, so
    keep event logs as safe as the ids. Nothing is written if a place shown
    has too few customers.
    """
    rows = materialize(exported_rows(bronze, secret or secrets.token_hex(32)))
    if not crowded_enough(rows):
        raise RuntimeError("a place in the export has too few customers to be shown")
    store.overwrite(rows, *EXPORT_TABLE)
    return store.read(*EXPORT_TABLE)


# Reference SQL (DuckDB), compared with the DataFrame code in tests: the exported rows with ids in place of tokens.
EXPORTED_ROWS_SQL = with_base(f"""
WITH input AS (SELECT * FROM items WHERE customer_id IS NOT NULL),
c AS (
  SELECT * FROM (
    SELECT customer_id, customer_city AS city, customer_state AS state, customer_zip_code_prefix AS zip,
           row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, order_purchase_timestamp DESC NULLS LAST,
                              customer_city NULLS LAST, customer_state NULLS LAST, customer_zip_code_prefix NULLS LAST) AS rn
    FROM kept WHERE customer_id IN (SELECT customer_id FROM input)) WHERE rn = 1
),
z AS (SELECT *, state IS NOT NULL AND city IS NOT NULL AND zip IS NOT NULL AND count(*) OVER (PARTITION BY state, city, zip) >= 10 AS by_zip FROM c),
t AS (SELECT *, NOT by_zip AND state IS NOT NULL AND city IS NOT NULL AND count(*) OVER (PARTITION BY by_zip, state, city) >= 10 AS by_city FROM z),
s AS (SELECT *, NOT by_zip AND NOT by_city AND state IS NOT NULL
             AND count(*) OVER (PARTITION BY by_zip OR by_city, state) >= 10 AS by_state FROM t)
SELECT i.order_id, i.customer_id,
       CASE WHEN by_zip THEN 'zip' WHEN by_city THEN 'city' WHEN by_state THEN 'state' ELSE 'country' END AS place_level,
       CASE WHEN by_zip OR by_city OR by_state THEN s.state END AS customer_state,
       CASE WHEN by_zip OR by_city THEN s.city END AS customer_city, CASE WHEN by_zip THEN s.zip END AS customer_zip_code_prefix,
       i.product_category_name, strftime(i.order_purchase_timestamp, '%Y-%m') AS ANO_MES, {sql_money('i.price')} AS price
FROM input i JOIN s USING (customer_id)
""")
