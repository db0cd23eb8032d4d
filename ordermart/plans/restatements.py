"""The monthly sales report kept current as extractions land, with a log of what each load changed.

A load adds new orders and replaces orders that were seen before, so it may
change months that were reported long ago. The store keeps what each order
counts for now. A run compares all versions of the orders in the loads that
landed since with that, and so finds the changes of every load at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import is_kept_status, money_sum
from ordermart.operators.lineage import materialize
from ordermart.plans.bronze import bronze_orders
from ordermart.plans.common import month_label
from ordermart.plans.items import narrowed
from ordermart.plans.sql_parts import KEPT, sql_money_sum, with_base
from ordermart.sources.store import TableStore

ORDER_SALES_TABLE = ("gold", "vendas_por_pedido")
MONTHLY_TABLE = ("gold", "vendas_mensais")
LOG_TABLE = ("gold", "vendas_mensais_alteracoes")
_ROW = ["order_id", "batch_id", "landed_at", "order_status", "order_purchase_timestamp", "price"]


def order_versions(bronze: DataFrame) -> DataFrame:
    """What each extraction of an order counts for: ``sales`` lists its months with their revenue, none if it isn't kept."""
    rows = narrowed(bronze.filter(F.col("order_id").isNotNull()), _ROW).distinct()
    month = F.when(is_kept_status("order_status"), month_label(F.col("order_purchase_timestamp")))
    by_month = rows.groupBy("order_id", "batch_id", "landed_at", month.alias("ANO_MES")).agg(money_sum("price").alias("revenue"))
    sale = F.when(F.col("ANO_MES").isNotNull(), F.struct("ANO_MES", "revenue"))
    return by_month.groupBy("order_id", "batch_id", "landed_at").agg(F.sort_array(F.collect_list(sale)).alias("sales"))


def changes(versions: DataFrame) -> DataFrame:
    """Net change of orders and revenue by load and month; ``is_new`` marks the versions of the loads to report.

    A version replaces the one before unless a later batch has landed already.
    The windows see one row per extraction of an order.
    """
    landed = Window.partitionBy("order_id").orderBy("landed_at", "batch_id")
    latest_before = F.max("batch_id").over(landed.rowsBetween(Window.unboundedPreceding, -1))
    valid = versions.withColumn("latest_before", latest_before).filter("latest_before is null or batch_id > latest_before")
    replaced = valid.withColumn("replaced", F.lag("sales").over(landed)).filter("is_new")
    added = replaced.select("landed_at", F.lit(1).alias("sign"), F.inline("sales"))
    removed = replaced.select("landed_at", F.lit(-1).alias("sign"), F.inline("replaced"))
    net = added.unionByName(removed).groupBy("landed_at", "ANO_MES").agg(
        F.sum("sign").alias("orders"), F.sum(F.col("sign") * F.col("revenue")).cast("decimal(18,2)").alias("revenue")
    )
    return net.filter("orders <> 0 or revenue <> 0")


def restatements(net: DataFrame, reported: DataFrame | None) -> DataFrame:
    """Each change with the month's values before and after it, starting from those already reported."""
    if reported is None:
        reported = net.select("ANO_MES", "orders", "revenue").limit(0)
    start = reported.select("ANO_MES", F.col("orders").alias("old_orders"), F.col("revenue").alias("old_revenue"))
    so_far = Window.partitionBy("ANO_MES").orderBy("landed_at")  # one row per load
    rows = net.join(start, "ANO_MES", "left")
    for name, kind in (("orders", "bigint"), ("revenue", "decimal(18,2)")):
        after = F.coalesce(F.col(f"old_{name}"), F.lit(0)) + F.sum(name).over(so_far)
        rows = rows.withColumn(f"{name}_after", after.cast(kind)).withColumn(f"{name}_before", (F.col(f"{name}_after") - F.col(name)).cast(kind))
    closed = F.to_date("landed_at") > F.last_day(F.to_date(F.concat("ANO_MES", F.lit("-01"))))
    return rows.select("landed_at", "ANO_MES", "orders_before", "orders_after", "revenue_before", "revenue_after", closed.alias("closed"))


def monthly_sales_restatements(store: TableStore, feed: DataFrame) -> DataFrame:
    """Take in all loads that landed since the last run; returns the whole log.

    The monthly table, the log and the orders' present sales change in one
    commit, and what has landed is read from the orders. So a run that
    stops halfway leaves no trace, and the next one takes in the same loads.
    """
    if store.exists(*ORDER_SALES_TABLE):
        last = store.read(*ORDER_SALES_TABLE).agg(F.max("landed_at")).first()[0]
        feed = feed.filter(F.col("landed_at") > F.lit(last)) if last else feed
    new = materialize(order_versions(bronze_orders(feed)))
    if new.isEmpty() and store.exists(*LOG_TABLE):
        return store.read(*LOG_TABLE)
    held = store.buckets(*ORDER_SALES_TABLE, ["order_id"], new)
    versions = new.withColumn("is_new", F.lit(True))
    if held.rows is not None:
        versions = versions.unionByName(held.rows.withColumn("is_new", F.lit(False)))
    net = materialize(changes(versions))
    months = store.buckets(*MONTHLY_TABLE, ["ANO_MES"], net)
    log = materialize(restatements(net, months.rows))
    monthly = log.groupBy("ANO_MES").agg(
        F.max_by("orders_after", "landed_at").alias("orders"), F.max_by("revenue_after", "landed_at").alias("revenue")
    )
    if months.rows is not None:
        monthly = months.rows.join(monthly, "ANO_MES", "left_anti").unionByName(monthly)
    current = versions.groupBy("order_id").agg(F.max_by(F.struct("batch_id", "landed_at", "sales"), "batch_id").alias("v"))
    merges = {ORDER_SALES_TABLE: (held, current.select("order_id", "v.*")), MONTHLY_TABLE: (months, monthly)}
    store.write(merges=merges, appends={LOG_TABLE: log}, note="monthly sales")
    return store.read(*LOG_TABLE)


# Reference SQL (DuckDB), compared with the DataFrame code in tests: the whole report after each load, then its differences.
MONTHLY_SALES_RESTATEMENTS_SQL = with_base(f"""
WITH loads AS (SELECT DISTINCT landed_at AS load FROM bronze),
seen AS (SELECT DISTINCT order_id, batch_id, landed_at FROM bronze WHERE order_id IS NOT NULL),
valid AS (SELECT load, order_id, max(batch_id) AS batch_id FROM loads JOIN seen ON landed_at <= load GROUP BY ALL),
sold AS (
  SELECT order_id, batch_id, strftime(order_purchase_timestamp, '%Y-%m') AS ANO_MES, {sql_money_sum('price')} AS revenue
  FROM (SELECT DISTINCT * FROM bronze) WHERE {KEPT} AND order_purchase_timestamp IS NOT NULL GROUP BY ALL
),
report AS (SELECT load, ANO_MES, count(*) AS orders, sum(revenue) AS revenue FROM valid JOIN sold USING (order_id, batch_id) GROUP BY ALL),
grid AS (
  SELECT l.load, m.ANO_MES, coalesce(r.orders, 0) AS orders, CAST(coalesce(r.revenue, 0) AS DECIMAL(18,2)) AS revenue
  FROM loads l CROSS JOIN (SELECT DISTINCT ANO_MES FROM report) m LEFT JOIN report r ON r.load = l.load AND r.ANO_MES = m.ANO_MES
),
steps AS (
  SELECT *, lag(orders, 1, 0) OVER w AS orders_before, coalesce(lag(revenue) OVER w, 0) AS revenue_before
  FROM grid WINDOW w AS (PARTITION BY ANO_MES ORDER BY load)
)
SELECT load AS landed_at, ANO_MES, orders_before, orders AS orders_after, CAST(revenue_before AS DECIMAL(18,2)) AS revenue_before,
       revenue AS revenue_after, CAST(load AS DATE) > last_day(CAST(ANO_MES || '-01' AS DATE)) AS closed
FROM steps WHERE orders <> orders_before OR revenue <> revenue_before
""")
