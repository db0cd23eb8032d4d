"""Analytic queries over the current order items and silver reviews.

Conventions shared by all queries:

* money is summed as ``decimal(18,2)`` from per-row rounded doubles, so NULL
  and NaN add nothing and totals are exact;
* a NULL grouping value (state, category) forms its own group;
* text is grouped exactly as given (no trimming or recasing);
* per-order facts (earliest purchase, latest delivery, best score) are
  aggregated first, so skewed orders or products are pre-aggregated map-side
  before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import money_sum
from ordermart.plans.common import month_label
from ordermart.plans.sql_parts import sql_money_sum, with_base

PURCHASE = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"


def _valid(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def valid_score(c: str = "review_score") -> Column:
    """The score when it is a real number, else NULL (NaN scores carry no grade)."""
    return F.when(_valid(c), F.col(c))


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds between two wall-clock timestamps (no zone involved)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def revenue_by_state_category_year(items: DataFrame) -> DataFrame:
    """Orders, items, revenue and freight per customer state, category and purchase year."""
    return (
        items.filter(F.col(PURCHASE).isNotNull())
        .groupBy("customer_state", "product_category_name", F.year(PURCHASE).alias("purchase_year"))
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("items"),
            money_sum("price").alias("revenue"),
            money_sum("freight_value").alias("freight"),
        )
    )


def monthly_revenue(items: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per purchase month (``yyyy-MM``)."""
    return (
        items.filter(F.col(PURCHASE).isNotNull())
        .groupBy(month_label(F.col(PURCHASE)).alias("ANO_MES"))
        .agg(F.countDistinct("order_id").alias("orders"), money_sum("price").alias("revenue"))
        .withColumn("avg_order_value", _ratio(F.col("revenue"), F.col("orders")))
    )


def iso_week_fields(d: Column) -> tuple[Column, Column, Column]:
    """ISO-8601 week-based year, week number and the week's Monday."""
    iso_dow = ((F.dayofweek(d) + 5) % 7) + 1
    thursday = F.date_add(d, (F.lit(4) - iso_dow).cast("int"))
    monday = F.date_sub(d, (iso_dow - 1).cast("int"))
    return F.year(thursday), F.weekofyear(d), monday


def weekly_order_counts(items: DataFrame) -> DataFrame:
    """Orders per ISO week of each order's earliest purchase time."""
    first = (
        items.filter(F.col(PURCHASE).isNotNull())
        .groupBy("order_id")
        .agg(F.min(PURCHASE).cast("date").alias("d"))
    )
    year, week, monday = iso_week_fields(F.col("d"))
    return first.groupBy(
        year.alias("iso_year"), week.alias("iso_week"), monday.alias("week_start")
    ).agg(F.count(F.lit(1)).alias("orders"))


def order_delivery_facts(items: DataFrame) -> DataFrame:
    """One row per order: state, earliest purchase, latest delivery and estimate, best score."""
    return items.groupBy("order_id").agg(
        F.min("customer_state").alias("customer_state"),
        F.min(PURCHASE).alias("purchased"),
        F.max(DELIVERED).alias("delivered"),
        F.max(ESTIMATED).alias("estimated"),
        F.max(valid_score()).alias("score"),
    )


def _delay_days() -> Column:
    return F.datediff(F.col("delivered").cast("date"), F.col("estimated").cast("date"))


def delivery_delay_by_state(items: DataFrame) -> DataFrame:
    """Delivery delay against the promised date, per customer state."""
    orders = order_delivery_facts(items).filter(F.col("delivered").isNotNull() & F.col("estimated").isNotNull())
    return (
        orders.withColumn("delay", _delay_days())
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.avg("delay").cast("double").alias("avg_delay_days"),
            F.count(F.when(F.col("delay") > 0, 1)).alias("late_orders"),
            F.max("delay").cast("int").alias("max_delay_days"),
        )
    )


def on_time_rate_by_month(items: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived by the promised date, per purchase month."""
    orders = order_delivery_facts(items).filter(
        F.col("delivered").isNotNull() & F.col("estimated").isNotNull() & F.col("purchased").isNotNull()
    )
    on_time = F.col("delivered").cast("date") <= F.col("estimated").cast("date")
    return (
        orders.groupBy(month_label(F.col("purchased")).alias("ANO_MES"))
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count(F.when(on_time, 1)).alias("on_time_orders"))
        .withColumn("on_time_rate", _ratio(F.col("on_time_orders"), F.col("delivered_orders")))
    )


def review_score_by_category(items: DataFrame) -> DataFrame:
    """Average score, low scores and share of fives per category, one score per (order, category)."""
    pairs = (
        items.groupBy("order_id", "product_category_name")
        .agg(F.max(valid_score()).alias("score"))
        .filter(F.col("score").isNotNull())
    )
    return (
        pairs.groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("reviewed_orders"),
            F.avg("score").alias("avg_score"),
            F.count(F.when(F.col("score") <= 2, 1)).alias("low_scores"),
            F.count(F.when(F.col("score") == 5, 1)).alias("n5"),
        )
        .withColumn("share_five", _ratio(F.col("n5"), F.col("reviewed_orders")))
        .drop("n5")
    )


DELAY_BUCKETS = [
    ("early_7plus", None, -7),
    ("early", -6, -1),
    ("on_time", 0, 0),
    ("late_1_7", 1, 7),
    ("late_8_30", 8, 30),
    ("late_31plus", 31, None),
]


def delay_bucket(delay: Column) -> Column:
    out = None
    for name, lo, hi in DELAY_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (delay >= lo)
        if hi is not None:
            cond = cond & (delay <= hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def review_score_by_delay_bucket(items: DataFrame) -> DataFrame:
    """Average score and share of low scores per delivery-delay bucket."""
    orders = order_delivery_facts(items).filter(
        F.col("delivered").isNotNull() & F.col("estimated").isNotNull() & F.col("score").isNotNull()
    )
    return (
        orders.withColumn("delay_bucket", delay_bucket(_delay_days()))
        .groupBy("delay_bucket")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("score").alias("avg_score"),
            F.count(F.when(F.col("score") <= 2, 1)).alias("low"),
        )
        .withColumn("low_share", _ratio(F.col("low"), F.col("orders")))
        .drop("low")
    )


def top_products_by_revenue_per_category(items: DataFrame, k: int = 10) -> DataFrame:
    """Products whose revenue rank within their category is at most ``k`` (ties kept).

    ``rank() <= k`` plans as a window group limit: each partition keeps its
    own top rows per category before the shuffle, so a huge category does
    not send all its products to one task.
    """
    per_product = (
        items.filter(F.col("product_id").isNotNull())
        .groupBy("product_category_name", "product_id")
        .agg(money_sum("price").alias("revenue"), F.count(F.lit(1)).alias("items"))
    )
    w = Window.partitionBy("product_category_name").orderBy(F.col("revenue").desc())
    return (
        per_product.withColumn("rank", F.rank().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("product_category_name", "product_id", "revenue", "items", "rank")
    )


def top_customers_by_spend(items: DataFrame, k: int = 100) -> DataFrame:
    """The customers whose spend (price plus freight) ranks at most ``k``, ties kept."""
    per_customer = (
        items.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            (money_sum("price") + money_sum("freight_value")).cast("decimal(18,2)").alias("spend"),
            F.countDistinct("order_id").alias("orders"),
        )
    )
    w = Window.orderBy(F.col("spend").desc())
    return (
        per_customer.withColumn("rank", F.rank().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("customer_id", "spend", "orders", "rank")
    )


def customer_repeat_rate_by_state(items: DataFrame) -> DataFrame:
    """Share of customers with two or more orders, per customer state."""
    customers = (
        items.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.countDistinct("order_id").alias("orders"), F.min("customer_state").alias("customer_state"))
    )
    return (
        customers.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("orders") >= 2, 1)).alias("repeat_customers"))
        .withColumn("repeat_rate", _ratio(F.col("repeat_customers"), F.col("customers")))
    )


def freight_ratio_by_state(items: DataFrame) -> DataFrame:
    """Freight relative to goods value per customer state."""
    rows = items.filter(_valid("price") & _valid("freight_value"))
    return (
        rows.groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("items"),
            money_sum("price").alias("total_price"),
            money_sum("freight_value").alias("total_freight"),
            F.count(F.when(F.col("freight_value") == 0, 1)).alias("free_freight_items"),
        )
        .withColumn("freight_ratio", _ratio(F.col("total_freight"), F.col("total_price")))
        .select("customer_state", "items", "total_price", "total_freight", "freight_ratio", "free_freight_items")
    )


def cohort_retention_monthly(items: DataFrame) -> DataFrame:
    """Of each first-order month's customers, how many ordered again k months later."""
    active = (
        items.filter(F.col("customer_id").isNotNull() & F.col(PURCHASE).isNotNull())
        .select("customer_id", F.trunc(F.col(PURCHASE).cast("date"), "month").alias("m"))
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("m").alias("c"))
    sizes = first.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (
        active.join(first, "customer_id")
        .withColumn("month_offset", F.months_between("m", "c").cast("int"))
        .groupBy("c", "month_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return (
        offsets.join(sizes, "c")
        .select(
            month_label(F.col("c")).alias("cohort"),
            "month_offset",
            "cohort_size",
            "active",
            _ratio(F.col("active"), F.col("cohort_size")).alias("retention"),
        )
    )


def basket_size_distribution(items: DataFrame) -> DataFrame:
    """Orders and revenue per basket size (item rows per order)."""
    baskets = (
        items.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).cast("int").alias("basket_size"), money_sum("price").alias("revenue"))
    )
    sizes = baskets.groupBy("basket_size").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("decimal(18,2)").alias("revenue")
    )
    # One row per basket size: a small, bounded table, so a global window is cheap.
    total = F.sum("orders").over(Window.partitionBy())
    return sizes.withColumn("share_of_orders", _ratio(F.col("orders"), total))


def review_answer_latency_by_month(reviews: DataFrame) -> DataFrame:
    """Hours from review creation (midnight) to its answer, per creation month."""
    rows = reviews.filter(F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull())
    latency = seconds_between(F.col("review_creation_date").cast("timestamp_ntz"), F.col("review_answer_timestamp")) / 3600.0
    return (
        rows.withColumn("h", latency)
        .groupBy(month_label(F.col("review_creation_date")).alias("ANO_MES"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("h").alias("avg_latency_hours"),
            F.max("h").alias("max_latency_hours"),
            F.count(F.when(F.col("h") < 0, 1)).alias("negative"),
        )
    )


MEASURES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]


def category_size_freight(item_rows: DataFrame) -> DataFrame:
    """Package volume, weight and freight per category over the current item rows."""
    ok = _valid("freight_value")
    for m in MEASURES:
        ok = ok & _valid(m)
    rows = item_rows.filter(ok).withColumn(
        "volume", F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    )
    return (
        rows.groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.avg("product_weight_g").alias("avg_weight_g"),
            F.avg("volume").alias("avg_volume_cm3"),
            F.avg("freight_value").alias("avg_freight"),
            F.sum("freight_value").alias("sf"),
            F.sum("product_weight_g").alias("sw"),
        )
        .withColumn("freight_per_kg", _ratio(F.col("sf"), F.col("sw") / 1000.0))
        .drop("sf", "sw")
    )


def late_arrival_profile(bronze: DataFrame) -> DataFrame:
    """Days from purchase to landing, per landing month."""
    rows = bronze.filter(F.col(PURCHASE).isNotNull())
    lag = F.floor(seconds_between(F.col(PURCHASE), F.col("landed_at")) / 86400.0).cast("int")
    return (
        rows.withColumn("lag", lag)
        .groupBy(month_label(F.col("landed_at")).alias("landing_month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("lag").alias("max_lag_days"),
            F.count(F.when(F.col("lag") > 7, 1)).alias("over_7"),
            F.count(F.when(F.col("lag") > 30, 1)).alias("over_30"),
            F.count(F.when(F.col("lag") > 365, 1)).alias("over_365"),
        )
    )



# Reference SQL (DuckDB) of each query, compared with the DataFrame code in tests.

REVENUE_BY_STATE_CATEGORY_YEAR_SQL = with_base(f"""
SELECT customer_state, product_category_name, CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year,
       count(DISTINCT order_id) AS orders, count(*) AS items,
       {sql_money_sum('price')} AS revenue, {sql_money_sum('freight_value')} AS freight
FROM items WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
""")

MONTHLY_REVENUE_SQL = with_base(f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS ANO_MES, count(DISTINCT order_id) AS orders,
       {sql_money_sum('price')} AS revenue,
       CAST({sql_money_sum('price')} AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
FROM items WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
""")

WEEKLY_ORDER_COUNTS_SQL = with_base("""
SELECT CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(week(d) AS INTEGER) AS iso_week,
       CAST(date_trunc('week', d) AS DATE) AS week_start, count(*) AS orders
FROM (SELECT order_id, CAST(min(order_purchase_timestamp) AS DATE) AS d FROM items
      WHERE order_purchase_timestamp IS NOT NULL GROUP BY order_id)
GROUP BY ALL
""")

_ORDER_FACTS_SQL = """
orders AS (
  SELECT order_id, min(customer_state) AS customer_state, min(order_purchase_timestamp) AS purchased,
         max(order_delivered_customer_date) AS delivered, max(order_estimated_delivery_date) AS estimated,
         max(CASE WHEN NOT isnan(review_score) THEN review_score END) AS score
  FROM items GROUP BY order_id
)"""

DELIVERY_DELAY_BY_STATE_SQL = with_base(f"""
WITH {_ORDER_FACTS_SQL.strip()},
d AS (SELECT customer_state, datediff('day', CAST(estimated AS DATE), CAST(delivered AS DATE)) AS delay
      FROM orders WHERE delivered IS NOT NULL AND estimated IS NOT NULL)
SELECT customer_state, count(*) AS delivered_orders, avg(delay) AS avg_delay_days,
       count(*) FILTER (WHERE delay > 0) AS late_orders, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY customer_state
""")

ON_TIME_RATE_BY_MONTH_SQL = with_base(f"""
WITH {_ORDER_FACTS_SQL.strip()}
SELECT strftime(purchased, '%Y-%m') AS ANO_MES, count(*) AS delivered_orders,
       count(*) FILTER (WHERE CAST(delivered AS DATE) <= CAST(estimated AS DATE)) AS on_time_orders,
       (count(*) FILTER (WHERE CAST(delivered AS DATE) <= CAST(estimated AS DATE)))::DOUBLE / count(*) AS on_time_rate
FROM orders WHERE delivered IS NOT NULL AND estimated IS NOT NULL AND purchased IS NOT NULL GROUP BY 1
""")

REVIEW_SCORE_BY_CATEGORY_SQL = with_base("""
WITH pairs AS (
  SELECT order_id, product_category_name, max(CASE WHEN NOT isnan(review_score) THEN review_score END) AS score
  FROM items GROUP BY order_id, product_category_name
)
SELECT product_category_name, count(*) AS reviewed_orders, avg(score) AS avg_score,
       count(*) FILTER (WHERE score <= 2) AS low_scores, (count(*) FILTER (WHERE score = 5))::DOUBLE / count(*) AS share_five
FROM pairs WHERE score IS NOT NULL GROUP BY product_category_name
""")

REVIEW_SCORE_BY_DELAY_BUCKET_SQL = with_base(f"""
WITH {_ORDER_FACTS_SQL.strip()},
d AS (SELECT datediff('day', CAST(estimated AS DATE), CAST(delivered AS DATE)) AS delay, score FROM orders
      WHERE delivered IS NOT NULL AND estimated IS NOT NULL AND score IS NOT NULL)
SELECT CASE WHEN delay <= -7 THEN 'early_7plus' WHEN delay <= -1 THEN 'early' WHEN delay = 0 THEN 'on_time'
            WHEN delay <= 7 THEN 'late_1_7' WHEN delay <= 30 THEN 'late_8_30' ELSE 'late_31plus' END AS delay_bucket,
       count(*) AS orders, avg(score) AS avg_score, (count(*) FILTER (WHERE score <= 2))::DOUBLE / count(*) AS low_share
FROM d GROUP BY 1
""")

TOP_PRODUCTS_BY_REVENUE_PER_CATEGORY_SQL = with_base(f"""
WITH p AS (
  SELECT product_category_name, product_id, {sql_money_sum('price')} AS revenue, count(*) AS items
  FROM items WHERE product_id IS NOT NULL GROUP BY ALL
), r AS (SELECT *, CAST(rank() OVER (PARTITION BY product_category_name ORDER BY revenue DESC) AS INTEGER) AS rank FROM p)
SELECT product_category_name, product_id, revenue, items, rank FROM r WHERE rank <= 10
""")

TOP_CUSTOMERS_BY_SPEND_SQL = with_base(f"""
WITH c AS (
  SELECT customer_id, CAST({sql_money_sum('price')} + {sql_money_sum('freight_value')} AS DECIMAL(18,2)) AS spend,
         count(DISTINCT order_id) AS orders
  FROM items WHERE customer_id IS NOT NULL GROUP BY customer_id
), r AS (SELECT *, CAST(rank() OVER (ORDER BY spend DESC) AS INTEGER) AS rank FROM c)
SELECT customer_id, spend, orders, rank FROM r WHERE rank <= 100
""")

CUSTOMER_REPEAT_RATE_BY_STATE_SQL = with_base("""
WITH c AS (SELECT customer_id, count(DISTINCT order_id) AS orders, min(customer_state) AS customer_state
           FROM items WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_state, count(*) AS customers, count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE orders >= 2))::DOUBLE / count(*) AS repeat_rate
FROM c GROUP BY customer_state
""")

FREIGHT_RATIO_BY_STATE_SQL = with_base(f"""
WITH g AS (
  SELECT customer_state, count(*) AS items, {sql_money_sum('price')} AS total_price,
         {sql_money_sum('freight_value')} AS total_freight, count(*) FILTER (WHERE freight_value = 0) AS free_freight_items
  FROM items WHERE price IS NOT NULL AND NOT isnan(price) AND freight_value IS NOT NULL AND NOT isnan(freight_value)
  GROUP BY customer_state
)
SELECT customer_state, items, total_price, total_freight,
       CASE WHEN total_price <> 0 THEN total_freight::DOUBLE / total_price::DOUBLE END AS freight_ratio, free_freight_items
FROM g
""")

COHORT_RETENTION_MONTHLY_SQL = with_base("""
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', CAST(order_purchase_timestamp AS DATE)) AS m
           FROM items WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
f AS (SELECT customer_id, min(m) AS c FROM a GROUP BY customer_id),
s AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY c),
o AS (SELECT f.c, CAST(datediff('month', f.c, a.m) AS INTEGER) AS month_offset, count(*) AS active
      FROM a JOIN f USING (customer_id) GROUP BY ALL)
SELECT strftime(o.c, '%Y-%m') AS cohort, month_offset, cohort_size, active, active::DOUBLE / cohort_size AS retention
FROM o JOIN s USING (c)
""")

BASKET_SIZE_DISTRIBUTION_SQL = with_base(f"""
WITH b AS (SELECT order_id, CAST(count(*) AS INTEGER) AS basket_size, {sql_money_sum('price')} AS revenue
           FROM items WHERE order_id IS NOT NULL GROUP BY order_id),
s AS (SELECT basket_size, count(*) AS orders, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue FROM b GROUP BY basket_size)
SELECT basket_size, orders, revenue, orders::DOUBLE / sum(orders) OVER () AS share_of_orders FROM s
""")

CATEGORY_SIZE_FREIGHT_SQL = with_base("""
WITH r AS (SELECT product_category_name, product_weight_g AS w, freight_value AS f,
                  product_length_cm * product_height_cm * product_width_cm AS v
           FROM item_rows
           WHERE freight_value IS NOT NULL AND NOT isnan(freight_value)
             AND product_weight_g IS NOT NULL AND NOT isnan(product_weight_g)
             AND product_length_cm IS NOT NULL AND NOT isnan(product_length_cm)
             AND product_height_cm IS NOT NULL AND NOT isnan(product_height_cm)
             AND product_width_cm IS NOT NULL AND NOT isnan(product_width_cm))
SELECT product_category_name, count(*) AS items, avg(w) AS avg_weight_g, avg(v) AS avg_volume_cm3, avg(f) AS avg_freight,
       CASE WHEN sum(w) <> 0 THEN sum(f) / (sum(w) / 1000.0) END AS freight_per_kg
FROM r GROUP BY product_category_name
""")

LATE_ARRIVAL_PROFILE_SQL = with_base("""
WITH r AS (SELECT landed_at, CAST(floor(epoch(landed_at - order_purchase_timestamp) / 86400.0) AS INTEGER) AS lag
           FROM bronze WHERE order_purchase_timestamp IS NOT NULL)
SELECT strftime(landed_at, '%Y-%m') AS landing_month, count(*) AS rows, max(lag) AS max_lag_days,
       count(*) FILTER (WHERE lag > 7) AS over_7, count(*) FILTER (WHERE lag > 30) AS over_30,
       count(*) FILTER (WHERE lag > 365) AS over_365
FROM r GROUP BY 1
""")


def fulfilment_lead_times_by_month(item_rows: DataFrame) -> DataFrame:
    """Hours spent in each fulfilment step, per purchase month.

    Per current order: earliest purchase, latest approval, latest carrier
    hand-over and latest delivery. Each step's average covers the orders where
    both of its ends are known: approval (purchase to approval), hand-over
    (approval to carrier) and transit (carrier to customer).
    """
    orders = item_rows.groupBy("order_id").agg(
        F.min(PURCHASE).alias("p"),
        F.max("order_approved_at").alias("a"),
        F.max("order_delivered_carrier_date").alias("c"),
        F.max(DELIVERED).alias("d"),
    ).filter(F.col("p").isNotNull())

    def hours(start: str, end: str) -> Column:
        return seconds_between(F.col(start), F.col(end)) / 3600.0

    return orders.groupBy(month_label(F.col("p")).alias("ANO_MES")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(hours("p", "a")).alias("avg_approval_hours"),
        F.avg(hours("a", "c")).alias("avg_handover_hours"),
        F.avg(hours("c", "d")).alias("avg_transit_hours"),
        F.count("d").alias("delivered_orders"),
    )


FULFILMENT_LEAD_TIMES_BY_MONTH_SQL = with_base("""
WITH o AS (
  SELECT order_id, min(order_purchase_timestamp) AS p, max(order_approved_at) AS a,
         max(order_delivered_carrier_date) AS c, max(order_delivered_customer_date) AS d
  FROM item_rows GROUP BY order_id
)
SELECT strftime(p, '%Y-%m') AS ANO_MES, count(*) AS orders,
       avg(epoch(a - p) / 3600.0) AS avg_approval_hours, avg(epoch(c - a) / 3600.0) AS avg_handover_hours,
       avg(epoch(d - c) / 3600.0) AS avg_transit_hours, count(d) AS delivered_orders
FROM o WHERE p IS NOT NULL GROUP BY 1
""")
