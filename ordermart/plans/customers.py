"""Customer value: recency, frequency and monetary scores.

Quintile scores need each customer's rank in three orders. A global window
would sort every customer in one task, so each rank comes from
``global_row_number`` (range partitioned, numbered per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money_sum
from ordermart.operators.keys import global_row_number
from ordermart.operators.lineage import materialize


def rfm_customer_scores(items: DataFrame) -> DataFrame:
    rows = items.filter(F.col("customer_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    per_customer = rows.groupBy("customer_id").agg(
        F.max(F.col("order_purchase_timestamp").cast("date")).alias("last"),
        F.countDistinct("order_id").alias("frequency"),
        money_sum("price").alias("monetary"),
    )
    per_customer = materialize(per_customer)
    bounds = per_customer.agg(F.max("last").alias("ref"), F.count(F.lit(1)).alias("n")).first()
    if bounds["n"] == 0:
        return per_customer.select(
            "customer_id", F.lit(0).alias("recency_days"), "frequency", "monetary",
            *[F.lit(0).alias(c) for c in ["r_score", "f_score", "m_score"]],
        ).limit(0)
    n = int(bounds["n"])
    ref = F.date_add(F.lit(bounds["ref"]), 1)
    base = per_customer.withColumn("recency_days", F.datediff(ref, F.col("last")).cast("int"))

    def score(rank_col: str):
        return (F.floor(F.lit(5) * (F.col(rank_col) - 1) / F.lit(n)) + 1).cast("int")

    r = global_row_number(base.select("customer_id", "recency_days"), [F.col("recency_days").desc(), F.col("customer_id").asc()], name="rr")
    f = global_row_number(base.select("customer_id", "frequency"), [F.col("frequency").asc(), F.col("customer_id").asc()], name="fr")
    m = global_row_number(base.select("customer_id", "monetary"), [F.col("monetary").asc(), F.col("customer_id").asc()], name="mr")
    return (
        base.select("customer_id", "recency_days", "frequency", "monetary")
        .join(r.select("customer_id", score("rr").alias("r_score")), "customer_id")
        .join(f.select("customer_id", score("fr").alias("f_score")), "customer_id")
        .join(m.select("customer_id", score("mr").alias("m_score")), "customer_id")
    )
