"""Streaming jobs: continuous bronze, order state, hourly counts with a
watermark, late-row quarantine, re-sent row removal and running revenue.

Every job takes the streaming feed, a ``TableStore`` whose root also holds
the job's checkpoint, and an ``available_now`` switch: with it the job
processes everything available and returns; without it the query keeps
running and is returned to the caller.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions import is_kept_status, money
from ordermart.operators.lineage import materialize
from ordermart.plans.analytics import seconds_between
from ordermart.plans.bronze import bronze_orders
from ordermart.plans.common import shop_time_now
from ordermart.plans.jobs import BRONZE_TABLE
from ordermart.plans.sql_parts import sql_money_sum, with_base
from ordermart.plans.state import merge_order_state
from ordermart.schemas import FEED_COLUMNS
from ordermart.sources.store import TableStore

DAY_SECONDS = 86_400


def checkpoint_path(store: TableStore, job: str) -> str:
    return f"{store.root}/_streams/{job}/checkpoint"


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _for_each_epoch(
    stream: DataFrame,
    store: TableStore,
    job: str,
    handle: Callable[[DataFrame, str], None],
    available_now: bool,
) -> StreamingQuery:
    """Run ``handle(batch, note)`` once per micro-batch; a replayed epoch is skipped."""

    def run(batch: DataFrame, epoch: int) -> None:
        note = f"{job}:{epoch}"
        if store.has_note(note):
            return
        handle(batch, note)

    writer = (
        stream.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint_path(store, job))
    )
    return _start(writer, available_now)


def _processing_time_bronze(stream: DataFrame) -> DataFrame:
    return bronze_orders(stream).withColumn("ingestion_timestamp", shop_time_now())


# Continuous bronze --------------------------------------------------------------

def stream_bronze_ingest(stream: DataFrame, store: TableStore, available_now: bool = True) -> StreamingQuery:
    """Type each new feed row and append it to the bronze table exactly once.

    Each micro-batch is one commit that carries the batch's number, so a batch
    that is replayed after a restart is not written again.
    """

    def handle(batch: DataFrame, note: str) -> None:
        store.append(_processing_time_bronze(batch), *BRONZE_TABLE, note=note)

    return _for_each_epoch(stream, store, "bronze_ingest", handle, available_now)


# Order state upsert -------------------------------------------------------------

def stream_order_state_upsert(stream: DataFrame, store: TableStore, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch into the order state table.

    The merge is idempotent and order-independent (see ``merge_order_state``),
    so batches split over micro-batches or arriving out of order end in the
    same state as one batch merge over the whole feed.
    """

    def handle(batch: DataFrame, note: str) -> None:
        merge_order_state(store, bronze_orders(batch), note)

    return _for_each_epoch(stream, store, "order_state_upsert", handle, available_now)


# Hourly counts with a watermark -------------------------------------------------

HOURLY_KEPT = ("gold", "hourly_order_rows")
HOURLY_LATE = ("gold", "hourly_late_rows")
HOURLY_MARK = ("gold", "hourly_max_event")
# Largest number of per-batch watermarks broadcast to the tasks of one micro-batch.
BROADCAST_MARKS_LIMIT = 100_000


def stream_hourly_orders_watermark(
    stream: DataFrame,
    store: TableStore,
    delay_days: int = 3,
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly rows and orders by purchase time; rows of closed hours are dropped as late.

    The allowance follows extraction batches: before each batch the watermark
    is the latest purchase time of all earlier batches minus ``delay_days``,
    and a row whose hour ends at or before it is late. A micro-batch may carry
    several batches, so their watermarks come from the per-batch maximum event
    times (one small row per batch) taken in batch order, starting from the
    maximum saved by the previous micro-batch. Kept rows are stored as
    partial counts per (hour, order), so distinct orders per hour stay exact
    across micro-batches.
    """

    def handle(batch: DataFrame, note: str) -> None:
        spark = batch.sparkSession
        rows = bronze_orders(batch).filter(F.col("order_purchase_timestamp").isNotNull())
        per_batch = rows.groupBy("batch_id").agg(F.max("order_purchase_timestamp").alias("mx")).collect()
        prior = None
        if store.exists(*HOURLY_MARK):
            prior = store.read(*HOURLY_MARK).first()["mx"]
        marks = []
        running = prior
        for r in sorted(per_batch, key=lambda r: r["batch_id"]):
            marks.append((r["batch_id"], running))
            running = r["mx"] if running is None else max(running, r["mx"])
        import datetime as _dt

        mark_df = spark.createDataFrame(
            [(b, None if m is None else m - _dt.timedelta(days=delay_days)) for b, m in marks],
            "batch_id bigint, wm timestamp_ntz",
        )
        w = F.window("order_purchase_timestamp", "1 hour")
        # One row per extraction batch in this micro-batch: broadcast while that stays small.
        marks_side = F.broadcast(mark_df) if len(marks) <= BROADCAST_MARKS_LIMIT else mark_df
        flagged = rows.join(marks_side, "batch_id", "left").withColumn("w", w).withColumn(
            "late", F.coalesce(F.col("w.end") <= F.col("wm"), F.lit(False))
        )
        kept = flagged.filter(~F.col("late")).groupBy(F.col("w.start").alias("window_start"), "order_id").agg(
            F.count(F.lit(1)).alias("rows")
        )
        late = flagged.filter("late").agg(F.count(F.lit(1)).alias("late_rows"))
        mark = spark.createDataFrame([(running,)], "mx timestamp_ntz")
        store.write(overwrites={HOURLY_MARK: mark}, appends={HOURLY_KEPT: kept, HOURLY_LATE: late}, note=note)

    return _for_each_epoch(stream, store, "hourly_orders", handle, available_now)


def hourly_orders_result(store: TableStore) -> DataFrame:
    kept = store.read(*HOURLY_KEPT)
    late = store.read(*HOURLY_LATE).agg(F.sum("late_rows")).first()[0] or 0
    per_hour = kept.groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.countDistinct("order_id").alias("orders")
    )
    return per_hour.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "rows",
        "orders",
        F.lit(late).cast("bigint").alias("late_rows"),
    )


# Late-row quarantine ----------------------------------------------------------

QUARANTINE = ("bronze", "orders_quarantine")


def stream_late_record_quarantine(
    stream: DataFrame,
    store: TableStore,
    max_lag_days: int = 30,
    available_now: bool = True,
) -> StreamingQuery:
    """Send rows landing more than ``max_lag_days`` after purchase (or with no purchase time) to quarantine.

    Both tables are appended in one commit per micro-batch, so a row lands in
    exactly one of them.
    """

    def handle(batch: DataFrame, note: str) -> None:
        typed = _processing_time_bronze(batch)
        lag_s = seconds_between(F.col("order_purchase_timestamp"), F.col("landed_at"))
        is_late = F.col("order_purchase_timestamp").isNull() | (lag_s > F.lit(max_lag_days * DAY_SECONDS))
        flagged = typed.withColumn("__late", is_late).withColumn("__lag", F.floor(lag_s / DAY_SECONDS).cast("int"))
        quarantine = flagged.filter("__late").select(
            "order_id", "product_id", "batch_id", "order_purchase_timestamp", "landed_at", F.col("__lag").alias("lag_days")
        )
        on_time = flagged.filter(~F.col("__late")).drop("__late", "__lag")
        store.write(appends={QUARANTINE: quarantine, BRONZE_TABLE: on_time}, note=note)

    return _for_each_epoch(stream, store, "late_quarantine", handle, available_now)


# Re-sent row removal ------------------------------------------------------------

DEDUP_KEPT = ("bronze", "orders_deduplicated")
DEDUP_SEEN = ("bronze", "orders_seen_records")


def stream_dedup_records(
    stream: DataFrame,
    store: TableStore,
    horizon_days: int = 7,
    available_now: bool = True,
) -> StreamingQuery:
    """Drop a row when the same 25-field record arrived at most ``horizon_days`` earlier.

    State holds, per record, its latest arrival time, and forgets records
    whose latest arrival is more than ``horizon_days`` before the newest
    landing in the micro-batch. It is dealt to buckets by record, and only those
    of incoming records are read and written; others forget when next touched.
    Within a micro-batch each record's arrivals are compared
    with the previous arrival of the same record (in the batch or in state).
    """

    def handle(batch: DataFrame, note: str) -> None:
        rec = F.struct(*[F.col(c) for c in FEED_COLUMNS])
        arrivals = (
            batch.select(rec.alias("rec"), "batch_id", "landed_at")
            .groupBy("rec", "batch_id")
            .agg(F.min("landed_at").alias("landed_at"))
        )
        part = store.buckets(*DEDUP_SEEN, ["rec"], arrivals)
        if part.rows is not None:
            arrivals = arrivals.join(part.rows, "rec", "left")
        else:
            arrivals = arrivals.withColumn("seen_at", F.lit(None).cast("timestamp_ntz"))
        from pyspark.sql import Window

        w = Window.partitionBy("rec").orderBy("landed_at", "batch_id")
        # A record that arrives out of order may have landed before the one seen; that one is no earlier arrival.
        prev = F.greatest(F.lag("landed_at").over(w), F.when(F.col("seen_at") <= F.col("landed_at"), F.col("seen_at")))
        judged = arrivals.withColumn("prev", prev).withColumn(
            "dropped",
            F.coalesce(seconds_between(F.col("prev"), F.col("landed_at")) <= F.lit(horizon_days * DAY_SECONDS), F.lit(False)),
        )
        kept = judged.filter(~F.col("dropped")).select(
            F.col("rec.order_id").alias("order_id"),
            F.col("rec.product_id").alias("product_id"),
            F.col("rec.price").alias("price"),
            "batch_id",
            "landed_at",
        )
        latest = judged.select("rec", F.col("landed_at").alias("seen_at"))
        if part.rows is not None:
            latest = latest.unionByName(part.rows)
        latest = latest.groupBy("rec").agg(F.max("seen_at").alias("seen_at"))
        newest = batch.agg(F.max("landed_at")).first()[0]
        import datetime as _dt

        if newest is not None:
            horizon = newest - _dt.timedelta(days=horizon_days)
            latest = latest.filter(F.col("seen_at") >= F.lit(horizon))
        store.write(merges={DEDUP_SEEN: (part, latest)}, appends={DEDUP_KEPT: kept}, note=note)

    return _for_each_epoch(stream, store, "dedup_records", handle, available_now)


# Running revenue by state -------------------------------------------------------

REVENUE_ORDERS = ("gold", "revenue_by_state_orders")
REVENUE_TOTALS = ("gold", "revenue_by_state_running")


def stream_revenue_by_state_running(stream: DataFrame, store: TableStore, available_now: bool = True) -> StreamingQuery:
    """Running rows, orders, revenue and freight per customer state.

    Each micro-batch adds its sums per (state, order) to those stored, in the
    buckets of its own orders only. The totals change by the same sums, and an
    order counts once in its state, when it is first seen there.
    """
    kept = bronze_orders(stream).filter(is_kept_status("order_status"))

    def handle(batch: DataFrame, note: str) -> None:
        keys, sums = ["customer_state", "order_id"], ["rows", "revenue", "freight"]
        new = batch.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(money("price")), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
            F.coalesce(F.sum(money("freight_value")), F.lit(0)).cast("decimal(38,2)").alias("freight"),
        )
        new = materialize(new.withColumn("is_new", F.lit(True)))
        part = store.buckets(*REVENUE_ORDERS, keys, new)
        both = new if part.rows is None else new.unionByName(part.rows.withColumn("is_new", F.lit(False)))
        orders = materialize(
            both.groupBy(*keys).agg(
                *[F.sum(c).cast(new.schema[c].dataType).alias(c) for c in sums],
                *[F.sum(F.when(F.col("is_new"), F.col(c))).cast(new.schema[c].dataType).alias(f"added_{c}") for c in sums],
                F.min("is_new").alias("is_new"),
            )
        )
        added = orders.filter("added_rows is not null").groupBy("customer_state").agg(
            F.sum("added_rows").alias("rows"),
            F.count(F.when(F.col("is_new"), F.col("order_id"))).alias("orders"),
            F.sum("added_revenue").alias("revenue"),
            F.sum("added_freight").alias("freight"),
        )
        types = {"rows": "bigint", "orders": "bigint", "revenue": "decimal(18,2)", "freight": "decimal(18,2)"}
        if store.exists(*REVENUE_TOTALS):
            added = added.unionByName(store.read(*REVENUE_TOTALS))
        totals = added.groupBy("customer_state").agg(*[F.sum(c).cast(kind).alias(c) for c, kind in types.items()])
        store.write(merges={REVENUE_ORDERS: (part, orders.select(*keys, *sums))}, overwrites={REVENUE_TOTALS: totals}, note=note)

    return _for_each_epoch(kept, store, "revenue_by_state", handle, available_now)


# Reference SQL (DuckDB) of the final results, compared with the streaming jobs in tests.

STREAM_HOURLY_ORDERS_WATERMARK_SQL = with_base("""
WITH r AS (SELECT * FROM bronze WHERE order_purchase_timestamp IS NOT NULL),
b AS (SELECT batch_id, max(order_purchase_timestamp) AS mx FROM r GROUP BY batch_id),
w AS (SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 3 DAY AS wm FROM b),
f AS (SELECT r.order_id, date_trunc('hour', r.order_purchase_timestamp) AS ws, w.wm FROM r JOIN w USING (batch_id)),
late AS (SELECT count(*) AS n FROM f WHERE wm IS NOT NULL AND ws + INTERVAL 1 HOUR <= wm)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, count(*) AS rows, count(DISTINCT order_id) AS orders,
       (SELECT n FROM late) AS late_rows
FROM f WHERE wm IS NULL OR ws + INTERVAL 1 HOUR > wm GROUP BY ws
""")

STREAM_LATE_RECORD_QUARANTINE_SQL = with_base("""
SELECT order_id, product_id, batch_id, order_purchase_timestamp, landed_at,
       CAST(floor(epoch(landed_at - order_purchase_timestamp) / 86400.0) AS INTEGER) AS lag_days
FROM bronze WHERE order_purchase_timestamp IS NULL OR epoch(landed_at - order_purchase_timestamp) > 30 * 86400
""")

_REC = ", ".join(FEED_COLUMNS)

STREAM_DEDUP_RECORDS_SQL = f"""
WITH a AS (SELECT DISTINCT {_REC}, batch_id, landed_at FROM order_feed),
p AS (SELECT *, lag(landed_at) OVER (PARTITION BY {_REC} ORDER BY landed_at, batch_id) AS prev FROM a)
SELECT order_id, product_id, price, batch_id, landed_at FROM p
WHERE prev IS NULL OR epoch(landed_at - prev) > 7 * 86400
"""

STREAM_REVENUE_BY_STATE_RUNNING_SQL = with_base(f"""
SELECT customer_state, count(*) AS rows, count(DISTINCT order_id) AS orders,
       {sql_money_sum('price')} AS revenue, {sql_money_sum('freight_value')} AS freight
FROM kept GROUP BY customer_state
""")
