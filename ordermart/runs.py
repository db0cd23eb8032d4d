"""Runnable jobs: each reads the raw tables from a source folder and returns a DataFrame.

Every function here takes ``(spark, source_dir)``, where ``source_dir`` holds
one Parquet table per input (``order_feed``, ``order_archive``, ``api_pages``,
``dim_customer_prev``, ``dim_product_prev``). Jobs that write tables do so in
the store that ``spark.ordermart.store`` names, or else in a fresh folder under the
session's warehouse directory. Pure queries return the result lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.lineage import materialize
from ordermart.plans import analytics, bronze, items, silver
from ordermart.sources import read_order_feed


def _bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze.bronze_orders(read_order_feed(spark, source_dir))


def _items(spark: SparkSession, source_dir: str) -> DataFrame:
    return items.current_order_items(_bronze(spark, source_dir))


def _item_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and products of the current items, for jobs that need no other column and no repeats."""
    return items.current_item_rows(_bronze(spark, source_dir).select("order_id", "product_id", "order_status", "batch_id"))


def _written(spark: SparkSession, df: DataFrame, layer: str, name: str) -> DataFrame:
    """Overwrite a table of the store and read it back."""
    store = _store(spark)
    store.overwrite(df, layer, name)
    return store.read(layer, name)


# Layer builds ---------------------------------------------------------------

def bronze_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, _bronze(spark, source_dir), "bronze", "orders_raw")


def bronze_unparsed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze.unparsed_values(read_order_feed(spark, source_dir))


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, silver.silver_customers(_bronze(spark, source_dir)), "silver", "tb_cliente")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, silver.silver_products(_bronze(spark, source_dir)), "silver", "tb_produto")


def silver_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, silver.silver_reviews(_bronze(spark, source_dir)), "silver", "tb_revisao")


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, silver.silver_orders(_bronze(spark, source_dir)), "silver", "tb_pedidos")


def current_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _items(spark, source_dir)


# Analytics ------------------------------------------------------------------

def revenue_by_state_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_by_state_category_year(_items(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_revenue(_items(spark, source_dir))


def weekly_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.weekly_order_counts(_items(spark, source_dir))


def delivery_delay_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.delivery_delay_by_state(_items(spark, source_dir))


def on_time_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.on_time_rate_by_month(_items(spark, source_dir))


def review_score_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.review_score_by_category(_items(spark, source_dir))


def review_score_by_delay_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.review_score_by_delay_bucket(_items(spark, source_dir))


def top_products_by_revenue_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_products_by_revenue_per_category(_items(spark, source_dir))


def top_customers_by_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_customers_by_spend(_items(spark, source_dir))


def customer_repeat_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_repeat_rate_by_state(_items(spark, source_dir))


def freight_ratio_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.freight_ratio_by_state(_items(spark, source_dir))


def cohort_retention_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.cohort_retention_monthly(_items(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.basket_size_distribution(_items(spark, source_dir))


def review_answer_latency_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.review_answer_latency_by_month(silver.silver_reviews(_bronze(spark, source_dir)))


def category_size_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_size_freight(items.current_item_rows(_bronze(spark, source_dir)))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.late_arrival_profile(_bronze(spark, source_dir))


# Gold -----------------------------------------------------------------------

def _store(spark: SparkSession):
    from ordermart.sources.store import TableStore, default_store_root

    return TableStore(spark, default_store_root(spark))


def _silver(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return silver.silver_tables(_bronze(spark, source_dir))


def _checked_dimension(spark: SparkSession, df: DataFrame, key: str, build, name: str) -> DataFrame:
    from ordermart.plans import gold, jobs

    valid = gold.key_is_valid(df, key)
    out = build(df, checked=True) if valid else build(df.limit(0), checked=True).limit(0)
    return jobs.write_if_rows_valid(_store(spark), out, "gold", name, valid)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import gold

    return _checked_dimension(spark, _silver(spark, source_dir)["tb_cliente"], "customer_id", gold.dim_customer, "dim_cliente")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import gold

    return _checked_dimension(spark, _silver(spark, source_dir)["tb_produto"], "product_id", gold.dim_product, "dim_produto")


def dim_review(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import gold

    return _checked_dimension(spark, _silver(spark, source_dir)["tb_revisao"], "order_id", gold.dim_review, "dim_revisao")


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact, built with this run's dimensions; written only when every check passes."""
    from ordermart.plans import gold, jobs

    s = _silver(spark, source_dir)
    ok_c = gold.key_is_valid(s["tb_cliente"], "customer_id")
    ok_p = gold.key_is_valid(s["tb_produto"], "product_id")
    ok_r = gold.key_is_valid(s["tb_revisao"], "order_id")
    dims_ok = ok_c and ok_p and ok_r
    if not dims_ok:
        return gold.empty(spark, gold.FACT_SCHEMA)
    fact = gold.fact_orders(
        s["tb_pedidos"],
        gold.dim_customer(s["tb_cliente"], checked=True),
        gold.dim_product(s["tb_produto"], checked=True),
        gold.dim_review(s["tb_revisao"], checked=True),
    )
    return jobs.write_if_rows_valid(_store(spark), fact, "gold", "fato_pedidos", True)


def gold_load_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import gold

    return gold.gold_load_validation(_silver(spark, source_dir))


def _loaded_bronze_store(spark: SparkSession, source_dir: str):
    from ordermart.plans import jobs

    store = _store(spark)
    jobs.load_bronze(store, read_order_feed(spark, source_dir))
    return store


def silver_layer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import jobs

    return jobs.silver_layer_job(_loaded_bronze_store(spark, source_dir))


def gold_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import jobs

    store = _loaded_bronze_store(spark, source_dir)
    jobs.silver_layer_job(store)
    return jobs.gold_full_refresh(store)


def daily_end_to_end_run(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import jobs

    return jobs.daily_end_to_end_run(_store(spark), read_order_feed(spark, source_dir))


def gold_star_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the archived orders to gold and restore their natural keys from the stored star."""
    from ordermart.plans import warehouse
    from ordermart.sources.feed import read_order_archive

    return warehouse.gold_star_round_trip(_store(spark), read_order_archive(spark, source_dir))


def star_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the archived orders to gold and answer the sales cube from the stored star."""
    from ordermart.plans import warehouse
    from ordermart.sources.feed import read_order_archive

    store = _store(spark)
    if not warehouse.load_star(store, read_order_archive(spark, source_dir)):
        raise RuntimeError("the gold checks refused the archived orders")
    return warehouse.star_sales_cube(store)


def customer_reach_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store customer sketches of the current order items and answer all subtotals from them."""
    from ordermart.plans import reach

    store = _store(spark)
    reach.add_to_reach(store, _items(spark, source_dir))
    return reach.customer_reach_cube(store)


def gold_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the archived orders to the stored star; a new store takes over the dimensions of an earlier load first."""
    from ordermart.plans import incremental
    from ordermart.sources import feed

    store = _store(spark)
    incremental.seed_dimensions(store, feed.read_dim_customer_prev(spark, source_dir), feed.read_dim_product_prev(spark, source_dir))
    return incremental.gold_incremental_load(store, feed.read_order_archive(spark, source_dir))


def gold_history_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the archived orders into a star that keeps the customer versions of the feed."""
    from ordermart.plans import history
    from ordermart.sources.feed import read_order_archive

    return history.gold_history_load(_store(spark), read_order_archive(spark, source_dir), read_order_feed(spark, source_dir))


def all_sources_gold_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the orders of the feed, the archive and the API into one star."""
    from ordermart.plans import all_sources
    from ordermart.sources.feed import read_order_archive

    archive, responses = read_order_archive(spark, source_dir), _pages(spark, source_dir)
    return all_sources.all_sources_gold_load(_store(spark), read_order_feed(spark, source_dir), archive, responses)


def anonymised_order_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write current orders without ids and exact places, for analysts outside the company."""
    from ordermart.plans import export

    return export.anonymised_order_export(_store(spark), _bronze(spark, source_dir))


def monthly_sales_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the monthly sales current and log what each load of the feed changed."""
    from ordermart.plans import restatements

    return restatements.monthly_sales_restatements(_store(spark), read_order_feed(spark, source_dir))


def gold_load_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import warehouse

    return warehouse.gold_load_with_quarantine(_store(spark), read_order_feed(spark, source_dir))


# Review texts and city names ----------------------------------------------------

def review_complaint_words(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import texts

    return texts.review_complaint_words(silver.silver_reviews(_bronze(spark, source_dir)))


def city_name_standardisation(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import texts

    return texts.city_name_standardisation(silver.silver_customers(_bronze(spark, source_dir)))


# Audits and the time dimension ------------------------------------------------

def status_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import audits

    return audits.status_filter_audit(read_order_feed(spark, source_dir))


def review_text_cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import audits

    return audits.review_text_cleaning_audit(read_order_feed(spark, source_dir))


def column_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import audits

    return audits.column_quality_profile(read_order_feed(spark, source_dir))


def customer_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import audits

    return audits.customer_attribute_conflicts(silver.silver_customers(_bronze(spark, source_dir)))


def product_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import audits

    return audits.product_attribute_conflicts(silver.silver_products(_bronze(spark, source_dir)))


def order_grain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import audits

    return audits.order_grain_violations(silver.silver_orders(_bronze(spark, source_dir)))


def preview_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import audits

    return audits.preview_orders(_bronze(spark, source_dir))


def fact_key_lookup_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import audits
    from ordermart.sources import read_dim_customer_prev, read_dim_product_prev

    return audits.fact_key_lookup_misses(
        silver.silver_orders(_bronze(spark, source_dir)),
        read_dim_customer_prev(spark, source_dir),
        read_dim_product_prev(spark, source_dir),
    )


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The time dimension, written to the gold layer and read back."""
    from ordermart.plans import star

    dim = star.dim_time(silver.silver_orders(_bronze(spark, source_dir)))
    store = _store(spark)
    store.overwrite(dim, "gold", "dim_tempo")
    return store.read("gold", "dim_tempo")


def fact_orders_with_time_key(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import star

    orders = silver.silver_orders(_bronze(spark, source_dir))
    return star.attach_time_key(orders, star.dim_time(orders))


# API ingestion ----------------------------------------------------------------

def _pages(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.sources import read_api_pages

    return read_api_pages(spark, source_dir)


def api_page_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import api

    return api.api_page_plan(_pages(spark, source_dir))


def api_accepted_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import api

    return api.api_accepted_pages(_pages(spark, source_dir))


def api_records(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import api

    return api.api_records(_pages(spark, source_dir))


def api_corrupt_records(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import api

    return api.api_corrupt_records(_pages(spark, source_dir))


def api_ingest_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import api

    return api.api_ingest_to_bronze(_store(spark), _pages(spark, source_dir))


def api_ingest_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import api

    return api.api_ingest_resume(_store(spark), _pages(spark, source_dir))


def api_pages_landing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetch every recorded paging run again, as from the API, and land its responses."""
    from ordermart.plans import api_jobs
    from ordermart.sources.feed import read_api_pages

    recorded = read_api_pages(spark, source_dir)
    return api_jobs.api_pages_landing_job(_store(spark), recorded, api_jobs.recorded_transport(recorded))


def api_fetch_to_bronze_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetch every recorded paging run again, as from the API, and load the whole ones to bronze."""
    from ordermart.plans import api_jobs
    from ordermart.sources.feed import read_api_pages

    recorded = read_api_pages(spark, source_dir)
    return api_jobs.api_fetch_to_bronze_job(_store(spark), recorded, api_jobs.recorded_transport(recorded))


def api_run_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import api

    return api.api_run_audit(_pages(spark, source_dir))


# State, history and upserts ------------------------------------------------------

def order_latest_state_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order state merged into a fresh state table from the whole bronze feed."""
    from ordermart.plans import state

    return state.merge_order_state(_store(spark), _bronze(spark, source_dir))


def order_status_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import state

    return state.order_status_mix_by_month(_bronze(spark, source_dir))


def _replace_dimension(spark: SparkSession, merged: DataFrame, name: str) -> DataFrame:
    """Store a merged dimension under its own columns; return it with what happened to each row."""
    merged = materialize(merged)
    _store(spark).overwrite(merged.drop("action"), "gold", name)
    return merged


def customer_dimension_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merged customer dimension, written as the new dimension."""
    from ordermart.plans import state
    from ordermart.sources import read_dim_customer_prev

    merged = state.customer_dimension_upsert(read_dim_customer_prev(spark, source_dir), _bronze(spark, source_dir))
    return _replace_dimension(spark, merged, "dim_cliente")


def product_dimension_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merged product dimension, written as the new dimension."""
    from ordermart.plans import state
    from ordermart.sources import read_dim_product_prev

    merged = state.product_dimension_upsert(read_dim_product_prev(spark, source_dir), _bronze(spark, source_dir))
    return _replace_dimension(spark, merged, "dim_produto")


def customer_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import state

    return state.customer_history_scd2(_bronze(spark, source_dir))


def incremental_bronze_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the feed's batches to an empty bronze table; one report row per batch."""
    from ordermart.plans import state

    return state.append_new_batches(_store(spark), read_order_feed(spark, source_dir))


# Approximate aggregates and the co-purchase graph -------------------------------

def approx_distinct_customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import approximate

    return approximate.approx_distinct_customers_by_state(_items(spark, source_dir))


def approx_daily_distinct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import approximate

    return approximate.approx_daily_distinct_orders(_bronze(spark, source_dir))


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import approximate

    return approximate.approx_delivery_days_quantiles(_items(spark, source_dir))


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import approximate

    return approximate.approx_heavy_hitter_products(read_order_feed(spark, source_dir))


def product_co_purchase_components(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import copurchase

    return copurchase.product_co_purchase_components(_item_products(spark, source_dir))


def product_co_purchase_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import copurchase

    return copurchase.product_co_purchase_rank(_item_products(spark, source_dir))


# Learning ---------------------------------------------------------------------

def rfm_customer_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import customers

    return customers.rfm_customer_scores(_items(spark, source_dir))


def review_score_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import learning

    return learning.review_score_regression(_items(spark, source_dir))


def late_delivery_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import learning

    return learning.late_delivery_classifier(items.current_item_rows(_bronze(spark, source_dir)))


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import customers, learning

    return learning.customer_segments_kmeans(customers.rfm_customer_scores(_items(spark, source_dir)))


def category_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    from ordermart.plans import learning
    from ordermart.sources import read_dim_product_prev

    b = _bronze(spark, source_dir)
    prices = (
        silver.kept_rows(b)
        .filter(F.col("product_id").isNotNull() & ~F.isnan("price"))
        .groupBy("product_id")
        .agg(F.avg("price").alias("avg_price"))
    )
    return learning.category_imputation(silver.silver_products(b), prices, read_dim_product_prev(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import learning

    used = ["order_id", "customer_id", "product_id", "order_status", "batch_id"]
    return learning.product_recommendations(items.current_item_rows(_bronze(spark, source_dir).select(*used)))


def weekly_category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import learning

    return learning.weekly_category_demand_forecast(_items(spark, source_dir))


# Streaming ------------------------------------------------------------------------

def _stream(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.streaming.source import read_feed_stream

    return read_feed_stream(spark, source_dir)


def stream_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed into bronze until caught up; return what bronze holds."""
    from ordermart.streaming import jobs as sj

    store = _store(spark)
    sj.stream_bronze_ingest(_stream(spark, source_dir), store)
    return store.read(*sj.BRONZE_TABLE).select(
        "order_id", "customer_id", "product_id", "order_status", "order_purchase_timestamp",
        "price", "freight_value", "review_score", "batch_id", "landed_at", "ingestion_timestamp",
    )


def stream_order_state_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans.state import STATE_TABLE
    from ordermart.streaming import jobs as sj

    store = _store(spark)
    sj.stream_order_state_upsert(_stream(spark, source_dir), store)
    return store.read(*STATE_TABLE)


def stream_hourly_orders_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.streaming import jobs as sj

    store = _store(spark)
    sj.stream_hourly_orders_watermark(_stream(spark, source_dir), store)
    return sj.hourly_orders_result(store)


def stream_late_record_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.streaming import jobs as sj

    store = _store(spark)
    sj.stream_late_record_quarantine(_stream(spark, source_dir), store)
    return store.read(*sj.QUARANTINE)


def stream_dedup_records(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.streaming import jobs as sj

    store = _store(spark)
    sj.stream_dedup_records(_stream(spark, source_dir), store)
    return store.read(*sj.DEDUP_KEPT)


def stream_revenue_by_state_running(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.streaming import jobs as sj

    store = _store(spark)
    sj.stream_revenue_by_state_running(_stream(spark, source_dir), store)
    return store.read(*sj.REVENUE_TOTALS)


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit counts of one run: feed, bronze, kept bronze rows and the four silver tables."""
    from ordermart.operators.rows import row_counts as count_rows

    feed = read_order_feed(spark, source_dir)
    b = bronze.bronze_orders(feed)
    frames = {"order_feed": feed, "orders_raw": b, "bronze_kept": silver.kept_rows(b)}
    frames.update(silver.silver_tables(b))
    return count_rows(frames)


def fulfilment_lead_times_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.fulfilment_lead_times_by_month(items.current_item_rows(_bronze(spark, source_dir)))


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    from ordermart.plans import state

    return state.order_status_transitions(_bronze(spark, source_dir))
