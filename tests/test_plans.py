"""Physical plans: filters reach the scan, columns are pruned, no Python UDFs."""

from __future__ import annotations

import contextlib
import io

import pytest

from ordermart import runs
from ordermart.plans import bronze, copurchase, silver
from ordermart.sources import read_order_feed


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_status_filter_is_pushed_to_the_scan(spark, sf_small):
    text = plan_text(silver.silver_orders(bronze.bronze_orders(read_order_feed(spark, sf_small))))
    assert "IsNotNull(order_status)" in text
    assert "Not(EqualTo(order_status,unavailable))" in text


def test_single_column_audits_read_only_their_columns(spark, sf_small):
    text = plan_text(runs.status_filter_audit(spark, sf_small))
    assert "ReadSchema: struct<order_status:string>" in text
    text = plan_text(runs.approx_heavy_hitter_products(spark, sf_small))
    assert "ReadSchema: struct<product_id:string>" in text


def test_latest_batch_lookup_reads_two_columns(spark, sf_small):
    text = plan_text(runs.current_order_items(spark, sf_small))
    assert "ReadSchema: struct<order_id:string,batch_id:bigint>" in text


@pytest.mark.parametrize(
    "query",
    [
        "bronze_orders",
        "silver_reviews",
        "current_order_items",
        "revenue_by_state_category_year",
        "delivery_delay_by_state",
        "cohort_retention_monthly",
        "order_grain_violations",
        "gold_load_validation",
        "api_records",
        "customer_dimension_upsert",
    ],
)
def test_no_python_udf_in_core_plans(spark, sf_small, query):
    df = getattr(runs, query)(spark, sf_small)
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_limits_each_partition_before_the_shuffle(spark, sf_small):
    for query in ("top_customers_by_spend", "top_products_by_revenue_per_category"):
        text = plan_text(getattr(runs, query)(spark, sf_small))
        assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("job", ["product_co_purchase_components", "product_co_purchase_rank"])
def test_co_purchase_jobs_read_only_orders_and_products(spark, sf_small, monkeypatch, job):
    given = []
    monkeypatch.setattr(copurchase, job, given.append)
    getattr(runs, job)(spark, sf_small)
    assert "customer_id" not in plan_text(given[0])
