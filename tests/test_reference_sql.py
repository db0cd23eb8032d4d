"""Each query with a reference SQL statement returns exactly the SQL's rows.

The SQL runs in DuckDB over the same Parquet tables, registered as views.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from ordermart import runs
from ordermart.plans import analytics, audits, silver, state, star, sql_parts
from tests.frames import assert_same_rows, rows_of_duck, rows_of_spark

TABLES = ["order_feed", "order_archive", "api_pages", "dim_customer_prev", "dim_product_prev"]

CASES = {
    "revenue_by_state_category_year": analytics.REVENUE_BY_STATE_CATEGORY_YEAR_SQL,
    "monthly_revenue": analytics.MONTHLY_REVENUE_SQL,
    "weekly_order_counts": analytics.WEEKLY_ORDER_COUNTS_SQL,
    "delivery_delay_by_state": analytics.DELIVERY_DELAY_BY_STATE_SQL,
    "on_time_rate_by_month": analytics.ON_TIME_RATE_BY_MONTH_SQL,
    "review_score_by_category": analytics.REVIEW_SCORE_BY_CATEGORY_SQL,
    "review_score_by_delay_bucket": analytics.REVIEW_SCORE_BY_DELAY_BUCKET_SQL,
    "top_products_by_revenue_per_category": analytics.TOP_PRODUCTS_BY_REVENUE_PER_CATEGORY_SQL,
    "top_customers_by_spend": analytics.TOP_CUSTOMERS_BY_SPEND_SQL,
    "customer_repeat_rate_by_state": analytics.CUSTOMER_REPEAT_RATE_BY_STATE_SQL,
    "freight_ratio_by_state": analytics.FREIGHT_RATIO_BY_STATE_SQL,
    "cohort_retention_monthly": analytics.COHORT_RETENTION_MONTHLY_SQL,
    "basket_size_distribution": analytics.BASKET_SIZE_DISTRIBUTION_SQL,
    "category_size_freight": analytics.CATEGORY_SIZE_FREIGHT_SQL,
    "late_arrival_profile": analytics.LATE_ARRIVAL_PROFILE_SQL,
}


def _extra_cases() -> dict[str, str]:
    out = {}
    from ordermart.plans import api, bronze, gold, history, restatements
    from ordermart.streaming import jobs as stream_jobs

    for module in (silver, audits, state, star, analytics, api, bronze, gold, history, restatements, stream_jobs):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                if hasattr(runs, query):
                    out[query] = getattr(module, name)
    # The streamed order state must end exactly where the batch merge does.
    out["stream_order_state_upsert"] = state.ORDER_LATEST_STATE_MERGE_SQL
    return out


ALL_CASES = {**_extra_cases(), **CASES}


@pytest.fixture(scope="module")
def duck(sf_mid):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_mid, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("query", sorted(ALL_CASES))
def test_query_matches_reference_sql(spark, sf_mid, duck, query):
    df = getattr(runs, query)(spark, sf_mid)
    rel = duck.sql(ALL_CASES[query])
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    assert_same_rows(rows_of_spark(df), rows_of_duck(rel), df.columns)


def test_base_ctes_are_valid_sql(duck):
    assert duck.sql(sql_parts.with_base("SELECT count(*) FROM items")).fetchall()[0][0] > 0


def test_every_sql_constant_is_checked():
    from ordermart.plans import api, bronze, gold

    for module in (api, bronze, gold):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                assert name[: -len("_SQL")].lower() in ALL_CASES or name == "BRONZE_SQL"


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(odd_dir, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("query", sorted(ALL_CASES))
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, query):
    """The same comparison on a copy of the tables with NULLs, repeated rows and repeated keys."""
    df = getattr(runs, query)(spark, odd_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck_odd.sql(ALL_CASES[query])), df.columns)
