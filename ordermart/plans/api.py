"""Ingestion from the paged order API, re-expressed over landed responses.

A paging run fetches pages 1..N of an API. Responses are landed as rows
(``run_id``, ``page``, ``status``, ``fetched_at``, ``body``) and the paging
rules are applied as DataFrame operations, so every run and page is handled
in parallel instead of in one driver loop:

* the plan comes from page 1's envelope: ``ceil(total_linhas /
  linhas_por_pagina)`` with defaults 0 and 1; a page size of 0 is an error;
* a run keeps the leading run of good pages (status 200 and a non-empty
  ``dados``), capped at the planned page count;
* records are bound to the 25-field schema by name, and a single record that
  does not fit rejects the whole load.

Two response choices exist: the first response per page (a stopped run stays
stopped) and the latest (a restarted run completes with its retries).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.plans.bronze import bronze_orders
from ordermart.schemas import FEED_COLUMNS
from ordermart.sources.api import parse_envelopes, record_count, unnest_records
from ordermart.sources.store import TableStore


def _pick_response(responses: DataFrame, latest: bool) -> DataFrame:
    """One response per (run, page): the earliest or latest by fetched_at, then response_id.

    ``max_by``/``min_by`` over a struct key is a partially aggregated group-by,
    so a run with many retries of one page does not gather them in one task.
    """
    key = F.struct("fetched_at", "response_id")
    pick = F.max_by if latest else F.min_by
    cols = ["response_id", "status", "body", "fetched_at"]
    return responses.groupBy("run_id", "page").agg(
        *[pick(F.col(c), key).alias(c) for c in cols]
    )


def page_plan(responses: DataFrame, latest: bool = False) -> DataFrame:
    """Planned pages per run from its page-1 response."""
    first = parse_envelopes(_pick_response(responses.filter(F.col("page") == 1), latest))
    ok = (F.col("status") == 200) & F.col("is_envelope")
    total = F.coalesce(F.col("env.total_linhas"), F.lit(0).cast("bigint"))
    size = F.coalesce(F.col("env.linhas_por_pagina"), F.lit(1))
    planned = F.when(ok & (size != 0), F.ceil(total / size).cast("bigint"))
    error = F.when(~ok, F.lit("first_page_failed")).when(size == 0, F.lit("zero_page_size"))
    plans = first.select(
        "run_id",
        F.when(ok, total).alias("total_rows"),
        F.when(ok, size).cast("int").alias("page_size"),
        planned.alias("planned_pages"),
        error.alias("plan_error"),
    )
    runs = responses.select("run_id").distinct()
    missing = F.when(F.col("plan_error").isNull() & F.col("total_rows").isNull(), F.lit("first_page_failed"))
    return runs.join(plans, "run_id", "left").withColumn(
        "plan_error", F.coalesce(F.col("plan_error"), missing)
    )


def accepted_pages(responses: DataFrame, latest: bool = False) -> DataFrame:
    """Pages each run keeps: the leading run of good pages, capped at the plan.

    The first gap is found without ordering a run's pages: candidates are
    page 1 and every good page + 1; the first page a run keeps no longer is
    the smallest candidate that is not itself good. That is a join and a
    ``min`` per run, both skew-safe.
    """
    picked = parse_envelopes(_pick_response(responses, latest))
    good = picked.filter(
        (F.col("status") == 200) & (record_count(F.col("env")) > 0)
    ).select("run_id", "page", "response_id", record_count(F.col("env")).cast("int").alias("records"), "body")
    good_keys = good.select("run_id", "page")
    candidates = good_keys.select("run_id", (F.col("page") + 1).alias("page")).unionByName(
        responses.select("run_id").distinct().withColumn("page", F.lit(1))
    )
    stops = (
        candidates.join(good_keys, ["run_id", "page"], "left_anti")
        .groupBy("run_id")
        .agg((F.min("page") - 1).alias("k"))
    )
    plans = page_plan(responses, latest).select(
        "run_id",
        F.when(F.col("plan_error").isNull(), F.greatest(F.lit(1).cast("bigint"), F.col("planned_pages"))).alias("cap"),
    )
    # A run with a plan error has no cap and keeps nothing (least() would skip the NULL).
    last = F.when(F.col("cap").isNull(), F.lit(0)).otherwise(F.least(F.col("k"), F.col("cap")))
    limits = stops.join(plans, "run_id").select("run_id", last.alias("last_page"))
    return good.join(limits, "run_id").filter(F.col("page") <= F.col("last_page")).drop("last_page")


def api_page_plan(responses: DataFrame) -> DataFrame:
    return page_plan(responses)


def api_accepted_pages(responses: DataFrame) -> DataFrame:
    return accepted_pages(responses).select("run_id", "page", "response_id", "records")


def api_records(responses: DataFrame, latest: bool = False) -> DataFrame:
    """Records of the kept pages, bound to the feed schema, with a corrupt flag."""
    return unnest_records(accepted_pages(responses, latest)).drop("bad_field")


def api_corrupt_records(responses: DataFrame) -> DataFrame:
    """Kept records that do not fit the schema, with the first field that failed."""
    recs = unnest_records(accepted_pages(responses))
    return recs.filter("corrupt").select("run_id", "page", "pos", "order_id", F.col("bad_field").alias("field"))


def api_ingest_to_bronze(
    store: TableStore, responses: DataFrame, at: str | _dt.datetime | None = None
) -> DataFrame:
    """Replace bronze with the typed records of the kept pages, or change nothing.

    A single corrupt record rejects the whole load: the previous bronze stays
    as it was and the result is empty.
    """
    recs = unnest_records(accepted_pages(responses))
    if recs.filter("corrupt").limit(1).count() > 0:
        return bronze_orders(recs.select(*FEED_COLUMNS), at).limit(0)
    store.overwrite(bronze_orders(recs.select(*FEED_COLUMNS), at), "bronze", "orders_raw")
    return store.read("bronze", "orders_raw")


RESUMED_TABLE = ("bronze", "api_records_resumed")


def api_ingest_resume(store: TableStore, responses: DataFrame) -> DataFrame:
    """Load the pages that became good since the last run, counting retries.

    Progress is the highest page already loaded per run, read from the loaded
    records themselves, so the append and its progress are one commit: a
    restart continues after the last committed page and never loads a page
    twice.
    """
    kept = accepted_pages(responses, latest=True)
    if store.exists(*RESUMED_TABLE):
        done = store.read(*RESUMED_TABLE).groupBy("run_id").agg(F.max("page").alias("done"))
        kept = kept.join(done, "run_id", "left").filter(
            F.col("done").isNull() | (F.col("page") > F.col("done"))
        ).drop("done")
    new = unnest_records(kept).select("run_id", "page", "pos", "order_id", "price", "corrupt")
    store.append(new, *RESUMED_TABLE)
    return store.read(*RESUMED_TABLE)


def api_run_audit(responses: DataFrame) -> DataFrame:
    """Per run: responses, errors, fetch window, plan, kept and resumed pages and records."""
    base = responses.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("status") != 200, 1)).alias("error_responses"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    plan = page_plan(responses).select("run_id", "planned_pages")
    kept = accepted_pages(responses).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("kept_pages"), F.sum("records").alias("kept_records")
    )
    resumed = accepted_pages(responses, latest=True).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("resumed_pages"), F.sum("records").alias("resumed_records")
    )
    out = base.join(plan, "run_id", "left").join(kept, "run_id", "left").join(resumed, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_id", "responses", "error_responses", "first_fetch", "last_fetch", "planned_pages",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ["kept_pages", "kept_records", "resumed_pages", "resumed_records"]],
    )




# Reference SQL (DuckDB), compared with the DataFrame code in tests. Bare NaN
# tokens are not JSON, so bodies are read with them replaced by null; that
# changes no envelope field and no record count.
_RESPONSES_SQL = """
r AS (
  SELECT run_id, page, response_id, status, fetched_at,
         CASE WHEN status = 200 AND json_valid(replace(body, 'NaN', 'null')) THEN replace(body, 'NaN', 'null') END AS j
  FROM api_pages
),
env AS (
  SELECT *, j IS NOT NULL AND json_type(j) = 'OBJECT' AND (json_extract_string(j, '$.pagina') IS NOT NULL
         OR json_extract_string(j, '$.total_linhas') IS NOT NULL OR json_extract_string(j, '$.linhas_por_pagina') IS NOT NULL
         OR json_extract_string(j, '$.dados') IS NOT NULL) AS is_env
  FROM r
),
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at, response_id) AS k FROM env) WHERE k = 1
),
plan AS (
  SELECT runs.run_id,
         CASE WHEN f.is_env THEN coalesce(CAST(json_extract_string(f.j, '$.total_linhas') AS BIGINT), 0) END AS total_rows,
         CASE WHEN f.is_env THEN coalesce(CAST(json_extract_string(f.j, '$.linhas_por_pagina') AS INTEGER), 1) END AS page_size
  FROM (SELECT DISTINCT run_id FROM api_pages) runs LEFT JOIN first f ON f.run_id = runs.run_id AND f.page = 1
),
plan2 AS (
  SELECT run_id, total_rows, page_size,
         CASE WHEN page_size <> 0 THEN CAST(ceil(total_rows / page_size) AS BIGINT) END AS planned_pages,
         CASE WHEN total_rows IS NULL THEN 'first_page_failed' WHEN page_size = 0 THEN 'zero_page_size' END AS plan_error
  FROM plan
)"""

API_PAGE_PLAN_SQL = f"WITH {_RESPONSES_SQL.strip()}\nSELECT run_id, total_rows, page_size, planned_pages, plan_error FROM plan2"

API_ACCEPTED_PAGES_SQL = f"""WITH {_RESPONSES_SQL.strip()},
good AS (SELECT run_id, page, response_id, CAST(json_array_length(j, '$.dados') AS INTEGER) AS records FROM first
         WHERE coalesce(json_array_length(j, '$.dados'), 0) > 0),
cand AS (SELECT run_id, page + 1 AS page FROM good UNION SELECT DISTINCT run_id, 1 FROM api_pages),
stop AS (SELECT c.run_id, min(c.page) - 1 AS k FROM cand c
         WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.run_id = c.run_id AND g.page = c.page) GROUP BY c.run_id),
lim AS (SELECT s.run_id, CASE WHEN p.plan_error IS NULL THEN least(s.k, greatest(1, p.planned_pages)) ELSE 0 END AS last_page
        FROM stop s JOIN plan2 p USING (run_id))
SELECT g.run_id, g.page, g.response_id, g.records FROM good g JOIN lim l USING (run_id) WHERE g.page <= l.last_page
"""
