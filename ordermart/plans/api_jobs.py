"""The API jobs, from request to bronze.

A paging run asks for pages 1, 2, ... in turn and stops after the first
response that isn't a good page, or after the last planned one. Here many runs,
and blocks of pages of each, are asked for at once. A block's first bad page then
ends its run: what a client asking in turn would not have seen is dropped, and the
run asks for no further block.

Who answers is a *transport*: a function from requests (``run_id``, ``page``) to
the same rows with ``status``, ``body`` and ``fetched_at``.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.lineage import materialize
from ordermart.plans.api import accepted_pages, page_plan
from ordermart.plans.bronze import bronze_orders
from ordermart.plans.gold import AtType
from ordermart.plans.jobs import BRONZE_TABLE
from ordermart.schemas import FEED_COLUMNS
from ordermart.sources.api import parse_envelopes, record_count, unnest_records
from ordermart.sources.paged_api import fetch_page
from ordermart.sources.store import TableStore

Transport = Callable[[DataFrame], DataFrame]

LANDED_TABLE = ("bronze", "api_pages")
LANDED_COLUMNS = ["response_id", "run_id", "page", "status", "fetched_at", "body"]
PAGES_AT_ONCE = 1000


def http_transport(options: dict[str, str], interval_s: float = 1.0, fetch: Callable = fetch_page) -> Transport:
    """Ask a live API, with ``interval_s`` seconds between calls over all tasks that run together.

    ``options`` are those of the paged API source: the ``url``, and in
    ``token_env`` the variable that holds the token on the workers. The token is
    in no row, plan or error text.
    """

    def answer(requests: DataFrame) -> DataFrame:
        pause = interval_s * requests.sparkSession.sparkContext.defaultParallelism

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for run_id, page in zip(*(batch[c].to_pylist() for c in ("run_id", "page"))):
                    time.sleep(pause)
                    status, body = fetch(options, page)
                    row = {"run_id": run_id, "page": page, "status": status, "body": body, "fetched_at": _dt.datetime.now()}
                    yield pa.RecordBatch.from_pylist([row], schema=schema)

        names = {"run_id": pa.int64(), "page": pa.int32(), "status": pa.int32(), "body": pa.string(), "fetched_at": pa.timestamp("us")}
        schema = pa.schema(names)
        return requests.mapInArrow(ask, "run_id long, page int, status int, body string, fetched_at timestamp_ntz")

    return answer


def recorded_transport(responses: DataFrame) -> Transport:
    """Answer as recorded: with the earliest response to a page of a run, or else with 404 and no body."""
    first = F.min_by(F.struct("status", "body"), F.struct("fetched_at", "response_id")).alias("first")
    recorded = responses.groupBy("run_id", "page").agg(first).select("run_id", "page", "first.*")

    def answer(requests: DataFrame) -> DataFrame:
        found = requests.join(recorded, ["run_id", "page"], "left")
        status = F.coalesce("status", F.lit(404)).alias("status")
        return found.select("run_id", "page", status, "body", F.localtimestamp().alias("fetched_at"))

    return answer


def _is_good(response: DataFrame) -> DataFrame:
    parsed = parse_envelopes(response)
    return parsed.withColumn("good", (F.col("status") == 200) & (record_count(F.col("env")) > 0)).drop("env", "is_envelope")


def fetch_runs(runs: DataFrame, transport: Transport, pages_at_once: int = PAGES_AT_ONCE) -> DataFrame:
    """All responses that a client gets that asks for each run's pages in turn, the last one included."""
    first = materialize(_is_good(transport(runs.select("run_id", F.lit(1).alias("page")).distinct())))
    plan = page_plan(first.withColumn("response_id", F.lit(0))).select("run_id", F.col("planned_pages").cast("int").alias("last"))
    going = materialize(first.filter("good").select("run_id").join(plan, "run_id"))
    answered, start = [first], 2
    while not (going := going.filter(F.col("last") >= start)).isEmpty():
        pages = F.sequence(F.lit(start), F.least(F.lit(start + pages_at_once - 1), F.col("last")))
        block = materialize(_is_good(transport(going.select("run_id", F.explode(pages).alias("page")))))
        stops = block.filter(~F.col("good")).groupBy("run_id").agg(F.min("page").alias("stop"))
        seen = block.join(stops, "run_id", "left").filter(F.col("page") <= F.coalesce("stop", "page"))
        answered.append(seen.drop("stop"))
        going = going.join(stops, "run_id", "left_anti")
        start += pages_at_once
    return reduce(DataFrame.unionByName, answered).drop("good")


def api_pages_landing_job(
    store: TableStore, runs: DataFrame, transport: Transport, pages_at_once: int = PAGES_AT_ONCE
) -> DataFrame:
    """Fetch all runs and append their responses to the stored landing table; returns the rows appended."""
    last = 0
    if store.exists(*LANDED_TABLE):
        last = store.read(*LANDED_TABLE).agg(F.max("response_id")).first()[0] or 0
    responses = fetch_runs(runs, transport, pages_at_once)
    numbered = responses.withColumn("response_id", F.monotonically_increasing_id() + F.lit(last + 1))
    path, _ = store.append_segment(numbered.select(*LANDED_COLUMNS), *LANDED_TABLE)
    return store.spark.read.parquet(path)


def api_fetch_to_bronze_job(
    store: TableStore, runs: DataFrame, transport: Transport, at: AtType = None, pages_at_once: int = PAGES_AT_ONCE
) -> DataFrame:
    """Fetch all runs, and replace bronze with the records of every run that has no corrupt one.

    A run is loaded as a whole or not at all, and one run's corrupt records
    don't keep others out. All loaded runs are published in one commit.
    Returns one row per run with its status and counts.
    """
    landed = api_pages_landing_job(store, runs, transport, pages_at_once)
    pages = accepted_pages(landed)
    kept = pages.groupBy("run_id").agg(F.count("*").alias("pages"), F.sum("records").cast("bigint").alias("records"))
    records = materialize(unnest_records(pages))
    corrupt = records.groupBy("run_id").agg(F.count_if("corrupt").alias("corrupt_records"))
    counts = landed.select("run_id").distinct().join(kept, "run_id", "left").join(corrupt, "run_id", "left").na.fill(0)
    status = F.when(F.col("pages") == 0, "empty").when(F.col("corrupt_records") > 0, "rejected").otherwise("loaded")
    report = materialize(counts.withColumn("status", status))
    whole = records.join(report.filter("status = 'rejected'").select("run_id"), "run_id", "left_anti")
    written = store.overwrite(bronze_orders(whole.select(*FEED_COLUMNS), at), *BRONZE_TABLE)
    report = report.withColumn("written_records", F.when(F.col("status") == "loaded", F.col("records")).otherwise(0))
    if written != (report.agg(F.sum("written_records")).first()[0] or 0):
        raise RuntimeError("bronze does not hold as many rows as the loaded runs have records")
    return report.select("run_id", "status", "pages", "records", "corrupt_records", "written_records")
