"""API jobs from request to bronze, against a client that asks page by page. All responses are made up for the tests."""

from __future__ import annotations

import json
import math

import pytest

from ordermart import runs
from ordermart.plans.api import api_accepted_pages
from ordermart.plans.api_jobs import LANDED_TABLE, api_fetch_to_bronze_job, api_pages_landing_job, fetch_runs, http_transport, recorded_transport
from ordermart.sources.store import TableStore
from tests.rowkit import envelope, pages_df, record


def page(n, total=None, size=None, records=1):
    return envelope(n, [record(order_id=f"o{n}-{k}") for k in range(records)], total, size)


RESPONSES = {
    1: [(1, 200, page(1, 5, 1)), (2, 200, page(2)), (3, 200, page(3)), (4, 200, page(4)), (5, 200, page(5)), (6, 200, page(6))],
    2: [(1, 200, page(1, 9, 1)), (2, 200, page(2)), (3, 500, "down"), (4, 200, page(4))],
    3: [(1, 200, envelope(1, [], 4, 1)), (2, 200, page(2))],
    4: [(1, 401, "no"), (2, 200, page(2))],
    5: [(1, 200, page(1, 4, 1)), (3, 200, page(3))],
    6: [(1, 200, page(1, 4, 0)), (2, 200, page(2))],
    7: [(1, 200, page(1, records=3)), (2, 200, page(2))],
    8: [(1, 200, page(1, 2, 1)), (2, 200, envelope(2, [record(), record(price="12")]))],
    9: [(2, 200, page(2))],
    10: [(1, 200, page(1, 3, 1)), (2, 200, page(2)), (3, 200, "{broken")],
}


def in_turn(answers):
    """What a client gets from one run, page by page."""
    first, n = answers.get(1, (404, None)), 1
    seen = []
    while True:
        status, body = answers.get(n, (404, None))
        seen.append((n, status, body))
        try:
            good = status == 200 and len(json.loads(body)["dados"]) > 0
        except ValueError:
            good = False
        if not good:
            return seen
        start = json.loads(first[1])
        size = start.get("linhas_por_pagina", 1)
        if size == 0 or n >= math.ceil(start.get("total_linhas", 0) / size):
            return seen
        n += 1


@pytest.fixture()
def recorded(spark):
    rows = [(100 * run + i, run, n, status, i, body) for run, answers in RESPONSES.items() for i, (n, status, body) in enumerate(answers)]
    return pages_df(spark, [*rows, (9999, 2, 3, 200, 5000, page(3))])  # a later retry, which a fresh run never sees


@pytest.mark.parametrize("pages_at_once", [1, 2, 1000])
def test_rows_equal_those_of_a_page_by_page_client(spark, recorded, pages_at_once):
    found = fetch_runs(recorded, recorded_transport(recorded), pages_at_once).collect()
    expected = {(run, *row) for run, answers in RESPONSES.items() for row in in_turn({n: x for n, *x in answers})}
    assert {(r.run_id, r.page, r.status, r.body) for r in found} == expected
    assert len(found) == len(expected)


def test_landed_pages_serve_the_api_jobs(spark, recorded, scratch):
    store = TableStore(spark, scratch)
    for _ in range(2):
        landed = api_pages_landing_job(store, recorded, recorded_transport(recorded))
        pages = {tuple(r)[:2] for r in api_accepted_pages(landed).collect()}
        assert pages == {tuple(r)[:2] for r in api_accepted_pages(recorded).collect()}
    stored = store.read(*LANDED_TABLE)
    assert stored.count() == stored.select("response_id").distinct().count() == 2 * landed.count()
    assert stored.filter("fetched_at is null").count() == 0


def test_each_run_is_loaded_whole_or_not_at_all(spark, recorded, scratch):
    store = TableStore(spark, scratch)
    report = {r.run_id: tuple(r)[1:] for r in api_fetch_to_bronze_job(store, recorded, recorded_transport(recorded)).collect()}
    assert report == {
        1: ("loaded", 5, 5, 0, 5), 2: ("loaded", 2, 2, 0, 2), 3: ("empty", 0, 0, 0, 0), 4: ("empty", 0, 0, 0, 0),
        5: ("loaded", 1, 1, 0, 1), 6: ("empty", 0, 0, 0, 0), 7: ("loaded", 1, 3, 0, 3), 8: ("rejected", 2, 3, 1, 0),
        9: ("empty", 0, 0, 0, 0), 10: ("loaded", 2, 2, 0, 2),
    }
    assert store.read("bronze", "orders_raw").count() == 13
    none = recorded.limit(0)
    assert api_fetch_to_bronze_job(store, none, recorded_transport(none)).count() == 0
    assert store.read("bronze", "orders_raw").count() == 0


def test_a_live_api_is_asked_for_each_page_once(spark):
    bodies = {n: page(n, 3, 1) for n in (1, 2, 3, 4)}

    def fetch(options, n):
        return (200, bodies[n]) if options["url"] == "made-up" else (500, "")

    found = fetch_runs(spark.createDataFrame([(77,)], "run_id long"), http_transport({"url": "made-up"}, interval_s=0, fetch=fetch)).collect()
    assert sorted((r.run_id, r.page, r.status, r.body) for r in found) == [(77, n, 200, bodies[n]) for n in (1, 2, 3)]


def test_recorded_runs_of_a_folder(spark, sf_small):
    report = runs.api_fetch_to_bronze_job(spark, sf_small).collect()
    assert {r.status for r in report} <= {"loaded", "rejected", "empty"}
    assert sum(r.written_records for r in report) > 0
