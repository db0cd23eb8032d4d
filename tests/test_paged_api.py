"""The paged API source, replaying made-up responses from a folder."""

from __future__ import annotations

import json
import os

from ordermart.plans import api
from ordermart.sources.paged_api import land_responses, read_paged_api
from tests.rowkit import record


def _write(folder, page, body, status=None):
    with open(os.path.join(folder, f"page-{page}.json"), "w", encoding="utf-8") as f:
        f.write(body)
    if status is not None:
        with open(os.path.join(folder, f"page-{page}.status"), "w") as f:
            f.write(str(status))


def _envelope(page, n, total, size):
    # Made-up records for the test.
    return json.dumps({"pagina": page, "total_linhas": total, "linhas_por_pagina": size,
                       "dados": [record(order_id=f"p{page}r{i}") for i in range(n)]})


def test_reads_all_planned_pages_in_parallel(spark, scratch):
    for p in range(1, 6):
        _write(scratch, p, _envelope(p, 2, 10, 2))
    df = read_paged_api(spark, transport="files", path=scratch, interval_s=0, pages_per_partition=2)
    assert df.rdd.getNumPartitions() == 3
    rows = sorted((r["page"], r["status"]) for r in df.collect())
    assert rows == [(p, 200) for p in range(1, 6)]


def test_stops_at_first_bad_page_and_feeds_the_api_jobs(spark, scratch):
    for p in range(1, 6):
        _write(scratch, p, _envelope(p, 2, 10, 2))
    _write(scratch, 3, "<html>error</html>", status=500)
    responses = read_paged_api(spark, transport="files", path=scratch, interval_s=0, pages_per_partition=10)
    assert sorted(r["page"] for r in responses.collect()) == [1, 2, 3]
    landed = land_responses(responses, run_id=7, first_response_id=100)
    kept = {(r["run_id"], r["page"]) for r in api.api_accepted_pages(landed).collect()}
    assert kept == {(7, 1), (7, 2)}
