"""The audit of paging runs, on responses made up for the test."""

from __future__ import annotations

import datetime as dt

from ordermart.plans.api import api_run_audit
from tests.rowkit import envelope, pages_df, record


def test_what_each_run_fetched_and_kept(spark):
    two, one = [record(order_id="a"), record(order_id="b")], [record(order_id="c")]
    responses = [
        (1, 1, 1, 200, 0, envelope(1, two, total=5, size=2)),
        (2, 1, 2, 500, 1, "failed"),
        (3, 1, 3, 200, 2, envelope(3, one)),
        (4, 1, 2, 200, 9, envelope(2, two)),  # fetched again later
        (5, 2, 1, 401, 3, None),
        (6, 3, 1, 200, 4, envelope(1, one, total=1, size=10)),
    ]
    start = dt.datetime(2018, 1, 1)

    def minute(n):
        return start + dt.timedelta(minutes=n)

    assert sorted(map(tuple, api_run_audit(pages_df(spark, responses)).collect())) == [
        (1, 4, 1, minute(0), minute(9), 3, 1, 2, 3, 5),
        (2, 1, 1, minute(3), minute(3), None, 0, 0, 0, 0),
        (3, 1, 0, minute(4), minute(4), 1, 1, 1, 1, 1),
    ]
