"""The monthly report kept current over several runs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ordermart.plans.restatements import LOG_TABLE, MONTHLY_TABLE, monthly_sales_restatements
from ordermart.sources import read_order_feed
from ordermart.sources.store import TableStore
from tests.rowkit import feed_df, feed_row


def landed(day, order_id, **more):
    return feed_row(order_id=order_id, batch_id=day, landed_at=dt.datetime(2018, 1, 20) + dt.timedelta(days=day), **more)


def test_a_load_restates_only_months_it_changes(spark, scratch):
    store = TableStore(spark, scratch)
    first = [landed(1, "o1"), landed(1, "o2", order_purchase_timestamp="2017-12-31 23:59:59")]
    resent = [landed(2, "o1")]
    lower = [landed(20, "o1", price=4.0), landed(20, "o2", order_status="unavailable")]
    late = [{**landed(21, "o1", price=9.0), "batch_id": 3}]  # landed last, but extracted before the batch that counts
    monthly_sales_restatements(store, feed_df(spark, first))
    monthly_sales_restatements(store, feed_df(spark, first + resent))
    log = monthly_sales_restatements(store, feed_df(spark, first + resent + lower + late))
    day = {n: dt.datetime(2018, 1, 20) + dt.timedelta(days=n) for n in (1, 20)}
    assert {tuple(r) for r in log.collect()} == {
        (day[1], "2018-01", 0, 1, Decimal("0.00"), Decimal("10.00"), False),
        (day[1], "2017-12", 0, 1, Decimal("0.00"), Decimal("10.00"), True),
        (day[20], "2018-01", 1, 1, Decimal("10.00"), Decimal("4.00"), True),
        (day[20], "2017-12", 1, 0, Decimal("10.00"), Decimal("0.00"), True),
    }
    assert {tuple(r) for r in store.read(*MONTHLY_TABLE).collect()} == {("2018-01", 1, Decimal("4.00")), ("2017-12", 0, Decimal("0.00"))}


def test_runs_in_parts_end_as_one_run(spark, scratch, sf_small):
    feed = read_order_feed(spark, sf_small)
    days = [r.landed_at for r in feed.select("landed_at").distinct().orderBy("landed_at").collect()]
    parts, whole = TableStore(spark, f"{scratch}/parts"), TableStore(spark, f"{scratch}/whole")
    for last in (days[len(days) // 3], days[len(days) // 2], days[-1], days[-1]):
        monthly_sales_restatements(parts, feed.filter(feed.landed_at <= last))
    monthly_sales_restatements(whole, feed)
    for table in (LOG_TABLE, MONTHLY_TABLE):
        assert sorted(map(tuple, parts.read(*table).collect())) == sorted(map(tuple, whole.read(*table).collect()))
