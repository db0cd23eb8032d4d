"""One star from three sources. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ordermart import runs
from ordermart.plans import all_sources
from ordermart.plans.bronze import bronze_orders
from ordermart.plans.items import current_order_items
from ordermart.sources import feed, read_order_feed
from ordermart.sources.store import TableStore
from tests.rowkit import envelope, feed_df, feed_row, pages_df, record
from tests.test_plans import plan_text


def test_conflicts_are_settled_by_the_latest_purchase(spark, scratch):
    feed = [
        feed_row(order_id="o1", customer_state="RJ", order_purchase_timestamp="2018-01-01 00:00:00"),
        feed_row(order_id="o1", customer_state="SP", order_purchase_timestamp="2018-02-01 00:00:00", batch_id=2, price=1.005),
        feed_row(order_id="o1", customer_state="SP", order_purchase_timestamp="2018-02-01 00:00:00", batch_id=2, price=1.005),
        feed_row(order_id="o1", customer_state="SP", order_purchase_timestamp="2018-02-01 00:00:00", batch_id=2, price=float("nan")),
        feed_row(order_id="o2", product_id=None),
    ]
    archive = [
        feed_row(order_id="o3", customer_state="MG", order_purchase_timestamp="2018-03-01 00:00:00", product_category_name=None),
        feed_row(order_id="o3", customer_state="BA", order_purchase_timestamp="2018-03-01 00:00:00", product_category_name="lar"),
        feed_row(order_id="o4", order_status="unavailable"),
    ]
    good = record(order_id="o5", customer_id="c2", customer_state=None, order_purchase_timestamp="nan", price=3.0)
    pages = pages_df(spark, [(1, 1, 1, 200, 0, envelope(1, [good, good, record(order_id="o6", price="much")], total=3, size=10))])
    store = TableStore(spark, scratch)
    got = all_sources.all_sources_gold_load(store, feed_df(spark, feed), feed_df(spark, archive), pages)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("api", "o5", "c2", "p1", None, "lar", 1, Decimal("3.00"), Decimal("2.50")),
        ("archive", "o3", "c1", "p1", "BA", "lar", 2, Decimal("20.00"), Decimal("5.00")),
        ("feed", "o1", "c1", "p1", "BA", "lar", 2, Decimal("1.01"), Decimal("5.00")),
    ]
    counts = {r.source: (r.rows, r.quarantined) for r in store.read(*all_sources.COUNTS_TABLE).collect()}
    assert counts == {"feed": (3, 1), "archive": (2, 0), "api": (2, 1)}
    reasons = {(r.source, r.order_id, r.reason) for r in store.read(*all_sources.QUARANTINE_TABLE).collect()}
    assert reasons == {("feed", "o2", "no product_id"), ("api", "o6", "corrupt")}


def test_all_items_of_the_feed_arrive(spark, sf_small):
    got = runs.all_sources_gold_load(spark, sf_small)
    items = {r.source: r.items for r in got.groupBy("source").agg(F.sum("items").alias("items")).collect()}
    current = current_order_items(bronze_orders(read_order_feed(spark, sf_small)))
    assert items["feed"] == current.filter("customer_id is not null and product_id is not null").count()
    assert items.keys() == {"feed", "archive", "api"}
    assert got.groupBy("customer_id").agg(F.count_distinct("customer_state").alias("n")).filter("n > 1").isEmpty()
    assert got.count() == got.select("source", *all_sources.IDS).distinct().count()


def test_current_rows_of_the_feed_are_made_distinct_once(spark, sf_small):
    tables = [read(spark, sf_small) for read in (feed.read_order_feed, feed.read_order_archive, feed.read_api_pages)]
    # A plan is printed from its end: once the sources are put together, nothing is grouped any more.
    assert "Aggregate" not in plan_text(all_sources.source_rows(*tables)).split("Union")[0]
