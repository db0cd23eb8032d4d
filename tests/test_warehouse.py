"""Loads of the whole star, the cube over it, and jobs on names and texts. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ordermart import runs
from ordermart.plans import gold, jobs, silver, texts, warehouse
from ordermart.plans.bronze import bronze_orders
from ordermart.sources.store import TableStore
from tests.rowkit import feed_df, feed_row


def test_round_trip_restores_archived_orders(spark, sf_small):
    got = runs.gold_star_round_trip(spark, sf_small)
    archive = spark.read.parquet(f"{sf_small}/order_archive.parquet").where("order_status <> 'unavailable'")
    keys = ["order_id", "customer_id", "product_id"]
    assert sorted(got.select(*keys).collect()) == sorted(archive.select(*keys).collect())
    assert got.count() > 0


def test_round_trip_of_conflicting_orders_is_empty(spark, scratch):
    rows = [feed_row(order_id="a"), feed_row(order_id="b", customer_city="outra")]
    assert warehouse.gold_star_round_trip(TableStore(spark, scratch), feed_df(spark, rows)).collect() == []


def test_cube_has_all_subtotals(spark, scratch):
    rows = [
        feed_row(order_id="a", customer_id="c1", review_score=1.0, price=1.0),
        feed_row(order_id="b", customer_id="c2", customer_state=None, review_score=float("nan"), price=2.0),
        feed_row(order_id="c", customer_id="c1", review_score=4.0, price=float("nan"), order_purchase_timestamp=None),
    ]
    store = TableStore(spark, scratch)
    assert warehouse.load_star(store, feed_df(spark, rows))
    cube = {tuple(r[:6]): tuple(r[6:]) for r in warehouse.star_sales_cube(store).collect()}
    assert cube[(None, None, None, True, True, True)] == (3, Decimal("3.00"), Decimal("7.50"), 2.5)
    assert cube[(None, None, "casa", True, False, False)] == (1, Decimal("2.00"), Decimal("2.50"), None)
    assert cube[(None, "SP", None, False, False, True)] == (1, Decimal("0.00"), Decimal("2.50"), 4.0)
    levels = {flags: sum(v[0] for k, v in cube.items() if k[3:] == flags) for flags in {k[3:] for k in cube}}
    assert len(levels) == 8 and set(levels.values()) == {3}


def test_quarantine_holds_every_order_that_breaks_a_rule(spark, scratch):
    rows = [
        feed_row(order_id="good", customer_id="c1"),
        feed_row(order_id="moved1", customer_id="c2"),
        feed_row(order_id="moved2", customer_id="c2", customer_city="outra"),
        feed_row(order_id="items", customer_id="c3"),
        feed_row(order_id="items", customer_id="c3"),
        feed_row(order_id=None, customer_id="c4", product_id=None),
    ]
    store = TableStore(spark, scratch)
    got = {r["order_id"]: tuple(r[1:]) for r in warehouse.gold_load_with_quarantine(store, feed_df(spark, rows)).collect()}
    assert got == {
        "good": (1, "loaded", False, False, False, False),
        "moved1": (1, "quarantined", True, False, False, False),
        "moved2": (1, "quarantined", True, False, False, False),
        "items": (2, "quarantined", False, False, False, True),
        None: (1, "quarantined", False, True, True, True),
    }
    assert [r["order_id"] for r in store.read("gold", "fato_pedidos").collect()] == ["good"]
    assert store.read(*warehouse.QUARANTINE_TABLE).count() == 5


def test_orders_stay_in_place_while_conflicting_customers_and_products_are_marked(spark, monkeypatch):
    rows = [
        feed_row(order_id="a", customer_id="c1"),
        feed_row(order_id="b", customer_id="c2", product_id="p2"),
        feed_row(order_id="c", customer_id="c2", product_id="p2", customer_city="outra", product_weight_g=1.0),
    ]
    tables = silver.silver_tables(bronze_orders(feed_df(spark, rows)))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = []
        for most, moved in ((warehouse.BROADCAST_KEYS, False), (0, True)):
            monkeypatch.setattr(warehouse, "BROADCAST_KEYS", most)
            marked = warehouse._with_reasons(tables)
            plan = marked._jdf.queryExecution().executedPlan().toString()
            assert ["hashpartitioning(customer_id" in plan, "hashpartitioning(product_id" in plan] == [moved, moved]
            found.append(sorted(marked.select("order_id", "bad_customer", "bad_product").collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found[0] == found[1] == [("a", False, False), ("b", True, True), ("c", True, True)]


def test_keys_are_valid_if_neither_null_nor_repeated(spark):
    for keys, valid in ((["a", "b"], True), ([], True), (["a", "a"], False), (["a", None], False)):
        assert gold.key_is_valid(spark.createDataFrame([(key,) for key in keys], "key string"), "key") is valid


@pytest.mark.parametrize("failing", ["load_bronze", "_silver_counts", "refresh_gold"])
def test_daily_run_stops_after_a_failing_layer(spark, scratch, monkeypatch, caplog, failing):
    store, feed = TableStore(spark, scratch), feed_df(spark, [feed_row()])

    def fail(*args, **kwargs):
        raise OSError("disk is full")

    monkeypatch.setattr(jobs, failing, fail)
    layers = {r["layer"]: (r["row_count"], r["status"]) for r in jobs.daily_end_to_end_run(store, feed).collect()}
    at = ["load_bronze", "_silver_counts", "refresh_gold"].index(failing)
    expected = [(1, "loaded")] * at + [(0, "rejected")] + [(0, "skipped")] * (2 - at)
    assert [layers[x] for x in ("bronze", "silver", "gold")] == expected
    assert "disk is full" in caplog.text and not store.exists("gold", "fato_pedidos")


def test_complaint_words(spark):
    rows = [
        feed_row(order_id="a", review_score=1.0, review_comment_title="PÉSSIMO", review_comment_message="péssimo, não chegou!"),
        feed_row(order_id="b", review_score=5.0, review_comment_message="chegou2dias"),
        feed_row(order_id="c", review_score=float("nan"), review_comment_message="nada"),
    ]
    found = texts.review_complaint_words(silver.silver_reviews(bronze_orders(feed_df(spark, rows))))
    assert {tuple(r) for r in found.collect()} == {
        ("péssimo", 1, 1.0, 1.0), ("não", 1, 1.0, 1.0), ("chegou", 2, 3.0, 0.5), ("dias", 1, 5.0, 0.0),
    }


def test_city_spellings(spark):
    cities = [("1", "são paulo"), ("2", "são paulo"), ("3", " SAO  PAULO"), ("4", " "), ("5", None), ("6", "Santos"), ("7", "SANTOS")]
    rows = [feed_row(customer_id=c, customer_city=city) for c, city in cities] + [feed_row(customer_id="8", customer_city="sao paulo", customer_state=None)]
    found = texts.city_name_standardisation(silver.silver_customers(bronze_orders(feed_df(spark, rows))))
    assert {tuple(r) for r in found.collect()} == {
        ("SP", "são paulo", 2, "são paulo", False),
        ("SP", " SAO  PAULO", 1, "são paulo", True),
        ("SP", "Santos", 1, "SANTOS", True),
        ("SP", "SANTOS", 1, "SANTOS", False),
        (None, "sao paulo", 1, "sao paulo", False),
    }
