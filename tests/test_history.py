"""As-of joins against a brute-force lookup, and a star with customer history. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ordermart.operators.as_of import as_of_join
from ordermart.plans.history import FACT_TABLE, gold_history_load
from ordermart.sources.store import TableStore
from tests.rowkit import feed_df, feed_row


def by_hand(left, right):
    """(id, value) per left row: the last right row of its key by (time, place), None as the earliest time."""
    found = []
    for key, time, row_id in left:
        fitting = [r for r in right if key is not None and r[0] == key and (r[1] is None or (time is not None and r[1] <= time))]
        best = max(fitting, key=lambda r: (r[1] is not None, r[1] or 0, r[2]), default=None)
        found.append((row_id, best and best[3]))
    return sorted(found)


@pytest.mark.parametrize("seed", [1, 2])
def test_as_of_join_equals_a_lookup_row_by_row(spark, seed):
    """One key holds most rows on both sides, so its ranges cross partitions."""
    pick = random.Random(seed)

    def key():
        return pick.choice(["hot"] * 12 + ["a", "b", "c", "only-left", None])

    def time():
        return pick.choice([None, *range(40)])

    left = [(key(), time(), i) for i in range(600)]
    right = [(k if k != "only-left" else "only-right", time(), i, f"v{i}") for i, k in enumerate(key() for _ in range(60))]
    got = as_of_join(
        spark.createDataFrame(left, "k string, bought int, id int"), spark.createDataFrame(right, "k string, since int, place int, value string"),
        key="k", left_time="bought", right_time="since", right_order="place",
    )
    assert got.columns == ["k", "bought", "id", "place", "value"]
    assert sorted((r.id, r.value) for r in got.collect()) == by_hand(left, right)


def test_as_of_join_of_empty_sides(spark):
    left = spark.createDataFrame([("a", 1)], "k string, bought int")
    right = spark.createDataFrame([("a", 1, 1)], "k string, since int, place int")
    names = {"key": "k", "left_time": "bought", "right_time": "since", "right_order": "place"}
    assert as_of_join(left.limit(0), right, **names).count() == 0
    assert [tuple(r) for r in as_of_join(left, right.limit(0), **names).collect()] == [("a", 1, None)]


def moved(customer, city, day):
    return feed_row(order_id=f"f-{customer}-{day}", customer_id=customer, customer_city=city, batch_id=day, landed_at=dt.datetime(2018, 3, day))


def order(order_id, customer, bought, **more):
    return feed_row(order_id=order_id, customer_id=customer, order_purchase_timestamp=bought, **more)


ORDERS = [
    order("before", "c1", "2017-01-01 00:00:00"),
    order("second", "c1", "2018-03-05 00:00:00"),
    order("just-before", "c1", "2018-03-04 23:59:59"),
    order("undated", "c1", "nan"),
    order("stranger", "c2", "2018-03-09 10:00:00", customer_city="longe"),
    order("stranger-too", "c2", "2018-03-09 10:00:00", customer_city="aqui"),
    order("dropped", "c1", "2018-03-09 10:00:00", order_status="unavailable"),
]


def test_orders_keep_the_version_valid_at_purchase(spark, scratch):
    store = TableStore(spark, scratch)
    feed = [moved("c1", "velha", 1), moved("c1", "nova", 5)]
    got = {r.order_id: r for r in gold_history_load(store, feed_df(spark, ORDERS), feed_df(spark, feed)).collect()}
    expected = {
        "before": (1, "velha"), "second": (2, "nova"), "just-before": (1, "velha"), "undated": (1, "velha"),
        "stranger": (1, "aqui"), "stranger-too": (1, "aqui"),
    }
    assert {o: (r.version, r.customer_city) for o, r in got.items()} == expected
    assert len({r.cliente_sk for r in got.values()}) == 3

    # A later move changes no order bought before it.
    again = gold_history_load(store, feed_df(spark, ORDERS), feed_df(spark, [*feed, moved("c1", "outra", 20)])).collect()
    assert {r.order_id: (r.version, r.customer_city) for r in again} == expected


def test_a_repeated_order_writes_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    feed = feed_df(spark, [moved("c1", "velha", 1)])
    assert gold_history_load(store, feed_df(spark, [*ORDERS, ORDERS[0]]), feed).count() == 0
    assert not store.exists(*FACT_TABLE)
