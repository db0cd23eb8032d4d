"""Customer reach from merged sketches, against exact counts."""

from __future__ import annotations

from itertools import product

from ordermart import runs
from ordermart.plans.items import current_order_items
from ordermart.plans.bronze import bronze_orders
from ordermart.plans.reach import add_to_reach, customer_reach_cube
from ordermart.sources.store import TableStore
from tests.rowkit import feed_df, feed_row


def exact(items):
    groups = {}
    for r in items.filter("customer_id is not null").collect():
        month = r.order_purchase_timestamp and r.order_purchase_timestamp.strftime("%Y-%m")
        for flags in product([False, True], repeat=3):
            cell = [None if flag else value for flag, value in zip(flags, (month, r.customer_state, r.product_category_name))]
            groups.setdefault((*cell, *flags), set()).add(r.customer_id)
    return {key: len(customers) for key, customers in groups.items()}


def check(found, expected):
    found = {tuple(r)[:6]: r.approx_customers for r in found.collect()}
    assert found.keys() == expected.keys()
    for key, count in expected.items():
        assert abs(found[key] - count) <= (2 if count < 40 else 0.05 * count), key


def test_every_subtotal_is_near_the_exact_count(spark, sf_mid):
    check(runs.customer_reach_cube(spark, sf_mid), exact(runs.current_order_items(spark, sf_mid)))


def test_later_orders_join_the_stored_sketches(spark, scratch):
    store = TableStore(spark, scratch)
    rows = [  # made up for the test
        [feed_row(order_id="a", customer_id="c1"), feed_row(order_id="b", customer_id="c2", customer_state=None)],
        [feed_row(order_id="c", customer_id="c1", order_purchase_timestamp=None), feed_row(order_id="d", customer_id=None)],
    ]
    for part in rows:
        add_to_reach(store, current_order_items(bronze_orders(feed_df(spark, part))))
    check(customer_reach_cube(store), exact(current_order_items(bronze_orders(feed_df(spark, rows[0] + rows[1])))))
    empty = TableStore(spark, scratch + "/empty")
    add_to_reach(empty, current_order_items(bronze_orders(feed_df(spark, []))))
    assert customer_reach_cube(empty).count() == 0
