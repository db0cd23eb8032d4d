"""The anonymised export against SQL that shows ids, and its tokens and checks."""

from __future__ import annotations

import os

import duckdb
import pytest

from ordermart.plans.bronze import bronze_orders
from ordermart.plans.export import EXPORTED_ROWS_SQL, anonymised_order_export, crowded_enough, exported_rows
from ordermart.sources import read_order_feed
from ordermart.sources.store import TableStore
from tests.frames import assert_same_rows, rows_of_duck, rows_of_spark
from tests.rowkit import feed_df, feed_row

SHOWN = ["place_level", "customer_state", "customer_city", "customer_zip_code_prefix", "product_category_name", "ANO_MES", "price"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_equal_those_of_the_reference_sql(spark, scratch, data_root, folder):
    source = os.path.join(data_root, folder)
    if not os.path.isdir(source):
        pytest.skip(f"no folder {folder}")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW order_feed AS SELECT * FROM read_parquet('{source}/order_feed.parquet')")
    expected = con.sql(f"SELECT {', '.join(SHOWN)} FROM ({EXPORTED_ROWS_SQL})")
    got = anonymised_order_export(TableStore(spark, scratch), bronze_orders(read_order_feed(spark, source)))
    assert_same_rows(rows_of_spark(got.select(*SHOWN)), rows_of_duck(expected), SHOWN)
    ids = con.sql(f"SELECT count(DISTINCT order_id), count(DISTINCT customer_id) FROM ({EXPORTED_ROWS_SQL})").fetchall()[0]
    assert ids == (got.select("order_token").distinct().count(), got.select("customer_token").distinct().count())


def test_levels_and_tokens(spark):
    """Ten customers share a zip, nine more the city, one more the state, and one is alone. All made up."""
    places = [("SP", "a", 1)] * 10 + [("SP", "a", 2)] * 9 + [("SP", "a", None), ("SP", "b", 3), (None, "a", 1)]
    rows = [
        feed_row(order_id=f"o{i}", customer_id=f"c{i}", customer_state=s, customer_city=c, customer_zip_code_prefix=z)
        for i, (s, c, z) in enumerate(places)
    ]
    bronze = bronze_orders(feed_df(spark, rows))
    found = exported_rows(bronze, "a secret made up for the test").collect()
    levels = sorted((r.place_level, r.customer_state, r.customer_city, r.customer_zip_code_prefix) for r in found if r.place_level != "country")
    assert levels == [("city", "SP", "a", None)] * 10 + [("zip", "SP", "a", 1)] * 10
    assert sum(r.place_level == "country" and r.customer_state is None for r in found) == 2
    again = {r.order_token for r in exported_rows(bronze, "a secret made up for the test").collect()}
    assert again == {r.order_token for r in found}
    assert not again & {r.order_token for r in exported_rows(bronze, "another one").collect()}
    assert crowded_enough(exported_rows(bronze, "x"))
    assert not crowded_enough(exported_rows(bronze, "x").filter("place_level = 'zip'").limit(9))
