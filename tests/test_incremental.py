"""Orders added to a star that an earlier load left. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ordermart import runs
from ordermart.plans.gold import DIM_PRODUCT_SCHEMA
from ordermart.plans.incremental import gold_incremental_load, seed_dimensions
from ordermart.sources.store import TableStore
from tests.rowkit import feed_df, feed_row

AT = "2024-01-01 00:00:00"


def orders(spark, *rows):
    return feed_df(spark, [feed_row(order_id=o, customer_id=c, product_id=p, **more) for o, c, p, more in rows])


def keys(store, table, natural, surrogate):
    return {r[0]: r[1] for r in store.read("gold", table).select(natural, surrogate).collect()}


def test_two_loads_keep_known_keys_and_number_new_ones_after_the_largest(spark, scratch):
    store = TableStore(spark, scratch)
    customers = spark.createDataFrame(
        [(70, "c5", "velha", "SP", 1), (9, "c0", "fica", None, None)],
        "cliente_sk bigint, customer_id string, customer_city string, customer_state string, customer_zip_code_prefix int",
    ).withColumn("ingestion_timestamp", F.lit(AT).cast("timestamp_ntz"))
    products = spark.createDataFrame([], DIM_PRODUCT_SCHEMA)
    seed_dimensions(store, customers, products)
    first = gold_incremental_load(store, orders(spark, ("o2", "c5", "p1", {"price": 1.005}), ("o1", "c9", "p1", {}), ("o3", "c1", "p2", {}), ("o4", "c1", "p2", {"order_status": None})))
    assert {tuple(r) for r in first.collect()} == {
        ("o2", 70, 1, False, True, Decimal("1.01"), Decimal("2.50")),
        ("o1", 72, 1, True, True, Decimal("10.00"), Decimal("2.50")),
        ("o3", 71, 2, True, True, Decimal("10.00"), Decimal("2.50")),
    }
    cities = {r.customer_id: r.customer_city for r in store.read("gold", "dim_cliente").collect()}
    assert cities == {"c0": "fica", "c1": "cidade", "c5": "cidade", "c9": "cidade"}

    more = orders(spark, ("o0", "c0", "p0", {}), ("o1", "c9", "p1", {"price": 3.0}))
    for is_new in (True, False):  # loaded twice, the second time has no effect
        second = gold_incremental_load(store, more)
        assert {tuple(r)[:5] for r in second.collect()} == {("o0", 9, 3, False, is_new), ("o1", 72, 1, False, False)}
        assert keys(store, "dim_cliente", "customer_id", "cliente_sk") == {"c0": 9, "c5": 70, "c1": 71, "c9": 72}
        assert keys(store, "dim_produto", "product_id", "produto_sk") == {"p1": 1, "p2": 2, "p0": 3}
        assert keys(store, "dim_revisao", "order_id_nk", "revisao_sk") == {"o1": 1, "o2": 2, "o3": 3, "o0": 4}
        assert keys(store, "fato_pedidos", "order_id", "fato_pedido_sk") == {"o1": 1, "o2": 2, "o3": 3, "o0": 4}
    assert store.read("gold", "fato_pedidos").filter("order_id = 'o1'").first().price == Decimal("3.00")


def test_a_refused_load_changes_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    gold_incremental_load(store, orders(spark, ("o1", "c1", "p1", {})))
    before = {name: store.segments("gold", name) for name in ("dim_cliente", "dim_produto", "dim_revisao", "fato_pedidos")}
    conflicting = orders(spark, ("o2", "c1", "p1", {}), ("o3", "c1", "p1", {"customer_city": "outra"}))
    assert gold_incremental_load(store, conflicting).count() == 0
    assert {name: store.segments("gold", name) for name in before} == before
    assert gold_incremental_load(store, conflicting.limit(0)).count() == 0
    assert keys(store, "fato_pedidos", "order_id", "fato_pedido_sk") == {"o1": 1}


def test_archive_joins_the_earlier_dimensions(spark, sf_small):
    got = runs.gold_incremental_load(spark, sf_small)
    earlier = {r.customer_id: r.cliente_sk for r in spark.read.parquet(f"{sf_small}/dim_customer_prev.parquet").collect()}
    archive = {r.order_id: r for r in spark.read.parquet(f"{sf_small}/order_archive.parquet").where("order_status <> 'unavailable'").collect()}
    new = sorted({r.customer_id for r in archive.values()} - earlier.keys())
    expected = earlier | {c: max(earlier.values()) + 1 + i for i, c in enumerate(new)}
    rows = got.collect()
    assert len(rows) == len(archive)
    assert all(r.cliente_sk == expected[archive[r.order_id].customer_id] for r in rows)
    assert all(r.customer_is_new == (archive[r.order_id].customer_id not in earlier) for r in rows)
