"""Jobs that write: all-or-nothing gold, reruns, restarts and increments."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pytest

from ordermart.plans import api, gold, jobs, state
from ordermart.plans.bronze import bronze_orders
from ordermart.schemas import ORDER_FEED_SCHEMA
from ordermart.sources.store import TableStore
from ordermart.streaming import jobs as sj
from tests.rowkit import envelope, feed_df, feed_row, pages_df, record


def _clean_rows():
    return [
        feed_row(order_id=f"o{i:02d}", customer_id=f"c{i % 4}", product_id=f"p{i % 3}", customer_city=f"city{i % 4}",
                 product_photos_qty=float(i % 3 + 1), price=10.0 + i)
        for i in range(9)
    ]


def _table_rows(store, layer, name):
    return sorted(tuple(r) for r in store.read(layer, name).collect())


def test_rejected_gold_load_keeps_previous_gold(spark, scratch):
    store = TableStore(spark, scratch)
    jobs.load_bronze(store, feed_df(spark, _clean_rows()))
    jobs.silver_layer_job(store)
    report = {r["table_name"]: r for r in jobs.gold_full_refresh(store).collect()}
    assert {r["status"] for r in report.values()} == {"loaded"}
    assert report["fato_pedidos"]["row_count"] == 9
    before = {n: _table_rows(store, "gold", n) for n in gold.GOLD_TABLES}
    bad = _clean_rows() + [feed_row(order_id="o00", product_id="p9")]
    jobs.load_bronze(store, feed_df(spark, bad))
    jobs.silver_layer_job(store)
    report = {r["table_name"]: r for r in jobs.gold_full_refresh(store).collect()}
    assert {r["status"] for r in report.values()} == {"rejected"}
    assert {r["row_count"] for r in report.values()} == {0}
    assert {n: _table_rows(store, "gold", n) for n in gold.GOLD_TABLES} == before


def test_rerun_gives_identical_tables(spark, scratch):
    store = TableStore(spark, scratch)
    jobs.load_bronze(store, feed_df(spark, _clean_rows()))
    jobs.silver_layer_job(store)
    jobs.gold_full_refresh(store)
    first = {n: _table_rows(store, "gold", n) for n in gold.GOLD_TABLES}
    jobs.silver_layer_job(store)
    jobs.gold_full_refresh(store)
    assert {n: _table_rows(store, "gold", n) for n in gold.GOLD_TABLES} == first


def test_daily_run_reports_every_layer(spark, scratch):
    out = jobs.daily_end_to_end_run(TableStore(spark, scratch), feed_df(spark, _clean_rows()))
    rows = {(r["layer"], r["table_name"]): (r["row_count"], r["status"]) for r in out.collect()}
    assert rows[("bronze", "orders_raw")] == (9, "loaded")
    assert rows[("silver", "tb_pedidos")] == (9, "loaded")
    assert rows[("gold", "fato_pedidos")] == (9, "loaded")
    assert len(rows) == 9


def test_empty_feed_gives_empty_tables_with_schemas(spark, scratch):
    store = TableStore(spark, scratch)
    out = jobs.daily_end_to_end_run(store, spark.createDataFrame([], ORDER_FEED_SCHEMA))
    assert {r["row_count"] for r in out.collect()} == {0}
    assert store.read("silver", "tb_pedidos").count() == 0
    assert "ingestion_timestamp" in store.read("bronze", "orders_raw").columns


def test_different_load_times_per_layer(spark, scratch):
    store = TableStore(spark, scratch)
    jobs.load_bronze(store, feed_df(spark, _clean_rows()), at="2025-01-01 00:00:00")
    jobs.silver_layer_job(store)
    jobs.gold_full_refresh(store, at="2025-02-01 00:00:00")
    assert {r[0] for r in store.read("silver", "tb_pedidos").select("ingestion_timestamp").collect()} == {dt.datetime(2025, 1, 1)}
    assert {r[0] for r in store.read("gold", "fato_pedidos").select("ingestion_timestamp").collect()} == {dt.datetime(2025, 2, 1)}


def test_incremental_append_never_loads_a_batch_twice(spark, scratch):
    store = TableStore(spark, scratch)
    rows = [feed_row(order_id=f"o{i}", batch_id=i // 3 + 1) for i in range(9)] + [feed_row(order_id="o0", batch_id=1)]
    feed = feed_df(spark, rows)
    state.seed_bronze(store, feed, loaded_upto=1)
    first = {r["batch_id"]: r["rows"] for r in state.append_new_batches(store, feed).collect()}
    assert first == {2: 3, 3: 3}
    again = state.append_new_batches(store, feed).collect()
    assert again == []
    held = store.read("bronze", "orders_raw").groupBy("batch_id").count().collect()
    assert {r["batch_id"]: r["count"] for r in held} == {1: 4, 2: 3, 3: 3}


def test_order_state_merge_is_idempotent_and_order_free(spark, scratch):
    rows = [feed_row(batch_id=2, order_status="delivered"), feed_row(batch_id=1, order_status="shipped"), feed_row(order_id="o2", batch_id=1)]
    b = bronze_orders(feed_df(spark, rows))
    one = TableStore(spark, scratch + "/a")
    state.merge_order_state(one, b.filter("batch_id = 2"))
    state.merge_order_state(one, b.filter("batch_id = 1"))
    state.merge_order_state(one, b)
    two = TableStore(spark, scratch + "/b")
    state.merge_order_state(two, b)
    assert _table_rows(one, *state.STATE_TABLE) == _table_rows(two, *state.STATE_TABLE)
    assert {r["order_id"]: r["versions"] for r in one.read(*state.STATE_TABLE).collect()} == {"o1": 2, "o2": 1}


def test_api_resume_loads_new_pages_only(spark, scratch):
    store = TableStore(spark, scratch)
    first = [
        (1, 1, 1, 200, 0, envelope(1, [record(order_id="x1")], total=3, size=1)),
        (2, 1, 2, 500, 1, "<html>error</html>"),
    ]
    rows = api.api_ingest_resume(store, pages_df(spark, first)).collect()
    assert {(r["page"], r["order_id"]) for r in rows} == {(1, "x1")}
    later = first + [
        (3, 1, 2, 200, 30, envelope(2, [record(order_id="x2")], total=3, size=1)),
        (4, 1, 3, 200, 31, envelope(3, [record(order_id="x3")], total=3, size=1)),
    ]
    rows = api.api_ingest_resume(store, pages_df(spark, later)).collect()
    assert sorted((r["page"], r["order_id"]) for r in rows) == [(1, "x1"), (2, "x2"), (3, "x3")]
    rows = api.api_ingest_resume(store, pages_df(spark, later)).collect()
    assert len(rows) == 3


def test_corrupt_record_rejects_api_load_and_keeps_bronze(spark, scratch):
    store = TableStore(spark, scratch)
    good = pages_df(spark, [(1, 1, 1, 200, 0, envelope(1, [record(order_id="g1")], total=1, size=1))])
    assert api.api_ingest_to_bronze(store, good).count() == 1
    # A made-up record whose zip code is a quoted string.
    raw = '{"pagina": 1, "total_linhas": 1, "linhas_por_pagina": 1, "dados": [{"order_id": "b1", "customer_zip_code_prefix": "01234"}]}'
    bad = pages_df(spark, [(1, 1, 1, 200, 0, raw)])
    assert api.api_ingest_to_bronze(store, bad).count() == 0
    assert [r["order_id"] for r in store.read("bronze", "orders_raw").collect()] == ["g1"]


def _landing(spark, folder, rows):
    feed_df(spark, rows).coalesce(1).write.mode("error").parquet(folder)


def test_stream_restart_writes_each_row_once(spark, scratch):
    landing = scratch + "/landing"
    rows = [feed_row(order_id=f"o{i}", batch_id=i) for i in range(5)]
    _landing(spark, landing + "/part1", rows[:3])
    store = TableStore(spark, scratch + "/store")
    from ordermart.streaming.source import read_feed_stream

    def stream():
        return read_feed_stream(spark, landing + "/*", pattern="*.parquet")

    sj.stream_bronze_ingest(stream(), store)
    assert store.read(*sj.BRONZE_TABLE).count() == 3
    _landing(spark, landing + "/part2", rows[3:])
    sj.stream_bronze_ingest(stream(), store)
    sj.stream_bronze_ingest(stream(), store)
    out = store.read(*sj.BRONZE_TABLE)
    assert sorted(r["order_id"] for r in out.collect()) == [f"o{i}" for i in range(5)]


def test_stream_dedup_drops_repeats_within_a_week(spark, scratch):
    landing = scratch + "/landing"
    day = dt.datetime(2018, 1, 1)
    rows = [
        feed_row(batch_id=1, landed_at=day),
        feed_row(batch_id=1, landed_at=day),
        feed_row(batch_id=2, landed_at=day + dt.timedelta(days=5)),
        feed_row(batch_id=3, landed_at=day + dt.timedelta(days=13)),
        feed_row(batch_id=4, landed_at=day + dt.timedelta(days=20)),
        feed_row(batch_id=5, landed_at=day + dt.timedelta(days=28)),
    ]
    _landing(spark, landing, rows)
    store = TableStore(spark, scratch + "/store")
    from ordermart.streaming.source import read_feed_stream

    sj.stream_dedup_records(read_feed_stream(spark, landing, pattern="*.parquet"), store)
    kept = sorted(r["batch_id"] for r in store.read(*sj.DEDUP_KEPT).collect())
    # Day 5 repeats day 0 and day 20 repeats day 13; day 13 and day 28 come 8 days after the previous arrival.
    assert kept == [1, 3, 5]
    assert store.read(*sj.DEDUP_SEEN).count() == 1


def test_stream_dedup_keeps_its_state_between_batches(spark, scratch):
    landing, day = scratch + "/landing", dt.datetime(2018, 1, 10)
    store = TableStore(spark, scratch + "/store")
    from ordermart.streaming.source import read_feed_stream

    # The second batch repeats the first within a week; the third landed before both, so it repeats nothing.
    for i, days in enumerate([0, 5, -2]):
        _landing(spark, f"{landing}/part{i}", [feed_row(batch_id=i, landed_at=day + dt.timedelta(days=days))])
        sj.stream_dedup_records(read_feed_stream(spark, landing + "/*", pattern="*.parquet"), store)
    assert sorted(r["batch_id"] for r in store.read(*sj.DEDUP_KEPT).collect()) == [0, 2]


def test_silver_reads_what_was_streamed_to_bronze(spark, scratch):
    landing = scratch + "/landing"
    _landing(spark, landing, [feed_row(), feed_row(order_id="late", landed_at=dt.datetime(2019, 1, 1))])
    store = TableStore(spark, scratch + "/store")
    from ordermart.streaming.source import read_feed_stream

    sj.stream_late_record_quarantine(read_feed_stream(spark, landing, pattern="*.parquet"), store)
    jobs.silver_layer_job(store)
    assert [r["order_id"] for r in store.read("silver", "tb_pedidos").collect()] == ["o1"]


def test_hourly_watermark_drops_closed_hours(spark, scratch):
    landing = scratch + "/landing"
    rows = [
        feed_row(order_id="a", batch_id=1, order_purchase_timestamp="2018-01-10 10:15:00"),
        feed_row(order_id="b", batch_id=2, order_purchase_timestamp="2018-01-14 09:00:00"),
        feed_row(order_id="c", batch_id=3, order_purchase_timestamp="2018-01-11 09:30:00"),
        feed_row(order_id="d", batch_id=3, order_purchase_timestamp="2018-01-11 08:59:00"),
    ]
    _landing(spark, landing, rows)
    store = TableStore(spark, scratch + "/store")
    from ordermart.streaming.source import read_feed_stream

    sj.stream_hourly_orders_watermark(read_feed_stream(spark, landing, pattern="*.parquet"), store)
    out = {r["window_start"]: r for r in sj.hourly_orders_result(store).collect()}
    assert set(out) == {dt.datetime(2018, 1, 10, 10), dt.datetime(2018, 1, 14, 9), dt.datetime(2018, 1, 11, 9)}
    assert {r["late_rows"] for r in out.values()} == {1}
    assert out[dt.datetime(2018, 1, 11, 9)]["window_end"] == dt.datetime(2018, 1, 11, 10)


def test_running_revenue_counts_orders_once(spark, scratch):
    landing = scratch + "/landing"
    rows = [feed_row(price=10.005), feed_row(price=1.0, product_id="p2"), feed_row(order_id="o2", customer_state=None, price=float("nan"))]
    _landing(spark, landing, rows)
    store = TableStore(spark, scratch + "/store")
    from ordermart.streaming.source import read_feed_stream

    sj.stream_revenue_by_state_running(read_feed_stream(spark, landing, pattern="*.parquet"), store)
    out = {r["customer_state"]: r for r in store.read(*sj.REVENUE_TOTALS).collect()}
    assert (out["SP"]["rows"], out["SP"]["orders"], str(out["SP"]["revenue"])) == (2, 1, "11.01")
    assert (out[None]["rows"], out[None]["orders"], str(out[None]["revenue"])) == (1, 1, "0.00")


STATEFUL = {
    "order state": (sj.stream_order_state_upsert, state.STATE_ROWS_TABLE, [state.STATE_TABLE, state.STATE_VERSIONS_TABLE]),
    "seen records": (sj.stream_dedup_records, sj.DEDUP_SEEN, [sj.DEDUP_SEEN, sj.DEDUP_KEPT]),
    "revenue": (sj.stream_revenue_by_state_running, sj.REVENUE_ORDERS, [sj.REVENUE_ORDERS, sj.REVENUE_TOTALS]),
}


@pytest.mark.parametrize("job", STATEFUL)
def test_a_restarted_stream_writes_only_the_state_of_new_rows(spark, scratch, job):
    from ordermart.streaming.source import read_feed_stream

    start, state_table, results = STATEFUL[job]
    parts = [
        [feed_row(order_id=f"o{i}", price=float(i), customer_state="SP" if i % 3 else "RJ") for i in range(200)],
        [feed_row(order_id="o7", batch_id=2, price=5.5, product_id="p2")],
        [feed_row(order_id="new", batch_id=3, customer_state="AC")],
    ]
    store = TableStore(spark, scratch + "/steps")
    for i, rows in enumerate(parts):
        before = store.segments(*state_table) or {}
        _landing(spark, f"{scratch}/landing/part{i}", rows)
        for _ in range(2):  # the second start finds nothing new
            start(read_feed_stream(spark, scratch + "/landing/*", pattern="*.parquet"), store)
        if before:
            assert len(before.keys() - store.segments(*state_table).keys()) <= 1 < len(before)
    at_once = TableStore(spark, scratch + "/at-once")
    start(read_feed_stream(spark, scratch + "/landing/*", pattern="*.parquet"), at_once)
    for table in results:
        assert _table_rows(store, *table) == _table_rows(at_once, *table)


def test_load_time_is_the_shops(spark):
    from ordermart.plans.common import stamp_ingestion

    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            stamped = stamp_ingestion(spark.range(1), "now").first().ingestion_timestamp
        finally:
            spark.conf.unset("spark.sql.session.timeZone")
        shop = dt.datetime.now(ZoneInfo("America/Sao_Paulo")).replace(tzinfo=None)
        assert abs(shop - stamped) < dt.timedelta(minutes=5)


def test_create_layers_is_idempotent(spark, scratch):
    store = TableStore(spark, scratch)
    created = jobs.create_layers(store)
    assert len(created) == 9
    assert store.read("gold", "fato_pedidos").schema == gold.FACT_SCHEMA
    assert jobs.create_layers(store) == []


def test_order_state_keeps_no_review_texts_and_takes_over_whole_rows(spark, scratch):
    store = TableStore(spark, scratch)
    rows = bronze_orders(feed_df(spark, [feed_row(), feed_row(product_id="p2"), feed_row(order_id="o2")]))
    first = sorted(state.merge_order_state(store, rows).collect())
    assert "review_comment_message" not in store.read(*state.STATE_ROWS_TABLE).columns
    store.overwrite(rows, *state.STATE_ROWS_TABLE)  # as earlier releases stored them
    assert sorted(state.merge_order_state(store, rows).collect()) == first
