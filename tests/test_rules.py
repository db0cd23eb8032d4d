"""Rules of the layer builds on small hand-built inputs, odd rows included."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from ordermart.functions import MISSING_TEXT
from ordermart.operators.keys import check_foreign_key, global_row_number
from ordermart.plans import api, bronze, gold, items, silver, star, state
from tests.rowkit import envelope, feed_df, feed_row, pages_df, record


def test_status_filter_keeps_case_and_space_variants(spark):
    rows = [feed_row(order_id=f"o{i}", order_status=s) for i, s in enumerate(["unavailable", None, "Unavailable", "canceled", "unavailable "])]
    kept = silver.silver_orders(bronze.bronze_orders(feed_df(spark, rows))).collect()
    assert sorted(r["order_status"] for r in kept) == ["Unavailable", "canceled", "unavailable "]


def test_customer_seen_only_on_dropped_rows_is_absent(spark):
    rows = [feed_row(customer_id="c1"), feed_row(order_id="o2", customer_id="c2", order_status="unavailable")]
    ids = {r["customer_id"] for r in silver.silver_customers(bronze.bronze_orders(feed_df(spark, rows))).collect()}
    assert ids == {"c1"}


def test_missing_texts_become_placeholder_others_stay(spark):
    missing = [None, "", "   ", "nan", " NaN "]
    kept = [" ok ", "banana", "\t", " ", "n/a"]
    rows = [feed_row(order_id=f"o{i}", review_comment_title=t) for i, t in enumerate(missing + kept)]
    out = {r["order_id"]: r["review_comment_title"] for r in silver.silver_reviews(bronze.bronze_orders(feed_df(spark, rows))).collect()}
    for i in range(len(missing)):
        assert out[f"o{i}"] == MISSING_TEXT
    for j, t in enumerate(kept):
        assert out[f"o{len(missing) + j}"] == t


def test_reviews_collapse_after_cleaning(spark):
    rows = [feed_row(review_comment_title=None), feed_row(review_comment_title="nan")]
    assert silver.silver_reviews(bronze.bronze_orders(feed_df(spark, rows))).count() == 1


def test_two_cities_give_two_rows_and_reject_the_dimension(spark):
    rows = [feed_row(customer_city="a"), feed_row(order_id="o2", customer_city="A")]
    customers = silver.silver_customers(bronze.bronze_orders(feed_df(spark, rows)))
    assert customers.count() == 2
    assert gold.dim_customer(customers).count() == 0


def test_photo_count_truncates_and_rejects_nan_and_overflow(spark):
    rows = [feed_row(order_id=f"o{i}", product_photos_qty=v) for i, v in enumerate([2.7, -2.7, float("nan"), 1e12])]
    out = {r["order_id"]: r["product_photos_qty"] for r in bronze.bronze_orders(feed_df(spark, rows)).collect()}
    assert [out[f"o{i}"] for i in range(4)] == [2, -2, None, None]


def test_timestamp_forms(spark):
    values = {
        "2018-02-30 00:00:00": None,
        "02/01/2018 10:00": None,
        "nan": None,
        "NaT": None,
        "": None,
        "2017-10-15 00:30:00": dt.datetime(2017, 10, 15, 0, 30),
        "2018-01-02T03:04:05Z": dt.datetime(2018, 1, 2, 1, 4, 5),
        "2018-07-02T03:04:05Z": dt.datetime(2018, 7, 2, 0, 4, 5),
        "2018-01-02": dt.datetime(2018, 1, 2),
    }
    rows = [feed_row(order_id=f"o{i}", order_approved_at=v, review_creation_date=v) for i, v in enumerate(values)]
    out = {r["order_id"]: r for r in bronze.bronze_orders(feed_df(spark, rows)).collect()}
    for i, expected in enumerate(values.values()):
        assert out[f"o{i}"]["order_approved_at"] == expected
        assert out[f"o{i}"]["review_creation_date"] == (None if expected is None else expected.date())


def test_nan_score_stays_in_silver_and_is_null_in_gold(spark):
    rows = [feed_row(review_score=float("nan"))]
    reviews = silver.silver_reviews(bronze.bronze_orders(feed_df(spark, rows)))
    assert math.isnan(reviews.first()["review_score"])
    assert gold.dim_review(reviews).first()["review_score"] is None


def test_dense_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 3000).select(F.format_string("k%05d", (F.col("id") * 7919) % 3000).alias("k"))
    results = []
    for n in (1, 4, 17):
        numbered = global_row_number(df.repartition(n), ["k"], name="sk")
        results.append(sorted((r["k"], r["sk"]) for r in numbered.collect()))
    assert results[0] == results[1] == results[2]
    assert [sk for _, sk in results[0]] == list(range(1, 3001))
    assert [k for k, _ in results[0]] == sorted(k for k, _ in results[0])


def _clean_feed(spark):
    rows = []
    for i in range(12):
        rows.append(
            feed_row(
                order_id=f"o{i:02d}", customer_id=f"c{i % 4}", product_id=f"p{i % 3}", price=10.0 + i,
                freight_value=1.25, customer_city=f"city{i % 4}", product_photos_qty=float(i % 3 + 1),
            )
        )
    return feed_df(spark, rows)


def test_gold_on_clean_data_is_keyed_and_restores_natural_keys(spark):
    s = silver.silver_tables(bronze.bronze_orders(_clean_feed(spark)))
    build = gold.build_gold(s)
    assert build.ok
    fact = build.tables["fato_pedidos"]
    assert sorted(r["fato_pedido_sk"] for r in fact.collect()) == list(range(1, 13))
    for dim, fk, pk in [("dim_cliente", "cliente_sk", "cliente_sk"), ("dim_produto", "produto_sk", "produto_sk"), ("dim_revisao", "revisao_sk", "revisao_sk")]:
        assert check_foreign_key(fact, fk, build.tables[dim], pk).count() == 0
    joined = fact.join(build.tables["dim_cliente"], "cliente_sk").join(build.tables["dim_produto"], "produto_sk")
    restored = {(r["order_id"], r["customer_id"], r["product_id"]) for r in joined.collect()}
    original = {(r["order_id"], r["customer_id"], r["product_id"]) for r in s["tb_pedidos"].collect()}
    assert restored == original
    total = fact.agg(F.sum("price")).first()[0]
    assert float(total) == sum(10.0 + i for i in range(12))


def test_missing_dimension_key_rejects_the_fact(spark):
    rows = [feed_row(), feed_row(order_id="o2", product_id=None)]
    s = silver.silver_tables(bronze.bronze_orders(feed_df(spark, rows)))
    violations = gold.gold_load_validation(s).collect()
    assert any(v["check"] == "not_null" and v["table_name"] == "dim_produto" for v in violations)
    assert any(v["check"] == "missing_key" and v["column"] == "produto_sk" and v["key_value"] == "o2" for v in violations)
    assert not gold.build_gold(s).ok


def test_multi_item_order_is_reported_not_hidden(spark):
    rows = [feed_row(product_id="p1"), feed_row(product_id="p2"), feed_row(product_id="p2")]
    s = silver.silver_tables(bronze.bronze_orders(feed_df(spark, rows)))
    assert s["tb_pedidos"].count() == 3
    keys = {(v["table_name"], v["check"], v["key_value"], v["rows"]) for v in gold.gold_load_validation(s).collect()}
    assert ("fato_pedidos", "unique", "o1", 3) in keys


def test_time_dimension_iso_week(spark):
    rows = [feed_row(order_purchase_timestamp="1998-12-30 10:00:00"), feed_row(order_id="o2", order_purchase_timestamp="1999-01-02 10:00:00")]
    dim = {r["DATA"]: r for r in star.dim_time(silver.silver_orders(bronze.bronze_orders(feed_df(spark, rows)))).collect()}
    assert len(dim) == 4
    d = dim[dt.date(1999, 1, 1)]
    assert (d["tempo_sk"], d["ANO"], d["ANO_MES"], d["DIA"], d["SEMANA"]) == (19990101, "1999", "1999-01", "01", "53")


def test_latest_batch_replaces_earlier_snapshot(spark):
    rows = [
        feed_row(order_status="shipped", batch_id=1, order_delivered_customer_date=None),
        feed_row(order_status="delivered", batch_id=2),
        feed_row(order_status="delivered", batch_id=2),
        feed_row(order_id=None, batch_id=3),
    ]
    out = state.order_latest_state_merge(bronze.bronze_orders(feed_df(spark, rows))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["batch_id"], r["order_status"], r["items"], r["versions"]) == (2, "delivered", 1, 2)
    assert r["delivered_at"] == dt.datetime(2018, 1, 15, 10, 0)


def test_customer_history_returns_to_old_value_as_new_version(spark):
    days = [dt.datetime(2018, 1, d) for d in (1, 2, 3, 4)]
    cities = ["a", "a", "b", "a"]
    rows = [feed_row(order_id=f"o{i}", customer_city=c, landed_at=t, batch_id=i) for i, (c, t) in enumerate(zip(cities, days))]
    hist = sorted(state.customer_history_scd2(bronze.bronze_orders(feed_df(spark, rows))).collect(), key=lambda r: r["version"])
    assert [(r["version"], r["customer_city"], r["valid_from"], r["valid_to"], r["is_current"]) for r in hist] == [
        (1, "a", days[0], days[2], False),
        (2, "b", days[2], days[3], False),
        (3, "a", days[3], None, True),
    ]


def test_customer_upsert_keeps_existing_keys(spark):
    from ordermart.schemas import DIM_CUSTOMER_PREV_SCHEMA

    t = dt.datetime(2018, 1, 1)
    current = spark.createDataFrame(
        [(40, "c1", "old", "SP", 1234, t), (7, "c2", "cidade", "SP", 1234, t), (12, "c9", "x", "RJ", None, t)],
        DIM_CUSTOMER_PREV_SCHEMA,
    )
    rows = [feed_row(customer_id="c1"), feed_row(order_id="o2", customer_id="c2"), feed_row(order_id="o3", customer_id="c5"), feed_row(order_id="o4", customer_id="c3")]
    out = {r["customer_id"]: r for r in state.customer_dimension_upsert(current, bronze.bronze_orders(feed_df(spark, rows))).collect()}
    assert (out["c1"]["cliente_sk"], out["c1"]["action"], out["c1"]["customer_city"]) == (40, "updated", "cidade")
    assert (out["c2"]["cliente_sk"], out["c2"]["action"], out["c2"]["ingestion_timestamp"]) == (7, "unchanged", t)
    assert (out["c9"]["cliente_sk"], out["c9"]["action"]) == (12, "unchanged")
    assert (out["c3"]["cliente_sk"], out["c5"]["cliente_sk"]) == (41, 42)
    assert out["c3"]["action"] == "inserted"


def test_json_records_bind_by_name(spark):
    # Made-up API bodies: a bare NaN title, a missing and an extra field, a quoted zip code.
    good = [record(order_id="a1"), record(order_id="a2")]
    r3 = record(order_id="a3")
    del r3["customer_city"]
    r3["seller_id"] = "s1"
    raw = envelope(1, good + [r3], total=4, size=4)
    raw = raw[:-2] + ', ' + '{"order_id": "a4", "review_comment_title": NaN, "price": 5, "customer_zip_code_prefix": "01234"}' + "]}"
    pages = pages_df(spark, [(1, 1, 1, 200, 0, raw)])
    recs = {r["order_id"]: r for r in api.api_records(pages).collect()}
    assert recs["a3"]["customer_city"] is None and not recs["a3"]["corrupt"]
    assert recs["a4"]["review_comment_title"] == "nan" and recs["a4"]["price"] == 5.0
    assert recs["a4"]["corrupt"] and recs["a4"]["customer_zip_code_prefix"] is None
    bad = api.api_corrupt_records(pages).collect()
    assert [(b["order_id"], b["field"], b["pos"]) for b in bad] == [("a4", "customer_zip_code_prefix", 4)]


def test_json_values_of_another_type_are_corrupt(spark):
    # Made-up API records: each has one field whose JSON type doesn't fit, but for the last two.
    wrong = [
        ("price", '"12.5"'), ("price", '"NaN"'), ("price", "true"), ("customer_city", "12"), ("customer_city", '{"a": "b"}'),
        ("customer_city", "[1]"), ("customer_zip_code_prefix", "12.5"), ("customer_zip_code_prefix", "99999999999"),
    ]
    right = [("customer_city", r'"\"NaN\" {\\"'), ("price", "NaN")]
    records = ", ".join(f'{{"{name}": {value}}}' for name, value in wrong + right)
    pages = pages_df(spark, [(1, 1, 1, 200, 0, f'{{"total_linhas": 1, "dados": [{records}]}}')])
    found = api.api_records(pages).orderBy("pos").collect()
    assert [r["corrupt"] for r in found] == [True] * len(wrong) + [False] * 2
    assert all(r[name] is None for r, (name, _) in zip(found, wrong))
    assert found[-2]["customer_city"] == '"NaN" {\\' and str(found[-1]["price"]) == "nan"
    assert [r["field"] for r in api.api_corrupt_records(pages).orderBy("pos").collect()] == [name for name, _ in wrong]


def test_items_that_differ_only_in_a_text_are_two(spark):
    rows = [feed_row(), feed_row(), feed_row(review_comment_message="x"), feed_row(landed_at=dt.datetime(2018, 1, 21, 3, 0, 0, 1))]
    assert items.current_order_items(bronze.bronze_orders(feed_df(spark, rows))).count() == 3


def _run(spark, responses):
    return {(r["run_id"], r["page"]) for r in api.api_accepted_pages(pages_df(spark, responses)).collect()}


def test_page_scenarios(spark):
    def pages(run, n=5, total=5, size=1, **bad):
        out = []
        for p in range(1, n + 1):
            status, body = 200, envelope(p, [record(order_id=f"r{run}p{p}")], total=total, size=size)
            if p in bad.get("status", {}):
                status, body = bad["status"][p], "<html>error</html>"
            if p in bad.get("empty", ()):
                body = envelope(p, [], total=total, size=size)
            out.append((run * 100 + p, run, p, status, p, body))
        return out

    assert _run(spark, pages(1)) == {(1, p) for p in range(1, 6)}
    assert _run(spark, pages(2, status={3: 500})) == {(2, 1), (2, 2)}
    assert _run(spark, pages(3, status={1: 401})) == set()
    assert _run(spark, pages(4, empty=(3,))) == {(4, 1), (4, 2)}
    assert _run(spark, pages(5, total=None)) == {(5, 1)}
    assert _run(spark, pages(6, size=None, total=3)) == {(6, 1), (6, 2), (6, 3)}
    assert _run(spark, pages(7, size=0)) == set()
    plan = {r["run_id"]: r for r in api.api_page_plan(pages_df(spark, pages(7, size=0) + pages(3, status={1: 401}))).collect()}
    assert plan[7]["plan_error"] == "zero_page_size" and plan[3]["plan_error"] == "first_page_failed"


def test_later_totals_are_ignored_and_retries_only_count_when_resuming(spark):
    responses = [
        (1, 1, 1, 200, 0, envelope(1, [record(order_id="x1")], total=2, size=1)),
        (2, 1, 2, 502, 1, "<html>Bad Gateway</html>"),
        (3, 1, 2, 200, 9, envelope(2, [record(order_id="x2")], total=50, size=1)),
        (4, 1, 3, 200, 10, envelope(3, [record(order_id="x3")], total=50, size=1)),
    ]
    pages = pages_df(spark, responses)
    assert {r["page"] for r in api.api_accepted_pages(pages).collect()} == {1}
    resumed = {r["page"] for r in api.accepted_pages(pages, latest=True).collect()}
    assert resumed == {1, 2}


def test_star_query_equals_direct_aggregate(spark):
    b = bronze.bronze_orders(_clean_feed(spark))
    build = gold.build_gold(silver.silver_tables(b))
    t = build.tables
    got = star.star_query(
        t["fato_pedidos"],
        [(t["dim_cliente"].select("cliente_sk", "customer_state"), "cliente_sk"),
         (t["dim_produto"].select("produto_sk", "product_category_name"), "produto_sk")],
        ["customer_state", "product_category_name", F.year("order_purchase_timestamp").alias("purchase_year")],
        {"orders": F.countDistinct("order_id"), "revenue": F.sum("price")},
    )
    from ordermart.plans import analytics, items

    direct = analytics.revenue_by_state_category_year(items.current_order_items(b))
    assert sorted((r["customer_state"], r["product_category_name"], r["purchase_year"], r["orders"], r["revenue"]) for r in got.collect()) == sorted(
        (r["customer_state"], r["product_category_name"], r["purchase_year"], r["orders"], r["revenue"]) for r in direct.collect()
    )


def test_stamp_ingestion(spark):
    from ordermart.plans.common import stamp_ingestion

    df = spark.range(3)
    assert {r[0] for r in stamp_ingestion(df, "2025-02-03 04:05:06").select("ingestion_timestamp").collect()} == {dt.datetime(2025, 2, 3, 4, 5, 6)}
    assert {r[0] for r in stamp_ingestion(df).select("ingestion_timestamp").collect()} == {dt.datetime(2025, 1, 1)}
    now = stamp_ingestion(df, "now").select("ingestion_timestamp").collect()
    assert len({r[0] for r in now}) == 1 and now[0][0].year >= 2025
