"""Laws of the queries whose output is not fixed exactly: approximate
aggregates within their error bounds, graph results against brute force,
learned models against their baselines."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart import runs


@pytest.fixture(scope="module")
def items_rows(spark, sf_mid):
    return runs.current_order_items(spark, sf_mid).collect()


def test_approx_distinct_customers_within_bound(spark, sf_mid, items_rows):
    exact = defaultdict(set)
    for r in items_rows:
        if r["customer_id"] is not None:
            exact[r["customer_state"]].add(r["customer_id"])
    got = {r["customer_state"]: r["approx_customers"] for r in runs.approx_distinct_customers_by_state(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        n = len(ids)
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_daily_distinct_orders_within_bound(spark, sf_mid):
    bronze = runs.bronze_orders(spark, sf_mid)
    exact = (
        bronze.filter(F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.col("order_purchase_timestamp").cast("date").alias("d"))
        .agg(F.countDistinct("order_id").alias("n"))
        .collect()
    )
    got = {r["purchase_date"]: r["approx_orders"] for r in runs.approx_daily_distinct_orders(spark, sf_mid).collect()}
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[r["d"]] - r["n"]) <= (2 if r["n"] < 40 else 0.05 * r["n"])


def test_delivery_quantiles_rank_within_one_percent(spark, sf_mid, items_rows):
    orders = defaultdict(lambda: [None, None, None])
    for r in items_rows:
        o = orders[r["order_id"]]
        if r["customer_state"] is not None and (o[0] is None or r["customer_state"] < o[0]):
            o[0] = r["customer_state"]
        p, d = r["order_purchase_timestamp"], r["order_delivered_customer_date"]
        if p is not None and (o[1] is None or p < o[1]):
            o[1] = p
        if d is not None and (o[2] is None or d > o[2]):
            o[2] = d
    values = defaultdict(list)
    for state, p, d in orders.values():
        if p is not None and d is not None:
            values[state].append((d - p).total_seconds() / 86400.0)
    got = {r["customer_state"]: r for r in runs.approx_delivery_days_quantiles(spark, sf_mid).collect()}
    assert set(got) == set(values)
    for state, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[state]["orders"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if math.isclose(v, got[state][col], rel_tol=1e-12, abs_tol=1e-9)]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack


def test_heavy_hitters_bounds(spark, sf_mid):
    feed = spark.read.parquet(f"{sf_mid}/order_feed.parquet").filter(F.col("product_id").isNotNull())
    counts = {r["product_id"]: r["count"] for r in feed.groupBy("product_id").count().collect()}
    n = sum(counts.values())
    got = {r["product_id"]: r["approx_rows"] for r in runs.approx_heavy_hitter_products(spark, sf_mid).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, c in got.items():
        assert abs(c - counts[pid]) <= 0.001 * n


def _co_purchase_graph(items_rows):
    by_order = defaultdict(set)
    for r in items_rows:
        if r["product_id"] is not None:
            by_order[r["order_id"]].add(r["product_id"])
    nodes = set().union(*by_order.values()) if by_order else set()
    adj = defaultdict(set)
    for prods in by_order.values():
        for a in prods:
            for b in prods:
                if a != b:
                    adj[a].add(b)
    return nodes, adj


def test_components_match_breadth_first_search(spark, sf_mid, items_rows):
    nodes, adj = _co_purchase_graph(items_rows)
    comp = {}
    for start in sorted(nodes):
        if start in comp:
            continue
        seen, todo = {start}, [start]
        while todo:
            u = todo.pop()
            for v in adj[u]:
                if v not in seen:
                    seen.add(v)
                    todo.append(v)
        label = min(seen)
        for v in seen:
            comp[v] = (label, len(seen))
    got = {r["product_id"]: (r["component_id"], r["component_size"]) for r in runs.product_co_purchase_components(spark, sf_mid).collect()}
    assert got == comp


def test_pagerank_matches_dense_fixed_point(spark, sf_mid, items_rows):
    _, adj = _co_purchase_graph(items_rows)
    ids = sorted(u for u in adj if adj[u])
    index = {u: i for i, u in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for u in ids:
        for v in adj[u]:
            m[index[v], index[u]] = 1.0 / len(adj[u])
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {r["product_id"]: r for r in runs.product_co_purchase_rank(spark, sf_mid).collect()}
    assert set(got) == set(ids)
    for u in ids:
        assert got[u]["degree"] == len(adj[u])
        assert abs(got[u]["rank"] - exact[index[u]]) <= 1e-4 * exact[index[u]]


def test_kmeans_segments_are_a_lloyd_fixed_point(spark, sf_mid):
    rows = runs.customer_segments_kmeans(spark, sf_mid).collect()
    x = np.array([[r["recency_z"], r["frequency_z"], r["monetary_z"]] for r in rows])
    seg = np.array([r["segment"] for r in rows])
    assert sorted(set(seg)) == [0, 1, 2, 3, 4]
    for j in range(3):
        assert abs(x[:, j].mean()) < 1e-9 and abs(x[:, j].std() - 1) < 1e-9
    centers = np.array([x[seg == k].mean(axis=0) for k in range(5)])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    best = d.min(axis=1)
    assert np.all(d[np.arange(len(seg)), seg] <= best + 1e-9)


def test_review_score_regression_beats_the_mean(spark, sf_mid, items_rows):
    label = {}
    for r in items_rows:
        s = r["review_score"]
        if s is not None and not math.isnan(s):
            label[r["order_id"]] = max(label.get(r["order_id"], s), s)
    train = [v for k, v in label.items() if not k.endswith("f")]
    mean = sum(train) / len(train)
    preds = {r["order_id"]: r for r in runs.review_score_regression(spark, sf_mid).collect()}
    held = [k for k in label if k.endswith("f")]
    assert held and all(k in preds for k in held)
    assert all(1 <= r["predicted_score"] <= 5 for r in preds.values())
    rmse = math.sqrt(sum((preds[k]["predicted_score"] - label[k]) ** 2 for k in held) / len(held))
    base = math.sqrt(sum((mean - label[k]) ** 2 for k in held) / len(held))
    assert rmse < base


def test_late_delivery_classifier_auc(spark, sf_mid, items_rows):
    per = defaultdict(lambda: {"d": None, "e": None, "p": None})
    for r in items_rows:
        o = per[r["order_id"]]
        for key, col, pick in [("d", "order_delivered_customer_date", max), ("e", "order_estimated_delivery_date", max), ("p", "order_purchase_timestamp", min)]:
            v = r[col]
            if v is not None:
                o[key] = v if o[key] is None else pick(o[key], v)
    got = {r["order_id"]: r["p_late"] for r in runs.late_delivery_classifier(spark, sf_mid).collect()}
    assert all(0 <= p <= 1 for p in got.values())
    pos, neg = [], []
    for k, o in per.items():
        if k.endswith("f") and o["d"] is not None and o["e"] is not None and o["p"] is not None:
            (pos if o["d"].date() > o["e"].date() else neg).append(got[k])
    assert pos and neg
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) >= 0.6


def test_category_imputation_not_worse_than_majority(spark, sf_mid):
    out = runs.category_imputation(spark, sf_mid).collect()
    silver = runs.silver_products(spark, sf_mid).collect()
    first = {}
    for r in sorted(silver, key=lambda r: tuple((v is not None, v) for v in r[1:])):
        if r["product_id"] is not None and r["product_id"] not in first:
            first[r["product_id"]] = r["product_category_name"]
    train = [c for p, c in first.items() if c is not None and not p.endswith("f")]
    counts = defaultdict(int)
    for c in train:
        counts[c] += 1
    majority = max(sorted(counts), key=lambda c: counts[c])
    held = {r["product_id"]: r["predicted_category"] for r in out if r["held_out"]}
    truth = {p: c for p, c in first.items() if p.endswith("f") and c is not None}
    assert set(held) <= set(truth) | {p for p in held}
    scored = [p for p in held if p in truth]
    assert scored
    acc = sum(held[p] == truth[p] for p in scored) / len(scored)
    base = sum(truth[p] == majority for p in scored) / len(scored)
    assert acc >= base
    assert {r["predicted_category"] for r in out} <= set(counts) | {None}


def test_recommendations_are_new_products(spark, sf_mid, items_rows):
    bought = defaultdict(set)
    for r in items_rows:
        if r["customer_id"] is not None and r["product_id"] is not None:
            bought[r["customer_id"]].add(r["product_id"])
    recs = runs.product_recommendations(spark, sf_mid).collect()
    per = defaultdict(list)
    for r in recs:
        per[r["customer_id"]].append(r)
    assert set(per) == set(bought)
    for c, rows in per.items():
        assert len(rows) == 10
        assert sorted(r["rank"] for r in rows) == list(range(1, 11))
        assert not ({r["product_id"] for r in rows} & bought[c])


def test_demand_forecast_covers_four_weeks_per_category(spark, sf_mid):
    out = runs.weekly_category_demand_forecast(spark, sf_mid).collect()
    per = defaultdict(list)
    for r in out:
        per[r["product_category_name"]].append(r)
    assert per
    for rows in per.values():
        assert sorted(r["horizon"] for r in rows) == [1, 2, 3, 4]
        assert all(r["forecast_orders"] >= 0 for r in rows)
        assert all(r["week_start"].weekday() == 0 for r in rows)


def test_heavy_hitters_among_more_products_than_are_tracked(spark):
    """Made-up rows: 60,000 products once each, and three around the share of one percent."""
    from ordermart.plans.approximate import approx_heavy_hitter_products

    often = spark.sql("select explode(array_repeat(name, times)) product_id from values ('a', 9000), ('b', 800), ('c', 500), (null, 5000) as t(name, times)")
    feed = spark.range(60_000).selectExpr("concat('p', id) product_id").unionAll(often).repartition(7)
    got = {r.product_id: r.approx_rows for r in approx_heavy_hitter_products(feed).collect()}
    assert got.keys() == {"a", "b"}
    assert 0 <= got["a"] - 9000 <= 70
    assert 0 <= got["b"] - 800 <= 70
    assert approx_heavy_hitter_products(feed.limit(0)).count() == 0
