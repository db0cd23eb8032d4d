"""Hand-built feed rows for rule tests.

All ids, names and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from ordermart.schemas import API_PAGES_SCHEMA, ORDER_FEED_SCHEMA

BASE = {
    "order_id": "o1",
    "customer_id": "c1",
    "product_id": "p1",
    "review_score": 5.0,
    "product_category_name": "casa",
    "order_status": "delivered",
    "customer_city": "cidade",
    "customer_state": "SP",
    "order_purchase_timestamp": "2018-01-10 10:00:00",
    "order_approved_at": "2018-01-10 11:00:00",
    "order_delivered_carrier_date": "2018-01-11 10:00:00",
    "order_delivered_customer_date": "2018-01-15 10:00:00",
    "order_estimated_delivery_date": "2018-01-20 00:00:00",
    "price": 10.0,
    "freight_value": 2.5,
    "review_comment_title": None,
    "review_comment_message": None,
    "review_creation_date": "2018-01-16",
    "review_answer_timestamp": "2018-01-17 08:00:00",
    "product_photos_qty": 2.0,
    "product_weight_g": 500.0,
    "product_length_cm": 20.0,
    "product_height_cm": 10.0,
    "product_width_cm": 15.0,
    "customer_zip_code_prefix": 1234,
    "batch_id": 1,
    "landed_at": dt.datetime(2018, 1, 21, 3, 0),
}


def feed_row(**overrides) -> dict:
    row = dict(BASE)
    row.update(overrides)
    return row


def feed_df(spark, rows: list[dict]):
    names = ORDER_FEED_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], ORDER_FEED_SCHEMA)


def record(**overrides) -> dict:
    """An API record: the 25 fields of a feed row."""
    row = feed_row(**overrides)
    return {k: v for k, v in row.items() if k not in ("batch_id", "landed_at")}


def envelope(page: int, records: list, total=None, size=None, raw: str | None = None) -> str:
    body = {"pagina": page}
    if total is not None:
        body["total_linhas"] = total
    if size is not None:
        body["linhas_por_pagina"] = size
    body["dados"] = records
    return raw if raw is not None else json.dumps(body)


def pages_df(spark, responses: list[tuple]):
    """Responses as (response_id, run_id, page, status, minute, body)."""
    t0 = dt.datetime(2018, 1, 1)
    rows = [(rid, run, page, status, t0 + dt.timedelta(minutes=m), body) for rid, run, page, status, m, body in responses]
    return spark.createDataFrame(rows, API_PAGES_SCHEMA)
