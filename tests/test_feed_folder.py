"""Streaming jobs over a feed that is stored as a folder of part files, as Spark writes tables."""

from __future__ import annotations

import datetime as dt

import pytest

from ordermart import runs
from tests.rowkit import feed_df, feed_row

# What each job makes of the three rows below, of which one comes twice and one lands late.
EXPECTED = {
    runs.stream_bronze_ingest: ["o1", "o1", "o2"],
    runs.stream_hourly_orders_watermark: [dt.datetime(2018, 1, 10, 10)],
    runs.stream_late_record_quarantine: ["o2"],
    runs.stream_revenue_by_state_running: ["RJ", "SP"],
    runs.stream_order_state_upsert: ["o1", "o2"],
    runs.stream_dedup_records: ["o1", "o2"],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_feed_in_part_files_is_streamed(spark, scratch, job):
    rows = [feed_row(), feed_row(), feed_row(order_id="o2", customer_state="RJ", landed_at=dt.datetime(2019, 1, 1))]
    feed_df(spark, rows).repartition(3).write.parquet(f"{scratch}/order_feed.parquet")
    assert sorted(row[0] for row in job(spark, scratch).collect()) == EXPECTED[job]
