"""The table store publishes a multi-table write only when every table is written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermart.sources import store as store_module
from ordermart.sources.store import ConcurrentWrite, TableStore


def test_failed_write_publishes_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite_all({("gold", "a"): spark.range(3), ("gold", "b"): spark.range(5)})
    broken = spark.range(2).select(F.when(F.col("id") == 1, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.overwrite_all({("gold", "a"): spark.range(10), ("gold", "b"): broken})
    assert store.read("gold", "a").count() == 3
    assert store.read("gold", "b").count() == 5


def test_append_and_overwrite_in_one_commit(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(overwrites={("s", "state"): spark.range(1)}, appends={("s", "log"): spark.range(2)}, note="e:1")
    store.write(overwrites={("s", "state"): spark.range(4)}, appends={("s", "log"): spark.range(3)}, note="e:2")
    assert store.read("s", "state").count() == 4
    assert store.read("s", "log").count() == 5
    assert store.has_note("e:2") and not store.has_note("e:3")
    assert not store.exists("s", "missing")


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, scratch):
    store, key = TableStore(spark, scratch), ("gold", "state")
    rows = spark.range(1000).withColumn("n", F.lit(0))

    def merge(incoming):
        part = store.buckets(*key, ["id"], incoming)
        kept = incoming if part.rows is None else part.rows.join(incoming, "id", "left_anti").unionByName(incoming)
        store.write(merges={key: (part, kept)})

    merge(rows)
    before = store.segments(*key)
    merge(spark.createDataFrame([(7, 1)], "id long, n int"))
    after = store.segments(*key)
    assert len(before) == len(after) == 16
    assert len(before.keys() & after.keys()) == 15
    assert sum(after.values()) == store.read(*key).count() == 1000
    assert [tuple(r) for r in store.read(*key).filter("n > 0").collect()] == [(7, 1)]
    merge(rows.limit(0))
    assert store.segments(*key).keys() >= after.keys()
    store.overwrite(rows.limit(20), *key)
    merge(spark.createDataFrame([(7, 2), (5000, 2)], "id long, n int"))
    assert store.read(*key).count() == 21


def test_a_table_gets_more_buckets_as_it_grows(spark, scratch, monkeypatch):
    monkeypatch.setattr(store_module, "ROWS_PER_BUCKET", 10)
    store = TableStore(spark, scratch)
    for start in (0, 300):
        incoming = spark.range(start, start + 300)
        part = store.buckets("s", "t", ["id"], incoming)
        store.write(merges={("s", "t"): (part, incoming if part.rows is None else part.rows.unionByName(incoming))})
    assert part.of == 64
    assert store.read("s", "t").distinct().count() == 600


def test_of_two_writers_that_replace_the_same_rows_the_second_fails(spark, scratch):
    one, other = TableStore(spark, scratch), TableStore(spark, scratch)
    for expected in (3, 5):  # before the table's first version, and after it
        part = one.buckets("s", "t", ["id"], spark.range(9))
        other.write(overwrites={("s", "t"): spark.range(expected)}, appends={("s", "log"): spark.range(1)})
        with pytest.raises(ConcurrentWrite):
            one.write(merges={("s", "t"): (part, spark.range(9))}, appends={("s", "log"): spark.range(1)}, note="lost")
        assert one.read("s", "t").count() == expected
    assert one.read("s", "log").count() == 2
    assert not one.has_note("lost")
