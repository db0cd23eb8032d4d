"""Mixes of made-up documents: targets, exact quotas, nearness and reruns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm.mixing import mix_documents, split_quotas, targets


def test_targets_stop_at_the_limit_and_share_the_rest():
    assert targets([100, 100, 100]) == [200, 250 / 3, 500 / 3]
    assert targets([10, 1000, 500]) == pytest.approx([20, 1245, 1000])  # the third would get 1497
    assert targets([]) == []
    assert targets([0, 0]) == [0, 0]


def test_quotas_are_used_up_and_shards_are_even():
    quotas = np.array([5000, 13, 700])
    counts = split_quotas(quotas, 7, seed=3)
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert np.ptp(counts.sum(axis=1)) <= 3
    assert (counts == split_quotas(quotas, 7, seed=3)).all()


def test_mix_is_near_its_targets_and_repeatable(spark):
    rows = [(i, "w " * (i % 40 + 1), source, i) for i, source in enumerate(np.resize(["a", "a", "b", None, "a"], 3000).tolist())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shards int")
    size = F.size(F.split(F.trim("text"), " "))
    sizes = docs.groupBy("source").agg(F.sum(size)).collect()
    wanted = targets([n for _, n in sorted(sizes, key=lambda r: (r[0] is None, r[0]))])
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    got = dict(mixed.groupBy("source").agg(F.sum(size)).collect())
    assert [got[k] for k in ("a", "b", None)] == pytest.approx(wanted, abs=41)
    copies = mixed.groupBy("doc_id").count()
    assert copies.agg(F.max("count")).first()[0] <= 2
    assert sorted(mix_documents(docs).groupBy("doc_id").count().collect()) == sorted(copies.collect())


def test_odd_tables(spark):
    schema = "doc_id long, text string, source string"
    assert mix_documents(spark.createDataFrame([], schema)).count() == 0
    assert mix_documents(spark.createDataFrame([(1, None, None), (None, "", "a")], schema)).count() == 0
    assert mix_documents(spark.createDataFrame([(1, "one word", "a")] * 3, schema)).count() in (3, 6)
