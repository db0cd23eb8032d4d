"""The toxicity classifier's held-out accuracy on made-up texts, and its answers on odd tables."""

import random

from pyspark.sql import functions as F

from ordermart.llm.toxicity import score_toxicity


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    plain = ["river", "stone", "window", "garden", "paper", "letter", "summer", "table", "candle", "bridge"]
    rude = ["grumblefoo", "nastybar"]  # stand-ins for insults
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=rng.randint(5, 60))
        toxic = i % 4 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(rude))
        rows.append((i, " ".join(words), int(toxic), "x"))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    found = score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic")).join(table.select("doc_id", "toxic"), "doc_id")
    unseen = found.where("held_out").agg(F.count("*"), F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()
    assert unseen[0] > 60
    assert unseen[1] > 0.95


def test_odd_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "x" * 300_000), (2, "a")], "doc_id long, text string")
    assert {r.score for r in score_toxicity(docs, labels).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), labels).count() == 0
