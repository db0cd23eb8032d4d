"""Toxicity scores from a linear classifier over character n-grams.

The features are the distinct n-grams of a text, hashed into a fixed number
of slots and scaled by their naive Bayes log-count ratio: how much more often
toxic texts hold them than others. A logistic regression on the scaled features
gives the score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import _LOWER, read_table, store

SIZES = (4, 5, 6)
SLOT_BITS = 20
TRAINING_ROWS = 4000
"""Labelled rows of each class, at most, that the classifier is fitted on; a hash of doc_id picks them."""
FEATURES = 20_000
HOLD_OUT = 5


def ngram_slots(text: str | None) -> np.ndarray:
    """Slots of all n-grams of a text, in order of their length and place; A-Z counts as a-z."""
    data = _LOWER[np.frombuffer(f" {text or ''} ".encode(), dtype=np.uint8)].astype(np.uint64)
    grams, found = data, []
    for n in range(2, SIZES[-1] + 1):
        if len(data) < n:
            break
        grams = grams[: len(data) - n + 1] | (data[n - 1 :] << np.uint64(8 * (n - 1)))
        if n in SIZES:
            found.append((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS))
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, dtype=np.int64)


def fit(features: list[np.ndarray], toxic: np.ndarray, rounds: int = 200, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weight of each slot and the intercept, from the distinct slots of each training text."""
    weights = np.zeros(1 << SLOT_BITS, dtype=np.float32)
    n_toxic = int(toxic.sum())
    if not n_toxic or n_toxic == len(toxic):  # with one class or none, there is nothing to tell apart
        share = (n_toxic + 1) / (len(toxic) + 2)
        return weights, float(np.log(share / (1 - share)))
    counts = np.zeros((2, 1 << SLOT_BITS), dtype=np.int64)
    for slots, label in zip(features, toxic):
        counts[label, slots] += 1
    ratio = np.log((counts[1] + 1) / (n_toxic + 2)) - np.log((counts[0] + 1) / (len(toxic) - n_toxic + 2))
    # Features that tell the classes apart by much more than their count's chance variation.
    total = counts[0] + counts[1]
    strength = np.abs(ratio) * np.sqrt(np.minimum(total, len(toxic) - total).clip(0))
    chosen = np.argsort(-strength, kind="stable")[:FEATURES]
    at = np.full(1 << SLOT_BITS, -1)
    at[chosen] = np.arange(len(chosen))
    columns = [y[y >= 0] for y in (at[x] for x in features)]
    rows = np.repeat(np.arange(len(columns)), [len(x) for x in columns])
    columns = np.concatenate(columns)
    scale = ratio[chosen]
    # Each class weighs half; Adam on the whole sample.
    share = np.where(toxic == 1, 0.5 / n_toxic, 0.5 / (len(toxic) - n_toxic))
    w, bias = np.zeros(len(chosen)), 0.0
    mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, rounds + 1):
        margin = np.bincount(rows, (w * scale)[columns], len(toxic)) + bias
        error = share * (1 / (1 + np.exp(-margin.clip(-50, 50))) - toxic)
        slope = np.append(np.bincount(columns, error[rows], len(chosen)) * scale + penalty * w, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w -= move[:-1]
        bias -= move[-1]
    weights[chosen] = w * scale
    return weights, float(bias)


def score(text: str | None, weights: np.ndarray, bias: float) -> float:
    slots = ngram_slots(text)
    used = np.unique(slots[weights[slots] != 0])
    return float(1 / (1 + np.exp(-np.clip(weights[used].sum(dtype=np.float64) + bias, -50, 50))))


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HOLD_OUT == 0, F.lit(False))


def _slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = [np.unique(ngram_slots(text)).astype("<u4").tobytes() for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(slots, pa.binary())], names=["toxic", "slots"])


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit the classifier on labelled documents outside the held-out fold.

    Where a document has several labels, the highest counts; null labels don't.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    stored = store(sample.mapInArrow(_slots, "toxic int, slots binary"), "toxicity-sample")
    features, toxic = [], []
    for row in stored.toLocalIterator():  # one partition of the sample at a time, as all of it would fill the driver's heap
        features.append(np.frombuffer(row.slots, dtype="<u4"))
        toxic.append(row.toxic)
    return fit(features, np.array(toxic, dtype=np.int64))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document's whole text, from 0 to 1.

    A null text scores like an empty one: as the classes stand without any
    sign. Without labels, all documents score 0.5. Repeated rows score alike.
    """
    weights, bias = train(docs, labels)
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score(text, model.value, bias) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(scores, pa.float64())], names=["doc_id", "held_out", "score"])

    texts = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    found = texts.mapInArrow(scored, "doc_id long, held_out boolean, score double")
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a classifier learnt from the labels table."""
    return score_toxicity(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
