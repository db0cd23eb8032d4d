"""Mixing sources to target weights with exact block quotas and a splitting tree.

Every source is dealt into blocks by a hash of its rows, which is a random
permutation. Its target fixes how many passes over the source the mix makes
and where the last pass stops, so the number of blocks drawn from each source
is exact. A tree then splits these quotas among the output shards: each node
halves its shards and draws its left half's blocks from a multivariate
hypergeometric distribution, as if all blocks had been shuffled together. Each
shard takes its own run of every source's blocks and shuffles its rows locally.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.common import BLANK, read_table, store

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2
BLOCKS = 2048
WORDS_PER_SHARD = 4_000_000
BROADCAST_ROWS = 500_000


def word_count(text: Column) -> Column:
    """Words between white space; a null text has none."""
    words = F.array_remove(F.split(text, f"[{BLANK}]+"), "")
    return F.coalesce(F.when(text.isNotNull(), F.size(words)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_PASSES) -> list[float]:
    """Words to take from each source: total share by weight, at most ``most`` times a source's size.

    What sources can't take goes to the others by weight, until none is above its limit.
    """
    weight = np.resize(np.array(weights, dtype=float), len(sizes))
    limit = most * np.array(sizes, dtype=float)
    target, left, active = np.zeros(len(sizes)), share * sum(sizes), np.ones(len(sizes), dtype=bool)
    while active.any():
        part = left * weight / weight[active].sum()
        above = active & (part > limit)
        if not above.any():
            target[active] = part[active]
            break
        target[above] = limit[above]
        left -= limit[above].sum()
        active &= ~above
    return target.tolist()


def split_quotas(quotas: np.ndarray, shards: int, seed: int, node: int = 1) -> np.ndarray:
    """Blocks of each source for each shard, row by row; all quotas are used up."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    rng = np.random.default_rng([seed, node])
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, seed, 2 * node), split_quotas(quotas - drawn, shards - left, seed, 2 * node + 1)])


@dataclass
class Mix:
    """Decisions of a mix: sources with their targets and last rows, and the shards of their blocks."""

    sources: DataFrame
    blocks: DataFrame
    seed: int
    bounded: bool

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target`` and the shards that take the row, once for each copy, to rows with ``source`` and ``place``."""
        small = F.broadcast if self.bounded else (lambda x: x)
        key = F.struct(F.col("source")).alias("source_key")  # a struct, so that a null source equals itself
        known = docs.withColumn("source_key", key).join(small(self.sources), "source_key").withColumn("block", _block(F.col("place")))
        copies = F.col("passes") + (F.col("place") <= F.coalesce("last_place", F.lit(-1))).cast("int")
        return known.join(small(self.blocks), ["source_no", "block"], "left").withColumn(
            "shards", F.coalesce(F.slice("block_shards", F.lit(1), copies), F.array().cast("array<int>"))
        )


def _place(seed: int) -> Column:
    """A row's place in its source's permutation, from 0 to 2^62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 2)


def _block(place: Column) -> Column:
    return F.shiftright(place, 62 - BLOCKS.bit_length() + 1).cast("int")


def plan_mix(sized: DataFrame, seed: int = 0) -> Mix:
    """Plan a mix of rows (source, place, size).

    The driver gets one row for each source. The blocks' table has up to 2,048
    rows for each source, however many documents there are.
    """
    spark = sized.sparkSession
    per_source = sized.groupBy("source").agg(F.sum("size").alias("words")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [row.words for row in per_source]
    wanted = targets(sizes)
    passes = [int(target // size) if size else 0 for target, size in zip(wanted, sizes)]
    rest = [target - n * size for target, n, size in zip(wanted, passes, sizes)]
    rows = [(i, (row.source,), row.words, target, n, more) for i, (row, target, n, more) in enumerate(zip(per_source, wanted, passes, rest))]
    schema = "source_no int, source_key struct<source string>, source_size long, target double, passes int, rest double"
    sources = spark.createDataFrame(rows, schema)

    # The last pass ends in the block where the words so far come to the rest, at the row nearest to it.
    keyed = sized.withColumn("source_key", F.struct("source")).withColumn("block", _block(F.col("place")))
    sums = keyed.groupBy("source_key", "block").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source_key").orderBy("block")) - F.col("words")
    last = sums.withColumn("before", before).join(sources, "source_key").where("before <= rest and rest < before + words and rest > 0")
    inside = keyed.join(last.select("source_key", "block", "before", "rest"), ["source_key", "block"])
    so_far = F.col("before") + F.sum("size").over(Window.partitionBy("source_key").orderBy("place"))
    cut = inside.withColumn("off", so_far - F.col("rest")).where(F.col("off") - F.col("size") / 2 <= 0)
    ends = {tuple(row.source_key): row.last for row in cut.groupBy("source_key").agg(F.max("place").alias("last")).collect()}
    first = {tuple(row.source_key): row.block for row in last.select("source_key", "block").collect()}
    places = [ends.get(row[1], (first[row[1]] << (62 - BLOCKS.bit_length() + 1)) - 1 if row[1] in first else None) for row in rows]
    sources = spark.createDataFrame([(*row, place) for row, place in zip(rows, places)], schema + ", last_place long")

    quotas = np.array([n * BLOCKS + (first[row[1]] + 1 if row[1] in first else 0) for n, row in zip(passes, rows)], dtype=np.int64)
    shards = max(1, round(sum(wanted) / WORDS_PER_SHARD))
    counts = split_quotas(quotas, shards, seed) if len(rows) else np.zeros((1, 0), dtype=np.int64)
    starts = np.cumsum(counts, axis=0) - counts
    runs = [(i, shard, int(starts[shard, i]), int(counts[shard, i])) for shard in range(len(counts)) for i in range(len(rows)) if counts[shard, i]]
    draws = spark.createDataFrame(runs, "source_no int, shard int, start long, n long").select(
        "source_no", "shard", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("draw")
    )
    blocks = draws.groupBy("source_no", (F.col("draw") % BLOCKS).cast("int").alias("block")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("draw", "shard"))), lambda x: x["shard"]).alias("block_shards")
    )
    return Mix(sources, blocks, seed, len(rows) * BLOCKS <= BROADCAST_ROWS)


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select("doc_id", "source", _place(seed).alias("place"), word_count(F.col("text")).alias("size"))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: documents with all their columns, dealt to shards and shuffled within them.

    A document stands there as often as the mix takes it: never, once or twice.
    Sources share 150% of all words by weight. A null text has no words, and
    null sources are one source. Rows equal in doc_id, source and text are
    taken alike. An empty table gives an empty mix.
    """
    mix = plan_mix(store(_sized(docs, seed).select("source", "place", "size"), "mix-sizes"), seed)
    rows = docs.select(F.struct("*").alias("row"), "source", _place(seed).alias("place"))
    dealt = mix.assign(rows).select("row", "place", F.posexplode("shards").alias("copy", "shard"))
    shuffled = dealt.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed + 1), "place", "copy"))
    return shuffled.select("row.*")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes from every document, beside its source's size and target."""
    sized = store(_sized(read_table(spark, source_dir, "documents"), 0), "mix-sizes")
    taken = F.col("size") * F.size("shards")
    return plan_mix(sized.drop("doc_id")).assign(sized).select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
