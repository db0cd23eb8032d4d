"""Near duplicates by an inverted join over the coordinates of MinHash signatures.

1. A text's set holds its distinct five-word shingles. Texts with equal sets
   form one class, and only classes are compared.
2. Every class is posted under each pair of coordinate and value of its
   signature. A linked pair shares at least ``MATCHES`` of the 32 coordinates,
   so each class may skip its ``MATCHES - 1`` most frequent pairs: the linked
   pair still meets under one of the others.
3. Short posting lists are joined with themselves. Pairs that share enough
   coordinates are confirmed on their full sets.
4. Long posting lists hold copies of one text or a common passage. Their
   members are compared with one pivot first. Only those unlike the pivot are
   compared with all others, in blocks of bounded size that return a spanning
   forest of the links instead of all pairs.
5. Connected components over the confirmed links give the groups.

Two texts at a similarity of exactly 0.75 share fewer than 13 of 32 coordinates
about once in 100,000 times; nearer ones practically never do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import mix, read_table, store, word_hashes
from ordermart.operators.graph import connected_components

WORDS = 5
COORDINATES = 32
MATCHES = 13
LONG_LIST = 64
BLOCK = 256

_seeds = np.random.default_rng(75)
_FACTORS = _seeds.integers(0, 2**63, (COORDINATES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _seeds.integers(0, 2**63, (COORDINATES, 1), dtype=np.uint64)
_STEP = 4096


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct five-word shingles; a shorter text is one shingle."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(words):
        return words
    width = min(WORDS, len(words))
    last = len(words) - width + 1
    found = words[:last] + np.uint64(width)
    for i in range(1, width):
        found = mix(found) + words[i : last + i]
    return np.unique(mix(found))


def signature(found: np.ndarray) -> np.ndarray:
    """Coordinate-value pairs of a set's MinHash signature, each as one 64-bit hash."""
    least = np.full(COORDINATES, 2**64 - 1, dtype=np.uint64)
    for i in range(0, len(found), _STEP):
        np.minimum(least, ((found[i : i + _STEP] ^ _MASKS) * _FACTORS).min(axis=1), out=least)
    return mix(least + np.arange(COORDINATES, dtype=np.uint64))


def linked(shared: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether sets of the given sizes with so many common shingles reach a similarity of 0.75."""
    return 100 * shared >= 75 * (first + second - shared)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, classes, keys = [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_py())
            sizes.append(len(found))
            classes.append(int(mix(found + np.uint64(len(found))).sum().view(np.int64)) if len(found) else None)
            keys.append(signature(found).view(np.int64) if len(found) else None)
        columns = [batch.column("row_id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["row_id", "n_shingles", "class", "keys"])


def _posted(classes: DataFrame) -> DataFrame:
    """Postings that classes can't skip: key, its list's length, class, size, all shared keys and how common these are."""
    posts = classes.select("class", "n_shingles", F.explode("keys").alias("key"))
    lengths = posts.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    shared = posts.join(lengths, "key").groupBy("class", "n_shingles").agg(
        F.sort_array(F.collect_list(F.struct("length", "key")), asc=False).alias("posts")
    )
    kept = shared.where(F.size("posts") >= MATCHES).select(
        "class",
        "n_shingles",
        F.col("posts.key").alias("keys"),
        F.aggregate("posts.length", F.lit(0).cast("long"), lambda a, b: a + b).alias("common"),
        F.explode(F.slice("posts", MATCHES, COORDINATES)).alias("post"),
    )
    return kept.select("post.key", "post.length", "class", "n_shingles", "keys", "common")


def _pairs_of_short_lists(posts: DataFrame) -> DataFrame:
    short = posts.where(F.col("length") <= LONG_LIST)
    a, b = short.alias("a"), short.alias("b")
    near = F.size(F.array_intersect("a.keys", "b.keys")) >= MATCHES
    sizes = 100 * F.least("a.n_shingles", "b.n_shingles") >= 75 * F.greatest("a.n_shingles", "b.n_shingles")
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.class") < F.col("b.class")) & sizes & near)
    return met.select(F.col("a.class").alias("src"), F.col("b.class").alias("dst")).distinct()


def _members_of_long_lists(posts: DataFrame) -> DataFrame:
    """Classes (dst) with the pivots (src) of their long lists; a list's pivot is the class with the most common keys."""
    long = posts.where(F.col("length") > LONG_LIST)
    pivots = long.groupBy("key").agg(F.max(F.struct("common", "class"))["class"].alias("src"))
    return long.join(pivots, "key").select("src", F.col("class").alias("dst")).distinct()


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        flags = []
        for a, b in zip(batch.column("src_set"), batch.column("dst_set")):
            a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
            flags.append(bool(linked(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))))
        yield pa.RecordBatch.from_arrays([batch.column("src"), batch.column("dst"), pa.array(flags, pa.bool_())], names=["src", "dst", "linked"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs with a column that says whether their full sets are linked."""
    both = pairs.join(sets.toDF("src", "src_set"), "src").join(sets.toDF("dst", "dst_set"), "dst")
    return both.mapInArrow(_confirm, "src long, dst long, linked boolean")


def shared_counts(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each set of the first list with each of the second."""
    lists = [*first, *second]
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    values, place, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    order = np.argsort(place, kind="stable")
    order = order[times[place[order]] > 1]
    column = np.cumsum(np.diff(place[order], prepend=-1) != 0) - 1
    total = np.zeros((len(first), len(second)), dtype=np.float32)
    for start in range(0, column[-1] + 1 if len(column) else 0, _STEP):
        here = slice(*np.searchsorted(column, [start, start + _STEP]))
        has = np.zeros((len(lists), _STEP), dtype=np.float32)
        has[owner[order[here]], column[here] - start] = 1
        total += has[: len(first)] @ has[len(first) :].T
    return total.astype(np.int64)


def _forest(block: pd.DataFrame) -> pd.DataFrame:
    """A spanning forest of the links between a block of members unlike the pivot and a block of all members."""
    unlike, every = block[block["unlike"]], block[~block["unlike"]]
    if not len(unlike) or not len(every):
        return pd.DataFrame({"src": [], "dst": []}, dtype="int64")
    a, b = ([np.frombuffer(x, dtype=np.uint64) for x in part["shingles"]] for part in (unlike, every))
    links = linked(shared_counts(a, b), np.array([len(x) for x in a])[:, None], np.array([len(x) for x in b]))
    ids, other = unlike["class"].to_numpy(), every["class"].to_numpy()
    root = {x: x for x in (*ids.tolist(), *other.tolist())}

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    out = []
    for i, j in zip(*np.nonzero(links)):
        x, y = top(int(ids[i])), top(int(other[j]))
        if x != y:
            root[x] = y
            out.append((int(ids[i]), int(other[j])))
    return pd.DataFrame(out, columns=["src", "dst"], dtype="int64")


def _links_of_long_lists(checked: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members of a pivot, except those between members like the pivot, which it connects already."""
    sizes = checked.groupBy("src").agg(F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("n_unlike")).where("n_unlike > 0")
    members = checked.join(sizes, "src").join(sets.withColumnRenamed("class", "dst"), "dst")

    def blocks(size: str) -> Column:
        return F.ceil(F.col(size) / BLOCK).cast("int")

    def own(size: str) -> Column:
        return F.pmod(F.xxhash64("dst"), blocks(size)).cast("int")

    def others(size: str) -> Column:
        return F.explode(F.sequence(F.lit(0), blocks(size) - 1))

    left = members.where(~F.col("linked")).select("src", own("n_unlike").alias("i"), others("n").alias("j"), "dst", "shingles", F.lit(True).alias("unlike"))
    right = members.select("src", others("n_unlike").alias("i"), own("n").alias("j"), "dst", "shingles", F.lit(False).alias("unlike"))
    rows = left.unionByName(right).withColumnRenamed("dst", "class")
    return rows.groupBy("src", "i", "j").applyInPandas(_forest, "src long, dst long")


def _to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()).tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array(sets, pa.binary())], names=["class", "shingles"])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, row_id, group, n_shingles, component_id), one for each document.

    ``row_id`` is a hash of the document's id and text. ``group`` is the same for all texts of a
    component, and null for texts without shingles. ``component_id`` is the smallest
    doc_id that links lead to, the document's own included. A null, empty or
    blank text has no shingles and stands alone. Equal rows, and rows that share a
    doc_id, are documents of their own; null ids come last. Other columns are not read.
    """
    row_id = F.xxhash64("doc_id", "text").alias("row_id")
    described = docs.select(row_id, "text").mapInArrow(_describe, "row_id long, n_shingles long, class long, keys array<long>")
    described = store(described, "signatures")
    full = described.where("class is not null")
    classes = full.groupBy("class").agg(F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
    posts = store(_posted(classes), "postings")
    pairs = store(_pairs_of_short_lists(posts), "pairs")
    members = store(_members_of_long_lists(posts), "members")

    compared = pairs.unionByName(members).select(F.explode(F.array("src", "dst")).alias("class")).distinct()
    chosen = full.groupBy("class").agg(F.min("row_id").alias("row_id")).join(compared, "class")
    texts = docs.select(row_id, "text").join(chosen, "row_id").dropDuplicates(["class"])
    sets = store(texts.select("class", "text").mapInArrow(_to_sets, "class long, shingles binary"), "sets")

    checked = store(_confirmed(members, sets), "pivots")
    links = _confirmed(pairs, sets).unionByName(checked).where("linked").select("src", "dst")
    links = store(links.unionByName(_links_of_long_lists(checked, sets)).where("src <> dst"), "links")
    nodes = links.select(F.explode(F.array("src", "dst")).alias("id"))
    groups = connected_components(nodes, links).withColumnRenamed("id", "class")

    rows = docs.select("doc_id", row_id).join(described.dropDuplicates(["row_id"]).drop("keys"), "row_id")
    grouped = store(rows.join(groups, "class", "left").withColumn("group", F.coalesce("component", "class")), "groups")
    least = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "group", "left").select(
        "doc_id", "row_id", "group", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Documents with their own columns, one of each group of near duplicates: the one with the smallest doc_id.

    Repeated rows are copies, so one of them stays. Null ids come last. Texts without words all stay.
    """
    groups = near_duplicate_groups(docs)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    first = groups.where("group is not null").groupBy("group").agg(F.min_by("row_id", order).alias("near_id"))
    blank = groups.where("group is null").select(F.col("row_id").alias("near_id")).distinct()
    rows = docs.select(F.struct("*").alias("near_row"), F.xxhash64("doc_id", "text").alias("near_id"))
    kept = rows.join(first.select("near_id"), "near_id").dropDuplicates(["near_id"])
    return kept.unionByName(rows.join(blank, "near_id")).select("near_row.*")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether the document is the one that stays."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
