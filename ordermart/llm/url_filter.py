"""URL filters: allow and block lists tested by a cascade of Bloom filters.

A rule names a host and the start of a path, such as ``example.org/news/``, and
fits that host and all its subdomains. Other URLs are judged by a list of
unwanted hosts. Either list may hold many millions of keys.

A Bloom filter alone also lets through some keys that aren't listed. But all
keys that will ever be asked are known: they are those of the corpus. So a
second filter holds the unlisted keys that the first one lets through, a third
the listed keys that the second one holds by mistake, and so on, until no
mistake is left. For the keys of the corpus the cascade is then exact. It takes
some bytes a listed key, every task holds it, and URLs are judged where they
lie, without a join. Lists whose cascade would be too large for that are joined.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import mix, read_table, store

BITS_PER_KEY = 12
HASHES = 8
LARGEST_CASCADE = 256 << 20
"""Bytes of all levels together up to which tasks hold a cascade."""

RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
UNWANTED_WORDS = ["casino", "cheap", "escort", "pills", "poker", "porn", "spam", "viagra", "warez", "xxx"]
"""Words that mark an unwanted host when they stand between the dots and hyphens of its name."""


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else an empty text."""
    upper, lower = ("".join(map(chr, range(first, first + 26))) for first in (65, 97))
    return F.translate(F.regexp_extract(_behind_scheme(url), "^[^/?#]*", 0), upper, lower)


def path_of(url: Column) -> Column:
    """What stands between the host and the first ``?``, ``#`` or the end; else an empty text."""
    return F.regexp_extract(_behind_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _behind_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _positions(first: np.ndarray, second: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits of a level that belong to each key, one row a key. Keys are known by two 64-bit hashes."""
    base, step = mix(first + np.uint64(level)), mix(second + np.uint64(level)) | np.uint64(1)
    spread = base[:, None] + np.arange(HASHES, dtype=np.uint64) * step[:, None]
    return (mix(spread) % np.uint64(bits)).astype(np.int64)


class Cascade:
    """Levels of Bloom filters. A key is listed if the first level that lacks it has an odd index."""

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels

    def held(self, first: np.ndarray, second: np.ndarray, level: int) -> np.ndarray:
        bits = self.levels[level]
        at = _positions(first, second, level, 64 * len(bits))
        return (bits[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool).all(axis=1)

    def listed(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        found = np.zeros(len(first), dtype=bool)
        asked = np.arange(len(first))
        for level in range(len(self.levels)):
            asked = asked[self.held(first[asked], second[asked], level)]
            found[asked] = level % 2 == 0
        return found


def _longs(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def _level_of(keys: DataFrame, count: int, level: int) -> np.ndarray:
    """A Bloom filter of all keys: 64 bits a row, put together where they lie before they are dealt."""
    words = max(1, -(-count * BITS_PER_KEY // 64))

    def positions(batches):
        for batch in batches:
            at = _positions(_longs(batch["first"]), _longs(batch["second"]), level, 64 * words).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(at)], ["at"])

    set_bits = keys.select("first", "second").mapInArrow(positions, "at long").groupBy(F.shiftright("at", 6).alias("word"))
    rows = set_bits.agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(words, dtype=np.uint64)
    bits[rows["word"].to_numpy()] = _longs(rows["bits"])
    return bits


def build_cascade(keys: DataFrame) -> Cascade:
    """The cascade that tells listed from other keys.

    ``keys`` has each key that will ever be asked once, by the hashes ``first``
    and ``second``, and ``listed``.
    """
    cascade = Cascade([])
    while True:
        level = len(cascade.levels)
        side = F.col("listed") == F.lit(level % 2 == 0)
        count = keys.filter(side).count()
        if not count:
            return cascade
        cascade.levels.append(_level_of(keys.filter(side), count, level))
        # Keys of the other side matter further on only if this level holds them by mistake.
        shared = keys.sparkSession.sparkContext.broadcast(cascade)

        def held(first: pa.Array, second: pa.Array) -> pa.Array:
            return pa.array(shared.value.held(_longs(first), _longs(second), level))

        keys = store(keys.filter(side | F.arrow_udf(held, "boolean")("first", "second")), "cascade")


def _hashes(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("first"), F.xxhash64(F.lit(1), key).alias("second"))


def _first_listed(spark: SparkSession, cascade: Cascade, part: int, parts: int) -> Callable[..., Column]:
    """A function of two arrays with the keys' hashes: the index of the first key that is listed, from 0, else null."""
    shared = spark.sparkContext.broadcast(cascade)

    def first_listed(first: pa.Array, second: pa.Array) -> pa.Array:
        one, two = _longs(first.flatten()), _longs(second.flatten())
        sizes = first.value_lengths().to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        places = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hits = np.flatnonzero(one.view(np.int64) % parts == part)
        hits = hits[shared.value.listed(one[hits], two[hits])]
        best = np.full(len(sizes), len(rows))
        np.minimum.at(best, rows[hits], places[hits])
        return pa.array(best.astype(np.int32), mask=best == len(rows))

    return F.arrow_udf(first_listed, "int")


def _candidates(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """All keys that could fit a URL, longest first; of equally long ones, the one with the longer host."""
    keys = []
    for labels, chars in shapes:
        domain = F.substring_index(host, ".", -labels)
        key = F.concat(domain, F.substring(path, 1, chars))
        fits = (F.size(F.split(host, "\\.")) >= labels) & (F.length(path) >= chars) & (host != "")
        keys.append(F.when(fits, F.struct((-F.length(key)).alias("size"), (-F.length(domain)).alias("host"), key.alias("key"))))
    found = F.array_sort(F.array_compact(F.array(*keys)))
    return F.transform(found, lambda x: x.key)


def match_urls(pages: DataFrame, lists: dict[str, DataFrame], *keep: str, largest: int = LARGEST_CASCADE) -> DataFrame:
    """The columns ``keep``, and in ``found`` the host and path of ``url`` with the longest fitting key of each list.

    A list has one column with keys: a host, with or without a ``/`` and the
    start of a path. A key fits its host and all subdomains. Where none fits,
    the list's field is null. A null URL, or one without ``://``, has an empty
    host and path, which no key fits. Null and repeated keys change nothing,
    and repeated rows stay. A cascade takes up to ``largest`` bytes; longer
    lists are split.
    """
    spark = pages.sparkSession
    known = [keys.toDF("key").filter("key is not null").withColumn("list", F.lit(name)) for name, keys in lists.items()]
    listed = reduce(DataFrame.unionByName, known)
    domain = F.substring_index("key", "/", 1)
    # How many labels and how many characters of a path keys have: few forms, however many keys there are.
    forms = listed.select(F.size(F.split(domain, "\\.")), F.length("key") - F.length(domain)).distinct().collect()
    rows = pages.select(F.struct(*keep).alias("kept"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("keys", _candidates(F.col("host"), F.col("path"), list(map(tuple, forms))))

    asked = rows.select(F.explode("keys").alias("key"), F.lit(None).cast("string").alias("list")).unionByName(listed)
    asked = asked.groupBy(_hashes(F.col("key")).alias("key"))
    flags = [F.coalesce(F.bool_or(F.col("list") == name), F.lit(False)).alias(name) for name in lists]
    keys = store(asked.agg(F.bool_or(F.col("list").isNull()).alias("asked"), F.struct(*flags).alias("in")).filter("asked"), "url-keys")
    hashes = F.transform("keys", lambda key: _hashes(key).first), F.transform("keys", lambda key: _hashes(key).second)
    places = {}
    for k, name in enumerate(lists):
        of_list = keys.select("key.*", F.col("in")[name].alias("listed"))
        inside, outside = of_list.agg(F.count_if("listed"), F.count_if(~F.col("listed"))).first()
        # The first level holds fewer than one in 200 other keys by mistake.
        parts = 1 + (inside + outside // 200) * BITS_PER_KEY // 8 // largest
        places[name] = f"place{k}"
        rows = rows.withColumn(places[name], F.lit(None).cast("int"))
        for part in range(parts):
            of_part = of_list.filter(F.pmod("first", F.lit(parts)) == part)
            place = _first_listed(spark, build_cascade(of_part), part, parts)(*hashes)
            rows = rows.withColumn(places[name], F.least(places[name], place))
            if parts > 1:
                rows = store(rows, "urls")
    fitting = [F.get("keys", F.col(place)).alias(name) for name, place in places.items()]
    return rows.select("kept.*", F.struct("host", "path", *fitting).alias("found"))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]], verdict: str) -> DataFrame:
    return spark.createDataFrame([(key,) for key, found in rules if found == verdict], "key string")


def unwanted_hosts(pages: DataFrame, words: list[str] = UNWANTED_WORDS) -> DataFrame:
    """The hosts of ``url`` that have one of the words between the dots and hyphens of their name."""
    host = host_of(F.col("url"))
    return pages.select(host.alias("host")).filter(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words)))).distinct()


def judge_pages(pages: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Whether each page's URL is allowed: the longest rule that fits decides, else whether the host is unwanted."""
    spark = pages.sparkSession
    lists = {verdict: rule_table(spark, rules, verdict) for verdict in ("allow", "block")} | {"unwanted": unwanted_hosts(pages)}
    found = match_urls(pages, lists, "page_id")
    allowed = F.coalesce(F.length("found.allow"), F.lit(0)) > F.coalesce(F.length("found.block"), F.lit(0))
    rule = F.when(allowed, F.col("found.allow")).otherwise(F.col("found.block"))
    blocked = F.when(rule.isNotNull(), ~allowed).otherwise(F.col("found.unwanted").isNotNull())
    verdict = F.when(blocked, "block").otherwise("allow")
    return found.select("page_id", "found.host", "found.path", rule.alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every page of the corpus by the standing rules."""
    return judge_pages(read_table(spark, source_dir, "pages"))
