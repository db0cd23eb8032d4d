"""Quality rules from how far a text's characters and common words diverge from its language.

A text's histograms count its classes of characters and its most common function
words. They are compared with those of every language of the corpus, summed over
all its documents, by Jensen-Shannon distance. The nearest language counts. Short
texts stray from their language by chance, so a limit allows for a text's length,
and texts under ``LEAST_WORDS`` words are left to the plain rules.

Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import BLANK, computed, read_table, store

LEAST_WORDS = 50
MOST_REPEATED = 50
"""Percentage of a text's words that may stand in three-word passages found twice or more."""

SYMBOLS = "#*$%&|<>"

#: Classes of characters: the inside of each one's regular expression. The last class is all other characters.
CHARACTERS = [BLANK, "a-z", "A-Z", "0-9", ".,;:!?'\"()\\-", "#*$%&|<>", "\\x{80}-\\x{10FFFF}"]

#: Frequent function words of English, German, Spanish and French.
COMMON_WORDS = """
the of and to a in is for that it was with
der die und den von zu das sich mit des auf nicht
de la que el y los las se del un por con
le et les en du une pour est par dans qui au
""".split()

CHARACTER_LIMIT = 0.27
WORD_LIMIT = 0.05
CHANCE = 2.0
"""Squared distance that a text's common words may have by chance besides the limit, times its words."""


def _count(text: Column, inside: str) -> Column:
    """Characters of a text in a class."""
    return F.length(F.regexp_replace(text, f"[^{inside}]+", "")).cast("long")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{BLANK}]+"), "")


def _repeated(windows: Column) -> Column:
    """Words that stand in a window found twice or more, from a text's windows sorted as (hash, position)."""

    def same(i: Column) -> Column:
        return F.coalesce(F.get(windows, i)["hash"] == F.get(windows, i + 1)["hash"], F.lit(False))

    twice = F.filter(windows, lambda _, i: same(i) | same(i - 1))
    covered = F.flatten(F.transform(twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    return F.size(F.array_distinct(covered)).cast("long")


def describe(docs: DataFrame, *kept: str) -> DataFrame:
    """Columns ``kept`` and ``lang``, and a struct ``found`` with a text's counts and histograms.

    The steps are selects of their own, so that each result is computed once.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*kept, F.col("lang").alias("profile_lang"), text.alias("body"), _words(text).alias("words"))
    rows = rows.select(
        "*",
        F.when(
            F.size("words") > 2,
            F.transform("words", lambda x, i: F.xxhash64(x, F.get("words", i + 1), F.get("words", i + 2))),
        ).alias("hashes"),
        F.filter(F.split("body", "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != "").alias("lines"),
        F.concat(F.lit(" "), F.array_join(F.filter("words", lambda x: F.lower(x).isin(COMMON_WORDS)), "  "), F.lit(" ")).alias("common"),
    )
    # The last two windows would run over the end.
    rows = rows.withColumn("hashes", F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0))))
    windows = F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda x, i: F.struct(x.alias("hash"), i.alias("at")))),
    )
    rows = rows.withColumn("windows", windows).withColumn("common", F.lower("common"))
    classes = [_count(F.col("body"), inside) for inside in CHARACTERS]
    times = [((F.length("common") - F.length(F.replace("common", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)).cast("long") for w in COMMON_WORDS]
    rows = rows.select(
        *kept,
        "profile_lang",
        F.size("words").cast("long").alias("n_words"),
        F.length("body").cast("long").alias("n_chars"),
        F.array(*classes).alias("classes"),
        F.array(*times).alias("times"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_repeated(F.col("windows")), F.lit(0)).cast("long").alias("n_repeat_words"),
    )

    def with_rest(counts: str, total: str) -> Column:
        return F.concat(counts, F.array(F.col(total) - F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)))

    return rows.select(
        *kept,
        "profile_lang",
        F.struct(
            "n_words",
            (F.col("n_chars") - F.col("classes")[0]).alias("word_chars"),
            F.col("classes")[CHARACTERS.index(SYMBOLS)].alias("n_symbols"),
            "n_dup_lines",
            "n_repeat_words",
            with_rest("classes", "n_chars").alias("characters"),
            with_rest("times", "n_words").alias("common_words"),
        ).alias("found"),
    )


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(counts, lambda x: x / F.greatest(total, F.lit(1)))


def references(described: DataFrame) -> list[tuple[list[float], list[float]]]:
    """Shares of character classes and of common words in each language, over all its documents."""
    bins = {"characters": len(CHARACTERS) + 1, "common_words": len(COMMON_WORDS) + 1}
    sums = [F.array(*[F.sum(F.col(f"found.{name}")[i]) for i in range(n)]).alias(name) for name, n in bins.items()]
    rows = described.where("profile_lang is not null").groupBy("profile_lang").agg(*sums).collect()  # one row a language
    return [tuple([x / max(sum(row[name]), 1) for x in row[name]] for name in bins) for row in rows]


def judge(described: DataFrame, known: list[tuple[list[float], list[float]]]) -> DataFrame:
    """Add ``base_failed``, ``character_distance``, ``word_distance`` (to the nearest of the known languages) and ``kept``."""
    shares = described.withColumn("p", _shares(F.col("found.characters"))).withColumn("q", _shares(F.col("found.common_words")))

    def nearest(column: str, k: int) -> Column:
        parts = [_to_reference(F.col(column), reference[k]) for reference in known]
        return F.least(*parts) if len(parts) > 1 else reduce(lambda _, x: x, parts, F.lit(0.0))

    n = F.greatest(F.col("found.n_words"), F.lit(1))
    base_failed = (F.col("found.n_words") < LEAST_WORDS) | (100 * F.col("found.n_repeat_words") > MOST_REPEATED * F.col("found.n_words"))
    judged = shares.select(
        *described.columns,
        base_failed.alias("base_failed"),
        F.sqrt(F.greatest(nearest("p", 0), F.lit(0.0))).alias("character_distance"),
        F.sqrt(F.greatest(nearest("q", 1), F.lit(0.0))).alias("word_distance"),
    )
    near = (F.col("character_distance") <= CHARACTER_LIMIT) & (F.col("word_distance") ** 2 <= WORD_LIMIT + CHANCE / n)
    return judged.withColumn("kept", ~F.col("base_failed") & near)


def _to_reference(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon divergence, in bits, of a text's shares from a language's."""
    known = F.array(*[F.lit(float(x)) for x in reference])

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    return F.aggregate(F.zip_with(shares, known, lambda p, q: part(p, q) + part(q, p)), F.lit(0.0), lambda a, b: a + b) / 2


def keep_clean(docs: DataFrame) -> DataFrame:
    """Documents that pass the rules, with all their columns.

    A null text counts as empty and fails, as do all texts under 50 words. Repeated
    rows are judged alike, and a null language is no reference of its own. An empty
    table stays empty.

    Texts are read twice, for the languages and for the verdicts, as storing them with their counts takes as much disk as the input.
    """
    described = describe(docs.select(F.struct("*").alias("profile_row"), "text", "lang"), "profile_row")
    known = references(described.select("profile_lang", computed(F.struct("found.characters", "found.common_words")).alias("found")))
    return judge(described.withColumn("found", computed("found")), known).where("kept").select("profile_row.*")


def language_profile_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, distances to the nearest language and the verdict for every document."""
    described = store(describe(read_table(spark, source_dir, "documents"), "doc_id"), "profiles")
    judged = judge(described, references(described))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"found.{c}" for c in counts], "base_failed", "kept", "character_distance", "word_distance")
