"""URL rules against a plain search through all rules, and cascades against sets. All addresses are made up."""

import random

import pytest
from pyspark.sql import functions as F

from ordermart.llm.url_filter import RULES, build_cascade, judge_pages, match_urls

URLS = [
    "http://a.example.org/en/12?x=/es/",
    "https://EXAMPLE.org/es/1#top",
    "http://spam-farm.example.org/de/1",
    "http://example.org",
    "http://example.org?/es/",
    "http://myexample.org/en/1",
    "x://cheap-pills.example.com/en/1",
    "http://b.com/fr/://d.com/de/",
    "http://b.com/de",
    "http://b.com/de/",
    "http:///org/",
    "//example.org/es/",
    "http://a..org./en/",
    "http://É.ORG/É b\nc?",
    "http://org/" + "long/" * 9000,
    "",
    None,
    "http://spam.example.net/",
    "http://spam.example.net/",
]


def plain(url, rules=RULES):
    rest = (url or "").partition("://")[2]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in rules:
        domain, slash, start = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith(slash + start):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_and_unwanted_hosts(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").withColumns({"host": F.lit(1), "keys": F.lit(2)})
    found = {r.page_id: tuple(r)[1:] for r in judge_pages(pages).collect()}
    for page_id, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        unwanted = {"spam", "cheap", "pills"} & set(host.replace("-", ".").split("."))
        assert found[page_id] == (host, path, rule, verdict or ("block" if unwanted else "allow")), url
    assert judge_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("largest", [1 << 20, 300])
def test_many_rules_in_one_or_several_parts(spark, largest):
    rng = random.Random(3)
    urls = [f"http://{rng.choice('abc')}.{rng.choice('xyz')}{rng.randrange(40)}.net/{rng.randrange(30)}/p" for _ in range(3000)]
    rules = {f"{rng.choice('xyz')}{rng.randrange(40)}.net" + rng.choice(["", "/", f"/{rng.randrange(30)}"]) for _ in range(200)}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    lists = {"a": spark.createDataFrame([(r,) for r in [*rules, None, min(rules)]], "rule string"), "none": spark.createDataFrame([], "k string")}
    found = match_urls(pages, lists, "page_id", largest=largest).select("page_id", "found.a", "found.none").collect()
    assert len(found) == len(urls)
    for page_id, key, none in found:
        assert key == plain(urls[page_id], [(rule, "") for rule in rules])[2]
        assert none is None


def test_cascade_is_exact_for_all_known_keys(spark):
    keys = spark.range(60_000).select(F.xxhash64("id").alias("first"), F.xxhash64(F.lit(1), "id").alias("second"), (F.col("id") % 50 == 0).alias("listed"))
    cascade = build_cascade(keys)
    rows = keys.toPandas()
    hashes = [rows[c].to_numpy().view("uint64") for c in ("first", "second")]
    assert len(cascade.levels) > 1
    assert (cascade.listed(*hashes) == rows.listed).all()
    assert sum(level.nbytes for level in cascade.levels) < 4 * rows.listed.sum()
