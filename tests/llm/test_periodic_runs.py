"""Periodic runs against a search that tries every period at every place."""

import hashlib
import random

import pytest

from ordermart.llm.periodic_runs import find_periodic_runs, lyndon_lengths, run_summaries, runs_of


def plain_runs(words, least_words=6, least_periods=4):
    found, n = {}, len(words)
    for period in range(1, n):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least_words, least_periods * period):
                found.setdefault((start, length), period)  # the smallest period of a stretch comes first
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def sequences():
    rng = random.Random(11)
    for n in [0, 1, 5, 6, 7, 30, 80]:
        for letters in (1, 2, 3, 9):
            for _ in range(12):
                words = [rng.randrange(letters) for _ in range(n)]
                if n > 20 and rng.random() < 0.7:
                    start, period = rng.randrange(n - 12), rng.randrange(1, 6)
                    for i in range(start + period, min(n, start + period * rng.randrange(3, 9))):
                        words[i] = words[i - period]
                yield words


def test_lyndon_lengths_end_before_the_next_smaller_suffix():
    for words in sequences():
        suffixes = [words[i:] for i in range(len(words))]
        smaller = [next((j for j in range(i + 1, len(words)) if suffixes[j] < suffixes[i]), len(words)) for i in range(len(words))]
        assert lyndon_lengths(words) == [j - i for i, j in enumerate(smaller)]


@pytest.mark.parametrize("least_periods", [3, 4])
def test_runs_equal_a_plain_search(least_periods):
    for words in sequences():
        assert runs_of(words, least_periods=least_periods) == plain_runs(words, least_periods=least_periods)


def test_long_periodic_texts():
    assert runs_of(["a"] * 200_000) == [(0, 200_000, 1)]
    assert runs_of([i % 5000 for i in range(60_000)]) == [(0, 60_000, 5000)]
    fibonacci = ["a"], ["a", "b"]
    for _ in range(18):
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    assert runs_of(fibonacci[1]) == []  # no stretch of these words holds four periods


def test_texts_and_their_digests(spark):
    texts = ["x\tho ho ho\nho ho ho  y", "to be or to be or to be or to be or not", None, "", " \n", "a a a a a a b b b b b b", "    z"]
    rows = [(i, text, "own", None) for i, text in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    found = {r.doc_id: r for r in find_periodic_runs(docs, "doc_id", "runs").collect()}
    assert found[0].runs == "own"
    assert found[0].periodic.collapsed == "x ho y"
    assert found[1].periodic.collapsed == "to be or not"
    assert found[5].periodic.collapsed == "a b"
    assert found[6].periodic.collapsed == texts[6]
    assert [found[i].periodic.collapsed for i in (2, 3, 4)] == ["", "", ""]

    digests = {r.doc_id: r for r in run_summaries(docs).collect()}
    assert tuple(digests[0])[1:6] == (1, 1, 6, 1, 6000)
    assert tuple(digests[5])[1:6] == (2, 0, 6, 1, 6000)
    assert digests[5].runs_sha256 == hashlib.sha256(b"0,6,1\n6,6,1\n").hexdigest()
    assert tuple(digests[2])[1:6] == (0, None, None, None, None)
    assert digests[2].runs_sha256 == digests[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert tuple(digests[7])[1:] == tuple(digests[0])[1:]
    assert run_summaries(docs.limit(0)).count() == 0
