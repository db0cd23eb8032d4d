"""Text counts and source mixes against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ordermart.llm.language_profiles import describe
from ordermart.llm.mixing import source_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_plain_count(spark):
    """Made-up texts over few words, so that windows and lines repeat in every way; each stands twice."""
    pick = random.Random(4)
    texts = ["".join(pick.choice(["a", "b", "é", "😀", "c#", "\n", " ", "\t", " ", "\r", " a b ", "\n\n"]) for _ in range(pick.randrange(80))) for _ in range(300)]
    texts += [None, "", " ", "a " * 30_000]
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)] * 2, "doc_id long, text string, lang string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = describe(docs, "doc_id").select("doc_id", *[f"found.{c}" for c in names]).collect()
    assert len(rows) == 2 * len(texts)
    assert all(tuple(row)[1:] == plain_counts(texts[row.doc_id]) for row in rows)


def test_a_mix_keeps_its_targets(spark, sf_small):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    mixed = source_mix(spark, sf_small).collect()
    assert sorted(r.doc_id for r in mixed) == sorted(docs)
    taken, targets, sizes, longest = defaultdict(int), {}, defaultdict(int), defaultdict(int)
    for row in mixed:
        source, size = docs[row.doc_id].source, len(WORD.findall(docs[row.doc_id].text or ""))
        assert row.size == size
        assert 0 <= row.taken <= 2 * size
        taken[source] += row.taken
        sizes[source] += size
        longest[source] = max(longest[source], size)
        targets[source] = row.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source] + 1e-6
        assert abs(taken[source] - target) <= longest[source]  # documents are taken whole
