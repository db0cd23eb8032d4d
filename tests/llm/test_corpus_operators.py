"""Quality rules, personal data, packing, neighbour search and language model on made-up rows."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm.language_model import MonotoneList, score_texts
from ordermart.llm.language_profiles import describe, keep_clean
from ordermart.llm.neighbour_graph import nearest_neighbours
from ordermart.llm.packing import pack_documents, shard_planes, shards_of
from ordermart.llm.personal_data import classify, find_spans, mask_personal_data
from ordermart.llm.tokens import tokenizer_path

PROSE = "the river of stone and the garden is for that it was with letters to a friend in summer "


def docs_of(spark, texts, lang="en"):
    return spark.createDataFrame([(i, text, lang, 7) for i, text in enumerate(texts)], "doc_id long, text string, lang string, words int")


def test_counts_of_a_text(spark):
    text = "one two three four\n one two three\n\nsame $ line\nsame $ line"
    found = describe(docs_of(spark, [text, None]), "doc_id").orderBy("doc_id").collect()
    assert [found[0].found[c] for c in ("n_words", "n_symbols", "n_dup_lines", "n_repeat_words")] == [13, 2, 1, 12]
    assert [found[1].found[c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")] == [0, 0, 0, 0]


def test_only_prose_passes(spark):
    prose = [" ".join(PROSE.split()[i % 7 :]) + " " + " ".join(f"word{chr(97 + i % 26)}{chr(97 + k)} of the" for k in range(25)) for i in range(30)]
    junk = " ".join(f"$$%{k}##" for k in range(90))
    docs = docs_of(spark, [*prose, junk, "too short", None, "again and again " * 40])
    assert {r.doc_id for r in keep_clean(docs).collect()} == set(range(30))
    assert keep_clean(docs).columns == docs.columns
    assert keep_clean(docs.limit(0)).count() == 0


def test_personal_data_is_masked(spark):
    # All addresses, numbers and tokens are made up.
    texts = [
        'é mail a.b@mail.example.com, token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" end',
        "ip 10.0.0.300 and 10.0.0.30; card 4539 1488 0343 6467; phone +1 (555) 555-0100.",
        None,
        "",
        "averyveryverylongwordwithoutanydigits",
    ]
    docs = docs_of(spark, texts)
    masked = [r.text for r in mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked == ['é mail [email], token = "[secret]" end', "ip 10.0.0.300 and [ip]; card [card]; phone [phone].", None, "", texts[4]]
    many = classify(find_spans(docs_of(spark, ["x@y.z " * 700]), "doc_id")).first().spans
    assert [(s.start, s.end) for s in many] == [(6 * i, 6 * i + 5) for i in range(700)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_every_id_is_packed_once(spark):
    texts = [f"{PROSE * (i % 90)} {i}" for i in range(60)] + [None, "", PROSE * 700]
    pieces = pack_documents(docs_of(spark, texts), tokenizer_path("word_bpe_49k.json")).toPandas()
    for _, rows in pieces.sort_values("start").groupby("doc_id"):
        assert (rows["start"] == rows["length"].cumsum() - rows["length"]).all()
        assert rows["length"].sum() == rows["doc_tokens"].iloc[0]
        assert b"".join(rows["ids"])[-4:] == (2).to_bytes(4, "little")
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert (rows["offset"] == rows["length"].cumsum() - rows["length"]).all()
        total = int(rows["length"].sum())
        assert total <= 4096
        assert total & (total - 1) == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("n", [32, 4])  # of 4 topics, each has its words in a quarter of all documents
def test_windows_hold_one_topic_from_all_over_the_table(spark, n):
    rng = np.random.default_rng(3)
    topics = [["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(40)] for _ in range(n)]
    texts = [" ".join(rng.choice(topics[i % n], 60)) for i in range(512)]  # neighbouring rows never share a topic
    docs = docs_of(spark, texts).coalesce(1)
    pieces = pack_documents(docs, tokenizer_path("word_bpe_49k.json"), window=1024, shard_tokens=8000).toPandas()
    assert pieces.groupby("doc_id")["length"].sum().equals(pieces.groupby("doc_id")["doc_tokens"].first())
    same = pairs = 0
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        topic = rows["doc_id"].to_numpy() % n
        same, pairs = same + (topic[1:] == topic[:-1]).sum(), pairs + len(topic) - 1
    assert same > 0.6 * pairs


def test_equal_documents_are_dealt_to_several_shards():
    rng = np.random.default_rng(1)
    places = np.hstack([np.ones((4000, 64)), rng.random((4000, 1)) * 1e-6])
    shards = shards_of(places, shard_planes(places[:400], np.ones(400), 8))
    assert np.bincount(shards, minlength=8).min() > 250


def test_search_finds_the_nearest(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(9000, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(20_000, None), (20_020, [0.0] * 16), (20_040, [float("nan")] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 100 == 0).toPandas()
    assert found["query_id"].nunique() == 90
    exact = vectors.astype(np.float64)
    hits = 0
    for query, near in found.sort_values("rank").groupby("query_id"):
        scores = exact @ exact[query]
        assert np.allclose(near["score"], scores[near["vec_id"]])
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(near["vec_id"]))
    assert hits >= 0.9 * 20 * 90
    few = nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_search_tells_copies_and_near_copies_apart(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 16))
    vectors[:500] = vectors[0]
    vectors[500:1000] = vectors[500] * (1 + 0.003 * rng.normal(size=(500, 16)))
    vectors = vectors.astype(np.float32)
    ids = rng.permutation(1500)
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0).toPandas()
    assert found["query_id"].nunique() == 30
    exact = vectors.astype(np.float64)
    for query, near in found.sort_values("rank").groupby("query_id"):
        own = int(np.flatnonzero(ids == query)[0])
        order = np.lexsort((ids, -(exact * exact[own]).sum(axis=1)))
        assert near["vec_id"].tolist() == ids[order[order != own][:20]].tolist()


@pytest.mark.parametrize("top", [10, 10**6, 2**45, 2**64 - 1])
def test_monotone_lists_find_their_values(top):
    values = np.unique(np.random.default_rng(1).integers(0, top, 10_000, dtype=np.uint64))
    stored = MonotoneList(values)
    assert stored.find(values).tolist() == list(range(len(values)))
    others = np.setdiff1d(values + np.uint64(1), values)
    assert (stored.find(others) == -1).all()


def test_text_scores(spark):
    texts = ["a b a b", "a b c", "A  b zzz", None]
    docs = docs_of(spark, texts)
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") == 2).collect()}
    tokens = [[*(t or "").lower().split(), "."] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i != 2 for w in t)
    n, kinds = sum(counts.values()), len(counts)
    pairs = Counter(p for i, t in enumerate(tokens) if i != 2 for p in zip([".", *t], t))
    for doc_id, row in found.items():
        single = [(counts[w] + 1) / (n + kinds + 1) for w in tokens[doc_id]]
        assert row.base_score == pytest.approx(sum(map(math.log10, single)))
        assert (row.n_tokens, row.train_tokens) == (len(tokens[doc_id]), n)
        total = 0
        for before, word, p in zip([".", *tokens[doc_id]], tokens[doc_id], single):
            after = [c for (x, _), c in pairs.items() if x == before]
            seen = max(pairs[before, word] - 0.75, 0) / sum(after) if after else 0
            total += math.log10(seen + (0.75 * len(after) / sum(after) if after else 1) * p)
        assert row.score == pytest.approx(total, abs=0.01)
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0
