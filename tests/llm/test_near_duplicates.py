"""Near duplicates of made-up texts against a comparison of all pairs."""

import random

from ordermart.llm import near_duplicates
from ordermart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def plain_groups(texts):
    sets = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in texts}
    ids = sorted(texts)
    for a in ids:
        for b in ids:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in texts}


def made_up_texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(4000)]
    base = rng.choices(vocabulary, k=120)
    texts = {}
    for doc_id in range(320):
        words = base[:]
        if doc_id >= 200:  # unrelated texts, some with a passage of the first one
            words = rng.choices(vocabulary, k=80) + base[: rng.choice((0, 60))]
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts[doc_id] = " ".join(words)
    return texts | {900: None, 901: "", 902: "two words", 903: "Two  words", 904: " \n"}


def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LONG_LIST", 20)  # so that both ways of comparing are used
    texts = made_up_texts()
    rows = near_duplicate_groups(spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, component long"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows.collect()} == plain_groups(texts)


def test_one_of_each_group_stays(spark):
    rows = [(1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (2, "a b c d e f", "y"), (3, None, "z"), (None, "q r s", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_id string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.row_id for r in kept.collect()) == ["n", "x", "z"]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
