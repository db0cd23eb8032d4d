"""The trie of conversations against one built turn by turn. All turns are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ordermart.llm.conversation_trie import prefix_trie


def plain_trie(rows, branches):
    talks = {}
    for conv_id, _, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks.setdefault(conv_id, []).append((role or "", text or ""))
    rebuilt = {c: talks.get(branches[c][0], [])[: branches[c][1]] + talk[branches[c][1] :] if c in branches else talk for c, talk in talks.items()}
    members = {}
    for conv_id, talk in rebuilt.items():
        for depth in range(len(talk) + 1):
            members.setdefault(tuple(talk[:depth]), []).append(conv_id)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        yield node
        for child in children.get(node, []):
            yield from below(child)

    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node))
        tree = list(below(node))
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in tree if x)
        leaves = sum(x not in children for x in tree)
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children.get(node, [])), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def check(spark, rows, branches):
    turns = spark.createDataFrame([(*r, 1, 2) for r in rows], "conv_id long, turn int, role string, text string, depth int, part int").repartition(4)
    table = spark.createDataFrame([(c, *x, 0) for c, x in branches.items()], "conv_id long, base_id long, head int, place int")
    found = prefix_trie(turns, table).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == plain_trie(rows, branches)


def test_shared_beginnings_and_branches(spark):
    rng = random.Random(5)
    rows, branches = [], {}
    for conv_id in range(120):
        for turn in range(rng.randrange(1, 7)):
            role = ["user", "assistant", None, ""][turn % 2 if rng.random() < 0.9 else rng.randrange(4)]
            text = rng.choice(["hi", "yes  it is", "", None, "no\tand no", "a b"]) if rng.random() < 0.9 else f"only {conv_id}"
            rows.append((conv_id, turn if rng.random() < 0.95 else None, role, text))
        if rng.random() < 0.7:
            branches[conv_id] = (conv_id - conv_id % 20 if rng.random() < 0.8 else 999, rng.randrange(4))
    rows += rows[:9]
    check(spark, rows, branches)


def test_one_conversation_over_many_partitions(spark):
    rows = [(7, turn, "user", f"turn {turn}") for turn in range(400)] + [(8, turn, "user", f"turn {turn}") for turn in range(300)]
    rows += [(conv_id, 0, "user", "turn 0") for conv_id in range(100, 400)]
    check(spark, rows, {100: (7, 350), 101: (8, 299), 8: (7, 1)})


def test_empty_table_and_no_branches(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
    assert prefix_trie(spark.createDataFrame([(None, 1, "a", "b")], schema)).count() == 0
    rows = [(-3, 0, "a", "b"), (-3, 1, "a", "b")]
    assert [tuple(r)[:7] for r in prefix_trie(spark.createDataFrame(rows, schema)).orderBy("depth").collect()] == [
        (-3, 0, None, 1, 1, 1, 0), (-3, 1, -3, 1, 1, 1, 0), (-3, 2, -3, 1, 0, 1, 0)
    ]


def test_equal_fingerprints_of_different_beginnings_are_noticed(spark):
    rows = [(1, 0, "u", "x"), (1, 1, "u", "y"), (2, 0, "u", "y"), (2, 1, "u", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("turn", F.col("turn"))
    with pytest.raises(ValueError, match="fingerprint"):
        prefix_trie(turns, base=1)  # then the order of turns has no effect on their sum
