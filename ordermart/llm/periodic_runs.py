"""Periodic stretches of a text: runs of words that repeat with a fixed period.

A run is a stretch of words that equal the word one period later, and that no
neighbouring word extends. Runs are found from their Lyndon roots:

1. The first phase of Baier's suffix sorter groups a text's positions by the
   longest Lyndon word that starts there. It runs twice, under an order of the
   words and under its reverse.
2. Every run holds, in one of the two orders, one of these Lyndon words as its
   period. So each such word is extended to both sides, as far as the text
   equals itself one period later.

Words with no repeated neighbourhood can't lie in a run, so only the stretches
between them are searched. That leaves out nothing, and the work grows in
proportion to the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4

RUN_TYPE = "array<struct<start:long,length:long,period:long>>"
_RUNS_ARROW = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))


def lyndon_lengths(codes: list[int]) -> list[int]:
    """Length of the longest Lyndon word starting at each position.

    Groups of positions are taken from the largest down. Each member of a group
    extends the word of the nearest smaller position before it, which therefore
    moves to a new group just above its old one.
    """
    symbols = sorted(set(codes))
    rank = {symbol: k for k, symbol in enumerate(symbols)}
    group_of = [rank[symbol] for symbol in codes]
    members: list[list[int]] = [[] for _ in symbols]
    for position, group in enumerate(group_of):
        members[group].append(position)
    length = [1] * len(symbols)
    lower = list(range(-1, len(symbols) - 1))
    higher = [*range(1, len(symbols)), -1]
    before = list(range(-1, len(codes) - 1))
    done = bytearray(len(codes))
    group = len(symbols) - 1
    while group >= 0:
        present = [position for position in members[group] if group_of[position] == group]
        for position in present:
            done[position] = 1
        extended: dict[int, int] = {}
        for position in present:
            left = before[position]
            while left >= 0 and done[left]:
                left = before[left]
            before[position] = left
            if left >= 0:
                extended[left] = extended.get(left, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for left, times in extended.items():
            moves.setdefault((-times, group_of[left]), []).append(left)
        for times, old in sorted(moves) if len(moves) > 1 else moves:
            new, above = len(members), higher[old]
            members.append(moves[times, old])
            for left in members[new]:
                group_of[left] = new
            length.append(length[old] - times * length[group])
            lower.append(old)
            higher.append(above)
            higher[old] = lower[above] = new
        group = lower[group]
    return [length[group] for group in group_of]


def _agreement(words: np.ndarray, a: int, b: int) -> int:
    """Number of words from a on that equal those from b on."""
    agreed, step = 0, 16
    while True:
        one, other = words[a + agreed : a + agreed + step], words[b + agreed : b + agreed + step]
        size = min(len(one), len(other))
        differs = one[:size] != other[:size]
        if differs.any():
            return agreed + int(differs.argmax())
        agreed += size
        if size < step:
            return agreed
        step *= 2


def _runs_of_stretch(words: np.ndarray, least_words: int, least_periods: int) -> set[tuple[int, int, int]]:
    found: set[tuple[int, int, int]] = set()
    backwards, codes = words[::-1], words.tolist()
    for ordered in (codes, [-code for code in codes]):
        periods = np.array(lyndon_lengths(ordered))
        starts = np.flatnonzero(np.arange(len(words)) + 2 * periods <= len(words))
        starts = starts[words[starts] == words[starts + periods[starts]]]
        end, last = 0, 0
        for start, period in sorted(zip(starts.tolist(), periods[starts].tolist()), key=lambda root: root[::-1]):
            if period == last and start + period <= end:  # the run just found holds this root, too
                continue
            forth = _agreement(words, start, start + period)
            if forth < period:
                continue
            back = _agreement(backwards, len(words) - start, len(words) - start - period)
            last, end = period, start + period + forth
            length = back + period + forth
            if length >= max(least_words, least_periods * period):
                found.add((start - back, length, period))
    return found


def runs_of(words: list, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """All runs of a sequence as (start, length, period), in order.

    Only runs with at least ``least_words`` words and ``least_periods``
    periods count. The first has to be 6 or more and the second 3 or more, as
    every three neighbouring words of such a run occur in it again.
    """
    if len(words) < least_words:
        return []
    numbers: dict = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.uint64)
    # Equal triples get equal keys; a rare clash of others only widens the search.
    triples = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:]
    order = np.argsort(triples)
    equal = triples[order][1:] == triples[order][:-1]
    again = np.zeros(len(triples) + 2, dtype=bool)
    again[order[1:][equal] + 1] = True
    again[order[:-1][equal] + 1] = True
    edges = np.flatnonzero(again[1:] != again[:-1])
    found: list[tuple[int, int, int]] = []
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if end + 2 - start >= least_words:
            stretch = _runs_of_stretch(codes[start : end + 2].astype(np.int64), least_words, least_periods)
            found.extend((start + first, length, period) for first, length, period in stretch)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _searched(batches: Iterable[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, sizes, texts = [], [], []
        for text in batch["text"]:
            # The white space at which bytes are split is exactly blank, tab and the line breaks 0x0A-0x0D.
            words = (text.as_py() or "").encode().split()
            found = runs_of(words)
            if found:
                kept = np.ones(len(words), dtype=bool)
                for start, length, period in found:
                    kept[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(kept).tolist()]
            sizes.append(len(words))
            texts.append(b" ".join(words).decode())
            runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
        result = pa.StructArray.from_arrays([pa.array(runs, _RUNS_ARROW), pa.array(texts, pa.string())], ["runs", "collapsed"])
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], result], [*batch.schema.names[1:], name])


def find_periodic_runs(docs: DataFrame, *keep: str, name: str = "periodic") -> DataFrame:
    """The columns ``keep``, and in ``name`` what repeats in ``text``.

    ``runs`` lists the runs of the text's words by start and period;
    ``collapsed`` is the text with one period left of each, its words joined by
    single blanks. A null or blank text has no runs and collapses to an empty
    text. Repeated rows stay.
    """
    rows = docs.select(F.col("text").cast("string").alias("text"), *keep)
    types = [f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields[1:]]
    schema = ", ".join([*types, f"`{name}` struct<runs:{RUN_TYPE},collapsed:string>"])
    return rows.mapInArrow(lambda batches: _searched(batches, name), schema)


def run_summaries(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, the one with most repeats, and digests of all runs and of the collapsed text.

    Of runs with equally many repeats the first counts, then the one with the
    shortest period. A document without runs has nulls in its place.
    """
    found = find_periodic_runs(docs, "doc_id").select("doc_id", "periodic.runs", "periodic.collapsed")
    # The runs are in order, so only more repeats can displace an earlier run.
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(b.length * a.period > a.length * b.period, b).otherwise(a))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
