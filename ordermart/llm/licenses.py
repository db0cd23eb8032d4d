"""Licence scans: notice phrases and identifier tags found in one pass, licence expressions evaluated.

Aho-Corasick automata find all phrases at once in a text's words, and all
identifier tags in its characters. Behind a tag stands an expression such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND CC-BY-NC-4.0``; a
shunting-yard parser evaluates it to how far it restricts reuse.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordermart.llm.common import read_table

#: The phrases that count as plain licence notices.
NOTICES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
RESERVED = "proprietary"
#: Further phrases that name a licence or open its text.
MORE_NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc0": "cc0",
    "cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "attribution noncommercial": "cc-by-nc",
    "all rights reserved": RESERVED,
}
#: How far a licence restricts reuse: 0.25 permissive, 0.5 weak copyleft, 0.75 strong copyleft, 1 no free reuse.
RESTRICTION = {
    "mit": 0.25, "bsd": 0.25, "isc": 0.25, "apache": 0.25, "cc0": 0.25, "cc-by": 0.25, "unlicense": 0.25, "zlib": 0.25,
    "lgpl": 0.5, "mpl": 0.5, "epl": 0.5,
    "gpl": 0.75, "agpl": 0.75, "cc-by-sa": 0.75,
    "cc-by-nc": 1.0, "cc-by-nd": 1.0, "proprietary": 1.0,
}
UNKNOWN = 1.0
#: What stands before a licence expression in source files and package metadata.
TAGS = ["spdx-license-identifier:", "license-expression:"]
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)


def licence_label(identifier: str) -> str | None:
    """The licence family that an identifier such as ``GPL-2.0-only`` belongs to: the longest name it starts with."""
    name = identifier.lower()
    return max((x for x in RESTRICTION if name == x or name.startswith(x + "-")), key=len, default=None)


def evaluate(expression: str) -> tuple[float, set[str]]:
    """Restriction of a licence expression, and the families it names.

    ``or`` lets the user choose the laxer side, ``and`` binds to the stricter
    one, and ``with`` lowers its left side by a step for the exception. An
    unknown identifier counts as 1, and so does a malformed expression.
    """
    labels: set[str] = set()
    values: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append({"or": min(left, right), "and": max(left, right), "with": max(0.25, left - 0.25)}[operator])

    try:
        for token in re.findall(r"[()]|[^\s()]+", expression):
            if token == "(":
                waiting.append(token)
            elif token == ")":
                while waiting[-1] != "(":
                    apply()
                waiting.pop()
            elif token.lower() in PRECEDENCE:
                while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[token.lower()]:
                    apply()
                waiting.append(token.lower())
            else:
                label = licence_label(token)
                labels |= {label} - {None}
                values.append(RESTRICTION.get(label, UNKNOWN))
        while waiting:
            apply()
        [value] = values
        return value, labels
    except (IndexError, KeyError, ValueError):
        return UNKNOWN, labels


def _automaton(patterns: dict[str, tuple]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for pattern, value in patterns.items():
        found.add_word(pattern, value)
    found.make_automaton()
    return found


@functools.cache
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    """One for notice phrases among words, and one for tags in a text as it stands."""
    phrases = {f" {phrase} ": (phrase, label) for phrase, label in (NOTICES | MORE_NOTICES).items()}
    return _automaton(phrases), _automaton({tag: (tag,) for tag in TAGS})


def tagged_expressions(raw: bytes) -> list[str]:
    """The licence expressions behind the tags of a text: up to the line's end, or that of a comment."""
    text = raw.decode("latin-1")  # a byte for a character, as the automata need only ASCII patterns
    found = []
    for end, _ in _automata()[1].iter(raw.lower().decode("latin-1")):
        line = re.compile(r"[^\r\n]*").match(text, end + 1)[0]
        found.append(re.sub(r"(\*/|-->|[#;]).*$", "", line).strip())
    return found


def binding_notices(notices: list[tuple[int, int, str]]) -> set[str]:
    """Labels of the notices (start, end, label) that bind the reader, in order of their ends.

    A phrase inside a longer one is part of that name only. "All rights
    reserved" says nothing once a licence follows it.
    """
    outer: list[tuple[int, int, str]] = []
    for start, end, label in sorted(notices, key=lambda notice: (notice[0], -notice[1])):
        if not outer or end > outer[-1][1]:
            outer.append((start, end, label))
    last_grant = max((start for start, _, label in outer if label != RESERVED), default=-1)
    return {label for start, _, label in outer if label != RESERVED or start > last_grant}


def scan(text: str) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of a text."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.translate(_WORD_BYTES).split()
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    places, base, notices = [], set(), []
    for end, (phrase, label) in _automata()[0].iter(line):
        start = end - len(phrase) - 1
        notices.append((start, end, label))
        if phrase in NOTICES:
            base.add(label)
            places.append(start)
    starts = [line.count(" ", 0, place) for place in ((min(places), max(places)) if places else ())]
    binding = binding_notices(notices)
    tagged = [evaluate(expression) for expression in tagged_expressions(raw)]
    if tagged:
        binding -= {RESERVED}
    score = max([RESTRICTION[label] for label in binding] + [value for value, _ in tagged], default=0.0)
    labels = base.union(binding, *(named for _, named in tagged))
    first, last = starts or (None, None)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(), "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
        "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
    }
)


def _scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [scan(text or "") for text in batch["text"].to_pylist()]
        columns = [batch["doc_id"].to_pylist(), *(zip(*found) if found else [[]] * 7)]
        yield pa.RecordBatch.from_arrays([pa.array(list(x), t) for x, t in zip(columns, _SCHEMA.types)], schema=_SCHEMA)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices of each document: places of the plain notices, licence families, and a restriction score.

    The score is 0 without any notice and otherwise that of the strictest one
    that binds the reader, see ``binding_notices``. A null or empty text has no words. Each
    input row gives one row, repeated ones too; other columns are not read.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        _scan_batches,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


def licence_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scan all documents for licences."""
    return scan_licences(read_table(spark, source_dir, "documents"))
