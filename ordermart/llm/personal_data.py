"""Personal data and secrets in texts, found by patterns and by labelers that vote.

E-mail addresses, IP addresses, payment cards and phone numbers have formats strict
enough to be found by pattern. Secrets, such as access tokens, have none: any long
run of letters and digits may be one. Several labelers vote on each such run: its
characters (pattern), words like "token" before it (gazetteer), and its
surroundings (context). Nobody labels examples by hand. Expectation-maximisation
estimates from all votes of the corpus how reliable each labeler is and how likely
each run is a secret. These likelihoods train a logistic classifier of spans.

Everything per row runs as built-in DataFrame functions. The driver only sees one
row for each combination of votes and features, of which there are at most 432.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import computed, read_table, store

KINDS = ["email", "ip", "card", "phone", "secret"]

#: Patterns start only where a run of their first characters starts, or where the match before ended. That finds the same matches in linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+",
}
SECRET_WORDS = "token|secret|password|passwd|pwd|key|auth|bearer|credential"
BEFORE = 24
"""Characters before a run in which the labelers look for words and signs."""

_RUN = 256


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _luhn(text: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(_digits(text)), ""), lambda x, i: F.coalesce(x.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return _sum(F.transform(doubled, lambda x: F.when(x > 9, x - 9).otherwise(x))) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(found, r"\."), lambda x: F.ltrim(x, F.lit("0")))
        return F.forall(parts, lambda x: (F.length(x) < 3) | ((F.length(x) == 3) & (x <= "255")))
    if kind == "card":
        return _luhn(found)
    if kind == "phone":
        return F.length(_digits(found)).between(10, 15)
    if kind == "secret":
        return found.rlike("[0-9]")
    return F.lit(True)


def find_spans(docs: DataFrame, *kept: str) -> DataFrame:
    """Columns ``kept``, the text as ``body`` and ``candidates``: an array of (start, kind_no, end, found, before).

    Places count code points from 0. ``before`` holds the characters before a possible secret.
    """
    rows = docs.select(*kept, F.coalesce("text", F.lit("")).alias("body"))
    rows = rows.select(
        "*",
        *[F.regexp_extract_all("body", F.lit(PATTERNS[kind]), F.lit(0)).alias(f"found_{kind}") for kind in KINDS],
    )
    rows = rows.select("*", *[F.when(F.size(f"found_{kind}") > 0, F.split("body", PATTERNS[kind])).alias(f"gaps_{kind}") for kind in KINDS])
    steps = [F.zip_with(f"gaps_{k}", f"found_{k}", lambda x, y: F.length(x) + F.coalesce(F.length(y), F.lit(0))).alias(f"steps_{k}") for k in KINDS]
    rows = rows.select("*", *steps)
    # Sums of whole runs of steps keep the cost of all places well below the square of their number.
    def run_sums(kind: str) -> Column:
        steps = F.col(f"steps_{kind}")
        numbers = F.sequence(F.lit(0), F.floor(F.size(steps) / _RUN).cast("int"))
        return F.transform(numbers, lambda b: _sum(F.slice(steps, b * _RUN + 1, F.lit(_RUN)))).alias(f"runs_{kind}")

    rows = rows.select("*", *[run_sums(kind) for kind in KINDS])

    def spans(no: int, kind: str) -> Column:
        def span(found: Column, i: Column) -> Column:
            run = F.floor(i / _RUN).cast("int")
            earlier = _sum(F.slice(f"runs_{kind}", F.lit(1), run)) + _sum(F.slice(f"steps_{kind}", run * _RUN + 1, i % _RUN))
            gap = F.get(f"gaps_{kind}", i)
            start = earlier + F.length(gap)
            before = F.right(gap, F.lit(BEFORE)) if kind == "secret" else F.lit("")
            return F.struct(
                start.alias("start"), F.lit(no).alias("kind_no"), (start + F.length(found)).alias("end"), found.alias("found"), before.alias("before")
            )

        return F.filter(F.transform(f"found_{kind}", span), lambda x: _valid(kind, x["found"]))

    return rows.select(*kept, "body", F.flatten(F.array(*[spans(i, kind) for i, kind in enumerate(KINDS)])).alias("candidates"))


def votes(span: Column) -> list[Column]:
    """Votes of the labelers on a possible secret: 1 for, -1 against, 0 for none."""
    found, before = span["found"], F.lower(span["before"])
    mixed = F.when(found.rlike("[0-9].*[A-Za-z].*[0-9]"), 1).otherwise(-1)
    named = F.when(before.rlike(SECRET_WORDS), 1).otherwise(0)
    assigned = F.when(before.rlike("[=:]\\s*[\"']?$"), 1).when(before.rlike("[a-z,.]\\s*$"), -1).otherwise(0)
    return [mixed, named, assigned]


def features(span: Column) -> list[Column]:
    """What the classifier sees besides the votes: length and share of digits, in steps."""
    length = F.length(span["found"])
    digits = F.length(_digits(span["found"])) / length
    return [F.least(F.floor(length / 8) - 2, F.lit(3)).cast("int"), F.least(F.floor(digits * 4), F.lit(3)).cast("int")]


def reliabilities(patterns: np.ndarray, times: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns: each pattern's probability of being a secret, and each labeler's votes by class."""
    share = 1 / (1 + np.exp(-patterns.sum(axis=1)))  # most votes decide at the start
    table = np.zeros((2, patterns.shape[1], 3))
    for _ in range(rounds):
        for side, weight in enumerate((times * (1 - share), times * share)):
            for vote in (-1, 0, 1):
                table[side, :, vote + 1] = (weight[:, None] * (patterns == vote)).sum(axis=0) + 1
        table /= table.sum(axis=2, keepdims=True)
        prior = ((times * share).sum() + 1) / (times.sum() + 2)
        likely = np.log(np.take_along_axis(table, (patterns.T + 1)[None].astype(int), axis=2)).sum(axis=1)
        odds = likely[1] - likely[0] + np.log(prior / (1 - prior))
        share = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return share, table


def fit_classifier(rows: np.ndarray, times: np.ndarray, share: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Weights of a logistic regression on probabilities, by Newton's method with a small penalty; the last one is the constant."""
    x = np.column_stack([rows, np.ones(len(rows))]).astype(float)
    weight = np.zeros(x.shape[1])
    times = times / max(times.sum(), 1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        slope = x.T @ (times * (share - p)) - 1e-4 * weight
        curve = (x * (times * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(weight))
        step = np.linalg.solve(curve, slope)
        weight += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weight


def classify(spans: DataFrame) -> DataFrame:
    """Replace ``candidates`` by ``spans``: those found by format, and runs that the classifier takes for secrets."""
    secret = KINDS.index("secret")
    runs = spans.select(F.explode(F.filter("candidates", lambda x: x["kind_no"] == secret)).alias("span"))
    seen = runs.select(F.array(*votes(F.col("span")), *features(F.col("span"))).alias("seen")).groupBy("seen").count().orderBy("seen").collect()
    if seen:
        rows, times = np.array([row.seen for row in seen]), np.array([row["count"] for row in seen], dtype=float)
        share, _ = reliabilities(rows[:, : len(rows[0]) - 2], times)
        weight = fit_classifier(rows, times, share).tolist()
    else:
        weight = [0.0]

    def is_secret(span: Column) -> Column:
        return sum((x * w for x, w in zip([*votes(span), *features(span)], weight)), F.lit(weight[-1])) > 0

    found = F.filter("candidates", lambda x: (x["kind_no"] != secret) | is_secret(x))
    places = F.transform(found, lambda x: F.struct(x["start"].alias("start"), x["kind_no"].alias("kind_no"), x["end"].alias("end")))
    return spans.withColumn("spans", F.array_sort(places)).drop("candidates")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    name = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(name, x["kind_no"]), x["start"], x["end"])), ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Documents with their own columns, in whose texts every span is replaced by its kind, as in ``[email]``.

    Overlapping spans give one mark for each kind. Null and empty texts, and texts without
    spans, stay as they are. Repeated rows are masked alike. An empty table stays empty.

    Texts are searched twice, to learn what secrets look like and to mask them, as storing them takes as much disk as the input.
    """
    rows = find_spans(docs.select(F.struct("*").alias("masked_row"), "text"), "masked_row")
    rows = rows.withColumn("candidates", computed("candidates"))
    name = F.array(*[F.lit(kind) for kind in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("body"), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        text = F.concat(done["text"], gap, F.lit("["), F.get(name, span["kind_no"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), text.alias("text"))

    masked = F.aggregate("spans", start, replace, lambda x: F.concat(x["text"], F.substring(F.col("body"), x["at"] + 1, F.length("body"))))
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("masked_row.text"))
    return classify(rows).select(*[text.alias(c) if c == "text" else F.col("masked_row")[c].alias(c) for c in docs.columns])


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans of every document, with counts and a checksum of those found by format."""
    found = store(find_spans(read_table(spark, source_dir, "documents"), "doc_id").drop("body"), "spans")
    base = F.filter("spans", lambda x: x["kind_no"] < KINDS.index("secret"))

    def count(no: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind_no"] == no)).cast("long").alias(f"n_{KINDS[no]}")

    counts = [count(no) for no in range(len(KINDS))]
    return classify(found).select("doc_id", *counts[:-1], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"), counts[-1])
