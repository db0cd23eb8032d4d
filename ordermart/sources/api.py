"""Landed responses of the paged order API.

Each response row carries its HTTP status and raw body. A good body is a JSON
envelope ``{"pagina", "total_linhas", "linhas_por_pagina", "dados": [...]}``.
Records are read with every field as text, after each JSON string of the body
got a mark in front. So a field's text tells its JSON type, and a value of the
wrong type (a quoted number, a number in a text field, a fraction where an
int belongs) becomes NULL and marks the record corrupt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.schemas import FEED_FIELDS, RECORD_SCHEMA

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("pagina", T.IntegerType()),
        T.StructField("total_linhas", T.LongType()),
        T.StructField("linhas_por_pagina", T.IntegerType()),
        T.StructField("dados", T.ArrayType(RECORD_SCHEMA)),
    ]
)
_MARK = "s"
MARKED_ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField(
            f"{_MARK}dados",
            T.ArrayType(T.StructType([T.StructField(f"{_MARK}{n}", T.StringType()) for n, _ in FEED_FIELDS])),
        ),
    ]
)
_JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


_LONGEST = 2**31 - 1


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Add ``env`` (typed envelope, NULL unless status 200) and ``is_envelope``."""
    env = F.from_json(F.col("body"), ENVELOPE_SCHEMA)
    parsed = responses.withColumn("env", F.when(F.col("status") == 200, env))
    is_env = (
        F.col("env.pagina").isNotNull()
        | F.col("env.total_linhas").isNotNull()
        | F.col("env.linhas_por_pagina").isNotNull()
        | F.col("env.dados").isNotNull()
    )
    return parsed.withColumn("is_envelope", F.coalesce(is_env, F.lit(False)))


def record_count(env: Column) -> Column:
    return F.coalesce(F.size(env.getField("dados")), F.lit(-1))


def _bound(raw: Column, dtype: T.DataType) -> Column:
    """A field's value from its marked text, or NULL where the JSON type doesn't fit."""
    bare_nan = raw.isin("NaN", '"NaN"')  # the JSON reader may put quotes around a bare NaN
    if isinstance(dtype, T.StringType):
        return F.when(raw.startswith(_MARK), F.substring(raw, 2, _LONGEST)).when(bare_nan, F.lit("nan"))
    if isinstance(dtype, T.DoubleType):
        return F.when(raw.rlike("^-?[0-9]"), raw.try_cast("double")).when(bare_nan, F.lit(float("nan")))
    return F.when(raw.rlike("^-?[0-9]+$"), raw.try_cast(dtype))


def unnest_records(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``dados``, bound to the feed schema.

    ``pages`` needs ``run_id``, ``page`` and ``body``. Output: ``run_id``,
    ``page``, ``pos`` (1-based), the 25 fields, ``corrupt`` and
    ``bad_field`` (the first field in schema order that could not be bound).
    """
    marked = F.regexp_replace("body", _JSON_STRING, f'"{_MARK}$1"')
    records = F.from_json(marked, MARKED_ENVELOPE_SCHEMA).getField(f"{_MARK}dados")
    exploded = pages.select("run_id", "page", F.posexplode(records).alias("p", "rec"))
    raw = {name: F.col("rec").getField(f"{_MARK}{name}") for name, _ in FEED_FIELDS}
    bound = {name: _bound(raw[name], dtype) for name, dtype in FEED_FIELDS}
    first_bad = F.coalesce(*[F.when(raw[n].isNotNull() & bound[n].isNull(), F.lit(n)) for n in raw])
    return exploded.select(
        "run_id",
        "page",
        (F.col("p") + 1).cast("int").alias("pos"),
        *[value.alias(name) for name, value in bound.items()],
        first_bad.alias("bad_field"),
    ).withColumn("corrupt", F.col("bad_field").isNotNull())
