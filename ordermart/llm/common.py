"""Small helpers that the corpus operators share: tables, shared folders and hashed words."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANK = "\\x20\\x09-\\x0D"
"""White space between words, as the inside of a regular expression's class."""


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a new folder on the storage that the driver and all executors share.

    It lies in the session's checkpoint folder. Only a session without one gets
    a checkpoint folder under its warehouse.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return f"{context.getCheckpointDir()}/{purpose}-{uuid.uuid4().hex}"


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared storage once and read them back, so that later steps survive lost executors."""
    path = shared_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def computed(column: Column | str) -> Column:
    """A column's value as a generated row, one for each row.

    Spark moves no later filter or expression in front of a generator, so costly steps are not repeated there.
    """
    return F.explode(F.array(column))


_rng = np.random.default_rng(20240917)
_BYTE_CODES = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLANK_BYTE = np.zeros(256, dtype=bool)
_BLANK_BYTE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 2**64)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's step and of its inverse, modulo 2^64."""
    for k, base in enumerate((_STEP, _UNSTEP)):
        while len(_powers[k]) < n:
            more = np.uint64(pow(base, len(_powers[k]), 2**64))
            _powers[k] = np.concatenate([_powers[k], _powers[k] * more])
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of a text's words in order, with A-Z taken as a-z.

    Words are runs of bytes other than blank, tab and the line breaks 0x0A-0x0D.
    """
    data = _LOWER[np.frombuffer(text, dtype=np.uint8)]
    inside = ~_BLANK_BYTE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = _power_tables(len(data) + 1)
    terms = _BYTE_CODES[data] * up[: len(data)]
    terms[~inside] = 0
    sums = np.add.reduceat(terms, starts) * down[starts]
    return mix(sums + (ends - starts).astype(np.uint64))
