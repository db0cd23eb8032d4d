"""Token files with random access: directly addressable codes.

Every id is cut into bytes, lowest first, and only as many as it needs. Level
0 holds the first byte of all ids, level 1 the second byte of those that have
one, and so on. A bitmap beside each level says which ids go on, and a rank
directory counts the set bits before each block of the bitmap. So the i-th
token is found by one look and one rank per level, and no block is decoded.

A token file is a Parquet folder whose rows are segments: runs of whole
documents in ascending ``doc_id`` order, with the levels of all their tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import read_table, shared_folder
from ordermart.llm.tokens import text_encoder, tokenizer_path

END_OF_DOCUMENT = 0
SEGMENT_TOKENS = 1 << 20
BLOCK_BYTES = 64

SEGMENT_SCHEMA = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_ends array<long>,"
    " levels array<binary>, bitmaps array<binary>, ranks array<binary>"
)
_SEGMENT_ARROW = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_ends": pa.list_(pa.int64()),
        "levels": pa.list_(pa.binary()),
        "bitmaps": pa.list_(pa.binary()),
        "ranks": pa.list_(pa.binary()),
    }
)
_BITS = np.array([bin(x).count("1") for x in range(256)], dtype=np.uint8)


class Codes:
    """Directly addressable codes of a sequence of unsigned integers."""

    def __init__(self, levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes]) -> None:
        self.levels = [np.frombuffer(x, dtype=np.uint8) for x in levels]
        self.bitmaps = [np.frombuffer(x, dtype=np.uint8) for x in bitmaps]
        self.ranks = [np.frombuffer(x, dtype="<u4") for x in ranks]

    @classmethod
    def of(cls, ids: np.ndarray) -> Codes:
        levels, bitmaps, ranks = [], [], []
        while True:
            rest = ids >> 8
            more = rest > 0
            bitmap = np.packbits(more, bitorder="little")
            levels.append(ids.astype(np.uint8).tobytes())
            bitmaps.append(bitmap.tobytes())
            ones = np.add.reduceat(_BITS[bitmap], np.arange(0, len(bitmap), BLOCK_BYTES), dtype=np.uint32) if len(bitmap) else []
            ranks.append(np.concatenate([[0], np.cumsum(ones)]).astype("<u4").tobytes())
            if not more.any():
                return cls(levels, bitmaps, ranks)
            ids = rest[more]

    def __len__(self) -> int:
        return len(self.levels[0])

    def _rank(self, level: int, i: int) -> int:
        """Set bits before position i of a level's bitmap."""
        byte, bit = divmod(i, 8)
        block = byte // BLOCK_BYTES
        bitmap = self.bitmaps[level]
        ones = int(self.ranks[level][block]) + int(_BITS[bitmap[block * BLOCK_BYTES : byte]].sum())
        return ones + (int(_BITS[bitmap[byte] & ((1 << bit) - 1)]) if bit else 0)

    def __getitem__(self, i: int) -> int:
        """The i-th integer."""
        value = 0
        for level, codes in enumerate(self.levels):
            value |= int(codes[i]) << (8 * level)
            if not self.bitmaps[level][i // 8] >> (i % 8) & 1:
                break
            i = self._rank(level, i)
        return value

    def between(self, start: int, end: int) -> np.ndarray:
        """The integers from start to before end; those of a range stand together on every level."""
        found = np.zeros(end - start, dtype="<u4")
        at = np.arange(end - start)
        for level, codes in enumerate(self.levels):
            found[at] |= codes[start:end].astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(self.bitmaps[level][start // 8 : (end + 7) // 8], bitorder="little")
            at = at[bits[start % 8 :][: end - start].astype(bool)]
            if not len(at):
                break
            start = self._rank(level, start)
            end = start + len(at)
        return found


def _segments(batches: Iterable[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, start = TaskContext.get().partitionId(), 0
    doc_ids: list[int | None] = []
    ids: list[bytes] = []

    def segment() -> pa.RecordBatch:
        nonlocal start
        tokens = np.frombuffer(b"".join(ids), dtype="<u4")
        codes = Codes.of(tokens)
        levels = [[x.tobytes() for x in y] for y in (codes.levels, codes.bitmaps, codes.ranks)]
        row = [part, start, len(tokens), doc_ids[:], np.cumsum([len(x) // 4 for x in ids]), *levels]
        start += len(tokens)
        doc_ids.clear()
        ids.clear()
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _SEGMENT_ARROW.types)], schema=_SEGMENT_ARROW)

    end, size = np.array([end_id], dtype="<u4").tobytes(), 0
    for batch in batches:
        for doc_id, found in zip(batch["doc_id"].to_pylist(), text_encoder(path).encode(batch["text"])):
            doc_ids.append(doc_id)
            ids.append(found + end)
            size += len(ids[-1])
            if size >= 4 * SEGMENT_TOKENS:
                yield segment()
                size = 0
    if ids:
        yield segment()


def write_token_file(docs: DataFrame, target: str, tokenizer: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode ``text`` of all documents and write their ids in ascending ``doc_id`` order.

    Every document ends with ``end_id``; a null or empty text has that id
    alone. Rows without a doc_id come first, and rows that share one follow
    each other. Other columns are not read.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda batches: _segments(batches, tokenizer, end_id), SEGMENT_SCHEMA).write.parquet(target)


def read_segments(spark: SparkSession, target: str) -> DataFrame:
    """Segments of a token file, each with the number of tokens before it in the whole file."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(target)
    # One row for each task that wrote, however many documents there are.
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).collect()
    before, starts = 0, []
    for part, tokens in sorted(parts):
        starts.append((part, before))
        before += tokens
    offsets = spark.createDataFrame(starts, "part int, part_start long")
    return segments.join(offsets, "part").withColumn("start", F.col("part_start") + F.col("start_in_part"))


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            codes = Codes(row["levels"], row["bitmaps"], row["ranks"])
            ends = row["doc_ends"]
            starts = [0, *ends[:-1]]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array([row["start"] + x for x in starts], pa.int64()),
                    "n_tokens": pa.array([y - x for x, y in zip(starts, ends)], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(codes.between(x, y).tobytes()) for x, y in zip(starts, ends)], pa.int64()),
                }
            )


def read_documents(spark: SparkSession, target: str) -> DataFrame:
    """Where each document lies in a token file, with a checksum of the ids read from it."""
    segments = read_segments(spark, target).select("start", "doc_ids", "doc_ends", "levels", "bitmaps", "ranks")
    return segments.mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to a token file, and list them as read back from it."""
    target = shared_folder(spark, "token-codes")
    write_token_file(read_table(spark, source_dir, "documents"), target, tokenizer_path("byte_bpe_50k.json"))
    return read_documents(spark, target)
