"""Packing documents into training windows together with their lexical neighbours.

Documents are encoded once into a table on the shared storage. They are dealt by
content to shards of about ``SHARD_TOKENS`` tokens, so that similar documents meet
wherever they stand in the table. A tree of planes does this: each plane cuts a
sample of documents, as BM25 vectors in a few random directions, across the
direction in which they differ most. Each shard has a BM25 inverted index of its
own; document frequencies come from the whole corpus. A seed document opens a window, the index returns its nearest unused documents,
and these fill the window in that order. The one that no longer fits is cut, and
its rest is the next window's seed. So only a shard's last window can fall
short. It is cut into sequences whose lengths are powers of two, which need no
padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm.common import read_table, store
from ordermart.llm.tokens import text_encoder, tokenizer_path

WINDOW = 4096
END_ID = 2
SHARD_TOKENS = 1_000_000
DIRECTIONS = 64
SAMPLE = 40
"""Documents for each shard, on average, from which the planes between shards are learnt."""
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
FREQUENT = 0.125
"""Terms in more than this share of a shard's documents are held as rows of a table, which are faster to add up than lists."""

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def id_type(path: str, end_id: int) -> str:
    """The smallest of numpy's little-endian types that holds all ids of a tokenizer; stored and shuffled documents take half the space in two bytes."""
    largest = max(Tokenizer.from_file(path).get_vocab(with_added_tokens=True).values(), default=0)
    return "<u2" if max(largest, end_id) < 1 << 16 else "<u4"


def _encoded(path: str, end_id: int, kind: str) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            ids = [np.frombuffer(x + end, dtype="<u4").astype(kind).tobytes() for x in text_encoder(path).encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return encode


def _term_documents(kind: str) -> Callable:
    """Partial document frequencies of all token ids in a partition, and under -1 and -2 its numbers of documents and tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, docs, tokens = np.zeros(0, dtype=np.int64), 0, 0
        for batch in batches:
            for ids in batch.column("ids"):
                ids = np.frombuffer(ids.as_buffer(), dtype=kind)
                largest = int(ids.max())
                if largest >= len(found):
                    found = np.pad(found, (0, largest + 1 - len(found)))
                found[ids] += 1  # numpy adds 1 however often an id stands in the document
                docs += 1
                tokens += len(ids)
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *terms]), pa.array([tokens, docs, *found[terms]])], names=["term", "docs"])

    return count


def _places(weight: np.ndarray, mean: float, kind: str) -> Callable:
    """Documents' BM25 vectors in ``DIRECTIONS`` random directions. A last, tiny random component tells equal documents apart."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        directions = np.random.default_rng(0).normal(size=(len(weight), DIRECTIONS)).astype(np.float32)
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            found = np.zeros((len(batch), DIRECTIONS + 1))
            found[:, -1] = rng.random(len(batch)) * 1e-6
            for row, ids in zip(found, batch.column("ids")):
                ids = np.frombuffer(ids.as_buffer(), dtype=kind)
                terms, times = np.unique(ids, return_counts=True)
                penalty = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * len(ids) / mean)
                row[:-1] = (weight[terms] * times / (times + penalty)).astype(np.float32) @ directions[terms]
            yield batch, found

    return places


def _sampled(places: Callable, kind: str) -> Callable:
    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in places(batches):
            tokens = [len(ids.as_buffer()) // np.dtype(kind).itemsize for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in found], pa.binary()), pa.array(tokens, pa.int64())], names=["place", "tokens"])

    return sampled


def shard_planes(places: np.ndarray, tokens: np.ndarray, shards: int) -> list[tuple[np.ndarray, float, int, int]]:
    """Tree of planes (normal, threshold, child below, child above) between shards of about equal numbers of tokens.

    The root comes first. A child that is negative is a shard: -1 is shard 0, -2 is shard 1.
    """
    planes: list = []
    made = 0

    def split(rows: np.ndarray, parts: int) -> int:
        nonlocal made
        if parts == 1 or len(rows) < 2:
            made += 1
            return -made
        spread = places[rows, :-1] - places[rows, :-1].mean(axis=0)
        normal = np.append(np.linalg.eigh(spread.T @ spread)[1][:, -1], 1.0)
        along = places[rows] @ normal
        order = np.argsort(along, kind="stable")
        sums = np.cumsum(tokens[rows[order]])
        cut = min(max(int(np.searchsorted(sums, sums[-1] * (parts // 2) / parts)), 1), len(rows) - 1)
        own = len(planes)
        planes.append(None)
        below, above = split(rows[order[:cut]], parts // 2), split(rows[order[cut:]], parts - parts // 2)
        planes[own] = normal, float(along[order[cut - 1 : cut + 1]].mean()), below, above
        return own

    split(np.arange(len(places)), shards)
    return planes


def shards_of(places: np.ndarray, planes: list[tuple[np.ndarray, float, int, int]]) -> np.ndarray:
    shard = np.zeros(len(places), dtype=np.int64)
    left = [(0, np.arange(len(places)))] if planes else []
    while left:
        node, rows = left.pop()
        if node < 0:
            shard[rows] = -node - 1
        elif len(rows):
            normal, threshold, below, above = planes[node]
            over = places[rows] @ normal > threshold
            left += [(below, rows[~over]), (above, rows[over])]
    return shard


def _dealt(places: Callable, planes: Broadcast) -> Callable:
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in places(batches):
            yield pa.RecordBatch.from_arrays([pa.array(shards_of(found, planes.value)), *batch.columns], names=["shard", "doc_id", "ids"])

    return dealt


def _by_content(encoded: DataFrame, weight: np.ndarray, docs: int, tokens: int, shard_tokens: int, kind: str) -> DataFrame:
    """Encoded documents with their shards; the rows of a shard follow each other in one partition."""
    shards = -(-tokens // shard_tokens)
    places = _places(weight, tokens / max(docs, 1), kind)
    planes = []
    if shards > 1:
        share = min(1.0, SAMPLE * shards / docs)
        sample = encoded.select("ids").sample(share, seed=0).mapInArrow(_sampled(places, kind), "place binary, tokens long").toArrow()
        found = np.frombuffer(b"".join(sample.column("place").to_pylist())).reshape(-1, DIRECTIONS + 1)
        planes = shard_planes(found, sample.column("tokens").to_numpy(), shards)
    planes = encoded.sparkSession.sparkContext.broadcast(planes)  # one plane for each shard
    dealt = encoded.mapInArrow(_dealt(places, planes), "shard long, doc_id long, ids binary")
    return dealt.repartition("shard").sortWithinPartitions("shard", "doc_id", "ids")


class Index:
    """BM25 inverted index over a shard's documents, whose terms are token ids."""

    def __init__(self, docs: list[np.ndarray], weight: np.ndarray) -> None:
        found = [np.unique(ids, return_counts=True) for ids in docs]
        self.terms = [terms for terms, _ in found]
        sizes = np.array([len(ids) for ids in docs])
        penalty = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * sizes / sizes.mean())
        terms = np.concatenate(self.terms)
        times = np.concatenate([x for _, x in found])
        owner = np.repeat(np.arange(len(docs)), [len(x) for x in self.terms])
        score = weight[terms] * times * (SATURATION + 1) / (times + penalty[owner])
        frequent = np.flatnonzero(np.bincount(terms, minlength=len(weight)) > FREQUENT * len(docs))
        self.row = np.full(len(weight), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.table = np.zeros((len(frequent), len(docs)), dtype=np.float32)
        row = self.row[terms]
        self.table[row[row >= 0], owner[row >= 0]] = score[row >= 0]
        rare = np.flatnonzero(row < 0)
        rare = rare[np.argsort(terms[rare], kind="stable")]
        self.owner, self.score = owner[rare], score[rare]
        self.bounds = np.searchsorted(terms[rare], np.arange(len(weight) + 1))

    def nearest(self, doc: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents by falling score; those without a common term come last."""
        row = self.row[self.terms[doc]]
        asked = np.zeros(len(self.table), dtype=np.float32)
        asked[row[row >= 0]] = 1
        total = (asked @ self.table).astype(np.float64)
        runs = [slice(self.bounds[t], self.bounds[t + 1]) for t in self.terms[doc][row < 0]]
        if runs:
            owners, scores = (np.concatenate([x[run] for run in runs]) for x in (self.owner, self.score))
            total += np.bincount(owners, scores, len(unused))
        left = np.flatnonzero(unused)
        return left[np.argsort(-total[left], kind="stable")]


def pack_shard(docs: list[np.ndarray], weight: np.ndarray, window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length), in which every id of every document stands once."""
    index = Index(docs, weight)
    unused = np.ones(len(docs), dtype=bool)
    sequences: list[list[tuple[int, int, int]]] = [[]]
    room = window

    def add(doc: int, start: int) -> int:
        """Put as much of a document as fits into the open window; return where its rest starts."""
        nonlocal room
        length = min(room, len(docs[doc]) - start)
        sequences[-1].append((doc, start, length))
        room -= length
        if not room:
            sequences.append([])
            room = window
        return start + length

    seed, start = 0, 0
    while seed is not None:
        unused[seed] = False
        while start < len(docs[seed]):
            start = add(seed, start)
        rest = None
        if room < window:
            for near in index.nearest(seed, unused).tolist():
                unused[near] = False
                rest = add(near, 0)
                if room == window or rest < len(docs[near]):
                    break
        if rest is not None and rest < len(docs[near]):
            seed, start = near, rest
        else:
            seed, start = (int(unused.argmax()), 0) if unused.any() else (None, 0)
    last = sequences.pop()
    return sequences + _powers_of_two(last)


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut a short sequence into sequences whose lengths are falling powers of two."""
    left, out = sum(length for _, _, length in pieces), []
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        out.append([])
        while room:
            doc, start, length = pieces.pop()
            taken = min(room, length)
            out[-1].append((doc, start, taken))
            room -= taken
            if taken < length:
                pieces.append((doc, start + taken, length - taken))
    return out


def _packed(weight: np.ndarray, window: int, shard_tokens: int, kind: str) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        names, docs, tokens, shard = [], [], 0, None

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for pieces in pack_shard(docs, weight, window):
                offset = 0
                for doc, start, length in pieces:
                    rows.append((names[doc], start, length, len(docs[doc]), sequence, offset, docs[doc][start : start + length].astype("<u4").tobytes()))
                    offset += length
                sequence += 1
            types = [pa.int64()] * 6 + [pa.binary()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            return pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in PIECES.split(", ")])

        for batch in batches:
            for own, doc_id, ids in zip(*(batch.column(c).to_pylist() for c in ("shard", "doc_id", "ids"))):
                if docs and (own != shard or tokens >= 2 * shard_tokens):  # the sample's shares are not exact
                    yield flush()
                    names, docs, tokens = [], [], 0
                shard = own
                names.append(doc_id)
                docs.append(np.frombuffer(ids, dtype=kind))
                tokens += len(docs[-1])
        if docs:
            yield flush()

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pieces of all documents with their ids (little-endian, four bytes each) and places in sequences.

    Every document is its token ids and then ``end_id``; a null or empty text is that id
    alone. A sequence is its pieces by ``offset`` and holds at most ``window`` ids. Repeated rows
    and null doc_ids are packed like others. Columns besides doc_id and text are not read. An empty
    table gives no sequences.
    """
    kind = id_type(tokenizer, end_id)
    encoded = store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encoded(tokenizer, end_id, kind), "doc_id long, ids binary"), "encoded")
    counts = encoded.select("ids").mapInArrow(_term_documents(kind), "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    counts = {row.term: row.docs for row in counts.collect()}  # one row for each entry of the vocabulary, at most
    total, tokens = counts.pop(-1, 0), counts.pop(-2, 0)
    weight = np.zeros(max(counts, default=0) + 1)
    for term, n in counts.items():
        weight[term] = np.log(1 + (total - n + 0.5) / (n + 0.5))
    return _by_content(encoded, weight, total, tokens, shard_tokens, kind).mapInArrow(_packed(weight, window, shard_tokens, kind), PIECES)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
