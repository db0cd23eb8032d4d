"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

A sequence of turns has a fingerprint, the sum of its turns' hashes times
rising powers of a base. Fingerprints form a monoid: that of two sequences in a
row follows from theirs and the first one's length. That serves twice:

* A long conversation may lie in several partitions. Each one adds up its own
  turns, and one value a partition joins the sums.
* A conversation may branch off another one: it takes that one's first turns,
  then its own. The fingerprints of its beginnings follow from both parts, so
  the rebuilt conversation is never written out.

Beginnings with equal length and fingerprint are one node of the trie. Each row
keeps a SHA-256 digest of the turn it refers to, and every node is checked by it:
all its members must have the same last turn and the same parent.

Figures of whole subtrees need no walk through the trie. Each node is named after
its smallest member. A conversation names all its beginnings from some length
on, so it is enough to know that length for every member of a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.common import store

MODULUS = 2**127 - 1
BASE = 0x5851F42D4C957F2D14057B7EF767814F
IDS_AT_ONCE = 10_000

_TURNS = "conv_id long, part int, place long, print binary, words long, words_through long, turn_digest binary"


def turn_digest(role: str, text: str) -> bytes:
    one = role.encode()
    return hashlib.sha256(b"%d:%b%b" % (len(one), one, text.encode())).digest()


def _scanned(batches: Iterable[pa.RecordBatch], base: int) -> Iterator[pa.RecordBatch]:
    """Fingerprint and words of every beginning, as far as a conversation lies in this partition."""
    part, last = TaskContext.get().partitionId(), None
    for batch in batches:
        rows = []
        for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
            if conv_id != last:
                last, place, power, total, through = conv_id, 0, 1, 0, 0
            digest, words = turn_digest(role, text), len(text.encode().split())
            total = (total + power * int.from_bytes(digest[:16])) % MODULUS
            place, power, through = place + 1, power * base % MODULUS, through + words
            rows.append((conv_id, part, place, total.to_bytes(16), words, through, digest))
        types = pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary()
        names = [field.split()[0] for field in _TURNS.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types], names)


def _joined_print(base: int, before: bytes | None, places: int, after: bytes | None, without: bytes | None) -> bytes:
    """Fingerprint of a sequence, followed after ``places`` turns by another one that lacks its own beginning ``without``."""
    one, two, less = (int.from_bytes(x or b"") for x in (before, after, without))
    return ((one + pow(base, places, MODULUS) * (two - less)) % MODULUS).to_bytes(16)


def _joiner(base: int):
    def joined(before: pa.Array, places: pa.Array, after: pa.Array, without: pa.Array) -> pa.Array:
        rows = zip(*(x.to_pylist() for x in (before, places, after, without)))
        return pa.array([_joined_print(base, *row) for row in rows], pa.binary())

    return F.arrow_udf(joined, "binary")


def _placed_turns(turns: DataFrame, base: int) -> DataFrame:
    """Every turn with its place in its conversation, from 1, and the fingerprint and words up to it."""
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    )
    order = ["conv_id", "turn", "role", "text"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = store(rows.mapInArrow(lambda batches: _scanned(batches, base), _TURNS), "turns")
    # One row for each partition, with what it holds of its last conversation.
    end = F.max(F.struct("conv_id", "place", "print", "words_through")).alias("end")
    carried, held = [], (None, 0, bytes(16), 0)
    for part, first, last in rows.groupBy("part").agg(F.min("conv_id"), end).orderBy("part").collect():
        if first == held[0]:
            carried.append((part, *held))
        before = held if held[0] == last.conv_id else (None, 0, bytes(16), 0)
        places, total = before[1], _joined_print(base, before[2], before[1], last["print"], None)
        held = last.conv_id, places + last.place, total, before[3] + last.words_through
    names = "part int, conv_id long, places_before long, print_before binary, words_before long"
    carried = F.broadcast(turns.sparkSession.createDataFrame(carried, names))
    places = F.coalesce("places_before", F.lit(0))
    return rows.join(carried, ["part", "conv_id"], "left").select(
        "conv_id",
        (places + F.col("place")).alias("place"),
        _joiner(base)("print_before", places, "print", F.lit(None).cast("binary")).alias("print"),
        "words",
        (F.coalesce("words_before", F.lit(0)) + F.col("words_through")).alias("words_through"),
        "turn_digest",
    )


def _beginnings(turns: DataFrame, branches: DataFrame | None, base: int) -> DataFrame:
    """Every beginning of every conversation as rebuilt, the empty one included."""
    turns = _placed_turns(turns, base)
    if branches is None:
        branches = turns.sparkSession.createDataFrame([], "conv_id long, base_id long, head long")
    # A conversation that branches off itself stays as it is.
    branches = branches.select("conv_id", "base_id", "head").filter("head > 0 and base_id is not null and base_id <> conv_id")
    value = F.struct("print", "words_through")
    heads = branches.join(turns.withColumnRenamed("conv_id", "base_id"), "base_id").filter("place <= head")
    heads = heads.select("conv_id", "place", "print", "words", "words_through", "turn_digest")
    taken = heads.groupBy("conv_id").agg(F.count("*").alias("taken"), F.max_by(value, "place").alias("base"))
    own = turns.join(branches.select("conv_id", "head"), "conv_id", "left").withColumn("head", F.coalesce("head", F.lit(0)).cast("long"))
    convs = own.groupBy("conv_id", "head").agg(
        F.count("*").alias("n"), F.max(F.when(F.col("place") == F.col("head"), value)).alias("cut"), F.max("words_through").alias("all_words")
    )
    zero = F.lit(0).cast("long")
    convs = convs.join(taken, "conv_id", "left").withColumns(
        {"taken": F.coalesce("taken", zero), "base_words": F.coalesce("base.words_through", zero), "cut_words": F.coalesce("cut.words_through", zero)}
    )
    goes_on = F.col("n") > F.col("head")
    convs = convs.select(
        "conv_id", "head", "taken", F.col("base.print").alias("base_print"), F.col("cut.print").alias("cut_print"),
        (F.col("base_words") - F.when(goes_on, F.col("cut_words")).otherwise(0)).alias("shift_words"),
        (F.col("taken") + F.when(goes_on, F.col("n") - F.col("head")).otherwise(0)).alias("length"),
        (F.col("base_words") + F.when(goes_on, F.col("all_words") - F.col("cut_words")).otherwise(0)).alias("total_words"),
    )
    convs = store(convs, "conversations")
    nothing = F.lit(None).cast("binary")
    before = F.col("words_through") - F.col("words")
    of_head = heads.join(convs, "conv_id").select(
        "conv_id", "length", "total_words", F.col("place").alias("depth"), "print", before.alias("words_before"), "turn_digest"
    )
    shift = F.col("taken") - F.col("head")
    of_own = turns.join(convs, "conv_id").filter("place > head").select(
        "conv_id", "length", "total_words", (F.col("place") + shift).alias("depth"),
        _joiner(base)("base_print", shift, "print", "cut_print").alias("print"),
        (before + F.col("shift_words")).alias("words_before"), "turn_digest",
    )
    rows = of_head.unionByName(of_own)
    parent = _joiner(base)("print", F.col("depth") - 1, nothing, F.substring("turn_digest", 1, 16))
    roots = convs.select(
        "conv_id", "length", "total_words", zero.alias("depth"), F.lit(bytes(16)).alias("print"), zero.alias("words_before"),
        nothing.alias("turn_digest"), nothing.alias("parent"),
    )
    return rows.withColumn("parent", parent).unionByName(roots)


def _rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches_of(rows: Iterable[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*some)))))


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for node, members in groupby(_rows_of(batches), key=lambda row: row[:2]):
        while some := [row[2] for row in islice(members, IDS_AT_ONCE)]:
            yield *node, some[0], ",".join(map(str, some))


def _digested_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for node, pieces in groupby(_rows_of(batches), key=lambda row: row[:2]):
        digest = hashlib.sha256(next(pieces)[3].encode())
        for *_, ids in pieces:
            digest.update(b"," + ids.encode())
        yield *node, digest.hexdigest()


def _digests_of_ends(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node. Such a digest is made in one go, so long lists are joined to a few pieces first."""
    ends = rows.filter("depth = length").select("depth", "print", "conv_id")
    ends = ends.repartitionByRange("depth", "print", "conv_id").sortWithinPartitions("depth", "print", "conv_id")
    names = ["depth", "print", "first_id", "ids"]
    pieces = ends.mapInArrow(lambda b: _batches_of(_joined_ids(b), names), "depth long, print binary, first_id long, ids string")
    pieces = pieces.repartition("depth", "print").sortWithinPartitions("depth", "print", "first_id")
    names = ["depth", "print", "ends_sha256"]
    return pieces.mapInArrow(lambda b: _batches_of(_digested_ids(b), names), "depth long, print binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, branches: DataFrame | None = None, base: int = BASE) -> DataFrame:
    """The trie of all conversations' beginnings, one row a node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are in
    order of ``turn``, null first, then of role and text; a null role or text
    is empty, and rows without a ``conv_id`` are left out. Where ``branches``
    has a row (``conv_id``, ``base_id``, ``head``), the conversation's first
    ``head`` turns are replaced by those of ``base_id``, as it stands in
    ``turns``: by fewer if it is shorter, by none if it is absent.

    A node is a beginning of ``depth`` turns, and the conversations that start
    with it are its members. It is known by the smallest one, ``conv_id``, and
    its parent by ``parent_conv_id``. ``n_leaves`` counts the nodes without
    children in its subtree. ``saved_tokens`` are the words that needn't be
    stored or read again below its parent when each node's last turn is kept
    once. ``ends_sha256`` is a digest of the ids of members that end here.
    """
    rows = store(_beginnings(turns, branches, base), "beginnings")
    nodes = rows.groupBy("depth", "print").agg(
        F.min("conv_id").alias("conv_id"), F.min("words_before").alias("words_before"), F.min("parent").alias("parent"),
        F.bool_and(F.col("depth") == F.col("length")).alias("childless"),
        ((F.min("turn_digest") != F.max("turn_digest")) | (F.min("parent") != F.max("parent"))).alias("mixed"),
    )
    nodes = store(nodes, "trie-nodes")
    if nodes.filter("mixed").head(1):
        raise ValueError("Different beginnings have one fingerprint; choose another base")
    # From which length on a conversation is the smallest member of its beginnings.
    top = F.min(F.struct("depth", "words_before", "parent")).alias("top")
    chains = nodes.groupBy("conv_id").agg(top, F.bool_or("childless").alias("leaf"))
    parents = nodes.select((F.col("depth") + 1).alias("from"), F.col("print").alias("parent"), F.col("conv_id").alias("parent_id"))
    chains = chains.select("conv_id", F.col("top.depth").alias("from"), "top.words_before", "top.parent", "leaf").join(parents, ["from", "parent"], "left")
    chains = chains.select("conv_id", "from", F.col("words_before").alias("shared_words"), "leaf", "parent_id")

    depth, start = F.col("depth"), F.col("from")
    saved = F.greatest(F.coalesce("shared_words", "total_words") - F.col("words_before"), F.lit(0))
    found = rows.join(chains, "conv_id", "left").groupBy("depth", "print").agg(
        F.min("conv_id").alias("conv_id"),
        F.max(F.when(start == depth, F.col("parent_id")).when(start < depth, F.col("conv_id"))).alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        (F.count_if(start == depth + 1) + F.count_if((start <= depth) & (F.col("length") > depth))).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"),
        F.sum(saved).alias("saved_tokens"),
    )
    nobody = F.sha2(F.lit(""), 256)
    return found.join(_digests_of_ends(rows), ["depth", "print"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nobody).alias("ends_sha256"),
    )
