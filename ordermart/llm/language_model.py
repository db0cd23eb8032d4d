"""Scores of whole texts by an n-gram language model kept in Elias-Fano tries.

The corpus is read in chunks, each a part of an input file. A chunk sends its distinct
words and word pairs with their counts to shards, which are chosen by the first word.
A shard adds them up and builds a trie of two levels: words, and below each word its
successors. Both levels are monotone lists in Elias-Fano form: low bits in an array, and
high bits in a unary bitmap, which for successors also points from a word to its own ones.
Discounted probabilities stand beside them as 16-bit codes. The shard looks up
each chunk's pairs, a word's successors being searched within that word's range, and sends
the answers back to the chunk, which sums them up for each text. So no task ever holds the
whole model, and each distinct pair of a chunk travels once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import read_table, store, word_hashes

DISCOUNT = 0.75
CODE_STEPS = 4096
"""Codes for one power of ten; 16 bits then reach down to 1e-16."""
CHUNK_BYTES = 16 << 20
END = np.uint64(0x5851F42D4C957F2D)
"""Stands for the end of a text, which is also what comes before its first word."""

_SEGMENT = 4096
_HALF = np.uint64(32)


class MonotoneList:
    """Rising 64-bit integers in Elias-Fano form, found again by successor search."""

    def __init__(self, values: np.ndarray) -> None:
        self.size = len(values)
        spread = int(values[-1]) // max(self.size, 1) if self.size else 0
        self.width = next(x for x in (8, 16, 32, 48) if spread >> (x + 3) == 0 or x == 48)
        low = values & np.uint64((1 << self.width) - 1)
        self.low = [low.astype("<u8").view("<u2")[i::4].copy() for i in range((self.width + 15) // 16)] if self.width != 8 else [low.astype("u1")]
        high = (values >> np.uint64(self.width)).astype(np.int64)
        places = high + np.arange(self.size)
        bits = np.zeros(int(places[-1]) + 1 if self.size else 0, dtype=np.uint8)
        bits[places] = 1
        self.bitmap = np.packbits(bits, bitorder="little")
        self.firsts, self.places = values[::_SEGMENT].copy(), places[::_SEGMENT].copy()

    def segment(self, number: int) -> np.ndarray:
        """Decode one segment of the list."""
        start = number * _SEGMENT
        size = min(_SEGMENT, self.size - start)
        first = int(self.places[number])
        last = int(self.places[number + 1]) if number + 1 < len(self.places) else 8 * len(self.bitmap)
        bits = np.unpackbits(self.bitmap[first // 8 : last // 8 + 1], bitorder="little")[first % 8 :]
        high = (np.flatnonzero(bits)[:size] + first - start - np.arange(size)).astype(np.uint64)
        value = high << np.uint64(self.width)
        for i, part in enumerate(self.low):
            value |= part[start : start + size].astype(np.uint64) << np.uint64(16 * i)
        return value

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Places of rising keys in the list, or -1."""
        found = np.full(len(keys), -1, dtype=np.int64)
        if not self.size:
            return found
        segments = np.searchsorted(self.firsts, keys, side="right") - 1
        cuts = np.flatnonzero(np.diff(segments, prepend=-2))
        for a, b in zip(cuts, [*cuts[1:], len(keys)]):
            if segments[a] < 0:
                continue
            values = self.segment(int(segments[a]))
            at = np.minimum(np.searchsorted(values, keys[a:b]), len(values) - 1)
            found[a:b] = np.where(values[at] == keys[a:b], at + segments[a] * _SEGMENT, -1)
        return found


def _codes(share: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-np.log10(share) * CODE_STEPS), 0, 65534).astype("<u2")


def _shares(codes: np.ndarray) -> np.ndarray:
    """Shares of 16-bit codes; the last code is a share of nothing."""
    return np.where(codes == 65535, 0.0, 10.0 ** (-codes.astype(np.float64) / CODE_STEPS))


class Trie:
    """Words with the share they leave to unseen successors, and their successors with discounted shares."""

    def __init__(self, words: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> None:
        """``pairs``: a word's number in the upper half, and its successor's upper hash half in the lower one."""
        before = (pairs >> _HALF).astype(np.int64)
        total = np.bincount(before, times, len(words))
        kinds = np.bincount(before, minlength=len(words))
        self.words, self.successors = MonotoneList(words), MonotoneList(pairs)
        self.left = np.where(total > 0, _codes(np.maximum(DISCOUNT * kinds, 1e-16) / np.maximum(total, 1)), 0).astype("<u2")
        self.shares = _codes((times - DISCOUNT) / total[before])

    def left_by(self, words: np.ndarray) -> np.ndarray:
        """Codes of what rising words leave to unseen successors: everything for unknown ones."""
        at = self.words.find(words)
        return np.where(at >= 0, self.left[at] if len(self.left) else 0, 0).astype("<u2")

    def share_of(self, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Codes of successors' shares; ``pairs`` is as above, but with places in ``words``."""
        at = self.words.find(words)[(pairs >> _HALF).astype(np.int64)]
        keys = (np.maximum(at, 0).astype(np.uint64) << _HALF) | (pairs & np.uint64(2**32 - 1))
        found = np.full(len(pairs), -1, dtype=np.int64)
        known = at >= 0
        found[known] = self.successors.find(keys[known])
        return np.where(found >= 0, self.shares[found] if len(self.shares) else 0, 65535).astype("<u2")


@dataclass
class Chunk:
    """Distinct words and word pairs of some texts, and where they stand."""

    words: np.ndarray
    word_at: np.ndarray
    pairs: np.ndarray
    pair_at: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: list[np.ndarray]) -> Chunk:
        tokens = np.concatenate([x for text in texts for x in (text, [END])]).astype(np.uint64)
        ends = np.cumsum([len(x) + 1 for x in texts])
        words, word_at = np.unique(tokens, return_inverse=True)
        before = np.roll(word_at, 1)
        before[[0, *ends[:-1]]] = np.searchsorted(words, END)
        pairs, pair_at = np.unique(before.astype(np.uint64) << _HALF | word_at.astype(np.uint64), return_inverse=True)
        return cls(words, word_at, pairs, pair_at, ends)

    def shards(self, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each shard, the places of its words and of the pairs that begin with them."""
        of_word = (self.words % np.uint64(n)).astype(np.int64)
        of_pair = of_word[(self.pairs >> _HALF).astype(np.int64)]
        by_word, by_pair = np.argsort(of_word, kind="stable"), np.argsort(of_pair, kind="stable")
        cut_words, cut_pairs = (np.searchsorted(x[order], np.arange(n + 1)) for x, order in ((of_word, by_word), (of_pair, by_pair)))
        for shard in np.unique(of_word).tolist():
            yield shard, by_word[cut_words[shard] : cut_words[shard + 1]], by_pair[cut_pairs[shard] : cut_pairs[shard + 1]]

    def wanted(self, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Pairs as a shard knows them: place among its words, and upper half of the successor's hash."""
        numbers = self.pairs[pairs]
        place = np.searchsorted(words, (numbers >> _HALF).astype(np.int64)).astype(np.uint64)
        return place << _HALF | self.words[(numbers & np.uint64(2**32 - 1)).astype(np.int64)] >> _HALF


REQUEST = "chunk long, shard int, words binary, word_times binary, pairs binary, pair_times binary"
ANSWER = "chunk long, shard int, tokens long, kinds long, times binary, left binary, shares binary"


def _hashed(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode("utf-8", "surrogatepass"))


def _requests(shards: int) -> Callable:
    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: dict[int, tuple[list, list]] = {}
        for batch in batches:
            for chunk, held_out, text in zip(*(batch.column(c) for c in ("chunk", "held_out", "text"))):
                texts, learned = chunks.setdefault(chunk.as_py(), ([], []))
                texts.append(_hashed(text.as_py()))
                learned.append(not held_out.as_py())
        names = [field.split()[0] for field in REQUEST.split(", ")]
        types = [pa.int64(), pa.int32(), *[pa.binary()] * 4]
        while chunks:
            number, (texts, learned) = chunks.popitem()
            found = Chunk.of(texts)
            weight = np.repeat(learned, np.diff(found.ends, prepend=0)).astype(float)
            word_times = np.bincount(found.word_at, weight, len(found.words)).astype("<u4")
            pair_times = np.bincount(found.pair_at, weight, len(found.pairs)).astype("<u4")
            for shard, words, pairs in found.shards(shards):
                blobs = (found.words[words], word_times[words], found.wanted(words, pairs), pair_times[pairs])
                row = [number, shard, *(x.tobytes() for x in blobs)]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names=names)

    return requests


def _added(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys that were seen in training, with the sums of their counts."""
    every, count = np.concatenate(keys), np.concatenate(times).astype(np.int64)
    every, count = every[count > 0], count[count > 0]
    distinct, at = np.unique(every, return_inverse=True)
    return distinct, np.bincount(at, count, len(distinct)).astype(np.int64)


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    words, pairs = ([np.frombuffer(x, "<u8") for x in rows[c]] for c in ("words", "pairs"))
    word_times, pair_times = ([np.frombuffer(x, "<u4") for x in rows[c]] for c in ("word_times", "pair_times"))
    known, times = _added(words, word_times)
    own = []
    for some, found, count in zip(words, pairs, pair_times):
        at = np.searchsorted(known, some).astype(np.uint64)  # right for words seen in training, as others have no counted pairs
        own.append(np.where(count > 0, at[(found >> _HALF).astype(np.int64)] << _HALF | found & np.uint64(2**32 - 1), 0))
    trie = Trie(known, *_added(own, pair_times))
    out = []
    for chunk, some, found in zip(rows["chunk"], words, pairs):
        at = trie.words.find(some)
        count = np.where(at >= 0, times[at] if len(times) else 0, 0).astype("<u8")
        out.append((chunk, rows["shard"].iloc[0], 0, 0, count.tobytes(), trie.left_by(some).tobytes(), trie.share_of(some, found).tobytes()))
    result = pd.DataFrame(out, columns=[field.split()[0] for field in ANSWER.split(", ")])
    result.loc[0, ["tokens", "kinds"]] = int(times.sum()), len(known)
    return result


def _scores(shards: int, tokens: int, kinds: int) -> Callable:
    def scores(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found = Chunk.of([_hashed(text) for text in docs["text"]])
        times, left, shares = np.zeros(len(found.words)), np.zeros(len(found.words)), np.zeros(len(found.pairs))
        by_shard = answers.set_index("shard")
        for shard, words, pairs in found.shards(shards):
            row = by_shard.loc[shard]
            times[words] = np.frombuffer(row["times"], "<u8")
            left[words] = _shares(np.frombuffer(row["left"], "<u2"))
            shares[pairs] = _shares(np.frombuffer(row["shares"], "<u2"))
        single = (times + 1) / (tokens + kinds + 1)
        before = (found.pairs >> _HALF).astype(np.int64)[found.pair_at]
        double = shares[found.pair_at] + left[before] * single[found.word_at]
        starts = found.ends - np.diff(found.ends, prepend=0)
        add = np.add.reduceat
        return pd.DataFrame(
            {
                "doc_id": docs["doc_id"],
                "held_out": docs["held_out"],
                "n_tokens": np.diff(found.ends, prepend=0),
                "n_known": add((times > 0)[found.word_at].astype(np.int64), starts),
                "train_tokens": tokens,
                "base_score": add(np.log10(single)[found.word_at], starts),
                "score": add(np.log10(double), starts),
            }
        )

    return scores


def _chunk(docs: DataFrame) -> Column:
    """The part of an input file that a row comes from, split further if files are read in large parts."""
    read = docs.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
    size = int(docs.sparkSession._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(read))
    return F.xxhash64(F.input_file_name(), F.input_file_block_start(), F.pmod(F.xxhash64("doc_id"), F.lit(max(1, size // CHUNK_BYTES))))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all texts by a model that learns from those not ``held_out``.

    Tokens are a text's words, A-Z taken as a-z, and its end. ``base_score`` uses single words
    with one added to each count; ``score`` also uses the word before. A null or empty text has its
    end only. Repeated rows count each time. With nothing to learn from, all words are equally unknown. Columns
    besides doc_id and text are not read. An empty table has no scores.
    """
    if not docs.where(F.input_file_name() == "").isEmpty():
        docs = store(docs.select("doc_id", "text"), "texts")
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"), _chunk(docs).alias("chunk"))
    shards = 2 * rows.select("chunk").distinct().count()
    if not shards:
        shards = 1
    requests = rows.select("chunk", "held_out", "text").mapInArrow(_requests(shards), REQUEST)
    answers = store(requests.groupBy("shard").applyInPandas(_answer, ANSWER), "answers")
    tokens, kinds = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(_scores(shards, tokens, kinds), schema)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents, of which about a seventh is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, source_dir, "documents"), held_out)
