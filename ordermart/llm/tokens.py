"""Token ids of whole texts by a public tokenizer file, with each distinct word of a batch encoded once."""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

MARKS = ".,;:!?*#$%&|"
PLAIN = r"^[\x00-\x7FÀ-ÖØ-öø-ÿ]*$"
"""Texts whose only change by a tokenizer that ignores case is that letters become small."""
BYTES_AT_ONCE = 4 << 20
"""Text whose ids are put together at once. That bounds memory and changes only the speed."""
RUNS_AT_ONCE = 200
TEXTS_AT_ONCE = 256
"""So many texts are with the tokenizer at once, as what it returns takes many times the memory of the ids."""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


Ids = tuple[np.ndarray, np.ndarray]
"""The ids of several strings in a row, and how many each string has."""


def _joined(parts: list[Ids]) -> Ids:
    ids, sizes = zip(*parts)
    return np.concatenate(ids), np.concatenate(sizes)


def _picked(ids: Ids, codes: np.ndarray) -> Ids:
    """The ids of the strings that the codes stand for, in their order."""
    found, sizes = ids
    starts, taken = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
    ends = np.cumsum(taken)
    return found[np.repeat(starts - (ends - taken), taken) + np.arange(ends[-1] if len(ends) else 0)], taken


def _cut(ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    ends = np.cumsum(sizes).tolist()
    return [ids[start:end].tobytes() for start, end in zip([0, *ends], ends)]


def _endings(words: pa.Array, cores: pa.Array) -> pa.Array:
    """What follows each word's core, which is the word's beginning."""
    start = words.offset
    ends = np.frombuffer(words.buffers()[1], dtype=np.int32)[start + 1 : start + len(words) + 1]
    sizes = (pc.binary_length(words).to_numpy() - pc.binary_length(cores).to_numpy()).astype(np.int32)
    bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
    data = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8)
    data = data[np.repeat(ends - sizes - bounds[:-1], sizes) + np.arange(bounds[-1])]
    return pa.StringArray.from_buffers(len(words), pa.py_buffer(bounds), pa.py_buffer(data))


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, but each distinct word of a batch only once.

    The tokenizers meant here never join characters across a blank: they
    either drop blanks, or put a blank before a word into that word's first
    token. So a text's ids are those of its words in a row. Texts where a
    blank is followed by more white space, or ends the text, are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_blanks = self._whole(" a")[0] != self._whole("a")[0]
        self.ignores_case = self._whole("A") == self._whole("a")
        self.small_letters = self.tokenizer
        if self.ignores_case:
            self.small_letters = Tokenizer.from_file(path)
            self.small_letters.normalizer = normalizers.Sequence([])
        # A run of letters has one token that begins with its blank, or one that ends the word.
        edge = (lambda token: token[0] == "Ġ") if self.keeps_blanks else (lambda token: token.endswith("</w>"))
        vocabulary = self.tokenizer.get_vocab()
        self.is_edge = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.is_edge[[i for token, i in vocabulary.items() if edge(token)]] = True

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _ids(self, texts: list[str], tokenizer: Tokenizer | None = None) -> Ids:
        ids, sizes = array("I"), array("q")
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            for found in (tokenizer or self.tokenizer).encode_batch_fast(texts[start : start + TEXTS_AT_ONCE], add_special_tokens=False):
                own = array("I", found.ids)
                ids += own
                sizes.append(len(own))
        return np.array(ids, dtype="<u4"), np.array(sizes, dtype=np.int64)

    def _after_blank(self, words: pa.Array) -> Ids:
        before = " " if self.keeps_blanks else ""
        return self._ids([before + word for word in words.to_pylist()])

    def _letter_runs(self, runs: pa.Array, tokenizer: Tokenizer) -> Ids:
        """Ids of words of letters alone as they follow a blank. Many at once are one text, whose ids are cut at the words' edges."""
        bounds = pa.array([*range(0, len(runs), RUNS_AT_ONCE), len(runs)], pa.int32())
        texts = pc.binary_join(pa.ListArray.from_arrays(bounds, runs), " ") if len(runs) else runs
        ids, _ = self._ids([" " + text for text in texts.to_pylist()], tokenizer)
        edges = np.flatnonzero(self.is_edge[ids])
        if len(edges) != len(runs):  # the tokenizer cuts some of these words itself
            return self._after_blank(runs)
        bounds = np.append(edges, len(ids)) if self.keeps_blanks else np.append(0, edges + 1)
        return ids, np.diff(bounds)

    def _word_ids(self, words: pa.Array) -> Ids:
        """Ids of distinct words as they follow a blank. Where that isn't defined, there are none.

        Tokens never join a letter or digit to the marks after it, so words that differ only in
        these, or in case where the tokenizer ignores it, are encoded once.
        """
        cores = pc.utf8_rtrim(words, MARKS)
        cores = pc.if_else(pc.match_substring_regex(cores, r"[\p{L}\p{N}]$"), cores, words)
        endings = _endings(words, cores).dictionary_encode()
        if self.ignores_case:
            cores = pc.if_else(pc.match_substring_regex(cores, PLAIN), pc.utf8_lower(cores), cores)
        cores = cores.dictionary_encode()
        distinct = cores.dictionary
        of_letters = pc.match_substring_regex(distinct, r"^\p{L}+$").to_numpy(zero_copy_only=False)
        is_plain = pc.match_substring_regex(distinct, PLAIN).to_numpy(zero_copy_only=False)
        kinds = [np.flatnonzero(kind) for kind in (~of_letters, of_letters & ~is_plain, of_letters & is_plain)]
        others, letters, small = (distinct.take(pa.array(kind)) for kind in kinds)
        found = [self._after_blank(others), self._letter_runs(letters, self.tokenizer), self._letter_runs(small, self.small_letters)]
        place = np.empty(len(distinct), dtype=np.int64)
        place[np.concatenate(kinds)] = np.arange(len(distinct))
        # Each word is its core and then its ending.
        parts = np.stack([place[cores.indices.to_numpy()], len(distinct) + endings.indices.to_numpy()], axis=1)
        ids, sizes = _picked(_joined([*found, self._ids(endings.dictionary.to_pylist())]), parts.ravel())
        sizes = sizes.reshape(-1, 2).sum(axis=1)
        if self.keeps_blanks:
            firsts = pc.utf8_slice_codeunits(words, 0, 1).dictionary_encode()
            is_blank = np.array([not first or first.isspace() for first in firsts.dictionary.to_pylist()], dtype=bool)
            undefined = is_blank[firsts.indices.to_numpy()]
            ids, sizes = ids[np.repeat(~undefined, sizes)], np.where(undefined, 0, sizes)
        return ids, sizes

    def encode(self, texts: pa.Array | Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "").cast(pa.string())
        if not len(texts):
            return []
        plain = texts if self.keeps_blanks else pc.replace_substring(texts, "\n", " ")
        split = pc.split_pattern(plain, " ")
        counts = pc.list_value_length(split).to_numpy()
        words = split.flatten().dictionary_encode()
        del split, plain
        ids, codes = self._word_ids(words.dictionary), words.indices.to_numpy()
        groups = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BYTES_AT_ONCE
        starts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
        ends = np.append(0, np.cumsum(counts))
        out: list[bytes] = []
        for start, end in zip(starts, starts[1:]):
            out += self._put_together(texts[start:end], counts[start:end], codes[ends[start] : ends[end]], words.dictionary, ids)
        return out

    def _put_together(self, texts: pa.Array, counts: np.ndarray, codes: np.ndarray, words: pa.Array, ids: Ids) -> list[bytes]:
        """Ids of texts whose words the codes stand for, ``counts`` of them in each text."""
        firsts = np.cumsum(counts) - counts
        heads, whole = [b""] * len(texts), []
        if self.keeps_blanks:  # a text's first word follows no blank
            undefined = ids[1][codes] == 0
            undefined[firsts] = False
            whole = np.flatnonzero(np.logical_or.reduceat(undefined, firsts)).tolist()
            heads = _cut(*self._ids(words.take(pa.array(codes[firsts])).to_pylist()))
            ids, codes = (ids[0], np.append(ids[1], 0)), codes.copy()
            codes[firsts] = len(words)
        found, sizes = _picked(ids, codes)
        out = [head + rest for head, rest in zip(heads, _cut(found, np.add.reduceat(sizes, firsts)))]
        for i in whole:
            out[i] = _cut(*self._ids([texts[i].as_py()]))[0]
        return out


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)
