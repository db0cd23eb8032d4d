"""Token encoding and directly addressable codes against the plain tokenizer and plain arrays."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermart.llm.token_codes import Codes, read_documents, read_segments, write_token_file
from ordermart.llm.tokens import TextEncoder, tokenizer_path

ODD_TEXTS = ["", " ", "  a", "a  b", " a b ", "a \n b", "a\n\n b c", "it's 's x's 12 345", "é ́a ̈", None, "a\t b\x1c c", "x   y", "ab " * 5000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_as_whole_texts(name):
    path = tokenizer_path(name)
    plain = Tokenizer.from_file(path)
    expected = [plain.encode(text or "", add_special_tokens=False).ids for text in ODD_TEXTS]
    encoder = TextEncoder(path)
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(ODD_TEXTS)] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_keeps_no_words(name):
    encoder = TextEncoder(tokenizer_path(name))

    def held():
        return {key: len(value) for key, value in vars(encoder).items() if hasattr(value, "__len__")}

    before = held()
    encoder.encode([" ".join(f"word{i}" for i in range(500))])
    assert held() == before


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_encode_alike_alone_and_together(name, monkeypatch):
    monkeypatch.setattr("ordermart.llm.tokens.BYTES_AT_ONCE", 8)
    monkeypatch.setattr("ordermart.llm.tokens.TEXTS_AT_ONCE", 3)
    encoder = TextEncoder(tokenizer_path(name))
    texts = ["Été, été. ÉTÉ", "a1, A1! b", "naïve ǅ 中文 words", *ODD_TEXTS[:-1]]
    assert encoder.encode(texts) == [encoder.encode([text])[0] for text in texts]


@pytest.mark.parametrize("top", [1, 200, 70_000, 2**32 - 1])
def test_codes_give_back_every_integer(top):
    ids = np.random.default_rng(top).integers(0, top, 9000, dtype=np.uint64).astype("<u4")
    codes = Codes.of(ids)
    assert len(codes) == len(ids)
    assert [codes[i] for i in range(0, 9000, 7)] == ids[::7].tolist()
    for start, end in [(0, 9000), (5, 5), (511, 4099), (8999, 9000)]:
        assert codes.between(start, end).tolist() == ids[start:end].tolist()


def test_file_round_trip(spark, scratch):
    texts = {doc_id: text for doc_id, text in enumerate(ODD_TEXTS)}
    rows = [(doc_id, text, 1) for doc_id, text in texts.items()] + [(None, "no id", 2), (3, "a  b", 3)]
    path = tokenizer_path("byte_bpe_50k.json")
    write_token_file(spark.createDataFrame(rows, "doc_id long, text string, start int"), f"{scratch}/t", path)
    found = sorted(map(tuple, read_documents(spark, f"{scratch}/t").collect()), key=lambda r: r[1])
    assert [r[0] for r in found] == [None, 0, 1, 2, 3, 3, *range(4, len(ODD_TEXTS))]
    plain, before = Tokenizer.from_file(path), 0
    for doc_id, start, n_tokens, crc in found:
        text = "no id" if doc_id is None else texts[doc_id]
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert (start, n_tokens, crc) == (before, len(ids), zlib.crc32(ids.tobytes()))
        before += n_tokens
    assert read_segments(spark, f"{scratch}/t").count() > 0


def test_empty_table(spark, scratch):
    write_token_file(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/t", tokenizer_path("byte_bpe_50k.json"))
    assert read_documents(spark, f"{scratch}/t").count() == 0
