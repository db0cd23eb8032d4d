"""The corpus pipeline from end to end, on documents made up for the test."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from ordermart.llm.common import shared_folder
from ordermart.llm.language_profiles import keep_clean
from ordermart.llm.packing import id_type
from ordermart.llm.personal_data import mask_personal_data
from ordermart.llm.tokens import tokenizer_path

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, start long, spans string"
PROSE = "the river of stone and the garden is for that it was with letters to a friend in summer "


def prose(i):
    return PROSE + " ".join(f"word{chr(97 + i)}{chr(97 + k)} of the" for k in range(25))


def run_on(spark, folder, rows):
    """``start`` and ``spans`` clash with columns that the stages use themselves."""
    data = [(i, text, "en", source, None, 7, "x") for i, text, source in rows]
    spark.createDataFrame(data, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder)


def test_from_documents_to_sequences(spark, scratch):
    from tokenizers import Tokenizer

    rows = [(i, prose(i), ["books", "web", None][i % 3]) for i in range(24)]
    rows[3] = (3, prose(3) + " write to someone@mail.example.com today", "books")
    odd = [(90, None, "web"), (91, "", "web"), (92, "too short", None), (93, "$$%# " * 90, "web"), (94, "again and again " * 40, "web")]
    copies = [(100, prose(1), "web"), (101, prose(1).upper(), "books")]
    pieces = run_on(spark, scratch, rows + odd + copies).toPandas()
    assert set(pieces["doc_id"]) <= set(range(24))
    assert len(set(pieces["doc_id"])) >= 20
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sequences = pieces.sort_values("offset").groupby("sequence_id")["ids"].sum()
    texts = [tokenizer.decode([int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)]) for ids in sequences]
    assert "wordaa" in " ".join(texts).replace(" ", "")
    assert "@" not in "".join(texts)


def test_no_documents_give_no_sequences(spark, scratch):
    assert run_on(spark, scratch, []).count() == 0


def test_stages_store_no_second_copy_of_the_texts(spark):
    """Storing texts with their counts or spans once took as much disk as the documents themselves."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(shared_folder(spark, "none")).getParent()
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())

    def stored():
        return {x.getPath().getName() for x in files.listStatus(folder)} if files.exists(folder) else set()

    before = stored()
    data = [(i, prose(i), "en", "web", None, 7, "x") for i in range(6)]
    docs = spark.createDataFrame([*data, (6, "too short", "en", "web", None, 7, "x")], SCHEMA)
    assert keep_clean(docs).count() == 6
    assert mask_personal_data(docs).count() == 7
    assert stored() == before


def test_ids_of_a_small_vocabulary_take_two_bytes():
    path = tokenizer_path("word_bpe_49k.json")
    assert id_type(path, 2) == "<u2"
    assert id_type(path, 1 << 16) == "<u4"
