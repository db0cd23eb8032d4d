"""Prepares a training corpus: from raw documents to packed token sequences.

Each stage takes the documents that the stage before it kept, and its result is
written to the shared storage and read again. All stages but the last return
documents with all their columns.

1. quality rules drop texts that are short, repetitive or unlike any language
2. near duplicates: one document of each group stays
3. personal data and secrets are replaced by their kinds
4. sources are mixed to their target weights; a document may stand in the mix twice
5. documents are packed into training windows with their lexical neighbours
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm.common import read_table, store
from ordermart.llm.language_profiles import keep_clean
from ordermart.llm.mixing import mix_documents
from ordermart.llm.near_duplicates import drop_near_duplicates
from ordermart.llm.packing import pack_documents
from ordermart.llm.personal_data import mask_personal_data
from ordermart.llm.tokens import tokenizer_path


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts that are short, repetitive or unlike any language of the corpus; null and empty ones go, too."""
    return keep_clean(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares three quarters of its five-word shingles."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kinds; no document is dropped."""
    return mask_personal_data(docs)


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents until each source has its share of the words, some of them twice."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut documents into pieces and pack these into windows of at most 4096 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result lists the pieces of the packed sequences."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, source_dir), name)
    return docs
