"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet and read again before the next stage starts. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.exact_dedup import drop_exact_duplicates
from batchlens.llm.language_id import drop_unidentified
from batchlens.llm.mixing import repeat_documents
from batchlens.llm.packing import pack_documents
from batchlens.llm.queries import (END_OF_DOCUMENT, LANGUAGES, MAX_DIFFERING_BITS, SHINGLE_WORDS, read_table,
                                   source_weights, vocabulary_path)
from batchlens.llm.simhash import drop_near_duplicates
from batchlens.llm.text import word_count
from batchlens.session import new_output_dir


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    return drop_unidentified(docs, LANGUAGES, host=F.col("source"))


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with close SimHashes."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat, keep, cut or leave out documents until the sources have their weights."""
    mixed = repeat_documents(docs, source_weights(docs), word_count("text"))
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs, vocabulary_path(), END_OF_DOCUMENT)


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", remove_exact_duplicates),
    ("near dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the table ``documents``; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    out = new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
