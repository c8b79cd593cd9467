"""The operators of this subpackage, applied to whole tables.

Each function takes a session and a folder of Parquet tables. ``documents`` has
``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` marks documents of
good quality and toxic ones; ``pages`` has ``page_id``, ``url`` and ``html``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.exact_dedup import exact_duplicates
from batchlens.llm.filter_audit import failed_filters, order_report
from batchlens.llm.language_id import identify_languages
from batchlens.llm.lm_scoring import score_documents
from batchlens.llm.mixing import mix_sources
from batchlens.llm.packing import pack_documents
from batchlens.llm.page_text import declared_language, visible_text
from batchlens.llm.personal_data import BASE_KINDS, find_personal_data
from batchlens.llm.simhash import near_duplicates
from batchlens.llm.text import word_count
from batchlens.llm.url_rules import host_of, judge_urls
from batchlens.llm.web_archive import archived_pages, write_archives
from batchlens.operators.numbering import number_rows
from batchlens.session import new_output_dir, table_path

LANGUAGES = ("de", "en", "es", "fr")
SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 1
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary_path() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2 and 1 in turn for the sources in code point order, a missing source last."""
    sources = number_rows(docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "place")
    weights = F.array(*[F.lit(w) for w in SOURCE_WEIGHTS])
    return sources.select("source", F.element_at(weights, (F.col("place") % len(SOURCE_WEIGHTS) + 1).cast("int")).alias("weight"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix as large as the corpus takes, by source weight."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs, source_weights(docs), word_count("text"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of each document and the smallest document id of its group of near duplicates."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _of_kinds(spans: str, *names: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*names))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, all spans, and a digest of those of the basic kinds."""
    names = [kind.name for kind in BASE_KINDS]
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"), name="found")
    counts = [F.size(_of_kinds("found", name)).cast("long").alias(f"n_{name}") for name in names]
    return found.select("doc_id", *counts, F.sha2(_listed(_of_kinds("found", *names)), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; its source stands for the host."""
    return identify_languages(read_table(spark, tables_dir, "documents"), LANGUAGES, host=F.col("source"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each web page by its text, its ``lang`` attribute, and the suffix and host of its address."""
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id", visible_text(F.col("html")).alias("text"), declared_language(F.col("html")).alias("declared"),
        F.regexp_replace(host_of(F.col("url")), r":\d*$", "").alias("host"))
    return identify_languages(pages, LANGUAGES, "page_id", "text", "declared", F.col("host"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens: where each piece lies, and a checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_path(), END_OF_DOCUMENT)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more each document is like those labelled as good than like the corpus."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    return score_documents(read_table(spark, tables_dir, "documents"), good)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the one that stays of all with the same text, white space aside."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def filter_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order in which they can run."""
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return order_report(failed_filters(read_table(spark, tables_dir, "documents")), labels)


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to new web archives, and describe each page's payload as read from there."""
    pages = read_table(spark, tables_dir, "pages")
    path = new_output_dir(spark, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return archived_pages(spark, path).select(F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                              F.col("refers_to").cast(kind).alias("refers_to"))
