"""The pipeline and its stages on small made-up documents with odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from batchlens.llm.url_rules import judge_urls

FOX = "The quick brown fox jumps over the lazy dog near the river bank today"
DOCUMENTS = [
    (1, FOX, "en", "a", 70), (1, FOX, "en", "a", 70), (2, FOX.replace("fox ", "fox  "), "en", "b", 71),
    (3, None, None, None, None), (4, "", "xx", "", 0), (None, "One more text without an id but with some words in it", "en", "a", 54),
    (5, "Der schnelle braune Fuchs springt heute ueber den faulen Hund am Fluss", "de", None, 70), (7, "wort " * 30_000, "de", "b", 150_000)]
# Names that the operators use for columns of their own.
OWN_NAMES = ["size", "source_size", "target", "taken", "weight", "group_size", "fingerprint", "component_id", "language", "accepted", "declared",
             "host", "key", "length", "_key", "_hash", "_taken", "_copy", "_text_size", "_source", "_rows", "_value", "_rank", "_content"]


def documents(spark):
    return spark.createDataFrame(DOCUMENTS, "doc_id long, text string, lang string, source string, n_chars int")


def test_whole_run(spark, tmp_path):
    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {2, 5, 7, None}
    assert all(p.offset + p.length <= 2048 for p in pieces)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_of_any_name(spark, name, stage):
    plain = documents(spark)
    wide = plain.select("*", *[F.lit(f"own {c}").alias(c) for c in OWN_NAMES])
    got = stage(spark, wide, "")
    assert got.columns == wide.columns
    rows = got.collect()
    assert rows and all(row[c] == f"own {c}" for row in rows for c in OWN_NAMES)
    narrow = stage(spark, plain, "").collect()
    assert sorted((tuple(row[:5]) for row in rows), key=str) == sorted(map(tuple, narrow), key=str)
    assert stage(spark, wide.limit(0), "").count() == 0


def test_one_url_is_spread_over_tasks(spark):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")  # so small a table would end in one partition anyway
    pages = spark.range(4000).select(F.col("id").alias("page_id"), F.when(F.col("id") % 4 > 0, "http://a.net/es/x").alias("url"))
    rules = spark.createDataFrame([("net", "/es/", "block")], "host string, path string, verdict string")
    judged = judge_urls(pages, rules)
    assert {tuple(r) for r in judged.groupBy("url", "rule", "verdict").count().collect()} == {
        (None, None, "allow", 1000), ("http://a.net/es/x", "net/es/", "block", 3000)}
    parts = judged.groupBy(F.spark_partition_id()).count().collect()
    spark.conf.set(merging, before)
    assert max(p["count"] for p in parts) < 3000
