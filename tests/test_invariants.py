"""Laws the text statistics obey, on the corpus and on random dirty lines."""

import os
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchlens.operators import index, ngrams, tokens
from batchlens.plans import corpus
from batchlens.sources.lines import lines_from_rows
from tests.oracle import rows_of_spark


def test_corpus_laws(spark, test_data_dir):
    d = os.path.join(test_data_dir, "sf0.01")
    lines = corpus.corpus(spark, d)
    counts = ngrams.bigram_counts(lines)
    probs = ngrams.bigram_probabilities(counts)
    assert probs.groupBy("w1").agg(F.sum("p").alias("s")).where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    assert probs.where((F.col("p") <= 0) | (F.col("p") > 1)).count() == 0
    succ = ngrams.successor_lists(counts).select(
        "w1", F.aggregate("successors", F.lit(0).cast("bigint"), lambda acc, x: acc + x["n"]).alias("s"))
    totals = ngrams.first_word_totals(counts)
    assert succ.join(totals, "w1").where(F.col("s") != F.col("total")).count() == 0

    numbered = tokens.numbered_lines(lines)
    n = numbered.count()
    assert numbered.agg(F.min("line_no"), F.max("line_no"), F.count_distinct("line_no")).first() == (0, n - 1, n)
    tf = index.term_frequency(numbered)
    kept = tokens.tokens(lines).count()
    assert tf.agg(F.sum("tf")).first()[0] == kept
    df = index.document_frequency(tf)
    hist = index.tf_histogram(tf).groupBy("word").agg(F.sum("lines").alias("lines"))
    assert hist.join(df, "word").where(F.col("lines") != F.col("df")).count() == 0
    idx = index.inverted_index(tf)
    assert idx.where(F.size("postings") != F.col("df")).count() == 0


def test_results_do_not_depend_on_shuffle_partitions(spark, test_data_dir):
    d = os.path.join(test_data_dir, "odd")
    results = []
    for parts in ["1", "7"]:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append((rows_of_spark(corpus.top_bigrams(spark, d)), rows_of_spark(corpus.token_ranking(spark, d)),
                            rows_of_spark(corpus.inverted_index(spark, d))))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]


# Random lines mixing spaces, tabs, carriage returns, punctuation, accents and emoji.
WORDS = st.sampled_from(["a", "b", "The", "the", "the,", "é", "é", "🚀", "x\ty", "z\r", "", " "])
LINE = st.lists(WORDS, max_size=8).map(" ".join)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, max_size=6))
def test_pair_counts_match_a_direct_count(spark, texts):
    expected = Counter()
    for text in texts:
        words = [w for w in text.split(" ") if w != ""]
        expected.update(zip(words, words[1:]))
    lines = lines_from_rows(spark, [("f", i, t) for i, t in enumerate(texts)])
    got = {(r.w1, r.w2): r.n for r in ngrams.bigram_counts(lines).collect()}
    assert got == dict(expected)
    vocab = {w for t in texts for w in t.split(" ") if w != ""}
    assert tokens.vocabulary_size(lines).first().vocabulary == len(vocab)
