"""Inverted index over numbered corpus lines.

The long table :func:`term_frequency` ``(word, line_no, tf)`` is the primary
form; document frequencies, histograms and nested postings derive from it.
Nesting a word's postings into one array is what the index report needs, and
it is the one step whose size follows the most common word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.relational import count_each, explode_with_parent
from batchlens.operators.tokens import token_array

POSTING_ORDER = "line_no"


def term_frequency(numbered: DataFrame) -> DataFrame:
    """Occurrences of each word in each line: word, line_no, tf."""
    words = explode_with_parent(numbered.select("line_no", "line"), token_array(F.col("line")), "word")
    return count_each(words, "word", "line_no", name="tf")


def document_frequency(tf: DataFrame) -> DataFrame:
    """Lines containing each word: word, df."""
    return count_each(tf, "word", name="df")


def inverted_index(tf: DataFrame) -> DataFrame:
    """Each word with df and its (line_no, tf) postings sorted by line_no."""
    return tf.groupBy("word").agg(
        F.count(F.lit(1)).alias("df"),
        F.array_sort(F.collect_list(F.struct("line_no", "tf"))).alias("postings"))


def tf_histogram(tf: DataFrame) -> DataFrame:
    """Lines per (word, tf): word, tf, lines."""
    return count_each(tf, "word", "tf", name="lines")


def term_lookup(tf: DataFrame, words: list[str]) -> DataFrame:
    """Index entries of the given words; a word that never occurs gives no row.

    The word filter is pushed below both aggregations, so only the looked-up
    words' occurrences are grouped.
    """
    return inverted_index(tf.where(F.col("word").isin(words)))


def index_report(index: DataFrame) -> DataFrame:
    """Report line per word: ``word TAB df TAB (line,tf),(line,tf),...``."""
    postings = F.array_join(
        F.transform("postings", lambda p: F.format_string("(%d,%d)", p["line_no"], p["tf"])), ",")
    return index.select("word", F.concat_ws("\t", F.col("word"), F.col("df").cast("string"), postings)
                        .alias("report"))


def term_histogram_lookup(tf: DataFrame, words: list[str]) -> DataFrame:
    """For each given word, a map from term frequency to the number of lines with that tf.

    The word filter reaches below the aggregations; a word that never occurs
    gives no row.
    """
    hist = tf_histogram(tf.where(F.col("word").isin(words)))
    return hist.groupBy("word").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("tf", "lines")))).alias("histogram"))
