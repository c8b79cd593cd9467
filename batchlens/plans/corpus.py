"""Queries over the corpus (``corpus_lines``: one document per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators import index, ngrams, tokens
from batchlens.operators.search import find_phrases, search_lines
from batchlens.session import new_output_dir, table_path
from batchlens.sources.lines import read_lines
from batchlens.sources.sinks import write_and_read, write_table, write_text_lines

LOOKUP_WORDS = ["the", "of", "and"]
TERM_LOOKUP_WORDS = ["the", "of", "and", "qorvexil"]
SEARCHES = ["unto thee", "that he shall qorvexil"]
TOP_K = 10
PHRASES = ["of the", "and of the", "the the", "the qorvexil"]


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus lines. The feed never repeats a row, so no dedupe shuffle is needed."""
    return read_lines(spark, table_path(tables_dir, "corpus_lines"), dedupe=False)


def numbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.numbered_lines(corpus(spark, tables_dir))


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ngrams.bigram_counts(corpus(spark, tables_dir))


def _tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index.term_frequency(numbered(spark, tables_dir))


def _numbered_postings(spark: SparkSession, tables_dir: str, words: list[str]) -> DataFrame:
    """Term frequencies of some words; only the keys of the corpus are numbered, not its text."""
    lines = corpus(spark, tables_dir)
    found = index.term_frequency(lines.select(F.struct("file_name", "line_pos").alias("line_no"), "line")).where(F.col("word").isin(words))
    return (found.select("word", "line_no.*", "tf").join(tokens.line_numbers(lines.select("file_name", "line_pos")), ["file_name", "line_pos"])
            .select("word", "line_no", "tf"))


def _tf_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term frequencies where lines need to be told apart but not numbered."""
    place = F.struct("file_name", "line_pos").alias("line_no")
    return index.term_frequency(corpus(spark, tables_dir).select(place, "line"))


def numbered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus line with a dense 0-based line number in file order."""
    return numbered(spark, tables_dir)


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence beside its line number and position."""
    return tokens.corpus_tokens(numbered(spark, tables_dir))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each distinct token."""
    return tokens.token_counts(corpus(spark, tables_dir))


def token_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All distinct tokens by frequency with a dense 1-based rank."""
    return tokens.token_ranking(corpus(spark, tables_dir))


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct tokens."""
    return tokens.vocabulary_size(corpus(spark, tables_dir))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tokens from a fixed-size sketch."""
    return tokens.approx_vocabulary_size(corpus(spark, tables_dir))


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each distinct adjacent word pair."""
    return _counts(spark, tables_dir)


def bigram_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of adjacent word-pair occurrences."""
    return ngrams.bigram_total(_counts(spark, tables_dir))


def bigram_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct adjacent word pairs."""
    return ngrams.bigram_distinct(_counts(spark, tables_dir))


def bigram_singletons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of pairs seen exactly once."""
    return ngrams.bigram_singletons(_counts(spark, tables_dir))


def top_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent pairs."""
    return ngrams.top_bigrams(_counts(spark, tables_dir), TOP_K)


def bigram_top_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of pair occurrences taken by the ten most frequent pairs."""
    return ngrams.bigram_top_share(_counts(spark, tables_dir), TOP_K)


def successor_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's following words with counts."""
    return ngrams.successor_lists(_counts(spark, tables_dir))


def first_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair occurrences started by each word."""
    return ngrams.first_word_totals(_counts(spark, tables_dir))


def bigram_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-word probability of every pair."""
    return ngrams.bigram_probabilities(_counts(spark, tables_dir), ngrams.bigrams(corpus(spark, tables_dir)))


def top_successors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most likely next words of 'the', 'of' and 'and'."""
    return ngrams.top_successors(_counts(spark, tables_dir), LOOKUP_WORDS, TOP_K)


def next_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word's single most likely next word."""
    return ngrams.next_word(_counts(spark, tables_dir))


def bigram_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pairs over vocabulary squared."""
    return ngrams.bigram_density(corpus(spark, tables_dir))


def bigram_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All bigram statistics in one row."""
    return ngrams.bigram_summary(corpus(spark, tables_dir), TOP_K)


def approx_distinct_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct pairs from a fixed-size sketch."""
    return ngrams.approx_distinct_bigrams(corpus(spark, tables_dir))


def bigram_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bigram job: count pairs, join first-word totals, write probabilities.

    The result is written as Parquet to a new folder under the shared folder
    and read back from there.
    """
    out = new_output_dir(spark, "bigram-report")
    run_bigram_report(spark, table_path(tables_dir, "corpus_lines"), out)
    return spark.read.parquet(out)


def run_bigram_report(spark: SparkSession, corpus_path: str, out_dir: str) -> None:
    """Read corpus lines from ``corpus_path`` and write pair probabilities to ``out_dir``."""
    lines = read_lines(spark, corpus_path)
    write_table(ngrams.bigram_probabilities(ngrams.bigram_counts(lines), ngrams.bigrams(lines)), out_dir)


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word in each numbered line."""
    return _tf(spark, tables_dir)


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines containing each word."""
    return index.document_frequency(_tf_by_position(spark, tables_dir))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's df and sorted postings."""
    return index.inverted_index(_tf(spark, tables_dir))


def tf_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per word and term frequency."""
    return index.tf_histogram(_tf_by_position(spark, tables_dir))


def term_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index entries of 'the', 'of', 'and' and a word that never occurs."""
    return index.term_lookup(_numbered_postings(spark, tables_dir, TERM_LOOKUP_WORDS), TERM_LOOKUP_WORDS)


def term_histogram_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tf histograms (tf -> lines) of 'the', 'of' and 'and' as maps."""
    return index.term_histogram_lookup(_tf_by_position(spark, tables_dir), LOOKUP_WORDS)


def index_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index as tab-separated report lines, one per word.

    The job writes the lines as text part files to a new folder
    (:func:`run_index_report`); a word may itself contain tabs, so the query
    returns the word beside its line rather than parsing the text back.
    """
    report = write_and_read(index.index_report(index.inverted_index(_tf(spark, tables_dir))),
                            new_output_dir(spark, "index-report-table"))
    run_index_report(report, new_output_dir(spark, "index-report"))
    return report


def run_index_report(report: DataFrame, out_dir: str) -> None:
    """Write report lines as text part files into a new folder."""
    write_text_lines(report, "report", out_dir)


def inverted_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index job: number lines, build postings, write the index, read it back.

    See :func:`run_inverted_index` for the lookup step.
    """
    out = new_output_dir(spark, "inverted-index")
    run_inverted_index(spark, table_path(tables_dir, "corpus_lines"), out, LOOKUP_WORDS)
    return spark.read.parquet(f"{out}/index")


def run_inverted_index(spark: SparkSession, corpus_path: str, out_dir: str, lookup: list[str]) -> None:
    """Write the index of ``corpus_path`` to ``out_dir/index`` and the entries of ``lookup`` to ``out_dir/lookup``.

    The lookup filters the written index (a pushed-down Parquet filter)
    instead of recomputing postings; an absent word simply has no row.
    """
    lines = tokens.numbered_lines(read_lines(spark, corpus_path))
    write_table(index.inverted_index(index.term_frequency(lines)), f"{out_dir}/index")
    write_table(spark.read.parquet(f"{out_dir}/index").where(F.col("word").isin(lookup)), f"{out_dir}/lookup")


def ranked_line_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten corpus lines that match each of two searches best; one holds a word that never occurs."""
    return search_lines(corpus(spark, tables_dir), SEARCHES, TOP_K)


def phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All corpus lines that hold one of four phrases word for word, and where; one phrase never occurs."""
    return find_phrases(corpus(spark, tables_dir), PHRASES)
