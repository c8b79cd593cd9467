"""Queries over word lists (``word_list``) and medal files (``medal_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators import anagrams, medals, spelling
from batchlens.operators.tokens import tokens
from batchlens.plans.common import ingest_checked
from batchlens.plans.corpus import corpus
from batchlens.session import new_output_dir, table_path
from batchlens.sources.lines import read_lines
from batchlens.sources.sinks import write_and_read


def word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One word per line; the feed never repeats a row."""
    return read_lines(spark, table_path(tables_dir, "word_list")).select(F.col("line").alias("word"))


def medal_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, "medal_lines"))


def anagram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-list anagram job: groups of two or more distinct words, written to a new folder."""
    return write_and_read(anagrams.anagram_groups(word_list(spark, tables_dir), 2),
                          new_output_dir(spark, "anagram-groups"))


def anagram_groups_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of three or more distinct listed words as one space-joined string, written to a new folder."""
    return write_and_read(anagrams.joined_groups(anagrams.anagram_groups(word_list(spark, tables_dir), 3)),
                          new_output_dir(spark, "anagram-groups-joined"))


def anagram_groups_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anagram groups over the tokens of the corpus."""
    words = tokens(corpus(spark, tables_dir)).select(F.col("token").alias("word"))
    return anagrams.anagram_groups(words, 2)


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medal lines without blank and header lines."""
    return medals.drop_header_lines(medal_lines(spark, tables_dir))


def ingest_medals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed medal rows; invalid lines go to the quarantine with a reason."""
    parsed = medals.parse_medals(medal_lines(spark, tables_dir))
    return ingest_checked(spark, parsed, medals.MEDAL_COLUMNS, "medals")


def medals_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The medal job: stored totals per country, largest first, written to a new folder."""
    ranking = medals.medals_per_country(medals.valid_medals(medals.parse_medals(medal_lines(spark, tables_dir))))
    return write_and_read(ranking,
                          new_output_dir(spark, "medals-per-country"))


def country_medal_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country medal sums and count of lines whose total disagrees with the medals."""
    return medals.country_medal_table(medals.valid_medals(medals.parse_medals(medal_lines(spark, tables_dir))))


def misspelled_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus words that no word list has but that are close to a listed word, which is suggested."""
    return spelling.misspelled_words(corpus(spark, tables_dir), word_list(spark, tables_dir))
