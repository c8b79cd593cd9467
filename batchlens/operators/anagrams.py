"""Anagram groups: words that are permutations of each other's code points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.parse import sorted_code_points, trim_control


def anagram_groups(words: DataFrame, min_words: int = 2) -> DataFrame:
    """Group trimmed words by their sorted code points.

    ``words`` has one string column ``word``. Words are trimmed of characters
    up to U+0020 and empty results dropped; case matters. The result has one
    row per key with at least ``min_words`` distinct words: key, words (sorted).

    Distinct (key, word) pairs are formed first, an aggregation that combines
    map-side, so repeats of a word never travel; only distinct words are
    collected per key.
    """
    trimmed = words.select(trim_control(F.col("word")).alias("word")).where(F.col("word") != "")
    distinct = trimmed.select(sorted_code_points(F.col("word")).alias("key"), "word").distinct()
    groups = distinct.groupBy("key").agg(F.array_sort(F.collect_list("word")).alias("words"))
    return groups.where(F.size("words") >= min_words)


def joined_groups(groups: DataFrame) -> DataFrame:
    """Groups as one space-joined string: key, words_joined."""
    return groups.select("key", F.array_join("words", " ").alias("words_joined"))
