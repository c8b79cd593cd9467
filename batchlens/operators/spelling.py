"""Corpus words that no word list has, and the listed word that each was probably meant to be.

Two words up to ``k`` edits apart share what is left of their first letters when
up to ``k`` of these are deleted from each. So both are indexed by what deletions
leave of a prefix, whose number does not grow with the length of a word, and
only words that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.parse import trim_control

# Letters and combining marks of any script.
WORD = r"[\p{L}\p{M}]+"
PREFIX = 8
# Words with fewer letters than the first number are not corrected, and from the second on two edits are allowed.
LEAST_LETTERS = 3
TWO_EDITS_FROM = 6


def word_counts(lines: DataFrame) -> DataFrame:
    """``word`` (lower case) and ``occurrences`` of every run of letters and marks in the lines."""
    written = lines.select(F.explode(F.regexp_extract_all("line", F.lit(WORD), F.lit(0))).alias("word"))
    counted = written.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(F.lower("word").alias("word")).agg(F.sum("n").alias("occurrences"))


def _one_less(text: Column) -> Column:
    """The text with each of its letters deleted in turn."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
                       lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(PREFIX))))


def _keys(word: str, edits: Column) -> Column:
    """What is left of the word's first letters after up to one or two deletions."""
    prefix = F.substring(word, 1, PREFIX)
    one = _one_less(prefix)
    two = F.when(edits > 1, F.flatten(F.transform(one, _one_less))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(prefix), one, two))


def misspelled_words(lines: DataFrame, word_list: DataFrame) -> DataFrame:
    """Words of ``lines`` near a word of ``word_list`` (column ``word``) but not in it: word, occurrences, suggestion, distance.

    Words of three to five letters may be one edit away, longer ones two. The
    suggestion is the nearest listed word, then the most frequent in the corpus,
    then the first in code-point order.
    """
    counts = word_counts(lines)
    listed = (word_list.select(F.lower(trim_control(F.col("word"))).alias("word")).where("word <> ''").distinct()
              .join(counts, "word", "left").select(F.col("word").alias("suggestion"), F.coalesce("occurrences", F.lit(0)).alias("used")))
    unlisted = (counts.where(F.length("word") >= LEAST_LETTERS).join(listed, F.col("word") == F.col("suggestion"), "left_anti")
                .withColumn("edits", F.when(F.length("word") < TWO_EDITS_FROM, 1).otherwise(2)))
    near = (unlisted.withColumn("key", F.explode(_keys("word", F.col("edits"))))
            .join(listed.withColumn("key", F.explode(_keys("suggestion", F.lit(2)))), "key")
            .where(F.abs(F.length("word") - F.length("suggestion")) <= F.col("edits"))
            .withColumn("distance", F.levenshtein("word", "suggestion", 2)).where("distance BETWEEN 1 AND edits"))
    best = F.min(F.struct("distance", (-F.col("used")).alias("rarity"), "suggestion"))
    return (near.groupBy("word", "occurrences").agg(best.alias("best"))
            .select("word", "occurrences", "best.suggestion", "best.distance"))
