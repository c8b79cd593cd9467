"""Search over corpus lines: the best lines for some words (BM25), and all lines that hold a phrase.

A line scores higher for words that few lines hold, for repeating them, and for
being short. Queries are few and given, so one pass counts their words in every
line and no index is needed.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.operators.tokens import token_array

SATURATION = 1.2  # how soon repeating a word stops to add to the score
LENGTH_SHARE = 0.75  # how much of a line's length counts against it


def search_lines(lines: DataFrame, queries: list[str], k: int = 10) -> DataFrame:
    """The ``k`` best lines of each query: query, rank, file_name, line_pos, line, score.

    Query words match tokens exactly; those that never occur add nothing, and
    lines without any query word are left out. Equal scores rank by file and
    line. Only one row of counts comes to the driver.
    """
    wanted = {query: sorted(set(query.split(" ")) - {""}) for query in queries}
    found = {word: F.col(f"_tf{i}") for i, word in enumerate(sorted(set().union(*wanted.values())))}
    if not found:
        raise ValueError("no query holds a word")
    line = ["file_name", "line_pos", "line"]
    times = [F.size("_tokens") - F.size(F.array_remove("_tokens", word)) for word in found]
    counted = (lines.select(*line, token_array(F.col("line")).alias("_tokens"))
               .select(*line, F.size("_tokens").alias("_length"), *[n.alias(f"_tf{i}") for i, n in enumerate(times)]))
    total, mean_length, *holding = counted.agg(F.count(F.lit(1)), F.avg("_length"), *[F.count_if(tf > 0) for tf in found.values()]).first()

    norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("_length") / F.lit(mean_length or 1.0))
    weights = {word: math.log(1 + (total - df + 0.5) / (df + 0.5)) * (SATURATION + 1) * tf / (tf + norm)
               for (word, tf), df in zip(found.items(), holding)}
    scores = F.array(*[F.struct(F.lit(query).alias("query"), F.round(sum((weights[w] for w in words), F.lit(0.0)), 6).alias("score"),
                                sum((found[w] for w in words), F.lit(0)).alias("hits"))
                       for query, words in wanted.items()])
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "file_name", "line_pos")
    return (counted.where(sum(found.values(), F.lit(0)) > 0)
            .select(*line, F.explode(scores).alias("_of")).where("_of.hits > 0")
            .select("_of.query", *line, "_of.score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query", "rank", *line, "score"))


def find_phrases(lines: DataFrame, phrases: list[str]) -> DataFrame:
    """Every line that holds a phrase: phrase, file_name, line_pos, line, positions.

    A phrase is a list of words separated by single spaces. It is found where
    neighbouring tokens equal its words; ``positions`` are the 0-based tokens
    where it starts, overlapping ones included. The phrases are few and given, so
    one pass without a shuffle looks for all of them.
    """
    wanted = {phrase: phrase.split(" ") for phrase in phrases}
    if not wanted or "" in set().union(*wanted.values()):
        raise ValueError("a phrase is made of words separated by single spaces")

    def starts(words: list[str]) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size("_tokens") - len(words), F.lit(0)))
        at = F.filter(places, lambda i: reduce(and_, [F.get("_tokens", i + offset).eqNullSafe(word) for offset, word in enumerate(words)]))
        # Most lines lack one of the words, which is cheaper to see in the text.
        held = reduce(and_, [F.contains("line", F.lit(word)) for word in sorted(set(words))])
        return F.when(held, at).otherwise(F.array().cast("array<int>"))

    found = F.array(*[F.struct(F.lit(phrase).alias("phrase"), starts(words).alias("positions")) for phrase, words in wanted.items()])
    return (lines.withColumn("_tokens", token_array(F.col("line")))
            .select("file_name", "line_pos", "line", F.explode(F.filter(found, lambda hit: F.size(hit["positions"]) > 0)).alias("_hit"))
            .select("_hit.phrase", "file_name", "line_pos", "line", "_hit.positions"))
