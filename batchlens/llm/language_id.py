"""Identify languages by combining what a text, its markup and its host say.

Bayes' rule joins four kinds of evidence: the likelihood of the text under a
model of each language, the language that the markup declares, the suffix of the
address, and the languages seen on the same host. Host shares are smoothed
towards those of the suffix, and these towards the whole corpus, so a host with
few documents says little on its own.

A text may also be in none of the languages. Its words then fit each model
worse than those of documents that declare the language, about as badly as the
words of the other languages do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.byte_ngrams import EDGE, blocks, packed
from batchlens.llm.groups import join_groups
from batchlens.llm.text import document_key, text_of, whole_row
from batchlens.session import shared_dir

ORDER = 3
UNKNOWN = "und"
# Documents that the next more general level counts for when host shares are estimated.
PRIOR_DOCUMENTS = 10.0
# Odds, before a text is read, that it is in none of the languages; a few letters cannot outweigh them.
OTHER_ODDS = 1e-4
# Bytes of a text that are taken to be in one language when several known ones may be mixed.
PIECE = 64
# What text_evidence returns, as an Arrow type.
EVIDENCE = pa.struct({"_text": pa.list_(pa.float64()), "_words": pa.list_(pa.float64()), "_mixed": pa.float64(), "_letters": pa.int64()})


class TrigramModels(NamedTuple):
    """Every byte trigram seen in training, sorted, and its log-probability in each language.

    ``logs`` has a row for each language and a column for each trigram, after a
    first column for trigrams never seen. UTF-8 texts have a few million
    different byte trigrams at most, however large the corpus is.
    """

    grams: np.ndarray
    logs: np.ndarray

    def columns(self) -> np.ndarray:
        """The column of ``logs`` for each possible trigram."""
        columns = np.zeros(1 << 8 * ORDER, dtype=np.int32)
        columns[self.grams] = np.arange(1, len(self.grams) + 1)
        return columns


def train_models(docs: DataFrame, text_col: str, declared_col: str, languages: Sequence[str]) -> TrigramModels:
    """Count the trigrams of all texts that declare one of the languages; half an occurrence is added to each count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, declared = batch.column(0), batch.column(1).to_pylist()
            for i, language in enumerate(languages):
                # Texts become strings one at a time: those of a whole batch can take several times its size.
                for data in blocks((t.as_py().lower() for t, d in zip(texts, declared) if d == language), ORDER):
                    grams, counts = np.unique(packed(data, ORDER), return_counts=True)
                    yield pa.record_batch({"language": pa.array(np.full(len(grams), i, dtype=np.int32)),
                                           "gram": pa.array(grams.astype(np.int32)), "count": pa.array(counts.astype(np.int64))})

    rows = docs.where(F.col(declared_col).isin(*languages)).select(text_of(text_col).alias("text"), declared_col)
    counts = (rows.mapInArrow(count, "language int, gram int, count long")
              .groupBy("language", "gram").agg(F.sum("count").alias("count")).toPandas())
    grams, place = np.unique(counts["gram"], return_inverse=True)
    table = np.full((len(languages), len(grams) + 1), 0.5)
    table[counts["language"], place + 1] += counts["count"]
    return TrigramModels(grams.astype(np.int32), np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def text_evidence(text: str, columns: np.ndarray, logs: np.ndarray) -> tuple[list[float], list[float], float | None, int]:
    """What a text says about each language, by all its trigrams and by those inside words.

    Returns the log-likelihood for each language, less that of the best; the
    mean log-probability of the trigrams of letters alone, which numbers and
    symbols leave as it is; the same mean with the best language for each piece
    of the text; and the number of these trigrams. Lists are empty and the mean
    is null for a text without letters or without such trigrams. Each byte lies
    in three trigrams, so the sum of the likelihoods is divided by three.
    """
    text = text.lower()
    if not any(c.isalpha() for c in text):
        return [], [], None, 0
    total, words, mixed, size = np.zeros(len(logs)), np.zeros(len(logs)), 0.0, 0
    for data in blocks([text], ORDER):
        found = logs[:, columns[packed(data, ORDER)]]
        total += found.sum(axis=1, dtype=np.float64)
        letter = (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80) & (data < EDGE[0])
        inside = letter[:-2] & letter[1:-1] & letter[2:]
        pieces = np.add.reduceat(found * inside, np.arange(0, len(inside), PIECE), axis=1)
        words += pieces.sum(axis=1, dtype=np.float64)
        mixed += float(pieces.max(axis=0).sum(dtype=np.float64))
        size += int(inside.sum())
    return ((total - total.max()) / ORDER).tolist(), (words / size).tolist() if size else [], mixed / size if size else None, size


def word_limits(read: DataFrame, count: int, lowest: float) -> list[float | None]:
    """For each language the mean log-probability below which words are rather not in it.

    It lies midway between the median document that declares the language and
    that of the nearest other language, or ``lowest`` if there is none. Null for a
    language that none declares.
    """
    medians = [F.percentile_approx(F.when(F.col("_declared") == j, F.get("_words", F.lit(i))), 0.5)
               for i in range(count) for j in range(count)]
    found = np.array(read.agg(F.array(*medians)).first()[0], dtype=object).reshape(count, count)
    limits = []
    for i, row in enumerate(found):
        others = [m for j, m in enumerate(row) if j != i and m is not None]
        limits.append(None if row[i] is None else (row[i] + max(others, default=lowest)) / 2)
    return limits


def _normal(weights: Column) -> Column:
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    return F.transform(weights, lambda w: w / total)


def _smoothed(counts: Column, prior: Column) -> Column:
    return _normal(F.zip_with(counts, prior, lambda count, share: count + PRIOR_DOCUMENTS * share))


def identify_languages(docs: DataFrame, languages: Sequence[str], id_col: str = "doc_id", text_col: str = "text",
                       declared_col: str = "lang", host: Column | None = None, least_confidence: float = 0.5) -> DataFrame:
    """The most probable language of each document, one row per row of ``docs``.

    ``declared_col`` holds the language that the markup declares, ``host`` the
    name of the host (default: unknown); the last label of a name with dots is
    its suffix. Returns the id, ``language``, ``confidence`` (its posterior
    probability), ``text_language`` (the nearest by the text alone) and
    ``accepted``. Texts without letters, null ones included, are ``und`` and
    rejected, and so is a text whose best language stays below
    ``least_confidence``, as it does for texts in other languages. Missing or
    unknown declarations and hosts say nothing.
    """
    shared_dir(docs.sparkSession)
    models = train_models(docs, text_col, declared_col, languages)
    places = F.sequence(F.lit(0), F.lit(len(languages) - 1))

    @F.arrow_udf("_text array<double>, _words array<double>, _mixed double, _letters long")
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        columns = models.columns()
        for texts in batches:
            yield pa.array([text_evidence(text.as_py(), columns, models.logs) for text in texts], EVIDENCE)

    host = F.coalesce(F.lower(host) if host is not None else F.lit(None), F.lit(""))
    declared = F.array_position(F.array(*[F.lit(c) for c in languages]), F.coalesce(F.col(declared_col), F.lit(""))).cast("int") - 1
    read = (docs.select(F.col(id_col), declared.alias("_declared"), host.alias("_host"), evidence(text_of(text_col)).alias("_evidence"))
            .select(id_col, "_declared", "_host", "_evidence.*")
            .withColumn("_suffix", F.when(F.contains("_host", F.lit(".")), F.substring_index("_host", ".", -1)).otherwise(""))
            .withColumn("_best", F.when(F.size("_text") > 0, F.array_position("_text", F.array_max("_text")).cast("int") - 1))
            .checkpoint())
    limits = F.array(*[F.lit(limit).cast("double") for limit in word_limits(read, len(languages), -float(np.log(models.logs.shape[1])))])
    # A text is in another language only if its words fit none of the known ones, nor a mix of them.
    misfit = F.least(F.array_min(F.zip_with(limits, "_words", lambda limit, mean: limit - mean)),
                     F.array_max(limits) - F.col("_mixed")) * F.col("_letters") / ORDER
    read = read.withColumn("_known", F.coalesce(1 / (1 + OTHER_ODDS * F.exp(misfit)), F.lit(1.0)))

    def votes(by: list[str]) -> DataFrame:
        counted = F.array(*[F.count_if((F.col("_best") == i) & (F.col("_known") >= 0.5)).cast("double") for i in range(len(languages))])
        return read.groupBy(*by).agg(counted.alias("_votes"), F.count(F.lit(1)).alias("_rows"))

    # How often the markup is right where the text decides.
    right, told = read.where("_best IS NOT NULL AND _declared >= 0 AND _known >= 0.5").agg(F.count_if(F.expr("_declared = _best")), F.count(F.lit(1))).first()
    trust = (right + 1) / (told + 2)
    overall = votes([]).first()
    corpus = [(v + 1) / (sum(overall["_votes"]) + len(languages)) for v in overall["_votes"]]
    everywhere = F.array(*[F.lit(share) for share in corpus])
    suffixes = votes(["_suffix"]).select("_suffix", _smoothed(F.col("_votes"), everywhere).alias("_by_suffix"), F.col("_rows").alias("_suffix_rows")).checkpoint()
    hosts = votes(["_suffix", "_host"])
    hosts = join_groups(hosts, suffixes, ["_suffix"], "_suffix_rows")
    hosts = hosts.select("_host", _smoothed(F.col("_votes"), F.col("_by_suffix")).alias("_by_host"), "_rows").checkpoint()

    other = (1 - trust) / max(1, len(languages) - 1)
    markup = F.transform(places, lambda i: F.when(F.col("_declared") < 0, 1.0).when(F.col("_declared") == i, trust).otherwise(other))
    prior = F.zip_with(F.when(F.col("_host") == "", everywhere).otherwise(F.col("_by_host")), markup, lambda a, b: a * b)
    posterior = _normal(F.zip_with(prior, F.col("_text"), lambda share, log: share * F.exp(log)))
    names = F.array(*[F.lit(c) for c in languages])
    confidence = F.when(F.col("_best").isNotNull(), F.array_max("_posterior") * F.col("_known"))
    language = F.element_at(names, F.array_position("_posterior", F.array_max("_posterior")).cast("int"))
    accepted = F.coalesce(confidence >= least_confidence, F.lit(False))
    return (join_groups(read, hosts, ["_host"], "_rows")
            .withColumn("_posterior", F.when(F.col("_best").isNotNull(), posterior))
            .select(id_col, F.when(accepted, language).otherwise(UNKNOWN).alias("language"), confidence.alias("confidence"),
                    F.when(F.col("_best").isNotNull(), F.element_at(names, F.col("_best") + 1)).alias("text_language"), accepted.alias("accepted")))


def drop_unidentified(docs: DataFrame, languages: Sequence[str], host: Column | None = None, id_col: str = "doc_id",
                      text_col: str = "text", declared_col: str = "lang") -> DataFrame:
    """``docs`` without the documents whose language stays unknown. Rows with equal id and text share their fate."""
    key = document_key(id_col, text_col)
    host = (host if host is not None else F.lit(None).cast("string")).alias("host")
    read = docs.select(key, F.col(text_col).alias("text"), F.col(declared_col).alias("declared"), host)
    rejected = (identify_languages(read, languages, "_key", "text", "declared", F.col("host"))
                .where("NOT accepted").select("_key").distinct())
    return docs.select(key, whole_row(docs)).join(rejected, "_key", "left_anti").select("_row.*")
