"""Score documents by cross-entropy difference between two language models.

The target model learns from chosen documents, the background model from the
whole corpus. Both are byte n-gram models: they share the vocabulary of 256
bytes, the order and the smoothing, and the background counts are scaled to the
amount of target text, so only what they have read differs.

Every n-gram has a count of its own, in a table that grows with the corpus.
A model's loss for a byte depends on the n-gram that ends there alone, so
documents are scored against one range of n-grams after another, and the
losses are added up. A range has a bounded size, so it fits into memory at any
scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.byte_ngrams import BLOCK, EDGE, blocks, packed
from batchlens.llm.text import document_key, text_of
from batchlens.session import new_output_dir, shared_dir

ORDER = 4
# How many observations the estimate of the next shorter context counts for.
SMOOTHING = 8.0
# The same for the estimate that all bytes are equally frequent.
UNIFORM = 256.0
# Different n-grams that documents are scored against at once, at 12 bytes each.
RANGE = 1 << 22


def count_ngrams(docs: DataFrame, text_col: str) -> DataFrame:
    """``gram`` and ``count``: how often each n-gram occurs in a part of the documents; n-grams recur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in blocks(batch.column(0).to_pylist(), ORDER):
                grams, counts = np.unique(packed(data, ORDER), return_counts=True)
                yield pa.record_batch({"gram": pa.array(grams.astype(np.int64)), "count": pa.array(counts.astype(np.int64))})

    return docs.select(text_of(text_col).alias("text")).mapInArrow(count, "gram long, count long")


def _sums(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each row the summed counts of all rows with its key, by model; ``keys`` are sorted."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return np.repeat(np.add.reduceat(counts, starts, axis=1), np.diff(starts, append=len(keys)), axis=1)


def _shares(grams: np.ndarray, counts: np.ndarray, shorter: np.ndarray, smoothing: float = SMOOTHING) -> np.ndarray:
    """The probability of each n-gram's last byte after the others, by model.

    ``grams`` are sorted and hold all continuations of their contexts;
    ``shorter`` has the probabilities without the first byte.
    """
    return (counts + smoothing * shorter) / (_sums(grams >> 8, counts) + smoothing)


def _collected(counts: DataFrame, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted n-grams and their scaled counts by model."""
    rows = counts.toArrow().sort_by("gram")
    return rows["gram"].to_numpy(), np.stack([rows[c].to_numpy() * s for c, s in zip(("chosen", "total"), scale)])


def loss_ranges(table: DataFrame, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted n-grams and the loss of their last byte, in nats, under both models, in ranges of about ``most`` n-grams.

    ``table`` has ``gram``, ``chosen`` and ``total``. N-grams of up to three
    bytes are few enough to be held at once.
    """
    both = [F.sum(c).alias(c) for c in ("chosen", "total")]
    chosen, total = table.agg(*both).first()
    if not total:
        return
    scale = np.array([1.0, (chosen or 0) / total])
    grams, counts = _collected(table.groupBy(F.col("gram").bitwiseAND(0xFFFFFF).alias("gram")).agg(*both), scale)
    known, shares = np.zeros(1, dtype=np.int64), np.full((2, 1), 1 / 256)
    for order in range(1, ORDER):
        # Shorter n-grams end where the longest does, so that contexts and continuations add up.
        own, place = np.unique(grams & ((1 << 8 * order) - 1), return_inverse=True)
        seen = np.stack([np.bincount(place, c, len(own)) for c in counts])
        shorter = shares[:, np.searchsorted(known, own & ((1 << 8 * (order - 1)) - 1))]
        known, shares = own, _shares(own, seen, shorter, SMOOTHING if order > 1 else UNIFORM)

    # Ranges end between first pairs of bytes, so that no context is divided.
    pairs = table.groupBy(F.shiftright("gram", 16).alias("pair")).count().toPandas().sort_values("pair")
    number = (pairs["count"].cumsum() - pairs["count"]) // most
    for _, part in pairs.groupby(number):
        first, last = int(part["pair"].iloc[0]) << 16, (int(part["pair"].iloc[-1]) + 1 << 16) - 1
        grams, counts = _collected(table.where(F.col("gram").between(first, last)), scale)
        losses = -np.log(_shares(grams, counts, shares[:, np.searchsorted(known, grams & 0xFFFFFF)]))
        yield grams.astype(np.uint32), losses.astype(np.float32)


def text_losses(text: str, grams: np.ndarray, losses: np.ndarray) -> tuple[int, float, float]:
    """The number of bytes of a text, and the summed loss under each model of those whose n-gram is in ``grams``."""
    data = EDGE * (ORDER - 1) + text.encode("utf-8")
    sums = np.zeros(2)
    for at in range(0, len(data) - ORDER + 1, BLOCK):
        seen = packed(np.frombuffer(data[at:at + BLOCK + ORDER - 1], dtype=np.uint8), ORDER)
        place = np.minimum(np.searchsorted(grams, seen), len(grams) - 1)
        sums += losses[:, place[grams[place] == seen]].sum(axis=1, dtype=np.float64)
    return len(data) - ORDER + 1, *sums


def score_documents(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    most: int = RANGE) -> DataFrame:
    """Per-byte losses of each document and their difference.

    ``chosen`` holds the ids of the documents that the target model learns
    from, and it learns from all of them; the background model learns from all
    of ``docs``. Returns the id, ``tokens`` (bytes), ``target_loss``,
    ``background_loss`` and ``score`` (background less target: the higher, the
    more a document is like the chosen ones). Null and empty texts have 0 tokens
    and null losses. With no document chosen, both models know only their
    smoothing and all scores are 0. Rows repeated in ``docs`` count and return
    each. ``most`` bounds the n-grams held in memory and changes no result.
    """
    shared_dir(docs.sparkSession)
    # The ids may be too many to broadcast, so texts move to them, at any size.
    picked = docs.select(id_col, text_col).join(chosen.select(id_col).hint("merge"), id_col, "left_semi")
    table = (count_ngrams(docs, text_col).select("gram", F.lit(0).alias("chosen"), F.col("count").alias("total"))
             .union(count_ngrams(picked, text_col).select("gram", "count", F.lit(0)))
             .groupBy("gram").agg(F.sum("chosen").alias("chosen"), F.sum("total").alias("total")).checkpoint())
    texts = docs.select(document_key(id_col, text_col), text_of(text_col).alias("text"))

    def scored(grams: np.ndarray, losses: np.ndarray) -> DataFrame:
        @F.pandas_udf("tokens long, target double, background double")
        def score(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([text_losses(t, grams, losses) for t in texts], columns=["tokens", "target", "background"])

        return texts.select("_key", score("text").alias("_loss")).select("_key", "_loss.*")

    # Scores of one range are stored before the next one is collected, so that the driver holds one at a time.
    path, ranges = new_output_dir(docs.sparkSession, "losses"), 0
    for grams, losses in loss_ranges(table, most):
        part = scored(grams, losses)
        part.write.parquet(f"{path}/range={ranges}")
        ranges += 1
    if not ranges:
        part = scored(np.zeros(1, np.uint32), np.zeros((2, 1), np.float32))
    stored = docs.sparkSession.read.schema(part.schema).parquet(path) if ranges else part
    # Each range returns each row once, and equal rows have equal losses.
    rows = F.count(F.lit(1)) / max(1, ranges)
    size = F.when(F.col("tokens") > 0, F.col("tokens"))
    return (stored.groupBy("_key")
            .agg(rows.cast("long").alias("_rows"), F.max("tokens").alias("tokens"),
                 (F.sum("target") / rows).alias("_target"), (F.sum("background") / rows).alias("_background"))
            .withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("_rows"))))
            .select(F.col("_key.id").alias(id_col), "tokens", (F.col("_target") / size).alias("target_loss"),
                    (F.col("_background") / size).alias("background_loss"))
            .withColumn("score", F.col("background_loss") - F.col("target_loss")))
