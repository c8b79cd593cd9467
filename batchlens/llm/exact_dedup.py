"""Exact duplicates: equal texts found by a 128-bit hash, then by their bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.groups import join_groups
from batchlens.llm.text import SPACE_CLASS, text_of
from batchlens.session import shared_dir


def without_space(text: Column) -> Column:
    """The text with every white-space character deleted."""
    return F.regexp_replace(text, f"[{SPACE_CLASS}]+", "")


def group_texts(docs: DataFrame, text_col: str, id_col: str, value: Column,
                content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per distinct content: hash, digest, number of rows and ``value`` of the row that stays.

    Grouping by the hash and the content itself compares bytes inside each hash
    group, so colliding texts stay apart. Copies are combined before the
    shuffle: a text that fills a third of the corpus costs one row per task.
    """
    return (docs.select(value.alias("_value"), rank_of(id_col, text_col).alias("_rank"), without_space(text_of(text_col)).alias("_content"))
            .withColumn("_hash", content_hash(F.col("_content")))
            .groupBy("_hash", "_content")
            .agg(F.min_by("_value", "_rank").alias("_kept"), F.count(F.lit(1)).alias("group_size"))
            .withColumn("_digest", F.sha2("_content", 256)).drop("_content"))


def rank_of(id_col: str, text_col: str) -> Column:
    """Sorts the rows of a group: longest original text first, then smallest id, null ids last."""
    return F.struct((-F.length(text_of(text_col))).alias("shortness"), F.col(id_col).isNull().alias("no_id"),
                    F.col(id_col).alias("id"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """The group of each document: one row per row of ``docs``.

    Texts are equal when they are after deleting white space; null counts as
    empty. Returns the id, ``keep_id`` (the row of the group that stays: longest
    original text, then smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space). Rows that repeat both id
    and text are one document: all are marked kept if it stays.
    """
    shared_dir(docs.sparkSession)
    copies = (group_texts(docs, text_col, id_col, rank_of(id_col, text_col), content_hash)
              .where("group_size > 1").checkpoint())
    content = without_space(text_of(text_col))
    rows = (docs.select(F.col(id_col), rank_of(id_col, text_col).alias("_rank"), content.alias("_content"))
            .select(id_col, "_rank", content_hash(F.col("_content")).alias("_hash"), F.sha2("_content", 256).alias("_digest")))
    kept = F.coalesce("_kept", "_rank")
    return join_groups(rows, copies, ["_hash", "_digest"], "group_size").select(
        id_col, kept["id"].alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (kept == F.col("_rank")).alias("kept"), F.col("_digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row of each group of equal texts, chosen as in :func:`exact_duplicates`."""
    row = F.struct(*[F.col(c) for c in docs.columns])
    return group_texts(docs, text_col, id_col, row).select("_kept.*")
