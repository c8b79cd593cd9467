"""What the operators agree on about text: white space, words and missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ASCII white-space characters, as the inside of a character class.
SPACE_CLASS = r"\x20\x09-\x0D"
WORD = f"[^{SPACE_CLASS}]+"


def text_of(column: str) -> Column:
    """The text of a column, with null counting as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one, ``_row``, so that columns added beside it cannot clash with them."""
    return F.struct(*[F.col(c) for c in df.columns]).alias("_row")


def document_key(id_col: str, text_col: str) -> Column:
    """Id and text hash as one column, ``_key``: rows that share an id but not the text stay apart. Null ids sort last."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                    F.xxhash64(text_of(text_col)).alias("text")).alias("_key")


def word_count(column: str) -> Column:
    """Number of words, that is, runs of characters other than white space."""
    return F.regexp_count(text_of(column), F.lit(WORD)).cast("long")
