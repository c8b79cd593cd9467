"""Near duplicates by SimHash: fingerprints that differ in few bits, and the groups they form.

To find close fingerprints, each is cut into 32 segments of two bits, and only
the number of set bits of each segment is kept. The Manhattan distance between
two such vectors of counts is never more than the number of differing bits. The
32 axes are dealt to ``max_bits`` bands and some more. Fingerprints within
``max_bits`` of each other agree in at least as many whole bands as are more, so
they share a cell of one of the grids that so many bands span, and there the
bits of these bands. Pairs that do are then checked, first by the distance of
the counts and last by the exact number of differing bits.

The more fingerprints there are, the more bands a grid spans, so that chance
meetings do not grow faster than the corpus.
"""

from __future__ import annotations

import re
from itertools import combinations, count
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.components import connected_components
from batchlens.llm.groups import join_groups
from batchlens.llm.text import WORD, document_key, whole_row
from batchlens.session import shared_dir

LEAST_SHARED_BANDS = 3
CHANCE_MEETINGS = 16
_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
_SEED = 42
_WORDS = re.compile(WORD)
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
# Row v: which of the 8 bits are set in the byte v, lowest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; 0 without words.

    A bit is set if it is in more than half of the shingles' hashes.
    """
    words = _WORDS.findall((text or "").translate(_LOWER))
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(" ".join(run), _SEED) for run in runs), dtype="<u8")
    parts = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(parts[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """The SimHash of a text column."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle) for text in texts], dtype="int64")

    return of_batch(text)


def segment_counts(fingerprint: Column) -> Column:
    """Set bits of each two-bit segment, written as 00, 01 or 11.

    Written so, the Manhattan distance of two vectors is the number of bits in which they differ.
    """
    upper = F.shiftrightunsigned(fingerprint, 1)
    either = fingerprint.bitwiseOR(upper).bitwiseAND(F.lit(_LOW_BITS))
    both = fingerprint.bitwiseAND(upper).bitwiseAND(F.lit(_LOW_BITS))
    return either.bitwiseOR(F.shiftleft(both, 1))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def shared_bands(prints: int, max_bits: int) -> int:
    """How many bands a grid spans, so that a fingerprint meets ``CHANCE_MEETINGS`` others at most by chance."""
    return next(shared for shared in count(LEAST_SHARED_BANDS)
                if shared + max_bits >= _SEGMENTS or comb(max_bits + shared, shared) * prints <= CHANCE_MEETINGS * 2 ** (64 * shared / (max_bits + shared)))


def grids(max_bits: int, shared: int = LEAST_SHARED_BANDS) -> list[tuple[int, list[int]]]:
    """For each grid its mask, and the masks of the bands that must differ for it to be a pair's first.

    Two fingerprints may agree in more bands and meet in several grids; the pair
    belongs to the grid of the first bands in which they agree.
    """
    bands = max_bits + shared
    masks = [sum(3 << (2 * s) for s in range(_SEGMENTS) if s % bands == band) for band in range(bands)]
    return [(_signed(sum(masks[b] for b in chosen)), [_signed(masks[b]) for b in range(chosen[-1]) if b not in chosen])
            for chosen in combinations(range(bands), shared)]


def close_pairs(prints: DataFrame, max_bits: int, shared: int = LEAST_SHARED_BANDS) -> DataFrame:
    """All pairs ``low`` < ``high`` of distinct ``fingerprint`` values that differ in at most ``max_bits`` bits, once each.

    ``shared`` changes how many pairs are compared, not the result.
    """
    counts = segment_counts(F.col("fingerprint"))
    cells = F.array(*[F.struct(F.lit(i).alias("grid"), F.lit(mask).bitwiseAND(counts).alias("cell"),
                               F.lit(mask).bitwiseAND(F.col("fingerprint")).alias("bits"), F.array(*[F.lit(m) for m in others]).cast("array<bigint>").alias("others"))
                      for i, (mask, others) in enumerate(grids(max_bits, shared))])
    placed = prints.select("fingerprint", F.explode(cells).alias("at")).select("fingerprint", "at.*")
    a, b = placed.alias("a"), placed.drop("others").alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    apart = segment_counts(F.col("a.fingerprint")).bitwiseXOR(segment_counts(F.col("b.fingerprint")))
    return (a.join(b, (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell")) & (F.col("a.bits") == F.col("b.bits"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                   & (F.bit_count(apart) <= max_bits) & (F.bit_count(differing) <= max_bits)
                   & F.forall("a.others", lambda band: differing.bitwiseAND(band) != 0))
            .select(F.col("a.fingerprint").alias("low"), F.col("b.fingerprint").alias("high")))


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Fingerprint and group of each document, one row per row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that links lead to, itself
    included. ``fingerprint`` is a signed integer. Texts without words (null,
    empty, white space) share fingerprint 0 and are linked like any other. Null
    ids never become a ``component_id`` unless the whole group has none.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col), fingerprints(F.col(text_col), shingle).alias("fingerprint")).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_rows")).checkpoint()
    links = close_pairs(prints, max_bits, shared_bands(prints.count(), max_bits))
    members = (prints.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "_first", "_rows", F.coalesce("component", "fingerprint").alias("_component")).checkpoint())
    smallest = members.groupBy("_component").agg(F.min("_first").alias("component_id"), F.count(F.lit(1)).alias("_prints"))
    groups = join_groups(members, smallest, ["_component"], "_prints").select("fingerprint", "component_id", "_rows")
    return join_groups(rows, groups.checkpoint(), ["fingerprint"], "_rows").drop("_rows")


def drop_near_duplicates(docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One document of each group: that with the smallest id, null ids last.

    Rows that share an id but not the text are judged each; those that repeat
    both are one document, which stays or goes as a whole.
    """
    keyed = docs.select(document_key(id_col, text_col), whole_row(docs))
    surplus = (near_duplicates(keyed.select("_key", F.col("_row")[text_col].alias("text")), shingle, max_bits, "_key", "text")
               .where("_key != component_id").select("_key").distinct())
    return keyed.join(surplus, "_key", "left_anti").select("_row.*")
