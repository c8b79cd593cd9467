"""Fingerprints of documents that can be added and subtracted, paragraph by paragraph.

A fingerprint is a vector that sums the hashed vectors of a text's paragraphs,
each lane modulo a power of two. The sum does not depend on their order, and
adding or removing a paragraph adds or subtracts its vector alone. The first
lanes hold wide random numbers and serve for equality. The others count, with
random signs, the short runs of bytes inside each paragraph. Their distance
estimates how much two texts have in common, even where no paragraph is equal.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

EQUALITY_LANES = 16  # modulo 2**64
LIKENESS_LANES = 128  # modulo 2**16
RUN = 16
_BLOCK = 1 << 20
_LANE_NUMBERS = np.arange(1, EQUALITY_LANES + 1, dtype=np.uint64)
_PARAGRAPH_END = b"\0" * RUN


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return value ^ (value >> np.uint64(29))


def _run_lanes(data: bytes) -> np.ndarray:
    """Signed counts of the runs of bytes that start in each paragraph, by lane."""
    lanes = np.zeros(2 * LIKENESS_LANES, dtype=np.int64)
    for at in range(0, len(data) - RUN + 1, _BLOCK):
        block = np.frombuffer(data[at:at + _BLOCK + RUN - 1], dtype=np.uint8)
        value, width, factor = block.astype(np.uint32), 1, 0x01000193
        while width < RUN:  # each pass doubles the bytes that a value covers
            value = value[:-width] * np.uint32(factor) + value[width:]
            width, factor = 2 * width, factor * factor & 0xFFFFFFFF
        value = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        starts = value[block[:len(value)] != 0] >> np.uint32(24)
        lanes += np.bincount(starts, minlength=len(lanes))
    return (lanes[::2] - lanes[1::2]).astype("<i2")


def fingerprint_of(text: str) -> bytes:
    """The fingerprint of one text; paragraphs end at line feeds."""
    data = text.encode("utf-8")
    hashes = b"".join(xxhash.xxh3_128_digest(paragraph) for paragraph in data.split(b"\n"))
    pairs = np.frombuffer(hashes, dtype="<u8").reshape(-1, 2)
    wide = _mixed(pairs[:, :1] + pairs[:, 1:] * _LANE_NUMBERS).sum(axis=0, dtype=np.uint64)
    return wide.astype("<u8").tobytes() + _run_lanes(data.replace(b"\n", _PARAGRAPH_END) + _PARAGRAPH_END).tobytes()


def _lanes(fingerprint: bytes) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(fingerprint, dtype="<u8", count=EQUALITY_LANES),
            np.frombuffer(fingerprint, dtype="<i2", offset=8 * EQUALITY_LANES))


def combined(one: bytes, other: bytes, sign: int = 1) -> bytes:
    """The fingerprint of the paragraphs of both texts, or of the first without the second's (``sign`` -1)."""
    pairs = zip(_lanes(one), _lanes(other))
    return b"".join((a + b if sign > 0 else a - b).tobytes() for a, b in pairs)


def likeness_of(one: bytes, other: bytes) -> float:
    """Estimated share of short runs that two texts have in common, from 0 to 1; equal fingerprints give 1."""
    if one == other:
        return 1.0
    a, b = (_lanes(f)[1].astype(np.float64) for f in (one, other))
    size = a @ a + b @ b
    return float(np.clip(2 * (a @ b) / size, 0, 1)) if size else 0.0


@F.pandas_udf(BinaryType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint_of(text or "") for text in texts], dtype="object")


@F.pandas_udf(BinaryType())
def _added(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([combined(a, b) for a, b in zip(one, other)], dtype="object")


@F.pandas_udf(BinaryType())
def _removed(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([combined(a, b, -1) for a, b in zip(one, other)], dtype="object")


@F.pandas_udf(DoubleType())
def _likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([likeness_of(a, b) for a, b in zip(one, other)], dtype="float64")


def fingerprint(text: Column) -> Column:
    """The fingerprint (384 bytes) of a text column; null counts as empty, which is one empty paragraph."""
    return _fingerprint(text)


def add_paragraphs(fingerprints: Column, paragraphs: Column) -> Column:
    """The fingerprint after inserting paragraphs (given by their own fingerprint) anywhere in the text."""
    return _added(fingerprints, paragraphs)


def remove_paragraphs(fingerprints: Column, paragraphs: Column) -> Column:
    """The fingerprint after deleting paragraphs (given by their own fingerprint) from the text."""
    return _removed(fingerprints, paragraphs)


def likeness(one: Column, other: Column) -> Column:
    """How much two fingerprinted texts have in common, from 0 to 1."""
    return _likeness(one, other)
