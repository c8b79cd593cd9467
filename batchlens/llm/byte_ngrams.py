"""N-grams of the UTF-8 bytes of texts as numbers, for array operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

# Bytes handled at once, which bounds memory for very long texts.
BLOCK = 1 << 20
# Stands before and after each text; no UTF-8 text holds this byte.
EDGE = b"\xff"


def packed(data: np.ndarray, order: int) -> np.ndarray:
    """The n-gram at each place of an array of bytes as one number, its first byte the highest; ``order`` is at most 4."""
    size = max(0, len(data) - order + 1)
    value = data[:size].astype(np.uint32)
    for i in range(1, order):
        value = value << np.uint32(8) | data[i:size + i]
    return value


def blocks(texts: Iterable[str], order: int) -> Iterator[np.ndarray]:
    """The bytes of all texts with edges between them, in overlapping blocks that hold each n-gram once.

    Texts are taken as blocks need them, so a generator never holds them all.
    ``order`` is 2 or more.
    """
    edge = EDGE * (order - 1)
    joined, parts, size = edge, [], 0
    for text in chain(texts, [None]):
        if text is not None:
            parts.append(text.encode("utf-8") + edge)
            size += len(parts[-1])
        if parts and (size >= BLOCK or text is None):
            joined += b"".join(parts)
            for at in range(0, len(joined) - order + 1, BLOCK):
                yield np.frombuffer(joined[at:at + BLOCK + order - 1], dtype=np.uint8)
            joined, parts, size = joined[1 - order:], [], 0
