"""Pack tokenized documents into training sequences of a fixed length.

Each partition packs its documents as they come and keeps a bounded number of
sequences open. A document longer than a sequence fills whole ones first. What
is left goes where it fits best. If it fits nowhere, the fullest open sequence
is completed with the head of the document and emitted. At the end of a
partition the open sequences are merged, and the last one is cut into powers of
two, which need no padding. No row is shuffled.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.text import text_of

LENGTH = 2048
OPEN_SEQUENCES = 32
# How byte-level BPE vocabularies cut a text into words before merging bytes.
SPLIT_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
END_TOKEN = "<|endoftext|>"
# The encoder fails on white space of about a million characters. All but the last before a word is one piece anyway,
# so in texts that may hold so much, long runs are encoded on their own.
_LONG_TEXT = 500_000
_LONG_SPACE = re.compile(r"(\s{1000,})(?=\s\S)")


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE encoding whose ranks a file lists, one base64 token and its id a line.

    ``END_TOKEN`` in a text stands for one special id after all others.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_TOKEN: len(ranks)})


def encode(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """The token ids of a text of any length."""
    parts = _LONG_SPACE.split(text) if len(text) > _LONG_TEXT else [text]
    return [number for part in parts for number in encoding.encode(part, allowed_special="all")]


class Packer:
    """Best-fit packing with a bounded number of open sequences.

    A piece is (document, start, length); an emitted sequence is a list of pieces.
    """

    def __init__(self, length: int, open_sequences: int):
        self.length, self.limit = length, open_sequences
        self.open: list[tuple[int, list[tuple[int, int, int]]]] = []  # free tokens and pieces

    def add(self, doc: int, tokens: int) -> Iterator[list[tuple[int, int, int]]]:
        """Place a document; yield the sequences that this completes."""
        start = 0
        while tokens - start >= self.length:
            yield [(doc, start, self.length)]
            start += self.length
        while start < tokens:
            left = tokens - start
            fitting = [(free, i) for i, (free, _) in enumerate(self.open) if free >= left]
            if not fitting and len(self.open) < self.limit:
                self.open.append((self.length - left, [(doc, start, left)]))
                return
            free, i = min(fitting) if fitting else min((free, i) for i, (free, _) in enumerate(self.open))
            pieces, size = self.open[i][1], min(free, left)
            pieces.append((doc, start, size))
            start += size
            if free == size:
                self.open.pop(i)
                yield pieces
            else:
                self.open[i] = (free - size, pieces)

    def finish(self) -> Iterator[list[tuple[int, int, int]]]:
        """Merge the open sequences into full ones and a last one, cut into powers of two."""
        pieces = [piece for _, held in sorted(self.open, key=lambda s: s[0]) for piece in held]
        left, self.open = sum(size for _, _, size in pieces), []
        while left:
            room = min(self.length, 1 << (left.bit_length() - 1))
            left -= room
            sequence = []
            while room:
                doc, start, size = pieces.pop(0)
                used = min(size, room)
                sequence.append((doc, start, used))
                if used < size:
                    pieces.insert(0, (doc, start + used, size - used))
                room -= used
            yield sequence


def pack_documents(docs: DataFrame, ranks_path: str, end_id: int, length: int = LENGTH,
                   open_sequences: int = OPEN_SEQUENCES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all packed sequences, one row each.

    Columns: the id, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (tokens before the piece in
    its sequence). A document's tokens are those of its text and ``end_id``, so
    null and empty texts have one. Every token lies in exactly one piece.
    ``ranks_path`` names a file for :func:`load_encoding` that executors can read; ``length`` must be a power of two. Repeated rows are packed each.
    """
    if length & (length - 1):
        raise ValueError(f"length must be a power of two, not {length}")
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer = load_encoding(ranks_path), Packer(length, open_sequences)
        number, seen = TaskContext.get().partitionId() << 33, 0
        held: dict[int, tuple[object, np.ndarray, int]] = {}  # id, tokens and tokens not yet emitted of unfinished documents
        rows: list[tuple] = []

        def emit(sequences: Iterator[list[tuple[int, int, int]]]) -> None:
            nonlocal number
            for pieces in sequences:
                offset = 0
                for doc, start, size in pieces:
                    key, ids, left = held.pop(doc)
                    rows.append((key, start, size, ids[start:start + size].tobytes(), len(ids), number, offset))
                    offset += size
                    if left > size:
                        held[doc] = (key, ids, left - size)
                number += 1

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [[] for _ in types]
            rows.clear()
            return pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, types)],
                                   [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        types = None
        for chunk in batches:
            types = [chunk.schema.types[0], pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for at in range(0, chunk.num_rows, 256):
                part = chunk.slice(at, 256)
                for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.array([*encode(text, encoding), end_id], dtype="<u4")
                    held[seen] = (key, ids, len(ids))
                    emit(packer.add(seen, len(ids)))
                    seen += 1
                yield batch()
        if types:
            emit(packer.finish())
            yield batch()

    return docs.select(F.col(id_col), text_of(text_col).alias("text")).mapInArrow(pack, schema)
