"""Packed sequences hold every token once; texts are invented."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from batchlens.llm.packing import Packer, encode, load_encoding, pack_documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SAME_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_those_of_another_implementation():
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "'s", "'LL", "word", "é", "ß", "12", "²", "中", "😀", "\xa0", "\x85", "<|endoftext|>", "!!"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(2000)]
    encoding, other = load_encoding(RANKS), Tokenizer.from_file(SAME_VOCABULARY)
    for text, expected in zip(texts, other.encode_batch(texts, add_special_tokens=False)):
        assert encode(text, encoding) == expected.ids, ascii(text)


def test_very_long_white_space():
    encoding = load_encoding(RANKS)
    text = "\n\t" * 600_000 + "x"
    assert encoding.decode(encode(text, encoding)) == text


def test_pieces_cover_documents_and_sequences(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["alpha", "beta", "gamma"]) for _ in range(rng.choice([3, 40, 70, 900]))) for _ in range(200)]
    rows = list(enumerate([*texts, None, ""]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, length int").repartition(3)
    pieces = pack_documents(docs, RANKS, 1, length=64, open_sequences=4).collect()
    encoding = load_encoding(RANKS)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in rows:
        mine = sorted(by_doc[i], key=lambda p: p.start)
        ids = encode(text or "", encoding) + [1]
        assert [p.start for p in mine] == list(np.cumsum([0] + [p.length for p in mine[:-1]]))
        assert np.frombuffer(b"".join(p.ids for p in mine), dtype="<u4").tolist() == ids
        assert {p.doc_tokens for p in mine} == {len(ids)}
    for held in by_sequence.values():
        held.sort(key=lambda p: p.offset)
        assert [p.offset for p in held] == list(np.cumsum([0] + [p.length for p in held[:-1]]))
        size = sum(p.length for p in held)
        assert size <= 64 and size & (size - 1) == 0


def test_best_fit_keeps_documents_whole_where_they_fit():
    packer = Packer(100, 2)
    assert [list(packer.add(doc, size)) for doc, size in enumerate([60, 70, 30])] == [[], [], [[(1, 0, 70), (2, 0, 30)]]]


def test_empty_table_and_bad_length(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, RANKS, 1).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs, RANKS, 1, length=100)
