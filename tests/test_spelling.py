"""Spelling suggestions against a comparison of every corpus word with every listed word."""

import random
import re
from collections import Counter

from batchlens.operators.spelling import misspelled_words
from batchlens.sources.lines import lines_from_rows


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def expected(texts, listed):
    listed = {w.strip().lower() for w in listed} - {""}
    words = Counter(w.lower() for text in texts for w in re.findall(r"[^\W\d_]+", text))
    for word, n in words.items():
        if word not in listed and len(word) >= 3:
            near = [(d, -words[w], w) for w in listed if (d := edits(word, w)) <= (1 if len(word) < 6 else 2)]
            if near:
                yield word, n, min(near)[2], min(near)[0]


def check(spark, texts, listed):
    lines = lines_from_rows(spark, [("f", i, text) for i, text in enumerate(texts)])
    found = misspelled_words(lines, spark.createDataFrame([(w,) for w in listed], "word string")).collect()
    assert sorted(map(tuple, found)) == sorted(expected(texts, listed))
    return found


def test_every_close_word_is_found(spark):
    rng = random.Random(4)

    def word(letters):
        return "".join(rng.choice(letters) for _ in range(rng.randrange(1, 13)))

    listed = [word("abé") for _ in range(150)] + ["  Abéa ", "", "two words", "ab-ab"]
    texts = [" ".join([word("abé"), listed[rng.randrange(150)].upper(), word("abéx")]) for _ in range(150)]
    assert len(check(spark, texts, listed)) > 100


def test_edits_at_both_ends_of_long_words(spark):
    long = "".join(random.Random(6).choice("abcdefgh") for _ in range(3_000))
    check(spark, ["xy" + long, long[2:], long[:-2], "x" + long[1:] + "y", long[:8] + "zzz" + long[8:], long], [long[:-1] + "q"])
