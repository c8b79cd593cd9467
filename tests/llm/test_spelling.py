"""Spelling variants against a comparison of all pairs of small made-up vocabularies."""

import random
from collections import Counter

from batchlens.llm.spelling import TRIE_LETTERS, count_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, sizes = {}, {}
    for w, n in words.items():
        near = [v for v in words if one_edit(v, w)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        sizes[w], forms[w] = len(near), best if best and words[best] >= 2 * n else None

    def root(word):
        while forms[word]:
            word = forms[word]
        return word

    return {(w, forms[w], root(w), n, sizes[w], words.get(forms[w])) for w, n in words.items()}


def check(spark, counts):
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(found) == len({r.word for r in found})
    assert {tuple(r) for r in found} == expected(counts)
    return found


def test_dense_vocabulary(spark):
    rng = random.Random(1)
    words = {"".join(rng.choice("abcdeé") for _ in range(rng.randrange(4, 8))) for _ in range(2_500)}
    assert any(r.form and r.root != r.form for r in check(spark, {w: int(2 ** rng.uniform(1, 12)) for w in words}))


def test_repeated_letters_and_long_words(spark):
    rng = random.Random(2)
    counts = {letter * n: rng.randrange(3, 90) for letter in "aÿ" for n in (*range(4, 9), *range(TRIE_LETTERS - 2, TRIE_LETTERS + 4))}
    long = "".join(rng.choice("abc") for _ in range(2_000))
    counts |= {long: 9, long[:700] + "x" + long[701:]: 3, long[:-1]: 40, long[1:]: 5, "x" + long[1:]: 7, long[:900] + long[905:]: 4}
    check(spark, counts)


def test_words_of_texts(spark):
    texts = [None, "", "Straße STRASSE éÉ don't", "under_score x1y", "word " * 50_000]
    found = {r.word: r.n for r in count_words(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert found == Counter(["straße", "strasse", "éÉ", "don", "t", "under", "score", "x", "y"] + ["word"] * 50_000)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    assert spelling_variants(spark.createDataFrame([(None, 9), ("abc", 9), ("abcdef", 2)], "word string, n long")).count() == 0
