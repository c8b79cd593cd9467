"""Corpus operators on small hand-built lines, including dirty ones."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from batchlens.operators import anagrams, index, ngrams, tokens
from batchlens.operators.numbering import number_rows
from batchlens.plans import corpus
from batchlens.sources.lines import lines_from_rows

TWO_LINES = [("t.txt", 0, "the cook and the baker sell warm bread"),
             ("t.txt", 1, "the baker and a cook sell bread the old way and the new")]


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_two_line_index(spark):
    numbered = tokens.numbered_lines(lines_from_rows(spark, TWO_LINES))
    idx = {r.word: (r.df, [tuple(p) for p in r.postings])
           for r in index.inverted_index(index.term_frequency(numbered)).collect()}
    assert idx["the"] == (2, [(0, 2), (1, 3)])
    assert idx["and"] == (2, [(0, 1), (1, 2)])
    assert idx["warm"] == (1, [(0, 1)])
    assert idx["old"] == (1, [(1, 1)])
    hist = rows(index.tf_histogram(index.term_frequency(numbered)).where("word = 'and'"), "tf", "lines")
    assert hist == [(1, 1), (2, 1)]
    report = {r.word: r.report for r in index.index_report(
        index.inverted_index(index.term_frequency(numbered))).collect()}
    assert report["and"] == "and\t2\t(0,1),(1,2)"


def test_two_line_bigram_statistics(spark):
    lines = lines_from_rows(spark, TWO_LINES)
    s = ngrams.bigram_summary(lines).first()
    assert (s.occurrences, s.distinct_pairs, s.singletons, s.vocabulary) == (19, 17, 15, 11)
    assert s.top10_sum == 12
    assert s.top_share == pytest.approx(12 / 19)
    assert s.density == pytest.approx(17 / 121)
    probs = ngrams.bigram_probabilities(ngrams.bigram_counts(lines)).where("w1 = 'the'")
    assert rows(probs, "w2", "n", "total") == [("baker", 2, 5), ("cook", 1, 5), ("new", 1, 5), ("old", 1, 5)]
    for r in ngrams.bigram_probabilities(ngrams.bigram_counts(lines)).groupBy("w1").agg(
            F.sum("p").alias("s")).collect():
        assert r.s == pytest.approx(1.0)


def test_totals_reach_every_pair_of_a_common_first_word(spark):
    texts = [f"the w{i % 70}  the w{i}" for i in range(100)] + ["the", "", None, "a b", "a b"]
    lines = spark.createDataFrame([("f", i, text) for i, text in enumerate(texts)], "file_name string, line_pos long, line string")
    pairs = Counter(pair for text in texts for words in [(text or "").split()] for pair in zip(words, words[1:]))
    totals = Counter()
    for (first, _), n in pairs.items():
        totals[first] += n
    expected = sorted((*pair, n, totals[pair[0]]) for pair, n in pairs.items())
    counts = ngrams.bigram_counts(lines)
    assert rows(ngrams.bigram_probabilities(counts, ngrams.bigrams(lines)), "w1", "w2", "n", "total") == expected
    assert rows(ngrams.bigram_probabilities(counts), "w1", "w2", "n", "total") == expected


def test_pairs_are_counted_once_for_their_probabilities(spark, tmp_path):
    lines_from_rows(spark, TWO_LINES).write.parquet(f"{tmp_path}/corpus_lines.parquet")
    plan = corpus.bigram_probabilities(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(w1#\d+, w2#\d+", plan)) == 1


def test_dirty_lines_tokenize_on_single_spaces(spark):
    lines = lines_from_rows(spark, [
        ("a", 0, ""), ("a", 1, "   "), ("a", 2, "one"), ("a", 3, "  The  the,\tx \r"),
        ("a", 4, "The  the,\tx \r"), ("b", 0, "é 🚀 é")])
    toks = tokens.corpus_tokens(tokens.numbered_lines(lines))
    assert rows(toks.where("line_no = 3"), "token_pos", "token") == [(0, "The"), (1, "the,\tx"), (2, "\r")]
    assert toks.where("line_no in (0, 1)").count() == 0
    counts = {(r.w1, r.w2): r.n for r in ngrams.bigram_counts(lines).collect()}
    assert counts[("The", "the,\tx")] == 2
    assert counts[("é", "🚀")] == 1 and counts[("🚀", "é")] == 1
    assert ("one", None) not in counts
    assert ngrams.bigram_total(ngrams.bigram_counts(lines)).first().occurrences == 6


def test_empty_corpus(spark):
    lines = lines_from_rows(spark, [])
    s = ngrams.bigram_summary(lines).first()
    assert (s.occurrences, s.distinct_pairs, s.singletons, s.top10_sum, s.vocabulary) == (0, 0, 0, 0, 0)
    assert s.top_share is None and s.density is None
    assert ngrams.bigram_top_share(ngrams.bigram_counts(lines)).first().top_share is None
    assert tokens.vocabulary_size(lines).first().vocabulary == 0
    assert tokens.approx_vocabulary_size(lines).first().vocabulary_estimate == 0


def test_top_lists_break_ties_by_text(spark):
    lines = lines_from_rows(spark, [("f", 0, "b a b c b a"), ("f", 1, "a c a b")])
    counts = ngrams.bigram_counts(lines)
    top = [(r.rank, r.w1, r.w2, r.n) for r in ngrams.top_bigrams(counts, 3).orderBy("rank").collect()]
    assert top == [(1, "a", "b", 2), (2, "b", "a", 2), (3, "a", "c", 1)]
    succ = [(r.rank, r.w2, r.n) for r in ngrams.top_successors(counts, ["a", "zz"], 10).orderBy("rank").collect()]
    assert succ == [(1, "b", 2), (2, "c", 1)]
    nxt = {r.w1: (r.w2, r.n) for r in ngrams.next_word(counts).collect()}
    assert nxt["a"] == ("b", 2) and nxt["c"] == ("a", 1)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_numbering_does_not_depend_on_partitioning(spark, parts):
    data = [(f"f{i % 5}", i // 5, f"line {i}") for i in range(200)]
    df = lines_from_rows(spark, data).repartition(parts)
    got = rows(number_rows(df, ["file_name", "line_pos"], "n"), "file_name", "line_pos", "n")
    want = [(f, p, i) for i, (f, p) in enumerate(sorted((f, p) for f, p, _ in data))]
    assert got == want


def test_anagram_groups_from_word_list(spark):
    words = spark.createDataFrame([(w,) for w in
                                   ["listen", "silent", "enlist", "listen", "evil", "vile", "Live", "solo", "solo",
                                    " \tvile ", "", "   "]], "word string")
    groups = {r.key: r.words for r in anagrams.anagram_groups(words, 2).collect()}
    assert groups == {"eilnst": ["enlist", "listen", "silent"], "eilv": ["evil", "vile"]}
    joined = {r.key: r.words_joined for r in anagrams.joined_groups(anagrams.anagram_groups(words, 3)).collect()}
    assert joined == {"eilnst": "enlist listen silent"}


def test_anagram_keys_sort_whole_code_points(spark):
    words = spark.createDataFrame([("a😀b",), ("b😀a",), ("ﬁ😀",), ("😀ﬁ",), ("é",), ("é",)], "word string")
    groups = {r.key: r.words for r in anagrams.anagram_groups(words, 2).collect()}
    assert groups == {"ab😀": ["a😀b", "b😀a"], "ﬁ😀": ["ﬁ😀", "😀ﬁ"]}


def test_looking_up_absent_words_returns_nothing(spark):
    numbered = tokens.numbered_lines(lines_from_rows(spark, TWO_LINES))
    tf = index.term_frequency(numbered)
    assert index.term_lookup(tf, ["nothere", "The"]).count() == 0
    found = index.term_lookup(tf, ["the", "nothere"]).collect()
    assert [(r.word, r.df) for r in found] == [("the", 2)]
    hist = {r.word: r.histogram for r in index.term_histogram_lookup(tf, ["and", "nothere"]).collect()}
    assert hist == {"and": {1: 1, 2: 1}}
