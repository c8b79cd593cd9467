"""Fingerprints, language ID and language-model scores on invented texts with known answers."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from batchlens.llm.byte_ngrams import BLOCK, blocks
from batchlens.llm.fingerprints import combined, fingerprint, fingerprint_of, likeness, likeness_of
from batchlens.llm.language_id import drop_unidentified, identify_languages
from batchlens.llm.lm_scoring import score_documents
from batchlens.llm.page_text import declared_language, visible_text

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "ech", "ung", "pfa"]}


def words(rng, language, count):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(3)) for _ in range(count))


def test_fingerprints_add_and_subtract():
    rng = random.Random(1)
    a, b, c = (words(rng, "aa", 40) for _ in range(3))
    assert fingerprint_of(f"{a}\n{b}\n{c}") == fingerprint_of(f"{c}\n{a}\n{b}")
    assert combined(fingerprint_of(f"{a}\n{b}"), fingerprint_of(c)) == fingerprint_of(f"{a}\n{b}\n{c}")
    assert combined(fingerprint_of(f"{a}\n{b}\n{c}"), fingerprint_of(b), -1) == fingerprint_of(f"{a}\n{c}")
    assert fingerprint_of(f"{a}\n{a}") != fingerprint_of(a)
    assert fingerprint_of("") != fingerprint_of("\n")


def test_likeness_follows_what_texts_share(spark):
    rng = random.Random(2)
    for share in (0, 25, 50, 75, 100):
        text = words(rng, "aa", 400).split(" ")
        other = text[:4 * share] + words(rng, "aa", 400 - 4 * share).split(" ")
        assert likeness_of(fingerprint_of(" ".join(text)), fingerprint_of(" ".join(other[:400]))) == pytest.approx(share / 100, abs=0.3)
    long = "same line\n" * 300_000
    docs = spark.createDataFrame([(None, ""), (long, long + "x"), ("a", "b")], "a string, b string")
    found = [r[0] for r in docs.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert found[0] == 1 and found[2] < 1 and all(0 <= x <= 1 for x in found)


def test_blocks_take_texts_only_as_needed():
    taken = []
    texts = (taken.append(i) or "x" * (BLOCK // 2) for i in range(20))
    found = blocks(texts, 3)
    next(found)
    assert taken == [0, 1]
    assert 1 + sum(1 for _ in found) >= 10 and len(taken) == 20
    assert list(blocks([], 3)) == []


def test_languages_of_texts_with_false_or_no_declaration(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, language, 30), language if i % 5 else None, f"h{i % 3}.example.{language}", language)
            for i, language in enumerate(["aa", "bb"] * 100)]
    rows += [(900, words(rng, "aa", 30), "bb", "h1.example.bb", "aa"), (901, words(rng, "bb", 30), "zz", None, "bb"),
             (902, None, "aa", "h1.example.aa", "und"), (903, "12 !!", "aa", None, "und"), (904, "", None, None, "und")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, site string, truth string")
    found = {r.doc_id: r for r in identify_languages(docs, ["aa", "bb"], host=F.col("site")).collect()}
    assert {i: r.language for i, r in found.items()} == {row[0]: row[4] for row in rows}
    assert {i for i, r in found.items() if not r.accepted} == {902, 903, 904}
    kept = drop_unidentified(docs, ["aa", "bb"], host=F.col("site"))
    assert kept.columns == docs.columns and kept.count() == len(rows) - 3
    assert identify_languages(docs.limit(0), ["aa", "bb"]).count() == 0


def test_texts_in_other_languages_are_rejected(spark):
    rng = random.Random(7)
    rows = [(i, words(rng, language, 30), language, f"{language}.example") for i, language in enumerate(["aa", "bb"] * 100)]
    # Made-up texts: each language with numbers and symbols around its words, both mixed, then other languages and random letters.
    rows += [(300, "### 4711-0815 $$$ " * 9 + words(rng, "aa", 9), "aa", None), (301, words(rng, "bb", 9).upper() + " 99 %%%" * 9, None, None),
             (302, words(rng, "aa", 40) + " " + words(rng, "bb", 40), "aa", None)]
    others = ["Il governo ha annunciato ieri una nuova serie di misure.", "Rząd ogłosił wczoraj nowy pakiet środków.",
              "Правительство объявило вчера о новых мерах.", "政府昨天宣布了一系列新措施。", "xkqjw vbzrd plmwq oeiry zzxcv nmasd qpwoe"]
    rows += [(900 + i, text, None, "aa.example") for i, text in enumerate(others)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, site string")
    found = {r.doc_id: r for r in identify_languages(docs, ["aa", "bb"], host=F.col("site")).collect()}
    assert {i for i, r in found.items() if not r.accepted} == {i for i, r in found.items() if r.language == "und"} == set(range(900, 905))
    kept = drop_unidentified(docs, ["aa", "bb"], host=F.col("site"))
    assert {r.doc_id for r in kept.collect()} == {row[0] for row in rows if row[0] < 900}


def test_host_decides_where_the_text_does_not(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, language, 30), language, f"{language}.example") for i, language in enumerate(["aa", "bb"] * 60)]
    rows += [(900, "zzz", None, "aa.example"), (901, "zzz", None, "bb.example")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, site string")
    found = {r.doc_id: r.language for r in identify_languages(docs, ["aa", "bb"], host=F.col("site")).collect()}
    assert (found[900], found[901]) == ("aa", "bb")


def test_posterior_joins_text_markup_suffix_and_host(spark):
    rng = random.Random(8)
    languages = ["aa", "bb"]
    # Invented pages: one suffix for each language, with a host that goes against it, and false declarations.
    rows = [(i, words(rng, language, 20), languages[i % 9 == 0] if language == "aa" else "bb",
             f"h{i % 7}.{'xy'[(language == 'bb') != (i % 7 == 3)]}") for i, language in enumerate(languages * 100)]
    rows += [(900 + i, text, declared, host) for i, (text, declared, host) in enumerate(
        (text, declared, host) for text in ("kastr", "ung lo", "q") for declared in ("aa", "bb", None)
        for host in ("h3.x", "h1.y", "new.x", "new.y", None))]

    def grams(text):
        data = b"\xff\xff" + text.encode() + b"\xff\xff"
        return [data[i:i + 3] for i in range(len(data) - 2)]

    seen = [Counter(g for _, text, declared, _ in rows if declared == language for g in grams(text)) for language in languages]
    size = len(set(seen[0]) | set(seen[1])) + 1
    logs = [[sum(math.log((c[g] + 0.5) / (c.total() + size / 2)) for g in grams(text)) / 3 for c in seen] for _, text, _, _ in rows]
    best = [int(b > a) for a, b in logs]
    told = [(languages.index(row[2]), b) for row, b in zip(rows, best) if row[2]]
    trust = (sum(d == b for d, b in told) + 1) / (len(told) + 2)

    def smoothed(members, prior):
        votes = [sum(best[i] == j for i in members) + 10 * prior[j] for j in (0, 1)]
        return [v / sum(votes) for v in votes]

    everywhere = [(best.count(j) + 1) / (len(best) + 2) for j in (0, 1)]
    wanted = {}
    for row, (a, b) in zip(rows, logs):
        share = everywhere
        if row[3]:
            share = smoothed([i for i, r in enumerate(rows) if r[3] and r[3][-1] == row[3][-1]], share)
            share = smoothed([i for i, r in enumerate(rows) if r[3] == row[3]], share)
        markup = [1, 1] if row[2] is None else [trust if row[2] == language else 1 - trust for language in languages]
        odds = share[1] * markup[1] / (share[0] * markup[0]) * math.exp(b - a)
        wanted[row[0]] = odds / (1 + odds)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, site string")
    found = {r.doc_id: r.confidence if r.language == "bb" else 1 - r.confidence for r in identify_languages(docs, languages, host=F.col("site")).collect()}
    assert found == pytest.approx(wanted, abs=0.002)
    assert sum(0.05 < p < 0.95 for p in wanted.values()) > 10


def test_text_and_language_of_pages(spark):
    page = ('<!DOCTYPE html><HTML class=a LANG="en-GB"><style>p{}</style><script>"<p>no</p>"</script><nav>no</nav><!-- no <p> -->'
            "<p>One &amp;lt; <b>two</b> 1 < 2</p><footer>no</footer><p>three<script>no")
    rows = [(page,), ("<html><p lang=de>x",), ("plain",), ("",), (None,), ("<script>" * 50_000 + "<a " * 50_000,)]
    found = spark.createDataFrame(rows, "html string").select(visible_text(F.col("html")), declared_language(F.col("html"))).collect()
    assert [" ".join(r[0].split()) if r[0] is not None else None for r in found] == ["One &lt; two 1 < 2 three", "x", "plain", "", None, ""]
    assert [r[1] for r in found] == ["en", None, None, None, None, None]


def test_scores_single_out_held_out_documents_like_the_chosen(spark):
    rng = random.Random(5)
    rows = [(i, words(rng, "aa" if i % 4 == 0 else "bb", 60)) for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("extra"))
    chosen = spark.createDataFrame([(i,) for i in range(0, 200, 4)] * 2, "doc_id long")
    found = {r.doc_id: r for r in score_documents(docs, chosen).collect()}
    assert len(found) == len(rows)
    like, unlike = ([found[i].score for i in range(200, 400) if (i % 4 == 0) == wanted] for wanted in (True, False))
    assert min(like) > max(unlike)
    assert found[900].tokens == 0 and found[900].score is None
    assert score_documents(docs.limit(0), chosen).count() == 0


def test_every_chosen_document_counts(spark):
    docs = spark.range(120_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).substr(1, 12).alias("text"))
    # With all documents chosen, both models have read the same.
    assert score_documents(docs, docs).agg(F.max(F.abs("score"))).first()[0] == pytest.approx(0, abs=1e-9)


def test_losses_follow_exact_counts_of_many_ngrams(spark):
    rng = random.Random(6)
    texts = ["".join(chr(rng.randrange(32, 127)) for _ in range(4_000)) for _ in range(100)] + ["abc", "abc"]
    docs = spark.createDataFrame([(min(i, 100), t) for i, t in enumerate(texts)], "doc_id long, text string")
    chosen = spark.createDataFrame([(i,) for i in range(0, 101, 2)], "doc_id long")

    def grams(text, edge=b""):
        data = b"\xff" * 3 + text.encode() + edge
        return [data[i:i + 4] for i in range(len(data) - 3)]

    models = []
    for read in (texts[::2] + texts[101:], texts):
        # Text ends count too, once for each place that the end can take in an n-gram.
        seen = Counter(g for t in read for g in grams(t, b"\xff" * 3))
        models.append([Counter() for _ in range(8)])
        for gram, count in seen.items():
            for order in range(1, 5):
                models[-1][order - 1][gram[-order:]] += count
                models[-1][order + 3][gram[-order:-1]] += count
    scale = models[0][4][b""] / models[1][4][b""]

    def loss(text, model, scale):
        total = 0
        for gram in grams(text):
            share = 1 / 256
            for order in range(1, 5):
                weight = 8 if order > 1 else 256
                share = (model[order - 1][gram[-order:]] * scale + weight * share) / (model[order + 3][gram[-order:-1]] * scale + weight)
            total -= math.log(share)
        return total / len(text)

    whole = score_documents(docs, chosen).orderBy("doc_id").collect()
    assert [r.doc_id for r in whole] == [*range(101), 100]
    for i in (0, 1, 100, 101):
        assert whole[i].target_loss == pytest.approx(loss(texts[i], models[0], 1), rel=1e-5)
        assert whole[i].background_loss == pytest.approx(loss(texts[i], models[1], scale), rel=1e-5)
    for r, other in zip(whole, score_documents(docs, chosen, most=100_000).orderBy("doc_id").collect()):
        assert (r.doc_id, r.tokens) == (other.doc_id, other.tokens) and r.score == pytest.approx(other.score, abs=1e-9)
