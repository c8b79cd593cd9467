"""Group spelling variants: words that differ in one inserted, deleted or replaced character.

The words form a trie, kept as a distributed table of edges. A search state is a
word, how much of it is left to read, the trie node reached and whether an edit
was made. First every word leaves its own path by one edit; the edge table then
carries all states on, one character a step, until each has reached the end of
another word or no edge fits. An edge that leads to a single word also knows
the hash of what follows, so most states end at once.

Edits in the first half of a word are searched from its end, in a second trie of
reversed words. So a path is left only where few words share it, and no state
fans out into the large nodes near the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.text import text_of
from batchlens.operators.numbering import number_rows
from batchlens.session import new_output_dir, shared_dir

# Letters of a word: the ASCII ones and U+00C0 to U+00FF.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
# Stands behind the last letter of a word; no word holds it.
END = "."
# Longer words would need as many steps as they have letters; see _long_pairs.
TRIE_LETTERS = 40

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each word occurs in all texts, A to Z lower-cased. Null texts have no words."""
    written = (docs.select(F.explode(F.regexp_extract_all(text_of(text_col), F.lit(LETTERS), F.lit(0))).alias("word"))
               .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    # Each spelling is lower-cased once, not at each occurrence.
    return written.groupBy(F.translate("word", _UPPER, _UPPER.lower()).alias("word")).agg(F.sum("n").alias("n"))


def _stored(df: DataFrame) -> DataFrame:
    """The rows written to the shared folder, in less space than a checkpoint takes, and read back."""
    path = new_output_dir(df.sparkSession, "spelling")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _from(text: str, start: Column | int) -> Column:
    """The text from a 0-based position on."""
    start = F.lit(start) if isinstance(start, int) else start
    return F.substring(text, start + 1, F.length(text))


def _both_ways(words: DataFrame) -> DataFrame:
    """Each word read forwards and backwards, at every position in its second half, the end included.

    Each letter then belongs to one of the two ways. Earlier edges are never
    needed: words one edit apart are as long or one letter shorter, and are
    searched from the middle on.
    """
    size = F.length("word")
    ways = F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("read"), F.floor(size / 2).cast("int").alias("half")),
                   F.struct(F.lit(True).alias("back"), F.reverse("word").alias("read"), F.ceil(size / 2).cast("int").alias("half")))
    return (words.select("id", F.explode(ways).alias("way")).select("id", "way.back", F.concat("way.read", F.lit(END)).alias("read"), "way.half")
            .select("id", "back", "read", F.explode(F.sequence(F.col("half"), F.length("read") - 1)).alias("at")))


def _node(depth: Column) -> Column:
    return F.xxhash64("back", F.substring("read", F.lit(1), depth))


def _letter(at: Column) -> Column:
    return F.ascii(F.substring("read", at + 1, F.lit(1)))


def _edges(paths: DataFrame) -> DataFrame:
    """The trie's edges: ``node``, ``letter``, ``found`` and ``next``.

    If a single word lies beyond the edge, ``found`` is its id and ``next`` the hash
    of its remaining letters; otherwise ``found`` is null and ``next`` the node there.
    """
    single = F.col("words") == 1
    return (paths.select(_node(F.col("at")).alias("node"), _letter(F.col("at")).alias("letter"), _node(F.col("at") + 1).alias("child"),
                         F.xxhash64(_from("read", F.col("at") + 1)).alias("tail"), "id")
            .groupBy("node", "letter", "child")
            .agg(F.count(F.lit(1)).alias("words"), F.min("tail").alias("tail"), F.min("id").alias("id"))
            .select("node", "letter", F.when(single, F.col("id")).alias("found"), F.when(single, F.col("tail")).otherwise(F.col("child")).alias("next")))


def _arrived(states: DataFrame) -> DataFrame:
    """States that crossed an edge, without those for which no word is left."""
    return states.where(F.col("found").isNull() | (F.col("next") == F.xxhash64("rest"))).select("id", "found", "next", "rest")


def _trie_pairs(words: DataFrame) -> DataFrame:
    """``id`` and ``found`` of all words one edit apart, each pair once, for words of up to ``TRIE_LETTERS`` letters."""
    paths = _both_ways(words)
    edges = _stored(_edges(paths))
    own, next_own, before = _letter(F.col("at")), _letter(F.col("at") + 1), _letter(F.col("at") - 1)
    # Of equal letters in a row only the last can be deleted, so that a pair is found once.
    deletable = F.when(F.col("back"), own != before).otherwise(own != next_own)
    leaving = (paths.where(F.col("at") < F.length("read") - 1)
               .select("id", _node(F.col("at")).alias("node"), own.alias("own"), F.when(deletable, next_own).alias("after"),
                       _from("read", F.col("at") + 1).alias("rest")))
    # Replaced letters only grow: the pair's other word would find the same replacement backwards.
    replaced = (F.col("letter") > F.col("own")) & (F.col("letter") != ord(END))
    deleted = F.col("letter") == F.col("after")
    left = F.array(F.when(replaced, F.col("rest")), F.when(deleted, _from("rest", 1)))
    states = _stored(_arrived(leaving.join(edges, "node").where(replaced | deleted)
                              .select("id", "found", "next", F.explode(F.array_compact(left)).alias("rest"))))
    pairs = states.where("found IS NOT NULL").select("id", "found")
    while not (reading := states.where("found IS NULL")).isEmpty():
        onward = reading.select("id", F.col("next").alias("node"), F.ascii(F.substring("rest", 1, 1)).alias("letter"), _from("rest", 1).alias("rest"))
        states = _stored(_arrived(onward.join(edges, ["node", "letter"])))
        pairs = pairs.union(states.where("found IS NOT NULL").select("id", "found"))
    return pairs


def _long_pairs(words: DataFrame) -> DataFrame:
    """The same for pairs with a word of more than ``TRIE_LETTERS`` letters.

    Here an edge holds all the rest of a word: words that agree before and after
    one letter meet at that place. The rows grow with the length of the words.
    """
    def rest(at: Column, skipped: int) -> Column:
        return F.xxhash64(_from("word", at + skipped))

    size = F.length("word")
    cut = (words.where(size >= TRIE_LETTERS).withColumn("at", F.explode(F.sequence(F.lit(0), size)))
           .select("id", "at", size.alias("size"), F.ascii(F.substring("word", F.col("at") + 1, F.lit(1))).alias("own"),
                   F.ascii(F.substring("word", F.col("at") + 2, F.lit(1))).alias("next"),
                   F.xxhash64(F.substring("word", F.lit(1), F.col("at"))).alias("node"),
                   rest(F.col("at"), 0).alias("whole"), rest(F.col("at"), 1).alias("tail")))
    inside = cut.where("at < size")
    other = inside.select("at", "node", "tail", "size", F.col("id").alias("found"), F.col("own").alias("letter"))
    replaced = (inside.where(F.col("size") > TRIE_LETTERS).join(other, ["at", "node", "tail", "size"])
                .where("letter > own").select("id", "found"))
    shorter = cut.select("at", "node", F.col("whole").alias("tail"), (F.col("size") + 1).alias("size"), F.col("id").alias("found"))
    deleted = inside.where("own != next").join(shorter, ["at", "node", "tail", "size"]).select("id", "found")
    return replaced.union(deleted)


def _roots(parents: DataFrame) -> DataFrame:
    """``id`` and ``root``: where the links ``id`` -> ``root`` end. Each pass doubles the links followed."""
    while True:
        onward = parents.select(F.col("id").alias("root"), F.col("root").alias("further"))
        moved = parents.join(onward, "root", "left").select("id", F.coalesce("further", "root").alias("root"),
                                                            F.col("further").isNotNull().alias("moved")).checkpoint()
        parents = moved.select("id", "root")
        if moved.where("moved").isEmpty():
            return parents


def spelling_variants(counts: DataFrame, least_letters: int = 5, least_count: int = 3, dominance: float = 2.0) -> DataFrame:
    """For each word its usual form: the most frequent word one edit away, if that is clearly more frequent.

    ``counts`` has distinct ``word`` (letters only) and ``n``. Words with fewer than
    ``least_letters`` letters or ``least_count`` occurrences, and null ones, take no
    part. Returns ``word``, ``form`` (null unless it occurs ``dominance`` times as
    often; ties go to the first in code-point order), ``root`` (where the forms of
    forms end, or the word itself), ``n``, ``n_near`` (words one edit away) and
    ``form_n``. ``dominance`` must exceed 1.
    """
    shared_dir(counts.sparkSession)
    chosen = counts.where((F.length("word") >= least_letters) & (F.col("n") >= least_count)).select("word", "n")
    # Numbered by frequency, the smallest number among the near words is that of the form.
    words = number_rows(chosen, [F.desc("n"), "word"], "id").checkpoint()
    pairs = _trie_pairs(words.where(F.length("word") <= TRIE_LETTERS)).union(_long_pairs(words))
    near = (pairs.union(pairs.select("found", "id")).groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min("found").alias("form_id")))
    forms = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    linked = (words.join(near, "id", "left").join(forms, "form_id", "left")
              .withColumn("usual", F.coalesce(F.col("form_n") >= dominance * F.col("n"), F.lit(False))).checkpoint())
    roots = (_roots(linked.where("usual").select("id", F.col("form_id").alias("root")))
             .join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word"))
    return linked.join(roots, "id", "left").select(
        "word", F.when(F.col("usual"), F.col("form")).alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("usual"), F.col("form_n")).alias("form_n"))
