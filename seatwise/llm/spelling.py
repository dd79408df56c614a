"""Spelling variants: which words of a corpus are one letter away from a far commoner word?

All words are spelled out in a trie that lies in a table of edges: a node stands for the
beginning of some words, an edge for one more letter.  The search keeps a table of states
(word, position, node, edited) and joins it with the edges, one letter further each time.  A
state may once replace or leave out a letter; one that reaches the end of another word has
found a neighbour.  The longer of two neighbours finds the shorter one.

Two neighbours agree in one half of the word at least.  So the search starts in the middle,
in a trie of the words for an edit in the second half and in one of the reversed words for an
edit in the first.  There few letters can follow, and the search needs half the steps.  It
also ends early: each edge has a bit map of how the words below it go on, which few edited
states pass by chance, and where one word is left, its rest is compared at once.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.storage import keep, keep_table
from seatwise.llm.texts import chunks

MIN_LETTERS = 5
MIN_COUNT = 3
#: How many times as frequent a form must be as its variant.
RATIO = 2
#: Different words that a task counts before it hands them on.
_HELD = 500_000
LETTERS = "A-Za-zÀ-ÿ"
_RUN = re.compile(f"[{LETTERS}]+")


def _count(min_letters: int):
    def handed_on(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches):
        counts: Counter[str] = Counter()
        for batch in chunks(batches):
            text = "\n".join(x for x in batch["text"].to_pylist() if x)
            lower = text.encode().lower().decode()  # of bytes, only A-Z have another case
            counts.update(x for x in _RUN.findall(lower) if len(x) >= min_letters)
            if len(counts) > _HELD:
                yield handed_on(counts)
                counts.clear()
        yield handed_on(counts)
    return count


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """word and n, its occurrences in all texts, for runs of at least `min_letters` letters with A-Z lower-cased."""
    return docs.select("text").mapInArrow(_count(min_letters), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letter(at: Column) -> Column:
    """One letter of `letters`, counted from 0; beyond the end, the empty text that stands for it."""
    return F.substring("letters", at + 1, F.lit(1))


def _rest(at: Column) -> Column:
    return F.xxhash64(F.substring("letters", at + 1, F.length("letters")))


def _node(depth: Column) -> Column:
    return F.xxhash64("back", F.substring("letters", F.lit(1), depth))


def _bit(rest: str) -> Column:
    """One of 64 bits for a hash."""
    return F.expr(f"shiftleft(1L, cast(pmod({rest}, 64) as int))")


def _spelled(words: DataFrame) -> DataFrame:
    """Each word (id, word) forwards and backwards."""
    ways = F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("letters")),
                   F.struct(F.lit(True).alias("back"), F.reverse("word").alias("letters")))
    return words.select("id", F.inline(ways))


def trie(words: DataFrame, least: int) -> DataFrame:
    """The edges of the tries from `least` letters on, at nodes that at least two words pass.

    node, letter and next node; how many `words` go that way, and a bit for each `rest` that
    they have; where it is one word, its id and a hash of its rest."""
    depth = F.col("depth")
    steps = _spelled(words).withColumn("depth", F.explode(F.sequence(F.lit(least), F.length("letters"))))
    return (steps.select(_node(depth).alias("node"), _letter(depth).alias("letter"), _node(depth + 1).alias("next"), _rest(depth + 1).alias("rest"), "id")
            .groupBy("node", "letter").agg(F.max("next").alias("next"), F.count("*").alias("words"), F.bit_or(_bit("rest")).alias("rests"),
                                           F.max("rest").alias("rest"), F.max("id").alias("other"))
            .withColumn("passing", F.sum("words").over(Window.partitionBy("node"))).where("passing > 1").drop("passing"))


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """States one letter further, and neighbours found: those with `words` = 1."""
    at, edited, letter, own = F.col("at"), F.col("edited"), F.col("letter"), _letter(F.col("at"))
    moves = F.array_compact(F.array(
        F.when(letter == own, F.struct((at + 1).alias("to"), edited.alias("now_edited"))),
        # the other letter is the larger one, so that only one of two neighbours finds the other
        F.when(~edited & (own != "") & (letter > own), F.struct((at + 1).alias("to"), F.lit(True).alias("now_edited"))),
        F.when(~edited & (own != "") & (letter == _letter(at + 1)), F.struct((at + 2).alias("to"), F.lit(True).alias("now_edited")))))
    moved = states.join(edges, "node").select("id", "letters", "next", "words", "rests", "rest", "other", F.inline(moves)).withColumn("own_rest", _rest(F.col("to")))
    goes_on = F.when(F.col("words") > 1, ~F.col("now_edited") | (F.col("rests").bitwiseAND(_bit("own_rest")) != 0))
    return (moved.where(goes_on.otherwise(F.col("now_edited") & (F.col("own_rest") == F.col("rest"))))
            .select("id", "letters", F.col("to").alias("at"), F.col("next").alias("node"), F.col("now_edited").alias("edited"), "words", "other"))


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs a, b of ids of `words` (id, word) that differ by one inserted, deleted or replaced letter, both ways round.

    Takes as many steps as two words have letters in common beyond the middle of one.
    Beginnings and rests of words are compared by 64-bit hashes.
    """
    least = words.agg(F.min(F.length("word"))).first()[0]
    if least is None:
        return words.select(F.col("id").alias("a"), F.col("id").alias("b"))
    edges = keep_table(trie(words, least // 2))
    length = F.length("letters")
    middle = F.when(F.col("back"), length - F.floor(length / 2)).otherwise(F.floor(length / 2)).cast("int")
    states = _spelled(words).select("id", "letters", middle.alias("at"), _node(middle).alias("node"), F.lit(False).alias("edited"))
    found = []
    while not found or not states.isEmpty():
        moved = keep(_step(states, edges))
        found.append(moved.where("words = 1").select(F.col("id").alias("a"), F.col("other").alias("b")))
        states = moved.where("words > 1").drop("words", "other")
    pairs = reduce(DataFrame.unionAll, found)
    return pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """id and root of `forms` (id, form_id): where one comes to by going from form to form."""
    roots = keep(forms.select("id", F.col("form_id").alias("root")))
    while True:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("further"))
        joined = keep(roots.join(further, "root", "left"))
        if joined.where("further is not null").isEmpty():
            return roots
        roots = joined.select("id", F.coalesce("further", "root").alias("root"))


def spelling_variants(counts: DataFrame, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """One row per word of `counts` (word, n) that occurs at least `min_count` times.

    n_near: words that differ from it by one letter; form: the most frequent of them (of equal
    ones the first in code-point order) if it is `ratio` times as frequent, else null; form_n:
    how often that one occurs; root: the last word that one comes to from form to form, the
    word itself if it has none.  Every word may stand in one row; null words are left out.
    Further columns are not read.
    """
    words = keep_table(counts.where((F.col("n") >= min_count) & F.col("word").isNotNull()).select(F.monotonically_increasing_id().alias("id"), "word", "n"))
    best = F.min(F.struct((-F.col("n")).alias("minus_n"), F.col("word"), F.col("b"))).alias("best")
    near = neighbours(words).join(words.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.count("*").alias("n_near"), best)
    known = keep(words.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.minus_n") >= ratio * F.col("n"), F.col("best")).alias("best")))
    roots = _roots(known.where("best is not null").select("id", F.col("best.b").alias("form_id")))
    root_words = roots.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return known.join(root_words, "id", "left").select(
        "word", F.col("best.word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", (-F.col("best.minus_n")).alias("form_n"))
