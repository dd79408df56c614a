"""Ranked lexical search without an index: the documents that match each item's words best.

Words are runs of ASCII digits, letters and all characters beyond ASCII, with A-Z
lower-cased.  All words of all items go into one Aho-Corasick automaton, each with a space
on both sides so that it matches whole words only.  One scan of the texts counts the
documents that hold each word; a second one scores every document for every item that its
words belong to, and each task hands on only its best documents for an item.

A word scores its weight (the rarer, the higher) times its share in the document, damped by
repetition and by the document's length (BM25 in whole numbers).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.llm.decontamination import words
from seatwise.llm.texts import chunks

TOP = 20
#: Pairs of item and word that are searched for together; more items take further scans.
MAX_PAIRS = 1_000_000
#: Pairs of document and item word that are scored at once.
_SCORED = 1 << 22


class Items:
    """Items to search for, and the automaton over their words, which each process builds once."""

    def __init__(self, items: dict[str | None, Counter[bytes]]):
        self.ids = list(items)
        self.words = sorted({word for own in items.values() for word in own})
        number = {word: i for i, word in enumerate(self.words)}
        pairs = sorted((number[word], item, n) for item, own in enumerate(items.values()) for word, n in own.items())
        of, self.items, self.repeats = np.array(pairs, np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(of, np.arange(len(self.words) + 1))
        self.machine = None

    def __getstate__(self):
        return self.__dict__ | {"machine": None}

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of words of each text; then text, word and count of the item words in them."""
        if self.machine is None:
            self.machine = ahocorasick.Automaton()
            for i, word in enumerate(self.words):
                self.machine.add_word(f" {word.decode('latin-1')} ", i)
            self.machine.make_automaton()
        lengths, hits, ends = [], [], [0]
        for text in texts:
            own = words(text.as_py())
            lengths.append(len(own))
            hits.extend(word for _, word in self.machine.iter(f" {b' '.join(own).decode('latin-1')} "))
            ends.append(len(hits))
        owner = np.repeat(np.arange(len(lengths)), np.diff(ends))
        keys, times = np.unique(owner * len(self.words) + np.array(hits, np.int64), return_counts=True)
        return np.array(lengths, np.int64), keys // len(self.words), keys % len(self.words), times


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """The items (item_id, text) in blocks of bounded size; texts with the same id are one item."""
    block: dict[str | None, Counter[bytes]] = {}
    pairs = 0
    for item, texts in items.groupBy(F.col("item_id").cast("string")).agg(F.collect_set("text")).toLocalIterator():
        own = Counter(word for text in texts for word in words(text))
        if own:
            if block and pairs + len(own) > MAX_PAIRS:
                yield Items(block)
                block, pairs = {}, 0
            block[item] = own
            pairs += len(own)
    if block:
        yield Items(block)


_TEXTS, _WORDS = -1, -2


def _count(shared):
    """Rows of texts that hold each item word; also all texts with words, and all words."""
    def count(batches):
        items = shared.value
        held, n_texts, n_words = np.zeros(len(items.words), np.int64), 0, 0
        for batch in chunks(batches):
            lengths, _, word, _ = items.found(batch["text"])
            held += np.bincount(word, minlength=len(held))
            n_texts += int((lengths > 0).sum())
            n_words += int(lengths.sum())
        word = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([_TEXTS, _WORDS, *word.tolist()], pa.int64()),
                                          pa.array([n_texts, n_words, *held[word].tolist()], pa.int64())], names=["word", "n"])
    return count


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The `top` highest scores of each item, equal ones by document, and their ranks from 0."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    rank = np.arange(len(item)) - np.searchsorted(item, item)
    return item[rank < top], doc[rank < top], score[rank < top], rank[rank < top]


def _rank(shared, weights: np.ndarray, n_texts: int, n_words: int, top: int):
    """Each task's best documents for each item."""
    def rank(batches):
        items = shared.value
        sizes = np.diff(items.first)
        step = max(1, _SCORED // len(items.items))
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(items.ids), np.int64)  # what a document must score to be among the best so far
        for batch in chunks(batches):
            lengths, text, word, times = items.found(batch["text"])
            docs = batch["doc_id"].to_numpy()
            damped = np.array([12 * (75 + 25 * n * n_texts // n_words) if n else 0 for n in lengths.tolist()], np.int64)
            points = weights[word] * (1_000_000_000 * times // (1000 * times + damped[text]))
            for at in range(0, len(docs), step):
                a, b = np.searchsorted(text, [at, at + step])
                many = sizes[word[a:b]]
                pair = np.repeat(items.first[word[a:b]] - np.cumsum(many) + many, many) + np.arange(many.sum())
                scores = np.zeros(min(step, len(docs) - at) * len(items.ids), np.int64)
                np.add.at(scores, np.repeat(text[a:b] - at, many) * len(items.ids) + items.items[pair], np.repeat(points[a:b], many) * items.repeats[pair])
                row, item = np.nonzero(scores.reshape(-1, len(items.ids)) >= least)
                new = item, docs[at + row], scores[row * len(items.ids) + item]
                *best, place = _best(*[np.concatenate(x) for x in zip(best, new, strict=True)], top)
                full = place == top - 1
                least[best[0][full]] = best[2][full]
        yield pa.RecordBatch.from_arrays([pa.array([items.ids[i] for i in best[0]], pa.string()), pa.array(best[1]), pa.array(best[2])],
                                         names=["item_id", "doc_id", "score"])
    return rank


def _search(docs: DataFrame, items: Items, top: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    counts = dict(docs.select("text").mapInArrow(_count(shared), "word long, n long").groupBy("word").agg(F.sum("n")).collect())
    n_texts, n_words = counts.get(_TEXTS, 0), counts.get(_WORDS, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(items.words))], np.int64)
    return docs.where("doc_id is not null").mapInArrow(_rank(shared, weights, n_texts, n_words, top), "item_id string, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank (from 1), doc_id and score: for each item its `top` best rows of `docs`.

    docs: doc_id, text; items: item_id, text.  Only scores above 0 count, equal ones rank by
    doc_id.  Null, empty and wordless texts match nothing.  Texts with one item id are one item
    (equal ones once), null being an id like any other.  A document without an id counts for
    the weights but is not ranked; repeated rows of documents rank one by one.  Further columns
    are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = [_search(docs, block, top) for block in item_blocks(items)]
    best = reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], "item_id string, doc_id long, score long")
    order = [F.col("score").desc(), F.col("doc_id")]
    # every task hands on some rows for an item: a part of them each, then the best of the parts
    part = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= top)
    return best.select(F.col("item_id").cast(items.schema["item_id"].dataType), "rank", "doc_id", "score")


def search_job(spark: SparkSession, root: str) -> DataFrame:
    """Rank all documents for each benchmark item."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
