"""Ranked lexical search against a plain scoring of every pair, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from seatwise.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top=20):
    """Score every document for every item."""
    texts = [(i, words(text)) for i, text in docs]
    n_texts, n_words = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    held = Counter(w for _, t in texts for w in set(t))
    out = set()
    for item, text in items:
        scores = []
        for doc, own in texts:
            tf, score = Counter(own), 0
            for w in words(text):
                if tf[w]:
                    weight = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * held[w] + 1)))
                    score += weight * (1000000000 * tf[w] // (1000 * tf[w] + 12 * (75 + 25 * len(own) * n_texts // n_words)))
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top])}
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    vocabulary = [a + b for a in ("ab", "Über", "cé", "x1", "q") for b in ("", "a", "ba", "7", "ñ", "zz")]
    some = lambda n: rng.choice([" ", ", ", "-", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    docs = [(i, some(rng.randrange(1, 60))) for i in range(150)]
    docs += [(150, None), (151, ""), (152, "?! \t"), (153, docs[5][1]), (154, docs[5][1]), (155, "aba " * 30000), (156, "aba aba")]
    return docs, [(1, some(5)), (2, "aba aba Aba x17"), (3, None), (4, "..."), (5, some(40)), (6, "nowhere"), (7, docs[5][1])]


@pytest.mark.parametrize("pairs", [lexical_search.MAX_PAIRS, 3])
def test_equals_scoring_every_pair(spark, corpus, monkeypatch, pairs):
    """Also when every item takes a scan of its own."""
    monkeypatch.setattr(lexical_search, "MAX_PAIRS", pairs)
    docs, items = corpus
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    got = lexical_search.search(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(x) for x in got.collect()} == ranked(docs, items)


def test_odd_rows(spark, corpus):
    docs, items = corpus
    some = spark.createDataFrame(docs[:20] + docs[:1] + [(None, docs[1][1])], "doc_id long, text string")
    twice = spark.createDataFrame([("a", docs[0][1])] * 2 + [(None, docs[1][1])], "item_id string, text string")
    got = lexical_search.search(some, twice, top=2).orderBy("item_id", "rank").collect()
    assert [(x.item_id, x.rank) for x in got] == [(None, 1), (None, 2), ("a", 1), ("a", 2)]
    assert [x.doc_id for x in got][0] == 1 and [x.doc_id for x in got][2:] == [0, 0]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lexical_search.search(none, twice).count() == 0
    assert lexical_search.search(some, twice.where("false")).count() == 0
