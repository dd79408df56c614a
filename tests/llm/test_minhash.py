"""MinHash near-duplicates against a comparison of all pairs of shingle sets, on made-up texts."""

import random
import re

import numpy as np
import pytest

from seatwise.llm import minhash


def shingles(text):
    words = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
    return {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()


def grouped(docs):
    sets = [(i, shingles(text)) for i, text in docs]
    least = {i: i for i, _ in sets}
    links = [(a, b) for a, x in sets for b, y in sets if a < b and x and 100 * len(x & y) >= 80 * len(x | y)]
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            return {(i, len(own), least[i], least[i] == i) for i, own in sets}


@pytest.fixture(scope="module")
def corpus():
    """Documents, and copies of some in which more and more words differ."""
    rng = random.Random(11)
    word = lambda: rng.choice(("amber", "Brook", "cedar", "éclair")) + str(rng.randrange(500))
    texts = [" ".join(word() for _ in range(rng.randrange(3, 90))) for _ in range(60)]
    for text in [texts[1], texts[2], texts[3]] * 25:
        own = text.split()
        for at in rng.sample(range(len(own)), min(len(own), rng.randrange(4))):
            own[at] = word()
        texts.append("\t".join(own))
    return [*enumerate(texts), (200, None), (201, ""), (202, " \n"), (203, "one two"), (204, "One  two"), (205, texts[4]), (206, "la " * 40_000)]


@pytest.mark.parametrize("block", [minhash.BLOCK, 5])
def test_equals_comparing_all_pairs(spark, corpus, monkeypatch, block):
    """Also when groups are too large to be compared in one go."""
    monkeypatch.setattr(minhash, "BLOCK", block)
    frame = spark.createDataFrame([(i, t, 1) for i, t in corpus], "doc_id long, text string, block int").repartition(4)
    assert {tuple(x) for x in minhash.near_duplicates(frame).collect()} == grouped(corpus)


def test_odd_rows(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (7, "x y z"), (9, "X y z")]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((x.doc_id or 0, x.component_id, x.kept) for x in got.collect()) == [(0, None, False), (7, 7, True), (7, 7, True), (7, 7, True), (9, 7, False)]
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_few_similar_pairs_are_given_up():
    """Pairs at the limit pass every step; far less similar ones do not."""
    rng = np.random.default_rng(2)
    least = minhash.least_equal(80)
    same = rng.random((200_000, len(least), minhash.STEP)) < 0.8
    assert (same.sum(axis=2).cumsum(axis=1) < least).any(axis=1).mean() < 1e-4
    assert (rng.random((10_000, 128)) < 0.4).sum(axis=1).max() < least[-1]
