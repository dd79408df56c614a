"""Spelling variants against a comparison of all pairs of words, on made-up words."""

import random
import re
from collections import Counter

from seatwise.llm import spelling


def edits(word, letters):
    """All texts that differ from a word by one letter."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + x + b for a, b in cuts for x in letters} | {a + x + b[1:] for a, b in cuts if b for x in letters}
    return out - {word}


def grouped(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters = sorted({x for w in words for x in w})
    near = {w: edits(w, letters) & words.keys() for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return out


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abéñ") for _ in range(rng.randrange(4, 9))) for _ in range(700)] + ["aaaaaa", "aaaaa", "aaaaaaa", "÷bb×b"]
    texts = [" ".join(w.upper() if "é" not in w and "ñ" not in w else w for w in rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=60)) for _ in range(120)]
    texts += [None, "", "12 !", "x" * 30_000, *["aba-baé_bb'" * 500] * 2, *["y" * 20 + " " + "y" * 21 + " " + "xy" * 4000] * 3]
    frame = spark.createDataFrame([(i, t, "w", "i") for i, t in enumerate(texts)], "doc_id long, text string, word string, id string")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    assert {tuple(x) for x in spelling.spelling_variants(spelling.word_counts(frame)).collect()} == grouped(counts)


def test_forms_lead_to_a_root(spark):
    counts = spark.createDataFrame([("lantern", 40), ("lantrn", 20), ("lantr", 10), ("lant", 5), (None, 9), ("rare", 1)], "word string, n long")
    got = {x.word: (x.form, x.root, x.n_near, x.form_n) for x in spelling.spelling_variants(counts).collect()}
    assert got == {"lantern": (None, "lantern", 1, None), "lantrn": ("lantern", "lantern", 2, 40),
                   "lantr": ("lantrn", "lantern", 2, 20), "lant": ("lantr", "lantern", 1, 10)}
    assert spelling.spelling_variants(counts.where("false")).count() == 0
