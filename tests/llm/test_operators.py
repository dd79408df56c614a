"""Corpus operators against plain versions of themselves, on small made-up texts with odd rows."""

import gzip
import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from seatwise.llm import (
    decontamination, licenses, line_dedup, ngram_join, packing, quality, sharding, toxicity, warc,
)

SCHEMA = "doc_id long, text string, size string, bucket string"  # the last two clash with names used inside


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(("amber", "brook", "cedar", "dune", "ember", "fjord", "grove", "heath", "islet", "knoll", "éclair", "Über")) + str(rng.randrange(40))
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(5, 120)) for _ in range(30)]
    shared = prose(rng, 40)
    texts += [texts[3], texts[3], texts[4] + " tail", f"{texts[5]}\n{shared}\n{texts[6]}", f"{shared}\n{texts[7]}", None, "", " \n\t", "one two", "word " * 3000]
    return [(i, text, "x", None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def white_words(text):
    return [x for x in re.split(r"[\x20\x09-\x0D]+", text or "") if x]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_links_match_all_pairs(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        words = white_words(lower(text))
        sets[i] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in ngram_join.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}
    assert ngram_join.similar_documents(empty).count() == 0


def test_crowds_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 3)
    rng = random.Random(1)
    base = prose(rng, 60).split()
    texts = []
    for _ in range(30):
        own = list(base)
        for at in rng.sample(range(60), rng.randrange(4)):
            own[at] = prose(rng, 1)
        texts.append(" ".join(own))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(lower(x).split()[j:j + 4]) for j in range(57)} for x in texts]
    component = list(range(30))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 85 * len(x | y):
                    component[a] = min(component[a], component[b])
    assert [x.component_id for x in ngram_join.similar_documents(frame).orderBy("doc_id").collect()] == component


def test_quality_counts(spark, docs, rows, empty):
    trusted = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    got = {x.doc_id: x for x in quality.quality_scores(docs, trusted).collect()}
    for i, text, *_ in rows:
        words = white_words(text)
        windows = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k for j, w in enumerate(windows) if often[w] > 1 for k in range(j, j + 8)}
        lines = Counter(x for x in (text or "").split("\n") if white_words(x))
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert got[i].n_dup_lines == sum(lines.values()) - len(lines)
        assert got[i].base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert quality.quality_scores(empty, trusted).count() == 0


def test_decontamination_finds_every_window(spark, docs, rows, empty):
    items = [("a", rows[2][1]), ("b", "One, two!"), ("c", None), (None, "amber"), ("d", " ".join((rows[9][1] or "").split()[3:14]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = {}
    for i, text, *_ in rows:
        words, hit, found = pattern.findall(lower(text)), set(), set()
        for item, own in items:
            own = pattern.findall(lower(own))
            for window in {tuple(own[j:j + 10]) for j in range(max(1, len(own) - 9))} if own and item else ():
                for j in range(len(words) - len(window) + 1):
                    if tuple(words[j:j + len(window)]) == window:
                        hit.update(range(j, j + len(window)))
                        found.add(item)
        want[i] = len(words), len(hit), sorted(found)
    more = spark.range(50).selectExpr("concat('more', id) item_id", "concat_ws(' ', transform(sequence(0, 800), i -> concat('w', i * 97 + id))) text")
    for given in (benchmark, benchmark.union(more)):  # the second has over 30,000 windows
        found = decontamination.find_contamination(docs, given).collect()
        assert {x.doc_id: (x.n_words, x.n_hit, x.item_ids) for x in found} == want
    assert len(decontamination.patterns(more).windows) > 30_000
    texts = {i: text for i, text, *_ in rows}
    passages = {x.doc_id: sum(len(pattern.findall(lower(texts[x.doc_id][a:b]))) for a, b in x.spans) for x in found}
    assert passages == {i: n_hit for i, (_, n_hit, _) in want.items()}
    assert {x.doc_id for x in decontamination.clean_documents(docs, benchmark).collect()} == {i for i, (_, n_hit, _) in want.items() if not n_hit}
    assert decontamination.find_contamination(empty, benchmark).count() == 0


def test_packing_keeps_every_token(docs, rows, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack(docs, folder).orderBy("doc_id", "piece").collect()
    sequences = {}
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = [x for x in pieces if x.doc_id == i]
        assert sum(x.length for x in own) == len(ids) and all(x.length == 2048 for x in own[1:])
        for x in own:
            part = b"".join(t.to_bytes(4, "little") for t in ids[x.start:x.start + x.length])
            assert x.ids_crc32 == zlib.crc32(part)
            sequences.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack(empty, folder).count() == 0


def test_added_tokens_are_encoded_like_the_tokenizer_does():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b", "x<|endoftext|>y z", "<|endoftext|>", "a b", "a <|endoftext| > b"]
    want = [b"".join(t.to_bytes(4, "little") for t in tokenizer.encode(x, add_special_tokens=False).ids) for x in texts]
    assert len(want[0]) == 4 * 4 and packing.Encoder(folder).encode(texts) == want


def test_shards_are_even_and_keep_copies_together(docs, rows, empty):
    got = sharding.balanced_shards(docs, 4).collect()
    shard = {x.doc_id: x.shard for x in got}
    assert len(got) == len(rows) and shard[3] == shard[30] == shard[31]
    for number in range(4):
        assert sorted(x.slot for x in got if x.shard == number) == list(range(sum(x.shard == number for x in got)))
    assert sharding.balanced_shards(empty).count() == 0


def test_lines_of_the_later_document_go(spark, empty):
    line = "these are more than eight words on one shared line"
    texts = [(1, f"first\n{line}\nend"), (2, f"{line}\nown words"), (3, None), (None, line), (4, "first")]
    got = {x.doc_id: x.text for x in line_dedup.line_dedup(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {1: texts[0][1], 2: "own words", 3: None, None: line, 4: "first"}
    assert line_dedup.line_dedup(empty).count() == 0


def check_lines(spark, texts):
    """Lines go if they lie in neighbouring lines of eight words or more that an earlier text has."""
    seen, want = set(), {}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        spans = [(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1) if len(white_words("\n".join(lines[a:b]))) >= 8]
        want[i] = sorted({x for a, b in spans if tuple(lines[a:b]) in seen for x in range(a, b)})
        seen |= {tuple(lines[a:b]) for a, b in spans}
    got = {x.doc_id: x.removed_lines for x in line_dedup.line_dedup(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == want and any(want.values())


def test_repeated_and_reordered_lines_go(spark):
    rng = random.Random(3)
    lines = [prose(rng, 9) for _ in range(12)]
    check_lines(spark, ["\n".join(rng.choices(lines, k=rng.randrange(1, 9)) + [prose(rng, 10)]) for _ in range(12)])


def test_passages_of_short_lines_go(spark):
    rng = random.Random(4)
    lines = ["", *[prose(rng, n) for n in (1, 1, 2, 3, 3, 4, 5, 7, 9)]]
    check_lines(spark, ["\n".join(rng.choices(lines, k=rng.randrange(1, 14))) for _ in range(40)])


def test_texts_under_one_id_are_cut_apart(spark):
    line, other = prose(random.Random(6), 9), prose(random.Random(7), 9)
    texts = [(1, line, "x"), (1, other, "y"), (2, f"{other}\nown", "z"), (3, f"{line}\n{other}", None), (3, f"own\n{line}", None)]
    got = line_dedup.line_dedup(spark.createDataFrame(texts, "doc_id long, text string, _id string")).collect()
    assert sorted((x.doc_id, x.text, x._id) for x in got if x.doc_id < 3) == sorted([(1, line, "x"), (1, other, "y"), (2, "own", "z")])
    assert sorted((x.text, [tuple(y) for y in x.repeats]) for x in got if x.doc_id == 3) == [("", [(0, 1, 0), (1, 1, 0)]), ("own", [(1, 1, 0)])]


def test_many_lines_in_another_order_take_linear_time():
    start = time.monotonic()
    n = 100_000
    one, two = list(range(n)), list(range(1, n + 1))
    shared = line_dedup.shared_lines(one[::-1], one, two, one, one)
    assert shared == [(i, n - 1 - i) for i in one]
    blank = line_dedup.shared_lines(one, one, [n] * n, one, one)  # every line begins a passage that ends with the last one
    assert blank == [(i, i) for i in one]
    rng = random.Random(8)
    some = [rng.randrange(300) for _ in one]
    assert len(line_dedup.shared_lines(some, one, two, some[::-1], one)) == n
    assert time.monotonic() - start < 30


def test_licenses(spark, empty):
    texts = [(1, "Released under the MIT License. All rights reserved"), (2, "CC-BY cc by"), (3, None), (4, "GNU Lesser General Public License"),
             (5, "SPDX-License-Identifier: Apache-2.0")]
    got = {x.doc_id: x for x in licenses.license_scan(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert (got[1].base_labels, got[1].rule_labels, got[1].first_word) == (["reserved"], ["mit"], 5)
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].last_word) == (4, 2, 0, 2)
    assert (got[3].n_words, got[3].n_base, got[3].first_word, got[3].score) == (0, 0, None, 0)
    assert got[4].rule_labels == ["lgpl"] and got[4].base_labels == ["gpl"]
    assert got[5].rule_labels == ["apache-2.0"] and got[5].score == 1
    assert licenses.license_scan(empty).count() == 0


def ways(parsed):
    """A text for each way through a parsed regular expression."""
    out = [""]
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            more = [chr(value)]
        elif name == "IN":
            more = [chr(value[0][1] if str(value[0][0]) == "LITERAL" else value[0][1][0])]
        elif name == "BRANCH":
            more = [x for branch in value[1] for x in ways(branch)]
        elif name == "SUBPATTERN":
            more = ways(value[3])
        elif name == "ASSERT_NOT":
            more = [""]
        else:
            assert name == "MAX_REPEAT" and value[0] == 0
            more = ["", *ways(value[2])]
        out = [a + b for a in out for b in more]
    return out


def test_every_license_name_is_found(spark):
    names = [line.split(": ", 2) for line in licenses.NAMES.strip().splitlines()]
    texts = [(label, f"{name} license") for label, _, pattern in names for name in ways(re._parser.parse(pattern))]
    frame = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    got = {x.doc_id: x.rule_labels for x in licenses.license_scan(frame).collect()}
    every = {text: {a for a, b in texts if b == text} for _, text in texts}  # a few names stand for two versions
    assert [(x, got[i]) for i, x in enumerate(texts) if not every[x[1]] & set(got[i])] == []


def test_short_creative_commons_names(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "CC-BY-NC-SA 4.0", "SPDX-License-Identifier: CC-BY-ND-4.0", "Licensed under Creative Commons BY 4.0",
             "Attribution Non-Commercial License", "WTFPL license", "Library General Public License", "Zero Clause BSD License"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(x.rule_labels, round(3 * x.score)) for x in licenses.license_scan(frame).orderBy("doc_id").collect()]
    assert got == [(["cc-by-nc"], 2), (["cc-by-nc-sa"], 1), (["cc-by-nd"], 3), (["cc-by"], 2), (["cc-by-nc"], 1), (["wtfpl"], 1), (["lgpl"], 1), (["0bsd"], 1)]


def test_versions_identifiers_and_expressions(spark):
    want = {
        "SPDX-License-Identifier: MPL-2.0": ["mpl-2.0"], "SPDX-License-Identifier: EPL-2.0": ["epl-2.0"], "SPDX-License-Identifier: CDDL-1.0": ["cddl-1.0"],
        "SPDX-License-Identifier: OFL-1.1": ["ofl-1.1"], "SPDX-License-Identifier: BSL-1.0": ["bsl-1.0"], "Licensed under the MPL 2.0": ["mpl-2.0"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["apache-2.0", "mit"],
        "SPDX-License-Identifier: (MIT AND BSD-3-Clause) OR GPL-2.0-only": ["bsd-3-clause", "gpl-2.0", "mit"],
        "Apache License, Version 1.1": ["apache-1.1"], "Licensed under the Apache License, Version 1.1": ["apache-1.1"],
        "Licensed under the Apache License, Version 2.0 (the License)": ["apache-2.0"], "Apache License, Version 2.0": ["apache-2.0"],
        "Mozilla Public License Version 1.1": ["mpl-1.1"], "Mozilla Public License, v. 2.0": ["mpl-2.0"], "Eclipse Public License v1.0": ["epl-1.0"],
        "GNU General Public License version 3": ["gpl-3.0"], "under the terms of the GNU General Public License version 2": ["gpl-2.0"],
        "GNU Lesser General Public License version 2.1": ["lgpl-2.1"], "GNU General Public License": ["gpl"],
        "The MIT License and fair warning": ["mit"],
    }
    frame = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    got = [x.rule_labels for x in licenses.license_scan(frame).orderBy("doc_id").collect()]
    assert dict(zip(want, got, strict=True)) == want


def test_toxicity_of_held_out_documents(spark, empty):
    rng = random.Random(2)
    texts = [(i, prose(rng, 40) + (" zorgle" + rng.choice("abc") if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]  # an invented insult
    frame = spark.createDataFrame([*[x[:2] for x in texts], (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(x[0], x[2]) for x in texts], "doc_id long, toxic int")
    got = {x.doc_id: x for x in toxicity.toxicity(frame, labels).collect()}
    held = [x for x in texts if got[x[0]].held_out]
    assert len(held) > 40 and all(got[i].predicted == toxic for i, _, toxic in held)
    assert got[1000].score == got[1001].score < 0.5
    assert toxicity.toxicity(empty, labels).count() == 0


def test_label_model_finds_accuracies_from_agreement(spark):
    """Votes drawn from known rates: six good voters, one that repeats the first, one that fires by chance."""
    rng = random.Random(9)
    votes = []
    for i in range(6000):
        toxic = i % 5 == 0
        fires = [voter for voter in range(6) if rng.random() < (0.5 if toxic else 0.02)]
        fires += [6] * (0 in fires) + [7] * (rng.random() < 0.1)
        votes.append((fires, 1))
    start = np.array([(0.1, 0.02)] * 8)  # all voters look alike at first
    model = toxicity._label_model(spark.createDataFrame(votes, "votes array<int>, n long"), start, 0.2)
    ratio = model.rates[:, 0] / model.rates[:, 1]
    assert ratio[1:6].min() > 8 and ratio[7] < 2.5  # 25 and 1 in truth, 5 at first
    assert model.shared[0, 6] > 0.95 and model.shared[1, 2] < 0.3
    one = np.zeros((2, 9))
    one[0, 0] = one[1, [0, 6]] = 1
    single, double = model.posterior(one)
    assert abs(single - double) < 0.1  # a repeated voter adds next to nothing


def test_warc_records_refer_to_their_source(spark):
    page = '<title>T &amp; t</title><script>"</p>"</script><p>One<b> two</b></p><a href="/x">x</a>'
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + page.encode()
    frame = spark.createDataFrame([("<urn:uuid:1>", "http://a.example/b", "2026-01-01T00:00:00Z", block), (None, None, None, None)],
                                  "record_id string, target_uri string, date string, block binary")
    got = warc.derivatives(frame).collect()
    assert len(got) == 4
    text = next(x for x in got if x.warc_type == "conversion" and x.refers_to)
    about = next(x for x in got if x.warc_type == "metadata" and x.refers_to)
    assert text.block == "T & t\nOne two\nx" and text.source_payload_digest == warc.digest(page.encode()) == about.source_payload_digest
    assert "outlink: http://a.example/x\r\n" in about.block and about.block_digest == warc.digest(about.block.encode())


def test_encoded_pages_are_readable(spark):
    page = b"<p>One</p>" + b"<p>two three</p>" * 9000
    chunked = b"".join(b"%x;x=y\r\n%s\r\n" % (len(part), part) for part in (page[:7], page[7:])) + b"0\r\n\r\n"
    bare = zlib.compressobj(wbits=-15)
    blocks = {"Content-Encoding: gzip": gzip.compress(page[:10]) + gzip.compress(page[10:]), "Content-Encoding: deflate": zlib.compress(page),
              "content-encoding: Deflate": bare.compress(page) + bare.flush(), "Transfer-Encoding: chunked": chunked, "Transfer-encoding: chunked": page,
              "Content-Encoding: GZIP": page}
    rows = [(str(i), f"HTTP/1.1 200 OK\r\n{header}\r\n\r\n".encode() + data, "sha1:given" if i else None) for i, (header, data) in enumerate(blocks.items())]
    frame = spark.createDataFrame(rows, "record_id string, block binary, payload_digest string").selectExpr("*", "null as target_uri", "null as date")
    got = warc.derivatives(frame).where("warc_type = 'conversion'").collect()
    assert len(got) == 6 and {x.block for x in got} == {"\n".join(["One", *["two three"] * 9000])}
    assert {x.source_payload_digest for x in got} == {"sha1:given", warc.digest(blocks["Content-Encoding: gzip"])}


def test_pages_of_unclosed_tags_take_linear_time():
    start = time.monotonic()
    for piece in ("<a ", '<a "', "<a href='", "<title>", "<base ", "<!-", "<script", "</script", "<p =", "<a href"):
        page = piece * (1_000_000 // len(piece))
        warc.plain_text(page)
        warc.links(page, "http://a.example/")
        warc._TITLE.search(page)
    assert time.monotonic() - start < 60
    assert warc.plain_text("a < b <b title='>' x=\">\">c</b> d") == "a < b c d"
    assert warc.links("<a data-href=/no class=x href = '/a&amp;b'>x</a><a name=n>", "http://a.example/") == ["http://a.example/a&b"]


def test_pipeline_keeps_one_row_of_each_text(spark):
    rng = random.Random(6)
    a, b, c, d, line = [prose(rng, 40) for _ in range(5)]
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (None, d), (None, d), (None, a), (4, f"{line}\n{prose(rng, 30)}"), (4, f"{prose(rng, 30)}\n{line}")]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars long")
    similar = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert Counter((x.doc_id, x.text) for x in similar) == Counter([(1, a), (2, b), (3, c), (None, d), *rows[-2:]])
    cut = corpus_pipeline.cut_repeated_lines(spark, docs, "").collect()
    assert Counter(line for x in cut for line in x.text.split("\n")) == Counter({line for _, text in rows for line in text.split("\n")})
    assert all(x.n_chars == len(x.text) for x in cut)


def test_pipeline_drops_copies_with_scattered_changes(spark):
    words = [f"w{i}" for i in range(1000)]
    copy = [f"x{i}" if i % 45 == 20 and i < 950 else word for i, word in enumerate(words)]
    assert sum(a != b for a, b in zip(words, copy, strict=True)) == 21
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy))], "doc_id long, text string")
    assert [x.doc_id for x in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()] == [1]
