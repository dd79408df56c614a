"""Line deduplication by aligning documents that share passages.

A passage is a line with enough words, or as few neighbouring lines as have them together.
Every document is paired with the first holder of each passage it shares, so even a line that
half the corpus has gives only one pair per document.  Pairs are aligned by patience diff: the
longest rising run of passages that both have once, then the gaps between these in the same
way.  Passages that the alignment leaves over, as they come again or in another order, are looked
up in the earlier document.  Their lines are cut from the document with the larger id, and each
cut line names the line that it repeats.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from seatwise.llm.storage import keep
from seatwise.llm.texts import WHITE_SPACE, Texts, chunks

#: Words that a passage has at least.
MIN_WORDS = 8
#: Gaps within gaps are aligned so many levels deep.
LEVELS = 8
#: A passage with more than this share of all rows is common; so there are at most a thousand.
COMMON = 0.001

_LINES = "array<struct<line: int, doc_id: long, there: int>>"


def _passages(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First line and end of each passage, in order.

    words: of each line; first: first line of each text.  From every line on, and up to every
    line, the fewest lines with enough words: together they cover all that two texts share.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    line = np.arange(len(words))
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = np.searchsorted(total, total[:-1] + MIN_WORDS)
    start = np.searchsorted(total, total[1:] - MIN_WORDS, "right") - 1
    on, up = end <= first[1:][owner], start >= first[:-1][owner]
    up[up] = end[start[up]] != line[up] + 1  # not the same passage again
    starts, ends = np.concatenate([line[on], start[up]]), np.concatenate([end[on], line[up] + 1])
    order = np.lexsort((ends, starts))
    return starts[order], ends[order]


def _describe(batches):
    for batch in chunks(batches):
        texts = Texts(batch["text"])
        starts, ends, first = texts.lines()
        word = texts.runs(WHITE_SPACE)[0]
        begin, end = _passages(np.searchsorted(word, ends) - np.searchsorted(word, starts), first)
        hashes = texts.hashes(starts[begin], ends[end - 1]).view(np.int64)
        bounds = pa.array(np.searchsorted(begin, first).astype(np.int32))
        line = first[:-1][np.searchsorted(first, begin, "right") - 1]  # lines are numbered within their text
        lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (hashes, (begin - line).astype(np.int32), (end - line).astype(np.int32))]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], *lists], names=["doc_id", "key", "passages", "starts", "ends"])


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first number, in which the second one rises too."""
    piles: list[int] = []  # lowest second number that ends a run of each length
    tops: list[int] = []
    before: list[int] = []
    for n, (_, j) in enumerate(pairs):
        pile = bisect_left(piles, j)
        before.append(tops[pile - 1] if pile else -1)
        piles[pile:pile + 1], tops[pile:pile + 1] = [j], [n]
    run, at = [], tops[-1] if tops else -1
    while at >= 0:
        run.append(pairs[at])
        at = before[at]
    return run[::-1]


def _places(passages: list[int], start: int, end: int) -> dict[int, list[int]]:
    places: dict[int, list[int]] = {}
    for i in range(start, end):
        places.setdefault(passages[i], []).append(i)
    return places


def patience_diff(later: list[int], earlier: list[int]) -> list[tuple[int, int]]:
    """Places of equal passages, rising in both.

    Where none is left that both have once, copies are paired in their order.
    """
    found = []
    gaps = [(0, len(later), 0, len(earlier))]
    for _ in range(LEVELS):
        inner = []
        for i, end_i, j, end_j in gaps:
            here, there = _places(later, i, end_i), _places(earlier, j, end_j)
            both = [x for x in here if x in there]
            once = [x for x in both if len(here[x]) == len(there[x]) == 1]
            run = _rising(sorted(pair for x in once or both for pair in zip(here[x], there[x], strict=False)))
            found += run
            if len(both) > len(run):
                for next_i, next_j in [*run, (end_i, end_j)]:
                    if i < next_i and j < next_j:
                        inner.append((i, next_i, j, next_j))
                    i, j = next_i + 1, next_j + 1
        gaps = inner
    return sorted(found)


def shared_lines(later: list[int], starts: list[int], ends: list[int], earlier: list[int], earlier_starts: list[int]) -> list[tuple[int, int]]:
    """Lines of `later` in passages that `earlier` has too, each with its line there.

    starts, ends: first line and end of each passage, in order.  Passages outside the alignment
    point to their first copy.
    """
    aligned = dict(patience_diff(later, earlier))
    first = {passage: j for j, passage in reversed(list(enumerate(earlier)))}
    lines, done = [], 0
    for i, passage in enumerate(later):
        if passage in first:
            shift = earlier_starts[aligned.get(i, first[passage])] - starts[i]
            lines += [(line, line + shift) for line in range(max(done, starts[i]), ends[i])]
            done = max(done, ends[i])
    return lines


def _align(batches):
    kind = pa.list_(pa.struct([("line", pa.int32()), ("doc_id", pa.int64()), ("there", pa.int32())]))
    columns = "passages", "starts", "ends", "earlier_passages", "earlier_starts"
    for batch in batches:
        found = []
        for i, source in enumerate(batch["earlier"].to_pylist()):  # one pair at a time: texts may be long
            pairs = shared_lines(*[batch[x][i].as_py() for x in columns])
            found.append([{"line": line, "doc_id": source, "there": there} for line, there in pairs])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], pa.array(found, kind)], names=["doc_id", "key", "lines"])


@F.pandas_udf(StringType())
def _without(text: pd.Series, removed: pd.Series) -> pd.Series:
    def cut(text, removed):
        if text is None or removed is None:
            return None
        gone = set(removed)
        return "\n".join([line for i, line in enumerate(text.split("\n")) if i not in gone])
    return pd.Series([cut(a, b) for a, b in zip(text, removed, strict=True)], dtype=object)


def _key(text: str) -> Column:
    """Tells texts under one id apart."""
    return F.xxhash64(text)


def _first_holders(passages: DataFrame) -> DataFrame:
    """doc_id and key of each text with a passage of a smaller id, and `first`, that passage's first holder.

    Common passages are joined where their rows are, so that none of them lands in one task.
    """
    held = keep(passages.groupBy("passage").agg(F.min(F.struct("doc_id", "key")).alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
                .where("first.doc_id < last"))
    limit = COMMON * passages.count()
    common = F.broadcast(held.where(F.col("n") > limit).select("passage", "first"))
    rare = held.where(F.col("n") <= limit).select("passage", "first")
    both = passages.join(common, "passage").unionByName(passages.join(common, "passage", "left_anti").join(rare, "passage"))
    return both.where("doc_id > first.doc_id").select("doc_id", "key", "first").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to cut, for texts that have any: doc_id, key (xxhash64 of the text) and lines.

    lines: in order, `line` (from 0) repeats line `there` of document `doc_id`.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), _key("text").alias("key"), "text")
    described = keep(texts.mapInArrow(_describe, "doc_id long, key long, passages array<long>, starts array<int>, ends array<int>"))
    pairs = _first_holders(described.select("doc_id", "key", F.explode(F.array_distinct("passages")).alias("passage")))
    single = described.dropDuplicates(["doc_id", "key"])
    earlier = single.select(F.struct("doc_id", "key").alias("first"), F.col("passages").alias("earlier_passages"), F.col("starts").alias("earlier_starts"))
    found = (pairs.join(single, ["doc_id", "key"]).join(earlier, "first").withColumn("earlier", F.col("first.doc_id")).drop("first")
             .mapInArrow(_align, f"doc_id long, key long, lines {_LINES}"))
    lines = found.groupBy("doc_id", "key").agg(F.array_sort(F.flatten(F.collect_list("lines"))).alias("lines"))
    one_each = F.expr("filter(lines, (x, i) -> i = 0 or x.line <> lines[greatest(i - 1, 0)].line)")
    return lines.select("doc_id", "key", one_each.alias("lines")).where(F.size("lines") > 0)


def line_dedup(docs: DataFrame) -> DataFrame:
    """All rows of `docs` (doc_id, text and any others) with `text` lacking repeated lines.

    `removed_lines` has the numbers of the lines that are gone, `repeats` the document and line
    that each of them repeats; columns of these names in `docs` are replaced.  The first holder
    of a passage keeps it.  A null text stays null, and rows without an id stay as they are.
    Rows that share an id are never compared with each other.
    """
    removed = keep(repeated_lines(docs))
    rows = docs.drop("removed_lines", "repeats").select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), _key("text").alias("key"))
    joined = rows.join(removed, ["doc_id", "key"], "left")
    numbers = F.coalesce("lines.line", F.array().cast("array<int>"))
    cut = _without(F.when(F.col("lines").isNotNull(), F.col("row.text")), F.col("lines.line"))
    text = F.when(F.col("lines").isNotNull(), F.col("cut")).otherwise(F.col("row.text"))
    return (joined.withColumn("cut", cut)
            .select(F.col("row").withField("text", text).alias("row"), numbers.alias("removed_lines"),
                    F.coalesce("lines", F.array().cast(_LINES)).alias("repeats"))
            .select("row.*", "removed_lines", "repeats"))


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Cut repeated lines from all documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return line_dedup(docs).select("doc_id", F.size("removed_lines").cast("long").alias("n_removed"), "removed_lines", "text")
