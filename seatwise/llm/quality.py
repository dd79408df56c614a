"""Quality rules: which documents read like the trusted part of the corpus?

Every text is cut into overlapping runs of four bytes, hashed into a fixed number of
buckets.  Two multinomials are counted over the buckets: one over the documents marked as
good, the target, and one over the whole corpus.  A document's score is the mean over its
runs of log(target share / corpus share).  Ordinary prose scores near zero in any language
that the target knows; symbol soup, tables of words and shouting score far below.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.texts import WHITE_SPACE, Texts, chunks, mix, window_starts, windows

BUCKETS = 1 << 16
#: Documents whose mean log ratio is lower are rejected.
THRESHOLD = -0.25
#: The target is counted over at most so many documents marked as good.
TRUSTED_LIMIT = 200_000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1
_RUN = 4


def _buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the run that starts at each byte but the last three."""
    wide = data.astype(np.uint32)
    code = wide[:-3] | (wide[1:-2] << np.uint32(8)) | (wide[2:-1] << np.uint32(16)) | (wide[3:] << np.uint32(24))
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (code ^ (code >> np.uint32(12))) % np.uint32(BUCKETS)


def _run_bounds(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text the first of its runs and the end of them."""
    return bounds[:-1], np.maximum(bounds[1:] - (_RUN - 1), bounds[:-1])


def _count(batches):
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in chunks(batches):
        texts = Texts(batch["text"])
        if len(texts.data) < _RUN:
            continue
        bucket = _buckets(texts.data)
        firsts, ends = _run_bounds(texts.bounds)
        steps = np.zeros(len(texts.data) + 1, np.int64)
        np.add.at(steps, firsts, 1)
        np.add.at(steps, ends, -1)
        inside = np.cumsum(steps)[:len(bucket)] > 0
        counts[0] += np.bincount(bucket[inside], minlength=BUCKETS)
        for i in np.flatnonzero(batch["trusted"].to_numpy(zero_copy_only=False)):
            counts[1] += np.bincount(bucket[firsts[i]:ends[i]], minlength=BUCKETS) if ends[i] > firsts[i] else 0
    there = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (there, counts[0][there], counts[1][there])], names=["bucket", "n_corpus", "n_target"])


def fit(docs: DataFrame, trusted: DataFrame) -> np.ndarray | None:
    """log(target share / corpus share) of each bucket, counted over all documents.

    trusted: ids of documents marked as good.  Of more than TRUSTED_LIMIT, those with the
    smallest id hashes stand for all.  Both shares are smoothed with the corpus.  None if
    no trusted document has text: there is then nothing to compare with.
    """
    ids = (trusted.select(F.col("doc_id").alias("_id")).where("_id is not null").distinct()
           .orderBy(F.xxhash64("_id"), "_id").limit(TRUSTED_LIMIT))
    marked = (docs.select("doc_id", "text")
              .join(F.broadcast(ids), F.col("doc_id") == F.col("_id"), "left")
              .select("text", F.col("_id").isNotNull().alias("trusted")))
    rows = (marked.mapInArrow(_count, "bucket long, n_corpus long, n_target long")
            .groupBy("bucket").agg(F.sum("n_corpus"), F.sum("n_target")).collect())
    counts = np.zeros((2, BUCKETS))
    for bucket, corpus, target in rows:
        counts[:, bucket] = corpus, target
    if not counts[1].sum():
        return None
    corpus = (counts[0] + 1) / (counts[0].sum() + BUCKETS)
    target = (counts[1] + 100 * corpus) / (counts[1].sum() + 100)
    return np.log(target / corpus)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more?"""
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(keys, again) if len(again) else np.zeros(len(keys), bool)


def features(texts: Texts) -> dict[str, np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words in repeated passages."""
    starts, ends, first = texts.runs(WHITE_SPACE)
    n_words = np.diff(first)

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[texts.bounds[1:]] - sums[texts.bounds[:-1]]

    characters = (texts.data & 0xC0) != 0x80
    salt = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))

    line_starts, line_ends, first_line = texts.lines()
    owner = np.repeat(np.arange(len(texts)), np.diff(first_line))
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    owner = owner[worded]
    keys = texts.hashes(line_starts[worded], line_ends[worded]) ^ salt[owner]
    order = np.argsort(keys, kind="stable")
    again = keys[order][1:] == keys[order][:-1]

    at, text = window_starts(first, 8)
    twice = at[_repeated(windows(texts.hashes(starts, ends), 8)[at] ^ salt[text])] if len(at) else at
    steps = np.zeros(len(starts) + 1, np.int64)
    np.add.at(steps, twice, 1)
    np.add.at(steps, twice + 8, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(steps)[:-1] > 0)])
    return {
        "n_words": n_words,
        "word_chars": total(characters & ~WHITE_SPACE[texts.data]),
        "n_symbols": total(_SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(owner[order][1:][again], minlength=len(texts)),
        "n_repeat_words": covered[first[1:]] - covered[first[:-1]],
    }


def _judged(model: np.ndarray | None, column: pa.Array) -> dict[str, np.ndarray]:
    texts = Texts(column)
    found = features(texts)
    failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
    score = np.zeros(len(texts))
    if model is not None and len(texts.data) >= _RUN:
        firsts, ends = _run_bounds(texts.bounds)
        sums = np.concatenate([[0], np.cumsum(model[_buckets(texts.data)])])
        full = ends > firsts
        score[full] = (sums[ends[full]] - sums[firsts[full]]) / (ends - firsts)[full]
    return found | {"base_failed": failed, "kept": ~failed & (score >= THRESHOLD), "log_ratio": score}


def _judge(model: np.ndarray | None):
    def judge(batches):
        for batch in chunks(batches):
            found = _judged(model, batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, found.values())], names=["doc_id", *found])
    return judge


def _choose(model: np.ndarray | None):
    def choose(batches):
        for batch in chunks(batches):
            yield batch.filter(pa.array(_judged(model, batch["text"])["kept"]))
    return choose


def quality_scores(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): its counts, base_failed, kept and log_ratio.

    A document fails the base rules with fewer than 20 words, or with over 30% of its words
    in passages of eight words that it repeats.  kept: it passes them and its log_ratio is
    THRESHOLD or more.  Null texts count as empty and fail; texts of under four bytes have a
    ratio of 0.  Repeated rows are judged one by one; further columns are not read.  Without
    trusted documents only the base rules count.
    """
    schema = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean, log_ratio double")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_judge(fit(docs, trusted)), schema)


def good_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of `docs` that quality_scores() keeps, with all their columns."""
    return docs.mapInArrow(_choose(fit(docs, trusted)), docs.schema)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents that a person marked as good."""
    return labels.where("quality = 1").select("doc_id")


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document against the trusted ones."""
    return quality_scores(spark.read.parquet(f"{root}/documents.parquet"), trusted_ids(spark.read.parquet(f"{root}/labels.parquet")))
