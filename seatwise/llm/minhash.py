"""MinHash near-duplicates, with candidates checked step by step (sequential Bayesian verification).

A signature has 128 values; the chance that one of them is equal in two documents is the
similarity of their shingle sets.  Documents that agree in all values of a band meet in a
block.  There, signatures are compared 32 values at a time: given the equal values so far,
how likely is it that the two are similar enough?  A pair leaves once that falls below MISS.
What is left is checked on the full sets.

Only what joins documents matters, not every pair.  So the pairs left in a block are handed on
as few links that keep its groups together.  Each of the groups that form over all blocks then
gets the full shingle sets, once for each document, and pairs of it are checked exactly, the
most similar first, unless links found before join them already.

Blocks and groups of many documents are compared in parts: at first each part on its own, then
all outside the largest component with everyone.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.graph import components
from seatwise.llm.shingles import packed, set_ids, shingle_sets, unpacked
from seatwise.llm.storage import keep, keep_table
from seatwise.llm.texts import chunks, mix

SHINGLE = 4
PERCENT = 80
BANDS, ROWS = 32, 4
#: Signature values compared before the next decision.
STEP = 32
#: Below this chance of being similar enough, a pair is given up.
MISS = 1e-6
#: Documents compared with each other in one go.
BLOCK = 500
_PAIRS = 1 << 19

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of BANDS * ROWS least hashes for each set; sets may not be empty."""
    values = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(bounds) - 1, BANDS * ROWS), np.uint32)
    for i, (add, times) in enumerate(_SEEDS.T):
        out[:, i] = np.minimum.reduceat((values ^ add) * (times | np.uint32(1)), bounds[:-1])
    return out


def least_equal(percent: int) -> list[int]:
    """How many values must be equal after each STEP.

    From a flat prior, `same` of n equal values leave the chance P(Binomial(n + 1, t) <= same)
    that values are equal with probability t or more.  Of each value eight bits are compared,
    which also agree by chance.
    """
    t = percent / 100 + (1 - percent / 100) / 256
    chance = lambda same, n: sum(comb(n + 1, i) * t**i * (1 - t)**(n + 1 - i) for i in range(same + 1))
    return [next(same for same in range(n + 1) if chance(same, n) >= MISS) for n in range(STEP, BANDS * ROWS + 1, STEP)]


def _sign(n: int):
    """Each text's set; with the first of equal ones in a task, its bands and eight bits of each value."""
    def sign(batches):
        seen = np.zeros(0, np.int64)
        for batch in chunks(batches):
            shingles, bounds = shingle_sets(batch["text"], n)
            ids, sizes = set_ids(shingles, bounds), np.diff(bounds)
            fresh = np.zeros(len(ids), bool)
            new = np.flatnonzero(~np.isin(ids, seen) & (sizes > 0) & batch["doc_id"].is_valid().to_numpy(zero_copy_only=False))
            fresh[new[np.unique(ids[new], return_index=True)[1]]] = True
            seen = np.union1d(seen, ids[fresh])
            some = np.flatnonzero(fresh)
            bands, sketches = [None] * len(ids), [None] * len(ids)
            if len(some):
                found = signatures(shingles[np.repeat(fresh, sizes)], np.concatenate([[0], np.cumsum(sizes[some])]))
                keys = np.zeros((len(some), BANDS), np.uint64)
                for row in range(ROWS):
                    keys = mix(keys + np.arange(1, BANDS + 1, dtype=np.uint64) + found[:, row::ROWS])
                short = (found * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
                for i, at in enumerate(some.tolist()):
                    bands[at], sketches[at] = keys[i].view(np.int64), short[i].tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), pa.array(ids), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "set_id", "bands", "sketch"])
    return sign


def survivors(block: np.ndarray, component: np.ndarray, asks: np.ndarray, sketch: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows of a block that may be similar enough, and their equal values.

    Rows are sorted by block.  Only pairs from two components count, of which one row asks.
    """
    partners = np.searchsorted(block, block, "right") - np.arange(len(block)) - 1
    ends = np.cumsum(partners)
    found, at = [], 0
    while at < len(block):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _PAIRS, "right")))
        many = partners[at:to]
        a = np.repeat(np.arange(at, to), many)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(many) - many, many)
        some = (component[a] != component[b]) & (asks[a] | asks[b])
        a, b = a[some], b[some]
        same = np.zeros(len(a), np.int64)
        for i, enough in enumerate(least):
            part = slice(i * STEP, (i + 1) * STEP)
            same = same + (sketch[a, part] == sketch[b, part]).sum(axis=1)
            a, b, same = a[same >= enough], b[same >= enough], same[same >= enough]
        found.append((a, b, same))
        at = to
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, sorted by block, with no block cut in two."""
    left = None
    for batch in batches:
        rows = pa.concat_tables([left, pa.Table.from_batches([batch])]) if left else pa.Table.from_batches([batch])
        if rows.num_rows:
            block = rows["block"].to_numpy()
            whole = int(np.searchsorted(block, block[-1]))  # the last block may go on
            if whole:
                yield rows.slice(0, whole)
            left = rows.slice(whole).combine_chunks()
    if left:
        yield left


def _survivors(rows: pa.Table, least: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(rows.num_rows, -1)
    return survivors(*(rows[x].to_numpy() for x in ("block", "component", "asks")), sketch, least)


def _pairs(a: np.ndarray | list, b: np.ndarray | list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _likely(percent: int):
    """Links of components that may have similar enough documents, each to the smallest of those in a block."""
    least = least_equal(percent)

    def likely(batches):
        for rows in _whole_blocks(batches):
            a, b, _ = _survivors(rows, least)
            names, own = np.unique(rows["component"].to_numpy(), return_inverse=True)
            a, b, first, before = own[a], own[b], np.arange(len(names)), None
            while before is None or (first != before).any():
                before = first.copy()
                low = np.minimum(first[a], first[b])
                np.minimum.at(first, a, low)
                np.minimum.at(first, b, low)
                first = first[first]
            later = np.flatnonzero(first != np.arange(len(first)))
            yield _pairs(names[later], names[first[later]])
    return likely


def _certain(percent: int):
    """Links of components with documents whose full sets are similar enough, each to the smallest of those in a block."""
    least = least_equal(percent)

    def certain(batches):
        for rows in _whole_blocks(batches):
            a, b, same = _survivors(rows, least)
            names, own = np.unique(rows["component"].to_numpy(), return_inverse=True)
            root, full = list(range(len(names))), {}

            def find(x: int) -> int:
                while root[x] != x:
                    root[x] = x = root[root[x]]
                return x

            def shingles(x: int) -> np.ndarray:
                if x not in full:
                    full[x] = unpacked(rows["shingles"][x].as_py())
                return full[x]

            order = np.argsort(-same, kind="stable")
            for x, y in zip(a[order].tolist(), b[order].tolist(), strict=True):
                low, high = sorted((find(own[x]), find(own[y])))
                if low != high:
                    both = len(np.intersect1d(shingles(x), shingles(y), assume_unique=True))
                    if 100 * both >= percent * (len(shingles(x)) + len(shingles(y)) - both):
                        root[high] = low
            later = [x for x in range(len(names)) if find(x) != x]
            yield _pairs(names[later], names[[find(x) for x in later]])
    return certain


def _shingles(n: int):
    def shingles(batches):
        for batch in chunks(batches):
            found, bounds = shingle_sets(batch["text"], n)
            sets = [packed(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(set_ids(found, bounds)), pa.array(sets, pa.binary())], names=["set_id", "shingles"])
    return shingles


def _blocks(signed: DataFrame) -> DataFrame:
    """block, set_id and size: sets that share a band; the same sets sharing several bands are one block."""
    banded = signed.select("set_id", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("set_id")).alias("block")).where("size > 1")
    return banded.join(met, "band").select("block", "set_id", "size").distinct()


def _numbers(count: str):
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count).cast("long") - 1))


def _part() -> Column:
    return F.pmod(F.xxhash64("set_id"), F.ceil(F.col("size") / BLOCK))


def _parts(met: DataFrame) -> DataFrame:
    """block, set_id, component and asks: each part of a block on its own."""
    return met.select(F.xxhash64("block", _part()).alias("block"), "set_id", F.col("set_id").alias("component"), F.lit(True).alias("asks"))


def _outsiders(met: DataFrame, found: DataFrame) -> DataFrame:
    """Everyone outside the largest component of a block, to be compared with each part of it."""
    named = met.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    sizes = named.groupBy("block", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("block").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.max("n").alias("most"), F.count("*").alias("components"))
    many = (named.join(mixed.where("components > 1").drop("components"), "block")
            .withColumns({"parts": F.ceil(F.col("size") / BLOCK), "groups": F.ceil((F.col("size") - F.col("most")) / BLOCK)}))
    asking = (many.where("component <> largest").withColumn("group", F.pmod(F.xxhash64("set_id"), F.col("groups")))
              .select("block", "group", _numbers("parts").alias("part"), "set_id", "component", F.lit(True).alias("asks")))
    asked = many.withColumn("part", _part()).select("block", _numbers("groups").alias("group"), "part", "set_id", "component", F.lit(False).alias("asks"))
    return asking.unionAll(asked).groupBy(F.xxhash64("block", "group", "part").alias("block"), "set_id").agg(
        F.first("component").alias("component"), F.max("asks").alias("asks"))


def _joined(met: DataFrame, values: DataFrame, compare) -> DataFrame:
    """The components (node, component) of `met` (block, set_id, size) over the links that `compare` finds in blocks."""
    def links(dealt: DataFrame) -> DataFrame:
        rows = dealt.join(values, "set_id").repartition("block").sortWithinPartitions("block")
        return rows.select("block", "set_id", "component", "asks", *values.drop("set_id").columns).mapInArrow(compare, "a long, b long")

    found = components(links(_parts(met)))
    crowds = met.where(F.col("size") > BLOCK)
    further = None if crowds.isEmpty() else keep(links(_outsiders(crowds, found)))
    if further is None or further.isEmpty():
        return found
    # these links join the components found so far, and documents that were in none
    larger = keep(components(further)).toDF("component", "larger")
    alone = larger.join(found.select("component").distinct(), "component", "left_anti").toDF("node", "component")
    return found.join(larger, "component", "left").select("node", F.coalesce("larger", "component").alias("component")).unionAll(alone)


def near_duplicates(docs: DataFrame, n: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of `docs` (doc_id, text).

    Two documents are linked if at least `percent` of the word shingles that either has are in
    both; component_id is the smallest id reachable over links, and kept says whether it is the
    document's own.  A text of fewer than n words is one shingle; null and blank texts have none
    and are linked with nothing.  A pair at the very limit is missed with a chance of a few in a
    million.  Repeated rows are linked and kept alike; a null id gets a null component, is not
    kept and links nothing.  Further columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = keep_table(texts.mapInArrow(_sign(n), "doc_id long, n_shingles long, set_id long, bands array<long>, sketch binary"))
    sketches = keep_table(signed.where("sketch is not null").select("set_id", "bands", "sketch").dropDuplicates(["set_id"]))
    met = keep(_blocks(sketches))
    likely = _joined(met, sketches.select("set_id", "sketch"), _likely(percent))

    sizes = likely.groupBy("component").agg(F.count("*").alias("size"))
    groups = keep(likely.join(sizes, "component").select(F.col("component").alias("block"), F.col("node").alias("set_id"), "size"))
    sets = (texts.where("doc_id is not null").select("text").mapInArrow(_shingles(n), "set_id long, shingles binary")
            .join(groups.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]))
    found = _joined(groups, keep_table(sets.join(sketches.select("set_id", "sketch"), "set_id")), _certain(percent))

    first = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    named = first.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_set = named.join(least, "component").select("set_id", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (signed.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")) & F.col("doc_id").isNotNull()))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Find the near-duplicates in the whole table."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
