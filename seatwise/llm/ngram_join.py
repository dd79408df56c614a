"""N-gram Jaccard join: which documents share at least 85% of their four-word shingles?

Finding all documents that share T shingles with a given one is the T-occurrence problem:
each shingle has an inverted list of the documents that hold it, and answers are on T lists.
DivideSkip merges only the short lists, which few documents share, and looks candidates up
in the long ones.

The search runs in blocks.  A document's shingles are ordered from rare to frequent; two
documents that are similar enough have one in common among their first few.  Documents that
meet on such a shingle form a block, small enough for one task.  Small bit maps of the sets show
which of them can't be similar, so that only the others' shingles go to the block.  Where
thousands meet, each block gets a part of them and the most typical one of all; once components are known from
these, whoever stayed outside the largest is searched for among all who met.  So no link
between different texts is lost, and copies are never paired with each other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.graph import components
from seatwise.llm.shingles import HASH_BITS, folded, packed, parities, set_ids, shingle_sets, unpacked
from seatwise.llm.storage import keep
from seatwise.llm.texts import chunks, mix

SHINGLE = 4
PERCENT = 85
#: Documents searched together.
BLOCK = 200
#: Counters for how often shingles occur; they only decide the order of shingles.
COUNTERS = 1 << 20
_PIECE = 1 << 13


def _describe(n: int):
    def describe(batches):
        for batch in chunks(batches):
            shingles, bounds = shingle_sets(batch["text"], n)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(bounds)), pa.array(set_ids(shingles, bounds)),
                                              pa.array(parities(shingles, bounds), pa.binary())], names=["doc_id", "n_shingles", "set_id", "parity"])
    return describe


def _count(n: int):
    """Occurrences of shingles by counter, in pieces."""
    def count(batches):
        counts = np.zeros(COUNTERS, np.uint32)
        seen = np.zeros(0, np.int64)
        for batch in chunks(batches):
            shingles, bounds = shingle_sets(batch["text"], n)
            ids = set_ids(shingles, bounds)
            fresh = np.zeros(len(ids), bool)
            fresh[np.unique(ids, return_index=True)[1]] = True  # copies in one task count once
            fresh &= ~np.isin(ids, seen)
            seen = np.union1d(seen, ids)
            kept = shingles[np.repeat(fresh, np.diff(bounds))]
            counts += np.bincount((kept % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
        pieces = [counts[at:at + _PIECE].tobytes() for at in range(0, COUNTERS, _PIECE)] if counts.any() else []
        yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.binary())], names=["piece", "counts"])
    return count


def _add(key: tuple[pa.Scalar, ...], rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_PIECE, np.uint32)
    for batch in rows:
        for counts in batch["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.uint32)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], names=["piece", "counts"])


def _frequencies(texts: DataFrame, n: int) -> np.ndarray:
    pieces = texts.select("text").mapInArrow(_count(n), "piece int, counts binary").groupBy("piece").applyInArrow(_add, "piece int, counts binary")
    counts = np.zeros(COUNTERS, np.uint32)
    for piece, part in pieces.collect():
        counts[piece * _PIECE:(piece + 1) * _PIECE] = np.frombuffer(part, np.uint32)
    return counts


def _prefixes(shared, n: int, percent: int):
    """For each set its rarest shingles, of which it shares one with every set that it is linked to."""
    def prefixes(batches):
        seen = np.zeros(0, np.int64)
        for batch in chunks(batches):
            shingles, bounds = shingle_sets(batch["text"], n)
            ids, sizes = set_ids(shingles, bounds), np.diff(bounds)
            fresh = np.zeros(len(ids), bool)
            fresh[np.unique(ids, return_index=True)[1]] = True
            fresh &= ~np.isin(ids, seen) & (sizes > 0)
            seen = np.union1d(seen, ids)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            often = shared.value[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
            rarity = np.minimum(16 * np.log2(often + 1), 1023).astype(np.uint64)
            order = np.argsort((owner.astype(np.uint64) << np.uint64(50)) | (rarity << np.uint64(40)) | (shingles >> np.uint64(HASH_BITS - 40)))
            place = np.arange(len(order)) - bounds[:-1][owner]
            first = (place <= sizes[owner] - -(-sizes[owner] * percent // 100)) & fresh[owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[order][first].view(np.int64)), pa.array(ids[owner[first]]), pa.array(place[first].astype(np.int32)),
                 pa.array(sizes[owner[first]].astype(np.int32))],
                names=["shingle", "set_id", "place", "size"])
    return prefixes


def _has_partner(shingle: np.ndarray, size: np.ndarray, place: np.ndarray, percent: int) -> np.ndarray:
    """Is there another set on the same shingle whose size lets the two be similar?

    If this is the first shingle that they share, at most size - place are in both.
    """
    group = np.cumsum(np.concatenate([[0], shingle[1:] != shingle[:-1]])[:len(shingle)]) << 32
    sizes = np.sort(group + size)
    least = -(-size * percent // 100)
    most = np.minimum(size * 100 // percent, (size - place) * (100 + percent) // percent - size)
    others = np.searchsorted(sizes, group + most, "right") - np.searchsorted(sizes, group + least)
    return others - ((least <= size) & (size <= most)) > 0


def _meetings(percent: int):
    return lambda batches: _meet(batches, percent)


def _meet(batches, percent: int):
    """From rows sorted by shingle: blocks of sets that meet on one.  Sets without a possible partner
    are left out.  Blocks of the same sets get the same number; where more than BLOCK meet, all
    rows go on with their shingle as number."""
    def out(block, sets, place, crowd):
        return pa.RecordBatch.from_arrays([pa.array(block), pa.array(sets), pa.array(place), pa.array(np.full(len(block), crowd))],
                                          names=["block", "set_id", "place", "crowd"])

    left = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)]
    crowded = None  # a shingle whose first rows have gone on

    def finish(shingle, sets, place, size, last):
        """All whole lists, and of the unfinished one at the end what is too long to wait."""
        nonlocal left, crowded
        starts = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]])) if len(shingle) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(shingle))
        new = np.ones(len(shingle), bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (sets[1:] != sets[:-1])
        whole = np.ones(len(starts), bool)
        if not last and len(starts):
            whole[-1] = ends[-1] - starts[-1] > 2 * BLOCK
        distinct = np.add.reduceat(new, starts) if len(starts) else starts
        crowd = (distinct > BLOCK) | (shingle[starts] == crowded if crowded is not None else False)
        if not last and len(starts) and ends[-1] - starts[-1] > 2 * BLOCK:
            crowd[-1] = True
            crowded = shingle[-1]
        few = np.repeat(whole & ~crowd & (distinct > 1), ends - starts) & new
        if few.any():
            at = np.flatnonzero(few)
            for _ in range(3):  # whoever goes may have been the only partner of another
                at = at[_has_partner(shingle[at], size[at].astype(np.int64), place[at].astype(np.int64), percent)]
        else:
            at = np.zeros(0, np.int64)
        if len(at):
            begin = np.flatnonzero(np.concatenate([[True], shingle[at][1:] != shingle[at][:-1]]))
            number = mix(np.add.reduceat(mix(sets[at].view(np.uint64)), begin)).view(np.int64)
            yield out(np.repeat(number, np.diff(np.append(begin, len(at)))), sets[at], place[at], False)
        many = np.repeat(whole & crowd, ends - starts) & new
        if many.any():
            yield out(shingle[many], sets[many], place[many], True)
        keep_from = len(shingle) if last or not len(starts) or whole[-1] else starts[-1]
        left = [x[keep_from:] for x in (shingle, sets, place, size)]

    for batch in batches:
        given = [batch[x].to_numpy(zero_copy_only=False) for x in ("shingle", "set_id", "place", "size")]
        yield from finish(*[np.concatenate(x) for x in zip(left, given, strict=True)], False)
    yield from finish(*left, True)


def likely_groups(sizes: np.ndarray, maps: list[np.ndarray], asks: np.ndarray, percent: int) -> list[np.ndarray]:
    """The sets of a block, apart where their bit maps show that no chain of links can join them.

    A group has two sets at least.  A pair counts if either of the two is searched for."""
    group = np.arange(len(maps))
    width = np.array([len(x) for x in maps])
    for w in np.unique(width):
        # similar sets have maps of the same width, or one of twice the other's
        at = np.flatnonzero((width == w) | (width == 2 * w))
        table = np.stack([maps[i] if width[i] == w else folded(maps[i]) for i in at])
        for row in np.flatnonzero(width[at] == w):
            apart = np.bitwise_count(table ^ table[row]).sum(1, dtype=np.int64)
            both, least = sizes[at] + sizes[at[row]], np.minimum(sizes[at], sizes[at[row]])
            near = (apart * (100 + percent) <= both * (100 - percent)) & (least * (100 + percent) >= both * percent) & (asks[at] | asks[at[row]])
            joined = np.unique(group[at[near]])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    order = np.argsort(group, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
    return [x for x in parts if len(x) > 1]


def _likely(percent: int):
    """From rows sorted by block: its groups, as blocks whose numbers follow from who is in them."""
    def split(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        block = rows["block"].to_numpy()
        docs, sizes, asks = (rows[x].to_numpy() for x in ("doc_id", "n_shingles", "asks"))
        starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        parity = rows["parity"].combine_chunks()
        found: list[np.ndarray] = []
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(block)], strict=True):
            if b - a > 1:
                maps = [np.frombuffer(x.as_buffer(), np.uint8) for x in parity[a:b]]
                found += [x + a for x in likely_groups(sizes[a:b], maps, asks[a:b], percent)]
        if found:
            at = np.concatenate(found)
            begin = np.cumsum([0, *[len(x) for x in found[:-1]]])
            members = mix(docs[at].view(np.uint64) * np.uint64(2) + asks[at].astype(np.uint64) + np.uint64(1))
            number = mix(np.add.reduceat(members, begin)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(number, [len(x) for x in found])), pa.array(docs[at]), pa.array(asks[at])],
                                             names=["block", "doc_id", "asks"])

    def likely(batches):
        left = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if left is None else pa.concat_tables([left, rows])
            block = rows["block"].to_numpy()
            done = int(np.searchsorted(block, block[-1])) if len(block) else 0
            yield from split(rows.slice(0, done)) if done else ()
            left = rows.slice(done)
        yield from split(left) if left is not None and len(left) else ()
    return likely


def divide_skip(sets: list[np.ndarray], asks: list[bool], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that join all similar sets, as pairs of numbers: at most one fewer than there are sets.

    sets: sorted distinct shingles.  asks: whether the set is searched for; a pair counts if either is.
    """
    everything = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(everything, kind="stable")
    _, number, length = np.unique(everything, return_inverse=True, return_counts=True)
    holders, starts = owner[order].tolist(), np.concatenate([[0], np.cumsum(length)])
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    links = []
    at = 0
    for me, mine in enumerate(sets):
        lists = number[at:at + len(mine)]
        at += len(mine)
        if not asks[me] or not len(mine):
            continue
        least = -(-len(mine) * percent // 100)  # no similar set shares fewer
        by_length = np.argsort(length[lists], kind="stable")
        short, long = lists[by_length[:len(mine) - least + 1]], mine[np.sort(by_length[len(mine) - least + 1:])]
        merged = heapq.merge(*[holders[starts[x]:starts[x + 1]] for x in short.tolist() if length[x] > 1])
        hits: dict[int, int] = {}
        for other in merged:
            hits[other] = hits.get(other, 0) + 1
        hits.pop(me, None)
        for other, shared in sorted(hits.items(), key=lambda x: (-x[1], x[0])):
            theirs = sets[other]
            both = len(mine) + len(theirs)
            needed = -(-percent * both // (100 + percent))
            if min(len(mine), len(theirs)) < needed or shared + len(long) < needed or find(me) == find(other):
                continue
            place = np.minimum(np.searchsorted(theirs, long), len(theirs) - 1)
            if shared + int((theirs[place] == long).sum()) >= needed:
                links.append((me, other))
                root[find(me)] = find(other)
    return links


def _search(percent: int):
    """Rows sorted by block: links within each."""
    def links(rows) -> list[tuple[int, int]]:
        if len(rows) < 2:
            return []
        found = divide_skip([unpacked(x["shingles"]) for x in rows], [x["asks"] for x in rows], percent)
        return [(rows[a]["doc_id"], rows[b]["doc_id"]) for a, b in found]

    def search(batches):
        rows, block = [], None
        for batch in batches:
            out = []
            for part in (batch.slice(i, 64) for i in range(0, batch.num_rows, 64)):
                for row in part.to_pylist():
                    if row["block"] != block:
                        out += links(rows)
                        rows, block = [], row["block"]
                    rows.append(row)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in (0, 1)], names=["a", "b"])
        out = links(rows)
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in (0, 1)], names=["a", "b"])
    return search


def _shingles(n: int):
    def shingles(batches):
        for batch in chunks(batches):
            found, bounds = shingle_sets(batch["text"], n)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([packed(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
                                             names=["doc_id", "shingles"])
    return shingles


def _numbers(count: str) -> Column:
    """A row for each number below a count."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count).cast("long") - 1))


def similar_documents(docs: DataFrame, n: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of `docs` (doc_id, text).

    Two documents are linked if at least `percent` of the shingles that either has are in both;
    component_id is the smallest id reachable over links.  A text of fewer than n words is one
    shingle; null and blank texts have none and are linked with nothing.  Shingles are compared
    by 50-bit hashes.  Repeated rows are linked with each other; a null id gets a null component
    and links nothing.  Further columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = keep(texts.mapInArrow(_describe(n), "doc_id long, n_shingles long, set_id long, parity binary"))
    first = described.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    parity = described.select("doc_id", "n_shingles", "parity").dropDuplicates(["doc_id"])

    often = spark.sparkContext.broadcast(_frequencies(texts, n))
    rare = texts.where("doc_id is not null").select("text").mapInArrow(_prefixes(often, n, percent), "shingle long, set_id long, place int, size int")
    met = (rare.repartition("shingle").sortWithinPartitions("shingle", "set_id")
           .mapInArrow(_meetings(percent), "block long, set_id long, place int, crowd boolean"))
    met = keep(met.groupBy("block", "set_id", "crowd").agg(F.min("place").alias("place")))
    met = keep(met.join(first, "set_id").select("block", F.col("first_id").alias("doc_id"), "crowd", "place"))

    def likely(blocks: DataFrame) -> DataFrame:
        """blocks: block, doc_id, asks."""
        return (blocks.join(parity, "doc_id").repartition("block").sortWithinPartitions("block", "doc_id")
                .select("block", "doc_id", "asks", "n_shingles", "parity").mapInArrow(_likely(percent), "block long, doc_id long, asks boolean").distinct())

    def search(blocks: DataFrame) -> DataFrame:
        return (blocks.join(sets, "doc_id").repartition("block").sortWithinPartitions("block", "doc_id")
                .select("block", "doc_id", "asks", "shingles").mapInArrow(_search(percent), "a long, b long"))

    # crowds: a part of them in each block, always with the one that has the fewest rare shingles
    crowd = met.where("crowd")
    parts = crowd.groupBy("block").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), F.min(F.struct("place", "doc_id"))["doc_id"].alias("typical"))
    parted = crowd.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    part_id = F.xxhash64("block", "part")
    asks = F.lit(True).alias("asks")
    blocks = (met.where("not crowd").select("block", "doc_id", asks)
              .unionAll(parted.where("doc_id <> typical").select(part_id, "doc_id", asks))
              .unionAll(parts.select("block", F.col("typical").alias("doc_id"), _numbers("parts").alias("part"))
                        .select(part_id, "doc_id", asks)))
    blocks = keep(likely(blocks))
    wanted = blocks.select(F.col("doc_id").alias("_id")).unionAll(crowd.select("doc_id")).distinct()
    sets = keep(texts.join(wanted, F.col("doc_id") == F.col("_id"), "left_semi").dropDuplicates(["doc_id"]).mapInArrow(_shingles(n), "doc_id long, shingles binary"))
    links = keep(search(blocks).distinct())
    found = components(links)

    # whoever is not in the largest component of a crowd is searched for among all of it
    named = crowd.join(found, F.col("doc_id") == F.col("node"), "left").select("block", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    sizes = named.groupBy("block", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("block").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.sum("n").alias("all"), F.max("n").alias("most")).where("most < all")
    outside = largest.select("block", "largest", F.ceil(F.col("all") / BLOCK).cast("int").alias("parts"), F.ceil((F.col("all") - F.col("most")) / BLOCK).cast("int").alias("groups"))
    rest = keep(named.join(outside, "block"))
    if not rest.isEmpty():
        asking = rest.where("component <> largest").withColumn("group", F.pmod(F.xxhash64("doc_id"), F.col("groups")))
        asking = asking.select("block", "group", _numbers("parts").alias("part"), "doc_id", asks)
        asked = rest.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
        asked = asked.select("block", _numbers("groups").alias("group"), "part", "doc_id", F.lit(False).alias("asks"))
        again = asking.unionAll(asked).groupBy(F.xxhash64("block", "group", "part").alias("block"), "doc_id").agg(F.max("asks").alias("asks"))
        found = components(links.unionAll(search(likely(again))))

    named = first.join(found, F.col("first_id") == F.col("node"), "left").select(F.col("set_id").alias("_set"), F.coalesce("component", "first_id").alias("_component"))
    return (described.join(named, (F.col("set_id") == F.col("_set")) & (F.col("n_shingles") > 0), "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id")).alias("component_id")))


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Link similar documents of the whole table."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
