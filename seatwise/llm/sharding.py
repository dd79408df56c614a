"""Balanced shards of indivisible groups by Karmarkar-Karp differencing.

A partial partition is a list of shard totals.  The two with the largest spread are combined
again and again, the fullest part of one with the emptiest of the other, until one is left.
Groups are dealt over buckets by hash and differenced there; each bucket leaves one partial
partition, and these few are differenced in the same way.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.ranks import numbered
from seatwise.llm.storage import keep

SHARDS = 8
#: Groups differenced in one task.
GROUPS_A_BUCKET = 20_000


def difference(partials: np.ndarray) -> np.ndarray:
    """Which shard each part of each partial partition goes to, for near equal totals.

    partials: totals, a row per partial partition and a column per part.
    """
    n, shards = partials.shape
    if not n:
        return np.zeros((0, shards), np.int64)
    totals = [sorted(row, reverse=True) for row in partials.tolist()]
    orders = [np.argsort(-row, kind="stable") for row in partials]
    heap = [(row[-1] - row[0], i) for i, row in enumerate(totals)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heap[0]
        joined = [x + y for x, y in zip(totals[a], reversed(totals[b]), strict=True)]
        order = sorted(range(shards), key=joined.__getitem__, reverse=True)
        merges.append((a, b, order))
        totals[a] = totals[b] = None
        totals.append([joined[i] for i in order])
        heapq.heapreplace(heap, (totals[-1][-1] - totals[-1][0], len(totals) - 1))
    shard = {len(totals) - 1: list(range(shards))}  # of each part, fullest first
    for whole, (a, b, order) in zip(range(len(totals) - 1, n - 1, -1), reversed(merges), strict=True):
        of = shard.pop(whole)
        mine = [0] * shards
        for place, i in enumerate(order):
            mine[i] = of[place]
        shard[a], shard[b] = mine, mine[::-1]
    out = np.empty((n, shards), np.int64)
    for i, order in enumerate(orders):
        out[i, order] = shard[i]
    return out


def _difference_bucket(shards: int):
    def run(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values("key", ignore_index=True)
        partials = np.zeros((len(groups), shards), np.int64)
        partials[:, 0] = groups["bytes"]
        return groups.assign(part=difference(partials)[:, 0])[["key", "bucket", "part", "bytes"]]
    return run


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal all rows of `docs` (doc_id, text) over shards of nearly equal bytes.

    Rows of equal text stay together, null and empty texts too.  Gives doc_id, size (UTF-8
    bytes plus one for a separator), text_crc32, shard and slot (place in the shard, from 0
    without gaps).  No group is split, so one that outweighs a fair share fills its shard
    alone.  Repeated rows are dealt as often as they come; further columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = keep(docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("key")))
    buckets = 1 + rows.count() // GROUPS_A_BUCKET
    bucket = F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int")
    parts = keep(rows.groupBy("key").agg(F.sum("size").alias("bytes")).withColumn("bucket", bucket)
                 .groupBy("bucket").applyInPandas(_difference_bucket(shards), "key binary, bucket int, part int, bytes long"))

    totals = np.zeros((buckets, shards), np.int64)
    for number, part, total in parts.groupBy("bucket", "part").agg(F.sum("bytes")).collect():
        totals[number, part] = total
    shard = difference(totals)
    spark = docs.sparkSession
    chosen = spark.createDataFrame(pd.DataFrame({
        "bucket": np.repeat(np.arange(buckets, dtype=np.int32), shards), "part": np.tile(np.arange(shards, dtype=np.int32), buckets),
        "shard": shard.ravel().astype(np.int32)}))
    groups = parts.join(F.broadcast(chosen), ["bucket", "part"]).select("key", "shard")
    placed = keep(rows.join(groups, "key").drop("key"))
    return numbered(placed, "shard", F.struct("doc_id", "text_crc32"), "slot")


def balanced_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """Shard all documents by bytes."""
    shards = balanced_shards(spark.read.parquet(f"{root}/documents.parquet"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
