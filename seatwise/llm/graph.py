"""Connected components of graphs that don't fit in one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.storage import keep


#: So many edges fit well in one task, which finishes a graph that has no more of them.
EDGES = 1_000_000


def _stars(batches):
    """Edges from every node to the smallest one of its component, for all edges given."""
    given = [(batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches]
    if not given:
        return
    ends = [np.concatenate(x) for x in zip(*given, strict=True)]
    names, places = np.unique(np.concatenate(ends), return_inverse=True)
    a, b = np.split(places, 2)
    first = np.arange(len(names))
    while (first[a] != first[b]).any():
        from_a, from_b = first[a], first[b]
        low = np.minimum(from_a, from_b)
        for at in (a, b, from_a, from_b):
            np.minimum.at(first, at, low)
        while (first != first[first]).any():
            first = first[first]
    later = np.flatnonzero(first != np.arange(len(first)))
    yield pa.RecordBatch.from_arrays([pa.array(names[later]), pa.array(names[first[later]])], names=["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """node and component, its smallest node, for every node of `edges` (a long, b long).

    In turn, every node hands its smallest neighbour to its larger neighbours, and then to its
    smaller ones, until each component is a star around its smallest node.  A graph of at most
    EDGES edges is finished in one task.
    """
    edges = keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] <= EDGES:
            edges = keep(edges.coalesce(1).mapInArrow(_stars, "a long, b long"))
            break
        if now == before:
            break
        before = now
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        small = large.join(low, F.col("a") == F.col("node"))
        edges = keep(small.select(F.col("a"), F.col("low").alias("b"))
                     .unionAll(small.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
