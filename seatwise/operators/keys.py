"""Gap-free surrogate keys without a single-partition step.

A global row_number() would pull the whole table into one task.  Instead
rows are hashed into a fixed number of buckets; each bucket is numbered
locally, and bucket offsets come from the prefix sum of the per-bucket
counts.  The counts table has one row per bucket, so broadcasting it is
bounded by the bucket count, not the data.  Keys are deterministic: the same
members always get the same keys, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

#: Fixed, as keys depend on it: the same members get the same keys under any session setting.
BUCKETS = 1024


def surrogate_keys(df: DataFrame, keys: Sequence[str], name: str,
                   buckets: int = BUCKETS, start: int = 0) -> DataFrame:
    """Add `name` with values start+1 .. start+N over rows of `df`, which must be
    unique on `keys` (NULL is a member like any other).

    `start` shifts the range, for appending new members after existing ones.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
    tagged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy("_bucket").orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    numbered = tagged.withColumn("_rn", F.row_number().over(w))
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: this window runs over at most `buckets` rows.
    prefix = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket", F.coalesce(F.sum("_n").over(prefix), F.lit(0)).alias("_offset"))
    if start:
        offsets = offsets.select("_bucket", (F.col("_offset") + F.lit(start)).alias("_offset"))
    # Every bucket has an offset; a left join keeps both branches identical up
    # to the shuffle, so Spark reuses one exchange instead of recomputing.
    out = numbered.join(F.broadcast(offsets), "_bucket", "left")
    return out.withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long")) \
        .drop("_bucket", "_rn", "_offset")
