"""Change-feed operators: versioned history, as-of lookup, point-in-time
attach and last-writer-wins merge.

None of them forms all pairs within a key.  The point-in-time attach is a
bucketed range join (each event meets only the versions of its time bucket);
the merge is a per-key aggregate of
(stamp, value) maxima, which is idempotent, order-independent and combines
map-side, so replaying or splitting the feed changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

OPEN_END = dt.datetime(9999, 12, 31)


def versions_from_changes(base: DataFrame, changes: DataFrame, key: str, attrs: Sequence[str],
                          base_from: dt.datetime, time_col: str = "changed_at",
                          seq_col: str = "change_seq") -> DataFrame:
    """Versions of each key: the base row is version 1 from `base_from`; changes
    apply in (time, seq) order with NULL meaning "unchanged"; changes sharing a
    time form one step, and a step that changes no attribute adds no version.

    Returns key, version, attrs, valid_from, valid_to (next start or OPEN_END)
    and is_current.

    Built to survive a key with a huge share of the feed: steps are plain
    aggregates, and every running computation (forward fill, version
    numbering, next start) runs inside (key, day) blocks, with what crosses
    a day edge carried by windows over one row per (key, day)."""
    steps = _steps(base, changes, key, attrs, base_from, time_col, seq_col)
    blocks = _carry_in(steps, key, attrs)
    bw = Window.partitionBy(key, "_blk").orderBy("_kind", "_t")
    run = bw.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = steps.join(blocks, [key, "_blk"])
    first_in_block = F.lag("_kind").over(bw).isNull()
    for a in attrs:
        filled = filled.withColumn(a, F.coalesce(F.last(f"_step_{a}", ignorenulls=True).over(run), F.col(f"_in_{a}")))
    changed = F.col("_kind") == 0
    for a in attrs:
        prev = F.when(first_in_block, F.col(f"_in_{a}")).otherwise(F.lag(a).over(bw))
        changed = changed | ~F.col(a).eqNullSafe(prev)
    kept = filled.withColumn("_keep", changed).where("_keep").select(key, "_blk", "_kind", "_t", *attrs)
    return _number_versions(kept, key, attrs)


def _steps(base, changes, key, attrs, base_from, time_col, seq_col) -> DataFrame:
    """One row per (key, kind, time): per attribute the last non-null value of
    the step's changes (by seq), and the step's day block."""
    b = base.select(key, *attrs, F.lit(base_from).cast("timestamp_ntz").alias("_t"),
                    F.lit(-1).cast("long").alias("_seq"), F.lit(0).alias("_kind"))
    c = changes.select(key, *attrs, F.col(time_col).alias("_t"), F.col(seq_col).alias("_seq"),
                       F.lit(1).alias("_kind"))
    rows = b.unionByName(c)
    steps = rows.groupBy(key, "_kind", "_t").agg(*[
        F.max(F.when(F.col(a).isNotNull(), F.struct(F.col("_seq").alias("q"), F.col(a).alias("v"))))
        .getField("v").alias(f"_step_{a}") for a in attrs])
    # The base row forms its own first block, before every change day.
    blk = F.when(F.col("_kind") == 0, F.lit(-1)).otherwise(
        F.datediff(F.to_date("_t"), F.lit(dt.date(1970, 1, 1)))).cast("long")
    return steps.withColumn("_blk", blk)


def _carry_in(steps: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Per (key, block): each attribute's value at the end of all earlier
    blocks (a window over one row per block)."""
    last_in_block = steps.groupBy(key, "_blk").agg(*[
        F.max(F.when(F.col(f"_step_{a}").isNotNull(),
                     F.struct(F.col("_kind").alias("k"), F.col("_t").alias("t"), F.col(f"_step_{a}").alias("v"))))
        .getField("v").alias(f"_last_{a}") for a in attrs])
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    return last_in_block.select(key, "_blk", *[F.last(f"_last_{a}", ignorenulls=True).over(before).alias(f"_in_{a}")
                                               for a in attrs])


def _number_versions(kept: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Number kept steps 1, 2, ... per key and close each at the next start,
    with per-block counts and first starts carried across block edges."""
    per_block = kept.groupBy(key, "_blk").agg(F.count(F.lit(1)).alias("_n"),
                                              F.min(F.struct("_kind", "_t")).getField("_t").alias("_first_t"))
    kw = Window.partitionBy(key).orderBy("_blk")
    per_block = per_block.select(
        key, "_blk",
        F.coalesce(F.sum("_n").over(kw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_first_t").over(kw).alias("_next_block_t"))
    bw = Window.partitionBy(key, "_blk").orderBy("_kind", "_t")
    nxt = F.coalesce(F.lead("_t").over(bw), F.col("_next_block_t"))
    return kept.join(per_block, [key, "_blk"]).select(
        key, (F.col("_offset") + F.row_number().over(bw)).cast("long").alias("version"), *attrs,
        F.col("_t").alias("valid_from"),
        F.coalesce(nxt, F.lit(OPEN_END).cast("timestamp_ntz")).alias("valid_to"),
        nxt.isNull().alias("is_current"))


def as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The version of each key valid at `moment` (valid_from <= moment < valid_to)."""
    m = F.lit(moment).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= m) & (m < F.col("valid_to")))


def _bucket(day: Column, bucket_days: int) -> Column:
    return F.floor(F.datediff(day, F.lit(dt.date(1970, 1, 1))) / F.lit(bucket_days)).cast("long")


def attach_as_of(events: DataFrame, versions: DataFrame, key: str, event_time: str,
                 carry: Sequence[str], bucket_days: int = 7) -> DataFrame:
    """Attach to each event the `carry` columns of the version of its key that
    was valid at the event time (NULL when none was).

    A bucketed range join: every version is replicated into the time buckets
    (`bucket_days` wide) it overlaps within the span of the events; events
    and versions are equi-joined on (key, bucket) and filtered by
    valid_from <= time < valid_to.  Versions of a key do not overlap, so an
    event matches at most one.  A key with many events is spread over its
    buckets, and adaptive skew handling splits a hot (key, bucket) further:
    no key is ever held whole in one task and no all-pairs product is formed."""
    span = events.agg(F.min(F.to_date(event_time)).alias("lo"), F.max(F.to_date(event_time)).alias("hi")).first()
    if span["lo"] is None:
        return events.select("*", *[F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in carry])
    lo, hi = F.lit(span["lo"]), F.lit(span["hi"])
    ev = events.withColumn("_b", _bucket(F.to_date(event_time), bucket_days))
    first_b = _bucket(F.greatest(F.to_date("_vf"), lo), bucket_days)
    last_b = _bucket(F.least(F.to_date("_vt"), hi), bucket_days)
    v = (versions.select(F.col(key).alias("_k"), F.col("valid_from").alias("_vf"),
                         F.col("valid_to").alias("_vt"), *carry)
         .where(first_b <= last_b)
         .withColumn("_vb", F.explode(F.sequence(first_b, last_b))))
    on = ((F.col(key) == F.col("_k")) & (F.col("_b") == F.col("_vb"))
          & (F.col("_vf") <= F.col(event_time)) & (F.col(event_time) < F.col("_vt")))
    return ev.join(v, on, "left").select(*events.columns, *carry)


def stamped(df: DataFrame, key: str, attrs: Sequence[str], stamp: Column) -> DataFrame:
    """Give every non-null attribute value the stamp of the record carrying it."""
    return df.select(key, *[F.when(F.col(a).isNotNull(), F.struct(stamp.alias("s"), F.col(a).alias("v")))
                            .alias(a) for a in attrs])


def merge_latest(stamped_rows: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Per key and attribute keep the value with the greatest stamp (NULLs never
    win).  Idempotent and independent of how the rows were batched."""
    return stamped_rows.groupBy(key).agg(*[F.max(a).alias(a) for a in attrs])
