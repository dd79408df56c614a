"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(frame: DataFrame, group: str, order: Column, name: str, blocks: int = 64) -> DataFrame:
    """Add a column `name` that counts the rows of each group from 0 without gaps.

    A group is dealt over `blocks` blocks by the hash of `order`; each block is numbered
    on its own and shifted by the rows of the blocks before it, so that no task gets a
    whole group.  `order` should tell rows apart; ties are numbered in any order.  `frame`
    is read twice and should be a stored table.
    """
    dealt = frame.withColumn("_block", F.pmod(F.xxhash64(order), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy(group, "_block").agg(F.count("*").alias("_rows"))
              .select(F.col(group).alias("_group"), F.col("_block").alias("_at"),
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift")))
    within = Window.partitionBy(group, "_block").orderBy(order)
    return (dealt.withColumn("_row", F.row_number().over(within) - 1)
            .join(F.broadcast(shifts), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_at")))
            .withColumn(name, (F.col("_row") + F.col("_shift")).cast("long"))
            .drop("_block", "_row", "_group", "_at", "_shift"))
