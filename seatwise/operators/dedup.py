"""Keep-first deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def _order_cols(df: DataFrame, order: Sequence[str | Column], keys: Sequence[str]) -> list[Column]:
    """The requested order, then a hash of the whole row as tie-breaker, so
    that the kept row never depends on partitioning or task timing.  Rows
    that tie on the order are identical copies in practice; one 64-bit
    compare settles any other tie at a fraction of comparing every column."""
    cols = [F.col(o).asc_nulls_last() if isinstance(o, str) else o for o in order]
    cols.append(F.xxhash64(*[F.col(c) for c in df.columns]).asc())
    return cols


def rank_within_key(df: DataFrame, keys: Sequence[str | Column],
                    order: Sequence[str | Column], rank_col: str = "_rank") -> DataFrame:
    """Add the 1-based position of each row among the rows sharing its key.

    One shuffle on the key; rows of different keys never meet, so a key with
    few copies costs nothing extra however big the table is."""
    key_names = [k for k in keys if isinstance(k, str)]
    w = Window.partitionBy(*keys).orderBy(*_order_cols(df, order, key_names))
    return df.withColumn(rank_col, F.row_number().over(w))


def keep_first(df: DataFrame, keys: Sequence[str | Column],
               order: Sequence[str | Column]) -> DataFrame:
    """Keep the first row per key in the given order.

    Planned as a window with a rank filter, which Spark turns into a
    WindowGroupLimit before and after the shuffle (map-side pruning of copies)."""
    return rank_within_key(df, keys, order, "_rank").where(F.col("_rank") == 1).drop("_rank")
