"""Grouped metrics, ranking and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k(df: DataFrame, by: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in the given order (planned as TakeOrderedAndProject:
    each task keeps its own k best, so only k rows per task are shuffled)."""
    return df.orderBy(*by).limit(k)


def total_over(col: str, partition: Sequence[str] = ()) -> Column:
    """Sum of `col` over the partition (or every row) of an aggregated result."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return F.sum(col).over(w)


def sort_small(df: DataFrame, *by) -> DataFrame:
    """Sort a result whose size is bounded by a fixed key domain (for example
    the 24 hours of a day) inside one partition, skipping the sampling job of
    a global range sort.  Use only where that bound holds."""
    return df.coalesce(1).sortWithinPartitions(*by)
