"""Profiling operators: null and blank profiles, value counts, numeric
summaries and key uniqueness.  Each runs as one aggregation pass per table
with partial (map-side) aggregation; results are unpivoted afterwards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from seatwise.functions import is_blank, mean_half_up
from seatwise.functions.parsing import is_unparsable_decimal


def null_profile(df: DataFrame, table_name: str,
                 unparsable: dict[str, Column] | None = None) -> DataFrame:
    """Per column: table rows, NULL count, blank count (strings only, else NULL)
    and, for the columns in `unparsable`, how many non-null values do not parse."""
    unparsable = unparsable or {}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in df.schema.fields:
        c = f.name
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_count__{c}"))
        blank = (F.count_if(is_blank(c)) if isinstance(f.dataType, T.StringType)
                 else F.lit(None).cast("long"))
        aggs.append(blank.alias(f"blank_count__{c}"))
        unp = F.count_if(unparsable[c]) if c in unparsable else F.lit(None).cast("long")
        aggs.append(unp.alias(f"unparsable_count__{c}"))
    one = df.agg(*aggs)
    parts = [F.struct(F.lit(c).alias("column_name"),
                      F.col(f"null_count__{c}").alias("null_count"),
                      F.col(f"blank_count__{c}").alias("blank_count"),
                      F.col(f"unparsable_count__{c}").alias("unparsable_count"))
             for c in df.columns]
    return one.select(F.lit(table_name).alias("table_name"), "rows",
                      F.inline(F.array(*parts))).select(
        "table_name", "column_name", "rows", "null_count", "blank_count", "unparsable_count")


def latency_unparsable(col: str = "latency_ms") -> dict[str, Column]:
    return {col: is_unparsable_decimal(col)}


def value_counts(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Frequency of every non-null value (as text) of each column."""
    exploded = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("v")).select("v.*")
    return (exploded.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "value", "rows"))


def numeric_summary(df: DataFrame, table_name: str, col: str, exact_cents: bool = True) -> DataFrame:
    """Non-null count, minimum, mean and maximum of a column, rounded half up
    to 2 places.  With exact_cents the mean is computed from exact hundredths."""
    c = F.col(col).cast("double")
    mean = mean_half_up(c) if exact_cents else F.round(F.avg(c), 2)
    return df.agg(
        F.count(c).alias("non_null"),
        F.round(F.min(c), 2).alias("min_value"),
        mean.alias("mean_value"),
        F.round(F.max(c), 2).alias("max_value"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"), "*")


def key_uniqueness(df: DataFrame, table_name: str, key_column: str, key: Column) -> DataFrame:
    """Repeated and conflicting keys of one table.

    Two aggregation passes, both with map-side combine: whole rows are
    counted first, so a key repeated a million times costs one row per
    distinct version, never a group holding all its copies."""
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole.groupBy(key.alias("_key")).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    return per_key.agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count("_key").alias("distinct_keys"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        (F.sum("_rows") - F.sum("_versions")).cast("long").alias("exact_repeats"),
        F.count_if(F.col("_versions") > 1).alias("conflicting_keys"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(key_column).alias("key_column"), "*")


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
