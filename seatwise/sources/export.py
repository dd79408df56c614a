"""CSV export of small report results."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def export_csv(df: DataFrame, path: str) -> int:
    """Write a report as one UTF-8 CSV file with a header, rows in the report's
    order, into the new folder `path`; returns the data lines written.

    Reports are aggregates of bounded size (top-k lists, one row per campus or
    outcome), so they are written from a single partition to keep one file in
    result order."""
    place = F.monotonically_increasing_id()
    one = df.withColumn("_place", place).coalesce(1).sortWithinPartitions("_place").drop("_place")
    one.write.mode("errorifexists").option("header", True) \
        .option("encoding", "UTF-8").csv(path)
    return df.sparkSession.read.option("header", True).option("multiLine", True).csv(path).count()

