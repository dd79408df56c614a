"""What changed in the operational reports from one published build to another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from seatwise.plans.refresh import builds_by_cutoff, star_tables
from seatwise.plans.reports import REPORTS, run_report
from seatwise.sources.lake import Lake, default_lake_root

#: What each report has a row for.
MEMBERS = {"peak_hours": ("attempt_date", "hour"), "course_contention": ("course_code",), "campus_latency": ("campus",),
           "faculty_success_rate": ("faculty",), "outcome_shares": ("outcome",)}


def report_figures(star: dict[str, DataFrame]) -> DataFrame:
    """All figures of the operational reports: report, member, measure and value."""
    parts = []
    for name in REPORTS:
        report = run_report(name, star)
        member = F.col(MEMBERS[name][0])
        if name == "peak_hours":
            member = F.concat_ws(" ", F.date_format("attempt_date", "yyyy-MM-dd"), F.format_string("%02d", "hour"))
        measures = [column for column, kind in report.dtypes if kind in ("int", "bigint", "double") and column not in MEMBERS[name]]
        figures = F.array(*[F.struct(F.lit(x).alias("measure"), F.col(x).cast("double").alias("value")) for x in measures])
        parts.append(report.select(F.lit(name).alias("report"), member.alias("member"), F.inline(figures)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def compare_builds(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Every figure of two Gold builds side by side; null where a build's report lacks the member."""
    both = report_figures(old).withColumn("build", F.lit("old")).unionByName(report_figures(new).withColumn("build", F.lit("new")))
    of = lambda build: F.max(F.when(F.col("build") == build, F.col("value"))).alias(f"{build}_value")
    return both.groupBy("report", "member", "measure").agg(of("old"), of("new"))


def report_build_comparison(spark: SparkSession, raw_root: str, old_cutoff: dt.datetime = dt.datetime(2026, 7, 23),
                            new_cutoff: dt.datetime = dt.datetime(2026, 8, 1), lake_root: str | None = None) -> DataFrame:
    """Publish a build of both layers from the attempts received before each cutoff, and compare
    the reports read from the two published stars."""
    lake = Lake(spark, lake_root or default_lake_root(spark, raw_root))
    return compare_builds(*[star_tables(lake, star) for _, star in builds_by_cutoff(spark, raw_root, lake, (old_cutoff, new_cutoff))])


def report_build_comparison_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return report_build_comparison(spark, raw_root)
