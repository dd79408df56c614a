"""Running aggregates over the emitted Silver attempt stream.

Windows are tumbling and clock-aligned on attempt time.  The watermark runs
on an instant equal to the zone-less wall clock read as UTC, so window edges
do not move with the session time zone; window bounds are converted back to
timestamp_ntz on output.  Results are written in update mode to changelogs
(see changelog.py) and read back latest-per-key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from seatwise.functions import cents_sum, from_event_instant, half_up_ratio, mean_from_parts, pct_half_up
from seatwise.functions import to_event_instant
from seatwise.streaming.changelog import read_latest

LATENESS = "3 days"


def _with_instant(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    return stream.withColumn("_event", to_event_instant("attempted_at")).withWatermark("_event", lateness)


def _is(label: str):
    return F.col("outcome").eqNullSafe(F.lit(label))


def hourly_attempt_updates(silver_stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per one-hour window of attempt time: attempts and outcome counts."""
    g = _with_instant(silver_stream, lateness).groupBy(F.window("_event", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(_is("SUCCESS")).alias("successes"),
        F.count_if(_is("FULL")).alias("rejections"), F.count_if("had_retry").alias("retries"),
        F.count_if("had_timeout").alias("timeouts"))
    return g.select(from_event_instant("w.start").alias("window_start"),
                    from_event_instant("w.end").alias("window_end"),
                    "attempts", "successes", "rejections", "retries", "timeouts")


def read_hourly_attempts(spark: SparkSession, path: str) -> DataFrame:
    return read_latest(spark, path, ["window_start"]).select(
        "window_start", "window_end", "attempts", "successes", "rejections", "retries", "timeouts")


def course_count_updates(silver_stream: DataFrame) -> DataFrame:
    """Running per-course totals (no window: state is one row per course)."""
    return silver_stream.groupBy("course_code").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(_is("SUCCESS")).alias("successes"),
        F.count_if(_is("FULL")).alias("rejections"), F.max("attempted_at").alias("last_attempt_at"))


def read_course_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_latest(spark, path, ["course_code"]).select(
        "course_code", "attempts", "successes", "rejections", "last_attempt_at")


def campus_window_updates(silver_stream: DataFrame, minutes: int, lateness: str = LATENESS) -> DataFrame:
    """Per (campus, clock-aligned window): attempts, exact latency sum,
    maximum latency and timeouts, for attempts with a campus."""
    s = _with_instant(silver_stream.where(F.col("campus").isNotNull()), lateness)
    g = s.groupBy("campus", F.window("_event", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("attempts"), cents_sum("latency_ms").alias("latency_cents"),
        F.count("latency_ms").alias("latency_n"), F.max("latency_ms").alias("max_latency_ms"),
        F.count_if("had_timeout").alias("timeouts"))
    return g.select("campus", from_event_instant("w.start").alias("window_start"), "attempts",
                    "latency_cents", "latency_n", "max_latency_ms", "timeouts")


def read_campus_latency_windows(spark: SparkSession, path: str) -> DataFrame:
    w = read_latest(spark, path, ["campus", "window_start"])
    return w.select("campus", "window_start", "attempts",
                    mean_from_parts(F.col("latency_cents"), F.col("latency_n")).alias("mean_latency_ms"),
                    "max_latency_ms", "timeouts")


def read_timeout_alerts(spark: SparkSession, path: str, min_attempts: int = 20,
                        min_share: float = 0.15) -> DataFrame:
    """One alert per (campus, 15-minute window) whose latest counts reach
    `min_attempts` attempts and a timeout share of at least `min_share`."""
    w = read_latest(spark, path, ["campus", "window_start"])
    share = F.col("timeouts") / F.col("attempts").cast("double")
    return w.where((F.col("attempts") >= min_attempts) & (share >= F.lit(min_share))).select(
        "campus", "window_start", "attempts", "timeouts", share.alias("timeout_share"))


def kpi_updates(silver_stream: DataFrame, courses: DataFrame) -> DataFrame:
    """Running headline KPIs of the default selection: attempts whose course
    faculty, campus and outcome are all known.  The course catalogue is a
    static side of a stream-static join."""
    c = courses.select("course_code", "faculty")
    s = silver_stream.join(c, "course_code").where(
        F.col("faculty").isNotNull() & F.col("campus").isNotNull() & F.col("outcome").isNotNull())
    return s.groupBy(F.lit("all").alias("scope")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(_is("SUCCESS")).alias("successes"),
        F.count_if("had_retry").alias("retries"), F.count_if("had_timeout").alias("timeouts"),
        F.count_if(_is("FULL")).alias("rejections"), cents_sum("latency_ms").alias("latency_cents"),
        F.count("latency_ms").alias("latency_n"))


def read_kpi_summary(spark: SparkSession, path: str | None) -> DataFrame:
    zero = F.lit(0.0)
    if path is None:
        return spark.createDataFrame([(0, 0, 0, 0, 0, 0.0, 0.0, 0.0)],
                                     "attempts bigint, successes bigint, retries bigint, timeouts bigint, "
                                     "rejections bigint, mean_latency_ms double, success_pct double, "
                                     "failure_pct double")
    k = read_latest(spark, path, ["scope"])
    fails = F.col("retries") + F.col("timeouts") + F.col("rejections")
    return k.select(
        "attempts", "successes", "retries", "timeouts", "rejections",
        F.coalesce(half_up_ratio(F.col("latency_cents"), F.col("latency_n") * F.lit(100)), zero)
        .alias("mean_latency_ms"),
        F.coalesce(pct_half_up(F.col("successes"), F.col("attempts")), zero).alias("success_pct"),
        F.coalesce(pct_half_up(fails, F.col("attempts")), zero).alias("failure_pct"))


def publish_timeout_alerts(spark: SparkSession, changelog_path: str, lake, min_attempts: int = 20,
                           min_share: float = 0.15):
    """Write the current alert set as the `alerts` table of a new lake
    snapshot: one row per alerting (campus, window), so no alert repeats
    however often its window was updated."""
    alerts = read_timeout_alerts(spark, changelog_path, min_attempts, min_share)
    snap = lake.publish("alerts", {"timeout_alerts": alerts},
                        {"min_attempts": min_attempts, "min_share": min_share})
    return lake.read("alerts", "timeout_alerts", snap)
