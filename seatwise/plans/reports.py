"""Operational reports over the Gold star, and the hourly latency query over
both Silver and Gold.

Fact rows are aggregated by surrogate key before they meet a small dimension, so
each join sees one row per group instead of one per attempt: hot courses cost
nothing extra and the join input no longer grows with the fact.  Only the time
dimension, nearly as large as the fact, is joined first.  Sums of
latency are exact hundredths, so means do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from seatwise.functions import cents_sum, half_up_ratio, mean_from_parts, mean_exact, pct_half_up
from seatwise.operators.metrics import sort_small, top_k, total_over
from seatwise.plans.gold import register_views, star_from_raw
from seatwise.plans.silver import SilverInputs
from seatwise.plans.silver import SILVER_SQL_CTES, cents_sql, mean2_sql, mean_sql, pct2_sql

REPORTS = ["peak_hours", "course_contention", "campus_latency", "faculty_success_rate", "outcome_shares"]


def _fact_parts(fact: DataFrame, key: str) -> DataFrame:
    """Per surrogate key: attempts, flag counts, exact latency hundredths."""
    return fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("is_success").alias("successes"),
        F.count_if("is_rejected").alias("rejections"),
        F.count_if("had_retry").alias("retries"),
        F.count_if("had_timeout").alias("timeouts"),
        cents_sum("duration_ms").alias("_cents"),
        F.count("duration_ms").alias("_n"),
        F.min("duration_ms").alias("_min"),
        F.max("duration_ms").alias("_max"),
    )


def _mean_2dp(cents: str = "_cents", n: str = "_n") -> F.Column:
    return half_up_ratio(F.col(cents), F.col(n) * F.lit(100))


def peak_hours(fact: DataFrame, dim_time: DataFrame, k: int = 10) -> DataFrame:
    """The k (date, hour) groups with most attempts, ties to the earlier date and hour."""
    t = dim_time.select("time_sk", F.to_date("event_time").alias("attempt_date"), "hour")
    # timestamps are nearly unique: counting by time_sk before the join would only move the fact once more
    g = fact.join(t, "time_sk").groupBy("attempt_date", "hour").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("is_success").alias("successes"), F.count_if("is_rejected").alias("rejections"),
        F.count_if("had_retry").alias("retries"), F.count_if("had_timeout").alias("timeouts"))
    return top_k(g, [F.col("attempts").desc(), F.col("attempt_date").asc(), F.col("hour").asc()], k)


def course_contention(fact: DataFrame, dim_course: DataFrame, k: int = 10) -> DataFrame:
    """The k courses with most attempts, with rejections, retries, timeouts and
    mean latency; attempts of orphan courses drop out (inner join)."""
    parts = _fact_parts(fact.where(F.col("course_sk").isNotNull()), "course_sk")
    g = parts.join(dim_course, "course_sk").select(
        "course_code", "course_name", "faculty", "attempts", "rejections", "retries", "timeouts",
        _mean_2dp().alias("mean_latency_ms"))
    return top_k(g, [F.col("attempts").desc(), F.col("course_code").asc()], k)


def campus_latency(fact: DataFrame, dim_campus: DataFrame) -> DataFrame:
    """Per campus member (NULL campus included): attempts, rounded mean,
    minimum and maximum latency, timeouts; highest rounded mean first."""
    parts = _fact_parts(fact.where(F.col("campus_sk").isNotNull()), "campus_sk")
    g = parts.join(dim_campus, "campus_sk").select(
        "campus", "attempts", _mean_2dp().alias("mean_latency_ms"),
        F.col("_min").alias("min_latency_ms"), F.col("_max").alias("max_latency_ms"), "timeouts")
    return g.orderBy(F.col("mean_latency_ms").desc_nulls_last(), F.col("campus").asc_nulls_last())


def faculty_success_rate(fact: DataFrame, dim_course: DataFrame) -> DataFrame:
    """Per course faculty: attempts, successes, success % and rounded mean
    latency; lowest success rate first."""
    parts = _fact_parts(fact.where(F.col("course_sk").isNotNull()), "course_sk")
    g = parts.join(dim_course, "course_sk").groupBy("faculty").agg(
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("successes").cast("long").alias("successes"),
        F.sum("_cents").alias("_cents"), F.sum("_n").alias("_n"))
    out = g.select("faculty", "attempts", "successes",
                   pct_half_up(F.col("successes"), F.col("attempts")).alias("success_pct"),
                   _mean_2dp().alias("mean_latency_ms"))
    return out.orderBy(F.col("success_pct").asc_nulls_last(), F.col("faculty").asc_nulls_last())


def outcome_shares(fact: DataFrame, dim_outcome: DataFrame) -> DataFrame:
    """Per outcome member: events and percentage of all attempts."""
    parts = fact.where(F.col("outcome_sk").isNotNull()).groupBy("outcome_sk") \
        .agg(F.count(F.lit(1)).alias("events"))
    g = parts.join(dim_outcome, "outcome_sk")
    # The window runs over one row per outcome, never over fact rows.
    out = g.select("outcome", "events",
                   pct_half_up(F.col("events"), total_over("events")).alias("pct"))
    return out.orderBy(F.col("events").desc(), F.col("outcome").asc_nulls_last())


def hourly_latency_silver(attempts: DataFrame) -> DataFrame:
    """Attempts and unrounded mean latency by hour of day, straight from Silver."""
    return (attempts.groupBy(F.hour("attempted_at").cast("int").alias("hour"))
            .agg(F.count("attempt_id").alias("attempts"), mean_exact("latency_ms").alias("mean_latency_ms"))
            .where(F.col("hour").isNotNull()).transform(lambda d: sort_small(d, "hour")))


def hourly_latency_gold(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """The same hourly figures from the star: fact joined to the time dimension.

    Timestamps are nearly unique, so pre-aggregating by time_sk would shrink
    nothing; the join feeds the hourly partial aggregation directly."""
    j = fact.select("time_sk", "duration_ms").join(dim_time.select("time_sk", "hour"), "time_sk")
    g = j.groupBy("hour").agg(F.count(F.lit(1)).alias("attempts"), cents_sum("duration_ms").alias("c"),
                              F.count("duration_ms").alias("m"))
    return sort_small(g.select("hour", "attempts", mean_from_parts(F.col("c"), F.col("m")).alias("mean_latency_ms")),
                      "hour")


def hourly_latency_agreement(silver: DataFrame, gold: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Full outer match of the Silver and Gold hourly results on hour."""
    s = silver.select("hour", F.col("attempts").alias("silver_attempts"),
                      F.col("mean_latency_ms").alias("silver_mean_ms"))
    g = gold.select("hour", F.col("attempts").alias("gold_attempts"),
                    F.col("mean_latency_ms").alias("gold_mean_ms"))
    j = s.join(g, "hour", "full")
    diff = F.abs(F.col("silver_mean_ms") - F.col("gold_mean_ms"))
    scale = F.greatest(F.abs("silver_mean_ms"), F.abs("gold_mean_ms"))
    means_ok = (F.col("silver_mean_ms").isNull() & F.col("gold_mean_ms").isNull()) | \
        (diff <= F.lit(rel_tol) * scale)
    agree = F.coalesce(F.col("silver_attempts").isNotNull() & F.col("gold_attempts").isNotNull()
                       & (F.col("silver_attempts") == F.col("gold_attempts")) & means_ok, F.lit(False))
    return sort_small(j.select("hour", "silver_attempts", "gold_attempts", "silver_mean_ms", "gold_mean_ms",
                               agree.alias("agree")), "hour")


def run_report(name: str, star: dict[str, DataFrame]) -> DataFrame:
    f = star["fact_attempts"]
    return {
        "peak_hours": lambda: peak_hours(f, star["dim_time"]),
        "course_contention": lambda: course_contention(f, star["dim_course"]),
        "campus_latency": lambda: campus_latency(f, star["dim_campus"]),
        "faculty_success_rate": lambda: faculty_success_rate(f, star["dim_course"]),
        "outcome_shares": lambda: outcome_shares(f, star["dim_outcome"]),
    }[name]()


# The peak-hours report as Spark SQL over the Gold tables registered as views.
PEAK_HOURS_QUERY = """
SELECT to_date(t.event_time) AS attempt_date, t.hour, count(*) AS attempts,
       count_if(f.is_success) AS successes, count_if(f.is_rejected) AS rejections,
       count_if(f.had_retry) AS retries, count_if(f.had_timeout) AS timeouts
FROM fact_attempts f JOIN dim_time t ON f.time_sk = t.time_sk
GROUP BY to_date(t.event_time), t.hour
ORDER BY attempts DESC, attempt_date, hour
LIMIT 10
"""


def peak_hours_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Register the Gold tables for SQL and run the peak-hours report on them."""
    star = star_from_raw(spark, raw_root)
    register_views(spark, {n: star[n] for n in ("fact_attempts", "dim_time", "dim_student", "dim_course",
                                                "dim_campus", "dim_outcome")})
    return spark.sql(PEAK_HOURS_QUERY)


def course_contention_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return run_report("course_contention", star_from_raw(spark, raw_root, "dim_course"))


def campus_latency_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return run_report("campus_latency", star_from_raw(spark, raw_root, "dim_campus"))


def faculty_success_rate_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return run_report("faculty_success_rate", star_from_raw(spark, raw_root, "dim_course"))


def outcome_shares_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return run_report("outcome_shares", star_from_raw(spark, raw_root, "dim_outcome"))


def hourly_latency_silver_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return hourly_latency_silver(SilverInputs(spark, raw_root).attempts)


def hourly_latency_gold_job(spark: SparkSession, raw_root: str) -> DataFrame:
    star = star_from_raw(spark, raw_root, "dim_time")
    return hourly_latency_gold(star["fact_attempts"], star["dim_time"])


def hourly_latency_agreement_job(spark: SparkSession, raw_root: str) -> DataFrame:
    star = star_from_raw(spark, raw_root, "dim_time")
    return hourly_latency_agreement(hourly_latency_silver(star["attempts"]),
                                    hourly_latency_gold(star["fact_attempts"], star["dim_time"]))


# ---------------------------------------------------------------- reference SQL

_C = cents_sql("a.latency_ms")

PEAK_HOURS_SQL = SILVER_SQL_CTES + """
SELECT CAST(attempted_at AS DATE) AS attempt_date, CAST(hour(attempted_at) AS INTEGER) AS hour,
       count(*) AS attempts, count(*) FILTER (WHERE outcome = 'SUCCESS') AS successes,
       count(*) FILTER (WHERE outcome = 'FULL') AS rejections,
       count(*) FILTER (WHERE had_retry) AS retries, count(*) FILTER (WHERE had_timeout) AS timeouts
FROM silver_attempts GROUP BY 1, 2 ORDER BY attempts DESC, attempt_date, hour LIMIT 10"""

COURSE_CONTENTION_SQL = SILVER_SQL_CTES + f"""
SELECT c.course_code, c.course_name, c.faculty, count(*) AS attempts,
       count(*) FILTER (WHERE a.outcome = 'FULL') AS rejections,
       count(*) FILTER (WHERE a.had_retry) AS retries, count(*) FILTER (WHERE a.had_timeout) AS timeouts,
       {mean2_sql(f'sum({_C})', 'count(*)')} AS mean_latency_ms
FROM silver_attempts a JOIN silver_courses c ON a.course_code = c.course_code
GROUP BY 1, 2, 3 ORDER BY attempts DESC, course_code LIMIT 10"""

CAMPUS_LATENCY_SQL = SILVER_SQL_CTES + f"""
SELECT a.campus, count(*) AS attempts, {mean2_sql(f'sum({_C})', 'count(*)')} AS mean_latency_ms,
       min(a.latency_ms) AS min_latency_ms, max(a.latency_ms) AS max_latency_ms,
       count(*) FILTER (WHERE a.had_timeout) AS timeouts
FROM silver_attempts a GROUP BY 1 ORDER BY mean_latency_ms DESC, campus ASC NULLS LAST"""

FACULTY_SUCCESS_RATE_SQL = SILVER_SQL_CTES + f"""
SELECT c.faculty, count(*) AS attempts, count(*) FILTER (WHERE a.outcome = 'SUCCESS') AS successes,
       {pct2_sql("count(*) FILTER (WHERE a.outcome = 'SUCCESS')", 'count(*)')} AS success_pct,
       {mean2_sql(f'sum({_C})', 'count(*)')} AS mean_latency_ms
FROM silver_attempts a JOIN silver_courses c ON a.course_code = c.course_code
GROUP BY 1 ORDER BY success_pct, faculty"""

OUTCOME_SHARES_SQL = SILVER_SQL_CTES + f"""
SELECT outcome, events, {pct2_sql('events', 'sum(events) OVER ()')} AS pct FROM (
  SELECT outcome, count(*) AS events FROM silver_attempts GROUP BY 1)
ORDER BY events DESC, outcome"""

HOURLY_LATENCY_SILVER_SQL = SILVER_SQL_CTES + f"""
SELECT CAST(hour(attempted_at) AS INTEGER) AS hour, count(attempt_id) AS attempts,
       {mean_sql(f'sum({cents_sql("latency_ms")})', 'count(latency_ms)')} AS mean_latency_ms
FROM silver_attempts GROUP BY 1 ORDER BY 1"""

HOURLY_LATENCY_GOLD_SQL = HOURLY_LATENCY_SILVER_SQL

HOURLY_LATENCY_AGREEMENT_SQL = SILVER_SQL_CTES + f"""
SELECT hour, attempts AS silver_attempts, attempts AS gold_attempts, m AS silver_mean_ms,
       m AS gold_mean_ms, true AS agree FROM (
  SELECT CAST(hour(attempted_at) AS INTEGER) AS hour, count(*) AS attempts,
         {mean_sql(f'sum({cents_sql("latency_ms")})', 'count(latency_ms)')} AS m
  FROM silver_attempts GROUP BY 1) ORDER BY 1"""
