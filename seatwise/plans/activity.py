"""Analyses over clean (Silver) attempts, alone or matched to students and
courses.

Per-student and per-course figures are aggregated in two levels -- first by
(student, course) or (key, value), then by the key -- so distinct counts and
joins with the roster run on pre-aggregated rows and a hot student or course
is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from seatwise.functions import (
    cents_sum, day_part, epoch_micros, hour_start, mean_exact, mean_from_parts, pct_half_up,
)
from seatwise.operators.metrics import top_k, total_over
from seatwise.plans.silver import SILVER_SQL_CTES, SilverInputs, cents_sql, mean_sql, pct2_sql
from seatwise.sources.raw import read_raw

SUCCESS = "SUCCESS"
REJECTED = "FULL"


def _is(label: str) -> Column:
    return F.col("outcome").eqNullSafe(F.lit(label))


def _hour() -> Column:
    return F.hour("attempted_at").cast("int")


# ---------------------------------------------------------------- time profiles

def campus_hour_latency(attempts: DataFrame) -> DataFrame:
    """Attempts, unrounded mean latency and timeouts per (campus, hour of day)."""
    return (attempts.where(F.col("campus").isNotNull())
            .groupBy("campus", _hour().alias("hour"))
            .agg(F.count(F.lit(1)).alias("attempts"), mean_exact("latency_ms").alias("mean_latency_ms"),
                 F.count_if("had_timeout").alias("timeouts")))


def day_part_outcomes(attempts: DataFrame) -> DataFrame:
    """Attempts per (day part, outcome) and their share of the day part."""
    g = attempts.groupBy(day_part(_hour()).alias("day_part"), "outcome") \
        .agg(F.count(F.lit(1)).alias("attempts"))
    return g.withColumn("pct_of_day_part",
                        F.col("attempts") * F.lit(100.0) / total_over("attempts", ["day_part"]))


def daily_success_trend(attempts: DataFrame) -> DataFrame:
    """Attempts, successes, timeouts and success % per date."""
    g = attempts.groupBy(F.to_date("attempted_at").alias("attempt_date")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(_is(SUCCESS)).alias("successes"),
        F.count_if("had_timeout").alias("timeouts"))
    return g.withColumn("success_pct", pct_half_up(F.col("successes"), F.col("attempts"))) \
        .orderBy("attempt_date")


# ---------------------------------------------------------------- per student

def _student_course_parts(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("student_id", "course_code").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("had_retry").alias("retries"),
        F.count_if(_is(SUCCESS)).alias("successes"),
        F.min("attempted_at").alias("first_at"), F.max("attempted_at").alias("last_at"))


def student_activity_summary(attempts: DataFrame) -> DataFrame:
    """Per student: attempts, distinct courses, successes, first and last attempt."""
    return _student_course_parts(attempts).groupBy("student_id").agg(
        F.sum("n").cast("long").alias("attempts"),
        F.count("course_code").alias("distinct_courses"),
        F.sum("successes").cast("long").alias("successes"),
        F.min("first_at").alias("first_attempt_at"), F.max("last_at").alias("last_attempt_at"))


def student_retry_leaders(attempts: DataFrame, k: int = 20) -> DataFrame:
    """The k students with most retries, ties by student_id."""
    g = _student_course_parts(attempts).groupBy("student_id").agg(
        F.sum("retries").cast("long").alias("retries"), F.sum("n").cast("long").alias("attempts"),
        F.count("course_code").alias("distinct_courses"))
    return top_k(g, [F.col("retries").desc(), F.col("student_id").asc()], k)


def retry_chains(attempts: DataFrame) -> DataFrame:
    """Per (student, course): attempts, first attempt, first success and how
    many attempts and seconds it took to get there.

    The first success is the least (attempted_at, attempt_id) among successes;
    attempts up to it are counted in a second aggregation over the rows joined
    to their pair's first success, so no group is ever held in one buffer."""
    order = F.struct("attempted_at", "attempt_id")
    pairs = attempts.groupBy("student_id", "course_code").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("attempted_at").alias("first_attempt_at"),
        F.min(F.when(_is(SUCCESS), order)).alias("_first_success"))
    reached = (attempts.select("student_id", "course_code", order.alias("_o"))
               .join(pairs.where(F.col("_first_success").isNotNull())
                     .select("student_id", "course_code", "_first_success"),
                     ["student_id", "course_code"])
               .groupBy("student_id", "course_code")
               .agg(F.count_if(F.col("_o") <= F.col("_first_success")).alias("attempts_to_success")))
    out = pairs.join(reached, ["student_id", "course_code"], "left")
    succ_at = F.col("_first_success.attempted_at")
    seconds = (epoch_micros("first_success_at") - epoch_micros("first_attempt_at")) / F.lit(1e6)
    return out.select("student_id", "course_code", "attempts", "first_attempt_at",
                      succ_at.alias("first_success_at"), "attempts_to_success") \
        .withColumn("seconds_to_success", seconds.cast("double"))


def attempt_bursts(attempts: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Split each student's attempts into bursts wherever two consecutive
    attempts are more than `gap` apart (equal times never split).

    Skew-safe two-phase sessionization.  Phase 1 splits every student's
    timeline into blocks `gap` wide and finds bursts inside each
    (student, block), so a very active student is spread over many tasks.
    A burst can only continue across the edge into the next block, so phase 2
    looks at the first and last burst of each block only -- at most two rows
    per active block and student, however many attempts there are -- and
    chains a block's first burst to the previous block's last one when they
    are at most `gap` apart."""
    gap_us = int(gap / dt.timedelta(microseconds=1))
    rows = attempts.select("student_id", "course_code", "outcome", "attempted_at",
                           epoch_micros("attempted_at").alias("_t")) \
        .withColumn("_blk", F.floor(F.col("_t") / F.lit(gap_us)))
    w = Window.partitionBy("student_id", "_blk").orderBy("_t")
    rows = rows.withColumn("_new", F.coalesce((F.col("_t") - F.lag("_t").over(w)) > F.lit(gap_us), F.lit(True))) \
        .withColumn("_lb", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    local_keys = ["student_id", "_blk", "_lb"]
    per_course = rows.groupBy(*local_keys, "course_code").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_is(SUCCESS)).alias("s"),
        F.min("attempted_at").alias("a"), F.max("attempted_at").alias("b"))
    local = rows.groupBy(*local_keys).agg(F.min("_t").alias("_start"), F.max("_t").alias("_end"))
    local = local.withColumn("_last", F.max("_lb").over(Window.partitionBy("student_id", "_blk")))
    edges = local.where((F.col("_lb") == 1) | (F.col("_lb") == F.col("_last")))
    ew = Window.partitionBy("student_id").orderBy("_blk", "_lb")
    joined = (F.col("_lb") == 1) & ((F.col("_start") - F.lag("_end").over(ew)) <= F.lit(gap_us))
    edges = edges.withColumn("_joined", F.coalesce(joined, F.lit(False))).withColumn(
        "_root", F.last(F.when(~F.col("_joined"), F.col("_start")), ignorenulls=True)
        .over(ew.rowsBetween(Window.unboundedPreceding, 0)))
    roots = local.join(edges.select(*local_keys, "_root"), local_keys, "left") \
        .select(*local_keys, F.coalesce("_root", "_start").alias("_root"))
    bursts = per_course.join(roots, local_keys).groupBy("student_id", "_root", "course_code").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.min("a").alias("a"), F.max("b").alias("b"))
    return bursts.groupBy("student_id", "_root").agg(
        F.min("a").alias("burst_start"), F.max("b").alias("burst_end"),
        F.sum("n").cast("long").alias("attempts"), F.count("course_code").alias("distinct_courses"),
        F.sum("s").cast("long").alias("successes")).drop("_root")


# ---------------------------------------------------------------- latency

def latency_outliers(attempts: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Attempts whose latency exceeds their campus mean by more than `sigmas`
    population standard deviations.  Campus statistics are one row per
    campus, joined back to the attempts."""
    a = attempts.where(F.col("campus").isNotNull())
    stats = a.groupBy("campus").agg(mean_exact("latency_ms").alias("campus_mean_ms"),
                                    F.stddev_pop("latency_ms").alias("campus_sd_ms"))
    j = a.select("attempt_id", "campus", "latency_ms").join(stats, "campus")
    return j.where(F.col("latency_ms") > F.col("campus_mean_ms") + F.lit(sigmas) * F.col("campus_sd_ms")) \
        .select("attempt_id", "campus", "latency_ms", "campus_mean_ms", "campus_sd_ms")


def latency_percentiles_by_campus(attempts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 latency per campus (rank error 1/accuracy)."""
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    g = attempts.where(F.col("campus").isNotNull()).groupBy("campus").agg(
        F.count(F.lit(1)).alias("attempts"), q.alias("_q"))
    return g.select("campus", "attempts", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms"))


def course_latency_median(attempts: DataFrame) -> DataFrame:
    """Exact lower median and maximum latency per course.

    Latencies are first counted per (course, value); the running count runs
    over distinct values of one course, so a hot course costs its number of
    distinct latencies, not its number of attempts."""
    vals = attempts.groupBy("course_code", "latency_ms").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("course_code").orderBy("latency_ms")
    run = vals.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_n", F.sum("_c").over(Window.partitionBy("course_code")))
    return run.groupBy("course_code").agg(
        F.max("_n").cast("long").alias("attempts"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_n"), F.col("latency_ms"))).alias("median_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"))


def outcome_flag_consistency(attempts: DataFrame) -> DataFrame:
    """Attempts per (outcome, retry flag, timeout flag) and whether the flags
    agree with the outcome."""
    g = attempts.groupBy("outcome", "had_retry", "had_timeout").agg(F.count(F.lit(1)).alias("attempts"))
    ok = (F.col("had_retry") == _is("RETRY")) & (F.col("had_timeout") == _is("TIMEOUT"))
    return g.withColumn("consistent", F.coalesce(ok, F.lit(False)))


# ---------------------------------------------------------------- sketches

def _distinct_students(attempts: DataFrame, group: str) -> DataFrame:
    """Attempts and different students per group.

    Counted per (group, student) first: a hot group is spread over all tasks, and the counts
    are exact, where a sketch of a group of 15 students is easily off by one, over 5%."""
    each = attempts.groupBy(group, "student_id").agg(F.count(F.lit(1)).alias("n"))
    return each.groupBy(group).agg(F.sum("n").alias("attempts"), F.count("student_id").alias("approx_students"))


def approx_distinct_students_per_course(attempts: DataFrame) -> DataFrame:
    """Attempts and distinct students per course, within any stated error."""
    return _distinct_students(attempts, "course_code")


def approx_distinct_students_per_hour(attempts: DataFrame) -> DataFrame:
    """Attempts and distinct students per clock hour, within any stated error."""
    return _distinct_students(attempts.withColumn("hour_start", hour_start("attempted_at")), "hour_start")


def approx_top_courses(attempts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Courses holding more than `min_share` of all attempts.

    Counted in one pass with map-side combining: each task emits one partial
    count per course it saw, so the shuffle is bounded by tasks x courses and
    the counts are exact (zero error is within any stated bound)."""
    g = attempts.groupBy("course_code").agg(F.count(F.lit(1)).alias("approx_attempts"))
    return g.withColumn("_total", total_over("approx_attempts")) \
        .where(F.col("approx_attempts") >= F.lit(min_share) * F.col("_total")) \
        .select("course_code", "approx_attempts")


def hot_course_share(attempts: DataFrame, k: int = 5) -> DataFrame:
    """The k most attempted codes with their share and cumulative share."""
    g = attempts.groupBy("course_code").agg(F.count(F.lit(1)).alias("attempts"))
    # Windows below run over one row per course code, not over attempts.
    rank_w = Window.orderBy(F.col("attempts").desc(), F.col("course_code").asc_nulls_last())
    ranked = g.withColumn("rank", F.row_number().over(rank_w).cast("int")) \
        .withColumn("_total", total_over("attempts")) \
        .withColumn("_cum", F.sum("attempts").over(rank_w.rowsBetween(Window.unboundedPreceding, 0)))
    return ranked.where(F.col("rank") <= k).select(
        "rank", "course_code", "attempts",
        (F.col("attempts") * F.lit(100.0) / F.col("_total")).alias("share_pct"),
        (F.col("_cum") * F.lit(100.0) / F.col("_total")).alias("cumulative_pct")).orderBy("rank")


# ---------------------------------------------------------------- raw deliveries

def late_attempts(raw_attempts: DataFrame, threshold: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Distinct deliveries that reached the landing zone more than `threshold`
    after the attempt happened."""
    limit_us = int(threshold / dt.timedelta(microseconds=1))
    delay = epoch_micros("received_at") - epoch_micros("attempted_at")
    late = raw_attempts.where(F.col("attempted_at").isNotNull()).withColumn("_d", delay) \
        .where(F.col("_d") > F.lit(limit_us))
    return late.groupBy("attempt_id", "received_at").agg(
        F.min("attempted_at").alias("attempted_at"), F.min("_d").alias("_d")).select(
        "attempt_id", "attempted_at", "received_at", (F.col("_d") / F.lit(1e6)).alias("delay_seconds"))


# ---------------------------------------------------------------- with roster and catalogue

def orphan_attempts(attempts: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Clean attempts whose student or course is missing from Silver."""
    s = students.select(F.col("student_id").alias("_s"), F.lit(True).alias("_has_s"))
    c = courses.select(F.col("course_code").alias("_c"), F.lit(True).alias("_has_c"))
    j = (attempts.select("attempt_id", "student_id", "course_code")
         .join(s, F.col("student_id") == F.col("_s"), "left")
         .join(c, F.col("course_code") == F.col("_c"), "left"))
    return j.select("attempt_id", "student_id", "course_code",
                    F.col("_has_s").isNull().alias("missing_student"),
                    F.col("_has_c").isNull().alias("missing_course")) \
        .where(F.col("missing_student") | F.col("missing_course"))


def cross_faculty_attempts(attempts: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Attempts and successes by student faculty against course faculty."""
    pairs = attempts.groupBy("student_id", "course_code").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_is(SUCCESS)).alias("s"))
    by_sf = pairs.join(students.select("student_id", F.col("faculty").alias("student_faculty")), "student_id") \
        .groupBy("student_faculty", "course_code").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    j = by_sf.join(courses.select("course_code", F.col("faculty").alias("course_faculty")), "course_code")
    return j.groupBy("student_faculty", "course_faculty").agg(
        F.sum("n").cast("long").alias("attempts"), F.sum("s").cast("long").alias("successes"))


def semester_success_rate(attempts: DataFrame, students: DataFrame) -> DataFrame:
    """Attempts, successes and success % by the student's semester."""
    per = attempts.groupBy("student_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(_is(SUCCESS)).alias("s"))
    g = per.join(students.select("student_id", "semester"), "student_id").groupBy("semester").agg(
        F.sum("n").cast("long").alias("attempts"), F.sum("s").cast("long").alias("successes"))
    return g.withColumn("success_pct", pct_half_up(F.col("successes"), F.col("attempts"))).orderBy("semester")


def campus_mismatch(attempts: DataFrame, students: DataFrame) -> DataFrame:
    """Latency when students are served by their home campus or another."""
    per = attempts.groupBy("student_id", F.col("campus").alias("served_campus")).agg(
        F.count(F.lit(1)).alias("n"), cents_sum("latency_ms").alias("c"), F.count("latency_ms").alias("m"))
    j = per.join(students.select("student_id", F.col("campus").alias("home_campus")), "student_id")
    g = j.groupBy("home_campus", "served_campus").agg(
        F.sum("n").cast("long").alias("attempts"), F.sum("c").alias("c"), F.sum("m").alias("m"))
    same = F.coalesce(F.col("home_campus") == F.col("served_campus"), F.lit(False))
    return g.select("home_campus", "served_campus", "attempts",
                    mean_from_parts(F.col("c"), F.col("m")).alias("mean_latency_ms"), same.alias("same_campus"))


def course_capacity_pressure(attempts: DataFrame, courses: DataFrame) -> DataFrame:
    """Per catalogue course (with or without attempts): demand against seats."""
    pairs = attempts.groupBy("course_code", "student_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_is(SUCCESS)).alias("s"))
    per = pairs.groupBy("course_code").agg(
        F.sum("n").cast("long").alias("attempts"), F.count("student_id").alias("distinct_students"),
        F.sum("s").cast("long").alias("successes"))
    j = courses.select("course_code", "capacity").join(per, "course_code", "left")
    zero = F.lit(0).cast("long")
    j = j.select("course_code", "capacity",
                 F.coalesce("attempts", zero).alias("attempts"),
                 F.coalesce("distinct_students", zero).alias("distinct_students"),
                 F.coalesce("successes", zero).alias("successes"))
    seats = F.col("capacity").cast("double")
    return j.withColumn("attempts_per_seat", F.when(seats != 0, F.col("attempts") / seats)) \
        .withColumn("students_per_seat", F.when(seats != 0, F.col("distinct_students") / seats))


# ---------------------------------------------------------------- entry points

def _silver(spark: SparkSession, raw_root: str) -> SilverInputs:
    return SilverInputs(spark, raw_root)


def campus_hour_latency_job(spark, raw_root):
    return campus_hour_latency(_silver(spark, raw_root).attempts)


def day_part_outcomes_job(spark, raw_root):
    return day_part_outcomes(_silver(spark, raw_root).attempts)


def daily_success_trend_job(spark, raw_root):
    return daily_success_trend(_silver(spark, raw_root).attempts)


def student_retry_leaders_job(spark, raw_root):
    return student_retry_leaders(_silver(spark, raw_root).attempts)


def student_activity_summary_job(spark, raw_root):
    return student_activity_summary(_silver(spark, raw_root).attempts)


def retry_chains_job(spark, raw_root):
    return retry_chains(_silver(spark, raw_root).attempts)


def attempt_bursts_job(spark, raw_root):
    return attempt_bursts(_silver(spark, raw_root).attempts)


def latency_outliers_job(spark, raw_root):
    return latency_outliers(_silver(spark, raw_root).attempts)


def latency_percentiles_by_campus_job(spark, raw_root):
    return latency_percentiles_by_campus(_silver(spark, raw_root).attempts)


def course_latency_median_job(spark, raw_root):
    return course_latency_median(_silver(spark, raw_root).attempts)


def outcome_flag_consistency_job(spark, raw_root):
    return outcome_flag_consistency(_silver(spark, raw_root).attempts)


def approx_distinct_students_per_course_job(spark, raw_root):
    return approx_distinct_students_per_course(_silver(spark, raw_root).attempts)


def approx_distinct_students_per_hour_job(spark, raw_root):
    return approx_distinct_students_per_hour(_silver(spark, raw_root).attempts)


def approx_top_courses_job(spark, raw_root):
    return approx_top_courses(_silver(spark, raw_root).attempts)


def hot_course_share_job(spark, raw_root):
    return hot_course_share(_silver(spark, raw_root).attempts)


def late_attempts_job(spark, raw_root):
    return late_attempts(read_raw(spark, raw_root, "attempts"))


def orphan_attempts_job(spark, raw_root):
    s = _silver(spark, raw_root)
    return orphan_attempts(s.attempts, s.students, s.courses)


def cross_faculty_attempts_job(spark, raw_root):
    s = _silver(spark, raw_root)
    return cross_faculty_attempts(s.attempts, s.students, s.courses)


def semester_success_rate_job(spark, raw_root):
    s = _silver(spark, raw_root)
    return semester_success_rate(s.attempts, s.students)


def campus_mismatch_job(spark, raw_root):
    s = _silver(spark, raw_root)
    return campus_mismatch(s.attempts, s.students)


def course_capacity_pressure_job(spark, raw_root):
    s = _silver(spark, raw_root)
    return course_capacity_pressure(s.attempts, s.courses)


# ---------------------------------------------------------------- reference SQL

_DP = ("CASE WHEN hour(attempted_at) >= 6 AND hour(attempted_at) < 12 THEN 'MORNING' "
       "WHEN hour(attempted_at) >= 12 AND hour(attempted_at) < 18 THEN 'AFTERNOON' ELSE 'NIGHT' END")
_MEAN = mean_sql(f"sum({cents_sql('latency_ms')})", "count(latency_ms)")

CAMPUS_HOUR_LATENCY_SQL = SILVER_SQL_CTES + f"""
SELECT campus, CAST(hour(attempted_at) AS INTEGER) AS hour, count(*) AS attempts, {_MEAN} AS mean_latency_ms,
       count(*) FILTER (WHERE had_timeout) AS timeouts
FROM silver_attempts WHERE campus IS NOT NULL GROUP BY 1, 2"""

DAY_PART_OUTCOMES_SQL = SILVER_SQL_CTES + f"""
SELECT day_part, outcome, attempts,
       CAST(attempts * 100 AS DOUBLE) / sum(attempts) OVER (PARTITION BY day_part) AS pct_of_day_part
FROM (SELECT {_DP} AS day_part, outcome, count(*) AS attempts FROM silver_attempts GROUP BY 1, 2)"""

DAILY_SUCCESS_TREND_SQL = SILVER_SQL_CTES + f"""
SELECT CAST(attempted_at AS DATE) AS attempt_date, count(*) AS attempts,
       count(*) FILTER (WHERE outcome = 'SUCCESS') AS successes, count(*) FILTER (WHERE had_timeout) AS timeouts,
       {pct2_sql("count(*) FILTER (WHERE outcome = 'SUCCESS')", 'count(*)')} AS success_pct
FROM silver_attempts GROUP BY 1 ORDER BY 1"""

STUDENT_RETRY_LEADERS_SQL = SILVER_SQL_CTES + """
SELECT student_id, count(*) FILTER (WHERE had_retry) AS retries, count(*) AS attempts,
       count(DISTINCT course_code) AS distinct_courses
FROM silver_attempts GROUP BY 1 ORDER BY retries DESC, student_id LIMIT 20"""

STUDENT_ACTIVITY_SUMMARY_SQL = SILVER_SQL_CTES + """
SELECT student_id, count(*) AS attempts, count(DISTINCT course_code) AS distinct_courses,
       count(*) FILTER (WHERE outcome = 'SUCCESS') AS successes,
       min(attempted_at) AS first_attempt_at, max(attempted_at) AS last_attempt_at
FROM silver_attempts GROUP BY 1"""

RETRY_CHAINS_SQL = SILVER_SQL_CTES + """
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY student_id, course_code ORDER BY attempted_at, attempt_id) AS pos
  FROM silver_attempts),
firsts AS (
  SELECT student_id, course_code, min(pos) AS pos FROM ordered WHERE outcome = 'SUCCESS' GROUP BY 1, 2)
SELECT o.student_id, o.course_code, count(*) AS attempts, min(o.attempted_at) AS first_attempt_at,
       min(o.attempted_at) FILTER (WHERE o.pos = f.pos) AS first_success_at,
       CAST(max(f.pos) AS BIGINT) AS attempts_to_success,
       CAST(epoch_us(min(o.attempted_at) FILTER (WHERE o.pos = f.pos)) - epoch_us(min(o.attempted_at)) AS DOUBLE)
         / 1000000 AS seconds_to_success
FROM ordered o LEFT JOIN firsts f ON o.student_id = f.student_id AND o.course_code = f.course_code
GROUP BY 1, 2"""

ATTEMPT_BURSTS_SQL = SILVER_SQL_CTES + """
, gaps AS (
  SELECT *, CASE WHEN lag(attempted_at) OVER w IS NULL
                   OR epoch_us(attempted_at) - epoch_us(lag(attempted_at) OVER w) > 600000000 THEN 1 ELSE 0 END AS new_burst
  FROM silver_attempts WINDOW w AS (PARTITION BY student_id ORDER BY attempted_at)),
bursts AS (
  SELECT *, sum(new_burst) OVER (PARTITION BY student_id ORDER BY attempted_at
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst FROM gaps)
SELECT student_id, min(attempted_at) AS burst_start, max(attempted_at) AS burst_end, count(*) AS attempts,
       count(DISTINCT course_code) AS distinct_courses, count(*) FILTER (WHERE outcome = 'SUCCESS') AS successes
FROM bursts GROUP BY student_id, burst"""

OUTCOME_FLAG_CONSISTENCY_SQL = SILVER_SQL_CTES + """
SELECT outcome, had_retry, had_timeout, count(*) AS attempts,
       coalesce(had_retry = coalesce(outcome = 'RETRY', false)
                AND had_timeout = coalesce(outcome = 'TIMEOUT', false), false) AS consistent
FROM silver_attempts GROUP BY 1, 2, 3"""

COURSE_LATENCY_MEDIAN_SQL = SILVER_SQL_CTES + """
SELECT course_code, max(n) AS attempts, min(latency_ms) FILTER (WHERE 2 * cum >= n) AS median_latency_ms,
       max(latency_ms) AS max_latency_ms
FROM (SELECT course_code, latency_ms,
             count(*) OVER (PARTITION BY course_code ORDER BY latency_ms
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             count(*) OVER (PARTITION BY course_code) AS n
      FROM silver_attempts)
GROUP BY 1"""

HOT_COURSE_SHARE_SQL = SILVER_SQL_CTES + """
SELECT CAST(rank AS INTEGER) AS rank, course_code, attempts,
       CAST(attempts * 100 AS DOUBLE) / total AS share_pct, CAST(cum * 100 AS DOUBLE) / total AS cumulative_pct
FROM (SELECT course_code, attempts,
             row_number() OVER (ORDER BY attempts DESC, course_code) AS rank,
             sum(attempts) OVER (ORDER BY attempts DESC, course_code ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(attempts) OVER () AS total
      FROM (SELECT course_code, count(*) AS attempts FROM silver_attempts GROUP BY 1))
WHERE rank <= 5 ORDER BY rank"""

LATE_ATTEMPTS_SQL = """
SELECT attempt_id, min(attempted_at) AS attempted_at, received_at,
       CAST(min(epoch_us(received_at) - epoch_us(attempted_at)) AS DOUBLE) / 1000000 AS delay_seconds
FROM attempts
WHERE attempted_at IS NOT NULL AND epoch_us(received_at) - epoch_us(attempted_at) > 600000000
GROUP BY attempt_id, received_at"""

ORPHAN_ATTEMPTS_SQL = SILVER_SQL_CTES + """
SELECT a.attempt_id, a.student_id, a.course_code, s.student_id IS NULL AS missing_student,
       c.course_code IS NULL AS missing_course
FROM silver_attempts a LEFT JOIN silver_students s ON a.student_id = s.student_id
LEFT JOIN silver_courses c ON a.course_code = c.course_code
WHERE s.student_id IS NULL OR c.course_code IS NULL"""

CROSS_FACULTY_ATTEMPTS_SQL = SILVER_SQL_CTES + """
SELECT s.faculty AS student_faculty, c.faculty AS course_faculty, count(*) AS attempts,
       count(*) FILTER (WHERE a.outcome = 'SUCCESS') AS successes
FROM silver_attempts a JOIN silver_students s ON a.student_id = s.student_id
JOIN silver_courses c ON a.course_code = c.course_code GROUP BY 1, 2"""

SEMESTER_SUCCESS_RATE_SQL = SILVER_SQL_CTES + f"""
SELECT s.semester, count(*) AS attempts, count(*) FILTER (WHERE a.outcome = 'SUCCESS') AS successes,
       {pct2_sql("count(*) FILTER (WHERE a.outcome = 'SUCCESS')", 'count(*)')} AS success_pct
FROM silver_attempts a JOIN silver_students s ON a.student_id = s.student_id GROUP BY 1 ORDER BY 1"""

CAMPUS_MISMATCH_SQL = SILVER_SQL_CTES + f"""
SELECT s.campus AS home_campus, a.campus AS served_campus, count(*) AS attempts,
       {mean_sql(f"sum({cents_sql('a.latency_ms')})", 'count(a.latency_ms)')} AS mean_latency_ms,
       coalesce(s.campus = a.campus, false) AS same_campus
FROM silver_attempts a JOIN silver_students s ON a.student_id = s.student_id GROUP BY 1, 2"""

COURSE_CAPACITY_PRESSURE_SQL = SILVER_SQL_CTES + """
SELECT c.course_code, c.capacity, coalesce(p.attempts, 0) AS attempts,
       coalesce(p.distinct_students, 0) AS distinct_students, coalesce(p.successes, 0) AS successes,
       CASE WHEN c.capacity <> 0 THEN CAST(coalesce(p.attempts, 0) AS DOUBLE) / c.capacity END AS attempts_per_seat,
       CASE WHEN c.capacity <> 0 THEN CAST(coalesce(p.distinct_students, 0) AS DOUBLE) / c.capacity END AS students_per_seat
FROM silver_courses c LEFT JOIN (
  SELECT course_code, count(*) AS attempts, count(DISTINCT student_id) AS distinct_students,
         count(*) FILTER (WHERE outcome = 'SUCCESS') AS successes FROM silver_attempts GROUP BY 1) p
ON c.course_code = p.course_code"""

APPROX_TOP_COURSES_SQL = SILVER_SQL_CTES + """
SELECT course_code, n AS approx_attempts FROM (
  SELECT course_code, count(*) AS n, sum(count(*)) OVER () AS total FROM silver_attempts GROUP BY 1)
WHERE n >= 0.01 * total"""
