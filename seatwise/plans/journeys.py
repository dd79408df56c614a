"""Students' ways to a seat: their attempts at each course in order, where they turn when
a course is full, and what campus outages cost them.

Attempts are ordered by time, then attempt id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from seatwise.functions import epoch_micros, hour_start, minute_window_start
from seatwise.plans.reports import course_contention_job
from seatwise.plans.silver import SILVER_SQL_CTES, clean_attempts
from seatwise.sources.raw import read_raw


def _moment() -> Column:
    """An attempt's place in the order."""
    return F.struct("attempted_at", "attempt_id")


# ---------------------------------------------------------------- way to a seat

def student_attempt_funnel(attempts: DataFrame, contended: DataFrame) -> DataFrame:
    """Per student and course: all outcomes in order, and the seconds from the first attempt
    to the first success.  `contended` has the codes of the courses to mark (course_code)."""
    steps = F.array_sort(F.collect_list(F.struct("attempted_at", "attempt_id", "outcome")))
    ways = attempts.withColumn("micros", epoch_micros("attempted_at")).groupBy("student_id", "course_code").agg(
        F.count(F.lit(1)).alias("attempts"), F.transform(steps, lambda step: step["outcome"]).alias("outcome_path"),
        F.min("attempted_at").alias("first_attempt_at"), F.min(F.when(F.col("outcome") == "SUCCESS", F.col("attempted_at"))).alias("seat_at"),
        ((F.min(F.when(F.col("outcome") == "SUCCESS", F.col("micros"))) - F.min("micros")) / 1e6).alias("seconds_to_seat"))
    marked = contended.select("course_code", F.lit(True).alias("_contended")).distinct()
    return ways.join(marked, "course_code", "left").select(
        "student_id", "course_code", F.coalesce("_contended", F.lit(False)).alias("contended"), "attempts", "outcome_path",
        "first_attempt_at", "seat_at", "seconds_to_seat")


def student_attempt_funnel_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return student_attempt_funnel(clean_attempts(read_raw(spark, raw_root, "attempts")), course_contention_job(spark, raw_root))


# ---------------------------------------------------------------- where students turn

def course_substitutes(attempts: DataFrame) -> DataFrame:
    """Per full course and the course that its refused students tried next: how many went that
    way, how many of them got a seat there, and their share of all refused at the full course.

    What follows an attempt is the student's next change of course.  Changes are found within
    the hours of a student, so that a very active one is spread over many tasks; an hour's last
    attempts take theirs from the student's later hours, of which there is one row each."""
    hour = Window.partitionBy("student_id", "hour").orderBy("attempted_at", "attempt_id")
    ordered = (attempts.select("student_id", "attempt_id", "course_code", "attempted_at", "outcome").withColumn("hour", hour_start("attempted_at"))
               .withColumn("changes", F.lag("course_code").over(hour) != F.col("course_code")))
    step = F.struct("attempted_at", "attempt_id", "course_code")
    ordered = ordered.withColumn("next", F.min(F.when(F.col("changes"), step)).over(hour.rowsBetween(1, Window.unboundedFollowing)))

    hours = ordered.groupBy("student_id", "hour").agg(
        F.min(step).alias("first"), F.max(step).alias("last"), F.min(F.when(F.col("changes"), step)).alias("change"))
    by_hour = Window.partitionBy("student_id").orderBy("hour")
    entered = F.when(F.lag("last").over(by_hour)["course_code"] != F.col("first.course_code"), F.col("first")).otherwise(F.col("change"))
    later = (hours.withColumn("entered", entered)
             .select("student_id", "hour", F.min("entered").over(by_hour.rowsBetween(1, Window.unboundedFollowing)).alias("later")))

    tried = ordered.groupBy("student_id", "course_code").agg(
        F.min(F.when(F.col("outcome") == "FULL", F.struct("attempted_at", "attempt_id", "hour", "next"))).alias("refusal"),
        F.max(F.when(F.col("outcome") == "SUCCESS", _moment())).alias("seated_at"))
    refused = (tried.where("refusal is not null").select("student_id", F.col("course_code").alias("full_course"), "refusal.hour", "refusal.next")
               .join(later, ["student_id", "hour"])
               .select("student_id", "full_course", F.coalesce("next", "later").alias("next"))
               .select("student_id", "full_course", F.col("next.course_code").alias("next_course"),
                       F.struct("next.attempted_at", "next.attempt_id").alias("went_at")))
    seats = tried.where("seated_at is not null").select("student_id", F.col("course_code").alias("next_course"), "seated_at")
    ways = refused.join(seats, ["student_id", "next_course"], "left").groupBy("full_course", "next_course").agg(
        F.count(F.lit(1)).alias("students"), F.count_if(F.col("seated_at") >= F.col("went_at")).alias("seated"))
    everyone = F.sum("students").over(Window.partitionBy("full_course"))
    return ways.withColumn("share", F.col("students") / everyone)


def course_substitutes_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return course_substitutes(clean_attempts(read_raw(spark, raw_root, "attempts")))


# ---------------------------------------------------------------- outages

def outage_impact(attempts: DataFrame, min_attempts: int = 20, min_share: float = 0.15) -> DataFrame:
    """Per campus outage: its attempts and timeouts, and what became of the requests (a student
    and a course) that timed out in it.

    A 15-minute window of a campus is bad from `min_attempts` attempts and a share of timeouts
    of `min_share`; bad windows in a row are one outage.  A request counts as already seated if
    it had a success before it first timed out in the outage."""
    window = minute_window_start("attempted_at", 15)
    windows = (attempts.where("campus is not null").groupBy("campus", window.alias("window"))
               .agg(F.count(F.lit(1)).alias("attempts"), F.count_if("had_timeout").alias("timeouts"))
               .where((F.col("attempts") >= min_attempts) & (F.col("timeouts") / F.col("attempts") >= min_share)))
    # at most one row per campus and quarter of an hour from here on
    before = Window.partitionBy("campus").orderBy("window")
    quarter = F.expr("INTERVAL '15' MINUTE")
    starts = F.when(F.coalesce(F.lag("window").over(before) + quarter != F.col("window"), F.lit(True)), F.col("window"))
    windows = windows.withColumn("starts", starts).withColumn("started_at", F.last("starts", ignorenulls=True).over(before))
    outages = windows.groupBy("campus", "started_at").agg(
        (F.max("window") + quarter).alias("ended_at"), F.sum("attempts").alias("attempts"), F.sum("timeouts").alias("timeouts"))

    hit = (attempts.where("had_timeout").withColumn("window", window).join(windows.select("campus", "window", "started_at"), ["campus", "window"])
           .groupBy("campus", "started_at", "student_id", "course_code").agg(F.min(_moment()).alias("hit_at")))
    seats = attempts.where("outcome = 'SUCCESS'").groupBy("student_id", "course_code").agg(F.min(_moment()).alias("seated_at"))
    fates = hit.join(seats, ["student_id", "course_code"], "left").groupBy("campus", "started_at").agg(
        F.count(F.lit(1)).alias("requests_hit"), F.count_if(F.col("seated_at") < F.col("hit_at")).alias("already_seated"),
        F.count_if(F.col("seated_at") >= F.col("hit_at")).alias("seated_later"), F.count_if(F.col("seated_at").isNull()).alias("never_seated"))
    return outages.join(fates, ["campus", "started_at"]).select(
        "campus", "started_at", "ended_at", "attempts", "timeouts", "requests_hit", "already_seated", "seated_later", "never_seated")


def outage_impact_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return outage_impact(clean_attempts(read_raw(spark, raw_root, "attempts")))


# ---------------------------------------------------------------- reference SQL

STUDENT_ATTEMPT_FUNNEL_SQL = SILVER_SQL_CTES + """
, contended AS (
  SELECT a.course_code FROM silver_attempts a JOIN silver_courses c ON a.course_code = c.course_code
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
SELECT student_id, course_code, course_code IN (FROM contended) AS contended, count(*) AS attempts,
       list(outcome ORDER BY attempted_at, attempt_id) AS outcome_path, min(attempted_at) AS first_attempt_at,
       min(attempted_at) FILTER (WHERE outcome = 'SUCCESS') AS seat_at,
       (epoch_us(min(attempted_at) FILTER (WHERE outcome = 'SUCCESS')) - epoch_us(min(attempted_at))) / 1e6 AS seconds_to_seat
FROM silver_attempts GROUP BY 1, 2"""

COURSE_SUBSTITUTES_SQL = SILVER_SQL_CTES + """
, moments AS (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY attempted_at, attempt_id) AS n FROM silver_attempts),
refused AS (SELECT student_id, course_code, min(n) AS n FROM moments WHERE outcome = 'FULL' GROUP BY 1, 2),
went AS (
  SELECT r.student_id, r.course_code AS full_course, min(m.n) AS n, arg_min(m.course_code, m.n) AS next_course
  FROM refused r LEFT JOIN moments m ON m.student_id = r.student_id AND m.n > r.n AND m.course_code <> r.course_code GROUP BY 1, 2),
ways AS (
  SELECT full_course, next_course, count(*) AS students, count(*) FILTER (WHERE EXISTS (
    FROM moments m WHERE m.student_id = w.student_id AND m.course_code = w.next_course AND m.n >= w.n AND m.outcome = 'SUCCESS')) AS seated
  FROM went w GROUP BY 1, 2)
SELECT *, students / sum(students) OVER (PARTITION BY full_course) AS share FROM ways"""

OUTAGE_IMPACT_SQL = SILVER_SQL_CTES + """
, timed AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, attempted_at) AS quarter FROM silver_attempts),
bad AS (
  SELECT campus, quarter, quarter - INTERVAL 15 MINUTE * row_number() OVER (PARTITION BY campus ORDER BY quarter) AS island
  FROM timed WHERE campus IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 20 AND count(*) FILTER (WHERE had_timeout) / count(*) >= 0.15),
outages AS (SELECT campus, min(quarter) AS started_at, max(quarter) + INTERVAL 15 MINUTE AS ended_at FROM bad GROUP BY campus, island),
inside AS (
  SELECT o.*, t.* EXCLUDE (campus) FROM outages o JOIN timed t ON t.campus = o.campus AND attempted_at >= started_at AND attempted_at < ended_at),
hit AS (
  SELECT campus, started_at, student_id, course_code, min((attempted_at, attempt_id)) AS hit_at
  FROM inside WHERE had_timeout GROUP BY 1, 2, 3, 4),
seats AS (
  SELECT student_id, course_code, min((attempted_at, attempt_id)) AS seated_at FROM silver_attempts WHERE outcome = 'SUCCESS' GROUP BY 1, 2),
fates AS (
  SELECT campus, started_at, count(*) AS requests_hit, count(*) FILTER (WHERE seated_at < hit_at) AS already_seated,
         count(*) FILTER (WHERE seated_at >= hit_at) AS seated_later, count(*) FILTER (WHERE seated_at IS NULL) AS never_seated
  FROM hit LEFT JOIN seats USING (student_id, course_code) GROUP BY 1, 2)
SELECT campus, started_at, any_value(ended_at) AS ended_at, count(*) AS attempts, count(*) FILTER (WHERE had_timeout) AS timeouts,
       any_value(requests_hit) AS requests_hit, any_value(already_seated) AS already_seated,
       any_value(seated_later) AS seated_later, any_value(never_seated) AS never_seated
FROM inside JOIN fates USING (campus, started_at) GROUP BY 1, 2"""
