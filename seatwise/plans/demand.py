"""Demand on courses: how many attempts are under way at once, and which courses
the same students want.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from seatwise.functions import minute_window_start
from seatwise.plans.silver import SILVER_SQL_CTES, clean_attempts
from seatwise.sources.raw import read_raw

# ---------------------------------------------------------------- attempts in flight


def course_inflight_peaks(attempts: DataFrame) -> DataFrame:
    """Per course: attempts, the most in flight at one moment, the first such moment,
    and the attempts that began while another one was in flight.

    An attempt is in flight from attempted_at until its latency (in whole microseconds)
    is over, the end excluded; without a positive latency it never is.

    A running sum over starts (+1) and ends (-1) gives the number in flight.  It is taken
    within one-minute blocks, so that a hot course is spread over many tasks, and then
    shifted by what was in flight when the block began.  An attempt that is alone when it
    starts has the lowest running sum of all starts in its block, so counting the starts
    at that lowest sum is enough to settle contention once the shift is known.

    Hardly two events share a moment, so they are sorted once and never gathered by moment:
    a task holds its events a single time."""
    span = F.round(F.col("latency_ms") * 1000).cast("long")
    began = F.col("attempted_at")
    start = F.struct(began.alias("at"), F.when(span > 0, 1).otherwise(0).alias("step"))
    end = F.struct(F.timestamp_add("MICROSECOND", span, began).alias("at"), F.lit(-1).alias("step"))
    events = (attempts.select("course_code", F.inline(F.when(span > 0, F.array(start, end)).otherwise(F.array(start))))
              .withColumn("block", minute_window_start("at", 1))
              .repartition("course_code", "block"))

    block = Window.partitionBy("course_code", "block")
    live, idle = F.col("step") == 1, F.col("step") == 0
    # the range takes in all events of the same moment
    levels = events.withColumn("level", F.sum("step").over(block.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    levels = levels.withColumns({"live_least": F.min(F.when(live, F.col("level"))).over(block),
                                 "idle_least": F.min(F.when(idle, F.col("level"))).over(block)})
    blocks = levels.groupBy("course_code", "block").agg(
        F.sum("step").alias("change"), F.count_if(live | idle).alias("attempts"),
        F.max("level").alias("top"), F.min_by("at", F.struct(-F.col("level"), F.col("at"))).alias("top_at"),
        F.first("live_least").alias("live_least"), F.count_if(live & (F.col("level") == F.col("live_least"))).alias("live_n"),
        F.first("idle_least").alias("idle_least"), F.count_if(idle & (F.col("level") == F.col("idle_least"))).alias("idle_n"))

    # one row per course and minute from here on
    before = Window.partitionBy("course_code").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(before), F.lit(0))
    alone = (F.when(F.col("carried") + F.col("live_least") == 1, F.col("live_n")).otherwise(0)
             + F.when(F.col("carried") + F.col("idle_least") == 0, F.col("idle_n")).otherwise(0))
    level = F.col("carried") + F.col("top")
    return (blocks.withColumn("carried", carried).groupBy("course_code")
            .agg(F.sum("attempts").alias("attempts"), F.max(level).alias("peak_in_flight"),
                 F.min_by("top_at", F.struct(-level, F.col("top_at"))).alias("peak_at"), F.sum(alone).alias("alone"))
            .select("course_code", "attempts", "peak_in_flight", F.when(F.col("peak_in_flight") > 0, F.col("peak_at")).alias("peak_at"),
                    (F.col("attempts") - F.col("alone")).alias("contended_attempts")))


def course_inflight_peaks_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return course_inflight_peaks(clean_attempts(read_raw(spark, raw_root, "attempts")))


# ---------------------------------------------------------------- courses wanted together

#: Courses of one student that are paired in one go.
PAIRED = 64


def _pairs(xs: Column, ys: Column) -> Column:
    """A row for each element of one array with each larger element of another."""
    pairs = F.flatten(F.transform(xs, lambda x: F.transform(ys, lambda y: F.struct(x.alias("course_a"), y.alias("course_b")))))
    return F.inline(F.filter(pairs, lambda pair: pair["course_a"] < pair["course_b"]))


def course_pair_demand(attempts: DataFrame) -> DataFrame:
    """Per pair of courses that at least one student tried both of: how many tried both,
    how many tried one of them at least, and the ratio of the two.

    A student's sorted courses are cut into slices of at most PAIRED, and each pair of slices
    is paired on its own.  Those of students with several slices are dealt out again, so that
    one who tried every course is spread over many tasks.  Pairs are counted before they move."""
    wants = attempts.select("student_id", "course_code").distinct()
    students = (wants.groupBy("student_id").agg(F.array_sort(F.collect_set("course_code")).alias("courses"))
                .withColumn("last", F.ceil(F.size("courses") / PAIRED).cast("int") - 1))
    few = students.where("last = 0").select(_pairs(F.col("courses"), F.col("courses")))
    part = lambda i: F.slice("courses", F.col(i) * PAIRED + 1, F.lit(PAIRED))
    many = (students.where("last > 0").withColumn("i", F.explode(F.sequence(F.lit(0), "last")))
            .withColumn("j", F.explode(F.sequence("i", "last")))
            .select("student_id", "i", "j", part("i").alias("xs"), part("j").alias("ys"))
            .repartition("student_id", "i", "j").select(_pairs(F.col("xs"), F.col("ys"))))
    both = few.unionAll(many).groupBy("course_a", "course_b").agg(F.count(F.lit(1)).alias("students_both"))
    wanted = wants.groupBy("course_code").agg(F.count(F.lit(1)).alias("n"))
    either = F.col("n_a") + F.col("n_b") - F.col("students_both")
    return (both.join(wanted.toDF("course_a", "n_a"), "course_a").join(wanted.toDF("course_b", "n_b"), "course_b")
            .select("course_a", "course_b", "students_both", either.alias("students_either"),
                    (F.col("students_both") / either).alias("overlap")))


def course_pair_demand_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return course_pair_demand(clean_attempts(read_raw(spark, raw_root, "attempts")))


# ---------------------------------------------------------------- reference SQL

COURSE_INFLIGHT_PEAKS_SQL = SILVER_SQL_CTES + """
, spans AS (
  SELECT attempt_id, course_code, attempted_at AS began,
         attempted_at + to_microseconds(CAST(round(latency_ms * 1000) AS BIGINT)) AS ended
  FROM silver_attempts),
events AS (
  SELECT course_code, moment, sum(step) AS step FROM (
    SELECT course_code, began AS moment, 1 AS step FROM spans WHERE ended > began
    UNION ALL SELECT course_code, ended, -1 FROM spans WHERE ended > began) GROUP BY 1, 2),
levels AS (
  SELECT course_code, moment, sum(step) OVER (PARTITION BY course_code ORDER BY moment) AS level FROM events),
peaks AS (
  SELECT course_code, max(level) AS peak, arg_min(moment, (-level, moment)) AS moment FROM levels GROUP BY 1),
found AS (
  SELECT s.course_code, coalesce(l.level, 0) - (s.ended > s.began)::INT AS others
  FROM spans s ASOF LEFT JOIN levels l ON s.course_code = l.course_code AND s.began >= l.moment)
SELECT f.course_code, count(*) AS attempts, CAST(coalesce(max(p.peak), 0) AS BIGINT) AS peak_in_flight,
       max(p.moment) AS peak_at, count(*) FILTER (WHERE f.others > 0) AS contended_attempts
FROM found f LEFT JOIN peaks p ON f.course_code = p.course_code GROUP BY 1"""

COURSE_PAIR_DEMAND_SQL = SILVER_SQL_CTES + """
, wants AS (SELECT DISTINCT student_id, course_code FROM silver_attempts),
wanted AS (SELECT course_code, count(*) AS n FROM wants GROUP BY 1),
pairs AS (
  SELECT a.course_code AS course_a, b.course_code AS course_b, count(*) AS students_both
  FROM wants a JOIN wants b ON a.student_id = b.student_id AND a.course_code < b.course_code GROUP BY 1, 2)
SELECT course_a, course_b, students_both, a.n + b.n - students_both AS students_either,
       students_both / (a.n + b.n - students_both) AS overlap
FROM pairs JOIN wanted a ON course_a = a.course_code JOIN wanted b ON course_b = b.course_code"""
