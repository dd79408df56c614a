"""How the system and the demand respond to load: latency by how busy it was, and the rush
that follows each release of seats.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from seatwise.functions import cents_sum, epoch_micros, mean_from_parts
from seatwise.plans.silver import SILVER_SQL_CTES, cents_sql, clean_attempts, mean_sql
from seatwise.sources.raw import read_raw


def latency_under_load(attempts: DataFrame, window: dt.timedelta = dt.timedelta(seconds=60)) -> DataFrame:
    """Per campus and load: attempts, mean latency, timeouts and their percentage.

    An attempt's load is the number of attempts anywhere that began within `window` before it,
    not at the same moment; loads are grouped by powers of two.  Attempts are counted per moment
    first.  They add to the load from their moment on and leave it `window` later, so a running sum
    gives every load in one pass, however many attempts a window holds.  Time is cut into blocks as
    long as the window, each summed on its own: it starts with the attempts that leave during it."""
    span = window // dt.timedelta(microseconds=1)
    moments = attempts.withColumn("at", epoch_micros("attempted_at")).groupBy("at", "campus").agg(
        F.count(F.lit(1)).alias("n"), cents_sum("latency_ms").alias("cents"), F.count("latency_ms").alias("timed"),
        F.count_if("had_timeout").alias("timeouts"))
    changes = (moments.withColumn("leaves", F.explode(F.array(F.lit(False), F.lit(True))))
               .withColumn("at", F.when(F.col("leaves"), F.col("at") + span).otherwise(F.col("at")))
               .withColumn("block", F.floor(F.col("at") / span)))
    block = Window.partitionBy("block").orderBy("at")
    at_start = F.sum(F.when(F.col("leaves"), F.col("n")).otherwise(0)).over(block.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    since = F.sum(F.when(F.col("leaves"), -F.col("n")).otherwise(F.col("n"))).over(block.rangeBetween(Window.unboundedPreceding, -1))
    loaded = changes.withColumn("load", at_start + F.coalesce(since, F.lit(0))).where("not leaves")
    power = F.when(F.col("load") > 0, F.expr("shiftleft(1L, length(bin(load)) - 1)")).otherwise(0)
    return (loaded.groupBy("campus", power.alias("load_from"))
            .agg(F.sum("n").alias("attempts"), F.sum("cents").alias("cents"), F.sum("timed").alias("timed"), F.sum("timeouts").alias("timeouts"))
            .select("campus", "load_from", "attempts", mean_from_parts(F.col("cents"), F.col("timed")).alias("mean_latency_ms"), "timeouts",
                    (100 * F.col("timeouts") / F.col("attempts")).alias("timeout_pct")))


def latency_under_load_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return latency_under_load(clean_attempts(read_raw(spark, raw_root, "attempts")))


#: Hours of each day at which seats are released.
RELEASE_HOURS = (8, 14)


def release_before(ts: str, hours: Sequence[int] = RELEASE_HOURS) -> Column:
    """The latest release at or before a time: today's, or the previous day's last."""
    today = F.to_date(ts)
    at = F.timestamp_add("HOUR", F.lit(max(hours) - 24), today.cast("timestamp_ntz"))
    for hour in sorted(hours):
        at = F.when(F.hour(ts) >= hour, F.timestamp_add("HOUR", F.lit(hour), today.cast("timestamp_ntz"))).otherwise(at)
    return at


def course_seat_release_response(attempts: DataFrame, minutes: int = 15, hours: Sequence[int] = RELEASE_HOURS) -> DataFrame:
    """Per seat release and course: all attempts up to the next release, those of the first
    `minutes` by outcome, and the seconds until the first rejection."""
    released = attempts.withColumn("release_at", release_before("attempted_at", hours))
    released = released.withColumn("after", epoch_micros("attempted_at") - epoch_micros("release_at"))
    early = F.col("after") < minutes * 60_000_000
    return released.groupBy("release_at", "course_code").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(early).alias("early_attempts"),
        F.count_if(early & (F.col("outcome") == "SUCCESS")).alias("early_successes"),
        F.count_if(early & (F.col("outcome") == "FULL")).alias("early_rejections"),
        F.count_if(early & F.col("had_retry")).alias("early_retries"), F.count_if(early & F.col("had_timeout")).alias("early_timeouts"),
        (F.min(F.when(F.col("outcome") == "FULL", F.col("after"))) / 1e6).alias("seconds_to_first_rejection"))


def course_seat_release_response_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return course_seat_release_response(clean_attempts(read_raw(spark, raw_root, "attempts")))


# ---------------------------------------------------------------- reference SQL

LATENCY_UNDER_LOAD_SQL = SILVER_SQL_CTES + f"""
, loads AS (
  SELECT *, count(*) OVER (ORDER BY epoch_us(attempted_at) RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING) AS load FROM silver_attempts)
SELECT campus, CASE WHEN load = 0 THEN 0 ELSE 1::BIGINT << (length(bin(load)) - 1) END AS load_from, count(*) AS attempts,
       {mean_sql(f"sum({cents_sql('latency_ms')})", 'count(latency_ms)')} AS mean_latency_ms,
       count(*) FILTER (WHERE had_timeout) AS timeouts, 100 * count(*) FILTER (WHERE had_timeout) / count(*) AS timeout_pct
FROM loads GROUP BY 1, 2"""

COURSE_SEAT_RELEASE_RESPONSE_SQL = SILVER_SQL_CTES + """
, released AS (
  SELECT *, CASE WHEN hour(attempted_at) >= 14 THEN date_trunc('day', attempted_at) + INTERVAL 14 HOUR
                 WHEN hour(attempted_at) >= 8 THEN date_trunc('day', attempted_at) + INTERVAL 8 HOUR
                 ELSE date_trunc('day', attempted_at) - INTERVAL 10 HOUR END AS release_at
  FROM silver_attempts),
timed AS (SELECT *, attempted_at < release_at + INTERVAL 15 MINUTE AS early FROM released)
SELECT release_at, course_code, count(*) AS attempts, count(*) FILTER (WHERE early) AS early_attempts,
       count(*) FILTER (WHERE early AND outcome = 'SUCCESS') AS early_successes, count(*) FILTER (WHERE early AND outcome = 'FULL') AS early_rejections,
       count(*) FILTER (WHERE early AND had_retry) AS early_retries, count(*) FILTER (WHERE early AND had_timeout) AS early_timeouts,
       (epoch_us(min(attempted_at) FILTER (WHERE outcome = 'FULL')) - epoch_us(release_at)) / 1e6 AS seconds_to_first_rejection
FROM timed GROUP BY release_at, course_code"""
