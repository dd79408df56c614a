"""How each registration day's published figures changed as late records arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from seatwise.functions import pct_half_up
from seatwise.plans.activity import SUCCESS
from seatwise.plans.silver import SILVER_SQL_CTES, classify_attempts, pct2_sql
from seatwise.sources.raw import read_raw

COUNTS = ("attempts", "successes", "timeouts")


def daily_report_restatement(raw: DataFrame) -> DataFrame:
    """Per attempt date and each later midnight: the date's attempts, successes, timeouts and
    success % by what had been received before that midnight.

    Midnights go up to the first one after the last delivery; those before a date's first
    known attempt have no row.  Of the valid copies of an attempt the one received first
    counts, so a later delivery only ever adds attempts.  Each attempt is therefore counted
    once, at the midnight it became known, and a running sum over these few rows gives the
    figures of every midnight."""
    last = raw.agg(F.date_add(F.to_date(F.max("received_at")), 1)).first()[0]
    date = F.to_date("attempted_at")
    known = (classify_attempts(raw).where(F.col("reason").isNull())
             .groupBy(date.alias("attempt_date"), F.greatest(F.date_add(F.to_date("received_at"), 1), F.date_add(date, 1)).alias("known"))
             .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("_outcome") == SUCCESS).alias("successes"),
                  F.count_if("had_timeout").alias("timeouts")))
    of_date = Window.partitionBy("attempt_date").orderBy("known")
    until = F.coalesce(F.date_sub(F.lead("known").over(of_date), 1), F.lit(last), F.col("known"))
    totals = known.select("attempt_date", "known", until.alias("until"), *[F.sum(c).over(of_date).alias(c) for c in COUNTS])
    midnights = F.explode(F.sequence("known", F.greatest("until", "known")))
    return (totals.select("attempt_date", midnights.alias("midnight"), *COUNTS)
            .select("attempt_date", F.col("midnight").cast("timestamp_ntz").alias("known_by"), *COUNTS,
                    pct_half_up(F.col("successes"), F.col("attempts")).alias("success_pct")))


def daily_report_restatement_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return daily_report_restatement(read_raw(spark, raw_root, "attempts"))


# ---------------------------------------------------------------- reference SQL
# States the figures anew for every midnight, from the records known by then.

DAILY_REPORT_RESTATEMENT_SQL = SILVER_SQL_CTES + f"""
, midnights AS (
  SELECT unnest(generate_series(CAST(min(attempted_at) AS DATE)::TIMESTAMP, (SELECT CAST(max(received_at) AS DATE)::TIMESTAMP + INTERVAL 1 DAY FROM attempts),
                                INTERVAL 1 DAY)) AS known_by FROM attempts),
valid AS (SELECT * FROM flagged_attempts WHERE invalid IS NULL),
known AS (
  SELECT m.known_by, v.*, row_number() OVER (PARTITION BY m.known_by, v.attempt_id ORDER BY v.received_at) AS rn
  FROM midnights m JOIN valid v ON v.received_at < m.known_by)
SELECT CAST(attempted_at AS DATE) AS attempt_date, known_by, count(*) AS attempts,
       count(*) FILTER (WHERE c_outcome = 'SUCCESS') AS successes, count(*) FILTER (WHERE had_timeout) AS timeouts,
       {pct2_sql("count(*) FILTER (WHERE c_outcome = 'SUCCESS')", 'count(*)')} AS success_pct
FROM known WHERE rn = 1 AND known_by > CAST(attempted_at AS DATE) GROUP BY 1, 2"""
