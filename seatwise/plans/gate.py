"""Quality gate: a day's delivery of attempts reaches Silver only if few of its rows are invalid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from seatwise.plans.silver import SILVER_SQL_CTES, check_attempts, classify_attempts, kept_attempts
from seatwise.sources.lake import Lake, default_lake_root
from seatwise.sources.raw import read_raw, require_valid_schemas

HELD = "held"
_DATE = "delivery_date"


def judge_deliveries(raw: DataFrame, max_invalid_pct: float = 4.0) -> DataFrame:
    """Per delivery (all raw attempts received on one date): rows, invalid rows, their
    percentage, and whether it is 'accepted' or 'held'."""
    pct = 100 * F.col("invalid_rows") / F.col("rows")
    return (check_attempts(raw).groupBy(F.to_date("received_at").alias(_DATE))
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.col("_invalid")).alias("invalid_rows"))
            .withColumn("invalid_pct", pct)
            .withColumn("status", F.when(F.col("invalid_pct") > max_invalid_pct, "held").otherwise("accepted")))


def delivery_quality_gate(spark: SparkSession, lake: Lake, raw: DataFrame, max_invalid_pct: float = 4.0) -> DataFrame:
    """Judge every delivery, keep the held ones aside unchanged (table `attempts` of the layer
    `held`), and write Silver attempts from the accepted ones alone.

    Returns the deliveries with the number of Silver rows that came from each.  The verdicts are
    stored before anything else is written, so that both tables follow the same ones."""
    writer = lake.begin(HELD)
    verdicts = writer.write("deliveries", judge_deliveries(raw, max_invalid_pct))
    received = F.to_date("received_at").eqNullSafe(F.col(_DATE))

    def delivered(status: str) -> DataFrame:
        return raw.join(verdicts.where(F.col("status") == status).select(_DATE), received, "left_semi")

    writer.write("attempts", delivered("held"))
    writer.commit({"max_invalid_pct": max_invalid_pct})

    classified = classify_attempts(delivered("accepted"))
    silver = lake.publish("silver", {"attempts": kept_attempts(classified)}, {"max_invalid_pct": max_invalid_pct}, lake.latest("silver"))
    # Copies of an attempt that arrive together tie, but then they are of one delivery.
    first = classified.where("reason is null").select("attempt_id", F.to_date("received_at").alias("_date"))
    came = lake.read("silver", "attempts", silver).select("attempt_id").join(first, "attempt_id").groupBy("_date").agg(F.count(F.lit(1)).alias("_n"))
    return (verdicts.join(came, F.col(_DATE).eqNullSafe(F.col("_date")), "left")
            .select(_DATE, "rows", "invalid_rows", "invalid_pct", "status", F.coalesce("_n", F.lit(0)).alias("silver_rows")))


def delivery_quality_gate_job(spark: SparkSession, raw_root: str) -> DataFrame:
    require_valid_schemas(spark, raw_root, ("attempts",))
    return delivery_quality_gate(spark, Lake(spark, default_lake_root(spark, raw_root)), read_raw(spark, raw_root, "attempts"))


DELIVERY_QUALITY_GATE_SQL = SILVER_SQL_CTES + """
, deliveries AS (
  SELECT CAST(received_at AS DATE) AS delivery_date, count(*) AS "rows", count(invalid) AS invalid_rows,
         100 * count(invalid) / count(*) AS invalid_pct
  FROM flagged_attempts GROUP BY 1),
first_copies AS (
  SELECT CAST(arg_min(received_at, received_at) AS DATE) AS delivery_date
  FROM flagged_attempts JOIN deliveries ON CAST(received_at AS DATE) = delivery_date
  WHERE invalid IS NULL AND invalid_pct <= 4 GROUP BY attempt_id)
SELECT d.*, CASE WHEN invalid_pct > 4 THEN 'held' ELSE 'accepted' END AS status,
       (SELECT count(*) FROM first_copies f WHERE f.delivery_date = d.delivery_date) AS silver_rows
FROM deliveries d"""
