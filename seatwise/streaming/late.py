"""Diverting rows that arrive behind the stream's event-time watermark.

A row's watermark is the latest attempt time in all earlier deliveries minus the
allowed lateness.  A delivery is what one cleaning batch emitted, however many
files it was written as and however many of them a micro-batch here takes.  Rows
older than their watermark go to the late table, the others to the on-time table.
A replayed micro-batch appends identical rows, which reads collapse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from seatwise.functions import epoch_micros
from seatwise.streaming.changelog import keep_state_on_disk

DEFAULT_LATENESS = dt.timedelta(hours=1)


def _watermarks(maxes: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """One row per delivery: the watermark that the deliveries before it set."""
    before = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    latest = maxes.groupBy("delivery").agg(F.max("max_attempted_at").alias("latest"))
    return latest.select("delivery", (F.max("latest").over(before) - F.lit(lateness)).alias("watermark"))


def start_late_split(silver_stream: DataFrame, output_dir: str, checkpoint: str,
                     lateness: dt.timedelta = DEFAULT_LATENESS, available_now: bool = True) -> StreamingQuery:
    """Split a stream of Silver attempts that carries batch_id, the delivery of each row."""
    spark = silver_stream.sparkSession
    keep_state_on_disk(spark)
    maxes, rows = f"{output_dir}/batch_max", f"{output_dir}/rows"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumnRenamed("batch_id", "delivery")
        batch.groupBy("delivery").agg(F.max("attempted_at").alias("max_attempted_at")).write.mode("append").parquet(maxes)
        known = spark.read.schema("delivery long, max_attempted_at timestamp_ntz").parquet(maxes)
        tagged = (batch.join(F.broadcast(_watermarks(known, lateness)), "delivery", "left")
                  .withColumn("late", F.coalesce(F.col("attempted_at") < F.col("watermark"), F.lit(False)))
                  .withColumnRenamed("delivery", "batch_id"))
        tagged.write.mode("append").partitionBy("late").parquet(rows)

    w = silver_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_late_rows(spark: SparkSession, output_dir: str, late: bool = True) -> DataFrame:
    """Rows diverted as late (or kept as on time), with how far behind the
    watermark they arrived."""
    r = spark.read.parquet(f"{output_dir}/rows").where(F.col("late") == F.lit(late)) \
        .dropDuplicates(["attempt_id", "batch_id"])
    behind = (epoch_micros("watermark") - epoch_micros("attempted_at")) / F.lit(1e6)
    return r.select("attempt_id", "student_id", "course_code", "attempted_at", "campus", "outcome",
                    "latency_ms", "had_retry", "had_timeout", "watermark",
                    behind.alias("seconds_behind_watermark"), "batch_id")
