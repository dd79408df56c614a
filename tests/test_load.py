"""Latency by load, on attempts made up for a rush within one window."""

import re

from pyspark.sql import functions as F

from seatwise.plans import load


def test_a_crowded_window_is_summed_in_one_pass(spark):
    minute = F.timestamp_micros(F.lit(1_784_500_000_000_000) + F.col("id") * 1000).cast("timestamp_ntz")
    rush = spark.range(90_000).select(F.lit("A").alias("campus"), minute.alias("attempted_at"), F.lit(1.0).alias("latency_ms"),
                                      F.lit(False).alias("had_timeout"))
    loads = load.latency_under_load(rush)
    # a frame that slides is added up anew for every attempt in it
    assert not re.search(r"RangeFrame, -\d", loads._jdf.queryExecution().optimizedPlan().toString())
    got = {r.load_from: r.attempts for r in loads.collect()}
    assert got == {0: 1, **{1 << i: 1 << i for i in range(15)}, 1 << 15: 90_000 - (1 << 15)}
