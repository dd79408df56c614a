"""How rows move: what a plan shuffles, and by which key."""

import re

import pytest
from pyspark.sql import functions as F

from seatwise.plans import gold
from seatwise.plans.demand import course_inflight_peaks
from seatwise.plans.silver import clean_attempts, classify_whole
from seatwise.schemas import RAW_ATTEMPTS
from seatwise.streaming.silver import clean_batch


@pytest.fixture
def raw(spark):
    return spark.createDataFrame([], RAW_ATTEMPTS)


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_attempts_are_parsed_after_they_moved(raw):
    above, *below = plan_of(classify_whole(raw)).split("Exchange ")
    assert len(below) == 1 and "_latency" in above and "_latency" not in below[0]


def test_attempts_are_not_dealt_by_label(spark, raw):
    """Most attempts have the same outcome; a join that brings them together would be one task."""
    attempts = clean_attempts(raw)
    dims = {"dim_campus": gold.dim_campus(attempts), "dim_outcome": gold.dim_outcome(attempts)}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in plan_of(gold.fact_attempts(attempts, dims))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_attempts_in_flight_are_not_gathered_by_moment(raw):
    """Nearly every moment is its own group, so a task would hold all its events once more."""
    keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan_of(course_inflight_peaks(clean_attempts(raw))))
    assert keys and not any(re.search(r"\bat#", k) for k in keys)


def test_a_landed_batch_is_read_and_moved_once(raw):
    landed = raw.withColumns({"_src_file": F.lit("a"), "_src_row": F.lit(0).cast("long")})
    above, *below = plan_of(clean_batch(landed, None)).split("Exchange ")
    assert len(below) == 1 and "Union" not in above and "clean_latency_ms" in above and "clean_latency_ms" not in below[0]
