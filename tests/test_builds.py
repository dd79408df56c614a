"""The delivery gate and the comparison of builds."""

import datetime as dt

from pyspark.sql import functions as F

from seatwise.plans import comparison, gate
from seatwise.plans.refresh import star_tables
from seatwise.plans.reports import course_contention
from seatwise.plans.silver import clean_attempts
from seatwise.sources.lake import Lake
from seatwise.sources.raw import read_raw
from tests.conftest import data_dir


def test_held_deliveries_stay_aside_unchanged(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    raw = read_raw(spark, data_dir("odd"), "attempts")
    judged = gate.judge_deliveries(raw).collect()
    limit = sorted(r.invalid_pct for r in judged)[len(judged) // 2]
    result = gate.delivery_quality_gate(spark, lake, raw, limit).collect()
    held = {r.delivery_date for r in result if r.status == "held"}
    assert held and held == {r.delivery_date for r in judged if r.invalid_pct > limit}
    is_held = F.to_date("received_at").isin(held)
    assert lake.read("held", "attempts").exceptAll(raw.where(is_held)).isEmpty() and raw.where(is_held).exceptAll(lake.read("held", "attempts")).isEmpty()
    silver = lake.read("silver", "attempts")
    assert sum(r.silver_rows for r in result) == silver.count() and not any(r.silver_rows for r in result if r.status == "held")
    assert silver.exceptAll(clean_attempts(raw.where(~is_held))).isEmpty()

    gate.delivery_quality_gate(spark, lake, raw, 100)
    everything = lake.read("silver", "attempts")
    assert everything.exceptAll(clean_attempts(raw)).isEmpty() and clean_attempts(raw).exceptAll(everything).isEmpty()


def test_figures_of_two_builds_side_by_side(spark, tmp_path):
    early, late = dt.datetime(2026, 7, 22), dt.datetime(2026, 8, 1)
    rows = comparison.report_build_comparison(spark, data_dir("odd"), early, late, str(tmp_path)).collect()
    assert {r.report for r in rows} == set(comparison.MEMBERS)
    assert len({(r.report, r.member, r.measure) for r in rows}) == len(rows)
    lake = Lake(spark, str(tmp_path))
    assert len({tuple(build.folders["dim_student"]) for build in lake.snapshots("gold")}) == 1     # the same in both, written once
    for snapshot, column in zip(lake.snapshots("gold"), ("new_value", "old_value"), strict=True):
        star = star_tables(lake, snapshot)
        want = {r.course_code: r.attempts for r in course_contention(star["fact_attempts"], star["dim_course"]).collect()}
        assert want == {r.member: r[column] for r in rows if r.report == "course_contention" and r.measure == "attempts" and r[column] is not None}
    star = star_tables(lake)
    assert all(r.old_value == r.new_value for r in comparison.compare_builds(star, star).collect())
