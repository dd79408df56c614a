"""Cleaning, keys and selection rules on small hand-made tables.

All rows below are made up for the tests, including the deliberately
dirty values (padding, bad latencies, repeated deliveries)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seatwise.functions import parse_decimal, trim_unicode
from seatwise.operators.keys import surrogate_keys
from seatwise.plans import gold, silver
from seatwise.schemas import RAW_ATTEMPTS, RAW_COURSES, RAW_STUDENTS

T0 = dt.datetime(2026, 1, 15)


def ts(h, m=0, s=0):
    return T0.replace(hour=h, minute=m, second=s)


def test_trim_removes_unicode_space_only_at_the_ends(spark):
    vals = [(" a b ",), ("\t　x \n",), ("",), (None,), ("  y ",), ("in\tner",)]
    got = [r[0] for r in spark.createDataFrame(vals, "v string").select(trim_unicode("v")).collect()]
    assert got == ["a b", "x", "", None, "y", "in\tner"]


def test_latency_parsing(spark):
    vals = [("120",), (" 12.5 ",), ("n/a",), ("",), ("NaN",), ("3,5",), ("1e3",), (".5",), (None,), ("\t7.25　",)]
    got = [r[0] for r in spark.createDataFrame(vals, "v string").select(parse_decimal("v")).collect()]
    assert got == [120.0, 12.5, None, None, None, None, None, 0.5, None, 7.25]


def _raw_attempts(spark):
    r = dt.datetime(2026, 1, 15, 23)
    rows = [
        # id, student, course, time, campus, outcome, latency, retry, timeout, received
        (1, 1, " K1 ", ts(5, 59, 59), "North\t", "SUCCESS", "100", False, False, r),
        (1, 2, "K2", ts(6), "South", "RETRY", "999", True, False, r + dt.timedelta(minutes=1)),
        (2, 2, "K2", ts(6), "South", "FULL", "n/a", False, False, r),
        (2, 2, "K2", ts(6), "South", "FULL", "200", None, None, r + dt.timedelta(minutes=5)),
        (3, 9, "K1", ts(12), "North", "RETRY", "300", True, False, r),
        (4, 1, "KX", ts(18), "East", "TIMEOUT", "400", False, True, r),
        (5, 1, "K1", None, "North", "SUCCESS", "50", False, False, r),
        (6, 2, "K1", ts(6), None, "SUCCESS", "150", False, False, r),
        (6, 2, "K1", ts(6), None, "SUCCESS", "150", False, False, r),
        (7, 1, "K1", ts(7), "North", "SUCCESS", "NaN", False, False, r),
    ]
    return spark.createDataFrame(rows, RAW_ATTEMPTS)


def test_silver_attempts_and_quarantine(spark):
    raw = _raw_attempts(spark)
    kept = {r.attempt_id: r for r in silver.clean_attempts(raw).collect()}
    assert sorted(kept) == [1, 2, 3, 4, 6]
    assert kept[1].course_code == "K1" and kept[1].campus == "North" and kept[1].latency_ms == 100.0
    assert kept[2].latency_ms == 200.0 and kept[2].had_retry is False  # later valid copy wins
    assert kept[6].campus is None
    q = silver.quarantine_attempts(raw).collect()
    reasons = sorted((r.attempt_id, r.reason) for r in q)
    assert reasons == [(1, "duplicate"), (2, "missing_latency"), (5, "missing_attempted_at"),
                       (6, "duplicate"), (7, "missing_latency")]
    # Kept raw rows plus rejected rows give back the raw table exactly.
    assert len(kept) + len(q) == raw.count()


def test_silver_students_and_courses_keep_first_load(spark):
    # Made-up roster rows: student 2 is delivered twice, the later copy padded.
    st = spark.createDataFrame([
        (2, "Ana", "Arts", 3, "North", ts(1)), (1, "Bo", "Law", 1, "South", ts(2)),
        (2, " Ana ", "Law", 3, "\tNorth", ts(3))], RAW_STUDENTS)
    got = sorted(tuple(r) for r in silver.clean_students(st).collect())
    assert got == [(1, "Bo", "Law", 1, "South"), (2, "Ana", "Arts", 3, "North")]
    assert sorted(tuple(r) for r in silver.clean_students(silver.clean_students(st)).collect()) == got
    co = spark.createDataFrame([
        (1, "K1", "Intro", "Arts", 40, ts(1)), (2, "K2", "Law I", "Law", 30, ts(2)),
        (1, " K1\t", "Intro", "Law", 40, ts(3)), (3, "k1", "Other", "Arts", 20, ts(4))], RAW_COURSES)
    got = sorted(tuple(r) for r in silver.clean_courses(co).collect())
    assert got == [(1, "K1", "Intro", "Arts", 40), (2, "K2", "Law I", "Law", 30), (3, "k1", "Other", "Arts", 20)]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_surrogate_keys_are_gap_free_and_stable(spark, parts):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1009).alias("k")).repartition(parts)
    df = df.unionByName(spark.createDataFrame([(None,)], "k long"))
    keyed = surrogate_keys(df, ["k"], "sk", buckets=16)
    rows = keyed.collect()
    assert sorted(r.sk for r in rows) == list(range(1, 1002))
    base = {r.k: r.sk for r in surrogate_keys(df.repartition(1), ["k"], "sk", buckets=16).collect()}
    assert {r.k: r.sk for r in rows} == base
    shifted = surrogate_keys(df, ["k"], "sk", buckets=16, start=50).agg(F.min("sk"), F.max("sk")).first()
    assert tuple(shifted) == (51, 1051)


def _star(spark):
    raw = _raw_attempts(spark)
    students = silver.clean_students(spark.createDataFrame(
        [(1, "Bo", "Law", 1, "South", ts(1)), (2, "Ana", "Arts", 2, "North", ts(1))], RAW_STUDENTS))
    courses = silver.clean_courses(spark.createDataFrame(
        [(1, "K1", "Intro", "Arts", 40, ts(1)), (2, "K2", "Law I", "Law", 30, ts(1))], RAW_COURSES))
    attempts = silver.clean_attempts(raw)
    return attempts, gold.build_star(attempts, students, courses)


def test_fact_keys_and_orphans(spark):
    attempts, star = _star(spark)
    fact = {r.attempt_id: r for r in star["fact_attempts"].collect()}
    assert len(fact) == attempts.count()
    assert fact[3].student_sk is None and fact[3].course_sk is not None   # unknown student
    assert fact[4].course_sk is None                                       # unknown course
    campus = {r.campus_sk: r.campus for r in star["dim_campus"].collect()}
    assert campus[fact[6].campus_sk] is None                               # NULL campus member
    assert fact[1].is_success and not fact[1].is_rejected and fact[2].is_rejected
    nominal = {r.campus: r.nominal_latency_ms for r in star["dim_campus"].collect()}
    assert nominal == {"North": None, "South": None, "East": None, None: None}
    day = {r.event_time.hour: r.day_part for r in star["dim_time"].collect()}
    assert day == {5: "NIGHT", 6: "MORNING", 12: "AFTERNOON", 18: "NIGHT"}
    assert {r.weekday for r in star["dim_time"].collect()} == {"Thursday"}
