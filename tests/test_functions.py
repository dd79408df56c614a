"""Column functions on boundary values (made-up inputs)."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F, types as T

from seatwise.functions import (
    format_code, map_values, mean_half_up, pct_half_up, round_measure, to_event_time, to_integer,
)
from seatwise.operators.conform import conform_schema, drop_incomplete
from seatwise.sources.synthetic import generate_courses, generate_students


def test_percentages_just_below_a_half_round_down(spark):
    cases = [(5_789_511, 10_000_019, 57.89), (150, 3_000_001, 0.0), (85_715_006, 100_000_007, 85.71), (857_150_006, 1_000_000_007, 85.71), (1, 8, 12.5), (1, 0, None)]
    frame = spark.createDataFrame([x[:2] for x in cases], "part long, whole long")
    assert [r[0] for r in frame.select(pct_half_up(F.col("part"), F.col("whole"))).collect()] == [x[2] for x in cases]


def test_strict_and_lenient_integers(spark):
    df = spark.createDataFrame([("7",), (" 2.7 ",), ("-2.7",), ("x",), (None,)], "v string")
    assert [r[0] for r in df.select(to_integer("v", strict=False)).collect()] == [7, 2, -2, None, None]
    with pytest.raises(PySparkException):
        df.select(to_integer("v", strict=True)).collect()


def test_event_time_parsing(spark):
    df = spark.createDataFrame([("2026-01-15 06:00:00",), (None,)], "v string")
    assert [r[0] for r in df.select(to_event_time("v")).collect()] == [dt.datetime(2026, 1, 15, 6), None]
    bad = spark.createDataFrame([("not a time",)], "v string")
    assert bad.select(to_event_time("v", strict=False)).first()[0] is None
    with pytest.raises(PySparkException):
        bad.select(to_event_time("v")).collect()


def test_rounding_percentages_and_codes(spark):
    df = spark.createDataFrame([(1.005, 1, 3), (None, 2, 3), (19.994, 0, 0)], "x double, p long, w long")
    got = df.select(round_measure("x", 2, 20.0), pct_half_up(F.col("p"), F.col("w")),
                    format_code(F.col("p") * 1000, "CUR")).collect()
    assert [tuple(r) for r in got] == [(20.0, 33.33, "CUR1000"), (None, 66.67, "CUR2000"), (20.0, None, "CUR000")]
    m = spark.createDataFrame([(1.0,), (1.01,)], "x double").agg(mean_half_up("x")).first()[0]
    assert m == 1.01   # 1.005 exactly: half up
    lk = spark.createDataFrame([("a",), ("z",), (None,)], "k string").select(map_values("k", {"a": 1})).collect()
    assert [r[0] for r in lk] == [1, None, None]


def test_conform_and_drop_incomplete(spark):
    from pyspark.sql import types as T

    raw = spark.createDataFrame([(" 5 ", " x ", "1.5", None), ("6", "y", "n/a", True)],
                                "a string, b string, c string, d boolean")
    target = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.DoubleType()), T.StructField("d", T.BooleanType())])
    out = conform_schema(raw, target)
    assert [tuple(r) for r in out.collect()] == [(5, "x", 1.5, False), (6, "y", None, True)]
    assert drop_incomplete(out, ["c"]).count() == 1


def test_generated_tables_follow_their_rules(spark):
    c = generate_courses(spark, 12, ["HOT1", "HOT2"]).collect()
    assert [r.course_code for r in c[:3]] == ["HOT1", "HOT2", "CUR002"]
    assert all(r.capacity == 40 for r in c[:2]) and all(20 <= r.capacity <= 60 for r in c)
    s = generate_students(spark, 2000)
    ids = s.select("student_id").distinct().count()
    assert ids == 2000 and s.count() >= 2000
    central = s.dropDuplicates(["student_id"]).where(F.col("campus") == "Central").count() / 2000
    assert 0.65 < central < 0.75


def test_generated_attempts_have_the_stated_mix(spark):
    from seatwise.plans.silver import clean_attempts
    from seatwise.sources.synthetic import generate_attempts

    courses = generate_courses(spark, 200, ["HOT1", "HOT2", "HOT3", "HOT4", "HOT5"])
    raw = generate_attempts(spark, 60000, 5000, courses)
    att = clean_attempts(raw)
    n = att.count()
    assert 0.9 * 60000 < n <= 60000
    share = {r.outcome: r.c / n for r in att.groupBy("outcome").agg(F.count("*").alias("c")).collect()}
    for label, want in (("SUCCESS", 0.80), ("FULL", 0.10), ("RETRY", 0.06), ("TIMEOUT", 0.04)):
        assert abs(share.get(label, 0) - want) < 0.01
    hot = att.where(F.col("course_code").startswith("HOT")).count() / n
    assert abs(hot - (0.45 + 0.55 * 5 / 200)) < 0.015
    lat = {r.central: r.m for r in att.where(F.col("outcome") != "TIMEOUT")
           .groupBy((F.col("campus") == "Central").alias("central")).agg(F.avg("latency_ms").alias("m")).collect()}
    assert lat[True] < 150 < 300 < lat[False]
    late = raw.where(F.expr("received_at > attempted_at + INTERVAL 10 MINUTES")).count() / raw.count()
    assert 0.02 < late < 0.045


def test_generated_attempts_do_not_depend_on_partitioning(spark):
    from seatwise.sources.synthetic import generate_attempts

    courses = generate_courses(spark, 50, ["HOT1", "HOT2"])
    a = generate_attempts(spark, 3000, 400, courses.coalesce(1))
    b = generate_attempts(spark, 3000, 400, courses.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_exact_integers_flags_and_doubles(spark):
    df = spark.createDataFrame([("9007199254740993", "maybe", 12345678.5, 0.0001)], "i string, f string, d double, e double")
    target = T.StructType([T.StructField("i", T.LongType()), T.StructField("f", T.BooleanType()), T.StructField("d", T.DoubleType()), T.StructField("e", T.DoubleType())])
    assert tuple(conform_schema(df, target).first()) == (9007199254740993, False, 12345678.5, 0.0001)
