"""Distributed generators of raw (Bronze) tables for load tests.

Every random draw is a hash of (seed, row id, draw name) mapped to [0, 1),
so a table is the same whatever the number of partitions or executors, and
any size is generated in parallel from spark.range.  The course catalogue
is taken from an existing catalogue table; students and attempts are drawn
with the mix of a registration week:

* students: 70% on the main campus, six faculties, semesters 1-10;
* attempts: 45% on the hot courses (the hottest taking about 10% of all
  rows), a small set of very active students, peaks after the seat releases
  at 08:00 and 14:00, outcomes 80/10/6/4% (success, full, retry, timeout),
  latency lower on the main campus and slow for timeouts;
* landing-zone dirt at realistic rates: repeated deliveries (identical, or
  later with another latency), late arrivals, padded and lower-case values,
  unparsable latencies and missing fields.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from seatwise.functions import format_code, trim_unicode
from seatwise.operators.keys import surrogate_keys

# Home campuses and their shares of students; attempts are served uniformly.
CAMPUSES = ["Central", "Northgate", "Eastbank", "Southvale"]
CAMPUS_WEIGHTS = [0.70, 0.10, 0.10, 0.10]
FACULTIES = ["Business", "Engineering", "Fine Arts", "Health Sciences", "Law", "Natural Sciences"]
# Outcome labels and their shares.
OUTCOMES = ["SUCCESS", "FULL", "RETRY", "TIMEOUT"]
OUTCOME_WEIGHTS = [0.80, 0.10, 0.06, 0.04]
# Syllables names are built from (three words of two or three syllables).
SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "to", "vi", "da", "fe", "gu", "ha", "jo", "pe", "ri", "zu"]

WEEK_START = dt.datetime(2026, 7, 20, 6, 0, 0)
WEEK_END = dt.datetime(2026, 7, 25, 22, 0, 0)
SEAT_RELEASE_HOURS = (8, 14)


def draw(seed: int, name: str, *cols: Column) -> Column:
    """A uniform number in [0, 1) from (seed, name, cols)."""
    h = F.xxhash64(F.lit(seed), F.lit(name), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double")) / F.lit(float(1 << 52))


def pick(u: Column, values: list, weights: list[float] | None = None) -> Column:
    """The value whose cumulative-weight interval contains u."""
    weights = weights or [1.0 / len(values)] * len(values)
    out, acc = F.lit(values[-1]), sum(weights[:-1])
    for v, w in reversed(list(zip(values[:-1], weights[:-1]))):
        out = F.when(u < F.lit(acc), F.lit(v)).otherwise(out)
        acc -= w
    return out


def _name(seed: int, id_col: Column) -> Column:
    arr = F.array(*[F.lit(s) for s in SYLLABLES])
    words = []
    for w in range(3):
        parts = [F.element_at(arr, (F.floor(draw(seed, f"n{w}{k}", id_col) * len(SYLLABLES)) + 1).cast("int"))
                 for k in range(3)]
        word = F.concat(*parts[:2], F.when(draw(seed, f"l{w}", id_col) < 0.5, parts[2]).otherwise(F.lit("")))
        words.append(F.initcap(word))
    return F.concat_ws(" ", *words)


def _normal(seed: int, name: str, id_col: Column) -> Column:
    """A standard normal draw (Box-Muller over two uniform draws)."""
    u1 = F.greatest(draw(seed, name + "1", id_col), F.lit(1e-12))
    u2 = draw(seed, name + "2", id_col)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def generate_students(spark: SparkSession, n: int, seed: int = 42,
                      loaded_from: dt.datetime = dt.datetime(2026, 7, 1, 2, 0, 0)) -> DataFrame:
    """n raw student records with ids 1..n, plus about 1% exact repeats."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "student_id")
    sid = F.col("student_id")
    base = ids.select(
        "student_id",
        _name(seed, sid).alias("student_name"),
        pick(draw(seed, "faculty", sid), FACULTIES).alias("faculty"),
        (F.floor(draw(seed, "semester", sid) * 10) + 1).cast("long").alias("semester"),
        pick(draw(seed, "home", sid), CAMPUSES, CAMPUS_WEIGHTS).alias("campus"),
        F.timestamp_add("SECOND", (sid * 7).cast("long"), F.lit(loaded_from).cast("timestamp_ntz")).alias("loaded_at"))
    copies = F.when(draw(seed, "repeat", sid) < 0.01, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return base.withColumn("_c", F.explode(copies)).drop("_c")


def generate_courses(spark: SparkSession, n: int, hot_codes: list[str], seed: int = 42,
                     loaded_at: dt.datetime = dt.datetime(2026, 6, 1, 3, 0, 0),
                     faculties: Sequence[str] = FACULTIES) -> DataFrame:
    """A catalogue of n courses with ids 1..n: the first courses carry the
    given hot codes and 40 seats; the others get "CUR" plus their zero-based
    index padded to three digits and 20..60 seats.  Faculties are uniform."""
    cid = F.col("course_id")
    idx = cid - 1
    hot = F.array(*[F.lit(c) for c in hot_codes]) if hot_codes else None
    is_hot = idx < F.lit(len(hot_codes))
    code = (F.when(is_hot, F.element_at(hot, (idx + 1).cast("int"))).otherwise(format_code(idx, "CUR", 3))
            if hot_codes else format_code(idx, "CUR", 3))
    seats = F.when(is_hot, F.lit(40)).otherwise(F.floor(draw(seed, "seats", cid) * 41) + 20).cast("long")
    return spark.range(1, n + 1).withColumnRenamed("id", "course_id").select(
        "course_id", code.alias("course_code"), F.concat(F.lit("Curso "), code).alias("course_name"),
        pick(draw(seed, "cfaculty", cid), list(faculties)).alias("faculty"), seats.alias("capacity"),
        F.timestamp_add("MINUTE", idx, F.lit(loaded_at).cast("timestamp_ntz")).alias("loaded_at"))


def generate_attempts(spark: SparkSession, n: int, n_students: int, courses: DataFrame,
                      hot: int = 5, hot_share: float = 0.45, seed: int = 42,
                      start: dt.datetime = WEEK_START, end: dt.datetime = WEEK_END) -> DataFrame:
    """n raw attempt deliveries (before repeats) over the given catalogue.

    The hot courses are the `hot` lowest course ids; they take `hot_share` of
    attempts with weights 2:1:1:1:1 so the hottest holds about 10%."""
    cat = courses.groupBy("course_id").agg(F.min(trim_unicode("course_code")).alias("course_code"))
    indexed = surrogate_keys(cat, ["course_id"], "_k")
    n_courses = cat.count()
    hot_ids = [r[0] for r in cat.orderBy("course_id").limit(hot).collect()]
    aid = F.col("attempt_id")
    span_s = (end - start).total_seconds()
    # Uniform over the week, or (35%) within an hour after a seat release.
    day = F.floor(draw(seed, "day", aid) * ((end - start).days + 1))
    peak_hour = pick(draw(seed, "peak", aid), list(SEAT_RELEASE_HOURS), [0.7, 0.3])
    peak_offset = F.pow(draw(seed, "poff", aid), F.lit(2.0)) * 3600
    peak_ts = F.timestamp_add("SECOND", (day * 86400 + (peak_hour - start.hour) * 3600 + peak_offset).cast("long"),
                              F.lit(start).cast("timestamp_ntz"))
    flat_ts = F.timestamp_add("MICROSECOND", (draw(seed, "t", aid) * span_s * 1e6).cast("long"),
                              F.lit(start).cast("timestamp_ntz"))
    ts = F.when(draw(seed, "is_peak", aid) < 0.35, peak_ts).otherwise(flat_ts)
    ts = F.least(F.greatest(ts, F.lit(start).cast("timestamp_ntz")), F.lit(end).cast("timestamp_ntz"))
    # Very active students: a power law over ids.
    student = (F.floor(F.pow(draw(seed, "student", aid), F.lit(2.5)) * n_students) + 1).cast("long")
    hot_pick = pick(draw(seed, "hotpick", aid), hot_ids, [2 / 6] + [1 / 6] * (len(hot_ids) - 1)) \
        if hot_ids else F.lit(None)
    any_k = (F.floor(draw(seed, "course", aid) * n_courses) + 1).cast("long")
    outcome = pick(draw(seed, "outcome", aid), OUTCOMES, OUTCOME_WEIGHTS)
    served = pick(draw(seed, "campus", aid), CAMPUSES)
    z = _normal(seed, "lat", aid)
    lat = F.when(served == "Central", F.lit(120.0) + z * 30).otherwise(F.lit(350.0) + z * 120)
    lat = F.when(outcome == "TIMEOUT", lat + F.lit(2000.0)).otherwise(lat)
    lat = F.round(F.greatest(lat, F.lit(20.0)), 2)
    delay_us = F.when(draw(seed, "late", aid) < 0.03,
                      F.lit(600e6) + draw(seed, "lated", aid) * (2 * 86400e6 - 600e6)) \
        .otherwise(draw(seed, "lag", aid) * 5e6)
    base = spark.range(1, n + 1).withColumnRenamed("id", "attempt_id").select(
        "attempt_id", student.alias("student_id"),
        any_k.alias("_k"),
        F.when(draw(seed, "is_hot", aid) < hot_share, hot_pick).alias("_hot_id"), ts.alias("attempted_at"), served.alias("campus"), outcome.alias("outcome"),
        lat.alias("_lat"), delay_us.alias("_delay"))
    by_k = base.join(indexed.select("_k", F.col("course_code").alias("_code_k")), "_k", "left")
    with_code = by_k.join(cat.select(F.col("course_id").alias("_hot_id"), F.col("course_code").alias("_code_h")),
                          "_hot_id", "left") \
        .withColumn("course_code", F.coalesce("_code_h", "_code_k"))
    return _dirty_deliveries(with_code, seed)


def _dirty_deliveries(df: DataFrame, seed: int) -> DataFrame:
    """Deliveries with landing-zone dirt: about 3% of attempts come twice
    (half identical, half later with another latency), a few values padded or
    lower-cased, a few latencies unparsable and a few fields missing."""
    aid = F.col("attempt_id")
    r = draw(seed, "copy", aid)
    copies = F.when(r < 0.015, F.array(F.lit(0), F.lit(1))).when(r < 0.03, F.array(F.lit(0), F.lit(2))) \
        .otherwise(F.array(F.lit(0)))
    d = df.withColumn("_copy", F.explode(copies))
    later = F.col("_copy") == 2
    received = F.timestamp_add("MICROSECOND", F.col("_delay").cast("long"), F.col("attempted_at"))
    received = F.when(later, F.timestamp_add("SECOND", (draw(seed, "rd", aid) * 3600 + 1).cast("long"), received)) \
        .otherwise(received)
    lat = F.when(later, F.round(F.col("_lat") * (F.lit(0.8) + draw(seed, "rl", aid) * 0.4), 2)).otherwise(F.col("_lat"))
    u = draw(seed, "dirt", aid)
    text = F.format_string("%.2f", lat)
    lat_txt = F.when(u < 0.004, F.lit("n/a")).when(u < 0.006, F.lit("")) \
        .when(u < 0.007, F.regexp_replace(text, r"\.", ",")).otherwise(text)

    def pad(c: Column, name: str) -> Column:
        return F.when(draw(seed, name, aid) < 0.01, F.concat(F.lit(" "), c, F.lit("\t"))).otherwise(c)

    code = F.when(draw(seed, "lowcode", aid) < 0.003, F.lower("course_code")).otherwise(F.col("course_code"))
    outcome = F.when(draw(seed, "lowout", aid) < 0.003, F.lower("outcome")).otherwise(F.col("outcome"))
    missing = draw(seed, "miss", aid)
    return d.select(
        "attempt_id", "student_id",
        F.when(missing < 0.002, F.lit(None)).otherwise(pad(code, "padcode")).alias("course_code"),
        F.when((missing >= 0.002) & (missing < 0.007), F.lit(None)).otherwise(F.col("attempted_at")).alias("attempted_at"),
        F.when((missing >= 0.007) & (missing < 0.016), F.lit(None)).otherwise(pad(F.col("campus"), "padcampus")).alias("campus"),
        F.when((missing >= 0.016) & (missing < 0.018), F.lit(None)).otherwise(pad(outcome, "padout")).alias("outcome"),
        lat_txt.alias("latency_ms"),
        (F.col("outcome") == "RETRY").alias("had_retry"), (F.col("outcome") == "TIMEOUT").alias("had_timeout"),
        received.alias("received_at"))


def synthetic_bronze_tables(spark: SparkSession, courses: DataFrame, n_attempts: int, n_students: int,
                            seed: int = 42) -> dict[str, DataFrame]:
    """Raw students, courses and attempts of the requested sizes; the catalogue
    is the given one, delivered as is."""
    return {"students": generate_students(spark, n_students, seed),
            "courses": courses,
            "attempts": generate_attempts(spark, n_attempts, n_students, courses, seed=seed)}
