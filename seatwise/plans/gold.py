"""Gold layer: the attempt star schema.

Five dimensions with gap-free surrogate keys and one fact row per clean
attempt.  Dimension lookups are left equi-joins on natural keys; small
dimensions are broadcast by the planner once their measured size is under
the broadcast threshold, the fact-sized time dimension is sort-merge joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from seatwise.functions import calendar_parts, map_values
from seatwise.operators.keys import surrogate_keys

# Nominal (configured, not measured) latency per campus, in ms.
NOMINAL_LATENCY_MS = {"Central": 120, "Northgate": 340, "Eastbank": 280, "Southvale": 390}
# Validity stamped on every student of an initial load (no history tracked).
SCD_VALID_FROM = dt.date(2026, 1, 1)
SCD_VALID_TO = dt.date(9999, 12, 31)
SUCCESS_LABEL, REJECTED_LABEL = "SUCCESS", "FULL"

DIM_TIME_COLUMNS = ["event_time", "time_sk", "year", "month", "day", "hour", "minute",
                    "weekday", "day_part"]


def dim_time(attempts: DataFrame, start: int = 0) -> DataFrame:
    """One row per distinct attempted_at with a key and its calendar parts."""
    times = attempts.select(F.col("attempted_at").alias("event_time")).distinct()
    keyed = surrogate_keys(times, ["event_time"], "time_sk", start=start)
    return with_calendar(keyed)


def with_calendar(keyed: DataFrame) -> DataFrame:
    return keyed.withColumns(calendar_parts("event_time")).select(*DIM_TIME_COLUMNS)


def dim_student(students: DataFrame, start: int = 0) -> DataFrame:
    """Silver students with a key and constant validity columns."""
    keyed = surrogate_keys(students, ["student_id"], "student_sk", start=start)
    return with_validity(keyed)


def with_validity(keyed: DataFrame) -> DataFrame:
    return keyed.select("student_id", "student_name", "faculty", "semester", "campus", "student_sk",
                        F.lit(SCD_VALID_FROM).alias("valid_from"),
                        F.lit(SCD_VALID_TO).alias("valid_to"),
                        F.lit(True).alias("is_current"))


def dim_course(courses: DataFrame, start: int = 0) -> DataFrame:
    """Silver courses with a key."""
    return surrogate_keys(courses, ["course_code"], "course_sk", start=start).select(
        "course_id", "course_code", "course_name", "faculty", "capacity", "course_sk")


def dim_campus(attempts: DataFrame, nominal: dict[str, int] | None = None, start: int = 0) -> DataFrame:
    """Distinct campuses of clean attempts (NULL is a member) with a key and
    the configured nominal latency."""
    campuses = attempts.select("campus").distinct()
    return with_nominal(surrogate_keys(campuses, ["campus"], "campus_sk", start=start), nominal)


def with_nominal(keyed: DataFrame, nominal: dict[str, int] | None = None) -> DataFrame:
    return keyed.select("campus", "campus_sk",
                        map_values("campus", nominal or NOMINAL_LATENCY_MS).cast("long")
                        .alias("nominal_latency_ms"))


def dim_outcome(attempts: DataFrame, start: int = 0) -> DataFrame:
    """Distinct outcomes of clean attempts, exactly as trimmed, with a key."""
    outcomes = attempts.select("outcome").distinct()
    return surrogate_keys(outcomes, ["outcome"], "outcome_sk", start=start).select("outcome", "outcome_sk")


#: Per dimension: the column of clean attempts that names its member, the member's column and its key.
LOOKUPS = {"dim_time": ("attempted_at", "event_time", "time_sk"),
            "dim_student": ("student_id", "student_id", "student_sk"),
            "dim_course": ("course_code", "course_code", "course_sk"),
            "dim_campus": ("campus", "campus", "campus_sk"),
            "dim_outcome": ("outcome", "outcome", "outcome_sk")}


def fact_attempts(attempts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per clean attempt with duration, flags and the key of each given dimension.

    Orphans keep their row with a NULL key; a NULL campus matches the NULL
    member of the campus dimension."""
    f = attempts.select(
        "attempt_id", *{column for column, _, _ in LOOKUPS.values()}, "latency_ms", "had_retry", "had_timeout",
        F.col("outcome").eqNullSafe(F.lit(SUCCESS_LABEL)).alias("is_success"),
        F.col("outcome").eqNullSafe(F.lit(REJECTED_LABEL)).alias("is_rejected"))
    # the large dimensions last: their joins move every row, which then has keys in place of texts
    for name in sorted(set(LOOKUPS) & set(dims), key=["dim_course", "dim_campus", "dim_outcome", "dim_student", "dim_time"].index):
        column, member, key = LOOKUPS[name]
        d = dims[name].select(F.col(member).alias(f"_{key}"), key)
        if name in ("dim_campus", "dim_outcome"):  # a few labels, of which one may hold most attempts: never dealt by label
            d = F.broadcast(d)
        same = F.col(column).eqNullSafe(F.col(f"_{key}")) if name == "dim_campus" else F.col(column) == F.col(f"_{key}")
        f = f.join(d, same, "left").drop(column, f"_{key}")
    keys = [key for name, (_, _, key) in LOOKUPS.items() if name in dims]
    return f.select("attempt_id", *keys, F.col("latency_ms").alias("duration_ms"), "had_retry", "had_timeout", "is_success", "is_rejected")


def build_dimensions(attempts: DataFrame, students: DataFrame, courses: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_time": dim_time(attempts),
        "dim_student": dim_student(students),
        "dim_course": dim_course(courses),
        "dim_campus": dim_campus(attempts),
        "dim_outcome": dim_outcome(attempts),
    }


def build_star(attempts: DataFrame, students: DataFrame, courses: DataFrame) -> dict[str, DataFrame]:
    """All six Gold tables as lazy plans over one set of Silver tables."""
    dims = build_dimensions(attempts, students, courses)
    return {**dims, "fact_attempts": fact_attempts(attempts, dims)}


def star_from_raw(spark, raw_root: str, *names: str) -> dict[str, DataFrame]:
    """Silver and Gold tables of one raw root as lazy plans, keyed by name
    (`attempts`, `students`, `courses`, the dimensions and the fact).

    With `names`, only these dimensions are built and looked up by the fact."""
    from seatwise.plans.silver import SilverInputs

    s = SilverInputs(spark, raw_root)
    dims = build_dimensions(s.attempts, s.students, s.courses)
    dims = {n: d for n, d in dims.items() if not names or n in names}
    return {"attempts": s.attempts, "students": s.students, "courses": s.courses,
            **dims, "fact_attempts": fact_attempts(s.attempts, dims)}


def register_views(spark, tables: dict[str, DataFrame]) -> None:
    """Expose tables to Spark SQL under their names, replacing earlier views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
