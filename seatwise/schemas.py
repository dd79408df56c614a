"""Declared schemas of the raw (Bronze), Silver and Gold tables.

The raw schemas are the contract with the landing zone: every raw table is
validated against them before cleaning and then read with them, so a file
that drifts fails the run instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, B, TS = T.LongType(), T.StringType(), T.BooleanType(), T.TimestampNTZType()
I, D, DT = T.IntegerType(), T.DoubleType(), T.DateType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_ATTEMPTS = struct(
    ("attempt_id", L), ("student_id", L), ("course_code", S), ("attempted_at", TS),
    ("campus", S), ("outcome", S), ("latency_ms", S), ("had_retry", B),
    ("had_timeout", B), ("received_at", TS),
)
RAW_STUDENTS = struct(
    ("student_id", L), ("student_name", S), ("faculty", S), ("semester", L),
    ("campus", S), ("loaded_at", TS),
)
RAW_COURSES = struct(
    ("course_id", L), ("course_code", S), ("course_name", S), ("faculty", S),
    ("capacity", L), ("loaded_at", TS),
)
RAW_STUDENT_UPDATES = struct(
    ("change_seq", L), ("student_id", L), ("changed_at", TS), ("faculty", S),
    ("semester", L), ("campus", S),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "attempts": RAW_ATTEMPTS,
    "students": RAW_STUDENTS,
    "courses": RAW_COURSES,
    "student_updates": RAW_STUDENT_UPDATES,
}

SILVER_ATTEMPTS = struct(
    ("attempt_id", L), ("student_id", L), ("course_code", S), ("attempted_at", TS),
    ("campus", S), ("outcome", S), ("latency_ms", D), ("had_retry", B), ("had_timeout", B),
)
SILVER_STUDENTS = struct(
    ("student_id", L), ("student_name", S), ("faculty", S), ("semester", L), ("campus", S),
)
SILVER_COURSES = struct(
    ("course_id", L), ("course_code", S), ("course_name", S), ("faculty", S), ("capacity", L),
)

FACT_COLUMNS = [
    "attempt_id", "time_sk", "student_sk", "course_sk", "campus_sk", "outcome_sk",
    "duration_ms", "had_retry", "had_timeout", "is_success", "is_rejected",
]

WIDE_COLUMNS = [
    "attempt_id", "course_code", "course_name", "faculty", "event_time", "hour",
    "day_part", "campus", "outcome", "duration_ms", "had_retry", "had_timeout",
    "is_success", "is_rejected",
]

GOLD_TABLES = ["dim_time", "dim_student", "dim_course", "dim_campus", "dim_outcome", "fact_attempts"]
SILVER_TABLES = ["students", "courses", "attempts"]


def type_name(dt: T.DataType) -> str:
    """SQL name of a type as users write it (bigint, string, timestamp_ntz...)."""
    return dt.simpleString()
