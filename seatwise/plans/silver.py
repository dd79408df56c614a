"""Silver layer: typed, trimmed and deduplicated raw tables.

Rules
* Text is trimmed of leading and trailing Unicode white space; case and
  inner text stay, NULL stays NULL and empty text stays empty.
* Students: one row per student_id, the earliest load wins.
* Courses: one row per trimmed course_code (case-sensitive), earliest load wins.
* Attempts: latency is parsed from text; a row is valid when id, student,
  course, time, outcome and latency are present (campus may be NULL).  Among
  valid rows the earliest received copy of an attempt wins, so a later valid
  copy replaces an invalid first one.  Flags are carried, NULL meaning false.
* Every raw attempt not kept goes to the quarantine with its reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from seatwise.functions import parse_decimal, to_flag, trim_unicode
from seatwise.operators.dedup import keep_first, rank_within_key
from seatwise.sources.raw import read_raw

SILVER_ATTEMPT_COLUMNS = ["attempt_id", "student_id", "course_code", "attempted_at", "campus",
                          "outcome", "latency_ms", "had_retry", "had_timeout"]
RAW_ATTEMPT_COLUMNS = SILVER_ATTEMPT_COLUMNS + ["received_at"]
# Required fields in the order their absence is reported.
REQUIRED_ATTEMPT_FIELDS = [("course_code", "_code"), ("attempted_at", "attempted_at"),
                           ("outcome", "_outcome"), ("latency", "_latency")]


def clean_students(raw: DataFrame) -> DataFrame:
    """Silver students: trimmed text, one row per student_id (earliest load)."""
    typed = raw.withColumns({c: trim_unicode(c) for c in ("student_name", "faculty", "campus")})
    order = ["loaded_at"] if "loaded_at" in raw.columns else []
    return keep_first(typed, ["student_id"], order).select(
        "student_id", "student_name", "faculty", "semester", "campus")


def clean_courses(raw: DataFrame) -> DataFrame:
    """Silver courses: trimmed text, one row per trimmed code (earliest load)."""
    typed = raw.withColumns({c: trim_unicode(c) for c in ("course_code", "course_name", "faculty")})
    order = ["loaded_at"] if "loaded_at" in raw.columns else []
    return keep_first(typed, ["course_code"], order).select(
        "course_id", "course_code", "course_name", "faculty", "capacity")


def check_attempts(raw: DataFrame) -> DataFrame:
    """Every raw attempt with its cleaned values and `_invalid`: why it can't be used, else NULL."""
    parsed = raw.withColumns({
        "_code": trim_unicode("course_code"),
        "_campus": trim_unicode("campus"),
        "_outcome": trim_unicode("outcome"),
        "_latency": parse_decimal("latency_ms"),
    })
    missing = F.lit(None).cast("string")
    for label, col in reversed(REQUIRED_ATTEMPT_FIELDS):
        missing = F.when(F.col(col).isNull(), F.lit(f"missing_{label}")).otherwise(missing)
    # attempt_id and student_id are never null in the landing zone; a row
    # without them is rejected all the same rather than kept.
    missing = (F.when(F.col("attempt_id").isNull(), F.lit("missing_attempt_id"))
               .when(F.col("student_id").isNull(), F.lit("missing_student_id"))
               .otherwise(missing))
    return parsed.withColumn("_invalid", missing)


def classify_attempts(raw: DataFrame) -> DataFrame:
    """Every raw attempt with its cleaned values and `reason`: NULL when the row
    is the one kept in Silver, else why it was rejected.

    Invalid rows are classified row by row; valid rows are ranked within their
    attempt_id by received_at (then every raw column, so identical copies tie
    deterministically) and all but the first are 'duplicate'."""
    ranked = rank_within_key(
        check_attempts(raw), [F.col("attempt_id"), F.col("_invalid").isNull().alias("_valid")], ["received_at"], "_rank")
    reason = F.when(F.col("_invalid").isNotNull(), F.col("_invalid")) \
        .when(F.col("_rank") > 1, F.lit("duplicate"))
    return ranked.withColumn("reason", reason).drop("_rank", "_invalid")


def classify_whole(raw: DataFrame) -> DataFrame:
    """classify_attempts for callers that use all columns.

    Raw rows are brought together by attempt_id before they are parsed, so that
    texts don't move twice, as landed and cleaned."""
    return classify_attempts(raw.repartition("attempt_id"))


def kept_attempts(classified: DataFrame, *more: str) -> DataFrame:
    """The Silver projection of classified attempts, with `more` of their raw columns."""
    return classified.where(F.col("reason").isNull()).select(
        "attempt_id", "student_id",
        F.col("_code").alias("course_code"), "attempted_at",
        F.col("_campus").alias("campus"), F.col("_outcome").alias("outcome"),
        F.col("_latency").alias("latency_ms"),
        to_flag("had_retry").alias("had_retry"), to_flag("had_timeout").alias("had_timeout"), *more)


def rejected_attempts(classified: DataFrame) -> DataFrame:
    """Raw rows not kept, unchanged, with their reason."""
    return classified.where(F.col("reason").isNotNull()).select(*RAW_ATTEMPT_COLUMNS, "reason")


def clean_attempts(raw: DataFrame) -> DataFrame:
    """Silver attempts from raw attempts."""
    return kept_attempts(classify_attempts(raw))


def quarantine_attempts(raw: DataFrame) -> DataFrame:
    """Every raw attempt that Silver cleaning rejects, with the reason."""
    return rejected_attempts(classify_attempts(raw))


class SilverInputs:
    """The raw tables and their Silver forms, built lazily from one raw root."""

    def __init__(self, spark: SparkSession, raw_root: str):
        self.spark, self.raw_root = spark, raw_root
        self.raw_attempts = read_raw(spark, raw_root, "attempts")
        self.raw_students = read_raw(spark, raw_root, "students")
        self.raw_courses = read_raw(spark, raw_root, "courses")
        self.attempts = clean_attempts(self.raw_attempts)
        self.students = clean_students(self.raw_students)
        self.courses = clean_courses(self.raw_courses)

    def student_updates(self) -> DataFrame:
        return read_raw(self.spark, self.raw_root, "student_updates")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating the same rules over the raw tables registered as views
# (attempts, students, courses, student_updates); used to check the jobs.

_SPACE = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
          r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def trim_sql(expr: str) -> str:
    """DuckDB expression trimming Unicode white space, as trim_unicode does."""
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def latency_sql(expr: str) -> str:
    t = trim_sql(expr)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


SILVER_SQL_CTES = f"""
WITH
parsed_attempts AS (
  SELECT *, {trim_sql('course_code')} AS c_code, {trim_sql('campus')} AS c_campus,
         {trim_sql('outcome')} AS c_outcome, {latency_sql('latency_ms')} AS c_latency
  FROM attempts),
flagged_attempts AS (
  SELECT *, CASE
      WHEN attempt_id IS NULL THEN 'missing_attempt_id'
      WHEN student_id IS NULL THEN 'missing_student_id'
      WHEN c_code IS NULL THEN 'missing_course_code'
      WHEN attempted_at IS NULL THEN 'missing_attempted_at'
      WHEN c_outcome IS NULL THEN 'missing_outcome'
      WHEN c_latency IS NULL THEN 'missing_latency' END AS invalid
  FROM parsed_attempts),
ranked_attempts AS (
  SELECT *, row_number() OVER (PARTITION BY attempt_id, invalid IS NULL ORDER BY received_at) AS rn
  FROM flagged_attempts),
silver_attempts AS (
  SELECT attempt_id, student_id, c_code AS course_code, attempted_at, c_campus AS campus,
         c_outcome AS outcome, c_latency AS latency_ms,
         coalesce(had_retry, false) AS had_retry, coalesce(had_timeout, false) AS had_timeout
  FROM ranked_attempts WHERE invalid IS NULL AND rn = 1),
silver_students AS (
  SELECT student_id, student_name, faculty, semester, campus FROM (
    SELECT student_id, {trim_sql('student_name')} AS student_name, {trim_sql('faculty')} AS faculty,
           semester, {trim_sql('campus')} AS campus,
           row_number() OVER (PARTITION BY student_id ORDER BY loaded_at) AS rn
    FROM students) WHERE rn = 1),
silver_courses AS (
  SELECT course_id, course_code, course_name, faculty, capacity FROM (
    SELECT course_id, {trim_sql('course_code')} AS course_code, {trim_sql('course_name')} AS course_name,
           {trim_sql('faculty')} AS faculty, capacity,
           row_number() OVER (PARTITION BY {trim_sql('course_code')} ORDER BY loaded_at) AS rn
    FROM courses) WHERE rn = 1),
wide AS (
  SELECT a.attempt_id, c.course_code, c.course_name, c.faculty, a.attempted_at AS event_time,
         CAST(hour(a.attempted_at) AS INTEGER) AS hour,
         CASE WHEN hour(a.attempted_at) >= 6 AND hour(a.attempted_at) < 12 THEN 'MORNING'
              WHEN hour(a.attempted_at) >= 12 AND hour(a.attempted_at) < 18 THEN 'AFTERNOON'
              ELSE 'NIGHT' END AS day_part,
         a.campus, a.outcome, a.latency_ms AS duration_ms, a.had_retry, a.had_timeout,
         coalesce(a.outcome = 'SUCCESS', false) AS is_success,
         coalesce(a.outcome = 'FULL', false) AS is_rejected
  FROM silver_attempts a LEFT JOIN silver_courses c ON a.course_code = c.course_code),
selected AS (
  SELECT * FROM wide WHERE faculty IS NOT NULL AND campus IS NOT NULL AND outcome IS NOT NULL)
"""


def cents_sql(expr: str) -> str:
    return f"CAST(round({expr} * 100) AS BIGINT)"


def mean2_sql(cents_sum: str, n: str) -> str:
    """Half-up mean at 2 places from exact hundredths."""
    return f"CAST((2 * ({cents_sum}) + ({n})) // (2 * ({n})) AS DOUBLE) / 100"


def pct2_sql(part: str, whole: str) -> str:
    return f"CASE WHEN ({whole}) > 0 THEN CAST((20000 * ({part}) + ({whole})) // (2 * ({whole})) AS DOUBLE) / 100 END"


def mean_sql(cents_sum: str, n: str) -> str:
    return f"CAST({cents_sum} AS DOUBLE) / (CAST({n} AS DOUBLE) * 100)"


SILVER_STUDENTS_SQL = SILVER_SQL_CTES + "SELECT * FROM silver_students"
SILVER_COURSES_SQL = SILVER_SQL_CTES + "SELECT * FROM silver_courses"
SILVER_ATTEMPTS_SQL = SILVER_SQL_CTES + "SELECT * FROM silver_attempts"
ATTEMPTS_QUARANTINE_SQL = SILVER_SQL_CTES + """
SELECT attempt_id, student_id, course_code, attempted_at, campus, outcome, latency_ms, had_retry,
       had_timeout, received_at, coalesce(invalid, 'duplicate') AS reason
FROM ranked_attempts WHERE invalid IS NOT NULL OR rn > 1"""

