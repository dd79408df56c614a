"""Student history from the change feed: versioned dimension, as-of views,
point-in-time attributes of attempts and the current-state upsert.

Changes are the change-feed rows with exact repeats counted once, faculty
and campus trimmed, and students absent from Silver ignored.  They apply in
(changed_at, change_seq) order; NULL means "unchanged".
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from seatwise.functions import trim_unicode
from seatwise.operators.history import (
    as_of, attach_as_of, merge_latest, stamped, versions_from_changes,
)
from seatwise.plans.silver import SILVER_SQL_CTES, SilverInputs, trim_sql

ATTRS = ["faculty", "semester", "campus"]
HISTORY_START = dt.datetime(2026, 1, 1)
DEFAULT_AS_OF = dt.datetime(2026, 7, 22, 12, 0, 0)
HISTORY_COLUMNS = ["student_id", "version", "student_name", "faculty", "semester", "campus",
                   "valid_from", "valid_to", "is_current"]
STUDENT_COLUMNS = ["student_id", "student_name", "faculty", "semester", "campus"]


def clean_changes(updates: DataFrame, students: DataFrame) -> DataFrame:
    """Change rows once each, trimmed, for known students only."""
    once = updates.dropDuplicates(["change_seq"])
    trimmed = once.withColumns({"faculty": trim_unicode("faculty"), "campus": trim_unicode("campus")})
    return trimmed.join(students.select("student_id"), "student_id", "left_semi")


def student_history(students: DataFrame, updates: DataFrame) -> DataFrame:
    """One version per period in which faculty, semester and campus held."""
    changes = clean_changes(updates, students)
    v = versions_from_changes(students, changes, "student_id", ATTRS, HISTORY_START)
    names = students.select("student_id", "student_name")
    return v.join(names, "student_id").select(*HISTORY_COLUMNS)


def student_as_of(history: DataFrame, moment: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return as_of(history, moment).select("student_id", "version", "student_name", *ATTRS)


def attempts_student_point_in_time(attempts: DataFrame, history: DataFrame) -> DataFrame:
    """Each clean attempt with the student's attributes valid when it happened."""
    ev = attempts.select("attempt_id", "student_id", "attempted_at")
    hist = history.select("student_id", "valid_from", "valid_to", "version",
                          F.col("faculty").alias("student_faculty"),
                          F.col("semester").alias("student_semester"),
                          F.col("campus").alias("student_campus"))
    out = attach_as_of(ev, hist, "student_id", "attempted_at",
                       ["version", "student_faculty", "student_semester", "student_campus"])
    return out.select("attempt_id", "student_id", "attempted_at", "version", "student_faculty",
                      "student_semester", "student_campus")


# A base row outranks no change: its stamp sorts before every change.
def _base_stamp() -> F.Column:
    return F.struct(F.lit(HISTORY_START).cast("timestamp_ntz").alias("t"),
                    F.lit(None).cast("long").alias("q"))


def _change_stamp() -> F.Column:
    return F.struct(F.col("changed_at").alias("t"), F.col("change_seq").alias("q"))


def stamped_students(students: DataFrame) -> DataFrame:
    """Silver students in mergeable form: attributes stamped as the base load."""
    st = stamped(students, "student_id", ATTRS, _base_stamp())
    return st.join(students.select("student_id", "student_name"), "student_id")


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge change rows into a stamped student table (see stamped_students).

    Per attribute the value with the latest (changed_at, change_seq) wins, so
    re-applying a batch, or applying the feed in any split, gives the same table."""
    ch = stamped(changes, "student_id", ATTRS, _change_stamp()) \
        .join(current.select("student_id"), "student_id", "left_semi")
    merged = merge_latest(current.select("student_id", *ATTRS).unionByName(ch), "student_id", ATTRS)
    return merged.join(current.select("student_id", "student_name"), "student_id")


def current_students(stamped_table: DataFrame) -> DataFrame:
    return stamped_table.select("student_id", "student_name",
                                *[F.col(f"{a}.v").alias(a) for a in ATTRS])


def student_upsert(students: DataFrame, updates: DataFrame) -> DataFrame:
    """Current Silver students after the whole change feed."""
    changes = clean_changes(updates, students)
    return current_students(apply_changes(stamped_students(students), changes)).select(*STUDENT_COLUMNS)


def _inputs(spark: SparkSession, raw_root: str):
    s = SilverInputs(spark, raw_root)
    return s, s.student_updates()


def student_history_job(spark: SparkSession, raw_root: str, lake_root: str | None = None) -> DataFrame:
    """Build and write the versioned student dimension; returns the written table."""
    from seatwise.sources.lake import Lake, default_lake_root

    s, updates = _inputs(spark, raw_root)
    lake = Lake(spark, lake_root or default_lake_root(spark, raw_root))
    snap = lake.publish("gold_history", {"student_history": student_history(s.students, updates)})
    return lake.read("gold_history", "student_history", snap)


def student_as_of_job(spark: SparkSession, raw_root: str) -> DataFrame:
    s, updates = _inputs(spark, raw_root)
    return student_as_of(student_history(s.students, updates))


def attempts_student_point_in_time_job(spark: SparkSession, raw_root: str) -> DataFrame:
    s, updates = _inputs(spark, raw_root)
    return attempts_student_point_in_time(s.attempts, student_history(s.students, updates))


# ---------------------------------------------------------------- reference SQL

_HISTORY_CTES = SILVER_SQL_CTES + f"""
, changes AS (
  SELECT change_seq, u.student_id, changed_at, {trim_sql('u.faculty')} AS faculty, u.semester,
         {trim_sql('u.campus')} AS campus
  FROM (SELECT DISTINCT * FROM student_updates) u
  WHERE u.student_id IN (SELECT student_id FROM silver_students)),
hist_rows AS (
  SELECT student_id, 0 AS kind, TIMESTAMP '2026-01-01 00:00:00' AS t, CAST(NULL AS BIGINT) AS seq,
         faculty, semester, campus FROM silver_students
  UNION ALL
  SELECT student_id, 1, changed_at, change_seq, faculty, semester, campus FROM changes),
hist_state AS (
  SELECT student_id, kind, t, seq,
         last_value(faculty IGNORE NULLS) OVER w AS faculty,
         last_value(semester IGNORE NULLS) OVER w AS semester,
         last_value(campus IGNORE NULLS) OVER w AS campus
  FROM hist_rows
  WINDOW w AS (PARTITION BY student_id ORDER BY kind, t, seq NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
hist_steps AS (
  SELECT * FROM hist_state
  QUALIFY row_number() OVER (PARTITION BY student_id, kind, t ORDER BY seq DESC NULLS LAST) = 1),
hist_kept AS (
  SELECT * FROM (
    SELECT *, kind = 0
              OR faculty IS DISTINCT FROM lag(faculty) OVER s
              OR semester IS DISTINCT FROM lag(semester) OVER s
              OR campus IS DISTINCT FROM lag(campus) OVER s AS keep
    FROM hist_steps WINDOW s AS (PARTITION BY student_id ORDER BY kind, t)) WHERE keep),
history AS (
  SELECT k.student_id, row_number() OVER v AS version, n.student_name, k.faculty, k.semester, k.campus,
         k.t AS valid_from, coalesce(lead(k.t) OVER v, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
         lead(k.t) OVER v IS NULL AS is_current
  FROM hist_kept k JOIN silver_students n ON k.student_id = n.student_id
  WINDOW v AS (PARTITION BY k.student_id ORDER BY k.kind, k.t))
"""

STUDENT_HISTORY_SQL = _HISTORY_CTES + "SELECT * FROM history"

STUDENT_AS_OF_SQL = _HISTORY_CTES + """
SELECT student_id, version, student_name, faculty, semester, campus FROM history
WHERE valid_from <= TIMESTAMP '2026-07-22 12:00:00' AND TIMESTAMP '2026-07-22 12:00:00' < valid_to"""

ATTEMPTS_STUDENT_POINT_IN_TIME_SQL = _HISTORY_CTES + """
SELECT a.attempt_id, a.student_id, a.attempted_at, h.version, h.faculty AS student_faculty,
       h.semester AS student_semester, h.campus AS student_campus
FROM silver_attempts a LEFT JOIN history h
  ON a.student_id = h.student_id AND h.valid_from <= a.attempted_at AND a.attempted_at < h.valid_to"""

STUDENT_UPSERT_SQL = _HISTORY_CTES + """
SELECT student_id, student_name, faculty, semester, campus FROM history WHERE is_current"""
