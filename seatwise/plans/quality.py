"""Data-quality reports over the raw and Silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from seatwise.functions import mean_half_up
from seatwise.operators.profiling import (
    key_uniqueness, latency_unparsable, null_profile, numeric_summary, union_all, value_counts,
)
from seatwise.functions import trim_unicode
from seatwise.plans.silver import SilverInputs
from seatwise.sources.raw import read_raw, require_valid_schemas, schema_validation
from seatwise.plans.silver import SILVER_SQL_CTES, cents_sql, latency_sql, mean2_sql, trim_sql
from seatwise.schemas import RAW_SCHEMAS

REPORT_SCHEMA = ("section string, table_name string, column_name string, metric string, "
                 "num_value double, ts_value timestamp_ntz")


def _stack_rows(one: DataFrame, rows: list[tuple]) -> DataFrame:
    """Unpivot a one-row aggregate into report rows; each entry of `rows` is
    (section, table, column, metric, num_col, ts_col) with column names of
    `one` (or None)."""
    structs = [F.struct(F.lit(sec).alias("section"), F.lit(tab).alias("table_name"),
                        F.lit(col).cast("string").alias("column_name"), F.lit(met).alias("metric"),
                        (F.col(num) if num else F.lit(None)).cast("double").alias("num_value"),
                        (F.col(ts) if ts else F.lit(None)).cast("timestamp_ntz").alias("ts_value"))
               for sec, tab, col, met, num, ts in rows]
    return one.select(F.inline(F.array(*structs)))


def quality_report(bronze: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Row counts before and after cleaning, NULLs per Silver column, outcome
    counts, latency summary and time range of clean attempts.  Descriptive only.

    Each Silver table is scanned once for all of its single-row figures (one
    aggregate computing every null count, and for attempts the latency and
    time figures too) and attempts once more for the outcome counts."""
    parts = []
    for name in ("students", "courses", "attempts"):
        n = bronze[name].agg(F.count(F.lit(1)).alias("n"))
        parts.append(_stack_rows(n, [("row_counts", name, None, "bronze_rows", "n", None)]))
        df = silver[name]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in df.columns]
        rows = [("row_counts", name, None, "silver_rows", "_rows", None)]
        rows += [("nulls", name, c, "null_count", f"_null_{c}", None) for c in df.columns]
        if name == "attempts":
            aggs += [F.round(F.min("latency_ms"), 2).alias("_lat_min"), mean_half_up("latency_ms").alias("_lat_mean"),
                     F.round(F.max("latency_ms"), 2).alias("_lat_max"),
                     F.min("attempted_at").alias("_t_min"), F.max("attempted_at").alias("_t_max")]
            rows += [("latency", name, "latency_ms", m, f"_lat_{m}", None) for m in ("min", "mean", "max")]
            rows += [("time_range", name, "attempted_at", m, None, f"_t_{m}") for m in ("min", "max")]
        parts.append(_stack_rows(df.agg(*aggs), rows))
    outc = silver["attempts"].groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
    parts.append(outc.select(F.lit("outcomes").alias("section"), F.lit("attempts").alias("table_name"),
                             F.lit("outcome").alias("column_name"), F.col("outcome").alias("metric"),
                             F.col("n").cast("double").alias("num_value"),
                             F.lit(None).cast("timestamp_ntz").alias("ts_value")))
    return union_all(parts)


def bronze_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL, blank and (for latency) unparsable counts for every raw column."""
    return union_all([null_profile(df, name, latency_unparsable() if name == "attempts" else None)
                      for name, df in tables.items()])


def bronze_null_profile_job(spark: SparkSession, raw_root: str) -> DataFrame:
    names = ("attempts", "students", "courses", "student_updates")
    return bronze_null_profile({n: read_raw(spark, raw_root, n) for n in names})


def bronze_schema_validation_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Declared against stored columns and types of every raw table; stops at any difference."""
    require_valid_schemas(spark, raw_root, tuple(RAW_SCHEMAS))
    return schema_validation(spark, raw_root)


def key_uniqueness_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated and conflicting keys in each raw table."""
    keys = {"attempts": ("attempt_id", F.col("attempt_id")),
            "students": ("student_id", F.col("student_id")),
            "courses": ("course_code", trim_unicode("course_code")),
            "student_updates": ("change_seq", F.col("change_seq"))}
    return union_all([key_uniqueness(df, name, *keys[name]) for name, df in tables.items()])


def key_uniqueness_report_job(spark: SparkSession, raw_root: str) -> DataFrame:
    names = ("attempts", "students", "courses", "student_updates")
    return key_uniqueness_report({n: read_raw(spark, raw_root, n) for n in names})


def categorical_value_counts(silver: dict[str, DataFrame]) -> DataFrame:
    """Counts of every non-null value of the categorical Silver columns."""
    return union_all([
        value_counts(silver["attempts"], "attempts", ["campus", "outcome", "course_code"]),
        value_counts(silver["students"], "students", ["faculty", "campus", "semester"]),
        value_counts(silver["courses"], "courses", ["faculty"]),
    ])


def categorical_value_counts_job(spark: SparkSession, raw_root: str) -> DataFrame:
    s = SilverInputs(spark, raw_root)
    return categorical_value_counts({"attempts": s.attempts, "students": s.students, "courses": s.courses})


def numeric_profile(silver: dict[str, DataFrame]) -> DataFrame:
    """Count, minimum, mean and maximum of each numeric Silver column."""
    return union_all([
        numeric_summary(silver["attempts"], "attempts", "latency_ms"),
        numeric_summary(silver["students"], "students", "semester"),
        numeric_summary(silver["courses"], "courses", "capacity"),
    ])


def numeric_profile_job(spark: SparkSession, raw_root: str) -> DataFrame:
    s = SilverInputs(spark, raw_root)
    return numeric_profile({"attempts": s.attempts, "students": s.students, "courses": s.courses})


# ---------------------------------------------------------------- reference SQL

def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _bronze_null_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            c = f.name
            blank = (f"count(*) FILTER (WHERE {trim_sql(c)} = '')" if f.dataType.simpleString() == "string"
                     else "CAST(NULL AS BIGINT)")
            unp = (f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({latency_sql(c)}) IS NULL)"
                   if (table, c) == ("attempts", "latency_ms") else "CAST(NULL AS BIGINT)")
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, {blank} AS blank_count, "
                         f"{unp} AS unparsable_count FROM {table}")
    return _union(parts)


BRONZE_NULL_PROFILE_SQL = _bronze_null_sql()

_KEY_EXPR = {"attempts": "attempt_id", "students": "student_id",
             "courses": trim_sql("course_code"), "student_updates": "change_seq"}
_KEY_NAME = {"attempts": "attempt_id", "students": "student_id", "courses": "course_code",
             "student_updates": "change_seq"}

def _key_sql(t: str) -> str:
    cols = ", ".join(f.name for f in RAW_SCHEMAS[t].fields)
    return f"""SELECT '{t}' AS table_name, '{_KEY_NAME[t]}' AS key_column, CAST(sum(n) AS BIGINT) AS rows,
       count(k) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS repeated_keys,
       CAST(sum(n) - sum(v) AS BIGINT) AS exact_repeats, count(*) FILTER (WHERE v > 1) AS conflicting_keys
FROM (SELECT k, sum(c) AS n, count(*) AS v FROM (
        SELECT {_KEY_EXPR[t]} AS k, count(*) AS c FROM {t} GROUP BY {cols}) GROUP BY k)"""


KEY_UNIQUENESS_REPORT_SQL = _union([_key_sql(t) for t in RAW_SCHEMAS])

CATEGORICAL_VALUE_COUNTS_SQL = SILVER_SQL_CTES + _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM silver_{t} WHERE {c} IS NOT NULL GROUP BY 3"
    for t, c in [("attempts", "campus"), ("attempts", "outcome"), ("attempts", "course_code"),
                 ("students", "faculty"), ("students", "campus"), ("students", "semester"),
                 ("courses", "faculty")]])

NUMERIC_PROFILE_SQL = SILVER_SQL_CTES + _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null, "
    f"round(CAST(min({c}) AS DOUBLE), 2) AS min_value, {mean2_sql(f'sum({cents_sql(c)})', f'count({c})')} AS mean_value, "
    f"round(CAST(max({c}) AS DOUBLE), 2) AS max_value FROM silver_{t}"
    for t, c in [("attempts", "latency_ms"), ("students", "semester"), ("courses", "capacity")]])

SILVER_REFRESH_SQL = SILVER_SQL_CTES + _union([
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS bronze_rows, "
    f"(SELECT count(*) FROM silver_{t}) AS silver_rows" for t in ("students", "courses", "attempts")])


def _row(section: str, table: str, column: str | None, metric: str, num: str, ts: str, source: str) -> str:
    col = f"'{column}'" if column else "NULL"
    return (f"SELECT '{section}' AS section, '{table}' AS table_name, CAST({col} AS VARCHAR) AS column_name, "
            f"CAST({metric} AS VARCHAR) AS metric, CAST({num} AS DOUBLE) AS num_value, "
            f"CAST({ts} AS TIMESTAMP) AS ts_value FROM {source}")


_SILVER_COLUMNS = {
    "students": ["student_id", "student_name", "faculty", "semester", "campus"],
    "courses": ["course_id", "course_code", "course_name", "faculty", "capacity"],
    "attempts": ["attempt_id", "student_id", "course_code", "attempted_at", "campus", "outcome",
                 "latency_ms", "had_retry", "had_timeout"],
}


def _quality_sql() -> str:
    parts = []
    for t in ("students", "courses", "attempts"):
        parts.append(_row("row_counts", t, None, "'bronze_rows'", "count(*)", "NULL", t))
        parts.append(_row("row_counts", t, None, "'silver_rows'", "count(*)", "NULL", f"silver_{t}"))
    for t, cs in _SILVER_COLUMNS.items():
        for c in cs:
            parts.append(_row("nulls", t, c, "'null_count'", f"count(*) FILTER (WHERE {c} IS NULL)", "NULL",
                              f"silver_{t}"))
    parts.append(_row("outcomes", "attempts", "outcome", "outcome", "count(*)", "NULL",
                      "silver_attempts GROUP BY outcome"))
    mean = mean2_sql(f"sum({cents_sql('latency_ms')})", "count(latency_ms)")
    for m, e in (("min", "round(min(latency_ms), 2)"), ("mean", mean), ("max", "round(max(latency_ms), 2)")):
        parts.append(_row("latency", "attempts", "latency_ms", f"'{m}'", e, "NULL", "silver_attempts"))
    for m in ("min", "max"):
        parts.append(_row("time_range", "attempts", "attempted_at", f"'{m}'", "NULL", f"{m}(attempted_at)",
                          "silver_attempts"))
    return SILVER_SQL_CTES + _union(parts)


SILVER_QUALITY_REPORT_SQL = _quality_sql()
