"""Raw landing-zone tables: one Parquet file or folder per table,
`<root>/<name>.parquet`, validated against its declared schema."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from seatwise.schemas import RAW_SCHEMAS, type_name


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


#: Up to so many files are looked at one by one, which is faster than a job over all of them.
FEW_FILES = 16


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The schema in each file's footer, null where this Python process can't open the store."""
    from pyspark.sql.pandas.types import from_arrow_schema

    def schema(uri: str) -> str | None:
        try:
            store, path = pa.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
            return from_arrow_schema(pa.parquet.read_schema(path, filesystem=store), prefer_timestamp_ntz=True).json()
        except (OSError, ValueError, PySparkException):
            return None

    for batch in batches:
        files = batch["file"].to_pylist()
        yield pa.RecordBatch.from_arrays([batch["file"], pa.array([schema(f) for f in files], pa.string())], names=["file", "schema"])


def file_schemas(spark: SparkSession, root: str, name: str) -> list[T.StructType]:
    """The different schemas stored in a table's files (reads every Parquet footer, no rows).

    The footers of many files are read in one job on the executors.  Files that only Spark
    can open are looked at one by one."""
    files = read_raw(spark, root, name).inputFiles()
    schemas: dict[str, T.StructType] = {}
    if len(files) > FEW_FILES:
        tasks = min(len(files) // FEW_FILES, 10 * spark.sparkContext.defaultParallelism)
        found = spark.createDataFrame([(f,) for f in files], "file string").repartition(tasks).mapInArrow(_footers, "file string, schema string")
        groups = found.groupBy("schema").agg(F.collect_list(F.when(F.col("schema").isNull(), F.col("file"))).alias("unread")).collect()
        schemas = {g.schema: T.StructType.fromJson(json.loads(g.schema)) for g in groups if g.schema}
        files = [f for g in groups for f in g.unread]
    with ThreadPoolExecutor(16) as pool:
        schemas |= {s.json(): s for s in pool.map(lambda f: spark.read.parquet(unquote(f)).schema, files)}
    return list(schemas.values())


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(root, name))


def schema_check_rows(name: str, declared: T.StructType, actual: T.StructType) -> list[tuple]:
    """One (table, column, expected, actual, status) row per declared or present column."""
    exp = {f.name: type_name(f.dataType) for f in declared.fields}
    act = {f.name: type_name(f.dataType) for f in actual.fields}
    rows = []
    for col in list(exp) + [c for c in act if c not in exp]:
        e, a = exp.get(col), act.get(col)
        status = ("ok" if e == a else "missing" if a is None
                  else "unexpected" if e is None else "type_mismatch")
        rows.append((name, col, e, a, status))
    return rows


def table_check_rows(spark: SparkSession, root: str, name: str) -> list[tuple]:
    """The rows of schema_check_rows over all files: of each column the first that isn't ok, if any."""
    worst = {}
    for actual in file_schemas(spark, root, name):
        for row in schema_check_rows(name, RAW_SCHEMAS[name], actual):
            if worst.setdefault(row[1], row)[4] == "ok":
                worst[row[1]] = row
    return list(worst.values())


SCHEMA_CHECK_SCHEMA = "table_name string, column_name string, expected_type string, actual_type string, status string"


def schema_validation(spark: SparkSession, root: str,
                      names: tuple[str, ...] = ("attempts", "students", "courses", "student_updates")) -> DataFrame:
    """Compare each raw table's stored columns and types with its declared schema."""
    rows = []
    for n in names:
        rows += table_check_rows(spark, root, n)
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


class SchemaMismatch(RuntimeError):
    """A raw table does not match its declared schema."""


def require_valid_schemas(spark: SparkSession, root: str, names: tuple[str, ...]) -> None:
    """Stop the run before anything downstream is written if any raw table
    drifted from its declared schema."""
    bad = []
    for n in names:
        bad += [r for r in table_check_rows(spark, root, n) if r[4] != "ok"]
    if bad:
        raise SchemaMismatch("raw schema check failed: " + "; ".join(
            f"{t}.{c}: {s} (declared {e}, found {a})" for t, c, e, a, s in bad))
