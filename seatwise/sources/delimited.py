"""Delimited text files that carry any text without loss.

One record is one line with fields between tabs, under a header line.  Null is an empty field
and empty text is `\\e`.  Inside a field, a backslash, a tab, a line feed, a carriage return
and a NUL are written `\\\\`, `\\t`, `\\n`, `\\r` and `\\0`.  So no record spans lines, and Spark
can split large files among tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r", "\0": "\\0"}
_EMPTY = "\\e"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def encode(value: Column) -> Column:
    text = _replace(value.cast("string"), "\\", "\\\\")
    for plain, escape in _ESCAPES.items():
        text = _replace(text, plain, escape)
    return F.when(text == "", F.lit(_EMPTY)).otherwise(text)


def decode(field: Column) -> Column:
    def plain(piece: Column) -> Column:
        for text, escape in {**_ESCAPES, "": _EMPTY}.items():
            piece = _replace(piece, escape, text)
        return piece

    # escaped backslashes are set aside first, so that none is taken for the start of another escape
    text = F.when(field.contains("\\"), F.array_join(F.transform(F.split(field, r"\\\\", -1), plain), "\\")).otherwise(field)
    return F.when(field != "", text)


def write_delimited(df: DataFrame, path: str) -> None:
    """Write every value as text; `path` must be new."""
    (df.select(*[encode(F.col(c)).alias(c) for c in df.columns])
     .write.csv(path, sep="\t", header=True, quote="\0", lineSep="\n", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The records as text columns.  Lines equal to the header are headers; a line with
    another number of fields stops the job."""
    lines = spark.read.text(path, lineSep="\n").where(F.col("value") != "\t".join(columns))
    fields = F.split("value", "\t", -1)
    wrong = F.raise_error(F.concat(F.lit("not a record: "), F.substring("value", 1, 200))).cast("array<string>")
    whole = lines.select(F.when(F.size(fields) == len(columns), fields).otherwise(wrong).alias("fields"))
    return whole.select(*[decode(F.col("fields")[i]).alias(c) for i, c in enumerate(columns)])
