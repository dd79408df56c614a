"""Schema conformance: bring loosely typed columns to a target schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F, types as T

from seatwise.functions import parse_decimal, to_event_time, to_flag, to_integer, trim_unicode


def conform_schema(df: DataFrame, schema: T.StructType, strict: bool = True, as_delivered: bool = False) -> DataFrame:
    """Cast every column named in `schema` to its type: text is trimmed,
    integers truncate (strict: malformed input stops the job), decimals parse
    to NULL when malformed, flags default to false, timestamps parse (strict:
    a malformed non-null value stops the job).  Other columns pass through.

    `as_delivered` changes no value: text isn't trimmed, and missing or malformed flags are NULL."""
    rules = {
        T.StringType: lambda c: F.col(c) if as_delivered else trim_unicode(c),
        T.LongType: lambda c: to_integer(c, strict),
        T.IntegerType: lambda c: to_integer(c, strict).cast("int"),
        T.DoubleType: lambda c: (F.col(c).cast("double") if isinstance(df.schema[c].dataType, T.NumericType)
                                 else parse_decimal(F.col(c).cast("string"))),
        T.BooleanType: lambda c: F.col(c).try_cast("boolean") if as_delivered else to_flag(c),
        T.TimestampNTZType: lambda c: (F.col(c) if isinstance(df.schema[c].dataType, T.TimestampNTZType)
                                       else to_event_time(c, strict)),
    }
    out = {}
    for f in schema.fields:
        if f.name in df.columns:
            rule = rules.get(type(f.dataType))
            out[f.name] = rule(f.name) if rule else F.col(f.name).cast(f.dataType)
    return df.withColumns(out)


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with NULL (or NaN) in any required column."""
    return df.na.drop(how="any", subset=list(required))
