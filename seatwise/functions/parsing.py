"""Parsing expressions for values that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from seatwise.functions.text import _col, trim_unicode

# A finite decimal number written with a dot as decimal separator, optional
# sign, no exponent: "120", "120.5", ".5", "-3.25".
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_decimal(c: str | Column) -> Column:
    """Trim, then parse a dot-decimal number; anything else (n/a, empty text,
    NaN, comma decimals, exponents) becomes NULL."""
    t = trim_unicode(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_unparsable_decimal(c: str | Column) -> Column:
    """True for a non-null value that parse_decimal turns into NULL."""
    return _col(c).isNotNull() & parse_decimal(c).isNull()


def to_flag(c: str | Column) -> Column:
    """Boolean flag where a missing or malformed value means false."""
    return F.coalesce(_col(c).try_cast("boolean"), F.lit(False))


def to_integer(c: str | Column, strict: bool = True) -> Column:
    """Whole number from text or a number (fractions truncate toward zero).
    Non-strict: malformed or missing input gives NULL.  Strict: it stops the
    job with an error instead."""
    t = trim_unicode(c)
    whole = F.when(t.rlike(DECIMAL_PATTERN), F.regexp_replace(t, r"\.[0-9]*$", "")).try_cast("long")  # exact at any size
    v = t.try_cast("double")
    out = F.coalesce(whole, F.when(~F.isnan(v), v).try_cast("long"))
    if not strict:
        return out
    message = F.concat(F.lit("not an integer: "), F.coalesce(_col(c).cast("string"), F.lit("NULL")))
    return F.when(out.isNull(), F.raise_error(message).cast("long")).otherwise(out)


def to_event_time(c: str | Column, strict: bool = True) -> Column:
    """Zone-less timestamp from text; NULL stays NULL.  A malformed non-null
    value becomes NULL, or stops the job when strict."""
    t = trim_unicode(c)
    out = t.try_cast("timestamp_ntz")
    if not strict:
        return out
    return F.when(t.isNotNull() & out.isNull(),
                  F.raise_error(F.concat(F.lit("not a timestamp: "), t)).cast("timestamp_ntz")).otherwise(out)
