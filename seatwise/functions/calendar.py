"""Calendar expressions over zone-less timestamps (timestamp_ntz).

Nothing here depends on the session time zone: wall-clock parts are read
straight from the timestamp_ntz value, and conversions to an instant (needed
for event-time watermarks) treat the wall clock as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from seatwise.functions.text import _col

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def day_part(hour: str | Column) -> Column:
    """MORNING for 6 <= hour < 12, AFTERNOON for 12 <= hour < 18, NIGHT otherwise
    (hours 0-5 included)."""
    h = _col(hour)
    return (F.when((h >= 6) & (h < 12), F.lit("MORNING"))
            .when((h >= 12) & (h < 18), F.lit("AFTERNOON"))
            .otherwise(F.lit("NIGHT")))


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """Year, month, day, hour, minute (int), full English weekday name and day part."""
    t = _col(ts)
    return {
        "year": F.year(t).cast("int"),
        "month": F.month(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "hour": F.hour(t).cast("int"),
        "minute": F.minute(t).cast("int"),
        "weekday": F.date_format(t, "EEEE"),
        "day_part": day_part(F.hour(t)),
    }


def hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to the whole hour, still timestamp_ntz."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def minute_window_start(ts: str | Column, minutes: int) -> Column:
    """Start of the clock-aligned tumbling window of `minutes` (dividing 60)."""
    t = _col(ts)
    m = F.minute(t)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                m - F.pmod(m, F.lit(minutes)), F.lit(0))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds between 1970-01-01 00:00 and a timestamp_ntz wall clock."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, {_sql(ts)})")


def to_event_instant(ts: str | Column) -> Column:
    """A TIMESTAMP instant whose epoch equals the wall clock read as UTC, so that
    watermarks and windows align to the wall clock in every session zone."""
    return F.timestamp_micros(epoch_micros(ts))


def from_event_instant(instant: str | Column) -> Column:
    """Inverse of to_event_instant: back to a timestamp_ntz wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.expr(_EPOCH_NTZ))


def _sql(c: str | Column) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("epoch_micros takes a column name")
