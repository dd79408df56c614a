"""Loading attempts that are delivered as text files into the typed raw table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from seatwise.operators.conform import conform_schema
from seatwise.schemas import RAW_ATTEMPTS
from seatwise.sources.delimited import read_delimited
from seatwise.sources.lake import Lake

BRONZE = "bronze"
IDS = ("attempt_id", "student_id")
TIMES = ("attempted_at", "received_at")


class MalformedDelivery(RuntimeError):
    """A delivered record has a missing or malformed id, or a malformed time."""


def _malformed(column: str) -> Column:
    """Is the text no whole 64-bit number, or no date and time with up to six decimals?"""
    text = F.col(column)
    if column in IDS:
        return text.isNull() | ~text.rlike(r"^[+-]?[0-9]+\z") | text.try_cast("long").isNull()
    return text.isNotNull() & (~text.rlike(r"^\d{4,}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z") | text.try_cast("timestamp_ntz").isNull())


def ingest_attempts(spark: SparkSession, deliveries: str, lake: Lake) -> DataFrame:
    """Type all records under the folder `deliveries` and publish them as the raw attempts table.

    Every record is kept and no value changes: text is not trimmed, latencies stay text.  A flag
    that is neither true nor false becomes null.  Ids and times are checked before anything
    is written: a missing or malformed id or a malformed time stops the run."""
    records = read_delimited(spark, deliveries, RAW_ATTEMPTS.names)
    found = records.agg(*[F.count_if(_malformed(c)).alias(c) for c in IDS + TIMES],
                        *[F.min(F.when(_malformed(c), F.col(c))).alias(f"{c}_example") for c in IDS + TIMES]).first()
    bad = [f"{c}: {found[c]} (such as {found[f'{c}_example']!r})" for c in IDS + TIMES if found[c]]
    if bad:
        raise MalformedDelivery("malformed or missing values in " + "; ".join(bad))
    return lake.read(BRONZE, "attempts", lake.publish(BRONZE, {"attempts": conform_schema(records, RAW_ATTEMPTS, as_delivered=True)}))
