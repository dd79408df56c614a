"""Rounding and ratio expressions with exact half-up semantics.

Float sums depend on summation order, so a mean that lands on a rounding
boundary could round either way depending on partitioning.  Measures that
carry at most two decimals are therefore summed as exact integer hundredths
and rounded with integer arithmetic: the result does not depend on how the
data is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from seatwise.functions.text import _col


def half_up_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """num / den rounded half up to `places` decimals, for non-negative integer
    num and positive integer den; NULL when den is 0 or NULL."""
    scale = 10 ** places
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = F.call_function("div", n * F.lit(2 * scale) + d, d * F.lit(2))  # whole numbers: a decimal quotient would be rounded first
    return F.when(den > 0, q.cast("double") / F.lit(float(scale)))


def pct_half_up(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole, rounded half up; NULL when whole is 0."""
    return half_up_ratio(part * F.lit(100), whole, places)


def cents_sum(c: str | Column) -> Column:
    """Exact sum of a two-decimal measure, in hundredths (an aggregate)."""
    return F.sum(F.round(_col(c) * F.lit(100.0)).cast("long"))


def mean_half_up(c: str | Column, places: int = 2) -> Column:
    """Mean of a non-negative two-decimal measure rounded half up to `places`
    decimals (an aggregate); NULL over no values."""
    return half_up_ratio(cents_sum(c), F.count(_col(c)) * F.lit(100), places)


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round a value half up using its shortest decimal form (Spark's round)."""
    return F.round(_col(c), places)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL (never raises)."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def mean_exact(c: str | Column) -> Column:
    """Unrounded mean of a two-decimal measure from its exact sum in hundredths
    (an aggregate): identical however the rows are partitioned or joined."""
    return cents_sum(c).cast("double") / (F.count(_col(c)) * F.lit(100.0))


def mean_from_parts(cents: Column, n: Column) -> Column:
    """Unrounded mean from pre-aggregated hundredths and counts."""
    return F.when(n > 0, cents.cast("double") / (n * F.lit(100.0)))


def round_measure(c: str | Column, places: int = 2, floor: float | None = None) -> Column:
    """Round half up to `places`, then raise values below `floor` to it; NULL
    stays NULL (greatest() would otherwise skip it)."""
    r = F.round(_col(c), places)
    if floor is None:
        return r
    return F.when(r.isNotNull(), F.greatest(r, F.lit(float(floor))))
