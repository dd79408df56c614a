"""Result comparison helpers: order-insensitive multisets with float tolerance."""

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", _norm(v) if v is not None else 0)
                 for v in row)


def rows_of(spark_df):
    return [tuple(r) for r in spark_df.collect()]


def assert_same_rows(actual, expected, ordered=False, rel=1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = list(actual) if ordered else sorted(actual, key=_key)
    e = list(expected) if ordered else sorted(expected, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, (float, int)) and v is not None:
                if math.isnan(u) and math.isnan(v):
                    continue
                assert math.isclose(u, float(v), rel_tol=rel, abs_tol=1e-9), f"row {i} col {j}: {u} != {v}\n{x}\n{y}"
            else:
                assert _norm(u) == _norm(v), f"row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"
