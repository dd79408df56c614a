"""Burst splitting at block edges and exact gaps (made-up timestamps)."""

import datetime as dt

from seatwise.plans import activity

SCHEMA = "student_id long, course_code string, outcome string, attempted_at timestamp_ntz"


def test_bursts_chain_across_blocks_and_keep_exact_gaps(spark):
    t0 = dt.datetime(2026, 7, 20, 8, 9, 0)
    gap = dt.timedelta(minutes=10)
    times = [t0, t0 + dt.timedelta(minutes=4), t0 + dt.timedelta(minutes=14),     # chain over a block edge
             t0 + dt.timedelta(minutes=24),                                        # exactly gap later: same burst
             t0 + dt.timedelta(minutes=34, microseconds=1),                        # just over: new burst
             t0 + dt.timedelta(minutes=34, microseconds=1)]                        # same instant: same burst
    rows = [(1, f"C{i % 2}", "SUCCESS" if i == 0 else "RETRY", t) for i, t in enumerate(times)]
    rows += [(2, "C9", "FULL", t0)]
    got = sorted(tuple(r) for r in activity.attempt_bursts(spark.createDataFrame(rows, SCHEMA), gap).collect())
    assert got == [
        (1, times[0], times[3], 4, 2, 1),
        (1, times[4], times[5], 2, 2, 0),
        (2, t0, t0, 1, 1, 0),
    ]
