"""Attempts in flight and course pairs, on attempts made up for the edge cases."""

import datetime as dt

from seatwise.plans import demand

T = dt.datetime(2026, 7, 20, 8, 59, 59)
SCHEMA = "student_id long, course_code string, attempted_at timestamp_ntz, latency_ms double"


def attempts(spark, rows):
    return spark.createDataFrame([(1, code, T + dt.timedelta(microseconds=at), ms) for code, at, ms in rows], SCHEMA)


def test_ends_do_not_overlap_starts(spark):
    rows = [("touch", 0, 1.0), ("touch", 1000, 1.0),                    # the second starts as the first ends
            ("same", 5, 1.0), ("same", 5, 1.0),
            ("idle", 0, 0.0), ("idle", 0, -3.0),                        # never in flight
            ("seen", 0, 9.0), ("seen", 10, 0.0),                        # starts while another is in flight
            ("long", 0, 7_200_000.0), ("long", 3_600_000_000, 1.0)]     # over the hour
    got = {r.course_code: (r.attempts, r.peak_in_flight, r.peak_at and (r.peak_at - T) // dt.timedelta(microseconds=1), r.contended_attempts)
           for r in demand.course_inflight_peaks(attempts(spark, rows)).collect()}
    assert got == {"touch": (2, 1, 0, 0), "same": (2, 2, 5, 2), "idle": (2, 0, None, 0), "seen": (2, 1, 0, 1), "long": (2, 2, 3_600_000_000, 1)}


def test_students_of_every_course_are_paired_in_slices(spark, monkeypatch):
    monkeypatch.setattr(demand, "PAIRED", 3)
    rows = [(1, f"C{i}") for i in range(10)] + [(2, "C1"), (2, "C8"), (2, "C8"), (3, "C1"), (4, None)]
    wants = spark.createDataFrame(rows, "student_id long, course_code string").where("course_code is not null")
    got = {(r.course_a, r.course_b): (r.students_both, r.students_either) for r in demand.course_pair_demand(wants).collect()}
    assert len(got) == 45 and got["C1", "C8"] == (2, 3) and got["C0", "C1"] == (1, 3) and got["C0", "C9"] == (1, 1)
