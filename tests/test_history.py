"""Student history, as-of views and the change-feed merge on hand-made rows
(all values made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from seatwise.plans import students
from seatwise.schemas import RAW_STUDENT_UPDATES

SILVER = "student_id long, student_name string, faculty string, semester long, campus string"


def t(day, h=0):
    return dt.datetime(2026, 7, day, h)


def _inputs(spark):
    base = spark.createDataFrame([(1, "Ana", "Arts", 1, "North"), (2, "Bo", "Law", 3, None)], SILVER)
    ch = spark.createDataFrame([
        (1, 1, t(10), "Law", None, None),        # version 2
        (2, 1, t(12), None, 2, None),            # same time as the next: one step
        (3, 1, t(12), None, None, " South "),    # -> version 3 (semester 2, campus South)
        (4, 1, t(13), "Law", None, None),        # no change: no version
        (5, 9, t(11), "Arts", None, None),       # unknown student: ignored
        (5, 9, t(11), "Arts", None, None),       # exact repeat
        (7, 2, t(11), None, None, "East"),       # delivered later than 6 but takes effect first
        (6, 2, t(14), "Arts", None, None),
    ], RAW_STUDENT_UPDATES)
    return base, ch


def test_versions(spark):
    base, ch = _inputs(spark)
    h = {(r.student_id, r.version): r for r in students.student_history(base, ch).collect()}
    assert sorted(h) == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3)]
    v = h[(1, 3)]
    assert (v.faculty, v.semester, v.campus, v.valid_from, v.is_current) == ("Law", 2, "South", t(12), True)
    assert h[(1, 1)].valid_to == t(10) and h[(1, 2)].valid_to == t(12)
    assert h[(1, 3)].valid_to == dt.datetime(9999, 12, 31)
    assert (h[(2, 2)].campus, h[(2, 2)].faculty) == ("East", "Law")
    assert (h[(2, 3)].campus, h[(2, 3)].faculty) == ("East", "Arts")


def test_as_of_and_point_in_time(spark):
    base, ch = _inputs(spark)
    hist = students.student_history(base, ch)
    asof = {r.student_id: r.version for r in students.student_as_of(hist, t(12, 0)).collect()}
    assert asof == {1: 3, 2: 2}
    att = spark.createDataFrame([(10, 1, t(9)), (11, 1, t(12)), (12, 9, t(12)), (13, 2, t(20))],
                                "attempt_id long, student_id long, attempted_at timestamp_ntz")
    got = {r.attempt_id: (r.version, r.student_campus)
           for r in students.attempts_student_point_in_time(att, hist).collect()}
    assert got == {10: (1, "North"), 11: (3, "South"), 12: (None, None), 13: (3, "East")}


def test_upsert_matches_history_and_is_split_invariant(spark):
    base, ch = _inputs(spark)
    whole = sorted(tuple(r) for r in students.student_upsert(base, ch).collect())
    current = sorted(tuple(r) for r in students.student_history(base, ch).where("is_current")
                     .select(*students.STUDENT_COLUMNS).collect())
    assert whole == current
    state = students.stamped_students(base)
    changes = students.clean_changes(ch, base)
    for lo, hi in ((5, 99), (0, 5), (0, 99)):    # out of order, then everything again
        state = students.apply_changes(state, changes.where((F.col("change_seq") >= lo) & (F.col("change_seq") < hi)))
        state = state.cache()
    got = sorted(tuple(r) for r in students.current_students(state).select(*students.STUDENT_COLUMNS).collect())
    assert got == whole


def _brute_versions(base_rows, change_rows):
    """Plain-Python statement of the versioning rules."""
    out = []
    for sid, name, fac, sem, cam in base_rows:
        state = {"faculty": fac, "semester": sem, "campus": cam}
        versions = [(dt.datetime(2026, 1, 1), dict(state))]
        mine = sorted({r[0]: r for r in change_rows if r[1] == sid}.values(), key=lambda r: (r[2], r[0]))
        i = 0
        while i < len(mine):
            t0 = mine[i][2]
            while i < len(mine) and mine[i][2] == t0:
                _, _, _, f, s, c = mine[i]
                for k, v in (("faculty", f), ("semester", s), ("campus", c)):
                    if v is not None:
                        state[k] = v.strip() if isinstance(v, str) else v
                i += 1
            if state != versions[-1][1]:
                versions.append((t0, dict(state)))
        for n, (start, st) in enumerate(versions):
            end = versions[n + 1][0] if n + 1 < len(versions) else dt.datetime(9999, 12, 31)
            out.append((sid, n + 1, st["faculty"], st["semester"], st["campus"], start, end, n + 1 == len(versions)))
    return sorted(out, key=lambda r: (r[0], r[1]))


def test_versions_match_brute_force_on_random_feeds(spark):
    import random

    rng = random.Random(7)
    # Made-up roster and feed: few students, many changes on few days, so
    # steps share instants and days and cross day edges often.
    base_rows = [(i, f"n{i}", rng.choice(["A", "B", None]), rng.randint(1, 3), rng.choice(["X", "Y"]))
                 for i in range(1, 9)]
    change_rows = []
    for seq in range(1, 400):
        t = dt.datetime(2026, 7, rng.randint(10, 13), rng.choice([0, 12, 23]), rng.choice([0, 30]))
        change_rows.append((seq, rng.randint(1, 9), t, rng.choice(["A", "B", " A ", None]),
                            rng.choice([1, 2, 3, None, None]), rng.choice(["X", "Y", None, None])))
    base = spark.createDataFrame(base_rows, SILVER)
    ch = spark.createDataFrame(change_rows, RAW_STUDENT_UPDATES)
    got = sorted((r.student_id, r.version, r.faculty, r.semester, r.campus, r.valid_from, r.valid_to, r.is_current)
                 for r in students.student_history(base, ch).collect())
    known = [r for r in change_rows if r[1] <= 8]
    assert got == _brute_versions(base_rows, known)
