"""Expiry of old snapshots, the audit of the star, text deliveries and the generated catalogue."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from seatwise.plans import ingest, integrity, refresh
from seatwise.schemas import RAW_ATTEMPTS
from seatwise.sources import lake as lakes
from seatwise.sources.delimited import read_delimited, write_delimited
from seatwise.sources.lake import Lake
from seatwise.sources.synthetic import generate_courses
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir


def stored(lake):
    return {os.path.relpath(d, lake.root) for d, _, files in os.walk(lake.root) if any(f.endswith(".parquet") for f in files)}


def test_shared_data_outlives_its_build(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    first = lake.publish("silver", {"a": spark.range(3), "b": spark.range(4)})
    second = lake.publish("silver", {"a": spark.range(5)}, base=first)      # takes over b
    w = lake.begin("silver", second)
    w.append("a", spark.range(2))
    third = w.commit()
    lake.expire("silver", 1)
    assert lake.snapshots("silver") == [third]
    assert (lake.read("silver", "a").count(), lake.read("silver", "b").count()) == (7, 4)
    assert stored(lake) == {f"silver/{f}" for f in (f"{first.snapshot}/b", f"{second.snapshot}/a", f"{third.snapshot}/a")}
    before = stored(lake)
    lake.expire("silver", 1)
    assert stored(lake) == before


def test_expiry_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path / "lake"))
    snaps = [lake.publish("silver", {"a": spark.range(n)}) for n in range(1, 4)]
    remove, removed = Lake._remove, []

    def stop(self, folder):
        if len(removed) == 2:
            raise KeyboardInterrupt
        removed.append(folder)
        remove(self, folder)

    monkeypatch.setattr(Lake, "_remove", stop)
    with pytest.raises(KeyboardInterrupt):
        lake.expire("silver", 1)
    assert lake.read("silver", "a").count() == 3
    monkeypatch.setattr(Lake, "_remove", remove)
    lake.expire("silver", 1)
    assert stored(lake) == {f"silver/{snaps[2].snapshot}/a"}


def test_data_of_other_runs_stays(spark, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.publish("silver", {"a": spark.range(1)})
    monkeypatch.setattr(lakes, "_WRITTEN", type(lakes._WRITTEN)(set))     # as if in a new process
    lake.publish("silver", {"a": spark.range(2)})
    before = stored(lake)
    lake.expire("silver", 1)
    assert stored(lake) == before and len(lake.snapshots("silver")) == 2


def test_kept_builds_read_back_in_full(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    cutoffs = [dt.datetime(2026, 7, 21), dt.datetime(2026, 7, 23), dt.datetime(2026, 8, 1)]
    built = refresh.layer_build_retention(spark, data_dir("sf0.001"), cutoffs, 1, lake.root).collect()
    assert len(built) == 27 and {r.cutoff for r in built if r.kept} == {cutoffs[2]}
    for r in built:
        if r.kept:
            assert lake.read(r.layer, r.table_name).count() == r.rows


def test_broken_keys_are_found(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    refresh.refresh_layers(spark, data_dir("sf0.001"), lake.root)
    sound = {r.dimension: r for r in integrity.star_integrity_report(spark, lake).collect()}
    rows = lake.read("gold", "fact_attempts").count()
    assert all(r.linked_rows + r.unlinked_rows == rows and r.broken_rows == 0 for r in sound.values()) and len(sound) == 5

    base = lake.latest("gold")
    w = lake.begin("gold", base)
    one = F.col("attempt_id") == lake.read("gold", "fact_attempts").agg(F.min("attempt_id")).first()[0]
    fact = lake.read("gold", "fact_attempts", base)
    w.write("fact_attempts", fact.withColumns({"campus_sk": F.when(~one, F.col("campus_sk")),                 # lost
                                               "outcome_sk": F.when(one, 999).otherwise(F.col("outcome_sk")),  # leads nowhere
                                               "time_sk": F.when(one, F.col("time_sk") % 9 + 10).otherwise(F.col("time_sk"))}))
    w.commit(base.meta)
    with pytest.raises(integrity.BrokenStar, match="dim_campus: 1 broken"):
        integrity.star_integrity_report(spark, lake)
    found = {r.dimension: r for r in lake.read("audits", "star_integrity").collect()}
    assert found["dim_outcome"].broken_rows == 1 and found["dim_course"].broken_rows == 0
    assert all(r.linked_rows + r.unlinked_rows + r.broken_rows == rows for r in found.values())


#: Made up: texts that a careless format would change.
TEXTS = [None, "", " ", "\\N", "\\e", "\\\\t", "a\tb", "a\nb\r\nc\r", '"', '""', '"a,b"', "\\", "\\\\", "\\\n", "\0", "\x85 　", "é😀", "NULL", " x ", "#", "attempt_id"]


def test_any_text_survives_delivery(spark, tmp_path):
    time = dt.datetime(2026, 7, 20, 6, 0, 0, 1)
    ids = [2**63 - 1, -2**63, *range(len(TEXTS) - 2)]
    rows = [(i, -i if i > -2**63 else 0, t, time if t else None, t, t, t, None if t else True, False, time) for i, t in zip(ids, TEXTS)] * 2
    write_delimited(spark.createDataFrame(rows, RAW_ATTEMPTS), f"{tmp_path}/in")
    got = ingest.ingest_attempts(spark, f"{tmp_path}/in", Lake(spark, f"{tmp_path}/lake"))
    assert got.schema == RAW_ATTEMPTS
    assert sorted(map(repr, rows_of(got))) == sorted(map(repr, rows))


@pytest.mark.parametrize("column, value", [("attempt_id", None), ("student_id", "12.5"), ("attempt_id", "9223372036854775808"),
                                           ("attempted_at", "2026-07-20"), ("received_at", "2026-02-30 00:00:00"), ("attempt_id", " 7")])
def test_malformed_records_stop_the_load(spark, tmp_path, column, value):
    good = {"attempt_id": "1", "student_id": "2", "attempted_at": None, "received_at": "2026-07-20 06:00:00.5", "had_retry": "maybe"}
    record = lambda x: tuple(x.get(c) for c in RAW_ATTEMPTS.names)
    text = ", ".join(f"{c} string" for c in RAW_ATTEMPTS.names)
    lake = Lake(spark, f"{tmp_path}/lake")
    write_delimited(spark.createDataFrame([record(good)], text), f"{tmp_path}/good")
    assert ingest.ingest_attempts(spark, f"{tmp_path}/good", lake).first().had_retry is None
    write_delimited(spark.createDataFrame([record(good), record(good | {column: value})], text), f"{tmp_path}/bad")
    with pytest.raises(ingest.MalformedDelivery, match=column):
        ingest.ingest_attempts(spark, f"{tmp_path}/bad", lake)
    assert len(lake.snapshots("bronze")) == 1


def test_records_of_another_width_stop_the_load(spark, tmp_path):
    write_delimited(spark.createDataFrame([("a", "b")], "x string, y string"), f"{tmp_path}/in")
    assert_same_rows(rows_of(read_delimited(spark, f"{tmp_path}/in", ["x", "y"])), [("a", "b")])
    with pytest.raises(Exception, match="not a record"):
        read_delimited(spark, f"{tmp_path}/in", ["x", "y", "z"]).collect()


def test_generated_catalogue_is_even(spark):
    courses = refresh.synthetic_course_catalogue_job(spark, data_dir("sf0.001"))
    assert courses.columns == ["course_id", "course_code", "course_name", "faculty", "capacity"]
    rows = courses.collect()
    assert len({r.course_code for r in rows}) == len(rows) == 100_000
    assert [(r.course_code, r.capacity) for r in rows[:5]] == [(c, 40) for c in refresh.DEFAULT_HOT_CODES]
    assert (rows[5].course_name, rows[1000].course_code, rows[99_999].course_code) == ("Curso CUR005", "CUR1000", "CUR99999")
    faculties = {r.faculty for r in rows}
    assert len(faculties) == 6
    for faculty in faculties:
        seats = [r.capacity for r in rows if r.faculty == faculty]
        assert abs(len(seats) * 6 / 100_000 - 1) < 0.05 and abs(sum(seats) / len(seats) / 40 - 1) < 0.02
    assert all(abs(sum(r.capacity == n for r in rows[5:]) * 41 / 99_995 - 1) < 0.12 for n in range(20, 61))
    assert rows_of(generate_courses(spark, 50, [], 1)) == rows_of(generate_courses(spark, 50, [], 1)) != rows_of(generate_courses(spark, 50, [], 2))


def test_rows_and_members_are_told_apart(spark):
    time = dt.datetime(2026, 7, 20, 8, 0, 0, 1)
    # made-up star: attempt 4 is unknown, student 7 has no member, key 2 of the courses is shared
    attempts = spark.createDataFrame([(1, time, 5, "A", None, "FULL"), (2, time, 7, "B", "North", "FULL"), (3, None, 5, "A", "North", None)],
                                     "attempt_id long, attempted_at timestamp_ntz, student_id long, course_code string, campus string, outcome string")
    star = {
        "fact_attempts": spark.createDataFrame([(1, 1, 1, 1, 1, 1), (2, 1, None, 2, 2, None), (3, None, 1, None, 1, None), (4, 1, 1, 1, None, 1)],
                                               "attempt_id long, time_sk long, student_sk long, course_sk long, campus_sk long, outcome_sk long"),
        "dim_time": spark.createDataFrame([(time, 1)], "event_time timestamp_ntz, time_sk long"),
        "dim_student": spark.createDataFrame([(5, 1), (6, 2), (8, None)], "student_id long, student_sk long"),
        "dim_course": spark.createDataFrame([("A", 1), ("B", 2), ("C", 2), ("D", 3)], "course_code string, course_sk long"),
        "dim_campus": spark.createDataFrame([(None, 1), ("North", 2)], "campus string, campus_sk long"),
        "dim_outcome": spark.createDataFrame([("FULL", 1)], "outcome string, outcome_sk long"),
    }
    report = integrity.star_integrity(star, attempts)
    moves = re.findall(r"Exchange hashpartitioning\((.*?)#", report._jdf.queryExecution().executedPlan().toString())
    assert moves.count("attempt_id") == 2 and len(moves) <= 7       # facts and attempts meet once, in whatever way they are counted
    found = {r[0]: tuple(r)[1:] for r in report.collect()}
    assert found == {"dim_time": (1, 2, 1, 1, 0), "dim_student": (3, 2, 1, 1, 2), "dim_course": (4, 1, 0, 3, 1),
                     "dim_campus": (2, 2, 0, 2, 0), "dim_outcome": (1, 1, 1, 2, 0)}


def test_builds_share_what_no_cutoff_changes(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    cutoffs = [dt.datetime(2026, 7, 21), dt.datetime(2026, 8, 1)]
    list(refresh.builds_by_cutoff(spark, data_dir("sf0.001"), lake, cutoffs))
    for layer, shared in (("silver", {"students", "courses"}), ("gold", {"dim_student", "dim_course"})):
        new, old = lake.snapshots(layer)
        assert {t for t in new.tables if new.folders[t] == old.folders[t]} == shared
