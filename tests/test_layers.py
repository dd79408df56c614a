"""Layer refreshes, incremental jobs, schema validation and exports."""

import os

import pytest
from pyspark.sql import functions as F

from seatwise.plans import activity, gold, refresh
from seatwise.plans.silver import SilverInputs
from seatwise.sources import raw
from seatwise.sources.lake import Lake, default_lake_root
from seatwise.sources.raw import SchemaMismatch, require_valid_schemas, schema_check_rows
from seatwise.schemas import RAW_ATTEMPTS
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir


def test_refresh_is_repeatable_and_consistent(spark, tmp_path):
    root = data_dir("sf0.01")
    lake = str(tmp_path / "lake")
    first = sorted(tuple(r) for r in refresh.refresh_layers(spark, root, lake).collect())
    second = sorted(tuple(r) for r in refresh.refresh_layers(spark, root, lake).collect())
    assert first == second
    star = refresh.star_tables(Lake(spark, lake))
    fact = star["fact_attempts"]
    for dim, key in (("dim_time", "time_sk"), ("dim_course", "course_sk"), ("dim_campus", "campus_sk")):
        keys = [r[0] for r in star[dim].select(key).collect()]
        assert sorted(keys) == list(range(1, len(keys) + 1))
        dangling = fact.where(F.col(key).isNotNull()).join(star[dim], key, "left_anti").count()
        assert dangling == 0
    assert fact.count() == refresh.silver_tables(Lake(spark, lake))["attempts"].count()


def test_unpublished_snapshot_is_invisible(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.publish("silver", {"t": spark.range(3)})
    w = lake.begin("silver")
    w.write("t", spark.range(10))          # stopped before commit
    assert lake.read("silver", "t").count() == 3


def test_schema_drift_stops_the_run(spark, tmp_path):
    root = str(tmp_path / "raw")
    bad = spark.read.parquet(os.path.join(data_dir("sf0.01"), "attempts.parquet")) \
        .withColumn("latency_ms", F.col("latency_ms").try_cast("double")).drop("had_retry")
    bad.write.parquet(f"{root}/attempts.parquet")
    with pytest.raises(SchemaMismatch):
        require_valid_schemas(spark, root, ("attempts",))
    rows = schema_check_rows("attempts", RAW_ATTEMPTS, bad.schema)
    status = {c: s for _, c, _, _, s in rows}
    assert status["latency_ms"] == "type_mismatch" and status["had_retry"] == "missing"
    assert status["attempt_id"] == "ok"


def test_incremental_merge_equals_full_silver(spark, tmp_path):
    root = data_dir("odd")
    full = rows_of(SilverInputs(spark, root).attempts)
    lake = Lake(spark, str(tmp_path / "lake"))
    got = refresh.attempts_incremental_merge(spark, root, lake_root=lake.root)
    assert_same_rows(rows_of(got), full)
    again = refresh.merge_attempts_batch(lake, SilverInputs(spark, root).raw_attempts)
    assert_same_rows(rows_of(lake.read("silver", "attempts", again)), full)
    assert lake.read_folders("silver", again.folders["attempts"][-1:]).count() == 0


def test_single_table_jobs_leave_a_consistent_star(spark, tmp_path):
    """Earlier tables are taken over, and the fact follows keys that move."""
    root = data_dir("sf0.001")
    lake = Lake(spark, str(tmp_path / "lake"))
    refresh.refresh_layers(spark, root, lake.root)

    def hours():
        star = refresh.star_tables(lake)
        return rows_of(star["fact_attempts"].join(star["dim_time"], "time_sk").join(star["dim_campus"], "campus_sk")
                       .select("attempt_id", "event_time", "campus"))

    before = hours()
    stored = lake.latest("gold").folders["fact_attempts"]
    attempts = refresh.silver_tables(lake)["attempts"]
    refresh.replace_dimension(lake, "dim_time", gold.dim_time(attempts))
    assert lake.latest("gold").folders["fact_attempts"] == stored       # same members, same keys
    last = F.expr("count(*) over ()") + 1 - F.col("time_sk")
    refresh.replace_dimension(lake, "dim_time", gold.dim_time(attempts).withColumn("time_sk", last))
    assert lake.latest("gold").folders["fact_attempts"] != stored
    assert_same_rows(hours(), before)
    known = gold.dim_campus(attempts.where("campus = 'Central'"))
    refresh.replace_dimension(lake, "dim_campus", known)
    assert_same_rows(hours(), [r for r in before if r[2] == "Central"])
    assert refresh.star_tables(lake)["fact_attempts"].count() == attempts.count()


def test_silver_jobs_replace_what_readers_see(spark):
    root = data_dir("odd")
    report = refresh.silver_quality_report_job(spark, root)
    lake = Lake(spark, default_lake_root(spark, root))
    assert_same_rows(rows_of(lake.read("silver", "quality_report")), rows_of(report))
    merged = refresh.student_upsert_job(spark, root)
    assert_same_rows(rows_of(refresh.silver_tables(lake)["students"]), rows_of(merged))
    plain = refresh.silver_students_job(spark, root)
    assert_same_rows(rows_of(refresh.silver_tables(lake)["students"]), rows_of(plain))


def test_drift_in_any_file_stops_the_run(spark, tmp_path):
    good = spark.read.parquet(os.path.join(data_dir("sf0.001"), "courses.parquet"))
    path = str(tmp_path / "raw dir%41" / "courses.parquet")
    good.write.parquet(path)
    require_valid_schemas(spark, str(tmp_path / "raw dir%41"), ("courses",))
    good.drop("capacity").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="capacity: missing"):
        require_valid_schemas(spark, str(tmp_path / "raw dir%41"), ("courses",))


def test_many_files_are_checked_in_one_job(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "raw dir%41")
    good = spark.read.parquet(os.path.join(data_dir("sf0.001"), "attempts.parquet"))
    good.repartition(40).write.parquet(f"{root}/attempts.parquet")
    with monkeypatch.context() as patch:
        patch.setattr(raw, "unquote", None)      # looking at a file by itself would fail
        require_valid_schemas(spark, root, ("attempts",))
    good.withColumn("student_id", F.col("student_id").cast("int")).drop("campus").coalesce(1).write.mode("append").parquet(f"{root}/attempts.parquet")
    with pytest.raises(SchemaMismatch, match="student_id: type_mismatch.*campus: missing"):
        require_valid_schemas(spark, root, ("attempts",))


def test_incremental_append_keeps_keys(spark, tmp_path):
    root = data_dir("sf0.01")
    lake_root = str(tmp_path / "lake")
    appended = refresh.gold_incremental_append(spark, root, lake_root=lake_root)
    lake = Lake(spark, lake_root)
    snaps = lake.snapshots("gold")
    new, old = snaps[0], snaps[1]
    assert all(new.folders[t][:-1] == old.folders[t] for t in old.tables)   # nothing stored is written again
    now, early = lake.snapshots("silver")
    assert now.folders["attempts"][:-1] == early.folders["attempts"]
    for dim, nat, sk in (("dim_time", "event_time", "time_sk"), ("dim_campus", "campus", "campus_sk"),
                         ("dim_outcome", "outcome", "outcome_sk")):
        before = {r[0]: r[1] for r in lake.read("gold", dim, old).select(nat, sk).collect()}
        after = {r[0]: r[1] for r in lake.read("gold", dim, new).select(nat, sk).collect()}
        assert all(after[k] == v for k, v in before.items())
        assert sorted(after.values()) == list(range(1, len(after) + 1))
    s = SilverInputs(spark, root)
    assert_same_rows(rows_of(lake.read("silver", "attempts", now)), rows_of(s.attempts))
    full = gold.build_star(s.attempts, s.students, s.courses)

    def natural(fact, dims):
        t = dims["dim_time"].select("time_sk", "event_time")
        c = dims["dim_campus"].select("campus_sk", "campus")
        return fact.join(t, "time_sk", "left").join(c, "campus_sk", "left") \
            .select("attempt_id", "event_time", "campus", "duration_ms", "is_success")

    new_dims = {d: lake.read("gold", d, new) for d in ("dim_time", "dim_campus")}
    assert_same_rows(rows_of(natural(appended, new_dims)), rows_of(natural(full["fact_attempts"], full)))


def test_report_export_writes_headed_csv_in_order(spark, tmp_path):
    root = data_dir("sf0.01")
    lake = Lake(spark, str(tmp_path / "lake"))
    ssnap, _ = refresh.silver_refresh(spark, root, lake.root)
    gsnap, _ = refresh.gold_refresh(spark, lake, ssnap)
    _, counts = refresh.report_csv_export(spark, lake, gsnap)
    counts = {r.report: r.rows_written for r in counts.collect()}
    assert counts["peak_hours"] == 10 and counts["course_contention"] == 10
    out = refresh.export_path(lake, "course_contention").removeprefix("file:")
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    lines = open(f"{out}/{files[0]}", encoding="utf-8").read().splitlines()
    assert lines[0].startswith("course_code,course_name,faculty,attempts")
    attempts = [int(line.rsplit(",", 5)[1]) for line in lines[1:]]
    assert attempts == sorted(attempts, reverse=True)


def test_bursts_match_brute_force(spark):
    root = data_dir("odd")
    att = SilverInputs(spark, root).attempts
    got = sorted((r.student_id, r.burst_start, r.attempts) for r in activity.attempt_bursts(att).collect())
    per = {}
    for r in att.select("student_id", "attempted_at").collect():
        per.setdefault(r.student_id, []).append(r.attempted_at)
    want = []
    for sid, times in per.items():
        times.sort()
        start, n, prev = times[0], 0, None
        for x in times:
            if prev is not None and (x - prev).total_seconds() > 600:
                want.append((sid, start, n))
                start, n = x, 0
            n += 1
            prev = x
        want.append((sid, start, n))
    assert got == sorted(want)


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_distinct_students_of_every_hour_and_course(spark, dataset):
    att = SilverInputs(spark, data_dir(dataset)).attempts
    hour = F.date_trunc("hour", F.col("attempted_at").cast("timestamp")).cast("timestamp_ntz")
    for got, key in ((activity.approx_distinct_students_per_hour(att), hour),
                     (activity.approx_distinct_students_per_course(att), F.col("course_code"))):
        want = att.groupBy(key).agg(F.count("*"), F.countDistinct("student_id"))
        assert_same_rows(rows_of(got), rows_of(want))


def test_sketches_within_stated_error(spark):
    att = SilverInputs(spark, data_dir("sf0.01")).attempts
    lat = {}
    for r in att.where(F.col("campus").isNotNull()).select("campus", "latency_ms").collect():
        lat.setdefault(r.campus, []).append(r.latency_ms)
    for r in activity.latency_percentiles_by_campus(att).collect():
        xs = lat[r.campus]
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert sum(x <= v for x in xs) / len(xs) >= q - 0.01
            assert sum(x < v for x in xs) / len(xs) <= q + 0.01
