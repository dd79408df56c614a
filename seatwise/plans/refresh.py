"""Layer refresh jobs: Silver, Gold, both in one run, incremental variants
and the report export.

Each refresh publishes one lake snapshot per layer (see sources.lake): tables
are written, read back, and only then made visible together.  Gold is built
from the dimensions *as written*, so fact keys always point into the
dimensions of the same snapshot.  Reruns write a fresh snapshot and yield the
same tables; a stopped run publishes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterator, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from seatwise.plans import gold
from seatwise.plans.dashboard import saved_views, wide_for
from seatwise.plans.quality import quality_report
from seatwise.plans.reports import REPORTS, run_report
from seatwise.plans.silver import (
    classify_attempts, classify_whole, clean_attempts, clean_courses, clean_students, kept_attempts, rejected_attempts,
)
from seatwise.plans.students import student_upsert
from seatwise.operators.keys import surrogate_keys
from seatwise.schemas import GOLD_TABLES, SILVER_TABLES
from seatwise.sources.export import export_csv
from seatwise.sources.lake import Lake, Snapshot, default_lake_root
from seatwise.sources.raw import read_raw, require_valid_schemas

SILVER, GOLD, EXPORTS = "silver", "gold", "exports"
RAW_FOR_SILVER = ("attempts", "students", "courses")


def _lake(spark: SparkSession, raw_root: str, lake_root: str | None) -> Lake:
    return Lake(spark, lake_root or default_lake_root(spark, raw_root))


def table_counts(tables: dict[str, DataFrame], names) -> list[tuple[str, int]]:
    """Row counts of several stored tables in one job."""
    parts = [tables[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("t"), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    found = {r.t: r.rows for r in out.collect()}
    return [(n, found[n]) for n in names]


# ---------------------------------------------------------------- Silver

def silver_refresh(spark: SparkSession, raw_root: str, lake_root: str | None = None,
                   received_before: dt.datetime | None = None, sharing: Snapshot | None = None) -> tuple[Snapshot, DataFrame]:
    """Validate raw schemas, then write Silver students, courses and attempts,
    the attempts quarantine and the quality report as one snapshot.  With
    `received_before`, later deliveries of attempts are left out.  With `sharing`,
    a snapshot made from the same raw students and courses, these two are taken
    over from it and not written again.

    Returns the snapshot and (table_name, bronze_rows, silver_rows)."""
    require_valid_schemas(spark, raw_root, RAW_FOR_SILVER)
    lake = _lake(spark, raw_root, lake_root)
    raw = {n: read_raw(spark, raw_root, n) for n in RAW_FOR_SILVER}
    if received_before is not None:
        raw["attempts"] = raw["attempts"].where(F.col("received_at") < F.lit(received_before).cast("timestamp_ntz"))
    w = lake.begin(SILVER, sharing)
    silver = {name: w.read(name) if sharing else w.write(name, clean(raw[name]))
              for name, clean in (("students", clean_students), ("courses", clean_courses))}
    # Classified once and kept (spilling to disk if needed) for both outputs;
    # a lost executor recomputes its blocks from the raw files.
    classified = classify_whole(raw["attempts"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        silver["attempts"] = w.write("attempts", kept_attempts(classified))
        w.write("attempts_quarantine", rejected_attempts(classified))
    finally:
        classified.unpersist()
    report = w.write("quality_report", quality_report(raw, silver))
    # The report already holds both row counts of every table.
    found = {(r.table_name, r.metric): int(r.num_value) for r in
             report.where(F.col("section") == "row_counts").collect()}
    counts = [(n, found[(n, "bronze_rows")], found[(n, "silver_rows")]) for n in SILVER_TABLES]
    snap = w.commit({"raw_root": raw_root, "counts": counts})
    df = spark.createDataFrame(counts, "table_name string, bronze_rows bigint, silver_rows bigint")
    return snap, df


def silver_refresh_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return silver_refresh(spark, raw_root)[1]


def silver_tables(lake: Lake, snapshot: Snapshot | None = None) -> dict[str, DataFrame]:
    snap = snapshot or lake.latest(SILVER, tuple(SILVER_TABLES))
    if snap is None:
        raise FileNotFoundError(f"no complete Silver layer under {lake.root}")
    return {n: lake.read(SILVER, n, snap) for n in SILVER_TABLES}


# ---------------------------------------------------------------- Gold

def write_star(w, attempts: DataFrame, students: DataFrame, courses: DataFrame, stored: Collection[str] = ()) -> dict[str, DataFrame]:
    """Write the five dimensions but those `stored` already, then the fact built from the stored dimensions."""
    dims = {name: w.read(name) if name in stored else w.write(name, df)
            for name, df in gold.build_dimensions(attempts, students, courses).items()}
    return {**dims, "fact_attempts": w.write("fact_attempts", gold.fact_attempts(attempts, dims))}


def gold_refresh(spark: SparkSession, lake: Lake, silver_snapshot: Snapshot | None = None,
                 sharing: Snapshot | None = None) -> tuple[Snapshot, DataFrame]:
    """Rebuild the six Gold tables from one Silver snapshot; returns the Gold
    snapshot and (table_name, rows).  With `sharing`, a Gold snapshot made from the same
    Silver students and courses, their dimensions are taken over from it."""
    snap = silver_snapshot or lake.latest(SILVER, tuple(SILVER_TABLES))
    s = silver_tables(lake, snap)
    w = lake.begin(GOLD, sharing)
    star = write_star(w, s["attempts"], s["students"], s["courses"], ("dim_student", "dim_course") if sharing else ())
    counts = table_counts(star, GOLD_TABLES)
    gsnap = w.commit({"silver_snapshot": snap.snapshot if snap else None, "counts": counts})
    return gsnap, spark.createDataFrame(counts, "table_name string, rows bigint")


def gold_refresh_job(spark: SparkSession, raw_root: str) -> DataFrame:
    lake = _lake(spark, raw_root, None)
    ssnap, _ = silver_refresh(spark, raw_root, lake.root)
    return gold_refresh(spark, lake, ssnap)[1]


def star_tables(lake: Lake, snapshot: Snapshot | None = None) -> dict[str, DataFrame]:
    snap = snapshot or lake.latest(GOLD, tuple(GOLD_TABLES))
    if snap is None:
        raise FileNotFoundError(f"no complete Gold layer under {lake.root}")
    return {n: lake.read(GOLD, n, snap) for n in GOLD_TABLES}


def refresh_layers(spark: SparkSession, raw_root: str, lake_root: str | None = None) -> DataFrame:
    """Rebuild Silver, then Gold from the Silver just written; stops at the
    first failing step, leaving the previous complete layers readable.
    Returns (layer, table_name, rows)."""
    lake = _lake(spark, raw_root, lake_root)
    ssnap, scounts = silver_refresh(spark, raw_root, lake.root)
    _, gcounts = gold_refresh(spark, lake, ssnap)
    return (scounts.select(F.lit("silver").alias("layer"), "table_name", F.col("silver_rows").alias("rows"))
            .unionByName(gcounts.select(F.lit("gold").alias("layer"), "table_name", "rows")))


def dashboard_saved_views_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Refresh both layers, then all saved dashboard views from this one Gold build."""
    lake = _lake(spark, raw_root, None)
    silver_snapshot, _ = silver_refresh(spark, raw_root, lake.root)
    star = star_tables(lake, gold_refresh(spark, lake, silver_snapshot)[0])
    return saved_views(wide_for(star, "course_code", "hour"))


DEFAULT_CUTOFFS = (dt.datetime(2026, 7, 22), dt.datetime(2026, 7, 24), dt.datetime(2026, 8, 1))


def builds_by_cutoff(spark: SparkSession, raw_root: str, lake: Lake, cutoffs: Sequence[dt.datetime]) -> Iterator[tuple[Snapshot, Snapshot]]:
    """Publish a complete build of both layers for each cutoff, from the attempts received before it.

    Students and courses don't depend on the cutoff: the builds share their tables and dimensions,
    which are written once."""
    silver = star = None
    for cutoff in cutoffs:
        silver, _ = silver_refresh(spark, raw_root, lake.root, cutoff, silver)
        star, _ = gold_refresh(spark, lake, silver, star)
        yield silver, star


def layer_build_retention(spark: SparkSession, raw_root: str, cutoffs: Sequence[dt.datetime] = DEFAULT_CUTOFFS,
                          keep: int = 2, lake_root: str | None = None) -> DataFrame:
    """Publish a build of both layers for each cutoff, from the attempts received before it,
    then keep the newest `keep` builds and expire the older ones (see Lake.expire).

    Returns (cutoff, layer, table_name, rows, kept).  A Silver build that a kept Gold build
    was made from is kept as well."""
    lake = _lake(spark, raw_root, lake_root)
    built = []
    for cutoff, (silver, star) in zip(cutoffs, builds_by_cutoff(spark, raw_root, lake, cutoffs)):
        rows = [(SILVER, silver.snapshot, name, n) for name, _, n in silver.meta["counts"]]
        built += [(cutoff, *row) for row in rows + [(GOLD, star.snapshot, name, n) for name, n in star.meta["counts"]]]
    lake.expire(GOLD, keep)
    lake.expire(SILVER, keep, {snap.meta.get("silver_snapshot") for snap in lake.snapshots(GOLD)})
    left = {(layer, snap.snapshot) for layer in (SILVER, GOLD) for snap in lake.snapshots(layer)}
    return spark.createDataFrame([(cutoff, layer, name, n, (layer, snapshot) in left) for cutoff, layer, snapshot, name, n in built],
                                 "cutoff timestamp_ntz, layer string, table_name string, rows bigint, kept boolean")


def layer_build_retention_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return layer_build_retention(spark, raw_root)


def refresh_layers_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return refresh_layers(spark, raw_root)


# ---------------------------------------------------------------- single tables

def _publish_silver(spark: SparkSession, raw_root: str, name: str, df: DataFrame) -> DataFrame:
    """Replace one Silver table; the other tables of the layer stay as they are."""
    lake = _lake(spark, raw_root, None)
    return lake.read(SILVER, name, lake.publish(SILVER, {name: df}, {"raw_root": raw_root}, lake.latest(SILVER)))


def silver_students_job(spark: SparkSession, raw_root: str) -> DataFrame:
    require_valid_schemas(spark, raw_root, ("students",))
    return _publish_silver(spark, raw_root, "students", clean_students(read_raw(spark, raw_root, "students")))


def silver_courses_job(spark: SparkSession, raw_root: str) -> DataFrame:
    require_valid_schemas(spark, raw_root, ("courses",))
    return _publish_silver(spark, raw_root, "courses", clean_courses(read_raw(spark, raw_root, "courses")))


def silver_attempts_job(spark: SparkSession, raw_root: str) -> DataFrame:
    require_valid_schemas(spark, raw_root, ("attempts",))
    return _publish_silver(spark, raw_root, "attempts", clean_attempts(read_raw(spark, raw_root, "attempts")))


def attempts_quarantine_job(spark: SparkSession, raw_root: str) -> DataFrame:
    require_valid_schemas(spark, raw_root, ("attempts",))
    raw = read_raw(spark, raw_root, "attempts")
    return _publish_silver(spark, raw_root, "attempts_quarantine", rejected_attempts(classify_attempts(raw)))


def silver_quality_report_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Refresh Silver and return the quality report written next to its tables."""
    snap, _ = silver_refresh(spark, raw_root)
    return _lake(spark, raw_root, None).read(SILVER, "quality_report", snap)


def student_upsert_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Merge the change feed into the Silver students table.  It starts from the raw roster,
    so merging the same feed again gives the same table."""
    require_valid_schemas(spark, raw_root, ("students", "student_updates"))
    students = clean_students(read_raw(spark, raw_root, "students"))
    return _publish_silver(spark, raw_root, "students",
                           student_upsert(students, read_raw(spark, raw_root, "student_updates")))


def replace_dimension(lake: Lake, name: str, rebuilt: DataFrame) -> DataFrame:
    """Publish a rebuilt dimension together with a fact that points into it.

    Where members got other keys, the fact is written again with the new ones (NULL for members
    that are gone); otherwise it is taken over as it is.  Attempts that came in since the fact
    was built are left to the next fact refresh."""
    base = lake.latest(GOLD)
    w = lake.begin(GOLD, base)
    stored = w.write(name, rebuilt)
    if base and {name, "fact_attempts"} <= set(base.tables):
        member, key = DIM_KEYS[name]
        before = lake.read(GOLD, name, base).select(F.col(member).alias("_member"), F.col(key).alias("_old"))
        moved = (before.join(stored.select(member, F.col(key).alias("_new")),
                             F.col(member).eqNullSafe(F.col("_member")), "left")
                 .where(~F.col("_old").eqNullSafe(F.col("_new"))).select("_old", "_new"))
        if not moved.isEmpty():
            fact = lake.read(GOLD, "fact_attempts", base)
            now = F.when(F.col("_old").isNull(), F.col(key)).otherwise(F.col("_new"))
            w.write("fact_attempts", fact.join(moved, F.col(key) == F.col("_old"), "left")
                    .withColumn(key, now).select(fact.columns))
    return lake.read(GOLD, name, w.commit(base.meta if base else None))


def dim_time_job(spark: SparkSession, raw_root: str) -> DataFrame:
    attempts = clean_attempts(read_raw(spark, raw_root, "attempts"))
    return replace_dimension(_lake(spark, raw_root, None), "dim_time", gold.dim_time(attempts))


def dim_student_job(spark: SparkSession, raw_root: str) -> DataFrame:
    students = clean_students(read_raw(spark, raw_root, "students"))
    return replace_dimension(_lake(spark, raw_root, None), "dim_student", gold.dim_student(students))


def dim_course_job(spark: SparkSession, raw_root: str) -> DataFrame:
    courses = clean_courses(read_raw(spark, raw_root, "courses"))
    return replace_dimension(_lake(spark, raw_root, None), "dim_course", gold.dim_course(courses))


def dim_campus_job(spark: SparkSession, raw_root: str) -> DataFrame:
    attempts = clean_attempts(read_raw(spark, raw_root, "attempts"))
    return replace_dimension(_lake(spark, raw_root, None), "dim_campus", gold.dim_campus(attempts))


def dim_outcome_job(spark: SparkSession, raw_root: str) -> DataFrame:
    attempts = clean_attempts(read_raw(spark, raw_root, "attempts"))
    return replace_dimension(_lake(spark, raw_root, None), "dim_outcome", gold.dim_outcome(attempts))


def fact_attempts_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Refresh Silver and the full star (the fact's keys need their dimensions); returns the fact."""
    lake = _lake(spark, raw_root, None)
    silver_snapshot, _ = silver_refresh(spark, raw_root, lake.root)
    snap, _ = gold_refresh(spark, lake, silver_snapshot)
    return lake.read(GOLD, "fact_attempts", snap)


# ---------------------------------------------------------------- report export

def report_csv_export(spark: SparkSession, lake: Lake, gold_snapshot: Snapshot | None = None) -> tuple[Snapshot, DataFrame]:
    """Run the five operational reports over one Gold build and export each as
    a CSV file with a header, rows in report order.

    The exports are published together as a new `exports` snapshot, which
    replaces the previous exports for readers (see export_path); returns the
    snapshot and (report, rows_written)."""
    star = star_tables(lake, gold_snapshot)
    w = lake.begin(EXPORTS)
    rows = []
    for name in REPORTS:
        rows.append((name, export_csv(run_report(name, star), w.new_folder(name))))
    snap = w.commit({"gold_snapshot": gold_snapshot.snapshot if gold_snapshot else None})
    return snap, spark.createDataFrame(rows, "report string, rows_written bigint")


def export_path(lake: Lake, report: str) -> str:
    """Folder of the newest published CSV export of a report."""
    snap = lake.latest(EXPORTS, (report,))
    if snap is None:
        raise FileNotFoundError(f"no published export of {report!r} under {lake.root}")
    return f"{lake.root}/{EXPORTS}/{snap.folders[report][0]}"


def report_csv_export_job(spark: SparkSession, raw_root: str) -> DataFrame:
    lake = _lake(spark, raw_root, None)
    ssnap, _ = silver_refresh(spark, raw_root, lake.root)
    gsnap, _ = gold_refresh(spark, lake, ssnap)
    return report_csv_export(spark, lake, gsnap)[1]


# ---------------------------------------------------------------- incremental

DEFAULT_CUTOFF = dt.datetime(2026, 7, 23)
DIM_KEYS = {"dim_time": ("event_time", "time_sk"), "dim_student": ("student_id", "student_sk"),
            "dim_course": ("course_code", "course_sk"), "dim_campus": ("campus", "campus_sk"),
            "dim_outcome": ("outcome", "outcome_sk")}


def _max_key(df: DataFrame, sk: str) -> int:
    return df.agg(F.coalesce(F.max(sk), F.lit(0))).first()[0]


def new_members(name: str, existing: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Rows to append to a dimension: members only in the rebuilt one, with keys
    continuing from the existing maximum, without gaps."""
    nat, sk = DIM_KEYS[name]
    fresh = rebuilt.drop(sk).join(existing.select(F.col(nat).alias("_n")),
                                  F.col(nat).eqNullSafe(F.col("_n")), "left_anti")
    start = _max_key(existing, sk)
    added = surrogate_keys(fresh, [nat], sk, start=start)
    finish = {"dim_time": gold.with_calendar, "dim_student": gold.with_validity,
              "dim_campus": gold.with_nominal}.get(name)
    if finish is not None:
        added = finish(added)
    return added.select(*existing.columns)


def gold_incremental_append(spark: SparkSession, raw_root: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                            lake_root: str | None = None) -> DataFrame:
    """Build a star from attempts received before `cutoff`, then append the new
    members and fact rows of the rest; returns the fact.  Nothing stored is
    written again, so existing dimension keys stay."""
    lake = _lake(spark, raw_root, lake_root)
    raw = read_raw(spark, raw_root, "attempts")
    early = raw.where(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz"))
    before = lake.publish(SILVER, {"attempts": clean_attempts(early),
                                   "students": clean_students(read_raw(spark, raw_root, "students")),
                                   "courses": clean_courses(read_raw(spark, raw_root, "courses"))},
                          {"raw_root": raw_root, "received_before": cutoff}, lake.latest(SILVER))
    base, _ = gold_refresh(spark, lake, before)
    old = star_tables(lake, base)
    # Of an attempt's copies the earliest received valid one is kept: where that came before the cutoff, it is stored already.
    cleaned = kept_attempts(classify_whole(raw), "received_at")
    came_before = F.coalesce(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    w = lake.begin(SILVER, before)
    w.append("attempts", cleaned.where(~came_before).drop("received_at"))
    now = w.commit({"raw_root": raw_root})
    after = silver_tables(lake, now)

    w = lake.begin(GOLD, base)
    fresh = lake.read_folders(SILVER, now.folders["attempts"][-1:])
    rebuilt = gold.build_dimensions(after["attempts"], after["students"], after["courses"])
    dims = {n: w.append(n, new_members(n, old[n], rebuilt[n])) for n in DIM_KEYS}
    fact = w.append("fact_attempts", gold.fact_attempts(fresh, dims))
    w.commit({"raw_root": raw_root, "appended_after": cutoff, "silver_snapshot": now.snapshot})
    return fact


def gold_incremental_append_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold_incremental_append(spark, raw_root)


DEFAULT_BATCH_CUTS = (dt.datetime(2026, 7, 22), dt.datetime(2026, 7, 24))


def merge_attempts_batch(lake: Lake, batch_raw: DataFrame, meta: dict | None = None) -> Snapshot:
    """Clean one raw batch and append the attempts that Silver doesn't hold yet; attempts
    already present are never replaced, so merging a batch twice is a no-op."""
    base = lake.latest(SILVER)
    clean = clean_attempts(batch_raw)
    if base and "attempts" in base.tables:
        clean = clean.join(lake.read(SILVER, "attempts", base).select("attempt_id"), "attempt_id", "left_anti") \
            .select(clean.columns)
    w = lake.begin(SILVER, base)
    w.append("attempts", clean)
    return w.commit(meta)


def attempts_incremental_merge(spark: SparkSession, raw_root: str,
                               cuts: tuple[dt.datetime, ...] = DEFAULT_BATCH_CUTS,
                               lake_root: str | None = None) -> DataFrame:
    """Merge raw attempts into the Silver attempts table batch by batch, split by
    received_at at `cuts`; returns the table after the last batch."""
    require_valid_schemas(spark, raw_root, ("attempts",))
    lake = _lake(spark, raw_root, lake_root)
    received = F.col("received_at")
    raw = read_raw(spark, raw_root, "attempts")
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        batch = raw if lo is None else raw.where(received >= F.lit(lo).cast("timestamp_ntz"))
        batch = batch if hi is None else batch.where(received < F.lit(hi).cast("timestamp_ntz"))
        snap = merge_attempts_batch(lake, batch, {"received_from": lo, "received_before": hi})
    return lake.read(SILVER, "attempts", snap)


def attempts_incremental_merge_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return attempts_incremental_merge(spark, raw_root)


# ---------------------------------------------------------------- synthetic load

DEFAULT_HOT_CODES = ("QNT110", "ALG205", "NET330", "ANT140", "CIV220")


def synthetic_course_catalogue_job(spark: SparkSession, raw_root: str, n: int = 100_000, seed: int = 42,
                                   hot_codes: Sequence[str] = DEFAULT_HOT_CODES) -> DataFrame:
    """A catalogue of n generated courses over the faculties of the given one."""
    from seatwise.sources.synthetic import generate_courses

    courses = clean_courses(read_raw(spark, raw_root, "courses"))
    faculties = [r[0] for r in courses.select("faculty").where("faculty is not null").distinct().orderBy("faculty").collect()]
    return generate_courses(spark, n, list(hot_codes), seed, faculties=faculties).drop("loaded_at")


def synthetic_bronze_tables_job(spark: SparkSession, raw_root: str, scale: float = 1.0) -> DataFrame:
    """Generate raw tables shaped like a registration week over the given
    catalogue, sized `scale` times the given raw tables, and land them in the
    lake (`synthetic` snapshot); returns the generated attempts."""
    from seatwise.sources.synthetic import synthetic_bronze_tables

    courses = read_raw(spark, raw_root, "courses")
    n_attempts = max(1, int(read_raw(spark, raw_root, "attempts").count() * scale))
    n_students = max(1, int(read_raw(spark, raw_root, "students").select("student_id").distinct().count() * scale))
    lake = _lake(spark, raw_root, None)
    tables = synthetic_bronze_tables(spark, courses, n_attempts, n_students)
    snap = lake.publish("synthetic", tables, {"n_attempts": n_attempts, "n_students": n_students})
    return lake.read("synthetic", "attempts", snap)
