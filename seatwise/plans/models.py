"""Learned and forecast figures: the timeout-risk model and the hourly
attempt-volume forecast.

The risk model only uses facts known when an attempt starts: the serving
campus, the course and its catalogue row, the time (hour, day part,
weekday, minute within the hour) and the student's roster row.  High-
cardinality context (course, campus x hour) enters as smoothed timeout rates
learned from the training rows -- a grouped aggregate joined back by key --
so the feature vector stays small whatever the catalogue size.  Training is
Spark ML's distributed logistic regression.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from seatwise.functions import day_part
from seatwise.plans.silver import SilverInputs

TRAIN_BEFORE = dt.datetime(2026, 7, 24)
PRIOR_WEIGHT = 20.0


CATEGORIES = ["campus_key", "day_part", "weekday"]
NUMBERS = ["minute_of_hour", "away", "capacity_d", "semester_d"]


def attempt_context(attempts: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """What is known when each attempt starts, and whether it timed out (`label`)."""
    s = students.select("student_id", F.col("campus").alias("home_campus"),
                        F.col("semester").alias("student_semester"))
    c = courses.select("course_code", F.col("faculty").alias("course_faculty"), "capacity")
    a = attempts.select("attempt_id", "student_id", "course_code", "campus", "attempted_at", "had_timeout")
    h = F.hour("attempted_at")
    return (a.join(s, "student_id", "left").join(c, "course_code", "left")
            .withColumns({
                "hour": h.cast("int"),
                "day_part": day_part(h),
                "weekday": F.date_format("attempted_at", "EEEE"),
                "minute_of_hour": F.minute("attempted_at").cast("double"),
                "campus_key": F.coalesce(F.col("campus"), F.lit("(none)")),
                "away": F.coalesce(F.col("campus") != F.col("home_campus"), F.lit(False)).cast("double"),
                "capacity_d": F.coalesce(F.col("capacity").cast("double"), F.lit(0.0)),
                "semester_d": F.coalesce(F.col("student_semester").cast("double"), F.lit(0.0)),
                "label": F.col("had_timeout").cast("double"),
            })
            .select("attempt_id", "attempted_at", "label", "course_code", "course_faculty", "hour", *CATEGORIES, *NUMBERS))


def _rate_feature(train: DataFrame, keys: list[str], name: str, prior: Column) -> DataFrame:
    """Smoothed timeout rate per key combination, from training rows only."""
    g = train.groupBy(*keys).agg(F.sum("label").alias("_pos"), F.count(F.lit(1)).alias("_n"))
    return g.select(*keys, ((F.col("_pos") + prior * F.lit(PRIOR_WEIGHT)) /
                            (F.col("_n") + F.lit(PRIOR_WEIGHT))).alias(name))


def timeout_risk(attempts: DataFrame, students: DataFrame, courses: DataFrame,
                 train_before: dt.datetime = TRAIN_BEFORE, model_path: str | None = None) -> DataFrame:
    """Fit on attempts before `train_before` and score every later attempt with
    its timeout probability; the fitted pipeline is saved to `model_path`."""
    return risk_in_context(attempt_context(attempts, students, courses), train_before, model_path)


def risk_in_context(ctx: DataFrame, train_before: dt.datetime = TRAIN_BEFORE, model_path: str | None = None) -> DataFrame:
    """timeout_risk for attempts with their context, which is read about ten times: persist it if it is large."""
    cut = F.lit(train_before).cast("timestamp_ntz")
    train = ctx.where(F.col("attempted_at") < cut)
    score = ctx.where(F.col("attempted_at") >= cut)
    base_rate = train.agg(F.avg("label").alias("p")).first()["p"] or 0.0
    prior = F.lit(float(base_rate))
    rates = {
        "course_rate": ["course_code"],
        "campus_hour_rate": ["campus_key", "hour"],
        "campus_rate": ["campus_key"],
        "course_faculty_rate": ["course_faculty"],
    }

    def enrich(df: DataFrame) -> DataFrame:
        for name, keys in rates.items():
            rate = _rate_feature(train, keys, name, prior)
            # campuses, hours and faculties are a few labels; course codes may be many
            df = df.join(rate if name == "course_rate" else F.broadcast(rate), keys, "left") \
                .withColumn(name, F.coalesce(F.col(name), prior))
        return df

    cats = CATEGORIES
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{c}_v" for c in cats] + list(rates) +
                              NUMBERS,
                              outputCol="features", handleInvalid="keep"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)]
    model = Pipeline(stages=stages).fit(enrich(train))
    if model_path:
        model.write().save(model_path)
    scored = model.transform(enrich(score))
    return scored.select("attempt_id", vector_to_array("probability")[1].alias("timeout_probability"))


def timeout_risk_model_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Score the last days and save the fitted model and its scores together."""
    from seatwise.sources.lake import Lake, default_lake_root

    s = SilverInputs(spark, raw_root)
    lake = Lake(spark, default_lake_root(spark, raw_root))
    w = lake.begin("models")
    model_path = f"{lake.root}/models/{w.snapshot}/timeout_risk_model"
    # Joined once and kept (on disk where memory is short) for all passes of the fit and the scores.
    context = attempt_context(s.attempts, s.students, s.courses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scores = w.write("timeout_scores", risk_in_context(context, model_path=model_path))
    finally:
        context.unpersist()
    w.commit({"model_path": model_path, "train_before": TRAIN_BEFORE})
    return scores


def attempt_volume_forecast(attempts: DataFrame, recent_weight: float = 0.5) -> DataFrame:
    """Attempts per hour for the day after the last observed date.

    Each hour of day is forecast from the same hour on past days (an hour with
    no attempts counts as 0) as an exponentially weighted mean with weight
    `recent_weight` on the newest day, next to the plain mean, minimum and
    maximum.  Everything after the first aggregation runs over one row per
    (date, hour), never over attempts."""
    hourly = attempts.groupBy(F.to_date("attempted_at").alias("d"),
                              F.hour("attempted_at").cast("int").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("n"))
    grid = hourly.select("d").distinct() \
        .select("d", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    filled = grid.join(hourly, ["d", "hour"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    filled = filled.withColumn("last", F.max("d").over(Window.partitionBy()))
    wgt = F.pow(F.lit(1.0 - recent_weight), F.datediff(F.col("last"), F.col("d")))
    g = filled.groupBy("hour", "last").agg(
        (F.sum(F.col("n") * wgt) / F.sum(wgt)).alias("forecast_attempts"),
        F.avg("n").alias("mean_attempts"), F.min("n").cast("long").alias("min_attempts"),
        F.max("n").cast("long").alias("max_attempts"), F.count(F.lit(1)).alias("days_observed"))
    target = F.date_add(F.col("last"), 1)
    return g.select(target.alias("forecast_date"),
                    F.make_timestamp_ntz(F.year(target), F.month(target), F.dayofmonth(target),
                                         F.col("hour"), F.lit(0), F.lit(0)).alias("hour_start"),
                    "hour", "forecast_attempts", "mean_attempts", "min_attempts", "max_attempts",
                    "days_observed").orderBy("hour")


def attempt_volume_forecast_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return attempt_volume_forecast(SilverInputs(spark, raw_root).attempts)
