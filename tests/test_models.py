"""Held-out checks of the learned and forecast figures."""

from pyspark.sql import functions as F

from seatwise.plans import models
from seatwise.plans.silver import SilverInputs
from tests.conftest import data_dir


def test_forecast_of_a_held_out_day(spark):
    att = SilverInputs(spark, data_dir("sf0.01")).attempts
    last = att.agg(F.max(F.to_date("attempted_at"))).first()[0]
    past = att.where(F.to_date("attempted_at") < F.lit(last))
    fc = {r.hour: r.forecast_attempts for r in models.attempt_volume_forecast(past).collect()}
    assert sorted(fc) == list(range(24))
    actual = {r.h: r.n for r in att.where(F.to_date("attempted_at") == F.lit(last))
              .groupBy(F.hour("attempted_at").alias("h")).agg(F.count("*").alias("n")).collect()}
    total_f, total_a = sum(fc.values()), sum(actual.values())
    assert abs(total_f - total_a) / total_a < 0.3
    assert max(fc, key=fc.get) == max(actual, key=actual.get)     # the seat-release peak


def test_risk_model_is_calibrated_on_later_days(spark, tmp_path):
    s = SilverInputs(spark, data_dir("sf0.01"))
    scores = models.timeout_risk(s.attempts, s.students, s.courses, model_path=str(tmp_path / "model"))
    j = scores.join(s.attempts.select("attempt_id", F.col("had_timeout").cast("double").alias("y")), "attempt_id")
    r = j.agg(F.avg("timeout_probability").alias("p"), F.avg("y").alias("y"), F.count("*").alias("n"),
              F.min("timeout_probability").alias("lo"), F.max("timeout_probability").alias("hi")).first()
    assert r.n == s.attempts.where(F.col("attempted_at") >= F.lit(models.TRAIN_BEFORE)).count()
    assert 0.0 <= r.lo and r.hi <= 1.0
    assert abs(r.p - r.y) / r.y <= 0.2
    assert (tmp_path / "model").exists()


def test_the_context_is_joined_once_for_all_passes(spark, monkeypatch):
    seen = []
    fit = models.risk_in_context
    monkeypatch.setattr(models, "risk_in_context", lambda context, **more: seen.append((context, context.storageLevel.useDisk)) or fit(context, **more))
    models.timeout_risk_model_job(spark, data_dir("sf0.001"))
    [(context, kept)] = seen
    assert kept and not context.storageLevel.useDisk
