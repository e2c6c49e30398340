"""Outcome models: one probability per scored result, nothing from later races."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock.plans import models
from paddock.plans.state import DropHistory


def test_top_ten_model_scores_each_result_of_scored_seasons(spark, medium):
    h = DropHistory(spark, medium)
    pred = models.top_ten_finish_model(spark, medium)
    scored = h.results_with_races().where(F.col("race_year").between(2018, 2021))
    assert pred.count() == scored.count()
    assert pred.select("result_id", "race_id").distinct().count() == pred.count()
    lo, hi = pred.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= lo <= hi <= 1.0


def test_top_ten_features_use_only_earlier_races(spark, small):
    feats = models.top_ten_finish_features(DropHistory(spark, small), 2017).toPandas()
    first_season = feats.race_year.min()
    # nothing is known about a driver's top-ten rate before the first season
    assert (feats[feats.race_year == first_season].driver_rate == 0.6).all()


def test_top_ten_rates_learn_nothing_from_scored_seasons(spark, small):
    feats = models.top_ten_finish_features(DropHistory(spark, small), 2017).where("race_year >= 2018")
    driver_of = DropHistory(spark, small).results.select("result_id", "race_id", "driver_id")
    rates = feats.join(driver_of, ["result_id", "race_id"]).groupBy("driver_id").agg(F.count_distinct("driver_rate").alias("n"))
    assert rates.where("n > 1").isEmpty()


def test_dnf_model_scores_one_season(spark, medium):
    pred = models.dnf_risk_model(spark, medium, season=2021)
    h = DropHistory(spark, medium)
    assert pred.count() == h.results_with_races().where(F.col("race_year") == 2021).count()
