"""Outcome models trained and scored with Spark ML.

Features are built with DataFrame joins and aggregates from information
known before each race; training and scoring run as distributed logistic
regression.  Seasons used for scoring never feed training or encodings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.state import DropHistory

PIT_LANE_GRID = 30  # grid slot assumed for a pit-lane or unknown start


def _season_points(results: DataFrame, key: str) -> DataFrame:
    """Points per entity and season, shifted to be the *previous* season's total."""
    return (
        results.groupBy(key, "race_year")
        .agg(F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("pts"))
        .select(key, (F.col("race_year") + 1).alias("race_year"), F.col("pts").alias(f"prev_{key}_points"))
    )


def _fit_and_score(train: DataFrame, score: DataFrame, features: list[str]) -> DataFrame:
    assembler = VectorAssembler(inputCols=features, outputCol="__raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="__features", labelCol="label", maxIter=100, regParam=0.001)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(score)
    return scored.select("result_id", "race_id",
                         vector_to_array(F.col("probability"))[1].alias("probability"))


def _history_rate(res: DataFrame, key: str, label: str, last_train_season: int) -> DataFrame:
    """Per entity and season: the label's rate over all earlier training seasons.

    Season totals are accumulated over at most one row per season, so a long
    career is never windowed row by row in one task.
    """
    known = F.when(F.col("race_year") <= last_train_season, F.col(label))
    per_season = res.groupBy(key, "race_year").agg(F.sum(known).alias("__hits"), F.count(known).alias("__n"))
    w = Window.partitionBy(key).orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    return per_season.select(
        key, "race_year", (F.sum("__hits").over(w) / F.sum("__n").over(w)).alias(f"{key}_{label}_rate")
    )


def top_ten_finish_features(h: DropHistory, last_train_season: int) -> DataFrame:
    """Per result, what is known before the race: grid, qualifying position,
    field size and grid relative to it, the season, previous-season points of driver and team, their
    top-ten rates over earlier training seasons, and the driver's mean points in
    the earlier races of the same season."""
    res = h.results_with_races().withColumn(
        "label", F.when(F.col("position") <= 10, 1.0).otherwise(0.0)
    )
    quali = (
        h.current("qualifying").groupBy("race_id", "driver_id")
        .agg(F.min("position").alias("quali_pos"))
    )
    field = res.groupBy("race_id").agg(F.count(F.lit(1)).cast("double").alias("field"))
    grid = F.when(F.col("grid") >= 1, F.col("grid")).otherwise(F.col("field")).cast("double")
    in_season = Window.partitionBy("driver_id", "race_year").orderBy("race_date", "race_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    feats = (
        res.join(field, "race_id")
        .join(quali, ["race_id", "driver_id"], "left")
        .join(_season_points(res, "driver_id"), ["driver_id", "race_year"], "left")
        .join(_season_points(res, "constructor_id"), ["constructor_id", "race_year"], "left")
        .join(_history_rate(res, "driver_id", "label", last_train_season), ["driver_id", "race_year"], "left")
        .join(_history_rate(res, "constructor_id", "label", last_train_season), ["constructor_id", "race_year"], "left")
        .withColumn("form", F.avg(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).over(in_season))
    )
    prior = F.lit(0.6)
    return feats.select(
        "result_id", "race_id", "race_year", "label",
        grid.alias("grid_pos"),
        F.log1p(grid).alias("log_grid"),
        (grid / F.col("field")).alias("grid_share"),
        (F.lit(10.0) / F.greatest("field", F.lit(10.0))).alias("places_per_entry"),
        F.coalesce(F.col("quali_pos").cast("double"), grid).alias("quali_pos"),
        F.col("quali_pos").isNull().cast("double").alias("no_quali"),
        F.col("field"),
        F.col("race_year").cast("double").alias("season"),
        F.coalesce(F.col("prev_driver_id_points"), F.lit(0.0)).alias("prev_driver_points"),
        F.coalesce(F.col("prev_constructor_id_points"), F.lit(0.0)).alias("prev_team_points"),
        F.coalesce(F.col("driver_id_label_rate"), prior).alias("driver_rate"),
        F.coalesce(F.col("constructor_id_label_rate"), prior).alias("team_rate"),
        F.coalesce(F.col("form"), F.lit(0.0)).alias("form"),
    )


def top_ten_finish_model(spark: SparkSession, raw_dir: str, last_train_season: int = 2017,
                         first_scored: int = 2018, last_scored: int = 2021) -> DataFrame:
    """Chance of a top-ten finish for every result of the scored seasons."""
    feats = top_ten_finish_features(DropHistory(spark, raw_dir), last_train_season).persist()
    train = feats.where(F.col("race_year") <= last_train_season)
    score = feats.where(F.col("race_year").between(first_scored, last_scored))
    cols = ["grid_pos", "log_grid", "grid_share", "places_per_entry", "quali_pos", "no_quali", "field", "season", "prev_driver_points",
            "prev_team_points", "driver_rate", "team_rate", "form"]
    return _fit_and_score(train, score, cols)


def dnf_risk_features(h: DropHistory, last_train_season: int) -> DataFrame:
    """Per result: grid, season, and the team's and circuit's not-classified rate
    measured on training seasons only."""
    res = h.results_with_races().withColumn(
        "label", F.col("position").isNull().cast("double")
    )
    train = res.where(F.col("race_year") <= last_train_season)
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    smooth = 20.0  # pseudo-count pulling small groups to the overall rate

    def rate(key: str) -> DataFrame:
        return train.groupBy(key).agg(
            ((F.sum("label") + F.lit(smooth * prior)) / (F.count(F.lit(1)) + F.lit(smooth))).alias(f"{key}_rate")
        )

    grid = F.when(F.col("grid") >= 1, F.col("grid")).otherwise(PIT_LANE_GRID).cast("double")
    return (
        res.join(rate("constructor_id"), "constructor_id", "left")
        .join(rate("circuit_id"), "circuit_id", "left")
        .select(
            "result_id", "race_id", "race_year", "label",
            grid.alias("grid_pos"),
            F.col("race_year").cast("double").alias("season"),
            F.coalesce(F.col("constructor_id_rate"), F.lit(prior)).alias("team_rate"),
            F.coalesce(F.col("circuit_id_rate"), F.lit(prior)).alias("circuit_rate"),
        )
    )


def dnf_risk_model(spark: SparkSession, raw_dir: str, season: int | None = None) -> DataFrame:
    """Risk that an entry does not finish classified, for every result of ``season`` (default: the latest with results)."""
    if season is None:
        season = DropHistory(spark, raw_dir).results_with_races().agg(F.max("race_year")).first()[0] or 0
    feats = dnf_risk_features(DropHistory(spark, raw_dir), season - 1).persist()
    train = feats.where(F.col("race_year") < season)
    score = feats.where(F.col("race_year") == season)
    return _fit_and_score(train, score, ["grid_pos", "season", "team_rate", "circuit_rate"])
