"""How much of a finish is the driver's and how much the car's.

The share of rivals beaten in a race is explained by one overall level, one
number per driver and one per car (a team in a season).  Both sets are drawn
towards zero, which makes the answer unique.  Spark ML fits them together as a
ridge regression on sparse indicators, so the work is a sum over results; each
task holds one coefficient per driver and car.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.state import DropHistory
from paddock.session import fresh_dir
from paddock.sources.tables import materialize

NOBODY = ""  # an unseen driver or car, which the indicators turn into all zeros


def shares_beaten(results: DataFrame) -> DataFrame:
    """Per placed result, the share of its race's other placed results that it beat; a tie counts half."""
    used = results.where(
        F.col("position").isNotNull() & F.col("driver_id").isNotNull()
        & F.col("constructor_id").isNotNull() & F.col("race_year").isNotNull()
    )
    race = Window.partitionBy("race_id")
    behind = F.rank().over(race.orderBy(F.col("position").desc())) - 1
    level = F.count(F.lit(1)).over(Window.partitionBy("race_id", "position")) - 1
    rivals = F.count(F.lit(1)).over(race) - 1
    return used.select(
        F.col("driver_id").cast("string").alias("driver"),
        F.concat_ws("/", "constructor_id", "race_year").alias("car"),
        (behind + level / 2).alias("beaten"), rivals.alias("rivals"),
    ).where("rivals > 0").select("driver", "car", (F.col("beaten") / F.col("rivals")).alias("share"))


def fit_strengths(shares: DataFrame) -> PipelineModel:
    """Fit level, drivers and cars so that squared errors plus squared driver and car numbers are least."""
    spread = shares.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("share").alias("sd")).first()
    # The regression divides errors by 2n and its penalty by the label's spread.
    penalty = (spread["sd"] or 1.0) / spread["n"]
    return Pipeline(stages=[
        StringIndexer(inputCols=["driver", "car"], outputCols=["driver_at", "car_at"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["driver_at", "car_at"], outputCols=["driver_is", "car_is"]),
        VectorAssembler(inputCols=["driver_is", "car_is"], outputCol="who"),
        LinearRegression(featuresCol="who", labelCol="share", predictionCol="score", solver="l-bfgs",
                         regParam=penalty, standardization=False, tol=1e-9, maxIter=2000),
    ]).fit(shares)


def driver_car_strength(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per driver: finishes, mean share of rivals beaten, and the driver's part of it in an average car.

    The cars' parts, with an average driver, are written to a ``cars`` table in the shared folder.
    """
    work = fresh_dir(spark, "strength")
    shares = materialize(shares_beaten(DropHistory(spark, raw_dir).results_with_races()), f"{work}/shares")
    drivers = shares.groupBy("driver").agg(F.count(F.lit(1)).alias("finishes"), F.avg("share").alias("mean_share"))
    if shares.isEmpty():
        return drivers.select(F.col("driver").cast("bigint").alias("driver_id"), "finishes", "mean_share",
                              F.lit(None).cast("double").alias("driver_score"))
    model = fit_strengths(shares)
    cars = model.transform(shares.select("car").distinct().withColumn("driver", F.lit(NOBODY)))
    team_and_season = F.split("car", "/")
    cars.select(
        team_and_season[0].cast("bigint").alias("constructor_id"), team_and_season[1].cast("int").alias("race_year"),
        F.col("score").alias("car_score"),
    ).write.parquet(f"{work}/cars")
    return model.transform(drivers.withColumn("car", F.lit(NOBODY))).select(
        F.col("driver").cast("bigint").alias("driver_id"), "finishes", "mean_share", F.col("score").alias("driver_score")
    )
