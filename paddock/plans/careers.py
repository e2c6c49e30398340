"""Long views over many races: who shared a team with whom, how long cars last, how many drivers a span of seasons saw."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.processed import LAP_TIMES_CLEANING_SQL, RESULTS_CLEANING_SQL
from paddock.plans.state import DropHistory
from paddock.session import fresh_dir
from paddock.sources.tables import materialize

# Size of the summary of a season's drivers: 2^14 registers, for a standard error of 0.8%.
SUMMARY_BITS = 14


def survival(cars: DataFrame) -> DataFrame:
    """Product-limit estimate, per team, of the chance that a car still runs after each lap.

    A car that did not retire counts among those at risk as far as it got and
    then leaves the estimate, which is no sign of failure.
    """
    used = cars.where("constructor_id IS NOT NULL AND laps >= 0")
    retired = F.coalesce(F.col("position_text") == "R", F.lit(False))
    # The lap on which a car was last at risk.  Cars are counted first, so a team has one row for each such lap.
    ends = used.groupBy("constructor_id", (F.col("laps") + retired.cast("int")).alias("lap")).agg(
        F.count("*").alias("cars"), F.count_if(retired).alias("retired")
    ).where("lap > 0")
    team = Window.partitionBy("constructor_id").orderBy("lap")
    still = F.sum("cars").over(team.rowsBetween(0, Window.unboundedFollowing))
    steps = ends.select(
        "constructor_id", "lap", "retired", still.alias("at_risk"), F.coalesce(F.lag("lap").over(team), F.lit(0)).alias("before")
    )
    steps = steps.withColumn("survival", F.product(1 - F.col("retired") / F.col("at_risk")).over(team))
    earlier = F.coalesce(F.lag("survival").over(team), F.lit(1.0))
    # On the laps in between nobody leaves, so they repeat the numbers.
    every = steps.withColumn("earlier", earlier).withColumn("each", F.explode(F.sequence(F.col("before") + 1, F.col("lap"))))
    is_end = F.col("each") == F.col("lap")
    return every.select(
        "constructor_id", F.col("each").alias("lap"), "at_risk", F.when(is_end, F.col("retired")).otherwise(0).alias("retired"),
        F.when(is_end, F.col("survival")).otherwise(F.col("earlier")).alias("survival"),
    )


def retirement_survival(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Chance that a team's car is still running after each lap."""
    return survival(DropHistory(spark, raw_dir).results)


def steps_between_teammates(results: DataFrame, start: int | None = None) -> DataFrame:
    """Fewest steps from teammate to teammate between one driver and each other one.

    Searches breadth first.  A driver's crews (a team in a race) lead to the next
    drivers, and each round drops the crews and drivers that it has reached, so
    every entry is followed once.  Without ``start`` the driver with the most
    entries begins; drivers that no chain reaches have no distance.
    """
    spark = results.sparkSession
    used = results.where("driver_id IS NOT NULL AND constructor_id IS NOT NULL")
    if start is None:
        busiest = used.groupBy("driver_id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "driver_id").first()
        start = busiest["driver_id"] if busiest else None
    folder = fresh_dir(spark, "teammates")
    entries = materialize(used.select("driver_id", F.struct("race_id", "constructor_id").alias("crew")).distinct(), f"{folder}/entries")
    drivers = entries.select("driver_id").distinct()
    left, step = entries, 0
    reached = newest = materialize(drivers.where(F.col("driver_id") == F.lit(start)).withColumn("distance", F.lit(0)), f"{folder}/0")
    while not newest.isEmpty():
        step += 1
        crews = left.join(newest, "driver_id", "left_semi").select("crew").distinct()
        # A crew is of use once.
        met = left.join(crews, "crew", "left_semi").select("driver_id").distinct().join(reached, "driver_id", "left_anti")
        newest = materialize(met.withColumn("distance", F.lit(step)), f"{folder}/{step}")
        left = materialize(left.join(crews, "crew", "left_anti"), f"{folder}/left-{step}")
        reached = spark.read.parquet(*[f"{folder}/{n}" for n in range(step + 1)])
    return drivers.join(reached, "driver_id", "left")


def teammate_distance(spark: SparkSession, raw_dir: str, start: int | None = None) -> DataFrame:
    """Shortest chain of teammates from one driver to all others."""
    return steps_between_teammates(DropHistory(spark, raw_dir).results, start)


def store_season_summaries(laps: DataFrame, path: str) -> None:
    """Store one small summary of each season's drivers; new seasons can be added to the table later."""
    seasons = laps.where("race_year IS NOT NULL").groupBy("race_year")
    seasons.agg(F.hll_sketch_agg("driver_id", SUMMARY_BITS).alias("drivers")).write.mode("append").parquet(path)


def distinct_drivers(summaries: DataFrame) -> DataFrame:
    """Number of different drivers in every span of seasons, from the stored summaries alone."""
    first, last = summaries.select(F.col("race_year").alias("first_year")), summaries.select(F.col("race_year").alias("last_year"))
    spans = first.distinct().join(last.distinct(), F.col("first_year") <= F.col("last_year"))
    inside = summaries.join(spans, F.col("race_year").between(F.col("first_year"), F.col("last_year")))
    return inside.groupBy("first_year", "last_year").agg(F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("drivers"))


def distinct_drivers_of_any_span(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Number of different drivers timed in any span of seasons."""
    history = DropHistory(spark, raw_dir)
    races = history.raw_races_current().select("race_id", "race_year")
    path = f"{fresh_dir(spark, 'season-drivers')}/summaries"
    store_season_summaries(history.current("lap_times").join(races, "race_id"), path)
    return distinct_drivers(spark.read.parquet(path))


# --- stated in SQL (DuckDB dialect), for checking -----------------------------------

RETIREMENT_SURVIVAL_SQL = f"""WITH {RESULTS_CLEANING_SQL},
cars AS (
  SELECT constructor_id, laps, coalesce(position_text = 'R', false) AS is_retired
  FROM current_results WHERE constructor_id IS NOT NULL AND laps >= 0
),
axis AS (
  SELECT constructor_id, unnest(generate_series(1, max(laps + CAST(is_retired AS INTEGER)))) AS lap FROM cars GROUP BY constructor_id
),
counted AS (
  SELECT a.constructor_id, a.lap,
         (SELECT count(*) FROM cars c WHERE c.constructor_id = a.constructor_id
          AND (c.laps >= a.lap OR (c.is_retired AND c.laps + 1 = a.lap))) AS at_risk,
         (SELECT count(*) FROM cars c WHERE c.constructor_id = a.constructor_id AND c.is_retired AND c.laps + 1 = a.lap) AS retired
  FROM axis a
)
SELECT constructor_id, CAST(lap AS INTEGER) AS lap, at_risk, retired,
       product(1 - retired / at_risk) OVER (PARTITION BY constructor_id ORDER BY lap) AS survival
FROM counted"""

TEAMMATE_DISTANCE_SQL = f"""WITH RECURSIVE {RESULTS_CLEANING_SQL},
entries AS (SELECT race_id, driver_id, constructor_id FROM current_results WHERE driver_id IS NOT NULL AND constructor_id IS NOT NULL),
mates AS (
  SELECT DISTINCT a.driver_id, b.driver_id AS mate_id
  FROM entries a JOIN entries b ON b.race_id = a.race_id AND b.constructor_id = a.constructor_id AND b.driver_id <> a.driver_id
),
start AS (SELECT driver_id FROM entries GROUP BY driver_id ORDER BY count(*) DESC, driver_id LIMIT 1),
steps AS (
  SELECT driver_id, 0 AS distance FROM start
  UNION
  SELECT m.mate_id, s.distance + 1 FROM steps s JOIN mates m ON m.driver_id = s.driver_id WHERE s.distance < 30
)
SELECT d.driver_id, min(s.distance) AS distance
FROM (SELECT DISTINCT driver_id FROM entries) d LEFT JOIN steps s ON s.driver_id = d.driver_id GROUP BY d.driver_id"""

EXACT_DRIVERS_OF_ANY_SPAN_SQL = f"""WITH {LAP_TIMES_CLEANING_SQL},
timed AS (
  SELECT DISTINCT r.year AS race_year, l.driver_id FROM current_lap_times l
  JOIN raw_races r ON r.raceId = l.race_id AND r.file_date = (SELECT max(file_date) FROM raw_races) WHERE r.year IS NOT NULL
),
years AS (SELECT DISTINCT race_year FROM timed)
SELECT a.race_year AS first_year, b.race_year AS last_year, count(DISTINCT t.driver_id) AS drivers
FROM years a JOIN years b ON a.race_year <= b.race_year JOIN timed t ON t.race_year BETWEEN a.race_year AND b.race_year
GROUP BY a.race_year, b.race_year"""
