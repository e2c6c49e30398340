"""Lap timing, pit stop and qualifying analytics.

One shuffle brings the distinct lap rows of a race together.  The choice of
the current rows, and every window and aggregate here, has keys that contain
``race_id`` and shares that clustering.  A race is bounded (entrants times laps),
and the heavy veteran driver is spread over all races, so no task gets a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms
from paddock.operators.merge import join_with_nulls
from paddock.plans.processed import LAP_TIMES_CLEANING_SQL, PIT_STOPS_CLEANING_SQL
from paddock.plans.state import DropHistory


def _laps(spark: SparkSession, raw_dir: str, *columns: str) -> DataFrame:
    """Current lap rows with the named columns, clustered by race for every window and aggregate below."""
    return DropHistory(spark, raw_dir).by_race("lap_times", *columns)


def fastest_laps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fastest timed lap of every race (ties give several rows)."""
    laps = _laps(spark, raw_dir, "milliseconds", "time").where(F.col("milliseconds").isNotNull())
    best = laps.withColumn("__best", F.min("milliseconds").over(Window.partitionBy("race_id")))
    return best.where(F.col("milliseconds") == F.col("__best")).select(
        "race_id", "driver_id", "lap", "milliseconds", "time"
    )


def laps_led(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Laps led per driver per race."""
    led = _laps(spark, raw_dir, "position").where(F.col("position") == 1)
    return led.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps_led"),
        F.min("lap").alias("first_lap_led"),
        F.max("lap").alias("last_lap_led"),
    )


def lap_position_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """On-track places gained and lost per driver per race, lap to lap."""
    laps = _laps(spark, raw_dir, "position")
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    prev_lap = F.lag("lap").over(w)
    prev_pos = F.lag("position").over(w)
    steps = laps.select(
        "race_id", "driver_id",
        F.when((prev_lap == F.col("lap") - 1) & prev_pos.isNotNull() & F.col("position").isNotNull(),
               prev_pos - F.col("position")).alias("delta"),
    )
    return steps.groupBy("race_id", "driver_id").agg(
        F.count("delta").alias("compared"),
        F.coalesce(F.sum(F.greatest(F.col("delta"), F.lit(0))), F.lit(0)).cast("bigint").alias("gained"),
        F.coalesce(F.sum(F.greatest(-F.col("delta"), F.lit(0))), F.lit(0)).cast("bigint").alias("lost"),
    )


def lap_time_consistency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean and sample deviation of lap times after the first lap."""
    laps = _laps(spark, raw_dir, "milliseconds").where((F.col("lap") >= 2) & F.col("milliseconds").isNotNull())
    return laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
        F.min("milliseconds").alias("best_ms"),
    )


def race_clock(laps: DataFrame, *apart: str) -> DataFrame:
    """Adds ``cum_ms``, the race time at the end of each lap, counted within the columns ``apart``.

    It is defined while laps 1..k all exist with a time; the first gap (missing
    lap or time) ends it.
    """
    w = Window.partitionBy("race_id", "driver_id", *apart).orderBy("lap")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    running = laps.select(
        "*",
        F.sum(F.col("milliseconds").cast("bigint")).over(upto).alias("__sum"),
        F.row_number().over(w).alias("__n"),
        F.count("milliseconds").over(upto).alias("__timed"),
    )
    # Laps are 1..k without holes exactly when the k-th row is lap k, and every
    # one of them is timed when the running count of times equals k.
    defined = (F.col("lap") == F.col("__n")) & (F.col("__timed") == F.col("lap"))
    return running.withColumn("cum_ms", F.when(defined, F.col("__sum"))).drop("__sum", "__n", "__timed")


def gap_to_leader_by_lap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cumulative race time at every lap and the gap to that lap's leader."""
    timed = race_clock(_laps(spark, raw_dir, "milliseconds")).where("cum_ms IS NOT NULL")
    at_lap = Window.partitionBy("race_id", "lap")
    return timed.select(
        "race_id", "driver_id", "lap", "cum_ms",
        (F.col("cum_ms") - F.min("cum_ms").over(at_lap)).alias("gap_ms"),
    )


def race_pace_gap(spark: SparkSession, raw_dir: str, min_laps: int = 10) -> DataFrame:
    """Each driver's mean lap (after lap 1) against the race's fastest mean."""
    laps = _laps(spark, raw_dir, "milliseconds").where((F.col("lap") >= 2) & F.col("milliseconds").isNotNull())
    means = laps.groupBy("race_id", "driver_id").agg(
        F.avg("milliseconds").alias("mean_ms"), F.count(F.lit(1)).alias("__n")
    ).where(F.col("__n") >= min_laps)
    best = F.min("mean_ms").over(Window.partitionBy("race_id"))
    return means.select(
        "race_id", "driver_id", "mean_ms", (F.lit(100.0) * (F.col("mean_ms") - best) / best).alias("gap_pct")
    )


def pit_stop_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pit stops per driver per race."""
    stops = DropHistory(spark, raw_dir).current("pit_stops")
    return stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"),
        F.min("lap").alias("first_stop_lap"),
    )


def lower_median(df: DataFrame, keys: list[str], value: str, bin_width: int = 1000) -> DataFrame:
    """Exact lower median (the ceil(n/2)-th smallest value) of ``value`` per group.

    A group is never sorted whole in one task.  A histogram of fixed-width
    bins (combined map-side) locates the bin that holds the target rank;
    only that bin's rows are then ranked to pick the value.
    """
    binned = df.where(F.col(value).isNotNull()).withColumn("__bin", F.floor(F.col(value) / bin_width))
    hist = binned.groupBy(*keys, "__bin").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*keys).orderBy("__bin")
    cum = hist.select(
        *keys, "__bin", "__c",
        F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("__upto"),
        F.sum("__c").over(Window.partitionBy(*keys)).alias("__n"),
    )
    target = cum.where(
        (F.col("__upto") >= F.ceil(F.col("__n") / 2)) & (F.col("__upto") - F.col("__c") < F.ceil(F.col("__n") / 2))
    ).select(*keys, "__bin", (F.ceil(F.col("__n") / 2) - (F.col("__upto") - F.col("__c"))).alias("__k"))
    inside = join_with_nulls(binned, target, [*keys, "__bin"])
    ranked = inside.withColumn(
        "__r", F.row_number().over(Window.partitionBy(*keys, "__bin").orderBy(value))
    )
    return ranked.where(F.col("__r") == F.col("__k")).select(*keys, F.col(value).alias("median"))


def race_stints(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every driver's race split at the pit stops, with the pace and its fade in each stint.

    Covers races with any pit stop.  Pace leaves out lap 1, laps with a stop and
    the lap after each; its fade is the least-squares line of lap time over lap,
    read at the first and the last lap it covers.
    """
    drive = Window.partitionBy("race_id", "driver_id")
    rows = DropHistory(spark, raw_dir).laps_and_stops().select(
        "race_id", "driver_id", "stopped", "lap", "milliseconds",
        F.collect_set(F.when(F.col("stopped"), F.col("lap"))).over(drive).alias("stops"),
        F.bool_or("stopped").over(Window.partitionBy("race_id")).alias("has_stops"),
    )
    laps = rows.where(~F.col("stopped") & F.col("has_stops"))
    slowed = (F.col("lap") == 1) | F.array_contains("stops", F.col("lap")) | F.array_contains("stops", F.col("lap") - 1)
    paced = F.when(~slowed & F.col("milliseconds").isNotNull(), F.col("lap"))
    stints = laps.select(
        "race_id", "driver_id", "lap",
        (F.size(F.filter("stops", lambda stop: stop < F.col("lap"))) + 1).alias("stint"),
        paced.alias("paced_lap"),
        F.when(paced.isNotNull(), F.col("milliseconds")).alias("paced_ms"),
    ).groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"),
        F.count("paced_ms").alias("paced_laps"),
        F.avg("paced_ms").alias("mean_ms"),
        F.min("paced_lap").alias("first_paced"),
        F.max("paced_lap").alias("last_paced"),
        F.regr_slope("paced_ms", "paced_lap").alias("slope"),
        F.regr_intercept("paced_ms", "paced_lap").alias("intercept"),
    )

    def height(lap: str) -> F.Column:
        return F.when(F.col("paced_laps") >= 2, F.col("intercept") + F.col("slope") * F.col(lap))

    return stints.select(
        "race_id", "driver_id", "stint", "first_lap", "last_lap", "laps", "paced_laps", "mean_ms",
        height("first_paced").alias("start_ms"), height("last_paced").alias("end_ms"),
    )


def pit_stop_times_by_circuit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pit-stop duration per circuit and season: count, mean, exact lower median, max."""
    h = DropHistory(spark, raw_dir)
    races = h.raw_races_current().select("race_id", "circuit_id", "race_year")
    stops = h.current("pit_stops").where(F.col("milliseconds").isNotNull()).join(races, "race_id", "inner")
    g = ["circuit_id", "race_year"]
    stats = stops.groupBy(*g).agg(
        F.count(F.lit(1)).alias("stops"),
        F.avg("milliseconds").alias("mean_ms"),
        F.max("milliseconds").alias("max_ms"),
    )
    median = lower_median(stops, g, "milliseconds").withColumnRenamed("median", "median_ms")
    return join_with_nulls(stats, median, g).select(*g, "stops", "mean_ms", "median_ms", "max_ms")


def qualifying_gap_to_pole(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Best parsed qualifying time per entry and its gap to the race's pole time."""
    q = DropHistory(spark, raw_dir).current("qualifying")
    best = F.least(lap_time_ms(F.col("q1")), lap_time_ms(F.col("q2")), lap_time_ms(F.col("q3")))
    rows = q.select("race_id", "qualify_id", "driver_id", best.alias("best_ms")).where(
        F.col("best_ms").isNotNull()
    )
    pole = F.min("best_ms").over(Window.partitionBy("race_id"))
    return rows.select("race_id", "qualify_id", "driver_id", "best_ms",
                       (F.col("best_ms") - pole).cast("int").alias("gap_ms"))


# --- lap analytics stated in SQL (DuckDB dialect), for checking ---------------------

FASTEST_LAPS_SQL = f"""WITH {LAP_TIMES_CLEANING_SQL}
SELECT race_id, driver_id, lap, milliseconds, time FROM current_lap_times
WHERE milliseconds IS NOT NULL
QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY race_id)"""

LAPS_LED_SQL = f"""WITH {LAP_TIMES_CLEANING_SQL}
SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS laps_led, min(lap) AS first_lap_led, max(lap) AS last_lap_led
FROM current_lap_times WHERE position = 1 GROUP BY race_id, driver_id"""

LAP_TIME_CONSISTENCY_SQL = f"""WITH {LAP_TIMES_CLEANING_SQL}
SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS laps, avg(milliseconds) AS mean_ms,
       stddev_samp(milliseconds) AS stddev_ms, min(milliseconds) AS best_ms
FROM current_lap_times WHERE lap >= 2 AND milliseconds IS NOT NULL GROUP BY race_id, driver_id"""

PIT_STOP_SUMMARY_SQL = f"""WITH {PIT_STOPS_CLEANING_SQL}
SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       max(milliseconds) AS longest_ms, min(lap) AS first_stop_lap
FROM current_pit_stops GROUP BY race_id, driver_id"""

PIT_STOP_TIMES_BY_CIRCUIT_SQL = f"""WITH {PIT_STOPS_CLEANING_SQL},
stops AS (
  SELECT r.circuitId AS circuit_id, r.year AS race_year, s.milliseconds
  FROM current_pit_stops s
  JOIN raw_races r ON r.raceId = s.race_id AND r.file_date = (SELECT max(file_date) FROM raw_races)
  WHERE s.milliseconds IS NOT NULL
)
SELECT circuit_id, race_year, CAST(count(*) AS BIGINT) AS stops, avg(milliseconds) AS mean_ms,
       CAST(quantile_disc(milliseconds, 0.5) AS INTEGER) AS median_ms, max(milliseconds) AS max_ms
FROM stops GROUP BY circuit_id, race_year"""

LAP_POSITION_CHANGES_SQL = f"""WITH {LAP_TIMES_CLEANING_SQL},
steps AS (
  SELECT race_id, driver_id,
         CASE WHEN lag(lap) OVER w = lap - 1 AND lag(position) OVER w IS NOT NULL AND position IS NOT NULL
              THEN lag(position) OVER w - position END AS delta
  FROM current_lap_times WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap)
)
SELECT race_id, driver_id, CAST(count(delta) AS BIGINT) AS compared,
       CAST(coalesce(sum(greatest(delta, 0)), 0) AS BIGINT) AS gained,
       CAST(coalesce(sum(greatest(-delta, 0)), 0) AS BIGINT) AS lost
FROM steps GROUP BY race_id, driver_id"""

GAP_TO_LEADER_SQL = f"""WITH {LAP_TIMES_CLEANING_SQL},
running AS (
  SELECT race_id, driver_id, lap,
         sum(milliseconds) OVER w AS cum_ms, row_number() OVER w AS n, count(milliseconds) OVER w AS timed
  FROM current_lap_times
  WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
defined AS (SELECT * FROM running WHERE lap = n AND timed = lap)
SELECT race_id, driver_id, lap, CAST(cum_ms AS BIGINT) AS cum_ms,
       CAST(cum_ms - min(cum_ms) OVER (PARTITION BY race_id, lap) AS BIGINT) AS gap_ms
FROM defined"""

QUALIFYING_GAP_TO_POLE_SQL = """
WITH q AS (
  SELECT * FROM raw_qualifying WHERE qualifyId IS NOT NULL AND raceId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_date, qualifyId, raceId
          ORDER BY position NULLS LAST, driverId NULLS LAST, constructorId NULLS LAST, number NULLS LAST,
                   q1 NULLS LAST, q2 NULLS LAST, q3 NULLS LAST) = 1
),
cur AS (
  SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1
),
parsed AS (
  SELECT raceId AS race_id, qualifyId AS qualify_id, driverId AS driver_id,
         least(
           CASE WHEN regexp_full_match(trim(q1), '[0-9]{1,6}:[0-9]{2}\\.[0-9]{3}')
                THEN CAST(split_part(trim(q1), ':', 1) AS BIGINT) * 60000
                     + CAST(replace(split_part(trim(q1), ':', 2), '.', '') AS BIGINT) END,
           CASE WHEN regexp_full_match(trim(q2), '[0-9]{1,6}:[0-9]{2}\\.[0-9]{3}')
                THEN CAST(split_part(trim(q2), ':', 1) AS BIGINT) * 60000
                     + CAST(replace(split_part(trim(q2), ':', 2), '.', '') AS BIGINT) END,
           CASE WHEN regexp_full_match(trim(q3), '[0-9]{1,6}:[0-9]{2}\\.[0-9]{3}')
                THEN CAST(split_part(trim(q3), ':', 1) AS BIGINT) * 60000
                     + CAST(replace(split_part(trim(q3), ':', 2), '.', '') AS BIGINT) END
         ) AS best_ms
  FROM cur
)
SELECT race_id, qualify_id, driver_id, CAST(best_ms AS INTEGER) AS best_ms,
       CAST(best_ms - min(best_ms) OVER (PARTITION BY race_id) AS INTEGER) AS gap_ms
FROM parsed WHERE best_ms IS NOT NULL"""

RACE_PACE_GAP_SQL = f"""WITH {LAP_TIMES_CLEANING_SQL},
means AS (
  SELECT race_id, driver_id, avg(milliseconds) AS mean_ms
  FROM current_lap_times WHERE lap >= 2 AND milliseconds IS NOT NULL
  GROUP BY race_id, driver_id HAVING count(*) >= 10
)
SELECT race_id, driver_id, mean_ms,
       100.0 * (mean_ms - min(mean_ms) OVER (PARTITION BY race_id)) / min(mean_ms) OVER (PARTITION BY race_id)
         AS gap_pct
FROM means"""

RACE_STINTS_SQL = f"""
WITH {LAP_TIMES_CLEANING_SQL},{PIT_STOPS_CLEANING_SQL},
stop_laps AS (SELECT DISTINCT race_id, driver_id, lap FROM current_pit_stops WHERE lap IS NOT NULL),
laps AS (
  SELECT l.race_id, l.driver_id, l.lap, l.milliseconds,
         CAST(1 + (SELECT count(*) FROM stop_laps s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id
                   AND s.lap < l.lap) AS INTEGER) AS stint,
         l.milliseconds IS NOT NULL AND l.lap <> 1
         AND NOT EXISTS (SELECT 1 FROM stop_laps s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id
                         AND s.lap IN (l.lap, l.lap - 1)) AS paced
  FROM current_lap_times l WHERE l.race_id IN (SELECT race_id FROM current_pit_stops)
),
stints AS (
  SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
         count(*) FILTER (WHERE paced) AS paced_laps, avg(milliseconds) FILTER (WHERE paced) AS mean_ms,
         min(lap) FILTER (WHERE paced) AS first_paced, max(lap) FILTER (WHERE paced) AS last_paced,
         regr_slope(milliseconds, lap) FILTER (WHERE paced) AS slope,
         avg(lap) FILTER (WHERE paced) AS mean_lap
  FROM laps GROUP BY race_id, driver_id, stint
)
SELECT race_id, driver_id, stint, first_lap, last_lap, laps, paced_laps, mean_ms,
       CASE WHEN paced_laps >= 2 THEN mean_ms + slope * (first_paced - mean_lap) END AS start_ms,
       CASE WHEN paced_laps >= 2 THEN mean_ms + slope * (last_paced - mean_lap) END AS end_ms
FROM stints"""
