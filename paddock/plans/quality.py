"""Data-quality checks on deliveries and on the loaded tables.

They share the cleaning rules of the loads, so what a check lists is
exactly what a load sets aside, corrects or silently drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import stop_duration_ms
from paddock.plans.processed import (
    LAP_TIMES_CLEANING_SQL,
    LAST_SNAPSHOTS_SQL,
    PIT_STOPS_CLEANING_SQL,
    RESULTS_CLEANING_SQL,
    dedupe_results,
    rename_results,
)
from paddock.plans.state import DropHistory
from paddock.sources.raw import drop_dates, read_raw


def _ids(dim: DataFrame, raw_id: str, flag: str) -> DataFrame:
    return dim.select("file_date", F.col(raw_id).alias("__id")).distinct().withColumn(flag, F.lit(True))


# Copies of one raw row that are written out from one array.
COPIES_AT_ONCE = 1_000


def quarantine_reasons(results: DataFrame, races: DataFrame, drivers: DataFrame,
                       constructors: DataFrame) -> DataFrame:
    """Raw result rows a load sets aside, each with the first reason that applies.

    Identical rows are counted once and expanded again at the end, so every
    flagged raw row gets its own output row without numbering rows.
    """
    cols = results.columns
    copies = results.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    keyed = F.col("resultId").isNotNull() & F.col("raceId").isNotNull()
    w = Window.partitionBy("file_date", "raceId", "driverId")
    lowest = F.min(F.when(keyed, F.col("resultId"))).over(w)
    checked = copies.withColumn("__lowest", lowest)
    r = _ids(races, "raceId", "__race_ok").withColumnRenamed("__id", "raceId")
    d = _ids(drivers, "driverId", "__driver_ok").withColumnRenamed("__id", "driverId")
    c = _ids(constructors, "constructorId", "__constructor_ok").withColumnRenamed("__id", "constructorId")
    checked = (
        checked.join(r, ["file_date", "raceId"], "left")
        .join(d, ["file_date", "driverId"], "left")
        .join(c, ["file_date", "constructorId"], "left")
    )
    later = (
        F.when(F.col("resultId") > F.col("__lowest"), F.lit("duplicate_driver"))
        .when(F.col("__race_ok").isNull(), F.lit("unknown_race"))
        .when(F.col("__driver_ok").isNull(), F.lit("unknown_driver"))
        .when(F.col("__constructor_ok").isNull(), F.lit("unknown_constructor"))
    )
    # Rows with a NULL key: every copy carries that reason.  Otherwise the
    # first copy goes through the remaining checks and the others are repeats.
    no_key = F.when(F.col("resultId").isNull(), F.lit("null_result_id")).when(
        F.col("raceId").isNull(), F.lit("null_race_id")
    )
    reasons = F.array(
        F.struct(F.coalesce(no_key, later).alias("reason"), F.lit(1).cast("bigint").alias("n")),
        F.struct(F.coalesce(no_key, F.lit("repeat")).alias("reason"), (F.col("__copies") - 1).alias("n")),
    )
    flagged = checked.select("*", F.inline(reasons)).where("reason IS NOT NULL AND n > 0")
    # Written out in two steps, so that no array holds all copies of a row.
    first = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, F.lit(COPIES_AT_ONCE).cast("bigint")))
    some = F.least(F.lit(COPIES_AT_ONCE), F.col("n") - F.col("__first"))
    copied = flagged.withColumn("__first", first).withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), some)))
    return copied.select(
        "file_date",
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "reason",
    )


def quarantine_bad_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw result row the loads set aside, over all drops, with its reason."""
    return quarantine_reasons(
        read_raw(spark, raw_dir, "results"), read_raw(spark, raw_dir, "races"),
        read_raw(spark, raw_dir, "drivers"), read_raw(spark, raw_dir, "constructors"),
    )


def duplicate_result_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Race-and-driver pairs delivered under several result ids within one drop."""
    raw = read_raw(spark, raw_dir, "results").where(
        F.col("resultId").isNotNull() & F.col("raceId").isNotNull() & F.col("driverId").isNotNull()
    )
    ids = raw.select("file_date", "raceId", "driverId", "resultId").distinct()
    grouped = ids.groupBy("file_date", "raceId", "driverId").agg(
        F.sort_array(F.collect_list("resultId")).alias("result_ids"),
        F.min("resultId").alias("kept_result_id"),
        F.count(F.lit(1)).alias("n"),
    )
    return grouped.where(F.col("n") >= 2).select(
        "file_date", F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        "result_ids", "kept_result_id",
    )


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).distinct().withColumn(flag, F.lit(True))


def orphan_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accepted results whose race, driver or team is unknown."""
    h = DropHistory(spark, raw_dir)
    res = h.results
    joined = (
        res.join(_known(h.races, "race_id", "__r"), "race_id", "left")
        .join(_known(h.drivers, "driver_id", "__d"), "driver_id", "left")
        .join(_known(h.constructors, "constructor_id", "__c"), "constructor_id", "left")
    )
    missing = F.concat_ws(
        ",",
        F.when(F.col("__r").isNull(), F.lit("race")),
        F.when(F.col("__d").isNull(), F.lit("driver")),
        F.when(F.col("__c").isNull(), F.lit("constructor")),
    )
    return joined.where(F.col("__r").isNull() | F.col("__d").isNull() | F.col("__c").isNull()).select(
        "result_id", "race_id", "driver_id", "constructor_id", missing.alias("missing")
    )


def result_corrections(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Results re-delivered by a later drop, with old and new position and points."""
    cleaned = dedupe_results(rename_results(read_raw(spark, raw_dir, "results")))
    w = Window.partitionBy("result_id", "race_id").orderBy("file_date")
    prev = cleaned.select(
        "file_date", "result_id", "race_id", "position", "points",
        F.lag("file_date").over(w).alias("prev_file_date"),
        F.lag("position").over(w).alias("old_position"),
        F.lag("points").over(w).alias("old_points"),
    )
    return prev.where(F.col("prev_file_date").isNotNull()).select(
        "file_date", "result_id", "race_id", "prev_file_date", "old_position",
        F.col("position").alias("new_position"), "old_points", F.col("points").alias("new_points"),
    )


def next_drop_column(dates: list[str], col: F.Column, inclusive: bool) -> F.Column:
    """The first drop date after (or on, when ``inclusive``) a date-like text column.

    Drops are a short, known list, so this is a literal array search per row
    instead of a join against a calendar.
    """
    arr = F.array(*[F.lit(d) for d in dates]) if dates else F.array().cast("array<string>")
    if inclusive:
        hits = F.filter(arr, lambda d: d >= col)
    else:
        hits = F.filter(arr, lambda d: d > col)
    return F.try_element_at(hits, F.lit(1))


def driver_history_scd(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Slowly changing history of driver attributes, one row per unchanged stretch."""
    raw = read_raw(spark, raw_dir, "drivers")
    dates = drop_dates(raw)
    rows = raw.select(
        F.col("driverId").alias("driver_id"), "number", "code",
        F.concat(F.col("name.forename"), F.lit(" "), F.col("name.surname")).alias("name"),
        "dob", "nationality", "file_date",
    )
    attrs = ["number", "code", "name", "dob", "nationality"]
    w = Window.partitionBy("driver_id").orderBy("file_date")
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    prev_drop = F.lag("file_date").over(w)
    expected_prev = _prev_drop_column(dates, F.col("file_date"))
    starts = F.when(prev_drop.isNull() | ~prev_drop.eqNullSafe(expected_prev) | ~same, 1).otherwise(0)
    flagged = rows.withColumn("__start", starts)
    runs = flagged.withColumn("__run", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = runs.groupBy("driver_id", "__run").agg(
        F.min("file_date").alias("valid_from"),
        F.max("file_date").alias("__last"),
        *[F.first(a).alias(a) for a in attrs],
    )
    valid_to = next_drop_column(dates, F.col("__last"), inclusive=False)
    return grouped.select(
        "driver_id", *attrs, "valid_from", valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def _prev_drop_column(dates: list[str], col: F.Column) -> F.Column:
    arr = F.array(*[F.lit(d) for d in dates]) if dates else F.array().cast("array<string>")
    hits = F.filter(arr, lambda d: d < col)
    return F.try_element_at(hits, F.size(hits))


def team_name_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Constructor renames across drops."""
    raw = read_raw(spark, raw_dir, "constructors")
    w = Window.partitionBy("constructorId").orderBy("file_date")
    rows = raw.select(
        F.col("constructorId").alias("constructor_id"), "file_date", F.col("name").alias("new_name"),
        F.lag("name").over(w).alias("old_name"),
        F.row_number().over(w).alias("__n"),
    )
    return rows.where((F.col("__n") > 1) & ~F.col("new_name").eqNullSafe(F.col("old_name"))).select(
        "constructor_id", F.col("file_date").alias("changed_in"), "old_name", "new_name"
    )


def lap_results_consistency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Results whose timed laps disagree with the laps they report."""
    h = DropHistory(spark, raw_dir)
    # One row for each lap, so that counting them counts distinct laps.
    per_driver = h.by_race("lap_times").groupBy("race_id", "driver_id").agg(
        F.count("lap").alias("timed_laps"), F.max("lap").alias("max_lap")
    )
    timed_races = per_driver.select("race_id").distinct()
    res = h.results.join(timed_races, "race_id", "left_semi")
    joined = res.join(per_driver, ["race_id", "driver_id"], "left").withColumn(
        "timed_laps", F.coalesce(F.col("timed_laps"), F.lit(0).cast("bigint"))
    )
    differs = (
        F.col("laps").isNull()
        | (F.col("timed_laps") != F.col("laps"))
        | ~F.col("max_lap").eqNullSafe(F.col("laps"))
    )
    return joined.where(differs).select(
        "race_id", "driver_id", "result_id", F.col("laps").alias("result_laps"), "timed_laps", "max_lap"
    )


def late_deliveries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Results that first arrived later than the drop due right after their race."""
    raw = read_raw(spark, raw_dir, "results").where(
        F.col("resultId").isNotNull() & F.col("raceId").isNotNull()
    )
    dates = drop_dates(raw)
    first = raw.groupBy("resultId", "raceId").agg(F.min("file_date").alias("first_drop"))
    races = DropHistory(spark, raw_dir).raw_races_current().select("race_id", "race_date")
    due = next_drop_column(dates, F.date_format("race_date", "yyyy-MM-dd"), inclusive=True)
    joined = first.join(races, first["raceId"] == races["race_id"], "inner").withColumn("due_drop", due)
    return joined.where(F.col("due_drop").isNotNull() & (F.col("first_drop") > F.col("due_drop"))).select(
        F.col("resultId").alias("result_id"), "race_id", "race_date", "due_drop", "first_drop"
    )


def races_without_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Races run by the last drop that have no accepted result."""
    h = DropHistory(spark, raw_dir)
    races = h.raw_races_current()
    run = races.where(F.date_format("race_date", "yyyy-MM-dd") <= F.col("file_date"))
    return run.join(h.results.select("race_id"), "race_id", "left_anti").select(
        "race_id", "race_year", "round", "race_date", "circuit_id"
    )


def results_per_race_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Processed results per race after all drops, highest race id first."""
    return (
        DropHistory(spark, raw_dir).results.groupBy("race_id")
        .agg(F.count(F.lit(1)).alias("result_count"))
        .orderBy(F.col("race_id").desc())
    )


def pit_duration_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pit stops whose duration text disagrees with their milliseconds."""
    stops = DropHistory(spark, raw_dir).current("pit_stops")
    parsed = stops.withColumn("parsed_ms", stop_duration_ms(F.col("duration")))
    bad = ~F.col("parsed_ms").eqNullSafe(F.col("milliseconds"))
    return parsed.where(bad).select("race_id", "driver_id", "stop", "duration", "parsed_ms", "milliseconds")


# --- checks stated in SQL (DuckDB dialect), for checking ------------------------

RESULTS_PER_RACE_SQL = f"""WITH {RESULTS_CLEANING_SQL}
SELECT race_id, CAST(count(*) AS BIGINT) AS result_count FROM current_results
GROUP BY race_id ORDER BY race_id DESC"""

DUPLICATE_RESULT_KEYS_SQL = """
SELECT file_date, raceId AS race_id, driverId AS driver_id,
       list_sort(list(DISTINCT resultId)) AS result_ids, min(resultId) AS kept_result_id
FROM raw_results
WHERE resultId IS NOT NULL AND raceId IS NOT NULL AND driverId IS NOT NULL
GROUP BY file_date, raceId, driverId HAVING count(DISTINCT resultId) >= 2"""

ORPHAN_RESULTS_SQL = f"""WITH {RESULTS_CLEANING_SQL},{LAST_SNAPSHOTS_SQL},
flags AS (
  SELECT r.result_id, r.race_id, r.driver_id, r.constructor_id,
         r.race_id NOT IN (SELECT race_id FROM last_races WHERE race_id IS NOT NULL) AS no_race,
         r.driver_id IS NULL OR r.driver_id NOT IN (SELECT driver_id FROM last_drivers WHERE driver_id IS NOT NULL) AS no_driver,
         r.constructor_id IS NULL OR r.constructor_id NOT IN
           (SELECT constructor_id FROM last_constructors WHERE constructor_id IS NOT NULL) AS no_constructor
  FROM current_results r
)
SELECT result_id, race_id, driver_id, constructor_id,
       concat_ws(',', CASE WHEN no_race THEN 'race' END, CASE WHEN no_driver THEN 'driver' END,
                 CASE WHEN no_constructor THEN 'constructor' END) AS missing
FROM flags WHERE no_race OR no_driver OR no_constructor"""

RESULT_CORRECTIONS_SQL = f"""WITH {RESULTS_CLEANING_SQL},
ordered AS (
  SELECT file_date, result_id, race_id, position, points,
         lag(file_date) OVER w AS prev_file_date, lag(position) OVER w AS old_position,
         lag(points) OVER w AS old_points
  FROM cleaned_results
  WINDOW w AS (PARTITION BY result_id, race_id ORDER BY file_date)
)
SELECT file_date, result_id, race_id, prev_file_date, old_position, position AS new_position,
       old_points, points AS new_points
FROM ordered WHERE prev_file_date IS NOT NULL"""

TEAM_NAME_HISTORY_SQL = """
WITH ordered AS (
  SELECT constructorId AS constructor_id, file_date, name AS new_name,
         lag(name) OVER w AS old_name, row_number() OVER w AS n
  FROM raw_constructors WINDOW w AS (PARTITION BY constructorId ORDER BY file_date)
)
SELECT constructor_id, file_date AS changed_in, old_name, new_name
FROM ordered WHERE n > 1 AND new_name IS DISTINCT FROM old_name"""

RACES_WITHOUT_RESULTS_SQL = f"""WITH {RESULTS_CLEANING_SQL},{LAST_SNAPSHOTS_SQL}
SELECT race_id, race_year, round, race_date, circuit_id FROM last_races
WHERE strftime(race_date, '%Y-%m-%d') <= (SELECT max(file_date) FROM raw_races)
  AND race_id NOT IN (SELECT race_id FROM current_results)"""

LATE_DELIVERIES_SQL = f"""WITH {LAST_SNAPSHOTS_SQL},
drops AS (SELECT DISTINCT file_date FROM raw_results WHERE resultId IS NOT NULL AND raceId IS NOT NULL),
firsts AS (
  SELECT resultId AS result_id, raceId AS race_id, min(file_date) AS first_drop
  FROM raw_results WHERE resultId IS NOT NULL AND raceId IS NOT NULL GROUP BY resultId, raceId
),
due AS (
  SELECT r.race_id, r.race_date,
         (SELECT min(d.file_date) FROM drops d WHERE d.file_date >= strftime(r.race_date, '%Y-%m-%d')) AS due_drop
  FROM last_races r
)
SELECT f.result_id, f.race_id, d.race_date, d.due_drop, f.first_drop
FROM firsts f JOIN due d ON d.race_id = f.race_id
WHERE d.due_drop IS NOT NULL AND f.first_drop > d.due_drop"""

QUARANTINE_SQL = """
WITH copies AS (
  SELECT *, count(*) AS copies FROM raw_results GROUP BY ALL
),
checked AS (
  SELECT c.*,
         min(CASE WHEN resultId IS NOT NULL AND raceId IS NOT NULL THEN resultId END)
           OVER (PARTITION BY file_date, raceId, driverId) AS lowest,
         EXISTS (SELECT 1 FROM raw_races r WHERE r.file_date = c.file_date AND r.raceId = c.raceId) AS race_ok,
         EXISTS (SELECT 1 FROM raw_drivers d WHERE d.file_date = c.file_date AND d.driverId = c.driverId) AS driver_ok,
         EXISTS (SELECT 1 FROM raw_constructors k
                 WHERE k.file_date = c.file_date AND k.constructorId = c.constructorId) AS constructor_ok
  FROM copies c
),
reasons AS (
  SELECT file_date, resultId, raceId, driverId, constructorId,
         CASE WHEN resultId IS NULL THEN list_transform(range(copies), lambda x: 'null_result_id')
              WHEN raceId IS NULL THEN list_transform(range(copies), lambda x: 'null_race_id')
              ELSE list_concat(
                CASE WHEN resultId > lowest THEN ['duplicate_driver']
                     WHEN NOT race_ok THEN ['unknown_race']
                     WHEN NOT driver_ok THEN ['unknown_driver']
                     WHEN NOT constructor_ok THEN ['unknown_constructor']
                     ELSE [] END,
                list_transform(range(copies - 1), lambda x: 'repeat'))
         END AS rs
  FROM checked
)
SELECT file_date, resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, unnest(rs) AS reason
FROM reasons"""

LAP_RESULTS_CONSISTENCY_SQL = f"""WITH {RESULTS_CLEANING_SQL},{LAP_TIMES_CLEANING_SQL},
per_driver AS (
  SELECT race_id, driver_id, CAST(count(DISTINCT lap) AS BIGINT) AS timed_laps, max(lap) AS max_lap
  FROM current_lap_times GROUP BY race_id, driver_id
)
SELECT r.race_id, r.driver_id, r.result_id, r.laps AS result_laps,
       coalesce(p.timed_laps, 0) AS timed_laps, p.max_lap
FROM current_results r
LEFT JOIN per_driver p ON p.race_id = r.race_id AND p.driver_id = r.driver_id
WHERE r.race_id IN (SELECT race_id FROM current_lap_times)
  AND (r.laps IS NULL OR coalesce(p.timed_laps, 0) <> r.laps OR p.max_lap IS DISTINCT FROM r.laps)"""

PIT_DURATION_CHECK_SQL = f"""WITH {PIT_STOPS_CLEANING_SQL},
parsed AS (
  SELECT race_id, driver_id, stop, duration, milliseconds,
         CASE WHEN regexp_full_match(duration, '[0-9]{{1,6}}\\.[0-9]{{3}}')
                THEN CAST(replace(duration, '.', '') AS INTEGER)
              WHEN regexp_full_match(duration, '[0-9]{{1,6}}:[0-9]{{2}}\\.[0-9]{{3}}')
                THEN CAST(split_part(duration, ':', 1) AS INTEGER) * 60000
                     + CAST(replace(split_part(duration, ':', 2), '.', '') AS INTEGER) END AS parsed_ms
  FROM current_pit_stops
)
SELECT race_id, driver_id, stop, duration, parsed_ms, milliseconds FROM parsed
WHERE parsed_ms IS DISTINCT FROM milliseconds"""
