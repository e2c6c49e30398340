"""The processed layer: cleaning rules of the eight datasets.

Every function here works on raw rows of any number of drops at once; all
per-drop rules partition by ``file_date``, so the same plan cleans one new
drop (a weekly load) or the whole history (a backfill).

Skew: a drop (the first holds most of history), a driver (the veteran holds
a tenth of the lap rows) or a group of exact copies may be huge, so nothing
is partitioned by drop or driver alone, and copies are collapsed map-side
before any shuffle: by a partial aggregate for results, by the partial group
limit Spark puts under a ``row_number() == 1`` window for the single-key
facts.  Results are then clustered by ``race_id`` once and both of their
dedupe windows and the latest-drop choice reuse that clustering; a race is
bounded in size (its entrants), so that cannot form a hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import audit_columns, full_name, race_bucket, race_timestamp
from paddock.operators.dedupe import keep_first, latest_per_key

DEFAULT_BUCKET_WIDTH = 100
AUDIT = ["ingestion_date", "data_source", "file_date"]


@dataclass(frozen=True)
class Processed:
    """Layout of one processed table."""

    name: str
    columns: tuple[str, ...]      # output columns, audit columns excluded
    keys: tuple[str, ...] | None  # merge key; None for snapshot tables
    partition: str | None         # storage partition column


PROCESSED: dict[str, Processed] = {
    p.name: p
    for p in [
        Processed("circuits", ("circuit_id", "circuit_ref", "name", "location", "country",
                               "latitude", "longitude", "altitude"), None, None),
        Processed("races", ("race_id", "race_year", "round", "circuit_id", "name", "race_timestamp"),
                  None, "race_year"),
        Processed("constructors", ("constructor_id", "constructor_ref", "name", "nationality"), None, None),
        Processed("drivers", ("driver_id", "driver_ref", "number", "code", "name", "dob", "nationality"),
                  None, None),
        Processed("results", ("result_id", "race_id", "driver_id", "constructor_id", "number", "grid",
                              "position", "position_text", "position_order", "points", "laps", "time",
                              "milliseconds", "fastest_lap", "rank", "fastest_lap_time",
                              "fastest_lap_speed"), ("result_id", "race_id"), "race_bucket"),
        Processed("pit_stops", ("race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds"),
                  ("driver_id", "race_id", "stop"), "race_bucket"),
        Processed("lap_times", ("race_id", "driver_id", "lap", "position", "time", "milliseconds"),
                  ("driver_id", "race_id", "lap"), "race_bucket"),
        Processed("qualifying", ("qualify_id", "race_id", "driver_id", "constructor_id", "number",
                                 "position", "q1", "q2", "q3"), ("qualify_id", "race_id"), "race_bucket"),
    ]
}


def _audited(df: DataFrame, data_source: str, now: Column | None) -> DataFrame:
    audit = audit_columns(data_source, F.col("file_date"), now)
    return df.withColumns({"ingestion_date": audit["ingestion_date"], "data_source": audit["data_source"]})


def _finish(df: DataFrame, table: str, data_source: str, now: Column | None, width: int) -> DataFrame:
    p = PROCESSED[table]
    df = _audited(df, data_source, now)
    cols = [F.col(c) for c in p.columns] + [F.col(c) for c in AUDIT]
    if p.partition == "race_bucket":
        cols.append(race_bucket(F.col("race_id"), width).alias("race_bucket"))
    return df.select(*cols)


# --- dimensions: full snapshots, one row per raw row of the drop ------------


def clean_circuits(raw: DataFrame, data_source: str = "", now: Column | None = None) -> DataFrame:
    df = raw.select(
        "file_date",
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        "name", "location", "country",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
    )
    return _finish(df, "circuits", data_source, now, DEFAULT_BUCKET_WIDTH)


def clean_races(raw: DataFrame, data_source: str = "", now: Column | None = None) -> DataFrame:
    df = raw.select(
        "file_date",
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        "name",
        race_timestamp(F.col("date"), F.col("time")).alias("race_timestamp"),
    )
    return _finish(df, "races", data_source, now, DEFAULT_BUCKET_WIDTH)


def clean_constructors(raw: DataFrame, data_source: str = "", now: Column | None = None) -> DataFrame:
    df = raw.select(
        "file_date",
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name", "nationality",
    )
    return _finish(df, "constructors", data_source, now, DEFAULT_BUCKET_WIDTH)


def clean_drivers(raw: DataFrame, data_source: str = "", now: Column | None = None) -> DataFrame:
    df = raw.select(
        "file_date",
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number", "code",
        full_name(F.col("name.forename"), F.col("name.surname")).alias("name"),
        "dob", "nationality",
    )
    return _finish(df, "drivers", data_source, now, DEFAULT_BUCKET_WIDTH)


# --- facts: per-drop dedupe, then keyed upsert ------------------------------


def rename_results(raw: DataFrame) -> DataFrame:
    """Raw results renamed to snake_case; ``statusId`` is not kept."""
    return raw.select(
        "file_date",
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number", "grid", "position",
        F.col("positionText").alias("position_text"),
        F.col("positionOrder").alias("position_order"),
        "points", "laps", "time", "milliseconds",
        F.col("fastestLap").alias("fastest_lap"),
        "rank",
        F.col("fastestLapTime").alias("fastest_lap_time"),
        F.col("fastestLapSpeed").alias("fastest_lap_speed"),
    )


def _rest(cols: tuple[str, ...], skip: set[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols if c not in skip]


def dedupe_results(renamed: DataFrame) -> DataFrame:
    """Per drop: drop NULL keys, collapse repeats, keep the lowest result id per
    race and driver, then the lowest driver id per result id and race."""
    cols = PROCESSED["results"].columns
    df = renamed.where(F.col("result_id").isNotNull() & F.col("race_id").isNotNull())
    # Exact copies collapse in a map-side partial aggregate first, so a large
    # group of copies never reaches one task; then one clustering by race
    # serves both windows and the latest-drop choice.
    df = df.distinct().repartition("race_id")
    by_driver = keep_first(
        df,
        ["file_date", "race_id", "driver_id"],
        [F.col("result_id").asc()] + _rest(cols, {"result_id", "race_id", "driver_id"}),
    )
    return keep_first(
        by_driver,
        ["file_date", "result_id", "race_id"],
        [F.col("driver_id").asc_nulls_last()] + _rest(cols, {"result_id", "race_id", "driver_id"}),
    )


def clean_results(raw: DataFrame, data_source: str = "", now: Column | None = None,
                  width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The rows each drop writes to processed results (unique per drop and key)."""
    return _finish(dedupe_results(rename_results(raw)), "results", data_source, now, width)


def _renamed_pit_stops(raw: DataFrame) -> DataFrame:
    return raw.select(
        "file_date",
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "stop", "lap", "time", "duration", "milliseconds",
    )


def _renamed_lap_times(raw: DataFrame) -> DataFrame:
    return raw.select(
        "file_date",
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap", "position", "time", "milliseconds",
    )


def _renamed_qualifying(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("qualifyId").isNotNull() & F.col("raceId").isNotNull()).select(
        "file_date",
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number", "position", "q1", "q2", "q3",
    )


# Single-key facts: how a drop's rows are renamed and which row of a key wins
# within one drop (smallest time, NULL last, then ...; the rest only makes the
# choice deterministic).
_SINGLE_KEY = {
    "pit_stops": (_renamed_pit_stops, ("milliseconds", "lap")),
    "lap_times": (_renamed_lap_times, ("milliseconds", "position")),
    "qualifying": (_renamed_qualifying, ("position",)),
}


def _winner_order(table: str) -> list[Column]:
    keys = set(PROCESSED[table].keys)
    first = _SINGLE_KEY[table][1]
    return [F.col(c).asc_nulls_last() for c in first] + _rest(PROCESSED[table].columns, keys | set(first))


def _clean_single_key(table: str, raw: DataFrame, data_source: str, now: Column | None,
                      width: int) -> DataFrame:
    """Per drop, one row per key.

    No repartition up front: Spark shuffles for the window itself and puts a
    partial group limit before that shuffle, so exact copies (however many)
    and losing rows of a key are dropped map-side.
    """
    rename, _ = _SINGLE_KEY[table]
    df = keep_first(rename(raw), ["file_date", *PROCESSED[table].keys], _winner_order(table))
    return _finish(df, table, data_source, now, width)


def current_single_key(table: str, raw: DataFrame, data_source: str = "", now: Column | None = None,
                       width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The table after every drop in one window: per key, the latest drop's
    winning row.  Ordering by drop (newest first) and then by the per-drop
    rule picks exactly that row, and the partial group limit before the
    shuffle keeps only one candidate per key and map task."""
    rename, _ = _SINGLE_KEY[table]
    df = keep_first(rename(raw), list(PROCESSED[table].keys),
                    [F.col("file_date").desc()] + _winner_order(table))
    return _finish(df, table, data_source, now, width)


def distinct_by_race(rows: DataFrame, race: str = "race_id") -> DataFrame:
    """Distinct rows clustered by race in one shuffle.

    Each map task collects the distinct rows of a race, so copies never leave
    it; a race is bounded.
    """
    row = F.struct(*(c for c in rows.columns if c != race))
    return rows.groupBy(race).agg(F.collect_set(row).alias("rows")).select(race, F.inline("rows"))


def current_by_race(table: str, raw: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """The keys and the named ``columns`` of the table after every drop, clustered by race.

    Columns that only decide between rows with equal values in ``columns`` are not read.
    """
    rename, first = _SINGLE_KEY[table]
    keys = PROCESSED[table].keys
    deciding = [*first, *(c for c in PROCESSED[table].columns if c not in {*keys, *first})]
    deciding = deciding[: max((deciding.index(c) + 1 for c in columns), default=0)]
    order = [F.col("file_date").desc()] + [F.col(c).asc_nulls_last() for c in deciding]
    return keep_first(distinct_by_race(rename(raw).select("file_date", *keys, *deciding)), keys, order).select(*keys, *columns)


def laps_and_stops_by_race(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Lap times and pit stops after every drop in one table, clustered by race.

    ``stopped`` tells stops from laps; ``stop`` is their number, ``milliseconds`` the lap time or the length of the stop.
    """
    rows = _renamed_lap_times(laps).select(
        "file_date", "race_id", "driver_id", F.lit(False).alias("stopped"), F.col("lap").alias("number"), "lap", "milliseconds"
    ).union(_renamed_pit_stops(stops).select(
        "file_date", "race_id", "driver_id", F.lit(True), "stop", "lap", "milliseconds"
    ))
    order = [F.col("file_date").desc(), F.col("milliseconds").asc_nulls_last(), F.col("lap").asc_nulls_last()]
    kept = keep_first(distinct_by_race(rows), ["race_id", "driver_id", "stopped", "number"], order)
    return kept.select("race_id", "driver_id", "stopped", F.when(F.col("stopped"), F.col("number")).alias("stop"), "lap", "milliseconds")


def clean_pit_stops(raw: DataFrame, data_source: str = "", now: Column | None = None,
                    width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    return _clean_single_key("pit_stops", raw, data_source, now, width)


def clean_lap_times(raw: DataFrame, data_source: str = "", now: Column | None = None,
                    width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    return _clean_single_key("lap_times", raw, data_source, now, width)


def clean_qualifying(raw: DataFrame, data_source: str = "", now: Column | None = None,
                     width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    return _clean_single_key("qualifying", raw, data_source, now, width)


CLEANERS = {
    "circuits": clean_circuits,
    "races": clean_races,
    "constructors": clean_constructors,
    "drivers": clean_drivers,
    "results": clean_results,
    "pit_stops": clean_pit_stops,
    "lap_times": clean_lap_times,
    "qualifying": clean_qualifying,
}


def current_facts(cleaned: DataFrame, table: str) -> DataFrame:
    """The table after loading every drop in date order: for each key, the row
    of its latest drop.  Equal to the drop-by-drop upserts."""
    return latest_per_key(cleaned, list(PROCESSED[table].keys))


# --- the same cleaning stated in SQL (DuckDB dialect), for checking -----------

_RESULT_REST = (
    "constructor_id NULLS LAST, number NULLS LAST, grid NULLS LAST, position NULLS LAST, "
    "position_text NULLS LAST, position_order NULLS LAST, points NULLS LAST, laps NULLS LAST, "
    "time NULLS LAST, milliseconds NULLS LAST, fastest_lap NULLS LAST, rank NULLS LAST, "
    "fastest_lap_time NULLS LAST, fastest_lap_speed NULLS LAST"
)

# CTEs cleaned_results (rows each drop writes) and current_results (after all drops).
RESULTS_CLEANING_SQL = f"""
renamed_results AS (
  SELECT file_date, resultId AS result_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, grid, position, positionText AS position_text,
         positionOrder AS position_order, points, laps, time, milliseconds, fastestLap AS fastest_lap,
         rank, fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed
  FROM raw_results WHERE resultId IS NOT NULL AND raceId IS NOT NULL
),
results_by_driver AS (
  SELECT * FROM renamed_results
  QUALIFY row_number() OVER (PARTITION BY file_date, race_id, driver_id ORDER BY result_id, {_RESULT_REST}) = 1
),
cleaned_results AS (
  SELECT * FROM results_by_driver
  QUALIFY row_number() OVER (PARTITION BY file_date, result_id, race_id
                             ORDER BY driver_id NULLS LAST, {_RESULT_REST}) = 1
),
current_results AS (
  SELECT * FROM cleaned_results
  QUALIFY row_number() OVER (PARTITION BY result_id, race_id ORDER BY file_date DESC) = 1
)"""

# CTEs of the last drop's dimension snapshots (after RESULTS_CLEANING_SQL).
LAST_SNAPSHOTS_SQL = """
last_races AS (
  SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, date AS race_date
  FROM raw_races WHERE file_date = (SELECT max(file_date) FROM raw_races)
),
last_drivers AS (
  SELECT driverId AS driver_id, struct_extract(name, 'forename') || ' ' || struct_extract(name, 'surname') AS name,
         dob, nationality
  FROM raw_drivers WHERE file_date = (SELECT max(file_date) FROM raw_drivers)
),
last_constructors AS (
  SELECT constructorId AS constructor_id, name
  FROM raw_constructors WHERE file_date = (SELECT max(file_date) FROM raw_constructors)
),
last_circuits AS (
  SELECT circuitId AS circuit_id, name
  FROM raw_circuits WHERE file_date = (SELECT max(file_date) FROM raw_circuits)
)"""

# CTE current_lap_times: lap rows after all drops.
LAP_TIMES_CLEANING_SQL = """
cleaned_lap_times AS (
  SELECT file_date, raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds
  FROM raw_lap_times
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId, lap
                             ORDER BY milliseconds NULLS LAST, position NULLS LAST, time NULLS LAST) = 1
),
current_lap_times AS (
  SELECT * FROM cleaned_lap_times
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY file_date DESC) = 1
)"""

# CTE current_pit_stops: pit-stop rows after all drops.
PIT_STOPS_CLEANING_SQL = """
cleaned_pit_stops AS (
  SELECT file_date, raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds
  FROM raw_pit_stops
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId, stop
                             ORDER BY milliseconds NULLS LAST, lap NULLS LAST, time NULLS LAST,
                                      duration NULLS LAST) = 1
),
current_pit_stops AS (
  SELECT * FROM cleaned_pit_stops
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, stop ORDER BY file_date DESC) = 1
)"""

# CTE current_qualifying: qualifying rows after all drops.
QUALIFYING_CLEANING_SQL = """
cleaned_qualifying AS (
  SELECT file_date, qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, position, q1, q2, q3
  FROM raw_qualifying WHERE qualifyId IS NOT NULL AND raceId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_date, qualifyId, raceId
          ORDER BY position NULLS LAST, driverId NULLS LAST, constructorId NULLS LAST, number NULLS LAST,
                   q1 NULLS LAST, q2 NULLS LAST, q3 NULLS LAST) = 1
),
current_qualifying AS (
  SELECT * FROM cleaned_qualifying
  QUALIFY row_number() OVER (PARTITION BY qualify_id, race_id ORDER BY file_date DESC) = 1
)"""
