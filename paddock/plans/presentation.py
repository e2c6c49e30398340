"""The presentation layer: race results, season standings and the scored
top-ten table.

Each table has a per-drop form (what one weekly run writes) and the state
after all drops.  Dimension tables are small relative to results, so the
star joins below are left unhinted: Spark broadcasts a dimension only when
its measured size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import position_score, race_bucket
from paddock.operators.dedupe import keep_first, latest_per_key
from paddock.operators.merge import join_with_nulls
from paddock.plans.processed import DEFAULT_BUCKET_WIDTH, LAST_SNAPSHOTS_SQL, RESULTS_CLEANING_SQL
from paddock.plans.state import DropHistory

RACE_RESULTS_COLUMNS = [
    "race_id", "driver_id", "race_year", "race_name", "race_date", "circuit_location",
    "driver_name", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
    "points", "position", "file_date", "created_date",
]
SCORED_SCHEMA = (
    "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
    "position INT, points INT, calculated_points INT, created_date TIMESTAMP, "
    "updated_date TIMESTAMP, race_bucket BIGINT"
)
SCORED_UPDATES = ["position", "points", "calculated_points"]


def _on(key: str, by_drop: bool) -> list[str]:
    return ["file_date", key] if by_drop else [key]


def widen_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    now: Column | None = None,
    by_drop: bool = True,
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Results widened with race, circuit, driver and team names.

    With ``by_drop`` each result meets the dimension snapshot of its own
    drop (joins on ``file_date`` and id); otherwise the dimensions are one
    snapshot.  Inner joins: a row whose race, circuit, driver or team is
    missing drops out.  Races and circuits are joined first (both small).
    """
    now = now if now is not None else F.current_timestamp()
    race_cols = ["race_id", "race_year", F.col("name").alias("race_name"),
                 F.col("race_timestamp").alias("race_date"), "circuit_id"]
    circ_cols = ["circuit_id", F.col("location").alias("circuit_location")]
    if by_drop:
        race_cols.append("file_date")
        circ_cols.append("file_date")
    race_dim = races.select(*race_cols).join(
        circuits.select(*circ_cols), _on("circuit_id", by_drop), "inner"
    ).drop("circuit_id")
    drv_cols = ["driver_id", F.col("name").alias("driver_name"),
                F.col("nationality").alias("driver_nationality")]
    con_cols = ["constructor_id", F.col("name").alias("team")]
    if by_drop:
        drv_cols.append("file_date")
        con_cols.append("file_date")
    res = results.select(
        "file_date", "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position",
    )
    wide = (
        res.join(race_dim, _on("race_id", by_drop), "inner")
        .join(drivers.select(*drv_cols), _on("driver_id", by_drop), "inner")
        .join(constructors.select(*con_cols), _on("constructor_id", by_drop), "inner")
    )
    return wide.select(
        *[F.col(c) for c in RACE_RESULTS_COLUMNS if c != "created_date"],
        now.alias("created_date"),
        race_bucket(F.col("race_id"), width).alias("race_bucket"),
    )


def race_results_after(history: DropHistory) -> DataFrame:
    """race_results after every drop: each drop's widened rows, later drops
    winning per (race_id, driver_id)."""
    h = history
    wide = widen_results(
        h.cleaned("results"), h.cleaned("races"), h.cleaned("circuits"),
        h.cleaned("drivers"), h.cleaned("constructors"), h.now, by_drop=True, width=h.width,
    )
    return latest_per_key(wide, ["race_id", "driver_id"])


def standings(race_results: DataFrame, entity: list[str]) -> DataFrame:
    """Season totals and rank for an entity (driver name and nationality, or team).

    NULL points are ignored (all-NULL gives NULL); a win is position 1; rank
    is by points (NULL last) then wins, ties sharing a rank with a gap.
    A season is bounded in size, so the per-season rank window is cheap.
    """
    totals = race_results.groupBy("race_year", *entity).agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    w = Window.partitionBy("race_year").orderBy(
        F.col("total_points").desc_nulls_last(), F.col("wins").desc()
    )
    return totals.withColumn("rank", F.rank().over(w))


def driver_standings(race_results: DataFrame) -> DataFrame:
    return standings(race_results, ["driver_name", "driver_nationality"]).select(
        "race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"
    )


def constructor_standings(race_results: DataFrame) -> DataFrame:
    return standings(race_results, ["team"]).select(
        "race_year", "team", "total_points", "wins", "rank"
    )


def touched_rows(race_results: DataFrame, file_date: str) -> DataFrame:
    """Every race_results row of the seasons the given drop touched.

    The touched seasons come from a distinct aggregate joined back with a
    semi join (small right side), not collected to the driver.
    """
    seasons = race_results.where(F.col("file_date") == F.lit(file_date)).select("race_year").distinct()
    return join_with_nulls(race_results, seasons, ["race_year"], "left_semi")


def scored_rows(
    results: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    by_drop: bool = True,
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Top-ten finishes scored 10 (first) down to 1 (tenth).

    Points are truncated to INT.  Joined to drivers, teams and races (no
    circuit), so orphans drop out.
    """
    res = results.where(F.col("position") <= 10).select(
        "file_date", "race_id", "driver_id", "constructor_id", "position", "points"
    )
    r = races.select("race_id", "race_year", *(["file_date"] if by_drop else []))
    d = drivers.select("driver_id", F.col("name").alias("driver_name"), *(["file_date"] if by_drop else []))
    c = constructors.select("constructor_id", F.col("name").alias("team_name"),
                            *(["file_date"] if by_drop else []))
    joined = (
        res.join(d, _on("driver_id", by_drop), "inner")
        .join(c, _on("constructor_id", by_drop), "inner")
        .join(r, _on("race_id", by_drop), "inner")
    )
    return joined.select(
        "file_date", "race_year", "team_name", "driver_id", "driver_name", "race_id",
        "position",
        F.col("points").cast("int").alias("points"),
        position_score(F.col("position")).alias("calculated_points"),
        race_bucket(F.col("race_id"), width).alias("race_bucket"),
    )


def scored_after(history: DropHistory) -> DataFrame:
    """The scored table after every drop, equal to the drop-by-drop selective merges.

    Per (driver_id, race_id): season, team and driver name from the first
    drop that scored the pair; position, points and score from the last; an
    update time only when more than one drop scored it.  A result corrected
    out of the top ten is never re-scored, so its old row stays.
    """
    h = history
    now = h.now if h.now is not None else F.current_timestamp()
    rows = scored_rows(h.cleaned("results"), h.cleaned("races"), h.cleaned("drivers"),
                       h.cleaned("constructors"), by_drop=True, width=h.width)
    first_cols = ["race_year", "team_name", "driver_name"]
    agg = rows.groupBy("driver_id", "race_id").agg(
        F.min_by(F.struct(*first_cols), "file_date").alias("first"),
        F.max_by(F.struct(*SCORED_UPDATES), "file_date").alias("last"),
        F.count(F.lit(1)).alias("drops"),
        F.first("race_bucket").alias("race_bucket"),
    )
    return agg.select(
        "first.race_year", "first.team_name", "driver_id", "first.driver_name", "race_id",
        "last.position", "last.points", "last.calculated_points",
        now.alias("created_date"),
        F.when(F.col("drops") > 1, now).cast("timestamp").alias("updated_date"),
        "race_bucket",
    )


def scored_rebuild(history: DropHistory) -> DataFrame:
    """The scored table recomputed from the current processed tables.

    Current results and the last snapshots; a driver with two top-ten
    results in one race keeps the lower result id.  No stale rows.
    """
    h = history
    res = h.results.where(F.col("position") <= 10)
    res = keep_first(res, ["driver_id", "race_id"], [F.col("result_id").asc()])
    return scored_rows(res, h.races, h.drivers, h.constructors, by_drop=False, width=h.width).drop(
        "file_date", "race_bucket"
    )


# --- queries over the raw tables ---------------------------------------------


def race_results_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """race_results after all drops."""
    return race_results_after(DropHistory(spark, raw_dir)).select(*RACE_RESULTS_COLUMNS)


def driver_standings_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Driver standings of every season after all drops."""
    return driver_standings(race_results_after(DropHistory(spark, raw_dir)))


def constructor_standings_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Constructor standings of every season after all drops."""
    return constructor_standings(race_results_after(DropHistory(spark, raw_dir)))


def scored_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The incrementally merged scored table after all drops."""
    return scored_after(DropHistory(spark, raw_dir)).drop("race_bucket")


def scored_rebuild_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The scored table rebuilt from current processed tables."""
    return scored_rebuild(DropHistory(spark, raw_dir))


def touched_seasons(spark: SparkSession, raw_dir: str, file_date: str = "2021-04-18") -> DataFrame:
    """race_results rows of every season the given drop touches, as of that drop."""
    rr = race_results_after(DropHistory(spark, raw_dir, upto=file_date))
    return touched_rows(rr, file_date).select(
        "race_id", "driver_id", "race_year", "driver_name", "team", "points", "position", "file_date"
    )


def race_classification(spark: SparkSession, raw_dir: str, race_year: int | None = None,
                        race_name: str | None = None) -> DataFrame:
    """One race's classification, most points first.

    Without parameters the race is the latest season's first-round race.
    """
    rr = race_results_after(DropHistory(spark, raw_dir))
    if race_year is None or race_name is None:
        races = DropHistory(spark, raw_dir).races
        latest = races.agg(F.max("race_year").alias("race_year"))
        first = races.join(latest, "race_year", "left_semi").groupBy("race_year").agg(
            F.min(F.struct("round", "race_id", "name")).alias("first")
        )
        pick = first.select("race_year", F.col("first.name").alias("race_name"))
        sel = rr.join(pick, ["race_year", "race_name"], "left_semi")
    else:
        sel = rr.where((F.col("race_year") == race_year) & (F.col("race_name") == race_name))
    return sel.select(
        "race_id", "driver_id", "driver_name", "team", "grid", "position", "points", "race_time"
    ).orderBy(F.col("points").desc_nulls_last(), F.col("position").asc_nulls_last(), "driver_id")


def season_driver_standings(spark: SparkSession, raw_dir: str, race_year: int = 2020) -> DataFrame:
    """One season of driver standings, by rank."""
    rr = race_results_after(DropHistory(spark, raw_dir)).where(F.col("race_year") == race_year)
    return driver_standings(rr).orderBy("rank", F.col("driver_name").asc_nulls_last())


def season_constructor_standings(spark: SparkSession, raw_dir: str, race_year: int = 2020) -> DataFrame:
    """One season of constructor standings, by rank."""
    rr = race_results_after(DropHistory(spark, raw_dir)).where(F.col("race_year") == race_year)
    return constructor_standings(rr).orderBy("rank", F.col("team").asc_nulls_last())


# --- the same tables stated in SQL (DuckDB dialect), for checking ----------------

_WIDE_BY_DROP_SQL = """
wide_results AS (
  SELECT r.file_date, r.race_id, r.driver_id, ra.year AS race_year, ra.name AS race_name,
         struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname') AS driver_name,
         d.nationality AS driver_nationality, c.name AS team, r.grid, r.fastest_lap,
         r.time AS race_time, r.points, r.position, ci.location AS circuit_location
  FROM cleaned_results r
  JOIN raw_races ra ON ra.file_date = r.file_date AND ra.raceId = r.race_id
  JOIN raw_circuits ci ON ci.file_date = r.file_date AND ci.circuitId = ra.circuitId
  JOIN raw_drivers d ON d.file_date = r.file_date AND d.driverId = r.driver_id
  JOIN raw_constructors c ON c.file_date = r.file_date AND c.constructorId = r.constructor_id
),
race_results AS (
  SELECT * FROM wide_results
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC) = 1
)"""

SCORED_BY_DROP_SQL = """
scored_rows AS (
  SELECT r.file_date, ra.year AS race_year, c.name AS team_name, r.driver_id,
         struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname') AS driver_name,
         r.race_id, r.position, CAST(trunc(r.points) AS INTEGER) AS points,
         CAST(11 - r.position AS INTEGER) AS calculated_points
  FROM cleaned_results r
  JOIN raw_drivers d ON d.file_date = r.file_date AND d.driverId = r.driver_id
  JOIN raw_constructors c ON c.file_date = r.file_date AND c.constructorId = r.constructor_id
  JOIN raw_races ra ON ra.file_date = r.file_date AND ra.raceId = r.race_id
  WHERE r.position <= 10
),
first_scored AS (
  SELECT * FROM scored_rows
  QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) = 1
),
last_scored AS (
  SELECT * FROM scored_rows
  QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) = 1
),
scored AS (
  SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id,
         l.position, l.points, l.calculated_points
  FROM first_scored f JOIN last_scored l USING (driver_id, race_id)
)"""

_STANDINGS_SQL = """
SELECT race_year, {entity}, CAST(sum(points) AS DOUBLE) AS total_points,
       CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY sum(points) DESC NULLS LAST, count(*) FILTER (WHERE position = 1) DESC)
            AS INTEGER) AS rank
FROM race_results GROUP BY race_year, {entity}"""

DRIVER_STANDINGS_SQL = (
    f"WITH {RESULTS_CLEANING_SQL},{_WIDE_BY_DROP_SQL}"
    + _STANDINGS_SQL.format(entity="driver_name, driver_nationality")
)
CONSTRUCTOR_STANDINGS_SQL = f"WITH {RESULTS_CLEANING_SQL},{_WIDE_BY_DROP_SQL}" + _STANDINGS_SQL.format(entity="team")

# race_results after all drops, without its load-time column.
RACE_RESULTS_SQL = (
    f"WITH {RESULTS_CLEANING_SQL},{_WIDE_BY_DROP_SQL}\n"
    "SELECT race_id, driver_id, race_year, race_name, circuit_location, driver_name, driver_nationality,\n"
    "       team, grid, fastest_lap, race_time, points, position, file_date FROM race_results"
)

# The scored table after all drops, without its load-time columns.
SCORED_SQL = f"WITH {RESULTS_CLEANING_SQL},{SCORED_BY_DROP_SQL}\nSELECT * FROM scored"

SCORED_REBUILD_SQL = f"""WITH {RESULTS_CLEANING_SQL},{LAST_SNAPSHOTS_SQL},
top AS (
  SELECT * FROM current_results WHERE position <= 10
  QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY result_id) = 1
)
SELECT ra.race_year, c.name AS team_name, t.driver_id, d.name AS driver_name, t.race_id, t.position,
       CAST(trunc(t.points) AS INTEGER) AS points, CAST(11 - t.position AS INTEGER) AS calculated_points
FROM top t
JOIN last_drivers d ON d.driver_id = t.driver_id
JOIN last_constructors c ON c.constructor_id = t.constructor_id
JOIN last_races ra ON ra.race_id = t.race_id"""

TOUCHED_SEASONS_SQL = f"""WITH {RESULTS_CLEANING_SQL},{_WIDE_BY_DROP_SQL.replace(
    "FROM cleaned_results r",
    "FROM (SELECT * FROM cleaned_results WHERE file_date <= '2021-04-18') r")}
SELECT race_id, driver_id, race_year, driver_name, team, points, position, file_date
FROM race_results
WHERE race_year IN (SELECT race_year FROM race_results WHERE file_date = '2021-04-18')"""

SEASON_DRIVER_STANDINGS_SQL = f"SELECT * FROM ({DRIVER_STANDINGS_SQL}) WHERE race_year = 2020"
SEASON_CONSTRUCTOR_STANDINGS_SQL = f"SELECT * FROM ({CONSTRUCTOR_STANDINGS_SQL}) WHERE race_year = 2020"
