"""Season, career and circuit analytics over the processed tables.

All inputs are the tables after the last drop: current results, and the
last drop's races, drivers, constructors and circuits.  Per-driver and
per-season windows here are bounded by a career or a season, never by the
whole table; dimension joins are left to Spark's size-checked broadcast.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.columns import full_name
from paddock.operators.runs import runs
from paddock.operators.merge import join_with_nulls
from paddock.plans.processed import LAST_SNAPSHOTS_SQL, QUALIFYING_CLEANING_SQL, RESULTS_CLEANING_SQL
from paddock.plans.state import DropHistory
from paddock.sources.raw import last_drop_rows, read_raw

# Points for finishing positions 1 to 10 under the single modern scale.
FIXED_POINTS_SCALE = [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]


def _results(h: DropHistory) -> DataFrame:
    """Current results whose race exists, with season, round, circuit and date."""
    return h.results_with_races()


def _driver_names(h: DropHistory) -> DataFrame:
    return h.drivers.select("driver_id", F.col("name").alias("driver_name"))


def race_winners(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The winner of every race; dead heats give several rows."""
    h = DropHistory(spark, raw_dir)
    wins = _results(h).where(F.col("position") == 1)
    circuits = h.circuits.select("circuit_id", F.col("name").alias("circuit_name"))
    teams = h.constructors.select("constructor_id", F.col("name").alias("team"))
    return (
        wins.join(circuits, "circuit_id", "left")
        .join(_driver_names(h), "driver_id", "left")
        .join(teams, "constructor_id", "left")
        .select("race_id", "race_year", "round", "race_date", "circuit_name", "driver_id",
                "driver_name", "team")
    )


def driver_career_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Career totals per driver."""
    h = DropHistory(spark, raw_dir)
    totals = _results(h).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.count_if(F.col("grid") == 1).alias("poles"),
        F.coalesce(F.sum("points").cast("double"), F.lit(0.0)).alias("points"),
        F.countDistinct("race_year").alias("seasons"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
    )
    return totals.join(_driver_names(h), "driver_id", "left").select(
        "driver_id", "driver_name", "starts", "wins", "podiums", "poles", "points", "seasons",
        "first_season", "last_season",
    )


def team_reliability(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of starts per team and season that did not finish classified."""
    h = DropHistory(spark, raw_dir)
    agg = _results(h).groupBy("constructor_id", "race_year").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position").isNull()).alias("not_classified"),
    )
    teams = h.constructors.select("constructor_id", F.col("name").alias("team"))
    return agg.join(teams, "constructor_id", "left").select(
        "constructor_id", "team", "race_year", "starts", "not_classified",
        (F.col("not_classified") / F.col("starts")).cast("double").alias("dnf_rate"),
    )


def places_gained(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Grid-to-finish places gained per driver and season (pit-lane starts excluded)."""
    h = DropHistory(spark, raw_dir)
    rows = _results(h).where(F.col("position").isNotNull() & (F.col("grid") >= 1))
    gain = (F.col("grid") - F.col("position"))
    return rows.groupBy("driver_id", "race_year").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum(gain).cast("bigint").alias("places_gained"),
        F.max(gain).cast("int").alias("best_gain"),
    )


def race_order(h: DropHistory) -> DataFrame:
    """Every race of the calendar with its index within the season (date, then id)."""
    races = h.raw_races_current()
    w = Window.partitionBy("race_year").orderBy("race_date", "race_id")
    return races.select("race_id", "race_year", "race_date", F.row_number().over(w).alias("idx"))


# Rows of the season tables that a task makes and ranks at once.
TABLE_ROWS = 500_000


def running_totals(h: DropHistory, entity: str, calendar: DataFrame) -> DataFrame:
    """Points of each driver or team after every race of a season, from its first result on.

    ``calendar`` holds the races as :func:`race_order` gives them; its other columns come along.

    A season has as many rows as races times drivers, far more than results.  So
    only totals are shuffled, each with the races for which it stands, to the task
    that makes and ranks the rows of a stretch of races.  Windows over the columns
    ``season, stretch`` and any others need no further shuffle.
    """
    # Races may lack a year; joins and partitions need a value for it.
    season = F.coalesce(F.col("race_year").cast("long"), F.lit(-(2**40))).alias("season")
    calendar = calendar.select("*", season)
    order = calendar.select("season", "race_id", "idx", F.count("*").over(Window.partitionBy("season")).alias("n"))
    scored = h.results.where(F.col(entity).isNotNull()).join(order, "race_id")
    sizes = scored.groupBy("season").agg((F.max("n") * F.count_distinct(entity)).alias("rows"), F.count_distinct(entity).alias("width"))
    rows, width = sizes.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.max("width"), F.lit(1))).first()
    length, tasks = max(1, TABLE_ROWS // width), 1 + rows // TABLE_ROWS

    points = scored.groupBy("season", "n", "idx", entity).agg(
        F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("race_points")
    )
    own = Window.partitionBy("season", entity).orderBy("idx")
    standing = points.select(
        "season", entity, "idx", F.sum("race_points").over(own.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_points"),
        F.coalesce(F.lead("idx").over(own) - 1, "n").cast("int").alias("until"),
    )

    def stretch_of(idx: str) -> Column:
        return F.floor((F.col(idx) - 1) / length).cast("int")

    placed = standing.withColumn("stretch", F.explode(F.sequence(stretch_of("idx"), stretch_of("until"))))
    races = calendar.withColumn("stretch", stretch_of("idx")).groupBy("season", "stretch").agg(
        F.array_sort(F.collect_list(F.struct("idx", *(c for c in calendar.columns if c not in ("idx", "season"))))).alias("races")
    )
    before = F.col("stretch") * length
    start = F.greatest(F.col("idx") - before, F.lit(1))
    stop = F.least(F.col("until") - before, F.lit(length))
    both = placed.repartition(tasks, "season", "stretch").join(races.repartition(tasks, "season", "stretch"), ["season", "stretch"])
    return both.select(
        "season", "stretch", entity, "cum_points", F.explode(F.slice("races", start, stop - start + 1)).alias("race")
    ).select("season", "stretch", entity, "cum_points", "race.*")


def progression(h: DropHistory, entity: str) -> DataFrame:
    """Running season table after every round for drivers or teams.

    Each entity gets one row per race of the season from its first result on.
    """
    table = Window.partitionBy("season", "stretch", "race_id").orderBy(F.col("cum_points").desc())
    return running_totals(h, entity, race_order(h)).select(
        "race_year", "race_id", entity, "cum_points",
        F.rank().over(table).alias("standing"),
        (F.max("cum_points").over(table) - F.col("cum_points")).alias("gap_to_leader"),
    )


def championship_progression(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running driver championship after every round of every season."""
    return progression(DropHistory(spark, raw_dir), "driver_id")


def constructor_championship_progression(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running constructor championship after every round of every season.

    Points of all a team's entries in a race add up; NULL points count as 0.
    """
    return progression(DropHistory(spark, raw_dir), "constructor_id")


def _chunked_by_year(df: DataFrame) -> DataFrame:
    """Adds the calendar year of the race as the coarse chunk of a career."""
    return df.withColumn("__year", F.coalesce(F.year("race_date"), F.lit(0)))


def win_streaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs of two or more consecutive wins per driver.

    Runs are found per driver and year, then stitched across years, so a
    long career never sits whole in one task.
    """
    h = DropHistory(spark, raw_dir)
    starts = _results(h).groupBy("driver_id", "race_id", "race_date").agg(
        F.max(F.when(F.col("position") == 1, 1).otherwise(0)).alias("won")
    )
    found = runs(_chunked_by_year(starts), "driver_id", "__year", ["__year", "race_date", "race_id"], "won")
    return found.where((F.col("won") == 1) & (F.col("length") >= 2)).select(
        "driver_id", F.col("length").alias("wins"),
        F.col("first.race_id").alias("first_race_id"), F.col("last.race_id").alias("last_race_id"),
        F.col("first.race_date").alias("start_date"), F.col("last.race_date").alias("end_date"),
    )


def teammate_head_to_head(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How often each driver finished ahead of each teammate, per team and season.

    The self join is on (race, team): its groups are one team's entries in
    one race, a handful of rows, so the pairs it forms are the output pairs.
    """
    h = DropHistory(spark, raw_dir)
    entries = (
        _results(h).where(F.col("constructor_id").isNotNull() & F.col("driver_id").isNotNull())
        .groupBy("race_year", "race_id", "constructor_id", "driver_id")
        .agg(F.min("position_order").alias("po"))
    )
    a = entries.alias("a")
    b = entries.select("race_id", "constructor_id", F.col("driver_id").alias("teammate_id"),
                       F.col("po").alias("tpo"))
    pairs = a.join(b, ["race_id", "constructor_id"]).where(F.col("driver_id") != F.col("teammate_id"))
    return pairs.groupBy("race_year", "constructor_id", "driver_id", "teammate_id").agg(
        F.count(F.lit(1)).alias("races_together"),
        F.count_if(F.col("po") < F.col("tpo")).alias("ahead"),
    )


def driver_team_stints(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Continuous stints of a driver with one team (runs per year, stitched)."""
    h = DropHistory(spark, raw_dir)
    res = _chunked_by_year(_results(h))
    found = runs(res, "driver_id", "__year", ["__year", "race_date", "race_id", "result_id"], "constructor_id")
    return found.select(
        "driver_id", "constructor_id",
        F.col("first.race_id").alias("first_race_id"), F.col("last.race_id").alias("last_race_id"),
        F.col("first.race_date").alias("first_date"), F.col("last.race_date").alias("last_date"),
        F.col("length").alias("races"),
    )


def circuit_kings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Drivers with the most wins at each circuit (ties give several rows)."""
    h = DropHistory(spark, raw_dir)
    wins = _results(h).where(F.col("position") == 1).groupBy("circuit_id", "driver_id").agg(
        F.count(F.lit(1)).alias("wins")
    )
    best = wins.withColumn("__top", F.max("wins").over(Window.partitionBy("circuit_id")))
    circuits = h.circuits.select("circuit_id", F.col("name").alias("circuit_name"))
    return best.where(F.col("wins") == F.col("__top")).join(circuits, "circuit_id", "left").select(
        "circuit_id", "circuit_name", "driver_id", "wins"
    )


def youngest_winners(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Age of each driver at their first win, youngest first."""
    h = DropHistory(spark, raw_dir)
    first = _results(h).where(F.col("position") == 1).groupBy("driver_id").agg(
        F.min(F.struct("race_date", "race_id")).alias("fw")
    )
    drivers = h.drivers.where(F.col("dob").isNotNull()).select("driver_id", F.col("name").alias("driver_name"), "dob")
    j = first.join(drivers, "driver_id", "inner").select(
        "driver_id", "driver_name", F.col("fw.race_id").alias("first_win_race_id"),
        F.col("fw.race_date").alias("first_win_date"), "dob",
    )
    d, b = F.col("first_win_date"), F.col("dob")
    before_birthday = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    years = F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    return j.select(
        "driver_id", "driver_name", "first_win_race_id", "first_win_date",
        F.datediff(d, b).alias("age_days"), years.cast("int").alias("age_years"),
    ).orderBy("age_days", "driver_id")


def nationality_success(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Wins, podiums and distinct winners per driver nationality and decade."""
    h = DropHistory(spark, raw_dir)
    rows = _results(h).join(h.drivers.select("driver_id", "nationality"), "driver_id", "inner")
    return rows.groupBy(
        (F.floor(F.col("race_year") / 10) * 10).cast("int").alias("decade"), "nationality"
    ).agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.countDistinct(F.when(F.col("position") == 1, F.col("driver_id"))).alias("winners"),
    )


def what_if_points_system(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every season re-scored with one fixed scale, drivers ranked on it."""
    h = DropHistory(spark, raw_dir)
    scale = F.array(*[F.lit(p) for p in FIXED_POINTS_SCALE])
    pts = F.when(F.col("position").between(1, 10), F.element_at(scale, F.col("position"))).otherwise(0)
    totals = _results(h).groupBy("race_year", "driver_id").agg(
        F.sum(pts).cast("bigint").alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    w = Window.partitionBy("race_year").orderBy(F.col("points").desc(), F.col("wins").desc())
    return totals.withColumn("rank", F.rank().over(w))


def season_points_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Points by season, team and nationality with subtotals (a rollup)."""
    h = DropHistory(spark, raw_dir)
    rows = (
        _results(h)
        .join(h.drivers.select("driver_id", "nationality"), "driver_id", "inner")
        .join(h.constructors.select("constructor_id", F.col("name").alias("team")), "constructor_id", "inner")
    )
    rolled = rows.rollup("race_year", "team", "nationality").agg(
        F.sum("points").cast("double").alias("points"),
        F.count(F.lit(1)).alias("results"),
        F.grouping_id().alias("__gid"),
    )
    level = (F.lit(3) - F.bit_count(F.col("__gid"))).cast("int")
    return rolled.select(level.alias("level"), "race_year", "team", "nationality", "points", "results")


def pole_conversion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pole positions per driver and season and how many became wins."""
    h = DropHistory(spark, raw_dir)
    races = h.raw_races_current().select("race_id", "race_year")
    poles = (
        h.current("qualifying").where(F.col("position") == 1)
        .select("race_id", "driver_id").distinct()
        .join(races, "race_id", "inner")
    )
    wins = h.results.where(F.col("position") == 1).select("race_id", "driver_id").distinct().withColumn(
        "__won", F.lit(1)
    )
    return poles.join(wins, ["race_id", "driver_id"], "left").groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("poles"),
        F.count("__won").alias("converted"),
    )


def hat_tricks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Races where one driver took pole, won and set the fastest lap."""
    h = DropHistory(spark, raw_dir)
    races = h.raw_races_current().select("race_id", "race_year", "race_date")
    pole = h.current("qualifying").where(F.col("position") == 1).select("race_id", "driver_id").distinct()
    win = h.results.where(F.col("position") == 1).select("race_id", "driver_id").distinct()
    fast = h.results.where(F.col("rank") == 1).select("race_id", "driver_id").distinct()
    return (
        pole.join(win, ["race_id", "driver_id"], "inner")
        .join(fast, ["race_id", "driver_id"], "inner")
        .join(races, "race_id", "inner")
        .select("race_id", "driver_id", "race_year", "race_date")
    )


@F.pandas_udf(T.StringType())
def normalized_name(s: pd.Series) -> pd.Series:
    """NFC, trimmed, inner white space collapsed to one space, lower case."""
    def norm(v):
        if v is None:
            return None
        return " ".join(unicodedata.normalize("NFC", v).split()).lower()

    return s.map(norm)


def driver_search(spark: SparkSession, raw_dir: str, name: str | None = None) -> DataFrame:
    """Drivers whose full name matches ``name`` regardless of case and spacing.

    Without a name the search looks up the lowest-id driver's name, written
    in upper case with extra spaces.
    """
    drivers = last_drop_rows(read_raw(spark, raw_dir, "drivers"))
    fore, sur = F.col("name.forename"), F.col("name.surname")
    shown = F.when(sur.isNull(), fore).otherwise(F.concat(fore, F.lit(" "), sur))
    rows = drivers.select(
        F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"),
        full_name(fore, sur).alias("name"), "dob", "nationality", shown.alias("__search"),
    )
    if name is None:
        first = rows.where(F.col("__search").isNotNull()).agg(F.min_by("__search", "driver_id")).first()[0]
        name = "  " + "  ".join((first or "").upper().split(" ")) + " "
    wanted = " ".join(unicodedata.normalize("NFC", name).split()).lower()
    return rows.where(normalized_name(F.col("__search")) == F.lit(wanted)).drop("__search")


def namesake_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full names held by two or more different drivers."""
    drivers = last_drop_rows(read_raw(spark, raw_dir, "drivers")).select(
        F.col("driverId").alias("driver_id"),
        full_name(F.col("name.forename"), F.col("name.surname")).alias("name"),
        "nationality",
    ).where(F.col("name").isNotNull())
    grouped = drivers.groupBy("name").agg(
        F.countDistinct("driver_id").alias("drivers"),
        F.sort_array(F.collect_set("driver_id")).alias("driver_ids"),
        F.sort_array(F.collect_set("nationality")).alias("nationalities"),
    )
    return grouped.where(F.col("drivers") >= 2).select("name", "drivers", "driver_ids", "nationalities")


# --- analytics stated in SQL (DuckDB dialect), for checking ---------------------------

RACE_WINNERS_SQL = f"""WITH {RESULTS_CLEANING_SQL},{LAST_SNAPSHOTS_SQL}
SELECT r.race_id, ra.race_year, ra.round, ra.race_date, ci.name AS circuit_name, r.driver_id,
       d.name AS driver_name, c.name AS team
FROM current_results r
JOIN last_races ra ON ra.race_id = r.race_id
LEFT JOIN last_circuits ci ON ci.circuit_id = ra.circuit_id
LEFT JOIN last_drivers d ON d.driver_id = r.driver_id
LEFT JOIN last_constructors c ON c.constructor_id = r.constructor_id
WHERE r.position = 1"""

DRIVER_CAREER_SQL = f"""WITH {RESULTS_CLEANING_SQL},{LAST_SNAPSHOTS_SQL},
per_driver AS (
  SELECT r.driver_id, CAST(count(*) AS BIGINT) AS starts,
         CAST(count(*) FILTER (WHERE r.position = 1) AS BIGINT) AS wins,
         CAST(count(*) FILTER (WHERE r.position BETWEEN 1 AND 3) AS BIGINT) AS podiums,
         CAST(count(*) FILTER (WHERE r.grid = 1) AS BIGINT) AS poles,
         coalesce(CAST(sum(r.points) AS DOUBLE), 0.0) AS points,
         CAST(count(DISTINCT ra.race_year) AS BIGINT) AS seasons,
         min(ra.race_year) AS first_season, max(ra.race_year) AS last_season
  FROM current_results r JOIN last_races ra ON ra.race_id = r.race_id
  GROUP BY r.driver_id
)
SELECT p.driver_id, d.name AS driver_name, starts, wins, podiums, poles, points, seasons, first_season, last_season
FROM per_driver p LEFT JOIN last_drivers d ON d.driver_id = p.driver_id"""

WHAT_IF_POINTS_SQL = f"""WITH {RESULTS_CLEANING_SQL},{LAST_SNAPSHOTS_SQL},
scored AS (
  SELECT ra.race_year, r.driver_id,
         CASE WHEN r.position BETWEEN 1 AND 10
              THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][r.position] ELSE 0 END AS pts,
         r.position
  FROM current_results r JOIN last_races ra ON ra.race_id = r.race_id
)
SELECT race_year, driver_id, CAST(sum(pts) AS BIGINT) AS points,
       CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(pts) DESC,
                         count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
FROM scored GROUP BY race_year, driver_id"""

TEAM_RELIABILITY_SQL = f"""WITH {RESULTS_CLEANING_SQL},{LAST_SNAPSHOTS_SQL}
SELECT r.constructor_id, c.name AS team, ra.race_year, CAST(count(*) AS BIGINT) AS starts,
       CAST(count(*) FILTER (WHERE r.position IS NULL) AS BIGINT) AS not_classified,
       CAST(count(*) FILTER (WHERE r.position IS NULL) AS DOUBLE) / count(*) AS dnf_rate
FROM current_results r JOIN last_races ra ON ra.race_id = r.race_id
LEFT JOIN last_constructors c ON c.constructor_id = r.constructor_id
GROUP BY r.constructor_id, c.name, ra.race_year"""

PLACES_GAINED_SQL = f"""WITH {RESULTS_CLEANING_SQL},{LAST_SNAPSHOTS_SQL}
SELECT r.driver_id, ra.race_year, CAST(count(*) AS BIGINT) AS races,
       CAST(sum(r.grid - r.position) AS BIGINT) AS places_gained, CAST(max(r.grid - r.position) AS INTEGER) AS best_gain
FROM current_results r JOIN last_races ra ON ra.race_id = r.race_id
WHERE r.position IS NOT NULL AND r.grid >= 1
GROUP BY r.driver_id, ra.race_year"""

NATIONALITY_SUCCESS_SQL = f"""WITH {RESULTS_CLEANING_SQL},{LAST_SNAPSHOTS_SQL}
SELECT CAST(floor(ra.race_year / 10) * 10 AS INTEGER) AS decade, d.nationality,
       CAST(count(*) AS BIGINT) AS starts,
       CAST(count(*) FILTER (WHERE r.position = 1) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE r.position BETWEEN 1 AND 3) AS BIGINT) AS podiums,
       CAST(count(DISTINCT CASE WHEN r.position = 1 THEN r.driver_id END) AS BIGINT) AS winners
FROM current_results r JOIN last_races ra ON ra.race_id = r.race_id
JOIN last_drivers d ON d.driver_id = r.driver_id
GROUP BY 1, 2"""

SEASON_POINTS_ROLLUP_SQL = f"""WITH {RESULTS_CLEANING_SQL},{LAST_SNAPSHOTS_SQL}
SELECT CAST(3 - (grouping(ra.race_year) + grouping(c.name) + grouping(d.nationality)) AS INTEGER) AS level,
       ra.race_year, c.name AS team, d.nationality,
       CAST(sum(r.points) AS DOUBLE) AS points, CAST(count(*) AS BIGINT) AS results
FROM current_results r JOIN last_races ra ON ra.race_id = r.race_id
JOIN last_drivers d ON d.driver_id = r.driver_id
JOIN last_constructors c ON c.constructor_id = r.constructor_id
GROUP BY ROLLUP (ra.race_year, c.name, d.nationality)"""

CIRCUIT_KINGS_SQL = f"""WITH {RESULTS_CLEANING_SQL},{LAST_SNAPSHOTS_SQL},
wins AS (
  SELECT ra.circuit_id, r.driver_id, CAST(count(*) AS BIGINT) AS wins
  FROM current_results r JOIN last_races ra ON ra.race_id = r.race_id
  WHERE r.position = 1 GROUP BY ra.circuit_id, r.driver_id
)
SELECT w.circuit_id, ci.name AS circuit_name, w.driver_id, w.wins
FROM wins w LEFT JOIN last_circuits ci ON ci.circuit_id = w.circuit_id
QUALIFY w.wins = max(w.wins) OVER (PARTITION BY w.circuit_id)"""

NAMESAKE_DRIVERS_SQL = f"""WITH {RESULTS_CLEANING_SQL},{LAST_SNAPSHOTS_SQL}
SELECT name, CAST(count(DISTINCT driver_id) AS BIGINT) AS drivers,
       list_sort(list(DISTINCT driver_id)) AS driver_ids,
       list_sort(list(DISTINCT nationality) FILTER (WHERE nationality IS NOT NULL)) AS nationalities
FROM last_drivers WHERE name IS NOT NULL
GROUP BY name HAVING count(DISTINCT driver_id) >= 2"""

POLE_CONVERSION_SQL = f"""WITH {RESULTS_CLEANING_SQL},{LAST_SNAPSHOTS_SQL},{QUALIFYING_CLEANING_SQL},
poles AS (SELECT DISTINCT race_id, driver_id FROM current_qualifying WHERE position = 1),
wins AS (SELECT DISTINCT race_id, driver_id FROM current_results WHERE position = 1)
SELECT ra.race_year, p.driver_id, CAST(count(*) AS BIGINT) AS poles, CAST(count(w.race_id) AS BIGINT) AS converted
FROM poles p JOIN last_races ra ON ra.race_id = p.race_id
LEFT JOIN wins w ON w.race_id = p.race_id AND w.driver_id = p.driver_id
GROUP BY ra.race_year, p.driver_id"""

HAT_TRICKS_SQL = f"""WITH {RESULTS_CLEANING_SQL},{LAST_SNAPSHOTS_SQL},{QUALIFYING_CLEANING_SQL}
SELECT DISTINCT q.race_id, q.driver_id, ra.race_year, ra.race_date
FROM current_qualifying q
JOIN current_results w ON w.race_id = q.race_id AND w.driver_id = q.driver_id AND w.position = 1
JOIN current_results f ON f.race_id = q.race_id AND f.driver_id = q.driver_id AND f.rank = 1
JOIN last_races ra ON ra.race_id = q.race_id
WHERE q.position = 1"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""WITH {RESULTS_CLEANING_SQL},{LAST_SNAPSHOTS_SQL},
entries AS (
  SELECT ra.race_year, r.race_id, r.constructor_id, r.driver_id, min(r.position_order) AS po
  FROM current_results r JOIN last_races ra ON ra.race_id = r.race_id
  WHERE r.constructor_id IS NOT NULL AND r.driver_id IS NOT NULL
  GROUP BY ALL
)
SELECT a.race_year, a.constructor_id, a.driver_id, b.driver_id AS teammate_id,
       CAST(count(*) AS BIGINT) AS races_together, CAST(count(*) FILTER (WHERE a.po < b.po) AS BIGINT) AS ahead
FROM entries a JOIN entries b
  ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id <> b.driver_id
GROUP BY a.race_year, a.constructor_id, a.driver_id, b.driver_id"""
