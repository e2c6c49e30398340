"""Dominance reports over the scored top-ten table.

Figures per driver or team name: ``total_races`` counts top-ten finishes
(rows of the scored table), ``total_points`` sums their scores and
``avg_points`` is the mean score.  Grouping happens first, so the global
rank windows only ever see one row per name, and a top-k filter on ``rank``
is planned as a group limit that trims each partition before the
single-partition rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.presentation import SCORED_BY_DROP_SQL, scored_after
from paddock.plans.processed import RESULTS_CLEANING_SQL
from paddock.plans.state import DropHistory


def _figures(scored: DataFrame, keys: list[str]) -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )


def dominance(scored: DataFrame, entity: str, first: int, last: int, min_races: int) -> DataFrame:
    """Figures per ``entity`` over seasons ``first..last``, best mean first."""
    era = scored.where(F.col("race_year").between(first, last))
    return (
        _figures(era, [entity])
        .where(F.col("total_races") >= min_races)
        .orderBy(F.col("avg_points").desc(), F.col(entity).asc_nulls_last())
    )


def alltime_rank(scored: DataFrame, entity: str, rank_col: str, min_races: int) -> DataFrame:
    """Figures over all seasons for names with enough finishes, ranked by mean."""
    kept = _figures(scored, [entity]).where(F.col("total_races") >= min_races)
    w = Window.orderBy(F.col("avg_points").desc())
    return kept.withColumn(rank_col, F.rank().over(w))


def top_trend(scored: DataFrame, entity: str, k: int, min_races: int) -> DataFrame:
    """Season-by-season figures for the names ranked k or better (ties kept)."""
    top = alltime_rank(scored, entity, "__rank", min_races).where(F.col("__rank") <= k).select(entity)
    chosen = scored.join(top, entity, "left_semi")
    return _figures(chosen, ["race_year", entity]).orderBy(
        F.col("race_year").asc(), F.col("avg_points").desc(), F.col(entity).asc_nulls_last()
    )


def _scored(spark: SparkSession, raw_dir: str) -> DataFrame:
    return scored_after(DropHistory(spark, raw_dir))


def dominant_drivers(spark: SparkSession, raw_dir: str, first: int = 2001, last: int = 2010,
                     min_races: int = 50) -> DataFrame:
    """Dominant drivers of an era."""
    return dominance(_scored(spark, raw_dir), "driver_name", first, last, min_races).select(
        "driver_name", "total_races", "total_points", "avg_points"
    )


def dominant_teams(spark: SparkSession, raw_dir: str, first: int = 2011, last: int = 2020,
                   min_races: int = 100) -> DataFrame:
    """Dominant teams of an era."""
    return dominance(_scored(spark, raw_dir), "team_name", first, last, min_races).select(
        "team_name", "total_races", "total_points", "avg_points"
    )


def driver_alltime_rank(spark: SparkSession, raw_dir: str, min_races: int = 50) -> DataFrame:
    """All-time driver ranking by mean score."""
    return (
        alltime_rank(_scored(spark, raw_dir), "driver_name", "driver_rank", min_races)
        .select("driver_name", "total_races", "total_points", "avg_points", "driver_rank")
        .orderBy(F.col("avg_points").desc(), F.col("driver_name").asc_nulls_last())
    )


def team_alltime_rank(spark: SparkSession, raw_dir: str, min_races: int = 100) -> DataFrame:
    """All-time team ranking by mean score."""
    return (
        alltime_rank(_scored(spark, raw_dir), "team_name", "team_rank", min_races)
        .select("team_name", "total_races", "total_points", "avg_points", "team_rank")
        .orderBy(F.col("avg_points").desc(), F.col("team_name").asc_nulls_last())
    )


def top_driver_trend(spark: SparkSession, raw_dir: str, k: int = 10, min_races: int = 50) -> DataFrame:
    """Season figures of the all-time top k drivers."""
    return top_trend(_scored(spark, raw_dir), "driver_name", k, min_races).select(
        "race_year", "driver_name", "total_races", "total_points", "avg_points"
    )


def top_team_trend(spark: SparkSession, raw_dir: str, k: int = 5, min_races: int = 100) -> DataFrame:
    """Season figures of the all-time top k teams."""
    return top_trend(_scored(spark, raw_dir), "team_name", k, min_races).select(
        "race_year", "team_name", "total_races", "total_points", "avg_points"
    )


# --- the same reports stated in SQL (DuckDB dialect), for checking ----------------

_SCORED_CTE = f"WITH {RESULTS_CLEANING_SQL},{SCORED_BY_DROP_SQL}"
_FIGURES = ("CAST(count(*) AS BIGINT) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points, "
            "avg(calculated_points) AS avg_points")

DOMINANT_DRIVERS_SQL = f"""{_SCORED_CTE}
SELECT driver_name, {_FIGURES} FROM scored WHERE race_year BETWEEN 2001 AND 2010
GROUP BY driver_name HAVING count(*) >= 50 ORDER BY avg_points DESC"""

DOMINANT_TEAMS_SQL = f"""{_SCORED_CTE}
SELECT team_name, {_FIGURES} FROM scored WHERE race_year BETWEEN 2011 AND 2020
GROUP BY team_name HAVING count(*) >= 100 ORDER BY avg_points DESC"""

DRIVER_ALLTIME_RANK_SQL = f"""{_SCORED_CTE}
SELECT driver_name, {_FIGURES}, CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS driver_rank
FROM scored GROUP BY driver_name HAVING count(*) >= 50 ORDER BY avg_points DESC"""

TEAM_ALLTIME_RANK_SQL = f"""{_SCORED_CTE}
SELECT team_name, {_FIGURES}, CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS team_rank
FROM scored GROUP BY team_name HAVING count(*) >= 100 ORDER BY avg_points DESC"""

TOP_DRIVER_TREND_SQL = f"""{_SCORED_CTE},
ranked AS (
  SELECT driver_name, rank() OVER (ORDER BY avg(calculated_points) DESC) AS r
  FROM scored GROUP BY driver_name HAVING count(*) >= 50
)
SELECT race_year, driver_name, {_FIGURES} FROM scored
WHERE driver_name IN (SELECT driver_name FROM ranked WHERE r <= 10)
GROUP BY race_year, driver_name ORDER BY race_year, avg_points DESC"""

TOP_TEAM_TREND_SQL = f"""{_SCORED_CTE},
ranked AS (
  SELECT team_name, rank() OVER (ORDER BY avg(calculated_points) DESC) AS r
  FROM scored GROUP BY team_name HAVING count(*) >= 100
)
SELECT race_year, team_name, {_FIGURES} FROM scored
WHERE team_name IN (SELECT team_name FROM ranked WHERE r <= 5)
GROUP BY race_year, team_name ORDER BY race_year, avg_points DESC"""
