"""Approximate and one-pass summaries over the largest tables.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna) keep a fixed-size sketch per group that merges across
partitions, so these summaries cost one scan with map-side combining and
no per-group sort, however many lap rows a season holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.merge import join_with_nulls
from paddock.plans.state import DropHistory
from paddock.sources.raw import read_raw

DISTINCT_RSD = 0.01          # relative standard deviation of the distinct-count sketch
QUANTILE_ACCURACY = 10_000   # rank error at most n / accuracy


def approx_distinct_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct drivers per season in results and in lap timing."""
    h = DropHistory(spark, raw_dir)
    races = h.raw_races_current().select("race_id", "race_year")
    res = h.results.join(races, "race_id", "inner").groupBy("race_year").agg(
        F.approx_count_distinct("driver_id", DISTINCT_RSD).alias("result_drivers")
    )
    timed = h.current("lap_times").join(races, "race_id", "inner").groupBy("race_year").agg(
        F.approx_count_distinct("driver_id", DISTINCT_RSD).alias("timed_drivers")
    )
    return join_with_nulls(res, timed, ["race_year"], "left").select(
        "race_year", "result_drivers", F.coalesce("timed_drivers", F.lit(0).cast("bigint")).alias("timed_drivers")
    )


def approx_lap_time_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit and season."""
    h = DropHistory(spark, raw_dir)
    races = h.raw_races_current().select("race_id", "circuit_id", "race_year")
    laps = h.by_race("lap_times", "milliseconds").where(F.col("milliseconds").isNotNull()).join(races, "race_id", "inner")
    q = laps.groupBy("circuit_id", "race_year").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", [0.5, 0.9], QUANTILE_ACCURACY).alias("__q"),
    )
    return q.select("circuit_id", "race_year", "laps",
                    F.col("__q")[0].alias("p50_ms"), F.col("__q")[1].alias("p90_ms"))


def heavy_hitter_drivers(spark: SparkSession, raw_dir: str, share: float = 0.01) -> DataFrame:
    """Drivers holding at least ``share`` of all raw lap rows.

    One scan: per-driver counts are combined map-side, so the shuffle holds
    one partial count per driver and partition whatever the skew.  The total
    is summed from those per-driver counts (kept for the two uses) and
    reaches the driver as one number.
    """
    raw = read_raw(spark, raw_dir, "lap_times")
    counts = (
        raw.groupBy(F.col("driverId").alias("driver_id")).agg(F.count(F.lit(1)).alias("lap_rows")).persist()
    )
    total = counts.agg(F.sum("lap_rows")).first()[0] or 0
    if total == 0:
        return counts.where(F.lit(False)).withColumn("share", F.lit(0.0))
    shared = counts.withColumn("share", F.col("lap_rows") / F.lit(float(total)))
    return shared.where(F.col("share") >= share).select("driver_id", "lap_rows", "share")


# The exact figures the one-pass count gives, stated in SQL (DuckDB dialect), for checking.
HEAVY_HITTERS_SQL = """
WITH counts AS (SELECT driverId AS driver_id, CAST(count(*) AS BIGINT) AS lap_rows FROM raw_lap_times GROUP BY driverId)
SELECT driver_id, lap_rows, lap_rows / (SELECT sum(lap_rows) FROM counts) AS share
FROM counts WHERE lap_rows / (SELECT sum(lap_rows) FROM counts) >= 0.01"""
