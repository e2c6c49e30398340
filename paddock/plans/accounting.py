"""Accounts for every delivered row of every drop, so that missing deliveries and lost rows are noticed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.merge import join_with_nulls
from paddock.plans.processed import (
    CLEANERS,
    LAP_TIMES_CLEANING_SQL,
    PIT_STOPS_CLEANING_SQL,
    QUALIFYING_CLEANING_SQL,
    RESULTS_CLEANING_SQL,
    distinct_by_race,
)
from paddock.plans.state import DIMENSIONS, FACTS, DropHistory
from paddock.plans.warehouse import TABLE_KEYS

# Raw columns that a row must fill to be loaded.
REQUIRED = {"results": ("resultId", "raceId"), "qualifying": ("qualifyId", "raceId")}
COUNTS = ("delivered", "rejected", "repeats", "outvoted", "inserted", "replaced")


def count_delivered(raw: DataFrame, required: tuple[str, ...] = (), different: DataFrame | None = None) -> DataFrame:
    """Per drop: rows delivered, rows refused for a NULL key, and exact copies beyond the first.

    ``different`` holds the distinct rows of ``raw``, if they are at hand.
    """
    refused = reduce(lambda found, c: found | F.col(c).isNull(), required, F.lit(False))
    came = raw.groupBy("file_date").agg(F.count("*").alias("delivered"), F.count_if(refused).alias("rejected"))
    once = (raw.distinct() if different is None else different).groupBy("file_date").agg(F.count_if(~refused).alias("once"))
    return join_with_nulls(came, once, ["file_date"]).select(
        "file_date", "delivered", "rejected", (F.col("delivered") - F.col("rejected") - F.col("once")).alias("repeats")
    )


def count_stored(written: DataFrame, keys: tuple[str, ...], snapshots: bool) -> DataFrame:
    """Per drop: rows stored under a new key, and under a key that the table held before.

    A table of ``snapshots`` holds the drop before alone, any other table all earlier drops.
    """
    last = F.lag("file_date").over(Window.partitionBy(*keys).orderBy("file_date"))
    rows = written.select("file_date", last.alias("held"))
    held = F.col("held").isNotNull()
    if snapshots:
        drops = written.select("file_date").distinct()
        # One row for each drop.
        before = drops.select("file_date", F.lag("file_date").over(Window.orderBy("file_date")).alias("before"))
        rows = rows.join(before, "file_date")
        held = F.col("held").eqNullSafe(F.col("before")) & held
    return rows.groupBy("file_date").agg(F.count_if(~held).alias("inserted"), F.count_if(held).alias("replaced"))


def delivery_accounting(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What became of every delivered row, per drop and dataset; zeros where a drop brought nothing.

    ``outvoted`` rows gave way to a different row of their drop with the same key.
    """
    h = DropHistory(spark, raw_dir)
    parts = []
    for dataset in DIMENSIONS + FACTS:
        raw = h.raw(dataset)
        if dataset in DIMENSIONS or dataset == "results":
            different, cleaned = None, h.cleaned(dataset)
        else:
            # Copies change nothing for the cleaning either, so one shuffle by race serves all counts.
            different = distinct_by_race(raw, "raceId")
            cleaned = CLEANERS[dataset](different)
        came = count_delivered(raw, REQUIRED.get(dataset, ()), different)
        stored = count_stored(cleaned, TABLE_KEYS[dataset], dataset in DIMENSIONS)
        parts.append(came.join(stored, "file_date", "left").withColumn("dataset", F.lit(dataset)))
    counted = reduce(DataFrame.unionByName, parts).fillna(0)
    names = F.explode(F.array(*map(F.lit, DIMENSIONS + FACTS))).alias("dataset")
    # A drop that brought nothing of a dataset still has its row there.
    dates = reduce(DataFrame.union, (h.raw(d).select("file_date").distinct() for d in DIMENSIONS + FACTS)).distinct()
    filled = dates.select("file_date", names).join(counted, ["file_date", "dataset"], "left").fillna(0)
    outvoted = F.col("delivered") - F.col("rejected") - F.col("repeats") - F.col("inserted") - F.col("replaced")
    return filled.withColumn("outvoted", outvoted).select("file_date", "dataset", *COUNTS)


# --- stated in SQL (DuckDB dialect), for checking -----------------------------------

_SNAPSHOT_SQL = """
SELECT r.file_date, '{name}' AS dataset, count(*) AS delivered, 0 AS rejected, 0 AS different,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM raw_{name} e WHERE e.{key} = r.{key}
         AND e.file_date = (SELECT max(file_date) FROM raw_{name} p WHERE p.file_date < r.file_date))) AS inserted,
       count(*) AS stored
FROM raw_{name} r GROUP BY r.file_date"""

_UPSERT_SQL = """
SELECT d.file_date, '{name}' AS dataset,
       (SELECT count(*) FROM raw_{name} r WHERE r.file_date = d.file_date) AS delivered,
       (SELECT count(*) FROM raw_{name} r WHERE r.file_date = d.file_date AND NOT ({loaded})) AS rejected,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_{name} WHERE {loaded}) r WHERE r.file_date = d.file_date) AS different,
       (SELECT count(*) FROM (SELECT min(file_date) AS first FROM cleaned_{name} GROUP BY {keys}) k WHERE k.first = d.file_date) AS inserted,
       (SELECT count(*) FROM cleaned_{name} c WHERE c.file_date = d.file_date) AS stored
FROM (SELECT DISTINCT file_date FROM raw_{name}) d"""

DELIVERY_ACCOUNTING_SQL = f"""WITH {RESULTS_CLEANING_SQL}, {QUALIFYING_CLEANING_SQL}, {PIT_STOPS_CLEANING_SQL}, {LAP_TIMES_CLEANING_SQL},
counted AS (
{_SNAPSHOT_SQL.format(name="circuits", key="circuitId")} UNION ALL
{_SNAPSHOT_SQL.format(name="races", key="raceId")} UNION ALL
{_SNAPSHOT_SQL.format(name="constructors", key="constructorId")} UNION ALL
{_SNAPSHOT_SQL.format(name="drivers", key="driverId")} UNION ALL
{_UPSERT_SQL.format(name="results", keys="result_id, race_id", loaded="resultId IS NOT NULL AND raceId IS NOT NULL")} UNION ALL
{_UPSERT_SQL.format(name="qualifying", keys="qualify_id, race_id", loaded="qualifyId IS NOT NULL AND raceId IS NOT NULL")} UNION ALL
{_UPSERT_SQL.format(name="pit_stops", keys="race_id, driver_id, stop", loaded="true")} UNION ALL
{_UPSERT_SQL.format(name="lap_times", keys="race_id, driver_id, lap", loaded="true")}
),
named AS (SELECT DISTINCT a.file_date, b.dataset FROM counted a, counted b)
SELECT file_date, dataset, coalesce(delivered, 0) AS delivered, coalesce(rejected, 0) AS rejected,
       CASE WHEN different > 0 THEN delivered - rejected - different ELSE 0 END AS repeats,
       CASE WHEN different > 0 THEN different - stored ELSE 0 END AS outvoted,
       coalesce(inserted, 0) AS inserted, coalesce(stored - inserted, 0) AS replaced
FROM named LEFT JOIN counted USING (file_date, dataset)"""
