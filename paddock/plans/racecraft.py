"""What happens between cars on the track: traffic, battles, comebacks and changes of pace.

Everything here looks at one race at a time.  A race is bounded (entrants times
laps), so each plan brings the laps of a race together once and then works on
them with windows.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from statistics import median

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.laps import gap_to_leader_by_lap, race_clock
from paddock.plans.processed import LAP_TIMES_CLEANING_SQL, PIT_STOPS_CLEANING_SQL
from paddock.plans.state import DropHistory

CLOSE_MS = 1000
BATTLE_LAPS = 3
COMEBACK_PLACES = 5
STRETCH_LAPS = 5
STRETCH_COST_MS = 10_000


def last_other(race: str, driver: str, point: str, order: list[Column]) -> Column:
    """The last ``point`` before each row, in the given order of its race, that belongs to another driver.

    An as-of join without the join: the rows that ask and the points to be found
    stand in one table, and ``point``, a struct with a driver_id, is null in the
    rows that ask.
    """
    rows = Window.partitionBy(race).orderBy(*order)
    before = F.last(point, ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, -1))
    of_other = before["driver_id"] != F.col(driver)
    # The newest point may be the driver's own.  Then the one at which the driver's latest series of points began counts.
    turn = F.when(F.col(point).isNotNull() & of_other, before)
    return F.when(of_other, before).otherwise(F.last(turn, ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, 0)))


def traffic_after_stops(stops: DataFrame, clock: DataFrame) -> DataFrame:
    """For each pit stop, the cars just ahead and just behind when the driver next completes a lap."""
    timed = clock.select("race_id", "driver_id", F.lit(None).cast("int").alias("stop"), "lap", "cum_ms")
    asked = stops.select("race_id", "driver_id", "stop", "lap", F.lit(None).cast("bigint").alias("cum_ms"))
    return traffic(timed.withColumn("asks", F.lit(False)).union(asked.withColumn("asks", F.lit(True))))


def traffic(rows: DataFrame) -> DataFrame:
    """The same from one table of laps (``cum_ms``: race time at their end) and stops (``asks``)."""
    next_lap = Window.partitionBy("race_id", "driver_id").orderBy("lap").rangeBetween(1, 1)
    asks = F.col("asks")
    rows = rows.select(
        "race_id", "driver_id", "stop", "asks",
        F.when(asks, F.max("cum_ms").over(next_lap)).otherwise(F.col("cum_ms")).alias("at"),
        F.when(~asks, F.struct("driver_id", "lap", "cum_ms")).alias("point"), "lap",
    )
    # A lap completed at the very moment of the exit is ahead.  Of equal times the lowest driver, then lap, stands nearest.
    nearest = [F.desc("driver_id"), F.desc("lap")]
    found = rows.select(
        "race_id", "driver_id", "stop", "at", "asks",
        last_other("race_id", "driver_id", "point", [F.col("at"), asks, *nearest]).alias("ahead"),
        last_other("race_id", "driver_id", "point", [F.desc("at"), asks.desc(), *nearest]).alias("behind"),
    ).where("asks")

    def known(value: Column, name: str) -> Column:
        return F.when(F.col("at").isNotNull(), value).alias(name)

    return found.select(
        "race_id", "driver_id", "stop", F.col("at").alias("exit_ms"),
        known(F.col("ahead.driver_id"), "ahead_id"), known(F.col("ahead.lap"), "ahead_lap"),
        (F.col("at") - F.col("ahead.cum_ms")).alias("ahead_gap_ms"),
        known(F.col("behind.driver_id"), "behind_id"), known(F.col("behind.lap"), "behind_lap"),
        (F.col("behind.cum_ms") - F.col("at")).alias("behind_gap_ms"),
    )


def pit_exit_traffic(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Who was just ahead and just behind on the road after each pit stop, lapped cars included.

    A stop without a timed next lap has no exit time and no neighbours.
    """
    timed = race_clock(DropHistory(spark, raw_dir).laps_and_stops(), "stopped").select(
        "race_id", "driver_id", "stop", "lap", F.when(~F.col("stopped"), F.col("cum_ms")).alias("cum_ms"), F.col("stopped").alias("asks")
    )
    return traffic(timed.where("asks OR cum_ms IS NOT NULL"))


def battles(clock: DataFrame, close_ms: int = CLOSE_MS, least_laps: int = BATTLE_LAPS) -> DataFrame:
    """Longest runs of consecutive laps on which two drivers complete the lap within ``close_ms`` of each other."""
    just_before = Window.partitionBy("race_id", "lap").orderBy("cum_ms").rangeBetween(-close_ms, 0)
    near = clock.withColumn("near", F.collect_list(F.struct("cum_ms", "driver_id")).over(just_before))
    # Drivers with equal times see each other; one of the two rows is enough.
    met = near.withColumn("near", F.explode("near")).where(F.col("near") < F.struct("cum_ms", "driver_id"))
    pairs = met.select(
        "race_id", "lap",
        F.least("driver_id", "near.driver_id").alias("driver_id"),
        F.greatest("driver_id", "near.driver_id").alias("rival_id"),
        F.col("near.driver_id").alias("ahead"),
        (F.col("cum_ms") - F.col("near.cum_ms")).alias("gap_ms"),
    )
    pair = ["race_id", "driver_id", "rival_id"]
    run = F.col("lap") - F.row_number().over(Window.partitionBy(*pair).orderBy("lap"))
    return (
        pairs.withColumn("run", run).groupBy(*pair, "run").agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.min("gap_ms").alias("closest_ms"),
            F.min_by("ahead", "lap").alias("ahead_first"),
            F.max_by("ahead", "lap").alias("ahead_last"),
        ).where(F.col("last_lap") - F.col("first_lap") + 1 >= least_laps).drop("run")
    )


def close_battles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fights of every race: pairs of drivers within one second of each other for three laps or more."""
    return battles(gap_to_leader_by_lap(spark, raw_dir))


def comebacks(laps: DataFrame, least_places: int = COMEBACK_PLACES) -> DataFrame:
    """Each driver's greatest loss of places in a race that was won back in full."""
    drive = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    before = F.min("position").over(drive.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min("position").over(drive.rowsBetween(1, Window.unboundedFollowing))
    seen = laps.where("position IS NOT NULL").select("race_id", "driver_id", "lap", "position", before.alias("before"), after.alias("after"))
    # Only a drive with such a lap is worth comparing lap by lap.
    low = F.greatest("before", "after") <= F.col("position") - least_places
    drives = seen.groupBy("race_id", "driver_id").agg(
        F.bool_or(low).alias("any"), F.sort_array(F.collect_list(F.struct("lap", "position", "after"))).alias("laps")
    ).where("any")

    def losses(worst: Column) -> Column:
        starts = F.filter("laps", lambda lap: (lap["lap"] < worst["lap"]) & (lap["position"] <= worst["position"] - least_places)
                          & (lap["position"] >= worst["after"]))
        # Ordered so that the least one has the most places, then the lowest laps.
        return F.transform(starts, lambda start: F.struct(
            (start["position"] - worst["position"]).alias("change"), start["lap"].alias("from_lap"),
            worst["lap"].alias("worst_lap"), start["position"].alias("position")))

    best = drives.withColumn("best", F.array_min(F.flatten(F.transform("laps", losses)))).where("best IS NOT NULL")
    back = F.filter("laps", lambda lap: (lap["lap"] > F.col("best.worst_lap")) & (lap["position"] <= F.col("best.position")))
    return best.select(
        "race_id", "driver_id", (-F.col("best.change")).alias("places"), "best.from_lap", "best.worst_lap",
        F.get(back, F.lit(0))["lap"].alias("back_lap"),
    )


def comeback_races(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Drives that lost at least five places during a race and won them all back."""
    return comebacks(DropHistory(spark, raw_dir).current("lap_times"))


def stretch_costs(times: list[int]) -> list[int]:
    """For the first 1, 2, 3, ... times, the sum of their distances from their median."""
    ordered: list[int] = []
    costs, cost = [], 0
    for time in times:
        # A new time adds its distance from the middle; the middle itself can move without a cost.
        size = len(ordered)
        if size:
            low, high = ordered[(size - 1) // 2], ordered[size // 2]
            cost += max(low - time, time - high, 0)
        insort(ordered, time)
        costs.append(cost)
    return costs


def cheapest_division(times: list[int], least: int = STRETCH_LAPS, stretch_cost: int = STRETCH_COST_MS) -> list[int]:
    """Where the stretches of the cheapest division start, the first one at 0.

    Works from the end: ``best[i]`` is the cost of the rest from place i on, its
    number of stretches, and where the next stretch starts.  Of equal costs the
    fewest stretches count, then the earliest start.
    """
    size = len(times)
    best: dict[int, tuple[int, int, int]] = {size: (-stretch_cost, 0, size)}
    for start in [*range(size - least, least - 1, -1), 0]:
        costs = stretch_costs(times[start:])
        ends = [end for end in range(start + least, size - least + 1) if end in best] + [size]
        best[start] = min(
            (costs[end - start - 1] + stretch_cost + best[end][0], best[end][1] + 1, end) for end in ends
        )
    starts = [0]
    while best[starts[-1]][2] < size:
        starts.append(best[starts[-1]][2])
    return starts


def changes_of_pace(laps: DataFrame) -> DataFrame:
    """Laps at which a driver's lap times settled on another level.

    Each driver's laps are cut into stretches of at least five, so that the times
    lie close to the median of their stretch; every further stretch has to save
    ten seconds in all.
    """
    drives = laps.where("milliseconds IS NOT NULL").groupBy("race_id", "driver_id").agg(
        F.sort_array(F.collect_list(F.struct("lap", "milliseconds"))).alias("laps")
    ).where(F.size("laps") >= 2 * STRETCH_LAPS)

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for drives in batches:
            rows = []
            for race, driver, numbers, times in drives.itertuples(index=False):
                times = times.tolist()
                starts = cheapest_division(times)
                medians = [float(median(times[a:b])) for a, b in zip(starts, [*starts[1:], len(times)])]
                rows += [(race, driver, numbers[s], *pair) for s, pair in zip(starts[1:], zip(medians, medians[1:]))]
            yield pd.DataFrame(rows, columns=["race_id", "driver_id", "lap", "before_ms", "after_ms"])

    return drives.select("race_id", "driver_id", "laps.lap", "laps.milliseconds").mapInPandas(
        divide, "race_id bigint, driver_id bigint, lap int, before_ms double, after_ms double"
    )


def pace_change_points(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Laps at which a driver's pace changed for good, rather than for a lap or two."""
    return changes_of_pace(DropHistory(spark, raw_dir).current("lap_times"))


# --- stated in SQL (DuckDB dialect), for checking -----------------------------------

CLOCK_SQL = f"""{LAP_TIMES_CLEANING_SQL},
running AS (
  SELECT race_id, driver_id, lap,
         sum(milliseconds) OVER w AS cum_ms, row_number() OVER w AS n, count(milliseconds) OVER w AS timed
  FROM current_lap_times
  WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
clock AS (SELECT race_id, driver_id, lap, CAST(cum_ms AS BIGINT) AS cum_ms FROM running WHERE lap = n AND timed = lap)"""

PIT_EXIT_TRAFFIC_SQL = f"""WITH {CLOCK_SQL},{PIT_STOPS_CLEANING_SQL},
exits AS (
  SELECT s.race_id, s.driver_id, s.stop, c.cum_ms AS exit_ms
  FROM current_pit_stops s LEFT JOIN clock c ON c.race_id = s.race_id AND c.driver_id = s.driver_id AND c.lap = s.lap + 1
),
others AS (
  SELECT e.*, c.driver_id AS other_id, c.lap, c.cum_ms, c.cum_ms <= e.exit_ms AS is_ahead
  FROM exits e JOIN clock c ON c.race_id = e.race_id AND c.driver_id <> e.driver_id
),
nearest AS (
  SELECT * FROM others
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, stop, is_ahead
                             ORDER BY abs(cum_ms - exit_ms), other_id, lap) = 1
)
SELECT e.race_id, e.driver_id, e.stop, e.exit_ms, a.other_id AS ahead_id, a.lap AS ahead_lap,
       e.exit_ms - a.cum_ms AS ahead_gap_ms, b.other_id AS behind_id, b.lap AS behind_lap,
       b.cum_ms - e.exit_ms AS behind_gap_ms
FROM exits e
LEFT JOIN nearest a ON a.race_id = e.race_id AND a.driver_id = e.driver_id AND a.stop = e.stop AND a.is_ahead
LEFT JOIN nearest b ON b.race_id = e.race_id AND b.driver_id = e.driver_id AND b.stop = e.stop AND NOT b.is_ahead"""

CLOSE_BATTLES_SQL = f"""WITH {CLOCK_SQL},
pairs AS (
  SELECT a.race_id, a.lap, a.driver_id, b.driver_id AS rival_id, abs(a.cum_ms - b.cum_ms) AS gap_ms,
         CASE WHEN a.cum_ms <= b.cum_ms THEN a.driver_id ELSE b.driver_id END AS ahead
  FROM clock a JOIN clock b ON b.race_id = a.race_id AND b.lap = a.lap AND a.driver_id < b.driver_id
  WHERE abs(a.cum_ms - b.cum_ms) <= 1000
),
runs AS (
  SELECT *, lap - row_number() OVER (PARTITION BY race_id, driver_id, rival_id ORDER BY lap) AS run FROM pairs
)
SELECT race_id, driver_id, rival_id, min(lap) AS first_lap, max(lap) AS last_lap, min(gap_ms) AS closest_ms,
       arg_min(ahead, lap) AS ahead_first, arg_max(ahead, lap) AS ahead_last
FROM runs GROUP BY race_id, driver_id, rival_id, run HAVING count(*) >= 3"""

COMEBACK_RACES_SQL = f"""WITH {LAP_TIMES_CLEANING_SQL},
placed AS (SELECT race_id, driver_id, lap, position FROM current_lap_times WHERE position IS NOT NULL)
SELECT a.race_id, a.driver_id, w.position - a.position AS places, a.lap AS from_lap, w.lap AS worst_lap, b.lap AS back_lap
FROM placed a
JOIN placed w ON w.race_id = a.race_id AND w.driver_id = a.driver_id AND w.lap > a.lap AND w.position >= a.position + 5
JOIN placed b ON b.race_id = a.race_id AND b.driver_id = a.driver_id AND b.lap > w.lap AND b.position <= a.position
QUALIFY row_number() OVER (PARTITION BY a.race_id, a.driver_id
                           ORDER BY w.position - a.position DESC, a.lap, w.lap, b.lap) = 1"""
