"""Streaming loads: results upserts, live standings and the live lap leader.

A drop lands as any number of files in a folder of its own, followed by a small
notice that it is complete (:func:`land_drop`).  The results streams follow the
notices, so each batch is one whole drop, whenever its files arrived.  The
lap-leader stream follows the files themselves.  Progress is kept in a
checkpoint, so a stopped query resumes after the last committed batch.  Sinks are
keyed upserts written from ``foreachBatch``.  A replayed batch is harmless: a
stored row is only replaced by a row from the same or a later drop, so
applying a batch twice, or two batches out of order, ends in the same
table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paddock.functions.columns import race_bucket
from paddock.operators.dedupe import latest_per_key
from paddock.operators.merge import join_with_nulls
from paddock.plans.processed import (
    DEFAULT_BUCKET_WIDTH,
    clean_results,
    dedupe_results,
    rename_results,
)
from paddock.sources.raw import DELIVERIES
from paddock.sources.tables import (
    clear_partitions,
    overwrite_partitions,
    read_table,
    table_exists,
    touched_partitions,
)

RESULT_KEYS = ["result_id", "race_id"]


def raw_schema(dataset: str) -> str:
    return f"file_date STRING, {DELIVERIES[dataset].schema}"


def land_drop(rows: DataFrame, landing: str, file_date: str) -> None:
    """Write a drop's rows to the landing folder, then the notice that the drop is complete."""
    rows.write.parquet(f"{landing}/drops/{file_date}")
    notice = rows.sparkSession.createDataFrame([(file_date,)], "value STRING")
    notice.coalesce(1).write.mode("append").text(f"{landing}/complete")


def start_drop_stream(spark: SparkSession, landing: str, dataset: str, checkpoint: str,
                      apply: Callable[[DataFrame], None]):
    """Call ``apply`` with the rows of each complete drop, one drop a batch; returns the running query."""
    def take(notices: DataFrame, batch_id: int) -> None:
        session = notices.sparkSession
        for file_date in sorted({r.value for r in notices.collect()}):
            apply(session.read.schema(raw_schema(dataset)).parquet(f"{landing}/drops/{file_date}"))

    # One file is one notice, and so one drop.
    notices = spark.readStream.option("maxFilesPerTrigger", 1).text(f"{landing}/complete")
    return (
        notices.writeStream.foreachBatch(take)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def merge_latest(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Keep, per key, the row of the latest drop; on a tie the source row wins."""
    both = target.withColumn("__src", F.lit(0)).unionByName(source.withColumn("__src", F.lit(1)))
    w = Window.partitionBy(*keys).orderBy(F.col("file_date").desc(), F.col("__src").desc())
    return both.withColumn("__n", F.row_number().over(w)).where(F.col("__n") == 1).drop("__n", "__src")


def _upsert_latest(spark: SparkSession, batch: DataFrame, path: str, keys: list[str]) -> None:
    batch = batch.persist()
    try:
        if table_exists(spark, path):
            current = touched_partitions(read_table(spark, path, batch.schema), batch, "race_bucket")
            merged = merge_latest(current, batch, keys)
        else:
            merged = batch
        overwrite_partitions(merged, path, "race_bucket")
    finally:
        batch.unpersist()


def results_upsert_batch(spark: SparkSession, raw_batch: DataFrame, target: str, quarantine: str,
                         data_source: str, width: int = DEFAULT_BUCKET_WIDTH) -> None:
    """Clean one micro-batch of raw results and upsert it; rows with a NULL key
    go to the quarantine table (replaced per drop, so a replay is harmless)."""
    null_keys = raw_batch.where(F.col("resultId").isNull() | F.col("raceId").isNull())
    overwrite_partitions(null_keys, quarantine, "file_date")
    cleaned = clean_results(raw_batch, data_source, None, width)
    _upsert_latest(spark, latest_per_key(cleaned, RESULT_KEYS), target, RESULT_KEYS)


def start_results_upsert(spark: SparkSession, landing: str, target: str, quarantine: str,
                         checkpoint: str, data_source: str = "ergast", width: int = DEFAULT_BUCKET_WIDTH):
    """Start the results stream; returns the running query."""
    def apply(drop: DataFrame) -> None:
        results_upsert_batch(drop.sparkSession, drop, target, quarantine, data_source, width)

    return start_drop_stream(spark, landing, "results", checkpoint, apply)


def standings_batch(spark: SparkSession, raw_batch: DataFrame, state: str, standings: str,
                    races: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> None:
    """Fold one batch into the live standings.

    The batch's cleaned rows replace older rows of the same key in the state
    table; every season touched by a replaced (old) or new row is then
    recomputed from the state, which retracts superseded values exactly and
    makes a replayed batch a no-op.
    """
    cleaned = dedupe_results(rename_results(raw_batch)).select(
        "file_date", "result_id", "race_id", "driver_id", "position", "points"
    ).withColumn("race_bucket", race_bucket(F.col("race_id"), width))
    cleaned = latest_per_key(cleaned, RESULT_KEYS).persist()
    seasons = races.select("race_id", "race_year")
    old_rows = (
        read_table(spark, state, cleaned.schema).join(cleaned.select(*RESULT_KEYS), RESULT_KEYS, "left_semi")
        if table_exists(spark, state) else cleaned.limit(0)
    )
    touched = (
        old_rows.unionByName(cleaned).join(seasons, "race_id", "inner").select("race_year").distinct()
        .checkpoint(eager=True)
    )
    _upsert_latest(spark, cleaned, state, RESULT_KEYS)
    cleaned.unpersist()
    current = join_with_nulls(
        read_table(spark, state).join(seasons, "race_id", "inner"), touched, ["race_year"], "left_semi"
    )
    table = current.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    ).checkpoint(eager=True)
    overwrite_partitions(table, standings, "race_year")
    emptied = [
        r[0] for r in join_with_nulls(touched, table.select("race_year").distinct(), ["race_year"], "left_anti").collect()
    ]
    if emptied and table_exists(spark, standings):
        clear_partitions(spark, standings, "race_year", emptied, table.schema)


def start_live_standings(spark: SparkSession, landing: str, state: str, standings: str,
                         races: DataFrame, checkpoint: str, width: int = DEFAULT_BUCKET_WIDTH):
    """Start the live standings stream; returns the running query."""
    def apply(drop: DataFrame) -> None:
        standings_batch(drop.sparkSession, drop, state, standings, races, width)

    return start_drop_stream(spark, landing, "results", checkpoint, apply)


# --- live lap leader: per-race state ------------------------------------------

LEADER_SCHEMA = "race_id BIGINT, last_lap INT, leader_id BIGINT, laps_seen BIGINT"
LEADER_STATE = "laps ARRAY<INT>, p1_laps ARRAY<INT>, p1_drivers ARRAY<BIGINT>"


def leader_updater():
    """The per-race state function of the lap-leader stream.

    Built inside a factory so it is shipped to Python workers by value and
    needs nothing importable there.
    """
    import pandas as pd

    def _leader_update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Apply a race's new lap rows, in drop order, to its state.

        The state of a race is the set of laps seen and the (lap, driver) pairs
        currently at position 1: bounded by the race, not by the stream.
        """
        race_id = key[0]
        if state.exists:
            laps, p1_laps, p1_drivers = state.get
            seen = set(int(x) for x in laps)
            p1 = set(zip((int(x) for x in p1_laps), (int(x) for x in p1_drivers)))
        else:
            seen, p1 = set(), set()
        rows = pd.concat(list(batches), ignore_index=True)
        rows = rows.sort_values(
            ["file_date", "driverId", "lap", "milliseconds", "position"], na_position="last", kind="mergesort"
        )
        # Within a drop, the row with the smallest time (then position) stands for its key.
        rows = rows.drop_duplicates(["file_date", "driverId", "lap"], keep="first")
        for r in rows.itertuples(index=False):
            lap, driver = int(r.lap), int(r.driverId)
            seen.add(lap)
            if pd.notna(r.position) and int(r.position) == 1:
                p1.add((lap, driver))
            else:
                p1.discard((lap, driver))
        ordered = sorted(p1)
        state.update((sorted(seen), [lap for lap, _ in ordered], [d for _, d in ordered]))
        if p1:
            last = max(lap for lap, _ in p1)
            leader = min(d for lap, d in p1 if lap == last)
            yield pd.DataFrame({"race_id": [race_id], "last_lap": [last], "leader_id": [leader],
                                "laps_seen": [len(seen)]})
        else:
            yield pd.DataFrame({"race_id": [race_id], "last_lap": [None], "leader_id": [None],
                                "laps_seen": [len(seen)]})

    return _leader_update


def start_lap_leader(spark: SparkSession, landing: str, target: str, checkpoint: str,
                     width: int = DEFAULT_BUCKET_WIDTH):
    """Start the live lap-leader stream; each batch upserts the races it changed."""
    files = spark.readStream.schema(raw_schema("lap_times")).parquet(f"{landing}/drops/*")
    laps = files.select(
        "file_date", F.col("raceId").alias("race_id"), "driverId", "lap", "position", "milliseconds"
    )
    leaders = laps.groupBy("race_id").applyInPandasWithState(
        leader_updater(), LEADER_SCHEMA, LEADER_STATE, "update", GroupStateTimeout.NoTimeout
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("race_bucket", race_bucket(F.col("race_id"), width))
        rows = rows.withColumn("file_date", F.lit(f"{batch_id:012d}"))
        _upsert_latest(batch.sparkSession, rows, target, ["race_id"])

    return (
        leaders.writeStream.outputMode("update").foreachBatch(apply)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
