"""Loading drops into the processed layer, and the presentation refresh.

One weekly run takes one drop: the four dimension snapshots replace their
tables, the four fact increments are upserted on their keys into tables
partitioned by race bucket, then race results, both standings and the
scored table are refreshed from the rows that drop wrote.  Every step is
idempotent, so a stopped run can simply be started again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.columns import race_bucket
from paddock.operators.merge import join_with_nulls
from paddock.plans.presentation import (
    SCORED_SCHEMA,
    SCORED_UPDATES,
    constructor_standings,
    driver_standings,
    scored_rows,
    widen_results,
)
from paddock.plans.processed import AUDIT, CLEANERS, DEFAULT_BUCKET_WIDTH, PROCESSED
from paddock.plans.quality import quarantine_reasons
from paddock.plans.state import FACTS
from paddock.plans.warehouse import Warehouse
from paddock.sources.raw import DELIVERIES, drop_dates, read_drop, read_raw
from paddock.sources.tables import (
    clear_partitions,
    materialize,
    overwrite_partitions,
    partition_values,
    run_together,
    selective_upsert,
    touched_partitions,
    upsert,
    write_overwrite,
)

QUARANTINE_TABLE = "results_quarantine"
# Which race buckets of race_results hold which seasons.
SEASON_BUCKETS = "season_buckets"
# Seasons that lost race results to other seasons, by the drop that moved them.
LEFT_SEASONS = "left_seasons"
LEFT_SCHEMA = "file_date STRING, race_year INT"


def load_dataset(
    spark: SparkSession,
    wh: Warehouse,
    dataset: str,
    raw_drop: DataFrame,
    data_source: str,
    now: Column | None = None,
    erased: DataFrame | None = None,
) -> None:
    """Load one drop of one dataset: overwrite a snapshot or upsert an increment.

    A snapshot that the drop does not bring leaves its table as it was.  Rows of
    drivers in ``erased`` (a column ``driver_id``) are not stored.
    """
    spec = PROCESSED[dataset]
    if dataset in FACTS:
        cleaned = CLEANERS[dataset](raw_drop, data_source, now, wh.bucket_width)
        if wh.exists(spark, dataset):  # the first drop is only written
            cleaned = materialize(cleaned, wh.incoming_path(dataset))
        store_facts(spark, wh, dataset, cleaned, erased)
    elif not raw_drop.isEmpty():
        cleaned = CLEANERS[dataset](raw_drop, data_source, now)
        if erased is not None and dataset == "drivers":
            cleaned = cleaned.join(erased, "driver_id", "left_anti")
        write_overwrite(cleaned, wh.path(dataset), [spec.partition] if spec.partition else [])


def store_facts(spark: SparkSession, wh: Warehouse, dataset: str, cleaned: DataFrame, erased: DataFrame | None = None) -> None:
    """Upsert the cleaned rows of one drop, less those of drivers in ``erased``."""
    # The cleaners keep one row per key and drop NULL keys (or the
    # delivery promises none), so the merge source needs no recheck.
    upsert(spark, cleaned, wh.path(dataset), list(PROCESSED[dataset].keys), "race_bucket", validate=False,
           without=erased, group="race_id")


def stored_rows(spark: SparkSession, wh: Warehouse, dataset: str) -> DataFrame:
    """A processed table; it has no rows while no drop has brought any."""
    if wh.exists(spark, dataset):
        return wh.read(spark, dataset)
    delivered = spark.createDataFrame([], f"file_date STRING, {DELIVERIES[dataset].schema}")
    return CLEANERS[dataset](delivered)


def quarantine_drop(spark: SparkSession, wh: Warehouse, file_date: str, raw: dict[str, DataFrame],
                    erased: DataFrame | None = None) -> None:
    """Write the raw result rows a drop must set aside, with their reasons, to a
    side table partitioned by drop (a re-run replaces its own partition).
    Rows of drivers in ``erased`` are left out.

    Ids are checked against the drop's snapshots, or the stored ones that it leaves in place.
    """
    def known(dataset: str, raw_id: str, stored_id: str) -> DataFrame:
        if not raw[dataset].isEmpty():
            return raw[dataset]
        stored = stored_rows(spark, wh, dataset)
        return stored.select(F.lit(file_date).alias("file_date"), F.col(stored_id).alias(raw_id))

    flagged = quarantine_reasons(
        raw["results"], known("races", "raceId", "race_id"), known("drivers", "driverId", "driver_id"),
        known("constructors", "constructorId", "constructor_id"),
    )
    if erased is not None:
        flagged = flagged.join(erased, "driver_id", "left_anti")
    overwrite_partitions(flagged, wh.path(QUARANTINE_TABLE), "file_date")


def refresh_race_results(spark: SparkSession, wh: Warehouse, results: DataFrame,
                         now: Column | None = None) -> None:
    """Widen the results that a drop wrote and upsert them into race_results on (race_id, driver_id)."""
    wide = materialize(widen_results(
        results, *(stored_rows(spark, wh, d) for d in ("races", "circuits", "drivers", "constructors")),
        now, by_drop=False, width=wh.bucket_width,
    ), wh.incoming_path("race_results"))
    note_left_seasons(spark, wh, wide)
    # One row per (race, driver) per drop after the results dedupe.
    upsert(spark, wide, wh.path("race_results"), ["race_id", "driver_id"], "race_bucket", validate=False, group="race_id")
    note_seasons(spark, wh, wide)


STANDINGS = {"driver_standings": driver_standings, "constructor_standings": constructor_standings}


def note_seasons(spark: SparkSession, wh: Warehouse, race_results: DataFrame) -> None:
    """Note which race buckets hold which seasons, after ``race_results`` rows were stored.

    Race ids are not in date order, so a season's races lie in many buckets.  The
    notes only grow: a bucket that has lost a season is read for nothing, but no
    season is missed.
    """
    pairs = race_results.select("race_year", "race_bucket").distinct()
    if wh.exists(spark, SEASON_BUCKETS):
        pairs = join_with_nulls(pairs, wh.read(spark, SEASON_BUCKETS), ["race_year", "race_bucket"], "left_anti")
    pairs.coalesce(1).write.mode("append").parquet(wh.path(SEASON_BUCKETS))


def note_left_seasons(spark: SparkSession, wh: Warehouse, race_results: DataFrame) -> None:
    """Note the seasons that lose stored rows to ``race_results``, since a race can change its season between drops.

    To be called before the rows are replaced, so that a refresh which was cut
    short and started again still knows these seasons.
    """
    if not wh.exists(spark, "race_results"):
        return
    stored = touched_partitions(wh.read(spark, "race_results"), race_results, "race_bucket")
    stored = stored.select("race_id", "driver_id", F.col("race_year").alias("left"))
    moved = race_results.join(stored, ["race_id", "driver_id"]).where(~F.col("left").eqNullSafe(F.col("race_year")))
    seasons = moved.select("file_date", "left").distinct().collect()
    if seasons:
        spark.createDataFrame(seasons, LEFT_SCHEMA).coalesce(1).write.mode("append").parquet(wh.path(LEFT_SEASONS))


def left_seasons(spark: SparkSession, wh: Warehouse, file_date: str) -> DataFrame:
    """Seasons that lost rows when a drop was stored."""
    if not wh.exists(spark, LEFT_SEASONS):
        return spark.createDataFrame([], "race_year INT")
    noted = spark.read.schema(LEFT_SCHEMA).parquet(wh.path(LEFT_SEASONS))
    return noted.where(F.col("file_date") == file_date).select("race_year").distinct()


def one_of(column: str, values: list) -> Column:
    """Whether a column has one of the values, of which NULL may be one."""
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


def touched_seasons(spark: SparkSession, wh: Warehouse, results: DataFrame, file_date: str) -> DataFrame:
    """Every stored race result of the seasons in which a drop wrote some of its ``results``, or from which it took some.

    Reads only the buckets that the drop wrote to, and those that hold its seasons.
    """
    stored = wh.read(spark, "race_results")
    if not wh.exists(spark, SEASON_BUCKETS):
        note_seasons(spark, wh, stored)
    # Seasons and buckets are few: there is a stored folder for each.
    written_to = partition_values(results.select(race_bucket(F.col("race_id"), wh.bucket_width).alias("race_bucket")), "race_bucket")
    written = stored.where(one_of("race_bucket", written_to) & (F.col("file_date") == file_date))
    seasons = partition_values(written.select("race_year").union(left_seasons(spark, wh, file_date)), "race_year")
    buckets = partition_values(wh.read(spark, SEASON_BUCKETS).where(one_of("race_year", seasons)), "race_bucket")
    return stored.where(one_of("race_bucket", buckets) & one_of("race_year", seasons))


def refresh_standings(spark: SparkSession, wh: Warehouse, results: DataFrame, file_date: str,
                      tables: Iterable[str] = tuple(STANDINGS)) -> None:
    """Recompute every season that a drop touched with its ``results`` and replace those seasons only."""
    if not wh.exists(spark, "race_results"):
        return
    touched = touched_seasons(spark, wh, results, file_date)
    emptied = partition_values(left_seasons(spark, wh, file_date), "race_year")
    if emptied:
        held = partition_values(touched, "race_year")
        emptied = [year for year in emptied if year not in held]

    def refresh(table: str) -> None:
        ranked = STANDINGS[table](touched)
        overwrite_partitions(ranked, wh.path(table), "race_year")
        clear_partitions(spark, wh.path(table), "race_year", emptied, ranked.schema)

    run_together([lambda t=t: refresh(t) for t in tables])


def refresh_scored(spark: SparkSession, wh: Warehouse, results: DataFrame,
                   now: Column | None = None) -> None:
    """Selective merge of the scored top-ten finishes among the results that a drop wrote."""
    now = now if now is not None else F.current_timestamp()
    rows = scored_rows(results, *(stored_rows(spark, wh, d) for d in ("races", "drivers", "constructors")),
                       by_drop=False, width=wh.bucket_width)
    selective_upsert(
        spark, materialize(rows.drop("file_date"), wh.incoming_path("calculated_race_results")),
        wh.path("calculated_race_results"), ["driver_id", "race_id"],
        SCORED_UPDATES, "race_bucket", T.DataType.fromDDL(SCORED_SCHEMA), now, validate=False,
    )


def ingest_all_drops(
    spark: SparkSession,
    raw_dir: str,
    dataset: str,
    root: str,
    data_source: str = "ergast",
    dates: list[str] | None = None,
    read: Callable[[SparkSession, str, str, str], DataFrame] = read_drop,
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Load every drop of one dataset in date order and return the table.

    Results that the load must set aside go to the quarantine table.  Drops in
    files (``read=read_delivery``) need their ``dates`` given.  So many race ids
    as ``width`` says share a stored bucket.
    """
    wh = Warehouse(root, width)
    for fd in dates or drop_dates(read_raw(spark, raw_dir, dataset)):
        raw = read(spark, raw_dir, dataset, fd)
        if dataset == "results":
            snapshots = {d: read(spark, raw_dir, d, fd) for d in ("races", "drivers", "constructors")}
            quarantine_drop(spark, wh, fd, {"results": raw, **snapshots})
        load_dataset(spark, wh, dataset, raw, data_source)
    return wh.read(spark, dataset).select(*PROCESSED[dataset].columns, *AUDIT)


__all__ = [
    "QUARANTINE_TABLE",
    "SEASON_BUCKETS",
    "ingest_all_drops",
    "load_dataset",
    "note_seasons",
    "quarantine_drop",
    "refresh_race_results",
    "refresh_scored",
    "refresh_standings",
    "store_facts",
    "stored_rows",
]
