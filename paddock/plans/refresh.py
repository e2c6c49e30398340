"""Running the pipeline: per-dataset loads, the weekly refresh, full rebuilds
and backfills, plus the raw-layer inspection jobs.

The weekly refresh takes one drop through the eight loads and the four
presentation refreshes.  A small run log (one Parquet folder) records each
finished drop, so a stopped run can be started again with its drop, and drops
older than the last processed one are refused.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import ingestion
from paddock.plans.presentation import race_results_after, scored_after
from paddock.plans.presentation import driver_standings as standings_of_drivers
from paddock.plans.presentation import constructor_standings as standings_of_teams
from paddock.plans.processed import CLEANERS, PROCESSED
from paddock.plans.state import DIMENSIONS, FACTS, DropHistory
from paddock.plans.warehouse import PRESENTATION_TABLES, PROCESSED_TABLES, Warehouse, width_for
from paddock.session import folders_listed_by_driver, fresh_dir
from paddock.sources.raw import (
    DELIVERIES,
    drop_dates,
    last_drop_rows,
    read_delivery,
    read_drop,
    read_raw,
    register_raw_tables,
)
from paddock.sources.tables import materialize, overwrite_partitions, run_together, table_exists, write_overwrite

class StaleDropError(ValueError):
    """A drop older than the last processed one was submitted."""


def _run_log(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    if not table_exists(spark, wh.runs_path()):
        return None
    return spark.read.schema("file_date STRING, step STRING, finished_at TIMESTAMP").parquet(wh.runs_path())


def _log_step(spark: SparkSession, wh: Warehouse, file_date: str, step: str) -> None:
    row = spark.range(0, 1, 1, 1).select(
        F.lit(file_date).alias("file_date"), F.lit(step).alias("step"), F.current_timestamp().alias("finished_at")
    )
    row.write.mode("append").parquet(wh.runs_path())


def weekly_refresh(
    spark: SparkSession,
    wh: Warehouse,
    raw_dir: str,
    file_date: str,
    data_source: str = "ergast",
    now: Column | None = None,
    read: Callable[[SparkSession, str, str, str], DataFrame] = read_drop,
    erased: DataFrame | None = None,
) -> None:
    """Take one drop through all eight loads and the four presentation tables.

    ``read`` gives one dataset of the drop: ``read_drop`` from raw tables that
    hold every drop, ``read_delivery`` from the drop's own CSV and JSON files.
    A dataset that the drop does not bring leaves its table as it was.  The drop
    brings no row of the drivers in ``erased`` (a column ``driver_id``) into any table.

    Raises :class:`StaleDropError` for a drop older than the newest drop
    already processed; the newest drop itself may be run again.

    Tables that do not need each other are written side by side.  The run is recorded
    when it finishes.  One that was cut short is run again from the start: all its steps
    may be repeated but the scored merge, which has its own record.
    """
    with folders_listed_by_driver(spark):
        log = _run_log(spark, wh)
        runs = [] if log is None else log.select("file_date", "step").distinct().collect()
        newest = max((r.file_date for r in runs), default=file_date)
        if file_date < newest:
            raise StaleDropError(f"drop {file_date} is older than the last processed drop {newest}")
        done = {r.step for r in runs if r.file_date == file_date}
        if "presentation" not in done:
            raw: dict[str, DataFrame] = {}
            run_together([lambda d=d: raw.update({d: read(spark, raw_dir, d, file_date)}) for d in DIMENSIONS + FACTS],
                         len(DIMENSIONS + FACTS))
            if all(df.isEmpty() for df in raw.values()):
                raise ValueError(f"drop {file_date} brings no rows")
            _take_in(spark, wh, raw, file_date, data_source, now, erased, "scored" in done)
            _log_step(spark, wh, file_date, "presentation")


def _take_in(spark: SparkSession, wh: Warehouse, raw: dict[str, DataFrame], file_date: str, data_source: str,
             now: Column | None, erased: DataFrame | None, scored: bool) -> None:
    """Write one drop to all tables; ``scored`` says that the scored merge is done."""
    written = CLEANERS["results"](raw["results"], data_source, now, wh.bucket_width)

    def load(dataset: str) -> Callable[[], None]:
        return lambda: ingestion.load_dataset(spark, wh, dataset, raw[dataset], data_source, now, erased)

    def widen_and_rank(results: DataFrame) -> None:
        ingestion.refresh_race_results(spark, wh, results, now)
        ingestion.refresh_standings(spark, wh, results, file_date)

    def score(results: DataFrame) -> None:
        # Recorded by itself: merging a drop twice would mark its new rows as updated.
        if not scored:
            ingestion.refresh_scored(spark, wh, results, now)
            _log_step(spark, wh, file_date, "scored")

    def snapshots_and_results() -> None:
        run_together([load("races"), lambda: materialize(written, wh.incoming_path("results"))]
                     + [load(d) for d in DIMENSIONS if d != "races"])
        results = spark.read.schema(written.schema).parquet(wh.incoming_path("results"))
        run_together([
            lambda: widen_and_rank(results),
            lambda: score(results),
            lambda: ingestion.store_facts(spark, wh, "results", results, erased),
            lambda: ingestion.quarantine_drop(spark, wh, file_date, raw, erased),
        ])

    # The largest table starts first.
    run_together([load("lap_times"), snapshots_and_results, load("pit_stops"), load("qualifying")])


def table_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Row count of each of the twelve stored tables (0 when absent)."""
    parts = []
    for t in PROCESSED_TABLES + PRESENTATION_TABLES:
        if wh.exists(spark, t):
            parts.append(wh.read(spark, t).agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(t).alias("table_name"), "row_count"))
        else:
            parts.append(spark.range(1).select(F.lit(t).alias("table_name"), F.lit(0).cast("bigint").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_drop_dates(spark: SparkSession, raw_dir: str) -> list[str]:
    """Every drop date that appears in any of the eight raw tables."""
    dates: set[str] = set()
    run_together([lambda d=d: dates.update(drop_dates(read_raw(spark, raw_dir, d))) for d in DELIVERIES], len(DELIVERIES))
    return sorted(dates)


def weekly_refresh_all(spark: SparkSession, raw_dir: str, data_source: str = "ergast") -> DataFrame:
    """Every drop through the weekly refresh; the twelve tables' row counts."""
    wh = Warehouse.sized_for(fresh_dir(spark, "weekly"), read_raw(spark, raw_dir, "races"))
    for fd in all_drop_dates(spark, raw_dir):
        weekly_refresh(spark, wh, raw_dir, fd, data_source)
    return table_counts(spark, wh)


# Columns that differ between runs of the same drops, and the storage column.
RUN_COLUMNS = ("ingestion_date", "created_date", "updated_date", "data_source", "race_bucket")


def column_profile(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rows, filled values and distinct values of every column of the twelve stored tables.

    Two warehouses that hold the same data have the same profile; floating-point
    totals are left out because their last digits depend on the order of addition.
    """
    parts = []
    for table in PROCESSED_TABLES + PRESENTATION_TABLES:
        df = wh.read(spark, table)
        columns = [c for c in df.columns if c not in (*RUN_COLUMNS, "total_points")]
        wide = df.agg(F.count(F.lit(1)).alias("row_count"), *(
            F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled"),
                     F.count_distinct(c).alias("distinct_values")).alias(f"of_{c}") for c in columns
        ))
        each = wide.select("row_count", F.explode(F.array(*(f"of_{c}" for c in columns))).alias("of"))
        parts.append(each.select(F.lit(table).alias("table_name"), "of.column_name", "row_count",
                                 "of.filled", "of.distinct_values"))
    return reduce(DataFrame.unionByName, parts)


def refresh_from_files(spark: SparkSession, root: str, file_dates: list[str], data_source: str = "ergast") -> DataFrame:
    """Take dated CSV and JSON drops through the weekly refresh, oldest first; the tables' column profile."""
    wh = Warehouse.sized_for(fresh_dir(spark, "from-files"), read_delivery(spark, root, "races", max(file_dates)))
    for fd in sorted(file_dates):
        weekly_refresh(spark, wh, root, fd, data_source, read=read_delivery)
    return column_profile(spark, wh)


def stored_sql_tables(spark: SparkSession, raw_dir: str, data_source: str = "ergast") -> DataFrame:
    """Name the tables of the weekly refresh in SQL and count their rows per drop through those names.

    The names are given after the first drop; the rows of later drops show through them.
    """
    wh = Warehouse.sized_for(fresh_dir(spark, "weekly"), read_raw(spark, raw_dir, "races"))
    names: list[str] = []
    for fd in all_drop_dates(spark, raw_dir):
        weekly_refresh(spark, wh, raw_dir, fd, data_source)
        if len(names) < len(PROCESSED_TABLES + PRESENTATION_TABLES):
            names = wh.register(spark)
    counts = []
    for name in names:
        drop = "file_date" if "file_date" in spark.table(name).columns else "CAST(NULL AS STRING)"
        counts.append(f"SELECT '{name.split('.')[-1]}' AS table_name, {drop} AS file_date, count(*) AS row_count "
                      f"FROM {name} GROUP BY ALL")
    return spark.sql(" UNION ALL ".join(counts))


def rebuild_layers(spark: SparkSession, wh_root: str, raw_dir: str, data_source: str = "ergast",
                   bucket_width: int | None = None) -> Warehouse:
    """Drop every SQL name of both layers, replay all drops into new, empty
    layers under ``wh_root`` and name their tables.

    Each rebuild has a folder of its own.  Files of earlier ones stay for whoever
    owns ``wh_root`` to remove.
    """
    root = f"{wh_root.rstrip('/')}/gen-{uuid.uuid4().hex[:12]}"
    wh = Warehouse(root, bucket_width) if bucket_width else Warehouse.sized_for(root, read_raw(spark, raw_dir, "races"))
    wh.drop_names(spark)
    for fd in all_drop_dates(spark, raw_dir):
        weekly_refresh(spark, wh, raw_dir, fd, data_source)
    wh.register(spark)
    return wh


def rebuild_layers_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild both layers from raw; the twelve tables' row counts."""
    wh = rebuild_layers(spark, fresh_dir(spark, "warehouse"), raw_dir)
    return table_counts(spark, wh)


def backfill(spark: SparkSession, raw_dir: str, wh: Warehouse, data_source: str = "ergast",
             now: Column | None = None, without: str | None = None) -> None:
    """Write every table's state after all drops (but ``without``) with one write per table.

    Equal to running the weekly refresh drop by drop (audit times aside),
    without the per-drop loop.
    """
    h = DropHistory(spark, raw_dir, data_source, now, wh.bucket_width, without=without)
    # Cleaned results feed four tables; keep them for the length of the backfill.
    cleaned = h.keep("results")
    # Build every plan on this thread, then submit the independent writes together.
    dims = [(h.current(d), wh.path(d), [PROCESSED[d].partition] if PROCESSED[d].partition else [])
            for d in DIMENSIONS]
    facts = [(h.current(f), wh.path(f)) for f in FACTS]
    rr = race_results_after(h)
    scored = scored_after(h)

    def race_results_and_standings() -> None:
        overwrite_partitions(rr, wh.path("race_results"), "race_bucket")
        rr_stored = wh.read(spark, "race_results")
        ingestion.note_seasons(spark, wh, rr_stored)
        overwrite_partitions(standings_of_drivers(rr_stored), wh.path("driver_standings"), "race_year")
        overwrite_partitions(standings_of_teams(rr_stored), wh.path("constructor_standings"), "race_year")

    try:
        run_together(
            [lambda df=df, path=path, by=by: write_overwrite(df, path, by) for df, path, by in dims]
            + [lambda df=df, path=path: overwrite_partitions(df, path, "race_bucket") for df, path in facts]
            + [race_results_and_standings,
               lambda: overwrite_partitions(scored, wh.path("calculated_race_results"), "race_bucket")]
        )
    finally:
        cleaned.unpersist()


BACKFILL_COLUMNS = [
    "result_id", "race_id", "driver_id", "constructor_id", "position", "position_text", "position_order",
    "points", "laps", "time", "milliseconds", "ingestion_date", "data_source", "file_date",
]


def backfill_drops(spark: SparkSession, raw_dir: str, data_source: str = "ergast") -> DataFrame:
    """The processed results table rebuilt from all drops in one write."""
    wh = Warehouse.sized_for(fresh_dir(spark, "backfill"), read_raw(spark, raw_dir, "races"))
    h = DropHistory(spark, raw_dir, data_source, width=wh.bucket_width)
    overwrite_partitions(h.current("results"), wh.path("results"), "race_bucket")
    return wh.read(spark, "results").select(*BACKFILL_COLUMNS)


# --- per-dataset loads -----------------------------------------------------


def _ingest(spark: SparkSession, raw_dir: str, dataset: str) -> DataFrame:
    return ingestion.ingest_all_drops(spark, raw_dir, dataset, fresh_dir(spark, f"ingest-{dataset}"),
                                      width=width_for(read_raw(spark, raw_dir, "races")))


def ingest_circuits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every circuits drop loaded in order; the last snapshot remains."""
    return _ingest(spark, raw_dir, "circuits")


def ingest_races(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every races drop loaded in order, partitioned by season."""
    return _ingest(spark, raw_dir, "races")


def ingest_constructors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every constructors drop loaded in order."""
    return _ingest(spark, raw_dir, "constructors")


def ingest_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every drivers drop loaded in order, names flattened."""
    return _ingest(spark, raw_dir, "drivers")


def ingest_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every results drop upserted in order."""
    return _ingest(spark, raw_dir, "results")


def ingest_pit_stops(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every pit-stops drop upserted in order."""
    return _ingest(spark, raw_dir, "pit_stops")


def ingest_lap_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every lap-times drop upserted in order."""
    return _ingest(spark, raw_dir, "lap_times")


def ingest_qualifying(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every qualifying drop upserted in order."""
    return _ingest(spark, raw_dir, "qualifying")


# --- raw-layer inspection --------------------------------------------------


def raw_sql_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Register the eight raw tables in SQL and count rows per table and drop."""
    names = register_raw_tables(spark, raw_dir, "raw")
    parts = [
        f"SELECT '{n.split('.')[-1]}' AS table_name, file_date, COUNT(*) AS row_count "
        f"FROM {n} GROUP BY file_date"
        for n in names
    ]
    return spark.sql(" UNION ALL ".join(parts))


def profile_circuits(spark: SparkSession, raw_dir: str, file_date: str | None = None) -> DataFrame:
    """count, mean, stddev, min and max of the numeric circuit columns of one drop."""
    raw = read_raw(spark, raw_dir, "circuits")
    if file_date is None:
        rows = last_drop_rows(raw)
    else:
        rows = raw.where(F.col("file_date") == F.lit(file_date))
    cols = {"circuit_id": "circuitId", "latitude": "lat", "longitude": "lng", "altitude": "alt"}
    stats = {
        "count": lambda c: F.count(c).cast("double"),
        "mean": lambda c: F.avg(c),
        "stddev": lambda c: F.stddev_samp(c),
        "min": lambda c: F.min(c).cast("double"),
        "max": lambda c: F.max(c).cast("double"),
    }
    aggs = [fn(F.col(src)).alias(f"{s}__{out}") for s, fn in stats.items() for out, src in cols.items()]
    wide = rows.agg(*aggs)
    stack = ", ".join(
        f"'{s}', " + ", ".join(f"`{s}__{out}`" for out in cols) for s in stats
    )
    return wide.selectExpr(
        f"stack({len(stats)}, {stack}) AS (summary, {', '.join(cols)})"
    )


# Raw rows per table and drop, stated in SQL (DuckDB dialect), for checking.
RAW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, file_date, CAST(count(*) AS BIGINT) AS row_count FROM {t} GROUP BY file_date"
    for t in ("raw_circuits", "raw_races", "raw_constructors", "raw_drivers", "raw_results",
              "raw_pit_stops", "raw_lap_times", "raw_qualifying")
)
