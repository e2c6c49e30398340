"""Seasons that are NULL, times that fit no type, drops in several files, and versions left empty."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms, stop_duration_ms
from paddock.plans import refresh
from paddock.plans.presentation import touched_rows
from paddock.sources.raw import drop_dates, read_raw
from paddock.sources.tables import clear_partitions, overwrite_partitions, read_table
from paddock.streaming import jobs


def test_touched_rows_keep_the_null_season(spark):
    rows = spark.createDataFrame(
        [("2021-01-01", None, 1), ("2021-01-02", None, 2), ("2021-01-01", 2020, 3), ("2021-01-01", 2021, 4), ("2021-01-02", 2021, 5)],
        "file_date string, race_year int, id int",
    )
    assert sorted(r.id for r in touched_rows(rows, "2021-01-02").collect()) == [1, 2, 4, 5]


def test_times_are_exact_or_null(spark):
    texts = ["1:02.003", "1:02.003\n", "35000:00.000", "99999:00.000", "9" * 30 + ":00.000", "1234567.890", "x", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    found = frame.select(lap_time_ms(F.col("t")), stop_duration_ms(F.col("t"))).collect()
    assert [r[0] for r in found] == [62_003, None, 2_100_000_000, None, None, None, None, None]
    assert [r[1] for r in found] == [62_003, None, 2_100_000_000, None, None, 1_234_567_890, None, None]


def test_a_drop_may_have_several_files(spark, small, scratch):
    """A drop whose files have only partly arrived waits for the start after its notice."""
    raw, landing = read_raw(spark, small, "results"), f"{scratch}/landing"
    *dates, last = drop_dates(raw)
    for date in dates:
        jobs.land_drop(raw.where(F.col("file_date") == date).repartition(5), landing, date)
    unfinished = raw.where(F.col("file_date") == last).repartition(2)
    unfinished.where("resultId % 2 = 0").write.parquet(f"{landing}/drops/{last}")
    for complete in (False, True):
        if complete:
            unfinished.where("resultId % 2 = 1 OR resultId IS NULL").write.mode("append").parquet(f"{landing}/drops/{last}")
            spark.createDataFrame([(last,)], "value STRING").coalesce(1).write.mode("append").text(f"{landing}/complete")
        jobs.start_results_upsert(
            spark, landing, f"{scratch}/results", f"{scratch}/quarantine", f"{scratch}/progress"
        ).awaitTermination()
        held = read_table(spark, f"{scratch}/results").where(F.col("file_date") == last)
        assert held.isEmpty() != complete
    columns = ["result_id", "race_id", "driver_id", "constructor_id", "position", "points", "file_date"]
    streamed = read_table(spark, f"{scratch}/results").select(columns)
    loaded = refresh.ingest_results(spark, small).select(columns)
    assert streamed.exceptAll(loaded).count() == loaded.exceptAll(streamed).count() == 0


def test_clearing_the_null_partition(spark, scratch):
    rows = spark.createDataFrame([(1, None), (2, 2020)], "id int, season int")
    overwrite_partitions(rows, f"{scratch}/t", "season")
    clear_partitions(spark, f"{scratch}/t", "season", [None], rows.schema)
    left = spark.read.parquet(f"{scratch}/t")
    assert [tuple(r) for r in left.collect()] == [(2, 2020)] and dict(left.dtypes)["season"] == "int"


def test_every_copy_of_a_repeated_row_is_set_aside(spark):
    """More copies than are written out at once, with and without a key."""
    from paddock.plans.quality import COPIES_AT_ONCE, quarantine_reasons

    copies = 2 * COPIES_AT_ONCE + 1
    rows = spark.range(copies).selectExpr(
        "'2021-01-01' AS file_date", "explode(array(7L, NULL)) AS resultId", "1L AS raceId", "1L AS driverId", "1L AS constructorId"
    )
    known = rows.select("file_date", "raceId", "driverId", "constructorId").distinct()
    found = quarantine_reasons(rows, known, known, known).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in found} == {"repeat": copies - 1, "null_result_id": copies}
