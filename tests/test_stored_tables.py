"""Erasure, rollback, rebuild and the pruned refresh of stored tables; and queries with hand-written results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.plans import analytics, approx, presentation, quality, refresh
from paddock.plans.state import DropHistory
from paddock.plans.warehouse import Warehouse
from paddock.sources.raw import DELIVERIES, delivery_path, read_delivery
from paddock.session import folders_listed_by_driver
from paddock.sources import tables
from paddock.sources.tables import overwrite_partitions, upsert
from tests.oracle import duck_rows


def test_rebuild_drops_names_of_tables_that_are_gone(spark, small, scratch, monkeypatch):
    spark.sql("CREATE DATABASE IF NOT EXISTS processed")
    spark.sql("CREATE OR REPLACE VIEW processed.left_over AS SELECT 1 AS one")
    # The last two drops are enough here.
    monkeypatch.setattr(refresh, "all_drop_dates", lambda *_, dates=refresh.all_drop_dates(spark, small): dates[-2:])
    wh = refresh.rebuild_layers(spark, scratch, small)
    names = {r.viewName for db in ("processed", "presentation") for r in spark.sql(f"SHOW VIEWS IN {db}").collect() if not r.isTemporary}
    assert "results" in names and names <= set(refresh.PROCESSED_TABLES + refresh.PRESENTATION_TABLES)
    assert spark.table("processed.results").count() == wh.read(spark, "results").count() > 0


def test_a_large_lap_file_is_read_in_parts(spark, scratch):
    path = delivery_path(scratch, "2021-01-01", "lap_times")
    laps = spark.range(20_000).selectExpr("id", "id % 20", "id % 70", "1", "'1:30.000'", "90000")
    laps.coalesce(1).write.csv(path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        read = read_delivery(spark, scratch, "lap_times", "2021-01-01")
        parts = {r[0] for r in read.select(F.spark_partition_id()).distinct().collect()}
        assert len(parts) > 3 and read.count() == 20_000 and DELIVERIES["lap_times"].fmt == "csv_folder"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_races_without_a_season_have_a_progression(spark, data_root):
    history_of_odd = DropHistory(spark, str(data_root / "odd"))
    seasonless = history_of_odd.raw_races_current().where("race_year IS NULL").select("race_id")
    scored = history_of_odd.results.where("driver_id IS NOT NULL").join(seasonless, "race_id").select("race_id", "driver_id").distinct()
    found = analytics.championship_progression(spark, str(data_root / "odd")).select("race_id", "driver_id")
    assert scored.count() > 0 and scored.exceptAll(found).isEmpty()


LAST = "(SELECT max(file_date) FROM {0})"


def test_circuit_profile(spark, small):
    _, rows = duck_rows(small, f"""
        SELECT count(circuitId), avg(lat), stddev_samp(lng), min(alt), max(alt) FROM raw_circuits
        WHERE file_date = {LAST.format("raw_circuits")}""")
    found = {r.summary: r for r in refresh.profile_circuits(spark, small).collect()}
    ids, latitude, longitude, lowest, highest = rows[0]
    assert set(found) == {"count", "mean", "stddev", "min", "max"} and found["count"].circuit_id == ids
    assert found["mean"].latitude == pytest.approx(latitude) and found["stddev"].longitude == pytest.approx(longitude)
    assert (found["min"].altitude, found["max"].altitude) == (lowest, highest)


def test_race_classification_has_one_race_with_most_points_first(spark, small):
    rows = presentation.race_classification(spark, small).collect()
    points = [r.points for r in rows if r.points is not None]
    assert len(rows) > 5 and points == sorted(points, reverse=True)
    # Two races of a season can share a name.
    stored = presentation.race_results_table(spark, small).where(F.col("race_id").isin([r.race_id for r in rows]))
    assert stored.select("race_year", "race_name").distinct().count() == 1
    assert sorted((r.driver_name, r.team) for r in rows) == sorted((r.driver_name, r.team) for r in stored.collect())


def test_youngest_winners(spark, small):
    _, rows = duck_rows(small, f"""
        SELECT r.driverId, min(c.date) FROM raw_results r
        JOIN raw_races c ON c.raceId = r.raceId AND c.file_date = {LAST.format("raw_races")}
        WHERE r.position = 1 GROUP BY 1""")
    found = analytics.youngest_winners(spark, small).collect()
    ages = [r[-1] for r in found if isinstance(r[-1], (int, float))]
    assert 0 < len(found) <= len(rows) and {r.driver_id for r in found} <= {r[0] for r in rows} and ages == sorted(ages)


def test_driver_search_ignores_case_and_spaces(spark, small):
    name = DropHistory(spark, small).drivers.where("name LIKE '% %'").orderBy("driver_id").first()
    found = analytics.driver_search(spark, small, f"  {name['name'].upper().replace(' ', '   ')} ").collect()
    assert name.driver_id in {r.driver_id for r in found}
    assert analytics.driver_search(spark, small, "nobody of this name").count() == 0


def test_driver_history_covers_every_drop_once(spark, small):
    _, rows = duck_rows(small, "SELECT driverId, count(*) FROM raw_drivers GROUP BY 1")
    found = quality.driver_history_scd(spark, small)
    assert {r.driver_id for r in found.select("driver_id").distinct().collect()} == {r[0] for r in rows}
    _, numbers = duck_rows(small, "SELECT driverId FROM raw_drivers GROUP BY 1 HAVING count(DISTINCT number) > 1")
    changed = {r.driver_id for r in found.groupBy("driver_id").count().where("count > 1").collect()}
    assert {r[0] for r in numbers} <= changed


def test_approximate_counts_and_quantiles_are_close(spark, small):
    _, rows = duck_rows(small, f"""
        SELECT c.year, count(DISTINCT r.driverId) FROM raw_results r
        JOIN raw_races c ON c.raceId = r.raceId AND c.file_date = {LAST.format("raw_races")}
        WHERE r.resultId IS NOT NULL GROUP BY 1""")
    found = {r.race_year: r.result_drivers for r in approx.approx_distinct_drivers(spark, small).collect()}
    assert all(abs(found[year] - n) <= max(1, 0.05 * n) for year, n in rows if year in found) and len(found) > 10
    for row in approx.approx_lap_time_quantiles(spark, small).limit(20).collect():
        assert row.laps > 0 and row.p50_ms <= row.p90_ms


def test_more_races_do_not_make_more_buckets(spark, scratch):
    for last in (50, 6_400, 1_000_000):
        races = spark.createDataFrame([(1,), (last,)], "raceId BIGINT")
        assert last // Warehouse.sized_for(scratch, races).bucket_width <= 64


def test_upsert_by_group_equals_plain_upsert(spark, scratch):
    """Made-up rows: a replaced key, a new one, a NULL in a key, and a race that the source does not have."""
    columns = "race_id BIGINT, driver_id BIGINT, points INT, race_bucket BIGINT"
    old = spark.createDataFrame([(1, 1, 5, 0), (1, None, 6, 0), (2, 1, 7, 0), (9, 1, 8, 1)], columns)
    new = spark.createDataFrame([(1, 1, 50, 0), (1, 3, 60, 0)], columns)
    found = []
    for name, group in (("plain", None), ("grouped", "race_id")):
        upsert(spark, old, f"{scratch}/{name}", ["race_id", "driver_id"], "race_bucket", validate=False, group=group)
        upsert(spark, new, f"{scratch}/{name}", ["race_id", "driver_id"], "race_bucket", validate=False, group=group)
        found.append({tuple(r) for r in spark.read.schema(columns).parquet(f"{scratch}/{name}").collect()})
    assert found[0] == found[1] == {(1, 1, 50, 0), (1, 3, 60, 0), (1, None, 6, 0), (2, 1, 7, 0), (9, 1, 8, 1)}


def test_upsert_of_many_keys_equals_upsert_of_few(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "FEW_KEYS", 0)
    test_upsert_by_group_equals_plain_upsert(spark, scratch)


def test_a_stored_table_is_found_without_a_spark_job(spark, scratch):
    overwrite_partitions(spark.range(40).selectExpr("id", "id AS race_bucket"), scratch, "race_bucket")
    context = spark.sparkContext
    before = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold")
    context.setJobGroup("looking", "looking")
    try:
        with folders_listed_by_driver(spark):
            assert tables.table_exists(spark, scratch) and not tables.table_exists(spark, f"{scratch}/absent")
        spark.range(1).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("looking")) <= 1
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold") == before


def test_a_load_of_many_races_writes_few_buckets(spark, scratch):
    """Made-up rows: race ids far apart, each of which once had a folder of its own."""
    races = spark.range(1, 100_000, 500)
    for dataset, columns in (("races", ["id AS raceId"]), ("qualifying", ["id AS raceId", "id AS qualifyId", "id AS driverId"])):
        schema = StructType.fromDDL(f"file_date STRING, {DELIVERIES[dataset].schema}")
        given = {c.split(" AS ")[1] for c in columns} | {"file_date"}
        rest = [f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema if f.name not in given]
        races.selectExpr("'2021-03-21' AS file_date", *columns, *rest).write.parquet(f"{scratch}/raw_{dataset}.parquet")
    loaded = refresh.ingest_qualifying(spark, scratch)
    assert loaded.count() == 200
    assert len({file.rsplit("/", 1)[0] for file in loaded.inputFiles()}) <= 64


def test_small_tables_have_few_buckets(spark, scratch):
    races = spark.range(1, 4_401).toDF("raceId")
    assert 4_400 // Warehouse.sized_for(scratch, races).bucket_width <= 12
