"""Column functions, merges and delivery readers on small built rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, lap_time_ms, race_timestamp, stop_duration_ms
from paddock.operators.merge import MergeKeyError, require_unique_keys, selective_merge, upsert_rows
from paddock.sources.raw import (
    read_delivery,
    register_delivery_tables,
    scan_csv_inferred,
    scan_csv_untyped,
)


def test_race_timestamp_rejects_malformed_times(spark):
    rows = [(dt.date(2021, 3, 28), "15:00:00"), (dt.date(2021, 3, 28), "\\N"), (dt.date(2021, 3, 28), "TBC"),
            (dt.date(2021, 3, 28), "14h00"), (dt.date(2021, 3, 28), "25:00:00"),
            (dt.date(2021, 3, 28), " 15:00:00"), (None, "15:00:00"), (dt.date(2021, 3, 28), None)]
    df = spark.createDataFrame(rows, "d DATE, t STRING")
    got = [r[0] for r in df.select(race_timestamp(F.col("d"), F.col("t"))).collect()]
    assert got[0] == dt.datetime(2021, 3, 28, 15, 0, 0)
    assert got[1:] == [None] * 7


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ana ", "Lind"), ("Bo", None), (None, "X")], "f STRING, s STRING")
    assert [r[0] for r in df.select(full_name(F.col("f"), F.col("s"))).collect()] == ["Ana  Lind", None, None]


def test_time_parsers(spark):
    df = spark.createDataFrame(
        [("1:23.456",), (" 1:23.456 ",), ("23.456",), ("",), (None,), ("1:2.345",), ("99999999999999:00.000",)],
        "t STRING",
    )
    laps = [r[0] for r in df.select(lap_time_ms(F.col("t"))).collect()]
    assert laps == [83456, 83456, None, None, None, None, None]
    stops = [r[0] for r in df.select(stop_duration_ms(F.col("t"))).collect()]
    assert stops == [83456, None, 23456, None, None, None, None]


def test_merge_key_checks(spark):
    ok = spark.createDataFrame([(1, 1), (1, 2)], "a INT, b INT")
    require_unique_keys(ok, ["a", "b"])
    with pytest.raises(MergeKeyError):
        require_unique_keys(spark.createDataFrame([(1, 1), (1, 1)], "a INT, b INT"), ["a", "b"])
    with pytest.raises(MergeKeyError):
        require_unique_keys(spark.createDataFrame([(1, None)], "a INT, b INT"), ["a", "b"])


def test_upsert_rows_replaces_whole_rows(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "k INT, v STRING")
    source = spark.createDataFrame([(1, None), (3, "new")], "k INT, v STRING")
    assert sorted(upsert_rows(target, source, ["k"]).collect()) == sorted(
        [(1, None), (2, "keep"), (3, "new")]
    )


def test_selective_merge_keeps_first_values_and_updates_to_null(spark):
    schema = "k INT, name STRING, pos INT, created_date TIMESTAMP, updated_date TIMESTAMP"
    t0 = dt.datetime(2021, 1, 1)
    target = spark.createDataFrame([(1, "first", 3, t0, None), (2, "other", 5, t0, None)], schema)
    source = spark.createDataFrame([(1, "renamed", None), (4, "new", 1)], "k INT, name STRING, pos INT")
    now = F.lit(dt.datetime(2021, 2, 1)).cast("timestamp")
    out = {r["k"]: r for r in selective_merge(target, source, ["k"], ["pos"], now).collect()}
    assert out[1]["name"] == "first" and out[1]["pos"] is None
    assert out[1]["created_date"] == t0 and out[1]["updated_date"] == dt.datetime(2021, 2, 1)
    assert out[2]["updated_date"] is None
    assert out[4]["created_date"] == dt.datetime(2021, 2, 1) and out[4]["updated_date"] is None


def test_delivery_formats_read_with_declared_schemas(spark, tmp_path):
    root = tmp_path / "raw"
    drop = root / "2021-03-21"
    (drop / "lap_times").mkdir(parents=True)
    (drop / "qualifying").mkdir(parents=True)
    # Invented delivery files: a quoted comma and non-ASCII text in the CSV.
    (drop / "circuits.csv").write_text(
        "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
        '1,ring,"Ring, Nord",Mönch,Land,1.5,2.5,\\N,http://x\n', encoding="utf-8")
    (drop / "races.csv").write_text(
        "raceId,year,round,circuitId,name,date,time,url\n5,2021,1,1,GP,2021-03-28,\\N,u\n")
    (drop / "constructors.json").write_text(json.dumps(
        {"constructorId": 1, "constructorRef": "a", "name": 'A "&" B', "nationality": None, "url": "u"}) + "\n")
    (drop / "drivers.json").write_text(json.dumps(
        {"driverId": 1, "driverRef": "d", "number": None, "code": None,
         "name": {"forename": "Åsa", "surname": "Berg"}, "dob": "1990-01-02", "nationality": "N", "url": "u"}) + "\n")
    (drop / "results.json").write_text(json.dumps(
        {"resultId": 1, "raceId": 5, "driverId": 1, "constructorId": 1, "points": 12.5, "positionText": "R"}) + "\n")
    (drop / "pit_stops.json").write_text(json.dumps(
        [{"raceId": 5, "driverId": 1, "stop": 1, "lap": 3, "time": "14:10:00", "duration": "1:02.345",
          "milliseconds": 62345}], indent=2))
    (drop / "lap_times" / "part1.csv").write_text("5,1,1,1,1:30.000,90000\n5,1,2,1,1:29.000,89000\n")
    (drop / "qualifying" / "q1.json").write_text(json.dumps(
        [{"qualifyId": 9, "raceId": 5, "driverId": 1, "constructorId": 1, "number": 4, "position": 1,
          "q1": "", "q2": None, "q3": None}], indent=2))
    got = {d: read_delivery(spark, str(root), d, "2021-03-21").collect() for d in
           ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")}
    assert got["circuits"][0]["name"] == "Ring, Nord" and got["circuits"][0]["alt"] is None
    assert got["circuits"][0]["location"] == "Mönch"
    assert got["races"][0]["time"] == "\\N"
    assert got["constructors"][0]["name"] == 'A "&" B'
    assert got["drivers"][0]["name"]["forename"] == "Åsa" and got["drivers"][0]["dob"] == dt.date(1990, 1, 2)
    assert got["results"][0]["points"] == 12.5
    assert got["pit_stops"][0]["duration"] == "1:02.345"
    assert len(got["lap_times"]) == 2
    assert got["qualifying"][0]["q1"] == ""
    assert all(r["file_date"] == "2021-03-21" for rows in got.values() for r in rows)
    names = register_delivery_tables(spark, str(root), "2021-03-21", "landing_test")
    assert spark.sql("SELECT count(*) FROM landing_test.lap_times").first()[0] == 2
    assert len(names) == 8
    inferred = scan_csv_inferred(spark, str(drop / "races.csv"))
    assert dict(inferred.dtypes)["raceId"] == "int" and inferred.first()["name"] == "GP"
    untyped = scan_csv_untyped(spark, str(drop / "circuits.csv")).collect()
    assert untyped[0]["_c0"] == "circuitId" and len(untyped) == 2


def test_lower_median_matches_sorting(spark):
    import random

    from paddock.plans.laps import lower_median

    rng = random.Random(7)
    rows = []
    for g in range(30):
        n = rng.choice([1, 2, 3, 10, 57])
        rows += [(g, rng.choice([rng.randint(0, 120_000), 23_000, 23_000])) for _ in range(n)]
    rows += [(99, None), (99, 5)]  # a NULL value is ignored
    df = spark.createDataFrame(rows, "g INT, v INT")
    got = {r.g: r.median for r in lower_median(df, ["g"], "v").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        want[g] = vals[(len(vals) + 1) // 2 - 1]
    assert got == want
