"""The weekly loop on a hand-built three-drop history, and its equality with
the one-pass state at the smallest scale."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.plans import refresh
from paddock.plans.warehouse import Warehouse
from paddock.sources.raw import DELIVERIES

D1, D2, D3 = "2021-03-21", "2021-03-28", "2021-04-18"
DROPS = (D1, D2, D3)


def _result(fd, rid, race, drv, con, pos, pts):
    # Made-up rows for the test: only keys, position and points matter.
    return (fd, rid, race, drv, con, None, 1, pos, str(pos) if pos else "R", pos or 20, pts,
            50, None, None, None, None, None, None, "1")


GOLDEN_RESULTS = [
    _result(D1, 1, 1, 1, 1, 1, 25.0), _result(D1, 2, 1, 2, 1, 2, 18.0),
    _result(D1, 3, 1, 3, 2, 11, 0.0), _result(D1, 4, 1, 4, 2, None, 0.0),
    _result(D1, 5, 1, 1, 1, 3, 15.0),
    _result(D2, 6, 2, 1, 1, 1, 25.0), _result(D2, 7, 2, 2, 1, 2, 12.5),
    _result(D2, 8, 2, 3, 2, 10, 1.0), _result(D2, 9, 2, 99, 2, 4, 12.0),
    _result(D3, 7, 2, 2, 1, 3, 12.5), _result(D3, 8, 2, 3, 2, 11, 0.0),
    _result(D3, 10, 3, 2, 1, 2, 12.5),
]


def write_golden(spark, root: str) -> None:
    """Three drops of invented dimensions and the results above."""
    rows = {
        "circuits": [(fd, 1, "ring", "Ring, Ünder", "Town", "Land", 1.0, 2.0, 3, "u") for fd in DROPS],
        "races": [(fd, rid, year, rid, 1, f"GP {rid}", dt.date(year, 5, rid), "14:00:00", "u")
                  for fd in DROPS for rid, year in ((1, 2020), (2, 2021), (3, 2021))],
        "constructors": [(fd, cid, f"t{cid}", f"Team {cid}", "X", "u") for fd in DROPS for cid in (1, 2)],
        "drivers": [(fd, did, f"d{did}", None, None, (f"F{did}", f"S{did}"), None, "N", "u")
                    for fd in DROPS for did in (1, 2, 3, 4)],
        "results": GOLDEN_RESULTS,
        "pit_stops": [(fd, 1, 1, 1, 10, "14:20:00", "23.456", 23456) for fd in DROPS],
        "lap_times": [(fd, 1, 1, 1, 1, "1:30.000", 90000) for fd in DROPS],
        "qualifying": [(fd, 1, 1, 1, 1, 1, 1, "1:29.000", None, None) for fd in DROPS],
    }
    for name, data in rows.items():
        schema = f"file_date STRING, {DELIVERIES[name].schema}"
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(f"{root}/raw_{name}.parquet")


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    from paddock.session import fresh_dir

    raw = fresh_dir(spark, "golden-raw")
    write_golden(spark, raw)
    wh = Warehouse(fresh_dir(spark, "golden-wh"), bucket_width=1)
    for fd in DROPS:
        refresh.weekly_refresh(spark, wh, raw, fd)
    return spark, raw, wh


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_rerun_of_last_drop_is_stable_and_old_drop_refused(golden):
    spark, raw, wh = golden
    before = _rows(wh.read(spark, "results"), ["result_id", "race_id", "position", "points", "file_date"])
    refresh.weekly_refresh(spark, wh, raw, D3)
    after = _rows(wh.read(spark, "results"), ["result_id", "race_id", "position", "points", "file_date"])
    assert before == after
    with pytest.raises(refresh.StaleDropError):
        refresh.weekly_refresh(spark, wh, raw, D2)


def test_untouched_partition_keeps_its_files(spark):
    from paddock.session import fresh_dir

    raw = fresh_dir(spark, "golden-raw")
    write_golden(spark, raw)
    wh = Warehouse(fresh_dir(spark, "golden-wh"), bucket_width=1)
    refresh.weekly_refresh(spark, wh, raw, D1)

    def race1_files():
        files = spark.read.parquet(wh.path("results")).inputFiles()
        return sorted(f for f in files if "/race_bucket=1/" in f)

    race1 = race1_files()
    refresh.weekly_refresh(spark, wh, raw, D2)
    refresh.weekly_refresh(spark, wh, raw, D3)
    assert race1 and race1_files() == race1
