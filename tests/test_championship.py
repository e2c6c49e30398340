"""Decided titles, their forecast and the accounting of deliveries."""

from __future__ import annotations

import random

import pytest

from paddock.plans import accounting


def test_every_delivered_row_is_accounted_for_once(spark):
    """Made-up results of two drops: a NULL key, copies, a race entered twice and a correction."""
    rows = [
        ("d1", 1, 10, 7), ("d1", 1, 10, 7), ("d1", 2, 10, 7), ("d1", None, 10, 8), ("d1", None, 10, 8), ("d1", 3, 10, None),
        ("d2", 1, 10, 7), ("d2", 4, 10, 9),
    ]
    raw = spark.createDataFrame(rows, "file_date STRING, resultId BIGINT, raceId BIGINT, driverId BIGINT")
    came = accounting.count_delivered(raw, ("resultId", "raceId"))
    assert sorted(map(tuple, came.collect())) == [("d1", 6, 2, 1), ("d2", 2, 0, 0)]
    written = spark.createDataFrame([("d1", 1), ("d1", 3), ("d2", 1), ("d2", 4), ("d3", 3), ("d3", 4)], "file_date STRING, k INT")
    upserts, snapshots = (sorted(map(tuple, accounting.count_stored(written, ("k",), s).collect())) for s in (False, True))
    assert upserts == [("d1", 2, 0), ("d2", 1, 1), ("d3", 0, 2)]
    assert snapshots == [("d1", 2, 0), ("d2", 1, 1), ("d3", 1, 1)]
