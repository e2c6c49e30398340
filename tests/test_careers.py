"""Survival, teammates and driver counts against plain versions."""

from __future__ import annotations

import random

import pytest

from paddock.plans import careers
from tests.oracle import duck_rows, same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (careers.retirement_survival, careers.RETIREMENT_SURVIVAL_SQL),
    (careers.teammate_distance, careers.TEAMMATE_DISTANCE_SQL),
], ids=["survival", "teammates"])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    ok, detail = same_rows(query(spark, str(data_root / folder)), str(data_root / folder), sql)
    assert ok, detail


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_driver_counts_lie_within_five_percent(spark, data_root, folder):
    _, exact = duck_rows(str(data_root / folder), careers.EXACT_DRIVERS_OF_ANY_SPAN_SQL)
    found = {(r.first_year, r.last_year): r.drivers for r in careers.distinct_drivers_of_any_span(spark, str(data_root / folder)).collect()}
    assert len(exact) == len(found) and all(abs(found[a, b] - n) <= 0.05 * n for a, b, n in exact)


def test_driver_counts_hold_for_many_drivers(spark, scratch):
    laps = spark.range(60_000).selectExpr("id % 30000 driver_id", "cast(2000 + id % 3 as int) race_year")
    careers.store_season_summaries(laps, f"{scratch}/s")
    found = {(r.first_year, r.last_year): r.drivers for r in careers.distinct_drivers(spark.read.parquet(f"{scratch}/s")).collect()}
    assert len(found) == 6 and abs(found[2000, 2000] - 10_000) <= 500 and abs(found[2000, 2002] - 30_000) <= 1_500


def test_survival_lap_by_lap(spark):
    draw = random.Random(2)
    cars = [(draw.choice([1, 2, None]), draw.choice([0, 0, 3, 7, 7, 8, -1, None]), draw.choice(["R", "R", "1", "r", None])) for _ in range(60)]
    expected = set()
    for team in (1, 2):
        own = [(laps, text == "R") for t, laps, text in cars if t == team and laps is not None and laps >= 0]
        chance = 1.0
        for lap in range(1, 12):
            retired = sum(r and laps + 1 == lap for laps, r in own)
            at_risk = sum(laps >= lap for laps, _ in own) + retired
            if at_risk:
                chance *= 1 - retired / at_risk
                expected.add((team, lap, at_risk, retired, round(chance, 9)))
    rows = careers.survival(spark.createDataFrame(cars, "constructor_id bigint, laps int, position_text string")).collect()
    assert {(*r[:4], round(r.survival, 9)) for r in rows} == expected and len(rows) == len(expected)


def test_chains_of_teammates_can_be_long_or_missing(spark):
    links = [(k, k, 1) for k in range(12)] + [(k + 1, k, 1) for k in range(12)] + [(50, 900, 1), (51, 900, 1), (None, 0, 1), (60, 0, None)]
    results = spark.createDataFrame(links, "driver_id bigint, race_id bigint, constructor_id bigint")
    found = {r.driver_id: r.distance for r in careers.steps_between_teammates(results, 0).collect()}
    assert found == {**{d: d for d in range(13)}, 50: None, 51: None}
    assert careers.steps_between_teammates(results.where("false")).count() == 0
