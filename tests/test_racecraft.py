"""Battles, traffic, comebacks and changes of pace against plain versions."""

from __future__ import annotations

import random
from itertools import combinations
from statistics import median

import pytest

from paddock.plans import racecraft
from tests.oracle import same_rows

CASES = [
    (racecraft.pit_exit_traffic, racecraft.PIT_EXIT_TRAFFIC_SQL),
    (racecraft.close_battles, racecraft.CLOSE_BATTLES_SQL),
    (racecraft.comeback_races, racecraft.COMEBACK_RACES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    ok, detail = same_rows(query(spark, str(data_root / folder)), str(data_root / folder), sql)
    assert ok, detail


def made_up_clock(spark, seed: int) -> tuple[list[tuple], object]:
    """Lap ends of a few drivers, close together and often at the same moment."""
    draw = random.Random(seed)
    rows = []
    for race in (1, 2):
        for driver in range(1, 6):
            at = 0
            for lap in range(1, draw.randint(2, 12)):
                at += draw.choice([0, 500, 1000, 1500])
                rows.append((race, driver, lap, at))
    return rows, spark.createDataFrame(rows, "race_id bigint, driver_id bigint, lap int, cum_ms bigint")


@pytest.mark.parametrize("seed", range(4))
def test_traffic_with_ties_matches_nested_loops(spark, seed):
    rows, clock = made_up_clock(spark, seed)
    ends = {(race, driver, lap): at for race, driver, lap, at in rows}
    stops = [(r, d, n, lap) for r in (1, 2) for d in range(1, 7) for n, lap in enumerate([1, 3, 3, None, 40], 1)]
    expected = set()
    for race, driver, stop, lap in stops:
        at = ends.get((race, driver, lap and lap + 1))
        found = [race, driver, stop, at]
        others = [(d, k, t) for r, d, k, t in rows if r == race and d != driver and at is not None]
        for side in ([o for o in others if o[2] <= at] if others else [], [o for o in others if o[2] > at] if others else []):
            best = min(side, key=lambda o: (abs(o[2] - at), o[0], o[1]), default=None)
            found += [best[0], best[1], abs(best[2] - at)] if best else [None] * 3
        expected.add(tuple(found))
    asked = spark.createDataFrame(stops, "race_id bigint, driver_id bigint, stop int, lap int")
    assert {tuple(r) for r in racecraft.traffic_after_stops(asked, clock).collect()} == expected


@pytest.mark.parametrize("seed", range(4))
def test_battles_with_ties_match_nested_loops(spark, seed):
    rows, clock = made_up_clock(spark, seed)
    ends = {(race, driver, lap): at for race, driver, lap, at in rows}
    expected = set()
    for race in (1, 2):
        for a, b in combinations(range(1, 6), 2):
            gaps = {k: ends[race, a, k] - ends[race, b, k] for k in range(1, 13) if (race, a, k) in ends and (race, b, k) in ends}
            near = [k for k, gap in gaps.items() if abs(gap) <= 1000]
            for first in (k for k in near if k - 1 not in near):
                last = first
                while last + 1 in near:
                    last += 1
                if last - first >= 2:
                    closest = min(abs(gaps[k]) for k in range(first, last + 1))
                    expected.add((race, a, b, first, last, closest, a if gaps[first] <= 0 else b, a if gaps[last] <= 0 else b))
    assert {tuple(r) for r in racecraft.battles(clock).collect()} == expected


def every_division(size: int, least: int):
    for count in range(size // least + 1):
        for starts in combinations(range(least, size - least + 1), count):
            if all(b - a >= least for a, b in zip(starts, starts[1:])):
                yield [0, *starts]


@pytest.mark.parametrize("level", [3, 40, 5_000])
def test_division_is_the_cheapest_of_all(level):
    draw = random.Random(level)
    for _ in range(60):
        times = [90_000 + draw.randint(0, 3) * level for _ in range(draw.randint(0, 17))]

        def price(starts):
            ends = [*starts[1:], len(times)]
            spread = sum(abs(t - median(times[a:b])) for a, b in zip(starts, ends) for t in times[a:b])
            return spread + 10_000 * (len(starts) - 1), len(starts), starts

        if len(times) >= 10:
            assert racecraft.cheapest_division(times) == min(map(price, every_division(len(times), 5)))[2]


def test_changes_of_pace_pass_over_missing_times(spark):
    steady = [(1, 1, lap, 90_000) for lap in range(1, 31)]
    damaged = [(1, 2, lap, (90_000 if lap <= 12 else 95_000) if lap % 4 else None) for lap in range(1, 31)]
    short = [(1, 3, lap, 90_000 * lap) for lap in range(1, 10)]
    laps = spark.createDataFrame(steady + damaged + short, "race_id bigint, driver_id bigint, lap int, milliseconds int")
    assert [tuple(r) for r in racecraft.changes_of_pace(laps).collect()] == [(1, 2, 13, 90_000.0, 95_000.0)]
