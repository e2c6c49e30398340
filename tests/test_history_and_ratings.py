"""Versions, rollback, erasure and PageRank, checked against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from paddock.plans import ratings
from paddock.plans.state import DropHistory


def test_pagerank_of_many_drivers_equals_that_of_few(spark, monkeypatch):
    """Made-up races, with the scores sent to every task and without."""
    entries = spark.range(60).selectExpr("id % 12 AS race_id", "id * id % 7 AS driver_id", "int(id % 5) AS pos")
    few = {r.driver_id: r.score for r in ratings.pagerank_scores(entries).collect()}
    monkeypatch.setattr(ratings, "FEW_DRIVERS", 0)
    assert {r.driver_id: r.score for r in ratings.pagerank_scores(entries).collect()} == pytest.approx(few)


def test_pagerank_matches_dense_power_iteration(spark, small):
    entries = ratings.race_entries(DropHistory(spark, small).results).toPandas()
    got = {r.driver_id: r.score for r in ratings.pagerank_scores(ratings.race_entries(
        DropHistory(spark, small).results)).collect()}
    edges: dict[tuple[int, int], int] = {}
    for _, race in entries.groupby("race_id"):
        rows = list(race.itertuples())
        for a in rows:
            for b in rows:
                if b.pos < a.pos:
                    edges[(a.driver_id, b.driver_id)] = edges.get((a.driver_id, b.driver_id), 0) + 1
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    idx = {d: i for i, d in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in edges.items():
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = s[out == 0].sum()
        flow = (s / np.where(out > 0, out, 1.0) * (out > 0)) @ w
        s_new = (1 - 0.85) / n + 0.85 * (flow + dangling / n)
        if np.abs(s_new - s).sum() < 1e-15:
            s = s_new
            break
        s = s_new
    assert set(got) == set(nodes)
    for d in nodes:
        assert abs(got[d] - s[idx[d]]) <= 1e-6 * s[idx[d]]
    assert abs(sum(got.values()) - 1.0) < 1e-9





@pytest.mark.parametrize("entity", ["driver_id", "constructor_id"])
def test_championship_progression_matches_brute_force(spark, small, entity):
    from paddock.plans.analytics import progression

    got = progression(DropHistory(spark, small), entity).toPandas().rename(columns={entity: "driver_id"})
    h = DropHistory(spark, small)
    races = h.raw_races_current().toPandas().sort_values(["race_year", "race_date", "race_id"])
    res = h.results.toPandas()
    res = res[res[entity].notna()].copy()
    res["driver_id"] = res[entity]
    res["points"] = res["points"].fillna(0.0)
    rows = []
    for year, cal in races.groupby("race_year"):
        ids = list(cal.race_id)
        season = res[res.race_id.isin(ids)]
        for drv, mine in season.groupby("driver_id"):
            first = min(ids.index(r) for r in mine.race_id)
            total = 0.0
            for rid in ids[first:]:
                total += mine[mine.race_id == rid].points.sum()
                rows.append((year, rid, drv, total))
    want = pd.DataFrame(rows, columns=["race_year", "race_id", "driver_id", "cum_points"])
    merged = want.merge(got, on=["race_year", "race_id", "driver_id"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert np.allclose(merged.cum_points_x, merged.cum_points_y)
    lead = merged.groupby("race_id").cum_points_x.transform("max")
    assert np.allclose(lead - merged.cum_points_x, merged.gap_to_leader)


def test_elo_changes_are_zero_sum_and_chain(spark, small):
    rows = ratings.season_period_ratings(spark, small).toPandas()
    per_race = rows.groupby("race_id").change.sum()
    assert np.allclose(per_race, 0.0, atol=1e-9)
    assert np.allclose(rows.rating_after, rows.rating_before + rows.change)
    first = rows.sort_values(["race_date", "race_id"]).groupby("driver_id").head(1)
    opening = first[first.race_year == rows.race_year.min()]
    assert np.allclose(opening.rating_before, 1500.0)
    # Within a season a driver's next race starts from the previous race's rating.
    for (_, _), g in rows.sort_values(["race_date", "race_id"]).groupby(["driver_id", "race_year"]):
        assert np.allclose(g.rating_before.to_numpy()[1:], g.rating_after.to_numpy()[:-1])


def test_rating_changes_of_a_race_match_all_pairs_and_need_no_python_worker(spark):
    # Two races, one of them with a tie, and a driver alone on the track.
    entries = [(1, 1, 1, 1500.0), (1, 2, 2, 1620.0), (1, 3, 2, 1380.0), (2, 1, 2, 1500.0), (2, 2, 1, 1620.0), (3, 3, 1, 1380.0)]
    rated = spark.createDataFrame([(*e, 4) for e in entries], "race_id long, driver_id long, `order` int, rating double, season_races long")
    changes = ratings.race_changes(rated, 160.0)
    for row in changes.collect():
        rivals = [(o, r) for race, driver, o, r in entries if race == row.race_id and driver != row.driver_id]
        won = [(row.order < o) + 0.5 * (row.order == o) - 1 / (1 + 10 ** ((r - row.rating) / 400)) for o, r in rivals]
        assert np.isclose(row.change, 40 * sum(won) / len(won) if won else 0.0)
    assert "Pandas" not in changes._jdf.queryExecution().toString()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streaks_and_stints_match_brute_force(spark, data_root, scale):
    from paddock.plans.analytics import driver_team_stints, win_streaks

    small = str(data_root / scale)
    res = DropHistory(spark, small).results_with_races().toPandas()
    # NULL driver ids form one group and NULL dates sort first, as in Spark.
    res["driver_id"] = res["driver_id"].fillna(-1).astype("int64")
    res = res.sort_values(["driver_id", "race_date", "race_id", "result_id"], na_position="first")
    want_stints, want_streaks = [], []
    for drv, g in res.groupby("driver_id"):
        teams = list(g.constructor_id)
        races = list(g.race_id)
        start = 0
        for k in range(1, len(teams) + 1):
            if k == len(teams) or not (teams[k] == teams[start] or (pd.isna(teams[k]) and pd.isna(teams[start]))):
                want_stints.append((drv, races[start], races[k - 1], k - start))
                start = k
        per_race = g.groupby(["race_date", "race_id"], sort=False, dropna=False).position.apply(
            lambda p: (p == 1).any())
        won = list(per_race.values)
        ids = [rid for _, rid in per_race.index]
        run = 0
        for k, w in enumerate(won + [False]):
            if w:
                run += 1
            else:
                if run >= 2:
                    want_streaks.append((drv, ids[k - run], ids[k - 1], run))
                run = 0
    def key(d):
        return -1 if d is None else d

    got = sorted((key(r.driver_id), r.first_race_id, r.last_race_id, r.races)
                 for r in driver_team_stints(spark, small).collect())
    assert got == sorted(want_stints)
    got = sorted((key(r.driver_id), r.first_race_id, r.last_race_id, r.wins)
                 for r in win_streaks(spark, small).collect())
    assert got == sorted(want_streaks)
