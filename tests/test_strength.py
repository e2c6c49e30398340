"""Driver and car strengths against the exact least-squares solution."""

from __future__ import annotations

import numpy as np

from paddock.plans.state import DropHistory
from paddock.plans.strength import driver_car_strength, shares_beaten


def test_share_counts_worse_places_and_half_of_ties(spark):
    rows = [(1, 1, 1, 2020, 1), (1, 2, 1, 2020, 2), (1, 3, 2, 2020, 2), (1, 4, 2, 2020, None), (2, 1, 1, 2020, 1)]
    results = spark.createDataFrame(rows, "race_id INT, driver_id INT, constructor_id INT, race_year INT, position INT")
    got = {r["driver"]: r["share"] for r in shares_beaten(results).collect()}
    assert got == {"1": 1.0, "2": 0.25, "3": 0.25}


def test_scores_equal_exact_solution(spark, medium):
    shares = shares_beaten(DropHistory(spark, medium).results_with_races()).toPandas()
    drivers, driver_at = np.unique(shares.driver, return_inverse=True)
    cars, car_at = np.unique(shares.car, return_inverse=True)
    design = np.zeros((len(shares), 1 + len(drivers) + len(cars)))
    rows = np.arange(len(shares))
    design[rows, 0] = 1
    design[rows, 1 + driver_at] = 1
    design[rows, 1 + len(drivers) + car_at] = 1
    penalty = np.diag([0.0] + [1.0] * (len(drivers) + len(cars)))
    exact = np.linalg.solve(design.T @ design + penalty, design.T @ shares.share.to_numpy())
    expected = dict(zip(drivers.astype(int), exact[0] + exact[1:1 + len(drivers)]))
    got = {r["driver_id"]: r["driver_score"] for r in driver_car_strength(spark, medium).collect()}
    assert got.keys() == expected.keys()
    worst = max(abs(got[d] - expected[d]) / abs(expected[d]) for d in got)
    assert worst < 1e-4, worst
