"""Versions of the stored tables, compared with the states that all drops up to each one give in one pass."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from paddock.plans.refresh import all_drop_dates

DROPS = 2


def test_erased_correction_does_not_bring_back_the_older_row(spark, scratch):
    """Driver 9 takes over the only result of a partition and is erased: the row of driver 1 stays gone."""
    from paddock.sources.tables import read_table, upsert

    columns = "result_id BIGINT, driver_id BIGINT, race_bucket BIGINT"
    upsert(spark, spark.createDataFrame([(1, 1, 0), (2, 2, 1)], columns), scratch, ["result_id"], "race_bucket")
    upsert(spark, spark.createDataFrame([(1, 9, 0)], columns), scratch, ["result_id"], "race_bucket",
           without=spark.createDataFrame([(9,)], "driver_id BIGINT"))
    assert [r.driver_id for r in read_table(spark, scratch).collect()] == [2]
