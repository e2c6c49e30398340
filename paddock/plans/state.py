"""Tables as they stand after a sequence of drops, computed in one pass.

Loading drops one by one (keyed upserts, snapshot overwrites) ends in a
state that is a pure function of the raw rows: for a fact key, the cleaned
row of its latest drop; for a dimension, the last drop's snapshot.  This
module derives those states straight from the raw tables with one plan per
table, which is how backfills, reports and checks read "the table after all
drops" without replaying the weekly loop.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.processed import (
    CLEANERS,
    DEFAULT_BUCKET_WIDTH,
    current_by_race,
    current_facts,
    current_single_key,
    laps_and_stops_by_race,
)
from paddock.sources.raw import last_drop_rows, read_raw

FACTS = ("results", "pit_stops", "lap_times", "qualifying")
DIMENSIONS = ("circuits", "races", "constructors", "drivers")


class DropHistory:
    """Cleaned rows of every drop and the resulting table states.

    ``upto`` limits the history to drops dated on or before it, which gives
    the state right after that drop.  ``without`` leaves one drop out.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        data_source: str = "",
        now: Column | None = None,
        width: int = DEFAULT_BUCKET_WIDTH,
        upto: str | None = None,
        without: str | None = None,
    ) -> None:
        self.spark = spark
        self.raw_dir = raw_dir
        self.data_source = data_source
        self.now = now
        self.width = width
        self.upto = upto
        self.without = without
        self._cleaned: dict[str, DataFrame] = {}

    def raw(self, dataset: str) -> DataFrame:
        df = read_raw(self.spark, self.raw_dir, dataset)
        if self.upto is not None:
            df = df.where(F.col("file_date") <= F.lit(self.upto))
        if self.without is not None:
            df = df.where(F.col("file_date") != F.lit(self.without))
        return df

    def cleaned(self, dataset: str) -> DataFrame:
        """Rows each drop writes (facts) or its full snapshot (dimensions)."""
        if dataset not in self._cleaned:
            clean = CLEANERS[dataset]
            if dataset in FACTS:
                df = clean(self.raw(dataset), self.data_source, self.now, self.width)
            else:
                df = clean(self.raw(dataset), self.data_source, self.now)
            self._cleaned[dataset] = df
        return self._cleaned[dataset]

    def keep(self, dataset: str) -> DataFrame:
        """Persist a dataset's cleaned rows for reuse by several tables; the
        caller unpersists the returned frame when done."""
        self._cleaned[dataset] = self.cleaned(dataset).persist()
        return self._cleaned[dataset]

    def current(self, dataset: str) -> DataFrame:
        """The processed table after the last drop."""
        if dataset == "results":
            return current_facts(self.cleaned(dataset), dataset)
        if dataset in FACTS:
            return current_single_key(dataset, self.raw(dataset), self.data_source, self.now, self.width)
        return last_drop_rows(self.cleaned(dataset))

    def by_race(self, dataset: str, *columns: str) -> DataFrame:
        """Keys and ``columns`` of pit stops, lap times or qualifying after the last drop, clustered by race."""
        return current_by_race(dataset, self.raw(dataset), columns)

    def laps_and_stops(self) -> DataFrame:
        """Lap times and pit stops after the last drop in one table, clustered by race."""
        return laps_and_stops_by_race(self.raw("lap_times"), self.raw("pit_stops"))

    # Shortcuts used by many reports -----------------------------------------

    @cached_property
    def results(self) -> DataFrame:
        return self.current("results")

    @cached_property
    def races(self) -> DataFrame:
        return self.current("races")

    @cached_property
    def drivers(self) -> DataFrame:
        return self.current("drivers")

    @cached_property
    def constructors(self) -> DataFrame:
        return self.current("constructors")

    @cached_property
    def circuits(self) -> DataFrame:
        return self.current("circuits")

    def results_with_races(self) -> DataFrame:
        """Current results whose race exists, with season and race date.

        ``race_date`` is the delivered calendar date (time of day dropped).
        """
        races = self.raw_races_current().select(
            "race_id", "race_year", "round", "circuit_id", "race_date"
        )
        return self.results.join(races, "race_id", "inner")

    def raw_races_current(self) -> DataFrame:
        """The last drop's races with the delivered date kept."""
        raw = last_drop_rows(self.raw("races"))
        return raw.select(
            F.col("raceId").alias("race_id"),
            F.col("year").alias("race_year"),
            "round",
            F.col("circuitId").alias("circuit_id"),
            "name",
            F.col("date").alias("race_date"),
            "file_date",
        )
