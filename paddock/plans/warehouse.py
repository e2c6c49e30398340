"""Where the processed and presentation tables live.

A warehouse is a root folder with one folder per layer and one Parquet
table per stored table.  The root is always passed in by the caller; on a
cluster it must be shared storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.processed import DEFAULT_BUCKET_WIDTH
from paddock.sources.tables import read_table, table_exists

PROCESSED_TABLES = ("circuits", "races", "constructors", "drivers",
                    "results", "pit_stops", "lap_times", "qualifying")
PRESENTATION_TABLES = ("race_results", "driver_standings", "constructor_standings",
                       "calculated_race_results")
# What tells the rows of each stored table apart.
TABLE_KEYS = {
    "circuits": ("circuit_id",),
    "races": ("race_id",),
    "constructors": ("constructor_id",),
    "drivers": ("driver_id",),
    "results": ("result_id", "race_id"),
    "pit_stops": ("driver_id", "race_id", "stop"),
    "lap_times": ("driver_id", "race_id", "lap"),
    "qualifying": ("qualify_id", "race_id"),
    "race_results": ("race_id", "driver_id"),
    "driver_standings": ("race_year", "driver_name", "driver_nationality"),
    "constructor_standings": ("race_year", "team"),
    "calculated_race_results": ("driver_id", "race_id"),
}
STORAGE_ONLY = ("race_bucket",)

# Every write of a table costs a file and a folder for each race bucket, so there are
# never more buckets than this, and small tables have few.
MOST_BUCKETS = 64
LEAST_RACES_IN_BUCKET = 400

# Declared types of storage partition columns, pinned on every read.
_PARTITION_TYPES = {"race_bucket": "bigint", "race_year": "int", "file_date": "string", "version": "int"}


def width_for(raw: DataFrame) -> int:
    """How many race ids share a bucket, given the races (column ``raceId``) to be stored."""
    last = raw.agg(F.max("raceId")).first()[0] or 0
    return max(LEAST_RACES_IN_BUCKET, last // MOST_BUCKETS + 1)


@dataclass(frozen=True)
class Warehouse:
    """Locations of the stored tables under one root."""

    root: str
    bucket_width: int = DEFAULT_BUCKET_WIDTH
    processed_db: str = "processed"
    presentation_db: str = "presentation"

    @classmethod
    def sized_for(cls, root: str, raw: DataFrame) -> Warehouse:
        """A warehouse for the races of ``raw`` (column ``raceId``), whose tables do not get more buckets with more races."""
        return cls(root, width_for(raw))

    def layer_of(self, table: str) -> str:
        if table in PROCESSED_TABLES or table.startswith("results_"):
            return "processed"
        return "presentation"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.layer_of(table)}/{table}"

    def incoming_path(self, table: str) -> str:
        """Where the newest drop's rows of a table are kept while they are merged.

        Small files are read in few tasks, a cached frame in as many as its shuffle had.
        """
        return f"{self.root.rstrip('/')}/_incoming/{table}"

    def runs_path(self) -> str:
        return f"{self.root.rstrip('/')}/_runs"

    def exists(self, spark: SparkSession, table: str) -> bool:
        return table_exists(spark, self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """A stored table with its partition column typed as declared."""
        df = read_table(spark, self.path(table))
        casts = {c: F.col(c).cast(t) for c, t in _PARTITION_TYPES.items() if c in df.columns}
        return df.withColumns(casts) if casts else df

    def read_public(self, spark: SparkSession, table: str) -> DataFrame:
        """A stored table without storage-only columns."""
        df = self.read(spark, table)
        return df.drop(*[c for c in STORAGE_ONLY if c in df.columns])

    def drop_names(self, spark: SparkSession) -> None:
        """Drop every view in the two databases, also of tables that no longer exist; no file is removed."""
        for db in (self.processed_db, self.presentation_db):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
            for view in spark.sql(f"SHOW VIEWS IN {db}").where("NOT isTemporary").collect():
                spark.sql(f"DROP VIEW {db}.`{view.viewName}`")

    def register(self, spark: SparkSession) -> list[str]:
        """Name every stored table in SQL (two databases, one per layer); returns the names.

        Each name is a view over the table's folder, so nothing is copied and
        partitions that later drops add show without being recovered.
        """
        names = []
        for db in (self.processed_db, self.presentation_db):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        for table in PROCESSED_TABLES + PRESENTATION_TABLES:
            if self.exists(spark, table):
                db = self.processed_db if self.layer_of(table) == "processed" else self.presentation_db
                columns = [
                    f"CAST(`{c}` AS {_PARTITION_TYPES[c]}) AS `{c}`" if c in _PARTITION_TYPES else f"`{c}`"
                    for c in self.read(spark, table).columns
                ]
                spark.sql(
                    f"CREATE OR REPLACE VIEW {db}.{table} AS "
                    f"SELECT {', '.join(columns)} FROM parquet.`{self.path(table)}`"
                )
                names.append(f"{db}.{table}")
        return names
