"""Raw deliveries.

Each of the eight datasets arrives in dated drops; ``file_date``
(``yyyy-MM-dd``) names the drop a row came in.  Deliveries are read with
their declared schemas, either from a raw table that holds every drop (one
Parquet folder per dataset with a ``file_date`` column) or from the dated
files of one drop (``<root>/<file_date>/<file>``) in the delivery format.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Delivery:
    """How one raw dataset is delivered."""

    name: str        # dataset name, e.g. "results"
    schema: str      # declared DDL of the delivered columns, in file order
    file: str        # file or folder name inside a drop
    fmt: str         # csv | json | json_multiline | csv_folder | json_folder

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def struct(self) -> T.StructType:
        return T.DataType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.struct.fields]


# Declared schemas of the eight deliveries (column names are the delivery's own).
DELIVERIES: dict[str, Delivery] = {
    d.name: d
    for d in [
        Delivery(
            "circuits",
            "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
            "lat DOUBLE, lng DOUBLE, alt INT, url STRING",
            "circuits.csv",
            "csv",
        ),
        Delivery(
            "races",
            "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
            "time STRING, url STRING",
            "races.csv",
            "csv",
        ),
        Delivery(
            "constructors",
            "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
            "constructors.json",
            "json",
        ),
        Delivery(
            "drivers",
            "driverId BIGINT, driverRef STRING, number INT, code STRING, "
            "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING",
            "drivers.json",
            "json",
        ),
        Delivery(
            "results",
            "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
            "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
            "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
            "fastestLapSpeed FLOAT, statusId STRING",
            "results.json",
            "json",
        ),
        Delivery(
            "pit_stops",
            "raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, "
            "milliseconds INT",
            "pit_stops.json",
            "json_multiline",
        ),
        Delivery(
            "lap_times",
            "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
            "lap_times",
            "csv_folder",
        ),
        Delivery(
            "qualifying",
            "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
            "position INT, q1 STRING, q2 STRING, q3 STRING",
            "qualifying",
            "json_folder",
        ),
    ]
}


def read_raw(spark: SparkSession, raw_dir: str, dataset: str) -> DataFrame:
    """All drops of one dataset from its raw table, typed to the declared schema.

    Only the declared columns plus ``file_date`` are selected, so the scan
    reads no others; a column of another type is cast to the declared one.
    """
    d = DELIVERIES[dataset]
    df = spark.read.parquet(f"{raw_dir}/{d.raw_table}.parquet")
    cols = [F.col("file_date").cast("string").alias("file_date")]
    cols += [F.col(f.name).cast(f.dataType).alias(f.name) for f in d.struct.fields]
    return df.select(*cols)


def read_drop(spark: SparkSession, raw_dir: str, dataset: str, file_date: str) -> DataFrame:
    """One drop of one dataset from its raw table (the filter reaches the scan)."""
    return read_raw(spark, raw_dir, dataset).where(F.col("file_date") == F.lit(file_date))


def read_erasure_requests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Requests to erase a driver's records."""
    return spark.read.parquet(f"{raw_dir}/erasure_requests.parquet").select(
        F.col("request_id").cast("bigint"),
        F.col("driver_id").cast("bigint"),
        F.col("requested_at").cast("timestamp"),
        F.col("reason").cast("string"),
    )


def last_drop_rows(df: DataFrame) -> DataFrame:
    """Rows of the latest drop of a snapshot dataset.

    The latest ``file_date`` is found by an aggregate and matched with a semi
    join against that one-row result, so nothing is collected to the driver.
    """
    latest = df.agg(F.max("file_date").alias("file_date"))
    return df.join(latest, "file_date", "left_semi")


def drop_dates(df: DataFrame) -> list[str]:
    """The distinct drop dates in ascending order (one short list per dataset)."""
    return [r["file_date"] for r in df.select("file_date").distinct().orderBy("file_date").collect()]


# --- dated file deliveries -------------------------------------------------


def delivery_path(root: str, file_date: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{file_date}/{DELIVERIES[dataset].file}"


# An unquoted empty field is NULL and a quoted one is empty text, so no text can
# stand for NULL: the marker that Spark needs for it is one that no text holds.
# Quotes inside a field are doubled; a field may hold line breaks.
CSV_OPTIONS = {"nullValue": "\u0000", "escape": '"', "multiLine": "true"}
_FORMATS = {
    "csv": ("csv", CSV_OPTIONS | {"header": "true"}),
    # Folders hold lap times, whose fields have no line breaks, so large files can be read in parts.
    "csv_folder": ("csv", CSV_OPTIONS | {"header": "false", "multiLine": "false"}),
    "json": ("json", {}),
    "json_multiline": ("json", {"multiLine": "true"}),
    "json_folder": ("json", {"multiLine": "true"}),
}


def read_delivery(spark: SparkSession, root: str, dataset: str, file_date: str) -> DataFrame:
    """Read one dated delivery in its own format with its declared schema.

    CSV binds columns by position and JSON by exact field name; every field
    is nullable.  The drop date is attached as ``file_date``.  A dataset that
    the drop does not bring has no rows.
    """
    d = DELIVERIES[dataset]
    fmt, options = _FORMATS[d.fmt]
    try:
        df = spark.read.schema(d.struct).options(**options).format(fmt).load(delivery_path(root, file_date, dataset))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], d.struct)
    return df.select(F.lit(file_date).alias("file_date"), *d.columns)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header and types inferred from the data.

    For inspection only: inference costs an extra pass and guesses (a clean
    ``HH:mm:ss`` column becomes a timestamp on today's date), so the loads
    always bind the declared schemas instead.
    """
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def scan_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file as untyped text columns ``_c0, _c1, ...``; a header line is data."""
    return spark.read.option("header", False).csv(path)


def register_raw_tables(spark: SparkSession, raw_dir: str, database: str = "raw") -> list[str]:
    """Expose the eight raw tables as SQL tables over their files, copying nothing.

    Each table is declared with ``file_date`` and the delivery's own columns.
    Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for d in DELIVERIES.values():
        name = f"{database}.{d.raw_table}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"CREATE TABLE {name} (file_date STRING, {d.schema}) USING parquet "
            f"LOCATION '{raw_dir}/{d.raw_table}.parquet'"
        )
        names.append(name)
    return names


def register_delivery_tables(spark: SparkSession, root: str, file_date: str, database: str = "landing") -> list[str]:
    """Expose one drop's delivered CSV and JSON files as typed SQL tables, in place."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for d in DELIVERIES.values():
        fmt, options = _FORMATS[d.fmt]
        name = f"{database}.{d.name}"
        listed = ", ".join(f"{key} '{value}'" for key, value in options.items())
        opts = f" OPTIONS ({listed})" if options else ""
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"CREATE TABLE {name} ({d.schema}) USING {fmt}{opts} "
            f"LOCATION '{delivery_path(root, file_date, d.name)}'"
        )
        names.append(name)
    return names
