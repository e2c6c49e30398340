"""Reads the tables that the queries of this package work on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.session import fresh_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder; the folder may be in any store Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a fresh folder under the cluster's shared folder and read it again.

    Later steps then start from the files: they neither repeat the work nor
    depend on any single executor.
    """
    path = fresh_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def number_rows(frame: DataFrame, *order: Column, name: str) -> DataFrame:
    """Add the column ``name``: each row's number, from 1, in the given order.

    Rows are sorted in ranges, so no task holds more than a part of them; each
    range then needs only the number of rows in those before it.
    """
    ranges = frame.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = store(ranges.withColumn("__at", F.monotonically_increasing_id()), "numbered-rows")
    # The upper bits hold the number of the range, the lower 33 that of the row in it.
    part = F.shiftright("__at", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count("*").alias("__size"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("__part", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__before"))
    # One row for each range, so few enough for every task.
    number = F.col("__before") + F.col("__at").bitwiseAND(2**33 - 1) + 1
    return placed.join(F.broadcast(before), part == F.col("__part")).select(*(F.col(f"`{c}`") for c in frame.columns), number.alias(name))
