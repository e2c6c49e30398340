"""Stored tables: Parquet folders written by path.

Partitioned writes replace only the partitions present in the batch
(dynamic overwrite, set per write rather than on the session), and the
keyed upserts read back only the partitions the batch touches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.merge import require_unique_keys, selective_merge, upsert_rows


# Independent writes of one phase are submitted from this many driver
# threads at once; Spark schedules their jobs side by side, which keeps the
# executors busy while small tables commit.
PARALLEL_WRITES = 4


def run_together(steps: list[Callable[[], None]], workers: int = PARALLEL_WRITES) -> None:
    """Run independent write steps concurrently; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for f in [pool.submit(step) for step in steps]:
            f.result()


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds the files of a table."""
    try:
        # With a schema given, no file is opened to find one.
        return bool(spark.read.schema("any STRING").parquet(path).inputFiles())
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a stored table; a declared schema pins partition column types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table (all partitions)."""
    if partition_by:
        df = df.repartition(*partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df``; create the table if absent.

    Rows are clustered by the partition column first, so each partition is
    written by one task into a few large files instead of one small file per
    task.
    """
    (
        df.repartition(partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


# Folder name that Spark gives to the partition of NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def clear_partitions(
    spark: SparkSession, path: str, partition_col: str, values: Sequence, schema: T.StructType
) -> None:
    """Empty the given partitions of a table.

    Dynamic overwrite leaves a partition alone when no rows are written to
    it, so a partition whose last row was deleted is replaced here by an
    empty one through a static overwrite of that partition's folder.
    """
    data_schema = T.StructType([f for f in schema.fields if f.name != partition_col])
    for v in values:
        empty = spark.createDataFrame([], data_schema)
        folder = NULL_PARTITION if v is None else v
        empty.coalesce(1).write.mode("overwrite").parquet(f"{path}/{partition_col}={folder}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a Parquet folder and read it back: a lineage cut that
    leaves no trace of the old plan, for loops that feed a result back in."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def touched_partitions(target: DataFrame, source: DataFrame, partition_col: str) -> DataFrame:
    """Target rows in the partitions the source writes to."""
    touched = source.select(partition_col).distinct()
    return target.join(touched, partition_col, "left_semi")


# So many keys of new rows are sent to every task of an upsert; their rows are then found in one pass over the table.
FEW_KEYS = 100_000


def partition_values(df: DataFrame, partition_col: str) -> list:
    """The partitions that ``df`` writes to; there is one folder for each."""
    return [r[0] for r in df.select(partition_col).distinct().collect()]


def upsert(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_col: str,
    schema: T.StructType | None = None,
    validate: bool = True,
    without: DataFrame | None = None,
    group: str | None = None,
) -> None:
    """Keyed upsert into a partitioned Parquet table.

    Matched rows are replaced whole, new keys inserted, other rows and
    untouched partitions left as they are.  The source must carry every
    target column and unique, non-NULL keys; ``validate`` checks that with
    one aggregation (callers whose source comes out of a keyed dedupe may
    skip it).  Rows that match ``without`` on its columns replace older rows of
    their key like any other, but are not stored themselves.  ``group`` names a
    key column of few values: stored rows with values that the source does not
    have are kept without a look at their keys, which saves a shuffle of the table
    when the source is large.
    """
    if validate:
        require_unique_keys(source, keys)
    merged, emptied = source, []
    stored = table_exists(spark, path)
    if stored:
        sizes = {r[0]: r[1] for r in source.groupBy(partition_col).count().collect()}
        touched = list(sizes)
        current = read_table(spark, path, schema or source.schema).where(F.col(partition_col).isin(touched))
        if sum(sizes.values()) <= FEW_KEYS:
            kept = current.join(F.broadcast(source.select(*keys)), list(keys), "left_anti").select(*source.columns)
            merged = kept.unionByName(source)
        elif group is None:
            merged = upsert_rows(current, source, keys)
        else:
            groups = F.broadcast(source.select(group).distinct())
            merged = upsert_rows(current.join(groups, group, "left_semi"), source, keys).unionByName(
                current.join(groups, group, "left_anti")
            )
    if without is not None:
        merged = merged.join(without, without.columns, "left_anti").select(source.columns)
        if stored:
            # Only a partition whose new rows are all left out can become empty.
            new = partition_values(source.join(without, without.columns, "left_anti"), partition_col)
            doubtful = [v for v in touched if v is not None and v not in new]
            if doubtful:
                left = partition_values(merged.where(F.col(partition_col).isin(doubtful)), partition_col)
                emptied = [v for v in doubtful if v not in left]
    overwrite_partitions(merged, path, partition_col)
    clear_partitions(spark, path, partition_col, emptied, source.schema)


def selective_upsert(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    update_cols: Sequence[str],
    partition_col: str,
    schema: T.StructType,
    now: Column,
    validate: bool = True,
) -> None:
    """Selective merge into a declared, partitioned table, created if absent."""
    if validate:
        require_unique_keys(source, keys)
    if table_exists(spark, path):
        target = read_table(spark, path, schema)
    else:
        target = spark.createDataFrame([], schema)
    current = target.where(F.col(partition_col).isin(partition_values(source, partition_col)))
    merged = selective_merge(current, source, keys, update_cols, now)
    overwrite_partitions(merged.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), path, partition_col)
