"""Session settings and the shared work folder.

Jobs that write tables or cut lineage need a folder every executor can reach.
That folder is the cluster's ``spark.checkpoint.dir``; it is read from the
session, never invented here.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, AQE for runtime re-planning
# (partition coalescing, skew-join splitting, broadcast demotion), and
# dynamic partition overwrite for keyed upserts.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs assume (time zone, AQE, dynamic overwrite)."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


LISTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"


@contextmanager
def folders_listed_by_driver(spark: SparkSession, folders: int = 1000) -> Iterator[None]:
    """Find the files of tables with up to so many partitions without a Spark job for each read.

    The session's own setting holds again afterwards.
    """
    before = spark.conf.get(LISTING)
    spark.conf.set(LISTING, str(max(folders, int(before))))
    try:
        yield
    finally:
        spark.conf.set(LISTING, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a machine-local fallback would break on
    a cluster, where tasks run on other hosts.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
