"""Keyed merges expressed as joins, for tables kept as plain Parquet.

Parquet has no ``MERGE``; an upsert is the target minus the source's keys,
plus the source.  That equals ``MERGE ... UPDATE SET * / INSERT *`` only when
the source keys are unique and non-NULL, which :func:`require_unique_keys`
enforces before any write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MergeKeyError(ValueError):
    """The merge source has NULL or repeated keys."""


def require_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise unless every key is non-NULL and appears once in ``source``.

    One aggregation pass; only two counters reach the driver.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    stats = (
        source.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.max(null_key.cast("int")).alias("null_key"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("n") > 1, 1).otherwise(0)), F.lit(0)).alias("dups"),
            F.coalesce(F.sum("null_key"), F.lit(0)).alias("nulls"),
        )
        .first()
    )
    if stats["nulls"]:
        raise MergeKeyError(f"merge source has NULL values in key {list(keys)}")
    if stats["dups"]:
        raise MergeKeyError(f"merge source has {stats['dups']} repeated keys {list(keys)}")


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched target rows take all source values, new keys are added, the rest stay."""
    kept = target.join(source.select(*keys), list(keys), "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns), allowMissingColumns=False)


def selective_merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    now: Column,
    created_col: str = "created_date",
    updated_col: str = "updated_date",
) -> DataFrame:
    """A merge that updates only ``update_cols`` on a match.

    Matched rows take the listed columns from the source and stamp
    ``updated_col``; unmatched source rows are inserted with ``created_col``
    stamped and ``updated_col`` NULL; other columns keep their first values.
    Presence flags decide each branch, so an update to NULL is kept.
    """
    t = target.withColumn("__in_t", F.lit(True))
    s = source.withColumn("__in_s", F.lit(True))
    joined = t.alias("t").join(s.alias("s"), list(keys), "full_outer")
    in_t = F.coalesce(F.col("__in_t"), F.lit(False))
    in_s = F.coalesce(F.col("__in_s"), F.lit(False))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c == created_col:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(now).alias(c))
        elif c == updated_col:
            out.append(F.when(in_t & in_s, now).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return joined.select(*out)


def join_with_nulls(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys of equal names where NULL equals NULL; the left side's keys are kept."""
    renamed = right.withColumnsRenamed({k: f"__right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"__right_{k}")) for k in keys]
    return left.join(renamed, same, how).drop(*(f"__right_{k}" for k in keys))
