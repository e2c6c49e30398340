"""Keep one row per key, chosen by an explicit order.

``row_number() ... == 1`` is planned by Catalyst as a window with a group
limit, which trims each key to its best row before the shuffle, so a key
with many repeats does not ship them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__keep_rn"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (NULLs form one group): the first row under ``order``.

    ``order`` should end in enough columns to make the choice deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str = "file_date") -> DataFrame:
    """The row of each key from its latest version; versions must be unique per key."""
    return keep_first(df, keys, [F.col(version_col).desc()])


def full_row_order(df: DataFrame, first: Sequence[Column], skip: Sequence[str] = ()) -> list[Column]:
    """``first`` followed by every other column ascending, for a total order."""
    used = set(skip)
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in used]
    return list(first) + rest
