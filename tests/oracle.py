"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

RAW_TABLES = (
    "raw_circuits", "raw_races", "raw_constructors", "raw_drivers", "raw_results",
    "raw_pit_stops", "raw_lap_times", "raw_qualifying", "erasure_requests", "events",
)


def duck_rows(raw_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = Path(raw_dir, f"{t}.parquet")
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path / '*.parquet' if path.is_dir() else path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row: tuple) -> tuple:
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", x) for x in row)


def same_rows(spark_df, raw_dir: str, sql: str, columns: list[str] | None = None) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows (floats to 6 places)."""
    cols = columns or spark_df.columns
    left = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    dcols, drows = duck_rows(raw_dir, sql)
    idx = [dcols.index(c) for c in cols]
    right = [tuple(_norm(r[i]) for i in idx) for r in drows]
    left.sort(key=_key)
    right.sort(key=_key)
    if left == right:
        return True, ""
    only_l = [r for r in left if r not in right][:5]
    only_r = [r for r in right if r not in left][:5]
    return False, f"spark={len(left)} sql={len(right)} spark-only={only_l} sql-only={only_r}"
