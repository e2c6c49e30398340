"""Column expressions shared by the jobs; all are built-in Spark functions."""

from paddock.functions.columns import (
    audit_columns,
    full_name,
    lap_time_ms,
    position_score,
    race_bucket,
    race_timestamp,
    stop_duration_ms,
)

__all__ = [
    "audit_columns",
    "full_name",
    "lap_time_ms",
    "position_score",
    "race_bucket",
    "race_timestamp",
    "stop_duration_ms",
]
