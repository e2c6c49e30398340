"""Scalar column expressions.

Everything here is a composition of ``pyspark.sql.functions`` so it stays in
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def full_name(forename: Column, surname: Column) -> Column:
    """Forename, one space, surname, exactly as delivered; NULL if either part is NULL."""
    return F.concat(forename, F.lit(" "), surname)


def race_timestamp(date: Column, time: Column) -> Column:
    """Race date and start time read together as ``yyyy-MM-dd HH:mm:ss``.

    NULL when either part is NULL or the time text is not exactly ``HH:mm:ss``
    (``\\N``, ``TBC``, ``14h00``, ``25:00:00``, a leading space).  Never raises,
    so one bad row cannot fail a load.
    """
    well_formed = time.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    text = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), time)
    return F.when(well_formed, F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)))


def audit_columns(data_source: str, file_date: str | Column, now: Column | None = None) -> dict:
    """Lineage columns every processed row carries: load time, source and drop."""
    fd = file_date if isinstance(file_date, Column) else F.lit(file_date)
    return {
        "ingestion_date": now if now is not None else F.current_timestamp(),
        "data_source": F.lit(data_source),
        "file_date": fd,
    }


def race_bucket(race_id: Column, width: int) -> Column:
    """Storage partition of a race-keyed row: ``floor(race_id / width)``.

    It depends only on the race id, which is part of every race-keyed merge
    key, so an update never moves a row to another partition.
    """
    return F.floor(race_id / F.lit(width)).cast("bigint")


def position_score(position: Column, cutoff: int = 10) -> Column:
    """Score of a finishing position: first scores ``cutoff``, ``cutoff``-th scores 1."""
    return (F.lit(cutoff + 1) - position).cast("int")


def _clock_ms(text: Column, pattern: str, with_minutes: bool) -> Column:
    """Milliseconds of a time whose groups are minutes (if any), seconds and thousandths."""
    parts = [F.regexp_extract(text, pattern, i + 1).try_cast("int").cast("bigint") for i in range(2 + with_minutes)]
    minutes = parts[0] * 60000 if with_minutes else F.lit(0)
    return F.when(text.rlike(pattern), (minutes + parts[-2] * 1000 + parts[-1]).try_cast("int"))


def lap_time_ms(text: Column) -> Column:
    """Milliseconds of an ``M:SS.mmm`` lap time after trimming spaces.

    NULL for other text and for times that do not fit an INT.
    """
    return _clock_ms(F.trim(text), r"^([0-9]+):([0-9]{2})\.([0-9]{3})\z", True)


def stop_duration_ms(text: Column) -> Column:
    """Milliseconds of a pit-stop duration: ``S.mmm`` or ``M:SS.mmm``.

    NULL for other text and for durations that do not fit an INT.
    """
    return F.coalesce(
        _clock_ms(text, r"^([0-9]+)\.([0-9]{3})\z", False),
        _clock_ms(text, r"^([0-9]+):([0-9]{2})\.([0-9]{3})\z", True),
    )
