"""Calendar dates from epoch seconds, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC: the range Spark dates cover.
_FIRST_SECOND = -62135596800
_LAST_SECOND = 253402300799


def _in_range(seconds: Column) -> Column:
    return seconds.between(F.lit(_FIRST_SECOND), F.lit(_LAST_SECOND))


def utc_date(seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds; NULL stays NULL.

    Pure integer arithmetic: no time-zone lookup and no timestamp cast.
    Seconds outside the years 1-9999 give NULL instead of failing the job.
    """
    days = F.floor(seconds / F.lit(86400)).cast("int")
    return F.when(_in_range(seconds), F.date_from_unix_date(days))


def local_date(seconds: Column, zone: str = "UTC") -> Column:
    """The date a wall clock in ``zone`` shows ``seconds`` after the epoch (UTC).

    ``zone`` is a region id such as ``America/Santiago`` (daylight saving
    included) or a fixed offset.
    """
    if zone.upper() in ("UTC", "Z", "GMT", "+00:00", "ETC/UTC"):
        return utc_date(seconds)
    inside = _in_range(seconds + F.lit(86400)) & _in_range(seconds - F.lit(86400))
    wall_utc = F.timestamp_add("SECOND", F.when(inside, seconds), F.expr(_EPOCH_NTZ))
    wall_local = F.convert_timezone(F.lit("UTC"), F.lit(zone), wall_utc)
    return wall_local.cast("date")


def offset_seconds(offset: Column) -> Column:
    """Seconds east of UTC from a ``+HH:MM`` or ``-HH:MM`` offset; NULL for any other text."""
    size = F.substring(offset, 2, 2).try_cast("int") * 3600 + F.substring(offset, 5, 2).try_cast("int") * 60
    signed = F.when(F.substring(offset, 1, 1) == "-", -size).otherwise(size)
    return F.when(offset.rlike(r"^[+-][0-9]{2}:[0-9]{2}\z"), signed)


def utc_hour(seconds: Column) -> Column:
    """Start of the UTC hour that holds the epoch seconds; NULL outside the years 1-9999."""
    return F.timestamp_seconds(F.when(_in_range(seconds), F.floor(seconds / F.lit(3600)) * 3600))
