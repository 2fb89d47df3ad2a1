"""Calendar columns derived from epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def rating_date(rated_at: Column, time_zone: str = "UTC") -> Column:
    """Calendar day of an epoch-seconds value in ``time_zone``, daylight saving included.

    Counts whole days after 1970-01-01, which is exact and free of the session time
    zone.  Millisecond values given by mistake land in years beyond 9999 and
    are kept as such; null stays null.
    """
    if time_zone != "UTC":
        rated_at = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(rated_at), time_zone))
    days = F.floor(rated_at / F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(days.try_cast("int"))


def rating_year(date: Column) -> Column:
    """Calendar year of a date, as a 32-bit integer."""
    return F.year(date)


def with_calendar(df: DataFrame, source: str = "rated_at", time_zone: str = "UTC") -> DataFrame:
    """Append ``rating_date`` and ``rating_year`` computed from ``source``."""
    day = rating_date(F.col(source), time_zone)
    return df.withColumns({"rating_date": day, "rating_year": rating_year(day)})
