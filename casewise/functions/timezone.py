"""Wall-clock to UTC conversion that is right on both daylight-saving changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewise import config


def utc_now() -> Column:
    """The query's start as a naive UTC time, whatever the session's time zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz"))


def local_to_utc(c: Column, zone: str = config.LOCAL_ZONE) -> Column:
    """Read a naive local time in ``zone`` and return the naive UTC instant.

    A skipped local time (clocks going forward) is read with the standard
    offset. A repeated local time (clocks going back) takes the later instant,
    the standard-time reading: Spark resolves it to the earlier one, so when the
    instant one hour later still shows the same wall-clock time, that one is used.
    """
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), c)
    later = utc + F.expr("INTERVAL 1 HOUR")
    same_wall_clock = F.convert_timezone(F.lit("UTC"), F.lit(zone), later) == c
    return F.when(same_wall_clock, later).otherwise(utc)
