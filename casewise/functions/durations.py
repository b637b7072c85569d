"""Durations counted in whole-second boundaries, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds are counted from a fixed early instant so both ends are positive and
# the integer division floors them.
_EPOCH = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def epoch_seconds(c: Column) -> Column:
    return F.timestamp_diff("SECOND", F.expr(_EPOCH), c)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` after cutting both to whole seconds."""
    return epoch_seconds(end) - epoch_seconds(start)


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)
