"""Enriched layer: the data's own snapshot clock, lifecycle flags and durations.

The snapshot clock is the latest UTC creation time in the data, not the wall
clock, so ages are reproducible. It is a one-row aggregate attached as a
scalar subquery: computed once per query and read as a constant by every task,
and pruned away entirely when a query does not use it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise import config
from casewise.functions.durations import whole_seconds_between


def snapshot_clock(staged: DataFrame) -> DataFrame:
    return staged.agg(F.max("created_at_utc").alias("snapshot_at_utc"))


def is_closed(status: Column) -> Column:
    return status == F.lit(config.CLOSED_STATUS)


def is_open(status: Column) -> Column:
    return ~status.isin(config.CLOSED_STATUS, config.UNSPECIFIED)


def lifecycle_flags(staged: DataFrame) -> DataFrame:
    return staged.select(
        "unique_key",
        F.to_date("created_at").alias("created_day"),
        is_closed(F.col("status")).alias("is_closed"),
        is_open(F.col("status")).alias("is_open"),
    )


def resolution_hours_expr() -> Column:
    closed = is_closed(F.col("status")) & F.col("closed_at_utc").isNotNull()
    secs = whole_seconds_between(F.col("created_at_utc"), F.col("closed_at_utc"))
    return F.when(closed, secs.cast("double") / F.lit(3600.0))


def open_age_days_expr(snapshot: Column) -> Column:
    secs = whole_seconds_between(F.col("created_at_utc"), snapshot)
    return F.when(is_open(F.col("status")), secs.cast("double") / F.lit(86400.0))


def resolution_hours(staged: DataFrame) -> DataFrame:
    return staged.select("unique_key", resolution_hours_expr().alias("resolution_hours"))


def snapshot_value(staged: DataFrame):
    """The snapshot clock as a literal column (NULL for no rows)."""
    value = snapshot_clock(staged).first()[0]
    return F.lit(value).cast("timestamp_ntz")


def open_age_days(staged: DataFrame) -> DataFrame:
    snapshot = snapshot_value(staged)
    return staged.select("unique_key", open_age_days_expr(snapshot).alias("open_age_days"))


ENRICHED_EXTRA = ["snapshot_at_utc", "created_day", "is_closed", "is_open",
                  "resolution_hours", "open_age_days"]


def enriched_requests(staged: DataFrame) -> DataFrame:
    snapshot = snapshot_clock(staged).scalar()
    return staged.withColumn("snapshot_at_utc", snapshot).select(
        "*",
        F.to_date("created_at").alias("created_day"),
        is_closed(F.col("status")).alias("is_closed"),
        is_open(F.col("status")).alias("is_open"),
        resolution_hours_expr().alias("resolution_hours"),
        open_age_days_expr(F.col("snapshot_at_utc")).alias("open_age_days"),
    )
