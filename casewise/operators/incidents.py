"""Requests that probably describe the same incident.

Several people report one broken hydrant. Their requests have the same type and ZIP code and
follow each other closely, which keys cannot show.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise import config
from casewise.operators.timeline import with_adjacent, with_latest

PLACE = ["complaint_type", "incident_zip"]


def incident_groups(staged: DataFrame, minutes: int = 60) -> DataFrame:
    """One row per request: ``unique_key``, its ``incident_key``, ``started_at_utc`` and ``n_requests``.

    Requests of one type and ZIP code at most ``minutes`` apart are one incident, as are those
    connected through others. The earliest request names it, of equal times the one with the
    smallest key. Requests without a type, ZIP code or creation time are incidents of their own.

    One type and ZIP code may hold much of the table, so its requests are reduced to their
    distinct times before anything is sorted.
    """
    placed = (F.col("complaint_type") != config.UNSPECIFIED) \
        & F.col("incident_zip").isNotNull() & F.col("created_at_utc").isNotNull()
    requests = staged.select("unique_key", *PLACE, F.col("created_at_utc").alias("at"),
                             F.coalesce(placed, F.lit(False)).alias("placed"))
    times = requests.where("placed").groupBy(*PLACE, "at").agg(F.min("unique_key").alias("first_key"), F.count("*").alias("n"))
    times = with_adjacent(times, PLACE, F.col("at"), "before")
    connected = F.coalesce(F.col("at") - F.col("before") <= dt.timedelta(minutes=minutes), F.lit(False))
    times = with_latest(times, PLACE, F.when(~connected, F.col("at")), "started")
    incidents = times.groupBy(*PLACE, "started").agg(
        F.max(F.when(F.col("at") == F.col("started"), F.col("first_key"))).alias("incident_key"),
        F.sum("n").alias("n_requests"))
    named = times.select(*PLACE, "at", "started").join(incidents, [*PLACE, "started"])
    grouped = requests.where("placed").join(named, [*PLACE, "at"]).select(
        "unique_key", "incident_key", F.col("started").alias("started_at_utc"), "n_requests")
    alone = requests.where("NOT placed").select(
        "unique_key", F.col("unique_key").alias("incident_key"), F.col("at").alias("started_at_utc"),
        F.lit(1).cast("long").alias("n_requests"))
    return grouped.unionByName(alone)
