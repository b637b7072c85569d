"""How requests and backlogs developed, which the warehouse's latest versions don't show."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions.parse import system_timestamp
from casewise.functions.text import trim_spaces
from casewise.operators.staging import label_or_unspecified
from casewise.operators.timeline import with_adjacent, with_latest


def status_history(target: DataFrame, rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per request and time during which it had one status.

    Versions come from the table and from all deliveries not marked as out of date. Those
    of one time are reduced to one row before anything is sorted, and no task sorts more than
    a day of one request.
    """
    fresh = deliveries.where(F.coalesce(F.lower(trim_spaces(F.col("stale_flag"))) != "true", F.lit(True)))
    fields = ["unique_key", "_sys_updated_at", "status"]
    versions = target.select(fields).unionByName(
        rows.join(fresh.select("delivery_id").distinct(), "delivery_id", "left_semi").select(fields))
    at_time = (versions.select("unique_key", system_timestamp(F.col("_sys_updated_at")).alias("at"),
                               label_or_unspecified(F.col("status")).alias("status"))
               .where("at IS NOT NULL").groupBy("unique_key", "at").agg(F.max("status").alias("status")))
    key = ["unique_key"]
    at_time = with_adjacent(at_time, key, F.col("status"), "before")
    changed = F.coalesce(F.col("status") != F.col("before"), F.lit(True))
    intervals = (with_latest(at_time, key, F.when(changed, F.col("at")), "valid_from")
                 .groupBy("unique_key", F.col("valid_from").alias("at"))
                 .agg(F.any_value("status").alias("status"), F.count("*").alias("n_versions")))
    return with_adjacent(intervals, key, F.col("at"), "valid_to", later=True).select(
        "unique_key", F.col("at").alias("valid_from"), "valid_to", "status", "n_versions")


def backlog_history(enriched: DataFrame) -> DataFrame:
    """Requests created, closed and open at the end of every day, per agency.

    Requests that are neither open nor closed at a known time are left out. An open request
    counts as never closed.
    """
    counted = enriched.where(F.col("is_open") | (F.col("is_closed") & F.col("closed_at").isNotNull())).select(
        "agency", "created_day", F.when(~F.col("is_open"), F.to_date("closed_at")).alias("closed_day"))
    created = F.struct(F.col("created_day").alias("day"), F.lit(1).alias("created"), F.lit(0).alias("closed"))
    closed = F.struct(F.col("closed_day").alias("day"), F.lit(0).alias("created"), F.lit(1).alias("closed"))
    per_day = (counted.select("agency", F.explode(F.array(created, closed)).alias("e")).where("e.day IS NOT NULL")
               .groupBy("agency", F.col("e.day").alias("day"))
               .agg(F.sum("e.created").alias("n_created"), F.sum("e.closed").alias("n_closed")))
    first, last = (counted.agg(f("created_day")).scalar() for f in (F.min, F.max))
    every = per_day.select("agency").distinct().select("agency", F.explode(F.sequence(first, last)).alias("day"))
    upto = Window.partitionBy("agency").orderBy("day")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return every.join(per_day, ["agency", "day"], "left").select(
        "day", "agency", zero("n_created"), zero("n_closed")).withColumn(
        "n_open", F.sum(F.col("n_created") - F.col("n_closed")).over(upto))
