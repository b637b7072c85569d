"""Repairing the drift between the warehouse and its source.

Reconciliation lists requests that the warehouse missed or that were removed upstream. The
repair loads the missing ones of the window, refreshes outdated ones and deletes the removed
ones. Doing it again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.parse import safe_timestamp
from casewise.schema import KEYED_FIELDS, WAREHOUSE_FIELDS
from casewise.sources.exports import write_json


def drift_repair(target: DataFrame, source: DataFrame, window_start, now: dt.datetime, run_id: str) -> DataFrame:
    """The repaired table with ``action`` per row: loaded, refreshed, deleted or NULL for unchanged.

    ``window_start`` is a text column value; source requests created before it are not loaded.
    """
    theirs = source.select(F.struct(*KEYED_FIELDS).alias("new"), F.col("unique_key").alias("_key"))
    both = target.join(theirs, target.unique_key == F.col("_key"), "full_outer")
    ours, there = target.unique_key.isNotNull(), F.col("_key").isNotNull()
    newer = F.coalesce(F.col("new._sys_updated_at") > F.col("_sys_updated_at"),
                       F.col("new._sys_updated_at").isNotNull() & F.col("_sys_updated_at").isNull())
    in_window = safe_timestamp(F.col("new.created_date")) >= safe_timestamp(window_start)
    action = (F.when(ours & ~there, "deleted").when(ours & newer, "refreshed")
              .when(~ours & F.coalesce(in_window, F.lit(False)), "loaded"))
    rows = both.select("*", action.alias("action"), ours.alias("_ours")).where("_ours OR action IS NOT NULL")
    taken = F.coalesce(F.col("action").isin("loaded", "refreshed"), F.lit(False))
    clock = F.lit(now).cast("timestamp_ntz")
    either = lambda fresh, old: F.when(taken, fresh).otherwise(F.col(old)).alias(old)
    return rows.select(
        *[either(F.col(f"new.{f}"), f) for f in KEYED_FIELDS],
        F.coalesce("_first_loaded_at", clock).alias("_first_loaded_at"),
        either(clock, "_last_loaded_at"), either(F.lit(run_id), "_last_run_id"),
        (F.coalesce("_load_count", F.lit(0)) + taken.cast("int")).alias("_load_count"), "action")


def write_repair(spark: SparkSession, repaired: DataFrame, root: str) -> DataFrame:
    """Write the table and a count of each action; returns the written table."""
    repaired.write.parquet(f"{root}/repaired")
    rows = spark.read.parquet(f"{root}/repaired")
    table = rows.where("action IS NULL OR action != 'deleted'").select(*WAREHOUSE_FIELDS)
    write_json(rows.where("action IS NOT NULL").groupBy("action").count(), f"{root}/actions")
    return table
