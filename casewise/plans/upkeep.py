"""Marts kept up to date from the requests that a load changed.

Beside the three marts, a build keeps the number of requests per agency, type, creation time,
state and duration. A changed request takes its old version's counts back and adds those of
its new one. Ages and the resolution cohort follow from the counts, so they move with the
snapshot clock although most requests did not change; no unchanged request is read or parsed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise import config
from casewise.functions.durations import whole_seconds_between
from casewise.operators import enrich, marts, staging
from casewise.plans.build import MART_NAMES, current_build, publish

VOLUME_KEYS = ["created_day", "borough", "complaint_type"]
AGE_KEYS = ["agency", "complaint_type", "created_at_utc", "is_open", "resolution_hours"]


def contributions(raw: DataFrame, sign: int = 1) -> DataFrame:
    """What each request adds to the counts, or takes back with a ``sign`` of -1."""
    return staging.staged_requests(raw).select(
        F.to_date("created_at").alias("created_day"), "borough", "complaint_type", "agency", "created_at_utc",
        enrich.is_open(F.col("status")).alias("is_open"), enrich.resolution_hours_expr().alias("resolution_hours"),
        F.lit(sign).cast("long").alias("n"))


def changes(before: DataFrame, after: DataFrame, run_id: str) -> DataFrame:
    """The contributions that differ between the table before and after the run.

    Rows of the old table that are not in the new one as another run left them were replaced or deleted.
    Rows are told apart by key and creation date, since keys can repeat.
    """
    by_run = F.col("_last_run_id").eqNullSafe(run_id)
    untouched = after.where(~by_run).select(F.col("unique_key").alias("_key"), F.col("created_date").alias("_date"))
    gone = before.join(untouched, F.col("unique_key").eqNullSafe(F.col("_key"))
                       & F.col("created_date").eqNullSafe(F.col("_date")), "left_anti")
    return contributions(gone, -1).unionByName(contributions(after.where(by_run)))


def summed(rows: DataFrame, keys: list[str], count: str = "n") -> DataFrame:
    """Counts per key; groups left without requests disappear."""
    return rows.groupBy(*keys).agg(F.sum("n").alias(count)).where(F.col(count) != 0)


def write_build(spark: SparkSession, volume: DataFrame, ages: DataFrame, runs: DataFrame, root: str) -> str:
    """Write counts and marts to a new folder and make them current in one step."""
    build = f"{root}/builds/{uuid.uuid4().hex}"
    ages.write.parquet(f"{build}/ages")
    ages = spark.read.parquet(f"{build}/ages")
    ages = ages.withColumn("snapshot", ages.agg(F.max("created_at_utc")).scalar())
    old_enough = F.col("created_at_utc") <= F.col("snapshot") - F.make_dt_interval(F.lit(config.RESOLUTION_MIN_AGE_DAYS))
    cohort = ages.where(old_enough & (F.col("is_open") | F.col("resolution_hours").isNotNull())).withColumn(
        "hours", F.when(F.col("is_open"), F.lit(marts.INF)).otherwise(F.col("resolution_hours")))
    age = whole_seconds_between(F.col("created_at_utc"), F.col("snapshot")).cast("double") / 86400
    volume.write.parquet(f"{build}/daily_volume")
    marts.public_resolution_time(marts.resolution_time(cohort, times=F.col("n"))).write.parquet(f"{build}/resolution_time")
    marts.backlog_aging(ages.withColumn("open_age_days", age), times=F.col("n")).write.parquet(f"{build}/backlog_aging")
    runs.coalesce(1).write.parquet(f"{build}/runs")
    publish(spark, {name: spark.read.parquet(f"{build}/{name}") for name in MART_NAMES}, build, root)
    return build


def start(spark: SparkSession, table: DataFrame, root: str) -> str:
    """Build the marts from the whole table, once."""
    rows = contributions(table)
    return write_build(spark, summed(rows, VOLUME_KEYS, "n_requests"), summed(rows, AGE_KEYS),
                       spark.createDataFrame([], "run_id string"), root)


def keep_up(spark: SparkSession, before: DataFrame, after: DataFrame, run_id: str, root: str) -> str:
    """Bring the current marts up to date with what the run changed. A run counts once, however often it is applied."""
    build = current_build(spark, root)
    if build is None:
        raise ValueError(f"no marts to keep up in {root}")
    runs = spark.read.schema("run_id string").parquet(f"{build}/runs")
    if not runs.where(F.col("run_id") == run_id).isEmpty():
        return build
    changed = changes(before, after, run_id)
    volume = spark.read.parquet(f"{build}/daily_volume").withColumnRenamed("n_requests", "n")
    volume = volume.unionByName(changed.select(*VOLUME_KEYS, "n"))
    ages = spark.read.parquet(f"{build}/ages").unionByName(changed.select(*AGE_KEYS, "n"))
    return write_build(spark, summed(volume, VOLUME_KEYS, "n_requests"), summed(ages, AGE_KEYS),
                       runs.unionByName(spark.range(1).select(F.lit(run_id).alias("run_id"))), root)


MART_COLUMNS = ["mart", "created_day", "borough", "agency", "complaint_type", "n_requests", "n_closed", "share_open",
                "median_hours", "p90_hours", "bucket_order", "age_bucket", "n_open", "max_age_days"]


def mart_rows(spark: SparkSession, build: str) -> DataFrame:
    """The rows of the three marts in one table; columns that a mart lacks are NULL."""
    volume, resolution, backlog = (
        spark.read.parquet(f"{build}/{name}").withColumn("mart", F.lit(name)) for name in MART_NAMES)
    return volume.unionByName(resolution, True).unionByName(backlog, True).select(*MART_COLUMNS)
