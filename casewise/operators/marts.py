"""The three marts: requests per day, resolution times and the open backlog.

A request that is still open counts among the slowest of its group, so quantiles of
resolution time do not improve just because slow cases are unfinished. A quantile that
falls on such a request is unknown (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise import config

INF = float("inf")


def daily_volume(enriched: DataFrame) -> DataFrame:
    return (
        enriched.groupBy("created_day", "borough", "complaint_type")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )


def resolution_cohort(enriched: DataFrame,
                      min_age_days: int = config.RESOLUTION_MIN_AGE_DAYS) -> DataFrame:
    cutoff = F.col("snapshot_at_utc") - F.make_dt_interval(F.lit(min_age_days))
    needed = ["unique_key", "agency", "complaint_type", "is_open", "resolution_hours",
              "created_at_utc", "snapshot_at_utc"]
    # The needed columns pass through a one-element generator, which filters do
    # not cross: otherwise the filter below would be rewritten into the parsing
    # and zone expressions behind each column and pushed to the scan, repeating
    # them once per reference. Column pruning still reaches the scan.
    rows = enriched.select(F.inline(F.array(F.struct(*needed))))
    return (
        rows.where(
            (F.col("created_at_utc") <= cutoff)
            & (F.col("is_open") | F.col("resolution_hours").isNotNull()))
        .select(
            "unique_key", "agency", "complaint_type", "is_open",
            F.when(F.col("is_open"), F.lit(INF)).otherwise(F.col("resolution_hours")).alias("hours"),
        )
    )


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def resolution_time(cohort: DataFrame, rollup_label: str = config.ROLLUP_LABEL, times: Column | int = 1) -> DataFrame:
    """Per (agency, type) and per agency: counts, and median and p90 of the hours.

    Each row of the cohort stands for ``times`` requests.

    Requests are first counted per distinct duration, which spreads large groups over
    the cluster. A quantile is then the first duration whose running count reaches its
    rank, so no task holds the values of a group in memory.
    """
    keys = ["agency", "complaint_type", "is_rollup"]
    per_type = cohort.groupBy("agency", "complaint_type", "hours").agg(
        F.sum(F.lit(times)).alias("n"), F.sum(F.when(F.col("is_open"), 0).otherwise(times)).alias("closed"))
    per_type = per_type.withColumn("is_rollup", F.lit(False))
    per_agency = per_type.groupBy("agency", "hours").agg(F.sum("n").alias("n"), F.sum("closed").alias("closed"))
    counted = per_type.unionByName(
        per_agency.withColumns({"complaint_type": F.lit(rollup_label), "is_rollup": F.lit(True)}))
    group = Window.partitionBy(*keys)
    ranked = counted.select(
        "*", F.sum("n").over(group.orderBy("hours")).alias("upto"), F.sum("n").over(group).alias("total"))
    reaches = lambda tenths: F.min(F.when(F.col("upto") * 10 >= F.col("total") * tenths, F.col("hours")))
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("n_requests"), F.sum("closed").alias("n_closed"),
        reaches(5).alias("_median"), reaches(9).alias("_p90"),
    ).select(
        "agency", "complaint_type", "n_requests", "n_closed",
        ((F.col("n_requests") - F.col("n_closed")).cast("double") / F.col("n_requests")).alias("share_open"),
        _finite(F.col("_median")).alias("median_hours"),
        _finite(F.col("_p90")).alias("p90_hours"),
        "is_rollup",
    )


def public_resolution_time(resolution: DataFrame) -> DataFrame:
    return resolution.drop("is_rollup")


def bucket_order(age: Column, edges: list[int] | None = None) -> Column:
    edges = edges or config.AGE_BUCKET_EDGES
    expr = None
    for i, edge in enumerate(edges, start=1):
        expr = F.when(age < F.lit(edge), F.lit(i)) if expr is None else expr.when(age < F.lit(edge), F.lit(i))
    return expr.otherwise(F.lit(len(edges) + 1))


def bucket_label(order: Column, labels: list[str] | None = None) -> Column:
    labels = labels or config.AGE_BUCKET_LABELS
    return F.element_at(F.array(*[F.lit(x) for x in labels]), order)


def age_bucket(enriched: DataFrame) -> DataFrame:
    return (
        enriched.where("is_open")
        .select("unique_key", bucket_order(F.col("open_age_days")).alias("bucket_order"))
        .select("unique_key", "bucket_order", bucket_label(F.col("bucket_order")).alias("age_bucket"))
    )


def backlog_aging(enriched: DataFrame, times: Column | int = 1) -> DataFrame:
    """Open requests by agency, type and age; each row stands for ``times`` requests."""
    return (
        enriched.where("is_open")
        .withColumn("bucket_order", bucket_order(F.col("open_age_days")))
        .groupBy("agency", "complaint_type", "bucket_order")
        .agg(F.sum(F.lit(times)).alias("n_open"), F.max("open_age_days").alias("max_age_days"))
        .select("agency", "complaint_type", "bucket_order",
                bucket_label(F.col("bucket_order")).alias("age_bucket"), "n_open", "max_age_days")
    )
