"""Dashboard datasets built from the marts: small, sorted, display-rounded.

All inputs here are mart rows (one per day, agency or type), so the sorts and
top-k limits work on aggregated data, never on request rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise import config
from casewise.functions.rounding import round_exact


def dataset_meta(enriched: DataFrame) -> DataFrame:
    """The one-row header: latest local creation, window start, counts."""
    return enriched.agg(
        F.max("created_at").alias("data_as_of"),
        F.min("created_day").alias("window_start"),
        F.max("source_updated_at_utc").alias("source_updated_at_utc"),
        F.count(F.lit(1)).alias("n_requests"),
        F.nullif(F.count_if(F.col("is_open")), F.lit(0)).cast("bigint").alias("n_open"),
    )


def daily_by_borough(volume: DataFrame) -> DataFrame:
    return (
        volume.groupBy(F.col("created_day").alias("day"), "borough")
        .agg(F.sum("n_requests").cast("bigint").alias("n"))
        .orderBy("day", "borough")
    )


def top_complaint_types(volume: DataFrame, k: int = config.TOP_TYPES_K) -> DataFrame:
    return (
        volume.groupBy("complaint_type")
        .agg(F.sum("n_requests").cast("bigint").alias("n"))
        .orderBy(F.desc("n"), F.asc("complaint_type"))
        .limit(k)
    )


def _display_rounding(df: DataFrame) -> list:
    return [
        round_exact(F.col("share_open"), 4).alias("share_open"),
        round_exact(F.col("median_hours"), 2).alias("median_hours"),
        round_exact(F.col("p90_hours"), 2).alias("p90_hours"),
    ]


def resolution_by_agency(resolution: DataFrame, min_n: int = config.REPORT_MIN_N) -> DataFrame:
    return (
        resolution.where(F.col("is_rollup") & (F.col("n_requests") >= min_n))
        .select("agency", "n_requests", "n_closed", *_display_rounding(resolution))
        .orderBy(F.asc_nulls_last("median_hours"), F.asc("agency"))
    )


def resolution_top_types(resolution: DataFrame, min_n: int = config.REPORT_MIN_N,
                         k: int = config.TOP_RESOLUTION_ROWS) -> DataFrame:
    return (
        resolution.where(~F.col("is_rollup") & (F.col("n_requests") >= min_n))
        .orderBy(F.desc("n_requests"), F.asc("agency"), F.asc("complaint_type"))
        .limit(k)
        .select("agency", "complaint_type", "n_requests", "n_closed", *_display_rounding(resolution))
    )


def backlog_by_agency(backlog: DataFrame) -> DataFrame:
    return (
        backlog.groupBy("agency", "bucket_order")
        .agg(F.first("age_bucket").alias("age_bucket"), F.sum("n_open").cast("bigint").alias("n"))
        .select("agency", "age_bucket", "bucket_order", "n")
        .orderBy("agency", "bucket_order")
    )


def cohort_summary(resolution: DataFrame, min_n: int = 0) -> DataFrame:
    rows = resolution.where(F.col("is_rollup") & (F.col("n_requests") >= min_n))
    summed = rows.agg(
        F.sum("n_requests").cast("bigint").alias("n_requests"),
        F.sum("n_closed").cast("bigint").alias("n_closed"),
    )
    share = F.lit(1.0) - F.try_divide(F.col("n_closed").cast("double"), F.col("n_requests").cast("double"))
    return summed.select("n_requests", "n_closed", round_exact(share, 4).alias("share_open"))


def run_history(ledger: DataFrame, live_source: str = config.LIVE_SOURCE) -> DataFrame:
    """Runs in start order with the latest run and the latest live run marked.

    The ledger holds one row per run, so the ordering windows run over a small
    control table.
    """
    order = Window.orderBy(F.col("started_at").asc_nulls_first(), F.col("run_id"))
    seq = ledger.select(
        "run_id", "source", "mode", "started_at",
        F.coalesce(F.col("status"), F.lit("success")).alias("status"),
        F.row_number().over(order).cast("int").alias("seq"),
    )
    everything = Window.partitionBy(F.lit(1))
    live_seq = F.max(F.when(F.col("source") == live_source, F.col("seq"))).over(everything)
    return seq.select(
        "run_id", "source", "mode", "started_at", "status", "seq",
        (F.col("seq") == F.max("seq").over(everything)).alias("is_latest"),
        F.coalesce(F.col("seq") == live_seq, F.lit(False)).alias("is_latest_live"),
    ).orderBy("seq")


def daily_chart_series(by_borough: DataFrame, boroughs: list[str] | None = None) -> DataFrame:
    latest = by_borough.agg(F.max("day")).scalar()
    return (
        by_borough.where(F.col("borough").isin(*(boroughs or config.BOROUGHS)) & (F.col("day") != latest))
        .select("day", "borough", "n")
    )


def resolution_long(by_agency: DataFrame) -> DataFrame:
    percent = F.floor(F.col("share_open") * F.lit(100.0) + F.lit(0.5)).cast("bigint")
    label = F.format_string("%s (%d%% open)", F.col("agency"), percent)
    long = by_agency.select(
        "agency", label.alias("label"), F.col("n_requests").alias("n"),
        F.explode(F.array(
            F.struct(F.lit("median").alias("stat"), F.col("median_hours").alias("hours")),
            F.struct(F.lit("p90").alias("stat"), F.col("p90_hours").alias("hours")),
        )).alias("q"),
    ).select("agency", "label", "q.stat", "q.hours", "n").where(F.col("hours") > 0)
    per_agency = Window.partitionBy("agency")
    return long.select(
        "agency", "label", "stat", "hours", "n",
        F.min("hours").over(per_agency).alias("lo_hours"),
        F.max("hours").over(per_agency).alias("hi_hours"),
    )


def backlog_top_agencies(by_agency: DataFrame, k: int = config.TOP_BACKLOG_AGENCIES) -> DataFrame:
    """Stacked bars for the ``k`` agencies with the largest open backlog.

    The top-k is a bounded sort over per-agency totals; the k-row result is
    broadcast back onto the agency-bucket rows.
    """
    top = (
        by_agency.groupBy("agency").agg(F.sum("n").alias("_total"))
        .orderBy(F.desc("_total"), F.asc("agency")).limit(k)
    )
    ranked = top.select(
        "agency",
        F.row_number().over(Window.orderBy(F.desc("_total"), F.asc("agency"))).cast("int").alias("rank"),
    )
    running = Window.partitionBy("agency").orderBy("bucket_order").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (
        by_agency.join(F.broadcast(ranked), "agency")
        .select("agency", "rank", "age_bucket", "bucket_order", "n",
                F.sum("n").over(running).cast("bigint").alias("cum_n"))
        .orderBy("rank", "bucket_order")
    )
