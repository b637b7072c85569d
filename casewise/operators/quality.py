"""Data-quality checks: lateness, freshness, completeness, volume anomalies,
duplicates and source counts, combined into one report.

Every check is a one-row DataFrame with a status. Thresholds come from
``casewise.config`` and every comparison with them is strict. Checks use the
data's own clocks (latest source update, the run's observation time), never
the wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise import config
from casewise.functions.durations import micros_between, whole_seconds_between
from casewise.functions.parse import safe_timestamp
from casewise.functions.rounding import round_exact
from casewise.functions.timezone import local_to_utc
from casewise.operators.reconcile import latest_run

INF = float("inf")


def publication_lag(staged: DataFrame, late_hours: float = config.LATE_PUBLICATION_HOURS) -> DataFrame:
    """Interpolated p50 and p90 of creation-to-publication hours, share late, count.

    Rows are first counted per whole second of lag, so the exact quantiles see each
    distinct lag once, whatever the number of rows.
    """
    seconds = whole_seconds_between(F.col("created_at_utc"), F.col("published_at_utc"))
    lags = (staged.where(F.col("published_at_utc").isNotNull()).groupBy(seconds.alias("s"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select((F.col("s").cast("double") / F.lit(3600.0)).alias("h"), "n"))
    return lags.agg(
        F.percentile(F.col("h"), [0.5, 0.9], F.col("n")).alias("_q"),
        (F.sum(F.when(F.col("h") > late_hours, F.col("n")).otherwise(0)).cast("double") / F.sum("n")).alias("share_late"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
    ).select(F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"), "share_late", "n")


def freshness(staged: DataFrame, ledger: DataFrame,
              warn_hours: float = config.FRESHNESS_WARN_HOURS,
              fail_hours: float = config.FRESHNESS_FAIL_HOURS) -> DataFrame:
    as_of = latest_run(ledger).select("source_as_of").scalar()
    latest = staged.agg(F.max("source_updated_at_utc").alias("m"))
    lag = micros_between(F.col("max_source_updated_at_utc"), F.col("as_of_utc")).cast("double") / F.lit(3.6e9)
    return latest.select(as_of.alias("as_of_utc"), F.col("m").alias("max_source_updated_at_utc")).select(
        "as_of_utc", "max_source_updated_at_utc", lag.alias("lag_hours"),
    ).select(
        "*",
        F.when(F.col("max_source_updated_at_utc").isNull() | (F.col("lag_hours") > fail_hours), F.lit("fail"))
        .when(F.col("lag_hours") > warn_hours, F.lit("warn")).otherwise(F.lit("pass")).alias("status"),
    )


def complete_days(enriched: DataFrame, volume: DataFrame, lag: DataFrame,
                  zone: str = config.LOCAL_ZONE) -> DataFrame:
    """Days whose next local midnight plus the p90 lag is covered by the data."""
    p90 = lag.select("p90_hours").scalar()
    latest = enriched.agg(F.max("source_updated_at_utc")).scalar()
    lag_seconds = round_exact(p90 * F.lit(3600.0), 0, half_even=True).cast("bigint")
    next_midnight = local_to_utc(F.date_add(F.col("day"), 1).cast("timestamp_ntz"), zone)
    per_day = volume.groupBy(F.col("created_day").alias("day")).agg(
        F.sum("n_requests").cast("bigint").alias("n"))
    done = F.timestamp_add("SECOND", lag_seconds, next_midnight) <= latest
    return per_day.where(lag_seconds.isNotNull() & done)


def fill_missing_days(days: DataFrame) -> DataFrame:
    """Add the days between the first and last day that have no row, with n = 0.

    The added rows are bounded by the span of days, not by the data.
    """
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    every = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return every.join(days, "day", "left").select("day", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def volume_anomalies(days: DataFrame, threshold: float = config.VOLUME_ANOMALY_THRESHOLD,
                     min_weeks: int = config.VOLUME_MIN_BASELINE_WEEKS,
                     max_weeks: int = config.VOLUME_MAX_BASELINE_WEEKS,
                     fill_gaps: bool = False) -> DataFrame:
    """Compare each day with the same weekday 1..``max_weeks`` weeks before.

    The frame is a range over day numbers inside each weekday, so missing days
    are skipped rather than counted as zero. With ``fill_gaps`` a missing day
    counts as zero instead, so a whole outage is flagged. Input is one row per day.
    """
    if fill_gaps:
        days = fill_missing_days(days)
    same_weekday = (Window.partitionBy(F.dayofweek("day")).orderBy(F.unix_date("day"))
                    .rangeBetween(-7 * max_weeks, -7))
    scored = days.select(
        "day", F.col("n").alias("count"),
        F.avg(F.col("n").cast("double")).over(same_weekday).alias("_mean"),
        F.count("n").over(same_weekday).cast("int").alias("baseline_weeks"),
    ).where(F.col("baseline_weeks") >= min_weeks)
    ratio = F.when(F.col("_mean") == 0, F.lit(INF)).otherwise(F.col("count") / F.col("_mean"))
    return scored.select("*", ratio.alias("_ratio")).select(
        "day", "count",
        round_exact(F.col("_mean"), 1, half_even=True).alias("baseline_mean"),
        "baseline_weeks",
        round_exact(F.col("_ratio"), 3, half_even=True).alias("ratio"),
        (F.abs(F.col("_ratio") - 1) > threshold).alias("flagged"),
    )


def volume_check(anomalies: DataFrame, days: DataFrame, lag: DataFrame) -> DataFrame:
    latest = anomalies.agg(F.max_by(F.struct("day", "ratio", "flagged"), "day").alias("_l"),
                           F.count(F.lit(1)).cast("int").alias("days_evaluated"))
    flagged_days = anomalies.where("flagged").agg(F.sort_array(F.collect_list("day"))).scalar()
    day_stats = days.agg(F.count(F.lit(1)).cast("int").alias("c"), F.max("day").alias("m"))
    status = (F.when(F.col("days_evaluated") == 0, F.lit("info"))
              .when(F.col("_l.flagged"), F.lit("warn")).otherwise(F.lit("pass")))
    return latest.select(
        status.alias("status"),
        F.col("_l.day").alias("latest_day"),
        F.col("_l.ratio").alias("latest_ratio"),
        F.coalesce(flagged_days, F.array().cast("array<date>")).alias("flagged_days"),
        day_stats.select("c").scalar().alias("complete_days"),
        "days_evaluated",
        day_stats.select("m").scalar().alias("last_complete_day"),
        round_exact(lag.select("p90_hours").scalar(), 2, half_even=True).alias("completeness_lag_hours"),
    )


def duplicate_rate(ledger: DataFrame, warn_rate: float = config.DUPLICATE_WARN_RATE) -> DataFrame:
    run = latest_run(ledger)
    rate = F.coalesce(F.try_divide(F.col("rows_duplicate_in_run").cast("double"),
                                   F.col("rows_fetched").cast("double")), F.lit(0.0))
    return run.select(
        "run_id", "rows_fetched", F.col("rows_duplicate_in_run").alias("duplicate_rows"), rate.alias("rate"),
    ).select("*", F.when(F.col("rate") > warn_rate, F.lit("warn")).otherwise(F.lit("pass")).alias("status"))


def source_count(warehouse: DataFrame, source_keys: DataFrame, ledger: DataFrame,
                 warn_rate: float = config.SOURCE_COUNT_WARN_RATE,
                 live_source: str = config.LIVE_SOURCE) -> DataFrame:
    run = latest_run(ledger)
    ws = safe_timestamp(run.select("window_start").scalar())
    live = run.select(F.col("source") == live_source).scalar()
    created = safe_timestamp(F.col("created_date"))
    src_rows = source_keys.where(F.col("created_date").isNotNull() & (created >= ws)) \
        .agg(F.count(F.lit(1))).scalar()
    counted = warehouse.agg(F.count(F.lit(1)).alias("warehouse_rows")).select(
        "warehouse_rows", src_rows.alias("source_rows"))
    diff = F.col("warehouse_rows") - F.col("source_rows")
    rate = F.when(F.col("source_rows") == 0, F.when(diff != 0, F.lit(1.0)).otherwise(F.lit(0.0))) \
        .otherwise(F.abs(diff).cast("double") / F.col("source_rows"))
    checked = counted.select("warehouse_rows", "source_rows", diff.alias("difference"), rate.alias("rate"))
    return checked.select(
        F.when(~F.coalesce(live, F.lit(False)), F.lit("info"))
        .when(F.col("rate") > warn_rate, F.lit("warn")).otherwise(F.lit("pass")).alias("status"),
        *[F.when(F.coalesce(live, F.lit(False)), F.col(c)).alias(c)
          for c in ("warehouse_rows", "source_rows", "difference", "rate")],
    )


def late_arriving(staged: DataFrame, ledger: DataFrame, lag: DataFrame,
                  old_days: int = config.LATE_UPDATE_DAYS) -> DataFrame:
    run = latest_run(ledger)
    info = run.select(F.struct("run_id", "mode", "source_as_of").alias("r")).scalar()
    incremental = F.coalesce(info["mode"] == F.lit("incremental"), F.lit(False))
    mine = (F.col("_last_run_id") == info["run_id"]) & (F.col("_load_count") > 1)
    old = F.col("created_at_utc") < info["source_as_of"] - F.make_dt_interval(F.lit(old_days))
    counts = staged.agg(F.count_if(mine).alias("u"), F.count_if(mine & old).alias("o"))
    return counts.select(
        F.lit("info").alias("status"),
        round_exact(lag.select("p50_hours").scalar(), 2, half_even=True).alias("p50_hours"),
        round_exact(lag.select("p90_hours").scalar(), 2, half_even=True).alias("p90_hours"),
        round_exact(lag.select("share_late").scalar(), 4, half_even=True).alias("share_late"),
        lag.select("n").scalar().alias("rows"),
        F.when(incremental, F.col("u")).cast("bigint").alias("updates"),
        F.when(incremental, F.col("o")).cast("bigint").alias("updates_old"),
    )


def closed_before_created(staged: DataFrame) -> DataFrame:
    return staged.agg(
        F.count_if(F.col("has_invalid_closed_date")).cast("bigint").alias("invalid"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    ).select(F.lit("info").alias("status"), "invalid", "rows")


def check_row(name: str, seq: int, check: DataFrame, detail: Column) -> DataFrame:
    """One report row: the check's status, a detail text and all its output values as JSON."""
    values = check.columns
    return check.select(
        F.lit(seq).alias("_seq"), F.lit(name).alias("name"), "status", detail.alias("detail"),
        F.to_json(F.struct(*values), {"ignoreNullFields": "false"}).alias("metrics"),
    )


def quality_report(checks: list[tuple[str, DataFrame, Column]]) -> DataFrame:
    rows = [check_row(name, i, df, detail) for i, (name, df, detail) in enumerate(checks)]
    report = rows[0]
    for r in rows[1:]:
        report = report.unionByName(r)
    overall = F.when(F.max((F.col("status") == "fail").cast("int")).over(Window.partitionBy(F.lit(1))) == 1,
                     F.lit("fail")).otherwise(F.lit("pass"))
    return report.select("_seq", "name", "status", "detail", "metrics", overall.alias("overall")) \
        .orderBy("_seq").drop("_seq")


def exit_code(report_rows: list) -> int:
    """0 when the report passes, 1 when a check failed."""
    return 1 if any(r["status"] == "fail" for r in report_rows) else 0
