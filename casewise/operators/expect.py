"""Declared constraints on the model layers; each returns its violations.

No rows means the constraint holds. Counting constraints over one relation
are fused into a single aggregate per relation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise import config

ERROR = "error"
WARN = "warn"


def expect_not_null(uses: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """``uses`` holds (relation name, relation, required columns)."""
    parts = []
    for name, df, cols in uses:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("relation"), F.lit(c).alias("column"),
                     F.col(c).cast("bigint").alias("n_null")) for c in cols])).alias("u")).select("u.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n_null") > 0)


def expect_unique(uses: list[tuple[str, DataFrame, str]]) -> DataFrame:
    parts = [
        df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select(F.lit(name).alias("relation"), F.lit(col).alias("column"),
                F.col("value").cast("string").alias("value"), "n")
        for name, df, col in uses
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expect_accepted_values(uses: list[tuple[str, DataFrame, str, list[str], str]]) -> DataFrame:
    parts = [
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(name).alias("relation"), F.lit(col).alias("column"),
                F.col("value").cast("string").alias("value"), "n", F.lit(severity).alias("severity"))
        for name, df, col, values, severity in uses
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expect_totals_match(rows: DataFrame, mart: DataFrame, mart_column: str,
                        rows_name: str, mart_name: str) -> DataFrame:
    total = mart.agg(F.coalesce(F.sum(mart_column), F.lit(0)).cast("bigint")).scalar()
    return rows.agg(F.count(F.lit(1)).alias(rows_name)).select(
        F.col(rows_name).cast("bigint").alias(rows_name), total.alias(mart_name)
    ).where(F.col(rows_name) != F.col(mart_name))


def expect_volume_reconciles(staged: DataFrame, volume: DataFrame) -> DataFrame:
    return expect_totals_match(staged, volume, "n_requests", "staged_rows", "mart_rows")


def expect_backlog_reconciles(enriched: DataFrame, backlog: DataFrame) -> DataFrame:
    return expect_totals_match(enriched.where("is_open"), backlog, "n_open", "open_rows", "mart_rows")


def expect_grain_unique(volume: DataFrame, resolution: DataFrame, backlog: DataFrame) -> DataFrame:
    grains = [
        ("fct_daily_volume", volume,
         [F.col("created_day"), F.col("borough"), F.col("complaint_type")]),
        ("agg_resolution_time", resolution, [F.col("agency"), F.col("complaint_type")]),
        ("agg_open_backlog_aging", backlog, [F.col("agency"), F.col("complaint_type"), F.col("age_bucket")]),
    ]
    parts = [
        df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).select(F.lit(model).alias("model"), F.concat_ws("|", *cols).alias("grain"))
        for model, df, cols in grains
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def expect_median_censoring(resolution: DataFrame) -> DataFrame:
    known = F.col("median_hours").isNotNull()
    enough = F.col("n_closed") >= F.ceil(F.col("n_requests") * F.lit(0.5))
    return resolution.where(known != enough)


def expect_quantiles_ordered(resolution: DataFrame) -> DataFrame:
    bad = (F.col("median_hours") < 0) | (F.col("p90_hours") < F.col("median_hours"))
    return resolution.where(F.coalesce(bad, F.lit(False)))


STATUS_VALUES = config.KNOWN_STATUSES
BOROUGH_VALUES = config.BOROUGHS + [config.UNSPECIFIED_BOROUGH]
AGE_BUCKET_VALUES = config.AGE_BUCKET_LABELS
