"""Key-level reconciliation of the warehouse table against the source listing.

The only way to see upstream deletions and keys lost to stale deliveries is to
compare key sets. Both sides are reduced to distinct keys and compared with
one full outer join, so no key set is ever held in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise import config
from casewise.functions.parse import safe_timestamp
from casewise.schema import KEYED_FIELDS

MISSING = "missing_in_warehouse"
EXTRA = "extra_in_warehouse"


def latest_live_run(ledger: DataFrame, live_source: str = config.LIVE_SOURCE) -> DataFrame:
    """The ledger row of the latest run from the live source (one row at most)."""
    return (ledger.where(F.col("source") == live_source)
            .orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").desc()).limit(1))


def latest_run(ledger: DataFrame) -> DataFrame:
    return ledger.orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").desc()).limit(1)


def source_window_keys(source_keys: DataFrame, window_start: Column) -> DataFrame:
    created = safe_timestamp(F.col("created_date"))
    return source_keys.where(F.col("created_date").isNotNull() & (created >= safe_timestamp(window_start)))


def key_diff(warehouse: DataFrame, source_keys: DataFrame, window_start: Column) -> DataFrame:
    src = source_window_keys(source_keys, window_start).select("unique_key").distinct() \
        .select("unique_key", F.lit(True).alias("_in_source"))
    wh = warehouse.select("unique_key").distinct().select("unique_key", F.lit(True).alias("_in_warehouse"))
    both = wh.join(src, "unique_key", "full_outer")
    return both.where(F.col("_in_source").isNull() | F.col("_in_warehouse").isNull()).select(
        "unique_key",
        F.when(F.col("_in_warehouse").isNull(), F.lit(MISSING)).otherwise(F.lit(EXTRA)).alias("side"),
    )


def daily_count_diff(warehouse: DataFrame, source_keys: DataFrame, window_start: Column) -> DataFrame:
    wh = (warehouse.where(F.col("created_date").isNotNull())
          .groupBy(F.substring("created_date", 1, 10).alias("day"))
          .agg(F.count(F.lit(1)).alias("warehouse_n")))
    src = (source_window_keys(source_keys, window_start)
           .groupBy(F.date_format(safe_timestamp(F.col("created_date")), "yyyy-MM-dd").alias("day"))
           .agg(F.count(F.lit(1)).alias("source_n")))
    both = wh.join(src, "day", "full_outer").select(
        "day",
        F.coalesce("warehouse_n", F.lit(0)).cast("bigint").alias("warehouse_n"),
        F.coalesce("source_n", F.lit(0)).cast("bigint").alias("source_n"),
    )
    return both.select("*", (F.col("warehouse_n") - F.col("source_n")).alias("difference")) \
        .where(F.col("difference") != 0)


def _sample(diff: DataFrame, side: str, n: int) -> Column:
    smallest = diff.where(F.col("side") == side).select("unique_key").orderBy("unique_key").limit(n)
    return smallest.agg(F.sort_array(F.collect_list("unique_key"))).scalar()


def reconciliation_summary(warehouse: DataFrame, source_keys: DataFrame, ledger: DataFrame,
                           sample: int = 10) -> DataFrame:
    run = latest_live_run(ledger)
    ws = run.select("window_start").scalar()
    diff = key_diff(warehouse, source_keys, ws)
    days = daily_count_diff_all(warehouse, source_keys, ws)
    counts = diff.agg(
        F.count_if(F.col("side") == MISSING).alias("missing_in_warehouse"),
        F.count_if(F.col("side") == EXTRA).alias("extra_in_warehouse"),
    )
    return counts.select(
        run.select("run_id").scalar().alias("latest_run_id"),
        ws.alias("window_start"),
        source_window_keys(source_keys, ws).agg(F.count_distinct("unique_key")).scalar().alias("source_keys"),
        warehouse.agg(F.count_distinct("unique_key")).scalar().alias("warehouse_rows"),
        F.col("missing_in_warehouse").cast("bigint").alias("missing_in_warehouse"),
        _sample(diff, MISSING, sample).alias("missing_sample"),
        F.col("extra_in_warehouse").cast("bigint").alias("extra_in_warehouse"),
        _sample(diff, EXTRA, sample).alias("extra_sample"),
        days.agg(F.count(F.lit(1))).scalar().alias("days_compared"),
        days.agg(F.count_if(F.col("difference") != 0)).scalar().alias("days_with_difference"),
    )


def daily_count_diff_all(warehouse: DataFrame, source_keys: DataFrame, window_start: Column) -> DataFrame:
    """Per-day counts on both sides, including days that agree."""
    wh = (warehouse.where(F.col("created_date").isNotNull())
          .groupBy(F.substring("created_date", 1, 10).alias("day")).agg(F.count(F.lit(1)).alias("w")))
    src = (source_window_keys(source_keys, window_start)
           .groupBy(F.date_format(safe_timestamp(F.col("created_date")), "yyyy-MM-dd").alias("day"))
           .agg(F.count(F.lit(1)).alias("s")))
    return wh.join(src, "day", "full_outer").select(
        "day", (F.coalesce("w", F.lit(0)) - F.coalesce("s", F.lit(0))).alias("difference"))


def content_diff(warehouse: DataFrame, source: DataFrame) -> DataFrame:
    """The fields in which requests held by both sides differ, one row each.

    Texts are compared exactly; NULL equals NULL only. ``same_version`` tells that no newer
    version explains the difference. Keys and 64-bit checksums of the contents meet first, so
    the fields themselves are only moved for requests that differ.
    """
    fields = [f for f in KEYED_FIELDS if f != "unique_key"]
    # A checksum skips NULLs, so their places are added to it.
    nulls = F.concat(*[F.col(f).isNull().cast("string") for f in fields])
    checksum = F.xxhash64(nulls, *fields)
    differing = (warehouse.select("unique_key", checksum.alias("w")).join(source.select("unique_key", checksum.alias("s")), "unique_key")
                 .where("w != s").select("unique_key").distinct())
    side = lambda df, name: df.join(differing, "unique_key", "left_semi").select("unique_key", F.struct(*fields).alias(name))
    w, s = F.col("w"), F.col("s")
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), w[f].alias("warehouse_value"), s[f].alias("source_value")) for f in fields])
    unlike = F.filter(pairs, lambda p: ~p["warehouse_value"].eqNullSafe(p["source_value"]))
    return side(warehouse, "w").join(side(source, "s"), "unique_key").select(
        "unique_key", F.explode(unlike).alias("d"), w["_sys_updated_at"].eqNullSafe(s["_sys_updated_at"]).alias("same_version")
    ).select("unique_key", "d.*", "same_version")
