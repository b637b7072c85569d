"""Feed handling: raw layout, resume-cursor scans, pages, delivery gating and
per-page deduplication.

The resume position is the pair (updated_at, key) compared as text, because a
single update timestamp can cover most of the feed. Delivery gating works on
the manifest of fetch attempts, since a stale attempt may carry no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise import config
from casewise.session import work_dir
from casewise.functions.parse import safe_timestamp, system_timestamp
from casewise.functions.rounding import round_exact
from casewise.functions.text import trim_spaces
from casewise.schema import FEED_FIELDS, KEYED_FIELDS

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def raw_projection(rows: DataFrame) -> DataFrame:
    """The seventeen feed fields as text, in raw order; other columns dropped."""
    have = set(rows.columns)
    return rows.select(*[
        (F.col(f).cast("string") if f in have else F.lit(None).cast("string")).alias(f)
        for f in FEED_FIELDS
    ])


def after_cursor(updated_at: str, key: str) -> Column:
    """Rows strictly after the cursor in (updated_at, key) text order.

    Written on plain columns so the comparison is pushed to the Parquet scan.
    """
    u, k = F.col("_sys_updated_at"), F.col("unique_key")
    return (u > F.lit(updated_at)) | ((u == F.lit(updated_at)) & (k > F.lit(key)))


def keyset_scan(rows: DataFrame, window_start: str, cursor: tuple[str, str] | None) -> DataFrame:
    """Feed rows created at or after ``window_start`` and after ``cursor``."""
    created = safe_timestamp(F.col("created_date"))
    cond = F.col("created_date").isNotNull() & F.col("_sys_updated_at").isNotNull() \
        & (created >= F.lit(window_start).cast("timestamp_ntz"))
    if cursor is not None:
        cond = cond & after_cursor(*cursor)
    return rows.where(cond).select(*KEYED_FIELDS)


def keyset_batches(rows: DataFrame, page_size: int = config.PAGE_SIZE,
                   partitions: int | None = None) -> DataFrame:
    """Cut rows in (updated_at, key) order into pages of ``page_size``.

    The global position of each row comes from range partitioning: rows are
    range-partitioned and sorted on the cursor, each partition's row count
    gives its offset, and a row's position is its partition offset plus its
    index inside the partition. No step gathers the rows into one task.
    """
    spark = rows.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        rows.select("_sys_updated_at", "unique_key")
        .repartitionByRange(n_parts, "_sys_updated_at", "unique_key")
        .sortWithinPartitions("_sys_updated_at", "unique_key")
        .select("_sys_updated_at", "unique_key", F.monotonically_increasing_id().alias("_mid"))
        .select("*", F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
                F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"))
    )
    work_dir(spark)
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    positioned = ordered.join(F.broadcast(offsets), "_part").select(
        "_sys_updated_at", "unique_key", (F.col("_off") + F.col("_local")).alias("_pos"))
    pages = positioned.withColumn("page", (F.floor(F.col("_pos") / F.lit(page_size)) + 1).cast("int"))
    return (
        pages.groupBy("page")
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.max(F.struct("_sys_updated_at", "unique_key")).alias("_end"))
        .select("page", "n_rows", F.col("_end._sys_updated_at").alias("end_updated_at"),
                F.col("_end.unique_key").alias("end_unique_key"))
        .orderBy("page")
    )


def is_stale(flag: Column) -> Column:
    """The source marked the attempt out of date: 'true' in any case, trimmed."""
    return F.coalesce(F.lower(trim_spaces(flag)) == F.lit("true"), F.lit(False))


def stale_batch_gate(deliveries: DataFrame) -> DataFrame:
    """Pages each run keeps: those before its first page with no fresh attempt.

    Returns run_id, page, attempt (the lowest fresh one), stale_before and the
    run's status. The manifest has one row per fetch attempt; a run's stop page
    is an aggregate per run, joined back, so no run's pages meet in one task.
    """
    stale = is_stale(F.col("stale_flag"))
    per_page = deliveries.groupBy("run_id", "page").agg(
        F.min(F.when(~stale, F.col("attempt"))).alias("attempt"),
        F.collect_list(F.when(stale, F.col("attempt"))).alias("_stale_attempts"),
    )
    stops = per_page.groupBy("run_id").agg(
        F.min(F.when(F.col("attempt").isNull(), F.col("page"))).alias("_stop"))
    flagged = per_page.join(stops, "run_id")
    return flagged.where(F.col("_stop").isNull() | (F.col("page") < F.col("_stop"))).select(
        "run_id", "page", "attempt",
        F.size(F.filter("_stale_attempts", lambda a: a < F.col("attempt"))).cast("int").alias("stale_before"),
        F.when(F.col("_stop").isNull(), F.lit("success")).otherwise(F.lit("stale_source")).alias("run_status"),
    )


def run_status(deliveries: DataFrame) -> DataFrame:
    """One row per run of the manifest: success, or stale_source when a page
    never got a fresh attempt."""
    stale = is_stale(F.col("stale_flag"))
    per_page = deliveries.groupBy("run_id", "page").agg(F.max(F.when(~stale, 1)).alias("_fresh"))
    return per_page.groupBy("run_id").agg(
        F.when(F.count_if(F.col("_fresh").isNull()) > 0, F.lit("stale_source"))
        .otherwise(F.lit("success")).alias("status"))


def used_deliveries(deliveries: DataFrame) -> DataFrame:
    """The delivery chosen for each page that ``stale_batch_gate`` keeps: (delivery_id, run_id, page).

    Semi and anti joins never return more than the manifest holds, which lets the planner
    see that the result is small.
    """
    fresh = F.when(~is_stale(F.col("stale_flag")), F.col("attempt"))
    per_page = deliveries.groupBy("run_id", "page").agg(F.min(fresh).alias("attempt"))
    stops = per_page.where("attempt IS NULL").groupBy(F.col("run_id").alias("_run")).agg(F.min("page").alias("_stop"))
    return (deliveries.join(per_page, ["run_id", "page", "attempt"], "left_semi")
            .join(stops, (F.col("run_id") == F.col("_run")) & (F.col("page") >= F.col("_stop")), "left_anti")
            .select("delivery_id", "run_id", "page"))


def counted_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each (run, page)'s lowest fresh attempt, with no stop rule."""
    stale = is_stale(F.col("stale_flag"))
    first = deliveries.where(~stale).groupBy("run_id", "page").agg(F.min("attempt").alias("attempt"))
    return deliveries.join(first, ["run_id", "page", "attempt"]).select("delivery_id", "run_id", "page")


def landed_rows(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows of the used deliveries, repeats kept, tagged with run and page."""
    used = used_deliveries(deliveries)
    return rows.join(used, "delivery_id").select("run_id", "page", *KEYED_FIELDS)


def dedupe_latest(landed: DataFrame, group: tuple[str, ...] = ("run_id", "page")) -> DataFrame:
    """One row per (group, key): the greatest ``_sys_updated_at`` as text.

    ``max`` over a struct led by the version order picks a whole row, with the
    remaining fields breaking ties deterministically. Rows are dealt out by
    group and key first: comparing texts needs sorted rows, and the sorted part
    then has the size of a shuffle partition, not of a whole input split.
    """
    others = [f for f in KEYED_FIELDS if f != "unique_key"]
    tiebreak = [f for f in others if f != "_sys_updated_at"]
    best = F.max(F.struct(
        F.col("_sys_updated_at").isNotNull().alias("_has"),
        F.col("_sys_updated_at"),
        *[F.col(f) for f in tiebreak],
    )).alias("_best")
    return (
        landed.where(F.col("unique_key").isNotNull()).repartition(*group, "unique_key")
        .groupBy(*group, "unique_key").agg(best)
        .select(*group, "unique_key", *[F.col(f"_best.{f}").alias(f) for f in others])
    )


def redelivery_count(landed: DataFrame, kept_pages: DataFrame | None = None) -> DataFrame:
    """Rows fetched, distinct keys and repeats per run.

    With ``kept_pages`` (the gate's output), a run whose used pages carried no
    rows still gets a row of zeros.
    """
    counts = (
        landed.groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("rows_fetched"), F.count_distinct("unique_key").alias("distinct_keys"))
    )
    if kept_pages is not None:
        runs = kept_pages.select("run_id").distinct()
        counts = runs.join(counts, "run_id", "left").select(
            "run_id", F.coalesce("rows_fetched", F.lit(0)).cast("bigint").alias("rows_fetched"),
            F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"))
    return counts.select("run_id", "rows_fetched", "distinct_keys",
                         (F.col("rows_fetched") - F.col("distinct_keys")).alias("rows_duplicate"))


def run_fetch_stats(landed: DataFrame) -> DataFrame:
    """Per run, in one pass: rows fetched, distinct keys, repeats, and the
    greatest (updated_at, key) cursor over rows with an update time."""
    cursor = F.max(F.when(F.col("_sys_updated_at").isNotNull(), F.struct("_sys_updated_at", "unique_key")))
    return (
        landed.groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("rows_fetched"), F.count_distinct("unique_key").alias("distinct_keys"),
             cursor.alias("_c"))
        .select("run_id", "rows_fetched", "distinct_keys",
                (F.col("rows_fetched") - F.col("distinct_keys")).alias("rows_duplicate"),
                F.col("_c._sys_updated_at").alias("updated_at"), F.col("_c.unique_key").alias("unique_key"))
    )


def systematic_sample(raw: DataFrame, window_start: str, suffix: str = "00") -> DataFrame:
    """Rows created in the window whose key ends in ``suffix``, in cursor order."""
    created = safe_timestamp(F.col("created_date"))
    return (
        raw.where(F.col("unique_key").endswith(suffix) & F.col("created_date").isNotNull()
                  & (created >= F.lit(window_start).cast("timestamp_ntz")))
        .select(*KEYED_FIELDS)
        .orderBy("_sys_updated_at", "unique_key")
    )


def update_batch_profile(rows: DataFrame, since: str, top: int = 10) -> DataFrame:
    """Versions per distinct update timestamp since ``since`` (UTC).

    A version is a distinct (key, update time) pair. Counting is a plain
    aggregation per timestamp; only the ``top`` largest batches are sorted.
    """
    versions = (
        rows.where(F.col("_sys_updated_at").isNotNull()
                   & (system_timestamp(F.col("_sys_updated_at")) >= F.lit(since).cast("timestamp_ntz")))
        .select("unique_key", "_sys_updated_at").distinct()
    )
    batches = versions.groupBy("_sys_updated_at").agg(F.count(F.lit(1)).alias("n_rows"))
    largest = batches.orderBy(F.desc("n_rows"), F.asc("_sys_updated_at")).limit(top)
    ordered = largest.agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("n_rows")).alias("_rank"), F.col("_sys_updated_at").alias("updated_at"),
        F.col("n_rows").alias("n_rows")))).alias("_t"))
    top_list = ordered.select(F.transform("_t", lambda s: F.struct(
        s["updated_at"].alias("updated_at"), s["n_rows"].alias("n_rows"))).alias("top_batches"))
    totals = batches.agg(F.count(F.lit(1)).alias("n_batches"),
                         F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))
    n_rows = totals.select("n_rows").scalar()
    top_total = F.aggregate("top_batches", F.lit(0).cast("bigint"), lambda acc, s: acc + s["n_rows"])
    return top_list.select(
        totals.select("n_batches").scalar().alias("n_batches"),
        n_rows.alias("n_rows"),
        "top_batches",
        round_exact(F.try_divide(top_total.cast("double"), n_rows.cast("double")), 4).alias("top_share"),
    )
