"""Refetching the retention window from the source.

The stored state decides: without a cursor or coverage, or when the window would start
before the covered date, the whole window is fetched again; otherwise only what changed
since the cursor. The fetched rows replace the table's, rows from before the window are
deleted, and the new state covers the window.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise import config
from casewise.functions.parse import safe_timestamp
from casewise.operators import feed, merge
from casewise.schema import KEYED_FIELDS, LEDGER_FIELDS, WAREHOUSE_FIELDS


@dataclass
class Backfill:
    table: DataFrame
    state: DataFrame
    ledger_row: DataFrame


def window_backfill(target: DataFrame, source: DataFrame, state: DataFrame, now: dt.datetime, run_id: str,
                    days: int = config.RETENTION_DAYS) -> Backfill:
    start = merge.window_start_for(now, days)
    start_text = start.strftime("%Y-%m-%dT00:00:00")
    rows = state.orderBy(F.col("id").desc()).limit(1).collect()
    known = rows[0] if rows else None
    whole = (known is None or known["watermark_updated_at"] is None or known["covered_from"] is None
             or start_text < known["covered_from"])
    cursor = None if known is None else (known["watermark_updated_at"], known["watermark_unique_key"] or "")
    in_window = source.where(safe_timestamp(F.col("created_date")) >= F.lit(start).cast("timestamp_ntz"))
    fetched = in_window if whole else feed.keyset_scan(source, start_text, cursor)

    clock = F.lit(now).cast("timestamp_ntz")
    new = fetched.select(F.struct(*KEYED_FIELDS).alias("new"), F.col("unique_key").alias("_key"))
    both = target.join(new, target.unique_key == F.col("_key"), "full_outer")
    is_new = F.col("_key").isNotNull()
    either = lambda fresh, old: F.when(is_new, fresh).otherwise(F.col(old)).alias(old)
    merged = both.select(
        *[either(F.col(f"new.{f}"), f) for f in KEYED_FIELDS],
        F.coalesce("_first_loaded_at", F.when(is_new, clock)).alias("_first_loaded_at"),
        either(clock, "_last_loaded_at"), either(F.lit(run_id), "_last_run_id"),
        (F.coalesce("_load_count", F.lit(0)) + is_new.cast("int")).alias("_load_count"),
        is_new.alias("_fetched"), target.unique_key.isNotNull().alias("_known"))
    table, pruned = merge.retention_prune(merged, start)

    last = fetched.agg(F.max(F.struct("_sys_updated_at", "unique_key")).alias("c"), F.count("*").alias("n"))
    kept = lambda field, old: F.coalesce(F.col(f"c.{field}"), F.lit(known[old] if known else None).cast("string"))
    new_state = last.select(
        F.lit(known["id"] if known else 1).alias("id"),
        kept("_sys_updated_at", "watermark_updated_at").alias("watermark_updated_at"),
        kept("unique_key", "watermark_unique_key").alias("watermark_unique_key"), F.lit(start_text).alias("covered_from"))
    counts = merged.agg(F.count_if(F.col("_fetched") & ~F.col("_known")).alias("inserted"),
                        F.count_if(F.col("_fetched") & F.col("_known")).alias("updated"))
    mark = lambda u, k: F.concat_ws("|", u, k)
    before = mark(*map(F.lit, cursor)) if cursor and cursor[0] else F.lit(None).cast("string")
    values: dict[str, Column] = {
        "run_id": F.lit(run_id), "source": F.lit(config.LIVE_SOURCE), "mode": F.lit("backfill" if whole else "incremental"),
        "started_at": clock, "finished_at": clock, "source_as_of": clock, "window_start": F.lit(start_text),
        "watermark_before": before, "watermark_after": mark("watermark_updated_at", "watermark_unique_key"),
        "pages": F.ceil(F.col("n") / config.PAGE_SIZE), "rows_fetched": F.col("n"), "rows_duplicate_in_run": F.lit(0),
        "rows_inserted": F.col("inserted"), "rows_updated": F.col("updated"), "rows_pruned": F.col("pruned"),
        "status": F.lit("success")}
    types = {"pages": "int", "rows_fetched": "int", "rows_inserted": "int", "rows_updated": "int", "rows_pruned": "int"}
    # Three one-row aggregates.
    facts = last.select("n").join(new_state).join(counts).join(pruned.agg(F.count("*").alias("pruned")))
    ledger_row = facts.select(*[values[f].cast(types[f]).alias(f) if f in types else values[f].alias(f)
                                for f in LEDGER_FIELDS])
    return Backfill(table.select(*WAREHOUSE_FIELDS), new_state, ledger_row)


def write_backfill(spark: SparkSession, result: Backfill, root: str) -> DataFrame:
    """Write the table and the ledger row, and the state last: it makes the run count."""
    result.table.write.parquet(f"{root}/warehouse")
    result.ledger_row.write.mode("append").parquet(f"{root}/ledger")
    result.state.write.mode("append").parquet(f"{root}/state")
    return spark.read.parquet(f"{root}/warehouse")
