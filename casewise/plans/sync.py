"""The incremental sync job: landed feed pages -> warehouse table, with state
and a run ledger.

The result is that of a page-by-page loader (see
``casewise.operators.merge``), but the work is one distributed job:

1. gate deliveries on the manifest (stale attempts are rejected, a run stops
   at a page that never got a fresh attempt);
2. land the used deliveries, grouped by run and page;
3. deduplicate each landed page and merge all runs in one pass per key;
4. write the new table to a new folder, then append one state row per run;
   readers follow the latest state row, so a crash before that append leaves
   the previous table in force and a rerun produces the same result.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise import config
from casewise.functions.timezone import utc_now
from casewise.operators import feed, merge
from casewise.operators.merge import Run
from casewise.schema import LEDGER_FIELDS, WAREHOUSE_FIELDS
from casewise.session import path_exists
from casewise.sources import landing
from casewise.sources.tables import read_table


@dataclass
class SyncInputs:
    target: DataFrame
    rows: DataFrame
    deliveries: DataFrame
    state: DataFrame
    ledger: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "SyncInputs":
        return cls(
            target=read_table(spark, folder, "warehouse_requests"),
            rows=read_table(spark, folder, "feed_rows"),
            deliveries=read_table(spark, folder, "feed_deliveries"),
            state=read_table(spark, folder, "extract_state"),
            ledger=read_table(spark, folder, "extract_runs"),
        )


@dataclass
class SyncResult:
    runs: list[Run]
    landed: DataFrame
    pages: DataFrame
    plan: merge.MergePlan
    table: DataFrame
    page_counts: DataFrame
    state_rows: DataFrame
    ledger_rows: DataFrame


def cursor_chain(spark: SparkSession, runs: list[Run], run_stats: DataFrame, state: DataFrame) -> DataFrame:
    """State before and after each run: cursor and covered-from date.

    One row per run; the chain is a running ``last`` over the runs in order,
    starting from the committed state row. ``run_stats`` holds each run's
    greatest cursor (``feed.run_fetch_stats``).
    """
    runs_df = merge.runs_frame(spark, runs)
    cursors = run_stats.select("run_id", "updated_at", "unique_key")
    start = state.orderBy(F.col("id").desc_nulls_last()).limit(1).select(
        F.lit(0).alias("idx"),
        F.struct(F.col("watermark_updated_at").alias("u"), F.col("watermark_unique_key").alias("k")).alias("cur"),
        F.col("covered_from").alias("covered"))
    per_run = runs_df.join(cursors, "run_id", "left").select(
        "idx",
        F.when(F.col("updated_at").isNotNull(),
               F.struct(F.col("updated_at").alias("u"), F.col("unique_key").alias("k"))).alias("cur"),
        F.col("window_start_text").alias("covered"))
    chain = start.unionByName(per_run)
    upto = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
    filled = chain.select(
        "idx",
        F.last("cur", ignorenulls=True).over(upto).alias("after"),
        F.last("cur", ignorenulls=True).over(before).alias("before"),
        F.lag("covered").over(Window.orderBy("idx")).alias("covered_before"),
        F.col("covered").alias("covered_after"),
    ).where(F.col("idx") >= 1)
    return runs_df.join(filled, "idx")


def _wm(c) -> F.Column:
    return F.when(c.isNotNull() & c["u"].isNotNull() & c["k"].isNotNull(),
                  F.concat(c["u"], F.lit("|"), c["k"]))


def compute_sync(spark: SparkSession, inputs: SyncInputs, landed: DataFrame | None = None,
                 prune: bool = True, retention_days: int = config.RETENTION_DAYS,
                 checkpoint: bool = False) -> SyncResult:
    """Derive the new table, per-page counts, state rows and ledger rows.

    With ``checkpoint`` the per-key merge facts, read by three outputs, are
    written once to the shared checkpoint folder instead of being recomputed.
    """
    runs = merge.pending_runs(inputs.deliveries, retention_days)
    if landed is None:
        landed = feed.landed_rows(inputs.rows, inputs.deliveries)
    pages = feed.dedupe_latest(landed)
    plan = merge.plan_merge(inputs.target, pages, runs, prune=prune)
    if checkpoint:
        plan = merge.MergePlan(plan.flagged.checkpoint(eager=True), plan.runs, plan.prune)
    table = merge.final_table(plan)
    gate = feed.stale_batch_gate(inputs.deliveries)
    counts = merge.page_counts(plan, pages, gate)

    run_stats = feed.run_fetch_stats(landed)
    chain = cursor_chain(spark, runs, run_stats, inputs.state)
    state_rows = chain.select(
        "run_id",
        F.col("after.u").alias("watermark_updated_at"),
        F.col("after.k").alias("watermark_unique_key"),
        F.col("covered_after").alias("covered_from"),
    )
    statuses = feed.run_status(inputs.deliveries)
    pages_per_run = gate.groupBy("run_id").agg(F.count(F.lit(1)).alias("pages"))
    fetched = run_stats.select("run_id", "rows_fetched", "rows_duplicate")
    merged = merge.run_merge_stats(plan)
    backfill = (F.col("before").isNull() | F.col("before.u").isNull() | F.col("before.k").isNull()
                | F.col("covered_before").isNull() | (F.col("window_start_text") < F.col("covered_before")))
    zero = F.lit(0)
    ledger_rows = (
        chain.join(statuses, "run_id", "left").join(pages_per_run, "run_id", "left")
        .join(fetched, "run_id", "left").join(merged, "idx", "left")
        .select(
            "run_id", F.lit(config.LIVE_SOURCE).alias("source"),
            F.when(backfill, F.lit("backfill")).otherwise(F.lit("incremental")).alias("mode"),
            F.col("clock").alias("started_at"),
            F.col("clock").alias("source_as_of"),
            F.col("window_start_text").alias("window_start"),
            _wm(F.col("before")).alias("watermark_before"),
            _wm(F.col("after")).alias("watermark_after"),
            F.coalesce(F.col("pages"), zero).cast("int").alias("pages"),
            F.coalesce(F.col("rows_fetched"), zero).cast("int").alias("rows_fetched"),
            F.coalesce(F.col("rows_duplicate"), zero).cast("int").alias("rows_duplicate_in_run"),
            F.coalesce(F.col("rows_inserted"), zero).cast("int").alias("rows_inserted"),
            F.coalesce(F.col("rows_updated"), zero).cast("int").alias("rows_updated"),
            F.coalesce(F.col("rows_pruned"), zero).cast("int").alias("rows_pruned"),
            F.coalesce(F.col("status"), F.lit("success")).alias("status"),
        )
    )
    return SyncResult(runs, landed, pages, plan, table, counts, state_rows, ledger_rows)


COMMITTED_STATE_SCHEMA = ("run_id string, watermark_updated_at string, watermark_unique_key string, covered_from string, "
                          "snapshot string, committed_at timestamp_ntz")


@dataclass
class SyncOutput:
    root: str
    snapshot: str | None
    table: DataFrame
    ledger: DataFrame
    state: DataFrame


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def resumed(spark: SparkSession, inputs: SyncInputs, root: str) -> SyncInputs:
    """The inputs as the last committed state under ``root`` leaves them.

    The table is the committed one, its cursor the last run's, and committed runs are not
    pending any more.
    """
    state = read_if_there(spark, f"{root}/state")
    if state is None:
        return inputs
    last = state.orderBy(F.desc("committed_at"), F.desc("run_id")).first()
    return replace(
        inputs, target=spark.read.parquet(last["snapshot"]).select(*WAREHOUSE_FIELDS),
        deliveries=inputs.deliveries.join(state.select("run_id").distinct(), "run_id", "left_anti"),
        state=state.where(F.col("run_id") == last["run_id"]).limit(1).select(
            F.lit(1).alias("id"), "watermark_updated_at", "watermark_unique_key", "covered_from"))


def run_incremental_sync(spark: SparkSession, inputs: SyncInputs, root: str,
                         prune: bool = True, now: dt.datetime | None = None) -> SyncOutput:
    """Apply the pending runs and write landing, table, state and ledger under ``root``.

    A rerun on the same ``root`` goes on from its last committed state. Runs of a load that
    fails are closed as ``failed`` with the cursor committed before it. One load at a time works
    on a ``root``, so runs still open at the start belong to a load that was killed; they are
    closed in the same way. Without pending runs the table stays as it is.
    """
    inputs = resumed(spark, inputs, root)
    close_open_runs(spark, inputs.state, root)
    runs = merge.pending_runs(inputs.deliveries)
    if runs:
        open_runs(spark, runs).write.mode("append").parquet(f"{root}/ledger")
        try:
            apply_runs(spark, inputs, runs, root, prune, now)
        except Exception:
            close_open_runs(spark, inputs.state, root)
            raise
    ledger, state = (read_if_there(spark, f"{root}/{name}") for name in ("ledger", "state"))
    ledger = inputs.ledger.limit(0).select(*LEDGER_FIELDS) if ledger is None else latest_ledger(ledger)
    if state is None:
        return SyncOutput(root, None, inputs.target.select(*WAREHOUSE_FIELDS), ledger,
                          spark.createDataFrame([], COMMITTED_STATE_SCHEMA))
    snapshot = state.orderBy(F.desc("committed_at")).first()["snapshot"]
    return SyncOutput(root, snapshot, spark.read.parquet(snapshot).select(*WAREHOUSE_FIELDS), ledger, state)


def close_open_runs(spark: SparkSession, state: DataFrame, root: str) -> None:
    """Close the runs that the ledger still calls running as failed, with the committed cursor."""
    ledger = read_if_there(spark, f"{root}/ledger")
    if ledger is None:
        return
    left_open = latest_ledger(ledger).where("status = 'running'")
    if left_open.isEmpty():
        return
    cursor = state.orderBy(F.desc("id")).limit(1).select(
        F.concat_ws("|", "watermark_updated_at", "watermark_unique_key")).scalar()
    left_open.withColumns({"status": F.lit("failed"), "watermark_after": cursor, "finished_at": utc_now()}) \
        .coalesce(1).write.mode("append").parquet(f"{root}/ledger")


def open_runs(spark: SparkSession, runs: list[Run]) -> DataFrame:
    """Ledger rows of runs that have begun."""
    return merge.runs_frame(spark, runs).select(
        "run_id", F.lit(config.LIVE_SOURCE).alias("source"), F.lit(None).cast("string").alias("mode"),
        F.col("clock").alias("started_at"), F.lit(None).cast("timestamp_ntz").alias("finished_at"),
        F.col("clock").alias("source_as_of"), F.col("window_start_text").alias("window_start"),
        *[F.lit(None).cast("string").alias(c) for c in ("watermark_before", "watermark_after")],
        *[F.lit(None).cast("int").alias(c) for c in LEDGER_FIELDS[9:15]],
        F.lit("running").alias("status"),
    )


def apply_runs(spark: SparkSession, inputs: SyncInputs, runs: list[Run], root: str,
               prune: bool, now: dt.datetime | None) -> None:
    """Land and merge the runs; the state rows, written after the table, commit it."""
    landing_dir = f"{root}/landing"
    landing.land_pages(feed.landed_rows(inputs.rows, inputs.deliveries), landing_dir, feed.used_deliveries(inputs.deliveries))
    landed = landing.read_landed(spark, landing_dir).join(
        merge.runs_frame(spark, runs).select("run_id"), "run_id", "left_semi")
    result = compute_sync(spark, inputs, landed=landed, prune=prune, checkpoint=True)
    snapshot = f"{root}/warehouse/snapshot-{uuid.uuid4().hex[:12]}"
    result.table.write.parquet(snapshot)
    finished = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamp = F.lit(finished).cast("timestamp_ntz")
    closed = result.ledger_rows.select("*", stamp.alias("finished_at")).select(*LEDGER_FIELDS)
    closed.write.mode("append").parquet(f"{root}/ledger")
    # One row per run in one file, so that all runs commit together.
    state = result.state_rows.select("*", F.lit(snapshot).alias("snapshot"), stamp.alias("committed_at"))
    state.coalesce(1).write.mode("append").parquet(f"{root}/state")


def latest_ledger(events: DataFrame) -> DataFrame:
    """The last event per run: a closed row replaces its 'running' row."""
    order = Window.partitionBy("run_id").orderBy(
        (F.col("status") != F.lit("running")).desc(), F.col("finished_at").desc_nulls_last())
    return events.select("*", F.row_number().over(order).alias("_n")).where("_n = 1").drop("_n")
