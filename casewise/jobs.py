"""Named jobs: each reads the tables of a folder and returns one DataFrame.

These are the entry points a scheduler or notebook calls; every one takes the
session and the folder holding the tables (``<folder>/<table>.parquet``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise import config
from casewise.functions.timezone import utc_now
from casewise.operators import (
    enrich, feed, history, incidents, marts, merge, nowcast, reconcile, reports, staging, survival)
from casewise.plans import backfill, build, outputs, refresh, repair, snapshot, upkeep
from casewise.plans.checks import CHECKED_COLUMNS, QualityChecks
from casewise.plans.layers import ModelLayers
from casewise.plans.sync import SyncInputs, SyncOutput, compute_sync, run_incremental_sync
from casewise.schema import LEDGER_FIELDS
from casewise.session import new_job_dir, stable_dir
from casewise.sources import exports, landing, snapshots
from casewise.sources import ledger as ledger_source
from casewise.sources.tables import read_table, table_path
from casewise.streaming import sync as streaming_sync


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "warehouse_requests")


def layers(spark: SparkSession, folder: str) -> ModelLayers:
    return ModelLayers(_raw(spark, folder))


# Column typing and cleaning over the raw table.

def safe_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return staging.safe_timestamps(_raw(spark, folder))


def system_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return staging.system_timestamps(_raw(spark, folder))


def safe_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return staging.safe_coordinates(_raw(spark, folder))


def text_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return staging.text_normalize(_raw(spark, folder))


def alias_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return staging.alias_normalize(_raw(spark, folder))


def zip5(spark: SparkSession, folder: str) -> DataFrame:
    return staging.zip5_codes(_raw(spark, folder))


def local_to_utc(spark: SparkSession, folder: str) -> DataFrame:
    return staging.local_to_utc_times(_raw(spark, folder))


def invalid_interval_repair(spark: SparkSession, folder: str) -> DataFrame:
    return staging.invalid_interval_repair(_raw(spark, folder))


def staged_requests(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).staged


# Enrichment.

def snapshot_clock(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.snapshot_clock(layers(spark, folder).staged)


def lifecycle_flags(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.lifecycle_flags(layers(spark, folder).staged)


def resolution_hours(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.resolution_hours(layers(spark, folder).staged)


def open_age_days(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.open_age_days(layers(spark, folder).staged)


def enriched_requests(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).enriched


# Marts.

def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).daily_volume


def resolution_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).cohort


def resolution_time(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).resolution_time


def age_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return marts.age_bucket(layers(spark, folder).enriched)


def backlog_aging(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).backlog_aging


# Dashboard datasets.

def dataset_meta(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dataset_meta(layers(spark, folder).enriched)


def daily_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_by_borough(layers(spark, folder).daily_volume)


def top_complaint_types(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_complaint_types(layers(spark, folder).daily_volume)


def resolution_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.resolution_by_agency(layers(spark, folder).resolution)


def resolution_top_types(spark: SparkSession, folder: str) -> DataFrame:
    return reports.resolution_top_types(layers(spark, folder).resolution)


def backlog_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.backlog_by_agency(layers(spark, folder).backlog_aging)


def cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The headline totals; written with the run list, header, agencies and commonest types."""
    lay, out = layers(spark, folder), new_job_dir(spark, "summary")
    summary = reports.cohort_summary(lay.resolution)
    parts = {"totals": summary, "meta": reports.dataset_meta(lay.enriched),
             "runs": reports.run_history(read_table(spark, folder, "extract_runs")),
             "agencies": reports.resolution_by_agency(lay.resolution),
             "types": reports.top_complaint_types(lay.daily_volume, config.SUMMARY_TOP_TYPES_K)}
    for name, df in parts.items():
        exports.write_json(df, f"{out}/{name}")
    return summary


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    ledger = read_table(spark, folder, "extract_runs")
    if ledger.isEmpty():
        raise ValueError("the run ledger is empty")
    return reports.run_history(ledger)


def daily_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_chart_series(daily_by_borough(spark, folder))


def resolution_long(spark: SparkSession, folder: str) -> DataFrame:
    return reports.resolution_long(resolution_by_agency(spark, folder))


def backlog_top_agencies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.backlog_top_agencies(backlog_by_agency(spark, folder))



# Feed handling and the incremental load.

# The load window and resume cursor of the scan, keyset-page and sample jobs.
SCAN_WINDOW_START = "2030-10-16T00:00:00"
SCAN_CURSOR = ("2030-11-14T01:52:00.000Z", "10000000")
# The clock of the retention, sample, profile and landing-housekeeping jobs.
JOB_NOW = dt.datetime(2030, 11, 15, 6, 30, 0)
BACKFILL_RUN_ID = "20301115T063000Z-api-000001"
REPAIR_RUN_ID = "20301115T063000Z-repair-000001"


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_rows")


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_deliveries")


def raw_projection(spark: SparkSession, folder: str) -> DataFrame:
    return feed.raw_projection(_feed(spark, folder))


def keyset_scan(spark: SparkSession, folder: str, window_start: str = SCAN_WINDOW_START,
                cursor: tuple[str, str] | None = SCAN_CURSOR) -> DataFrame:
    return feed.keyset_scan(_feed(spark, folder), window_start, cursor)


def keyset_batches(spark: SparkSession, folder: str, page_size: int = config.PAGE_SIZE) -> DataFrame:
    return feed.keyset_batches(keyset_scan(spark, folder), page_size)


def stale_batch_gate(spark: SparkSession, folder: str) -> DataFrame:
    return feed.stale_batch_gate(_deliveries(spark, folder))


def dedupe_latest(spark: SparkSession, folder: str) -> DataFrame:
    return feed.dedupe_latest(feed.landed_rows(_feed(spark, folder), _deliveries(spark, folder)))


def redelivery_count(spark: SparkSession, folder: str) -> DataFrame:
    deliveries = _deliveries(spark, folder)
    return feed.redelivery_count(feed.landed_rows(_feed(spark, folder), deliveries),
                                 feed.stale_batch_gate(deliveries))


def _landed(spark: SparkSession, folder: str) -> str:
    """Land every used delivery under a new landing folder."""
    landing_dir, deliveries = f"{new_job_dir(spark, 'landing')}/landing", _deliveries(spark, folder)
    landing.land_pages(feed.landed_rows(_feed(spark, folder), deliveries), landing_dir, feed.used_deliveries(deliveries))
    return landing_dir


def landing_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Land every used delivery and read it back."""
    return landing.read_landed(spark, _landed(spark, folder))


def landing_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite landed pages into few large files; return all rows, each with its ``file``."""
    landing_dir = _landed(spark, folder)
    landing.compact(spark, landing_dir)
    return landing.read_landed(spark, landing_dir, "_metadata.file_path").withColumnRenamed("file_path", "file")


def landing_prune(spark: SparkSession, folder: str, now: dt.datetime = JOB_NOW,
                  keep_days: int = config.LANDING_KEEP_DAYS) -> DataFrame:
    """Delete the pages of runs older than ``keep_days`` that the sync job landed; return these runs."""
    runs = read_table(spark, folder, "extract_runs").select("run_id").unionByName(
        _deliveries(spark, folder).select("run_id"))
    expired = landing.expired_runs(runs, now, keep_days)
    landing.delete_runs(expired, f"{stable_dir(spark, 'sync', folder)}/landing")
    return expired


def landed_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed as one file per delivery, for a stream to replay; return what each file holds."""
    files_dir = f"{stable_dir(spark, 'deliveries', folder)}/files"
    landing.land_deliveries(_feed(spark, folder), files_dir)
    return landing.delivery_files(spark, files_dir, _deliveries(spark, folder))


def upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all pending runs without retention and write the merged table."""
    out = f"{new_job_dir(spark, 'upsert')}/warehouse"
    compute_sync(spark, SyncInputs.from_folder(spark, folder), prune=False).table.write.parquet(out)
    return spark.read.parquet(out)


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys new to the table and keys replaced, per page; only creation times are merged."""
    deliveries = _deliveries(spark, folder)
    pages = feed.dedupe_latest(feed.landed_rows(_feed(spark, folder), deliveries)).select(
        "run_id", "page", "unique_key", "created_date")
    plan = merge.plan_merge(_raw(spark, folder), pages, merge.pending_runs(deliveries))
    return merge.page_counts(plan, pages, feed.stale_batch_gate(deliveries))


def _synced(spark: SparkSession, folder: str) -> SyncOutput:
    """Apply the runs still pending, writing landing, table, state and ledger."""
    return run_incremental_sync(spark, SyncInputs.from_folder(spark, folder), stable_dir(spark, "sync", folder))


def _of_manifest(spark: SparkSession, folder: str, runs: DataFrame) -> DataFrame:
    return runs.join(_deliveries(spark, folder).select("run_id").distinct(), "run_id", "left_semi")


def cursor_advance(spark: SparkSession, folder: str) -> DataFrame:
    """The resume state that the sync job committed after each run of the manifest."""
    return _of_manifest(spark, folder, _synced(spark, folder).state).select(
        "run_id", "watermark_updated_at", "watermark_unique_key", "covered_from")


def run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The sync job's ledger rows for the runs of the manifest."""
    return _of_manifest(spark, folder, _synced(spark, folder).ledger).select(
        *[name for name in LEDGER_FIELDS if name != "finished_at"])


def incremental_sync(spark: SparkSession, folder: str) -> DataFrame:
    return _synced(spark, folder).table


def retention_prune(spark: SparkSession, folder: str, now: dt.datetime = JOB_NOW,
                    days: int = config.RETENTION_DAYS) -> DataFrame:
    """Delete rows created before the window; write the kept table and, beside it, the deleted count."""
    kept, deleted = merge.retention_prune(_raw(spark, folder), merge.window_start_for(now, days))
    out = new_job_dir(spark, "retention")
    kept.write.parquet(f"{out}/warehouse")
    exports.write_json(deleted.agg(F.count("*").alias("rows_pruned")), f"{out}/summary")
    return deleted.select("unique_key", "created_date")


def systematic_sample(spark: SparkSession, folder: str, now: dt.datetime = JOB_NOW,
                      window_days: int = config.RETENTION_DAYS, limit: int = config.SAMPLE_LIMIT) -> DataFrame:
    """Keys ending in 00 within the window, in cursor order; fails at ``limit`` rows."""
    window_start = merge.window_start_for(now, window_days).strftime("%Y-%m-%dT%H:%M:%S")
    sample = feed.systematic_sample(_raw(spark, folder), window_start)
    n = sample.count()
    if n >= limit:
        raise ValueError(f"the sample holds {n} rows, at or above the limit of {limit}")
    snapshots.write_envelope(sample, f"{new_job_dir(spark, 'sample')}/envelope",
                             "warehouse", "unique_key ends with 00", now.strftime("%Y-%m-%dT%H:%M:%SZ"))
    return sample


def update_batch_profile(spark: SparkSession, folder: str, now: dt.datetime = JOB_NOW,
                         days: int = config.PROFILE_DAYS) -> DataFrame:
    since = (now.date() - dt.timedelta(days=days)).strftime("%Y-%m-%dT00:00:00")
    return feed.update_batch_profile(_feed(spark, folder), since)


def json_feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.envelope_rows(read_table(spark, folder, "feed_snapshots"))


def additive_schema_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_source.read_ledger(spark, [table_path(folder, "extract_runs")])


# Reconciliation.

def _live_window(spark: SparkSession, folder: str):
    return reconcile.latest_live_run(read_table(spark, folder, "extract_runs")).select("window_start").scalar()


def key_diff(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.key_diff(_raw(spark, folder), read_table(spark, folder, "source_keys"),
                              _live_window(spark, folder))


def daily_count_diff(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.daily_count_diff(_raw(spark, folder), read_table(spark, folder, "source_keys"),
                                      _live_window(spark, folder))


def reconciliation_summary(spark: SparkSession, folder: str) -> DataFrame:
    summary = reconcile.reconciliation_summary(
        _raw(spark, folder), read_table(spark, folder, "source_keys"), read_table(spark, folder, "extract_runs"))
    stamped = summary.select("*", utc_now().alias("checked_at_utc"))
    exports.write_json(stamped, f"{new_job_dir(spark, 'reconciliation')}/summary")
    return summary


def content_diff(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.content_diff(_raw(spark, folder), read_table(spark, folder, "source_requests"))


def post_sync_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the synced table with the source's keys, in the window of the latest run."""
    out = _synced(spark, folder)
    last = out.ledger.agg(F.max_by("window_start", "run_id")).first()[0]
    return reconcile.key_diff(out.table, read_table(spark, folder, "source_keys"),
                              F.lit(last) if last else _live_window(spark, folder))


def drift_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Load missed requests, refresh outdated ones and delete those removed upstream."""
    repaired = repair.drift_repair(_raw(spark, folder), read_table(spark, folder, "source_requests"),
                                   _live_window(spark, folder), JOB_NOW, REPAIR_RUN_ID)
    return repair.write_repair(spark, repaired, new_job_dir(spark, "repair"))


# Histories.

def status_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.status_history(_raw(spark, folder), _feed(spark, folder), _deliveries(spark, folder))


def incident_groups(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.incident_groups(layers(spark, folder).staged)


def backlog_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.backlog_history(layers(spark, folder).enriched)


def resolution_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each agency's requests are still open after each day, by recent and open ones too."""
    return survival.resolution_survival(layers(spark, folder).enriched)


def close_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each open request is to be closed within a week; the low ones are stuck."""
    return survival.close_forecast(layers(spark, folder).enriched)


def volume_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """The final request count to expect of days that are still filling in."""
    return nowcast.volume_nowcast(read_table(spark, folder, "source_requests"))


# Quality checks.

def checks(spark: SparkSession, folder: str) -> QualityChecks:
    """The checks over one folder; what they read of the staged rows is kept for their several passes."""
    return QualityChecks(layers(spark, folder).persist(CHECKED_COLUMNS), read_table(spark, folder, "extract_runs"),
                         read_table(spark, folder, "source_keys"))


def publication_lag(spark: SparkSession, folder: str) -> DataFrame:
    return checks(spark, folder).lag


def freshness(spark: SparkSession, folder: str) -> DataFrame:
    return checks(spark, folder).freshness


def complete_days(spark: SparkSession, folder: str) -> DataFrame:
    return checks(spark, folder).complete_days


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return checks(spark, folder).volume_anomalies


def volume_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks(spark, folder).volume_check


def duplicate_rate(spark: SparkSession, folder: str) -> DataFrame:
    return checks(spark, folder).duplicate_rate


def source_count(spark: SparkSession, folder: str) -> DataFrame:
    return checks(spark, folder).source_count


def late_arriving(spark: SparkSession, folder: str) -> DataFrame:
    return checks(spark, folder).late_arriving


def closed_before_created(spark: SparkSession, folder: str) -> DataFrame:
    return checks(spark, folder).closed_before_created


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The six checks as one report, also written as JSON and Markdown."""
    c = checks(spark, folder)
    return outputs.write_quality_report(spark, c.report(), c.run_stamp(), new_job_dir(spark, "quality"))


# Constraints.

def _constraint(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return build.constraints(layers(spark, folder))[name][1]


def expect_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return _constraint(spark, folder, "expect_not_null")


def expect_unique(spark: SparkSession, folder: str) -> DataFrame:
    return _constraint(spark, folder, "expect_unique")


def expect_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return _constraint(spark, folder, "expect_accepted_values_error").unionByName(
        _constraint(spark, folder, "expect_accepted_values_warn"))


def expect_volume_reconciles(spark: SparkSession, folder: str) -> DataFrame:
    return _constraint(spark, folder, "expect_volume_reconciles")


def expect_backlog_reconciles(spark: SparkSession, folder: str) -> DataFrame:
    return _constraint(spark, folder, "expect_backlog_reconciles")


def expect_grain_unique(spark: SparkSession, folder: str) -> DataFrame:
    return _constraint(spark, folder, "expect_grain_unique")


def expect_median_censoring(spark: SparkSession, folder: str) -> DataFrame:
    return _constraint(spark, folder, "expect_median_censoring")


def expect_quantiles_ordered(spark: SparkSession, folder: str) -> DataFrame:
    return _constraint(spark, folder, "expect_quantiles_ordered")


# Builds, exports and the nightly job.

def mart_materialize(spark: SparkSession, folder: str) -> DataFrame:
    return build.materialize_marts(spark, layers(spark, folder), stable_dir(spark, "models"))


def model_build(spark: SparkSession, folder: str) -> DataFrame:
    return build.model_build(spark, layers(spark, folder), stable_dir(spark, "models")).counts


def json_export(spark: SparkSession, folder: str) -> DataFrame:
    c = QualityChecks(layers(spark, folder), read_table(spark, folder, "extract_runs"), read_table(spark, folder, "source_keys"))
    return outputs.export_datasets(spark, c, new_job_dir(spark, "export"))


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.nightly_refresh(spark, folder, stable_dir(spark, "nightly", folder))


def mart_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """The marts built from the warehouse, then brought up to date with what a backfill changed."""
    root = new_job_dir(spark, "upkeep")
    upkeep.start(spark, _raw(spark, folder), root)
    loaded = window_backfill(spark, folder)
    return upkeep.mart_rows(spark, upkeep.keep_up(spark, _raw(spark, folder), loaded, BACKFILL_RUN_ID, root))


def window_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the window again, or only what changed, as the stored state asks for."""
    result = backfill.window_backfill(
        _raw(spark, folder), read_table(spark, folder, "source_requests"), read_table(spark, folder, "backfill_state"),
        JOB_NOW, BACKFILL_RUN_ID)
    return backfill.write_backfill(spark, result, new_job_dir(spark, "backfill"))


def snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the captured sample envelopes into a new warehouse."""
    load = snapshot.snapshot_load(read_table(spark, folder, "feed_snapshots"))
    return snapshot.write_snapshot_load(spark, load, new_job_dir(spark, "snapshot"))


def stream_sync(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_sync.stream_sync(
        spark, _raw(spark, folder), table_path(folder, "feed_rows"), _deliveries(spark, folder),
        new_job_dir(spark, "stream"))
