"""Every mart, report and check on tables with no rows."""

import tempfile

import pytest

from casewise import jobs

TABLES = ["warehouse_requests", "feed_rows", "feed_deliveries", "extract_runs", "extract_state",
          "source_keys", "feed_snapshots"]


@pytest.fixture(scope="module")
def empty_folder(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name in TABLES:
        df = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0)
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


EMPTY_RESULTS = [
    "staged_requests", "enriched_requests", "daily_volume", "resolution_cohort", "resolution_time",
    "backlog_aging", "daily_by_borough", "top_complaint_types", "resolution_by_agency", "resolution_top_types",
    "backlog_by_agency", "daily_chart_series", "resolution_long", "backlog_top_agencies", "complete_days",
    "volume_anomalies", "key_diff", "daily_count_diff", "dedupe_latest", "merge_counts", "cursor_advance",
    "run_ledger", "keyset_batches", "expect_unique", "expect_grain_unique", "expect_volume_reconciles",
    "expect_backlog_reconciles", "json_feed_scan", "landing_sink", "landing_compact", "landed_feed_files",
    "incremental_sync", "incident_groups", "status_history", "upsert_merge",
]


@pytest.mark.parametrize("name", EMPTY_RESULTS)
def test_no_rows_in_no_rows_out(spark, empty_folder, name):
    assert getattr(jobs, name)(spark, empty_folder).collect() == []


def test_one_row_summaries(spark, empty_folder):
    meta = jobs.dataset_meta(spark, empty_folder).collect()
    assert len(meta) == 1 and meta[0]["n_requests"] == 0 and meta[0]["n_open"] is None
    assert jobs.snapshot_clock(spark, empty_folder).first()["snapshot_at_utc"] is None
    summary = jobs.cohort_summary(spark, empty_folder).first()
    assert (summary["n_requests"], summary["n_closed"], summary["share_open"]) == (None, None, None)
    lag = jobs.publication_lag(spark, empty_folder).first()
    assert (lag["p50_hours"], lag["p90_hours"], lag["share_late"], lag["n"]) == (None, None, None, 0)
    assert jobs.volume_check(spark, empty_folder).first()["status"] == "info"
    closed = jobs.closed_before_created(spark, empty_folder).first()
    assert (closed["invalid"], closed["rows"]) == (0, 0)


def test_empty_ledger_is_an_error(spark, empty_folder):
    with pytest.raises(ValueError):
        jobs.run_history(spark, empty_folder)
    with pytest.raises(ValueError):
        jobs.quality_report(spark, empty_folder)
