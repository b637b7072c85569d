"""Feed and reconciliation jobs agree with DuckDB SQL."""

import pytest

import compare
from casewise import jobs
from casewise.operators import feed_sql as Q

FULL = [
    "raw_projection", "keyset_scan", "keyset_batches", "stale_batch_gate", "landing_sink", "redelivery_count",
    "landing_prune", "retention_prune", "json_feed_scan", "additive_schema_upgrade", "key_diff",
    "daily_count_diff", "reconciliation_summary", "duplicate_rate", "source_count",
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", FULL)
def test_job_matches_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, path)
    assert compare.diff(df, compare.duckdb_over(path), getattr(Q, name.upper() + "_SQL")) is None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_systematic_sample_in_order(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    df = jobs.systematic_sample(spark, path)
    assert compare.diff(df, compare.duckdb_over(path), Q.SYSTEMATIC_SAMPLE_SQL, ordered=True) is None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_dedupe_keeps_newest_version(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    df = jobs.dedupe_latest(spark, path).select("run_id", "page", "unique_key", "_sys_updated_at")
    assert compare.diff(df, compare.duckdb_over(path), Q.DEDUPE_LATEST_VERSIONS_SQL) is None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_update_batch_counts(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    df = jobs.update_batch_profile(spark, path).select("n_batches", "n_rows")
    assert compare.diff(df, compare.duckdb_over(path), Q.UPDATE_BATCH_COUNTS_SQL) is None


def test_keyset_batches_small_pages(spark, data_dir):
    """Pages of 7 rows over the scan, against a plain ordered numbering."""
    from casewise.operators import feed
    path = f"{data_dir}/sf0.01"
    scanned = jobs.keyset_scan(spark, path)
    got = [tuple(r) for r in feed.keyset_batches(scanned, page_size=7, partitions=5).collect()]
    rows = sorted((r["_sys_updated_at"], r["unique_key"]) for r in scanned.collect())
    expected = []
    for i in range(0, len(rows), 7):
        chunk = rows[i:i + 7]
        expected.append((i // 7 + 1, len(chunk), chunk[-1][0], chunk[-1][1]))
    assert got == expected
