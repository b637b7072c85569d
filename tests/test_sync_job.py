"""The writing sync job: landing, table, state and ledger, and a rerun after a crash."""

import tempfile

import pytest

from casewise.plans import sync
from casewise.plans.sync import SyncInputs, compute_sync, run_incremental_sync
from casewise.schema import WAREHOUSE_FIELDS
from casewise.sources import landing
from casewise.operators import feed


def rows_of(df):
    return sorted(tuple(r[f] for f in WAREHOUSE_FIELDS) for r in df.collect())


def test_job_writes_table_state_and_ledger(spark, data_dir):
    path = f"{data_dir}/odd"
    inputs = SyncInputs.from_folder(spark, path)
    out = run_incremental_sync(spark, inputs, tempfile.mkdtemp(prefix="sync-"))
    assert rows_of(out.table) == rows_of(compute_sync(spark, inputs).table)
    ledger = out.ledger.collect()
    assert {r["status"] for r in ledger} <= {"success", "stale_source"}
    assert len(ledger) == out.state.count() == len(spark.read.parquet(f"{out.root}/ledger").select("run_id").distinct().collect())
    landed = landing.read_landed(spark, f"{out.root}/landing")
    assert landed.count() == feed.landed_rows(inputs.rows, inputs.deliveries).count()


def test_rerun_after_crash_gives_the_same_table(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    inputs = SyncInputs.from_folder(spark, path)
    root = tempfile.mkdtemp(prefix="sync-")
    # A crash after landing, before the table and state were written.
    landing.land_pages(feed.landed_rows(inputs.rows, inputs.deliveries), f"{root}/landing")
    again = run_incremental_sync(spark, inputs, root)
    clean = run_incremental_sync(spark, inputs, tempfile.mkdtemp(prefix="sync-"))
    assert rows_of(again.table) == rows_of(clean.table)
    # Landing the same pages twice keeps one copy.
    assert landing.read_landed(spark, f"{root}/landing").count() == \
        landing.read_landed(spark, f"{clean.root}/landing").count()
