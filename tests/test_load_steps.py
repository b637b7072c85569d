"""What the load jobs write and delete, and how they go on after a stop."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from casewise import jobs
from casewise.plans.sync import SyncInputs, run_incremental_sync
from casewise.operators import feed
from casewise.session import stable_dir
from casewise.sources import landing
from casewise.sources.tables import read_table


@pytest.fixture
def own_folder(data_dir, tmp_path):
    """A copy of the tables, so that its jobs share no state with other tests."""
    return shutil.copytree(f"{data_dir}/sf0.001", tmp_path / "tables").as_posix()


def test_delivery_files_lie_in_a_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "DELIVERY_FOLDERS", 3)
    rows = spark.range(24).select((F.col("id") % 12).alias("delivery_id"), F.col("id").cast("string").alias("unique_key"))
    for part in (rows, rows.where("delivery_id = 5")):
        landing.land_deliveries(part, str(tmp_path / "files"))
    assert len(list((tmp_path / "files").glob("*=*"))) <= 3
    files = list((tmp_path / "files").rglob("*.parquet"))
    assert len(files) == len({file.parent.name for file in files}) == 12
    assert spark.read.parquet(str(tmp_path / "files")).count() == 24


def test_the_jobs_share_one_state(spark, own_folder):
    """The ledger and state come from runs that were really loaded, and only once."""
    ledger = {r.run_id: r for r in jobs.run_ledger(spark, own_folder).collect()}
    runs = {r.run_id for r in read_table(spark, own_folder, "feed_deliveries").select("run_id").distinct().collect()}
    root = stable_dir(spark, "sync", own_folder)
    assert set(ledger) == runs == {r.run_id for r in spark.read.parquet(f"{root}/state").collect()}
    states = jobs.cursor_advance(spark, own_folder).collect()
    assert {f"{r.watermark_updated_at}|{r.watermark_unique_key}" for r in states} == {r.watermark_after for r in ledger.values()}
    assert spark.read.parquet(f"{root}/ledger").count() == 2 * len(runs)
    jobs.post_sync_reconcile(spark, own_folder).collect()
    assert spark.read.parquet(f"{root}/state").count() == len(runs)


def test_without_pending_runs_the_table_stays(spark, own_folder, tmp_path):
    inputs = SyncInputs.from_folder(spark, own_folder)
    inputs.deliveries = inputs.deliveries.limit(0)
    out = run_incremental_sync(spark, inputs, str(tmp_path / "sync"))
    assert out.table.exceptAll(inputs.target).isEmpty() and out.table.count() == inputs.target.count()
    assert out.ledger.collect() == out.state.collect() == []


def test_pruning_reports_its_count(spark, own_folder, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "new_job_dir", lambda spark, job: str(tmp_path / job))
    deleted = jobs.retention_prune(spark, own_folder).count()
    assert spark.read.json(f"{tmp_path}/retention/summary").first().rows_pruned == deleted > 0
    assert spark.read.parquet(f"{tmp_path}/retention/warehouse").count() == read_table(spark, own_folder, "warehouse_requests").count() - deleted


def test_the_nightly_job_goes_on_from_its_own_state(spark, own_folder):
    jobs.nightly_refresh(spark, own_folder)
    root = stable_dir(spark, "nightly", own_folder)
    first = spark.read.parquet(f"{root}/sync/state").count()
    second = jobs.nightly_refresh(spark, own_folder).collect()
    assert second and spark.read.parquet(f"{root}/sync/state").count() == first


def test_a_landed_page_is_replaced_alone(spark, own_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "FILE_ROWS", 300)
    landing_dir = str(tmp_path / "landing")
    rows = feed.landed_rows(*(read_table(spark, own_folder, name) for name in ("feed_rows", "feed_deliveries"))).persist()
    held = lambda df: sorted(map(str, df.collect()))
    pages = [tuple(r) for r in rows.select("run_id", "page").distinct().orderBy("run_id", "page").collect()]
    for run, page in pages[:3]:
        landing.land_pages(rows.where((F.col("run_id") == run) & (F.col("page") == page)), landing_dir)
    for _ in range(2):
        landing.land_pages(rows, landing_dir)
        landing.compact(spark, landing_dir)
        assert held(landing.read_landed(spark, landing_dir)) == held(rows)
    found = landing.read_landed(spark, landing_dir, "_metadata.file_path")
    assert found.groupBy("run_id", "page").agg(F.count_distinct("file_path").alias("n")).where("n > 1").isEmpty()
    for r in found.groupBy("run_id").agg(F.count_distinct("file_path").alias("files"), F.count("*").alias("n")).collect():
        assert r.files <= 1 + r.n / 300
    # A page fetched again without rows leaves none of its old ones.
    run, page = pages[0]
    gone = (F.col("run_id") == run) & (F.col("page") == page)
    landing.land_pages(rows.limit(0), landing_dir, rows.where(gone))
    assert held(landing.read_landed(spark, landing_dir)) == held(rows.where(~gone))
