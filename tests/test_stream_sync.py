"""Streaming sync: equals its SQL definition, and is batch- and replay-safe."""

import tempfile

import pandas as pd
import pytest

import compare
from casewise.operators import feed_sql as O
from casewise.sources.tables import read_table
from casewise.streaming import sync as streaming_sync

CHECKED = ["unique_key", "_sys_updated_at", "_first_loaded_at", "_last_loaded_at", "_last_run_id", "_load_count"]


def _run(spark, path, source, root, max_files=None):
    return streaming_sync.stream_sync(
        spark, read_table(spark, path, "warehouse_requests"), source,
        read_table(spark, path, "feed_deliveries"), root, max_files_per_trigger=max_files)


def test_single_file_stream_matches_sql(spark, data_dir):
    path = f"{data_dir}/odd"
    out = _run(spark, path, f"{path}/feed_rows.parquet", tempfile.mkdtemp(prefix="stream-"))
    assert compare.diff(out.select(*CHECKED), compare.duckdb_over(path), O.STREAM_SYNC_SQL) is None


def test_any_batching_and_restart_give_the_same_table(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    rows = pd.read_parquet(f"{path}/feed_rows.parquet")
    landing = tempfile.mkdtemp(prefix="landing-")
    # Deliveries arrive as separate files, newest first, so batches come out of order.
    ids = sorted(rows["delivery_id"].unique(), reverse=True)
    chunks = [ids[j:j + 9] for j in range(0, len(ids), 9)]

    def land(i):
        rows[rows["delivery_id"].isin(chunks[i])].to_parquet(f"{landing}/part-{i:03d}.parquet", index=False)

    root = tempfile.mkdtemp(prefix="stream-")
    # The first run sees two files; the rest land later and the stream resumes.
    land(0)
    land(1)
    _run(spark, path, landing, root, max_files=1)
    for i in range(2, len(chunks)):
        land(i)
    resumed = _run(spark, path, landing, root, max_files=1)
    whole = _run(spark, path, f"{path}/feed_rows.parquet", tempfile.mkdtemp(prefix="stream-"))
    key = lambda r: r["unique_key"]
    assert sorted((r.asDict() for r in resumed.select(*CHECKED).collect()), key=key) == \
        sorted((r.asDict() for r in whole.select(*CHECKED).collect()), key=key)


def test_replayed_batch_is_applied_once(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    root = tempfile.mkdtemp(prefix="stream-")
    target = read_table(spark, path, "warehouse_requests")
    counted = streaming_sync.feed.counted_deliveries(read_table(spark, path, "feed_deliveries")).select(
        "delivery_id", "run_id")
    committer = streaming_sync._Committer(spark, target, counted, root)
    batch = read_table(spark, path, "feed_rows")
    committer(batch, 0)
    first = {r["unique_key"]: r["_load_count"] for r in committer.current().collect()}
    committer(batch, 0)
    again = {r["unique_key"]: r["_load_count"] for r in committer.current().collect()}
    assert first == again


def test_a_delivery_split_over_files_counts_once(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    rows = pd.read_parquet(f"{path}/feed_rows.parquet").sample(frac=1, random_state=1)
    landing = tempfile.mkdtemp(prefix="landing-")
    for i in range(3):
        rows.iloc[i::3].to_parquet(f"{landing}/part-{i}.parquet", index=False)
    split = _run(spark, path, landing, tempfile.mkdtemp(prefix="stream-"), max_files=1)
    assert compare.diff(split.select(*CHECKED), compare.duckdb_over(path), O.STREAM_SYNC_SQL) is None


def test_an_unreadable_commit_log_stops_the_stream(spark, data_dir, tmp_path):
    (tmp_path / "commits").mkdir()
    (tmp_path / "commits" / "part-0.parquet").write_bytes(b"no parquet, made for the test")
    target = read_table(spark, f"{data_dir}/sf0.001", "warehouse_requests")
    with pytest.raises(Exception):
        streaming_sync._Committer(spark, target, target, str(tmp_path)).current().count()


def test_a_small_batch_leaves_most_buckets_alone(spark, data_dir, tmp_path):
    path = f"{data_dir}/sf0.001"
    counted = streaming_sync.feed.counted_deliveries(read_table(spark, path, "feed_deliveries")).select("delivery_id", "run_id")
    committer = streaming_sync._Committer(spark, read_table(spark, path, "warehouse_requests"), counted, str(tmp_path), buckets=12)
    rows = read_table(spark, path, "feed_rows").join(counted.select("delivery_id"), "delivery_id", "left_semi")
    keys = [r.unique_key for r in rows.select("unique_key").distinct().orderBy("unique_key").limit(2).collect()]
    committer(rows.where(rows.unique_key.isin(keys)), 0)
    _, folders = committer.committed()
    moved = [bucket for bucket, folder in folders.items() if not folder.endswith("/first")]
    assert len(folders) == 12 and 1 <= len(moved) <= 2
    # A batch that stops before its commit changes nothing.
    before = sorted(map(tuple, committer.current().select(*CHECKED).collect()))
    commit, committer.commit = committer.commit, lambda *_: None
    committer(rows, 1)
    assert sorted(map(tuple, committer.current().select(*CHECKED).collect())) == before
    committer.commit = commit
    committer(rows, 1)
    whole = _run(spark, path, f"{path}/feed_rows.parquet", str(tmp_path / "whole"))
    assert sorted(map(tuple, committer.current().select(*CHECKED).collect())) == sorted(map(tuple, whole.select(*CHECKED).collect()))
