"""The set-based multi-run merge equals a page-by-page replay."""

import datetime as dt
from dataclasses import replace

import pytest

import replay
from casewise.plans.sync import SyncInputs, compute_sync
from casewise.schema import WAREHOUSE_FIELDS


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("prune", [True, False])
def test_merge_equals_replay(spark, data_dir, folder, prune):
    path = f"{data_dir}/{folder}"
    result = compute_sync(spark, SyncInputs.from_folder(spark, path), prune=prune)
    table, page_counts, ledger, states = replay.replay(path, prune=prune)

    got = {r["unique_key"]: r.asDict() for r in result.table.collect()}
    assert set(got) == set(table)
    for key, row in table.items():
        assert {f: got[key][f] for f in WAREHOUSE_FIELDS} == {f: row[f] for f in WAREHOUSE_FIELDS}, key

    assert sorted(tuple(r) for r in result.page_counts.collect()) == sorted(page_counts)
    if prune:
        got_ledger = {r["run_id"]: r.asDict() for r in result.ledger_rows.collect()}
        for row in ledger:
            assert {k: got_ledger[row["run_id"]][k] for k in row} == row
        got_states = {r["run_id"]: r.asDict() for r in result.state_rows.collect()}
        for row in states:
            assert got_states[row["run_id"]] == row


def test_many_runs_make_no_larger_plan(spark, data_dir):
    """Nine years of daily runs, then the real ones: the table and the plan's length stay the same."""
    inputs = SyncInputs.from_folder(spark, f"{data_dir}/sf0.001")
    earlier = [(run.strftime("%Y%m%dT%H%M%SZ"),) for n in range(3_000) for run in [dt.datetime(2022, 1, 1) + dt.timedelta(days=n)]]
    more = replace(inputs, deliveries=inputs.deliveries.unionByName(
        spark.createDataFrame(earlier, "run_id string"), allowMissingColumns=True))
    length = lambda result: len(result.table._jdf.queryExecution().optimizedPlan().toString())
    few, many = compute_sync(spark, inputs), compute_sync(spark, more)
    assert length(many) < length(few) * 1.1
    assert sorted(map(tuple, many.table.collect())) == sorted(map(tuple, few.table.collect()))
