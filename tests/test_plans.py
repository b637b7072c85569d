"""Physical plans: no Python in the hot path, filters and pruning reach the scan."""

import pytest

from casewise import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "staged_requests", "enriched_requests", "daily_volume", "resolution_time", "backlog_aging",
    "dedupe_latest", "merge_counts", "key_diff", "publication_lag", "expect_grain_unique",
])
def test_no_python_evaluation(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_staging_pushes_the_null_filter_to_the_scan(spark, data_dir):
    plan = plan_of(jobs.staged_requests(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(created_date)]" in plan


def test_daily_volume_reads_only_the_columns_it_needs(spark, data_dir):
    plan = plan_of(jobs.daily_volume(spark, f"{data_dir}/sf0.001"))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("descriptor", "latitude", "incident_zip", "_sys_id", "agency_name"):
        assert unused not in read


def test_cursor_predicate_reaches_the_scan(spark, data_dir):
    plan = plan_of(jobs.keyset_scan(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThan(_sys_updated_at" in plan or "Or(GreaterThan(_sys_updated_at" in plan
