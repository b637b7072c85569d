"""Publishing: only checked builds get the names, and the note of the current build."""

from casewise.plans.build import current_build, materialize_marts, model_build
from casewise.plans.layers import ModelLayers
from cases import at, request, warehouse


def test_blocked_build_leaves_the_previous_marts(spark, tmp_path):
    root = str(tmp_path)
    good = ModelLayers(warehouse(spark, request("a", at(1)), request("b", at(2))))
    bad = ModelLayers(warehouse(spark, request("a", at(1)), request("a", at(1)), request("c", at(1))))
    assert current_build(spark, root) is None
    assert model_build(spark, good, root).published
    first = current_build(spark, root)
    result = model_build(spark, bad, root)
    assert not result.published and result.violations["expect_unique"] == 2
    assert {r.relation: r.n_rows for r in result.counts.collect()}["staged_requests"] == 3
    assert current_build(spark, root) == first
    assert spark.table("daily_volume").count() == spark.read.parquet(f"{first}/daily_volume").count() == 2
    assert spark.table("staged_requests").count() == 2
    counts = {r.relation: (r.stored, r.n_rows) for r in materialize_marts(spark, bad, root).collect()}
    assert counts["staged_requests"] == (False, 3) and counts["daily_volume"] == (True, 1)
    assert current_build(spark, root) != first and spark.table("daily_volume").count() == 1
