"""Joins with small tables leave the many rows where they are."""

import datetime as dt

from casewise.operators import feed
from casewise.sources.tables import read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_not_dealt_out_by_delivery(spark, data_dir):
    rows, deliveries = (read_table(spark, f"{data_dir}/sf0.001", name) for name in ("feed_rows", "feed_deliveries"))
    assert "hashpartitioning(delivery_id" not in plan_of(feed.landed_rows(rows, deliveries))
    kept = feed.stale_batch_gate(deliveries).select("run_id", "page", "attempt")
    expected = deliveries.join(kept, ["run_id", "page", "attempt"]).select("delivery_id", "run_id", "page")
    assert sorted(feed.used_deliveries(deliveries).collect()) == sorted(expected.collect())
