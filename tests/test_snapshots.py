"""Captured envelopes: an exact write/read round trip and the sample load."""

import datetime as dt
import tempfile

import pytest

from casewise.plans.snapshot import snapshot_load, write_snapshot_load
from casewise.schema import FEED_FIELDS, LEDGER_SCHEMA


def feed_row(key, updated, created="2030-10-20T08:00:00.000", **kw):
    base = {f: None for f in FEED_FIELDS}
    base.update(unique_key=key, _sys_id=f"row-{key}", _sys_updated_at=updated, created_date=created,
                agency="DOT", status="Open")
    base.update(kw)
    return tuple(base[f] for f in FEED_FIELDS)


def _envelopes(spark):
    schema = ("snapshot_id long, source string, sample string, fetched_at string, rows array<struct<"
              + ", ".join(f"{f}:string" for f in FEED_FIELDS) + ">>")
    first = [feed_row("1", "2030-11-01T00:00:00.000Z"), feed_row("2", "2030-11-01T00:00:00.000Z"),
             feed_row("1", "2030-11-02T00:00:00.000Z", status="Closed")]
    second = [feed_row("2", "2030-10-01T00:00:00.000Z", created="2030-09-01T00:00:00.000")]
    return spark.createDataFrame([(1, "fixture", "s", "2030-11-10T00:00:00Z", first),
                                  (2, "fixture", "s", "2030-11-11T00:00:00.5+00:00", second),
                                  (3, "fixture", "s", "2030-11-12T00:00:00Z", [])], schema)


def test_pages_apply_in_cursor_order_without_pruning(spark, tmp_path):
    load = snapshot_load(_envelopes(spark))
    table = {r["unique_key"]: r for r in write_snapshot_load(spark, load, str(tmp_path)).collect()}
    # Rows of one page count once, and its newest version wins.
    assert (table["1"]["status"], table["1"]["_load_count"]) == ("Closed", 1)
    # The second envelope's older version still replaces the row, and nothing is pruned.
    assert (table["2"]["created_date"], table["2"]["_load_count"]) == ("2030-09-01T00:00:00.000", 2)
    assert table["2"]["_first_loaded_at"] == dt.datetime(2030, 11, 10)
    assert table["2"]["_last_loaded_at"] == dt.datetime(2030, 11, 11, 0, 0, 0, 500000)
    assert table["2"]["_last_run_id"] == "20301111T000000Z-fixture-2"
    ledger = {r["run_id"][-1]: r for r in spark.read.parquet(f"{tmp_path}/ledger").collect()}
    counts = lambda r: tuple(r[c] for c in ("pages", "rows_fetched", "rows_duplicate_in_run", "rows_inserted", "rows_updated"))
    assert [counts(ledger[k]) for k in "123"] == [(1, 3, 1, 2, 0), (1, 1, 0, 0, 1), (0, 0, 0, 0, 0)]
    assert ledger["1"]["window_start"] == "2030-10-20T00:00:00" and ledger["1"]["watermark_after"] is None


def test_live_tables_are_refused(spark):
    ledger = spark.createDataFrame([("r1", "api", "incremental") + (None,) * 12 + ("success",)], LEDGER_SCHEMA)
    with pytest.raises(ValueError):
        snapshot_load(_envelopes(spark), ledger)
