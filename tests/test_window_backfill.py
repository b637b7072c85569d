"""The stored state decides between a whole and an incremental fetch."""

import datetime as dt

import pytest

from casewise.plans.backfill import window_backfill, write_backfill
from casewise.schema import KEYED_FIELDS, STATE_SCHEMA
from cases import request, warehouse

NOW = dt.datetime(2031, 7, 1, 6)  # the window starts on 1 June
LOADED = dt.datetime(2031, 6, 20)


@pytest.mark.parametrize("state, mode, changed", [
    (None, "backfill", {"old", "new", "kept"}),
    (("2031-06-10T00:00:00.000Z", "m", "2031-06-05T00:00:00"), "backfill", {"old", "new", "kept"}),
    ((None, None, "2031-05-01T00:00:00"), "backfill", {"old", "new", "kept"}),
    (("2031-06-10T00:00:00.000Z", "m", "2031-05-01T00:00:00"), "incremental", {"new", "old"}),
])
def test_backfill(spark, tmp_path, state, mode, changed):
    loaded = {"_first_loaded_at": LOADED, "_last_loaded_at": LOADED, "_load_count": 3}
    target = warehouse(spark, request("kept", "2031-06-03T00:00:00.000", **loaded), request("old", "2031-06-02T00:00:00.000", **loaded),
                       request("pruned", "2031-05-31T23:59:59.000", **loaded), request("unreadable", "soon", **loaded))
    source = warehouse(spark, request("kept", "2031-06-03T00:00:00.000", status=None, _sys_updated_at="2031-06-04T00:00:00.000Z"),
                       request("old", "2031-06-02T00:00:00.000", _sys_updated_at="2031-06-10T00:00:00.000Z"),
                       request("new", "2031-06-09T00:00:00.000", _sys_updated_at="2031-06-10T00:00:00.000Z"),
                       request("before", "2031-05-01T00:00:00.000")).select(*KEYED_FIELDS)
    states = spark.createDataFrame([(1, *state)] if state else [], STATE_SCHEMA)
    result = window_backfill(target, source, states, NOW, "run-x")
    found = {r.unique_key: r for r in write_backfill(spark, result, str(tmp_path)).collect()}
    assert set(found) == {"kept", "old", "unreadable"} | ({"new"} & changed)
    for key, row in found.items():
        known = key != "new"
        assert row._load_count == (3 if known else 0) + (key in changed)
        assert row._first_loaded_at == (LOADED if known else NOW)
        assert (row._last_loaded_at, row._last_run_id) == ((NOW, "run-x") if key in changed else (LOADED, "run-1"))
    assert found["kept"].status == (None if "kept" in changed else "Open")
    ledger, new = spark.read.parquet(f"{tmp_path}/ledger").first(), spark.read.parquet(f"{tmp_path}/state").first()
    assert (ledger["mode"], ledger.rows_fetched, ledger.rows_pruned, ledger.rows_inserted) == (mode, len(changed), 1, 1)
    assert (new.watermark_updated_at, new.covered_from) == ("2031-06-10T00:00:00.000Z", "2031-06-01T00:00:00")
