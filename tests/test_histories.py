"""Histories and the drift repair on small made-up tables with known answers."""

import datetime as dt

from pyspark.sql import functions as F

from casewise.operators import history
from casewise.plans.layers import ModelLayers
from casewise.plans.repair import drift_repair, write_repair
from casewise.schema import DELIVERY_SCHEMA, FEED_DELIVERY_ROW_SCHEMA, KEYED_FIELDS
from cases import at, request, warehouse


def test_status_history(spark):
    day = lambda n: f"2031-06-{n:02}T00:00:00.000Z"
    target = warehouse(spark, request("a", at(0), status="Closed", _sys_updated_at=day(5)),
                       request("b", at(0), status=" ", _sys_updated_at=None))
    versions = [("a", 1, day(1), "Open"), ("a", 1, day(1), "Assigned"), ("a", 2, day(2), "Open"), ("a", 2, day(2), "Open"),
                ("a", 3, day(3), "Closed"), ("a", 4, day(4), "Stale"), ("a", 9, day(4), "Unlisted"), ("b", 3, day(3), None)]
    fields = FEED_DELIVERY_ROW_SCHEMA.fieldNames()
    rows = spark.createDataFrame([tuple({"unique_key": k, "delivery_id": d, "_sys_updated_at": u, "status": s}.get(f) for f in fields)
                                  for k, d, u, s in versions], FEED_DELIVERY_ROW_SCHEMA)
    deliveries = spark.createDataFrame([(d, "r", d, 1, None, flag, None) for d, flag in
                                        ((1, None), (2, "false"), (3, "False"), (4, " TRUE"))], DELIVERY_SCHEMA)
    found = history.status_history(target, rows, deliveries).orderBy("unique_key", "valid_from").collect()
    when = lambda n: dt.datetime(2031, 6, n)
    assert [tuple(r) for r in found] == [
        ("a", when(1), when(3), "Open", 2), ("a", when(3), None, "Closed", 2), ("b", when(3), None, "Unspecified", 1)]


def test_backlog_history(spark):
    enriched = ModelLayers(warehouse(
        spark, request("a", at(0), at(2)), request("b", at(0)), request("c", at(3), at(9)), request("d", at(1), at(1), agency="ROADS"),
        request("e", at(-5), status="Unspecified"), request("f", at(-5), status="Closed"))).enriched
    found = {(r.agency, (r.day - dt.date(2031, 6, 1)).days): (r.n_created, r.n_closed, r.n_open)
             for r in history.backlog_history(enriched).collect()}
    assert found == {("PARKS", 0): (2, 0, 2), ("PARKS", 1): (0, 0, 2), ("PARKS", 2): (0, 1, 1), ("PARKS", 3): (1, 0, 2),
                     ("ROADS", 0): (0, 0, 0), ("ROADS", 1): (1, 1, 0), ("ROADS", 2): (0, 0, 0), ("ROADS", 3): (0, 0, 0)}


def test_repair_loads_refreshes_deletes_and_settles(spark, tmp_path):
    now, start = dt.datetime(2031, 6, 20), F.lit("2031-06-01T00:00:00")
    target = warehouse(spark, request("same", at(1)), request("outdated", at(1), _sys_updated_at=None),
                       request("newer here", at(1), _sys_updated_at="2031-07"), request("removed", at(-90)))
    source = warehouse(spark, *[request(k, at(1), agency="ROADS") for k in ("same", "outdated", "newer here", "missed")],
                       request("too old", at(-1)), request("no date", at(1), created_date=None)).select(*KEYED_FIELDS)
    fixed = write_repair(spark, drift_repair(target, source, start, now, "fix-1"), f"{tmp_path}/1")
    found = {r.unique_key: (r.agency, r._load_count, r._last_run_id) for r in fixed.collect()}
    assert found == {"same": ("PARKS", 1, "run-1"), "newer here": ("PARKS", 1, "run-1"), "outdated": ("ROADS", 2, "fix-1"),
                     "missed": ("ROADS", 1, "fix-1")}
    actions = {r.action: r["count"] for r in spark.read.json(f"{tmp_path}/1/actions").collect()}
    assert actions == {"loaded": 1, "refreshed": 1, "deleted": 1}
    again = write_repair(spark, drift_repair(fixed, source, start, now, "fix-2"), f"{tmp_path}/2")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, fixed.collect()), key=str)
