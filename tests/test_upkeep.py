"""Marts kept up to date equal marts built anew."""

from casewise.plans import upkeep
from casewise.plans.build import current_build
from casewise.plans.layers import ModelLayers
from cases import at, request, warehouse


def rebuilt(spark, table):
    layers = ModelLayers(table)
    found = set()
    for name in upkeep.MART_NAMES:
        df = getattr(layers, name)
        found |= {tuple({**r.asDict(), "mart": name}.get(c) for c in upkeep.MART_COLUMNS) for r in df.collect()}
    return found


def kept(spark, build):
    rows = [tuple(r) for r in upkeep.mart_rows(spark, build).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_inserts_updates_deletions_and_a_later_clock(spark, tmp_path):
    root = str(tmp_path)
    same = [request("open", at(1)), request("closed", at(2), at(4)), request("young", at(8), at(9)), request(None, at(3)),
            request("twice", at(3)), request("twice", at(3)), request("no date", "soon")]
    before = warehouse(spark, *same, request("closes", at(5)), request("removed", at(0), agency="GONE"), request("twice", at(-3)))
    build = upkeep.start(spark, before, root)
    assert kept(spark, build) == rebuilt(spark, before)
    after = warehouse(spark, *same, request("closes", at(5), at(6), _last_run_id="run-2"),
                      request("new", at(20), agency="ROADS", _last_run_id="run-2"))
    build = upkeep.keep_up(spark, before, after, "run-2", root)
    assert kept(spark, build) == rebuilt(spark, after)
    assert upkeep.keep_up(spark, before, after, "run-2", root) == build == current_build(spark, root)
    # The newest request goes, so the clock moves back.
    last = after.where("unique_key IS NULL OR unique_key != 'new'")
    assert kept(spark, upkeep.keep_up(spark, after, last, "run-3", root)) == rebuilt(spark, last)
    assert upkeep.keep_up(spark, before, after, "run-2", root) == current_build(spark, root)
