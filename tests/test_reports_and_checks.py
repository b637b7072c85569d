"""Reports, checks, reconciliation and feed jobs on small made-up tables with results worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from casewise.operators import expect, feed, quality, reconcile, reports
from casewise.plans import outputs
from casewise.plans.checks import QualityChecks
from casewise.plans.layers import ModelLayers
from casewise.schema import FEED_FIELDS, KEYED_FIELDS, LEDGER_SCHEMA, SOURCE_KEYS_SCHEMA
from casewise.sources.ledger import read_ledger
from cases import at, request, utc, warehouse


def tuples(df):
    return [tuple(r) for r in df.collect()]


def ledger(spark, *runs):
    blank = dict.fromkeys(LEDGER_SCHEMA.fieldNames()) | {"source": "api", "mode": "incremental", "window_start": at(0)[:19]}
    return spark.createDataFrame([tuple((blank | run).values()) for run in runs], LEDGER_SCHEMA)


def keys(spark, **created):
    return spark.createDataFrame(list(created.items()), SOURCE_KEYS_SCHEMA)


def feed_rows(spark, *rows):
    """``rows`` are (key, update time, creation time)."""
    return spark.createDataFrame([tuple({"unique_key": k, "_sys_updated_at": u, "created_date": c}.get(f) for f in KEYED_FIELDS)
                                  for k, u, c in rows], ", ".join(f"{f} string" for f in KEYED_FIELDS))


# Reports.

def test_daily_series_leave_out_other_boroughs_and_the_last_day(spark):
    layers = ModelLayers(warehouse(
        spark, request("a", at(1)), request("b", at(1), complaint_type="Noise"), request("c", at(1), borough="kings"),
        request("d", at(2), borough="?"), request("e", at(2)), request("f", at(3))))
    day = lambda n: dt.date(2031, 6, 1 + n)
    daily = reports.daily_by_borough(layers.daily_volume)
    assert tuples(daily) == [(day(1), "BROOKLYN", 1), (day(1), "QUEENS", 2), (day(2), "QUEENS", 1),
                             (day(2), "UNSPECIFIED", 1), (day(3), "QUEENS", 1)]
    assert sorted(tuples(reports.daily_chart_series(daily))) == [(day(1), "BROOKLYN", 1), (day(1), "QUEENS", 2), (day(2), "QUEENS", 1)]


def resolution(spark, *rows):
    return spark.createDataFrame(rows, "agency string, complaint_type string, is_rollup boolean, n_requests bigint, n_closed bigint, "
                                       "share_open double, median_hours double, p90_hours double")


def test_largest_types_and_headline(spark):
    rows = resolution(spark, ("A", "(all)", True, 70, 30, 0.6, None, None), ("A", "x", False, 40, 30, 0.25, 1.555, 9.0),
                      ("A", "(all)", False, 30, 0, 1.0, None, None), ("B", "x", False, 40, 39, 0.02500001, 2.0, 3.0),
                      ("B", "(all)", True, 40, 39, 0.025, 2.0, 3.0), ("B", "y", False, 29, 29, 0.0, 1.0, 1.0))
    top = tuples(reports.resolution_top_types(rows))
    # 1.555 is stored as a little less than that.
    assert top == [("A", "x", 40, 30, 0.25, 1.55, 9.0), ("B", "x", 40, 39, 0.025, 2.0, 3.0), ("A", "(all)", 30, 0, 1.0, None, None)]
    assert tuples(reports.resolution_top_types(rows, k=1)) == top[:1]
    assert tuples(reports.cohort_summary(rows)) == [(110, 69, 0.3727)]


def test_run_history_marks_the_latest_runs(spark):
    start = lambda n: dt.datetime(2031, 6, n)
    runs = ledger(spark, {"run_id": "b", "started_at": start(2)}, {"run_id": "a", "started_at": start(2), "status": "failed"},
                  {"run_id": "d", "started_at": start(3), "source": "sample"}, {"run_id": "c", "started_at": start(1), "source": "sample"})
    found = [(r.run_id, r.status, r.seq, r.is_latest, r.is_latest_live) for r in reports.run_history(runs).collect()]
    assert found == [("c", "success", 1, False, False), ("a", "failed", 2, False, False),
                     ("b", "success", 3, False, True), ("d", "success", 4, True, False)]


def test_exported_files_keep_nulls_and_utc_times(spark, tmp_path):
    layers = ModelLayers(warehouse(spark, request("a", at(1), at(2)), request("b", at(3), at(4), agency=None)))
    runs = ledger(spark, {"run_id": "a", "started_at": dt.datetime(2031, 6, 9), "source_as_of": dt.datetime(2031, 6, 9)})
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        counts = dict(tuples(outputs.export_datasets(spark, QualityChecks(layers, runs, keys(spark, a=at(1))), str(tmp_path))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    lines = lambda name: [json.loads(line) for file in (tmp_path / name).glob("*.json") for line in file.read_text().splitlines()]
    assert {name: len(lines(name)) for name in counts} == counts
    meta, = lines("meta")
    assert (meta["n_requests"], meta["n_open"], meta["data_as_of"]) == (2, None, "2031-06-04T00:00:00.000000")
    assert abs(dt.datetime.fromisoformat(meta["generated_at_utc"]) - before) < dt.timedelta(minutes=10)
    assert counts["quality_report"] == 6 and lines("daily_by_borough")[0] == {"day": "2031-06-02", "borough": "QUEENS", "n": 1}


# Checks.

@pytest.mark.parametrize("lag_hours, complete", [(20, [1, 2]), (20.01, [1])])
def test_days_are_complete_once_their_lag_has_passed(spark, lag_hours, complete):
    layers = ModelLayers(warehouse(spark, request("a", at(1)), request("b", at(2)), request("c", at(2, 5)),
                                   request("d", at(3), _sys_updated_at=utc(3, 20))))
    lag = spark.createDataFrame([(lag_hours * 1.0,)], "p90_hours double")
    found = {r.day.day - 1: r.n for r in quality.complete_days(layers.enriched, layers.daily_volume, lag).collect()}
    assert found == {d: {1: 1, 2: 2}[d] for d in complete}
    assert quality.complete_days(layers.enriched, layers.daily_volume, lag.select(F.lit(None).cast("double").alias("p90_hours"))).isEmpty()


@pytest.mark.parametrize("extra, source, expected", [
    (0, "api", ("pass", 3, 3, 0, 0.0)), (1, "api", ("warn", 4, 3, 1, 1 / 3)), (0, "sample", ("info", None, None, None, None))])
def test_source_count(spark, extra, source, expected):
    table = warehouse(spark, *[request(str(i), at(i)) for i in range(3 + extra)])
    listed = keys(spark, a=at(0), b=at(1), c=at(2), early=at(-1), broken="2031-06", missing=None)
    runs = ledger(spark, {"run_id": "old", "started_at": dt.datetime(2031, 6, 1), "window_start": at(9)},
                  {"run_id": "new", "started_at": dt.datetime(2031, 6, 2), "source": source})
    row = quality.source_count(table, listed, runs).select("status", "warehouse_rows", "source_rows", "difference", "rate").first()
    assert tuple(row)[:4] == expected[:4] and row.rate == (expected[4] if expected[4] is None else pytest.approx(expected[4]))


@pytest.mark.parametrize("mode, expected", [("incremental", (3, 1)), ("backfill", (None, None))])
def test_updates_of_the_latest_run(spark, mode, expected):
    mine = {"_last_run_id": "r", "_load_count": 2}
    staged = ModelLayers(warehouse(
        spark, request("old", at(1), **mine), request("week", at(2, 0), **mine), request("young", at(5), **mine),
        request("first load", at(1), _last_run_id="r"), request("other run", at(1), _last_run_id="q", _load_count=5))).staged
    as_of = dt.datetime(2031, 6, 10, 4)  # A week after the second request, in UTC.
    runs = ledger(spark, {"run_id": "r", "started_at": as_of, "source_as_of": as_of, "mode": mode})
    lag = spark.createDataFrame([(1.005, 2.5, 0.12345, 5)], "p50_hours double, p90_hours double, share_late double, n bigint")
    row = quality.late_arriving(staged, runs, lag).first()
    assert (row.updates, row.updates_old) == expected
    assert (row.status, row.p50_hours, row.p90_hours, row.share_late, row.rows) == ("info", 1.0, 2.5, 0.1235, 5)


def test_requests_closed_before_creation(spark):
    staged = ModelLayers(warehouse(spark, request("a", at(2), at(1)), request("b", at(2), at(2)), request("c", at(2)))).staged
    assert tuples(quality.closed_before_created(staged)) == [("info", 1, 3)]


def test_constraints_on_altered_marts(spark):
    layers = ModelLayers(warehouse(spark, request("a", at(1)), request("b", at(1)), request("c", at(1), at(2))))
    assert expect.expect_backlog_reconciles(layers.enriched, layers.backlog_aging).isEmpty()
    short = layers.backlog_aging.withColumn("n_open", F.col("n_open") - 1)
    assert tuples(expect.expect_backlog_reconciles(layers.enriched, short)) == [(2, 1)]
    rows = resolution(spark, ("known", "x", False, 5, 3, 0.4, 1.0, None), ("unknown", "x", False, 5, 2, 0.6, None, None),
                      ("early", "x", False, 5, 2, 0.6, 1.0, None), ("late", "x", False, 4, 2, 0.5, None, None),
                      ("turned", "x", False, 9, 9, 0.0, 3.0, 2.0), ("negative", "x", False, 9, 9, 0.0, -1.0, 2.0))
    assert {r.agency for r in expect.expect_median_censoring(rows).collect()} == {"early", "late"}
    assert {r.agency for r in expect.expect_quantiles_ordered(rows).collect()} == {"turned", "negative"}


# Reconciliation.

def test_reconciliation_of_keys_and_days(spark):
    table = warehouse(spark, request("both", at(1)), request("Case", at(1)), request("gone", at(2)), request("old", at(-3)))
    listed = keys(spark, both=at(1), case=at(1), new=at(2), new2=at(2), early=at(-1), broken="soon")
    start = F.lit(at(0)[:19])
    assert set(tuples(reconcile.key_diff(table, listed, start))) == {
        ("Case", "extra_in_warehouse"), ("gone", "extra_in_warehouse"), ("old", "extra_in_warehouse"),
        ("case", "missing_in_warehouse"), ("new", "missing_in_warehouse"), ("new2", "missing_in_warehouse")}
    assert set(tuples(reconcile.daily_count_diff(table, listed, start))) == {("2031-06-03", 1, 2, -1), ("2031-05-29", 1, 0, 1)}
    runs = ledger(spark, {"run_id": "live", "started_at": dt.datetime(2031, 6, 5)},
                  {"run_id": "sample", "started_at": dt.datetime(2031, 6, 6), "source": "sample", "window_start": at(-9)})
    row = reconcile.reconciliation_summary(table, listed, runs, sample=2).first()
    assert (row.latest_run_id, row.source_keys, row.warehouse_rows) == ("live", 4, 4)
    assert (row.missing_in_warehouse, row.missing_sample) == (3, ["case", "new"])
    assert (row.extra_in_warehouse, row.extra_sample) == (3, ["Case", "gone"])
    assert (row.days_compared, row.days_with_difference) == (3, 2)


def test_fields_that_differ(spark):
    ours = warehouse(spark, request("same", at(1)), request("texts", at(1), descriptor="Café", borough="", agency=None),
                     request("moved", at(1), descriptor=None, latitude="x"), request("newer", at(1), at(2)), request("only here", at(1)))
    theirs = warehouse(spark, request("same", at(1)), request("texts", at(1), descriptor="Cafe\u0301", borough=None, agency=None),
                       request("moved", at(1), descriptor="x", latitude=None), request("newer", at(1), at(2), _sys_updated_at=utc(2)),
                       request("only there", at(1)))
    created = at(1)[:19] + ".000Z"
    assert set(tuples(reconcile.content_diff(ours, theirs))) == {
        ("texts", "descriptor", "Café", "Cafe\u0301", True), ("texts", "borough", "", None, True),
        ("moved", "descriptor", None, "x", True), ("moved", "latitude", "x", None, True),
        ("newer", "_sys_updated_at", created, utc(2), False)}


# Feed handling.

def test_projection_has_the_feed_fields_as_text(spark):
    rows = spark.createDataFrame([(7, "x", 1.5)], "unique_key int, extra string, latitude double")
    found = feed.raw_projection(rows)
    assert found.columns == FEED_FIELDS and set(dict(found.dtypes).values()) == {"string"}
    assert found.first().asDict() == dict.fromkeys(FEED_FIELDS) | {"unique_key": "7", "latitude": "1.5"}


def test_scan_starts_after_the_cursor(spark):
    rows = feed_rows(spark, ("9", "t1", at(1)), ("10", "t1", at(1)), ("91", "t1", at(1)), ("1", "t2", at(1)), ("2", "t0", at(1)),
                     ("3", "t2", at(-1)), ("4", None, at(1)), ("5", "t2", None), ("6", "t2", "soon"), ("7", "t2", at(0)))
    scan = lambda cursor: sorted(r.unique_key for r in feed.keyset_scan(rows, at(0)[:19], cursor).collect())
    assert scan(("t1", "9")) == ["1", "7", "91"]
    assert scan(None) == ["1", "10", "2", "7", "9", "91"]


def test_sample_takes_keys_ending_in_two_zeros(spark):
    rows = feed_rows(spark, ("100", "t2", at(1)), ("200", "t1", at(1)), ("1000", "t2", at(1)), ("300", "t1", at(-1)), ("001", "t1", at(1)))
    assert [r.unique_key for r in feed.systematic_sample(rows, at(0)[:19]).collect()] == ["200", "100", "1000"]


def test_batch_profile_lists_the_largest_batches(spark):
    sizes = {1: 3, 2: 5, 3: 5, 4: 1, -1: 50}
    rows = feed_rows(spark, *[(str(i), utc(day), None) for day, n in sizes.items() for i in range(n)],
                     ("0", utc(1), None), ("x", None, None), ("x", "soon", None))
    row = feed.update_batch_profile(rows, "2031-06-01T00:00:00", top=2).first()
    assert (row.n_batches, row.n_rows, row.top_share) == (4, 14, 0.7143)
    assert [tuple(b) for b in row.top_batches] == [(utc(2), 5), (utc(3), 5)]


def test_ledger_files_without_a_status_are_read_as_success(spark, tmp_path):
    runs = ledger(spark, {"run_id": "new", "status": "failed"}, {"run_id": "null"})
    runs.write.parquet(f"{tmp_path}/new")
    ledger(spark, {"run_id": "old", "pages": 3}).drop("status").write.parquet(f"{tmp_path}/old")
    found = read_ledger(spark, [f"{tmp_path}/old", f"{tmp_path}/new"])
    assert found.schema.fieldNames() == LEDGER_SCHEMA.fieldNames()
    assert {(r.run_id, r.status, r.pages) for r in found.collect()} == {("old", "success", 3), ("new", "failed", None), ("null", "success", None)}
