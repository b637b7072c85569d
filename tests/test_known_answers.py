"""Marts, reports and checks on small tables whose results were worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from casewise.operators import marts, quality, reports
from casewise.plans.layers import ModelLayers
from casewise.schema import LEDGER_SCHEMA
from cases import at, request, utc, warehouse

INF = float("inf")


def test_staging_cleans_and_types(spark):
    staged = ModelLayers(warehouse(
        spark,
        request("a", "2031-06-02T09:30:00.250", "2031-06-01T08:00:00.000", agency=" parks ", complaint_type=" ",
                borough=" richmond", incident_zip="10301-4411", latitude="N/A", longitude="-74.1", descriptor=""),
        request("b", "2031/06/02", None),
        request("c", "2031-11-02T01:30:00.000", "2031-11-02T03:30:00.000", borough="Jersey", incident_zip="123"),
    )).staged
    found = {r.unique_key: r for r in staged.collect()}
    assert set(found) == {"a", "c"}
    a, c = found["a"], found["c"]
    assert (a.agency, a.complaint_type, a.borough, a.incident_zip) == ("PARKS", "Unspecified", "STATEN ISLAND", "10301")
    assert (a.latitude, a.longitude, a.descriptor) == (None, -74.1, None)
    assert a.created_at_utc == dt.datetime(2031, 6, 2, 13, 30, 0, 250_000)
    assert a.closed_at is None and a.has_invalid_closed_date
    assert (c.borough, c.incident_zip, c.has_invalid_closed_date) == ("UNSPECIFIED", None, False)
    assert c.closed_at_utc == dt.datetime(2031, 11, 2, 8, 30)


def cohort(spark, *groups):
    rows = [(agency, kind, h == INF, float(h)) for agency, kind, hours in groups for h in hours]
    return spark.createDataFrame(rows, "agency string, complaint_type string, is_open boolean, hours double")


def test_resolution_quantiles_with_ties_and_open_cases(spark):
    found = marts.resolution_time(cohort(
        spark, ("A", "x", [2, 2, 2, INF]), ("A", "y", [7]), ("B", "x", [5, INF]), ("B", "y", [INF]),
        ("C", "x", range(1, 11)), ("D", "(all)", [3])))
    rows = sorted((r.agency, r.complaint_type, r.is_rollup, r.n_requests, r.n_closed, r.median_hours, r.p90_hours)
                  for r in found.collect())
    assert rows == [
        ("A", "(all)", True, 5, 4, 2.0, None), ("A", "x", False, 4, 3, 2.0, None), ("A", "y", False, 1, 1, 7.0, 7.0),
        ("B", "(all)", True, 3, 1, None, None), ("B", "x", False, 2, 1, 5.0, None), ("B", "y", False, 1, 0, None, None),
        ("C", "(all)", True, 10, 10, 5.0, 9.0), ("C", "x", False, 10, 10, 5.0, 9.0),
        ("D", "(all)", False, 1, 1, 3.0, 3.0), ("D", "(all)", True, 1, 1, 3.0, 3.0)]


def test_cohort_takes_requests_of_fourteen_days(spark):
    layers = ModelLayers(warehouse(
        spark, request("clock", at(20)), request("old open", at(6)), request("old closed", at(5), at(5, 6.5)),
        request("young", at(6, 0.01), at(7)), request("unspecified", at(1), status="Unspecified")))
    assert {r.unique_key: r.hours for r in layers.cohort.collect()} == {"old open": INF, "old closed": 6.5}


def test_backlog_and_reports(spark):
    ages = {"now": 20, "half a day": 19.5, "one": 19, "six": 14, "seven": 13, "thirty": -10}
    layers = ModelLayers(warehouse(spark, *[request(k, at(0, 24 * d)) for k, d in ages.items()],
                                   request("other", at(18), agency="ROADS"), request("done", at(3), at(4))))
    buckets = {r.unique_key: r.age_bucket for r in marts.age_bucket(layers.enriched).collect()}
    assert buckets == {"now": "<1d", "half a day": "<1d", "one": "1-3d", "six": "3-7d", "seven": "7-14d",
                       "thirty": "30d+", "other": "1-3d"}
    by_agency = reports.backlog_by_agency(layers.backlog_aging)
    top = [(r.agency, r["rank"], r.age_bucket, r.n, r.cum_n) for r in reports.backlog_top_agencies(by_agency, 1).collect()]
    assert top == [("PARKS", 1, "<1d", 2, 2), ("PARKS", 1, "1-3d", 1, 3), ("PARKS", 1, "3-7d", 1, 4),
                   ("PARKS", 1, "7-14d", 1, 5), ("PARKS", 1, "30d+", 1, 6)]
    meta = reports.dataset_meta(layers.enriched).first()
    assert (meta.n_requests, meta.n_open, meta.data_as_of) == (8, 7, dt.datetime(2031, 6, 21))
    types = reports.top_complaint_types(layers.daily_volume).collect()
    assert [tuple(r) for r in types] == [("Fallen tree", 8)]


def test_display_rounding_and_order(spark):
    found = marts.resolution_time(cohort(spark, ("SLOW", "x", [9] * 30), ("FAST", "x", [1.005] * 20 + [INF] * 10),
                                         ("NEVER", "x", [INF] * 30), ("FEW", "x", [1] * 29)))
    rows = [tuple(r) for r in reports.resolution_by_agency(found).collect()]
    assert rows == [("FAST", 30, 20, 0.3333, 1.0, None), ("SLOW", 30, 30, 0.0, 9.0, 9.0), ("NEVER", 30, 0, 1.0, None, None)]
    long = {(r.agency, r.stat): (r.label, r.hours) for r in reports.resolution_long(reports.resolution_by_agency(found)).collect()}
    assert long == {("FAST", "median"): ("FAST (33% open)", 1.0), ("SLOW", "median"): ("SLOW (0% open)", 9.0),
                    ("SLOW", "p90"): ("SLOW (0% open)", 9.0)}


def test_publication_lag_interpolates(spark):
    lags = [1, 1, 2, 80]
    staged = ModelLayers(warehouse(
        spark, *[request(str(i), at(3), _sys_created_at=utc(3, h)) for i, h in enumerate(lags)],
        request("unpublished", at(3), _sys_created_at=None))).staged
    row = quality.publication_lag(staged).first()
    assert (row.p50_hours, row.n, row.share_late) == (1.5, 4, 0.25)
    assert row.p90_hours == pytest.approx(2 + 0.7 * 78)


def ledger(spark, **values):
    row = dict.fromkeys(LEDGER_SCHEMA.fieldNames()) | {
        "run_id": "run-9", "source": "api", "mode": "incremental", "started_at": dt.datetime(2031, 6, 10), "status": "success"} | values
    return spark.createDataFrame([tuple(row.values())], LEDGER_SCHEMA)


@pytest.mark.parametrize("hours, status", [(36, "pass"), (36.01, "warn"), (72, "warn"), (72.01, "fail")])
def test_freshness_thresholds_are_strict(spark, hours, status):
    staged = ModelLayers(warehouse(spark, request("a", at(1), _sys_updated_at="2031-06-05T00:00:00.000Z"))).staged
    seen = dt.datetime(2031, 6, 5) + dt.timedelta(hours=hours)
    assert quality.freshness(staged, ledger(spark, source_as_of=seen)).first().status == status


@pytest.mark.parametrize("fetched, repeated, status", [(0, 0, "pass"), (300, 3, "pass"), (300, 4, "warn")])
def test_duplicate_rate(spark, fetched, repeated, status):
    row = quality.duplicate_rate(ledger(spark, rows_fetched=fetched, rows_duplicate_in_run=repeated)).first()
    assert row.status == status


def test_volume_anomalies_skip_missing_weeks(spark):
    monday = dt.date(2031, 6, 2)
    counts = {0: 40, 1: 60, 3: 50, 4: 63, 5: 30}  # weeks; the third is missing
    days = spark.createDataFrame([(monday + dt.timedelta(weeks=w), n) for w, n in counts.items()], "day date, n bigint")
    found = {(r.day - monday).days // 7: (r.baseline_mean, r.baseline_weeks, r.ratio, r.flagged)
             for r in quality.volume_anomalies(days).collect()}
    assert found == {3: (50.0, 2, 1.0, False), 4: (50.0, 3, 1.26, True), 5: (57.7, 3, 0.52, True)}
    lag = spark.createDataFrame([(1.0, 2.0, 0.0, 5)], "p50_hours double, p90_hours double, share_late double, n bigint")
    check = quality.volume_check(quality.volume_anomalies(days), days, lag).first()
    assert (check.status, check.days_evaluated, check.complete_days) == ("warn", 3, 5)


def test_report_fails_when_one_check_fails(spark):
    one = lambda status: spark.range(1).select(F.lit(status).alias("status"), F.lit(None).cast("int").alias("x"))
    report = quality.quality_report([("a", one("pass"), F.lit("fine")), ("b", one("fail"), F.lit("late"))]).collect()
    assert [(r.name, r.status, r.overall) for r in report] == [("a", "pass", "fail"), ("b", "fail", "fail")]
    assert json.loads(report[0].metrics) == {"status": "pass", "x": None} and quality.exit_code(report) == 1
