"""Column functions on small hand-made rows, including edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casewise.functions.durations import whole_seconds_between
from casewise.functions.parse import safe_double, safe_timestamp, system_timestamp
from casewise.functions.rounding import round_exact
from casewise.functions.text import normalize_borough, trim_spaces, zip5
from casewise.functions.timezone import local_to_utc


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_safe_timestamp_grammar(spark):
    got = one(spark, safe_timestamp, [
        "2030-10-14T08:00:00.000", " 2030-10-14 08:00:00 ", "2030-10-14", "2030/10/14 08:00:00",
        "2030-10", "N/A", "", None, "2030-02-30T00:00:00", "2030-10-14T08:00", "14-10-2030 08:00",
        "2030-10-14T08:00:00.1234567", "2030-10-14T08:00:00.5"])
    assert got == [
        dt.datetime(2030, 10, 14, 8), dt.datetime(2030, 10, 14, 8), dt.datetime(2030, 10, 14), None,
        None, None, None, None, None, None, None, None, dt.datetime(2030, 10, 14, 8, 0, 0, 500000)]


def test_system_timestamp_strips_z(spark):
    assert one(spark, system_timestamp, ["2030-11-15T01:33:07.123456Z", "bad"]) == [
        dt.datetime(2030, 11, 15, 1, 33, 7, 123456), None]


def test_safe_double(spark):
    got = one(spark, safe_double, ["40.7", " -73.9 ", "0", "4.07267e+01", ".5", "N/A", "", "infinity",
                                    "nan", "1_0", "1.5d", "1,000", None])
    assert got == [40.7, -73.9, 0.0, 40.7267, 0.5, None, None, None, None, None, None, None, None]


def test_trim_keeps_tabs_and_strips_no_break_spaces(spark):
    # Made-up labels with a no-break space and a tab for the test.
    assert one(spark, trim_spaces, ["  DOT  ", "\tDOT", "a b"]) == ["DOT", "\tDOT", "a b"]


def test_borough_aliases(spark):
    got = one(spark, normalize_borough, ["Kings", " queens ", "Unspecified", None, "new york", "The Bronx",
                                         "RICHMOND", "Staten  Island", "QNS"])
    assert got == ["BROOKLYN", "QUEENS", "UNSPECIFIED", "UNSPECIFIED", "MANHATTAN", "BRONX", "STATEN ISLAND",
                   "UNSPECIFIED", "UNSPECIFIED"]


def test_zip5(spark):
    assert one(spark, zip5, ["11201-1234", "112017", "1120", "N/A", "", None, " 01001"]) == [
        "11201", "11201", None, None, None, None, "01001"]


def test_local_to_utc_across_both_clock_changes(spark):
    got = one(spark, local_to_utc, [
        dt.datetime(2030, 11, 3, 1, 30), dt.datetime(2030, 11, 3, 0, 59, 59), dt.datetime(2030, 11, 3, 2, 0),
        dt.datetime(2030, 3, 10, 2, 30), dt.datetime(2030, 3, 10, 1, 59), dt.datetime(2030, 7, 1, 12, 0, 0, 250),
        None], "timestamp_ntz")
    assert got == [
        dt.datetime(2030, 11, 3, 6, 30), dt.datetime(2030, 11, 3, 4, 59, 59), dt.datetime(2030, 11, 3, 7, 0),
        dt.datetime(2030, 3, 10, 7, 30), dt.datetime(2030, 3, 10, 6, 59), dt.datetime(2030, 7, 1, 16, 0, 0, 250),
        None]


def test_whole_second_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2030, 1, 1, 0, 0, 0, 900000), dt.datetime(2030, 1, 1, 0, 0, 1, 100000))],
        "a timestamp_ntz, b timestamp_ntz")
    assert df.select(whole_seconds_between(F.col("a"), F.col("b"))).first()[0] == 1


@pytest.mark.parametrize("value,places,half_even,expected", [
    (1.005, 2, False, 1.0), (2.675, 2, False, 2.67), (0.125, 2, False, 0.13), (0.125, 2, True, 0.12),
    (0.375, 2, True, 0.38), (-1.5, 0, False, -2.0), (2.5, 0, True, 2.0), (0.03125, 4, False, 0.0313),
    (1 / 3, 4, False, 0.3333), (123.456789, 3, True, 123.457), (0.0, 2, False, 0.0),
])
def test_round_exact(spark, value, places, half_even, expected):
    got = one(spark, lambda c: round_exact(c, places, half_even), [value], "double")[0]
    assert got == expected == round(value, places) if half_even else got == expected


def test_round_exact_passes_infinity_and_null(spark):
    assert one(spark, lambda c: round_exact(c, 3), [float("inf"), None], "double") == [float("inf"), None]
