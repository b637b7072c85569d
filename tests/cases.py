"""Small warehouse tables for known-answer tests. All requests are made up."""

import datetime as dt

from casewise.schema import KEYED_FIELDS, WAREHOUSE_SCHEMA


def at(day: int, hour: float = 0) -> str:
    """A local time, ``day`` days and some hours after 1 June 2031."""
    return (dt.datetime(2031, 6, 1) + dt.timedelta(days=day, hours=hour)).strftime("%Y-%m-%dT%H:%M:%S.000")


def utc(day: int, hour: float = 0) -> str:
    """The UTC text of such a local time; June is four hours behind UTC in New York."""
    return at(day, hour + 4) + "Z"


def request(key: str, created: str, closed: str | None = None, **fields) -> tuple:
    row = dict.fromkeys(KEYED_FIELDS) | {
        "unique_key": key, "created_date": created, "closed_date": closed, "agency": "PARKS", "complaint_type": "Fallen tree",
        "status": "Closed" if closed else "Open", "borough": "QUEENS", "_sys_created_at": created[:19] + ".000Z",
        "_sys_updated_at": created[:19] + ".000Z"} | fields
    lineage = {"_first_loaded_at": None, "_last_loaded_at": None, "_last_run_id": "run-1", "_load_count": 1} | fields
    return tuple((row | lineage)[f.name] for f in WAREHOUSE_SCHEMA)


def warehouse(spark, *rows):
    return spark.createDataFrame(list(rows), WAREHOUSE_SCHEMA)
