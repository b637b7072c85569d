"""Typed, cleaned staging layer over the raw warehouse table.

Raw values are all text. Bad values become NULL instead of failing the load;
local wall-clock times get UTC companions for every duration; close times
earlier than creation are nulled and flagged. Nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise import config
from casewise.functions.parse import safe_double, safe_timestamp, system_timestamp
from casewise.functions.text import blank_to_null, normalize_borough, trim_spaces, zip5
from casewise.functions.timezone import local_to_utc


def agency_code(c: Column) -> Column:
    return F.coalesce(blank_to_null(F.upper(trim_spaces(c))), F.lit(config.UNKNOWN_AGENCY))


def label_or_unspecified(c: Column) -> Column:
    return F.coalesce(blank_to_null(trim_spaces(c)), F.lit(config.UNSPECIFIED))


def safe_timestamps(raw: DataFrame) -> DataFrame:
    return raw.select(
        "unique_key",
        safe_timestamp(F.col("created_date")).alias("created_at"),
        safe_timestamp(F.col("closed_date")).alias("closed_at"),
        safe_timestamp(F.col("resolution_action_updated_date")).alias("resolution_updated_at"),
    )


def system_timestamps(raw: DataFrame) -> DataFrame:
    return raw.select(
        "unique_key",
        system_timestamp(F.col("_sys_created_at")).alias("published_at_utc"),
        system_timestamp(F.col("_sys_updated_at")).alias("source_updated_at_utc"),
    )


def safe_coordinates(raw: DataFrame) -> DataFrame:
    return raw.select(
        "unique_key",
        safe_double(F.col("latitude")).alias("latitude"),
        safe_double(F.col("longitude")).alias("longitude"),
    )


def text_normalize(raw: DataFrame) -> DataFrame:
    return raw.select(
        "unique_key",
        agency_code(F.col("agency")).alias("agency"),
        trim_spaces(F.col("agency_name")).alias("agency_name"),
        label_or_unspecified(F.col("complaint_type")).alias("complaint_type"),
        blank_to_null(trim_spaces(F.col("descriptor"))).alias("descriptor"),
        label_or_unspecified(F.col("status")).alias("status"),
        F.upper(trim_spaces(F.col("open_data_channel_type"))).alias("channel"),
    )


def alias_normalize(raw: DataFrame) -> DataFrame:
    return raw.select("unique_key", normalize_borough(F.col("borough")).alias("borough"))


def zip5_codes(raw: DataFrame) -> DataFrame:
    return raw.select("unique_key", zip5(F.col("incident_zip")).alias("incident_zip"))


def local_to_utc_times(raw: DataFrame, zone: str = config.LOCAL_ZONE) -> DataFrame:
    return raw.select(
        "unique_key",
        local_to_utc(safe_timestamp(F.col("created_date")), zone).alias("created_at_utc"),
        local_to_utc(safe_timestamp(F.col("closed_date")), zone).alias("closed_at_utc"),
    )


def _repair_columns(created_utc: Column, closed: Column, closed_utc: Column) -> list[Column]:
    valid = closed_utc >= created_utc
    return [
        F.when(valid, closed).alias("closed_at"),
        F.when(valid, closed_utc).alias("closed_at_utc"),
        F.coalesce(closed_utc < created_utc, F.lit(False)).alias("has_invalid_closed_date"),
    ]


def invalid_interval_repair(raw: DataFrame, zone: str = config.LOCAL_ZONE) -> DataFrame:
    created = safe_timestamp(F.col("created_date"))
    closed = safe_timestamp(F.col("closed_date"))
    return (
        raw.where(F.col("created_date").isNotNull())
        .select("unique_key", created.alias("_c"), closed.alias("_x"))
        .where(F.col("_c").isNotNull())
        .select(
            "unique_key",
            *_repair_columns(local_to_utc(F.col("_c"), zone), F.col("_x"),
                             local_to_utc(F.col("_x"), zone)),
        )
    )


STAGED_COLUMNS = [
    "unique_key", "created_at", "resolution_updated_at", "agency", "agency_name",
    "complaint_type", "descriptor", "status", "borough", "incident_zip", "channel",
    "latitude", "longitude", "published_at_utc", "source_updated_at_utc",
    "_first_loaded_at", "_last_loaded_at", "_last_run_id", "_load_count",
    "created_at_utc", "closed_at", "closed_at_utc", "has_invalid_closed_date",
]


def staged_requests(raw: DataFrame, zone: str = config.LOCAL_ZONE) -> DataFrame:
    """One typed row per raw row whose creation time parses."""
    typed = (
        raw.where(F.col("created_date").isNotNull())
        .select(
            "unique_key",
            safe_timestamp(F.col("created_date")).alias("created_at"),
            safe_timestamp(F.col("closed_date")).alias("_closed_raw"),
            safe_timestamp(F.col("resolution_action_updated_date")).alias("resolution_updated_at"),
            agency_code(F.col("agency")).alias("agency"),
            trim_spaces(F.col("agency_name")).alias("agency_name"),
            label_or_unspecified(F.col("complaint_type")).alias("complaint_type"),
            blank_to_null(trim_spaces(F.col("descriptor"))).alias("descriptor"),
            label_or_unspecified(F.col("status")).alias("status"),
            normalize_borough(F.col("borough")).alias("borough"),
            zip5(F.col("incident_zip")).alias("incident_zip"),
            F.upper(trim_spaces(F.col("open_data_channel_type"))).alias("channel"),
            safe_double(F.col("latitude")).alias("latitude"),
            safe_double(F.col("longitude")).alias("longitude"),
            system_timestamp(F.col("_sys_created_at")).alias("published_at_utc"),
            system_timestamp(F.col("_sys_updated_at")).alias("source_updated_at_utc"),
            "_first_loaded_at", "_last_loaded_at", "_last_run_id", "_load_count",
        )
        .where(F.col("created_at").isNotNull())
    )
    with_utc = typed.withColumn("created_at_utc", local_to_utc(F.col("created_at"), zone)) \
        .withColumn("_closed_raw_utc", local_to_utc(F.col("_closed_raw"), zone))
    columns = [F.col(c) for c in STAGED_COLUMNS[:20]] + _repair_columns(
        F.col("created_at_utc"), F.col("_closed_raw"), F.col("_closed_raw_utc"))
    return with_utc.select(*columns)
