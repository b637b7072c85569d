"""Column layouts of the feed, the warehouse table and the control tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The seventeen feed fields, in the raw layout's order.
FEED_FIELDS = [
    "_sys_id", "_sys_created_at", "_sys_updated_at", "unique_key", "created_date",
    "closed_date", "agency", "agency_name", "complaint_type", "descriptor", "status",
    "resolution_action_updated_date", "borough", "incident_zip", "open_data_channel_type",
    "latitude", "longitude",
]

# The same fields with the key first, as the warehouse table and feed pages hold them.
KEYED_FIELDS = ["unique_key"] + [f for f in FEED_FIELDS if f != "unique_key"]

LINEAGE_FIELDS = ["_first_loaded_at", "_last_loaded_at", "_last_run_id", "_load_count"]

WAREHOUSE_FIELDS = KEYED_FIELDS + LINEAGE_FIELDS

FEED_ROW_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in FEED_FIELDS])

WAREHOUSE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in KEYED_FIELDS]
    + [
        T.StructField("_first_loaded_at", T.TimestampNTZType(), True),
        T.StructField("_last_loaded_at", T.TimestampNTZType(), True),
        T.StructField("_last_run_id", T.StringType(), True),
        T.StructField("_load_count", T.IntegerType(), True),
    ]
)

LANDED_SCHEMA = T.StructType(
    [T.StructField("run_id", T.StringType(), True), T.StructField("page", T.IntegerType(), True)]
    + [T.StructField(f, T.StringType(), True) for f in KEYED_FIELDS]
)

FEED_DELIVERY_ROW_SCHEMA = T.StructType(
    [T.StructField("unique_key", T.StringType(), True),
     T.StructField("delivery_id", T.LongType(), True)]
    + [T.StructField(f, T.StringType(), True) for f in KEYED_FIELDS if f != "unique_key"]
)

DELIVERY_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType(), True),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("page", T.IntegerType(), True),
    T.StructField("attempt", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
    T.StructField("stale_flag", T.StringType(), True),
    T.StructField("data_version", T.StringType(), True),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("mode", T.StringType(), True),
    T.StructField("started_at", T.TimestampNTZType(), True),
    T.StructField("finished_at", T.TimestampNTZType(), True),
    T.StructField("source_as_of", T.TimestampNTZType(), True),
    T.StructField("window_start", T.StringType(), True),
    T.StructField("watermark_before", T.StringType(), True),
    T.StructField("watermark_after", T.StringType(), True),
    T.StructField("pages", T.IntegerType(), True),
    T.StructField("rows_fetched", T.IntegerType(), True),
    T.StructField("rows_duplicate_in_run", T.IntegerType(), True),
    T.StructField("rows_inserted", T.IntegerType(), True),
    T.StructField("rows_updated", T.IntegerType(), True),
    T.StructField("rows_pruned", T.IntegerType(), True),
    T.StructField("status", T.StringType(), True),
])

LEDGER_FIELDS = [f.name for f in LEDGER_SCHEMA.fields]

STATE_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType(), True),
    T.StructField("watermark_updated_at", T.StringType(), True),
    T.StructField("watermark_unique_key", T.StringType(), True),
    T.StructField("covered_from", T.StringType(), True),
])

SOURCE_KEYS_SCHEMA = T.StructType([
    T.StructField("unique_key", T.StringType(), True),
    T.StructField("created_date", T.StringType(), True),
])
