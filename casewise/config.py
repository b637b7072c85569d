"""Defaults of the service-request preset: zone, thresholds and labels.

Every operator takes these as parameters; the values here are the ones the
service-request feed uses.
"""

LOCAL_ZONE = "America/New_York"
RETENTION_DAYS = 30
RESOLUTION_MIN_AGE_DAYS = 14
REPORT_MIN_N = 30
TOP_TYPES_K = 10
SUMMARY_TOP_TYPES_K = 5
TOP_RESOLUTION_ROWS = 15
TOP_BACKLOG_AGENCIES = 12
PAGE_SIZE = 20000
LANDING_KEEP_DAYS = 7
SAMPLE_LIMIT = 10000
PROFILE_DAYS = 10
ROLLUP_LABEL = "(all)"
LIVE_SOURCE = "api"

# Quality thresholds; every comparison with them is strict.
FRESHNESS_WARN_HOURS = 36.0
FRESHNESS_FAIL_HOURS = 72.0
LATE_PUBLICATION_HOURS = 72.0
DUPLICATE_WARN_RATE = 0.01
SOURCE_COUNT_WARN_RATE = 0.001
VOLUME_ANOMALY_THRESHOLD = 0.25
VOLUME_MIN_BASELINE_WEEKS = 2
VOLUME_MAX_BASELINE_WEEKS = 4
LATE_UPDATE_DAYS = 7

# Borough spellings the feed uses, mapped onto the five boroughs.
BOROUGH_ALIASES = {
    "MANHATTAN": "MANHATTAN",
    "NEW YORK": "MANHATTAN",
    "BROOKLYN": "BROOKLYN",
    "KINGS": "BROOKLYN",
    "QUEENS": "QUEENS",
    "BRONX": "BRONX",
    "THE BRONX": "BRONX",
    "STATEN ISLAND": "STATEN ISLAND",
    "RICHMOND": "STATEN ISLAND",
}
BOROUGHS = ["MANHATTAN", "BROOKLYN", "QUEENS", "BRONX", "STATEN ISLAND"]
UNSPECIFIED_BOROUGH = "UNSPECIFIED"

# Statuses the source documents; others are accepted but flagged as warnings.
KNOWN_STATUSES = ["Open", "Assigned", "In Progress", "Pending", "Started", "Closed", "Unspecified"]
CLOSED_STATUS = "Closed"
UNSPECIFIED = "Unspecified"
UNKNOWN_AGENCY = "UNKNOWN"

# Backlog age buckets: exclusive upper bounds in days and their labels.
AGE_BUCKET_EDGES = [1, 3, 7, 14, 30]
AGE_BUCKET_LABELS = ["<1d", "1-3d", "3-7d", "7-14d", "14-30d", "30d+"]
