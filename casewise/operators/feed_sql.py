"""Reference SQL, in DuckDB's dialect, for feed handling, the stream and reconciliation.

Each constant is a complete query over views named after the tables.
"""

from __future__ import annotations


def local_ts(column: str) -> str:
    """A text column as a timestamp; NULL unless it has the full ISO form."""
    text = rf"regexp_replace({column}, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g')"
    form = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"
    return f"CASE WHEN regexp_full_match({text}, '{form}') THEN try_cast({text} AS TIMESTAMP) END"


def cte(**views: str) -> str:
    return "WITH " + ", ".join(f"{name} AS ({sql})" for name, sql in views.items())


FEED_FIELDS = ("_sys_id, _sys_created_at, _sys_updated_at, unique_key, created_date, closed_date, agency, "
               "agency_name, complaint_type, descriptor, status, resolution_action_updated_date, borough, "
               "incident_zip, open_data_channel_type, latitude, longitude")
KEYED_FIELDS = ("unique_key, _sys_id, _sys_created_at, _sys_updated_at, created_date, closed_date, agency, "
                "agency_name, complaint_type, descriptor, status, resolution_action_updated_date, borough, "
                "incident_zip, open_data_channel_type, latitude, longitude")

RAW_PROJECTION_SQL = f"SELECT {FEED_FIELDS} FROM feed_rows"

KEYSET_SCAN_SQL = f"""
SELECT {KEYED_FIELDS} FROM feed_rows
WHERE {local_ts('created_date')} >= TIMESTAMP '2030-10-16 00:00:00'
  AND (_sys_updated_at > '2030-11-14T01:52:00.000Z'
       OR (_sys_updated_at = '2030-11-14T01:52:00.000Z' AND unique_key > '10000000'))"""

KEYSET_BATCHES_SQL = f"""
WITH scanned AS ({KEYSET_SCAN_SQL}),
ranked AS (SELECT _sys_updated_at, unique_key,
                  row_number() OVER (ORDER BY _sys_updated_at, unique_key) - 1 AS pos FROM scanned)
SELECT CAST(pos // 20000 + 1 AS INTEGER) AS page, count(*) AS n_rows,
       max({{'u': _sys_updated_at, 'k': unique_key}}).u AS end_updated_at,
       max({{'u': _sys_updated_at, 'k': unique_key}}).k AS end_unique_key
FROM ranked GROUP BY 1 ORDER BY 1"""

_STALE = "coalesce(lower(regexp_replace(stale_flag, '^\\s+|\\s+$', '', 'g')) = 'true', false)"

_GATE_BODY = f"""
SELECT run_id, page,
    min(attempt) FILTER (WHERE NOT {_STALE}) AS attempt,
    list(attempt) FILTER (WHERE {_STALE}) AS stale_attempts
FROM feed_deliveries GROUP BY run_id, page"""

_KEPT_BODY = """
SELECT g.*, min(CASE WHEN attempt IS NULL THEN page END) OVER (PARTITION BY run_id) AS stop FROM gate g"""

STALE_BATCH_GATE_SQL = f"""{cte(gate=_GATE_BODY, kept=_KEPT_BODY)}
SELECT run_id, page, attempt,
    CAST(len(list_filter(coalesce(stale_attempts, []), lambda a: a < attempt)) AS INTEGER) AS stale_before,
    CASE WHEN stop IS NULL THEN 'success' ELSE 'stale_source' END AS run_status
FROM kept WHERE stop IS NULL OR page < stop"""

_USED_BODY = """
SELECT d.delivery_id, d.run_id, d.page FROM feed_deliveries d
JOIN kept k ON d.run_id = k.run_id AND d.page = k.page AND d.attempt = k.attempt
WHERE k.stop IS NULL OR k.page < k.stop"""

LANDED_VIEWS = dict(gate=_GATE_BODY, kept=_KEPT_BODY, used=_USED_BODY,
                    landed=f"SELECT u.run_id, u.page, {KEYED_FIELDS} FROM feed_rows JOIN used u USING (delivery_id)")

LANDING_SINK_SQL = f"""{cte(**LANDED_VIEWS)}
SELECT run_id, page, {KEYED_FIELDS} FROM landed"""

REDELIVERY_COUNT_SQL = f"""{cte(**LANDED_VIEWS)}
SELECT u.run_id, count(l.unique_key) AS rows_fetched, count(DISTINCT l.unique_key) AS distinct_keys,
       count(l.unique_key) - count(DISTINCT l.unique_key) AS rows_duplicate
FROM (SELECT DISTINCT run_id FROM used) u LEFT JOIN landed l ON u.run_id = l.run_id GROUP BY u.run_id"""

# The newest version per page and key; ties may resolve to any row, so only the
# version time is compared.
DEDUPE_LATEST_VERSIONS_SQL = f"""{cte(**LANDED_VIEWS)}
SELECT run_id, page, unique_key, max(_sys_updated_at) AS _sys_updated_at
FROM landed GROUP BY run_id, page, unique_key"""

LANDING_PRUNE_SQL = """
SELECT DISTINCT run_id FROM (SELECT run_id FROM extract_runs UNION ALL SELECT run_id FROM feed_deliveries)
WHERE run_id IS NOT NULL AND upper(left(run_id, 15)) < '20301108T063000'"""

RETENTION_PRUNE_SQL = f"""
SELECT unique_key, created_date FROM warehouse_requests
WHERE {local_ts('created_date')} < TIMESTAMP '2030-10-16 00:00:00'"""

SYSTEMATIC_SAMPLE_SQL = f"""
SELECT {KEYED_FIELDS} FROM warehouse_requests
WHERE {local_ts('created_date')} >= TIMESTAMP '2030-10-16 00:00:00' AND suffix(unique_key, '00')
ORDER BY _sys_updated_at, unique_key"""

JSON_FEED_SCAN_SQL = f"""
SELECT snapshot_id, {local_ts("regexp_replace(fetched_at, '(Z|\\+00:00)$', '')")} AS fetched_at_utc,
       r.unique_key, r._sys_id, r._sys_created_at, r._sys_updated_at, r.created_date, r.closed_date, r.agency,
       r.agency_name, r.complaint_type, r.descriptor, r.status, r.resolution_action_updated_date, r.borough,
       r.incident_zip, r.open_data_channel_type, r.latitude, r.longitude
FROM (SELECT snapshot_id, fetched_at, unnest(rows) AS r FROM feed_snapshots)"""

ADDITIVE_SCHEMA_UPGRADE_SQL = """
SELECT * REPLACE (coalesce(status, 'success') AS status) FROM extract_runs"""

UPDATE_BATCH_COUNTS_SQL = f"""
WITH v AS (SELECT DISTINCT unique_key, _sys_updated_at FROM feed_rows
           WHERE {local_ts("replace(_sys_updated_at, 'Z', '')")} >= TIMESTAMP '2030-11-05 00:00:00')
SELECT count(DISTINCT _sys_updated_at) AS n_batches, count(*) AS n_rows FROM v"""

_LIVE_WINDOW = "(SELECT window_start FROM extract_runs WHERE source = 'api' ORDER BY started_at DESC, run_id DESC LIMIT 1)"

_SOURCE_WINDOW = f"""
SELECT * FROM source_keys
WHERE {local_ts('created_date')} >= {local_ts(_LIVE_WINDOW)}"""

KEY_DIFF_SQL = f"""{cte(src=f"SELECT DISTINCT unique_key FROM ({_SOURCE_WINDOW})",
                       wh="SELECT DISTINCT unique_key FROM warehouse_requests")}
SELECT coalesce(w.unique_key, s.unique_key) AS unique_key,
       CASE WHEN w.unique_key IS NULL THEN 'missing_in_warehouse' ELSE 'extra_in_warehouse' END AS side
FROM wh w FULL OUTER JOIN src s ON w.unique_key = s.unique_key
WHERE w.unique_key IS NULL OR s.unique_key IS NULL"""

_DAY_COUNTS = dict(
    w="SELECT left(created_date, 10) AS day, count(*) AS n FROM warehouse_requests WHERE created_date IS NOT NULL GROUP BY 1",
    s=f"SELECT strftime({local_ts('created_date')}, '%Y-%m-%d') AS day, count(*) AS n FROM ({_SOURCE_WINDOW}) GROUP BY 1",
)

DAILY_COUNT_DIFF_SQL = f"""{cte(**_DAY_COUNTS)}
SELECT coalesce(w.day, s.day) AS day, coalesce(w.n, 0) AS warehouse_n, coalesce(s.n, 0) AS source_n,
       coalesce(w.n, 0) - coalesce(s.n, 0) AS difference
FROM w FULL OUTER JOIN s ON w.day = s.day
WHERE coalesce(w.n, 0) <> coalesce(s.n, 0)"""

RECONCILIATION_SUMMARY_SQL = f"""{cte(**_DAY_COUNTS, diff="SELECT * FROM (" + KEY_DIFF_SQL + ")")}
SELECT (SELECT run_id FROM extract_runs WHERE source = 'api' ORDER BY started_at DESC, run_id DESC LIMIT 1) AS latest_run_id,
       {_LIVE_WINDOW} AS window_start,
       (SELECT count(DISTINCT unique_key) FROM ({_SOURCE_WINDOW})) AS source_keys,
       (SELECT count(DISTINCT unique_key) FROM warehouse_requests) AS warehouse_rows,
       (SELECT count(*) FROM diff WHERE side = 'missing_in_warehouse') AS missing_in_warehouse,
       (SELECT coalesce(list(unique_key ORDER BY unique_key), []) FROM (SELECT unique_key FROM diff WHERE side = 'missing_in_warehouse' ORDER BY unique_key LIMIT 10)) AS missing_sample,
       (SELECT count(*) FROM diff WHERE side = 'extra_in_warehouse') AS extra_in_warehouse,
       (SELECT coalesce(list(unique_key ORDER BY unique_key), []) FROM (SELECT unique_key FROM diff WHERE side = 'extra_in_warehouse' ORDER BY unique_key LIMIT 10)) AS extra_sample,
       (SELECT count(*) FROM w FULL OUTER JOIN s ON w.day = s.day) AS days_compared,
       (SELECT count(*) FROM w FULL OUTER JOIN s ON w.day = s.day WHERE coalesce(w.n, 0) <> coalesce(s.n, 0)) AS days_with_difference"""

_LATEST = "(SELECT * FROM extract_runs ORDER BY started_at DESC, run_id DESC LIMIT 1)"

DUPLICATE_RATE_SQL = f"""
SELECT run_id, rows_fetched, rows_duplicate_in_run AS duplicate_rows,
       CASE WHEN rows_fetched = 0 THEN 0.0 ELSE rows_duplicate_in_run / rows_fetched END AS rate,
       CASE WHEN (CASE WHEN rows_fetched = 0 THEN 0.0 ELSE rows_duplicate_in_run / rows_fetched END) > 0.01
            THEN 'warn' ELSE 'pass' END AS status
FROM {_LATEST}"""

SOURCE_COUNT_SQL = f"""
WITH r AS {_LATEST},
c AS (SELECT (SELECT count(*) FROM warehouse_requests) AS w,
             (SELECT count(*) FROM source_keys WHERE {local_ts('created_date')} >= {local_ts('(SELECT window_start FROM r)')}) AS s),
d AS (SELECT w, s, w - s AS diff,
             CASE WHEN s = 0 THEN (CASE WHEN w - s <> 0 THEN 1.0 ELSE 0.0 END) ELSE abs(w - s) / s END AS rate FROM c)
SELECT CASE WHEN (SELECT source FROM r) <> 'api' THEN 'info' WHEN rate > 0.001 THEN 'warn' ELSE 'pass' END AS status,
       CASE WHEN (SELECT source FROM r) = 'api' THEN w END AS warehouse_rows,
       CASE WHEN (SELECT source FROM r) = 'api' THEN s END AS source_rows,
       CASE WHEN (SELECT source FROM r) = 'api' THEN diff END AS difference,
       CASE WHEN (SELECT source FROM r) = 'api' THEN rate END AS rate
FROM d"""

_COUNTED = """
SELECT d.delivery_id, d.run_id FROM feed_deliveries d
JOIN (SELECT run_id, page, min(attempt) AS attempt FROM feed_deliveries
      WHERE coalesce(lower(trim(stale_flag)) = 'true', false) = false GROUP BY run_id, page) f
  USING (run_id, page, attempt)"""

_PER_KEY = """
SELECT unique_key, count(DISTINCT delivery_id) AS n, min(run_id) AS first_run, max(run_id) AS last_run,
    max(_sys_updated_at) AS best_u, bool_or(_sys_updated_at IS NOT NULL) AS has_u
FROM rows GROUP BY unique_key"""

STREAM_SYNC_SQL = f"""{cte(counted=_COUNTED,
    rows="SELECT r.*, c.run_id FROM feed_rows r JOIN counted c USING (delivery_id)",
    per_key=_PER_KEY)}
SELECT coalesce(w.unique_key, k.unique_key) AS unique_key,
    CASE WHEN w.unique_key IS NULL OR (k.has_u AND (w._sys_updated_at IS NULL OR k.best_u > w._sys_updated_at))
         THEN k.best_u ELSE w._sys_updated_at END AS _sys_updated_at,
    coalesce(w._first_loaded_at, strptime(left(k.first_run, 15), '%Y%m%dT%H%M%S')) AS _first_loaded_at,
    CASE WHEN k.unique_key IS NULL THEN w._last_loaded_at ELSE strptime(left(k.last_run, 15), '%Y%m%dT%H%M%S') END AS _last_loaded_at,
    CASE WHEN k.unique_key IS NULL THEN w._last_run_id ELSE k.last_run END AS _last_run_id,
    CAST(coalesce(w._load_count, 0) + coalesce(k.n, 0) AS INTEGER) AS _load_count
FROM warehouse_requests w FULL OUTER JOIN per_key k ON w.unique_key = k.unique_key"""
