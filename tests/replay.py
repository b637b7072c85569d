"""A page-by-page replay of pending feed runs, written plainly in Python.

It applies each run's pages one after another to an in-memory table, exactly
as a sequential loader would, and serves as the brute-force reference for the
set-based Spark merge.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import pandas as pd

FIELDS = ["_sys_id", "_sys_created_at", "_sys_updated_at", "created_date", "closed_date", "agency",
          "agency_name", "complaint_type", "descriptor", "status", "resolution_action_updated_date",
          "borough", "incident_zip", "open_data_channel_type", "latitude", "longitude"]
TIE_FIELDS = [f for f in FIELDS if f != "_sys_updated_at"]
_ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?)?")


def _strip_spaces(s: str) -> str:
    """Drop leading and trailing Unicode space separators (category Zs)."""
    i, j = 0, len(s)
    while i < j and unicodedata.category(s[i]) == "Zs":
        i += 1
    while j > i and unicodedata.category(s[j - 1]) == "Zs":
        j -= 1
    return s[i:j]


def parse_local(text):
    if text is None:
        return None
    m = _ISO.fullmatch(_strip_spaces(text))
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                           int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _sort_key(row):
    u = row["_sys_updated_at"]
    return ((u is not None, u or ""),) + tuple((row[f] is not None, row[f] or "") for f in TIE_FIELDS)


def replay(folder: str, prune: bool = True, days: int = 30):
    def read(name):
        df = pd.read_parquet(f"{folder}/{name}.parquet")
        return [{k: _none(v) for k, v in r.items()} for r in df.to_dict("records")]

    table = {r["unique_key"]: dict(r) for r in read("warehouse_requests")}
    rows_by_delivery: dict = {}
    for r in read("feed_rows"):
        rows_by_delivery.setdefault(r["delivery_id"], []).append(r)
    deliveries = read("feed_deliveries")
    state = read("extract_state")[0]
    cursor = (state["watermark_updated_at"], state["watermark_unique_key"])
    covered = state["covered_from"]
    runs = sorted({d["run_id"] for d in deliveries})
    page_counts, ledger, states = [], [], []
    for run in runs:
        clock = dt.datetime.strptime(run[:15], "%Y%m%dT%H%M%S")
        day = clock.date() - dt.timedelta(days=days)
        ws = dt.datetime(day.year, day.month, day.day)
        ws_text = ws.strftime("%Y-%m-%dT00:00:00")
        mode = "backfill" if (cursor[0] is None or cursor[1] is None or covered is None
                              or ws_text < covered) else "incremental"
        before = cursor
        mine = [d for d in deliveries if d["run_id"] == run]
        status, n_pages, fetched, keys_in_run = "success", 0, 0, set()
        ins_total = upd_total = 0
        best_cursor = None
        for page in sorted({d["page"] for d in mine}):
            attempts = sorted((d for d in mine if d["page"] == page), key=lambda d: d["attempt"])
            fresh = [d for d in attempts if (d["stale_flag"] or "").strip().lower() != "true"]
            if not fresh:
                status = "stale_source"
                break
            got = rows_by_delivery.get(fresh[0]["delivery_id"], [])
            n_pages += 1
            fetched += len(got)
            latest = {}
            for r in got:
                keys_in_run.add(r["unique_key"])
                if r["_sys_updated_at"] is not None:
                    c = (r["_sys_updated_at"], r["unique_key"])
                    best_cursor = c if best_cursor is None or c > best_cursor else best_cursor
                cur = latest.get(r["unique_key"])
                if cur is None or _sort_key(r) > _sort_key(cur):
                    latest[r["unique_key"]] = r
            ins = upd = 0
            for key, r in latest.items():
                if key in table:
                    upd += 1
                    old = table[key]
                    new = {f: r[f] for f in FIELDS}
                    new.update(unique_key=key, _first_loaded_at=old["_first_loaded_at"], _last_loaded_at=clock,
                               _last_run_id=run, _load_count=old["_load_count"] + 1)
                    table[key] = new
                else:
                    ins += 1
                    new = {f: r[f] for f in FIELDS}
                    new.update(unique_key=key, _first_loaded_at=clock, _last_loaded_at=clock,
                               _last_run_id=run, _load_count=1)
                    table[key] = new
            page_counts.append((run, page, ins, upd))
            ins_total += ins
            upd_total += upd
        pruned = 0
        if prune:
            for key in [k for k, r in table.items()
                        if (parse_local(r["created_date"]) is not None and parse_local(r["created_date"]) < ws)]:
                del table[key]
                pruned += 1
        if best_cursor is not None:
            cursor = best_cursor
        covered = ws_text
        wm = lambda c: None if c[0] is None or c[1] is None else f"{c[0]}|{c[1]}"
        ledger.append(dict(run_id=run, source="api", mode=mode, started_at=clock, source_as_of=clock,
                           window_start=ws_text, watermark_before=wm(before), watermark_after=wm(cursor),
                           pages=n_pages, rows_fetched=fetched, rows_duplicate_in_run=fetched - len(keys_in_run),
                           rows_inserted=ins_total, rows_updated=upd_total, rows_pruned=pruned, status=status))
        states.append(dict(run_id=run, watermark_updated_at=cursor[0], watermark_unique_key=cursor[1],
                           covered_from=covered))
    return table, page_counts, ledger, states
