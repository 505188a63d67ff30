"""Plain-Python statement of the quote rules, row by row, used as a brute-force check.

It reads the input tables with DuckDB and applies the documented rules with
the standard ``json`` module, independently of the Spark expressions.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import duckdb

EPOCH = dt.datetime(1970, 1, 1)
MSK = 3 * 3600
JSON_SPACE = " \t\n\r\x0b\x0c"


def rows(tables_dir: str, table: str) -> list[tuple]:
    return duckdb.connect().execute(
        f"SELECT date_time, http_status, raw_response FROM read_parquet('{tables_dir}/{table}.parquet')").fetchall()


def _parse(raw):
    try:
        return json.loads(raw)
    except (ValueError, TypeError):
        return None


def reason(status, raw) -> str:
    if status != 200:
        return "http_status"
    if raw is None or raw.strip(JSON_SPACE) == "":
        return "no_body"
    j = _parse(raw)
    if not isinstance(j, dict):
        return "not_json"
    if j.get("success") is not True:
        return "not_success"
    return "ok"


def _is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool)


def _is_num(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def hour_of(ts: int) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=(ts + MSK) // 3600 * 3600)


def accepted(tables_dir: str, table: str = "live_responses") -> list[tuple]:
    """(fetch time, parsed payload) of accepted rows, repeats kept."""
    return [(d, json.loads(r)) for d, s, r in rows(tables_dir, table) if reason(s, r) == "ok"]


def fields(j: dict, defaults: bool):
    ts = j.get("timestamp") if _is_int(j.get("timestamp")) else None
    src = j.get("source") if isinstance(j.get("source"), str) else None
    if defaults:
        ts = 0 if ts is None else ts
        src = "" if src is None else src
    pair = None if src is None else src + "USD"
    q = j.get("quotes") if isinstance(j.get("quotes"), dict) else None
    rate = q.get(pair) if q is not None and pair is not None else None
    rate = float(rate) if _is_num(rate) else None
    if defaults and rate is None:
        rate = 0.0
    return ts, src, pair, rate


def hourly(tables_dir: str) -> list[tuple]:
    """(hour, pair, rate, fetched_at) of every accepted live row."""
    out = []
    for d, j in accepted(tables_dir):
        ts, _, pair, rate = fields(j, True)
        out.append((hour_of(ts), pair, rate, d))
    return out


def round2(x: float) -> float:
    return round(x * 100) / 100


def daily(h: list[tuple]) -> dict:
    g = defaultdict(list)
    for hour, pair, rate, _ in h:
        g[(hour.date(), pair)].append(rate)
    return {k: round2(float(sum(Decimal(repr(x)) for x in v) / len(v))) for k, v in g.items()}


def backfill(tables_dir: str, as_of: dt.date) -> dict:
    best = {}
    lo, hi = as_of - dt.timedelta(days=180), as_of - dt.timedelta(days=1)
    for d, s, r in rows(tables_dir, "range_responses"):
        if reason(s, r) != "ok":
            continue
        j = json.loads(r)
        q = j.get("quotes") if isinstance(j.get("quotes"), dict) else {}
        if any(not isinstance(v, dict) for v in q.values()):
            continue
        src = j.get("source") if isinstance(j.get("source"), str) else ""
        pair = src + "USD"
        for day, v in q.items():
            try:
                day_d = dt.datetime.strptime(day, "%Y-%m-%d").date()
            except ValueError:
                continue
            rate = v.get(pair)
            if not (lo <= day_d <= hi) or not _is_num(rate) or rate == 0:
                continue
            cand = (d, float(rate))
            key = (day_d, pair)
            if key not in best or cand > best[key]:
                best[key] = cand
    return {k: v[1] for k, v in best.items()}
