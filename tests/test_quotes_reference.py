"""Quote jobs against the plain-Python statement of the rules, on small real tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from marketlens.plans import quotes as jobs
from tests import quote_reference as ref
from tests.helpers import assert_same_rows, data_root, spark_rows

SETS = ["sf0.001", "odd"]


@pytest.fixture(params=SETS)
def tables_dir(request):
    return f"{data_root()}/{request.param}"


def test_validation(spark, tables_dir):
    want = [(d, s, ref.reason(s, r) == "ok", ref.reason(s, r)) for d, s, r in ref.rows(tables_dir, "live_responses")]
    got = spark_rows(jobs.live_response_validation(spark, tables_dir))
    assert_same_rows(got, (got[0], want))


def test_rejected_summary(spark, tables_dir):
    c = Counter((d.date(), ref.reason(s, r)) for d, s, r in ref.rows(tables_dir, "live_responses")
                if ref.reason(s, r) != "ok")
    want = [(k[0], k[1], n) for k, n in c.items()]
    got = spark_rows(jobs.rejected_response_summary(spark, tables_dir))
    assert_same_rows(got, (["day", "reason", "responses"], want))


def test_hourly_series_and_etl(spark, tables_dir):
    want = [(h, p, r) for h, p, r, _ in ref.hourly(tables_dir)]
    cols = ["date_time", "currency_pair", "rate"]
    assert_same_rows(spark_rows(jobs.hourly_series(spark, tables_dir)), (cols, want))
    assert_same_rows(spark_rows(jobs.live_quote_etl(spark, tables_dir)), (cols, want))


def test_landing_keeps_bodies_byte_for_byte(spark, tables_dir):
    want = [(d, r) for d, s, r in ref.rows(tables_dir, "live_responses") if ref.reason(s, r) == "ok"]
    got = spark_rows(jobs.live_quote_landing(spark, tables_dir))
    assert_same_rows(got, (["date_time", "raw_response"], want))


def test_quotes_with_nulls(spark, tables_dir):
    want = []
    for d, j in ref.accepted(tables_dir):
        ts, _, pair, rate = ref.fields(j, False)
        want.append((d, None if ts is None else ref.hour_of(ts), pair, rate))
    got = spark_rows(jobs.live_quotes_with_nulls(spark, tables_dir))
    assert_same_rows(got, (["fetched_at", "quote_hour", "currency_pair", "rate"], want))


def test_all_pairs(spark, tables_dir):
    want = []
    for _, j in ref.accepted(tables_dir):
        ts = j.get("timestamp")
        q = j.get("quotes")
        if not ref._is_int(ts) or not isinstance(q, dict):
            continue
        for k, v in q.items():
            want.append((ref.hour_of(ts), k, float(v) if ref._is_num(v) else None))
    got = spark_rows(jobs.hourly_quotes_all_pairs(spark, tables_dir))
    assert_same_rows(got, (["date_time", "currency_pair", "rate"], want))


def test_daily_averages(spark, tables_dir):
    want = [(k[0], k[1], v) for k, v in ref.daily(ref.hourly(tables_dir)).items()]
    got = spark_rows(jobs.daily_average_rates(spark, tables_dir))
    assert_same_rows(got, (["date", "currency_pair", "rate"], want))


def test_deduplicated(spark, tables_dir):
    best = {}
    for h, p, r, f in ref.hourly(tables_dir):
        if (h, p) not in best or (f, r) < best[(h, p)]:
            best[(h, p)] = (f, r)
    want = [(h, p, fr[1], fr[0]) for (h, p), fr in best.items()]
    got = spark_rows(jobs.deduplicated_hourly_quotes(spark, tables_dir))
    assert_same_rows(got, (["date_time", "currency_pair", "rate", "fetched_at"], want))


def test_fetch_lag(spark, tables_dir):
    g = defaultdict(list)
    for d, j in ref.accepted(tables_dir):
        ts = j.get("timestamp")
        if ref._is_int(ts):
            g[d.date()].append(int((d - ref.EPOCH).total_seconds()) - (ts + ref.MSK))
    want = [(k, len(v), sum(x > 3600 for x in v), sum(x < 0 for x in v), max(v)) for k, v in g.items()]
    got = spark_rows(jobs.quote_fetch_lag(spark, tables_dir))
    assert_same_rows(got, (["day", "responses", "late", "negative_lag", "max_lag_seconds"], want))


def test_unseen_hours(spark, tables_dir):
    cutoff = dt.datetime(2024, 7, 1)
    h = ref.hourly(tables_dir)
    seen = {x[0] for x in h if x[3] < cutoff}
    want = [(x[0], x[1], x[2]) for x in h if x[3] >= cutoff and x[0] not in seen]
    got = spark_rows(jobs.unseen_hour_quotes(spark, tables_dir))
    assert_same_rows(got, (["date_time", "currency_pair", "rate"], want))


def test_timeframe_rows(spark, tables_dir):
    want = []
    for d, j in ref.accepted(tables_dir, "range_responses"):
        src = j.get("source") if isinstance(j.get("source"), str) else None
        pair = None if src is None else src + "USD"
        q = j.get("quotes") if isinstance(j.get("quotes"), dict) else {}
        for k, v in q.items():
            if not isinstance(v, dict):
                continue
            try:
                day = dt.datetime.strptime(k, "%Y-%m-%d").date()
            except ValueError:
                day = None
            rate = v.get(pair) if pair is not None else None
            want.append((d, src, day, pair, float(rate) if ref._is_num(rate) else None))
    got = spark_rows(jobs.timeframe_daily_rates(spark, tables_dir))
    assert_same_rows(got, (["fetched_at", "source", "date", "currency_pair", "rate"], want))


@pytest.mark.parametrize("as_of", [dt.date(2024, 7, 1), dt.date(2025, 1, 1)])
def test_backfill_and_state(spark, tables_dir, as_of):
    b = ref.backfill(tables_dir, as_of)
    want = [(k[0], k[1], v) for k, v in b.items()]
    got = spark_rows(jobs.quote_history_backfill(spark, tables_dir, as_of))
    assert_same_rows(got, (["date", "currency_pair", "rate"], want))
    state = spark_rows(jobs.history_state(spark, tables_dir, as_of))
    assert_same_rows(state, (["n_rows", "max_date"], [(len(b), max((k[0] for k in b), default=None))]))


def _mark(b):
    return max((k[0] for k in b), default=dt.date(1970, 1, 1))


def test_rollups(spark, tables_dir):
    b = ref.backfill(tables_dir, dt.date(2024, 7, 1))
    m = _mark(b)
    h = ref.hourly(tables_dir)
    days = {x[0].date() for x in h}
    last = max(days)
    avg = ref.daily(h)
    cols = ["date", "currency_pair", "rate"]
    assert_same_rows(spark_rows(jobs.pending_rollup_days(spark, tables_dir)), (["date"], [(d,) for d in days if d > m]))
    appended = [(k[0], k[1], v) for k, v in avg.items() if k[0] > m]
    assert_same_rows(spark_rows(jobs.daily_quote_rollup(spark, tables_dir)), (cols, appended))
    complete = [(k[0], k[1], v) for k, v in avg.items() if m < k[0] < last]
    assert_same_rows(spark_rows(jobs.complete_day_rollup(spark, tables_dir)), (cols, complete))
    job = [(k[0], k[1], v) for k, v in b.items()] + appended
    assert_same_rows(spark_rows(jobs.quote_history_job(spark, tables_dir)), (cols, job))
    merged = dict(b)
    merged.update(avg)
    assert_same_rows(spark_rows(jobs.daily_history_merge(spark, tables_dir)),
                     (cols, [(k[0], k[1], v) for k, v in merged.items()]))


def test_gaps_and_diff(spark, tables_dir):
    present = defaultdict(set)
    for _, j in ref.accepted(tables_dir):
        ts, src, pair, _ = ref.fields(j, False)
        if ts is not None and src is not None:
            present[pair].add(ref.hour_of(ts))
    want = []
    for pair, hours in present.items():
        t, hi = min(hours), max(hours)
        while t <= hi:
            if t not in hours:
                want.append((pair, t))
            t += dt.timedelta(hours=1)
    assert_same_rows(spark_rows(jobs.hourly_quote_gaps(spark, tables_dir)), (["currency_pair", "missing_hour"], want))

    b = ref.backfill(tables_dir, dt.date(2025, 1, 1))
    by_pair = defaultdict(set)
    for d, p in b:
        by_pair[p].add(d)
    gaps = []
    for p, ds in by_pair.items():
        d = min(ds)
        while d <= max(ds):
            if d not in ds:
                gaps.append((p, d))
            d += dt.timedelta(days=1)
    assert_same_rows(spark_rows(jobs.history_gaps(spark, tables_dir)), (["currency_pair", "missing_date"], gaps))

    avg = ref.daily(ref.hourly(tables_dir))
    diff = [(k[0], k[1], v, avg[k], abs(v - avg[k]) / abs(v)) for k, v in b.items() if k in avg]
    assert_same_rows(spark_rows(jobs.backfill_vs_rollup_diff(spark, tables_dir)),
                     (["date", "currency_pair", "backfill_rate", "average_rate", "rel_diff"], diff))


def test_reference_sanity():
    # Made-up bodies for the test: the string "true" and an upper-case key are not success.
    assert ref.reason(200, json.dumps({"success": "true"})) == "not_success"
    assert ref.reason(200, '{"Success": true}') == "not_success"
    assert ref.reason(200, '{"success": true') == "not_json"
