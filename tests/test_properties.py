"""Rewrites (binned band join, windowed counts, pruned cross-account join) against brute force.

Inputs are random: a few accounts and symbols, one account much busier
than the rest, trade times clustered with ties and microsecond fractions,
and some nulls.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import timefn
from marketlens.operators import bandpairs, crossaccount, graph, quality
from marketlens.streaming.pairstate import band_pairs_from_anchors, band_pairs_per_cell, opposite_counts

T0 = dt.datetime(2024, 1, 1)
SEEDS = [1, 2, 3]


def _time(rng):
    if rng.random() < 0.05:
        return None
    base = rng.choice([0, 0, 0, 280, 299.9, 600])
    return T0 + dt.timedelta(seconds=base + rng.choice([0, 0.000001, 0.5, rng.uniform(0, 45), 30, 29.999999]))


def _mt4_rows(rng, n):
    rows = []
    for i in range(n):
        login = 1 if rng.random() < 0.4 else rng.choice([2, 3, 4, None])
        rows.append((i, login, _time(rng), None, rng.choice(["EURUSD", "XAUUSD", None]), rng.choice([0, 0, 1, 1, 2])))
    return rows


def _mt5_rows(rng, n):
    rows = []
    for i in range(n):
        login = 1 if rng.random() < 0.4 else rng.choice([2, 3, None])
        rows.append((i, rng.choice([10, 11, 12, 13, 14, None]) if rng.random() < 0.3 else 100 + i, login, _time(rng),
                     rng.choice(["X", "Y"]), rng.choice([0, 1, 2, None]), 0))
    return rows


def _us(t):
    return round((t - dt.datetime(1970, 1, 1)).total_seconds() * 1e6)


def _brute_mt4(rows):
    c = Counter()
    for a in rows:
        for b in rows:
            if None in (a[1], b[1], a[2], b[2], a[4], b[4]) or a[0] >= b[0]:
                continue
            if a[1] == b[1] and a[4] == b[4] and {a[5], b[5]} == {0, 1} and abs(_us(a[2]) - _us(b[2])) <= 30e6:
                c[a[1]] += 1
    return dict(c)


def _brute_mt5(rows):
    c = Counter()
    for a in rows:
        for b in rows:
            if None in (a[1], b[1], a[2], b[2], a[3], b[3], a[5], b[5]):
                continue
            if (a[2] == b[2] and a[4] == b[4] and a[1] < b[1] and a[5] != b[5]
                    and abs(_us(a[3]) - _us(b[3])) <= 30e6):
                c[a[2]] += 1
    return dict(c)


@pytest.mark.parametrize("seed", SEEDS)
def test_mt4_counts_and_pairs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = _mt4_rows(rng, 250)
    df = spark.createDataFrame(rows, schemas.MT4_TRADES)
    want = _brute_mt4(rows)
    for bin_s in (30, 60, 300):
        got = {r.login: r.paired_deals_30_sec for r in bandpairs.mt4_pair_counts(df, bin_seconds=bin_s).collect()}
        assert got == want
    listed = Counter(r.login for r in bandpairs.mt4_pairs(df).collect())
    assert dict(listed) == want


@pytest.mark.parametrize("seed", SEEDS)
def test_mt5_counts_and_pairs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = _mt5_rows(rng, 250)
    df = spark.createDataFrame(rows, schemas.MT5_DEALS)
    want = _brute_mt5(rows)
    got = {r.login: r.paired_deals_30_sec for r in bandpairs.mt5_pair_counts(df).collect()}
    assert got == want
    assert dict(Counter(r.login for r in bandpairs.mt5_pairs(df).collect())) == want


@pytest.mark.parametrize("seed", SEEDS)
def test_state_pair_counter_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    n = 120
    t = rng.integers(0, 40_000_000, n)
    t[:20] = t[0]  # ties
    deal = np.arange(n)
    action = rng.integers(0, 3, n)
    pos = rng.integers(0, 30, n)
    anchor = rng.random(n) < 0.7
    want = 0
    for i in range(n):
        if not anchor[i]:
            continue
        for j in range(n):
            if (t[j], deal[j]) > (t[i], deal[i]) and t[j] - t[i] <= 30_000_000 and action[i] != action[j] \
                    and pos[i] != pos[j]:
                want += 1
    assert band_pairs_from_anchors(t, deal, action, pos, anchor, 30_000_000) == want


def _brute_groups(spec, threshold=10):
    by = defaultdict(list)
    for login, action, bucket in spec:
        by[bucket].append((login, action))
    out = {}
    for bucket, trades in by.items():
        c = Counter()
        for la, aa in trades:
            for lb, ab in trades:
                if la < lb and aa != ab:
                    c[(la, lb)] += 1
        for k, v in c.items():
            if v > threshold:
                out[(k[0], k[1], bucket)] = v
    return out


@pytest.mark.parametrize("seed", SEEDS)
def test_cross_account_pruning_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    spec = []
    for bucket in range(6):
        for login in range(1, 9):
            for _ in range(rng.choice([0, 1, 2, 3, 4, 6, 12])):
                spec.append((login, rng.choice([0, 1, 1, 2]), bucket))
    rows = [(lg, i, T0 + dt.timedelta(seconds=30 * b + 1), "EURUSD", a, "MT4") for i, (lg, a, b) in enumerate(spec)]
    df = spark.createDataFrame(rows, "login int, trade_id bigint, open_time timestamp_ntz, symbol string, "
                                     "action int, platform string")
    df = df.withColumn("time_bucket", timefn.floor_to_seconds(F.col("open_time"), 30))
    got = {(r.login1, r.login2, int((r.time_bucket - T0).total_seconds() // 30)): r.pair_count
           for r in crossaccount.account_pair_bucket_counts(df).collect()}
    assert got == _brute_groups(spec)
    for bucket in range(6):
        sub = [(lg, a) for lg, a, b in spec if b == bucket]
        pairs = opposite_counts(np.array([x[0] for x in sub]), np.array([x[1] for x in sub]), 10, 4)
        want = {k[:2]: v for k, v in _brute_groups(spec).items() if k[2] == bucket}
        assert {k: v for k, v in pairs.items() if v > 10} == want


def test_holding_quantiles_within_rank_tolerance(spark):
    rng = random.Random(7)
    holds = [("MT4", 1, rng.expovariate(0.01)) for _ in range(3000)] + [("MT5", 2, float(i)) for i in range(7)]
    df = spark.createDataFrame(holds, "platform string, login int, hold_seconds double")
    rows = {(r.platform, r.login): r for r in quality.holding_time_quantiles(df).collect()}
    for key in [("MT4", 1), ("MT5", 2)]:
        values = sorted(h for p, lg, h in holds if (p, lg) == key)
        n = len(values)
        r = rows[key]
        assert r.n == n
        e = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(q * n)
            lo, hi = max(1, rank - e), min(n, rank + e)
            assert values[lo - 1] <= got <= values[hi - 1]


def test_components_that_are_stars_already_take_no_round(spark, monkeypatch):
    edges = spark.createDataFrame([(1, 2), (3, 1), (1, 4), (6, 5), (7, 7)], "src long, dst long")
    monkeypatch.setattr(graph, "_large_star", None)
    got = {tuple(r) for r in graph.connected_components(edges).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (6, 5), (7, 7)}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randint(1, 60), rng.randint(1, 60)) for _ in range(70)] + [(100, 101), (101, 102), (102, 103)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(set)
    for node in {x for e in edges for x in e}:
        comp[find(node)].add(node)
    want = {n: (min(c), len(c)) for c in comp.values() for n in c}
    df = spark.createDataFrame(edges, "src int, dst int")
    got = {r.node: (r.component, r.size) for r in graph.component_sizes(graph.connected_components(df)).collect()}
    assert got == want


def _brute_bursts(rows, gap_us):
    by = defaultdict(list)
    for login, sym, t, action in rows:
        if None not in (login, sym, t):
            by[(login, sym)].append((_us(t), action))
    out = []
    for (login, sym), items in by.items():
        items.sort()
        run = [items[0]]
        for it in items[1:]:
            if it[0] - run[-1][0] <= gap_us:
                run.append(it)
            else:
                out.append((login, sym, run))
                run = [it]
        out.append((login, sym, run))
    return sorted((lg, s, r[0][0], r[-1][0], len(r), sum(a == 0 for _, a in r), sum(a == 1 for _, a in r))
                  for lg, s, r in out if len(r) >= 2)


@pytest.mark.parametrize("seed,bin_s", [(1, 10), (2, 30), (3, 300)])
def test_bursts_match_brute_force(spark, seed, bin_s):
    rng = random.Random(seed)
    rows = []
    for login in (1, 2, 3):
        t = 0.0
        for _ in range(150):
            t += rng.choice([0, 0.5, 3, 9.999999, 10, 10.000001, 25, 400]) if login != 1 else rng.choice([2, 8, 10])
            rows.append((login, rng.choice(["X", "Y"]) if login == 3 else "X", T0 + dt.timedelta(seconds=t),
                         rng.choice([0, 1, 2])))
    rows.append((None, "X", T0, 0))
    df = spark.createDataFrame(rows, "login int, symbol string, open_time timestamp_ntz, action int")
    got = sorted((r.login, r.symbol, _us(r.burst_start), _us(r.burst_end), r.trades, r.buys, r.sells)
                 for r in bandpairs.bursts(df, ["login", "symbol"], 10, bin_s).collect())
    assert got == _brute_bursts(rows, 10_000_000)


def test_per_cell_counter_matches_single_cells():
    rng = np.random.default_rng(5)
    n = 400
    cell = rng.integers(0, 12, n)
    t = rng.integers(0, 90_000_000, n)
    deal = np.arange(n)
    action = rng.integers(0, 3, n)
    pos = rng.integers(0, 50, n)
    anchor = rng.random(n) < 0.8
    got = band_pairs_per_cell(cell, t, deal, action, pos, anchor, 30_000_000)
    for c in range(12):
        m = cell == c
        assert got[c] == band_pairs_from_anchors(t[m], deal[m], action[m], pos[m], anchor[m], 30_000_000)


def test_rows_without_another_side_are_dropped_early(spark):
    """Made-up trades: ten thousand buys a minute apart, and one buy and two sells of three positions close together."""
    quiet = [(1, "A", 0, i, i * 60, i // 5, True) for i in range(10_000)]
    busy = [(2, "A", 0, 1, 10, 0, True), (2, "A", 1, 2, 20, 0, True), (2, "A", 1, 1, 30, 0, True), (2, "A", 0, 3, 299, 0, True)]
    rows = spark.createDataFrame(quiet + busy, "login int, symbol string, action int, pos long, _t long, _bin long, _anchor boolean")
    got = {(r.login, r["_t"], r["_partners"]) for r in bandpairs.with_partners(rows, "pos", band_us=30).collect()}
    assert got == {(2, 10, 1), (2, 20, 1), (2, 30, 0)}


def test_slots_without_a_heavy_account_are_not_counted(spark):
    """Made-up trades: four of one account make a slot worth counting; three of one and many single ones don't."""
    slot = dt.datetime(2024, 1, 1)
    busy = [(1, slot, "A", 0)] * 4 + [(2, slot, "A", 1)] * 3
    quiet = [(1, slot, "B", 0)] * 3 + [(i, slot, "B", 1) for i in range(2, 50)] + [(1, None, "A", 0)] * 9
    rows = spark.createDataFrame(busy + quiet, "login int, time_bucket timestamp_ntz, symbol string, action int")
    kept = crossaccount.in_busy_slots(rows, F.col("login"), 10).collect()
    assert Counter(map(tuple, kept)) == Counter(busy)
    assert [r.pair_count for r in crossaccount.qualifying_groups(rows, F.col("login")).collect()] == [12]
