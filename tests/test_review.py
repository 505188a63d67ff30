"""Mirrored accounts and mark candidates against plain comparisons of all pairs.

The random positions and trades are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import bandpairs, candidates, crossaccount, mirrored
from marketlens.operators import trades as tr
from marketlens.plans import review
from marketlens.sources.tables import read_trades
from tests.helpers import data_root

T0 = dt.datetime(2024, 3, 31, 1, 59, 30)  # just before a change to summer time
BAND = dt.timedelta(seconds=30)
POSITIONS = "login int, symbol string, action int, open_time timestamp_ntz, close_time timestamp_ntz"


def all_mirrored(rows):
    """Compares every two positions."""
    found = defaultdict(list)
    rows = [r for r in rows if None not in r]
    for i, a in enumerate(rows):
        for b in rows[:i]:
            if (a[0] != b[0] and a[1] == b[1] and a[2] != b[2] and abs(a[3] - b[3]) <= BAND and abs(a[4] - b[4]) <= BAND):
                found[min(a[0], b[0]), max(a[0], b[0])].append((a[3], b[3]))
    return {(*k, len(v), min(map(min, v)), max(map(max, v))) for k, v in found.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_mirrored_pairs_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    edges = [0, 30, 30.000001, 29.999999, 60, 45.5, -30, -0.000001]

    def row():
        start = T0 + dt.timedelta(seconds=rng.choice(edges))
        return (rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice(["A", "A", "a", "", None]), rng.choice([0, 1, 1, 2, None]),
                start, start + dt.timedelta(seconds=rng.choice([0, 30, 30.000001, 59.999999, 3600, 86400])))

    rows = [row() for _ in range(500)]
    got = mirrored.mirrored_pairs(spark.createDataFrame(rows, POSITIONS)).collect()
    assert len(got) == len({(r.login1, r.login2) for r in got})
    assert {tuple(r) for r in got} == all_mirrored(rows) != set()
    assert mirrored.mirrored_pairs(spark.createDataFrame([], POSITIONS)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_mirrored_accounts_of_the_tables(spark, tables):
    t = {name: df.collect() for name, df in read_trades(spark, f"{data_root()}/{tables}").items()}
    flagged4 = {m.ticket for m in t["mt4_marks"] if (m.type or "").startswith("1")}
    flagged5 = {m.positionid for m in t["mt5_marks"] if (m.type or "").startswith("1")}
    rows = [(r.login, r.symbol, r.cmd, r.open_time, r.close_time) for r in set(t["mt4_trades"])
            if r.cmd in (0, 1) and r.ticket not in flagged4]
    deals = defaultdict(list)
    for d in set(t["mt5_deals"]):
        if d.positionid not in flagged5 and (d.positionid is not None or not flagged5) and d.time:
            deals[d.positionid, d.login].append(d)
    for (_, login), group in deals.items():
        opened = min(((d.time, d.deal, d.symbol, d.action) for d in group if d.entry == 0), default=None)
        closed = max((d.time for d in group if d.entry == 1), default=None)
        if opened and closed:
            rows.append((login, opened[2], opened[3], opened[0], closed))
    rows = [r for r in rows if r[3] and r[4] and r[4] >= r[3]]
    got = review.mirrored_account_pairs(spark, f"{data_root()}/{tables}").collect()
    assert {tuple(r) for r in got} == all_mirrored(rows)


def listed_candidates(t):
    """The same trades, from the lists of pairs and matches that the rules are about."""
    opened = tr.open_trades(t["mt4_trades"], t["mt4_marks"], t["mt5_deals"], t["mt5_marks"])
    found = defaultdict(set)
    for r in tr.mt4_short_trades(t["mt4_trades"], t["mt4_marks"]).collect():
        found["MT4", r.ticket].add("short")
    for r in tr.mt5_short_positions(t["mt5_deals"], t["mt5_marks"]).collect():
        found["MT5", r.positionid].add("short")
    for r in bandpairs.mt4_pairs(tr.unmarked_mt4(t["mt4_trades"], t["mt4_marks"])).collect():
        for i in (r.ticket1, r.ticket2):
            found["MT4", i].add("opposite")
    for r in bandpairs.mt5_pairs(tr.opening_deals(tr.unmarked_mt5(t["mt5_deals"], t["mt5_marks"]))).collect():
        for i in (r.positionid1, r.positionid2):
            found["MT5", i].add("opposite")
    matches = crossaccount.cross_account_matches(opened)
    for r in matches.join(crossaccount.account_pair_bucket_counts(opened),
                          ["login1", "login2", "time_bucket", "symbol"]).collect():
        found[r.platform1, r.trade_id1].add("coordinated")
        found[r.platform2, r.trade_id2].add("coordinated")
    return {(*k, *(rule in v for rule in candidates.RULES)) for k, v in found.items() if k not in (("MT5", None), ("MT5", 0))}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_candidates_are_the_trades_behind_the_pairs(spark, tables):
    t = read_trades(spark, f"{data_root()}/{tables}")
    got = [tuple(r) for r in candidates.mark_candidates(**t).collect()]
    assert len(got) == len(set(got))
    want = listed_candidates(t)
    assert set(got) == want
    assert all(any(r[i] for r in want) for i in (2, 3))


def test_both_sides_of_a_match_are_candidates(spark):
    """Four buys of one account against three sells of another are twelve matches."""
    trades = [(i, 1, T0, None, "A", 0) for i in range(4)] + [(10 + i, 2, T0, None, "A", 1) for i in range(3)]
    trades += [(20, 1, T0, None, "A", 1), (21, 3, T0, None, "A", 1), (22, 2, T0 + BAND * 9, None, "A", 1)]
    t = {"mt4_trades": spark.createDataFrame(trades, schemas.MT4_TRADES),
         **{n: spark.createDataFrame([], schemas.ALL_TABLES[n]) for n in ("mt4_marks", "mt5_deals", "mt5_marks")}}
    got = {r.trade_id for r in candidates.mark_candidates(**t).where("coordinated").collect()}
    assert got == {0, 1, 2, 3, 10, 11, 12}
    assert listed_candidates(t) == {tuple(r) for r in candidates.mark_candidates(**t).collect()}


def test_marking_every_candidate_leaves_none(spark):
    t = read_trades(spark, f"{data_root()}/sf0.001")
    found = candidates.mark_candidates(**t).cache()
    assert found.count()
    for platform, table, key in (("MT4", "mt4_marks", "ticket"), ("MT5", "mt5_marks", "positionid")):
        new = found.where(F.col("platform") == platform).select(F.col("trade_id").alias(key), F.lit("1").alias("type"))
        t[table] = t[table].join(new, key, "left_anti").unionByName(new)
    assert candidates.mark_candidates(**t).count() == 0


def test_open_trades_are_worked_out_once(spark):
    """The deals are read for the short positions only; the pair rules read the stored open trades."""
    found = review.trade_mark_candidates(spark, f"{data_root()}/sf0.001")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [deal#") == 1
