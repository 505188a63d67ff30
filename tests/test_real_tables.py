"""Queries without exact reference SQL, checked on the real small tables."""

from __future__ import annotations

import math
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.plans import surveillance
from tests.helpers import data_root, duckdb_rows

HOLDS_SQL = """
WITH t AS (SELECT DISTINCT * FROM mt4_trades),
v AS (SELECT * FROM t WHERE ticket NOT IN (SELECT ticket FROM mt4_marks WHERE starts_with(type, '1'))),
d AS (SELECT DISTINCT * FROM mt5_deals),
u AS (SELECT * FROM d WHERE positionid NOT IN (SELECT positionid FROM mt5_marks WHERE starts_with(type, '1'))),
p AS (SELECT * FROM (SELECT positionid, login, min(CASE WHEN entry = 0 THEN time END) AS open_time,
                            max(CASE WHEN entry = 1 THEN time END) AS close_time
                     FROM u GROUP BY positionid, login)
      WHERE open_time IS NOT NULL AND close_time IS NOT NULL)
SELECT 'MT4', login, (epoch_us(close_time) - epoch_us(open_time)) / 1e6 FROM v
WHERE login IS NOT NULL AND open_time IS NOT NULL AND close_time IS NOT NULL AND close_time >= open_time
UNION ALL
SELECT 'MT5', login, (epoch_us(close_time) - epoch_us(open_time)) / 1e6 FROM p
WHERE login IS NOT NULL AND close_time >= open_time
"""


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_holding_quantiles_within_rank_tolerance(spark, dataset):
    tables_dir = f"{data_root()}/{dataset}"
    holds = defaultdict(list)
    for platform, login, h in duckdb_rows(tables_dir, HOLDS_SQL)[1]:
        holds[(platform, login)].append(h)
    got = {(r.platform, r.login): r for r in surveillance.holding_time_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(holds)
    for key, values in holds.items():
        values.sort()
        n = len(values)
        r = got[key]
        assert r.n == n
        e = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(q * n)
            assert values[max(1, rank - e) - 1] - 1e-9 <= v <= values[min(n, rank + e) - 1] + 1e-9


def test_trade_load_law_and_quarantine(spark):
    tables_dir = f"{data_root()}/odd"
    out = f"{tempfile.mkdtemp(prefix='load-check-')}/out"
    report = {r.table_name: r for r in surveillance.trade_tables_load(spark, tables_dir, out).collect()}
    keys = {"mt4_trades": "ticket", "mt4_marks": "ticket", "mt5_deals": "deal", "mt5_marks": "positionid"}
    for name, key in keys.items():
        r = report[name]
        assert r.rows_read == r.repeats_dropped + r.rows_quarantined + r.rows_loaded
        raw = spark.read.parquet(f"{tables_dir}/{name}.parquet")
        assert r.rows_read == raw.count()
        assert r.rows_read - r.repeats_dropped == raw.distinct().count()
        loaded = spark.read.parquet(f"{out}/{name}")
        assert loaded.count() == r.rows_loaded
        assert loaded.select(key).distinct().count() == r.rows_loaded
        assert loaded.where(F.col(key).isNull()).count() == 0
        quarantined = spark.read.parquet(f"{out}/{name}_quarantine")
        assert quarantined.count() == r.rows_quarantined
        reasons = {x.reason for x in quarantined.select("reason").distinct().collect()}
        assert reasons <= {"null_key", "conflicting_key"}
