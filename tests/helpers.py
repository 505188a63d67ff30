"""Helpers for comparing Spark results with the reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("mt4_trades", "mt4_marks", "mt5_deals", "mt5_marks", "live_responses", "range_responses")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the test tables")
    return root


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp,)):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(got: tuple[list[str], list[tuple]], want: tuple[list[str], list[tuple]],
                     rel_tol: float = 1e-9, abs_tol: float = 1e-6, ordered: bool = False) -> None:
    """Multiset equality of two results; floats compare with tolerance."""
    gcols, grows = got
    wcols, wrows = want
    assert list(gcols) == list(wcols), f"columns {gcols} != {wcols}"
    assert len(grows) == len(wrows), f"row count {len(grows)} != {len(wrows)}"
    g = [tuple(_norm(v) for v in r) for r in grows]
    w = [tuple(_norm(v) for v in r) for r in wrows]
    if ordered:
        pairs = list(zip(g, w))
    else:
        def split(rows):
            groups = defaultdict(list)
            for r in rows:
                key = tuple(v for v in r if not isinstance(v, float))
                groups[key].append(tuple(v for v in r if isinstance(v, float)))
            return groups
        gg, ww = split(g), split(w)
        if Counter({k: len(v) for k, v in gg.items()}) != Counter({k: len(v) for k, v in ww.items()}):
            missing = [k for k in ww if k not in gg][:5]
            extra = [k for k in gg if k not in ww][:5]
            raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
        pairs = []
        for k in ww:
            for a, b in zip(sorted(gg[k], key=str), sorted(ww[k], key=str)):
                pairs.append((a, b))
    for a, b in pairs:
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=abs_tol), f"{a} != {b}"
            else:
                assert x == y, f"{a} != {b}"
