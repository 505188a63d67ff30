"""Taking exports into the metric store: changed closings, null accounts, repeats and a stopped intake.

The trades are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from marketlens import schemas
from marketlens.plans import metricstore
from marketlens.sources import storage

T0 = dt.datetime(2024, 5, 1, 12)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def export(spark, trades, deals):
    rows = {"mt4_trades": trades, "mt4_marks": [(7, "1")], "mt5_deals": deals, "mt5_marks": []}
    return {name: spark.createDataFrame(r, schemas.ALL_TABLES[name]) for name, r in rows.items()}


def test_only_touched_accounts_are_recounted(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    first = [(1, 10, at(0), None, "A", 0), (2, 20, at(0), at(9), "A", 0), (3, None, at(0), at(9), "A", 0),
             (7, 10, at(0), at(5), "A", 1)]
    deals = [(1, 5, 30, at(0), "A", 0, 0), (2, 5, 30, at(20), "A", 1, 1)]
    got = metricstore.take_in(spark, store, **export(spark, first, deals)).collect()
    assert {tuple(r) for r in got} == {("MT4", 20, 0, 1, 0, 0), ("MT4", None, 0, 1, 0, 0), ("MT5", 30, 0, 1, 0, 0)}

    # Account 10 closes its trade and adds an opposite one; a second closing lengthens the position of account 30.
    second = [(1, 10, at(0), at(30), "A", 0), *first[1:], (4, 10, at(30), None, "A", 1), (4, 10, at(30), None, "A", 1)]
    later = export(spark, second, [*deals, (3, 5, 30, at(90), "A", 1, 1)])
    counted = []
    whole = metricstore.platform_metrics
    monkeypatch.setattr(metricstore, "platform_metrics", lambda mt4, *rest: counted.append(mt4) or whole(mt4, *rest))
    got = metricstore.take_in(spark, store, **later).collect()
    assert {tuple(r) for r in got} == {("MT4", 10, 0, 1, 0, 1), ("MT5", 30, 1, 0, 0, 0)}
    assert {r.login for r in counted[0].collect()} == {10}
    want = {tuple(r) for r in whole(**later).collect()}
    assert {tuple(r) for r in metricstore.stored_metrics(spark, store).collect()} == want
    assert metricstore.take_in(spark, store, **later).count() == 0


def test_an_intake_that_stopped_is_not_read(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = export(spark, [(1, 10, at(0), at(5), "A", 0)], [])
    rows["mt4_trades"].write.parquet(f"{store}/intake=0/mt4_trades")  # stopped before its metrics
    assert metricstore.stored_metrics(spark, store).count() == 0
    assert metricstore.take_in(spark, store, **rows).count() == 1
    assert not storage.path_exists(spark, f"{store}/intake=0/metrics")
    assert metricstore.stored_trades(spark, store, "mt4_trades").count() == 1


def test_stored_trades_are_dealt_out_once(spark, tmp_path):
    """Finding changed rows and removing repeats both work on the grouping by ticket."""
    store = str(tmp_path / "store")
    rows = export(spark, [(1, 10, at(0), at(5), "A", 0)], [])
    for _ in range(2):
        metricstore.take_in(spark, store, **rows)
    done = metricstore.intakes(spark, store)[0]
    for df in (metricstore.stored_trades(spark, store, "mt4_trades").distinct(),
               metricstore._changed(spark, store, done, "mt4_trades", rows["mt4_trades"])):
        assert df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
