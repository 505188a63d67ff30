"""Physical-plan checks: batch jobs stay JVM-side and never fall back to nested-loop or Cartesian joins."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from marketlens import schemas
from marketlens.operators import bandpairs
from marketlens.plans import quotes, review, surveillance
from tests.helpers import data_root

BATCH = [
    (surveillance, "bucketed_open_trades"), (surveillance, "trade_bursts"), (surveillance, "coordinated_pair_evidence"),
    (surveillance, "cross_platform_pair_overlap"), (surveillance, "cross_account_matches"),
    (surveillance, "account_pair_bucket_counts"), (surveillance, "coordinated_pairs"),
    (surveillance, "platform_aware_account_pairs"), (surveillance, "account_partner_counts"),
    (surveillance, "holding_time_quantiles"), (surveillance, "trade_key_violations"),
    (surveillance, "flagged_trades"), (surveillance, "unmarked_mt5_deals"),
    (surveillance, "mt5_position_lifecycle"), (surveillance, "mt4_short_trades"),
    (surveillance, "mt5_short_positions"), (surveillance, "mt5_open_positions"),
    (surveillance, "trade_time_anomalies"), (surveillance, "mark_label_summary"),
    (surveillance, "trading_metrics"), (surveillance, "mt4_opposite_pairs"), (surveillance, "mt5_opposite_pairs"),
    (surveillance, "mt4_opposite_pair_counts"), (surveillance, "mt5_opposite_pair_counts"),
    (surveillance, "mt5_opposite_pair_counts_unmarked"), (surveillance, "top_accounts"),
    (surveillance, "shared_platform_logins"), (surveillance, "platform_tagged_metrics"),
    (quotes, "live_response_validation"), (quotes, "rejected_response_summary"),
    (quotes, "live_quotes_with_nulls"), (quotes, "hourly_quotes_all_pairs"), (quotes, "timeframe_daily_rates"),
    (quotes, "unseen_hour_quotes"), (quotes, "pending_rollup_days"), (quotes, "history_state"),
    (quotes, "daily_average_rates"), (quotes, "deduplicated_hourly_quotes"), (quotes, "hourly_quote_gaps"),
    (quotes, "quote_schedule_replay"), (review, "mirrored_account_pairs"), (review, "trade_mark_candidates"),
    (quotes, "history_gaps"), (quotes, "quote_fetch_lag"), (quotes, "backfill_vs_rollup_diff"),
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize("module,name", BATCH, ids=[n for _, n in BATCH])
def test_plan_is_jvm_side_without_nested_loops(spark, module, name):
    df = getattr(module, name)(spark, f"{data_root()}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scans_prune_columns(spark):
    shared = surveillance.shared_platform_logins(spark, f"{data_root()}/sf0.001")
    splan = shared._jdf.queryExecution().executedPlan().toString()
    assert "struct<ticket:bigint,login:int>" in splan
    assert "struct<deal:bigint,login:int>" in splan


@pytest.mark.parametrize("name", ["platform_tagged_metrics", "trading_metrics", "top_accounts"])
def test_pairs_of_a_larger_table_are_counted_by_more_tasks(spark, tmp_path, monkeypatch, name):
    opened = [dt.datetime(2024, 1, 1) + dt.timedelta(minutes=10 * (n // 2), seconds=n % 2) for n in range(40)]
    rows = {
        "mt4_trades": [(n, 1, t, t + dt.timedelta(hours=1), "EURUSD", n % 2) for n, t in enumerate(opened)],
        "mt5_deals": [(n, n, 2, t, "EURUSD", n % 2, 0) for n, t in enumerate(opened)],
    }
    for table, (declared, _) in schemas.TRADE_TABLES.items():
        spark.createDataFrame(rows.get(table, []), declared).write.parquet(f"{tmp_path}/{table}.parquet")
    monkeypatch.setattr(bandpairs, "ROWS_PER_TASK", 2)
    found = getattr(surveillance, name)(spark, str(tmp_path))
    assert sorted((r.login, r.deals_1_minute, r.paired_deals_30_sec) for r in found.collect()) == [(1, 0, 20), (2, 0, 20)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and ", 20), REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("name", ["trading_metrics", "top_accounts"])
def test_rows_of_a_larger_table_are_dealt_out_before_repeats_are_dropped(spark, tmp_path, monkeypatch, name):
    opened = [dt.datetime(2024, 1, 1) + dt.timedelta(minutes=10 * (n // 2), seconds=n % 2) for n in range(40)]
    deals = [(n, n, 2, t, "EURUSD", n % 2, 0) for n, t in enumerate(opened)]
    for table, (declared, _) in schemas.TRADE_TABLES.items():
        spark.createDataFrame(deals * 2 if table == "mt5_deals" else [], declared).write.parquet(f"{tmp_path}/{table}.parquet")
    monkeypatch.setattr(bandpairs, "ROWS_PER_TASK", 2)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    try:
        found = getattr(surveillance, name)(spark, str(tmp_path))
        assert [tuple(r)[-3:] for r in found.collect()] == [(2, 0, 20)]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert any("hashpartitioning(deal" in line and ", 40)" in line for line in dealt)
    assert any("_bin" in line and ", 40)" in line for line in dealt)


@pytest.mark.parametrize("name", ["top_accounts", "mt5_position_lifecycle", "mt5_short_position_counts",
                                  "mt4_short_trade_counts", "holding_time_quantiles"])
def test_marks_of_a_larger_table_are_looked_up_by_more_tasks(spark, tmp_path, monkeypatch, name):
    opened = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=n) for n in range(40)]
    rows = {
        "mt4_trades": [(n, 1, t, t + dt.timedelta(seconds=5), "EURUSD", 0) for n, t in enumerate(opened)],
        "mt4_marks": [(n, "1") for n in range(10)],
        "mt5_deals": [(2 * n + e, None if n == 39 else n, 2, t + dt.timedelta(seconds=5 * e), "EURUSD", e, e)
                      for n, t in enumerate(opened) for e in (0, 1)],
        "mt5_marks": [(n, "1") for n in range(20)],
    }
    for table, (declared, _) in schemas.TRADE_TABLES.items():
        spark.createDataFrame(rows[table], declared).write.parquet(f"{tmp_path}/{table}.parquet")
    monkeypatch.setattr(bandpairs, "ROWS_PER_TASK", 2)
    expected = {
        "top_accounts": [(1, 1, 30, 0), (2, 2, 19, 0)],
        "mt5_position_lifecycle": [(n, 2, opened[n], opened[n] + dt.timedelta(seconds=5)) for n in range(20, 39)],
        "mt5_short_position_counts": [(2, 19)],
        "mt4_short_trade_counts": [(1, 30)],
        "holding_time_quantiles": [("MT4", 1, 30, 5, 5, 5), ("MT5", 2, 19, 5, 5, 5)],
    }
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if too many trades were flagged for a broadcast
    try:
        found = getattr(surveillance, name)(spark, str(tmp_path))
        assert sorted(map(tuple, found.collect())) == expected[name]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    by_key = re.findall(r"hashpartitioning\((?:ticket|positionid)#\d+L?(?:, login#\d+)?, (\d+)\)", plan)
    assert by_key and min(map(int, by_key)) >= 20
