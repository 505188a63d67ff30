"""Trade-surveillance jobs over the four trade tables.

Each public function takes a SparkSession and the folder holding the input
tables and returns a DataFrame.  Jobs that write (loads, CSV exports) write
into a fresh folder under the session's shared checkpoint folder and return
what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.operators import bandpairs, crossaccount, graph, quality
from marketlens.operators import trades as tr
from marketlens.session import new_run_dir
from marketlens.sources import storage
from marketlens.sources.tables import check_schema, read_csv_trades, read_table, read_trades

METRICS_SCHEMA = T.StructType([
    T.StructField("login", T.IntegerType()),
    T.StructField("deals_1_minute", T.LongType()),
    T.StructField("paired_deals_30_sec", T.LongType()),
])

PAIRS_SCHEMA = T.StructType([
    T.StructField("login1", T.IntegerType()),
    T.StructField("login2", T.IntegerType()),
])


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- marks and holds

def flagged_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flagging mark: (platform, trade_id, type)."""
    return tr.flagged_marks(_t(spark, tables_dir, "mt4_marks"), _t(spark, tables_dir, "mt5_marks"))


def unmarked_mt5_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct MT5 deals left after removing every deal of a flagged position."""
    return tr.unmarked_mt5(_t(spark, tables_dir, "mt5_deals"), _t(spark, tables_dir, "mt5_marks"))


def mt5_position_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmarked MT5 positions with first opening and last closing time."""
    deals = _t(spark, tables_dir, "mt5_deals")
    return tr.mt5_positions(deals, _t(spark, tables_dir, "mt5_marks"), bandpairs.tasks_for(deals)).select(
        "positionid", "login", "open_time", "close_time")


def mt4_short_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmarked MT4 trades held from 0 s up to, but excluding, one minute."""
    trades = _t(spark, tables_dir, "mt4_trades")
    return tr.mt4_short_trades(trades, _t(spark, tables_dir, "mt4_marks"), bandpairs.tasks_for(trades))


def mt5_short_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmarked MT5 positions held from 0 s up to, but excluding, one minute."""
    deals = _t(spark, tables_dir, "mt5_deals")
    return tr.mt5_short_positions(deals, _t(spark, tables_dir, "mt5_marks"), bandpairs.tasks_for(deals))


def mt5_open_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MT5 positions with an opening and no closing yet."""
    return tr.open_positions(_t(spark, tables_dir, "mt5_deals"))


def mt4_short_trade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per login, unmarked MT4 trades held under a minute."""
    return tr.short_trade_counts(mt4_short_trades(spark, tables_dir), "ticket")


def mt5_short_position_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per login, unmarked MT5 positions held under a minute."""
    return tr.short_trade_counts(mt5_short_positions(spark, tables_dir), "positionid")


# ---------------------------------------------------------------- opposite pairs

def _mt4_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = _t(spark, tables_dir, "mt4_trades")
    return tr.unmarked_mt4(trades, _t(spark, tables_dir, "mt4_marks"), bandpairs.tasks_for(trades))


def _mt5_opens(spark: SparkSession, tables_dir: str, exclude_marked: bool) -> DataFrame:
    deals = _t(spark, tables_dir, "mt5_deals")
    tasks = bandpairs.tasks_for(deals)
    base = (tr.unmarked_mt5(deals, _t(spark, tables_dir, "mt5_marks"), tasks) if exclude_marked
            else tr.distinct_rows(deals, tasks))
    return tr.opening_deals(base)


def mt4_opposite_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy/sell pairs of unmarked MT4 trades of one login and symbol opened at most 30 s apart."""
    return bandpairs.mt4_pairs(_mt4_valid(spark, tables_dir))


def mt5_opposite_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of MT5 opening deals with different actions at most 30 s apart (marks ignored)."""
    return bandpairs.mt5_pairs(_mt5_opens(spark, tables_dir, exclude_marked=False))


def mt4_opposite_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per login, the number of MT4 opposite pairs within 30 s."""
    tasks = bandpairs.tasks_for(_t(spark, tables_dir, "mt4_trades"))
    return bandpairs.mt4_pair_counts(_mt4_valid(spark, tables_dir), tasks=tasks)


def mt5_opposite_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per login, the number of MT5 opposite opening pairs within 30 s, flagged positions included."""
    tasks = bandpairs.tasks_for(_t(spark, tables_dir, "mt5_deals"))
    return bandpairs.mt5_pair_counts(_mt5_opens(spark, tables_dir, exclude_marked=False), tasks=tasks)


def mt5_opposite_pair_counts_unmarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`mt5_opposite_pair_counts`, with flagged positions left out."""
    tasks = bandpairs.tasks_for(_t(spark, tables_dir, "mt5_deals"))
    return bandpairs.mt5_pair_counts(_mt5_opens(spark, tables_dir, exclude_marked=True), tasks=tasks)


# ---------------------------------------------------------------- the metrics report

def merge_metrics(short_counts: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Full outer join of one platform's two metrics on login; a missing count is 0."""
    j = short_counts.join(pair_counts, "login", "full")
    return j.select(
        "login",
        F.coalesce("deals_1_minute", F.lit(0)).cast("bigint").alias("deals_1_minute"),
        F.coalesce("paired_deals_30_sec", F.lit(0)).cast("bigint").alias("paired_deals_30_sec"),
    )


def platform_metrics(mt4_trades: DataFrame, mt4_marks: DataFrame, mt5_deals: DataFrame, mt5_marks: DataFrame,
                     exclude_marked_mt5_pairs: bool = False, tasks: int = 0) -> DataFrame:
    """Per platform and login: sub-minute trades and opposite pairs within 30 s.

    MT4 and MT5 rows are stacked, never merged.  MT5 pairs read every
    opening deal unless ``exclude_marked_mt5_pairs`` applies the marks as
    every other metric does.  At least ``tasks`` tasks share the search for
    repeated rows and the counting of pairs.
    """
    mt4_valid = tr.unmarked_mt4(mt4_trades, mt4_marks, tasks)
    mt4 = merge_metrics(tr.short_trade_counts(tr.short_holds(mt4_valid), "ticket"),
                        bandpairs.mt4_pair_counts(mt4_valid, tasks=tasks))
    positions = tr.mt5_positions(mt5_deals, mt5_marks, tasks)
    opens_base = (tr.unmarked_mt5(mt5_deals, mt5_marks, tasks) if exclude_marked_mt5_pairs
                  else tr.distinct_rows(mt5_deals, tasks))
    mt5 = merge_metrics(tr.short_trade_counts(tr.short_holds(positions), "positionid"),
                        bandpairs.mt5_pair_counts(tr.opening_deals(opens_base), tasks=tasks))
    return mt4.select(F.lit(tr.PLATFORM_MT4).alias("platform"), "*").unionByName(
        mt5.select(F.lit(tr.PLATFORM_MT5).alias("platform"), "*"))


def rank_order() -> list:
    return [F.desc("deals_1_minute"), F.desc("paired_deals_30_sec"), F.asc_nulls_last("login")]


def platform_tagged_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics report with the platform each row comes from."""
    t = read_trades(spark, tables_dir)
    return platform_metrics(t["mt4_trades"], t["mt4_marks"], t["mt5_deals"], t["mt5_marks"],
                            tasks=max(bandpairs.tasks_for(t[name]) for name in ("mt4_trades", "mt5_deals")))


def trading_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked metrics report, without export: (login, deals_1_minute, paired_deals_30_sec)."""
    return platform_tagged_metrics(spark, tables_dir).drop("platform").orderBy(*rank_order())


def trading_metrics_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole account-metrics job: computes the ranked report and exports it as CSV.

    Returns the exported report read back, in rank order.
    """
    out = out_dir or new_run_dir(spark, "trading_metrics")
    storage.export_csv(trading_metrics(spark, tables_dir), f"{out}/trading_metrics_csv")
    return storage.read_csv_export(spark, f"{out}/trading_metrics_csv", METRICS_SCHEMA).orderBy(*rank_order())


def top_accounts(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` highest-ranked report rows with their rank (1 = highest)."""
    top = trading_metrics(spark, tables_dir).limit(k)
    w = Window.orderBy(*rank_order())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "login", "deals_1_minute",
                      "paired_deals_30_sec")


# ---------------------------------------------------------------- cross-account matching

def _open_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_trades(spark, tables_dir)
    return tr.open_trades(t["mt4_trades"], t["mt4_marks"], t["mt5_deals"], t["mt5_marks"])


def bucketed_open_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmarked open trades of both platforms with their 30-second slot."""
    return _open_trades(spark, tables_dir)


def trade_bursts(spark: SparkSession, tables_dir: str,
                 gap_seconds: int = bandpairs.BURST_GAP_SECONDS) -> DataFrame:
    """Bursts of unmarked open trades: per platform, login and symbol, runs opened at most ``gap`` s apart."""
    return bandpairs.bursts(_open_trades(spark, tables_dir), ["platform", "login", "symbol"], gap_seconds)


def cross_account_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every opposite-action match of two logins in one slot and symbol."""
    return crossaccount.cross_account_matches(_open_trades(spark, tables_dir))


def account_pair_bucket_counts(spark: SparkSession, tables_dir: str,
                               threshold: int = crossaccount.MATCH_THRESHOLD) -> DataFrame:
    """Matches per (login1, login2, slot, symbol), groups above the threshold only."""
    return crossaccount.account_pair_bucket_counts(_open_trades(spark, tables_dir), threshold)


def coordinated_pairs(spark: SparkSession, tables_dir: str,
                      threshold: int = crossaccount.MATCH_THRESHOLD) -> DataFrame:
    """Distinct login pairs with a slot and symbol of more than ``threshold`` matches (no export)."""
    return crossaccount.coordinated_pairs(_open_trades(spark, tables_dir), threshold)


def coordinated_account_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              threshold: int = crossaccount.MATCH_THRESHOLD) -> DataFrame:
    """Whole cross-account job: finds coordinated pairs and exports them as CSV; returns the export."""
    out = out_dir or new_run_dir(spark, "account_pairs")
    storage.export_csv(coordinated_pairs(spark, tables_dir, threshold), f"{out}/user_pairs_csv")
    return storage.read_csv_export(spark, f"{out}/user_pairs_csv", PAIRS_SCHEMA)


def platform_aware_account_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinated pairs where an account is (platform, login)."""
    return crossaccount.platform_aware_pairs(_open_trades(spark, tables_dir))


def coordinated_pair_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each coordinated login pair, the evidence behind it: slots, matches, symbols, first and last slot."""
    return crossaccount.pair_evidence(account_pair_bucket_counts(spark, tables_dir))


def cross_platform_pair_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinated login pairs flagged by whether they appear with logins merged, per platform, or both."""
    return crossaccount.pair_overlap(_open_trades(spark, tables_dir))


def account_partner_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per login: distinct coordinated partners, qualifying groups and their matches."""
    return crossaccount.partner_counts(account_pair_bucket_counts(spark, tables_dir))


def account_pair_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rings of coordinated accounts: connected components of the pair graph."""
    comps = graph.component_sizes(
        graph.connected_components(coordinated_pairs(spark, tables_dir), "login1", "login2"))
    return comps.select(F.col("node").cast("int").alias("login"), F.col("component").cast("int").alias("cluster_id"),
                        F.col("size").cast("bigint").alias("cluster_size"))


# ---------------------------------------------------------------- data quality

def trade_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated primary keys of the four trade tables."""
    parts = [quality.key_violations(_t(spark, tables_dir, name), key, name)
             for name, (_, key) in schemas.TRADE_TABLES.items()]
    return reduce(DataFrame.unionByName, parts)


def trade_tables_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      source_format: str = "parquet") -> DataFrame:
    """Loads the trade tables: collapses exact repeats and quarantines null or conflicting keys.

    Reads ``<tables_dir>/<table>.parquet``, or the CSV exports
    ``<tables_dir>/<table>.csv`` with ``source_format='csv'``.  Writes
    ``<out>/<table>`` (loaded rows) and ``<out>/<table>_quarantine`` (rows
    with a reason) and returns per-table counts computed from the staged
    classification.
    """
    out = out_dir or new_run_dir(spark, "trade_load")
    csv = read_csv_trades(spark, tables_dir) if source_format == "csv" else None
    reports = []
    for name, (declared, key) in schemas.TRADE_TABLES.items():
        df = check_schema(csv[name], declared, name) if csv else read_table(spark, tables_dir, name, declared)
        staged_path = f"{out}/_staged/{name}"
        quality.classify_rows(df, key).write.parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        staged.where(F.col("_reason").isNull()).select(*declared.fieldNames()) \
            .write.parquet(f"{out}/{name}")
        staged.where(F.col("_reason").isNotNull()).select(*declared.fieldNames(), F.col("_reason").alias("reason"),
                                                          F.col("_copies").alias("copies")) \
            .write.parquet(f"{out}/{name}_quarantine")
        reports.append(quality.load_report(staged, name))
    return reduce(DataFrame.unionByName, reports)


def trade_time_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MT4 trades without an open time or closing before opening; MT5 positions closing before opening."""
    return quality.mt4_time_anomalies(_t(spark, tables_dir, "mt4_trades")).unionByName(
        quality.mt5_time_anomalies(_t(spark, tables_dir, "mt5_deals")))


def mark_label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform and label text: marks, whether it flags, and marks matching a known trade."""
    t = read_trades(spark, tables_dir)
    return quality.mark_label_summary(t["mt4_marks"], "ticket", t["mt4_trades"], tr.PLATFORM_MT4).unionByName(
        quality.mark_label_summary(t["mt5_marks"], "positionid", t["mt5_deals"], tr.PLATFORM_MT5))


def shared_platform_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins active on both platforms."""
    return quality.shared_logins(_t(spark, tables_dir, "mt4_trades"), _t(spark, tables_dir, "mt5_deals"))


def holding_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 holding time per platform and login."""
    t = read_trades(spark, tables_dir)
    tasks = max(bandpairs.tasks_for(t[name]) for name in ("mt4_trades", "mt5_deals"))
    return quality.holding_time_quantiles(quality.holds(t["mt4_trades"], t["mt4_marks"], t["mt5_deals"],
                                                        t["mt5_marks"], tasks))
