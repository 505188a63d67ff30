"""Data-quality operators over the trade tables: keys, times, labels and overlaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import marks as markfn
from marketlens.functions import timefn
from marketlens.operators import trades as tr

REASON_NULL_KEY = "null_key"
REASON_CONFLICTING_KEY = "conflicting_key"


def row_multiplicity(df: DataFrame) -> DataFrame:
    """Distinct rows with ``_copies``, the number of input rows equal to each."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row per key carried by more than one row, plus one for the null key if present.

    Columns: table_name, key_value, n_rows (repeats counted), n_distinct.
    """
    per_key = row_multiplicity(df).groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per_key.where(F.col(key).isNull() | (F.col("n_rows") > 1)).select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "n_rows", "n_distinct")


def classify_rows(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows with ``_copies`` and ``_reason``: null for rows that load, else why they are quarantined.

    A key carried by two or more different rows quarantines all of them.
    Conflicting keys are found by aggregation and joined back, so no key
    group (not even the null key) is gathered into one task.
    """
    dm = row_multiplicity(df)
    conflicting = (
        dm.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_variants"))
        .where(F.col("_variants") > 1).select(key, F.lit(True).alias("_conflict"))
    )
    return dm.join(conflicting, key, "left").select(
        *df.columns, "_copies",
        F.when(F.col(key).isNull(), F.lit(REASON_NULL_KEY))
        .when(F.col("_conflict"), F.lit(REASON_CONFLICTING_KEY))
        .alias("_reason"),
    )


def load_report(classified: DataFrame, table_name: str) -> DataFrame:
    """rows_read, repeats_dropped, rows_quarantined and rows_loaded of one classified table."""
    return classified.agg(
        F.sum("_copies").cast("bigint").alias("rows_read"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeats_dropped"),
        F.count(F.when(F.col("_reason").isNotNull(), 1)).alias("rows_quarantined"),
        F.count(F.when(F.col("_reason").isNull(), 1)).alias("rows_loaded"),
    ).select(F.lit(table_name).alias("table_name"), "*").na.fill(0, ["rows_read", "repeats_dropped"])


def mt4_time_anomalies(trades: DataFrame) -> DataFrame:
    o, c = F.col("open_time"), F.col("close_time")
    issue = F.when(o.isNull(), F.lit("missing_open")).when(c.isNotNull() & (c < o), F.lit("close_before_open"))
    return trades.distinct().withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        F.lit(tr.PLATFORM_MT4).alias("platform"), F.col("ticket").alias("trade_id"), "login",
        "open_time", "close_time", "issue")


def mt5_time_anomalies(deals: DataFrame) -> DataFrame:
    pos = tr.position_lifecycle(deals.distinct().where(F.col("positionid").isNotNull()))
    return pos.where(F.col("close_time") < F.col("open_time")).select(
        F.lit(tr.PLATFORM_MT5).alias("platform"), F.col("positionid").alias("trade_id"), "login",
        "open_time", "close_time", F.lit("close_before_open").alias("issue"))


def mark_label_summary(marks: DataFrame, key: str, trade_keys: DataFrame, platform: str) -> DataFrame:
    """Per label text (null its own group): marks, whether it flags, and marks naming a known trade."""
    matched = marks.join(trade_keys.select(key), key, "left_semi").groupBy("type").agg(
        F.count(F.lit(1)).alias("matched"))
    totals = marks.groupBy("type").agg(F.count(F.lit(1)).alias("marks"))
    return totals.join(matched, totals["type"].eqNullSafe(matched["type"]), "left").select(
        F.lit(platform).alias("platform"), totals["type"], "marks",
        markfn.is_flagging(totals["type"]).alias("flagged"),
        F.coalesce(matched["matched"], F.lit(0)).cast("bigint").alias("matched"),
    )


def shared_logins(mt4_trades: DataFrame, mt5_deals: DataFrame) -> DataFrame:
    """Logins present on both platforms with their distinct MT4 tickets and MT5 deals."""
    mt4 = mt4_trades.where(F.col("login").isNotNull()).groupBy("login").agg(
        F.count_distinct("ticket").alias("mt4_trades"))
    mt5 = mt5_deals.where(F.col("login").isNotNull()).groupBy("login").agg(
        F.count_distinct("deal").alias("mt5_deals"))
    return mt4.join(mt5, "login")


def holding_time_quantiles(holds: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (platform, login): exact count and approximate p50, p90, p99 of ``hold_seconds``.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    heavy account is summarised on the map side rather than sorted in one task.
    """
    q = F.percentile_approx("hold_seconds", [0.5, 0.9, 0.99], accuracy)
    return holds.groupBy("platform", "login").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "platform", "login", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def holds(mt4_trades: DataFrame, mt4_marks: DataFrame, mt5_deals: DataFrame, mt5_marks: DataFrame,
          tasks: int = 0) -> DataFrame:
    """Non-negative holding times of unmarked MT4 trades and MT5 positions with a login."""
    nonneg = (F.col("close_time") - F.col("open_time")) >= F.expr("INTERVAL '0' SECOND")
    mt4 = tr.unmarked_mt4(mt4_trades, mt4_marks, tasks).where(
        F.col("login").isNotNull() & F.col("open_time").isNotNull() & F.col("close_time").isNotNull() & nonneg)
    mt5 = tr.mt5_positions(mt5_deals, mt5_marks, tasks).where(F.col("login").isNotNull() & nonneg)
    hold = timefn.seconds_between(F.col("open_time"), F.col("close_time")).alias("hold_seconds")
    return reduce(DataFrame.unionByName, [
        mt4.select(F.lit(tr.PLATFORM_MT4).alias("platform"), "login", hold),
        mt5.select(F.lit(tr.PLATFORM_MT5).alias("platform"), "login", hold),
    ])
