"""Trade-log operators shared by the MT4 and MT5 reports.

MT4 exports one row per trade (open and close time on the row); MT5
exports one row per deal, and a position's deals are folded into one
open/close interval.  Both end up in the same shapes here so that the
surveillance rules share one implementation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import marks as markfn
from marketlens.functions import timefn

MARKET_ORDER_CMDS = (0, 1)  # MT4 cmd: 0 buy, 1 sell; 2-5 pending orders, 6 balance
ENTRY_IN = 0  # MT5 entry: 0 opening deal
ENTRY_OUT = 1  # MT5 entry: 1 closing deal
SHORT_HOLD_SECONDS = 60
PLATFORM_MT4 = "MT4"
PLATFORM_MT5 = "MT5"


def flagged_keys(marks: DataFrame, key: str, prefix: str = markfn.FLAG_PREFIX) -> DataFrame:
    """Keys whose mark label starts with ``prefix``."""
    return marks.where(markfn.is_flagging(F.col("type"), prefix)).select(key)


def flagged_marks(mt4_marks: DataFrame, mt5_marks: DataFrame) -> DataFrame:
    """Every flagging mark of both platforms: (platform, trade_id, type)."""
    mt4 = mt4_marks.where(markfn.is_flagging(F.col("type"))).select(
        F.lit(PLATFORM_MT4).alias("platform"), F.col("ticket").alias("trade_id"), "type")
    mt5 = mt5_marks.where(markfn.is_flagging(F.col("type"))).select(
        F.lit(PLATFORM_MT5).alias("platform"), F.col("positionid").alias("trade_id"), "type")
    return mt4.unionByName(mt5)


def dealt_out(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Deals rows with equal ``keys`` to one of at least ``tasks`` tasks, and of as many as can run at once.

    Joins and groupings on the keys then share the work among as many.
    Otherwise they take the session's fixed number, however large the table.
    """
    if tasks <= 1:
        return rows
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def distinct_rows(rows: DataFrame, tasks: int = 0, *keys: str) -> DataFrame:
    """Each row once, compared by at least ``tasks`` tasks that hold all rows with equal ``keys`` (default: all columns).

    Hardly any rows repeat.  Spark would first look for repeats where it
    reads the files and so keep nearly all rows of a large file part in
    memory; dealing the rows out first leaves each task its share.
    """
    return dealt_out(rows, tasks, *(keys or rows.columns)).distinct()


def unmarked_mt4(trades: DataFrame, marks: DataFrame, tasks: int = 0) -> DataFrame:
    """Distinct MT4 trades whose ticket is not flagged.

    Tickets are never null, so a plain anti join is exact.  ``distinct``
    groups on every column, so later row filters are pushed below it.
    """
    kept = distinct_rows(trades, tasks, "ticket").join(flagged_keys(marks, "ticket"), "ticket", "left_anti")
    return kept.select(*trades.columns)


def unmarked_positions(rows: DataFrame, marks: DataFrame, tasks: int = 0) -> DataFrame:
    """MT5 rows whose position is not flagged, with ``NOT IN`` null semantics.

    A row without a position survives only when nothing at all is flagged.
    The anti join shuffles (or broadcasts, when AQE measures the flagged set
    as small); the emptiness test is an uncorrelated EXISTS that Spark runs
    once as a scalar subquery.
    """
    flagged = flagged_keys(marks, "positionid")
    kept = rows.join(dealt_out(flagged, tasks, "positionid"), "positionid", "left_anti")
    return kept.where(F.col("positionid").isNotNull() | ~flagged.exists()).select(*rows.columns)


def unmarked_mt5(deals: DataFrame, marks: DataFrame, tasks: int = 0) -> DataFrame:
    """Distinct MT5 deals whose position is not flagged; see :func:`unmarked_positions`."""
    return unmarked_positions(distinct_rows(deals, tasks), marks, tasks)


def position_lifecycle(deals: DataFrame) -> DataFrame:
    """Earliest opening and latest closing time per (positionid, login); both must exist.

    Entries 2 (reversal) and 3 (close by) and null times are ignored.  The
    aggregation combines partially on the map side, so a heavy account does
    not end up in one task.
    """
    return (
        deals.groupBy("positionid", "login")
        .agg(
            F.min(F.when(F.col("entry") == ENTRY_IN, F.col("time"))).alias("open_time"),
            F.max(F.when(F.col("entry") == ENTRY_OUT, F.col("time"))).alias("close_time"),
        )
        .where(F.col("open_time").isNotNull() & F.col("close_time").isNotNull())
    )


def open_positions(deals: DataFrame) -> DataFrame:
    """Positions with a timed opening and no timed closing: (positionid, login, open_time, openings).

    Deals with positionid null or 0 belong to no position.
    """
    has_time = F.col("time").isNotNull()
    return (
        deals.distinct()
        .where(F.col("positionid").isNotNull() & (F.col("positionid") != 0))
        .groupBy("positionid", "login")
        .agg(
            F.min(F.when((F.col("entry") == ENTRY_IN) & has_time, F.col("time"))).alias("open_time"),
            F.count(F.when((F.col("entry") == ENTRY_IN) & has_time, F.lit(1))).alias("openings"),
            F.count(F.when((F.col("entry") == ENTRY_OUT) & has_time, F.lit(1))).alias("closings"),
        )
        .where((F.col("openings") > 0) & (F.col("closings") == 0))
        .drop("closings")
    )


def is_short_hold(open_time: Column, close_time: Column, max_seconds: int = SHORT_HOLD_SECONDS) -> Column:
    """``0 s <= close - open < max_seconds``, exact to the microsecond; false when a time is null."""
    return F.coalesce(timefn.within(open_time, close_time, 0, max_seconds), F.lit(False))


def short_holds(df: DataFrame, open_col: str = "open_time", close_col: str = "close_time",
                max_seconds: int = SHORT_HOLD_SECONDS) -> DataFrame:
    """Rows held from 0 s up to, but excluding, ``max_seconds``, with ``hold_seconds``."""
    o, c = F.col(open_col), F.col(close_col)
    return df.where(is_short_hold(o, c, max_seconds)).withColumn("hold_seconds", timefn.seconds_between(o, c))


def short_trade_counts(short_rows: DataFrame, key: str) -> DataFrame:
    """Per-login count of short holds; a null login is its own row."""
    return short_rows.groupBy("login").agg(F.count(key).alias("deals_1_minute"))


def mt4_short_trades(trades: DataFrame, marks: DataFrame, tasks: int = 0) -> DataFrame:
    """Unmarked MT4 trades held under a minute (any cmd)."""
    return short_holds(unmarked_mt4(trades, marks, tasks)).select(
        "ticket", "login", "symbol", "cmd", "open_time", "close_time", "hold_seconds")


def mt5_positions(deals: DataFrame, marks: DataFrame, tasks: int = 0) -> DataFrame:
    """Intervals of unmarked MT5 positions.

    A mark flags all deals of a position, so it is looked up once, after
    they are folded.  Deals are dealt out by position and login, because
    those without a position may be many.
    """
    positions = position_lifecycle(distinct_rows(deals, tasks, "positionid", "login"))
    return unmarked_positions(positions, marks, tasks)


def mt5_short_positions(deals: DataFrame, marks: DataFrame, tasks: int = 0) -> DataFrame:
    """Unmarked MT5 positions held under a minute."""
    return short_holds(mt5_positions(deals, marks, tasks)).select(
        "positionid", "login", "open_time", "close_time", "hold_seconds")


def market_orders(trades: DataFrame) -> DataFrame:
    """MT4 buys and sells only."""
    return trades.where(F.col("cmd").isin(*MARKET_ORDER_CMDS))


def opening_deals(deals: DataFrame) -> DataFrame:
    """MT5 opening deals."""
    return deals.where(F.col("entry") == ENTRY_IN)


def open_trades(mt4_trades: DataFrame, mt4_marks: DataFrame, mt5_deals: DataFrame,
                mt5_marks: DataFrame, bucket_seconds: int = 30) -> DataFrame:
    """Unmarked MT4 market orders and unmarked MT5 openings in one schema.

    Columns: login, trade_id, open_time, symbol, action, platform,
    time_bucket (open time floored to ``bucket_seconds``; null stays null).
    """
    mt4 = market_orders(unmarked_mt4(mt4_trades, mt4_marks)).select(
        "login", F.col("ticket").alias("trade_id"), "open_time", "symbol",
        F.col("cmd").alias("action"), F.lit(PLATFORM_MT4).alias("platform"))
    mt5 = opening_deals(unmarked_mt5(mt5_deals, mt5_marks)).select(
        "login", F.col("positionid").alias("trade_id"), F.col("time").alias("open_time"), "symbol",
        "action", F.lit(PLATFORM_MT5).alias("platform"))
    both = mt4.unionByName(mt5)
    return both.withColumn("time_bucket", timefn.floor_to_seconds(F.col("open_time"), bucket_seconds))
