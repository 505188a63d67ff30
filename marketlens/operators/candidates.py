"""Evidence per trade: which surveillance rules an unflagged trade meets.

The pair rules are about pairs of trades, but a reviewer marks single ones.
No pair is listed here.  A trade has an opposite partner if running counts
find one in its band, and it is coordinated if a partner account of its slot
traded another side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import timefn
from marketlens.operators import bandpairs, crossaccount
from marketlens.operators import trades as tr
from marketlens.session import new_run_dir

RULES = ("short", "opposite", "coordinated")


def with_opposite_partner(open_trades: DataFrame, band_seconds: int = bandpairs.BAND_SECONDS,
                          bin_seconds: int = bandpairs.COUNT_BIN_SECONDS, tasks: int = 0) -> DataFrame:
    """Open trades with another one of their account, platform and symbol on another side within the band.

    Columns: platform, trade_id.  At least ``tasks`` tasks share the work.
    """
    keys = ["platform", "login", "symbol", "trade_id", "action"]
    rows = open_trades.select(*keys, timefn.epoch_micros(F.col("open_time")).alias("_t")).dropna()
    band = band_seconds * timefn.MICROS_PER_SECOND
    near = bandpairs._spread(bandpairs._anchors_and_halo(rows, bin_seconds * timefn.MICROS_PER_SECOND, band), tasks)
    return bandpairs.with_partners(near, "trade_id", "platform", band_us=band).where(
        F.col("_anchor") & (F.col("_partners") > 0)).select("platform", "trade_id")


def coordinated_trades(open_trades: DataFrame, threshold: int = crossaccount.MATCH_THRESHOLD) -> DataFrame:
    """Open trades on either side of a match in a qualifying group.  Columns: platform, trade_id.

    A partner account's lowest and highest action in the slot tell whether
    it traded another side than a given trade.
    """
    groups = crossaccount.account_pair_bucket_counts(open_trades, threshold)
    slot = ["time_bucket", "symbol"]
    sides = groups.select(*slot, F.col("login1").alias("login"), F.col("login2").alias("partner")).unionByName(
        groups.select(*slot, F.col("login2").alias("login"), F.col("login1").alias("partner")))
    actions = open_trades.groupBy(*slot, F.col("login").alias("partner")).agg(
        F.min("action").alias("low"), F.max("action").alias("high"))
    others = sides.join(actions, [*slot, "partner"]).groupBy(*slot, "login").agg(
        F.min("low").alias("low"), F.max("high").alias("high"))
    return open_trades.join(others, [*slot, "login"]).where(
        (F.col("action") != F.col("low")) | (F.col("action") != F.col("high"))).select("platform", "trade_id")


def mark_candidates(mt4_trades: DataFrame, mt4_marks: DataFrame, mt5_deals: DataFrame, mt5_marks: DataFrame) -> DataFrame:
    """Every trade without a flagging mark that meets a rule: platform, trade_id and a flag for each of ``RULES``.

    An MT5 trade is a position; deals without one (null or 0) can be partners but are not listed.
    The open trades are stored first, as the pair rules read them several times.
    """
    spark = mt4_trades.sparkSession
    stored = f"{new_run_dir(spark, 'mark_candidates')}/open_trades"
    opened = tr.open_trades(mt4_trades, mt4_marks, mt5_deals, mt5_marks)
    opened.write.parquet(stored)
    opened = spark.read.schema(opened.schema).parquet(stored)
    short = tr.mt4_short_trades(mt4_trades, mt4_marks).select(
        F.lit(tr.PLATFORM_MT4).alias("platform"), F.col("ticket").alias("trade_id")).unionByName(
        tr.mt5_short_positions(mt5_deals, mt5_marks).select(
            F.lit(tr.PLATFORM_MT5).alias("platform"), F.col("positionid").alias("trade_id")))
    found = short.withColumn("rule", F.lit("short")).unionByName(
        with_opposite_partner(opened, tasks=bandpairs.tasks_for(opened)).withColumn("rule", F.lit("opposite"))).unionByName(
        coordinated_trades(opened).withColumn("rule", F.lit("coordinated")))
    no_position = (F.col("platform") == tr.PLATFORM_MT5) & (F.coalesce("trade_id", F.lit(0)) == 0)
    return found.where(~no_position).groupBy("platform", "trade_id").agg(
        *[F.bool_or(F.col("rule") == rule).alias(rule) for rule in RULES])
