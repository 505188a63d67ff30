"""Opposite trades of one account and symbol opened within a time band.

Two rows pair when they share account and symbol, sit on different sides
and open at most ``band`` seconds apart.  A naive self-join on account and
symbol is quadratic in an account's activity, so neither operator here
joins on the account alone.

* Listing pairs (the output itself is the pair list) uses a binned band
  join: time is cut into bins as wide as the band, one side is copied to
  its own and the next bin, and the equi-join on (account, symbol, bin)
  meets every pair exactly once before the exact predicates run.
* Counting pairs never materialises them.  Rows are partitioned by
  (account, symbol, coarse time bin) with a halo of neighbouring rows near
  the bin edges.  A row's partners are the difference of two running counts,
  up to the end of its band and up to just before it, so a busy bin costs
  no more per row than a quiet one.  Partner counts per row use inclusion-exclusion over the
  rules that forbid a pair (same side, same position).  Rows without another side near
  them are dropped early, so most rows are sorted once.

Band edges are inclusive and exact to the microsecond.

Bursts (gap sessions of one account and symbol) use the same bins: session
starts come from a range window with a halo, and a start is carried into
later bins through one row per (account, symbol, bin).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import timefn
from marketlens.operators.trades import dealt_out

BAND_SECONDS = 30
# Coarse bin width for counting.  Wider bins copy fewer halo rows
# (about 2 * band / bin of them) but make window partitions longer.
COUNT_BIN_SECONDS = 300
# Each task sorts its rows several times, so it gets about this many however large the table is.
ROWS_PER_TASK = 1_000_000

_US = timefn.MICROS_PER_SECOND


def _floor_div(x: Column, width: int) -> Column:
    return ((x - F.pmod(x, F.lit(width))) / F.lit(width)).cast("bigint")


def _with_micros(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("_t", timefn.epoch_micros(F.col(time_col)))


def _anchors_and_halo(df: DataFrame, bin_us: int, band_us: int, halo_filter: Column | None = None) -> DataFrame:
    """Each row once in its own bin (``_anchor`` true) plus copies in neighbour bins (false).

    A row is copied to a neighbour bin only when it lies within the band of
    that bin's edge.  One ``explode`` produces all copies, so the upstream
    plan is computed once.
    """
    t = F.col("_t")
    b = _floor_div(t, bin_us)
    halo_ok = F.lit(True) if halo_filter is None else halo_filter

    def route(bin_col: Column, anchor: bool) -> Column:
        return F.struct(bin_col.alias("bin"), F.lit(anchor).alias("anchor"))

    routes = F.filter(
        F.array(
            route(b, True),
            F.when(halo_ok & (t - b * bin_us <= band_us), route(b - 1, False)),
            F.when(halo_ok & ((b + 1) * bin_us - t <= band_us), route(b + 1, False)),
        ),
        lambda x: x.isNotNull(),
    )
    return df.withColumn("_r", F.explode(routes)).select(
        *df.columns, F.col("_r.bin").alias("_bin"), F.col("_r.anchor").alias("_anchor"))


def tasks_for(*tables: DataFrame) -> int:
    """How many tasks should share the rows of stored tables; Parquet files know their row counts."""
    return math.ceil(sum(table.count() for table in tables) / ROWS_PER_TASK)


def _spread(rows: DataFrame, tasks: int) -> DataFrame:
    """Deals whole bins over at least ``tasks`` tasks, and as many as can run at once.

    Spark would merge the partitions of a shuffle by their compressed size,
    however many there are, and a merged one can hold many times the rows.
    """
    return dealt_out(rows, tasks, "login", "symbol", "_bin")


def _in_band(counted: Column, *keys: str, band_us: int) -> Column:
    """Non-null values of ``counted`` in each row's band, among the rows with its ``keys``."""
    order = Window.partitionBy("login", "symbol", "_bin", *keys).orderBy("_t")
    upto = F.count(counted).over(order.rangeBetween(Window.unboundedPreceding, band_us))
    return upto - F.count(counted).over(order.rangeBetween(Window.unboundedPreceding, -band_us - 1))


def with_partners(rows: DataFrame, position: str, *keys: str, band_us: int) -> DataFrame:
    """Rows with another side in their band, and in ``_partners`` how many of these belong to other positions.

    A bin with a single action has no partners.  Two rows of different
    actions in one band are in each other's, so dropping rows without such a
    neighbour leaves the counts within positions right.
    """
    whole_bin = Window.partitionBy("login", "symbol", "_bin", *keys).orderBy("_t").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    mixed = rows.withColumn("_mixed", F.min("action").over(whole_bin) != F.max("action").over(whole_bin)).where(
        "_mixed").drop("_mixed")

    def in_band(*same: str) -> Column:
        return _in_band(F.lit(1), *keys, *same, band_us=band_us)

    near = mixed.withColumn("_others", in_band() - in_band("action")).where(F.col("_others") > 0)
    own = in_band(position) - in_band("action", position)
    return near.withColumn("_partners", F.col("_others") - own).drop("_others")


def mt4_pair_counts(valid_trades: DataFrame, band_seconds: int = BAND_SECONDS,
                    bin_seconds: int = COUNT_BIN_SECONDS, tasks: int = 0) -> DataFrame:
    """Per login, the number of (buy, sell) trade pairs opened at most ``band`` apart.

    Each buy counts the sells in its band, so every unordered pair is
    counted once.  Only sells are copied into the halo.  At least ``tasks``
    tasks share the work; see :func:`tasks_for`.
    """
    band_us, bin_us = band_seconds * _US, bin_seconds * _US
    x = _with_micros(
        valid_trades.where(
            F.col("cmd").isin(0, 1) & F.col("login").isNotNull() & F.col("symbol").isNotNull()
            & F.col("open_time").isNotNull()
        ).select("login", "symbol", "cmd", "open_time"),
        "open_time",
    ).drop("open_time")
    rows = _spread(_anchors_and_halo(x, bin_us, band_us, halo_filter=F.col("cmd") == 1), tasks)
    sells = _in_band(F.when(F.col("cmd") == 1, 1), band_us=band_us)
    return (
        rows.withColumn("_partners", sells)
        .where(F.col("_anchor") & (F.col("cmd") == 0))
        .groupBy("login")
        .agg(F.sum("_partners").cast("bigint").alias("paired_deals_30_sec"))
        .where(F.col("paired_deals_30_sec") > 0)
    )


def mt5_pair_counts(opens: DataFrame, band_seconds: int = BAND_SECONDS,
                    bin_seconds: int = COUNT_BIN_SECONDS, tasks: int = 0) -> DataFrame:
    """Per login, the number of opening-deal pairs with different positions and actions within the band.

    The per-login sum of partners counts each pair twice.  At least
    ``tasks`` tasks share the work; see :func:`tasks_for`.
    """
    band_us, bin_us = band_seconds * _US, bin_seconds * _US
    x = _with_micros(
        opens.where(
            F.col("login").isNotNull() & F.col("symbol").isNotNull() & F.col("time").isNotNull()
            & F.col("action").isNotNull() & F.col("positionid").isNotNull()
        ).select("login", "symbol", "positionid", "action", "time"),
        "time",
    ).drop("time")
    rows = _spread(_anchors_and_halo(x, bin_us, band_us), tasks)
    return (
        with_partners(rows, "positionid", band_us=band_us)
        .where(F.col("_anchor"))
        .groupBy("login")
        .agg((F.sum("_partners") / 2).cast("bigint").alias("paired_deals_30_sec"))
        .where(F.col("paired_deals_30_sec") > 0)
    )


def _oriented(first: Column, c: str) -> tuple[Column, Column]:
    """Column ``c`` of the pair's first and second row, where ``first`` says row a comes first."""
    return (F.when(first, F.col(f"a.{c}")).otherwise(F.col(f"b.{c}")),
            F.when(first, F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")))


def _band_join(x: DataFrame, id_col: str, band_seconds: int) -> DataFrame:
    """All unordered row pairs of one (login, symbol) within the band, each exactly once.

    Bins are as wide as the band, so partners sit in the same or the next
    bin.  The right side is copied to its own and the next bin; same-bin
    matches keep only ``a.id < b.id``.
    """
    band_us = band_seconds * _US
    x = _with_micros(x, "_time").withColumn("_bin", _floor_div(F.col("_t"), band_us))
    a = x.alias("a")
    b = x.withColumn("_shift", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "_jbin", F.col("_bin") + F.col("_shift")).alias("b")
    cond = [
        F.col("a.login") == F.col("b.login"),
        F.col("a.symbol") == F.col("b.symbol"),
        F.col("a._bin") == F.col("b._jbin"),
        (F.col("b._shift") == 1) | (F.col(f"a.{id_col}") < F.col(f"b.{id_col}")),
        F.abs(F.col("a._t") - F.col("b._t")) <= band_us,
    ]
    return a.join(b, cond, "inner")


def mt4_pairs(valid_trades: DataFrame, band_seconds: int = BAND_SECONDS) -> DataFrame:
    """Buy/sell pairs of unmarked MT4 trades, lower ticket first."""
    x = valid_trades.where(
        F.col("cmd").isin(0, 1) & F.col("login").isNotNull() & F.col("symbol").isNotNull()
        & F.col("open_time").isNotNull()
    ).select("login", "ticket", "symbol", "cmd", F.col("open_time").alias("_time"))
    j = _band_join(x, "ticket", band_seconds).where(F.col("a.cmd") != F.col("b.cmd"))
    first = F.col("a.ticket") < F.col("b.ticket")
    t1, t2 = _oriented(first, "ticket")
    c1, c2 = _oriented(first, "cmd")
    o1, o2 = _oriented(first, "_time")
    return j.select(
        F.col("a.login").alias("login"), t1.alias("ticket1"), t2.alias("ticket2"), F.col("a.symbol").alias("symbol"),
        c1.alias("cmd1"), c2.alias("cmd2"), o1.alias("open_time1"), o2.alias("open_time2"),
        F.abs(timefn.seconds_between(F.col("a._time"), F.col("b._time"))).alias("time_diff_sec"),
    )


def mt5_pairs(opens: DataFrame, band_seconds: int = BAND_SECONDS) -> DataFrame:
    """Pairs of opening deals with different positions and actions, lower position first."""
    x = opens.where(
        F.col("login").isNotNull() & F.col("symbol").isNotNull() & F.col("time").isNotNull()
        & F.col("action").isNotNull() & F.col("positionid").isNotNull()
    ).select("login", "deal", "positionid", "symbol", "action", F.col("time").alias("_time"))
    j = _band_join(x, "deal", band_seconds).where(
        (F.col("a.action") != F.col("b.action")) & (F.col("a.positionid") != F.col("b.positionid")))
    first = F.col("a.positionid") < F.col("b.positionid")
    p1, p2 = _oriented(first, "positionid")
    o1, o2 = _oriented(first, "_time")
    a1, a2 = _oriented(first, "action")
    return j.select(
        F.col("a.login").alias("login"), p1.alias("positionid1"), p2.alias("positionid2"),
        o1.alias("open_time1"), o2.alias("open_time2"), F.col("a.symbol").alias("symbol"),
        a1.alias("action1"), a2.alias("action2"),
        F.abs(timefn.seconds_between(F.col("a._time"), F.col("b._time"))).alias("time_diff_sec"),
    )


BURST_GAP_SECONDS = 10
BURST_BIN_SECONDS = 300


def bursts(trades: DataFrame, keys: list[str], gap_seconds: int = BURST_GAP_SECONDS,
           bin_seconds: int = BURST_BIN_SECONDS) -> DataFrame:
    """Gap sessions: maximal runs of one key's trades whose consecutive open times are at most ``gap`` apart.

    ``trades`` has ``keys``, ``open_time`` and ``action``.  A trade time
    starts a session when no trade of its key opened in the ``gap`` before
    it, found from the previous time inside coarse time bins plus a halo from
    the previous bin.  Each trade's session start is the latest start at or
    before it: within its bin from a running maximum, otherwise carried
    from earlier bins through one row per (key, bin).  Nothing gathers a
    whole account in one task.  Returns one row per session of at least two
    trades: keys, burst_start, burst_end, trades, buys, sells.
    """
    if bin_seconds < gap_seconds:
        raise ValueError("bin_seconds must be at least gap_seconds")
    gap_us, bin_us = gap_seconds * _US, bin_seconds * _US
    nn = F.lit(True)
    for k in keys:
        nn = nn & F.col(k).isNotNull()
    x = _with_micros(trades.where(nn & F.col("open_time").isNotNull()), "open_time").select(*keys, "action", "_t")
    t = F.col("_t")
    b = _floor_div(t, bin_us)
    routes = F.filter(F.array(
        F.struct(b.alias("bin"), F.lit(True).alias("anchor")),
        F.when((b + 1) * bin_us - t <= gap_us, F.struct((b + 1).alias("bin"), F.lit(False).alias("anchor"))),
    ), lambda r: r.isNotNull())
    rows = x.withColumn("_r", F.explode(routes)).select(
        *keys, "action", "_t", F.col("_r.bin").alias("_bin"), F.col("_r.anchor").alias("_anchor"))
    part = Window.partitionBy(*keys, "_bin").orderBy("_t")
    previous = F.max("_t").over(part.rangeBetween(Window.unboundedPreceding, -1))
    anchors = rows.withColumn("_start", F.coalesce(F.col("_t") - previous > gap_us, F.lit(True))).where(F.col("_anchor")).drop("_anchor")
    running = F.max(F.when(F.col("_start"), F.col("_t"))).over(part.rangeBetween(Window.unboundedPreceding, 0))
    anchors = anchors.withColumn("_in_bin", running)
    per_bin = anchors.groupBy(*keys, "_bin").agg(F.max(F.when(F.col("_start"), F.col("_t"))).alias("_last"))
    carry = per_bin.withColumn("_carry", F.max("_last").over(
        Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1))).drop("_last")
    joined = anchors.join(carry, [*keys, "_bin"], "left")
    start = F.coalesce(F.col("_in_bin"), F.col("_carry"))
    out = joined.withColumn("_s", start).groupBy(*keys, "_s").agg(
        F.count(F.lit(1)).alias("trades"),
        F.max("_t").alias("_e"),
        F.count(F.when(F.col("action") == 0, 1)).alias("buys"),
        F.count(F.when(F.col("action") == 1, 1)).alias("sells"),
    ).where(F.col("trades") >= 2)
    return out.select(*keys, _micros_to_time("_s").alias("burst_start"), _micros_to_time("_e").alias("burst_end"),
                      "trades", "buys", "sells")


def _micros_to_time(c: str) -> Column:
    return timefn.from_epoch_seconds(F.col(c).cast("decimal(20,0)") / _US)
