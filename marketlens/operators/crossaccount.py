"""Accounts that trade opposite sides of one symbol in the same 30-second slot.

A match is two open trades of different accounts with equal slot and
symbol and different actions.  Matches are counted per (account pair,
slot, symbol); a group above a threshold marks the pair as coordinated.

Counting never lists the matches.  Trades are first counted per (slot,
symbol, account, action); a pair's matches in a slot are then
``N1 * N2 - sum_a n1(a) * n2(a)`` for totals ``N`` and per-action counts
``n``.  Only account pairs whose totals could beat the threshold are
joined: with ``N1 * N2 <= T`` no pair can qualify, so "heavy" accounts
(``N >= floor(sqrt(T)) + 1``) are joined with heavy accounts and with the
light accounts whose total is large enough for that heavy account, through
an equi-join on a tier column.  Nothing is compared within a slot that
could not qualify, and slots without a heavy account are dropped before
their trades are counted by action.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH_THRESHOLD = 10


def _matchable(open_trades: DataFrame) -> DataFrame:
    return open_trades.where(
        F.col("time_bucket").isNotNull() & F.col("symbol").isNotNull() & F.col("action").isNotNull()
        & F.col("login").isNotNull())


def slot_profiles(open_trades: DataFrame, account: Column) -> DataFrame:
    """Per (time_bucket, symbol, account): total open trades and a map action -> count.

    Rows without slot, symbol, action or account take no part in matches.
    """
    x = _matchable(open_trades).withColumn("_acct", account)
    per_action = x.groupBy("time_bucket", "symbol", "_acct", "action").agg(F.count(F.lit(1)).alias("_n"))
    return per_action.groupBy("time_bucket", "symbol", "_acct").agg(
        F.sum("_n").cast("bigint").alias("_total"),
        F.map_from_entries(F.collect_list(F.struct("action", "_n"))).alias("_by_action"),
    )


def heavy_minimum(threshold: int) -> int:
    """Smallest slot total an account needs for some partner to give more than ``threshold`` matches."""
    return math.isqrt(threshold) + 1


def in_busy_slots(open_trades: DataFrame, account: Column, threshold: int) -> DataFrame:
    """Open trades of the slots and symbols in which some account is heavy.

    Slots and accounts are told apart by hashes, which keeps this first count
    small; a shared hash only lets a slot more through.  Trades are dealt out
    before they are counted, so that no task holds these counts beside the
    tables that removed repeated trades.
    """
    x = _matchable(open_trades).withColumn("_slot", F.xxhash64("time_bucket", "symbol"))
    busy = x.select("_slot", F.xxhash64(account).alias("_who")).repartition("_slot", "_who").groupBy("_slot", "_who").agg(
        F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= heavy_minimum(threshold)).select("_slot")
    return x.join(busy, "_slot", "left_semi").drop("_slot")


def qualifying_groups(open_trades: DataFrame, account: Column, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """(_acct1, _acct2, time_bucket, symbol, pair_count) for groups with more than ``threshold`` matches.

    ``account`` is an orderable column naming the account (a login, or a
    struct of platform and login); ``_acct1 < _acct2``.
    """
    k0 = heavy_minimum(threshold)
    prof = slot_profiles(in_busy_slots(open_trades, account, threshold), account)
    # A heavy account with total N needs a partner total of at least floor(T / N) + 1.
    need = F.floor(F.lit(threshold) / F.col("_total")).cast("int") + 1
    probe = (
        prof.where(F.col("_total") >= k0)
        .withColumn("_tier", F.explode(F.filter(F.sequence(F.lit(1), F.lit(k0)), lambda t: t >= need)))
        .select("time_bucket", "symbol", "_tier", F.col("_acct").alias("_pa"),
                F.col("_total").alias("_pn"), F.col("_by_action").alias("_pm"))
    )
    partner = prof.select(
        "time_bucket", "symbol", F.least(F.col("_total"), F.lit(k0)).cast("int").alias("_tier"),
        F.col("_acct").alias("_qa"), F.col("_total").alias("_qn"), F.col("_by_action").alias("_qm"))
    # Heavy-heavy pairs meet from both sides; keep the one probed by the lower account.
    pairs = probe.join(partner, ["time_bucket", "symbol", "_tier"]).where(
        (F.col("_pa") != F.col("_qa")) & ((F.col("_tier") < k0) | (F.col("_pa") < F.col("_qa"))))
    same_action = F.aggregate(
        F.map_keys(F.col("_pm")), F.lit(0).cast("bigint"),
        lambda acc, k: acc + F.col("_pm")[k] * F.coalesce(F.try_element_at(F.col("_qm"), k), F.lit(0).cast("bigint")),
    )
    counted = pairs.select(
        F.least("_pa", "_qa").alias("_acct1"),
        F.greatest("_pa", "_qa").alias("_acct2"),
        "time_bucket",
        "symbol",
        (F.col("_pn") * F.col("_qn") - same_action).cast("bigint").alias("pair_count"),
    )
    return counted.where(F.col("pair_count") > threshold)


def account_pair_bucket_counts(open_trades: DataFrame, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """Qualifying (login1, login2, time_bucket, symbol, pair_count); platforms merge on login."""
    g = qualifying_groups(open_trades, F.col("login"), threshold)
    return g.select(F.col("_acct1").alias("login1"), F.col("_acct2").alias("login2"),
                    "time_bucket", "symbol", "pair_count")


def coordinated_pairs(open_trades: DataFrame, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """Distinct (login1, login2) with any group above ``threshold``."""
    return account_pair_bucket_counts(open_trades, threshold).select("login1", "login2").distinct()


def platform_aware_pairs(open_trades: DataFrame, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """Distinct account pairs where an account is (platform, login), ordered by platform then login."""
    g = qualifying_groups(open_trades, F.struct("platform", "login"), threshold)
    return g.select(
        F.col("_acct1.platform").alias("platform1"), F.col("_acct1.login").alias("login1"),
        F.col("_acct2.platform").alias("platform2"), F.col("_acct2.login").alias("login2"),
    ).distinct()


def pair_evidence(bucket_counts: DataFrame) -> DataFrame:
    """Per coordinated login pair: qualifying slots, their matches, symbols (comma-joined), and first and last slot."""
    return bucket_counts.groupBy("login1", "login2").agg(
        F.count(F.lit(1)).alias("slots"),
        F.sum("pair_count").cast("bigint").alias("matches"),
        F.max("pair_count").cast("bigint").alias("max_slot_matches"),
        F.array_join(F.array_sort(F.collect_set("symbol")), ",").alias("symbols"),
        F.min("time_bucket").alias("first_slot"),
        F.max("time_bucket").alias("last_slot"),
    )


def pair_overlap(open_trades: DataFrame, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """Login pairs coordinated with equal logins merged, with accounts kept per platform, or both.

    A platform-aware pair counts for (login1, login2) when its two accounts
    have different logins; a login matching itself across platforms is not a
    pair of logins.  Columns: login1 < login2, merged, platform_aware.
    """
    merged = coordinated_pairs(open_trades, threshold).withColumn("merged", F.lit(True))
    aware = platform_aware_pairs(open_trades, threshold).where(F.col("login1") != F.col("login2")).select(
        F.least("login1", "login2").alias("login1"), F.greatest("login1", "login2").alias("login2")).distinct() \
        .withColumn("platform_aware", F.lit(True))
    j = merged.join(aware, ["login1", "login2"], "full")
    return j.select("login1", "login2", F.coalesce("merged", F.lit(False)).alias("merged"),
                    F.coalesce("platform_aware", F.lit(False)).alias("platform_aware"))


def partner_counts(bucket_counts: DataFrame) -> DataFrame:
    """Per login in any qualifying group: distinct partners, groups and summed matches."""
    sides = bucket_counts.select(F.col("login1").alias("login"), F.col("login2").alias("_other"), "pair_count") \
        .unionByName(bucket_counts.select(F.col("login2").alias("login"), F.col("login1").alias("_other"), "pair_count"))
    return sides.groupBy("login").agg(
        F.count_distinct("_other").alias("partners"),
        F.count(F.lit(1)).alias("groups"),
        F.sum("pair_count").cast("bigint").alias("matches"),
    )


def cross_account_matches(open_trades: DataFrame) -> DataFrame:
    """Every match, listed: one row per pair of open trades of two logins in one slot and symbol.

    The output is the match list itself, so this is an equi-join on
    (time_bucket, symbol); adaptive execution splits skewed slots.
    """
    x = open_trades.where(
        F.col("time_bucket").isNotNull() & F.col("symbol").isNotNull() & F.col("action").isNotNull()
        & F.col("login").isNotNull()
    ).select("login", "platform", "trade_id", "open_time", "action", "time_bucket", "symbol")
    a, b = x.alias("a"), x.alias("b")
    j = a.join(b, [F.col("a.time_bucket") == F.col("b.time_bucket"), F.col("a.symbol") == F.col("b.symbol"),
                   F.col("a.login") < F.col("b.login"), F.col("a.action") != F.col("b.action")])
    cols = []
    for side, n in (("a", "1"), ("b", "2")):
        cols += [F.col(f"{side}.{c}").alias(f"{c}{n}") for c in ("login", "platform", "trade_id", "open_time", "action")]
    return j.select(*cols, F.col("a.time_bucket").alias("time_bucket"), F.col("a.symbol").alias("symbol"))
