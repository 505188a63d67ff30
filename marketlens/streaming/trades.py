"""Streaming forms of the trade-surveillance metrics.

Trades and deals arrive as Parquet file streams in any order and any batch
split; marks are static tables.  Every query writes an append-only fact
table through the file sink, and its checkpoint (offsets plus state) makes
a restart lose and repeat nothing.  The per-account figures are
aggregations over those fact tables, so they are exact whatever the batch
boundaries were.

* Short MT4 trades: a stateless filter and an anti join with the flagged
  tickets, then de-duplication on the ticket (state: one key per short
  trade), appended as the qualifying trades.
* MT5 opposite openings: deals are counted per (login, symbol, time bin)
  cell with a halo of the next bin's early deals; a stateful group (a hash
  bucket of accounts and one day) keeps its cells' deals and pair counts
  so far, and each batch appends the counts' increments.  A pair is
  counted in the bin of its earlier deal, so late deals pair with anything
  already seen.
* Coordinated accounts: open trades of both platforms are grouped by a
  hash bucket of the symbol and the day; the group keeps its trades and
  appends an account pair when its match count in one (symbol, slot) cell
  first rises above the threshold.

No watermark is used: the rules accept data however late it arrives, so
state grows with the number of distinct trades.  On a cluster use the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlens import schemas
from marketlens.functions import timefn
from marketlens.operators import bandpairs, crossaccount
from marketlens.operators import trades as tr
from marketlens.session import new_run_dir
from marketlens.sources import storage
from marketlens.sources.tables import read_table
from marketlens.streaming.pairstate import band_pairs_per_cell, opposite_counts
from marketlens.streaming.runner import await_all, read_stream, source_path, write_parquet

# Time bin of one pair-counting cell.  Cells are grouped for the state by a hash bucket and a day, so
# that one Python call per batch serves many cells while every group stays bounded by time.
STREAM_BIN_SECONDS = 3600

INCREMENTS_SCHEMA = T.StructType([T.StructField("login", T.IntegerType()), T.StructField("increment", T.LongType())])
PAIRS_SCHEMA = T.StructType([T.StructField("login1", T.IntegerType()), T.StructField("login2", T.IntegerType())])


# ---------------------------------------------------------------- short MT4 trades

def start_short_trade_stream(spark: SparkSession, trades_source: str, marks: DataFrame, out: str,
                             checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Appends unmarked MT4 trades held under a minute, each ticket once."""
    s = read_stream(spark, trades_source, schemas.MT4_TRADES, max_files_per_trigger)
    short = s.where(tr.is_short_hold(F.col("open_time"), F.col("close_time")))
    kept = short.join(tr.flagged_keys(marks, "ticket"), "ticket", "left_anti").dropDuplicates(["ticket"])
    return write_parquet(kept.select(*schemas.MT4_TRADES.fieldNames()), out, checkpoint)


def short_counts(spark: SparkSession, out: str) -> DataFrame:
    return tr.short_trade_counts(storage.read_or_empty(spark, out, schemas.MT4_TRADES), "ticket")


# ---------------------------------------------------------------- MT5 opposite openings

PAIR_STATE = ("login array<int>, symbol array<string>, bin array<bigint>, deal array<bigint>, t array<bigint>, "
              "action array<int>, pos array<bigint>, anchor array<boolean>, "
              "k_login array<int>, k_symbol array<string>, k_bin array<bigint>, k_pairs array<bigint>")

_PAIR_COLS = ("login", "symbol", "_bin", "deal", "_t", "action", "positionid", "_anchor")
_PAIR_DTYPES = {"login": "int64", "symbol": "object", "_bin": "int64", "deal": "int64", "_t": "int64",
                "action": "int64", "positionid": "int64", "_anchor": "bool"}


def _count_new_pairs(band_us: int):
    """State function of one (account bucket, day) group holding many (login, symbol, bin) cells."""
    def fn(key: tuple, batches, state: GroupState):
        pdf = pd.concat(list(batches), ignore_index=True).drop_duplicates(["deal", "_bin"])
        if state.exists:
            st = [list(x) for x in state.get]
        else:
            st = [[] for _ in range(12)]
        old = pd.DataFrame(dict(zip(_PAIR_COLS, st[:8])), columns=list(_PAIR_COLS))
        seen = set(zip(old["deal"], old["_bin"]))
        pdf = pdf[[(d, b) not in seen for d, b in zip(pdf["deal"], pdf["_bin"])]]
        if pdf.empty:
            return
        totals = {(lg, sy, b): n for lg, sy, b, n in zip(st[8], st[9], st[10], st[11])}
        # Concrete dtypes, so that the state stores plain Python ints (numpy scalars would be lost).
        cells = pd.concat([old, pdf[list(_PAIR_COLS)]], ignore_index=True).astype(_PAIR_DTYPES)
        cid = cells.groupby(["login", "symbol", "_bin"], sort=False).ngroup().to_numpy(np.int64)
        now = band_pairs_per_cell(cid, cells["_t"].to_numpy(np.int64), cells["deal"].to_numpy(np.int64),
                                  cells["action"].to_numpy(np.int64), cells["positionid"].to_numpy(np.int64),
                                  cells["_anchor"].to_numpy(bool), band_us)
        first = np.unique(cid, return_index=True)[1]
        keys = list(zip(cells["login"].to_numpy()[first].tolist(), cells["symbol"].to_numpy()[first].tolist(),
                        cells["_bin"].to_numpy()[first].tolist()))
        increments = {}
        for k, total in zip(keys, now.tolist()):
            before = totals.get(k, 0)
            if total != before:
                increments[k[0]] = increments.get(k[0], 0) + total - before
        state.update(tuple(cells[c].tolist() for c in _PAIR_COLS) + (
            [k[0] for k in keys], [k[1] for k in keys], [k[2] for k in keys], now.tolist()))
        if increments:
            yield pd.DataFrame({"login": list(increments), "increment": list(increments.values())})
    return fn


def start_opposite_pair_stream(spark: SparkSession, deals_source: str, out: str, checkpoint: str,
                               band_seconds: int = bandpairs.BAND_SECONDS, bin_seconds: int = STREAM_BIN_SECONDS,
                               max_files_per_trigger: int | None = None,
                               account_buckets: int | None = None) -> StreamingQuery:
    """Appends increments of each login's MT5 opposite-opening pair count (marks ignored).

    Deals are counted per (login, symbol, bin) cell; cells are grouped for the
    state by (hash bucket of login and symbol, day), so one Python call
    serves many small cells.  ``account_buckets`` defaults to the session's
    shuffle partitions, so a group holds about 1/that of a day's deals.
    """
    if bin_seconds < band_seconds:
        raise ValueError("bin_seconds must be at least band_seconds")
    buckets = account_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    band_us, bin_us = band_seconds * timefn.MICROS_PER_SECOND, bin_seconds * timefn.MICROS_PER_SECOND
    s = read_stream(spark, deals_source, schemas.MT5_DEALS, max_files_per_trigger)
    o = tr.opening_deals(s).where(
        F.col("login").isNotNull() & F.col("symbol").isNotNull() & F.col("time").isNotNull()
        & F.col("action").isNotNull() & F.col("positionid").isNotNull()
    ).select("login", "symbol", "positionid", "action", "deal", timefn.epoch_micros(F.col("time")).alias("_t"))
    b = F.floor(F.col("_t") / bin_us).cast("bigint")
    # A deal is an anchor in its own bin and, near the bin start, a partner in the previous bin.
    routes = F.filter(F.array(
        F.struct(b.alias("bin"), F.lit(True).alias("anchor")),
        F.when(F.col("_t") - b * bin_us <= band_us, F.struct((b - 1).alias("bin"), F.lit(False).alias("anchor"))),
    ), lambda x: x.isNotNull())
    rows = o.withColumn("_r", F.explode(routes)).select(
        "login", "symbol", "positionid", "action", "deal", "_t",
        F.col("_r.bin").alias("_bin"), F.col("_r.anchor").alias("_anchor"))
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("login", "symbol"), F.lit(buckets))).withColumn(
        "_day", F.floor(F.col("_bin") * bin_seconds / 86400).cast("bigint"))
    inc = rows.groupBy("_bucket", "_day").applyInPandasWithState(
        _count_new_pairs(band_us), INCREMENTS_SCHEMA, PAIR_STATE, "append", GroupStateTimeout.NoTimeout)
    return write_parquet(inc, out, checkpoint)


def pair_counts(spark: SparkSession, out: str) -> DataFrame:
    inc = storage.read_or_empty(spark, out, INCREMENTS_SCHEMA)
    return inc.groupBy("login").agg(F.sum("increment").cast("bigint").alias("paired_deals_30_sec")).where(
        F.col("paired_deals_30_sec") > 0)


# ---------------------------------------------------------------- coordinated accounts

SLOT_STATE = "uid array<string>, login array<int>, action array<int>, slot array<bigint>, symbol array<string>"

_SLOT_COLS = ("uid", "login", "action", "_slot", "symbol")
_SLOT_DTYPES = {"uid": "object", "login": "int64", "action": "int64", "_slot": "int64", "symbol": "object"}


def _emit_crossings(threshold: int):
    """State function of one (symbol bucket, day) group holding many (symbol, slot) cells."""
    heavy = crossaccount.heavy_minimum(threshold)

    def fn(key: tuple, batches, state: GroupState):
        pdf = pd.concat(list(batches), ignore_index=True).drop_duplicates("uid")
        st = [list(x) for x in state.get] if state.exists else [[] for _ in _SLOT_COLS]
        old = pd.DataFrame(dict(zip(_SLOT_COLS, st)), columns=list(_SLOT_COLS)).astype(_SLOT_DTYPES)
        pdf = pdf[~pdf["uid"].isin(set(old["uid"].tolist()))][list(_SLOT_COLS)].astype(_SLOT_DTYPES)
        if pdf.empty:
            return
        both = pd.concat([old, pdf], ignore_index=True).astype(_SLOT_DTYPES)
        # Only cells with a heavy account and new trades can have a pair that crosses now.
        cell = both.groupby(["symbol", "_slot"], sort=False).ngroup().to_numpy()
        is_new = np.arange(len(both)) >= len(old)
        busy = both.groupby([cell, "login"], sort=False)["_slot"].transform("size").to_numpy() >= heavy
        open_cells = np.isin(cell, np.intersect1d(cell[busy], cell[is_new]))
        crossed = set()
        for _, g in both[["login", "action"]].assign(new=is_new)[open_cells].groupby(cell[open_cells], sort=False):
            logins, actions, was = g["login"].to_numpy(), g["action"].to_numpy(), ~g["new"].to_numpy()
            before = opposite_counts(logins[was], actions[was], threshold, heavy)
            after = opposite_counts(logins, actions, threshold, heavy)
            crossed |= {p for p, n in after.items() if n > threshold and before.get(p, 0) <= threshold}
        state.update(tuple(both[c].tolist() for c in _SLOT_COLS))
        if crossed:
            yield pd.DataFrame(sorted(crossed), columns=["login1", "login2"])
    return fn


def start_coordinated_pairs_stream(spark: SparkSession, mt4_source: str, mt5_source: str, mt4_marks: DataFrame,
                                   mt5_marks: DataFrame, out: str, checkpoint: str,
                                   threshold: int = crossaccount.MATCH_THRESHOLD,
                                   max_files_per_trigger: int | None = None,
                                   symbol_buckets: int | None = None) -> StreamingQuery:
    """Appends login pairs as soon as one of their slot and symbol groups passes ``threshold`` matches.

    Open trades are grouped for the state by (hash bucket of symbol, day);
    ``symbol_buckets`` defaults to the session's shuffle partitions.
    """
    buckets = symbol_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    t4 = tr.market_orders(read_stream(spark, mt4_source, schemas.MT4_TRADES, max_files_per_trigger))
    t4 = t4.join(tr.flagged_keys(mt4_marks, "ticket"), "ticket", "left_anti").select(
        "login", F.col("cmd").alias("action"), "open_time", "symbol",
        F.concat(F.lit("MT4:"), F.col("ticket").cast("string")).alias("uid"))
    flagged5 = tr.flagged_keys(mt5_marks, "positionid")
    nothing_flagged = flagged5.isEmpty()  # the marks are static, so this is fixed for the stream
    t5 = tr.opening_deals(read_stream(spark, mt5_source, schemas.MT5_DEALS, max_files_per_trigger)).join(
        flagged5, "positionid", "left_anti")
    if not nothing_flagged:
        t5 = t5.where(F.col("positionid").isNotNull())
    t5 = t5.select("login", "action", F.col("time").alias("open_time"), "symbol",
                   F.concat(F.lit("MT5:"), F.col("deal").cast("string")).alias("uid"))
    slot = timefn.epoch_seconds(timefn.floor_to_seconds(F.col("open_time"), 30)).cast("bigint")
    u = t4.unionByName(t5).withColumn("_slot", slot).where(
        F.col("_slot").isNotNull() & F.col("symbol").isNotNull() & F.col("action").isNotNull()
        & F.col("login").isNotNull())
    u = u.withColumn("_bucket", F.pmod(F.xxhash64("symbol"), F.lit(buckets))).withColumn(
        "_day", F.floor(F.col("_slot") / 86400).cast("bigint"))
    pairs = u.select("_bucket", "_day", "symbol", "_slot", "login", "action", "uid").groupBy(
        "_bucket", "_day").applyInPandasWithState(
        _emit_crossings(threshold), PAIRS_SCHEMA, SLOT_STATE, "append", GroupStateTimeout.NoTimeout)
    return write_parquet(pairs, out, checkpoint)


def coordinated_from(spark: SparkSession, out: str) -> DataFrame:
    return storage.read_or_empty(spark, out, PAIRS_SCHEMA).distinct()


# ---------------------------------------------------------------- jobs over an input folder

def streaming_short_trade_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the short-trade stream over the available ``mt4_trades`` files; returns per-login counts."""
    out = out_dir or new_run_dir(spark, "short_trade_stream")
    q = start_short_trade_stream(spark, source_path(spark, tables_dir, "mt4_trades"),
                                 read_table(spark, tables_dir, "mt4_marks"), f"{out}/short_trades",
                                 f"{out}/_checkpoints/short_trades")
    await_all([q])
    return short_counts(spark, f"{out}/short_trades")


def streaming_opposite_pair_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the MT5 opposite-opening stream over the available ``mt5_deals`` files; returns per-login counts."""
    out = out_dir or new_run_dir(spark, "opposite_pair_stream")
    q = start_opposite_pair_stream(spark, source_path(spark, tables_dir, "mt5_deals"), f"{out}/pair_increments",
                                   f"{out}/_checkpoints/pairs")
    await_all([q])
    return pair_counts(spark, f"{out}/pair_increments")


def streaming_coordinated_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the coordinated-accounts stream over the available trade files; returns the login pairs."""
    out = out_dir or new_run_dir(spark, "coordinated_stream")
    q = start_coordinated_pairs_stream(
        spark, source_path(spark, tables_dir, "mt4_trades"), source_path(spark, tables_dir, "mt5_deals"),
        read_table(spark, tables_dir, "mt4_marks"), read_table(spark, tables_dir, "mt5_marks"),
        f"{out}/pairs", f"{out}/_checkpoints/pairs")
    await_all([q])
    return coordinated_from(spark, f"{out}/pairs")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
