"""Pairs of accounts that held opposite positions side by side.

Two positions mirror each other when different accounts hold opposite sides
of one symbol and both open and close within seconds of each other.  Open
and close time span a plane, which is cut into square cells as wide as the
band.  Partners then lie in the same or a neighbouring cell, so the join
runs on symbol and cell and never compares a symbol's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import timefn
from marketlens.operators import trades as tr

BAND_SECONDS = 30
# A cell and the half of its neighbours that come after it: every two neighbouring cells meet once.
NEIGHBOURS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def closed_positions(mt4_trades: DataFrame, mt4_marks: DataFrame, mt5_deals: DataFrame,
                     mt5_marks: DataFrame) -> DataFrame:
    """Unmarked positions of both platforms that closed at or after their opening.

    Columns: login, symbol, action, open_time, close_time.  An MT5 position
    has the symbol and action of its first opening deal, the lowest deal if
    several opened it at once.
    """
    mt4 = tr.market_orders(tr.unmarked_mt4(mt4_trades, mt4_marks)).select(
        "login", "symbol", F.col("cmd").alias("action"), "open_time", "close_time")
    opening = (F.col("entry") == tr.ENTRY_IN) & F.col("time").isNotNull()
    mt5 = tr.unmarked_mt5(mt5_deals, mt5_marks).groupBy("positionid", "login").agg(
        F.min(F.when(opening, F.struct("time", "deal", "symbol", "action"))).alias("first"),
        F.max(F.when(F.col("entry") == tr.ENTRY_OUT, F.col("time"))).alias("close_time")).select(
        "login", "first.symbol", "first.action", F.col("first.time").alias("open_time"), "close_time")
    return mt4.unionByName(mt5).where(F.col("close_time") >= F.col("open_time"))


def mirrored_pairs(positions: DataFrame, band_seconds: int = BAND_SECONDS) -> DataFrame:
    """Accounts with mirrored positions: login1 < login2, mirrored, first_open, last_open.

    ``mirrored`` counts pairs of positions, so a position counts in each of
    its pairs.  Band edges are included, exact to the microsecond.  Rows with
    a null take no part.  Equal positions of an account are joined once, with
    their number.
    """
    band = band_seconds * timefn.MICROS_PER_SECOND

    def cell(time: str) -> Column:
        return F.floor(F.col(time) / band).cast("long")

    counted = positions.dropna().select(
        "login", "symbol", "action", timefn.epoch_micros(F.col("open_time")).alias("open"),
        timefn.epoch_micros(F.col("close_time")).alias("close"), "open_time").groupBy(
        "login", "symbol", "action", "open", "close").agg(F.count(F.lit(1)).alias("n"), F.first("open_time").alias("at"))
    placed = counted.withColumns({"open_cell": cell("open"), "close_cell": cell("close")})
    steps = F.explode(F.array(*[F.struct(F.lit(o).alias("o"), F.lit(c).alias("c")) for o, c in NEIGHBOURS]))
    a = placed.alias("a")
    b = placed.withColumn("step", steps).withColumns(
        {"open_cell": F.col("open_cell") + F.col("step.o"), "close_cell": F.col("close_cell") + F.col("step.c")}).alias("b")
    same_cell = (F.col("b.step.o") == 0) & (F.col("b.step.c") == 0)
    pairs = a.join(b, [
        F.col("a.symbol") == F.col("b.symbol"), F.col("a.open_cell") == F.col("b.open_cell"),
        F.col("a.close_cell") == F.col("b.close_cell"), F.col("a.action") != F.col("b.action"),
        F.col("a.login") != F.col("b.login"), ~same_cell | (F.col("a.login") < F.col("b.login")),
        F.abs(F.col("a.open") - F.col("b.open")) <= band, F.abs(F.col("a.close") - F.col("b.close")) <= band])
    return pairs.groupBy(F.least("a.login", "b.login").alias("login1"), F.greatest("a.login", "b.login").alias("login2")).agg(
        F.sum(F.col("a.n") * F.col("b.n")).alias("mirrored"),
        F.min(F.least("a.at", "b.at")).alias("first_open"), F.max(F.greatest("a.at", "b.at")).alias("last_open"))
