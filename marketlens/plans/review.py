"""Review jobs over the four trade tables: mirrored accounts and the work list for new marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import candidates, mirrored
from marketlens.sources.tables import read_trades


def mirrored_account_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login pairs that held opposite positions in one symbol, opened and closed within 30 s of each other."""
    return mirrored.mirrored_pairs(mirrored.closed_positions(**read_trades(spark, tables_dir)))


def trade_mark_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades without a flagging mark that meet a surveillance rule, with the rules they meet."""
    return candidates.mark_candidates(**read_trades(spark, tables_dir))
