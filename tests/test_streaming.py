"""Streams over split input, several batches, a restart and rows repeated in later batches."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.plans import quotes, surveillance
from marketlens.sources.tables import read_table
from marketlens.streaming import landing, trades
from marketlens.streaming.runner import await_all
from tests.helpers import assert_same_rows, data_root, spark_rows


def _first_files(df, folder: str, parts: int, seed: int):
    """Writes ``df`` in shuffled order as ``parts`` files."""
    df.orderBy(F.rand(seed)).repartition(parts).write.mode("overwrite").parquet(folder)


def _repeat_files(df, folder: str, seed: int):
    """Adds a later file repeating a sample of the rows already written."""
    df.sample(fraction=0.1, seed=seed).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def odd_dir():
    return f"{data_root()}/odd"


def test_short_trade_stream_restart(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-short-")
    src = read_table(spark, odd_dir, "mt4_trades")
    _first_files(src, f"{work}/in", 4, 1)
    marks = read_table(spark, odd_dir, "mt4_marks")

    def start():
        return [trades.start_short_trade_stream(spark, f"{work}/in", marks, f"{work}/out", f"{work}/ck", 1)]
    await_all(start())
    _repeat_files(src, f"{work}/in", 1)
    await_all(start())
    got = spark_rows(trades.short_counts(spark, f"{work}/out"))
    assert_same_rows(got, spark_rows(surveillance.mt4_short_trade_counts(spark, odd_dir)))


def test_opposite_pair_stream_restart(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-pairs-")
    src = read_table(spark, odd_dir, "mt5_deals")
    _first_files(src, f"{work}/in", 5, 2)

    def start():
        return [trades.start_opposite_pair_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ck",
                                                  max_files_per_trigger=1)]
    await_all(start())
    _repeat_files(src, f"{work}/in", 2)
    await_all(start())
    got = spark_rows(trades.pair_counts(spark, f"{work}/out"))
    assert_same_rows(got, spark_rows(surveillance.mt5_opposite_pair_counts(spark, odd_dir)))


def test_coordinated_pair_stream_restart(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-coord-")
    t4, t5 = read_table(spark, odd_dir, "mt4_trades"), read_table(spark, odd_dir, "mt5_deals")
    _first_files(t4, f"{work}/mt4", 3, 3)
    _first_files(t5, f"{work}/mt5", 3, 4)
    m4, m5 = read_table(spark, odd_dir, "mt4_marks"), read_table(spark, odd_dir, "mt5_marks")

    def start():
        return [trades.start_coordinated_pairs_stream(spark, f"{work}/mt4", f"{work}/mt5", m4, m5,
                                                      f"{work}/out", f"{work}/ck", max_files_per_trigger=1)]
    await_all(start())
    _repeat_files(t4, f"{work}/mt4", 3)
    _repeat_files(t5, f"{work}/mt5", 4)
    await_all(start())
    got = spark_rows(trades.coordinated_from(spark, f"{work}/out"))
    assert_same_rows(got, spark_rows(surveillance.coordinated_pairs(spark, odd_dir)))


def test_raw_landing_stream_restart(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-landing-")
    live = read_table(spark, odd_dir, "live_responses")
    _first_files(live, f"{work}/in", 4, 5)

    def start():
        return landing.start_raw_landing(spark, f"{work}/in", f"{work}/raw", f"{work}/rej", f"{work}/ck", 1)
    await_all(start())
    await_all(start())  # a restart with no new input lands nothing more
    got = spark_rows(spark.read.parquet(f"{work}/raw").select("date_time", "raw_response"))
    assert_same_rows(got, spark_rows(quotes.live_quote_landing(spark, odd_dir)))
    n_in = live.count()
    n_rej = spark.read.parquet(f"{work}/rej").count()
    assert len(got[1]) + n_rej == n_in


def test_hourly_stream_first_batch_wins(spark):
    work = tempfile.mkdtemp(prefix="stream-hourly-")

    # Made-up live responses for the test: two fetches of one hour, then a late third, then a new hour.
    def body(ts, rate):
        return f'{{"success": true, "timestamp": {ts}, "source": "BTC", "quotes": {{"BTCUSD": {rate}}}}}'
    t0 = 1704067200  # 2024-01-01 00:00:00 UTC, 03:00 in Moscow
    first = [(dt.datetime(2024, 1, 1, 3, 5), 200, body(t0 + 60, 1.0)),
             (dt.datetime(2024, 1, 1, 3, 6), 200, body(t0 + 120, 2.0)),
             (dt.datetime(2024, 1, 1, 3, 7), 500, None)]
    second = [(dt.datetime(2024, 1, 1, 9, 0), 200, body(t0 + 300, 3.0)),
              (dt.datetime(2024, 1, 1, 9, 1), 200, body(t0 + 3600, 4.0))]
    spark.createDataFrame(first, schemas.RESPONSES).coalesce(1).write.parquet(f"{work}/in")

    def start():
        return landing.start_hourly_stream(spark, f"{work}/in", f"{work}/hourly", f"{work}/rej", f"{work}/ck")
    await_all(start())
    spark.createDataFrame(second, schemas.RESPONSES).coalesce(1).write.mode("append").parquet(f"{work}/in")
    await_all(start())
    got = spark_rows(spark.read.parquet(f"{work}/hourly").select("date_time", "currency_pair", "rate"))
    h3, h4 = dt.datetime(2024, 1, 1, 3), dt.datetime(2024, 1, 1, 4)
    assert_same_rows(got, (["date_time", "currency_pair", "rate"],
                           [(h3, "BTCUSD", 1.0), (h3, "BTCUSD", 2.0), (h4, "BTCUSD", 4.0)]))
    assert spark.read.parquet(f"{work}/rej").count() == 1


def test_hourly_stream_single_batch_is_whole_series(spark, odd_dir):
    got = spark_rows(landing.hourly_quote_stream(spark, odd_dir))
    assert_same_rows(got, spark_rows(quotes.hourly_series(spark, odd_dir)))


def test_only_slots_with_a_heavy_account_are_compared(monkeypatch):
    """Made-up trades in two batches: the second one completes a slot, all others hold one trade."""
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    compared = []
    whole = trades.opposite_counts
    monkeypatch.setattr(trades, "opposite_counts", lambda *a: compared.append(len(a[0])) or whole(*a))
    single = [(f"s{i}", i, i % 2, 30 * i, "A") for i in range(1, 500)]
    first = [(f"a{i}", 1, 0, 0, "A") for i in range(3)] + [(f"b{i}", 2, 1, 0, "A") for i in range(3)]
    state, fn = State(), trades._emit_crossings(10)
    columns = list(trades._SLOT_COLS)
    assert list(fn((0, 0), iter([pd.DataFrame(single + first, columns=columns)]), state)) == []
    assert compared == []
    out = list(fn((0, 0), iter([pd.DataFrame([("a3", 1, 0, 0, "A"), first[0]], columns=columns)]), state))
    assert [tuple(r) for df in out for r in df.itertuples(index=False)] == [(1, 2)]
    assert compared == [6, 7]
