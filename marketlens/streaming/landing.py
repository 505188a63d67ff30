"""Streaming forms of the live quote job.

* :func:`start_raw_landing` lands accepted responses in the raw log and
  rejected ones with a reason in a reject table, each row exactly once
  across stops and restarts (file sink plus checkpoint).
* :func:`start_hourly_stream` keeps the hourly series current: a batch adds
  its rows for hours the series has not seen, however late they arrive,
  and a seen hour never gains rows.  The streaming state is the set of
  seen hours, kept per Moscow day; a watermark is not used because it
  would drop late hours.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlens import schemas
from marketlens.functions import timefn
from marketlens.operators import quotes as q
from marketlens.session import new_run_dir
from marketlens.sources import storage
from marketlens.streaming.runner import await_all, read_stream, source_path, write_parquet


def _split(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    c = q.classify(stream)
    day = F.col("date_time").cast("date").alias("day")
    acc = c.where(F.col("reason") == "ok")
    rej = c.where(F.col("reason") != "ok").select("date_time", "http_status", "raw_response", "reason", day)
    return acc, rej


def start_raw_landing(spark: SparkSession, source: str, raw_log: str, rejects: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Starts the two landing queries (accepted rows, rejected rows)."""
    acc, rej = _split(read_stream(spark, source, schemas.RESPONSES, max_files_per_trigger))
    acc = acc.select("date_time", "raw_response", F.col("date_time").cast("date").alias("day"))
    return [
        write_parquet(acc, raw_log, f"{checkpoint}/raw_log", ["day"], available_now),
        write_parquet(rej, rejects, f"{checkpoint}/rejects", ["day"], available_now),
    ]


def _first_batch_wins(key: tuple, batches, state: GroupState):
    """Emits a day's rows for the hours no earlier batch contained; the state is the day's seen hours."""
    pdf = pd.concat(list(batches), ignore_index=True)
    seen = set(state.get[0]) if state.exists else set()
    fresh = pdf[~pdf["_h"].isin(seen)]
    if fresh.empty:
        return
    state.update((sorted(seen | set(fresh["_h"].tolist())),))
    yield fresh[["date_time", "currency_pair", "rate"]]


def start_hourly_stream(spark: SparkSession, source: str, hourly: str, rejects: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Starts the hourly-series query and the reject query."""
    acc, rej = _split(read_stream(spark, source, schemas.RESPONSES, max_files_per_trigger))
    rows = q.normalize(acc).withColumn("_h", timefn.epoch_seconds(F.col("date_time")).cast("bigint")).withColumn(
        "day", F.col("date_time").cast("date"))
    fresh = rows.groupBy("day").applyInPandasWithState(
        _first_batch_wins, "date_time timestamp_ntz, currency_pair string, rate double", "hours array<bigint>",
        "append", GroupStateTimeout.NoTimeout,
    ).withColumn("day", F.col("date_time").cast("date"))
    return [
        write_parquet(fresh, hourly, f"{checkpoint}/hourly", ["day"], available_now),
        write_parquet(rej, rejects, f"{checkpoint}/rejects", ["day"], available_now),
    ]


def raw_landing_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams ``live_responses`` into a raw log until the available input is read; returns the log."""
    out = out_dir or new_run_dir(spark, "raw_landing_stream")
    await_all(start_raw_landing(spark, source_path(spark, tables_dir, "live_responses"), f"{out}/raw_log",
                                f"{out}/raw_rejects", f"{out}/_checkpoints"))
    return storage.read_or_empty(spark, f"{out}/raw_log", schemas.RAW_LOG).select("date_time", "raw_response")


def hourly_quote_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams ``live_responses`` into the hourly series until the available input is read; returns it."""
    out = out_dir or new_run_dir(spark, "hourly_quote_stream")
    await_all(start_hourly_stream(spark, source_path(spark, tables_dir, "live_responses"), f"{out}/hourly",
                                  f"{out}/raw_rejects", f"{out}/_checkpoints"))
    return storage.read_or_empty(spark, f"{out}/hourly", schemas.HOURLY).select("date_time", "currency_pair", "rate")



cloudpickle.register_pickle_by_value(sys.modules[__name__])
