"""What scheduled runs would have seen, and when, without running them one by one.

A quote run appends the responses fetched up to then whose hour the series
lacks.  So each response belongs to the first run at or after its fetch, and
an hour consists of the responses of the first run that saw it.  A daily run
appends the series' days after the history's latest.  So a day is added by
the first daily run that sees it, unless an earlier run added a later day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import timefn
from marketlens.operators import quotes as q

QUOTE_RUNS = (3 * 3600, 120)  # every three hours, two minutes past
DAILY_RUNS = (86_400, 22 * 3600)


def run_at_or_after(seconds: Column, schedule: tuple[int, int]) -> Column:
    """The first run at or after a time, both in seconds since the epoch; ``schedule`` is period and first run."""
    period, first = schedule
    return F.ceil((seconds - first) / period).cast("long") * period + first


def frozen_averages(normalized: DataFrame, history: DataFrame, start: dt.date) -> DataFrame:
    """Every daily average that the scheduled runs would have appended to ``history``.

    ``normalized`` holds the accepted quotes with ``fetched_at``.  Daily runs
    begin on ``start``.  Columns: date, currency_pair, added_at; quotes and
    rate of the series at that moment; all_quotes and all_rate over all
    accepted responses.  Rates are exact means, rounded half to even.
    """
    rows = normalized.select("date_time", "currency_pair", "rate", F.col("date_time").cast("date").alias("date"),
                             run_at_or_after(timefn.epoch_seconds(F.col("fetched_at")), QUOTE_RUNS).alias("run"))
    hours = rows.groupBy("date_time").agg(F.min("run").alias("first_run"))
    opening = int((dt.datetime.combine(start, dt.time(22)) - dt.datetime(1970, 1, 1)).total_seconds())
    days = hours.groupBy(F.col("date_time").cast("date").alias("date")).agg(F.min("first_run").alias("seen"))
    days = days.select("date", F.greatest(run_at_or_after(F.col("seen"), DAILY_RUNS), F.lit(opening)).alias("added"))
    latest = F.max("date").over(Window.orderBy("added").rangeBetween(Window.unboundedPreceding, -1))  # a row per day
    days = days.withColumn("latest", latest).where(
        (F.col("date") > q.high_water_mark(history)) & F.coalesce(F.col("date") > F.col("latest"), F.lit(True)))
    known = (F.col("run") == F.col("first_run")) & (F.col("run") <= F.col("added"))
    return rows.join(days, "date").join(hours, "date_time").groupBy("date", "currency_pair", "added").agg(
        F.count_if(known).alias("quotes"),
        q.round_half_even(q.exact_mean(F.when(known, F.col("rate")))).alias("rate"),
        F.count(F.lit(1)).alias("all_quotes"),
        q.round_half_even(q.exact_mean(F.col("rate"))).alias("all_rate"),
    ).where(F.col("quotes") > 0).select(
        "date", "currency_pair", timefn.from_epoch_seconds(F.col("added")).alias("added_at"), "quotes", "rate",
        "all_quotes", "all_rate")
