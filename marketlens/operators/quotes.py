"""Quote operators: response validation, normalisation, history backfill and daily roll-ups.

Inputs are landed HTTP responses ``(date_time, http_status, raw_response)``
with the fetch time in Moscow wall time.  A live body carries one quote,
``{"success": true, "timestamp": <UTC epoch s>, "source": "BTC",
"quotes": {"BTCUSD": 61948.97}}``; a date-range body carries
``"quotes": {"yyyy-MM-dd": {"BTCUSD": rate, ...}, ...}``.  The wanted pair
is always the source followed by ``USD``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import payload as pl
from marketlens.functions import timefn

BACKFILL_DAYS = 180
ROUND_DIGITS = 2
REASON_NON_OBJECT_DAY = "non_object_day"
LATE_FETCH_SECONDS = 3600
# Rates are summed in this decimal type: 28 integer digits, 10 fraction digits.
MEAN_DECIMAL = "decimal(38,10)"


# ---------------------------------------------------------------- validation

def classify(responses: DataFrame) -> DataFrame:
    """Adds ``_v`` (the parsed body) and ``reason`` (first failed rule, or ``'ok'``)."""
    v = responses.withColumn("_v", pl.parse(F.col("raw_response")))
    return v.withColumn("reason", pl.response_reason(F.col("http_status"), F.col("raw_response"), F.col("_v")))


def validation(responses: DataFrame) -> DataFrame:
    """One row per response: date_time, http_status, accepted, reason."""
    c = classify(responses)
    return c.select("date_time", "http_status", (F.col("reason") == pl.REASON_OK).alias("accepted"), "reason")


def accepted(responses: DataFrame) -> DataFrame:
    """Accepted responses, with ``_v``."""
    return classify(responses).where(F.col("reason") == pl.REASON_OK).drop("reason")


def rejected(responses: DataFrame) -> DataFrame:
    """Rejected responses: date_time, http_status, raw_response, reason."""
    return classify(responses).where(F.col("reason") != pl.REASON_OK).select(
        "date_time", "http_status", "raw_response", "reason")


def rejection_summary(responses: DataFrame) -> DataFrame:
    """Rejected responses per Moscow fetch day and reason."""
    return rejected(responses).groupBy(F.col("date_time").cast("date").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("responses"))


# ---------------------------------------------------------------- live payloads

def _with_v(rows: DataFrame) -> DataFrame:
    return rows if "_v" in rows.columns else rows.withColumn("_v", pl.parse(F.col("raw_response")))


def normalize(accepted_rows: DataFrame, with_defaults: bool = True, keep_fetch_time: bool = False) -> DataFrame:
    """Hourly rows (date_time, currency_pair, rate) of accepted live payloads.

    ``date_time`` is the payload time in Moscow wall time truncated to the
    hour.  See :func:`marketlens.functions.payload.normalized_quote` for the
    defaults.  ``keep_fetch_time`` adds ``fetched_at``.
    """
    r = _with_v(accepted_rows)
    q = pl.normalized_quote(F.col("_v"), with_defaults)
    cols = [q["date_time"].alias("date_time"), q["currency_pair"].alias("currency_pair"), q["rate"].alias("rate")]
    if keep_fetch_time:
        cols.append(F.col("date_time").alias("fetched_at"))
    return r.select(*cols)


def quotes_with_nulls(accepted_rows: DataFrame) -> DataFrame:
    """Normalised live rows without defaults: fetched_at, quote_hour, currency_pair, rate."""
    r = _with_v(accepted_rows)
    q = pl.normalized_quote(F.col("_v"), with_defaults=False)
    return r.select(F.col("date_time").alias("fetched_at"), q["date_time"].alias("quote_hour"),
                    q["currency_pair"].alias("currency_pair"), q["rate"].alias("rate"))


def quotes_all_pairs(accepted_rows: DataFrame) -> DataFrame:
    """One hourly row per entry of the quotes object, for payloads with an integer timestamp."""
    r = _with_v(accepted_rows)
    ts = pl.payload_timestamp(F.col("_v"))
    x = r.select(ts.alias("_ts"), pl.quotes_map(F.col("_v")).alias("_q")).where(
        F.col("_ts").isNotNull() & F.col("_q").isNotNull())
    e = x.select("_ts", F.explode("_q").alias("currency_pair", "_rv"))
    return e.select(timefn.moscow_hour(F.col("_ts")).alias("date_time"), "currency_pair",
                    pl.as_double(F.col("_rv")).alias("rate"))


def fetch_lag(accepted_rows: DataFrame) -> DataFrame:
    """Per Moscow fetch day: responses, late (> 1 h), negative_lag and max_lag_seconds."""
    r = _with_v(accepted_rows)
    ts = pl.payload_timestamp(F.col("_v"))
    lag = (timefn.epoch_seconds(F.col("date_time")).cast("bigint") - (ts + timefn.MOSCOW_OFFSET_SECONDS))
    x = r.select(F.col("date_time").cast("date").alias("day"), lag.alias("_lag")).where(F.col("_lag").isNotNull())
    return x.groupBy("day").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("_lag") > LATE_FETCH_SECONDS, 1)).alias("late"),
        F.count(F.when(F.col("_lag") < 0, 1)).alias("negative_lag"),
        F.max("_lag").cast("bigint").alias("max_lag_seconds"),
    )


def deduplicated_hourly(normalized_with_fetch: DataFrame) -> DataFrame:
    """One row per (date_time, currency_pair): the earliest fetch wins, ties to the smaller rate."""
    best = F.min(F.struct("fetched_at", "rate"))
    return normalized_with_fetch.groupBy("date_time", "currency_pair").agg(best.alias("_b")).select(
        "date_time", "currency_pair", F.col("_b.rate").alias("rate"), F.col("_b.fetched_at").alias("fetched_at"))


def new_hours(incoming: DataFrame, existing: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Incoming hourly rows whose key (default: the hour alone) is absent from ``existing``.

    Every incoming row of a new key is kept, repeats included.  The existing
    keys are few (one per hour), so adaptive execution broadcasts them.
    """
    keys = keys or ["date_time"]
    return incoming.join(existing.select(*keys).distinct(), keys, "left_anti").select(*incoming.columns)


def hourly_gaps(accepted_rows: DataFrame) -> DataFrame:
    """Per pair, the whole Moscow hours with no quote between its first and last quoted hour.

    Rows whose payload lacks an integer timestamp or a source are left out.
    Hours are generated per (pair, day), so no pair's span sits in one row.
    """
    r = _with_v(accepted_rows)
    ts, src = pl.payload_timestamp(F.col("_v")), pl.payload_source(F.col("_v"))
    present = r.select(timefn.moscow_hour(ts).alias("hour"),
                       F.concat(src, F.lit(pl.QUOTE_CURRENCY)).alias("currency_pair")).where(
        F.col("hour").isNotNull() & F.col("currency_pair").isNotNull()).distinct()
    span = present.groupBy("currency_pair").agg(F.min("hour").alias("_lo"), F.max("hour").alias("_hi"))
    days = span.select("currency_pair", "_lo", "_hi", F.explode(
        F.sequence(F.col("_lo").cast("date"), F.col("_hi").cast("date"))).alias("_day"))
    hours = days.select("currency_pair", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h"),
                        "_day").select(
        "currency_pair", "_lo", "_hi",
        (F.col("_day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("_h"))).alias("missing_hour"))
    wanted = hours.where(F.col("missing_hour").between(F.col("_lo"), F.col("_hi"))).select(
        "currency_pair", "missing_hour")
    return wanted.join(present.withColumnRenamed("hour", "missing_hour"), ["currency_pair", "missing_hour"],
                       "left_anti")


# ---------------------------------------------------------------- date-range payloads

def timeframe_days(accepted_docs: DataFrame) -> DataFrame:
    """One row per accepted document and day key whose value is a JSON object.

    Columns: fetched_at, source, date, currency_pair, rate (null when absent,
    null or not a number; zeros and negatives kept).
    """
    r = _with_v(accepted_docs)
    src = pl.payload_source(F.col("_v"))
    x = r.select(F.col("date_time").alias("fetched_at"), src.alias("source"),
                 F.explode(pl.quotes_map(F.col("_v"))).alias("_day", "_dv"))
    x = x.withColumn("_dm", pl.as_object_map(F.col("_dv"))).where(F.col("_dm").isNotNull())
    pair = F.concat(F.col("source"), F.lit(pl.QUOTE_CURRENCY))
    return x.select("fetched_at", "source", F.try_to_date(F.col("_day"), "yyyy-MM-dd").alias("date"),
                    pair.alias("currency_pair"), pl.pair_rate(F.col("_dm"), pair).alias("rate"))


def has_non_object_day(v: Column) -> Column:
    """True when some day value of the quotes object is not a JSON object."""
    return F.coalesce(F.exists(F.map_values(pl.quotes_map(v)), lambda x: pl.as_object_map(x).isNull()),
                      F.lit(False))


def classify_range_docs(responses: DataFrame) -> DataFrame:
    """Date-range responses with ``_v`` and ``reason`` (``non_object_day`` rejects a whole document)."""
    c = classify(responses)
    return c.withColumn("reason", F.when((F.col("reason") == pl.REASON_OK) & has_non_object_day(F.col("_v")),
                                         F.lit(REASON_NON_OBJECT_DAY)).otherwise(F.col("reason")))


def backfill_rows(responses: DataFrame, as_of: dt.date) -> DataFrame:
    """History rows (date, currency_pair, rate) for the ``BACKFILL_DAYS`` days before ``as_of``.

    Only the source-plus-USD pair of each document counts, and only nonzero
    numbers (negatives kept).  Where documents overlap, the latest-fetched
    one wins, ties to the larger rate.  Rates are not rounded.
    """
    docs = classify_range_docs(responses).where(F.col("reason") == pl.REASON_OK)
    src = F.coalesce(pl.payload_source(F.col("_v")), F.lit(""))
    x = docs.select(F.col("date_time").alias("_fetched"), src.alias("_src"),
                    F.explode(pl.quotes_map(F.col("_v"))).alias("_day", "_dv"))
    pair = F.concat(F.col("_src"), F.lit(pl.QUOTE_CURRENCY))
    lo = F.date_sub(F.lit(as_of), BACKFILL_DAYS)
    hi = F.date_sub(F.lit(as_of), 1)
    cand = x.select(
        F.try_to_date(F.col("_day"), "yyyy-MM-dd").alias("date"), pair.alias("currency_pair"),
        pl.pair_rate(pl.as_object_map(F.col("_dv")), pair).alias("rate"), "_fetched",
    ).where(F.col("date").between(lo, hi) & F.col("rate").isNotNull() & (F.col("rate") != 0))
    best = cand.groupBy("date", "currency_pair").agg(F.max(F.struct("_fetched", "rate")).alias("_b"))
    return best.select("date", "currency_pair", F.col("_b.rate").alias("rate"))


def rejected_range_docs(responses: DataFrame) -> DataFrame:
    return classify_range_docs(responses).where(F.col("reason") != pl.REASON_OK).select(
        "date_time", "http_status", "raw_response", "reason")


# ---------------------------------------------------------------- daily roll-ups

def round_half_even(x: Column, digits: int = ROUND_DIGITS) -> Column:
    """Rounds the double ``x * 10^digits`` half to even, then scales back."""
    scale = 10 ** digits
    return F.rint(x * scale) / scale


def with_day(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("date", F.col("date_time").cast("date"))


def exact_mean(x: Column) -> Column:
    """Mean of a DOUBLE column, summed exactly in decimal and returned as the nearest DOUBLE.

    Each double is taken at its shortest decimal form, so the result does
    not depend on the order in which partitions are summed.  A group with a
    value too large for the decimal type gets the plain mean of its doubles.
    """
    exact = x.try_cast(MEAN_DECIMAL)
    return F.when(F.count(x) == F.count(exact), F.avg(exact).cast("double")).otherwise(F.avg(x))


def daily_averages(hourly: DataFrame) -> DataFrame:
    """Rounded mean rate per Moscow day and pair (zeros and repeats included)."""
    return with_day(hourly).groupBy("date", "currency_pair").agg(
        round_half_even(exact_mean(F.col("rate"))).alias("rate"))


def high_water_mark(history: DataFrame) -> Column:
    """The latest history date as a scalar subquery; 1970-01-01 for an empty history."""
    return F.coalesce(history.agg(F.max("date")).scalar(), F.lit(dt.date(1970, 1, 1)))


def pending_days(hourly: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct Moscow days of the hourly series after the history's high-water mark."""
    return with_day(hourly).where(F.col("date") > high_water_mark(history)).select("date").distinct()


def rollup_rows(hourly: DataFrame, history: DataFrame, complete_days_only: bool = False) -> DataFrame:
    """Daily averages for days after the high-water mark.

    With ``complete_days_only`` the newest day of the hourly series waits for
    a later run, so a partial day is never frozen into the history.
    """
    h = with_day(hourly).where(F.col("date") > high_water_mark(history))
    if complete_days_only:
        h = h.where(F.col("date") < with_day(hourly).agg(F.max("date")).scalar())
    return daily_averages(h.drop("date"))


def merge_history(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert by (date, currency_pair): fresh rates replace, history-only keys stay, new keys are added."""
    f = fresh.select("date", "currency_pair", F.col("rate").alias("_new"))
    return history.join(f, ["date", "currency_pair"], "full").select(
        "date", "currency_pair", F.coalesce("_new", "rate").alias("rate"))


def history_state(history: DataFrame) -> DataFrame:
    """One row: n_rows and max_date (null for an empty history)."""
    return history.agg(F.count(F.lit(1)).alias("n_rows"), F.max("date").alias("max_date"))


def history_gaps(history: DataFrame) -> DataFrame:
    """Per pair, the dates without a row between its first and last history date."""
    span = history.groupBy("currency_pair").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    days = span.select("currency_pair", F.explode(F.sequence("_lo", "_hi")).alias("missing_date"))
    return days.join(history.select("currency_pair", F.col("date").alias("missing_date")),
                     ["currency_pair", "missing_date"], "left_anti")


def backfill_vs_rollup(backfill: DataFrame, averages: DataFrame) -> DataFrame:
    """Days and pairs in both: backfill_rate, average_rate and their relative difference."""
    j = backfill.select("date", "currency_pair", F.col("rate").alias("backfill_rate")).join(
        averages.select("date", "currency_pair", F.col("rate").alias("average_rate")), ["date", "currency_pair"])
    return j.withColumn("rel_diff", F.abs(F.col("backfill_rate") - F.col("average_rate")) / F.abs("backfill_rate"))
