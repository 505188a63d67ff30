"""Quote ETL jobs: live landing, the hourly series, the daily history and their reports.

Table layout under a job's folder (any Hadoop URI):

* ``raw_log``        accepted live responses by Moscow day, see :mod:`marketlens.sources.partlog`
* ``raw_rejects``    rejected responses with a ``reason``, stored alike
* ``hourly``         (date_time, currency_pair, rate), partitioned by ``day``
* ``history``        (date, currency_pair, rate), one unpartitioned table; a merge
                     writes the next version, ``history-v1`` and so on
* ``range_rejects``  rejected date-range documents with a ``reason``

Every step is safe to rerun on the same input: landing knows the inputs it
has stored, the hourly step anti-joins the stored hours, the backfill only loads into a
missing or empty history, and the roll-up only adds days after the
history's high-water mark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions import timefn
from marketlens.operators import quotes as q
from marketlens.operators import schedule
from marketlens.session import fresh_subdir, new_run_dir
from marketlens.sources import partlog, storage
from marketlens.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2024, 7, 1)
GAPS_AS_OF = dt.date(2025, 1, 1)
DEFAULT_CUTOFF = dt.datetime(2024, 7, 1, 0, 0, 0)


def _live(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "live_responses")


def _range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "range_responses")


# ---------------------------------------------------------------- table steps

def fingerprint(rows: DataFrame) -> str:
    """A name for an input that depends on its rows alone, not on their order."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    n, mark = rows.agg(F.count(F.lit(1)), total).first()
    return f"{n}-{int(mark or 0) % (1 << 64):016x}"


class RejectedResponses(RuntimeError):
    """Raised by a landing step that was told to fail on any rejected response."""


def land_responses(spark: SparkSession, responses: DataFrame, raw_log: str, rejects: str,
                   fail_on_reject: bool = False, input_id: str | None = None) -> None:
    """Appends accepted responses unchanged to the raw log and rejected ones, with a reason, apart.

    Every row of a new input is landed, whatever the log holds.  An input
    that was landed before is left out; ``input_id`` names it (letters,
    digits, ``-`` and ``_``), and by default its rows do.  With ``fail_on_reject`` (the
    single-response behaviour of a polling job) any rejected response raises
    before anything is written.
    """
    if fail_on_reject:
        bad = q.rejected(responses).select("reason").limit(1).collect()
        if bad:
            raise RejectedResponses(f"response rejected: {bad[0].reason}")
    c = q.classify(responses).drop("_v")
    accepted = c.where(F.col("reason") == "ok").select("date_time", "raw_response")
    rejected = c.where(F.col("reason") != "ok").select("date_time", "http_status", "raw_response", "reason")
    input_id = input_id or fingerprint(responses)
    partlog.append(accepted, raw_log, input_id)
    partlog.append(rejected, rejects, input_id)


def read_raw_log(spark: SparkSession, raw_log: str) -> DataFrame:
    """The accepted responses of all inputs that landed completely."""
    return partlog.read(spark, raw_log, schemas.RAW_LOG).select("date_time", "raw_response")


def complete_landing(spark: SparkSession, inputs: dict[str, DataFrame], raw_log: str, rejects: str) -> DataFrame:
    """Lands every input by its id, and reports what each day had before and has now.

    For use after a run that stopped: inputs that had landed whole gain
    nothing, and those that had not are landed anew.  Columns: day,
    rows_before (with what the stopped run left behind) and rows_after.
    """

    def rows(name: str, unfinished: bool) -> DataFrame:
        return partlog.read(spark, raw_log, schemas.RAW_LOG, unfinished).groupBy("day").agg(F.count(F.lit(1)).alias(name))

    # Stored at once, as one plan can't read a folder as it was and as it is.
    counted = new_run_dir(spark, "landing_report")
    rows("rows_before", unfinished=True).write.parquet(counted)
    before = spark.read.parquet(counted)
    for input_id, responses in inputs.items():
        land_responses(spark, responses, raw_log, rejects, input_id=input_id)
    return rows("rows_after", unfinished=False).join(before, "day", "left").fillna(0).select(
        "day", "rows_before", "rows_after")


def extend_hourly(spark: SparkSession, accepted_rows: DataFrame, hourly: str) -> None:
    """Appends normalised rows whose hour the stored series lacks; all rows of a new hour go in.

    Of the stored series, only the days that the incoming rows name are read.
    """
    fresh = q.normalize(accepted_rows).withColumn("day", F.col("date_time").cast("date"))
    if storage.path_exists(spark, hourly):
        days = fresh.agg(F.collect_set("day")).scalar()
        stored = spark.read.schema(schemas.extended(schemas.HOURLY, ("day", T.DateType()))).parquet(hourly)
        fresh = q.new_hours(fresh, stored.where(F.array_contains(days, F.col("day"))))
    storage.append_partitioned(fresh, hourly, "day", ["currency_pair", "date_time"])


def read_hourly(spark: SparkSession, hourly: str) -> DataFrame:
    return storage.read_or_empty(spark, hourly, schemas.HOURLY).select("date_time", "currency_pair", "rate")


def read_history(spark: SparkSession, history: str) -> DataFrame:
    return storage.read_or_empty(spark, history, schemas.DAILY).select("date", "currency_pair", "rate")


def backfill_once(spark: SparkSession, responses: DataFrame, history: str, rejects: str,
                  as_of: dt.date = DEFAULT_AS_OF) -> bool:
    """Loads the backfill into ``history`` only when it is missing or empty; returns whether it loaded.

    An empty existing table is loaded too (``mode('ignore')`` would skip it).
    """
    if not storage.table_is_missing_or_empty(spark, history):
        return False
    storage.write_sorted(q.backfill_rows(responses, as_of), history, ["date", "currency_pair"], mode="append")
    q.rejected_range_docs(responses).write.mode("append").parquet(rejects)
    return True


def rollup_step(spark: SparkSession, hourly: DataFrame, history: str, staging: str,
                complete_days_only: bool = False) -> DataFrame:
    """Appends daily averages after the high-water mark; returns the appended rows.

    The rows are staged first so that they are computed against the history
    as it was before the append.
    """
    rows = q.rollup_rows(hourly, read_history(spark, history), complete_days_only)
    staging = fresh_subdir(staging)
    rows.write.parquet(staging)
    staged = spark.read.schema(schemas.DAILY).parquet(staging)
    storage.write_sorted(staged, history, ["date", "currency_pair"], mode="append")
    return staged


def rollup_stored_step(spark: SparkSession, hourly: str, history: str, staging: str,
                       complete_days_only: bool = False) -> DataFrame:
    """:func:`rollup_step` over the stored hourly series, reading only days after the high-water mark.

    The mark is a scalar subquery on the history, used as a partition filter
    on the series' ``day`` column, so old days are never listed or read.
    """
    hist = read_history(spark, history)
    stored = storage.read_or_empty(spark, hourly, schemas.extended(schemas.HOURLY, ("day", T.DateType())))
    fresh = stored.where(F.col("day") > q.high_water_mark(hist)).select("date_time", "currency_pair", "rate")
    if complete_days_only:
        last = stored.agg(F.max("day")).scalar()
        fresh = fresh.where(F.col("date_time").cast("date") < last)
    rows = q.rollup_rows(fresh, hist)
    staging = fresh_subdir(staging)
    rows.write.parquet(staging)
    staged = spark.read.schema(schemas.DAILY).parquet(staging)
    storage.write_sorted(staged, history, ["date", "currency_pair"], mode="append")
    return staged


def history_versions(spark: SparkSession, out: str) -> tuple[str, str]:
    """Paths of the newest complete version of the history under ``out``, and of the next one."""
    n = 0
    while storage.path_exists(spark, f"{out}/history-v{n + 1}"):
        n += 1
    last = n
    while last and not storage.path_exists(spark, f"{out}/history-v{last}/_SUCCESS"):
        last -= 1
    return f"{out}/history-v{last}" if last else f"{out}/history", f"{out}/history-v{n + 1}"


def write_merged_history(spark: SparkSession, fresh: DataFrame, history: str, target: str) -> DataFrame:
    """Writes ``history`` upserted with ``fresh`` to the new path ``target`` and returns it."""
    merged = q.merge_history(read_history(spark, history), fresh)
    storage.write_sorted(merged, target, ["date", "currency_pair"], mode="errorifexists")
    return read_history(spark, target)


# ---------------------------------------------------------------- whole jobs

def run_live_job(spark: SparkSession, responses: DataFrame, out: str) -> DataFrame:
    """Lands the responses, then extends the hourly series with hours it lacks; returns the series."""
    land_responses(spark, responses, f"{out}/raw_log", f"{out}/raw_rejects")
    extend_hourly(spark, q.accepted(responses), f"{out}/hourly")
    return read_hourly(spark, f"{out}/hourly")


def run_history_job(spark: SparkSession, range_responses: DataFrame, out: str,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Backfills once, then appends rounded daily averages of ``<out>/hourly``; returns the history."""
    history, _ = history_versions(spark, out)
    backfill_once(spark, range_responses, history, f"{out}/range_rejects", as_of)
    rollup_stored_step(spark, f"{out}/hourly", history, f"{out}/_staged_rollup")
    return read_history(spark, history)


def live_quote_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lands accepted live responses in the raw log and returns the log."""
    out = out_dir or new_run_dir(spark, "live_landing")
    land_responses(spark, _live(spark, tables_dir), f"{out}/raw_log", f"{out}/raw_rejects")
    return read_raw_log(spark, f"{out}/raw_log")


def live_quote_etl(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole live job: landing plus the incremental hourly step; returns the hourly series."""
    return run_live_job(spark, _live(spark, tables_dir), out_dir or new_run_dir(spark, "live_etl"))


def quote_history_backfill(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                           out_dir: str | None = None) -> DataFrame:
    """Backfills the daily history from date-range responses; returns the history table."""
    out = out_dir or new_run_dir(spark, "history_backfill")
    history, _ = history_versions(spark, out)
    backfill_once(spark, _range(spark, tables_dir), history, f"{out}/range_rejects", as_of)
    return read_history(spark, history)


def daily_quote_rollup(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                       out_dir: str | None = None, complete_days_only: bool = False) -> DataFrame:
    """One daily run after a live run: backfill if needed, then append averages; returns the appended rows."""
    out = out_dir or new_run_dir(spark, "daily_rollup")
    run_live_job(spark, _live(spark, tables_dir), out)
    history, _ = history_versions(spark, out)
    backfill_once(spark, _range(spark, tables_dir), history, f"{out}/range_rejects", as_of)
    return rollup_stored_step(spark, f"{out}/hourly", history, f"{out}/_staged_rollup",
                              complete_days_only)


def complete_day_rollup(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """As :func:`daily_quote_rollup`, but the newest, possibly partial day waits for a later run."""
    return daily_quote_rollup(spark, tables_dir, as_of, out_dir, complete_days_only=True)


def quote_history_job(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Whole history job after a live run; returns the history."""
    out = out_dir or new_run_dir(spark, "history_job")
    run_live_job(spark, _live(spark, tables_dir), out)
    return run_history_job(spark, _range(spark, tables_dir), out, as_of)


def daily_history_merge(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Backfill, then upsert every day's fresh rounded average into the history; returns the history."""
    out = out_dir or new_run_dir(spark, "history_merge")
    history, following = history_versions(spark, out)
    backfill_once(spark, _range(spark, tables_dir), history, f"{out}/range_rejects", as_of)
    fresh = q.daily_averages(q.normalize(q.accepted(_live(spark, tables_dir))))
    return write_merged_history(spark, fresh, history, following)


# ---------------------------------------------------------------- reports without writes

def hourly_series_partition_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load audit: stored rows per day partition of a fresh hourly series against the rows that should be there."""
    out = out_dir or new_run_dir(spark, "hourly_audit")
    extend_hourly(spark, q.accepted(_live(spark, tables_dir)), f"{out}/hourly")
    stored = storage.read_or_empty(spark, f"{out}/hourly", schemas.extended(schemas.HOURLY, ("day", T.DateType())))
    stored = stored.groupBy("day").agg(F.count(F.lit(1)).alias("stored_rows"))
    wanted = hourly_series(spark, tables_dir).groupBy(F.col("date_time").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("input_rows"))
    counts = stored.join(wanted, "day", "full").fillna(0)
    return counts.select("day", "stored_rows", "input_rows",
                         (F.col("stored_rows") == F.col("input_rows")).alias("matches"))


def live_response_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed live response classified as accepted or rejected with the first failed rule."""
    return q.validation(_live(spark, tables_dir))


def rejected_response_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected live responses per Moscow fetch day and reason."""
    return q.rejection_summary(_live(spark, tables_dir))


def live_quotes_with_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised accepted live rows with nulls where the payload lacks a field."""
    return q.quotes_with_nulls(q.accepted(_live(spark, tables_dir)))


def hourly_quotes_all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rows for every pair in each accepted live payload."""
    return q.quotes_all_pairs(q.accepted(_live(spark, tables_dir)))


def timeframe_daily_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted date-range documents flattened to one row per document and day."""
    return q.timeframe_days(q.accepted(_range(spark, tables_dir)))


def hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly series as one full run builds it: every accepted live row, normalised."""
    return q.normalize(q.accepted(_live(spark, tables_dir)))


def unseen_hour_quotes(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Rows fetched at or after ``cutoff`` whose hour the series built from earlier fetches lacks."""
    n = q.normalize(q.accepted(_live(spark, tables_dir)), keep_fetch_time=True)
    before = n.where(F.col("fetched_at") < timefn.ntz_literal(cutoff))
    after = n.where(F.col("fetched_at") >= timefn.ntz_literal(cutoff))
    return q.new_hours(after, before).select("date_time", "currency_pair", "rate")


def backfill_history(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The backfill rows as a DataFrame, without writing."""
    return q.backfill_rows(_range(spark, tables_dir), as_of)


def pending_rollup_days(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Moscow days of the hourly series after the backfill's high-water mark."""
    return q.pending_days(hourly_series(spark, tables_dir), backfill_history(spark, tables_dir, as_of))


def history_state(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Row count and latest date of the backfilled history."""
    return q.history_state(backfill_history(spark, tables_dir, as_of))


def daily_average_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded mean rate per Moscow day and pair over the whole hourly series."""
    return q.daily_averages(hourly_series(spark, tables_dir))


def quote_schedule_replay(spark: SparkSession, tables_dir: str, start: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Daily averages as the scheduled jobs would have frozen them, beside those of all the day's quotes."""
    return schedule.frozen_averages(q.normalize(q.accepted(_live(spark, tables_dir)), keep_fetch_time=True),
                                    backfill_history(spark, tables_dir, start), start)


def deduplicated_hourly_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quote per hour and pair: the earliest-fetched one."""
    return q.deduplicated_hourly(q.normalize(q.accepted(_live(spark, tables_dir)), keep_fetch_time=True))


def hourly_quote_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing Moscow hours per pair between its first and last quoted hour."""
    return q.hourly_gaps(q.accepted(_live(spark, tables_dir)))


def history_gaps(spark: SparkSession, tables_dir: str, as_of: dt.date = GAPS_AS_OF) -> DataFrame:
    """Missing days per pair in the backfilled history."""
    return q.history_gaps(backfill_history(spark, tables_dir, as_of))


def quote_fetch_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late accepted live responses were fetched, per Moscow day."""
    return q.fetch_lag(q.accepted(_live(spark, tables_dir)))


def backfill_vs_rollup_diff(spark: SparkSession, tables_dir: str, as_of: dt.date = GAPS_AS_OF) -> DataFrame:
    """Backfilled rates against rounded live averages on days and pairs both cover."""
    return q.backfill_vs_rollup(backfill_history(spark, tables_dir, as_of), daily_average_rates(spark, tables_dir))
