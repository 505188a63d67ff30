"""The replay in one plan against a replay run by run."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from marketlens import schemas
from marketlens.operators import quotes as q
from marketlens.operators import schedule
from marketlens.plans import quotes
from marketlens.sources.tables import read_table
from tests.helpers import data_root

START = dt.date(2024, 7, 1)
QUOTES = "date_time timestamp_ntz, currency_pair string, rate double, fetched_at timestamp_ntz"


def mean(rates):
    return round(float(sum(Fraction(repr(r)) for r in rates) / len(rates)) * 100) / 100


def run_by_run(rows, latest):
    """Keeps the series and the history as the scheduled jobs would, run after run."""
    everything, series, out, hours = defaultdict(list), defaultdict(list), [], set()
    for hour, pair, rate, _ in rows:
        everything[hour.date(), pair].append(rate)
    waiting = sorted(rows, key=lambda r: r[3])
    now = dt.datetime.combine(min(waiting[0][3].date(), START), dt.time(0, 2)) - dt.timedelta(days=1)
    end = max(waiting[-1][3], dt.datetime.combine(START, dt.time())) + dt.timedelta(days=2)
    while now < end:
        ready = [r for r in waiting if r[3] <= now]
        waiting = waiting[len(ready):]
        for hour, pair, rate, _ in ready:
            if hour not in hours:
                series[hour.date(), pair].append(rate)
        hours |= {r[0] for r in ready}
        if now.hour == 21 and now.date() >= START:
            new = [k for k in series if k[0] > latest]
            out += [(*k, dt.datetime.combine(now.date(), dt.time(22)), len(series[k]), mean(series[k]),
                     len(everything[k]), mean(everything[k])) for k in new]
            latest = max([latest, *(day for day, _ in new)])
        now += dt.timedelta(hours=3)
    return sorted(out)


def test_late_quotes_ties_and_run_times(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(900):
        hour = dt.datetime(2024, 6, 27) + dt.timedelta(hours=rng.randrange(24 * 12))
        lag = rng.choice([5, 60, 119, 120, 121, 3600, 3600 * rng.randint(1, 90), -7200])
        fetched = rng.choice([hour + dt.timedelta(minutes=lag), hour.replace(hour=rng.choice([0, 3, 21]), minute=2),
                              hour.replace(hour=21, minute=2, second=0, microsecond=1)])
        rows.append((hour, rng.choice(["AUSD", "BUSD"]), rng.choice([1.005, 2.675, 0.0, 48537.235]), fetched))
    rows += [(dt.datetime(1970, 1, 1, 3), "USD", 0.0, dt.datetime(2024, 7, 3)), rows[0]]
    for latest in (dt.date(1970, 1, 1), dt.date(2024, 6, 30)):
        history = spark.createDataFrame([(latest, "AUSD", 1.0)], schemas.DAILY)
        got = schedule.frozen_averages(spark.createDataFrame(rows, QUOTES), history, START)
        assert sorted(map(tuple, got.collect())) == run_by_run(rows, latest) != []


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_replay_of_the_tables(spark, tables):
    folder = f"{data_root()}/{tables}"
    rows = [tuple(r) for r in q.normalize(q.accepted(read_table(spark, folder, "live_responses")), keep_fetch_time=True).collect()]
    latest = max((r.date for r in quotes.backfill_history(spark, folder, START).collect()), default=dt.date(1970, 1, 1))
    assert sorted(map(tuple, quotes.quote_schedule_replay(spark, folder).collect())) == run_by_run(rows, latest)
