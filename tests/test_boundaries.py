"""Hand-built boundary cases for the trade and quote rules."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import timefn
from marketlens.operators import bandpairs, crossaccount, quality, quotes
from marketlens.operators import trades as tr
from marketlens.plans import quotes as qjobs
from marketlens.plans import surveillance
from tests.helpers import assert_same_rows, data_root, spark_rows

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def mt4(spark, rows):
    return spark.createDataFrame(rows, schemas.MT4_TRADES)


def mt5(spark, rows):
    return spark.createDataFrame(rows, schemas.MT5_DEALS)


def marks(spark, rows, key="ticket"):
    return spark.createDataFrame(rows, schemas.MT4_MARKS if key == "ticket" else schemas.MT5_MARKS)


def no_marks(spark, key="ticket"):
    return marks(spark, [], key)


def test_holding_time_edges(spark):
    t = mt4(spark, [(1, 7, at(0), at(-1), "EURUSD", 0), (2, 7, at(0), at(0), "EURUSD", 0),
                    (3, 7, at(0), at(59.999), "EURUSD", 0), (4, 7, at(0), at(60), "EURUSD", 0),
                    (5, 7, at(0), None, "EURUSD", 0)])
    got = tr.mt4_short_trades(t, no_marks(spark)).select("ticket").collect()
    assert sorted(r.ticket for r in got) == [2, 3]


def test_non_market_order_is_short_but_never_paired(spark):
    t = mt4(spark, [(1, 7, at(0), at(0), "EURUSD", 6), (2, 7, at(1), at(100), "EURUSD", 0)])
    assert tr.mt4_short_trades(t, no_marks(spark)).count() == 1
    assert bandpairs.mt4_pairs(t).count() == 0
    assert bandpairs.mt4_pair_counts(t).count() == 0


def test_band_edge_and_fractions(spark):
    t = mt4(spark, [(1, 7, at(0), None, "EURUSD", 0), (2, 7, at(30), None, "EURUSD", 1),
                    (3, 7, at(30.5), None, "EURUSD", 1)])
    pairs = bandpairs.mt4_pairs(t).collect()
    assert [(p.ticket1, p.ticket2, p.time_diff_sec) for p in pairs] == [(1, 2, 30.0)]
    assert bandpairs.mt4_pair_counts(t).collect()[0].paired_deals_30_sec == 1


def test_all_pairs_in_one_second(spark):
    rows = [(i, 7, at(0.1 * i), None, "EURUSD", 0 if i < 2 else 1) for i in range(5)]
    t = mt4(spark, rows)
    assert bandpairs.mt4_pairs(t).count() == 6
    assert bandpairs.mt4_pair_counts(t).collect()[0].paired_deals_30_sec == 6


def test_position_uses_first_opening_and_last_closing(spark):
    d = mt5(spark, [(1, 10, 7, at(0), "X", 0, 0), (2, 10, 7, at(10), "X", 0, 0),
                    (3, 10, 7, at(20), "X", 1, 1), (4, 10, 7, at(70), "X", 1, 1)])
    pos = tr.position_lifecycle(d).collect()
    assert [(p.open_time, p.close_time) for p in pos] == [(at(0), at(70))]
    assert tr.mt5_short_positions(d, no_marks(spark, "positionid")).count() == 0


def test_unfinished_positions(spark):
    d = mt5(spark, [(1, 10, 7, at(0), "X", 0, 0), (2, 11, 7, at(0), "X", 0, 0), (3, 11, 7, at(5), "X", 1, 2)])
    assert tr.position_lifecycle(d).count() == 0
    assert sorted(r.positionid for r in tr.open_positions(d).collect()) == [10, 11]


def test_flagged_mt5_positions_still_pair_by_default(spark):
    d = mt5(spark, [(1, 10, 7, at(0), "X", 0, 0), (2, 11, 7, at(5), "X", 1, 0)])
    m = marks(spark, [(10, "1")], "positionid")
    assert bandpairs.mt5_pair_counts(tr.opening_deals(d.distinct())).collect()[0].paired_deals_30_sec == 1
    assert bandpairs.mt5_pair_counts(tr.opening_deals(tr.unmarked_mt5(d, m))).count() == 0


def test_mt5_action_codes(spark):
    d = mt5(spark, [(1, 10, 7, at(0), "X", 0, 0), (2, 11, 7, at(3), "X", 2, 0),
                    (3, 12, 8, at(0), "X", 0, 0), (4, 12, 8, at(3), "X", 1, 0)])
    counts = {r.login: r.paired_deals_30_sec for r in bandpairs.mt5_pair_counts(d).collect()}
    assert counts == {7: 1}
    assert bandpairs.mt5_pairs(d).count() == 1


def test_mark_labels(spark):
    # Made-up labels for the test.
    m = marks(spark, [(1, "1"), (2, "10"), (3, "1x"), (4, "21"), (5, "01"), (6, None), (7, " 1")])
    assert sorted(r.ticket for r in tr.flagged_keys(m, "ticket").collect()) == [1, 2, 3]


def test_null_position_rule(spark):
    d = mt5(spark, [(1, None, 7, at(0), "X", 0, 0), (2, 10, 7, at(0), "X", 0, 0)])
    flagged = marks(spark, [(10, "1")], "positionid")
    unflagging = marks(spark, [(10, "2")], "positionid")
    assert tr.unmarked_mt5(d, flagged).count() == 0
    assert tr.unmarked_mt5(d, unflagging).count() == 2


def test_one_sided_metrics_and_shared_login(spark):
    t = mt4(spark, [(1, 1, at(0), at(1), "X", 0), (2, 2, at(100), at(1000), "X", 0),
                    (3, 2, at(110), at(1000), "X", 1), (4, 3, at(500), at(5000), "X", 0)])
    d = mt5(spark, [(1, 10, 1, at(0), "X", 0, 0), (2, 10, 1, at(5), "X", 1, 1)])
    rows = surveillance.platform_metrics(t, no_marks(spark), d, no_marks(spark, "positionid")).collect()
    got = sorted((r.platform, r.login, r.deals_1_minute, r.paired_deals_30_sec) for r in rows)
    assert got == [("MT4", 1, 1, 0), ("MT4", 2, 0, 1), ("MT5", 1, 1, 0)]


def _bucket_rows(spec):
    """spec: list of (login, action, second, platform)."""
    return [(login, i, at(s), "EURUSD", action, platform) for i, (login, action, s, platform) in enumerate(spec)]


def _open(spark, spec):
    df = spark.createDataFrame(_bucket_rows(spec), "login int, trade_id bigint, open_time timestamp_ntz, "
                                                   "symbol string, action int, platform string")
    return df.withColumn("time_bucket", timefn.floor_to_seconds(F.col("open_time"), 30))


def _pairs(spark, spec):
    return sorted((r.login1, r.login2) for r in crossaccount.coordinated_pairs(_open(spark, spec)).collect())


def test_threshold_is_strict(spark):
    ten = [(1, 0, 1, "MT4")] * 2 + [(2, 1, 2, "MT4")] * 5
    eleven = [(3, 0, 61, "MT4")] + [(4, 1, 62, "MT4")] * 11
    assert _pairs(spark, ten + eleven) == [(3, 4)]


def test_both_directions_add_within_a_slot(spark):
    spec = [(1, 0, 1, "MT4")] * 2 + [(1, 1, 1, "MT4")] * 3 + [(2, 0, 2, "MT4")] * 2 + [(2, 1, 2, "MT4")] * 3
    counts = crossaccount.account_pair_bucket_counts(_open(spark, spec)).collect()
    assert [(r.login1, r.login2, r.pair_count) for r in counts] == [(1, 2, 12)]


def test_no_accumulation_across_slots_and_bucket_edge(spark):
    spec = ([(1, 0, 1, "MT4")] * 2 + [(2, 1, 2, "MT4")] * 3 + [(1, 0, 31, "MT4")] * 2 + [(2, 1, 32, "MT4")] * 3
            + [(5, 0, 89, "MT4")] * 4 + [(6, 1, 91, "MT4")] * 4)
    assert _pairs(spark, spec) == []


def test_cross_platform_logins_match(spark):
    spec = [(1, 0, 1, "MT4")] * 3 + [(2, 1, 2, "MT5")] * 4
    assert _pairs(spark, spec) == [(1, 2)]
    same = [(1, 0, 1, "MT4")] * 3 + [(1, 1, 2, "MT5")] * 4
    assert _pairs(spark, same) == []
    aware = crossaccount.platform_aware_pairs(_open(spark, same)).collect()
    assert [(r.platform1, r.login1, r.platform2, r.login2) for r in aware] == [("MT4", 1, "MT5", 1)]


def test_bad_keys(spark):
    t = mt4(spark, [(1, 7, at(0), None, "X", 0), (1, 7, at(0), None, "X", 0), (None, 7, at(0), None, "X", 0),
                    (2, 7, at(0), None, "X", 0)])
    v = quality.key_violations(t, "ticket", "mt4_trades").collect()
    assert sorted((r.key_value is None, r.n_rows, r.n_distinct) for r in v) == [(False, 2, 1), (True, 1, 1)]


# ---------------------------------------------------------------- quotes

def body(ts, rate="1.5", source="BTC", extra=""):
    # Made-up live payload for the test.
    return (f'{{"success": true, "timestamp": {ts}, "source": "{source}", '
            f'"quotes": {{"{source}USD": {rate}}}{extra}}}')


def live(spark, rows):
    return spark.createDataFrame(rows, schemas.RESPONSES)


def test_moscow_midnight_and_missing_quotes(spark):
    ts_2059 = int((dt.datetime(2024, 1, 1, 20, 59, 59) - dt.datetime(1970, 1, 1)).total_seconds())
    r = live(spark, [(at(0), 200, body(ts_2059)), (at(1), 200, body(ts_2059 + 1)),
                     (at(2), 200, '{"success": true, "timestamp": 1, "source": "BTC"}')])
    rows = quotes.normalize(quotes.accepted(r)).collect()
    days = sorted({x.date_time.date() for x in rows[:2]})
    assert days == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    assert rows[2].rate == 0.0 and rows[2].date_time == dt.datetime(1970, 1, 1, 3, 0)


def test_validation_rules(spark):
    # Made-up bodies for the test.
    r = live(spark, [(at(0), 429, body(1)), (at(1), 200, "  "), (at(2), 200, '{"success": true'),
                     (at(3), 200, '{"success": "true"}'), (at(4), 200, '{"Success": true}'),
                     (at(5), 200, "[1, 2]"), (at(6), 200, body(1) + " trailing"), (at(7), 200, body(1))])
    reasons = [x.reason for x in quotes.validation(r).orderBy("date_time").collect()]
    assert reasons == ["http_status", "no_body", "not_json", "not_success", "not_success", "not_json",
                       "not_json", "ok"]


def test_same_hour_rows_then_rerun(spark):
    out = tempfile.mkdtemp(prefix="hourly-")
    first = live(spark, [(at(0), 200, body(100, "1.0")), (at(1), 200, body(200, "2.0"))])
    qjobs.extend_hourly(spark, quotes.accepted(first), f"{out}/hourly")
    assert qjobs.read_hourly(spark, f"{out}/hourly").count() == 2
    later = live(spark, [(at(2), 200, body(300, "3.0"))])
    qjobs.extend_hourly(spark, quotes.accepted(later), f"{out}/hourly")
    qjobs.extend_hourly(spark, quotes.accepted(first), f"{out}/hourly")
    assert qjobs.read_hourly(spark, f"{out}/hourly").count() == 2


def test_landing_rerun_adds_nothing_and_keeps_repeats(spark):
    out = tempfile.mkdtemp(prefix="landing-")
    r = live(spark, [(at(0), 200, body(1)), (at(0), 200, body(1)), (at(1), 500, None)])
    for _ in range(2):
        qjobs.land_responses(spark, r, f"{out}/raw", f"{out}/rej")
    assert spark.read.parquet(f"{out}/raw").count() == 2
    assert spark.read.parquet(f"{out}/rej").count() == 1


def range_doc(days: dict, source="BTC"):
    # Made-up date-range payload for the test.
    import json
    return json.dumps({"success": True, "timeframe": True, "source": source, "quotes": days})


def test_backfill_rates_and_guard(spark):
    doc = range_doc({"2024-06-01": {"BTCUSD": 100.1234}, "2024-06-02": {"BTCUSD": 0},
                     "2024-06-03": {"BTCUSD": None}, "2024-06-04": {"BTCEUR": 5.0}})
    bad = range_doc({"2024-06-05": {"BTCUSD": 7.0}, "2024-06-06": None})
    r = live(spark, [(at(0), 200, doc), (at(1), 200, bad)])
    out = tempfile.mkdtemp(prefix="history-")
    assert qjobs.backfill_once(spark, r, f"{out}/history", f"{out}/rej", dt.date(2024, 7, 1))
    rows = qjobs.read_history(spark, f"{out}/history").collect()
    assert [(x.date, x.rate) for x in rows] == [(dt.date(2024, 6, 1), 100.1234)]
    assert [x.reason for x in spark.read.parquet(f"{out}/rej").collect()] == ["non_object_day"]
    assert not qjobs.backfill_once(spark, r, f"{out}/history", f"{out}/rej", dt.date(2024, 7, 1))
    empty = f"{out}/empty"
    spark.createDataFrame([], schemas.DAILY).write.parquet(empty)
    assert qjobs.backfill_once(spark, r, empty, f"{out}/rej2", dt.date(2024, 7, 1))


def _hourly(spark, rows):
    return spark.createDataFrame(rows, schemas.HOURLY)


def test_high_water_mark_and_rounding(spark):
    h = _hourly(spark, [(dt.datetime(2024, 1, d, 5), "BTCUSD", r) for d, r in ((4, 1.0), (5, 2.0), (6, 0.125))])
    hist = spark.createDataFrame([(dt.date(2024, 1, 5), "BTCUSD", 9.0)], schemas.DAILY)
    got = quotes.rollup_rows(h, hist).collect()
    assert [(x.date, x.rate) for x in got] == [(dt.date(2024, 1, 6), 0.12)]
    empty = spark.createDataFrame([], schemas.DAILY)
    assert quotes.rollup_rows(h, empty).count() == 3
    r = _hourly(spark, [(dt.datetime(2024, 1, 7, 5), "BTCUSD", 0.375)])
    assert quotes.daily_averages(r).collect()[0].rate == 0.38
    assert quotes.rollup_rows(h, empty, complete_days_only=True).count() == 2


def test_time_functions_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 15, 500000),)], "t timestamp_ntz")
        r = df.select(timefn.floor_to_seconds(F.col("t"), 30).alias("b"),
                      timefn.epoch_micros(F.col("t")).alias("us"),
                      timefn.moscow_hour(F.lit(1710037800)).alias("h")).collect()[0]
        assert r.b == dt.datetime(2024, 3, 10, 2, 30, 0)
        assert r.us == 1710037815500000
        assert r.h == dt.datetime(2024, 3, 10, 5, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_csv_export_round_trip_and_load(spark):
    from marketlens.sources import storage
    from marketlens.sources.tables import read_csv_table

    out = tempfile.mkdtemp(prefix="csv-")
    # Made-up trade rows for the test, with a quoted symbol and a fractional time.
    t = mt4(spark, [(1, 7, at(0.25), at(10), 'EUR"USD', 0), (2, None, None, None, None, None),
                    (2, None, None, None, None, None)])
    storage.export_csv(t, f"{out}/mt4_trades.csv")
    back = read_csv_table(spark, f"{out}/mt4_trades.csv", "mt4_trades")
    assert sorted(back.collect(), key=str) == sorted(t.collect(), key=str)
    for name, df in (("mt4_marks", marks(spark, [(1, "1")])), ("mt5_deals", mt5(spark, [(1, 10, 7, at(0), "X", 0, 0)])),
                     ("mt5_marks", marks(spark, [], "positionid"))):
        storage.export_csv(df, f"{out}/{name}.csv")
    report = {r.table_name: r for r in surveillance.trade_tables_load(spark, out, f"{out}/load", "csv").collect()}
    r = report["mt4_trades"]
    assert (r.rows_read, r.repeats_dropped, r.rows_quarantined, r.rows_loaded) == (3, 1, 0, 2)


def test_fail_on_reject_and_response_files(spark):
    import os

    from marketlens.sources.tables import read_response_files

    out = tempfile.mkdtemp(prefix="files-")
    bad = live(spark, [(at(0), 503, None)])
    try:
        qjobs.land_responses(spark, bad, f"{out}/raw", f"{out}/rej", fail_on_reject=True)
        raised = False
    except qjobs.RejectedResponses:
        raised = True
    assert raised and not os.path.exists(f"{out}/raw")
    os.makedirs(f"{out}/bodies")
    text = body(1704067200, "2.5")
    with open(f"{out}/bodies/r1.json", "w") as fh:
        fh.write(text)
    os.utime(f"{out}/bodies/r1.json", (1704067200, 1704067200))
    rows = read_response_files(spark, f"{out}/bodies").collect()
    assert [(r.date_time, r.http_status, r.raw_response) for r in rows] == [(dt.datetime(2024, 1, 1, 3, 0), 200, text)]


def test_cutoff_literal_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 6, 30, 23, 59, 59),), (dt.datetime(2024, 7, 1, 0, 0, 0),)],
                                   "t timestamp_ntz")
        lit = timefn.ntz_literal(dt.datetime(2024, 7, 1))
        assert [r.t for r in df.where(F.col("t") >= lit).collect()] == [dt.datetime(2024, 7, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_new_input_lands_whole_even_if_rows_are_known(spark):
    out = tempfile.mkdtemp(prefix="landing-")
    x, y = (at(0), 200, body(1)), (at(1), 200, body(2))
    for rows in ([x], [x, y], [x, y]):
        qjobs.land_responses(spark, live(spark, rows), f"{out}/raw", f"{out}/rej")
    assert spark.read.parquet(f"{out}/raw").count() == 3


def test_odd_payloads_do_not_stop_the_live_job(spark):
    # Made-up payloads: a timestamp in milliseconds, one beyond any time, a huge rate, two objects in one body.
    out = tempfile.mkdtemp(prefix="odd-")
    rows = [(at(0), 200, body(1704067200000, "1.0")), (at(1), 200, body(10**18, "2.0")),
            (at(2), 200, body(1704067200, "1e30")), (at(3), 200, '{"success":true}{"x":1}')]
    hourly = qjobs.run_live_job(spark, live(spark, rows), out)
    assert hourly.count() == 3
    assert {r.rate for r in quotes.daily_averages(hourly).select("rate").collect()} == {1.0, 2.0, 1e30}
    assert spark.read.parquet(f"{out}/raw_rejects").count() == 1


def test_history_merge_updates_an_existing_history(spark):
    tables = f"{data_root()}/sf0.001"
    out = tempfile.mkdtemp(prefix="merge-")
    first = spark_rows(qjobs.daily_history_merge(spark, tables, out_dir=out))
    assert_same_rows(spark_rows(qjobs.daily_history_merge(spark, tables, out_dir=out)), first)


def test_history_jobs_add_nothing_on_a_rerun(spark):
    tables = f"{data_root()}/sf0.001"
    out = tempfile.mkdtemp(prefix="rerun-")
    first = spark_rows(qjobs.quote_history_job(spark, tables, out_dir=out))
    assert_same_rows(spark_rows(qjobs.quote_history_job(spark, tables, out_dir=out)), first)
    for complete in (False, True):
        assert qjobs.daily_quote_rollup(spark, tables, out_dir=out, complete_days_only=complete).count() == 0


def test_every_day_of_the_hourly_series_is_stored(spark):
    rows = qjobs.hourly_series_partition_check(spark, f"{data_root()}/odd").collect()
    assert rows and all(r.matches for r in rows)


def test_pair_counts_of_a_busy_account_stay_linear(spark):
    # Made-up trades: 100,000 of one account within one bin, buys and sells in turn, all within the band.
    x = spark.range(100_000).selectExpr(
        "1 as login", "'EURUSD' as symbol", "cast(id % 2 as int) as cmd", "id as ticket",
        "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, cast(id % 20 as decimal(18,6))) as open_time")
    from marketlens.operators import bandpairs
    assert bandpairs.mt4_pair_counts(x).first().paired_deals_30_sec == 50_000 ** 2


def test_metrics_report_of_hand_made_tables(spark):
    # Made-up trades: login 7 has a 10 s trade and an opposite pair on MT4; login 8 a 5 s position on MT5.
    folder = tempfile.mkdtemp(prefix="report-")
    mt4(spark, [(1, 7, at(0), at(10), "EURUSD", 0), (2, 7, at(20), at(900), "EURUSD", 1),
                (3, 7, at(25), at(30), "EURUSD", 1)]).write.parquet(f"{folder}/mt4_trades.parquet")
    spark.createDataFrame([(3, "10")], schemas.MT4_MARKS).write.parquet(f"{folder}/mt4_marks.parquet")
    mt5(spark, [(1, 50, 8, at(0), "EURUSD", 0, 0), (2, 50, 8, at(5), "EURUSD", 1, 1)]).write.parquet(
        f"{folder}/mt5_deals.parquet")
    spark.createDataFrame([], schemas.MT5_MARKS).write.parquet(f"{folder}/mt5_marks.parquet")
    report = [tuple(r) for r in surveillance.trading_metrics_report(spark, folder).collect()]
    assert [r[0] for r in report] == [7, 8]
    assert (report[0][1], report[0][2], report[1][1]) == (1, 1, 1)
    assert surveillance.top_accounts(spark, folder, k=1).count() == 1
