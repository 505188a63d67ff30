"""The quote log survives stops: half-landed inputs, half-done rewrites, reruns and new files.

All responses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens import schemas
from marketlens.operators import quotes as q
from marketlens.plans import quotes, responsefiles
from marketlens.sources import partlog, storage

T0 = dt.datetime(2024, 5, 1, 23, 30)
GOOD = '{"success": true, "note": "Привет\\n \\"x\\""}'


def responses(spark, days=3, per_day=4):
    rows = [(T0 + dt.timedelta(days=d, minutes=m), 200, GOOD) for d in range(days) for m in range(per_day)]
    return spark.createDataFrame([*rows, rows[0], (T0, 503, GOOD), (T0, 200, None)], schemas.RESPONSES)


def log(spark, path):
    return Counter(tuple(r) for r in quotes.read_raw_log(spark, path).collect())


def test_a_landing_that_stopped_after_one_day_is_completed(spark, tmp_path):
    raw, rejects, new = f"{tmp_path}/raw", f"{tmp_path}/rejects", responses(spark)
    want = Counter(tuple(r) for r in q.accepted(new).select("date_time", "raw_response").collect())
    begun = new.where((F.col("http_status") == 200) & F.col("raw_response").isNotNull()).select(
        "date_time", "raw_response", F.col("date_time").cast("date").alias("day"), F.lit("stopped").alias("part"))
    storage.append_partitioned(begun.where("day = date'2024-05-01'"), raw, "day", ["date_time"], below=["part"])
    assert not log(spark, raw)
    report = quotes.complete_landing(spark, {"a": new}, raw, rejects).orderBy("day").collect()
    assert [tuple(r)[1:] for r in report] == [(5, 5), (0, 4), (0, 4)]
    assert log(spark, raw) == want and max(want.values()) == 2
    quotes.complete_landing(spark, {"a": new}, raw, rejects)
    assert log(spark, raw) == want
    assert partlog.read(spark, rejects, schemas.RESPONSES).count() == 2


def test_compaction_keeps_every_row(spark, tmp_path, monkeypatch):
    raw, rejects = f"{tmp_path}/raw", f"{tmp_path}/rejects"
    for n in range(3):
        quotes.land_responses(spark, responses(spark, days=n + 1), raw, rejects, input_id=f"run-{n}")
    want = log(spark, raw)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as halfway:
        halfway.setattr(partlog, "_record", stop)
        with pytest.raises(RuntimeError):
            partlog.compact(spark, raw, schemas.RAW_LOG)
    assert log(spark, raw) == want

    def files():
        return {r.day.day: (r.n_rows, r.files) for r in partlog.files_by_day(partlog.read(spark, raw, schemas.RAW_LOG)).collect()}

    assert files() == {1: (15, 3), 2: (8, 2), 3: (4, 1)}
    partlog.compact(spark, raw, schemas.RAW_LOG)
    assert log(spark, raw) == want and files() == {1: (15, 1), 2: (8, 1), 3: (4, 1)}
    for (name,) in partlog.read(spark, raw, schemas.RAW_LOG).select("file").distinct().collect():
        times = [r.date_time for r in spark.read.parquet(name).collect()]
        assert times == sorted(times)
    stored = sorted(p.name for p in (tmp_path / "raw").rglob("*.parquet"))
    partlog.compact(spark, raw, schemas.RAW_LOG)
    assert sorted(p.name for p in (tmp_path / "raw").rglob("*.parquet")) == stored
    quotes.land_responses(spark, responses(spark, days=1), raw, rejects, input_id="run-0")
    assert log(spark, raw) == want
    quotes.land_responses(spark, responses(spark, days=1), raw, rejects, input_id="later")
    assert sum(log(spark, raw).values()) == sum(want.values()) + 5


def test_a_large_day_is_written_as_several_files(spark, tmp_path):
    rows = spark.range(200_000).select(F.lit(T0).alias("date_time"), F.sha2(F.col("id").cast("string"), 256).alias("raw_response"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1MB")
    try:
        partlog.append(rows, f"{tmp_path}/raw", "a")
    finally:
        spark.conf.unset(size)
    (day,) = partlog.files_by_day(partlog.read(spark, f"{tmp_path}/raw", schemas.RAW_LOG)).collect()
    assert day.n_rows == 200_000 and day.files > 1


def test_only_named_days_of_the_series_are_read(spark, tmp_path):
    bodies = [(T0 + dt.timedelta(days=d), 200, f'{{"success": true, "timestamp": {1714600000 + 86400 * d}, "source": "BTC"}}')
              for d in range(4)]
    rows = q.accepted(spark.createDataFrame(bodies, schemas.RESPONSES))
    quotes.extend_hourly(spark, rows.where(F.col("date_time") < T0 + dt.timedelta(days=2)), f"{tmp_path}/hourly")
    plans = []
    write = storage.append_partitioned
    storage.append_partitioned = lambda df, *a, **k: (plans.append(df._jdf.queryExecution().toString()), write(df, *a, **k))
    try:
        quotes.extend_hourly(spark, rows, f"{tmp_path}/hourly")
    finally:
        storage.append_partitioned = write
    assert quotes.read_hourly(spark, f"{tmp_path}/hourly").count() == 4
    assert any("PartitionFilters" in line and "array_contains" in line for line in plans[0].splitlines())


def test_response_files_are_taken_in_once_and_whole(spark, tmp_path):
    files, raw, rejects = (f"{tmp_path}/{n}" for n in ("files", "raw", "rejects"))
    odd = spark.createDataFrame([(T0, 200, GOOD), (T0, 200, GOOD), (T0, 503, GOOD), (T0, 200, None), (T0, 200, ""),
                                 (T0 + dt.timedelta(microseconds=5), 200, ' {"success": true,\r\n"a": "б"}\t ')], schemas.RESPONSES)
    responsefiles.write_response_files(odd, "live", files)
    responsefiles.write_response_files(odd, "timeframe", files)
    for _ in range(2):
        got = responsefiles.ingest(spark, files, raw, rejects)
        for endpoint in ("live", "timeframe"):
            back = got.where(F.col("endpoint") == endpoint).select("date_time", "http_status", "raw_response")
            assert Counter(back.collect()) == Counter(odd.collect())
        assert Counter(r.reason for r in got.where("endpoint = 'live'").collect()) == {"ok": 3, "http_status": 1, "no_body": 2}
        assert sum(log(spark, raw).values()) == 3
    responsefiles.write_response_files(odd.limit(1), "live", files)
    responsefiles.ingest(spark, files, raw, rejects)
    assert log(spark, raw)[T0, GOOD] == 3
    columns = schemas.extended(schemas.RESPONSES, ("endpoint", StringType()))
    assert Counter(r.endpoint for r in partlog.read(spark, rejects, columns).collect()) == {"live": 3, "timeframe": 3}
