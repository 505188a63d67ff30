"""Ingest of response files: what both rate endpoints returned, with its HTTP status.

A response file has one JSON object per line with ``endpoint``,
``date_time`` (fetch time in Moscow), ``http_status`` and ``raw_response``.
JSON escapes line breaks and quotes, and tells a missing body from an empty
one, so each body comes back character for character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import payload as pl
from marketlens.operators import quotes as q
from marketlens.sources import partlog

LIVE, TIMEFRAME = "live", "timeframe"
FILE_SCHEMA = "endpoint string, date_time string, http_status int, raw_response string"


def write_response_files(responses: DataFrame, endpoint: str, folder: str) -> None:
    """Adds responses ``(date_time, http_status, raw_response)`` of an endpoint to a folder, as new files."""
    responses.select(F.lit(endpoint).alias("endpoint"), F.col("date_time").cast("string"), "http_status",
                     "raw_response").write.mode("append").json(folder)


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every response of the files in a folder, with the ``file`` it came from."""
    return spark.read.schema(FILE_SCHEMA).option("mode", "FAILFAST").json(folder).select(
        "endpoint", F.col("date_time").cast("timestamp_ntz").alias("date_time"), "http_status", "raw_response",
        F.col("_metadata.file_path").alias("file"))


def ingest(spark: SparkSession, folder: str, raw_log: str, rejects: str) -> DataFrame:
    """Lands the response files that were not taken in before; returns every response with its verdict.

    Accepted live responses go to ``raw_log``, and rejected ones of both
    endpoints, with status and reason, to ``rejects``.  A file is taken in as
    a whole, whatever the log holds already, and only once.  Accepted
    date-range responses are left to the history job.  Columns: endpoint,
    date_time, http_status, raw_response, accepted, reason.
    """
    responses = read_response_files(spark, folder)
    judged = q.classify(responses).drop("_v").withColumnRenamed("file", "input")
    files = responses.select(F.col("file").alias("input"))
    ok = F.col("reason") == pl.REASON_OK
    partlog.append_inputs(judged.where(ok & (F.col("endpoint") == LIVE)).select("date_time", "raw_response", "input"),
                          files, raw_log)
    partlog.append_inputs(judged.where(~ok), files, rejects)
    return judged.select("endpoint", "date_time", "http_status", "raw_response", ok.alias("accepted"), "reason")
