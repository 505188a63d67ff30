"""A table of days whose appends and rewrites count as a whole or not at all.

Rows lie in ``<path>/day=<day>/part=<part>``.  Spark moves finished files to
their place one by one, so a part may be incomplete after a crash.  It only
counts once ``<path>-parts`` records it, which is the last step of every
write.  A record is one file, so it appears at once.  Records also say which
days of older parts a rewrite has replaced.  Nothing is ever deleted: files of
unrecorded and replaced parts stay until someone clears them out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.sources import storage

# A row without a day records a complete part and its input; one with a day says that the part lost that day.
RECORDS = T.StructType([T.StructField("part", T.StringType()), T.StructField("input", T.StringType()),
                        T.StructField("day", T.DateType())])
FILE_BYTES = 128 << 20


def _records(spark: SparkSession, path: str) -> DataFrame:
    return storage.read_or_empty(spark, f"{path}-parts", RECORDS)


def _record(rows: DataFrame, path: str) -> None:
    rows.coalesce(1).write.mode("append").parquet(f"{path}-parts")


def _write(rows: DataFrame, path: str, name: str, sort: list[str], spread: Column | None = None) -> str:
    part = f"{name}.{uuid.uuid4().hex[:12]}"
    storage.append_partitioned(rows.withColumn("part", F.lit(part)), path, "day", sort, below=["part"], spread=spread)
    return part


def append_inputs(rows: DataFrame, inputs: DataFrame, path: str, time: str = "date_time") -> None:
    """Appends, by their day, the rows of those ``inputs`` that the table does not hold yet.

    Both have a column ``input``, which is not stored with the rows; an input
    may have no rows.  If an earlier attempt stopped halfway, what it left
    does not count, and its inputs are written again.  Repeated rows stay
    repeated.
    """
    new = inputs.select("input").distinct().join(_records(rows.sparkSession, path).select("input"), "input", "left_anti")
    if not new.isEmpty():
        fresh = rows.join(new, "input", "left_semi").drop("input").withColumn("day", F.col(time).cast("date"))
        part = _write(fresh, path, "landed", [time])
        _record(new.select(F.lit(part).alias("part"), "input", F.lit(None).cast("date").alias("day")), path)


def append(rows: DataFrame, path: str, input_id: str, time: str = "date_time") -> None:
    """As :func:`append_inputs` for a single input."""
    inputs = rows.sparkSession.createDataFrame([(input_id,)], "input string")
    append_inputs(rows.withColumn("input", F.lit(input_id)), inputs, path, time)


def read(spark: SparkSession, path: str, schema: T.StructType, unfinished: bool = False) -> DataFrame:
    """The rows that count, with ``day``, ``part``, ``file`` and ``file_bytes``.

    With ``unfinished`` also those that attempts without a record left behind.
    """
    stored = schemas.extended(schema, ("day", T.DateType()), ("part", T.StringType()))
    if not storage.path_exists(spark, path):
        return spark.createDataFrame([], schemas.extended(stored, ("file", T.StringType()), ("file_bytes", T.LongType())))
    rows = spark.read.schema(stored).parquet(path).select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_bytes"))
    records = _records(spark, path)
    if not unfinished:
        rows = rows.join(records.where(F.col("day").isNull()).select("part"), "part", "left_semi")
    return rows.join(records.where(F.col("day").isNotNull()).select("day", "part"), ["day", "part"], "left_anti").select(
        *stored.fieldNames(), "file", "file_bytes")


def files_by_day(rows: DataFrame) -> DataFrame:
    """Per day of :func:`read`: n_rows, files and their bytes."""
    per_file = rows.groupBy("day", "file").agg(F.count(F.lit(1)).alias("n"), F.first("file_bytes").alias("size"))
    return per_file.groupBy("day").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("files"),
                                       F.sum("size").alias("bytes"))


def compact(spark: SparkSession, path: str, schema: T.StructType, time: str = "date_time",
            file_bytes: int = FILE_BYTES) -> None:
    """Merges the files of each day into few, sorted by time: one for each ``file_bytes`` that the day holds.

    Days that have no more files than that are left alone.  The new files
    replace the old ones in a single step at the end, so a rewrite that stops
    earlier changes nothing, and one that finds nothing to do writes nothing.
    """
    rows = read(spark, path, schema)
    days = files_by_day(rows).withColumn("wanted", F.ceil(F.col("bytes") / file_bytes)).where(
        F.col("files") > F.col("wanted")).select("day", "wanted")
    old = rows.join(days, "day")
    if old.isEmpty():
        return
    share = F.pmod(F.xxhash64(time), F.col("wanted"))
    part = _write(old.select(*schema.fieldNames(), "day", share.alias("share")), path, "compacted", [time], F.col("share"))
    replaced = old.select("part", F.lit(None).cast("string").alias("input"), "day").distinct()
    _record(replaced.unionByName(spark.createDataFrame([(part, None, None)], RECORDS)), path)
