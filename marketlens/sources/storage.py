"""Writers and table-state checks for the tables the jobs maintain.

All paths may be any Hadoop file system URI.  Existence checks go through
the Hadoop FileSystem API on the driver (metadata only); data is only ever
moved by Spark writers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when it does not exist yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def table_is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """True when nothing is stored at ``path`` or the stored table has no rows."""
    if not path_exists(spark, path):
        return True
    try:
        return spark.read.parquet(path).isEmpty()
    except Exception as exc:  # a folder without data files cannot be read as Parquet
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return True
        raise


def append_partitioned(df: DataFrame, path: str, day_col: str, sort_cols: list[str], below: Sequence[str] = (),
                       spread: Column | None = None) -> None:
    """Appends ``df`` partitioned by ``day_col`` and the columns ``below`` it, each file sorted by ``sort_cols``.

    Small days are dealt over all shuffle partitions, one file each, and
    adaptive execution splits a day that is too large for one task.  With
    ``spread``, rows of a day are dealt by that column instead, which is not stored.
    """
    rows = df.hint("rebalance", day_col) if spread is None else df.repartition(F.col(day_col), spread).drop(spread)
    conf, gather = df.sparkSession.conf, "spark.sql.adaptive.coalescePartitions.enabled"
    before = conf.get(gather)
    conf.set(gather, "false")  # else one task would write the files of many small days, one after another
    try:
        rows.sortWithinPartitions(day_col, *sort_cols).write.mode("append").partitionBy(day_col, *below).parquet(path)
    finally:
        conf.set(gather, before)


def write_sorted(df: DataFrame, path: str, sort_cols: list[str], mode: str = "append") -> None:
    """Writes an unpartitioned table range-partitioned and sorted by ``sort_cols``.

    No partition count is fixed, so adaptive execution sizes the output files.
    """
    df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols).write.mode(mode).parquet(path)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes a report as CSV with a header row and no index column; quotes are doubled.

    Executors write the part files in parallel; ``single_file`` funnels the
    report through one task and is only for small reports.  An existing
    ``path`` is never replaced: the write fails instead.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
