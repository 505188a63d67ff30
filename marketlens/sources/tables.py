"""Readers for the input tables.

Input tables live in one folder as ``<name>.parquet`` (a file or a folder of
part files).  Reads use the declared schema and check the stored columns
against it, so a changed export fails loudly instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions import timefn


class SchemaMismatch(ValueError):
    """The stored columns or types differ from the declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Fails unless ``df`` has exactly the declared column names and types, in order."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: columns {got} do not match declared {want}")
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str,
               declared: T.StructType | None = None) -> DataFrame:
    """Reads one input table and validates it against its declared schema."""
    declared = declared or schemas.ALL_TABLES[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    return check_schema(df, declared, name)


def read_trades(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four trade tables by name."""
    return {name: read_table(spark, tables_dir, name) for name in schemas.TRADE_TABLES}


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Loads a trade export: comma separated, header row, columns by position, doubled quotes.

    The whole load fails on a malformed row, as a database bulk load does.
    A quoted empty string reads as null.
    """
    declared = schemas.ALL_TABLES[name]
    return (
        spark.read.schema(declared)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("enforceSchema", True)
        .csv(path)
    )


def read_csv_trades(spark: SparkSession, csv_dir: str) -> dict[str, DataFrame]:
    """The four trade exports ``<csv_dir>/<table>.csv`` loaded with their declared types."""
    return {name: read_csv_table(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name) for name in schemas.TRADE_TABLES}


def read_response_files(spark: SparkSession, path: str, http_status: int = 200) -> DataFrame:
    """Landed response bodies, one file per response, as (date_time, http_status, raw_response).

    The fetch time is the file's modification time shown as Moscow wall time
    in whole seconds; the body is the whole file text, unaltered.
    """
    files = spark.read.option("wholetext", True).text(path).select(
        "value", F.col("_metadata.file_modification_time").alias("_mtime"))
    return files.select(
        timefn.moscow_time(F.unix_seconds(F.col("_mtime"))).alias("date_time"),
        F.lit(http_status).cast("int").alias("http_status"),
        F.col("value").alias("raw_response"),
    )
