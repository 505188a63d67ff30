"""Starting file-source streams and running them to the end of the available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.sources import storage


def source_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Stream source path of an input table: its folder, or a pattern that matches only it when it is one file.

    A file source needs a folder or a pattern, so one character is put in brackets.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    fs, p = storage.fs_path(spark, path)
    return f"{path[:-1]}[{path[-1]}]" if fs.isFile(p) else path


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema; new files are picked up in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Appends a stream to a Parquet table; the file sink and checkpoint make each batch land once."""
    w = df.writeStream.format("parquet").outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Waits for every query; a failed query raises."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
