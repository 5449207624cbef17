"""Streaming readers of the service's tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from offerlake.schema import TABLE_SCHEMAS
from offerlake.session import hadoop_path
from offerlake.sources.tables import table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None):
    """Rows of the table ``<tables_dir>/<name>.parquet`` as a stream.

    A table that is a folder is watched for new part files; a single file is picked out of
    the folder it lies in.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    system, path = hadoop_path(spark, table_path(tables_dir, name))
    folder = system.exists(path) and system.getFileStatus(path).isDirectory()
    if not folder:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(table_path(tables_dir, name) if folder else tables_dir)


def run_available(stream_writer) -> None:
    """Start a writer with an available-now trigger and wait until it has drained its input."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


