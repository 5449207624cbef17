"""Saved job pages stored as plain files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file directly inside ``folder`` as ``(path, url, html)``; ``url`` is NULL.

    Files are read whole as UTF-8; sub-folders are not entered and no extension
    is required, matching pages saved by hand into one folder.
    """
    return spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.lit(None).cast("string").alias("url"),
        F.col("value").alias("html"),
    )
