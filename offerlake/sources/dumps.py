"""Dump files -> one row per JSON record.

A dump file is a row ``(path, modified_at, body)`` whose body should be one JSON
array of offer records.  The body is parsed once into one VARIANT per record, so
later steps read fields without re-parsing text and can tell an absent key (SQL NULL)
from an explicit JSON null (``is_variant_null``).
Parsing happens inside the scan's tasks: no shuffle, one file per row.

A record in which a key is repeated keeps the last value when the session sets
``spark.sql.variant.allowDuplicateKeys``; otherwise its file counts as unreadable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DUMP_SUFFIX = ".json"
# Only standard JSON counts as readable.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_dump_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Dump files stored as plain files: every ``*.json`` at any depth of ``folder``."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*" + DUMP_SUFFIX)
        .text(folder, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
            F.col("value").alias("body"),
        )
    )


def json_dump_files(files: DataFrame) -> DataFrame:
    """Keep files whose path ends in ``.json`` exactly (``.JSON``, ``.json.bak`` are skipped)."""
    return files.where(F.col("path").endswith(DUMP_SUFFIX))


def with_records(files: DataFrame) -> DataFrame:
    """Add ``records`` (``array<variant>``) and ``readable`` to each dump file row.

    A body is readable when all of it is one JSON array.  The parser stops at the end of the
    first value, so each body is parsed inside an array that a checksum of it closes: the
    checksum comes second only if nothing else follows the body's own array.

    Parsing is the costly step, so a dump table that arrives in fewer splits
    than there are cores is spread by path first.
    """
    from offerlake.session import spread

    seal = F.xxhash64("body").cast("string")
    sealed = F.concat(F.lit("["), F.col("body"), F.lit(',["'), seal, F.lit('"]]'))
    parsed = spread(files, "path").withColumn("parsed", F.from_json(sealed, "array<array<variant>>", STRICT))
    closes = (F.size("parsed") == 2) & (F.try_variant_get(F.get(F.get("parsed", 1), 0), "$", "string") == seal)
    records = F.when(closes, F.get("parsed", 0))
    return parsed.withColumn("records", records).withColumn("readable", F.col("records").isNotNull()).drop("parsed")


def scan_records(files: DataFrame) -> DataFrame:
    """One row per record of every readable ``.json`` file: path, pos (from 0), rec (variant)."""
    parsed = with_records(json_dump_files(files))
    # posexplode_outer plus a filter above it keeps the optimizer from adding a
    # non-empty check below the projection, which would parse each body again.
    return parsed.select(
        "path",
        "modified_at",
        F.posexplode_outer("records").alias("pos", "rec"),
    ).where(F.col("pos").isNotNull())


def scan_json_dumps(files: DataFrame) -> DataFrame:
    """``(path, pos, record)`` with each record rendered back as JSON text."""
    return scan_records(files).select("path", "pos", F.to_json("rec").alias("record"))
