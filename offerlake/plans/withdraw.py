"""Taking faulty dump files back out of an offer table, as if they had never been loaded."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators import merge
from offerlake.plans.loaders import accepted_batch, load_dumps, offer_table
from offerlake.schema import NATURAL_KEY, OFFER, OFFER_COLUMNS, PAYLOAD_COLUMNS
from offerlake.session import new_run_dir
from offerlake.sources.batches import complete_batches, read_batches, write_batch, write_once
from offerlake.sources.tables import read_table


def withdraw_files(
    spark: SparkSession, paths: DataFrame, stored: DataFrame | None, load_dir: str, table_dir: str, out_dir: str
) -> DataFrame:
    """Undo the load of some dump files; returns the table's newest version.

    ``load_dir`` is the output folder of the :func:`load_dumps` that made the table from ``stored``
    and the dumps.  Only offers whose key a withdrawn record has are merged again, from the stored
    rows and the records of the files that remain, and only their buckets are written.  Offers that
    stay keep their id.  Files withdrawn earlier stay withdrawn, and a path that was never loaded
    changes nothing.  ``removed_offers`` and ``restored_offers`` under ``out_dir`` list the offers
    that are gone and those that got an earlier row back.
    """
    gone_dir = f"{load_dir}/withdrawn_files"
    write_batch(paths.select("path").distinct(), gone_dir, len(complete_batches(spark, gone_dir)))
    gone = read_batches(spark, gone_dir, paths.select("path").schema).distinct()
    batch = accepted_batch(spark.read.parquet(complete_batches(spark, f"{load_dir}/staged_records")[0][1]))
    batch = batch.withColumn("path", F.col("arrival.path"))
    keys = write_once(batch.join(gone, "path", "left_semi").select(*NATURAL_KEY).distinct(), f"{out_dir}/withdrawn_keys")
    rest = batch.join(gone, "path", "left_anti").drop("path").join(keys, NATURAL_KEY, "left_semi")
    base = spark.createDataFrame([], OFFER) if stored is None else stored.join(keys, NATURAL_KEY, "left_semi").select(*OFFER_COLUMNS)
    remaining = write_once(merge.upsert_batch(base, rest).drop("id"), f"{out_dir}/remaining_offers")

    table = offer_table(spark, table_dir)
    while True:
        seen = table.latest()
        width = table.facts(seen)["width"]
        touched = [row[0] for row in keys.select(table.bucket(width)).distinct().collect()]
        current = table.read(seen, touched)
        back = remaining.join(current.select(*NATURAL_KEY, "id"), NATURAL_KEY).select(*OFFER_COLUMNS)
        changed = current.join(keys, NATURAL_KEY, "left_anti").select(*OFFER_COLUMNS).unionByName(back)
        if table.commit(changed, width, seen, touched, f"withdraw-{uuid.uuid4().hex[:16]}"):
            break
    before = current.join(keys, NATURAL_KEY, "left_semi")
    content = F.to_json(F.struct(*PAYLOAD_COLUMNS))
    unchanged = before.select("id", content.alias("content"))
    write_once(before.join(back, "id", "left_anti").select(*OFFER_COLUMNS), f"{out_dir}/removed_offers")
    write_once(back.withColumn("content", content).join(unchanged, ["id", "content"], "left_anti").drop("content"), f"{out_dir}/restored_offers")
    return table.read()


def withdraw_dumps(spark: SparkSession, tables_dir: str, prefix: str = "dumps/2023/09/") -> DataFrame:
    """Load all dumps into the stored offers, then withdraw the files whose path starts with ``prefix``."""
    files, stored = read_table(spark, tables_dir, "dump_files"), read_table(spark, tables_dir, "offer_store")
    run = new_run_dir(spark, "withdraw_dumps")
    load_dumps(spark, files, stored, f"{run}/load", table_dir=f"{run}/offers")
    faulty = files.where(F.col("path").startswith(prefix)).select("path")
    return withdraw_files(spark, faulty, stored, f"{run}/load", f"{run}/offers", f"{run}/withdrawal")
