"""Dump files merged into the offer table as they arrive.

Each micro-batch is handled by :class:`DumpStreamMerger` inside
``foreachBatch``:

1. drop files whose path was loaded before (a path that arrives again is ignored);
2. check and normalize the records (the batch's staged records are written once);
3. merge the accepted records newest-wins into the buckets of the offer table that hold
   their keys, with arrival ``(modified_at, path, pos)`` after every stored row, as a new
   version: each arrival becomes visible whole or not at all, and a small one costs little;
4. record the loaded paths and mark the batch done.

A restart replays at most the unfinished batch.  Every step is idempotent for
that batch (per-batch output folders, the "loaded before" check and the
merge law "merging the same rows again changes nothing"), so no file is ever
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators import reports
from offerlake.operators import records as R
from offerlake.plans.loaders import merge_into
from offerlake.schema import NATURAL_KEY, OFFER, PAYLOAD_COLUMNS
from offerlake.sources import batches
from offerlake.sources.bucketed import BucketedTable
from offerlake.sources.versioned import VersionedTable

LOADED_SCHEMA = "path string, modified_at timestamp_ntz"
QUARANTINE_SCHEMA = "path string, pos int, reason string"


class DumpStreamMerger:
    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        stored: DataFrame | None = None,
        month_counts: bool = False,
        prefix: str = R.HIRELOOP_PREFIX,
        site: str = R.HIRELOOP_SITE,
    ):
        self.spark = spark
        self.out = out_dir
        self.stored = stored
        self.month_counts = month_counts
        self.prefix = prefix
        self.site = site
        self.table = BucketedTable(spark, f"{out_dir}/offers", OFFER, NATURAL_KEY)
        self.counts = VersionedTable(spark, f"{out_dir}/offers_by_month")

    def _loaded(self) -> DataFrame:
        return batches.read_batches(self.spark, f"{self.out}/loaded_paths", _schema(self.spark, LOADED_SCHEMA))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        if batches.batch_done(spark, f"{self.out}/loaded_paths", batch_id):
            return
        files = batch.groupBy("path").agg(
            F.min_by(F.struct("modified_at", "body"), F.col("modified_at")).alias("f")
        ).select("path", "f.modified_at", "f.body")
        files = files.join(self._loaded().select("path"), "path", "left_anti")

        staged_root = f"{self.out}/staged_records"
        batches.write_batch(R.stage_records(files, self.prefix, self.site), staged_root, batch_id)
        staged = [p for b, p in batches.complete_batches(spark, staged_root) if b == batch_id][0]
        staged = spark.read.parquet(staged)
        items = R.staged_items(staged)
        batches.write_batch(
            items.where(F.col("reason").isNotNull()).select("path", "pos", "reason"),
            f"{self.out}/quarantine",
            batch_id,
        )
        rows = items.where(F.col("reason").isNull()).select(
            *[F.col(f"offer.{c}").alias(c) for c in PAYLOAD_COLUMNS],
            F.struct("modified_at", "path", "pos").alias("arrival"),
        )
        merge_into(self.table, rows, self.stored, f"batch-{batch_id}")
        if self.month_counts:
            self.counts.write(reports.offers_by_month(self.table.read()))
        batches.write_batch(
            staged.select("path", "modified_at").distinct(), f"{self.out}/loaded_paths", batch_id
        )

    def quarantine(self) -> DataFrame:
        return batches.read_batches(
            self.spark, f"{self.out}/quarantine", _schema(self.spark, QUARANTINE_SCHEMA)
        )


def _schema(spark: SparkSession, ddl: str):
    from pyspark.sql.types import StructType

    return StructType.fromDDL(ddl)


def stream_merge(files_stream: DataFrame, merger: DumpStreamMerger, checkpoint: str):
    """A stream writer that merges each micro-batch of dump files with ``merger``."""
    return (
        files_stream.writeStream.foreachBatch(merger)
        .option("checkpointLocation", checkpoint)
    )
