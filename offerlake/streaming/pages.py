"""Job pages extracted as they are stored.

The DOM pass and the native extraction steps run on each micro-batch of the
page stream; the layout table is static and broadcast.  ``foreachBatch``
writes every result row to the output table and the rows with a reason to the
quarantine, each in a per-batch folder, so a replayed batch writes nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators import pages as P
from offerlake.sources import batches


class PageStreamSink:
    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(batch, f"{self.out}/offers", batch_id)
        done = [p for b, p in batches.complete_batches(self.spark, f"{self.out}/offers") if b == batch_id]
        written = self.spark.read.parquet(done[0])
        batches.write_batch(written.where(F.col("reason").isNotNull()), f"{self.out}/quarantine", batch_id)

    def offers(self, schema) -> DataFrame:
        return batches.read_batches(self.spark, f"{self.out}/offers", schema)


def extracted_stream(pages: DataFrame, layouts: DataFrame) -> DataFrame:
    return P.offers_from_raw(P.read_pages(pages.select("path", "url", "html"), layouts))
