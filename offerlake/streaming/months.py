"""Live count of offers per publication month as dump files stream in.

State lives in Structured Streaming's state store, one small entry per offer
key: the current winner's rank (date, arrival) and month.  For each key touched
by a micro-batch, ``applyInPandasWithState`` picks the new winner among the
stored one and the batch's records and emits month moves: ``+1`` for the new
winner's month, ``-1`` for the month it left.  A ``foreachBatch`` sink folds the
moves into the month-count table (one row per month), written as a new version
per batch and skipped when a replayed batch was already applied.  Work per
batch grows with the batch, not with the number of keys ever seen.

Keys with a NULL location never merge, so each such record is its own key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from offerlake.functions.timestamps import year_month
from offerlake.operators import records as R
from offerlake.schema import NATURAL_KEY
from offerlake.sources.versioned import VersionedTable

STATE_SCHEMA = "date_add timestamp_ntz, modified_at timestamp_ntz, path string, pos int, year_month string"
MOVE_SCHEMA = "year_month string, delta bigint"
COUNT_SCHEMA = "year_month string, total_offers bigint"


def keyed_records(files: DataFrame) -> DataFrame:
    """Accepted dump records as ``(key..., solo, date_add, modified_at, path, pos, year_month)``."""
    items = R.staged_items(R.stage_records(files)).where(F.col("reason").isNull())
    solo = F.when(
        F.col("offer.location").isNull(), F.concat_ws("#", F.col("path"), F.col("pos").cast("string"))
    )
    return items.select(
        *[F.col(f"offer.{k}").alias(k) for k in NATURAL_KEY],
        solo.alias("solo"),
        F.col("offer.date_add").alias("date_add"),
        "modified_at",
        "path",
        "pos",
        year_month(F.col("offer.date_add")).alias("year_month"),
    )


def _py(value):
    if value is None or (not isinstance(value, str) and pd.isna(value)):
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    return value


def _wins(a: tuple, b: tuple) -> bool:
    """True when record ``a`` beats ``b``: newer date (NULL loses), then earlier arrival."""
    da, db = a[0], b[0]
    if da is not None and db is None:
        return True
    if da is None and db is not None:
        return False
    if da is not None and da != db:
        return da > db
    return (a[1], a[2], a[3]) < (b[1], b[2], b[3])


def _update(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    best = tuple(state.get) if state.exists else None
    old_month = best[4] if best is not None else None
    start = best
    for pdf in frames:
        for row in zip(pdf["date_add"], pdf["modified_at"], pdf["path"], pdf["pos"], pdf["year_month"]):
            cand = tuple(_py(v) for v in row)
            if cand[3] is not None:
                cand = cand[:3] + (int(cand[3]),) + cand[4:]
            if best is None or _wins(cand, best):
                best = cand
    if best is None or best == start:
        return
    state.update(best)
    moves = []
    if start is not None:
        moves.append((old_month, -1))
    moves.append((best[4], 1))
    if start is not None and old_month == best[4]:
        moves = []
    if moves:
        yield pd.DataFrame(moves, columns=["year_month", "delta"])


def month_moves(records: DataFrame) -> DataFrame:
    """Streaming ``(year_month, delta)`` rows from keyed records (stateful per key)."""
    from offerlake.session import ship_package

    ship_package(records.sparkSession)
    return records.groupBy(*NATURAL_KEY, "solo").applyInPandasWithState(
        _update, MOVE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


class MonthCountSink:
    """Folds each batch's month moves into a versioned month-count table, once per batch."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.counts = VersionedTable(spark, f"{out_dir}/offers_by_month")

    def __call__(self, moves: DataFrame, batch_id: int) -> None:
        current = self._counts()
        # The counts carry the batch they include, so a batch that is replayed is seen in one look.
        last = current.agg(F.max("batch")).first()[0]
        if last is not None and last >= batch_id:
            return
        summed = moves.groupBy("year_month").agg(F.sum("delta").alias("delta"))
        merged = (
            current.select("year_month", F.col("total_offers").alias("delta"))
            .unionByName(summed)
            .groupBy("year_month")
            .agg(F.sum("delta").cast("bigint").alias("total_offers"))
            .where(F.col("total_offers") > 0)
        )
        self.counts.write(merged.withColumn("batch", F.lit(batch_id).cast("bigint")))

    def _counts(self) -> DataFrame:
        if self.counts.exists():
            return self.counts.read()
        return self.spark.createDataFrame([], f"{COUNT_SCHEMA}, batch bigint")

    def result(self) -> DataFrame:
        return self._counts().drop("batch")
