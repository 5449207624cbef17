"""Newest-wins merge of offer batches into a stored offer table.

Rule: per key the winner is the row with the greatest ``date_add`` (NULL loses
to any date); among equal dates the earliest arrival wins.  Stored rows arrive
before every batch row, in id order; batch rows arrive in the order of their
``arrival`` struct (for dumps ``(path, pos)``).  Rows whose key has a NULL part
that must not merge (a NULL location) each stay their own row.

Plan: one ``groupBy`` on the key with ``min_by(payload, rank)``.  ``min_by`` is a
declarative aggregate, so Spark combines it map-side before the shuffle: an
offer repeated in thousands of daily files, or a key holding a third of all
rows, is reduced per task first and never gathered into one task.  ``rank`` is
a struct with a unique arrival at its end, so the choice is deterministic.

Ids: a stored key keeps the smallest stored id of its rows.  New keys get
``max_stored_id + 1 + seq * width + bucket`` where ``bucket`` hashes the key into
``width`` buckets and ``seq`` numbers the bucket's new keys by first arrival: unique,
never a stored id, identical when the same load runs again, and computed without any
global sort.  A table kept in buckets numbers keys in its own, so the shuffle that
numbers them also brings each bucket's rows together for writing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.schema import NATURAL_KEY, OFFER, OFFER_COLUMNS, PAYLOAD_COLUMNS

# Many more buckets than a cluster has tasks, so that numbering spreads evenly over all of them.
ID_BUCKETS = 1 << 20


def _date_rank(date_add: Column) -> Column:
    """Ascending sort key that puts the newest date first and NULL dates last.

    ``latest - date_add`` is a day-time interval computed on wall-clock values,
    so the order never depends on the session time zone.
    """
    latest = F.lit("9999-12-31 23:59:59.999999").cast("timestamp_ntz")
    return F.struct(date_add.isNull().alias("undated"), (latest - date_add).alias("age"))


def tag_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Union stored and batch rows with a common, totally ordered ``arrival``.

    ``arrival`` = (src, stored id, batch arrival): 0 for stored rows, 1 for the batch.
    ``batch`` must carry the payload columns and an orderable ``arrival`` column.
    """
    batch_arrival_type = batch.schema["arrival"].dataType.simpleString()
    stored_rows = stored.select(
        F.col("id").alias("stored_id"),
        *PAYLOAD_COLUMNS,
        F.struct(
            F.lit(0).alias("src"),
            F.col("id").alias("id"),
            F.lit(None).cast(batch_arrival_type).alias("batch"),
        ).alias("arrival"),
    )
    batch_rows = batch.select(
        F.lit(None).cast("bigint").alias("stored_id"),
        *PAYLOAD_COLUMNS,
        F.struct(
            F.lit(1).alias("src"),
            F.lit(None).cast("bigint").alias("id"),
            F.col("arrival").alias("batch"),
        ).alias("arrival"),
    )
    return stored_rows.unionByName(batch_rows)


def _solo(never_merge: Column) -> Column:
    """A per-row group tag for rows that must not merge (NULL for all others)."""
    return F.when(never_merge, F.col("arrival"))


def merge_winners(
    rows: DataFrame, key: Sequence[str], never_merge: Column
) -> DataFrame:
    """One row per key: the winner's payload, the kept stored id and the first arrival."""
    payload = F.struct(*[F.col(c) for c in PAYLOAD_COLUMNS])
    rank = F.struct(_date_rank(F.col("date_add")).alias("date"), F.col("arrival").alias("arrival"))
    grouped = rows.withColumn("solo", _solo(never_merge)).groupBy(*key, "solo").agg(
        F.min_by(payload, rank).alias("winner"),
        F.min("stored_id").alias("kept_id"),
        F.min("arrival").alias("first_arrival"),
    )
    return grouped.select(
        F.col("kept_id"),
        F.col("first_arrival"),
        F.xxhash64(*[F.col(k) for k in key], F.col("solo")).alias("key_hash"),
        "winner.*",
    )


def assign_ids(
    winners: DataFrame, max_stored_id: int | None, bucket: Column | None = None, width: int = ID_BUCKETS
) -> DataFrame:
    """Keep stored ids; give new keys ids above every stored id (see module doc).

    ``bucket`` numbers the ``width`` buckets of the table from 0.  One pass: the winners are
    aggregated once and shuffled once more, evenly (one row per key).
    """
    base = (max_stored_id if max_stored_id is not None else 0) + 1
    if bucket is None:
        bucket = F.pmod(F.col("key_hash"), F.lit(width))
    # New keys come first in each bucket, so that their numbers have no gaps.
    turn = Window.partitionBy(bucket).orderBy(F.col("kept_id").isNotNull(), "first_arrival")
    fresh_id = F.lit(base) + (F.row_number().over(turn) - 1) * F.lit(width) + bucket
    return winners.withColumn("id", F.coalesce(F.col("kept_id"), fresh_id)).select(*OFFER_COLUMNS)


def max_id(stored: DataFrame) -> int | None:
    """Largest stored id (one scalar; Parquet answers it from the id column alone)."""
    return stored.agg(F.max("id")).first()[0]


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str] = tuple(NATURAL_KEY),
    never_merge: Column | None = None,
    max_stored_id: int | None = None,
    bucket: Column | None = None,
    width: int = ID_BUCKETS,
) -> DataFrame:
    """Merge ``batch`` (payload + ``arrival``) into ``stored`` (offer table) newest-wins."""
    if never_merge is None:
        never_merge = F.col("location").isNull() if "location" in key else F.lit(False)
    if max_stored_id is None:
        max_stored_id = max_id(stored)
    winners = merge_winners(tag_rows(stored, batch), list(key), never_merge)
    return assign_ids(winners, max_stored_id, bucket, width)


def upsert_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Natural-key merge; rows with a NULL location never merge."""
    return upsert(stored, batch, NATURAL_KEY, F.col("location").isNull())


def upsert_by_link(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Link-keyed merge: a retitled offer replaces its earlier version; NULL links never merge."""
    return upsert(stored, batch, ["link"], F.col("link").isNull())


def build_table(batch: DataFrame) -> DataFrame:
    """A first table version from a batch alone (no stored rows)."""
    empty = batch.sparkSession.createDataFrame([], OFFER)
    return upsert(empty, batch, NATURAL_KEY, F.col("location").isNull(), max_stored_id=0)


# ---------------------------------------------------------------- outcomes


def upsert_outcomes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Per batch row: ``inserted``, ``updated`` or ``ignored`` against earlier rows of its key.

    Earlier rows are the stored rows of the key and earlier batch rows.  The
    running count and running max date are computed in two levels so a hot key
    is never sorted in one task: first within (key, chunk), where a chunk is the
    stored table or one batch ``path``; then across the few chunk summaries of
    the key.
    """
    rows = tag_rows(stored, batch).withColumn(
        "solo", _solo(F.col("location").isNull())
    )
    key = NATURAL_KEY + ["solo"]
    chunk = F.struct(
        F.col("arrival.src").alias("src"), F.col("arrival.batch.path").alias("path")
    )
    rows = rows.withColumn("chunk", chunk)
    within = Window.partitionBy(*key, "chunk").orderBy("arrival").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = rows.withColumn("prev_n", F.count(F.lit(1)).over(within)).withColumn(
        "prev_max", F.max("date_add").over(within)
    )
    chunks = rows.groupBy(*key, "chunk").agg(
        F.count(F.lit(1)).alias("chunk_n"), F.max("date_add").alias("chunk_max")
    )
    before = Window.partitionBy(*key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        *[F.col(k).alias(f"c_{k}") for k in key],
        F.col("chunk").alias("c_chunk"),
        F.coalesce(F.sum("chunk_n").over(before), F.lit(0)).alias("earlier_n"),
        F.max("chunk_max").over(before).alias("earlier_max"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"c_{k}")) for k in key] + [
        F.col("chunk") == F.col("c_chunk")
    ]
    joined = rows.where(F.col("arrival.src") == 1).join(chunks, cond).select(
        "arrival",
        *NATURAL_KEY,
        "date_add",
        (F.col("prev_n") + F.col("earlier_n")).alias("n_before"),
        F.greatest(F.col("prev_max"), F.col("earlier_max")).alias("max_before"),
    )
    outcome = (
        F.when(F.col("location").isNull() | (F.col("n_before") == 0), F.lit("inserted"))
        .when(
            F.col("date_add").isNotNull()
            & (F.col("max_before").isNull() | (F.col("date_add") > F.col("max_before"))),
            F.lit("updated"),
        )
        .otherwise(F.lit("ignored"))
    )
    return joined.select(
        F.col("arrival.batch.path").alias("path"),
        F.col("arrival.batch.pos").alias("pos"),
        *NATURAL_KEY,
        outcome.alias("outcome"),
    )


# ---------------------------------------------------------------- pruning

PRUNE_GROUP = ["title", "company", "category", "location", "source", "link", "operating_mode"]


def prune_older_duplicates(offers: DataFrame, drop_nulls: bool = False) -> DataFrame:
    """Keep the rows at their group's greatest ``date_add``; every tied row stays.

    Groups compare NULL equal to NULL.  Rows with NULL date stay only when the
    whole group is undated.  The group maxima come from a partial aggregate and
    are joined back null-safely (AQE splits a skewed group on the join).
    """
    maxima = offers.groupBy(*PRUNE_GROUP).agg(F.max("date_add").alias("newest"))
    maxima = maxima.select(*[F.col(c).alias(f"g_{c}") for c in PRUNE_GROUP], "newest")
    cond = [F.col(c).eqNullSafe(F.col(f"g_{c}")) for c in PRUNE_GROUP]
    kept = offers.join(maxima, cond).where(
        F.col("newest").isNull() | (F.col("date_add") == F.col("newest"))
    )
    kept = kept.select(*OFFER_COLUMNS)
    if drop_nulls:
        kept = kept.where(
            F.col("location").isNotNull() & F.col("link").isNotNull() & F.col("date_add").isNotNull()
        )
    return kept
