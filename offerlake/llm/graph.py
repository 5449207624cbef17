"""Connected components of large graphs, and lineage cuts for iterative jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.session import shared_dir


def settled(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` holds pairs of nodes as its first two columns, in any order and with
    repeats.  Returns ``node`` and ``component``, one row for each node that has a link
    to another; nulls link nothing.

    Works by alternating star contractions: each node hangs its larger neighbours on its
    smallest one, then its smaller neighbours too, until only stars are left.  The number
    of rounds grows with the logarithm of the longest chain, and each is written to the
    shared folder, so that a lost executor repeats one round at most.
    """
    one, two = links.columns[:2]
    links = links.select(F.col(one).alias("a"), F.col(two).alias("b")).filter("a <> b")
    stars = settled(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        hung = (
            both.join(least, "node")
            .filter("root > node")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .distinct()
        )
        least = hung.groupBy("node").agg(F.min("root").alias("least"))
        # A node's own row carries it to its smallest neighbour; the others follow it there.
        stars = settled(
            hung.join(least, "node")
            .select(F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("least").alias("root"))
            .filter("node <> root")
            .distinct()
        )
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select("node", F.col("root").alias("component"))
        before = now


# Keys up to this many rows are sent to every executor; each takes a few dozen bytes there.
BROADCAST_KEYS = 500_000


def few_or_hashed(keys: DataFrame) -> DataFrame:
    """Mark a narrow key table for joining: broadcast when counted small, else a shuffled hash join.

    Counts the table, so pass one that is ``settled``.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys.hint("shuffle_hash")


# A key can only hold more than this part of all rows if there are fewer such keys than this.
HOT_KEYS = 100_000


def joined_by_count(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Join rows with a table of their keys, whatever share of the rows one key holds.

    ``keys`` has one row per key and ``times``, the number of rows with it.  Keys above one
    in ``HOT_KEYS`` of these rows are fewer than ``HOT_KEYS``; they are broadcast, and only
    the rows of the other keys are shuffled.  ``times`` is not returned.
    """
    keys = settled(keys)
    often = F.col("times") > (keys.agg(F.sum("times")).first()[0] or 0) / HOT_KEYS
    hot, others = F.broadcast(keys.filter(often).drop("times")), keys.filter(~often).drop("times")
    return rows.join(hot, on).unionByName(rows.join(F.broadcast(hot.select(*on)), on, "left_anti").join(others, on))


# Keys are marked in a table of so many bits, 8 MB at most on each executor.
MARK_BITS = 1 << 26


def _marks(keys: DataFrame, on: str) -> DataFrame:
    """One bit for each key that is not null, as pieces of 4 KB."""
    bits = keys.filter(F.col(on).isNotNull()).select((F.pmod(F.xxhash64(on), F.lit(MARK_BITS)) + 1).alias("bit"))
    # Dealt out by piece first, so that no task makes a piece of its own for a few keys.
    placed = bits.select(F.bitmap_bucket_number("bit").alias("piece"), F.bitmap_bit_position("bit").alias("at")).repartition("piece")
    return placed.groupBy("piece").agg(F.bitmap_construct_agg("at").alias("marks"))


def parted_by_keys(rows: DataFrame, keys: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
    """Part rows into those to join with a key table and those whose key is surely not in it.

    Wide rows need no shuffle for a key they do not have.  All rows with a key in ``keys``
    are in the first part; a few others are too, more of them the more keys there are.
    Rows without a key are in the second.  ``keys`` is read besides the join, so pass a
    table that is ``settled`` or quickly made.
    """
    bit = F.pmod(F.xxhash64(on), F.lit(MARK_BITS)) + 1
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("marks", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.col(on).isNotNull() & (F.getbit(byte, (at % 8).cast("int")) == 1), F.lit(False))
    marks = F.broadcast(_marks(keys, on))
    joined = rows.join(marks, F.bitmap_bucket_number(bit) == marks.piece, "left")
    return joined.filter(marked).select(rows.columns), joined.filter(~marked).select(rows.columns)
