"""Interleaving sources to target weights by proportionate-fair scheduling.

Each source's documents, in a shuffled order, are cut into blocks of equal size.  Block i
of a source with weight w may not start before slot ``floor(i / w)`` and must be placed by
slot ``ceil((i + 1) / w)``.  Placing the eligible block with the earliest deadline in every
slot meets all deadlines, so at any point each source is less than one block away from its
share (Baruah et al., 1996).  Weights are taken as exact fractions, so this holds however
long the mix is.  Only blocks that exist are placed: the work grows with their number, not
with the slots that a source of small weight spans.
"""

from __future__ import annotations

import heapq
from array import array
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.graph import BROADCAST_KEYS

# Documents per bucket when positions within a source are summed up.
BUCKET_DOCUMENTS = 2000


def block_order(weights: dict[str | None, float], blocks: dict[str | None, int]) -> pa.Table:
    """The slot of every block of every source, by earliest deadline among the released blocks.

    Returns ``source``, ``block``, ``release``, ``deadline`` and ``slot``, in order of slots.
    """
    names = sorted(blocks, key=lambda s: (s is None, s or ""))
    exact = [Fraction(weights[name]) for name in names]
    total = sum(exact)
    # Block i is released at slot i * ups[k] // downs[k], the whole part of i / weight.
    ups, downs = zip(*((total / weight).as_integer_ratio() for weight in exact))
    coming, ready = [(0, k, 0) for k, name in enumerate(names) if blocks[name]], []
    owners, columns, slot = array("i"), [array("q") for _ in range(4)], 0
    while coming or ready:
        if not ready:
            slot = max(slot, coming[0][0])
        while coming and coming[0][0] <= slot:
            release, k, block = heapq.heappop(coming)
            heapq.heappush(ready, (-(-(block + 1) * ups[k] // downs[k]), k, block, release))
        deadline, k, block, release = heapq.heappop(ready)
        owners.append(k)
        for column, value in zip(columns, (block, release, deadline, slot)):
            column.append(value)
        slot += 1
        if block + 1 < blocks[names[k]]:
            heapq.heappush(coming, ((block + 1) * ups[k] // downs[k], k, block + 1))
    source = pa.array(names, pa.string()).take(pa.array(owners, pa.int32()))
    return pa.table([source, *(pa.array(column, pa.int64()) for column in columns)], ["source", "block", "release", "deadline", "slot"])


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, flatten: float = 0.5, block_bytes: int = 262_144) -> DataFrame:
    """Give every document its place in a mix of the sources.

    ``docs`` has ``doc_id``, ``text`` and ``source``; a null source is a source of its own,
    and rows of a source that share an id, or have none, are placed together.  ``weights`` maps every source to its positive target share of the text; when
    it is left out, a source's share is its size in bytes to the power ``flatten``, so that
    small sources count for more than their size.  The calling process reads the size of each
    source and works out the order of the blocks, a few dozen bytes for each.

    Returns all rows and columns of ``docs`` with ``block`` (the source's block in which the
    text begins), ``release``, ``deadline`` and ``slot`` (the block's place in the mix); columns of ``docs``
    with these names are replaced.  Reading by ``slot`` keeps each source within one block of its
    share for as long as that source lasts; when one ends, slots stay empty and the others keep
    their proportions.  A null text counts as empty.  Nothing is dropped or
    repeated.  A source without a weight is an error.
    """
    docs = docs.drop("block", "release", "deadline", "slot")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sizes = docs.groupBy("source").agg(F.sum(size).alias("bytes"), F.count("*").alias("documents")).collect()
    if not sizes:
        return docs.select("*", *[F.lit(None).cast("long").alias(c) for c in ("block", "release", "deadline", "slot")])
    if weights is None:
        weights = {row.source: max(row.bytes, 1) ** flatten for row in sizes}
    missing = [row.source for row in sizes if not weights.get(row.source, 0) > 0]
    if missing:
        raise ValueError(f"sources without a positive weight: {missing[:5]}")
    # A text that begins at the very end of its source is an empty one.
    order = block_order(weights, {row.source: row.bytes // block_bytes + 1 for row in sizes})
    plan = docs.sparkSession.createDataFrame(order)
    plan = F.broadcast(plan) if order.num_rows <= BROADCAST_KEYS else plan

    # Where each text begins within its source: the buckets before its own, then the texts before it there.
    buckets = 1 + sum(row.documents for row in sizes) // BUCKET_DOCUMENTS
    placed = (
        docs.groupBy("doc_id", "source")
        .agg(F.sum(size).alias("size"))
        .withColumn("order", F.xxhash64("doc_id"))
        .withColumn("bucket", F.floor((F.col("order") / 2.0**64 + 0.5) * buckets))
    )
    before = (
        placed.groupBy("source", "bucket")
        .agg(F.sum("size").alias("sum"))
        .select("source", "bucket", (F.sum("sum").over(Window.partitionBy("source").orderBy("bucket")) - F.col("sum")).alias("before"))
    )
    within = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    one, two = placed.withColumn("within", within).alias("one"), before.alias("two")
    blocks = (
        one.join(two, F.col("one.source").eqNullSafe(F.col("two.source")) & (F.col("one.bucket") == F.col("two.bucket")))
        .select("one.doc_id", "one.source", F.floor((F.col("before") + F.col("within")) / block_bytes).alias("block"))
        .alias("three")
    )
    slots = blocks.join(plan.alias("four"), F.col("three.source").eqNullSafe(F.col("four.source")) & (F.col("three.block") == F.col("four.block"))).select(
        "three.doc_id", "three.source", "three.block", "release", "deadline", "slot"
    )
    all_docs, slots = docs.alias("docs"), slots.alias("slots")
    same = [F.col(f"docs.{c}").eqNullSafe(F.col(f"slots.{c}")) for c in ("doc_id", "source")]
    return all_docs.join(slots, same).select("docs.*", *[f"slots.{c}" for c in ("block", "release", "deadline", "slot")])
