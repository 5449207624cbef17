"""Near-duplicate texts: SuperMinHash signatures, banding, exact verification, union-find groups.

1. Each text becomes its set of five-word shingles (``shingles``), a fingerprint of the
   whole set and a SuperMinHash signature cut into bands.
2. Texts with equal sets form one class, however many copies there are; from here on
   only the smallest id of each class takes part.
3. Classes that share a band are candidates.  They are compared on their full sets, in
   blocks of bounded size that each return a spanning forest of their links.  A band with
   more classes than a block holds is spread over several, and its smallest id is in all.
4. The forests' connected components are groups of near-duplicates.  Where a large band
   still holds several groups, all classes outside its largest group are compared with the
   whole band.  So near copies of one text, however many, cost no more than their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.graph import components, few_or_hashed, parted_by_keys, settled
from offerlake.llm.shingles import mix, shingle_sets, slices
from offerlake.llm.superminhash import bands, signatures

# A pair exactly at the similarity limit shares no band with at most this probability.
MISSED = 1e-4
# A signature has at most this many places.
PLACES = 256
# A comparison block holds at most about this many texts, or shingles, from each side.
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 1_000_000


def band_layout(percent: int) -> tuple[int, int]:
    """How many bands, of how many places each, find pairs from ``percent`` on: the longest bands that fit."""
    alike = min(percent, 99) / 100
    for rows in range(7, 0, -1):
        count = math.ceil(math.log(MISSED) / math.log(1 - alike**rows)) if alike > 0 else PLACES + 1
        if count * rows <= PLACES:
            return count, rows
    raise ValueError(f"no bands find texts that are only {percent} percent alike")


def _signer(count: int, rows: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                elements, begins = shingle_sets(part.column("text"))
                keys = bands(signatures(elements, begins, count * rows), rows)
                sums = [np.append(np.uint64(0), np.cumsum(mix(elements + np.uint64(salt)))) for salt in (1, 2)]
                one, two = ((s[begins[1:]] - s[begins[:-1]]).view(np.int64) for s in sums)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, count, dtype=np.int32), keys.reshape(-1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(begins).astype(np.int64)), pa.array(one), pa.array(two), lists],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return signed


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            elements, begins = shingle_sets(part.column("text"))
            lists = pa.ListArray.from_arrays(begins.astype(np.int32), elements.view(np.int64))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, part.column("blocks")], ["doc_id", "shingles", "blocks"])


def shared_counts(elements: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """How many elements each two of the sets share, as a square matrix."""
    n = len(begins) - 1
    owner = np.repeat(np.arange(n), np.diff(begins))
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    new = np.append(True, elements[1:] != elements[:-1])
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], column[common]
    column = np.cumsum(np.append(True, column[1:] != column[:-1])) - 1 if len(column) else column
    shared, width = np.zeros((n, n), np.float32), 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        has = np.zeros((n, width), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        shared += has @ has.T
    return shared


def forest(linked: np.ndarray) -> np.ndarray:
    """The first row each row can reach through a symmetric matrix of links."""
    n = len(linked)
    root = np.arange(n)
    while True:
        low = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1, initial=n))
        low = np.minimum(low, low[low])
        if (low == root).all():
            return root
        root = low


def _verifier(percent: int):
    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, side = table.column("doc_id").to_numpy(), table.column("side").to_numpy()
        lists = table.column("shingles").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        begins = lists.offsets.to_numpy().astype(np.int64)
        elements = lists.values.to_numpy()[begins[0] : begins[-1]]
        begins = begins - begins[0]
        shared, sizes = shared_counts(elements, begins).astype(np.int64), np.diff(begins)
        union = sizes[:, None] + sizes[None, :] - shared
        linked = 100 * shared >= percent * union
        if side.min() != side.max():
            linked &= side[:, None] != side[None, :]
        root = forest(linked)
        moved = root != np.arange(len(root))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    return links


def _blocks(texts: str, size: str) -> Column:
    """How many blocks hold so many texts with so many shingles."""
    return F.ceil(F.greatest(F.col(texts) / BLOCK_TEXTS, F.col(size) / BLOCK_SHINGLES)).cast("int")


def _one_of(parts: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "band"), F.col(parts)).cast("int")


def _all(parts: str) -> Column:
    return F.sequence(F.lit(0), F.col(parts) - 1)


def _between_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Blocks that compare the texts outside each band's largest group with all texts of the band.

    Bands whose texts are all in one group are left out.
    """
    grouped = members.join(groups, members.doc_id == groups.node, "left").withColumn("component", F.coalesce("component", "doc_id"))
    counts = grouped.groupBy("band", "component").agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("size"))
    largest = F.max(F.struct("texts", "size", "component"))
    several = (
        counts.groupBy("band")
        .agg(largest.alias("largest"), F.sum("texts").alias("texts"), F.sum("size").alias("size"))
        .select("band", F.col("largest.component").alias("main"), (F.col("texts") - F.col("largest.texts")).alias("texts"), (F.col("size") - F.col("largest.size")).alias("size"))
        .filter("texts > 0")
        .select("band", "main", _blocks("texts", "size").alias("others"))
    )
    rows = grouped.join(few_or_hashed(settled(several)), "band")
    whole = rows.select("doc_id", "band", F.lit(0).alias("side"), _one_of("parts").alias("part"), F.explode(_all("others")).alias("other"))
    outside = rows.filter("component <> main").select("doc_id", "band", F.lit(1).alias("side"), _one_of("others").alias("other"), F.explode(_all("parts")).alias("part"))
    return whole.unionByName(outside)


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group texts whose shingle sets are alike, directly or through other texts.

    ``docs`` has ``doc_id`` (bigint, unique) and ``text``; other columns are ignored.
    Two texts are linked when ``100 * |intersection| >= percent * |union|`` of their
    shingle sets (see ``shingles``).  Returns one row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable through links,
    itself included) and ``kept`` (whether that is its own id).  A null, empty or blank
    text has no shingles and links with nothing; neither does a text without ``doc_id``, which
    is kept.  Equal sets always link, and a repeated row gets the same answer again; an empty
    table gives an empty result.  Bands are laid out for ``percent``, which is at least 4.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = settled(docs.mapInArrow(_signer(*band_layout(percent)), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    same = ["n_shingles", "set_a", "set_b"]
    classes = settled(
        signed.filter("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands"))
    )
    keyed = classes.select(F.col("first_id").alias("doc_id"), "n_shingles", F.explode("bands").alias("band"))
    # Bands shared by the same texts need one comparison only.
    buckets = settled(
        keyed.groupBy("band")
        .agg(
            F.count("*").alias("texts"),
            F.sum("n_shingles").alias("size"),
            F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("members"),
            F.min("doc_id").alias("first"),
        )
        .filter("texts > 1")
        .groupBy("texts", "size", "members", "first")
        .agg(F.min("band").alias("band"))
        .select("band", "first", _blocks("texts", "size").alias("parts"))
    )
    members = settled(parted_by_keys(keyed, buckets, "band")[0].join(buckets, "band"))

    def links(blocks: DataFrame) -> DataFrame:
        # Only texts that are compared leave their place, each once, with the list of its blocks.
        listed = settled(blocks.groupBy("doc_id").agg(F.collect_list(F.struct("band", "side", "part", "other")).alias("blocks")))
        wanted = parted_by_keys(docs, listed, "doc_id")[0].join(listed.hint("shuffle_hash"), "doc_id")
        sets = wanted.mapInArrow(_sets, "doc_id long, shingles array<long>, blocks array<struct<band: long, side: int, part: int, other: int>>")
        return sets.select("doc_id", "shingles", F.inline("blocks")).groupBy("band", "part", "other").applyInArrow(_verifier(percent), "a long, b long")

    everywhere = F.when(F.col("doc_id") == F.col("first"), _all("parts")).otherwise(F.array(_one_of("parts")))
    groups = components(links(members.select("doc_id", "band", F.lit(0).alias("side"), F.lit(0).alias("other"), F.explode(everywhere).alias("part"))))
    unsettled = settled(_between_groups(members.filter("parts > 1"), groups))
    if not unsettled.isEmpty():
        groups = components(groups.union(links(unsettled)))
    found = classes.join(groups, classes.first_id == groups.node, "left").select(*same, F.coalesce("component", "first_id").alias("found"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return signed.join(found, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
