"""Near-duplicate vectors by counting collisions on many one-dimensional projections.

A vector of length one, projected on a random Gaussian direction, moves by little when
the vector does.  Two vectors at the linking cosine therefore fall within a fixed window
of each other on nearly every projection, while two unrelated ones do so on few.  Each
projection is sorted, every vector opens a window around itself, and a pair is verified
exactly only when it met in enough windows; how many is worked out from the recall asked
for.

The same windows cut the data: a few further projections split each label into
overlapping cells, so that vectors far apart on one of them are never compared.  Larger
tables get more of these cuts, and a cell that is still large is compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.graph import components, settled
from offerlake.llm.near_texts import forest

PROJECTIONS = 16
# Window half-widths, in standard deviations of how far a pair at the linking cosine moves.
COUNT_WINDOW, CELL_OVERLAP = 2.5, 4.0
CELL_VECTORS, BLOCK_VECTORS = 16384, 1024
MOST_CUTS = 12


def directions(dims: int, count: int) -> np.ndarray:
    """Random Gaussian directions, the same on every machine for the same arguments."""
    return np.random.default_rng([dims, count]).standard_normal((dims, count))


def needed_collisions(projections: int, window: float, recall: float) -> int:
    """The largest count that a pair at the linking cosine reaches with probability ``recall``."""
    hit = math.erf(window / math.sqrt(2))
    tail = 0.0
    for count in range(projections, 0, -1):
        tail += math.comb(projections, count) * hit**count * (1 - hit) ** (projections - count)
        if tail >= recall:
            return count
    return 0


def _units(column: pa.ListArray) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cell_marker(cuts: int, overlap: float):
    """Adds each vector's home cell and its copies in upper neighbours that it may share."""
    width = 3 * overlap

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("dims").to_numpy()
            for dims in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dims))
                places = _units(part.column("embedding")) @ directions(int(dims), cuts) / width
                home = np.floor(places).astype(np.int32)
                upper = places - home >= 1 - overlap / width
                for corner in range(2**cuts):
                    up = (corner >> np.arange(cuts)) & 1
                    there = (upper | (up == 0)).all(axis=1)
                    lists = [
                        pa.ListArray.from_arrays(np.arange(0, there.sum() * cuts + 1, cuts, dtype=np.int32) if cuts else np.zeros(there.sum() + 1, np.int32), pa.array(cells[there].reshape(-1), pa.int32()))
                        for cells in (home, home + up.astype(np.int32))
                    ]
                    yield pa.RecordBatch.from_arrays([*part.filter(pa.array(there)).columns, *lists], [*part.schema.names, "home", "cell"])

    return marked


def window_collisions(queries: np.ndarray, others: np.ndarray, half: float) -> np.ndarray:
    """For each query row, on how many columns each other row lies in the window around it."""
    counts = np.zeros((len(queries), len(others)), np.uint8)
    position = np.empty(len(others), np.uint16)
    for asked, column in zip(queries.T, others.T):
        order = np.argsort(column, kind="stable")
        position[order] = np.arange(len(others), dtype=np.uint16)
        low = np.searchsorted(column[order], asked - half, "left").astype(np.uint16)
        span = np.searchsorted(column[order], asked + half, "right").astype(np.uint16) - low
        # Positions before the window wrap around to large numbers.
        counts += position[None, :] - low[:, None] < span[:, None]
    return counts


def _linker(least_cosine: float, spread: float, recall: float):
    needed = needed_collisions(PROJECTIONS, COUNT_WINDOW, recall)

    def links(table: pa.Table) -> pa.Table:
        batch = table.combine_chunks().to_batches()[0]
        ids, side, copies = (batch.column(c).to_numpy() for c in ("vec_id", "side", "copies"))
        units, n = _units(batch.column("embedding")), batch.num_rows
        places = units @ directions(units.shape[1], PROJECTIONS)
        inside = side.min() == side.max()
        rows = np.arange(n) if inside else np.flatnonzero(side == side.min())
        columns = rows if inside else np.flatnonzero(side == side.max())
        met = window_collisions(places[rows], places[columns], COUNT_WINDOW * spread) >= needed
        cell = batch.column("cell")[0].as_py()
        home = batch.column("home").flatten().to_numpy().reshape(n, len(cell))
        for k, at in enumerate(cell):
            # Of the cells that two vectors share, only the highest compares them.
            met &= np.maximum(home[rows, None, k], home[None, columns, k]) == at
        one, two = np.nonzero(met)
        one, two = rows[one], columns[two]
        one, two = one[one != two], two[one != two]
        linked = np.zeros((n, n), bool)
        for low in range(0, len(one), 1 << 16):
            a, b = one[low : low + (1 << 16)], two[low : low + (1 << 16)]
            linked[a, b] = np.einsum("ij,ij->i", units[a], units[b]) >= least_cosine
        linked |= linked.T
        some = np.flatnonzero(linked.any(axis=1))
        if not len(some):
            return pa.table({"a": ids[:0], "b": ids[:0], "others": copies[:0]})
        linked = linked[np.ix_(some, some)]
        return pa.table({"a": ids[some], "b": ids[some][forest(linked)], "others": linked @ copies[some]})

    return links


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98, recall: float = 0.9999) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least_cosine``.

    ``vectors`` has ``vec_id`` (bigint, unique), ``embedding`` (array of float or double)
    and ``label``; other columns are ignored.  Returns one row per vector: ``vec_id``,
    ``n_links`` (how many other vectors it links with directly), ``component_id`` (the
    smallest ``vec_id`` reachable through links, itself included) and ``kept`` (whether
    that is its own id).  Cosines are taken in double precision, and no pair below the
    limit is linked.  A vector links with nothing when it, its id or its label is null, when it is
    empty or all zero, or when it holds a null or non-finite value; neither do vectors of
    different lengths.  Equal vectors are compared once and counted as often as they occur.
    An empty table gives an empty result.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    sound = vectors.filter("vec_id is not null and label is not null and size(embedding) > 0").filter(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    )
    classes = settled(
        sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    # A cut leaves about 0.64 of the vectors in a cell.
    cuts = max(0, math.ceil(math.log(largest / CELL_VECTORS) / math.log(1 / 0.64)))
    spread = math.sqrt(2 * (1 - least_cosine))
    one = classes.select(F.col("first_id").alias("vec_id"), "copies", "label", F.size("embedding").alias("dims"), "embedding")
    columns = ", ".join(f"{name} {kind}" for name, kind in one.dtypes)
    celled = settled(one.mapInArrow(_cell_marker(min(cuts, MOST_CUTS), CELL_OVERLAP * spread), f"{columns}, home array<int>, cell array<int>"))
    key = ["label", "dims", "cell"]
    sizes = celled.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    links = settled(
        celled.join(sizes, key)
        .withColumn("side", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})
        .drop("other", "parts")
        .groupBy(*key, "low", "high")
        .applyInArrow(_linker(least_cosine, spread, recall), "a long, b long, others long")
    )
    linked = links.groupBy("a").agg(F.sum("others").alias("others"))
    found = (
        classes.join(linked, classes.first_id == linked.a, "left")
        .join(components(links), F.col("first_id") == F.col("node"), "left")
        .select("label", "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first_id").alias("found"))
    )
    named = F.col("vec_id").isNotNull()
    component = F.when(named, F.coalesce("found", "vec_id"))
    return vectors.join(found, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce(F.when(named, F.col("links")), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
