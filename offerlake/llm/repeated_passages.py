"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes has one anchor: the start of its 32-byte piece with the
smallest hash, the leftmost on ties.  The anchor depends on the window's bytes alone, so
equal windows have equal anchors at equal distances, wherever they stand.  Neighbouring
windows mostly share an anchor, and such a run travels as one short stretch of text:

1. Each run is reduced to the hash of its anchor piece and a digest of the whole stretch.
   Runs with equal digests repeat throughout; most copied text is settled here.
2. Only where one anchor piece occurs in different stretches is the text itself gathered,
   one stretch per digest, and its windows are compared by their hashes.  Anchors with very
   many different stretches are compared by a plain grouping of their windows instead, so
   no task has to hold one anchor's whole group.
3. Each document drops the bytes that its repeated windows cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.graph import joined_by_count, parted_by_keys, settled
from offerlake.llm.shingles import Powers, mix, slices, text_bytes

ANCHOR_BYTES = 32
# The lower bits of a packed minimum hold its place in the slice.
PLACE_BITS = 32
# An anchor with more different stretches than this is compared by grouping single windows.
# Anchors with fewer stretches are compared together, about TASK_STRETCHES at a time.
GROUP_STRETCHES, TASK_STRETCHES = 5_000, 2_000

_CODES = np.random.default_rng(20211004).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2)
_BASE = 0xD1342543DE82EF95
_UP, _DOWN = Powers(_BASE), Powers(pow(_BASE, -1, 2**64))


class Hashes:
    """Hashes of any stretch of some bytes, from one pass over them."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _UP.upto(len(data))[: len(data)], out=self.sums[1:])

    def all(self, size: int) -> np.ndarray:
        """Hashes of every stretch of one size."""
        count = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:count]) * _DOWN.upto(count)[:count])

    def some(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * _DOWN.upto(len(self.sums))[begin])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def _anchored(length: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, starts = text_bytes(part.column("text"))
                if len(data) < length:
                    continue
                hashes = Hashes(data)
                pieces = hashes.all(ANCHOR_BYTES)
                packed = (pieces >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(pieces), dtype=np.uint64)
                anchor = (sliding_minimum(packed, length - ANCHOR_BYTES + 1) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
                rows = np.repeat(np.arange(part.num_rows), np.diff(starts))[: len(anchor)]
                inside = np.arange(len(anchor)) + length <= starts[rows + 1]
                # Windows of one run share the document and the anchor.
                fresh = inside.copy()
                fresh[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1])
                first = np.flatnonzero(fresh)
                if not len(first):
                    continue
                covered = np.append(0, np.cumsum(inside))
                last = first + (covered[np.append(first[1:], len(inside))] - covered[first]) - 1
                shape = ((anchor[first] - first) << 20 | (last - first)).astype(np.uint64)
                digest = mix(hashes.some(first, last + length) + mix(shape))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(rows[first])),
                        pa.array(pieces[anchor[first]].view(np.int64)),
                        pa.array(digest.view(np.int64)),
                        pa.array(first - starts[rows[first]]),
                        pa.array((last - first).astype(np.int32)),
                        pa.array((anchor[first] - first).astype(np.int32)),
                    ],
                    ["doc_id", "anchor", "digest", "begin", "more", "ahead"],
                )

    return runs


def _stretches(length: int):
    """Cut the text of each chosen run out of its document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column("text"))
            runs = batch.column("runs")
            rows = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy())
            fields = runs.flatten()
            begin, more = fields.field("begin").to_numpy(), fields.field("more").to_numpy()
            low = starts[rows] + begin
            texts = pa.array([data[a:b].tobytes() for a, b in zip(low.tolist(), (low + more + length).tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), *(fields.field(c) for c in ("anchor", "begin", "ahead", "group")), texts],
                ["doc_id", "anchor", "begin", "ahead", "group", "stretch"],
            )

    return cut


def _window_keys(batch: pa.RecordBatch | pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key for each window of the stretches (equal windows have equal keys), its stretch and its place there."""
    column = batch.column("stretch")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    windows = np.diff(ends) - length + 1
    row = np.repeat(np.arange(len(windows)), windows)
    place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    keys = Hashes(data).all(length)[ends[row] + place]
    return mix(keys + mix(batch.column("anchor").to_numpy().view(np.uint64))[row]), row, place


def _runs_of(row: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of neighbouring places in one row begin and end in the given order."""
    new = np.append(True, (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)) if len(row) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(row))[: len(first)] - 1


def _comparer(length: int):
    def compared(table: pa.Table) -> pa.Table:
        keys, row, place = _window_keys(table, length)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        repeated = np.zeros(len(keys), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        row, place = row[repeated], place[repeated]
        first, last = _runs_of(row, place)
        begin = table.column("begin").to_numpy()[row[first]] + place[first]
        return pa.table({"doc_id": table.column("doc_id").to_numpy()[row[first]], "begin": begin, "end": begin + place[last] - place[first] + length})

    return compared


def _windows(length: int):
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                keys, row, place = _window_keys(part, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.column("doc_id").to_numpy()[row]), pa.array(keys.view(np.int64)), pa.array(part.column("begin").to_numpy()[row] + place)],
                    ["doc_id", "window", "begin"],
                )

    return listed


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = text_bytes(batch.column("text"))
        out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_text": []}
        for row, spans in enumerate(batch.column("spans")):
            own = data[starts[row] : starts[row + 1]]
            depth = np.zeros(len(own) + 1, np.int32)
            if spans.is_valid and len(spans.values):
                np.add.at(depth, spans.values.field("begin").to_numpy(), 1)
                np.add.at(depth, spans.values.field("end").to_numpy(), -1)
            gone = np.cumsum(depth[:-1]) > 0
            out["n_bytes"].append(len(own))
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int((gone & ~np.append(False, gone[:-1])).sum()))
            out["kept_text"].append(own[~gone].tobytes())
        kinds = {"kept_text": pa.binary()}
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items())], ["doc_id", *out]
        )


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts somewhere else.

    ``docs`` has ``doc_id`` (bigint, unique) and ``text``; other columns are ignored.
    Texts count as UTF-8 bytes, strings lie within one document, both places of a string
    may lie in the same document and may overlap, and all are judged on the input.
    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept_text`` (binary: the remaining bytes; a cut may fall
    inside a character).  A null text counts as empty; texts shorter than ``length`` stay
    whole, and so does a text without ``doc_id``, which takes no part in the comparison.
    ``length`` is at least 64.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = settled(
        docs.filter("doc_id is not null")
        .mapInArrow(_anchored(length), "doc_id long, anchor long, digest long, begin long, more int, ahead int")
    )
    # Most anchors occur once; they are left out before anything else is gathered.
    again = (
        runs.groupBy("anchor")
        .agg(F.count("*").alias("times"), F.min("digest").alias("low"), F.max("digest").alias("high"))
        .filter("times > 1")
        .select("anchor", "times", (F.col("low") != F.col("high")).alias("differ"))
    )
    shared = settled(joined_by_count(runs, again, ["anchor"]))
    differ = shared.filter("differ")
    classes = settled(
        differ.groupBy("anchor", "digest").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "begin", "more", "ahead")).alias("one"))
    )
    equal = joined_by_count(differ, classes.filter("times > 1").select("anchor", "digest", "times"), ["anchor", "digest"])
    whole = shared.filter("not differ").unionByName(equal).select("doc_id", "begin", (F.col("begin") + F.col("more") + length).alias("end"))
    mixed = settled(
        classes.groupBy("anchor").agg(F.count("*").alias("stretches"), F.min("times").alias("least")).filter("least = 1").drop("least")
    )
    groups = 1 + (mixed.filter(F.col("stretches") <= TASK_STRETCHES).agg(F.sum("stretches")).first()[0] or 0) // TASK_STRETCHES
    group = F.when(F.col("stretches") <= TASK_STRETCHES, F.pmod(F.xxhash64("anchor"), F.lit(groups))).otherwise(F.col("anchor"))
    # Null marks the stretches of anchors with too many of them for one task.
    group = F.when(F.col("stretches") <= GROUP_STRETCHES, group)
    asked = joined_by_count(classes.select("anchor", "one.*"), mixed.select("*", F.col("stretches").alias("times")), ["anchor"])
    chosen = settled(asked.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "begin", "more", "ahead", group.alias("group"))).alias("runs")))
    # Both kinds are cut out of the texts at once.
    stretches = parted_by_keys(docs, chosen, "doc_id")[0].join(chosen.hint("shuffle_hash"), "doc_id").mapInArrow(
        _stretches(length), "doc_id long, anchor long, begin long, ahead int, group long, stretch binary"
    )
    hot = not mixed.filter(F.col("stretches") > GROUP_STRETCHES).isEmpty()
    if hot:
        stretches = settled(stretches)
    spans = whole.unionByName(stretches.filter("group is not null").groupBy("group").applyInArrow(_comparer(length), "doc_id long, begin long, end long"))
    if hot:
        windows = settled(stretches.filter("group is null").mapInArrow(_windows(length), "doc_id long, window long, begin long"))
        repeated = windows.groupBy("window").agg(F.count("*").alias("times")).filter("times > 1")
        spans = spans.unionByName(joined_by_count(windows, repeated, ["window"]).select("doc_id", "begin", (F.col("begin") + length).alias("end")))
    spans = settled(spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))
    # Texts that lose nothing stay where they are.
    cut, uncut = parted_by_keys(docs, spans, "doc_id")
    cut = cut.join(spans.hint("shuffle_hash"), "doc_id", "left")
    return cut.unionByName(uncut, allowMissingColumns=True).mapInArrow(_removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary")
