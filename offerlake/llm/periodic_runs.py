"""Stretches of text that repeat with a period, found exactly.

A run is a stretch of words in which words ``period`` apart are equal, with no smaller period
and no neighbouring word that would extend it.  Every run holds its root, the Lyndon word of
one period, and that root is the longest Lyndon word starting at its place in one of two
opposite orders of the words.  So each place offers two roots; each is extended as far as its
period goes on to the right and to the left, and those that come far enough are the runs.

How far two places agree is read off suffix trees of the words and of their reversal, built by
Ukkonen's method: it is the depth of the lowest common ancestor of two leaves, the least depth
between them on an Euler tour.

Most texts repeat nothing.  In a long enough run every eight neighbouring words return a
period earlier or later, so trees are built only for the stretches where they do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.shingles import mix

LEAST_WORDS, LEAST_PERIODS = 24, 3
# In runs of that size, any so many neighbouring words return one period before or after.
MARK_WORDS = 8
END = -1


class SuffixTree:
    """The suffix tree of some whole numbers from 0 on, with one leaf for each place and the end."""

    def __init__(self, symbols: list[int]):
        text = self.text = [*symbols, END]
        kids, start, stop, link = [{}], [0], [0], [0]
        self.kids, self.start, self.stop = kids, start, stop
        # A leaf is written as the complement of the place where its suffix starts.
        leaf_start = self.leaf_start = [0] * len(text)
        node = edge = length = waiting = 0
        for at, symbol in enumerate(text):
            waiting += 1
            unlinked = -1
            while waiting:
                if not length:
                    edge = at
                kid = kids[node].get(text[edge])
                if kid is None:
                    kids[node][text[edge]] = ~(at - waiting + 1)
                    leaf_start[at - waiting + 1] = at
                    if unlinked >= 0:
                        link[unlinked], unlinked = node, -1
                else:
                    if kid >= 0:
                        begin = start[kid]
                        if length >= (size := stop[kid] - begin):
                            edge, length, node = edge + size, length - size, kid
                            continue
                    else:
                        begin = leaf_start[~kid]
                    middle = begin + length
                    if text[middle] == symbol:
                        if unlinked >= 0:
                            link[unlinked] = node
                        length += 1
                        break
                    kids[node][text[edge]] = split = len(kids)
                    kids.append({text[middle]: kid, symbol: ~(at - waiting + 1)})
                    start.append(begin)
                    stop.append(middle)
                    link.append(0)
                    leaf_start[at - waiting + 1] = at
                    if kid >= 0:
                        start[kid] = middle
                    else:
                        leaf_start[~kid] = middle
                    if unlinked >= 0:
                        link[unlinked] = split
                    unlinked = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1

    def tour(self, opposite: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each suffix in the order of the symbols, and the depth of the tour between each leaf and the one before.

        ``opposite`` turns the order of the symbols around; the end comes first in both.
        """
        ranks, depths = np.empty(len(self.text), np.int64), np.empty(len(self.text), np.int64)
        kids, start, stop = self.kids, self.start, self.stop
        ahead, least, rank = [(0, 0)], -1, 0
        while ahead:
            node, depth = ahead.pop()
            if least < 0:
                # The first node after a leaf hangs on the lowest ancestor of both leaves around it.
                least = depth
            if node < 0:
                ranks[~node], depths[rank] = rank, least
                rank, least = rank + 1, -1
                continue
            depth += stop[node] - start[node]
            following = sorted(kids[node].items(), reverse=not opposite)
            if opposite and following[0][0] == END:
                following.append(following.pop(0))
            ahead += [(kid, depth) for _, kid in following]
        return ranks, depths


def common_lengths(ranks: np.ndarray, depths: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at pairs of different places have in common."""
    low, high = np.minimum(ranks[one], ranks[two]) + 1, np.maximum(ranks[one], ranks[two])
    level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
    found, least = np.zeros(len(one), np.int64), depths
    for power in range(int(level.max(initial=-1)) + 1):
        # ``least`` holds the minimum of 2 ** power neighbours; two such spans cover each range.
        asked = np.flatnonzero(level == power)
        found[asked] = np.minimum(least[low[asked]], least[high[asked] - (1 << power) + 1])
        least = np.minimum(least[: -(1 << power)], least[1 << power :])
    return found


def longest_lyndon(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each place: up to the next smaller suffix."""
    order = ranks.tolist()
    following = [len(order)] * len(order)
    for at in range(len(order) - 2, -1, -1):
        later = at + 1
        while order[later] > order[at]:
            later = following[later]
        following[at] = later
    return np.array(following[:-1], np.int64) - np.arange(len(order) - 1)


def runs_of(symbols: list[int], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """All runs of whole numbers from 0 on: rows of start, length and period, in this order."""
    size = len(symbols)
    backward = SuffixTree(symbols[::-1]).tour()
    tree = SuffixTree(symbols)
    forward = tree.tour()
    found = []
    for ranks, _ in (forward, tree.tour(opposite=True)):
        period = longest_lyndon(ranks)
        root = np.flatnonzero(period * least_periods <= size)
        period = period[root]
        end = root + period + common_lengths(*forward, root, root + period)
        start = root - common_lengths(*backward, size - root, size - root - period)
        long = end - start >= np.maximum(least_words, least_periods * period)
        found.append(np.stack([start, end - start, period], 1)[long])
    return np.unique(np.concatenate(found), axis=0)


def repeating_stretches(hashes: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of words outside which no run lies, from the words' hashes."""
    marks = len(hashes) - MARK_WORDS + 1
    if marks < 2:
        return []
    codes = np.zeros(marks, np.uint64)
    for k in range(MARK_WORDS):
        codes = mix(codes + hashes[k : k + marks])
    order = np.argsort(codes, kind="stable")
    equal = codes[order[1:]] == codes[order[:-1]]
    if not equal.any():
        return []
    # The distance to the nearest return, before or after.
    near = np.full(marks, len(hashes), np.int64)
    one, two = order[:-1][equal], order[1:][equal]
    near[one] = two - one
    near[two] = np.minimum(near[two], two - one)
    inside = near * LEAST_PERIODS <= len(hashes)
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        first, last = edges[::2], edges[1::2]
        words = last - first + MARK_WORDS - 1
        # A period is no longer than its stretch allows.
        closer = inside.copy()
        closer[inside] = near[inside] * LEAST_PERIODS <= np.repeat(words, last - first)
        if closer.sum() == inside.sum():
            return list(zip(first.tolist(), (first + words).tolist()))
        inside = closer


def text_runs(words: list[bytes]) -> np.ndarray:
    """All runs of a text's words: rows of start, length and period, in this order."""
    if len(words) < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    found = [np.zeros((0, 3), np.int64)]
    for begin, end in repeating_stretches(hashes):
        if end - begin >= LEAST_WORDS:
            numbers: dict[bytes, int] = {}
            found.append(runs_of([numbers.setdefault(word, len(numbers)) for word in words[begin:end]]) + [begin, 0, 0])
    return np.concatenate(found)


def find_runs(docs: DataFrame) -> DataFrame:
    """Find every run of ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods or more, and collapse them.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words lie between ASCII
    white space, are compared exactly and are numbered from 0.  Returns one row per row of
    ``docs``: ``doc_id``, ``runs`` (array of ``start``, ``length`` and ``period``, by start, then
    period) and ``collapsed``, the text with one period left of each run: the words that no run
    holds after its first period, joined by single spaces.  A null, empty or blank text has no
    runs and an empty ``collapsed``.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch.column("text").cast(pa.binary()):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                runs = text_runs(words)
                runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
                if len(runs):
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
                    words = [words[at] for at in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
                found.append(runs)
                texts.append(b" ".join(words))
            rows = np.concatenate([np.zeros((0, 3), np.int64), *found])
            runs = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], ["start", "length", "period"])
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, runs), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        searched, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def summarize_runs(found: DataFrame) -> DataFrame:
    """One narrow row for each row of ``find_runs``: its most often repeated run, and digests of the rest.

    Returns ``doc_id``, ``n_runs``, ``start``, ``length``, ``period`` and ``exponent_milli``
    (thousandths of length by period, rounded down) of the run with the greatest exponent, the
    earliest and then shortest period on ties, or nulls; ``runs_sha256`` over a line
    ``start,length,period`` for each run; and ``collapsed_sha256`` over the collapsed text.
    """
    best = F.array_max(F.transform("runs", lambda run: F.struct((run["length"] / run["period"]).alias("times"), (-run["start"]).alias("back"), (-run["period"]).alias("short"), run["length"].alias("length"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *[run[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.array_join(lines, "").alias("lines"), "collapsed")
    period = -F.col("best.short")
    return rows.select(
        "doc_id",
        "n_runs",
        (-F.col("best.back")).alias("start"),
        "best.length",
        period.alias("period"),
        F.floor(1000 * F.col("best.length") / period).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
