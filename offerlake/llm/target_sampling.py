"""Importance resampling: draw the documents that look most like a target set of texts.

Texts are described by hashed runs of one to three words.  A bucket's gain is the logarithm of
how much more common it is in the target than in the corpus; the gains form one array, and a
document's weight is the sum over its features.  Random noise that depends on the document's
id alone turns the weights into scores whose greatest values are a draw without replacement.

The draw ranks all long enough documents by a distributed radix sort: one stable counting
sort for each digit of the composite key (score, then id), from the last digit to the first.
A pass counts digits in each block of positions, adds the counts up into the place where each
block's rows of a digit begin, and moves the rows there.  No block holds more than a fixed
number of rows, whatever the keys are, and each pass is written before the next begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.graph import settled

BUCKETS = 10_000
# Bits of a digit of the sort keys, and of the number of rows that one task moves at a time.
DIGIT_BITS, BLOCK_BITS = 12, 15
# Long texts are taken apart in blocks of about this many bytes.
BLOCK_BYTES = 1 << 20

# A-Z become lower case, and every other ASCII character but letters and digits a space.
_WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte >= 128 else 32 for byte in range(256)
)


def feature_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of all runs of one to three words of a text, in blocks."""
    clean = text.translate(_WORD_BYTES)
    before: list[bytes] = []
    begin = 0
    while begin < len(clean):
        end = clean.find(b" ", begin + BLOCK_BYTES)
        end = len(clean) if end < 0 else end
        words = clean[begin:end].split()
        begin = end
        known = len(before)
        words = before + words
        spaced = [b" " + word for word in words]
        # A run's checksum goes on from that of the run without its last word.
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1:], one))
        three = map(crc32, spaced[2:], two)
        # Runs that end in a word of the block before are known already.
        codes = chain(one[known:], two[max(known - 1, 0) :], three)
        yield np.fromiter(codes, np.uint32) % BUCKETS
        before = words[-2:]


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch.column("text").cast(pa.binary()):
        yield text.as_buffer().to_pybytes() if text.is_valid else b""


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket (``BUCKETS`` numbers)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in _texts(batch):
                for buckets in feature_buckets(text):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["bucket", "features"])

    found = texts.select("text").mapInArrow(counted, "bucket int, features long").groupBy("bucket").agg(F.sum("features").alias("features"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, features in found.collect():
        counts[bucket] = features
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    more = (target + 1.0) * (corpus.sum() + BUCKETS) / ((corpus + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(more)).astype(np.int64)


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (the sum of the features' gains) of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            words, features, weights = [], [], []
            for text in _texts(batch):
                number = weight = 0
                for buckets in feature_buckets(text):
                    number += len(buckets)
                    weight += int(gains[buckets].sum())
                features.append(number)
                weights.append(weight)
                # A text of n words has n, n - 1 and n - 2 runs.
                words.append(number // 3 + 1 if number > 1 else number)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(values, pa.int64()) for values in (words, features, weights))],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that only the seed and the id decide, rounded down."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def _mover(begins: np.ndarray):
    """Gives the rows of one block their new positions; ``begins`` is where each digit's rows begin."""

    def moved(rows: pa.Table, earlier: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        digits = rows.column("digit").to_numpy().astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        # Rows of the same digit in earlier blocks come first, then this block's own in turn.
        next_place = begins.copy()
        next_place[earlier.column("digit").to_numpy()] += earlier.column("before").to_numpy()
        sorted_digits = digits[order]
        first = np.searchsorted(sorted_digits, sorted_digits)
        position = np.empty(len(digits), np.int64)
        position[order] = next_place[sorted_digits] + np.arange(len(digits)) - first
        return rows.drop_columns(["digit", "block", "position"]).append_column("position", pa.array(position))

    return moved


def radix_ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Number rows from 0 in the order of some columns of whole numbers, as ``position``.

    Nulls are not allowed in ``keys``.  Rows with equal keys get neighbouring numbers.
    """
    rows = settled(rows.withColumn("position", F.monotonically_increasing_id()))
    lows, highs = (rows.agg(*map(f, keys)).first() for f in (F.min, F.max))
    for key, low, high in reversed(list(zip(keys, lows, highs))):
        if low is None:
            break
        # Both forms keep the order of the key as an unsigned number; the first needs fewer digits.
        value = F.col(key) - low if high - low < 1 << 63 else F.col(key).bitwiseXOR(F.lit(-(1 << 63)))
        # A pass over equal keys still closes the gaps between positions.
        for shift in range(0, max(1, (high - low).bit_length()), DIGIT_BITS):
            digit = F.shiftrightunsigned(value, shift).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")
            dealt = rows.withColumn("block", F.shiftright("position", BLOCK_BITS)).withColumn("digit", digit)
            counts = settled(dealt.groupBy("digit", "block").agg(F.count("*").alias("times")))
            totals = np.zeros(1 << DIGIT_BITS, np.int64)
            for number, times in counts.groupBy("digit").agg(F.sum("times")).collect():
                totals[number] = times
            before = F.sum("times").over(Window.partitionBy("digit").orderBy("block")) - F.col("times")
            earlier = counts.select("block", "digit", before.alias("before"))
            moved = dealt.groupBy("block").cogroup(earlier.groupBy("block"))
            rows = settled(moved.applyInArrow(_mover(np.cumsum(totals) - totals), rows.schema))
    return rows


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, those most like ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are ignored.
    Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
    lower-cased.  Returns one row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (1, 2, 3, ... by falling score, then by rising id; null where not
    drawn).  A null or empty text has no features and a weight of 0.  A row without an id has
    no score and is not drawn; repeated rows each take part.  An empty target or corpus is
    like any other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = settled(weighted(docs, gains).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    long_enough = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    ranked = radix_ranked(scored.filter(long_enough).withColumn("behind", -F.col("score")), ["behind", "doc_id"])
    drawn = ranked.count() * percent // 100
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        scored.filter(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
