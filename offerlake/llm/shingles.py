"""Word shingles of whole texts, as numpy steps over Arrow batches.

A text's letters A-Z are lower-cased and its words are the runs between ASCII white
space (space, tab, line feed, vertical tab, form feed, carriage return).  Its shingle
set holds every distinct run of five words; a text with one to four words has its
whole word sequence as its only shingle; a null, empty or blank text has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# A slice of a batch is bounded so that the arrays made from it stay small.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096
# Shingle hashes keep 52 bits: the 12 above them number the row within its slice.
HASH_BITS = 52

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(20230901).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2)
_BYTE_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd base modulo 2**64, extended as longer texts arrive."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if n > len(self.values):
            steps = np.full(max(n, SLICE_BYTES), self.base, np.uint64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values


_UP, _DOWN = Powers(_BASE), Powers(_INVERSE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and where each begins (plus the end)."""
    texts = texts.fill_null("").cast(pa.large_string())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of at most SLICE_ROWS rows and about SLICE_BYTES of text.

    A single longer text makes a slice of its own.
    """
    _, starts = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        last = int(np.searchsorted(starts, starts[row] + SLICE_BYTES, "right")) - 1
        last = min(max(last, row + 1), row + SLICE_ROWS, batch.num_rows)
        yield batch.slice(row, last - row)
        row = last


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each lower-cased word, each text's first word (plus the end), and where words begin."""
    n = len(data)
    word = np.zeros(n + 1, bool)
    np.logical_not(_SPACE[data], out=word[:n])
    first = np.zeros(n + 1, bool)
    first[starts] = True
    begins = word.copy()
    begins[1:] &= ~word[:-1] | first[1:]
    begin = np.flatnonzero(begins)
    last = word[:n] & (~word[1:] | first[1:])
    end = np.flatnonzero(last) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _UP.upto(n)[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * _DOWN.upto(n + 1)[begin] + (end - begin).astype(np.uint64))
    return hashes, np.searchsorted(begin, starts), begin


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted within it, and where each text's set begins.

    Takes one slice, so that row numbers fit above the hash bits.
    """
    data, starts = text_bytes(texts)
    words, first, _ = word_hashes(data, starts)
    n = len(words)
    counts = np.diff(first)
    end = np.repeat(first[1:], counts)
    at = np.arange(n)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    codes = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        codes += np.where(at + k < end, padded[k : n + k], np.uint64(0)) * _PLACES[k]
    whole = at + SHINGLE_WORDS <= end
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole[first[short]] = True
    rows = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)[whole]
    keys = np.sort((rows << np.uint64(HASH_BITS)) | (mix(codes[whole]) >> np.uint64(64 - HASH_BITS)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    sizes = np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(counts))
    return keys & np.uint64((1 << HASH_BITS) - 1), np.append(0, np.cumsum(sizes))
