"""SuperMinHash signatures: one-permutation-per-element minwise hashing (Ertl, 2017).

Every element of a set draws its own random permutation of the signature's places and
offers place ``p`` the value ``rank of p + a random fraction``; the signature keeps each
place's minimum.  Two sets agree at a place with probability equal to their Jaccard
similarity, with less variance than independent minwise hashes, and an element stops
as soon as its next rank exceeds every minimum of its set.
"""

from __future__ import annotations

import numpy as np

from offerlake.llm.shingles import mix

# Signature values hold the rank in the upper bits and the fraction in the lower ones.
FRACTION_BITS = 24


def signatures(elements: np.ndarray, begins: np.ndarray, places: int) -> np.ndarray:
    """One row of ``places`` 32-bit values per set; an empty set keeps the largest value.

    ``elements`` holds the sets' distinct hashes one after another, ``begins`` where each
    starts (plus the end).  ``places`` is at most 256.
    """
    sets = len(begins) - 1
    lowest = np.full((sets, places), np.iinfo(np.uint32).max, np.uint32)
    flat = lowest.reshape(-1)
    owner = np.repeat(np.arange(sets), np.diff(begins))
    seeds = mix(elements + np.uint64(0x632BE59BD9B4E019))
    order = np.tile(np.arange(places, dtype=np.uint8), (len(elements), 1))
    for rank in range(places):
        if not len(owner):
            break
        draw = mix(seeds + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = rank + ((draw >> np.uint64(40)) % np.uint64(places - rank)).astype(np.int64)
        row = np.arange(len(owner))
        place = order[row, pick].astype(np.int64)
        order[row, pick] = order[:, rank]
        value = (draw & np.uint64((1 << FRACTION_BITS) - 1)).astype(np.uint32) | np.uint32(rank << FRACTION_BITS)
        np.minimum.at(flat, owner * places + place, value)
        live = np.zeros(sets, bool)
        live[owner] = True
        live[live] = (lowest[live].max(axis=1) >> np.uint32(FRACTION_BITS)) > rank
        keep = live[owner]
        if not keep.all():
            owner, seeds, order = owner[keep], seeds[keep], order[keep]
    return lowest


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` neighbouring places; equal bands have equal keys."""
    sets, places = signature.shape
    parts = signature.reshape(sets, places // rows, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(places // rows, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)
