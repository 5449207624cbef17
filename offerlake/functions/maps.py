"""Map building where a repeated key keeps its last value.

``map_from_entries`` raises on repeated keys under Spark's default key policy, so
entries that have a later twin are dropped first.  Arrays here are per-record
lists (contract types, skills, cards), so the pairwise check stays small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_wins_map(entries: Column) -> Column:
    """``array<struct<key, value>>`` -> map; a repeated key keeps its last entry.

    NULL keys are dropped (a map cannot hold them); a NULL array gives NULL.
    """
    kept = F.filter(
        entries,
        lambda e, i: e["key"].isNotNull()
        & ~F.exists(
            F.slice(entries, i + 2, F.size(entries)),
            lambda later: later["key"] == e["key"],
        ),
    )
    return F.map_from_entries(kept)


def empty_array_if_null(arr: Column) -> Column:
    return F.coalesce(arr, F.array())
