"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

Documents arrive in batches, newest ids first.  Each batch is reduced to one row per line
key and compared with the sorted runs of the batches before it: a key that no run holds is
new and its largest document becomes its keeper, one that is known only adds to the count.
The batch then joins the runs as a run of its own.  When a level holds ``FANOUT`` runs they
are merged into one run of the next level, so the number of runs to search grows with the
logarithm of the number of batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.columns import ascii_lower, stripped
from offerlake.llm.graph import joined_by_count, settled

FANOUT = 3
# Two hashes together tell lines apart in any corpus.
KEY = ["key_a", "key_b"]


class LineRuns:
    """Counts and keepers of line keys, kept as levels of sorted runs."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = []

    def _rows(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    @staticmethod
    def _merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (key_a, key_b, doc_id) rows whose ids are below those of earlier batches."""
        batch = lines.groupBy(*KEY).agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        known = self._rows()
        if known is not None:
            batch = settled(batch)
            keys = known.filter("keeper is not null").select(*KEY)
            fresh = batch.join(keys, KEY, "left_anti")
            repeated = batch.join(keys, KEY, "left_semi").withColumn("keeper", F.lit(None).cast("long"))
            batch = fresh.unionByName(repeated)
        self._put(batch, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(settled(run.repartition(*KEY).sortWithinPartitions(*KEY)))
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._put(self._merged(reduce(DataFrame.unionByName, full)), level + 1)

    def shared(self, documents: int) -> DataFrame:
        """Keys found in at least ``documents`` documents, with the largest id that holds each."""
        return self._merged(self._rows()).filter(F.col("documents") >= documents)


def line_keys(lines: Column, least_length: int) -> Column:
    """The distinct hashed keys of the lines that are long enough to count."""
    keys = F.filter(F.transform(lines, lambda line: ascii_lower(stripped(line))), lambda key: F.char_length(key) >= least_length)
    return F.array_distinct(F.transform(keys, _hashed))


def _hashed(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("key_a"), F.xxhash64(F.lit("line"), key).alias("key_b"))


def drop_shared_lines(docs: DataFrame, least_length: int = 40, least_documents: int = 5, batches: int = 4) -> DataFrame:
    """Drop long lines that at least ``least_documents`` documents hold, except in the last of them.

    ``docs`` has ``doc_id`` (bigint, unique) and ``text``, split at line feeds.  A line's
    key is the line without ASCII white space at its ends and with A-Z lower-cased; keys of
    at least ``least_length`` characters count, and stay only in the largest ``doc_id`` that
    holds them, there with all their repeats.  Returns all columns of ``docs`` with the new
    ``text``, and the columns ``n_lines`` (before dropping) and ``n_dropped``.  A null or
    empty text is one empty line and stays as it is; so does a text without ``doc_id``, which does
    not count as a document.  A repeated row counts again and loses the same lines.  Columns of ``docs`` with the two added
    names are replaced.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long")).drop("n_lines", "n_dropped")
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    found = docs.filter("doc_id is not null").select("doc_id", F.explode(line_keys(lines, least_length)).alias("key")).select("doc_id", "key.*")
    found = settled(found)
    ends = found.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    runs = LineRuns()
    bounds = [None, *sorted(set(ends)), None]
    for low, high in reversed(list(zip(bounds, bounds[1:]))):
        above = F.lit(True) if low is None else F.col("doc_id") > low
        upto = F.lit(True) if high is None else F.col("doc_id") <= high
        runs.add(found.filter(above & upto))
    shared = runs.shared(least_documents).withColumnRenamed("documents", "times")
    drops = (
        joined_by_count(found, shared, KEY)
        .filter("doc_id <> keeper")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct(*KEY)).alias("shared_keys"))
        .withColumnRenamed("doc_id", "shared_in")
    )
    # The document travels as one column, so that its own columns may have any names.
    own = F.col("doc")
    lines = F.split(F.coalesce(own["text"], F.lit("")), "\n", -1)
    kept = F.filter(
        lines,
        lambda line: (F.char_length(line) < least_length) | ~F.array_contains("shared_keys", _hashed(ascii_lower(stripped(line)))),
    )
    joined = docs.select(F.struct("*").alias("doc")).join(drops.hint("shuffle_hash"), own["doc_id"] == F.col("shared_in"), "left").withColumn(
        "kept_lines", F.when(F.col("shared_keys").isNotNull(), kept)
    )
    changed = F.col("kept_lines").isNotNull()
    n_lines = F.size(lines)
    return joined.select(
        *[F.when(changed, F.array_join("kept_lines", "\n")).otherwise(own[c]).alias(c) if c == "text" else own[c].alias(c) for c in docs.columns],
        n_lines.cast("long").alias("n_lines"),
        F.when(changed, n_lines - F.size("kept_lines")).otherwise(0).cast("long").alias("n_dropped"),
    )
