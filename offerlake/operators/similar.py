"""The most similar offers of every offer, by the technologies they list.

Offers meet once for each technology they list, beside the more common ones of their list; what two
offers share is whole where they meet under the rarest technology they share.  There, an offer that
shares exactly the technologies S with another is found under S, where every offer that lists all
of S is filed.  Under S, offers with fewer technologies are more similar to whoever asks, then come
later ones, then lower ids; so the first few under each part of an offer's own technologies are all
it needs.  These parts stay within a task: only the lists and the few best offers of each are
shuffled.  Long lists are compared with all others of the task instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.session import ship_package

PLACES = 5
# Lists with more technologies than this are not split into their parts.
MOST_SPLIT = 10
# So many of the most common technologies are told apart by how common they are, all others by name.
COMMON = 200
# Pairs of offers, or technologies of offers, that are looked at together.
AT_ONCE = 1_000_000


def technology_lists(offers: DataFrame) -> DataFrame:
    """Offers that list technologies: ``id``, ``date_add``, ``job``, ``experience``, ``names``.

    ``job`` is the lowest id with the same title and company.
    """
    listed = offers.where(F.size("tech_stack") > 0).select(
        "id", "date_add", "title", "company", "experience", F.array_sort(F.map_keys("tech_stack")).alias("names")
    )
    jobs = listed.groupBy(F.col("title").alias("of_title"), F.col("company").alias("of_company")).agg(F.min("id").alias("job"))
    same_job = F.col("title").eqNullSafe(F.col("of_title")) & F.col("company").eqNullSafe(F.col("of_company"))
    return listed.join(jobs, same_job).select("id", "date_add", "job", "experience", "names")


def _nth(*keys: np.ndarray) -> np.ndarray:
    """The place, from 0, of each row among the rows with equal keys; these must lie together."""
    first = np.ones(len(keys[0]), bool)
    first[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    starts = np.flatnonzero(first)
    return np.arange(len(first)) - np.repeat(starts, np.diff(np.append(starts, len(first))))


class _Best:
    """The best offers found so far for each offer of a group; offers are numbered by their order in a tie."""

    def __init__(self, job: np.ndarray):
        self.job = job
        self.other = np.full((len(job), PLACES), -1)
        self.similarity = np.zeros((len(job), PLACES))

    def add(self, asked: np.ndarray, other: np.ndarray, similarity: np.ndarray) -> None:
        able = (similarity >= self.similarity[asked, -1]) & (self.job[asked] != self.job[other])
        asked, other, similarity = asked[able], other[able], similarity[able]
        rows = np.unique(asked)
        asked = np.concatenate([asked, np.repeat(rows, PLACES)])
        other = np.concatenate([other, self.other[rows].ravel()])
        similarity = np.concatenate([similarity, self.similarity[rows].ravel()])
        order = np.lexsort((-similarity, other, asked))
        order = order[(_nth(asked[order], other[order]) == 0) & (other[order] >= 0)]
        order = order[np.lexsort((other[order], -similarity[order], asked[order]))]
        place = _nth(asked[order])
        order, place = order[place < PLACES], place[place < PLACES]
        self.other[asked[order], place] = other[order]
        self.similarity[asked[order], place] = similarity[order]


def _parts(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, names: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The parts of the rows' lists by their size, from 0: the row of each, and a number that equal parts share."""
    part, following = np.zeros(len(rows), np.int64), starts[rows]
    while len(rows):
        yield rows, part
        more = ends[rows] - following
        added = np.repeat(following, more) + np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
        part = np.unique(np.repeat(part, more) * (names.max(initial=0) + 1) + names[added], return_inverse=True)[1]
        rows, following = np.repeat(rows, more), added + 1


def _under_parts(rows: np.ndarray, part: np.ndarray, size: np.ndarray, job: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The offers that can take a place for any offer that asks under a part, in their order, and where each part's begin.

    An offer passes over its own job's rows, so no job needs more than ``PLACES`` rows, and
    twice as many rows leave enough when one job is passed over.
    """
    order = np.lexsort((rows, size[rows], job[rows], part))
    order = order[_nth(part[order], job[rows[order]]) < PLACES]
    order = order[np.lexsort((rows[order], size[rows[order]], part[order]))]
    order = order[_nth(part[order]) < 2 * PLACES]
    return rows[order], np.searchsorted(part[order], np.arange(part.max(initial=-1) + 2))


def _search(most_split: int):
    """The search among the offers of one experience that list one technology; ``names`` are their more common ones."""

    def search(offers: pa.Table) -> pa.Table:
        offers = offers.take(pc.sort_indices(offers, sort_keys=[("date_add", "descending"), ("id", "ascending")], null_placement="at_end"))
        size, job = offers["size"].to_numpy(), offers["job"].to_numpy()
        lengths = pc.list_value_length(offers["names"]).to_numpy()
        names = pc.list_flatten(offers["names"]).combine_chunks().dictionary_encode().indices.to_numpy()
        listing = np.repeat(np.arange(len(size)), lengths)
        # A name that no other offer here lists is never shared.
        shared = np.bincount(names)[names] > 1
        names, listing = names[shared].astype(np.int64), listing[shared]
        bounds = np.searchsorted(listing, np.arange(len(size) + 1))
        long = np.diff(bounds) >= most_split

        best = _Best(job)
        for common, (rows, part) in enumerate(_parts(np.flatnonzero(~long), bounds[:-1], bounds[1:], names), 1):
            others, begins = _under_parts(rows, part, size, job)
            for at in range(0, len(rows), AT_ONCE):
                asked, under = rows[at : at + AT_ONCE], part[at : at + AT_ONCE]
                # The first offer under a part is the most similar one.
                nearest = common / (size[asked] + size[others[begins[under]]] - common)
                useful = nearest >= best.similarity[asked, -1]
                asked, under = asked[useful], under[useful]
                many = begins[under + 1] - begins[under]
                other = others[np.repeat(begins[under], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]
                asked = np.repeat(asked, many)
                best.add(asked, other, common / (size[asked] + size[other] - common))
        everyone = np.arange(len(size))
        for one in np.flatnonzero(long):
            common = 1 + np.bincount(listing[np.isin(names, names[bounds[one] : bounds[one + 1]])], minlength=len(size))
            similarity = common / (size + size[one] - common)
            best.add(np.full(len(size), one), everyone, similarity)
            best.add(everyone, np.full(len(size), one), similarity)

        asked, place = np.nonzero(best.other >= 0)
        other = best.other[asked, place]
        ids = offers["id"]
        found = [ids.take(pa.array(asked)), ids.take(pa.array(other)), offers["date_add"].take(pa.array(other)), pa.array(best.similarity[asked, place])]
        return pa.table(found, ["id", "similar_id", "date_add", "similarity"])

    return search


def similar_offers(lists: DataFrame) -> DataFrame:
    """Up to five offers most similar to each: ``id``, ``place`` (from 1), ``similar_id``, ``similarity``.

    ``lists`` come from :func:`technology_lists`; write them first, as they are read several times.
    Similarity is the number of technologies that both offers list by the number that either lists.
    Only offers of the same experience (NULL is a value) that share a technology are similar, and never
    those with the same title and company.  Ties go to the later ``date_add``, NULL last, then to the lower id.
    """
    ship_package(lists.sparkSession)
    counts = lists.select(F.explode("names").alias("name")).groupBy("name").count()
    common = [row.name for row in counts.orderBy(F.desc("count"), "name").limit(COMMON).collect()]
    rank = F.array(*map(F.lit, common)).cast("array<string>")
    ranked = F.transform("names", lambda name: F.struct(F.coalesce(F.nullif(F.array_position(rank, name), F.lit(0)), F.lit(COMMON + 1)).alias("rank"), name.alias("name")))
    ordered = lists.select("id", "date_add", "job", "experience", F.size("names").alias("size"), F.array_sort(ranked)["name"].alias("names"))
    met = ordered.select("*", F.posexplode_outer("names").alias("before", "name")).withColumn("names", F.slice("names", F.lit(1), F.col("before")))
    found = met.groupBy("experience", "name").applyInArrow(_search(MOST_SPLIT), "id long, similar_id long, date_add timestamp_ntz, similarity double")
    # An offer found under several technologies shares most under the rarest of them.
    found = found.repartition("id").groupBy("id", "similar_id").agg(F.max("date_add").alias("date_add"), F.max("similarity").alias("similarity"))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), F.desc_nulls_last("date_add"), "similar_id"))
    return found.withColumn("place", place).where(F.col("place") <= PLACES).select("id", "place", "similar_id", "similarity")


SIMILAR_OFFERS_SQL = """
WITH listed AS (
  SELECT id, title, company, experience, date_add, map_keys(tech_stack) AS names
  FROM offer_store WHERE cardinality(tech_stack) > 0
), pairs AS (
  SELECT a.id, b.id AS similar_id, b.date_add, len(list_intersect(a.names, b.names)) AS shared, len(a.names) + len(b.names) AS listed
  FROM listed a JOIN listed b ON a.experience IS NOT DISTINCT FROM b.experience
  WHERE a.id <> b.id AND NOT (a.title IS NOT DISTINCT FROM b.title AND a.company IS NOT DISTINCT FROM b.company)
), ranked AS (
  SELECT id, similar_id, shared / (listed - shared) AS similarity,
    row_number() OVER (PARTITION BY id ORDER BY shared / (listed - shared) DESC, date_add DESC NULLS LAST, similar_id) AS place
  FROM pairs WHERE shared > 0
)
SELECT id, CAST(place AS INTEGER) AS place, similar_id, similarity FROM ranked WHERE place <= 5
"""
