"""Typical technology profiles of offers, found by k-means from the site's own categories on.

An offer with n technologies is a point with 1 / sqrt(n) for each of them, so all points have
length one.  Starting from the categories' mean points, offers move to the nearest centre and the
centres follow; each turn brings the points closer to their centres, so the profiles end up no
looser than the categories.  Offers with the same technologies are one weighted point.  Only the
centres, profiles by technologies, pass through the calling process.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SETTLED_SHARE = 0.01


def technology_points(offers: DataFrame) -> DataFrame:
    """Distinct technology sets with the number of offers that have each, per category."""
    names = F.array_sort(F.map_keys("tech_stack"))
    return offers.where(F.size("tech_stack") > 0).groupBy(names.alias("technologies"), "category").agg(F.count("*").alias("offers"))


def _centres(points: DataFrame, group: str, places: dict[str, int]) -> np.ndarray:
    """The mean point of each group, one row per group that has points."""
    part = F.sum(F.col("offers") / F.sqrt(F.size("technologies")))
    sums = points.select(group, "offers", "technologies", F.explode("technologies").alias("technology")).groupBy(group, "technology").agg(part.alias("part")).collect()
    sizes = {row[0]: row[1] for row in points.groupBy(group).agg(F.sum("offers")).collect()}
    rows = {name: k for k, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))}
    centres = np.zeros((len(sizes), len(places)))
    for name, technology, value in sums:
        centres[rows[name], places[technology]] = value / sizes[name]
    return centres


def _nearest(centres: np.ndarray, places: dict[str, int]):
    """Number of the nearest centre of a technology set, from 0; the first one on ties."""
    lengths = (centres**2).sum(axis=1)

    @F.pandas_udf("int")
    def nearest(sets: pd.Series) -> pd.Series:
        counts = sets.map(len).to_numpy()
        at = np.array([places[name] for names in sets for name in names])
        # Points have length one, so the product with a centre decides.
        shares = np.add.reduceat(centres.T[at], np.cumsum(counts) - counts) / np.sqrt(counts)[:, None]
        return pd.Series((lengths - 2 * shares).round(12).argmin(axis=1))

    return nearest


def technology_profiles(points: DataFrame) -> DataFrame:
    """``technologies``, ``offers`` and ``profile`` (from 1) of every distinct technology set.

    ``points`` come from :func:`technology_points` and are read once per turn, so pass a written
    table.  Ends when at most one offer in a hundred is nearer to another profile's centre.
    """
    places = {row[0]: k for k, row in enumerate(points.select(F.explode("technologies").alias("t")).distinct().orderBy("t").collect())}
    if not places:
        return points.groupBy("technologies").agg(F.sum("offers").alias("offers")).withColumn("profile", F.lit(1))
    total = points.agg(F.sum("offers")).first()[0]
    sets = points.groupBy("technologies").agg(F.sum("offers").alias("offers"))
    centres = _centres(points, "category", places)
    while True:
        placed = sets.withColumn("profile", _nearest(centres, places)("technologies") + 1)
        centres = _centres(placed, "profile", places)
        # Profiles that lost all offers are gone, so numbers are those of the profiles left.
        number = F.dense_rank().over(Window.orderBy("profile"))
        left = placed.select("profile").distinct().select("profile", number.alias("number"))
        again = placed.join(F.broadcast(left), "profile").withColumn("next", _nearest(centres, places)("technologies") + 1)
        moved = again.where(F.col("next") != F.col("number")).agg(F.sum("offers")).first()[0] or 0
        if moved <= SETTLED_SHARE * total:
            return again.select("technologies", "offers", F.col("number").alias("profile"))


def profile_summary(profiles: DataFrame, most: int = 8) -> DataFrame:
    """``profile``, its ``offers`` and its most frequent ``technologies``."""
    counts = profiles.select("profile", "offers", F.explode("technologies").alias("technology")).groupBy("profile", "technology").agg(F.sum("offers").alias("listing"))
    place = F.row_number().over(Window.partitionBy("profile").orderBy(F.col("listing").desc(), "technology"))
    top = counts.withColumn("place", place).where(F.col("place") <= most).groupBy("profile").agg(F.sort_array(F.collect_list(F.struct("place", "technology")))["technology"].alias("technologies"))
    return profiles.groupBy("profile").agg(F.sum("offers").alias("offers")).join(top, "profile")
