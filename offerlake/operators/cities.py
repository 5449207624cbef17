"""One spelling for every city: names are compared without case, accents and surrounding space."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plain_name(name: str) -> str:
    """A city's name in lower case, without accents and surrounding white space."""
    letters = unicodedata.normalize("NFD", name.strip().lower())
    return "".join(c for c in letters if not unicodedata.category(c).startswith("M")).replace("ł", "l")


def city_spellings(offers: DataFrame, other_names: Mapping[str, str] | None = None) -> DataFrame:
    """``location`` and ``spelling`` of every location: the most frequent one of its city.

    Ties go to the first spelling in code point order.  ``other_names`` maps further names to
    the city they mean.  The names are worked out once for each distinct location.
    """
    same = {plain_name(name): plain_name(city) for name, city in (other_names or {}).items()}

    @F.pandas_udf("string")
    def city_of(names: pd.Series) -> pd.Series:
        return names.map(lambda name: same.get(plain := plain_name(name), plain))

    counts = offers.where(F.col("location").isNotNull()).groupBy("location").agg(F.count("*").alias("offers"))
    cities = counts.withColumn("city", city_of("location"))
    best = cities.groupBy("city").agg(F.min(F.struct((-F.col("offers")).alias("fewer"), "location"))["location"].alias("spelling"))
    return cities.join(best, "city").select("location", "spelling")


def with_one_spelling(offers: DataFrame, other_names: Mapping[str, str] | None = None) -> DataFrame:
    """The same offers, each location in its city's spelling; NULL stays NULL."""
    spelled = offers.join(city_spellings(offers, other_names), "location", "left")
    return spelled.withColumn("location", F.col("spelling")).select(*offers.columns)
