"""Filters that select the offers the reports look at.

Date bounds are inclusive calendar days.  They are applied as a half-open
timestamp range on ``date_add`` so the predicate reaches the Parquet scan as a
pushed filter.  Facet lists match exactly; an empty list means no filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.timestamps import ntz_literal, parse_day

FACET_COLUMNS = {
    "categories": "category",
    "locations": "location",
    "positions": "position",
    "experiences": "experience",
    "operating_modes": "operating_mode",
}


def date_range_condition(date_from=None, date_to=None) -> Column | None:
    """Inclusive day bounds as a predicate on ``date_add``; NULL dates fail any bound."""
    lo = parse_day(date_from, "date_from")
    hi = parse_day(date_to, "date_to")
    cond = None
    if lo is not None:
        cond = F.col("date_add") >= ntz_literal(lo)
    if hi is not None:
        upper = F.col("date_add") < ntz_literal(hi) + F.expr("INTERVAL 1 DAY")
        cond = upper if cond is None else cond & upper
    return cond


def facet_condition(
    categories: Sequence[str] = (),
    locations: Sequence[str] = (),
    positions: Sequence[str] = (),
    experiences: Sequence[str] = (),
    operating_modes: Sequence[str] = (),
) -> Column | None:
    """Exact, case-sensitive membership in each non-empty list; NULL never matches."""
    chosen = {
        "categories": categories,
        "locations": locations,
        "positions": positions,
        "experiences": experiences,
        "operating_modes": operating_modes,
    }
    cond = None
    for arg, column in FACET_COLUMNS.items():
        values = list(chosen[arg] or ())
        if not values:
            continue
        part = F.col(column).isin(values)
        cond = part if cond is None else cond & part
    return cond


def filter_date_range(offers: DataFrame, date_from=None, date_to=None) -> DataFrame:
    cond = date_range_condition(date_from, date_to)
    return offers if cond is None else offers.where(cond)


def filter_facets(offers: DataFrame, **lists) -> DataFrame:
    cond = facet_condition(**lists)
    return offers if cond is None else offers.where(cond)


def filter_condition(date_from=None, date_to=None, **lists) -> Column | None:
    """AND of the date bounds and the facet lists; None when there is nothing to check."""
    dates, facets = date_range_condition(date_from, date_to), facet_condition(**lists)
    return dates if facets is None else facets if dates is None else dates & facets


def filter_offers(
    offers: DataFrame,
    date_from=None,
    date_to=None,
    categories: Sequence[str] = (),
    locations: Sequence[str] = (),
    positions: Sequence[str] = (),
    experiences: Sequence[str] = (),
    operating_modes: Sequence[str] = (),
) -> DataFrame:
    """Offers within the date bounds and facet lists; no arguments keeps every row."""
    cond = filter_condition(
        date_from,
        date_to,
        categories=categories,
        locations=locations,
        positions=positions,
        experiences=experiences,
        operating_modes=operating_modes,
    )
    return offers if cond is None else offers.where(cond)
