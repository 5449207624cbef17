"""Each offer-table report equals its DuckDB statement at sf0.01 and on the odd tables."""

import pytest

from offerlake.plans import offer_reports as R
from tests.compare import diff, duck_rows, same_multiset, spark_rows

ORDERED = {
    "distinct_categories": (R.distinct_categories, R.DISTINCT_CATEGORIES_SQL),
    "distinct_locations": (R.distinct_locations, R.DISTINCT_LOCATIONS_SQL),
    "distinct_positions": (R.distinct_positions, R.DISTINCT_POSITIONS_SQL),
    "distinct_experiences": (R.distinct_experiences, R.DISTINCT_EXPERIENCES_SQL),
    "distinct_operating_modes": (R.distinct_operating_modes, R.DISTINCT_OPERATING_MODES_SQL),
    "offers_by_location": (R.offers_by_location, R.OFFERS_BY_LOCATION_SQL),
    "offers_by_experience": (R.offers_by_experience, R.OFFERS_BY_EXPERIENCE_SQL),
    "offers_by_operating_mode": (R.offers_by_operating_mode, R.OFFERS_BY_OPERATING_MODE_SQL),
    "offers_by_month": (R.offers_by_month, R.OFFERS_BY_MONTH_SQL),
    "top_locations": (R.top_locations, R.TOP_LOCATIONS_SQL),
    "top_companies": (R.top_companies, R.TOP_COMPANIES_SQL),
    "technology_levels": (R.technology_levels, R.TECHNOLOGY_LEVELS_SQL),
    "top_technologies": (R.top_technologies, R.TOP_TECHNOLOGIES_SQL),
    "preview_offers": (R.preview_offers, R.PREVIEW_OFFERS_SQL),
}
UNORDERED = {
    "offers_by_month_and_category": (R.offers_by_month_and_category, R.OFFERS_BY_MONTH_AND_CATEGORY_SQL),
    "offers_by_location_and_mode": (R.offers_by_location_and_mode, R.OFFERS_BY_LOCATION_AND_MODE_SQL),
    "avg_salary": (R.avg_salary, R.AVG_SALARY_SQL),
    "avg_salary_by_month": (R.avg_salary_by_month, R.AVG_SALARY_BY_MONTH_SQL),
    "salary_midpoints": (R.salary_midpoints, R.SALARY_MIDPOINTS_SQL),
    "salary_long": (R.salary_long, R.SALARY_LONG_SQL),
    "salary_by_technology": (R.salary_by_technology, R.SALARY_BY_TECHNOLOGY_SQL),
    "explode_tech_stack": (R.explode_tech_stack, R.EXPLODE_TECH_STACK_SQL),
    "technology_demand_by_month": (R.technology_demand_by_month, R.TECHNOLOGY_DEMAND_BY_MONTH_SQL),
    "scan_offers": (R.scan_offers, R.SCAN_OFFERS_SQL),
    "filter_date_range": (R.filter_date_range, R.FILTER_DATE_RANGE_SQL),
    "filter_facets": (R.filter_facets, R.FILTER_FACETS_SQL),
    "filter_offers": (R.filter_offers, R.FILTER_OFFERS_SQL),
}


@pytest.mark.parametrize("name", sorted(ORDERED))
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_ordered_report(spark, request, name, where):
    tables = request.getfixturevalue(where)
    job, sql = ORDERED[name]
    got, want = spark_rows(job(spark, tables)), duck_rows(tables, sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(UNORDERED))
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_unordered_report(spark, request, name, where):
    tables = request.getfixturevalue(where)
    job, sql = UNORDERED[name]
    got, want = spark_rows(job(spark, tables)), duck_rows(tables, sql)
    assert same_multiset(got, want), diff(got, want)
