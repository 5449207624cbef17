"""Report jobs over the stored offer table.

Each job reads ``offer_store`` with its declared schema and returns a lazy
DataFrame.  Jobs that take filter arguments default to the reporting window
used by the service's standard views; pass other values to change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlake.operators import approx, filters, reports
from offerlake.sources.tables import read_table


def _offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offer_store")


def scan_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored offers with the declared offer schema."""
    return _offers(spark, tables_dir)


# ---------------------------------------------------------------- filters


def filter_date_range(
    spark: SparkSession, tables_dir: str, date_from="2022-03-01", date_to="2023-02-28"
) -> DataFrame:
    return filters.filter_date_range(_offers(spark, tables_dir), date_from, date_to)


def filter_facets(
    spark: SparkSession,
    tables_dir: str,
    categories=("python", "data"),
    locations=("warszawa", "kraków", ""),
    positions=(),
    experiences=("mid", "senior"),
    operating_modes=(),
) -> DataFrame:
    return filters.filter_facets(
        _offers(spark, tables_dir),
        categories=categories,
        locations=locations,
        positions=positions,
        experiences=experiences,
        operating_modes=operating_modes,
    )


def filter_offers(
    spark: SparkSession,
    tables_dir: str,
    date_from="2022-01-01",
    date_to="2023-06-30",
    operating_modes=("remote", "hybrid"),
    **lists,
) -> DataFrame:
    return filters.filter_offers(
        _offers(spark, tables_dir),
        date_from=date_from,
        date_to=date_to,
        operating_modes=operating_modes,
        **lists,
    )


def preview_offers(
    spark: SparkSession, tables_dir: str, date_from="2023-01-01", experiences=("senior",), n=20
) -> DataFrame:
    chosen = filters.filter_offers(
        _offers(spark, tables_dir), date_from=date_from, experiences=experiences
    )
    return reports.preview(chosen, n)


# ---------------------------------------------------------------- facet lists


def distinct_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_values(_offers(spark, tables_dir), "category")


def distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_values(_offers(spark, tables_dir), "location")


def distinct_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_values(_offers(spark, tables_dir), "position")


def distinct_experiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_values(_offers(spark, tables_dir), "experience")


def distinct_operating_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_values(_offers(spark, tables_dir), "operating_mode")


# ---------------------------------------------------------------- counts


def offers_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.count_by(_offers(spark, tables_dir), "location")


def offers_by_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.count_by(_offers(spark, tables_dir), "experience")


def offers_by_operating_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.count_by(_offers(spark, tables_dir), "operating_mode")


def offers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.offers_by_month(_offers(spark, tables_dir))


def offers_by_month_and_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.offers_by_month_and_category(_offers(spark, tables_dir))


def offers_by_location_and_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.offers_by_location_and_mode(_offers(spark, tables_dir))


def top_locations(spark: SparkSession, tables_dir: str, n: int = 25) -> DataFrame:
    return reports.top_by_count(_offers(spark, tables_dir), "location", n)


def top_companies(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return reports.top_by_count(_offers(spark, tables_dir), "company", n)


# ---------------------------------------------------------------- salaries


def avg_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.avg_salary(_offers(spark, tables_dir))


def avg_salary_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.avg_salary_by_month(_offers(spark, tables_dir))


def salary_midpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.salary_midpoints(_offers(spark, tables_dir))


def salary_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.salary_long(reports.avg_salary(_offers(spark, tables_dir)))


def salary_by_technology(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.salary_by_technology(_offers(spark, tables_dir))


# ---------------------------------------------------------------- technologies


def explode_tech_stack(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.explode_tech_stack(_offers(spark, tables_dir))


def technology_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.technology_levels(_offers(spark, tables_dir))


def top_technologies(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    return reports.top_technologies(_offers(spark, tables_dir), n)


def technology_demand_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.technology_demand_by_month(_offers(spark, tables_dir))


# ---------------------------------------------------------------- estimates


def approx_distinct_companies_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_companies_by_month(_offers(spark, tables_dir))


def approx_salary_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.salary_quantiles(_offers(spark, tables_dir))


def approx_technology_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.frequent_technologies(_offers(spark, tables_dir))


# ---------------------------------------------------------------- DuckDB statements
# DuckDB SQL over the same tables (registered as views under their names) that
# states what each report returns; the test suite compares the jobs with it.

_MIDPOINTS_CTE = """
entries AS (
  SELECT id, experience, date_add,
         unnest(map_keys(salary)) AS type, unnest(map_values(salary)) AS pay
  FROM offer_store
),
counted AS (
  SELECT id, experience, date_add, type, upper(pay.currency) AS currency,
         CASE WHEN floor(pay."from") = pay."from" AND floor(pay."to") = pay."to"
              THEN floor((pay."from" + pay."to") / 2)
              ELSE round((pay."from" + pay."to") / 2, 0) END AS mid
  FROM entries
  WHERE type IN ('b2b', 'permanent')
    AND pay."from" IS NOT NULL AND pay."to" IS NOT NULL AND pay.currency IS NOT NULL
)"""

DISTINCT_CATEGORIES_SQL = (
    "SELECT DISTINCT category FROM offer_store WHERE category IS NOT NULL ORDER BY category"
)
DISTINCT_LOCATIONS_SQL = (
    "SELECT DISTINCT location FROM offer_store WHERE location IS NOT NULL ORDER BY location"
)
DISTINCT_POSITIONS_SQL = (
    "SELECT DISTINCT position FROM offer_store WHERE position IS NOT NULL ORDER BY position"
)
DISTINCT_EXPERIENCES_SQL = (
    "SELECT DISTINCT experience FROM offer_store WHERE experience IS NOT NULL ORDER BY experience"
)
DISTINCT_OPERATING_MODES_SQL = (
    "SELECT DISTINCT operating_mode FROM offer_store "
    "WHERE operating_mode IS NOT NULL ORDER BY operating_mode"
)

OFFERS_BY_LOCATION_SQL = """
SELECT location, count(*) AS total_offers FROM offer_store GROUP BY location
ORDER BY total_offers DESC, location ASC NULLS FIRST"""
OFFERS_BY_EXPERIENCE_SQL = """
SELECT experience, count(*) AS total_offers FROM offer_store GROUP BY experience
ORDER BY total_offers DESC, experience ASC NULLS FIRST"""
OFFERS_BY_OPERATING_MODE_SQL = """
SELECT operating_mode, count(*) AS total_offers FROM offer_store GROUP BY operating_mode
ORDER BY total_offers DESC, operating_mode ASC NULLS FIRST"""
OFFERS_BY_MONTH_SQL = """
SELECT strftime(date_add, '%Y-%m') AS year_month, count(*) AS total_offers
FROM offer_store GROUP BY 1 ORDER BY 1 ASC NULLS FIRST"""
OFFERS_BY_MONTH_AND_CATEGORY_SQL = """
SELECT strftime(date_add, '%Y-%m') AS year_month, category, count(*) AS total_offers
FROM offer_store GROUP BY 1, 2"""
OFFERS_BY_LOCATION_AND_MODE_SQL = """
SELECT location, operating_mode, count(*) AS total_offers FROM offer_store GROUP BY 1, 2"""
TOP_LOCATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_offers DESC, location ASC NULLS FIRST) AS INTEGER)
       AS rank, location, total_offers
FROM (SELECT location, count(*) AS total_offers FROM offer_store GROUP BY location)
ORDER BY rank LIMIT 25"""
TOP_COMPANIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_offers DESC, company ASC NULLS FIRST) AS INTEGER)
       AS rank, company, total_offers
FROM (SELECT company, count(*) AS total_offers FROM offer_store GROUP BY company)
ORDER BY rank LIMIT 20"""

AVG_SALARY_SQL = f"""
WITH {_MIDPOINTS_CTE}
SELECT experience, currency,
       CAST(round(avg(CASE WHEN type = 'b2b' THEN mid END)) AS DOUBLE) AS avg_b2b_salary,
       CAST(round(avg(CASE WHEN type = 'permanent' THEN mid END)) AS DOUBLE)
         AS avg_permanent_salary
FROM counted GROUP BY experience, currency"""
AVG_SALARY_BY_MONTH_SQL = f"""
WITH {_MIDPOINTS_CTE}
SELECT strftime(date_add, '%Y-%m') AS year_month, experience, currency,
       CAST(round(avg(CASE WHEN type = 'b2b' THEN mid END)) AS DOUBLE) AS avg_b2b_salary,
       CAST(round(avg(CASE WHEN type = 'permanent' THEN mid END)) AS DOUBLE)
         AS avg_permanent_salary,
       count(DISTINCT id) AS offers
FROM counted GROUP BY 1, 2, 3"""
SALARY_MIDPOINTS_SQL = f"""
WITH {_MIDPOINTS_CTE}
SELECT id, type, experience, currency,
       CAST(CASE WHEN type = 'b2b' THEN mid END AS DOUBLE) AS b2b_salary,
       CAST(CASE WHEN type = 'permanent' THEN mid END AS DOUBLE) AS permanent_salary
FROM counted"""
SALARY_LONG_SQL = f"""
WITH {_MIDPOINTS_CTE},
avg_salary AS (
  SELECT experience, currency,
         CAST(round(avg(CASE WHEN type = 'b2b' THEN mid END)) AS DOUBLE) AS b2b,
         CAST(round(avg(CASE WHEN type = 'permanent' THEN mid END)) AS DOUBLE) AS perm
  FROM counted GROUP BY experience, currency
)
SELECT experience, currency, 'B2B' AS type, b2b AS salary FROM avg_salary
UNION ALL
SELECT experience, currency, 'Permanent' AS type, perm AS salary FROM avg_salary"""
SALARY_BY_TECHNOLOGY_SQL = """
WITH b AS (
  SELECT id, tech_stack, salary['b2b'] AS pay FROM offer_store
), m AS (
  SELECT id, tech_stack, upper(pay.currency) AS currency,
         CASE WHEN floor(pay."from") = pay."from" AND floor(pay."to") = pay."to"
              THEN floor((pay."from" + pay."to") / 2)
              ELSE round((pay."from" + pay."to") / 2, 0) END AS mid
  FROM b WHERE pay."from" IS NOT NULL AND pay."to" IS NOT NULL AND pay.currency IS NOT NULL
), t AS (SELECT id, currency, mid, unnest(map_keys(tech_stack)) AS technology FROM m)
SELECT technology, currency, count(*) AS offers, CAST(round(avg(mid)) AS DOUBLE) AS avg_b2b_salary
FROM t GROUP BY 1, 2"""

EXPLODE_TECH_STACK_SQL = """
SELECT id, unnest(map_keys(tech_stack)) AS technology,
       unnest(map_values(tech_stack)) AS skill_level
FROM offer_store"""
TECHNOLOGY_LEVELS_SQL = """
WITH t AS (
  SELECT unnest(map_keys(tech_stack)) AS technology,
         unnest(map_values(tech_stack)) AS skill_level
  FROM offer_store
), g AS (SELECT technology, skill_level, count(*) AS total_offers FROM t GROUP BY 1, 2)
SELECT technology, skill_level, total_offers,
       CAST(sum(total_offers) OVER (PARTITION BY technology) AS BIGINT) AS total_for_tech
FROM g
ORDER BY total_for_tech DESC, total_offers DESC, technology ASC, skill_level ASC NULLS FIRST"""
TOP_TECHNOLOGIES_SQL = f"""
WITH levels AS ({TECHNOLOGY_LEVELS_SQL}),
top AS (
  SELECT DISTINCT technology, total_for_tech FROM levels
  ORDER BY total_for_tech DESC, technology ASC LIMIT 15
)
SELECT * FROM levels WHERE technology IN (SELECT technology FROM top)
ORDER BY total_for_tech DESC, total_offers DESC, technology ASC, skill_level ASC NULLS FIRST"""
TECHNOLOGY_DEMAND_BY_MONTH_SQL = """
WITH d AS (
  SELECT strftime(date_add, '%Y-%m') AS year_month, tech_stack FROM offer_store
  WHERE date_add IS NOT NULL
), m AS (SELECT year_month, count(*) AS n FROM d GROUP BY 1),
t AS (SELECT year_month, unnest(map_keys(tech_stack)) AS technology FROM d)
SELECT t.year_month, technology, count(*) AS offers, CAST(count(*) AS DOUBLE) / any_value(m.n) AS share
FROM t JOIN m USING (year_month) GROUP BY 1, 2"""

SCAN_OFFERS_SQL = "SELECT * FROM offer_store"
FILTER_DATE_RANGE_SQL = """
SELECT * FROM offer_store
WHERE CAST(date_add AS DATE) >= DATE '2022-03-01' AND CAST(date_add AS DATE) <= DATE '2023-02-28'"""
FILTER_FACETS_SQL = """
SELECT * FROM offer_store
WHERE category IN ('python', 'data') AND location IN ('warszawa', 'kraków', '')
  AND experience IN ('mid', 'senior')"""
FILTER_OFFERS_SQL = """
SELECT * FROM offer_store
WHERE CAST(date_add AS DATE) >= DATE '2022-01-01' AND CAST(date_add AS DATE) <= DATE '2023-06-30'
  AND operating_mode IN ('remote', 'hybrid')"""
PREVIEW_OFFERS_SQL = """
SELECT * FROM offer_store
WHERE CAST(date_add AS DATE) >= DATE '2023-01-01' AND experience IN ('senior')
ORDER BY id LIMIT 20"""


def offer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of one posting, linked transitively through shared links or keys."""
    from offerlake.operators.identity import identity_groups
    from offerlake.session import shared_dir

    shared_dir(spark)
    return identity_groups(_offers(spark, tables_dir))


def forecast_monthly_offers(spark: SparkSession, tables_dir: str, horizon: int = 6) -> DataFrame:
    """Linear-trend forecast of new offers per category for the next ``horizon`` months."""
    from offerlake.operators.forecast import forecast_monthly_offers as forecast

    return forecast(_offers(spark, tables_dir), horizon)


def predict_missing_salary(spark: SparkSession, tables_dir: str, currency: str = "PLN") -> DataFrame:
    """Estimated b2b midpoints for offers without a published salary."""
    from offerlake.operators.salary_model import predict_missing_salary as predict

    return predict(_offers(spark, tables_dir), currency)


def salary_outliers(spark: SparkSession, tables_dir: str, threshold: float = 3.5) -> DataFrame:
    """B2b midpoints far outside their experience/category/currency peers (robust z-score)."""
    from offerlake.operators.quality import salary_outliers as outliers

    return outliers(_offers(spark, tables_dir), threshold)


def company_hiring_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers and distinct categories per company and month."""
    from offerlake.operators.quality import company_hiring_trend as trend

    return trend(_offers(spark, tables_dir))


COMPANY_HIRING_TREND_SQL = """
SELECT company, strftime(date_add, '%Y-%m') AS year_month, count(*) AS offers,
       count(DISTINCT category) AS categories
FROM offer_store WHERE date_add IS NOT NULL GROUP BY 1, 2"""
