"""Reports over an offer table (whole or filtered).

All are declarative aggregations: Spark plans a partial aggregate before the
shuffle, so a hot group (one company, one city) is combined map-side and never
lands whole in one task.  Ordering ties are broken by the group columns,
ascending with NULL first, so top-k cuts are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.salary import COUNTED_TYPES, counted, midpoint, rounded_mean
from offerlake.functions.timestamps import year_month

FACETS = ("category", "location", "position", "experience", "operating_mode")


# ---------------------------------------------------------------- facet lists


def distinct_values(offers: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-NULL values of one column (code-point order, '' first)."""
    return (
        offers.select(column)
        .where(F.col(column).isNotNull())
        .distinct()
        .orderBy(F.col(column).asc())
    )


# ---------------------------------------------------------------- counts


def count_by(offers: DataFrame, column: str) -> DataFrame:
    """``(column, total_offers)``, largest first, then the value ascending, NULL first."""
    return (
        offers.groupBy(column)
        .agg(F.count(F.lit(1)).alias("total_offers"))
        .orderBy(F.col("total_offers").desc(), F.col(column).asc_nulls_first())
    )


def offers_by_month(offers: DataFrame) -> DataFrame:
    """``(year_month, total_offers)`` oldest first; undated offers form a leading NULL group."""
    return (
        offers.groupBy(year_month(F.col("date_add")).alias("year_month"))
        .agg(F.count(F.lit(1)).alias("total_offers"))
        .orderBy(F.col("year_month").asc_nulls_first())
    )


def offers_by_month_and_category(offers: DataFrame) -> DataFrame:
    return offers.groupBy(
        year_month(F.col("date_add")).alias("year_month"), F.col("category")
    ).agg(F.count(F.lit(1)).alias("total_offers"))


def offers_by_location_and_mode(offers: DataFrame) -> DataFrame:
    return offers.groupBy("location", "operating_mode").agg(
        F.count(F.lit(1)).alias("total_offers")
    )


def top_by_count(offers: DataFrame, column: str, n: int) -> DataFrame:
    """The ``n`` largest groups of ``count_by`` with their rank from 1."""
    top = count_by(offers, column).limit(n)
    # The window sees at most n rows, after the limit.
    rank = F.row_number().over(
        Window.orderBy(F.col("total_offers").desc(), F.col(column).asc_nulls_first())
    )
    return top.select(rank.cast("int").alias("rank"), column, "total_offers").orderBy("rank")


# ---------------------------------------------------------------- salaries


def salary_entries(offers: DataFrame) -> DataFrame:
    """One row per offer and counted b2b/permanent entry, with its midpoint."""
    exploded = offers.select(
        "id",
        "experience",
        "date_add",
        F.explode("salary").alias("type", "pay"),
    )
    return exploded.where(F.col("type").isin(list(COUNTED_TYPES)) & counted(F.col("pay"))).select(
        "id",
        "experience",
        "date_add",
        "type",
        F.upper(F.col("pay.currency")).alias("currency"),
        midpoint(F.col("pay.from"), F.col("pay.to")).alias("midpoint"),
    )


def salary_midpoints(offers: DataFrame) -> DataFrame:
    """Stacked b2b and permanent midpoints, the other column padded with NULL."""
    e = salary_entries(offers)
    return e.select(
        "id",
        "type",
        "experience",
        "currency",
        F.when(F.col("type") == "b2b", F.col("midpoint")).cast("double").alias("b2b_salary"),
        F.when(F.col("type") == "permanent", F.col("midpoint"))
        .cast("double")
        .alias("permanent_salary"),
    )


def avg_salary(offers: DataFrame) -> DataFrame:
    """Rounded mean midpoint per experience and upper-cased currency, b2b and permanent apart."""
    e = salary_entries(offers)
    return e.groupBy("experience", "currency").agg(
        rounded_mean(F.when(F.col("type") == "b2b", F.col("midpoint"))).alias("avg_b2b_salary"),
        rounded_mean(F.when(F.col("type") == "permanent", F.col("midpoint"))).alias(
            "avg_permanent_salary"
        ),
    )


def avg_salary_by_month(offers: DataFrame) -> DataFrame:
    e = salary_entries(offers)
    return e.groupBy(
        year_month(F.col("date_add")).alias("year_month"), "experience", "currency"
    ).agg(
        rounded_mean(F.when(F.col("type") == "b2b", F.col("midpoint"))).alias("avg_b2b_salary"),
        rounded_mean(F.when(F.col("type") == "permanent", F.col("midpoint"))).alias(
            "avg_permanent_salary"
        ),
        F.count_distinct("id").alias("offers"),
    )


def salary_long(avg: DataFrame) -> DataFrame:
    """Unpivot the average-salary report to ``(experience, currency, type, salary)``; NULLs stay."""
    long = avg.unpivot(
        ["experience", "currency"],
        ["avg_b2b_salary", "avg_permanent_salary"],
        "type",
        "salary",
    )
    return long.select(
        "experience",
        "currency",
        F.when(F.col("type") == "avg_b2b_salary", F.lit("B2B"))
        .otherwise(F.lit("Permanent"))
        .alias("type"),
        F.col("salary").cast("double").alias("salary"),
    )


def salary_by_technology(offers: DataFrame) -> DataFrame:
    """Mean b2b midpoint of the offers listing each technology, per currency."""
    b2b = F.col("salary").getItem("b2b")
    rows = offers.where(counted(b2b)).select(
        F.upper(b2b["currency"]).alias("currency"),
        midpoint(b2b["from"], b2b["to"]).alias("midpoint"),
        F.explode(F.map_keys("tech_stack")).alias("technology"),
    )
    return rows.groupBy("technology", "currency").agg(
        F.count(F.lit(1)).alias("offers"),
        rounded_mean(F.col("midpoint")).alias("avg_b2b_salary"),
    )


# ---------------------------------------------------------------- technologies


def explode_tech_stack(offers: DataFrame) -> DataFrame:
    """One row per offer and tech-stack entry; NULL or empty maps give none."""
    return offers.select("id", F.explode("tech_stack").alias("technology", "skill_level"))


def technology_levels(offers: DataFrame) -> DataFrame:
    """``(technology, skill_level, total_offers, total_for_tech)``, most demanded first."""
    per_level = (
        offers.select(F.explode("tech_stack").alias("technology", "skill_level"))
        .groupBy("technology", "skill_level")
        .agg(F.count(F.lit(1)).alias("total_offers"))
    )
    # After the aggregate there are only a handful of level rows per technology.
    total = F.sum("total_offers").over(Window.partitionBy("technology"))
    return per_level.withColumn("total_for_tech", total.cast("bigint")).orderBy(
        F.col("total_for_tech").desc(),
        F.col("total_offers").desc(),
        F.col("technology").asc(),
        F.col("skill_level").asc_nulls_first(),
    )


def top_technologies(offers: DataFrame, n: int = 15) -> DataFrame:
    """All level rows of the ``n`` technologies with the greatest total.

    The top list comes from the same per-level aggregate as the rows it
    selects, so the scan and its shuffle are shared (Spark reuses the exchange).
    """
    levels = technology_levels(offers)
    top = (
        levels.select("technology", "total_for_tech")
        .distinct()
        .orderBy(F.col("total_for_tech").desc(), F.col("technology").asc())
        .limit(n)
        .select("technology")
    )
    # ``top`` holds at most n rows, so broadcasting it is bounded.
    return levels.join(F.broadcast(top), "technology", "left_semi").orderBy(
        F.col("total_for_tech").desc(),
        F.col("total_offers").desc(),
        F.col("technology").asc(),
        F.col("skill_level").asc_nulls_first(),
    )


def technology_demand_by_month(offers: DataFrame) -> DataFrame:
    """Share of each month's offers that list each technology (undated offers left out).

    One scan: every row also contributes a NULL "technology" entry (map keys are
    never NULL), so the same aggregate yields the month's row count, which a
    window over the few aggregated rows of each month attaches to its technologies.
    """
    dated = offers.where(F.col("date_add").isNotNull())
    keys = F.coalesce(F.map_keys("tech_stack"), F.array().cast("array<string>"))
    entries = F.concat(F.array(F.lit(None).cast("string")), keys)
    counts = (
        dated.select(year_month(F.col("date_add")).alias("year_month"), F.explode(entries).alias("technology"))
        .groupBy("year_month", "technology")
        .agg(F.count(F.lit(1)).alias("offers"))
    )
    month_rows = F.max(F.when(F.col("technology").isNull(), F.col("offers"))).over(
        Window.partitionBy("year_month")
    )
    return (
        counts.withColumn("month_offers", month_rows)
        .where(F.col("technology").isNotNull())
        .select(
            "year_month",
            "technology",
            "offers",
            (F.col("offers") / F.col("month_offers")).cast("double").alias("share"),
        )
    )


# ---------------------------------------------------------------- preview


def preview(offers: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` offers with the smallest id, ordered by id (a top-k, not a sample)."""
    return offers.orderBy(F.col("id").asc()).limit(n)
