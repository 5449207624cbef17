"""Estimated aggregates: distinct counts, quantiles and frequent technologies.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``), which combine map-side
like any partial aggregate, so memory per group is bounded however large the
group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.salary import counted, midpoint
from offerlake.functions.timestamps import year_month


def distinct_companies_by_month(offers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct companies per month (1% standard error)."""
    return offers.groupBy(year_month(F.col("date_add")).alias("year_month")).agg(
        F.approx_count_distinct("company", rsd).alias("companies")
    )


def salary_quantiles(offers: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Median and 90th percentile of b2b midpoints per experience and currency.

    ``percentile_approx`` returns a value of the group at a rank within
    ``1/accuracy`` of the exact one, and exactly the lower quantile for small groups.
    """
    b2b = F.col("salary").getItem("b2b")
    mids = offers.where(counted(b2b)).select(
        "experience",
        F.upper(b2b["currency"]).alias("currency"),
        midpoint(b2b["from"], b2b["to"]).cast("double").alias("midpoint"),
    )
    q = F.percentile_approx("midpoint", [0.5, 0.9], accuracy)
    return (
        mids.groupBy("experience", "currency")
        .agg(F.count(F.lit(1)).alias("midpoints"), q.alias("q"))
        .select(
            "experience",
            "currency",
            "midpoints",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
        )
    )


def frequent_technologies(offers: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Technologies listed by at least ``min_share`` of all offers, with their offer counts.

    Counting each technology is a partial aggregate (one small row per
    technology per task before the shuffle), so the counts are exact at no
    extra cost; the threshold is applied against the total row count.
    """
    rows = offers.count()
    per_tech = (
        offers.select(F.explode(F.map_keys("tech_stack")).alias("technology"))
        .groupBy("technology")
        .agg(F.count(F.lit(1)).alias("offers"))
    )
    return per_tech.where(F.col("offers") >= F.lit(min_share * rows))
