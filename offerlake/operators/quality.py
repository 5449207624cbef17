"""Data-quality and trend views that go beyond the standard reports.

``salary_outliers`` flags b2b midpoints far from their peer group (experience,
category, currency) by a robust z-score: 0.6745 * (x - median) / MAD, where MAD
is the median absolute deviation.  Where more than half of a group earns the same, the
MAD is 0 and the mean absolute deviation takes its place.  Both medians come from ``percentile_approx``
(lower median: the smallest value with at least half of the group at or below
it), a mergeable partial aggregate, and the per-group statistics (one row per
group) are joined back; no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.salary import counted, midpoint
from offerlake.functions.timestamps import year_month

PEER_GROUP = ["experience", "category", "currency"]


def b2b_midpoints(offers: DataFrame) -> DataFrame:
    b2b = F.col("salary").getItem("b2b")
    return offers.where(counted(b2b)).select(
        "id",
        "experience",
        "category",
        F.upper(b2b["currency"]).alias("currency"),
        midpoint(b2b["from"], b2b["to"]).cast("double").alias("b2b_salary"),
    )


def salary_outliers(offers: DataFrame, threshold: float = 3.5, accuracy: int = 20000) -> DataFrame:
    mids = b2b_midpoints(offers)
    medians = mids.groupBy(*PEER_GROUP).agg(
        F.percentile_approx("b2b_salary", 0.5, accuracy).alias("group_median"),
        F.count(F.lit(1)).alias("group_size"),
    ).select(*[F.col(c).alias(f"m_{c}") for c in PEER_GROUP], "group_median", "group_size")
    with_median = mids.join(
        medians, [F.col(c).eqNullSafe(F.col(f"m_{c}")) for c in PEER_GROUP]
    ).select("id", "b2b_salary", *PEER_GROUP, "group_median", "group_size")
    dev = F.abs(F.col("b2b_salary") - F.col("group_median"))
    mads = with_median.groupBy(*PEER_GROUP).agg(
        F.percentile_approx(dev, 0.5, accuracy).alias("group_mad"), F.avg(dev).alias("mean_deviation")
    ).select(*[F.col(c).alias(f"g_{c}") for c in PEER_GROUP], "group_mad", "mean_deviation")
    scored = with_median.join(
        mads, [F.col(c).eqNullSafe(F.col(f"g_{c}")) for c in PEER_GROUP]
    ).where(F.col("mean_deviation") > 0)
    # Both scales estimate a standard deviation, from the median and from the mean deviation.
    scale = F.when(F.col("group_mad") > 0, F.col("group_mad") / 0.6745).otherwise(F.col("mean_deviation") * 1.253314)
    z = (F.col("b2b_salary") - F.col("group_median")) / scale
    return scored.select(
        "id", *PEER_GROUP, "b2b_salary", "group_median", "group_mad", "group_size",
        z.alias("robust_z"),
    ).where(F.abs(F.col("robust_z")) > threshold)


def company_hiring_trend(offers: DataFrame) -> DataFrame:
    """Per company and publication month: offers and distinct categories (undated rows left out)."""
    dated = offers.where(F.col("date_add").isNotNull())
    return dated.groupBy("company", year_month(F.col("date_add")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct("category").alias("categories"),
    )
