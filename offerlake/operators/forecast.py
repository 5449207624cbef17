"""Monthly offer forecasts per category.

The history is the count of dated offers per category and month, with months
that had no offers filled in as zero between the category's first month and
the last month of the whole table.  Each category gets a least-squares linear
trend over its month index (``regr_slope`` / ``regr_intercept``, partial
aggregates), projected ``horizon`` months past the last observed month and
floored at zero.  Categories with a single month of history forecast their
mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_MONTH = "1970-01-01"


def month_index(ts) -> F.Column:
    return (F.year(ts) - 1970) * 12 + F.month(ts) - 1


def index_to_month(idx) -> F.Column:
    return F.date_format(F.add_months(F.lit(BASE_MONTH).cast("date"), idx.cast("int")), "yyyy-MM")


def monthly_history(offers: DataFrame) -> DataFrame:
    """``(category, month_idx, offers)`` with zero-filled gaps."""
    counts = (
        offers.where(F.col("date_add").isNotNull())
        .groupBy("category", month_index(F.col("date_add")).alias("month_idx"))
        .agg(F.count(F.lit(1)).alias("offers"))
    )
    last = counts.agg(F.max("month_idx")).first()[0]
    if last is None:
        return counts
    spans = counts.groupBy("category").agg(F.min("month_idx").alias("first_idx"))
    months = spans.select(
        "category", F.explode(F.sequence(F.col("first_idx"), F.lit(last))).alias("month_idx")
    )
    return months.join(counts, ["category", "month_idx"], "left").select(
        "category", "month_idx", F.coalesce(F.col("offers"), F.lit(0)).alias("offers")
    )


def forecast_monthly_offers(offers: DataFrame, horizon: int = 6) -> DataFrame:
    """``(category, year_month, forecast_offers, history_months, trend_per_month)``."""
    history = monthly_history(offers)
    fits = history.groupBy("category").agg(
        F.regr_slope("offers", "month_idx").alias("slope"),
        F.regr_intercept("offers", "month_idx").alias("intercept"),
        F.avg("offers").alias("mean"),
        F.count(F.lit(1)).alias("history_months"),
        F.max("month_idx").alias("last_idx"),
    )
    ahead = fits.select(
        "*", F.explode(F.sequence(F.col("last_idx") + 1, F.col("last_idx") + horizon)).alias("idx")
    )
    value = F.when(
        F.col("slope").isNull(), F.col("mean")
    ).otherwise(F.col("intercept") + F.col("slope") * F.col("idx"))
    return ahead.select(
        "category",
        index_to_month(F.col("idx")).alias("year_month"),
        F.greatest(value, F.lit(0.0)).cast("double").alias("forecast_offers"),
        "history_months",
        F.coalesce(F.col("slope"), F.lit(0.0)).cast("double").alias("trend_per_month"),
    )
