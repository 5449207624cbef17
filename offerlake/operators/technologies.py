"""What technologies go together, pay, and will be asked for.

A row lists a technology when it is a key of its ``tech_stack``; names are compared exactly.
All reports combine their counts in each task before the shuffle, so only groups travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.salary import counted, midpoint
from offerlake.operators.forecast import index_to_month, month_index


def _names(offers: DataFrame):
    return F.coalesce(F.map_keys(offers["tech_stack"]), F.array().cast("array<string>"))


def companions(offers: DataFrame) -> DataFrame:
    """How often technologies are asked for together: one row per ordered pair.

    ``share`` is the part of the technology's offers that list the companion too; ``lift`` is
    that share by the companion's own share among all offers that list anything.
    """
    # Each unordered pair is counted once; a name paired with itself gives its own count.
    names = F.array_sort(_names(offers))
    pairs = F.flatten(F.transform(names, lambda a, i: F.transform(F.slice(names, i + 1, F.size(names)), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    counts = offers.select(F.inline(pairs)).groupBy("a", "b").agg(F.count("*").alias("offers"))
    both = F.array(*[F.struct(F.col(one).alias("technology"), F.col(two).alias("companion")) for one, two in ("ab", "ba")])
    directed = counts.select("offers", F.inline(F.when(F.col("a") == F.col("b"), F.slice(both, 1, 1)).otherwise(both)))
    own = F.when(F.col("technology") == F.col("companion"), F.col("offers"))
    total = offers.where(F.size("tech_stack") > 0).select(F.count("*")).scalar()
    share = F.col("offers") / F.max(own).over(Window.partitionBy("technology"))
    with_shares = directed.select(
        "technology", "companion", "offers", share.alias("share"), F.max(own).over(Window.partitionBy("companion")).alias("companion_offers")
    )
    return with_shares.where(F.col("technology") != F.col("companion")).select(
        "technology", "companion", "offers", "share", (F.col("share") / (F.col("companion_offers") / total)).alias("lift")
    )


def pay_premium(offers: DataFrame) -> DataFrame:
    """B2B pay of the offers that list a technology beside that of comparable ones that do not.

    Comparable offers agree in experience, category and currency.  Sums of the offers without a
    technology are those of the whole group less those of the offers with it, so no offer is
    ever paired with another.  Groups that lack either kind take no part.
    """
    b2b = F.col("salary")["b2b"]
    # The NULL entry of each offer adds up to its whole group.
    entries = F.concat(F.array(F.lit(None).cast("string")), _names(offers))
    group = ["experience", "category", "currency"]
    sums = (
        offers.where(counted(b2b))
        .select("experience", "category", F.upper(b2b["currency"]).alias("currency"), midpoint(b2b["from"], b2b["to"]).alias("pay"), F.explode(entries).alias("technology"))
        .groupBy(*group, "technology")
        .agg(F.count("*").alias("listing"), F.sum("pay").alias("pay"))
    )
    whole = Window.partitionBy(*group)
    is_whole = F.col("technology").isNull()
    others = sums.select(
        "technology",
        "currency",
        "listing",
        "pay",
        (F.max(F.when(is_whole, F.col("listing"))).over(whole) - F.col("listing")).alias("others"),
        (F.max(F.when(is_whole, F.col("pay"))).over(whole) - F.col("pay")).alias("others_pay"),
    ).where(~is_whole & (F.col("others") > 0))
    peers = F.col("others_pay").cast("double") / F.col("others") * F.col("listing")
    return (
        others.groupBy("technology", "currency")
        .agg(F.sum("listing").alias("offers"), F.sum("pay").cast("double").alias("pay"), F.sum(peers).alias("peers"))
        .select(
            "technology",
            "currency",
            "offers",
            (F.col("pay") / F.col("offers")).alias("avg_with"),
            (F.col("peers") / F.col("offers")).alias("avg_peers"),
            F.when(F.col("peers") != 0, F.col("pay") / F.col("peers")).alias("pay_ratio"),
        )
    )


# ---------------------------------------------------------------- demand forecast

# Numbers of latest months whose mean share may serve as the forecast; one month repeats the recent share.
SPANS = (1, 2, 3, 4, 6, 9, 12, 18, 24)
AHEAD = 3


def demand_history(offers: DataFrame) -> DataFrame:
    """``technology`` and ``shares``: its part of each month's offers, from the first month to the last.

    Months are few, so each technology's history is one short array; a month without it counts 0.
    ``last`` is the number of the last month.
    """
    dated = offers.where(F.col("date_add").isNotNull()).select(month_index(F.col("date_add")).alias("month"), "tech_stack")
    months = dated.groupBy("month").agg(F.count("*").alias("offers"))
    listed = dated.select("month", F.explode(F.map_keys("tech_stack")).alias("technology")).groupBy("month", "technology").agg(F.count("*").alias("listing"))
    shares = listed.join(months, "month").groupBy("technology").agg(
        F.map_from_entries(F.collect_list(F.struct("month", (F.col("listing") / F.col("offers")).alias("share")))).alias("by_month")
    )
    first, last = months.agg(F.min("month"), F.max("month")).first()
    series = F.transform(F.sequence(F.lit(first).cast("int"), F.lit(last).cast("int")), lambda month: F.coalesce(F.col("by_month")[month], F.lit(0.0)))
    return shares.select("technology", series.alias("shares"), F.lit(last).cast("int").alias("last"))


def _mean_before(end, span):
    """Mean of the last ``span`` shares before a place in the array, or of as many as there are."""
    taken = F.least(end, span)
    return F.aggregate(F.slice("shares", end - taken + 1, taken), F.lit(0.0), lambda total, share: total + share) / taken


def forecast_errors(history: DataFrame) -> DataFrame:
    """Mean absolute error of each span's forecasts, on the last months and on all months before them.

    ``span`` 1 repeats the recent share.  ``withheld_error`` is that of the last ``AHEAD`` months as
    forecast from those before; ``earlier_error`` that of all forecasts of months before these,
    NULL when the history is too short.  No row when it is too short for any forecast.
    """
    size = F.size("shares")
    tried = history.where(size > AHEAD).select("shares", F.explode(F.sequence(F.lit(1), size - AHEAD)).alias("end"))
    tried = tried.select("*", F.explode(F.array(*map(F.lit, SPANS))).alias("span"))
    forecast = tried.select("span", (size - F.col("end")).alias("left"), F.slice("shares", F.col("end") + 1, AHEAD).alias("actual"), _mean_before(F.col("end"), F.col("span")).alias("forecast"))
    off = F.aggregate("actual", F.lit(0.0), lambda total, share: total + F.abs(share - F.col("forecast"))) / AHEAD
    return forecast.groupBy("span").agg(
        F.avg(F.when(F.col("left") == AHEAD, off)).alias("withheld_error"), F.avg(F.when(F.col("left") >= 2 * AHEAD, off)).alias("earlier_error")
    )


def best_span(errors: DataFrame) -> int:
    """The span whose forecasts were best over all months; the shortest on ties, 1 without a history."""
    rows = errors.collect()
    return min(rows, key=lambda row: ((row.earlier_error or 0) + row.withheld_error, row.span)).span if rows else 1


def hot_technologies(history: DataFrame, span: int) -> DataFrame:
    """Predicted share and place of every technology in each of the next ``AHEAD`` months.

    Demand moves little from month to month beside the noise of one month's offers, so the
    forecast is the mean of the last ``span`` months, the same for all months ahead.
    """
    predicted = history.select("technology", "last", F.element_at("shares", -1).alias("recent_share"), _mean_before(F.size("shares"), F.lit(span)).alias("predicted_share"))
    # One row per technology, whatever the number of offers.
    place = F.row_number().over(Window.orderBy(F.col("predicted_share").desc(), "technology"))
    ranked = predicted.withColumn("hot_rank", place)
    months = F.explode(F.sequence(F.col("last") + 1, F.col("last") + AHEAD))
    return ranked.select("*", months.alias("month")).select(
        "technology", index_to_month(F.col("month")).alias("year_month"), "recent_share", "predicted_share", "hot_rank"
    )


TECHNOLOGY_COMPANIONS_SQL = """
WITH listed AS (SELECT id, unnest(map_keys(tech_stack)) AS technology FROM offer_store),
own AS (SELECT technology, count(*) AS offers FROM listed GROUP BY technology),
pairs AS (
  SELECT a.technology, b.technology AS companion, count(*) AS offers
  FROM listed a JOIN listed b ON a.id = b.id AND a.technology <> b.technology GROUP BY ALL
)
SELECT p.technology, p.companion, p.offers, p.offers / t.offers AS share,
       p.offers / t.offers / (c.offers / (SELECT count(DISTINCT id) FROM listed)) AS lift
FROM pairs p JOIN own t ON p.technology = t.technology JOIN own c ON p.companion = c.technology"""

TECHNOLOGY_PAY_PREMIUM_SQL = """
WITH pays AS (
  SELECT id, experience, category, upper(pay.currency) AS currency, tech_stack,
         CASE WHEN floor(pay."from") = pay."from" AND floor(pay."to") = pay."to"
              THEN floor((pay."from" + pay."to") / 2)
              ELSE round((pay."from" + pay."to") / 2, 0) END AS mid
  FROM (SELECT *, salary['b2b'] AS pay FROM offer_store)
  WHERE pay."from" IS NOT NULL AND pay."to" IS NOT NULL AND pay.currency IS NOT NULL
), names AS (SELECT DISTINCT unnest(map_keys(tech_stack)) AS technology FROM pays),
groups AS (
  SELECT technology, experience, category, currency,
         count(*) FILTER (listed) AS n_with, avg(mid) FILTER (listed) AS avg_with, avg(mid) FILTER (NOT listed) AS avg_without
  FROM (SELECT n.technology, p.*, coalesce(list_contains(map_keys(tech_stack), n.technology), false) AS listed FROM pays p CROSS JOIN names n)
  GROUP BY ALL HAVING bool_or(listed) AND NOT bool_and(listed)
)
SELECT technology, currency, sum(n_with)::BIGINT AS offers,
       sum(n_with * avg_with) / sum(n_with) AS avg_with, sum(n_with * avg_without) / sum(n_with) AS avg_peers,
       CASE WHEN sum(n_with * avg_without) <> 0 THEN sum(n_with * avg_with) / sum(n_with * avg_without) END AS pay_ratio
FROM groups GROUP BY technology, currency"""
