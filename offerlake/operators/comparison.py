"""Two selections of offers side by side, and the groups whose share of the market moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.salary import COUNTED_TYPES, counted, midpoint, rounded_mean
from offerlake.functions.timestamps import year_month
from offerlake.operators.forecast import month_index

_COUNTS = {"offers_by_location": "location", "offers_by_experience": "experience", "offers_by_operating_mode": "operating_mode"}
_SHIFT_FACETS = ("category", "location", "experience", "operating_mode")


def _entry(report: str, one: Column, two: Column | None = None, pay: Column | None = None, kind: Column | None = None) -> Column:
    """A row's part in one group of a report."""
    text = lambda value: (F.lit(None) if value is None else value).cast("string")
    return F.struct(
        F.lit(report).alias("report"),
        text(one).alias("key_1"),
        text(two).alias("key_2"),
        (F.lit(None) if pay is None else pay).cast("decimal(20,0)").alias("pay"),
        text(kind).alias("kind"),
    )


def compare_selections(offers: DataFrame, in_a: Column, in_b: Column) -> DataFrame:
    """The six offer reports over two selections: one row per report, group and measure.

    ``in_a`` and ``in_b`` tell whether an offer belongs to a selection; it may belong to both.
    Each offer is read once and adds to all groups it is part of, for both selections at a time.
    A selection without a group has NULL for all of its measures.
    """
    in_a, in_b = (F.coalesce(chosen, F.lit(False)) for chosen in (in_a, in_b))
    plain = [_entry(report, F.col(column)) for report, column in _COUNTS.items()]
    plain.append(_entry("offers_by_month", year_month(F.col("date_add"))))
    levels = F.transform(F.map_entries("tech_stack"), lambda t: _entry("technology_levels", t["key"], t["value"]))
    paid = F.filter(F.map_entries("salary"), lambda s: s["key"].isin(*COUNTED_TYPES) & counted(s["value"]))
    pays = F.transform(
        paid, lambda s: _entry("avg_salary", F.col("experience"), F.upper(s["value"]["currency"]), midpoint(s["value"]["from"], s["value"]["to"]), s["key"])
    )
    entries = F.concat(F.array(*plain), *[F.coalesce(e, F.array().cast(f"array<{_ENTRY}>")) for e in (levels, pays)])
    parts = offers.where(in_a | in_b).select(in_a.alias("a"), in_b.alias("b"), F.inline(entries))
    pay = lambda side, kind: rounded_mean(F.when(F.col(side) & (F.col("kind") == kind), F.col("pay")))
    groups = parts.groupBy("report", "key_1", "key_2").agg(
        *[F.count_if(side).alias(f"offers_{side}") for side in ("a", "b")],
        *[pay(side, kind).alias(f"{kind}_{side}") for kind in COUNTED_TYPES for side in ("a", "b")],
    )
    # Only a few levels per technology are left to add up.
    technology = Window.partitionBy("report", "key_1")

    def measure(name: str, value) -> Column:
        return F.struct(
            F.lit(name).alias("measure"), *[F.when(F.col(f"offers_{side}") > 0, value(side)).cast("double").alias(f"value_{side}") for side in ("a", "b")]
        )

    total = measure("total_offers", lambda side: F.col(f"offers_{side}"))
    in_all = measure("total_for_tech", lambda side: F.col(f"technology_{side}"))
    salaries = [measure(f"avg_{kind}_salary", lambda side, kind=kind: F.col(f"{kind}_{side}")) for kind in COUNTED_TYPES]
    measures = F.when(F.col("report") == "avg_salary", F.array(*salaries)).when(F.col("report") == "technology_levels", F.array(total, in_all)).otherwise(F.array(total))
    totals = groups.select("*", *[F.sum(f"offers_{side}").over(technology).alias(f"technology_{side}") for side in ("a", "b")])
    return totals.select("report", "key_1", "key_2", F.inline(measures))


_ENTRY = "struct<report: string, key_1: string, key_2: string, pay: decimal(20,0), kind: string>"


def market_shifts(offers: DataFrame) -> DataFrame:
    """Groups of offers by how much their share of the market changed within a year, most first.

    Compares the 12 calendar months up to the latest with the 12 before, for every choice of
    category, location, experience and operating mode and every combination of their values.
    ``score`` is the change in units of its standard error.
    """
    month = month_index(F.col("date_add"))
    back = offers.select(F.max(month)).scalar() - month
    recent = offers.where(back < 24).select(*_SHIFT_FACETS, (back < 12).alias("after"))
    # Every offer counts in each choice of facets; tasks combine the counts before the shuffle.
    cubed = recent.cube(*_SHIFT_FACETS).agg(
        F.grouping_id().alias("left_out"), F.count_if(~F.col("after")).alias("offers_before"), F.count_if("after").alias("offers_after")
    )
    everything = (1 << len(_SHIFT_FACETS)) - 1
    n1, n2 = (recent.select(F.count_if(side)).scalar() for side in (~F.col("after"), F.col("after")))
    share = lambda part, whole: F.when(whole > 0, part / whole)
    chosen = [F.when(F.col("left_out").bitwiseAND(1 << (len(_SHIFT_FACETS) - 1 - i)) == 0, F.lit(name)) for i, name in enumerate(_SHIFT_FACETS)]
    shares = cubed.where(F.col("left_out") != everything).select(
        F.concat_ws(", ", *chosen).alias("facets"),
        *_SHIFT_FACETS,
        "offers_before",
        "offers_after",
        share(F.col("offers_before"), n1).alias("share_before"),
        share(F.col("offers_after"), n2).alias("share_after"),
        ((F.col("offers_before") + F.col("offers_after")) / (n1 + n2)).alias("p"),
        F.when((n1 > 0) & (n2 > 0), 1 / n1 + 1 / n2).alias("spread"),
    )
    error = F.sqrt(F.col("p") * (1 - F.col("p")) * F.col("spread"))
    score = F.when(error > 0, (F.col("share_after") - F.col("share_before")) / error)
    return shares.withColumn("score", score).drop("p", "spread").orderBy(F.abs("score").desc_nulls_last(), "facets", *_SHIFT_FACETS)


FIND_MARKET_SHIFTS_SQL = """
WITH months AS (SELECT *, year(date_add) * 12 + month(date_add) AS m FROM offer_store WHERE date_add IS NOT NULL),
recent AS (SELECT *, m > (SELECT max(m) FROM months) - 12 AS after FROM months WHERE m > (SELECT max(m) FROM months) - 24),
sizes AS (SELECT count(*) FILTER (NOT after) AS n1, count(*) FILTER (after) AS n2 FROM recent),
cubed AS (
  SELECT category, location, experience, operating_mode,
         grouping(category) AS a, grouping(location) AS b, grouping(experience) AS c, grouping(operating_mode) AS d,
         count(*) FILTER (NOT after) AS before_n, count(*) FILTER (after) AS after_n
  FROM recent GROUP BY CUBE (category, location, experience, operating_mode)
)
SELECT concat_ws(', ', CASE WHEN a = 0 THEN 'category' END, CASE WHEN b = 0 THEN 'location' END,
                       CASE WHEN c = 0 THEN 'experience' END, CASE WHEN d = 0 THEN 'operating_mode' END) AS facets,
       category, location, experience, operating_mode, before_n AS offers_before, after_n AS offers_after,
       before_n / n1 AS share_before, after_n / n2 AS share_after,
       CASE WHEN before_n + after_n < n1 + n2 THEN
         (after_n / n2 - before_n / n1) / sqrt((before_n + after_n) / (n1 + n2) * (1 - (before_n + after_n) / (n1 + n2)) * (1 / n1 + 1 / n2)) END AS score
FROM cubed, sizes WHERE a + b + c + d < 4"""
