"""The offer dashboard: filter once, then serve facet lists and reports from that snapshot.

The facet lists and the six reports read one written snapshot of the filtered
rows, so they all see the same offers even if a load lands meanwhile.  ``feed`` stacks everything
into one long table ``(report, key1, key2, metric, value)`` for a UI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators import reports
from offerlake.plans.loaders import take_snapshot
from offerlake.session import new_run_dir
from offerlake.sources.tables import read_table


class OfferDashboard:
    def __init__(self, spark: SparkSession, offers: DataFrame, snapshot_dir: str, **filter_args):
        self.spark = spark
        self.snapshot = take_snapshot(spark, offers, snapshot_dir, **filter_args)

    def facet_lists(self) -> dict[str, DataFrame]:
        return {f: reports.distinct_values(self.snapshot, f) for f in reports.FACETS}

    def reports(self) -> dict[str, DataFrame]:
        s = self.snapshot
        return {
            "offers_by_location": reports.count_by(s, "location"),
            "offers_by_experience": reports.count_by(s, "experience"),
            "offers_by_operating_mode": reports.count_by(s, "operating_mode"),
            "offers_by_month": reports.offers_by_month(s),
            "avg_salary": reports.avg_salary(s),
            "technology_levels": reports.technology_levels(s),
        }

    def feed(self) -> DataFrame:
        def rows(name, df, key1, key2, metrics):
            return [
                df.select(
                    F.lit(name).alias("report"),
                    F.col(key1).cast("string").alias("key1") if key1 else F.lit(None).cast("string").alias("key1"),
                    F.col(key2).cast("string").alias("key2") if key2 else F.lit(None).cast("string").alias("key2"),
                    F.lit(m).alias("metric"),
                    F.col(m).cast("double").alias("value"),
                )
                for m in metrics
            ]

        parts = []
        for facet, df in self.facet_lists().items():
            parts.append(
                df.select(
                    F.lit(f"facet:{facet}").alias("report"),
                    F.col(facet).alias("key1"),
                    F.lit(None).cast("string").alias("key2"),
                    F.lit("value").alias("metric"),
                    F.lit(None).cast("double").alias("value"),
                )
            )
        r = self.reports()
        parts += rows("offers_by_location", r["offers_by_location"], "location", None, ["total_offers"])
        parts += rows("offers_by_experience", r["offers_by_experience"], "experience", None, ["total_offers"])
        parts += rows("offers_by_operating_mode", r["offers_by_operating_mode"], "operating_mode", None,
                      ["total_offers"])
        parts += rows("offers_by_month", r["offers_by_month"], "year_month", None, ["total_offers"])
        parts += rows("avg_salary", r["avg_salary"], "experience", "currency",
                      ["avg_b2b_salary", "avg_permanent_salary"])
        parts += rows("technology_levels", r["technology_levels"], "technology", "skill_level",
                      ["total_offers", "total_for_tech"])
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def offer_dashboard(
    spark: SparkSession,
    tables_dir: str,
    date_from="2022-01-01",
    date_to="2023-06-30",
    operating_modes=("remote", "hybrid"),
    **lists,
) -> DataFrame:
    offers = read_table(spark, tables_dir, "offer_store")
    snap = f"{new_run_dir(spark, 'offer_dashboard')}/snapshot"
    board = OfferDashboard(
        spark, offers, snap, date_from=date_from, date_to=date_to,
        operating_modes=operating_modes, **lists,
    )
    return board.feed()
