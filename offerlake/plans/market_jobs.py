"""Jobs over the stored offers that compare technologies, selections and periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators import comparison, profiles, similar, technologies
from offerlake.operators.filters import filter_condition
from offerlake.session import new_run_dir
from offerlake.sources.batches import write_once
from offerlake.sources.tables import read_table


def _offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offer_store")


def technology_companions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which technologies employers ask for together."""
    return technologies.companions(_offers(spark, tables_dir))


def technology_pay_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What offers that ask for a technology pay, beside comparable offers that do not."""
    return technologies.pay_premium(_offers(spark, tables_dir))


def predict_hot_technologies(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The technologies most wanted in the next three months.

    The errors of the possible forecasts on the last three months and before are written to
    ``forecast_errors`` under ``run_dir``; span 1 there repeats the recent share.
    """
    run_dir = run_dir or new_run_dir(spark, "predict_hot_technologies")
    history = write_once(technologies.demand_history(_offers(spark, tables_dir)), f"{run_dir}/demand_history")
    errors = write_once(technologies.forecast_errors(history), f"{run_dir}/forecast_errors")
    return technologies.hot_technologies(history, technologies.best_span(errors))


def compare_selections(spark: SparkSession, tables_dir: str, a: dict | None = None, b: dict | None = None) -> DataFrame:
    """Six reports over two selections of offers, given as filter arguments; by default remote and other offers."""
    dates = {"date_from": "2022-01-01", "date_to": "2023-06-30"}
    a = dates | {"operating_modes": ["remote"]} if a is None else a
    b = dates | {"operating_modes": ["hybrid", "office"]} if b is None else b
    chosen = [F.lit(True) if (condition := filter_condition(**side)) is None else condition for side in (a, b)]
    return comparison.compare_selections(_offers(spark, tables_dir), *chosen)


def find_market_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All groups of offers by how much their share of the market changed within a year."""
    return comparison.market_shifts(_offers(spark, tables_dir))


def discover_offer_profiles(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The technology profile of every stored offer that lists any technology.

    ``profile_summary`` under ``run_dir`` lists each profile's size and most frequent technologies.
    """
    run_dir = run_dir or new_run_dir(spark, "discover_offer_profiles")
    offers = _offers(spark, tables_dir)
    points = write_once(profiles.technology_points(offers), f"{run_dir}/technology_points")
    found = write_once(profiles.technology_profiles(points), f"{run_dir}/profiles")
    write_once(profiles.profile_summary(found), f"{run_dir}/profile_summary")
    listed = offers.where(F.size("tech_stack") > 0).select("id", F.array_sort(F.map_keys("tech_stack")).alias("technologies"))
    return listed.join(found, "technologies").select("id", "profile")


def similar_offers(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The five offers most like each stored offer by the technologies they ask for."""
    run_dir = run_dir or new_run_dir(spark, "similar_offers")
    return similar.similar_offers(write_once(similar.technology_lists(_offers(spark, tables_dir)), f"{run_dir}/technology_lists"))
