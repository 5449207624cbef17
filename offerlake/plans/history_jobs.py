"""The history of all offers in the dumps, as a table, and what it tells about pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlake.operators import history
from offerlake.operators.records import stage_records
from offerlake.plans.loaders import accepted_batch
from offerlake.session import new_run_dir
from offerlake.sources.tables import read_table
from offerlake.sources.versioned import VersionedTable


def write_history(spark: SparkSession, files: DataFrame, table_dir: str) -> VersionedTable:
    """Write the history of the accepted records of ``.json`` dumps as a new version of a table."""
    table = VersionedTable(spark, table_dir)
    table.write(history.offer_history(accepted_batch(stage_records(files))))
    return table


def build_offer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published version of every offer in the dumps, with the span in which it was current."""
    files = read_table(spark, tables_dir, "dump_files")
    return write_history(spark, files, f"{new_run_dir(spark, 'build_offer_history')}/offer_history").read()


def track_salary_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the pay shown for an offer changed each time it was published again."""
    return history.salary_changes(build_offer_history(spark, tables_dir))
