"""One lasting offer table, brought up to date from dumps, saved pages and linked pages."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from offerlake.plans.loaders import load_dumps
from offerlake.plans.page_loaders import load_links, load_pages
from offerlake.session import new_run_dir
from offerlake.sources.tables import read_table


def refresh_offer_table(
    spark: SparkSession,
    tables_dir: str,
    table_dir: str | None = None,
    run_dir: str | None = None,
    site: str = "stackjobs.example",
    prefix: str = "https://stackjobs.example/oferta/",
    sites: Sequence[str] = ("stackjobs.example",),
) -> DataFrame:
    """Load every source in turn into the table at ``table_dir``; returns its newest version.

    The table starts from ``offer_store`` when it has no version yet; each load then builds
    on the one before it.  ``run_dir`` holds the rejects and reports of this refresh; running
    a stopped refresh again with the same two folders completes it.  ``site`` and ``prefix``
    give the source and the links of dump offers; links to sites not in ``sites`` are left out.
    """
    run_dir = run_dir or new_run_dir(spark, "refresh_offer_table")
    table_dir = table_dir or f"{run_dir}/offers"
    files, pages, lines, layouts, stored = (
        read_table(spark, tables_dir, t)
        for t in ("dump_files", "saved_pages", "link_lines", "page_layouts", "offer_store")
    )
    load_dumps(spark, files, stored, f"{run_dir}/dumps", prefix=prefix, site=site, table_dir=table_dir)
    load_pages(spark, pages, layouts, stored, f"{run_dir}/pages", table_dir)
    return load_links(spark, lines, pages, layouts, stored, f"{run_dir}/links", sites, table_dir).read()


def load_sources_together(spark: SparkSession, tables_dir: str, table_dir: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Load the dumps and the saved pages into one table at the same time; returns its newest version.

    Whichever load is overtaken by the other merges again, so the table ends as after one and
    then the other.  Rejects are listed under ``run_dir``, as by the single loads.
    """
    run_dir = run_dir or new_run_dir(spark, "load_sources_together")
    table_dir = table_dir or f"{run_dir}/offers"
    files, pages, layouts, stored = (read_table(spark, tables_dir, t) for t in ("dump_files", "saved_pages", "page_layouts", "offer_store"))
    with ThreadPoolExecutor(2) as pool:
        loads = [
            pool.submit(load_dumps, spark, files, stored, f"{run_dir}/dumps", table_dir=table_dir),
            pool.submit(load_pages, spark, pages, layouts, stored, f"{run_dir}/pages", table_dir),
        ]
        return [load.result() for load in loads][0].read()
