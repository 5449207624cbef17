"""Loading offers from saved job pages, and archiving pages under their title slug.

Saved pages: each page is read with its site's layout (the folder after
``pages/``), rejected pages are quarantined with their reason, and accepted
offers merge newest-wins into the stored table, arriving in path order.

Linked pages: the URLs harvested from the link notes that validate and route
to a known site, first occurrence only, are matched to fetched pages by exact
URL and read with the routed site's layout; URLs with no fetched page are
listed.  Offers arrive in link-list order.

Archive: the first page (in path order) of each title slug is appended to an
append-only archive; slugs already archived are skipped, so a rerun adds
nothing.  ``min_by`` keeps the choice a partial aggregate, so even a slug
shared by a third of all pages (``no_title``) is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.urls import KNOWN_SITES
from offerlake.operators import links
from offerlake.operators import pages as P
from offerlake.operators.records import missing_required
from offerlake.plans.loaders import merge_load
from offerlake.schema import PAYLOAD_COLUMNS
from offerlake.session import new_run_dir
from offerlake.sources.batches import write_once
from offerlake.sources.bucketed import BucketedTable
from offerlake.sources.tables import read_table

REQUIRED_NULL = "required_null"


def with_reject_reason(offers: DataFrame) -> DataFrame:
    """Add the final reject reason: the extraction's, else ``required_null``."""
    payload = F.struct(*[F.col(c) for c in PAYLOAD_COLUMNS])
    return offers.withColumn(
        "reason",
        F.coalesce(
            F.col("reason"), F.when(F.size(missing_required(payload)) > 0, F.lit(REQUIRED_NULL))
        ),
    )


def load_extracted(
    spark: SparkSession,
    checked: DataFrame,
    stored: DataFrame | None,
    out_dir: str,
    arrival,
    table_dir: str | None = None,
) -> BucketedTable:
    """Quarantine rejected pages and merge accepted ones into the offer table as a new version."""
    staged = write_once(checked, f"{out_dir}/extracted")
    write_once(
        staged.where(F.col("reason").isNotNull()).select("path", "reason"), f"{out_dir}/quarantine"
    )
    batch = staged.where(F.col("reason").isNull()).select(*PAYLOAD_COLUMNS, arrival.alias("arrival"))
    return merge_load(spark, batch, stored, out_dir, table_dir)


def load_pages(
    spark: SparkSession,
    pages: DataFrame,
    layouts: DataFrame,
    stored: DataFrame | None,
    out_dir: str,
    table_dir: str | None = None,
) -> BucketedTable:
    """Extract, validate and merge every saved page, in path order."""
    pages = pages.select("path", "url", "html")
    checked = with_reject_reason(P.offers_from_raw(P.read_pages(pages, layouts)))
    return load_extracted(spark, checked, stored, out_dir, F.struct("path"), table_dir)


def load_saved_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract, validate and merge every saved page; returns the new offer table."""
    pages, layouts, stored = (
        read_table(spark, tables_dir, t) for t in ("saved_pages", "page_layouts", "offer_store")
    )
    return load_pages(spark, pages, layouts, stored, new_run_dir(spark, "load_saved_pages")).read()


# ---------------------------------------------------------------- archive


def first_page_per_slug(pages: DataFrame, layouts: DataFrame) -> DataFrame:
    """``(slug, path, url, html)`` of the first page in path order for each slug."""
    slugs = P.page_slugs(P.read_pages(pages.select("path", "url", "html"), layouts))
    # Reduce to one small row per slug first; only the chosen pages' HTML moves.
    first = slugs.groupBy("slug").agg(F.min("path").alias("path"))
    return pages.join(first, "path").select("slug", "path", "url", "html")


ARCHIVE_SCHEMA = "slug string, path string, url string, html string"


def append_to_archive(spark: SparkSession, candidates: DataFrame, archive_dir: str) -> DataFrame:
    """Append pages whose slug is not archived yet; returns the whole archive."""
    fresh = candidates
    if _exists(spark, archive_dir):
        archived = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_dir).select("slug")
        fresh = candidates.join(archived, "slug", "left_anti")
    fresh.select("slug", "path", "url", "html").write.mode("append").parquet(archive_dir)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_dir)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def archive_pages(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive saved pages under their title slug, the first page of each slug winning."""
    archive_dir = archive_dir or f"{new_run_dir(spark, 'archive_pages')}/archive"
    pages = read_table(spark, tables_dir, "saved_pages").select("path", "url", "html")
    layouts = read_table(spark, tables_dir, "page_layouts")
    return append_to_archive(spark, first_page_per_slug(pages, layouts), archive_dir)


# ---------------------------------------------------------------- linked pages


def routed_links(lines: DataFrame, sites: Sequence[str] = KNOWN_SITES) -> DataFrame:
    """First occurrence of each routed URL: ``(url, site, file, line_no)``."""
    routed = links.route_urls(links.harvest_urls(lines), sites).where(F.col("site").isNotNull())
    first = routed.groupBy("url").agg(
        F.min_by(F.struct("file", "line_no", "site"), F.struct("file", "line_no")).alias("f")
    )
    return first.select("url", "f.site", "f.file", "f.line_no")


def linked_pages(lines: DataFrame, pages: DataFrame, sites: Sequence[str] = KNOWN_SITES):
    """Routed URLs joined to their fetched page by exact URL; also the URLs with none."""
    routed = routed_links(lines, sites)
    # The first page of each URL is chosen by its path; only the chosen pages' HTML moves.
    fetched = pages.where(F.col("url").isNotNull()).groupBy("url").agg(F.min("path").alias("path"))
    matched = routed.join(fetched, "url").join(pages.select("path", "html"), "path").select(*routed.columns, "path", "html")
    missing = routed.join(fetched, "url", "left_anti")
    return matched, missing


def load_links(
    spark: SparkSession,
    lines: DataFrame,
    pages: DataFrame,
    layouts: DataFrame,
    stored: DataFrame | None,
    out_dir: str,
    sites: Sequence[str] = KNOWN_SITES,
    table_dir: str | None = None,
) -> BucketedTable:
    """Merge offers from the fetched pages of links to ``sites``, in link order.

    Routed URLs without a fetched page are listed in ``missing_pages``.
    """
    matched, missing = linked_pages(lines, pages.select("path", "url", "html"), sites)
    write_once(missing.select("file", "line_no", "url", "site"), f"{out_dir}/missing_pages")
    matched = write_once(matched, f"{out_dir}/matched")

    # One DOM pass, written once, feeds both the archive and the offers.
    raw = write_once(
        P.read_pages(
            matched.select("path", "url", "html", "site", "file", "line_no"),
            layouts,
            site=F.col("site"),
            carry=("file", "line_no"),
        ),
        f"{out_dir}/raw_pages",
    )
    first = P.page_slugs(raw).groupBy("slug").agg(F.min("path").alias("path"))
    candidates = matched.join(first, "path").select("slug", "path", "url", "html")
    append_to_archive(spark, candidates, f"{out_dir}/archive")
    offers = P.offers_from_raw(
        raw, link=F.col("url"), source=F.lit("url"), carry=("file", "line_no")
    )
    arrival = F.struct("file", "line_no")
    return load_extracted(spark, with_reject_reason(offers), stored, out_dir, arrival, table_dir)


def load_linked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge offers from the fetched pages of routed link-list URLs; returns the new table."""
    lines, pages, layouts, stored = (
        read_table(spark, tables_dir, t)
        for t in ("link_lines", "saved_pages", "page_layouts", "offer_store")
    )
    out = new_run_dir(spark, "load_linked_pages")
    return load_links(spark, lines, pages, layouts, stored, out).read()
