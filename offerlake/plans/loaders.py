"""Loading jobs: dumps into the offer table, merges, table writes and snapshots.

A dump load runs as three written stages under one output folder:

1. ``staged_records``: every record of the ``.json`` dumps, checked and normalized
   (one pass over the bodies, one record per row, no shuffle).
2. ``quarantine``, ``unreadable_files`` and ``load_summary``, from a few narrow columns
   of the staged records.
3. The merge of the accepted records into the offer table, a new version of a
   :class:`BucketedTable` at a place of the caller's choice (``offers`` under the output
   folder when none is given).  Several loads can merge into one table at the same time.

Each stage reads the previous one from storage, which cuts the lineage: a lost
executor recomputes at most one stage.  A stopped load is resumed by running it
again with the same output folder: finished stages are kept, and a table that
already holds the load is left as it is.  Readers only ever see complete versions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators import cities, filters, merge, reports
from offerlake.operators import records as R
from offerlake.schema import NATURAL_KEY, OFFER, PAYLOAD_COLUMNS, SALARY_MAP, TECH_STACK
from offerlake.session import new_run_dir
from offerlake.sources.batches import write_once
from offerlake.sources.bucketed import BucketedTable, buckets_for, crowded
from offerlake.sources.tables import read_table
from offerlake.sources.versioned import VersionedTable


def accepted_batch(staged: DataFrame, strict: bool = False) -> DataFrame:
    """Accepted records as a merge batch (payload + ``arrival`` = (path, pos))."""
    accepted = R.staged_items(staged).where(F.col("reason").isNull())
    if strict:
        faulty = staged.where(F.col("reason").isNotNull()).select("path").distinct()
        accepted = accepted.join(faulty, "path", "left_anti")
    return accepted.select(
        *[F.col(f"offer.{c}").alias(c) for c in PAYLOAD_COLUMNS],
        F.struct("path", "pos").alias("arrival"),
    )


def merge_into(table: BucketedTable, batch: DataFrame, stored: DataFrame | None, load: str) -> None:
    """Merge a batch (payload + ``arrival``) into an offer table, once however often it is called.

    ``load`` names the batch.  Only buckets that hold one of its keys are read and written.  A
    load that another writer overtakes merges again, into the version it missed.  A table
    without any version starts from ``stored``, or from nothing when that is None.
    """
    while True:
        seen = table.latest() or 0
        facts = table.facts(seen)
        if load in facts["loads"]:
            return
        width, touched, top = facts["width"], None, facts["top_id"]
        if not seen:
            base = stored if stored is not None else table.spark.createDataFrame([], OFFER)
            width, top = buckets_for(base.count() + batch.count()), merge.max_id(base)
        elif crowded(facts):
            base, width = table.read(seen), 4 * width
        else:
            touched = [row[0] for row in batch.select(table.bucket(width)).distinct().collect()]
            base = table.read(seen, touched)
        merged = merge.upsert(base, batch, max_stored_id=top or 0, bucket=table.bucket(width), width=width)
        if table.commit(merged, width, seen, touched, load):
            return


def merge_city_names(table: BucketedTable, stored: DataFrame | None, load: str, other_names=None) -> None:
    """Give every city of an offer table one spelling and merge the offers that then share a key.

    The newest offer of a key wins and the lowest id stays, as in any merge.  A table without any
    version starts from ``stored``.  Another write in between starts the work again.
    """
    while load not in table.facts()["loads"]:
        seen = table.latest() or 0
        offers = table.read(seen) if seen else stored
        width = table.facts(seen)["width"] or buckets_for(offers.count())
        renamed = cities.with_one_spelling(offers, other_names)
        nothing = renamed.limit(0).withColumn("arrival", F.struct("id"))
        merged = merge.upsert(renamed, nothing, max_stored_id=merge.max_id(offers) or 0, bucket=table.bucket(width), width=width)
        table.commit(merged, width, seen, None, load)


def offer_table(spark: SparkSession, table_dir: str) -> BucketedTable:
    """The lasting offer table in a folder, in buckets by natural key."""
    return BucketedTable(spark, table_dir, OFFER, NATURAL_KEY)


def merge_load(
    spark: SparkSession,
    batch: DataFrame,
    stored: DataFrame | None,
    out_dir: str,
    table_dir: str | None = None,
) -> BucketedTable:
    """Merge a load's batch into the offer table at ``table_dir``; see :func:`merge_into`.

    ``out_dir`` identifies the load.
    """
    table = offer_table(spark, table_dir or f"{out_dir}/offers")
    merge_into(table, batch, stored, hashlib.sha256(out_dir.rstrip("/").encode()).hexdigest()[:16])
    return table


def load_dumps(
    spark: SparkSession,
    files: DataFrame,
    stored: DataFrame | None,
    out_dir: str,
    strict: bool = False,
    prefix: str = R.HIRELOOP_PREFIX,
    site: str = R.HIRELOOP_SITE,
    table_dir: str | None = None,
) -> BucketedTable:
    """Load dump files into the offer table; everything else is written under ``out_dir``.

    Returns the offer table; its latest version is the new table.  See :func:`merge_into`
    for ``stored`` and :func:`merge_load` for ``table_dir``.
    """
    staged = write_once(R.stage_records(files, prefix, site), f"{out_dir}/staged_records")
    items = R.staged_items(staged)
    write_once(
        items.where(F.col("reason").isNotNull()).select("path", "pos", "reason"),
        f"{out_dir}/quarantine",
    )
    write_once(
        staged.where(~F.col("readable")).select("path", "modified_at"),
        f"{out_dir}/unreadable_files",
    )
    facts = R.file_facts(staged)
    write_once(summary(facts), f"{out_dir}/load_summary")
    if strict:
        discarded = facts.where(F.col("file_reason").isNotNull())
        write_once(
            discarded.select("path", F.col("file_reason").alias("reason")),
            f"{out_dir}/discarded_files",
        )
    return merge_load(spark, accepted_batch(staged, strict), stored, out_dir, table_dir)


def summary(facts: DataFrame) -> DataFrame:
    """Per-file load summary from the facts of the staged files."""
    return facts.select(
        "path",
        "readable",
        F.col("n_records").alias("records"),
        F.col("n_accepted").alias("accepted"),
        (F.col("n_records") - F.col("n_accepted")).alias("rejected"),
        (F.col("n_accepted") > 0).alias("loaded"),
    )


# ---------------------------------------------------------------- dump loading jobs


def load_json_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every ``.json`` dump into the stored offers; returns the new table version."""
    out = new_run_dir(spark, "load_json_dumps")
    files = read_table(spark, tables_dir, "dump_files")
    stored = read_table(spark, tables_dir, "offer_store")
    return load_dumps(spark, files, stored, out).read()


def load_json_dumps_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`load_json_dumps`, but one bad record discards its whole file."""
    out = new_run_dir(spark, "load_json_dumps_strict")
    files = read_table(spark, tables_dir, "dump_files")
    stored = read_table(spark, tables_dir, "offer_store")
    return load_dumps(spark, files, stored, out, strict=True).read()


def rebuild_offers_from_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the offer table from the dumps alone, as its first version."""
    out = new_run_dir(spark, "rebuild_offers_from_dumps")
    files = read_table(spark, tables_dir, "dump_files")
    return load_dumps(spark, files, None, out).read()


def merge_city_spellings(
    spark: SparkSession, tables_dir: str, other_names=(("warsaw", "warszawa"), ("cracow", "kraków"))
) -> DataFrame:
    """The stored offers with one spelling for every city, as a new table version."""
    table = offer_table(spark, f"{new_run_dir(spark, 'merge_city_spellings')}/offers")
    merge_city_names(table, read_table(spark, tables_dir, "offer_store"), "city names", dict(other_names))
    return table.read()


def salary_report_from_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the dumps into the stored offers, then the average-salary report of the result."""
    return reports.avg_salary(load_json_dumps(spark, tables_dir))


# ---------------------------------------------------------------- merge jobs (no writes)


def _batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized dump records that pass the required-field check, as a merge batch."""
    files = read_table(spark, tables_dir, "dump_files")
    return accepted_batch(R.stage_records(files))


def upsert_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = read_table(spark, tables_dir, "offer_store")
    return merge.upsert_batch(stored, _batch(spark, tables_dir))


def upsert_by_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = read_table(spark, tables_dir, "offer_store")
    return merge.upsert_by_link(stored, _batch(spark, tables_dir))


def upsert_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every batch row; the batch is staged once since the plan reads it twice."""
    stored = read_table(spark, tables_dir, "offer_store")
    staged_path = f"{new_run_dir(spark, 'upsert_outcomes')}/batch"
    _batch(spark, tables_dir).write.parquet(staged_path)
    return merge.upsert_outcomes(stored, spark.read.parquet(staged_path))


def assign_offer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_batch(spark, tables_dir).select("id", "title", "company", "location", "category")


def prune_older_duplicates(spark: SparkSession, tables_dir: str, drop_nulls: bool = False):
    return merge.prune_older_duplicates(read_table(spark, tables_dir, "offer_store"), drop_nulls)


# ---------------------------------------------------------------- table writes and snapshots


def write_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored offers as a new version (creating the table first) and read it back."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'write_offers')}/offers", OFFER)
    table.ensure()
    table.write(read_table(spark, tables_dir, "offer_store"))
    return table.read()


def take_snapshot(spark: SparkSession, offers: DataFrame, out_dir: str, **filter_args):
    """Fix the filtered offers as a written working set; later loads do not change it."""
    chosen = filters.filter_offers(offers, **filter_args)
    chosen.write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(OFFER).parquet(out_dir)


def filtered_snapshot(
    spark: SparkSession,
    tables_dir: str,
    date_from="2022-07-01",
    categories=("python", "java", "data"),
    **filter_args,
) -> DataFrame:
    out = f"{new_run_dir(spark, 'filtered_snapshot')}/snapshot"
    offers = read_table(spark, tables_dir, "offer_store")
    return take_snapshot(
        spark, offers, out, date_from=date_from, categories=categories, **filter_args
    )


def run_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame], args=None) -> DataFrame:
    """Run caller SQL over the given tables (as temporary views); errors raise."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args)


OFFERS_PER_CATEGORY_SQL = """
SELECT category, count(*) AS offers, count(DISTINCT company) AS companies
FROM offer_store GROUP BY category ORDER BY offers DESC, category"""


def adhoc_sql(spark: SparkSession, tables_dir: str, sql: str = OFFERS_PER_CATEGORY_SQL):
    return run_sql(spark, sql, {"offer_store": read_table(spark, tables_dir, "offer_store")})


# ---------------------------------------------------------------- JSON columns

_SALARY_TEXT = "map<string, struct<`from`: string, `to`: string, currency: string>>"


def salary_to_json(salary):
    return F.to_json(salary, {"ignoreNullFields": "false"})


def salary_from_json(text):
    """Salary JSON text -> typed map; bounds may be numbers or quoted digit strings."""
    parsed = F.from_json(text, _SALARY_TEXT)
    return F.transform_values(
        parsed,
        lambda _, v: F.struct(
            v["from"].try_cast("decimal(18,2)").alias("from"),
            v["to"].try_cast("decimal(18,2)").alias("to"),
            v["currency"].alias("currency"),
        ),
    ).cast(SALARY_MAP)


def json_columns_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    offers = read_table(spark, tables_dir, "offer_store")
    with_text = offers.select(
        "id",
        salary_to_json(F.col("salary")).alias("salary_json"),
        F.to_json("tech_stack", {"ignoreNullFields": "false"}).alias("tech_stack_json"),
    )
    return with_text.select(
        "id",
        "salary_json",
        "tech_stack_json",
        salary_from_json(F.col("salary_json")).alias("salary_back"),
        F.from_json("tech_stack_json", TECH_STACK).alias("tech_stack_back"),
    )


PRUNE_OLDER_DUPLICATES_SQL = """
SELECT o.* FROM offer_store o
JOIN (
  SELECT title, company, category, location, source, link, operating_mode, max(date_add) AS newest
  FROM offer_store GROUP BY ALL
) g
  ON o.title IS NOT DISTINCT FROM g.title AND o.company IS NOT DISTINCT FROM g.company
 AND o.category IS NOT DISTINCT FROM g.category AND o.location IS NOT DISTINCT FROM g.location
 AND o.source IS NOT DISTINCT FROM g.source AND o.link IS NOT DISTINCT FROM g.link
 AND o.operating_mode IS NOT DISTINCT FROM g.operating_mode
WHERE g.newest IS NULL OR o.date_add = g.newest"""

FILTERED_SNAPSHOT_SQL = """
SELECT * FROM offer_store
WHERE CAST(date_add AS DATE) >= DATE '2022-07-01' AND category IN ('python', 'java', 'data')"""

WRITE_OFFERS_SQL = "SELECT * FROM offer_store"
