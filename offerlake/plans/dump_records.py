"""Jobs over the raw dump files: scanning, validation, normalization, file summaries.

All per-record work happens inside the scan's tasks (files are taken apart into
records first).  Only the summaries by file, month or offer key shuffle, and they aggregate partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators import records as R
from offerlake.schema import NATURAL_KEY
from offerlake.sources import dumps
from offerlake.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_files")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.scan_records(_files(spark, tables_dir))


def scan_json_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every readable ``.json`` dump as ``(path, pos, record)``."""
    return dumps.scan_json_dumps(_files(spark, tables_dir))


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record checked and (when accepted) normalized, in one pass."""
    return R.staged_items(R.stage_records(_files(spark, tables_dir)))


def reject_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, pos, reason)`` for every record; reason is NULL when accepted."""
    reason = F.when(F.col("reason") != R.REQUIRED_NULL, F.col("reason"))
    return _items(spark, tables_dir).select("path", "pos", reason.alias("reason"))


def normalize_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, pos, date_add)``: published_at as a UTC timestamp without zone."""
    return _records(spark, tables_dir).select(
        "path", "pos", R.published_at(R.typed_record(F.col("rec"))).alias("date_add")
    )


def normalize_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records as typed offer rows ``(path, pos, <offer columns>)``."""
    items = _items(spark, tables_dir).where(F.col("offer").isNotNull())
    return items.select("path", "pos", "offer.*")


def build_salary_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_offers(spark, tables_dir).select("path", "pos", "salary")


def join_employment_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_offers(spark, tables_dir).select("path", "pos", "employment")


def build_tech_stack(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_offers(spark, tables_dir).select("path", "pos", "tech_stack")


def build_offer_link(
    spark: SparkSession,
    tables_dir: str,
    prefix: str = R.HIRELOOP_PREFIX,
    site: str = R.HIRELOOP_SITE,
) -> DataFrame:
    files = _files(spark, tables_dir)
    items = R.staged_items(R.stage_records(files, prefix, site)).where(F.col("offer").isNotNull())
    return items.select("path", "pos", "offer.link", "offer.source")


def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.check_required(normalize_offers(spark, tables_dir))


# ---------------------------------------------------------------- file-level summaries


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ``.json`` dump: readable, records, accepted, rejected, loaded."""
    from offerlake.plans.loaders import summary

    return summary(R.file_facts(R.stage_records(_files(spark, tables_dir))))


def rejections(files: DataFrame) -> DataFrame:
    """Every rejection of the ``.json`` files: ``(path, modified_at, pos, reason)``.

    An unreadable file is one rejection with reason ``unreadable_file`` and NULL
    pos.
    """
    staged = R.stage_records(files)
    return staged.where(F.col("reason").isNotNull()).select("path", "modified_at", "pos", "reason")


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejections per month of the file's write time and per reason."""
    rej = rejections(_files(spark, tables_dir))
    return rej.groupBy(
        F.date_format("modified_at", "yyyy-MM").alias("month"), F.col("reason")
    ).agg(
        F.count(F.lit(1)).alias("rejections"),
        F.count_distinct("path").alias("files"),
    )


def offer_version_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per natural key in the dumps: appearances, files, versions, first and last publication."""
    items = R.staged_items(R.stage_records(_files(spark, tables_dir)))
    accepted = items.where(F.col("reason").isNull()).select(
        "path", *[F.col(f"offer.{c}").alias(c) for c in NATURAL_KEY + ["date_add"]]
    )
    return accepted.groupBy(*NATURAL_KEY).agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count_distinct("path").alias("files"),
        F.count_distinct("date_add").alias("versions"),
        F.min("date_add").alias("first_published"),
        F.max("date_add").alias("last_published"),
    )


def offer_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per natural key: first and last dump that carried it, and the days in between.

    A dump's write time says when the posting was visible, so ``days_listed``
    follows how long offers stay open.  Keys with a NULL location do not occur
    in dumps (an absent city is '').
    """
    items = R.staged_items(R.stage_records(_files(spark, tables_dir)))
    accepted = items.where(F.col("reason").isNull()).select(
        "modified_at", *[F.col(f"offer.{c}").alias(c) for c in NATURAL_KEY]
    )
    spans = accepted.groupBy(*NATURAL_KEY).agg(
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
        F.count_distinct(F.to_date("modified_at")).alias("days_seen"),
    )
    return spans.withColumn(
        "days_listed", F.datediff(F.to_date("last_seen"), F.to_date("first_seen")).cast("bigint")
    )


# DuckDB statement of the record reject rules: JSON functions tell an absent key
# (SQL NULL from json_extract) from an explicit null (json_type 'NULL').
REJECT_BAD_RECORDS_SQL = """
WITH files AS (
  SELECT path, body FROM dump_files
  WHERE ends_with(path, '.json') AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
), recs AS (
  SELECT path, p.pos::INTEGER AS pos, json_extract(body, '$[' || p.pos || ']') AS rec
  FROM files, LATERAL (SELECT unnest(range(json_array_length(body)::BIGINT)) AS pos) p
)
SELECT path, pos,
  CASE
    WHEN json_extract(rec, '$.title') IS NULL OR json_extract(rec, '$.company_name') IS NULL THEN 'missing_key'
    WHEN json_type(rec, '$.city') = 'NULL' OR json_type(rec, '$.marker_icon') = 'NULL'
      OR json_type(rec, '$.published_at') = 'NULL' OR json_type(rec, '$.experience_level') = 'NULL'
      OR json_type(rec, '$.workplace_type') = 'NULL' OR json_type(rec, '$.id') = 'NULL' THEN 'null_field'
    WHEN json_type(rec, '$.employment_types') = 'ARRAY' AND len(list_filter(
      json_extract(rec, '$.employment_types[*]'), lambda e: json_type(e, '$.type') = 'NULL')) > 0 THEN 'null_contract_type'
    WHEN json_type(rec, '$.skills') = 'ARRAY' AND len(list_filter(
      json_extract(rec, '$.skills[*]'), lambda s: json_extract(s, '$.name') IS NULL OR json_extract(s, '$.level') IS NULL
                                          OR json_type(s, '$.name') = 'NULL')) > 0 THEN 'bad_skill'
  END AS reason
FROM recs"""

LOAD_SUMMARY_SQL = f"""
WITH judged AS ({REJECT_BAD_RECORDS_SQL.strip()}),
accepted AS (
  SELECT j.path, count(*) AS n
  FROM judged j JOIN (
    SELECT path, p.pos::INTEGER AS pos, json_extract(body, '$[' || p.pos || ']') AS rec
    FROM dump_files, LATERAL (SELECT unnest(range(json_array_length(body)::BIGINT)) AS pos) p
    WHERE ends_with(path, '.json') AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
  ) r USING (path, pos)
  WHERE j.reason IS NULL AND json_type(r.rec, '$.title') <> 'NULL' AND json_type(r.rec, '$.company_name') <> 'NULL'
  GROUP BY j.path
), files AS (
  SELECT path,
         coalesce(json_valid(body) AND json_type(body::JSON) = 'ARRAY', false) AS readable,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'ARRAY'
              THEN json_array_length(body)::BIGINT ELSE 0 END AS records
  FROM dump_files WHERE ends_with(path, '.json')
)
SELECT f.path, f.readable, f.records, coalesce(a.n, 0)::BIGINT AS accepted,
       (f.records - coalesce(a.n, 0))::BIGINT AS rejected, coalesce(a.n, 0) > 0 AS loaded
FROM files f LEFT JOIN accepted a USING (path)"""

# DuckDB statement of published_at parsing: the same shape check, then a
# zone-aware cast whose instant is shown as UTC wall-clock time.
NORMALIZE_TIMESTAMP_SQL = r"""
WITH files AS (
  SELECT path, body FROM dump_files
  WHERE ends_with(path, '.json') AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
), recs AS (
  SELECT path, p.pos::INTEGER AS pos, json_extract(body, '$[' || p.pos || ']') AS rec
  FROM files, LATERAL (SELECT unnest(range(json_array_length(body)::BIGINT)) AS pos) p
), texts AS (
  SELECT path, pos, CASE WHEN json_type(rec, '$.published_at') = 'VARCHAR'
                         THEN json_extract_string(rec, '$.published_at') END AS t
  FROM recs
)
SELECT path, pos,
  CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
       THEN timezone('UTC', try_cast(t AS TIMESTAMPTZ)) END AS date_add
FROM texts"""

CHECK_REQUIRED_FIELDS_SQL = f"""
WITH judged AS ({REJECT_BAD_RECORDS_SQL.strip()}),
recs AS (
  SELECT path, p.pos::INTEGER AS pos, json_extract(body, '$[' || p.pos || ']') AS rec
  FROM dump_files, LATERAL (SELECT unnest(range(json_array_length(body)::BIGINT)) AS pos) p
  WHERE ends_with(path, '.json') AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
), missing AS (
  SELECT r.path, r.pos,
         list_filter([CASE WHEN json_type(r.rec, '$.title') = 'NULL' THEN 'title' END,
                      CASE WHEN json_type(r.rec, '$.company_name') = 'NULL' THEN 'company' END],
                     lambda x: x IS NOT NULL) AS missing
  FROM recs r JOIN judged j USING (path, pos) WHERE j.reason IS NULL
)
SELECT path, pos, len(missing) = 0 AS valid, missing FROM missing"""
