"""Dump records -> validated, typed offer rows.

Every rule is a column expression over one VARIANT record, so it runs on an
exploded record column and is compiled with the rest of the stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.maps import last_wins_map
from offerlake.functions.timestamps import parse_instant_utc
from offerlake.schema import REQUIRED_COLUMNS

# Defaults of the board the dumps come from: its offer URL prefix and site name.
HIRELOOP_PREFIX = "https://hireloop.example/job-offer/"
HIRELOOP_SITE = "hireloop.example"

# Keys whose explicit JSON null makes a record unusable.
NON_NULL_KEYS = ("city", "marker_icon", "published_at", "experience_level", "workplace_type", "id")

# Reject reasons, in the order they are checked.
MISSING_KEY = "missing_key"
NULL_FIELD = "null_field"
NULL_CONTRACT_TYPE = "null_contract_type"
BAD_SKILL = "bad_skill"
REQUIRED_NULL = "required_null"
UNREADABLE_FILE = "unreadable_file"


def _field(rec: Column, key: str) -> Column:
    return F.variant_get(rec, f"$.{key}", "variant")


def _absent(rec: Column, key: str) -> Column:
    return _field(rec, key).isNull()


def _json_null(rec: Column, key: str) -> Column:
    return F.coalesce(F.is_variant_null(_field(rec, key)), F.lit(False))


def _text(rec: Column, key: str) -> Column:
    return F.try_variant_get(rec, f"$.{key}", "string")


def _array(rec: Column, key: str) -> Column:
    return F.try_variant_get(rec, f"$.{key}", "array<variant>")


def reject_reason(rec: Column) -> Column:
    """First reason that applies to a record, or NULL when it is accepted."""
    types = _array(rec, "employment_types")
    skills = _array(rec, "skills")
    null_field = F.lit(False)
    for key in NON_NULL_KEYS:
        null_field = null_field | _json_null(rec, key)
    null_type = F.coalesce(F.exists(types, lambda e: _json_null(e, "type")), F.lit(False))
    bad_skill = F.coalesce(
        F.exists(
            skills,
            lambda s: _absent(s, "name") | _absent(s, "level") | _json_null(s, "name"),
        ),
        F.lit(False),
    )
    return (
        F.when(_absent(rec, "title") | _absent(rec, "company_name"), F.lit(MISSING_KEY))
        .when(null_field, F.lit(NULL_FIELD))
        .when(null_type, F.lit(NULL_CONTRACT_TYPE))
        .when(bad_skill, F.lit(BAD_SKILL))
    )


# The fields a record is read for, cast from the VARIANT in one step.  A field
# that is absent or does not cast (a level given as "high") becomes NULL alone.
RECORD_TYPE = (
    "struct<title: string, company_name: string, city: string, marker_icon: string, "
    "published_at: string, experience_level: string, workplace_type: string, id: string, "
    "employment_types: array<struct<type: string, "
    "salary: struct<`from`: variant, `to`: variant, currency: string>>>, "
    "skills: array<struct<name: string, level: variant>>>"
)

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _digits(v: Column) -> Column:
    """True for a JSON string made only of ASCII digits."""
    return (F.schema_of_variant(v) == "STRING") & F.try_variant_get(v, "$", "string").rlike(
        "^[0-9]+$"
    )


def salary_bound(v: Column) -> Column:
    """A JSON number or an all-digit string as decimal(18,2); any other value gives NULL."""
    kind = F.schema_of_variant(v)
    numeric = kind.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(numeric | _digits(v), F.try_variant_get(v, "$", "decimal(18,2)"))


def skill_level(v: Column) -> Column:
    """A JSON integer or an all-digit string as int; any other value gives NULL."""
    return F.when(
        F.schema_of_variant(v).isin(*_INTEGER_TYPES) | _digits(v),
        F.try_variant_get(v, "$", "int"),
    )


def typed_record(rec: Column) -> Column:
    """The record's fields as one typed struct (see ``RECORD_TYPE``)."""
    return F.try_variant_get(rec, "$", RECORD_TYPE)


def _lower_or_empty(t: Column, key: str) -> Column:
    return F.lower(F.coalesce(t[key], F.lit("")))


def salary_map(t: Column) -> Column:
    """Contract type (case kept, absent type as '') -> {from, to, currency}; repeats keep the last."""
    types = F.coalesce(t["employment_types"], F.array())
    entries = F.transform(
        types,
        lambda e: F.struct(
            F.coalesce(e["type"], F.lit("")).alias("key"),
            F.struct(
                salary_bound(e["salary"]["from"]).alias("from"),
                salary_bound(e["salary"]["to"]).alias("to"),
                e["salary"]["currency"].alias("currency"),
            ).alias("value"),
        ),
    )
    return last_wins_map(entries)


def employment_text(t: Column) -> Column:
    """Contract types in array order, repeats kept, joined with ', ' and lower-cased."""
    types = F.coalesce(t["employment_types"], F.array())
    return F.lower(F.array_join(F.transform(types, lambda e: F.coalesce(e["type"], F.lit(""))), ", "))


def tech_stack_map(t: Column) -> Column:
    """Skill name (exact) -> integer level; digit strings count, other values give NULL."""
    skills = F.coalesce(t["skills"], F.array())
    entries = F.transform(
        skills, lambda s: F.struct(s["name"].alias("key"), skill_level(s["level"]).alias("value"))
    )
    return last_wins_map(entries)


def offer_link(t: Column, prefix: str = HIRELOOP_PREFIX) -> Column:
    return F.concat(F.lit(prefix), F.coalesce(t["id"], F.lit("")))


def published_at(t: Column) -> Column:
    return parse_instant_utc(t["published_at"])


def offer_columns(
    t: Column, prefix: str = HIRELOOP_PREFIX, site: str = HIRELOOP_SITE
) -> list[Column]:
    """The offer payload of one typed record, in offer-table column order (no id)."""
    return [
        t["title"].alias("title"),
        t["company_name"].alias("company"),
        _lower_or_empty(t, "city").alias("location"),
        _lower_or_empty(t, "marker_icon").alias("category"),
        F.lit(None).cast("string").alias("position"),
        published_at(t).alias("date_add"),
        salary_map(t).alias("salary"),
        _lower_or_empty(t, "experience_level").alias("experience"),
        employment_text(t).alias("employment"),
        _lower_or_empty(t, "workplace_type").alias("operating_mode"),
        tech_stack_map(t).alias("tech_stack"),
        offer_link(t, prefix).alias("link"),
        F.lit(site).alias("source"),
    ]


def missing_required(row: Column | None = None) -> Column:
    """Names of the required offer columns that are NULL, in reporting order."""
    get = (lambda c: F.col(c)) if row is None else (lambda c: row[c])
    return F.filter(
        F.array(*[F.when(get(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS]),
        lambda x: x.isNotNull(),
    )


def classify(records: DataFrame) -> DataFrame:
    """Add ``reason`` (reject_bad_records) to scanned records."""
    return records.withColumn("reason", reject_reason(F.col("rec")))


def normalize(
    records: DataFrame, prefix: str = HIRELOOP_PREFIX, site: str = HIRELOOP_SITE
) -> DataFrame:
    """Accepted records -> ``(path, pos, <offer payload>)``; other columns are dropped."""
    accepted = classify(records).where(F.col("reason").isNull())
    typed = accepted.select("path", "pos", typed_record(F.col("rec")).alias("t"))
    return typed.select("path", "pos", *offer_columns(F.col("t"), prefix, site))


def check_required(normalized: DataFrame) -> DataFrame:
    """``(path, pos, valid, missing)``: which required columns are NULL."""
    return normalized.select(
        "path",
        "pos",
        (F.size(missing_required()) == 0).alias("valid"),
        missing_required().alias("missing"),
    )


def stage_records(
    files: DataFrame, prefix: str = HIRELOOP_PREFIX, site: str = HIRELOOP_SITE
) -> DataFrame:
    """One row per record of the ``.json`` dump files, checked and normalized.

    Columns: path, modified_at, readable, pos, reason (NULL when accepted) and offer
    (NULL when a rule on the record's own fields rejects it).  A file without records
    has one row with a NULL pos, whose reason is ``unreadable_file`` if it cannot be read.
    Nothing is shuffled, and the result can be written once and read by every later step.
    """
    from offerlake.sources.dumps import json_dump_files, with_records

    # posexplode_outer also keeps the optimizer from parsing each body again for a
    # non-empty check below the projection.
    records = with_records(json_dump_files(files)).select(
        "path", "modified_at", "readable", F.posexplode_outer("records").alias("pos", "rec")
    )
    is_record = F.col("pos").isNotNull()
    typed = records.select(
        "path",
        "modified_at",
        "readable",
        "pos",
        F.when(is_record, reject_reason(F.col("rec")))
        .when(~F.col("readable"), F.lit(UNREADABLE_FILE))
        .alias("reason"),
        typed_record(F.col("rec")).alias("t"),
    )
    fits = is_record & F.col("reason").isNull()
    offer = F.when(fits, F.struct(*offer_columns(F.col("t"), prefix, site)))
    built = typed.select("path", "modified_at", "readable", "pos", "reason", offer.alias("offer"))
    incomplete = F.col("offer").isNotNull() & (F.size(missing_required(F.col("offer"))) > 0)
    return built.withColumn(
        "reason", F.coalesce("reason", F.when(incomplete, F.lit(REQUIRED_NULL)))
    )


def staged_items(staged: DataFrame) -> DataFrame:
    """The records among staged rows: path, modified_at, pos, reason, offer."""
    return staged.where(F.col("pos").isNotNull()).select(
        "path", "modified_at", "pos", "reason", "offer"
    )


def file_facts(staged: DataFrame) -> DataFrame:
    """One row per staged file: path, modified_at, readable, file_reason, n_records, n_accepted.

    ``file_reason`` is the file's first fault: ``unreadable_file`` or the reason of its
    first rejected record.  Counts are combined in each task before the shuffle.
    """
    fault = F.when(F.col("reason").isNotNull(), F.struct("pos", "reason"))
    return staged.groupBy("path").agg(
        F.min("modified_at").alias("modified_at"),
        F.bool_and("readable").alias("readable"),
        F.min(fault)["reason"].alias("file_reason"),
        F.count("pos").alias("n_records"),
        F.count_if(F.col("pos").isNotNull() & F.col("reason").isNull()).alias("n_accepted"),
    )
