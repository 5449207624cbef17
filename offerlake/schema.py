"""Declared schemas of the offer table and of the raw inputs.

Every reader applies one of these; nothing is inferred.
"""

from pyspark.sql import types as T

SALARY_RANGE = T.StructType(
    [
        T.StructField("from", T.DecimalType(18, 2)),
        T.StructField("to", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
    ]
)
SALARY_MAP = T.MapType(T.StringType(), SALARY_RANGE)
TECH_STACK = T.MapType(T.StringType(), T.IntegerType())

OFFER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("date_add", T.TimestampNTZType()),
        T.StructField("salary", SALARY_MAP),
        T.StructField("experience", T.StringType()),
        T.StructField("employment", T.StringType()),
        T.StructField("operating_mode", T.StringType()),
        T.StructField("tech_stack", TECH_STACK),
        T.StructField("link", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)
OFFER_COLUMNS = [f.name for f in OFFER.fields]
# Every offer column except the row id: what a loader produces for a new row.
PAYLOAD_COLUMNS = OFFER_COLUMNS[1:]

# A published version of an offer: the offer columns with the span in which it was current.
HISTORY_COLUMNS = ["valid_from" if c == "date_add" else c for c in PAYLOAD_COLUMNS] + ["valid_to"]

# The natural key of an offer.  Rows whose location is NULL never merge.
NATURAL_KEY = ["title", "company", "location", "category"]

# Columns that must not be NULL in a stored offer, in reporting order.
REQUIRED_COLUMNS = [
    "title",
    "company",
    "category",
    "experience",
    "employment",
    "operating_mode",
    "source",
]

DUMP_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

SAVED_PAGES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("saved_at", T.TimestampNTZType()),
    ]
)

PAGE_LAYOUTS = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("class_name", T.StringType()),
        T.StructField("extra", T.MapType(T.StringType(), T.StringType())),
    ]
)

LINK_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "dump_files": DUMP_FILES,
    "saved_pages": SAVED_PAGES,
    "page_layouts": PAGE_LAYOUTS,
    "link_lines": LINK_LINES,
    "offer_store": OFFER,
}
