"""Saved job pages -> offers.

One Python pass walks each page's DOM with its site's layout and emits
only raw strings and arrays of raw strings (element texts, card texts, URL
candidates).  Everything else is native Spark: the salary and contract
patterns, the level scale, map building, validity and reject reasons, the
publication time (a regex over the raw page) and the title slug.

The layout of each page's site travels with the page as a column: the layout
table (one row per site and field) is collapsed to one row per site and
broadcast after a row-count check (a shuffle join beyond it), so no per-page lookup leaves the executor.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.functions import html as H
from offerlake.functions.maps import last_wins_map
from offerlake.functions.text import title_slug
from offerlake.functions.timestamps import parse_instant_utc
from offerlake.schema import OFFER_COLUMNS, SALARY_RANGE

# Level words of technology cards and their numeric levels (exact, case-sensitive).
SKILL_SCALE = {"nice to have": 1, "junior": 2, "regular": 3, "advanced": 4, "master": 5}

# Publication time inside an escaped script string: \"publishedAt\":\"...\"
PUBLISHED_AT = r'\\"publishedAt\\":\\"(.*?)\\"'

# Salary amount: number, '-', number, then a word that is not all digits.
AMOUNT = r"(?U)^(\d[\d\s]*\d)\s*-\s*(\d[\d\s]*\d)\s*(\w*[^\W\d]\w*)"
# Contract text ends with '-', optional white space and a word.
CONTRACT = r"(?U)-\s*(\w+)$"

BAD_SALARY = "bad_salary"
BAD_CONTRACT = "bad_contract"

# Layouts are tiny (sites x 8 fields); beyond this many rows the join shuffles instead.
MAX_LAYOUT_ROWS = 10_000

SITE_OF_PATH = r"^pages/([^/]+)/"

_CARD = T.StructType([T.StructField("amount", T.StringType()), T.StructField("contract", T.StringType())])
_PAIR = T.StructType([T.StructField("label", T.StringType()), T.StructField("value", T.StringType())])
_TECH = T.StructType([T.StructField("name", T.StringType()), T.StructField("level", T.StringType())])

PAGE_STRINGS = T.StructType(
    [
        T.StructField("page_title", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location_text", T.StringType()),
        T.StructField("category_text", T.StringType()),
        T.StructField("salary_cards", T.ArrayType(_CARD)),
        T.StructField("detail_pairs", T.ArrayType(_PAIR)),
        T.StructField("tech_cards", T.ArrayType(_TECH)),
        T.StructField("canonical", T.StringType()),
        T.StructField("og_url", T.StringType()),
        T.StructField("saved_from", T.ArrayType(T.StringType())),
    ]
)
RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ("path", "url", "site", "published_text")] + PAGE_STRINGS.fields)


# ---------------------------------------------------------------- layouts


def site_layouts(layouts: DataFrame) -> DataFrame:
    """One row per site: ``layout`` = JSON object field -> {tag, class_name, extra}."""
    one = layouts.dropDuplicates(["site", "field"])
    entries = F.collect_list(F.struct("field", F.struct("tag", "class_name", "extra")))
    return one.groupBy("site").agg(F.to_json(F.map_from_entries(entries)).alias("layout"))


def with_layouts(pages: DataFrame, layouts: DataFrame, site: Column | None = None) -> DataFrame:
    """Attach each page's site layout: a broadcast of the per-site table when its row
    count is within the bound, an ordinary shuffle join otherwise."""
    per_site = site_layouts(layouts)
    if layouts.count() <= MAX_LAYOUT_ROWS:
        per_site = F.broadcast(per_site)
    site = F.regexp_extract("path", SITE_OF_PATH, 1) if site is None else site
    return pages.withColumn("site", site).join(per_site, "site", "left")


# ---------------------------------------------------------------- the DOM pass


def layout_selectors(layout: str | None) -> dict:
    """A page's layout column -> {field: (tag, class_name, extra dict)}."""
    fields = json.loads(layout or "{}")
    return {field: (entry.get("tag"), entry.get("class_name"), entry.get("extra") or {}) for field, entry in fields.items()}


def read_page(html: str | None, layout: dict) -> dict:
    """Raw strings of one page under one layout (see ``PAGE_STRINGS``).

    ``layout`` maps a field to ``(tag, class_name, extra)``; absent fields stay NULL.
    """
    root = H.parse(html or "")
    out = {
        "page_title": H.title_text(root),
        "canonical": H.first_attr(root, "link", "rel", "canonical", "href"),
        "og_url": H.first_attr(root, "meta", "property", "og:url", "content"),
        "saved_from": H.saved_from_candidates(root),
        "title": None,
        "company": None,
        "location_text": None,
        "category_text": None,
        "salary_cards": None,
        "detail_pairs": None,
        "tech_cards": None,
    }
    sel = layout.get("title")
    if sel:
        out["title"] = H.text(H.find(H.find(root, sel[0], sel[1]), "h1"))
    for field, column in (("company", "company"), ("location", "location_text"), ("category", "category_text")):
        sel = layout.get(field)
        if sel:
            out[column] = H.text(H.find(root, sel[0], sel[1]))
    sel = layout.get("salary")
    if sel:
        tag, cls, extra = sel
        out["salary_cards"] = [
            {
                "amount": H.text(H.find(card, extra.get("salary_tag"), extra.get("salary_class"))),
                "contract": H.text(H.find(card, extra.get("contract_tag"), extra.get("contract_class"))),
            }
            for card in H.find_all(root, tag, cls)
        ]
    sel = layout.get("details")
    if sel:
        tag, cls, extra = sel
        out["detail_pairs"] = [
            {
                "label": H.text(label),
                "value": H.text(H.find(label.parent, extra.get("child_tag"), extra.get("child_class"))),
            }
            for label in H.find_all(root, tag, cls)
        ]
    sel = layout.get("technology_level")
    if sel:
        tag, cls, extra = sel
        out["tech_cards"] = [
            {
                "name": H.text(H.find(card, extra.get("technology_tag"), extra.get("technology_class"))),
                "level": H.text(H.find(card, extra.get("level_tag"), extra.get("level_class"))),
            }
            for card in H.find_all(root, tag, cls)
        ]
    return out


def read_pages(
    pages: DataFrame, layouts: DataFrame, site: Column | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """The DOM pass: ``(path, url, html)`` pages -> ``RAW_SCHEMA`` rows, one per page.

    ``carry`` names extra page columns copied through unchanged (such as a
    link-list position), which saves a join back on ``path``.
    """
    from offerlake.session import ship_package, spread

    ship_package(pages.sparkSession)
    prepared = with_layouts(spread(pages, "path"), layouts, site)
    # Arrow batches hold thousands of whole pages; a plain function gets a few at a time.
    # An expression that counts as deterministic could be repeated for every field taken from it.
    strings = F.udf(lambda html, layout: read_page(html, layout_selectors(layout)), PAGE_STRINGS, useArrow=False).asNondeterministic()
    read = prepared.select(
        "path",
        "url",
        "site",
        F.regexp_extract("html", PUBLISHED_AT, 1).alias("published_text"),
        strings("html", "layout").alias("page"),
        *carry,
    )
    return read.select("path", "url", "site", "published_text", "page.*", *carry)


# ---------------------------------------------------------------- native steps


def amount_valid(text: Column) -> Column:
    return F.coalesce(text.rlike(AMOUNT), F.lit(False))


def parse_amount(text: Column) -> Column:
    """``10 000 - 15 000 PLN`` -> struct(valid, pay_from, pay_to, currency)."""
    ok = amount_valid(text)

    def bound(i):
        digits = F.regexp_replace(F.regexp_extract(text, AMOUNT, i), r"(?U)\s", "")
        return F.when(ok, digits.try_cast("decimal(18,2)"))

    return F.struct(
        ok.alias("valid"),
        bound(1).alias("pay_from"),
        bound(2).alias("pay_to"),
        F.when(ok, F.lower(F.regexp_extract(text, AMOUNT, 3))).alias("currency"),
    )


def contract_valid(text: Column) -> Column:
    return F.coalesce(text.rlike(CONTRACT), F.lit(False))


def parse_contract(text: Column) -> Column:
    ok = contract_valid(text)
    return F.struct(
        ok.alias("valid"), F.when(ok, F.lower(F.regexp_extract(text, CONTRACT, 1))).alias("contract_type")
    )


def salary_outcome(cards: Column) -> Column:
    """struct(reason, salary) from the salary cards (first failing card decides).

    Each card is parsed once; the checks then run in the card's order: amount
    element present, contract element present, amount valid, contract valid.
    """
    parsed = F.transform(
        cards,
        lambda c: F.struct(
            (c["amount"].isNull() | c["contract"].isNull()).alias("missing"),
            parse_amount(c["amount"]).alias("amount"),
            parse_contract(c["contract"]).alias("contract"),
        ),
    )
    faults = F.transform(
        parsed,
        lambda p: F.when(p["missing"], F.lit("missing"))
        .when(~p["amount"]["valid"], F.lit(BAD_SALARY))
        .when(~p["contract"]["valid"], F.lit(BAD_CONTRACT)),
    )
    first = F.try_element_at(F.filter(faults, lambda f: f.isNotNull()), F.lit(1))
    entries = F.transform(
        parsed,
        lambda p: F.struct(
            p["contract"]["contract_type"].alias("key"),
            F.struct(
                p["amount"]["pay_from"].alias("from"),
                p["amount"]["pay_to"].alias("to"),
                p["amount"]["currency"].alias("currency"),
            )
            .cast(SALARY_RANGE)
            .alias("value"),
        ),
    )
    return F.struct(
        F.when(first.isin(BAD_SALARY, BAD_CONTRACT), first).alias("reason"),
        F.when(cards.isNotNull() & first.isNull(), last_wins_map(entries)).alias("salary"),
    )


def details(pairs: Column) -> Column:
    """struct(experience, employment, operating_mode, work_type) from label/value pairs.

    Pairs after the first label without a value element are skipped.
    """
    stop = F.array_position(F.transform(pairs, lambda p: p["value"].isNull()), True)
    usable = F.when(stop == 0, pairs).otherwise(F.slice(pairs, 1, stop - 1))
    usable = F.when(stop == 1, F.array().cast(T.ArrayType(_PAIR))).otherwise(usable)

    def last(label):
        hit = F.try_element_at(F.filter(usable, lambda p: p["label"] == label), F.lit(-1))
        return hit["value"]

    return F.struct(
        F.lower(last("Experience")).alias("experience"),
        F.lower(last("Employment Type")).alias("employment"),
        F.lower(last("Operating mode")).alias("operating_mode"),
        last("Type of work").alias("work_type"),
    )


def tech_levels(cards: Column) -> Column:
    """Technology -> level by the skill scale (0 for other words); a broken card gives NULL."""
    scale = F.create_map(*[x for k, v in SKILL_SCALE.items() for x in (F.lit(k), F.lit(v))])
    broken = F.exists(cards, lambda c: c["name"].isNull() | c["level"].isNull())
    entries = F.transform(
        cards,
        lambda c: F.struct(
            c["name"].alias("key"),
            F.coalesce(F.try_element_at(scale, c["level"]), F.lit(0)).alias("value"),
        ),
    )
    return F.when(~broken, last_wins_map(entries))


def recovered_url(raw: DataFrame) -> Column:
    """Canonical link, else og:url, else the first 'Saved from' text that starts with http."""
    after = F.transform(
        F.col("saved_from"),
        lambda s: F.regexp_replace(
            F.substring_index(s, "Saved from", -1), r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$", ""
        ),
    )
    saved = F.try_element_at(F.filter(after, lambda s: s.startswith("http")), F.lit(1))
    return F.coalesce(F.col("canonical"), F.col("og_url"), saved)


def offers_from_raw(
    raw: DataFrame, link: Column | None = None, source: Column | None = None, carry=()
) -> DataFrame:
    """Raw page strings -> ``(path, reason, <offer columns>)``; a reason nulls the offer."""
    sal = salary_outcome(F.col("salary_cards"))
    det = details(F.col("detail_pairs"))
    link = (
        F.when(F.col("url").isNotNull(), F.col("url")).otherwise(recovered_url(raw))
        if link is None
        else link
    )
    source = (
        F.when(F.col("url").isNotNull(), F.lit("url")).otherwise(F.lit("file"))
        if source is None
        else source
    )
    staged = raw.select(
        "path",
        *carry,
        sal.alias("sal"),
        F.col("title"),
        F.col("company"),
        F.lower("location_text").alias("location"),
        F.lower("category_text").alias("category"),
        F.lit(None).cast("string").alias("position"),
        parse_instant_utc(F.nullif(F.col("published_text"), F.lit(""))).alias("date_add"),
        det.alias("det"),
        tech_levels(F.col("tech_cards")).alias("tech_stack"),
        link.alias("link"),
        source.alias("source"),
    )
    reason = F.col("sal.reason")
    values = {
        "title": F.col("title"),
        "company": F.col("company"),
        "location": F.col("location"),
        "category": F.col("category"),
        "position": F.col("position"),
        "date_add": F.col("date_add"),
        "salary": F.col("sal.salary"),
        "experience": F.col("det.experience"),
        "employment": F.col("det.employment"),
        "operating_mode": F.col("det.operating_mode"),
        "tech_stack": F.col("tech_stack"),
        "link": F.col("link"),
        "source": F.col("source"),
    }
    return staged.select(
        "path",
        reason.alias("reason"),
        *[F.when(reason.isNull(), values[c]).alias(c) for c in OFFER_COLUMNS[1:]],
        *carry,
    )


FILLED_FIELDS = ("title", "company", "location", "category", "date_add", "salary", "experience", "operating_mode", "employment", "tech_stack")


def field_fill_rates(offers: DataFrame) -> DataFrame:
    """Ten rows per site and month: of all pages, how many were rejected and how many had the field.

    ``offers`` come from :func:`offers_from_raw` with ``site`` and ``month`` carried along.  A field
    is filled unless it is NULL, an empty text or an empty map; a rejected page fills none.
    """

    def filled(name: str) -> Column:
        kind = offers.schema[name].dataType
        empty = F.size(name) == 0 if isinstance(kind, T.MapType) else F.col(name) == "" if isinstance(kind, T.StringType) else F.lit(False)
        return F.count_if(F.col(name).isNotNull() & ~empty).alias(name)

    counts = offers.groupBy("site", "month").agg(F.count("*").alias("pages"), F.count("reason").alias("rejected"), *map(filled, FILLED_FIELDS))
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("filled")) for name in FILLED_FIELDS])
    return counts.select("site", "month", "pages", "rejected", F.inline(fields)).select(
        "site", "month", "field", "pages", "rejected", "filled", (F.col("filled") / F.col("pages")).alias("filled_share")
    )


def text_fields(raw: DataFrame) -> DataFrame:
    return raw.select(
        "path",
        "title",
        "company",
        F.lower("location_text").alias("location"),
        F.lower("category_text").alias("category"),
    )


def salary_cards(raw: DataFrame) -> DataFrame:
    """One row per salary card: path, card (from 1), amount, contract."""
    return raw.select("path", F.posexplode("salary_cards").alias("i", "c")).select(
        "path", (F.col("i") + 1).cast("int").alias("card"), "c.amount", "c.contract"
    )


def page_slugs(raw: DataFrame) -> DataFrame:
    return raw.select("path", title_slug(F.col("page_title")).alias("slug"))
