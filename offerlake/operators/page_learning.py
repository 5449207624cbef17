"""Learning a site's selectors from saved pages of offers that are already stored.

Every selector of a page is tried: each tag with each of its classes, and with all of them where
it has several.  The one that gives the stored value on most pages reads the field.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions import html as H
from offerlake.operators.pages import SITE_OF_PATH, recovered_url

LEARNED_FIELDS = ("title", "company", "location", "category")


def page_selectors(html: str, longest: int) -> list[tuple[str, str, str | None, str | None]]:
    """Every (tag, class) of a page with the heading and the text that it reads there.

    The heading is the first ``h1`` inside the element.  Texts longer than ``longest`` are None, and
    selectors that read neither are left out.
    """
    first: dict[tuple[str, str], H.Node] = {}
    for element in H.iter_elements(H.parse(html)):
        for name in {*element.classes, " ".join(element.classes)} - {""}:
            first.setdefault((element.tag, name), element)
    texts: dict[int, str | None] = {}

    def read(element: H.Node | None) -> str | None:
        if element is None:
            return None
        if id(element) not in texts:
            text = H.text(element)
            texts[id(element)] = text if 0 < len(text) <= longest else None
        return texts[id(element)]

    found = [(tag, name, read(H.find(element, "h1")), read(element)) for (tag, name), element in first.items()]
    return [row for row in found if row[2] or row[3]]


def _selectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["path", "site", "link", "tag", "class_name", "heading", "text"]
    for batch in batches:
        for page in batch.to_pylist():
            rows = [(page["path"], page["site"], page["link"], *row) for row in page_selectors(page["html"], page["longest"])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*rows)], names)


def known_pages(pages: DataFrame, raw: DataFrame, offers: DataFrame) -> DataFrame:
    """Pages whose link is that of a stored offer: ``path``, ``site``, ``link``, ``html`` and ``longest``.

    ``raw`` are the strings that the page reader found.  ``longest`` is the length of the longest value
    that a stored offer with the link has in any learned field.  Links that end in ``/`` lead to no single offer.
    """
    lengths = [F.coalesce(F.char_length(field), F.lit(0)) for field in LEARNED_FIELDS]
    stored = offers.where(~F.col("link").endswith("/")).groupBy("link").agg(F.max(F.greatest(*lengths)).alias("longest"))
    links = raw.select("path", F.coalesce("url", recovered_url(raw)).alias("link")).join(stored, "link")
    return pages.select("path", F.regexp_extract("path", SITE_OF_PATH, 1).alias("site"), "html").join(links, "path")


def learn_layouts(known: DataFrame, offers: DataFrame) -> DataFrame:
    """The selector that reads each field on most of a site's known pages.

    ``known`` comes from :func:`known_pages`; write it first, as it is read twice.  Returns ``site``,
    ``field``, ``tag``, ``class_name``, ``pages`` (the site's known pages) and ``matched`` (those on which the
    selector gives exactly the value of a stored offer with the page's link).  A field that no selector ever reads
    has neither tag nor class, and ``matched`` 0; ties go to the first tag and class by name.
    Empty and missing values are never matched.
    """

    def values(columns: dict[str, Column]) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(field).alias("field"), value.alias("value")) for field, value in columns.items()]))

    text = F.col("text")
    read = {"title": F.col("heading"), "company": text, "location": F.lower(text), "category": F.lower(text)}
    types = "path string, site string, link string, tag string, class_name string, heading string, text string"
    found = known.mapInArrow(_selectors, types).select("site", "link", "path", "tag", "class_name", values(read)).where(F.col("value") != "")
    stored = offers.select("link", values({field: F.col(field) for field in LEARNED_FIELDS}))
    right = found.join(stored, ["link", "field", "value"], "left_semi").groupBy("site", "field", "tag", "class_name").agg(F.count("*").alias("matched"))
    best = right.groupBy("site", "field").agg(F.min(F.struct((-F.col("matched")).alias("fewer"), "tag", "class_name")).alias("best"))
    fields = F.explode(F.array(*map(F.lit, LEARNED_FIELDS))).alias("field")
    return (
        known.groupBy("site")
        .agg(F.count("*").alias("pages"))
        .select("site", "pages", fields)
        .join(best, ["site", "field"], "left")
        .select("site", "field", "best.tag", "best.class_name", "pages", F.coalesce(-F.col("best.fewer"), F.lit(0)).alias("matched"))
    )
