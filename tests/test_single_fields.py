"""Jobs that return one field or step of dump records and saved pages."""

import datetime as dt
from decimal import Decimal

import pytest

from offerlake.plans import dump_records, loaders
from offerlake.schema import PAGE_LAYOUTS
from tests import merge_model as MM
from tests.compare import spark_rows
from tests.test_dump_records import offer_tuple
from tests.test_pages import GOOD, SITE, layouts, page

FIELDS = {
    dump_records.build_salary_map: ["salary"],
    dump_records.join_employment_types: ["employment"],
    dump_records.build_tech_stack: ["tech_stack"],
    dump_records.build_offer_link: ["link", "source"],
}


@pytest.mark.parametrize("job", FIELDS, ids=lambda job: job.__name__)
def test_dump_fields_match_the_model(spark, odd, job):
    at = [MM.COLS.index(column) for column in FIELDS[job]]
    want = [(path, pos, *(offer_tuple(offer)[k] for k in at)) for path, pos, offer in MM.batch_rows(odd)]
    known = {row[:2]: row for row in want}
    rows = {row[:2]: row for row in spark_rows(job(spark, odd))}
    assert known and {key: rows.get(key) for key in known} == known


def test_offer_ids_stay_with_their_keys(spark, odd):
    stored, first = MM.stored_rows(odd), {}
    for row in stored:
        if row["location"] is not None:
            first.setdefault(tuple(row[c] for c in ("title", "company", "location", "category")), row["id"])
    rows = loaders.assign_offer_ids(spark, odd).collect()
    ids = {tuple(r)[1:]: r.id for r in rows}
    assert {key: ids[key] for key in first} == first
    assert len({r.id for r in rows}) == len(rows)
    fresh = {i for key, i in ids.items() if key not in first and key[2] is not None}
    assert fresh and fresh.isdisjoint(row["id"] for row in stored)


# ---------------------------------------------------------------- pages

card = lambda amount, contract: '<div class="pay">' + "".join(
    f'<span class="{name}">{text}</span>' for name, text in (("amt", amount), ("kind", contract)) if text is not None
) + "</div>"

PAGES = {
    "good": GOOD,
    "cards": page(card(None, "Net - B2B") + card("20 000 - 25 000 \n EUR", "Gross/month - Mandate_contract") + card("Undisclosed", "unknown")),
    "same": page(card("10 - 20 pln", "x - b2b") + card("30 - 40 pln", "y-B2B")),
    "contract": page(card("10 - 20 pln", "B2B")),
    "empty": "",
    "og": page("<p></p>", '<meta property="og:url" content="https://jobs.example/offer/og">'),
    "canonical": page("<!-- Saved from https://jobs.example/offer/note -->", '<link rel="canonical" href="https://jobs.example/offer/canonical">'),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Saved pages made up for the test, with their layout."""
    folder = str(tmp_path_factory.mktemp("pages"))
    rows = [(f"pages/{SITE}/{name}.html", None, html, dt.datetime(2023, 1, 1)) for name, html in PAGES.items()]
    spark.createDataFrame(rows, "path string, url string, html string, saved_at timestamp_ntz").write.parquet(f"{folder}/saved_pages.parquet")
    spark.createDataFrame(layouts(spark).collect(), PAGE_LAYOUTS).write.parquet(f"{folder}/page_layouts.parquet")
    return folder


def by_page(rows):
    """Row values without the path, by page name; several rows of a page make a list."""
    found = {}
    for row in rows.collect():
        found.setdefault(row.path.split("/")[-1].removesuffix(".html"), []).append(tuple(row)[1:])
    return {name: sorted(values, key=str) for name, values in found.items()}
