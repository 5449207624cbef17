"""Page extraction on small pages built here (all content is made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from offerlake.operators import pages as P
from offerlake.schema import PAGE_LAYOUTS

SITE = "jobs.example"


def layouts(spark):
    rows = [
        (SITE, "title", "div", "head main", {}),
        (SITE, "company", "h2", "co", {}),
        (SITE, "location", "span", "loc", {}),
        (SITE, "category", "div", "cat", {}),
        (SITE, "date_add", "script", "x", {}),
        (SITE, "salary", "div", "pay", {"salary_tag": "span", "salary_class": "amt",
                                        "contract_tag": "span", "contract_class": "kind"}),
        (SITE, "details", "div", "lbl", {"child_tag": "div", "child_class": "val"}),
        (SITE, "technology_level", "div", "tech", {"technology_tag": "h4", "technology_class": "nm",
                                                  "level_tag": "span", "level_class": "lv"}),
    ]
    return spark.createDataFrame(rows, PAGE_LAYOUTS)


def page(body, head=""):
    return f"<html><head>{head}</head><body>{body}</body></html>"


GOOD = page(
    '<div class="head main"><h1> Data &amp; ML Dev </h1></div><h2 class="co">  ACME </h2>'
    '<span class="loc">Łódź</span><div class="cat big">Python</div>'
    '<script>var s = "{\\"publishedAt\\":\\"2023-01-01T12:00:00.000+02:00\\"}"; x = "</p>";</script>'
    '<div class="pay"><span class="amt">10 000 - 15 000 PLN</span><span class="kind">Net/month - B2B</span></div>'
    '<div class="row"><div class="lbl">Experience</div><div class="val">Mid</div></div>'
    '<div class="row"><div class="lbl">Operating mode</div><div class="val">Remote</div></div>'
    '<div class="tech"><h4 class="nm">Python</h4><span class="lv">advanced</span></div>'
    '<div class="tech"><h4 class="nm">SQL</h4><span class="lv">Advanced</span></div>'
    '<div class="tech"><h4 class="nm">English</h4><span class="lv">C1</span></div>',
    head='<title>C++ Dev - Łódź</title><link rel="canonical" href="https://a.example/c">'
    '<meta property="og:url" content="https://a.example/og">',
)
REVERSED = page('<div class="main head"><h1>T</h1></div>', head="<!-- Saved from https://s.example/p -->")
UNDISCLOSED = page('<div class="head main"><h1>T</h1></div><div class="pay"><span class="amt">Undisclosed</span>'
                   '<span class="kind">Net/month - B2B</span></div>')
NO_CURRENCY = page('<div class="pay"><span class="amt">10 000 - 15 000</span><span class="kind">x - B2B</span></div>')
NO_AMOUNT = page('<h2 class="co">Co</h2><div class="pay"><span class="kind">Net/month - B2B</span></div>'
                 '<div class="row"><div class="lbl">Experience</div></div>'
                 '<div class="row"><div class="lbl">Operating mode</div><div class="val">Remote</div></div>')
NO_MARKERS = page("<p>nothing here")


@pytest.fixture(scope="module")
def extracted(spark):
    pages = spark.createDataFrame(
        [
            (f"pages/{SITE}/good.html", None, GOOD),
            (f"pages/{SITE}/reversed.html", None, REVERSED),
            (f"pages/{SITE}/undisclosed.html", None, UNDISCLOSED),
            (f"pages/{SITE}/nocurrency.html", None, NO_CURRENCY),
            (f"pages/{SITE}/noamount.html", "https://jobs.example/o/1", NO_AMOUNT),
            (f"pages/{SITE}/nomarkers.html", None, NO_MARKERS),
        ],
        "path string, url string, html string",
    )
    raw = P.read_pages(pages, layouts(spark)).cache()
    offers = {r.path.split("/")[-1]: r for r in P.offers_from_raw(raw).collect()}
    slugs = {r.path.split("/")[-1]: r.slug for r in P.page_slugs(raw).collect()}
    return offers, slugs


def test_good_page(extracted):
    offers, slugs = extracted
    g = offers["good.html"]
    assert g.reason is None
    assert (g.title, g.company, g.location, g.category) == ("Data & ML Dev", "ACME", "łódź", "python")
    assert g.date_add == dt.datetime(2023, 1, 1, 10, 0, 0)
    assert {k: (float(v["from"]), float(v["to"]), v["currency"]) for k, v in g.salary.items()} == {
        "b2b": (10000.0, 15000.0, "pln")
    }
    assert (g.experience, g.operating_mode, g.employment) == ("mid", "remote", None)
    assert g.tech_stack == {"Python": 4, "SQL": 0, "English": 0}
    assert g.link == "https://a.example/c" and g.source == "file"
    assert slugs["good.html"] == "c_dev_-_łódź"


def test_multi_word_class_must_match_in_order(extracted):
    offers, slugs = extracted
    r = offers["reversed.html"]
    assert r.title is None
    assert r.link == "https://s.example/p"
    assert r.salary == {} and r.tech_stack == {}
    assert slugs["reversed.html"] == "no_title"


def test_invalid_amounts_reject_the_page(extracted):
    offers, _ = extracted
    for name in ("undisclosed.html", "nocurrency.html"):
        r = offers[name]
        assert r.reason == "bad_salary"
        assert all(r[c] is None for c in ("title", "salary", "link", "source"))


def test_missing_amount_element_keeps_offer(extracted):
    offers, _ = extracted
    r = offers["noamount.html"]
    assert r.reason is None and r.salary is None and r.company == "Co"
    # A label without a value skips it and every later label.
    assert r.experience is None and r.operating_mode is None
    assert r.link == "https://jobs.example/o/1" and r.source == "url"


def test_no_markers(extracted):
    offers, _ = extracted
    r = offers["nomarkers.html"]
    assert r.link is None and r.date_add is None and r.title is None


def test_amount_and_contract_patterns(spark):
    df = spark.createDataFrame(
        [("10 000 - 15 000 PLN", "Net/month - B2B"), ("10 000 - 15 000 eur", "Gross/month - Mandate_contract"),
         ("10 000 - 15 000", "B2B"), ("Undisclosed", "x -B2B ")],
        "a string, c string",
    )
    rows = df.select(P.parse_amount(F.col("a")).alias("p"), P.parse_contract(F.col("c")).alias("k")).collect()
    assert (rows[0].p.valid, float(rows[0].p.pay_from), float(rows[0].p.pay_to), rows[0].p.currency) == (
        True, 10000.0, 15000.0, "pln")
    assert (float(rows[1].p.pay_from), rows[1].p.currency, rows[1].k.contract_type) == (10000.0, "eur", "mandate_contract")
    assert rows[0].k.contract_type == "b2b"
    assert not rows[2].p.valid and not rows[2].k.valid
    assert not rows[3].p.valid
