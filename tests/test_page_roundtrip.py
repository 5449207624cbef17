"""Round trip: offers rendered as pages (made up for the test) come back from extraction unchanged."""

import html
import random

from offerlake.operators import pages as P
from tests.test_pages import SITE, layouts

LEVELS = ["nice to have", "junior", "regular", "advanced", "master"]
WORDS = ["Data", "Ops", "C++", "Łódź", "R&D", 'Say "hi"', "<Lead>", "Dev", "ML"]


def render(rng, i):
    title = " ".join(rng.sample(WORDS, 3))
    company = rng.choice(["ACME", "Żuraw & Syn", "Big <Co>"])
    location = rng.choice(["Kraków", "Gdańsk", "REMOTE"])
    cards, salary = [], {}
    for kind in rng.sample(["B2B", "Permanent", "Mandate_contract"], rng.randint(0, 3)):
        lo = rng.randint(10, 300) * 100
        hi = lo + rng.randint(0, 200) * 100
        cur = rng.choice(["PLN", "eur"])
        amount = f"{lo:,} - {hi:,} {cur}".replace(",", rng.choice([" ", " "]))
        cards.append(f'<div class="pay"><span class="amt">{amount}</span>'
                     f'<span class="kind">Net/month - {kind}</span></div>')
        salary[kind.lower()] = (float(lo), float(hi), cur.lower())
    techs = {f"T{j}": rng.choice(LEVELS) for j in range(rng.randint(0, 4))}
    tech_html = "".join(f'<div class="tech"><h4 class="nm">{n}</h4><span class="lv">{lv}</span></div>'
                        for n, lv in techs.items())
    page = (f'<html><head><title>{html.escape(title)}</title></head><body>'
            f'<div class="head main"><h1>{html.escape(title)}</h1></div>'
            f'<h2 class="co">{html.escape(company)}</h2><span class="loc">{location}</span>'
            f'<div class="cat">Data</div>{"".join(cards)}'
            f'<div class="r"><div class="lbl">Experience</div><div class="val">Senior</div></div>'
            f'{tech_html}<br><p>unclosed</body></html>')
    want = {"title": title, "company": company, "location": location.lower(), "category": "data",
            "salary": salary, "experience": "senior",
            "tech_stack": {n: LEVELS.index(lv) + 1 for n, lv in techs.items()}}
    return (f"pages/{SITE}/p{i}.html", None, page), want


def test_rendered_pages_round_trip(spark):
    rng = random.Random(11)
    rendered = [render(rng, i) for i in range(60)]
    df = spark.createDataFrame([r for r, _ in rendered], "path string, url string, html string")
    out = {r.path: r for r in P.offers_from_raw(P.read_pages(df, layouts(spark))).collect()}
    for (path, _, _), want in rendered:
        got = out[path]
        assert got.reason is None
        assert (got.title, got.company, got.location, got.category, got.experience) == (
            want["title"], want["company"], want["location"], want["category"], want["experience"])
        assert {k: (float(v["from"]), float(v["to"]), v["currency"]) for k, v in got.salary.items()} == want["salary"]
        assert got.tech_stack == want["tech_stack"]
