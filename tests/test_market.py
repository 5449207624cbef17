"""Comparisons of technologies, selections and periods, city names, page fields and offer history."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlake.operators import cities, comparison, history, merge, technologies
from offerlake.plans import history_jobs, loaders, market_jobs, offer_reports, withdraw
from offerlake.schema import NATURAL_KEY, OFFER
from offerlake.session import new_run_dir
from offerlake.sources.batches import complete_batches
from offerlake.sources.tables import read_table
from tests import merge_model as MM
from tests.compare import canon, diff, duck_rows, same_multiset, spark_rows
from tests.test_dump_records import offer_tuple
from tests.test_merge import payload_rows

WHERE = ["sf001", "odd"]
SQL = {
    "companions": (market_jobs.technology_companions, technologies.TECHNOLOGY_COMPANIONS_SQL),
    "pay premium": (market_jobs.technology_pay_premium, technologies.TECHNOLOGY_PAY_PREMIUM_SQL),
    "market shifts": (market_jobs.find_market_shifts, comparison.FIND_MARKET_SHIFTS_SQL),
}


def offers(spark, *rows):
    """Made-up stored offers; columns that a row does not give are NULL, its id is its place."""
    return spark.createDataFrame([{"id": i, **row} for i, row in enumerate(rows, 1)], OFFER)


def day(month, number=1):
    return dt.datetime(2023, month, number)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("where", WHERE)
def test_report_equals_sql(spark, request, name, where):
    tables = request.getfixturevalue(where)
    job, sql = SQL[name]
    got, want = spark_rows(job(spark, tables)), duck_rows(tables, sql)
    assert got and same_multiset(got, want), diff(got, want)


def test_pay_premium_example(spark):
    pay = lambda low, currency="pln": {"b2b": {"from": Decimal(low), "to": Decimal(low), "currency": currency}}
    same = {"experience": "mid", "category": "java"}
    rows = offers(
        spark,
        same | {"salary": pay(12000), "tech_stack": {"Rust": 1, "Java": 1}},
        same | {"salary": pay(14000, "PLN"), "tech_stack": {"Rust": 3, "Java": 1}},
        same | {"salary": pay(9000), "tech_stack": {"Java": 2}},
        same | {"salary": pay(11000), "tech_stack": {"Java": 2}},
        # No peers: alone in its group.
        {"experience": None, "category": "java", "salary": pay(99000), "tech_stack": {"Rust": 1}},
    )
    assert [tuple(r) for r in technologies.pay_premium(rows).collect()] == [("Rust", "PLN", 2, 13000.0, 10000.0, 1.3)]


def test_companions_are_symmetric(spark, sf0001):
    pairs = {(r.technology, r.companion): (r.offers, r.lift) for r in market_jobs.technology_companions(spark, sf0001).collect()}
    assert pairs and all(pairs[b, a] == pytest.approx(values) for (a, b), values in pairs.items())


def test_compared_selections_equal_single_reports(spark, sf001):
    sides = [{"date_from": "2022-01-01", "operating_modes": ["remote"]}, {"experiences": ["senior", "mid"], "date_to": "2023-01-31"}]
    expected = defaultdict(lambda: [None, None])
    for k, side in enumerate(sides):
        chosen = offer_reports.filter_offers(spark, sf001, **({"date_from": None, "date_to": None, "operating_modes": ()} | side))
        R = offer_reports.reports
        found = {
            **{f"offers_by_{c}": (1, R.count_by(chosen, c)) for c in ("location", "experience", "operating_mode")},
            "offers_by_month": (1, R.offers_by_month(chosen)),
            "avg_salary": (2, R.avg_salary(chosen)),
            "technology_levels": (2, R.technology_levels(chosen)),
        }
        for report, (keys, rows) in found.items():
            for row in rows.collect():
                key = [None if v is None else str(v) for v in row[:keys]] + [None] * (2 - keys)
                for measure, value in list(row.asDict().items())[keys:]:
                    expected[report, *key, measure][k] = canon(value)
    got = {tuple(r)[:4]: [r.value_a, r.value_b] for r in market_jobs.compare_selections(spark, sf001, *sides).collect()}
    assert got == {key: [None if v is None else float(v) for v in values] for key, values in expected.items()}
    swapped = {tuple(r)[:4]: [r.value_b, r.value_a] for r in market_jobs.compare_selections(spark, sf001, *reversed(sides)).collect()}
    assert swapped == got


def test_forecast_is_no_worse_than_the_recent_share(spark, sf001):
    stored = read_table(spark, sf001, "offer_store")
    latest = stored.agg(F.trunc(F.max("date_add"), "month")).first()[0]
    true = {(r.technology, r.year_month): r.share for r in offer_reports.technology_demand_by_month(spark, sf001).collect()}
    known = technologies.demand_history(stored.where(F.col("date_add") < F.add_months(F.lit(latest), -2)))
    rows = technologies.hot_technologies(known, technologies.best_span(technologies.forecast_errors(known))).collect()
    off = lambda column: sum(abs(r[column] - true.get((r.technology, r.year_month), 0)) for r in rows)
    assert rows and off("predicted_share") <= off("recent_share")
    for month in {r.year_month for r in rows}:
        ranked = sorted((r for r in rows if r.year_month == month), key=lambda r: r.hot_rank)
        assert [r.hot_rank for r in ranked] == list(range(1, len(ranked) + 1))
        assert ranked == sorted(ranked, key=lambda r: (-r.predicted_share, r.technology))


def test_forecast_of_short_histories(spark):
    one = offers(spark, {"date_add": day(5), "tech_stack": {"Java": 1}}, {"date_add": day(5)}, {"tech_stack": {"C": 1}})
    known = technologies.demand_history(one)
    found = technologies.hot_technologies(known, technologies.best_span(technologies.forecast_errors(known)))
    assert [tuple(r) for r in found.orderBy("year_month").collect()] == [("Java", f"2023-0{m}", 0.5, 0.5, 1) for m in (6, 7, 8)]
    assert technologies.demand_history(one.limit(0)).count() == 0


def test_one_spelling_for_each_city(spark):
    base = {"title": "T", "company": "C", "category": "java"}
    rows = [
        base | {"location": "Łódź", "date_add": day(1)},
        base | {"location": "łódź", "date_add": day(3), "experience": "newest"},
        base | {"location": " lodz ", "date_add": day(2)},
        {**base, "title": "U", "location": "łódź"},
        {**base, "title": "U", "location": "Warsaw"},
        {**base, "title": "V", "location": "WARSZAWA"},
        {**base, "title": "W", "location": "kraków"},
        {**base, "title": "W", "location": ""},
        {**base, "title": "W", "location": None},
        {**base, "title": "W", "location": None},
    ]
    table = loaders.offer_table(spark, f"{new_run_dir(spark, 'test_cities')}/offers")
    names = {"warsaw": "warszawa", "cracow": "kraków"}
    loaders.merge_city_names(table, offers(spark, *rows), "one", names)
    first = {r.id: (r.title, r.location) for r in table.read().collect()}
    assert first == {1: ("T", "łódź"), 4: ("U", "łódź"), 5: ("U", "WARSZAWA"), 6: ("V", "WARSZAWA"), 7: ("W", "kraków"), 8: ("W", ""), 9: ("W", None), 10: ("W", None)}
    assert table.read().where("id = 1").first().experience == "newest"
    loaders.merge_city_names(table, None, "two", names)
    assert {r.id: (r.title, r.location) for r in table.read().collect()} == first
    assert cities.plain_name(" ŻÓŁĆ\n") == "zolc"


def spread(rows, group_of):
    """Sum of squared distances to the centres, and the share of rows nearest to their own."""
    names = sorted({name for _, techs in rows for name in techs})
    points = np.array([[(name in techs) / len(techs) ** 0.5 for name in names] for _, techs in rows])
    groups = np.array([group_of[i] for i, _ in rows])
    centres = np.array([points[groups == g].mean(axis=0) for g in sorted(set(groups))])
    far = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    own = far[np.arange(len(rows)), np.searchsorted(sorted(set(groups)), groups)]
    return own.sum(), (own <= far.min(axis=1) + 1e-9).mean()


@pytest.mark.parametrize("where", WHERE)
def test_offer_profiles(spark, request, where):
    tables = request.getfixturevalue(where)
    stored = [r for r in read_table(spark, tables, "offer_store").collect() if r.tech_stack]
    rows = [(r.id, frozenset(r.tech_stack)) for r in stored]
    run = new_run_dir(spark, "test_profiles")
    found = {r.id: r.profile for r in market_jobs.discover_offer_profiles(spark, tables, run).collect()}
    assert found.keys() == {r.id for r in stored} and len(set(found.values())) <= len({r.category for r in stored})
    loose, _ = spread(rows, {r.id: r.category for r in stored})
    tight, nearest = spread(rows, found)
    assert tight <= loose and nearest >= 0.99
    assert len({(techs, found[i]) for i, techs in rows}) == len({techs for _, techs in rows})
    summary = spark.read.parquet(complete_batches(spark, f"{run}/profile_summary")[0][1]).collect()
    assert {r.profile: r.offers for r in summary} == Counter(found.values())


# ---------------------------------------------------------------- history


@pytest.mark.parametrize("where", WHERE)
def test_history_matches_sequential_model(spark, request, where):
    tables = request.getfixturevalue(where)
    versions = defaultdict(dict)
    for _, _, offer in MM.batch_rows(tables):
        versions[tuple(offer[c] for c in NATURAL_KEY)].setdefault(offer["date_add"], offer)
    want = []
    for found in versions.values():
        dates = sorted(d for d in found if d is not None) or [None]
        want += [(*offer_tuple(found[date]), end) for date, end in zip(dates, [*dates[1:], None])]
    rows = history_jobs.build_offer_history(spark, tables)
    got = spark_rows(rows)
    assert Counter(got) == Counter(want), diff(got, want)
    rebuilt = payload_rows(loaders.rebuild_offers_from_dumps(spark, tables))
    assert Counter(spark_rows(history.current_offers(rows))) == Counter(rebuilt)


def test_repeated_records_leave_the_history_alone(spark):
    rows = offers(spark, *[{"title": "T", "company": "C", "location": "", "category": "c", "date_add": d, "link": str(i)} for i, d in enumerate([day(2), None, day(1), day(2), day(3)])])
    batch = rows.withColumn("arrival", F.struct("id")).drop("id")
    again = batch.withColumn("arrival", F.struct((F.col("arrival.id") + 100).alias("id")))
    found = history.offer_history(batch.unionByName(again)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.link) for r in found] == [(day(1), day(2), "2"), (day(2), day(3), "0"), (day(3), None, "4")]
    undated = history.offer_history(batch.where("date_add is null")).collect()
    assert [(r.valid_from, r.valid_to, r.link) for r in undated] == [(None, None, "1")]
    assert [r.link for r in history.offers_at(history.offer_history(batch), F.lit(day(2, 15)).cast("timestamp_ntz")).collect()] == ["0"]


def test_salary_changes(spark):
    pay = lambda low, high, currency: {"from": Decimal(low), "to": high and Decimal(high), "currency": currency}
    salaries = [{"b2b": pay(100, 101, "pln")}, {"b2b": pay(150, 150, "PLN"), "permanent": pay(9, 9, "eur")}, {"b2b": pay(150, None, "pln"), "permanent": pay(9, 9, "usd")}, None]
    rows = offers(spark, *[{"title": "T", "company": "C", "location": "", "category": "c", "date_add": day(i), "salary": s} for i, s in enumerate(salaries, 1)])
    found = history.salary_changes(history.offer_history(rows.withColumn("arrival", F.struct("id")).drop("id")))
    assert sorted(tuple(r)[4:] for r in found.collect()) == [
        (day(2), "b2b", 100.0, 150.0, "PLN", "PLN", 1.5),
        (day(2), "permanent", None, 9.0, None, "EUR", None),
        (day(3), "b2b", 150.0, None, "PLN", None, None),
        (day(3), "permanent", 9.0, 9.0, "EUR", "USD", None),
        (day(4), "permanent", 9.0, None, "USD", None, None),
    ]


# ---------------------------------------------------------------- loads that meet or are taken back


def test_withdrawn_files_leave_no_trace(spark, sf001):
    files, stored = read_table(spark, sf001, "dump_files"), read_table(spark, sf001, "offer_store")
    paths = sorted(r.path for r in files.select("path").collect())
    faulty = paths[::3]
    run = new_run_dir(spark, "test_withdraw")
    before = {r.id: r.title for r in loaders.load_dumps(spark, files, stored, f"{run}/load", table_dir=f"{run}/offers").read().collect()}
    want = payload_rows(loaders.load_dumps(spark, files.where(~F.col("path").isin(faulty)), stored, f"{run}/other").read())
    for k, part in enumerate([faulty[:2], ["never/loaded.json"], faulty[2:]]):
        some = spark.createDataFrame([(p,) for p in part], "path string")
        rows = withdraw.withdraw_files(spark, some, stored, f"{run}/load", f"{run}/offers", f"{run}/withdrawal-{k}")
    got = payload_rows(rows)
    assert Counter(got) == Counter(want), diff(got, want)
    after = {r.id: r.title for r in rows.collect()}
    assert after.items() <= before.items() and len(after) < len(before)
    gone = [spark.read.parquet(complete_batches(spark, f"{run}/withdrawal-{k}/removed_offers")[0][1]).count() for k in range(3)]
    assert sum(gone) == len(before) - len(after) and gone[1] == 0
