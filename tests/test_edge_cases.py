"""Edge cases on small rows built here (offers and records are made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.operators import filters, merge, reports
from offerlake.operators import records as R
from offerlake.schema import OFFER, PAYLOAD_COLUMNS
from offerlake.sources import dumps

D = dt.datetime


def offer(i, title="Dev", location="warszawa", date=None, salary=None, link=None, tech=None,
          experience="mid", position=None, category="python"):
    return (i, title, "ACME", location, category, position, date, salary, experience, "b2b",
            "remote", tech, link, "hireloop.example")


def batch(spark, rows):
    """Offers without ids as a merge batch, arriving in list order."""
    schema = T.StructType(OFFER.fields + [T.StructField("seq", T.IntegerType())])
    df = spark.createDataFrame([offer(0, **r) + (i,) for i, r in enumerate(rows)], schema)
    return df.select(*PAYLOAD_COLUMNS, F.struct(F.lit("f.json").alias("path"),
                                                F.col("seq").alias("pos")).alias("arrival"))


def empty(spark):
    return spark.createDataFrame([], OFFER)


def test_newer_row_wins_whole_payload_even_with_null_salary(spark):
    stored = spark.createDataFrame([offer(1, date=D(2023, 1, 1), salary={"b2b": (Decimal(1), Decimal(2), "pln")})], OFFER)
    out = merge.upsert_batch(stored, batch(spark, [dict(date=D(2023, 2, 1))])).collect()
    assert len(out) == 1 and out[0].id == 1 and out[0].salary is None and out[0].date_add == D(2023, 2, 1)


@pytest.mark.parametrize("dates", [(D(2023, 1, 1), D(2023, 1, 1)), (None, None)])
def test_ties_keep_first_arrival(spark, dates):
    rows = [dict(date=dates[0], link="first"), dict(date=dates[1], link="second")]
    out = merge.upsert_batch(empty(spark), batch(spark, rows)).collect()
    assert [r.link for r in out] == ["first"]


@pytest.mark.parametrize("order", [(None, D(2023, 1, 1)), (D(2023, 1, 1), None)])
def test_dated_row_beats_undated(spark, order):
    rows = [dict(date=order[0], link="a"), dict(date=order[1], link="b")]
    out = merge.upsert_batch(empty(spark), batch(spark, rows)).collect()
    assert len(out) == 1 and out[0].date_add == D(2023, 1, 1)


def test_null_locations_never_merge_but_empty_ones_do(spark):
    nulls = merge.upsert_batch(empty(spark), batch(spark, [dict(location=None)] * 2)).collect()
    blanks = merge.upsert_batch(empty(spark), batch(spark, [dict(location="")] * 2)).collect()
    assert len(nulls) == 2 and len({r.id for r in nulls}) == 2
    assert len(blanks) == 1


def test_outcomes_days_1_5_3_5(spark):
    rows = [dict(date=D(2023, 1, d)) for d in (1, 5, 3, 5)]
    out = merge.upsert_outcomes(empty(spark), batch(spark, rows)).orderBy("pos").collect()
    assert [r.outcome for r in out] == ["inserted", "updated", "ignored", "ignored"]


def test_link_merge_replaces_title(spark):
    stored = spark.createDataFrame([offer(7, title="Old", date=D(2023, 1, 1), link="https://x.example/1")], OFFER)
    out = merge.upsert_by_link(stored, batch(spark, [dict(title="New", date=D(2023, 2, 1), link="https://x.example/1")])).collect()
    assert [(r.id, r.title) for r in out] == [(7, "New")]


def test_prune_keeps_all_tied_newest_and_drop_nulls(spark):
    rows = [offer(i, date=D(2023, 1, d), link="l") for i, d in ((1, 1), (2, 5), (3, 5))] + [offer(4, title="Solo", link=None)]
    df = spark.createDataFrame(rows, OFFER)
    assert sorted(r.id for r in merge.prune_older_duplicates(df).collect()) == [2, 3, 4]
    assert sorted(r.id for r in merge.prune_older_duplicates(df, drop_nulls=True).collect()) == [2, 3]


def test_day_bounds_are_inclusive_and_validated(spark):
    df = spark.createDataFrame([offer(1, date=D(2023, 1, 31, 23, 59, 59)), offer(2, date=None)], OFFER)
    assert [r.id for r in filters.filter_date_range(df, date_to="2023-01-31").collect()] == [1]
    assert len(filters.filter_date_range(df).collect()) == 2
    with pytest.raises(ValueError):
        filters.filter_date_range(df, date_from="soon")


def test_positions_filter_tests_position_and_empty_lists_do_nothing(spark):
    df = spark.createDataFrame([offer(1, position="lead", location="lead"), offer(2, position=None)], OFFER)
    assert [r.id for r in filters.filter_offers(df, positions=["lead"], categories=[]).collect()] == [1]
    df2 = spark.createDataFrame([offer(3, position=None, location="lead")], OFFER)
    assert filters.filter_offers(df2, positions=["lead"]).count() == 0


def test_midpoint_rounding_and_currency_case(spark):
    rows = [offer(1, salary={"b2b": (Decimal(10000), Decimal(15001), "pln")}),
            offer(2, experience="senior", salary={"b2b": (Decimal(12500), Decimal(12500), "pln")}),
            offer(3, experience="senior", salary={"b2b": (Decimal(12501), Decimal(12501), "PLN")}),
            offer(4, experience="junior", salary={"mandate_contract": (Decimal(1), Decimal(2), "pln")}),
            offer(5, experience="junior", salary={"b2b": (Decimal(1), None, "pln")})]
    got = {(r.experience, r.currency): r.avg_b2b_salary for r in reports.avg_salary(spark.createDataFrame(rows, OFFER)).collect()}
    assert got == {("mid", "PLN"): 12500.0, ("senior", "PLN"): 12501.0}


def test_technology_names_are_case_sensitive(spark):
    rows = [offer(1, tech={"Python": 3}), offer(2, tech={"Python": 4}), offer(3, tech={"python": 3}), offer(4, tech={})]
    got = {(r.technology, r.skill_level): r.total_for_tech
           for r in reports.technology_levels(spark.createDataFrame(rows, OFFER)).collect()}
    assert got == {("Python", 3): 2, ("Python", 4): 2, ("python", 3): 1}


def test_top_cut_ties_break_by_name(spark):
    rows = [offer(i, location=loc) for i, loc in enumerate(["b", "a", "c", "c"])]
    top = reports.top_by_count(spark.createDataFrame(rows, OFFER), "location", 2).collect()
    assert [(r.rank, r.location) for r in top] == [(1, "c"), (2, "a")]


def test_record_rules(spark):
    # Made-up dump records covering the reject reasons and normalization details.
    body = ('[{"title": "A", "company_name": "C", "city": "Łódź", "published_at": "2023-01-01T12:00:00.000+02:00",'
            ' "employment_types": [{"type": "B2B", "salary": {"from": "10000", "to": 15000, "currency": "pln"}},'
            ' {"type": "b2b", "salary": {"from": 1, "to": 2, "currency": "eur"}}],'
            ' "skills": [{"name": "Go", "level": "3"}, {"name": "Go", "level": 5}]},'
            ' {"title": "B", "company_name": "C", "city": null},'
            ' {"title": null, "company_name": "C"},'
            ' {"company_name": "C"},'
            ' {"title": "D", "company_name": "C", "skills": [{"name": "X"}]},'
            ' {"title": "E", "company_name": "C", "employment_types": [{"type": null}]}]')
    files = spark.createDataFrame([("d/a.json", D(2023, 1, 1), body), ("d/b.json", D(2023, 1, 1), "[]"),
                                   ("d/c.json", D(2023, 1, 1), '[{"title": "x"'), ("d/x.JSON", D(2023, 1, 1), "[]")],
                                  "path string, modified_at timestamp_ntz, body string")
    recs = R.classify(dumps.scan_records(files)).orderBy("pos").collect()
    assert [r.reason for r in recs] == [None, "null_field", None, "missing_key", "bad_skill", "null_contract_type"]
    first = R.normalize(dumps.scan_records(files)).orderBy("pos").first()
    assert first.location == "łódź" and first.date_add == D(2023, 1, 1, 10, 0, 0)
    assert first.employment == "b2b, b2b" and first.tech_stack == {"Go": 5}
    assert {k: (float(v["from"]), v["currency"]) for k, v in first.salary.items()} == {"B2B": (10000.0, "pln"), "b2b": (1.0, "eur")}
    assert first.link == "https://hireloop.example/job-offer/"
    staged = {r.path: r for r in R.file_facts(R.stage_records(files)).collect()}
    assert set(staged) == {"d/a.json", "d/b.json", "d/c.json"}
    assert (staged["d/b.json"].readable, staged["d/b.json"].n_records, staged["d/b.json"].file_reason) == (True, 0, None)
    assert (staged["d/c.json"].readable, staged["d/c.json"].file_reason) == (False, "unreadable_file")
    assert staged["d/a.json"].file_reason == "null_field"
    assert staged["d/a.json"].n_accepted == 1


def test_bound_and_level_value_rules(spark):
    # Made-up records: bounds and levels in every JSON shape.
    body = ('[{"title": "A", "company_name": "C", "employment_types": ['
            '{"type": "a", "salary": {"from": "10000", "to": 12.5, "currency": "pln"}},'
            '{"type": "b", "salary": {"from": "12.5", "to": true, "currency": "pln"}},'
            '{"type": "c", "salary": {"from": "abc", "to": 1e3, "currency": null}}],'
            ' "skills": [{"name": "a", "level": 3}, {"name": "b", "level": "4"}, {"name": "c", "level": 2.5},'
            ' {"name": "d", "level": "high"}, {"name": "e", "level": true}]}]')
    files = spark.createDataFrame([("d/a.json", D(2023, 1, 1), body)], "path string, modified_at timestamp_ntz, body string")
    row = R.normalize(dumps.scan_records(files)).first()
    bounds = {k: (None if v["from"] is None else float(v["from"]), None if v["to"] is None else float(v["to"]))
              for k, v in row.salary.items()}
    assert bounds == {"a": (10000.0, 12.5), "b": (None, None), "c": (None, 1000.0)}
    assert row.tech_stack == {"a": 3, "b": 4, "c": None, "d": None, "e": None}
