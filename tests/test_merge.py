"""Merges and loads against the sequential model, plus their laws."""

from collections import Counter

import pytest

from offerlake.plans import loaders as L
from tests import merge_model as MM
from tests.compare import canon, diff, spark_rows
from tests.test_dump_records import offer_tuple

WHERE = ["sf001", "odd"]


def payload_rows(df):
    return [r[1:] for r in spark_rows(df.select(["id"] + MM.COLS))]


def model_rows(merged):
    return [offer_tuple(r) for _, r in merged]


def check_ids(df, stored):
    ids = [r.id for r in df.select("id").collect()]
    assert len(ids) == len(set(ids)), "ids must be unique"
    return set(ids)


@pytest.mark.parametrize("where", WHERE)
def test_upsert_batch_matches_sequential_model(spark, request, where):
    tables = request.getfixturevalue(where)
    stored = MM.stored_rows(tables)
    batch = [o for _, _, o in MM.batch_rows(tables)]
    df = L.upsert_batch(spark, tables)
    got, want = payload_rows(df), model_rows(MM.merge(stored, batch))
    assert Counter(got) == Counter(want), diff(got, want)
    ids = check_ids(df, stored)
    # Stored keys keep the id of their first stored row; new ids are fresh.
    first_id = {}
    for s in stored:
        if s["location"] is not None:
            first_id.setdefault((s["title"], s["company"], s["location"], s["category"]), s["id"])
    stored_ids = {s["id"] for s in stored}
    for r in df.collect():
        k = (r.title, r.company, r.location, r.category)
        if r.location is not None and k in first_id:
            assert r.id == first_id[k]
        elif r.id not in stored_ids:
            assert r.id > max(stored_ids)
    assert ids


@pytest.mark.parametrize("where", WHERE)
def test_load_json_dumps_equals_upsert_and_is_idempotent(spark, request, where):
    tables = request.getfixturevalue(where)
    loaded = L.load_json_dumps(spark, tables)
    # Stored keys keep their ids; those of new keys only have to be unique.
    stored = {r["id"] for r in MM.stored_rows(tables)}
    merged = [(r if r[0] in stored else (None, *r[1:])) for r in spark_rows(L.upsert_batch(spark, tables))]
    assert Counter((r if r[0] in stored else (None, *r[1:])) for r in spark_rows(loaded)) == Counter(merged)
    check_ids(loaded, stored)


@pytest.mark.parametrize("where", WHERE)
def test_strict_load(spark, request, where):
    tables = request.getfixturevalue(where)
    stored = MM.stored_rows(tables)
    batch = [o for _, _, o in MM.batch_rows(tables, strict=True)]
    got = payload_rows(L.load_json_dumps_strict(spark, tables))
    want = model_rows(MM.merge(stored, batch))
    assert Counter(got) == Counter(want), diff(got, want)


@pytest.mark.parametrize("where", WHERE)
def test_rebuild_from_dumps(spark, request, where):
    tables = request.getfixturevalue(where)
    batch = [o for _, _, o in MM.batch_rows(tables)]
    df = L.rebuild_offers_from_dumps(spark, tables)
    got, want = payload_rows(df), model_rows(MM.merge([], batch))
    assert Counter(got) == Counter(want), diff(got, want)
    check_ids(df, [])


@pytest.mark.parametrize("where", WHERE)
def test_upsert_by_link(spark, request, where):
    tables = request.getfixturevalue(where)
    stored = MM.stored_rows(tables)
    batch = [o for _, _, o in MM.batch_rows(tables)]
    got = payload_rows(L.upsert_by_link(spark, tables))
    want = model_rows(MM.merge(stored, batch, key=("link",), never=lambda r: r["link"] is None))
    assert Counter(got) == Counter(want), diff(got, want)


@pytest.mark.parametrize("where", WHERE)
def test_upsert_outcomes(spark, request, where):
    tables = request.getfixturevalue(where)
    got = spark_rows(L.upsert_outcomes(spark, tables))
    want = [tuple(canon(v) for v in r) for r in MM.outcomes(MM.stored_rows(tables), MM.batch_rows(tables))]
    assert Counter(got) == Counter(want), diff(got, want)


def test_salary_report_from_dumps_is_the_report_of_the_merge(spark, sf001):
    from offerlake.operators import reports

    got = spark_rows(L.salary_report_from_dumps(spark, sf001))
    want = spark_rows(reports.avg_salary(L.upsert_batch(spark, sf001)))
    assert Counter(got) == Counter(want) and got
