"""Estimates against exact brute-force values, within their stated tolerances."""

import math

import duckdb
import pytest

from offerlake.plans import offer_reports as R


def exact_quantile(xs, q):
    xs = sorted(xs)
    return xs[max(math.ceil(q * len(xs)) - 1, 0)]


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_salary_quantiles(spark, request, where):
    tables = request.getfixturevalue(where)
    rows = duckdb.connect().sql(f"""
        SELECT experience, upper(salary['b2b'].currency), salary['b2b']."from", salary['b2b']."to"
        FROM '{tables}/offer_store.parquet'
        WHERE salary['b2b']."from" IS NOT NULL AND salary['b2b']."to" IS NOT NULL
          AND salary['b2b'].currency IS NOT NULL""").fetchall()
    groups = {}
    for e, cur, f, t in rows:
        f, t = float(f), float(t)
        mid = math.floor((f + t) / 2) if f.is_integer() and t.is_integer() else math.floor((f + t) / 2 + 0.5)
        groups.setdefault((e, cur), []).append(mid)
    got = {(r.experience, r.currency): r for r in R.approx_salary_quantiles(spark, tables).collect()}
    assert set(got) == set(groups)
    for k, xs in groups.items():
        assert got[k].midpoints == len(xs)
        for q, est in ((0.5, got[k].p50), (0.9, got[k].p90)):
            assert abs(est - exact_quantile(xs, q)) <= 0.02 * abs(exact_quantile(xs, q))


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_distinct_companies(spark, request, where):
    tables = request.getfixturevalue(where)
    exact = dict(duckdb.connect().sql(
        f"SELECT strftime(date_add, '%Y-%m'), count(DISTINCT company) FROM '{tables}/offer_store.parquet' GROUP BY 1"
    ).fetchall())
    got = {r.year_month: r.companies for r in R.approx_distinct_companies_by_month(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_frequent_technologies(spark, request, where):
    tables = request.getfixturevalue(where)
    con = duckdb.connect()
    total = con.sql(f"SELECT count(*) FROM '{tables}/offer_store.parquet'").fetchall()[0][0]
    counts = dict(con.sql(
        f"SELECT t, count(*) FROM (SELECT unnest(map_keys(tech_stack)) t FROM '{tables}/offer_store.parquet') GROUP BY 1"
    ).fetchall())
    got = {r.technology: r.offers for r in R.approx_technology_counts(spark, tables).collect()}
    assert {t for t, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[t] >= 0.005 * total and abs(n - counts[t]) <= 0.02 * counts[t] for t, n in got.items())
