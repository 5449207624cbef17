"""Salary outliers against a plain-Python robust z-score; hiring trend against DuckDB."""

import math
from collections import Counter

import duckdb
import pytest

from offerlake.plans import offer_reports as R
from tests.compare import duck_rows, spark_rows


def lower_median(xs):
    xs = sorted(xs)
    return xs[math.ceil(len(xs) / 2) - 1]


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_salary_outliers(spark, request, where):
    tables = request.getfixturevalue(where)
    rows = duckdb.connect().sql(f"""
        SELECT id, experience, category, upper(salary['b2b'].currency) AS cur,
               salary['b2b']."from" AS f, salary['b2b']."to" AS t
        FROM '{tables}/offer_store.parquet'
        WHERE salary['b2b']."from" IS NOT NULL AND salary['b2b']."to" IS NOT NULL
          AND salary['b2b'].currency IS NOT NULL""").fetchall()
    groups = {}
    for i, e, c, cur, f, t in rows:
        f, t = float(f), float(t)
        mid = math.floor((f + t) / 2) if f.is_integer() and t.is_integer() else math.floor((f + t) / 2 + 0.5)
        groups.setdefault((e, c, cur), []).append((i, float(mid)))
    want = set()
    for members in groups.values():
        xs = [x for _, x in members]
        med = lower_median(xs)
        mad = lower_median([abs(x - med) for x in xs])
        spread = mad / 0.6745 if mad > 0 else 1.253314 * sum(abs(x - med) for x in xs) / len(xs)
        want |= {i for i, x in members if spread > 0 and abs(x - med) / spread > 3.5}
    got = {r.id for r in R.salary_outliers(spark, tables).collect()}
    assert got == want


def test_company_hiring_trend(spark, sf001):
    got = spark_rows(R.company_hiring_trend(spark, sf001))
    assert Counter(got) == Counter(duck_rows(sf001, R.COMPANY_HIRING_TREND_SQL))
