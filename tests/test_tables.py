"""Table writes, snapshots, pruning, JSON round trips and per-key version statistics."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerlake.plans import dump_records, loaders
from tests import dump_model as M
from tests.compare import canon, diff, duck_rows, spark_rows

WHERE = ["sf001", "odd"]


@pytest.mark.parametrize("where", WHERE)
@pytest.mark.parametrize(
    "job,sql",
    [
        (loaders.prune_older_duplicates, loaders.PRUNE_OLDER_DUPLICATES_SQL),
        (loaders.filtered_snapshot, loaders.FILTERED_SNAPSHOT_SQL),
        (loaders.write_offers, loaders.WRITE_OFFERS_SQL),
    ],
)
def test_against_sql(spark, request, where, job, sql):
    tables = request.getfixturevalue(where)
    got, want = spark_rows(job(spark, tables)), duck_rows(tables, sql)
    assert Counter(got) == Counter(want), diff(got, want)


@pytest.mark.parametrize("where", WHERE)
def test_json_columns_roundtrip(spark, request, where):
    tables = request.getfixturevalue(where)
    rt = loaders.json_columns_roundtrip(spark, tables)
    stored = spark.read.parquet(f"{tables}/offer_store.parquet").select("id", "salary", "tech_stack")
    rows = rt.join(stored, "id").collect()
    assert len(rows) == stored.count()
    for r in rows:
        assert canon(r.salary_back) == canon(r.salary)
        assert canon(r.tech_stack_back) == canon(r.tech_stack)
        assert (r.salary_json is None) == (r.salary is None)


def test_quoted_bounds_read_back(spark):
    df = spark.createDataFrame([('{"b2b": {"from": "10000", "to": 15000.5, "currency": "pln"}}',)], "t string")
    row = df.select(loaders.salary_from_json(F.col("t")).alias("s")).first()
    assert (float(row.s["b2b"]["from"]), float(row.s["b2b"]["to"])) == (10000.0, 15000.5)


@pytest.mark.parametrize("where", WHERE)
def test_offer_version_stats(spark, request, where):
    tables = request.getfixturevalue(where)
    stats = {}
    for p, _, _, _, why, o in M.records(tables):
        if why is not None:
            continue
        k = (o["title"], o["company"], o["location"], o["category"])
        s = stats.setdefault(k, [0, set(), set()])
        s[0] += 1
        s[1].add(p)
        if o["date_add"] is not None:
            s[2].add(o["date_add"])
    want = [k + (n, len(files), len(dates), min(dates) if dates else None, max(dates) if dates else None)
            for k, (n, files, dates) in stats.items()]
    got = spark_rows(dump_records.offer_version_stats(spark, tables))
    assert Counter(got) == Counter(want), diff(got, want)


def test_adhoc_sql(spark, sf001):
    rows = loaders.adhoc_sql(spark, sf001, "SELECT count(*) AS n FROM offer_store").collect()
    assert rows[0].n == spark.read.parquet(f"{sf001}/offer_store.parquet").count()
    with pytest.raises(Exception):
        loaders.adhoc_sql(spark, sf001, "SELECT no_such_column FROM offer_store").collect()
