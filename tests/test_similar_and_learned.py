"""Offers like a given one, and selectors learned from pages of stored offers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from offerlake.operators import page_learning, similar
from offerlake.plans import market_jobs
from offerlake.schema import OFFER
from tests.compare import diff, duck_rows, same_multiset, spark_rows


def likes(spark, *rows):
    """Places of made-up offers: {id: [(similar id, similarity), ...]}."""
    offers = spark.createDataFrame([{"id": i, "company": "Ajax", "title": f"job {i}", **row} for i, row in enumerate(rows, 1)], OFFER)
    found = {}
    for row in similar.similar_offers(similar.technology_lists(offers)).orderBy("id", "place").collect():
        found.setdefault(row.id, []).append((row.similar_id, row.similarity))
        assert row.place == len(found[row.id])
    return found


# With 3, most offers list too much to be split into parts.
@pytest.mark.parametrize("where, most_split", [("sf001", 10), ("odd", 10), ("odd", 3)])
def test_similar_offers_equal_sql(spark, request, monkeypatch, where, most_split):
    monkeypatch.setattr(similar, "MOST_SPLIT", most_split)
    tables = request.getfixturevalue(where)
    got, want = spark_rows(market_jobs.similar_offers(spark, tables)), duck_rows(tables, similar.SIMILAR_OFFERS_SQL)
    assert got and same_multiset(got, want), diff(got, want)


def test_similar_offers_by_shared_technologies(spark):
    stacks = [{"Java": 1, "Spring": 2}, {"Java": 5, "Kotlin": 1, "Spring": 1}, {"java": 1}, None, {}]
    assert likes(spark, *({"tech_stack": stack} for stack in stacks)) == {1: [(2, 2 / 3)], 2: [(1, 2 / 3)]}


def test_copies_of_a_job_take_no_place(spark):
    java = {"tech_stack": {"Java": 1}}
    copies = [java | {"title": "same", "date_add": dt.datetime(2023, 1, day)} for day in range(1, 13)]
    found = likes(spark, *copies, java, java | {"experience": "mid"}, java | {"date_add": dt.datetime(2020, 1, 1)})
    assert found[1] == found[12] == [(15, 1.0), (13, 1.0)]
    assert found[13] == [(i, 1.0) for i in (12, 11, 10, 9, 8)] and 14 not in found


def test_long_lists_take_little_disk(spark, tmp_path):
    """Ten technologies have 1,023 parts; none of these may be shuffled."""
    names = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(12)), lambda n: F.concat(F.lit("tech"), F.pmod(F.hash("id", n), F.lit(60)))))
    lists = spark.range(2000).select("id", F.lit(None).cast("timestamp_ntz").alias("date_add"), F.col("id").alias("job"), F.lit("mid").alias("experience"), F.array_sort(F.slice(names, 1, 10)).alias("names"))
    lists.write.parquet(f"{tmp_path}/lists")

    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(i).getName(): files.apply(i).length() for i in range(files.size())}

    before = shuffled()
    assert similar.similar_offers(spark.read.parquet(f"{tmp_path}/lists")).count() == 10_000
    assert sum(size for name, size in shuffled().items() if name not in before) < 2000 * 4000


def test_no_offers_are_similar_to_nothing(spark):
    assert likes(spark, {"tech_stack": None}) == {}


def test_selectors_of_a_page():
    # A page made up for this test.
    html = '<div class="top bar"><h1>Dev</h1> at <a class="who">Ajax</a></div><a class="who">Other</a><p class="">none</p>'
    whole = [("div", name, "Dev", "Dev at Ajax") for name in ("bar", "top", "top bar")]
    assert sorted(page_learning.page_selectors(html, 20)) == [("a", "who", None, "Ajax"), *whole]
    assert sorted(page_learning.page_selectors(html, 4)) == [("a", "who", None, "Ajax"), *[(*row[:3], None) for row in whole]]
    assert page_learning.page_selectors("", 9) == []
