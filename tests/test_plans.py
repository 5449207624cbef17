"""Plan checks: pushdown and pruning reach the scan, reports stay in the JVM, no funnel to one task."""

import pytest

from offerlake.operators import filters, merge, reports
from offerlake.plans import dump_records, loaders, offer_reports
from offerlake.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_push_down_and_prune(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    offers = read_table(spark, sf001, "offer_store")
    chosen = filters.filter_offers(offers, date_from="2022-01-01", date_to="2023-06-30",
                                   operating_modes=["remote"])
    text = plan(reports.count_by(chosen, "location"))
    pushed = text[text.index("PushedFilters: [") :].split("]", 1)[0]
    assert "GreaterThanOrEqual(date_add" in pushed and "LessThan(date_add" in pushed
    assert "In(operating_mode" in pushed or "EqualTo(operating_mode" in pushed
    assert "ReadSchema: struct<location:string,date_add:timestamp_ntz,operating_mode:string>" in text


@pytest.mark.parametrize(
    "job",
    [offer_reports.avg_salary, offer_reports.technology_levels, offer_reports.offers_by_month,
     offer_reports.salary_by_technology, offer_reports.top_technologies],
)
def test_reports_have_no_python_stage(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "job",
    [loaders.upsert_batch, loaders.upsert_outcomes, loaders.upsert_by_link,
     loaders.prune_older_duplicates, offer_reports.avg_salary, offer_reports.technology_levels,
     dump_records.offer_version_stats, dump_records.reject_reason_counts],
)
def test_no_single_partition_exchange(spark, sf001, job):
    assert "SinglePartition" not in plan(job(spark, sf001))


def test_merge_aggregates_before_the_shuffle(spark, sf001):
    stored = read_table(spark, sf001, "offer_store")
    text = plan(merge.upsert_batch(stored, loaders._batch(spark, sf001)))
    assert "partial_min_by" in text
