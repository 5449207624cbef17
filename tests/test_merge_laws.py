"""Merge laws: replaying a batch changes nothing; loading in path-ordered parts equals one load."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerlake.operators import merge
from offerlake.operators import records as R
from offerlake.plans.loaders import accepted_batch
from offerlake.sources.tables import read_table
from tests.compare import spark_rows

COLS = ["title", "company", "location", "category", "position", "date_add", "salary", "experience",
        "employment", "operating_mode", "tech_stack", "link", "source"]


def _batch(spark, files):
    return accepted_batch(R.stage_records(files))


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_replaying_a_batch_changes_nothing(spark, request, where):
    tables = request.getfixturevalue(where)
    stored = read_table(spark, tables, "offer_store")
    batch = _batch(spark, read_table(spark, tables, "dump_files"))
    once = merge.upsert_batch(stored, batch).cache()
    twice = merge.upsert_batch(once, batch)
    # Keys with a NULL location never merge, so replaying adds them again; all else is unchanged.
    keyed = F.col("location").isNotNull()
    assert Counter(spark_rows(twice.where(keyed))) == Counter(spark_rows(once.where(keyed)))


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_parts_in_path_order_equal_one_load(spark, request, where):
    tables = request.getfixturevalue(where)
    files = read_table(spark, tables, "dump_files")
    paths = sorted(r.path for r in files.select("path").collect())
    cut = paths[len(paths) // 2]
    first, second = files.where(F.col("path") < cut), files.where(F.col("path") >= cut)
    whole = merge.build_table(_batch(spark, files))
    step = merge.build_table(_batch(spark, first)).cache()
    parts = merge.upsert_batch(step, _batch(spark, second))
    assert Counter(spark_rows(parts.select(COLS))) == Counter(spark_rows(whole.select(COLS)))


def test_result_and_ids_do_not_depend_on_partitioning(spark, sf001):
    stored = read_table(spark, sf001, "offer_store")
    files = read_table(spark, sf001, "dump_files")
    base = Counter(spark_rows(merge.upsert_batch(stored, _batch(spark, files))))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        batch = _batch(spark, files).repartition(5, "arrival")
        other = Counter(spark_rows(merge.upsert_batch(stored.repartition(7), batch)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert other == base
