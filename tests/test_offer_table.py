"""The lasting offer table: loads that build on each other, and loads that were stopped."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerlake.plans import loaders
from offerlake.session import new_run_dir
from offerlake.sources.batches import complete_batches
from offerlake.sources.bucketed import BucketedTable
from offerlake.sources.tables import read_table
from tests import merge_model as MM
from tests.compare import diff
from tests.test_merge import payload_rows

SITES = ("hireloop.example", "stackjobs.example")


@pytest.mark.parametrize("stop_after", [False, True])
def test_stopped_load_resumes_and_the_next_builds_on_it(spark, sf001, monkeypatch, stop_after):
    run = new_run_dir(spark, "test_resume")
    files, stored = read_table(spark, sf001, "dump_files"), read_table(spark, sf001, "offer_store")
    paths = sorted(r.path for r in files.select("path").collect())
    middle = paths[len(paths) // 2]
    first, second = files.where(F.col("path") < middle), files.where(F.col("path") >= middle)
    real = BucketedTable.commit

    def stopped(table, *args, **kwargs):
        if stop_after:
            real(table, *args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(BucketedTable, "commit", stopped)
        with pytest.raises(InterruptedError):
            loaders.load_dumps(spark, first, stored, f"{run}/one", table_dir=f"{run}/table")
    loaders.load_dumps(spark, first, stored, f"{run}/one", table_dir=f"{run}/table")
    table = loaders.load_dumps(spark, second, stored, f"{run}/two", table_dir=f"{run}/table")
    assert table.versions() == [1, 2]
    got, want = payload_rows(table.read()), payload_rows(loaders.upsert_batch(spark, sf001))
    assert Counter(got) == Counter(want), diff(got, want)


def test_load_lists_rejected_records_and_unreadable_files(spark, sf001):
    run = new_run_dir(spark, "test_rejects")
    loaders.load_dumps(spark, read_table(spark, sf001, "dump_files"), None, run)
    read = lambda name: spark.read.parquet(complete_batches(spark, f"{run}/{name}")[0][1]).collect()
    accepted = Counter(path for path, _, _ in MM.batch_rows(sf001))
    bodies = {path: MM.M.parse_records(body) for path, _, body in MM.M.load_files(sf001) if path.endswith(".json")}
    rejected = Counter(r.path for r in read("quarantine"))
    assert rejected and all(r.reason for r in read("quarantine"))
    assert rejected == Counter({path: len(body) - accepted[path] for path, body in bodies.items() if body and len(body) > accepted[path]})
    assert {r.path for r in read("unreadable_files")} == {path for path, body in bodies.items() if body is None}
