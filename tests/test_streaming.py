"""Streaming jobs equal their batch counterparts; batches replay without double counting."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerlake.plans import loaders, stream_jobs
from offerlake.operators import reports
from offerlake.session import new_run_dir
from offerlake.sources.tables import read_table
from offerlake.streaming.dumps import DumpStreamMerger
from tests import merge_model as MM
from tests.compare import diff, spark_rows
from tests.test_merge import model_rows, payload_rows


def _stream_model(tables):
    recs = [r for r in MM.M.records(tables) if r[4] is None]
    recs.sort(key=lambda r: (r[1], r[0], r[2]))
    return [o for _, _, _, _, _, o in recs]


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_stream_load_json_dumps(spark, request, where):
    tables = request.getfixturevalue(where)
    got = payload_rows(stream_jobs.stream_load_json_dumps(spark, tables))
    want = model_rows(MM.merge(MM.stored_rows(tables), _stream_model(tables)))
    assert Counter(got) == Counter(want), diff(got, want)


def test_stream_offers_by_month(spark, sf001):
    got = spark_rows(stream_jobs.stream_offers_by_month(spark, sf001))
    want = spark_rows(reports.offers_by_month(loaders.rebuild_offers_from_dumps(spark, sf001)))
    assert Counter(got) == Counter(want)


def test_split_batches_and_replay(spark, sf001):
    files = read_table(spark, sf001, "dump_files")
    cut = files.agg(F.percentile_approx("modified_at", 0.5)).first()[0]
    early, late = files.where(F.col("modified_at") <= cut), files.where(F.col("modified_at") > cut)
    stored = read_table(spark, sf001, "offer_store")
    merger = DumpStreamMerger(spark, new_run_dir(spark, "test_stream_split"), stored=stored)
    merger(early, 0)
    merger(late, 1)
    versions = merger.table.versions()
    merger(late, 1)  # a replayed batch is skipped
    merger(files, 2)  # files seen before are ignored
    assert merger.table.versions()[: len(versions)] == versions
    got = payload_rows(merger.table.read())
    want = model_rows(MM.merge(MM.stored_rows(sf001), _stream_model(sf001)))
    assert Counter(got) == Counter(want), diff(got, want)


def test_month_counts_over_several_batches_and_restart(spark, sf001):
    import duckdb

    from offerlake.schema import DUMP_FILES
    from offerlake.streaming import months
    from offerlake.streaming.sources import run_available

    folder = new_run_dir(spark, "test_month_stream")
    landing = f"{folder}/landing"
    import os

    os.makedirs(landing)
    con = duckdb.connect()
    files = con.sql(f"SELECT path FROM '{sf001}/dump_files.parquet' ORDER BY modified_at, path").fetchall()
    thirds = [files[i::3] for i in range(3)]
    for i, part in enumerate(thirds):
        names = ", ".join("'" + p[0].replace("'", "''") + "'" for p in part) or "''"
        con.sql(f"COPY (SELECT * FROM '{sf001}/dump_files.parquet' WHERE path IN ({names})) "
                f"TO '{landing}/dumps-{i}.parquet' (FORMAT PARQUET)")

    def run():
        stream = spark.readStream.schema(DUMP_FILES).option("maxFilesPerTrigger", 1).parquet(landing)
        sink = months.MonthCountSink(spark, folder)
        moves = months.month_moves(months.keyed_records(stream))
        run_available(moves.writeStream.foreachBatch(sink).option("checkpointLocation", f"{folder}/checkpoint"))
        return sink

    sink = run()
    assert len(sink.counts.versions()) == 3
    want = spark_rows(reports.offers_by_month(loaders.rebuild_offers_from_dumps(spark, sf001)))
    assert Counter(spark_rows(sink.result())) == Counter(want)
    again = run()
    assert len(again.counts.versions()) == 3
    assert Counter(spark_rows(again.result())) == Counter(want)


def test_batch_stopped_midway_replays_to_the_same_table(spark, sf001, monkeypatch):
    from offerlake.streaming import dumps as stream_dumps

    files = read_table(spark, sf001, "dump_files")
    stored = read_table(spark, sf001, "offer_store")
    merger = DumpStreamMerger(spark, new_run_dir(spark, "test_stream_stop"), stored=stored)
    real = stream_dumps.batches.write_batch

    def stop_before_paths(df, root, batch_id, fmt="parquet"):
        if root.endswith("loaded_paths"):
            raise RuntimeError("stopped")
        return real(df, root, batch_id, fmt)

    monkeypatch.setattr(stream_dumps.batches, "write_batch", stop_before_paths)
    with pytest.raises(RuntimeError):
        merger(files, 0)
    monkeypatch.setattr(stream_dumps.batches, "write_batch", real)
    merger(files, 0)
    got = payload_rows(merger.table.read())
    want = model_rows(MM.merge(MM.stored_rows(sf001), _stream_model(sf001)))
    assert Counter(got) == Counter(want), diff(got, want)
    rejected = sum(1 for r in MM.M.records(sf001) if r[4] is not None)
    assert merger.quarantine().count() == rejected
