"""Streaming jobs over the service's tables, run until the available input is drained.

Each job starts a Structured Streaming query with an available-now trigger
and a checkpoint in a fresh run folder, waits for it, then returns the final
state of its output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlake.session import new_run_dir
from offerlake.sources.tables import read_table
from offerlake.streaming import dumps, links, months, pages
from offerlake.streaming.sources import run_available, stream_table


def stream_load_json_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_load_json_dumps")
    stored = read_table(spark, tables_dir, "offer_store")
    merger = dumps.DumpStreamMerger(spark, out, stored=stored)
    files = stream_table(spark, tables_dir, "dump_files")
    run_available(dumps.stream_merge(files, merger, f"{out}/checkpoint"))
    return merger.table.read()


def stream_offers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_offers_by_month")
    files = stream_table(spark, tables_dir, "dump_files")
    sink = months.MonthCountSink(spark, out)
    moves = months.month_moves(months.keyed_records(files))
    run_available(
        moves.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/checkpoint")
    )
    return sink.result()


def stream_link_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_link_harvest")
    routed = links.routed_stream(stream_table(spark, tables_dir, "link_lines"))
    run_available(links.link_sink(routed, f"{out}/urls", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/urls")


def stream_extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_extract_pages")
    layouts = read_table(spark, tables_dir, "page_layouts")
    extracted = pages.extracted_stream(stream_table(spark, tables_dir, "saved_pages"), layouts)
    sink = pages.PageStreamSink(spark, out)
    run_available(
        extracted.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/checkpoint")
    )
    return sink.offers(extracted.schema)
