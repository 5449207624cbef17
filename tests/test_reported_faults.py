"""Inputs that once gave wrong answers."""

import json
import os

import pytest
from pyspark.sql import functions as F

from offerlake.functions import html
from offerlake.functions.salary import rounded_mean
from offerlake.functions.timestamps import parse_day, parse_instant_utc
from offerlake.operators.filters import filter_date_range
from offerlake.operators.quality import salary_outliers
from offerlake.operators.records import file_facts, stage_records
from offerlake.plans import stream_jobs
from offerlake.schema import TABLE_SCHEMAS
from offerlake.sources import dumps
from offerlake.streaming.months import MonthCountSink


def test_stray_newline_and_impossible_offset_give_null(spark):
    texts = ["2023-01-01T10:00:00Z\n", "2023-01-01T10:00:00+99:99", "2023-01-01T10:00:00+02:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_instant_utc(F.col("t")).cast("string")).collect()
    assert [r[0] for r in rows] == [None, None, "2023-01-01 08:00:00"]


def test_last_day_is_a_bound_and_a_week_date_is_not(spark):
    rows = spark.sql("select timestamp_ntz'9999-12-31 23:00:00' as date_add")
    assert filter_date_range(rows, date_to="9999-12-31").count() == 1
    with pytest.raises(ValueError):
        parse_day("2023-W01-1", "date_from")


def test_mean_is_rounded_once(spark):
    # 199,999 midpoints of 10,000 and one of 109,999 have a mean of 10,000.499995.
    mids = spark.range(200_000).select(F.when(F.col("id") == 0, 109_999).otherwise(10_000).cast("decimal(20,0)").alias("m"))
    assert mids.agg(rounded_mean(F.col("m"))).first()[0] == 10_000
    halves = spark.createDataFrame([(1,), (2,)], "m int")
    assert halves.agg(rounded_mean(F.col("m"))).first()[0] == 2
    assert halves.limit(0).agg(rounded_mean(F.col("m"))).first()[0] is None


def test_outlier_among_equal_salaries(spark):
    pay = lambda x: {"b2b": (x, x, "pln")}
    rows = [(i, "senior", "java", pay(9_000_000 if i == 20 else 10_000)) for i in range(21)]
    kind = "id long, experience string, category string, salary map<string,struct<`from`:int,`to`:int,currency:string>>"
    assert [r.id for r in salary_outliers(spark.createDataFrame(rows, kind)).collect()] == [20]


def test_text_around_a_bare_angle_bracket_is_one_node():
    page = html.parse("<p>Saved from https://a.example/x?a<3 b</p>")
    assert "Saved from https://a.example/x?a<3 b" in [str(s) for s in html.iter_strings(page)]


def test_only_whole_json_arrays_are_read(spark):
    good = {
        '[{"id":"a","id":"b"},null,{"id":"c"}]': ['{"id":"b"}', "null", '{"id":"c"}'],
        ' \n["12","abc",12,[1]]\n ': ['"12"', '"abc"', "12", "[1]"],
        "[]": [],
        # One body of more than 16 MB.
        json.dumps(["x" * 1000, "12"] * 9000): [json.dumps("x" * 1000), '"12"'] * 9000,
    }
    bad = ['[{"id":"a"},', '[{"id":"a"}] oops [2]', "[1][2]", "[1],[2]", "[1]]", "[1],0]", "[NaN]", "[{'id':1}]", '{"id":"a"}', "null", "12", "", " ", "[1,]", '[{"id":1}] // end']
    # The same faults behind as many good records as make a body long.
    bad += [json.dumps(["x" * 1000] * 17_000) + " oops", "[NaN," + json.dumps(["x" * 1000] * 17_000)[1:]]
    bodies = [*good, *bad]
    files = spark.createDataFrame([(f"{i}.json", None, b) for i, b in enumerate(bodies)], "path string, modified_at timestamp_ntz, body string")
    found = {i: [] for i in range(len(bodies))}
    for path, _, record in sorted(dumps.scan_json_dumps(files).collect()):
        found[int(path.removesuffix(".json"))].append(record)
    assert [found[i] for i in range(len(bodies))] == [*good.values(), *([] for _ in bad)]
    facts = {r.path: r.readable for r in file_facts(stage_records(files)).collect()}
    assert [facts[f"{i}.json"] for i in range(len(bodies))] == [True] * len(good) + [False] * len(bad)


def test_streams_read_tables_of_several_files(spark, sf0001, tmp_path):
    table = spark.read.schema(TABLE_SCHEMAS["dump_files"]).parquet(os.path.join(sf0001, "dump_files.parquet"))
    table.repartition(3).write.parquet(str(tmp_path / "dump_files.parquet"))
    parts, whole = (sorted(map(tuple, stream_jobs.stream_offers_by_month(spark, d).collect()), key=str) for d in (str(tmp_path), sf0001))
    assert parts == whole and parts


def test_replayed_batch_counts_once(spark, tmp_path):
    moves = spark.createDataFrame([("2023-01", 5)], "year_month string, delta int")
    for batch in (0, 0, 1, 1):
        MonthCountSink(spark, str(tmp_path))(moves, batch)
    assert [tuple(r) for r in MonthCountSink(spark, str(tmp_path)).result().collect()] == [("2023-01", 10)]
