"""The bucketed offer table: what a write touches, and writers that get in each other's way."""

import threading
from collections import Counter

from pyspark.sql import functions as F

from offerlake.operators import merge
from offerlake.plans import loaders
from offerlake.schema import OFFER, PAYLOAD_COLUMNS
from offerlake.session import new_run_dir
from offerlake.sources import bucketed
from offerlake.sources.bucketed import BucketedTable


def offers(spark, numbers, day, company="Acme"):
    """Made-up offers that differ in title, all published on one day."""
    rows = spark.createDataFrame([(n,) for n in numbers], "n int").select(
        F.concat(F.lit("offer "), "n").alias("title"), F.lit(company).alias("company"), F.lit("łódź").alias("location"), F.lit("java").alias("category"),
        F.to_timestamp_ntz(F.lit(f"2023-01-{day:02d} 10:00:00")).alias("date_add"), F.struct("n").alias("arrival"),
    )
    empty = [F.lit(None).cast(OFFER[c].dataType).alias(c) for c in PAYLOAD_COLUMNS if c not in rows.columns]
    return rows.select("*", *empty)


def titles(df):
    return Counter((r.title, r.company, r.date_add.day) for r in df.collect())


def test_small_batch_leaves_other_files_in_place(spark):
    table = loaders.offer_table(spark, f"{new_run_dir(spark, 'test_buckets')}/offers")
    loaders.merge_into(table, offers(spark, range(200), 1), None, "one")
    loaders.merge_into(table, offers(spark, [7, 500], 2), None, "two")
    before, after = (table.facts(v)["buckets"] for v in (1, 2))
    changed = {b for b in after if after[b] != before.get(b)}
    assert len(before) == 8 and 1 <= len(changed) <= 2
    rows = table.read().collect()
    assert len({r.id for r in rows}) == len(rows) == 201
    first = {r.title: r.id for r in table.read(1).collect()}
    assert {r.title: r.id for r in rows if r.title in first} == first
    assert titles(table.read())["offer 7", "Acme", 2] == 1 and titles(table.read(1))["offer 7", "Acme", 1] == 1
    loaders.merge_into(table, offers(spark, [7, 500], 2), None, "two")
    assert table.versions() == [1, 2]


def test_overtaken_load_merges_again(spark, monkeypatch):
    table = loaders.offer_table(spark, f"{new_run_dir(spark, 'test_overtaken')}/offers")
    loaders.merge_into(table, offers(spark, range(20), 1), None, "first")
    real, other = BucketedTable.commit, offers(spark, range(10, 40), 3)

    def overtaken(self, *args):
        with monkeypatch.context() as quiet:
            quiet.setattr(BucketedTable, "commit", real)
            loaders.merge_into(self, other, None, "faster")
        return real(self, *args)

    monkeypatch.setattr(BucketedTable, "commit", overtaken)
    loaders.merge_into(table, offers(spark, range(15, 60), 2), None, "slower")
    assert table.facts()["loads"] == ["first", "faster", "slower"]
    days = {n: 1 for n in range(10)} | {n: 2 for n in range(40, 60)} | {n: 3 for n in range(10, 40)}
    assert titles(table.read()) == Counter((f"offer {n}", "Acme", day) for n, day in days.items())
    assert len({r.id for r in table.read().collect()}) == 60


def test_loads_at_the_same_time_lose_nothing(spark):
    table = loaders.offer_table(spark, f"{new_run_dir(spark, 'test_together')}/offers")
    stored = merge.build_table(offers(spark, range(5), 1))
    batches = [offers(spark, range(5), 2, f"Company {k}") for k in range(3)]
    loads = [threading.Thread(target=loaders.merge_into, args=(table, batch, stored, f"load {k}")) for k, batch in enumerate(batches)]
    for load in loads:
        load.start()
    for load in loads:
        load.join()
    assert table.versions() == [1, 2, 3]
    assert len({r.id for r in table.read().collect()}) == table.read().count() == 20


def test_crowded_table_is_dealt_anew(spark, monkeypatch):
    table = loaders.offer_table(spark, f"{new_run_dir(spark, 'test_crowded')}/offers")
    loaders.merge_into(table, offers(spark, range(100), 1), None, "one")
    monkeypatch.setattr(bucketed, "BUCKET_ROWS", 2)
    loaders.merge_into(table, offers(spark, [3, 300], 2), None, "two")
    assert table.facts(1)["width"] == 8 and table.facts()["width"] == 32
    assert table.read().count() == 101 and titles(table.read())["offer 3", "Acme", 2] == 1


def test_empty_batch_and_empty_table(spark):
    table = loaders.offer_table(spark, f"{new_run_dir(spark, 'test_empty')}/offers")
    nothing = offers(spark, range(3), 1).limit(0)
    loaders.merge_into(table, nothing, None, "one")
    loaders.merge_into(table, nothing, None, "two")
    assert table.read().count() == 0 and table.versions() == [1, 2]
    loaders.merge_into(table, offers(spark, range(3), 1), None, "three")
    assert table.read().count() == 3
