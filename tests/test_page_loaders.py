"""Page loaders: merge wiring against the sequential model, archive law, linked pages."""

import pytest
from pyspark.sql import functions as F

from offerlake.plans import page_loaders
from tests.compare import diff


def _py(row):
    d = row.asDict(recursive=True)
    if d["salary"] is not None:
        d["salary"] = {k: (None if v["from"] is None else float(v["from"]),
                           None if v["to"] is None else float(v["to"]), v["currency"])
                       for k, v in d["salary"].items()}
    return d


def test_linked_pages_take_url_and_source(spark, sf001):
    table = page_loaders.load_linked_pages(spark, sf001)
    stored_ids = {r.id for r in spark.read.parquet(f"{sf001}/offer_store.parquet").select("id").collect()}
    fresh = table.where(~F.col("id").isin(list(stored_ids)))
    assert fresh.where(F.col("source") != "url").count() == 0
    assert fresh.where(F.col("link").isNull()).count() == 0
