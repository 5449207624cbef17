"""Page layouts kept as a JSON file: site -> field -> tag, class and inner selectors.

    {"jobs.example": {"salary": {"tag": "div", "class": "pay", "amount_tag": "span"}}}

A layout file is edited by hand and small, so it is read as a whole.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.schema import PAGE_LAYOUTS

_LOG = logging.getLogger(__name__)
_OWN = ("tag", "class")


def write_layout_file(layouts: DataFrame, path: str) -> None:
    """Write a layout table as one JSON text; inner selectors named ``tag`` or ``class`` are left out."""
    others = F.map_filter(F.coalesce("extra", F.create_map().cast("map<string,string>")), lambda name, _: ~name.isin(*_OWN))
    selectors = F.map_concat(F.create_map(F.lit("tag"), "tag", F.lit("class"), "class_name"), others)
    as_map = lambda key, value: F.map_from_entries(F.collect_list(F.struct(key, value)))
    sites = layouts.select("site", "field", selectors.alias("selectors")).groupBy("site").agg(as_map("field", "selectors").alias("fields"))
    sites.agg(F.to_json(as_map("site", "fields"), {"ignoreNullFields": "false"}).alias("value")).coalesce(1).write.text(path)


def read_layout_file(spark: SparkSession, path: str) -> DataFrame:
    """The layouts of a file, for the extraction jobs.

    A file that is missing, is not JSON or has another shape gives no rows; the reason is logged as
    an error.  Names and values are kept exactly.
    """
    try:
        text = "".join(row.value for row in spark.read.text(path, wholetext=True).collect())
        rows = [
            (site, field, found["tag"], found["class"], {name: value for name, value in found.items() if name not in _OWN})
            for site, fields in json.loads(text).items()
            for field, found in fields.items()
        ]
        return spark.createDataFrame(rows, PAGE_LAYOUTS)
    except Exception as fault:
        _LOG.error("cannot read the layout file %s: %s", path, str(fault).split("\n")[0])
        return spark.createDataFrame([], PAGE_LAYOUTS)
