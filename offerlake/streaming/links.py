"""Link notes harvested, validated and routed as lines arrive.

The transformation is stateless (one output row at most per line), so the
stream writes straight to a Parquet file sink, whose commit log makes each
row appear exactly once across restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offerlake.functions.urls import KNOWN_SITES
from offerlake.operators import links


def routed_stream(lines: DataFrame, sites: Sequence[str] = KNOWN_SITES) -> DataFrame:
    return links.route_urls(links.harvest_urls(lines), sites)


def link_sink(routed: DataFrame, out_dir: str, checkpoint: str):
    return (
        routed.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
