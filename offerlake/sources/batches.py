"""Per-batch output folders that make ``foreachBatch`` sinks exactly-once.

A micro-batch writes its rows to ``<root>/batch-<id>``.  A folder with the
``_SUCCESS`` marker is complete; replaying that batch after a restart finds it
and writes nothing.  A folder left incomplete by a stopped attempt is ignored by
readers and the replay writes ``batch-<id>-retry-<k>`` instead, so nothing is
ever deleted and each batch is read exactly once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_BATCH = re.compile(r"^batch-(\d+)(?:-retry-(\d+))?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), jvm


def _complete(spark: SparkSession, path: str) -> bool:
    fs, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")))


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))


def batch_done(spark: SparkSession, root: str, batch_id: int) -> bool:
    return any(b == batch_id for b, _ in complete_batches(spark, root))


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> bool:
    """Write ``df`` once for ``batch_id``; returns False when it was already written."""
    spark = df.sparkSession
    if batch_done(spark, root, batch_id):
        return False
    target = f"{root}/batch-{batch_id}"
    k = 0
    while _exists(spark, target):
        k += 1
        target = f"{root}/batch-{batch_id}-retry-{k}"
    df.write.mode("errorifexists").format(fmt).save(target)
    return True


def write_once(df: DataFrame, root: str) -> DataFrame:
    """Write one stage of a job unless an earlier attempt completed it; returns the stored rows."""
    write_batch(df, root, 0)
    return df.sparkSession.read.parquet(complete_batches(df.sparkSession, root)[0][1])


def complete_batches(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(base):
        return []
    found = []
    for status in fs.listStatus(base):
        m = _BATCH.match(status.getPath().getName())
        path = status.getPath().toString()
        if m and status.isDirectory() and _complete(spark, path):
            found.append((int(m.group(1)), path))
    return sorted(found)


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    paths = [p for _, p in complete_batches(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
