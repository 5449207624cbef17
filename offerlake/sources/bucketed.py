"""A Parquet table in hash buckets, where a write replaces some buckets and leaves the others' files alone.

Rows go to a bucket by a hash of their key.  A version is one small JSON file that names the
folder of each bucket's files, how many rows it holds and which loads made the table so far;
data files never change once written.  To commit, a writer renames its finished version file
to the next number.  That name can be taken once only: a writer that finds it taken has been
overtaken, and has to start again from the version it missed.  Readers open the newest version
file, so they see each write whole or not at all.

The exclusive rename is atomic on HDFS and other file systems with atomic renames; writers in
one process also take turns.  Files of an overtaken or stopped write belong to no version.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Collection, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlake.session import hadoop_path

_VERSION = re.compile(r"^version-(\d+)\.json$")
_COMMITS = threading.Lock()
# Rows a bucket should hold; a table is dealt anew when its buckets hold four times as many.
BUCKET_ROWS = 1_000_000
LEAST_BUCKETS = 8


class BucketedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: Sequence[str]):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, list(key)

    # -- versions
    def versions(self) -> list[int]:
        """All versions, oldest first."""
        system, folder = hadoop_path(self.spark, f"{self.root}/versions")
        if not system.exists(folder):
            return []
        names = [_VERSION.match(status.getPath().getName()) for status in system.listStatus(folder)]
        return sorted(int(name[1]) for name in names if name)

    def latest(self) -> int | None:
        return max(self.versions(), default=None)

    def exists(self) -> bool:
        return self.latest() is not None

    def facts(self, version: int | None = None) -> dict:
        """A version's ``width`` (number of buckets), ``buckets``, ``top_id`` and ``loads``."""
        version = self.latest() if version is None else version
        if not version:
            return {"width": 0, "buckets": {}, "top_id": None, "loads": []}
        system, path = hadoop_path(self.spark, f"{self.root}/versions/version-{version:08d}.json")
        stream = system.open(path)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def holds(self, load: str) -> bool:
        """Whether a load has been committed."""
        return load in self.facts()["loads"]

    # -- rows
    def bucket(self, width: int) -> Column:
        """The bucket of a row in a table with ``width`` buckets."""
        return F.pmod(F.xxhash64(*self.key), F.lit(width))

    def read(self, version: int | None = None, buckets: Collection[int] | None = None) -> DataFrame:
        """The rows of a version (the newest unless given), or those of some of its buckets."""
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no version under {self.root}")
        held = self.facts(version)["buckets"]
        chosen = held if buckets is None else [str(b) for b in buckets if str(b) in held]
        paths = [f"{self.root}/data/{held[b]['write']}/bucket={b}" for b in chosen]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def commit(self, rows: DataFrame, width: int, after: int, replaced: Collection[int] | None, load: str) -> bool:
        """Write rows as the version that follows ``after`` (0: the first); False if another writer was faster.

        ``rows`` hold everything that the ``replaced`` buckets shall hold, or the whole table
        when that is None; the other buckets stay as they were.
        """
        write = uuid.uuid4().hex
        folder = f"{self.root}/data/{write}"
        rows.select(*self.schema.names, self.bucket(width).alias("bucket")).write.partitionBy("bucket").parquet(folder)
        written = self.spark.read.schema(StructType([*self.schema.fields]).add("bucket", "long")).parquet(folder)
        before = self.facts(after)
        gone = set(map(str, replaced)) if replaced is not None else before["buckets"].keys()
        buckets = {b: files for b, files in before["buckets"].items() if b not in gone}
        top = before["top_id"]
        for number, count, largest in written.groupBy("bucket").agg(F.count("*"), F.max("id")).collect():
            buckets[str(number)] = {"write": write, "rows": count}
            top = max(largest, top if top is not None else largest)
        return self._publish(after + 1, {"width": width, "buckets": buckets, "top_id": top, "loads": [*before["loads"], load]})

    def _publish(self, version: int, facts: dict) -> bool:
        """Give a finished version file its number, unless that is taken."""
        jvm = self.spark._jvm
        system, draft = hadoop_path(self.spark, f"{self.root}/versions/draft-{uuid.uuid4().hex}")
        _, target = hadoop_path(self.spark, f"{self.root}/versions/version-{version:08d}.json")
        stream = system.create(draft, False)
        stream.write(json.dumps(facts).encode())
        stream.close()
        # Without options a rename never replaces a file.
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(system.getUri(), system.getConf())
        with _COMMITS:
            try:
                context.rename(draft, target, options)
                return True
            except Py4JJavaError:
                if not system.exists(target):
                    raise
                return False


def buckets_for(rows: int) -> int:
    """How many buckets a table of so many rows should have."""
    return max(LEAST_BUCKETS, -(-rows // BUCKET_ROWS))


def crowded(facts: dict) -> bool:
    """Whether a version's buckets hold so many rows that the table should be dealt anew."""
    return sum(files["rows"] for files in facts["buckets"].values()) > 4 * BUCKET_ROWS * facts["width"]
