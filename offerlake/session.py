"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write tables (new offer-table versions, quarantines, summaries) put them
under the folder the cluster names in ``spark.checkpoint.dir``.  Only when that
setting is absent (a laptop or a test) is a private folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "offerlake", cores: str = "*") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # A repeated key in a dump record keeps its last value.
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        # Page rows carry whole HTML documents: keep Arrow batches to Python small.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; if unset, a private folder is created and
    registered as the checkpoint directory so ``DataFrame.checkpoint`` works too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    private = tempfile.mkdtemp(prefix="offerlake-")
    spark.sparkContext.setCheckpointDir(private)
    spark.conf.set("spark.checkpoint.dir", private)
    return private


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds a path, and the path as that system takes it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    path = f"{shared_dir(spark)}/offerlake/{job}/{uuid.uuid4().hex}"
    system, folder = hadoop_path(spark, path)
    system.mkdirs(folder)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make the Python steps of ``offerlake`` run on executors that do not have it installed.

    Functions of the package are pickled by value with the task closures, so a
    Python step carries its own code; nothing is copied to disk.
    """
    from pyspark import cloudpickle

    import offerlake

    try:
        cloudpickle.register_pickle_by_value(offerlake)
    except ValueError:
        pass


def spread(df, *keys):
    """Hash-spread a DataFrame over the cluster when its scan yields fewer tasks than cores.

    Large inputs already arrive in many splits and are left alone; a small
    table stored as one row group would otherwise run a Python pass in one task.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *keys)
