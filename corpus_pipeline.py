"""From raw documents to an ordered training corpus: score, clean, deduplicate, screen and mix.

Each stage takes the session, the documents that the stage before it kept and the folder of
the other tables.  All but the last return documents with their columns unchanged; the last
adds each document's place in the mix.  A document without an id is never compared with others,
so only its quality can remove it; a repeated row goes with the near-duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.benchmark_leaks import find_benchmark_leaks
from offerlake.llm.graph import few_or_hashed, settled
from offerlake.llm.mixing import mix_sources
from offerlake.llm.near_texts import near_duplicate_groups
from offerlake.llm.quality import keep_good_texts, train_quality_model
from offerlake.llm.repeated_lines import drop_shared_lines
from offerlake.session import new_run_dir
from offerlake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return keep_good_texts(docs, model)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop long lines that many documents share; ``n_chars`` follows the text."""
    kept = drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates (80 % alike), and one row of each document."""
    groups = settled(near_duplicate_groups(docs, percent=80))
    repeated = settled(groups.filter("kept and doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1").select("doc_id"))
    single = docs.join(groups.filter("not kept").select("doc_id").union(repeated), "doc_id", "left_anti")
    several = docs.join(few_or_hashed(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.select(docs.columns).unionByName(several.select(docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the remaining documents in a mix of their sources."""
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_lines),
    ("near-duplicates", keep_one_copy),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder before the next begins."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
