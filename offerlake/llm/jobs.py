"""The corpus operators as jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm import (
    benchmark_leaks,
    hosts,
    mixing,
    near_texts,
    near_vectors,
    pair_encoding,
    quality,
    repeated_lines,
    repeated_passages,
    target_sampling,
    token_counts,
)
from offerlake.sources.tables import read_table

TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 85 % alike."""
    return near_texts.near_duplicate_groups(read_table(spark, tables_dir, "documents"), percent=85)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.98 or more."""
    return near_vectors.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), least_cosine=0.98)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix that gives small sources more than their size."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).drop("text")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and the item."""
    return benchmark_leaks.find_benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    return quality.score_quality(docs, quality.train_quality_model(docs, read_table(spark, tables_dir, "labels")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 400 that occur twice, as a digest."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without long lines that five documents share, as a digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = repeated_lines.drop_shared_lines(docs, least_length=40, least_documents=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL rules, and by its host's trust where none fits."""
    return hosts.judge_urls(read_table(spark, tables_dir, "pages"), hosts.RULES)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as byte-pair tokens and back, as digests of the ids and of the decoded text."""
    encoder = pair_encoding.read_encoder(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    coded = pair_encoding.decode_texts(pair_encoding.encode_texts(read_table(spark, tables_dir, "documents"), encoder), encoder)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A draw of one document in twenty, those most like the benchmark's texts."""
    return target_sampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), percent=5)
