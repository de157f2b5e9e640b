"""Jobs over the tables of a data folder: each takes (spark, folder) and runs one operator in production form."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm import (
    benchmark_leaks,
    filter_audit,
    languages,
    packing,
    quality_rules,
    repeated_lines,
    simhash,
    token_counts,
    token_files,
    toxicity,
    vector_search,
    whitening,
)
from ledgerframe.session import new_work_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token-id data set and list its documents as read back."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), path, tokenizer_file(WORD_TOKENIZER), end_id=2)
    return token_files.read_token_documents(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing.pack_documents(_documents(spark, folder), tokenizer_file(WORD_TOKENIZER), end_id=1, size=2048)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of all documents and flag those over 512."""
    return token_counts.count_tokens(_documents(spark, folder), tokenizer_file(BYTE_TOKENIZER), limit=512)


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines shared by documents and report what each document lost."""
    return repeated_lines.repeated_line_report(_documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by near-equal SimHash fingerprints."""
    return simhash.near_duplicates(_documents(spark, folder), shingle_words=3, max_distance=2)


def benchmark_leaks_found(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that leaked into documents."""
    return benchmark_leaks.find_leaks(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents, learned from the labelled ones."""
    docs = _documents(spark, folder)
    return languages.identify_languages(docs, languages.fit_languages(docs))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all documents and judge them by rules whose cutoffs the labels justify."""
    path = new_work_dir(spark, "quality-measures")
    quality_rules.with_measures(_documents(spark, folder)).write.parquet(path)
    measured = spark.read.schema(f"doc_id bigint, {quality_rules.MEASURES}").parquet(path)
    return quality_rules.apply_rules(measured, quality_rules.select_cutoffs(measured, _labels(spark, folder)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, learned from the labelled ones."""
    return toxicity.score_toxicity(_documents(spark, folder), _labels(spark, folder))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what five filters remove from each source, in every order they could run in."""
    return filter_audit.audit_filters(_documents(spark, folder), _labels(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest vectors of every hundredth one."""
    return vector_search.nearest_vectors(_embeddings(spark, folder), F.col("vec_id") % 100 == 0, k=10)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings on their 32 strongest components."""
    return whitening.whiten(_embeddings(spark, folder), components=32)
