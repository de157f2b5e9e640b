"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, folder)``, works on all documents that the
stage before it kept and returns a DataFrame.  All but the last return the
columns of ``docs``.  ``run`` writes each result to the shared work folder and
reads it again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.llm.benchmark_leaks import drop_leaking_documents
from ledgerframe.llm.jobs import WORD_TOKENIZER, tokenizer_file
from ledgerframe.llm.languages import keep_known_languages
from ledgerframe.llm.packing import pack_documents
from ledgerframe.llm.repeated_lines import drop_repeated_lines
from ledgerframe.llm.simhash import drop_near_duplicates
from ledgerframe.session import new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return keep_known_languages(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that documents share, but for their first occurrence."""
    return drop_repeated_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_leaking_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all tokens into training sequences."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER), end_id=1, size=2048)


STAGES = [
    ("language", identify_language),
    ("line_dedup", drop_lines),
    ("near_dedup", drop_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
