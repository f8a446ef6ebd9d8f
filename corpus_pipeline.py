"""Prepares the documents of a folder for training a language model.

Documents in no known language, near copies and documents that hold benchmark
items go. The rest is mixed by source and written as token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campus.llm.decontamination import without_benchmark_items
from campus.llm.language import in_known_language
from campus.llm.mixing import mix_documents
from campus.llm.near_duplicates import without_near_duplicates
from campus.llm.tables import write_table
from campus.llm.tokens import tokenized_documents


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing ``lang`` values."""
    return in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    return without_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share of words."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and list what they hold."""
    return tokenized_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_source),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each reading what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = write_table(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
