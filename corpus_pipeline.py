"""From raw documents to token files for training.

Documents that fail the quality rules go, one of each group of similar texts
stays, those that hold benchmark items go, the sources are mixed to their
target weights, and the mix is written as token files. Every stage reads what
the one before it has stored, so a job that stops can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import decontamination, mixing, quality, similarity_join, token_files
from panelcast.llm.runs import run_folder, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves or do not look like their language."""
    return quality.keep_good(docs, run_folder(spark, "quality"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar texts."""
    return similarity_join.keep_one_of_each(docs, run_folder(spark, "similarity_join"))


def benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark table beside the documents."""
    return decontamination.without_copies(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), run_folder(spark, "decontamination"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents, some repeatedly, so that each source comes near its target."""
    return mixing.take_mix(docs, run_folder(spark, "mixing"))


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the documents as token files and returns where each lies."""
    return token_files.tokenize_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_copies),
    ("source mix", source_mix),
    ("token files", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
