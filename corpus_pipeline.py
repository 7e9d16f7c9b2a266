"""Build packed training sequences from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Cheap filters run first to
reduce the input to expensive stages. Every stage handles nulls, duplicates and empty input, and the filters preserve
all input columns regardless of their names.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill import build_session
from clickmill.llm import (
    decontamination,
    packing,
    quality_rules,
    resampling,
    similarity_join,
)
from clickmill.llm.queries import assign_chunk_checksums, table
from clickmill.llm.runtime import configure_session
from clickmill.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _filter_documents(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Apply ``annotate`` and filter on ``condition``, preserving the original columns in the ``row`` struct."""
    return annotate(docs.select("doc_id", "text", F.struct("*").alias("row"))).where(
        condition
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, with failing lines removed. Null and empty texts are dropped."""
    configure_session(spark)
    cleaned = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withField("n_chars", F.length("clean_text").cast("long"))
    return (
        _filter_documents(docs, quality_rules.clean_lines, F.col("kept"))
        .select(cleaned.alias("row"))
        .select("row.*")
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample the documents towards those labelled high quality. Keep all documents if there are no labels."""
    labels = table(spark, sf_dir, "labels")
    return _filter_documents(
        docs, lambda df: resampling.select_by_quality(df, labels), F.col("kept")
    ).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster of exact and near duplicates. Identical rows are kept once."""
    return similarity_join.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item. Keep all documents if the benchmark is empty."""
    benchmark = table(spark, sf_dir, "benchmark")
    clean_df = _filter_documents(
        docs,
        lambda df: decontamination.flag_contaminated(df, benchmark),
        ~F.col("contaminated"),
    )
    return clean_df.select("row.*")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its assigned sequence and offset. Null text is treated as empty."""
    return assign_chunk_checksums(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_documents),
]


def _apply_stages(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet on shared storage for the next stage."""
    return _apply_stages(STAGES, spark, sf_dir)


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training sequences with their token ids, using the same packing as ``run``."""
    return packing.pack_documents(_apply_stages(STAGES[:-1], spark, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the training sequences")
    arguments = parser.parse_args()
    build_training_sequences(build_session(), arguments.data_dir).write.parquet(
        arguments.output
    )
