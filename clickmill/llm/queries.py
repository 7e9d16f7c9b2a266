"""Predefined corpus queries over a directory with ``documents``, ``pages``, ``labels`` and ``benchmark`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm import (
    decontamination,
    extraction,
    language,
    packing,
    quality_rules,
    resampling,
    similarity_join,
    toxicity,
    url_filter,
)
from clickmill.llm.runtime import configure_session
from clickmill.llm.training import assign_fold
from clickmill.plans import inputs
from clickmill.sources.scratch import materialize

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with batch sizes tuned for large rows."""
    return inputs.read_table(configure_session(spark), data_dir, name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL's longest match in ``URL_RULES``. Unmatched pages are allowed."""
    index = url_filter.build_index(
        spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    )
    classified = url_filter.classify_urls(table(spark, data_dir, "pages"), index)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def assign_chunk_checksums(docs: DataFrame) -> DataFrame:
    """Assign the chunks of ``docs`` to sequences, replacing token ids with a checksum to avoid shuffling them.

    A checksum can't be split, so if the plan splits chunks, a second pass over the texts recomputes their ids.
    """
    chunks = packing.chunk_documents(docs).withColumn("ids_crc32", F.crc32("ids"))
    materialized = materialize(chunks.withColumn("ids", F.lit(None).cast("binary")))
    patterns = packing.plan_packing(materialized)
    if split_lengths := {pattern.cut for pattern in patterns if pattern.cut}:
        materialized = materialize(
            chunks.withColumn(
                "ids", F.when(F.col("length").isin(split_lengths), F.col("ids"))
            )
        )
    assigned = packing.apply_packing_plan(materialized, patterns).withColumn(
        "ids_crc32", F.coalesce(F.crc32("ids"), "ids_crc32")
    )
    return assigned.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 1,024-token training sequences."""
    return assign_chunk_checksums(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity. Labels in the ``held_out`` fold (one of five) are excluded from training."""
    docs = table(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    model = toxicity.fit_toxicity(
        docs, table(spark, data_dir, "labels").where(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component of near duplicates and its number of direct matches."""
    return similarity_join.link_documents(
        table(spark, data_dir, "documents"), count_links=True
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page, removing boilerplate."""
    texts = extraction.extract_text(table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document for benchmark contamination and list the matching items."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    flagged = decontamination.flag_contaminated(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "containment", "item_ids")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol, repetition and failed-line counts, along with its ``kept`` flag."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.clean_lines(docs).drop("text", "clean_text")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to those labelled good, and flag the ones selected by resampling."""
    sampled = resampling.select_by_quality(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )
    return sampled.select("doc_id", "log_weight", "sample_key", "kept")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents. The ``held_out`` fold (one of three) is excluded from training."""
    docs = table(spark, data_dir, "documents").withColumn(
        "held_out", assign_fold(3) == 1
    )
    model = language.fit_language_model(docs.where(~F.col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
