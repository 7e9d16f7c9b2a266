"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.llm.characters import CharNgramHasher
from clickmill.llm.runtime import make_batch_udf, sanitize_utf8, with_struct_fields
from clickmill.llm.training import count_features

UNDETERMINED = "und"
DEFAULT_NGRAM_HASHER = CharNgramHasher(shortest=1, longest=4, bits=17)

# Limits the size of the broadcast matrix: each language takes 0.5 MB with the default n-gram hasher.
MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes classifier. ``log_likelihoods`` has one row per n-gram bucket and one column per language."""

    grams: CharNgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        labels = pa.array([UNDETERMINED, *self.languages])
        if not self.languages:
            return labels.take(np.zeros(len(texts), int)), np.zeros(len(texts))
        log_joint = (
            self.grams.multiply(texts, self.log_likelihoods)[0] + self.log_priors
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return (
            labels.take((log_joint.argmax(axis=1) + 1) * has_letter),
            posterior * has_letter,
        )


def fit_language_model(
    examples_df: DataFrame,
    hasher: CharNgramHasher = DEFAULT_NGRAM_HASHER,
    smoothing: float = 0.01,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model on all rows of ``examples_df`` that have both ``text`` and ``lang``, including duplicates.

    ``smoothing`` is added to every bucket count. Raises an error if there are more than ``max_languages`` languages.
    """

    def count_ngrams(texts: pa.Array) -> np.ndarray:
        totals = np.zeros(hasher.buckets, np.int64)
        for chunk in hasher.count(texts):
            np.add.at(totals, chunk.buckets, chunk.counts)
        return totals

    labelled_df = examples_df.select(
        F.col("lang").cast("string").alias("label"), "text"
    )
    ngram_counts = count_features(
        labelled_df, count_ngrams, hasher.buckets, max_languages
    )
    doc_counts = dict(
        labelled_df.where(F.col("label").isin(list(ngram_counts)))
        .groupBy("label")
        .count()
        .collect()
    )
    class_counts = np.array([doc_counts[language] for language in ngram_counts], float)
    log_likelihoods = np.empty(
        (hasher.buckets, len(ngram_counts)), np.float32, order="F"
    )
    for column, bucket_counts in enumerate(ngram_counts.values()):
        log_likelihoods[:, column] = np.log(
            (bucket_counts + smoothing)
            / (bucket_counts.sum() + smoothing * hasher.buckets)
        )
    return LanguageModel(
        hasher,
        tuple(ngram_counts),
        np.log(class_counts / class_counts.sum()),
        log_likelihoods,
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from each row's full ``text`` without a shuffle.

    The result is ``und`` and 0.0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken by language in ascending order. Existing columns with the two output names are overwritten.
    """
    spark = docs_df.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = make_batch_udf(
        spark,
        "lang_pred string, score double",
        lambda texts: broadcast_model.value.predict(texts),
    )
    return with_struct_fields(docs_df, predict_udf(sanitize_utf8()))
