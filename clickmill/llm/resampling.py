"""Document selection by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams: one on target-quality text, one on the raw corpus.
A document's importance weight is its likelihood ratio under the two. Adding Gumbel noise to the log weights and taking
the top k samples k documents in proportion to their weights, without replacement.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.draws import DEFAULT_SEED, KeyedRandom
from clickmill.llm import words
from clickmill.llm.ragged import Ragged
from clickmill.llm.runtime import (
    make_batch_udf,
    row_key,
    temp_column_name,
    sanitize_utf8,
    with_struct_fields,
)
from clickmill.llm.training import count_features, sample_ids
from clickmill.operators.sampling import find_kth_smallest
from clickmill.sources.scratch import materialize

BUCKET_BITS = 16
MAX_TARGET_DOCUMENTS = 200_000

# Log ratios are quantized to this step, so per-text sums are exact and reproducible across batches and machines.
_RESOLUTION = 2.0**-20
_REPEAT_MARKER = np.uint64(1)


def _tokenize(texts: pa.Array) -> Ragged:
    """Hash each word into up to two tokens: its alphanumeric characters, then its other characters.

    A word that repeats the previous word gets a special token, so filler looks the same whichever word it repeats.
    """
    word_ids, vocabulary = words.split_words(texts)
    alnum_hashes = words.hash_strings(words.normalize_alphanumeric(vocabulary))[
        word_ids.values
    ]
    symbol_hashes = words.hash_strings(
        pc.replace_substring_regex(vocabulary, r"[\pL\pM\pN]+", "")
    )[word_ids.values]
    is_repeat = np.append(np.diff(word_ids.values, prepend=-1) == 0, False)
    is_repeat[word_ids.offsets] = False
    alnum_hashes[is_repeat[:-1] & (alnum_hashes != 0)] = _REPEAT_MARKER
    tokens = np.column_stack([alnum_hashes, symbol_hashes]).ravel()
    return Ragged(tokens, 2 * word_ids.offsets).where(tokens != 0)


def _extract_features(texts: pa.Array, bits: int) -> tuple[Ragged, Ragged]:
    """Return each text's unigram and bigram hash buckets. The first bigram uses a start-of-text marker."""
    tokens = _tokenize(texts)
    prev_tokens = np.concatenate([np.zeros(1, np.uint64), tokens.values])
    prev_tokens[tokens.offsets] = words.HASH_MULTIPLIER
    unigrams, bigrams = (
        Ragged(
            ((hashes * words.HASH_MULTIPLIER) >> np.uint64(64 - bits)).view(np.int64),
            tokens.offsets,
        )
        for hashes in (
            tokens.values,
            words.combine_hashes(prev_tokens[:-1], tokens.values),
        )
    )
    return unigrams, bigrams


@dataclass(frozen=True)
class ImportanceModel:
    """Log probability ratios of target text to raw text, one per hash bucket."""

    bits: int
    log_ratios: np.ndarray

    def log_weights(self, texts: pa.Array) -> np.ndarray:
        partial_sums = (
            Ragged(self.log_ratios[ngrams.values], ngrams.offsets).sums()
            for ngrams in _extract_features(texts, self.bits)
        )
        return sum(partial_sums) * _RESOLUTION


def fit_importance(
    target: DataFrame, raw: DataFrame, bits: int = BUCKET_BITS, smoothing: float = 20
) -> ImportanceModel:
    """Fit the target and raw models on the full ``text`` of every row, including duplicates.

    Each bucket's target count is compared with its expected count under the raw model. ``smoothing`` is added to both
    to limit the influence of rare n-grams. If either input has no words, all weights are equal.
    """

    def count_ngrams(texts: pa.Array) -> np.ndarray:
        return sum(
            np.bincount(ngrams.values, minlength=2**bits)
            for ngrams in _extract_features(texts, bits)
        )

    combined = target.selectExpr("'target' AS label", "text").union(
        raw.selectExpr("'raw'", "text")
    )
    counts = count_features(combined, count_ngrams, 2**bits, max_labels=2)
    if len(counts) < 2:
        return ImportanceModel(bits, np.zeros(2**bits, np.int64))
    expected = counts["raw"] * (counts["target"].sum() / counts["raw"].sum())
    log_ratios = np.log((counts["target"] + smoothing) / (expected + smoothing))
    return ImportanceModel(bits, np.rint(log_ratios / _RESOLUTION).astype(np.int64))


def resample(
    docs: DataFrame, model: ImportanceModel, share: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``log_weight``, a Gumbel-perturbed ``sample_key``, and a ``kept`` flag for the top ``share`` of rows by key.

    The noise is a hash of ``seed``, ``doc_id`` and ``text``. The exact k-th key is found by counting and used as a
    threshold, which avoids sorting or shuffling the texts. Null or empty text has a log weight of 0. Duplicate rows
    tie, and all ties at the threshold are kept. Existing columns with these three names are overwritten.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    spark = docs.sparkSession
    row_key_col = temp_column_name()
    model_bc = spark.sparkContext.broadcast(model)
    log_weight_udf = make_batch_udf(
        spark, "log_weight double", lambda texts: [model_bc.value.log_weights(texts)]
    )
    gumbel_noise = -F.log(-F.log(KeyedRandom(row_key_col, seed).uniform("resampling")))
    scored = (
        with_struct_fields(
            docs.withColumn(row_key_col, row_key()), log_weight_udf(sanitize_utf8())
        )
        .withColumn("sample_key", F.col("log_weight") + gumbel_noise)
        .drop(row_key_col)
    )
    sort_key = F.floor(-F.col("sample_key") / _RESOLUTION)
    keys = materialize(scored.select(sort_key.alias("bits")))
    row_count = keys.count()
    k = round(share * row_count)
    return scored.withColumn(
        "kept", sort_key <= find_kth_smallest(keys, k, row_count) if k else F.lit(False)
    )


def select_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_target_documents: int = MAX_TARGET_DOCUMENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run ``resample`` using documents with a ``quality`` of 1 in ``labels`` as the target distribution.

    The target model is fitted on up to ``max_target_documents`` of those ids and the raw model on all of ``docs``.
    The sampling fraction is the fraction of labelled rows in ``docs`` that are good, so a clean corpus loses very
    little. Null labels are ignored and ids with conflicting labels count as bad. With no labels, all rows are kept.
    """
    is_good = F.min(F.col("quality").cast("int")) > 0
    doc_labels = materialize(
        labels.groupBy("doc_id").agg(is_good.alias("good")).dropna()
    )
    labelled = docs.groupBy("doc_id").count().join(doc_labels, "doc_id")
    good_fraction = labelled.selectExpr(
        "coalesce(sum(if(good, count, 0)) / sum(count), 1)"
    ).first()[0]
    good_ids = sample_ids(doc_labels.where("good"), max_target_documents)
    target = docs.select("doc_id", "text").join(F.broadcast(good_ids), "doc_id", "semi")
    return resample(docs, fit_importance(target, docs), good_fraction, seed)
