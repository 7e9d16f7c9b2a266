"""A toxicity classifier: logistic regression over character n-grams that are scaled by their naive Bayes
log-count ratios (Wang and Manning, 2012).

The scaling weakens regularization where naive Bayes is already confident, so few training examples are needed.
Features are n-gram densities rather than presence flags, so that length alone does not raise a text's score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.llm.characters import CharNgramHasher
from clickmill.llm.ragged import Ragged
from clickmill.llm.runtime import make_batch_udf, sanitize_utf8, with_struct_fields
from clickmill.llm.training import count_features, sample_ids
from clickmill.sources.scratch import materialize, new_scratch_path

DEFAULT_NGRAM_HASHER = CharNgramHasher(shortest=4, longest=6, bits=20)
MAX_EXAMPLES_PER_CLASS = 20_000

# Repeated n-grams carry signal, but counts are capped so that one repetitive text cannot dominate a ratio.
_MAX_COUNT_PER_TEXT = 3
_SMOOTHING = 4
# Critical value of the likelihood-ratio statistic at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
# Densities are per this many n-grams. It is also added to each text's total to avoid extreme values for short texts.
_LENGTH_NORM_NGRAMS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. ``weights`` has one row per n-gram bucket: its learned weight times its log-count ratio."""

    grams: CharNgramHasher
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        sums, totals = self.grams.multiply(texts, self.weights)
        return np.exp(
            -np.logaddexp(
                0, -(self.intercept + sums[:, 0] * _length_norm_factor(totals))
            )
        )


def _length_norm_factor(totals: np.ndarray) -> np.ndarray:
    return _LENGTH_NORM_NGRAMS / (totals + _LENGTH_NORM_NGRAMS)


def log_count_ratios(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Return each bucket's toxic-to-clean log-count ratio, or 0 where it is not statistically significant."""
    counts = np.stack([toxic, clean])
    shares = counts.sum(axis=1, keepdims=True) / counts.sum()
    log_rates = np.log(counts / shares + _SMOOTHING)
    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / (shares * np.maximum(toxic + clean, 1)))
    ).sum(axis=0)
    return np.where(
        g_statistic > _CHI_SQUARED_THRESHOLD, log_rates[0] - log_rates[1], 0
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    )
    clean_ids, toxic_ids = (
        sample_ids(
            doc_labels.where(F.col("toxic") == bool(label)), max_per_class
        ).withColumn("label", F.lit(label))
        for label in (0, 1)
    )
    sampled = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(clean_ids.union(toxic_ids)), "doc_id")
    )
    return materialize(
        sampled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )


def _build_feature_vectors(
    examples: DataFrame, hasher: CharNgramHasher, ratios: np.ndarray
) -> DataFrame:
    """Return each example's ``label`` and sparse ``features``, with one feature per bucket that has a nonzero ratio."""
    spark = examples.sparkSession
    active_buckets = np.flatnonzero(ratios)
    broadcast_ratios = spark.sparkContext.broadcast(ratios)

    def vectorize(texts: pa.Array) -> Iterator[pa.Array]:
        bucket_ratios = broadcast_ratios.value
        totals = np.zeros(len(texts))
        flat_indices = []
        values = []
        feature_indices = np.cumsum(bucket_ratios != 0) - 1
        for rows, buckets, counts in hasher.count(texts):
            totals += np.bincount(rows, counts, len(texts))
            nonzero = np.flatnonzero(bucket_ratios[buckets])
            flat_indices.append(
                (rows[nonzero] << hasher.bits) + feature_indices[buckets[nonzero]]
            )
            values.append(counts[nonzero] * bucket_ratios[buckets[nonzero]])
        flat_indices, inverse = np.unique(
            np.concatenate(flat_indices), return_inverse=True
        )
        rows = flat_indices >> hasher.bits
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        yield Ragged(
            (flat_indices & (hasher.buckets - 1)).astype(np.int32), offsets
        ).to_arrow()
        yield Ragged(
            np.bincount(inverse, np.concatenate(values))
            * _length_norm_factor(totals)[rows],
            offsets,
        ).to_arrow()

    entries = make_batch_udf(
        spark, "indices array<int>, values array<double>", vectorize
    )(sanitize_utf8())
    # MLlib stores a sparse vector as this struct, so reading it back with the vector type converts it.
    sparse = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(len(active_buckets)).alias("size"),
        "indices",
        "values",
    )
    path = new_scratch_path(spark, "vectors")
    with_struct_fields(examples, entries).select(
        F.col("label").cast("double"), sparse.alias("features")
    ).write.parquet(path)
    return spark.read.schema(
        StructType().add("label", "double").add("features", VectorUDT())
    ).parquet(path)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    hasher: CharNgramHasher = DEFAULT_NGRAM_HASHER,
    reg_param: float = 2e-4,
    max_examples_per_class: int = MAX_EXAMPLES_PER_CLASS,
) -> ToxicityModel:
    """Train on the full ``text`` of the documents whose ``doc_id`` has a non-null ``toxic`` value in ``labels``.

    Up to ``max_examples_per_class`` distinct ids are sampled from each class, and the classes are weighted equally.
    An id with conflicting labels is treated as toxic. If a class is missing or no feature separates the classes, the
    model predicts the smoothed toxic rate of the examples.
    """

    def count_ngrams(texts: pa.Array) -> np.ndarray:
        total = np.zeros(hasher.buckets, np.int64)
        for chunk in hasher.count(texts):
            np.add.at(
                total, chunk.buckets, np.minimum(chunk.counts, _MAX_COUNT_PER_TEXT)
            )
        return total

    examples = _sample_examples(docs, labels, max_examples_per_class)
    counts = count_features(examples, count_ngrams, hasher.buckets, max_labels=2)
    weights = (
        log_count_ratios(counts["1"], counts["0"])
        if len(counts) == 2
        else np.zeros(hasher.buckets)
    )
    n_toxic, n_clean = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not weights.any():
        return ToxicityModel(
            hasher, weights[:, None], float(np.log((n_toxic + 1) / (n_clean + 1)))
        )
    class_size = F.when(F.col("label") == 1, n_toxic).otherwise(n_clean)
    vectors = _build_feature_vectors(examples, hasher, weights).withColumn(
        "weight", (n_toxic + n_clean) / class_size
    )
    estimator = LogisticRegression(
        regParam=reg_param,
        weightCol="weight",
        standardization=False,
        maxIter=60,
        tol=1e-4,
    )
    lr_model = estimator.fit(
        vectors.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    )
    weights[weights != 0] *= lr_model.coefficients.toArray()
    return ToxicityModel(
        hasher, weights[:, None].astype(np.float32), lr_model.intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each row's full ``text``, and ``predicted``, which is 1 if ``score >= 0.5``.

    A null or empty text has no features and is scored from the intercept alone. Identical texts get identical scores.
    Existing ``score`` and ``predicted`` columns are overwritten.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = make_batch_udf(
        spark, "score double", lambda texts: [broadcast_model.value.score(texts)]
    )
    return with_struct_fields(docs, score_udf(sanitize_utf8())).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
