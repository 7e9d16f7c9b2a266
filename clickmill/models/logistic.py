"""Logistic regression, trained with MLlib and applied as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_probability(
    examples: DataFrame, features: Sequence[str], label: str, penalty: float = 0.001
) -> Column:
    """Fit a model on non-null ``features`` and return an expression for the probability that ``label`` is true.

    If the training data does not contain both classes, skip fitting and return the Laplace-smoothed positive rate.
    """
    total, positives = examples.agg(F.count("*"), F.count_if(label)).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    training = assembled.select("features", F.col(label).cast("double").alias("label"))
    model = LogisticRegression(regParam=penalty, maxIter=50, tol=1e-4).fit(training)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients.toArray(), strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
