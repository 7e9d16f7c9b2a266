"""Shared training utilities for model-based filters: fold assignment, bounded sampling and feature counting."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm.runtime import configure_session, sanitize_utf8
from clickmill.sources.scratch import materialize


def assign_fold(n_folds: int) -> Column:
    """Assign a fold as the CRC-32 of the ``doc_id`` string modulo ``n_folds``. A null id hashes as an empty string."""
    return (
        F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
        % n_folds
    )


def sample_ids(labels: DataFrame, max_ids: int) -> DataFrame:
    """Deterministically sample up to ``max_ids`` distinct non-null ``doc_id`` values by hash."""
    ids = labels.select("doc_id").dropna().distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_ids)


def count_features(
    examples: DataFrame,
    count_fn: Callable[[pa.Array], np.ndarray],
    n_buckets: int,
    max_labels: int,
) -> dict[str, np.ndarray]:
    """Sum feature counts by ``label``, using ``count_fn`` to map a batch of ``text`` to ``n_buckets`` counts.

    Each task emits one partial sum per label, regardless of row count. The result is collected to the driver, so more
    than ``max_labels`` labels raises an error. Labels with no features are omitted.
    """
    configure_session(examples.sparkSession)
    error_message = f"there are more than {max_labels} labels"

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(n_buckets, np.int64))
        for batch in batches:
            for label in pc.unique(batch["label"]).to_pylist():
                sums[label] += count_fn(
                    batch["text"].filter(pc.equal(batch["label"], label))
                )
                if len(sums) > max_labels:
                    raise ValueError(error_message)
        for label, counts in sums.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(nonzero)),
                    "bucket": nonzero,
                    "n": counts[nonzero],
                }
            )

    bucket_counts = materialize(
        examples.select(F.col("label").cast("string"), sanitize_utf8())
        .dropna()
        .mapInArrow(aggregate_partition, "label string, bucket long, n long")
        .groupBy("label", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    labels = sorted(
        row.label
        for row in bucket_counts.select("label").distinct().take(max_labels + 1)
    )
    if len(labels) > max_labels:
        raise ValueError(error_message)
    label_index = (
        F.array_position(F.lit(labels).cast("array<string>"), F.col("label")) - 1
    )
    row, bucket, total = (
        column.to_numpy()
        for column in bucket_counts.select(label_index, "bucket", "n").toArrow().columns
    )
    matrix = np.zeros((len(labels), n_buckets), np.int64)
    matrix[row, bucket] = total
    return dict(zip(labels, matrix, strict=True))
