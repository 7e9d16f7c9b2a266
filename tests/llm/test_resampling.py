"""Tests for importance weights and Gumbel top-k sampling, using synthetic low-quality documents."""

from math import log

import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm import resampling
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_documents_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples

UNIFORM_MODEL = resampling.ImportanceModel(4, np.zeros(16, np.int64))


def make_text(doc_id):
    words = generate_words(doc_id, 60)
    low_quality_texts = {
        0: "### ".join(words),
        1: " ".join(word for word in words[:6] for _ in range(10)),
    }
    return low_quality_texts.get(doc_id % 10, generate_text(doc_id, 60))


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def get_sampled_ids(sampled_df):
    return {
        doc_id
        for doc_id, is_kept in collect_tuples(sampled_df, "doc_id", "kept")
        if is_kept
    }


def test_rejects_unlabelled_low_quality_docs_and_preserves_clean_corpus(cluster_like):
    good_ids = {doc_id for doc_id in range(400) if doc_id % 10 > 1}
    labels = [
        *((doc_id, int(doc_id in good_ids)) for doc_id in range(200)),
        (None, 0),
        (2, None),
        (0, 1),
        (3, 1),
        (999, 0),
    ]
    labels = with_conflicting_columns(make_labels_df(cluster_like, labels), "text")
    for doc_ids in (range(400), good_ids):
        docs_df = make_documents_df(
            cluster_like, [(doc_id, make_text(doc_id)) for doc_id in doc_ids]
        )
        assert (
            get_sampled_ids(
                resampling.select_by_quality(
                    with_conflicting_columns(docs_df, "quality", "good"), labels
                )
            )
            == good_ids
        )


def test_log_weight_is_log_ratio_of_target_to_raw_model(spark):
    target_df = make_documents_df(spark, [(1, "good")] * 30)
    raw_df = make_documents_df(spark, [(1, "good")] * 30 + [(2, "bad")] * 60)
    model = resampling.fit_importance(target_df, raw_df, smoothing=1)
    good_log_weight = 2 * log((30 + 1) / (10 + 1))
    bad_log_weight = 2 * log((0 + 1) / (20 + 1))
    log_weights = model.log_weights(pa.array(["GOOD", "bad", "unseen", "", None]))
    assert log_weights == pytest.approx(
        [good_log_weight, bad_log_weight, 0, 0, 0], abs=1e-5
    )


def test_samples_rows_in_proportion_to_weights(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'word', '') AS text"
    )
    three_to_one_model = resampling.ImportanceModel(
        4, np.full(16, round(log(3) / 2 * 2**20))
    )
    sampled_ids = get_sampled_ids(
        resampling.resample(docs_df, three_to_one_model, 0.05)
    )
    assert len(sampled_ids) == 1000
    assert sum(doc_id % 2 == 0 for doc_id in sampled_ids) == pytest.approx(745, abs=50)


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    def sample(num_partitions, seed):
        docs_df = make_documents_df(
            spark, [(doc_id, "same") for doc_id in range(100)], num_partitions
        )
        return get_sampled_ids(resampling.resample(docs_df, UNIFORM_MODEL, 0.3, seed))

    assert sample(1, seed=1) == sample(3, seed=1) != sample(1, seed=2)


def test_duplicate_rows_get_same_sampling_decision(spark):
    assert (
        collect_tuples(
            resampling.resample(
                make_documents_df(spark, [(1, "a")] * 4), UNIFORM_MODEL, 0.25
            ),
            "kept",
        )
        == [(True,)] * 4
    )
    assert not get_sampled_ids(
        resampling.resample(make_documents_df(spark, [(1, "a")] * 4), UNIFORM_MODEL, 0)
    )


def test_keeps_all_edge_case_rows_when_labels_are_empty(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "kept", "log_weight", "bits"
    )
    sampled_df = resampling.select_by_quality(docs_df, make_labels_df(spark, []))
    assert collect_tuples(sampled_df, "log_weight", "kept") == [(0.0, True)] * len(
        EDGE_CASE_ROWS
    )
    assert_preserves_extra_columns(sampled_df)
    assert resampling.select_by_quality(
        make_documents_df(spark, []), make_labels_df(spark, [(1, 1)])
    ).isEmpty()
