"""Tests for the toxicity classifier on held-out text. The insults are synthetic test data."""

import random
from math import log

import numpy as np
import pytest

from clickmill.llm import toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_tuples

INSULTS = ("zorkface", "blithering", "numbskull")


def make_text(doc_id, n_words=60):
    """Generate text, replacing every 20th word with an insult when `doc_id` is a multiple of 4."""
    words = generate_words(doc_id, n_words)
    rng = random.Random(doc_id)
    if doc_id % 4 == 0:
        words[::20] = rng.choices(INSULTS, k=len(words[::20]))
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(cluster_like):
    docs_df = make_documents_df(
        cluster_like,
        [*((doc_id, make_text(doc_id)) for doc_id in range(200)), *EDGE_CASE_ROWS],
    )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (4, 0),
        (9001, 1),
        (9002, 0),
        (9005, 0),
        (9005, 0),
        (-9008, 0),
        (77_777, 1),
    ]
    labels_df = make_labels_df(
        cluster_like,
        [*((doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)), *edge_case_labels],
    )
    return toxicity.fit_toxicity(
        with_conflicting_columns(docs_df, "toxic"),
        with_conflicting_columns(labels_df, "text"),
    )


def test_classifies_held_out_texts_regardless_of_length_and_case(spark, model):
    rows = [(doc_id, make_text(doc_id)) for doc_id in range(1000, 1100)]
    rows += [
        (2000, make_text(2000, 20_000)),
        (2001, make_text(2001, 20_000)),
        (2004, make_text(2004).upper()),
    ]
    predictions = dict(
        collect_tuples(
            toxicity.score_toxicity(make_documents_df(spark, rows), model),
            "doc_id",
            "predicted",
        )
    )
    assert predictions == {doc_id: int(doc_id % 4 == 0) for doc_id, _ in rows}


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = make_text(1, 20_000)
    rows = [(0, clean_text), (1, f"{clean_text} {' '.join(INSULTS * 400)}")]
    assert dict(
        collect_tuples(
            toxicity.score_toxicity(make_documents_df(spark, rows), model),
            "doc_id",
            "predicted",
        )
    ) == {0: 0, 1: 1}


def test_edge_case_scores_depend_only_on_text(spark, model):
    scored_df = toxicity.score_toxicity(
        with_conflicting_columns(
            make_documents_df(spark, EDGE_CASE_ROWS), "score", "Predicted"
        ),
        model,
    )
    rows = collect_tuples(scored_df, "text", "score")
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 < score < 0.5 for _, score in rows)
    assert len(set(rows)) == len(dict(rows))
    assert dict(rows)[None] == dict(rows)[""]
    assert_preserves_extra_columns(scored_df)


def test_log_count_ratios_are_smoothed_and_zero_when_not_significant():
    ratios = toxicity.log_count_ratios(
        np.array([50, 0, 2, 48]), np.array([0, 150, 0, 150])
    )
    assert ratios == pytest.approx([log(204 / 4), log(4 / 204), 0, 0])


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([(1, 0), (2, 0), (3, 0)], 1 / 4)]
)
def test_score_falls_back_to_capped_sample_prior_when_class_is_missing(
    spark, labels, score
):
    docs_df = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(4)]
    )
    constant_model = toxicity.fit_toxicity(
        docs_df, make_labels_df(spark, labels), max_examples_per_class=2
    )
    assert [
        row.score for row in toxicity.score_toxicity(docs_df, constant_model).collect()
    ] == pytest.approx([score] * 4)
    assert toxicity.score_toxicity(
        make_documents_df(spark, []), constant_model
    ).isEmpty()
