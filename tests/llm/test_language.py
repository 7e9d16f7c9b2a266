"""Tests for language identification, using held-out text in three synthetic languages and hand-computed posteriors."""

from math import prod

import pytest

from clickmill.llm import language
from clickmill.llm.characters import CharNgramHasher
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_preserves_extra_columns,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "ste orn alk urz ba ing ös".split(),
    "cc": "при вет ми ро да".split(),
}


def make_examples_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(cluster_like):
    class_sizes = {"aa": 60, "bb": 6, "cc": 3}
    rows = [
        (generate_text(seed, 40, LANGUAGES[lang]), lang)
        for lang, size in class_sizes.items()
        for seed in range(size)
    ]
    edge_cases = [(None, "only null texts"), (generate_text(0, 40), None), ("", "aa")]
    return language.fit_language_model(
        with_conflicting_columns(make_examples_df(cluster_like, rows + edge_cases))
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rows = [
        (generate_text(seed, 8, LANGUAGES[lang]).upper(), lang)
        for lang in LANGUAGES
        for seed in range(100, 130)
    ]
    mixed_language_row = (
        f"{generate_text(1, 12_000)} {generate_text(2, 40_000, LANGUAGES['cc'])}",
        "cc",
    )
    predictions_df = language.identify_languages(
        make_examples_df(spark, [*rows, mixed_language_row]), model
    )
    assert model.languages == tuple(LANGUAGES)
    assert all(
        lang == lang_pred and score > 0.9
        for lang, lang_pred, score in collect_tuples(
            predictions_df, "lang", "lang_pred", "score"
        )
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "\u0301")]), "score", "lang_pred"
    )
    predictions_df = language.identify_languages(docs_df, model)
    rows = collect_tuples(predictions_df, "text", "lang_pred", "score")
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for text, lang_pred, score in rows:
        if any(map(str.isalpha, text or "")):
            assert lang_pred in LANGUAGES and 0 < score <= 1
        else:
            assert (lang_pred, score) == ("und", 0)
    assert_preserves_extra_columns(predictions_df)


def test_score_equals_posterior_and_ties_break_alphabetically(spark):
    hasher = CharNgramHasher(1, 1, 10)
    unigram_model = language.fit_language_model(
        make_examples_df(spark, [("aab", "y"), ("abb", "x")]), hasher, smoothing=1
    )
    predictions_df = language.identify_languages(
        make_documents_df(spark, [(1, "aa"), (2, "ab")], 1), unigram_model
    )
    likelihood_y = prod([2 + 1, 2 + 1])
    likelihood_x = prod([1 + 1, 1 + 1])
    assert sorted(collect_tuples(predictions_df, "doc_id", "lang_pred", "score")) == [
        (1, "y", pytest.approx(likelihood_y / (likelihood_y + likelihood_x), abs=1e-6)),
        (2, "x", pytest.approx(0.5)),
    ]


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = language.fit_language_model(make_examples_df(spark, []))
    assert collect_tuples(
        language.identify_languages(
            make_documents_df(spark, [(1, "word")]), empty_model
        ),
        "lang_pred",
    ) == [("und",)]
    assert language.identify_languages(
        make_documents_df(spark, []), empty_model
    ).isEmpty()


def test_rejects_too_many_languages_before_broadcast(spark):
    with pytest.raises(Exception, match="more than 2 labels"):
        language.fit_language_model(
            make_examples_df(spark, [("word", lang) for lang in "abc"]), max_languages=2
        )
