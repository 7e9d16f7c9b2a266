"""Tests for line cleaning, using hand-written cases and pure Python reference metrics. All sample text is synthetic."""

import random
from collections import Counter

from clickmill.llm import quality_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

LINE_CASES = {
    "Home | News | Sport | Weather.": "navigation",
    "Shop » Garden » Tools": "navigation",
    "  READ MORE...": "navigation",
    "All Rights Reserved.": "boilerplate",
    "© 2031 Nobody in particular.": "boilerplate",
    "buy buy buy now now now.": "boilerplate",
    "a caption without an end": "punctuation",
    "see example.org for v1.2": "punctuation",
    "Win$$$ big*** money### today.": "punctuation",
    "THIS!! IS!! GREAT!!": "punctuation",
    "": None,
    " \t": None,
    "Yes.": None,
    'She said "we are home."': None,
    "It costs $5 & up, or 3% more. Write to someone@example.org": None,
    "He had had enough!\r": None,
    "これは文です。": None,
    f"{generate_text(1, 30)} The privacy policy was discussed at length.": None,
}


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "é\U0001f600\t",
        "#<\r\n",
        "\u00a0",
        "\x0b",
        "\x1c",
        "A ",
    ]
    rows = [
        *(
            (doc_id, "".join(rng.choices(fragments, k=doc_id % 60)))
            for doc_id in range(600)
        ),
        *EDGE_CASE_ROWS,
    ]
    cleaned_df = quality_rules.clean_lines(
        with_conflicting_columns(
            make_documents_df(spark, rows), "n_words", "Kept", "clean_text"
        )
    )
    assert_same_rows(
        collect_tuples(cleaned_df, "doc_id", *BASE_METRIC_COLUMNS),
        [(doc_id, *reference_base_metrics(text)) for doc_id, text in rows],
    )
    assert cleaned_df.where("base_failed AND kept").isEmpty()
    assert_preserves_extra_columns(cleaned_df)


def test_removes_lines_by_rule_and_preserves_valid_lines(spark):
    before = generate_text("before", 20)
    after = generate_text("after", 20)
    rows = [
        (doc_id, f"{before}\n{line}\n{after}") for doc_id, line in enumerate(LINE_CASES)
    ]
    count_columns = [f"n_{rule}_lines" for rule in quality_rules.RULES]
    actual = sorted(
        collect_tuples(
            quality_rules.clean_lines(make_documents_df(spark, rows)),
            "doc_id",
            "clean_text",
            "kept",
            *count_columns,
        )
    )
    assert actual == [
        (
            doc_id,
            f"{before}\n{after}" if failed_rule else text,
            True,
            *(int(rule == failed_rule) for rule in quality_rules.RULES),
        )
        for (doc_id, text), failed_rule in zip(rows, LINE_CASES.values(), strict=True)
    ]


def test_length_repetition_and_removal_thresholds_are_inclusive(spark):
    def make_sentence(n_words):
        return " ".join(f"w{i}" for i in range(n_words)) + "."

    kept_by_text = {
        make_sentence(9): False,
        make_sentence(10): True,
        f"a b c d e a b c d e {make_sentence(39)}": False,
        f"a b c d e a b c d e {make_sentence(40)}": True,
        f"{make_sentence(10)}\n{'x' * 22}": False,
        f"{make_sentence(10)}\n{'x' * 21}": True,
    }
    cleaned_df = quality_rules.clean_lines(
        make_documents_df(spark, enumerate(kept_by_text))
    )
    assert dict(collect_tuples(cleaned_df, "text", "kept")) == kept_by_text


def test_rules_are_configurable(spark):
    rules = quality_rules.QualityRules(
        notice_phrases=["c++ (beta)"], navigation_labels=[], min_words=1
    )
    cleaned_df = quality_rules.clean_lines(
        make_documents_df(spark, [(1, "Home.\nAll rights reserved.\nC++ (beta).")]),
        rules,
    )
    assert collect_tuples(cleaned_df, "clean_text", "kept") == [
        ("Home.\nAll rights reserved.", True)
    ]


def test_cleaning_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        quality_rules.clean_lines(
            spark.range(3).selectExpr("string(id) AS text")
        ).where("kept")
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("split(") == 1
    assert quality_rules.clean_lines(make_documents_df(spark, [])).isEmpty()
