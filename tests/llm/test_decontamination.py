"""Test benchmark decontamination, checking the containment search against brute-force shingle counts."""

import random
from fractions import Fraction

import numpy as np
import pytest

from clickmill.llm import decontamination
from clickmill.llm.containment import ContainmentIndex
from clickmill.llm.ragged import Ragged, sizes_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_documents_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

RESULT_COLUMNS = ("doc_id", "contaminated", "containment", "item_ids")


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def make_ragged_array(rows):
    return Ragged(
        np.array([value for row in rows for value in row], np.int64),
        sizes_to_offsets([len(row) for row in rows]),
    )


def test_containment_search_matches_brute_force_for_all_item_and_document_sizes():
    rng = random.Random(0)
    items = [
        [rng.getrandbits(63) for _ in range(size)]
        for size in [0, 1, 2, 3, 5, 8, 9, 16, 17, 40, 300] * 5
    ]
    docs = []
    for length in [0, 3, 50, 20_000] * 10:
        doc = [rng.getrandbits(63) for _ in range(length)]
        for item in rng.sample(items, 8):
            doc += rng.sample(item, round(len(item) * rng.choice([0.7, 0.8, 0.85, 1])))
        rng.shuffle(doc)
        docs.append(doc)
    matches, scores = ContainmentIndex(
        make_ragged_array(items), Fraction(4, 5), 1e-6
    ).search(make_ragged_array(docs))
    expected = [
        (doc_index, item_index, overlap / len(item))
        for doc_index, doc in enumerate(map(set, docs))
        for item_index, item in enumerate(items)
        if item and 5 * (overlap := len(doc.intersection(item))) >= 4 * len(item)
    ]
    assert len(expected) > 150
    assert list(zip(matches.rows, matches.values, scores, strict=True)) == expected


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 700])
def test_flags_only_contaminated_documents(cluster_like, block_bytes):
    short_words = generate_words("short", 14)
    long_text = generate_text("item", 80)
    null_id_text = generate_text("no id", 20)
    items = [
        (1, " ".join(short_words)),
        (2, long_text),
        (2, long_text),
        (3, "Yes, sir"),
        (None, null_id_text),
        (4, None),
        (5, " ?! "),
    ]
    cases = [
        (1, f"{generate_text(1, 25_000)} {' '.join(short_words)}", True, 1.0, (1,)),
        (2, f"{' '.join(short_words[:12])} {generate_text(2, 50)}", True, 0.8, (1,)),
        (3, f"{' '.join(short_words[:11])} {generate_text(3, 50)}", False, 0.0, ()),
        (4, f"{long_text.upper()} -- {'!! '.join(short_words[1:])}", True, 1.0, (1, 2)),
        (4, generate_text(4, 50), False, 0.0, ()),
        (5, " ".join(reversed(short_words)), False, 0.0, ()),
        (6, "yes sir.", True, 1.0, (3,)),
        (7, f"{generate_text(7, 20)} Yes, sir", False, 0.0, ()),
        (None, null_id_text, True, 1.0, ()),
        (None, null_id_text, True, 1.0, ()),
    ]
    docs = make_documents_df(
        cluster_like, [*(row[:2] for row in cases), *EDGE_CASE_ROWS]
    )
    flagged_df = decontamination.flag_contaminated(
        with_conflicting_columns(docs, "item_id", "hits", "containment"),
        with_conflicting_columns(make_benchmark_df(cluster_like, items), "doc_id"),
        block_bytes=block_bytes,
    )
    expected = [
        *((row[0], *row[2:]) for row in cases),
        *((doc_id, False, 0.0, ()) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    assert_same_rows(collect_tuples(flagged_df, *RESULT_COLUMNS), expected)
    assert_preserves_extra_columns(flagged_df)


def test_small_benchmark_uses_single_pass_without_shuffle(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    clean_df = decontamination.flag_contaminated(
        docs, make_benchmark_df(spark, [(1, "2")])
    ).where("NOT contaminated")
    assert "Exchange" not in get_physical_plan(clean_df)
    assert get_physical_plan(clean_df).count(") ArrowEvalPython") == 1
    assert sorted(collect_tuples(clean_df, "doc_id")) == [(0,), (1,)]


def test_empty_tables(spark):
    flagged_df = decontamination.flag_contaminated(
        make_documents_df(spark, [(1, "some text")]), make_benchmark_df(spark, [])
    )
    assert collect_tuples(flagged_df, *RESULT_COLUMNS) == [(1, False, 0.0, ())]
    assert decontamination.flag_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "some text")])
    ).isEmpty()
