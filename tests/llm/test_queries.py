"""Tests for the predefined corpus queries and the pipeline on the sample tables."""

import zlib
from statistics import mean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clickmill.llm import packing, queries, queries_sql
from clickmill.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_tuples


@pytest.fixture(scope="module")
def larger_dir(data_root):
    return f"{data_root}/sf0.1"


def read_column_by_id(data_dir, table, column):
    columns = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=["doc_id", column]
    ).to_pydict()
    return dict(zip(columns["doc_id"], columns[column], strict=True))


@pytest.mark.parametrize(
    "name", ["url_verdicts", "near_duplicate_components", "benchmark_leaks"]
)
def test_query_matches_reference_sql(spark, shop_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, shop_dir),
        shop_dir,
        getattr(queries_sql, name.upper()),
    )


def test_language_accuracy_on_held_out_documents(spark, shop_dir):
    labels = read_column_by_id(shop_dir, "documents", "lang")
    rows = queries.predicted_languages(spark, shop_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels
    }
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out) > 0.98
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, larger_dir
):
    labels = read_column_by_id(larger_dir, "labels", "toxic")
    rows = [
        row
        for row in queries.toxicity_scores(spark, larger_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    assert mean(row.predicted for row in rows if labels[row.doc_id]) > 0.9
    assert mean(row.predicted for row in rows if not labels[row.doc_id]) < 0.01


@pytest.mark.parametrize("query", [queries.line_quality, queries.quality_sample])
def test_quality_filters_agree_with_labels(spark, shop_dir, query):
    labels = read_column_by_id(shop_dir, "labels", "quality")
    kept_by_id = dict(collect_tuples(query(spark, shop_dir), "doc_id", "kept"))
    assert (
        mean(
            kept_by_id[doc_id]
            for doc_id, is_high_quality in labels.items()
            if is_high_quality
        )
        > 0.95
    )
    assert (
        mean(
            kept_by_id[doc_id]
            for doc_id, is_high_quality in labels.items()
            if not is_high_quality
        )
        < 0.1
    )


def test_main_texts_have_no_markup_or_footer(spark, shop_dir):
    rows = queries.main_texts(spark, shop_dir).collect()
    assert len(rows) == pq.read_metadata(f"{shop_dir}/pages.parquet").num_rows
    assert all(
        0 < len(row.text) == row.n_chars
        and "<p>" not in row.text
        and "©" not in row.text
        for row in rows
    )


def test_chunk_layout_matches_packed_sequences(spark, shop_dir):
    layout = queries.packed_pieces(spark, shop_dir).collect()
    sequences = dict(
        collect_tuples(
            packing.pack_documents(queries.table(spark, shop_dir, "documents")),
            "sequence_id",
            "ids",
        )
    )
    for chunk in layout:
        assert (
            zlib.crc32(
                sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length]
            )
            == chunk.ids_crc32
        )
    assert sum(chunk.length for chunk in layout) > 0.99 * 1024 * len(sequences)


def test_each_stage_removes_expected_rows(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    foreign_syllables = "xq zj qz jx".split()
    clean_rows = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(40)]
    rejected_by_stage = {
        "quality_rules": [
            (100, "a | b | c | d | e | f | g"),
            *(row for row in EDGE_CASE_ROWS if len(row[1] or "") < 50),
        ],
        "quality_classifier": [
            (doc_id, generate_text(doc_id, 200, foreign_syllables))
            for doc_id in range(101, 104)
        ],
        "near_duplicates": [
            (104, f"{clean_rows[0][1]} More."),
            (105, f"All rights reserved.\n{clean_rows[1][1]}"),
            clean_rows[2],
        ],
        "decontamination": [(106, f"{generate_text(106, 200)} {benchmark_text}")],
    }
    remaining = [
        *clean_rows,
        (None, generate_text("unnamed", 80)),
        *(row for rows in rejected_by_stage.values() for row in rows),
    ]
    labelled_ids = [*range(40), *range(101, 107)]
    quality_labels = [int(doc_id not in range(101, 104)) for doc_id in labelled_ids]
    pq.write_table(
        pa.table({"doc_id": labelled_ids, "quality": quality_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    docs_df = make_documents_df(spark, remaining).selectExpr(
        "*", "CAST(NULL AS long) AS n_chars"
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "contaminated", "n_words", "length"
    )
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        for row in rejected_by_stage[name]:
            remaining.remove(row)
        assert docs_df.dtypes == expected_dtypes
        assert sorted(map(str, collect_tuples(docs_df, "doc_id"))) == sorted(
            str(row[:1]) for row in remaining
        ), name
    assert_preserves_extra_columns(docs_df)
    assert set(collect_tuples(docs_df, "doc_id", "text", "n_chars")) == {
        (*row, len(row[1])) for row in remaining
    }
    assert set(
        collect_tuples(
            corpus_pipeline.pack_documents(spark, docs_df, str(tmp_path)), "doc_id"
        )
    ) == {row[:1] for row in remaining}


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.packed_pieces,
        queries.toxicity_scores,
        queries.near_duplicate_components,
        queries.main_texts,
        queries.benchmark_leaks,
        queries.line_quality,
        queries.quality_sample,
        queries.predicted_languages,
    ],
)
def test_invalid_utf8_and_all_null_rows_are_not_dropped(spark, tmp_path, query):
    # The invalid UTF-8 is synthetic test data.
    texts = pa.array(
        [b"x://a/ caf\xe9 \xff\xfe end", b"x://a/ plain words", None]
    ).view(pa.string())
    ids, flags = [1, 2, None], [1, 0, None]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": ["aa", "bb", None],
            "held_out": texts,
            "score": texts,
        },
        "pages": {
            "page_id": ids,
            "url": texts,
            "html": texts,
            "text": ids,
            "host": ids,
        },
        "labels": {"doc_id": ids, "quality": flags, "toxic": flags},
        "benchmark": {"item_id": ids, "text": texts},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    assert len(query(spark, str(tmp_path)).collect()) == 3


def test_pipeline_runs_on_empty_tables(spark, shop_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{shop_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
