"""Compare the block-based separator scan with a sequential scan of each token file."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from clickmill.llm import token_counts
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples

SEPARATOR = 7
FILES = {
    "plain.bin": [1, 2, 7, 3, 7],
    "empty documents.bin": [7, 7, 1, 7, 7],
    "open+end%20.bin": [1, 7, 2, 3, 4, 5, 6],
    "no_separator.bin": [1] * 9,
    "nothing.bin": [],
    # The separator's byte pattern also spans two adjacent token IDs here.
    "straddling.bin": [7 * 256, 0, 7],
}


def reference_document_spans(file_name, ids):
    start = doc_index = 0
    for position, token in enumerate(ids):
        if token == SEPARATOR:
            yield file_name, doc_index, start, position - start, True
            start, doc_index = position + 1, doc_index + 1
    if start < len(ids):
        yield file_name, doc_index, start, len(ids) - start, False


def write_and_list_token_files(spark, directory, ids_by_file, id_type="<u2"):
    for name, ids in ids_by_file.items():
        np.array(ids, id_type).tofile(directory / name)
    return token_counts.list_token_files(spark, str(directory))


def collect_with_file_names(df):
    file_name_expr = "url_decode(replace(substring_index(path, '/', -1), '+', '%2B'))"
    return collect_tuples(df.selectExpr(file_name_expr, *df.columns[1:]))


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 3), (">u4", 1000)]
)
def test_document_spans_are_independent_of_block_boundaries(
    cluster_like, tmp_path, id_type, block_tokens
):
    files_df = write_and_list_token_files(cluster_like, tmp_path, FILES, id_type)
    spans_df = token_counts.scan_documents(files_df, SEPARATOR, id_type, block_tokens)
    assert_same_rows(
        collect_with_file_names(spans_df),
        [
            row
            for name, ids in FILES.items()
            for row in reference_document_spans(name, ids)
        ],
    )


def test_document_can_span_multiple_block_sections(spark, tmp_path):
    ids = [*np.random.default_rng(1).integers(0, 30, 2500), *[1] * 4500, 7, 2, 7]
    spans_df = token_counts.scan_documents(
        write_and_list_token_files(spark, tmp_path, {"big.bin": ids}),
        SEPARATOR,
        block_tokens=2,
    )
    expected = list(reference_document_spans("big.bin", ids))
    assert_same_rows(collect_with_file_names(spans_df), expected)
    lengths = [row[3] for row in expected]
    assert collect_with_file_names(token_counts.file_totals(spans_df)) == [
        ("big.bin", len(lengths), sum(lengths), max(lengths))
    ]


def test_ignores_null_and_duplicate_file_entries_and_extra_columns(spark, tmp_path):
    files_df = write_and_list_token_files(
        spark, tmp_path, {"plain.bin": FILES["plain.bin"]}
    )
    dirty_files_df = files_df.union(files_df).union(
        spark.createDataFrame(
            [(None, 4), ("nowhere", None)], "path string, n_bytes long"
        )
    )
    spans_df = token_counts.scan_documents(
        with_conflicting_columns(dirty_files_df, "block", "start"), SEPARATOR
    )
    assert_same_rows(
        collect_with_file_names(spans_df),
        list(reference_document_spans("plain.bin", FILES["plain.bin"])),
    )


def test_empty_directory_yields_no_documents(spark, tmp_path):
    assert token_counts.scan_documents(
        write_and_list_token_files(spark, tmp_path, {}), SEPARATOR
    ).isEmpty()


def test_rejects_mismatched_id_type(spark, tmp_path):
    files_df = write_and_list_token_files(spark, tmp_path, {"odd.bin": [1, 2, 7]})
    with pytest.raises(PySparkException, match="whole ids of 4 bytes"):
        token_counts.scan_documents(files_df, SEPARATOR, "<u4")
    with pytest.raises(ValueError, match="can't be 100257"):
        token_counts.scan_documents(files_df, 100_257)
