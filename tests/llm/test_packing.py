"""Tests for tokenization, planning and packing: exact round trips and a brute-force check for minimum slack."""

import os
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickmill.llm import packing, queries, tokenizing
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

PARTS = [
    *" \n\t  \x85\x1c'aé漢7!",
    *".,\rĠ",
    "  ",
    "\n\n",
    "'s",
    "The",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizing.read_tokenizer_definition())


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(file_name):
    definition = tokenizing.read_tokenizer_definition(
        f"{os.environ['TOKENIZER_DIR']}/{file_name}"
    )
    reference_tokenizer = Tokenizer.from_str(definition)
    encoder = tokenizing.get_encoder(definition)

    @settings(deadline=None, database=None, max_examples=1000)
    @example(["\n\n", "0", "a\n\n<|endoftext|>", " b\n", " <|endoftext|>"])
    @given(
        st.lists(
            st.none()
            | st.text(max_size=12)
            | st.lists(st.sampled_from(PARTS)).map("".join),
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        ids = encoder.encode(pa.array(["cut off", *texts])[1:])
        expected = [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert [ids[row].tolist() for row in range(len(texts))] == expected

    assert_matches_reference()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_pattern_has_minimum_slack_for_remaining_chunks(lengths):
    remaining = Counter(lengths)
    for pattern, repeats, _ in packing.plan_patterns(Counter(lengths), 20):
        longest, *others = sorted(remaining.elements(), reverse=True)
        subset_sums = {
            longest + sum(subset)
            for size in range(len(others) + 1)
            for subset in combinations(others, size)
        }
        assert (pattern[0], sum(pattern)) == (
            longest,
            max(total for total in subset_sums if total <= 20),
        )
        remaining.subtract(pattern * repeats)
    assert not any(remaining.values())


def test_plan_stays_small_for_billions_of_chunks():
    histogram = dict(
        enumerate(np.random.default_rng(0).integers(10**7, 2 * 10**7, 1024).tolist(), 1)
    )
    patterns = packing.plan_patterns(histogram, 1024)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(patterns) < 2000
    assert (
        sum(sum(lengths) * repeats for lengths, repeats, _ in patterns) == total_tokens
    )
    assert total_tokens > 0.98 * 1024 * sum(repeats for _, repeats, _ in patterns)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 1024),
        st.integers(1, 9) | st.integers(10**9, 10**12),
        min_size=1,
        max_size=6,
    )
)
def test_splitting_chunks_enforces_max_slack_with_few_patterns(histogram):
    *patterns, last_pattern = packing.plan_patterns(histogram, 1024, max_slack=10)
    assert len(patterns) < 500
    assert all(
        split_length or sum(lengths) >= 1014 for lengths, _, split_length in patterns
    )
    assert last_pattern.repeats == 1 or sum(last_pattern.lengths) >= 1014
    remaining = Counter(histogram)
    for lengths, repeats, split_length in [*patterns, last_pattern]:
        for length in lengths:
            remaining[length] -= repeats
        if split_length:
            remaining.update(
                {split_length: -repeats, split_length + sum(lengths) - 1024: repeats}
            )
        assert min(remaining.values()) >= 0
    assert not any(remaining.values())


def test_rejects_chunk_longer_than_capacity():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing.plan_patterns({9: 1}, 8)


def test_documents_round_trip_through_packed_sequences(cluster_like, tokenizer):
    duplicates = [(doc_id, generate_text("copy", 9)) for doc_id in range(200, 300)]
    rows = [
        *((doc_id, generate_text(doc_id, doc_id % 70 + 1)) for doc_id in range(200)),
        *duplicates,
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(cluster_like, rows), "length", "start", "ids", "offset"
    )
    sequences = packing.pack_documents(docs_df, capacity=64).collect()

    chunks = []
    for sequence in sequences:
        ids, next_offset = np.frombuffer(sequence.ids, packing.ID_TYPE).tolist(), 0
        for chunk in sequence.pieces:
            assert chunk.offset == next_offset
            next_offset += chunk.length
            chunks.append((chunk.doc_id, chunk.start, ids[chunk.offset : next_offset]))
        assert (sequence.n_tokens, ids[next_offset:]) == (
            next_offset,
            [0] * (64 - next_offset),
        )
    tokenized_docs = [
        (doc_id, [*tokenizer.encode(text or "").ids, 0]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, start, ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    ]
    assert_same_rows(chunks, expected)
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert sum(sequence.n_tokens for sequence in sequences) > 0.99 * 64 * len(sequences)


def test_splits_equal_length_documents_to_reduce_padding(cluster_like, tokenizer):
    rows = [
        *((doc_id, generate_text("copy", 200)) for doc_id in range(150)),
        (150, None),
        (151, generate_text("long", 900)),
    ]
    docs_df = make_documents_df(cluster_like, rows)
    expected_ids = {
        doc_id: [*tokenizer.encode(text or "").ids, 0] for doc_id, text in rows
    }
    total_tokens = sum(map(len, expected_ids.values()))
    assert (
        total_tokens
        < 0.7 * 1024 * packing.pack_documents(docs_df, max_padding=1).count()
    )

    sequences = dict(
        collect_tuples(packing.pack_documents(docs_df), "sequence_id", "ids")
    )
    assert total_tokens > 0.99 * 1024 * (len(sequences) - 1)
    layout = queries.assign_chunk_checksums(docs_df).collect()
    actual_ids = {doc_id: [] for doc_id in expected_ids}
    next_offsets = Counter()
    for chunk in sorted(layout):
        chunk_bytes = sequences[chunk.sequence_id][4 * chunk.offset :][
            : 4 * chunk.length
        ]
        assert (chunk.start, chunk.ids_crc32) == (
            len(actual_ids[chunk.doc_id]),
            zlib.crc32(chunk_bytes),
        )
        actual_ids[chunk.doc_id] += np.frombuffer(chunk_bytes, packing.ID_TYPE).tolist()
    assert actual_ids == expected_ids
    for chunk in sorted(layout, key=lambda chunk: chunk.offset):
        assert chunk.offset == next_offsets[chunk.sequence_id]
        next_offsets[chunk.sequence_id] += chunk.length


def test_chunk_assignment_is_independent_of_partitioning(spark, cluster_like):
    rows = [(doc_id, generate_text(doc_id, doc_id % 9 + 1)) for doc_id in range(80)]
    assignments = [
        collect_tuples(
            packing.assign_chunks(
                packing.chunk_documents(
                    make_documents_df(session, rows, num_partitions), 32
                ),
                32,
            )
        )
        for session, num_partitions in ((spark, 1), (cluster_like, 2))
    ]
    assert_same_rows(*assignments)


def test_chunk_assignment_preserves_extra_columns(spark):
    chunks_df = with_conflicting_columns(
        packing.chunk_documents(make_documents_df(spark, EDGE_CASE_ROWS[:-1])),
        "offset",
        "sequence_id",
    )
    assert_preserves_extra_columns(packing.assign_chunks(chunks_df))


def test_empty_input_yields_no_sequences(spark):
    assert packing.pack_documents(make_documents_df(spark, [])).isEmpty()
