"""Compare vectorised word and character features with pure Python reference implementations."""

import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm import words
from clickmill.llm.characters import CharNgramHasher
from tests.llm.corpus import EDGE_CASE_ROWS, build_shingles, split_words

TEXTS = st.lists(
    st.none() | st.text("abAÉé \t\n\x0b\x1c\u00a0.", max_size=40),
    min_size=1,
    max_size=8,
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 6))
def test_hashed_shingle_overlap_matches_reference(texts, width):
    shingle_sets = words.hash_shingles(
        words.hash_words(pa.array(["cut off", *texts])[1:]), width
    ).as_sets()
    hashed = [set(shingle_sets[row]) for row in range(len(texts))]
    expected = [
        build_shingles(split_words((text or "").encode().lower().decode()), width)
        for text in texts
    ]
    assert shingle_sets.sizes.tolist() == list(map(len, expected))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def reference_ngram_counts(text, min_n, max_n):
    letters = "".join(
        char if unicodedata.category(char)[0] in "LM" else " "
        for char in (text or "").lower()
    )
    padded = " ".join(["", *letters.split(), ""])
    return Counter(
        padded[i : i + n]
        for n in range(min_n, max_n + 1)
        for i in range(len(padded) - n + 1)
    )


def counts_by_row(hasher, texts):
    counts = [Counter() for _ in texts]
    for batch in hasher.count(pa.array(texts, pa.string())):
        for row, bucket, count in zip(*batch, strict=True):
            counts[row][bucket] += count
    return counts


@settings(deadline=None, database=None)
@given(TEXTS)
def test_char_ngrams_do_not_cross_row_boundaries(texts):
    actual = counts_by_row(CharNgramHasher(2, 4, 30), texts)
    assert [sorted(row.values()) for row in actual] == [
        sorted(reference_ngram_counts(text, 2, 4).values()) for text in texts
    ]


def test_long_text_preserves_ngrams_at_slice_boundaries():
    text = EDGE_CASE_ROWS[-1][1]
    hasher = CharNgramHasher(1, 4, 30)
    single_counts = counts_by_row(hasher, [text])[0]
    batched_counts = counts_by_row(hasher, ["before", text, "after"])[1]
    assert single_counts == batched_counts
    assert sorted(single_counts.values()) == sorted(
        reference_ngram_counts(text, 1, 4).values()
    )


def test_sparse_product_matches_dense_product():
    texts = [text for _, text in EDGE_CASE_ROWS]
    hasher = CharNgramHasher(3, 4, 8)
    dense = np.array(
        [[row[bucket] for bucket in range(256)] for row in counts_by_row(hasher, texts)]
    )
    matrix = np.random.default_rng(0).normal(size=(256, 3))
    product, totals = hasher.multiply(pa.array(texts), matrix)
    assert product == pytest.approx(dense @ matrix)
    assert totals.tolist() == dense.sum(axis=1).tolist()


@pytest.mark.parametrize("threshold", [0, -0.1, 1.01])
def test_rejects_out_of_range_threshold(threshold):
    with pytest.raises(ValueError, match="threshold"):
        words.as_fraction(threshold)
