"""Tests for the bitmap join prefilter, which may return false positives but never false negatives."""

import pytest

from clickmill.llm import sieve
from tests.support import collect_tuples


@pytest.mark.parametrize(
    ("max_bits", "most_passing"), [(sieve.MAX_BITS, 2000), (64, 20_000)]
)
def test_no_false_negatives_even_when_bitmap_is_saturated(
    spark, monkeypatch, max_bits, most_passing
):
    monkeypatch.setattr(sieve, "MAX_BITS", max_bits)
    keys_df = spark.range(0, 20_000, 20)
    candidates = set(
        collect_tuples(spark.range(20_000).where(sieve.might_contain(keys_df, "id")))
    )
    assert set(collect_tuples(keys_df)) <= candidates
    assert len(candidates) <= most_passing
