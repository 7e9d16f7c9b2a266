"""Deterministic sampling of rows and users."""

from fractions import Fraction
from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.draws import DEFAULT_SEED, KeyedRandom

_BITS_PER_PASS = 12
_MAX_COLLECTED_ROWS = 2**_BITS_PER_PASS


def is_sampled_user(fraction: float = 0.1, seed: int = DEFAULT_SEED) -> Column:
    """Return whether a user is sampled. Membership depends only on the id and seed, so it is stable across runs."""
    return F.isnotnull("user_id") & (
        KeyedRandom("user_id", seed).uniform("sample") < fraction
    )


def find_kth_smallest(df: DataFrame, k: int, row_count: int) -> int:
    """Find the ``k``-th smallest value (1-based) of the 64-bit ``bits`` column without a full sort.

    Uses radix selection: each pass counts rows by their next 12 bits and keeps the bucket containing the target.
    """
    shift = 64
    while row_count > _MAX_COLLECTED_ROWS and shift > 0:
        shift = max(0, shift - _BITS_PER_PASS)
        bucket = F.shiftright("bits", shift)
        for bucket_id, row_count in sorted(df.groupBy(bucket).count().collect()):
            if k <= row_count:
                df = df.where(bucket == bucket_id)
                break
            k -= row_count
    return df.orderBy("bits").take(min(k, _MAX_COLLECTED_ROWS))[-1].bits


def exact_sample_condition(
    df: DataFrame, fraction: float, draws: KeyedRandom, tag: str
) -> Column:
    """Build a predicate that uniformly samples exactly ``floor(fraction * n)`` of ``n`` uniquely keyed rows."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {fraction}")
    row_count = df.count()
    sample_size = floor(row_count * Fraction(str(fraction)))
    if sample_size == 0:
        return F.lit(False)
    bits = draws.bits(tag)
    return bits <= find_kth_smallest(
        df.select(bits.alias("bits")), sample_size, row_count
    )
